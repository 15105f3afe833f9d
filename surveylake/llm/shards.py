"""Shards of near equal size that never part copies.

Rows are ordered by a hash of their text, so copies lie together and form one atomic group. The order is cut
into contiguous shards such that the largest is as small as it can be: a binary search over the capacity of a
shard, in which a greedy walk over the group sizes tells whether a capacity suffices. Of all cuts that keep to
the capacity, those with the largest smallest shard are made.

The walk needs group sizes only near the cuts. It starts from the sizes of a few thousand hash ranges and asks
for finer ones where a cut may fall, until those hold one group each. So the driver sees a bounded summary
however many groups there are, and the capacity is exact.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST_BITS = 12  # leading bits of the hash that tell the first ranges apart
MORE_BITS = 8  # further bits by which a range is split
PART_ROWS = 100_000  # about as many rows are numbered by one task


class Range(NamedTuple):
    """Rows whose hashes share their leading ``bits``; ``low`` and ``high`` are the first and last hash found."""

    low: int
    high: int
    bits: int
    size: int
    rows: int

    @property
    def atomic(self) -> bool:
        return self.low == self.high


def _measure(hashed: DataFrame, key: Column) -> list[Range]:
    """The ranges told apart by ``key``, a struct of ``bits`` and the leading bits; null keys are left out."""
    found = (hashed.select(key.alias("_key"), "_hash", "size").where("_key IS NOT NULL").groupBy("_key")
             .agg(F.min("_hash"), F.max("_hash"), F.first("_key.bits"), F.sum("size"), F.count("*")))
    return [Range(*row[1:]) for row in found.collect()]


def _leading(bits: int) -> Column:
    return F.struct(F.lit(bits).alias("bits"), F.shiftright("_hash", 64 - bits).alias("leading"))


def _split(hashed: DataFrame, ranges: list[Range]) -> list[Range]:
    """Finer ranges in place of the given ones, all in one pass."""
    by_bits = defaultdict(list)
    for own in ranges:
        by_bits[own.bits].append(own.low >> (64 - own.bits))
    return _measure(hashed, F.coalesce(*[
        F.when(F.shiftright("_hash", 64 - bits).isin(leading), _leading(min(bits + MORE_BITS, 64)))
        for bits, leading in by_bits.items()]))


def fill(ends: list[int], capacity: int, shards: int, splits: Callable[[int], bool] = lambda place: False) -> list[int]:
    """Where each shard ends if every one takes as many groups as fit; ``ends`` are running sums from 0 on.

    A group for which ``splits`` holds may be cut anywhere.
    """
    found, at = [], 0
    for _ in range(shards):
        reach = min(at + capacity, ends[-1])
        place = bisect_right(ends, reach) - 1
        at = reach if reach > ends[place] and splits(place) else ends[place]
        found.append(at)
    return found


def smallest_capacity(ends: list[int], shards: int, splits: Callable[[int], bool] = lambda place: False) -> int:
    """The smallest capacity with which the greedy walk places all groups."""
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if fill(ends, middle, shards, splits)[-1] == ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(ends: list[int], shards: int, capacity: int) -> list[int]:
    """Places in ``ends`` where shards begin, none above ``capacity`` and the smallest as large as possible."""

    def reachable(least: int) -> list[list[bool]]:
        """For each number of shards, the places where they can end."""
        steps = [[place == 0 for place in range(len(ends))]]
        for _ in range(shards):
            sums, first, after, now = [0, *accumulate(steps[-1])], 0, 0, []
            for end in ends:
                while ends[first] < end - capacity:
                    first += 1
                while after < len(ends) and ends[after] <= end - least:
                    after += 1
                now.append(after > first and sums[after] > sums[first])
            steps.append(now)
        return steps

    low, high = 0, ends[-1] // shards
    while low < high:
        middle = (low + high + 1) // 2
        if reachable(middle)[-1][-1]:
            low = middle
        else:
            high = middle - 1
    steps, cuts = reachable(low), [len(ends) - 1]
    for number in range(shards - 1, 0, -1):
        end = ends[cuts[-1]]
        fitting = [place for place in range(bisect_left(ends, end - capacity), bisect_right(ends, end - low))
                   if steps[number][place]]
        fair = end * number / (number + 1)
        cuts.append(min(fitting, key=lambda place: abs(ends[place] - fair)))
    return cuts[:0:-1]


def find_cuts(hashed: DataFrame, shards: int) -> tuple[list[int], int]:
    """The first hash of each shard but the first (none for empty last shards), and the number of rows."""
    ranges = sorted(_measure(hashed, _leading(FIRST_BITS)))
    while ranges:
        ends = [0, *accumulate(own.size for own in ranges)]

        def splits(place: int) -> bool:
            return not ranges[place].atomic

        # What no order of the groups inside the ranges can beat, and what suffices if ranges stay whole.
        least, enough = smallest_capacity(ends, shards, splits), smallest_capacity(ends, shards)
        unsure = {place for place, own in enumerate(ranges) if not own.atomic and own.size * 16 > least}
        if not unsure and least < enough:
            for start, end in zip(fill(ends, least, shards), fill(ends, enough, shards, splits), strict=True):
                unsure.update(filter(splits, range(bisect_right(ends, start) - 1, min(bisect_right(ends, end), len(ranges)))))
        if not unsure:
            cuts = even_cuts(ends, shards, enough)
            return [ranges[place].low for place in cuts if place < len(ranges)], sum(own.rows for own in ranges)
        kept = [own for place, own in enumerate(ranges) if place not in unsure]
        ranges = sorted(kept + _split(hashed, [ranges[place] for place in unsure]))
    return [], 0


def shard_documents(documents: DataFrame, shards: int, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one; null texts count as empty, and are copies of empty ones.
    Equal texts share a shard, so a group of copies larger than an even share makes its shard that large;
    with fewer groups than shards, some shards stay empty. Slots number a shard's rows from 0 without gaps, in
    an order that mixes them; it depends on the kept columns alone, so reruns agree. Repeated rows get slots
    of their own, an empty table gives an empty result, and kept columns named like a new one are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    kept = [name for name in keep if name not in ("size", "text_crc32", "shard", "slot")]
    hashed = documents.select(F.struct(*kept).alias("_kept"), (F.octet_length(whole) + 1).cast("long").alias("size"),
                              F.crc32(whole.cast("binary")).alias("text_crc32"), F.xxhash64(whole).alias("_hash")).checkpoint()
    cuts, rows = find_cuts(hashed, shards)
    passed = [F.when(F.col("_hash") >= cut, 1).otherwise(0) for cut in cuts]
    placed = hashed.select("_kept", "size", "text_crc32", sum(passed, F.lit(0)).cast("int").alias("shard"),
                           F.pmod(F.xxhash64("_kept"), F.lit(rows // PART_ROWS + 1)).alias("_part"))
    # Each part of a shard is numbered on its own, from the number of rows in the parts before it.
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
               .select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("shard", "_part").orderBy(F.xxhash64("_kept", F.lit("order")), "text_crc32", "size")
    return (placed.withColumn("_number", F.row_number().over(within)).join(offsets, ["shard", "_part"])
            .select("_kept.*", "size", "text_crc32", "shard", (F.col("_before") + F.col("_number") - 1).alias("slot")))
