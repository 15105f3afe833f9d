"""Shards, spelling variants and repaired conversations against plain versions; all rows are made up."""

from __future__ import annotations

import heapq
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from surveylake.llm import shards, spelling, turn_repair


def _largest(ends: list[int], cuts: tuple[int, ...]) -> tuple[int, int]:
    sizes = [ends[end] - ends[start] for start, end in zip((0, *cuts), (*cuts, len(ends) - 1), strict=True)]
    return max(sizes), -min(sizes)


def test_cuts_are_the_evenest_of_all():
    rng = random.Random(3)
    for _ in range(150):
        ends = [0, *accumulate(rng.choice([1, 2, 5, 40]) for _ in range(rng.randint(1, 9)))]
        count = rng.randint(1, 4)
        ways = [tuple(sorted(way)) for way in combinations([place for place in range(len(ends)) for _ in range(count)], count - 1)]
        capacity = shards.smallest_capacity(ends, count)
        cuts = shards.even_cuts(ends, count, capacity)
        assert _largest(ends, tuple(cuts)) == min(_largest(ends, way) for way in ways)
        assert cuts == sorted(cuts) and capacity == min(_largest(ends, way)[0] for way in ways)


def test_shards_keep_copies_together_and_number_all_rows(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(shards, "PART_ROWS", 20)
    rng = random.Random(6)
    rows = [(number, rng.choice(["copied " * 90, "x" * rng.randint(0, 800)])) for number in range(900)]
    table = spark.createDataFrame([*rows, rows[0], (None, None), (None, "")], "doc_id long, text string").repartition(3)
    got = shards.shard_documents(table, 5, keep=("doc_id", "text")).collect()
    assert Counter((row["doc_id"], row["text"]) for row in got) == Counter((row["doc_id"], row["text"]) for row in table.collect())
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for row in got:
        raw = (row["text"] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
        homes[raw].add(row["shard"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values()) and max(map(len, homes.values())) == 1
    copied = next(iter(homes[b"copied " * 90]))
    others = [size for shard, size in sizes.items() if shard != copied]
    assert len(sizes) == 5 and min(others) > 0.7 * max(others)
    odd = shards.shard_documents(documents, 8, keep=("doc_id", "size", "_row"))
    assert odd.columns == ["doc_id", "_row", "size", "text_crc32", "shard", "slot"] and odd.count() == len(texts)
    assert shards.shard_documents(documents.limit(0), 8).count() == 0


def test_coarse_ranges_give_the_same_shards(spark, monkeypatch):
    table = spark.range(4000).selectExpr("id doc_id", "repeat('y', int(pmod(hash(id), 500))) || id % 3000 text")
    fine = sorted(map(tuple, shards.shard_documents(table, 6).collect()))
    capacity = {shard: sum(row[1] for row in fine if row[3] == shard) for shard in range(6)}
    monkeypatch.setattr(shards, "FIRST_BITS", 3)
    monkeypatch.setattr(shards, "MORE_BITS", 4)
    coarse = sorted(map(tuple, shards.shard_documents(table, 6).collect()))
    assert max(capacity.values()) == max(sum(row[1] for row in coarse if row[3] == shard) for shard in range(6))


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    place = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and a[place + (len(a) == len(b)):] == b[place + 1:]


def _plain_variants(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {word: [other for other in counts if abs(len(word) - len(other)) < 2 and _one_edit(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = {}
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (form, root, counts[word], len(near[word]), counts.get(form))
    return rows


@pytest.mark.parametrize("map_bits", [10, 27])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, map_bits):
    monkeypatch.setattr(spelling, "MAP_BITS", map_bits)
    rng = random.Random(4)
    counts = {"".join(rng.choices("abcé", k=rng.randint(7, 9))): rng.choice([2, 3, 30, 400, 5000]) for _ in range(500)}
    for word in list(counts)[:300]:
        place = rng.randrange(len(word))
        counts.setdefault(word[:place] + rng.choice(["", "x", "zÿ"]) + word[place + 1:], 2)
    counts |= {"aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaaaa": 200, "a" * 3000: 2, "a" * 2999: 50}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {row["word"]: (row["form"], row["root"], row["n"], row["n_near"], row["form_n"]) for row in spelling.group_variants(table).collect()}
    assert got == _plain_variants(counts, 10)


def test_words_are_runs_of_latin_letters(spark, documents, texts):
    table = spark.createDataFrame([(1, "Éa-BCD éa1éa"), (2, None), (3, ""), (4, "bcd字Bcd")], "doc_id long, text string")
    assert Counter(row["word"] for row in spelling.letter_runs(table).collect()) == {"Éa": 1, "éa": 2, "bcd": 3}
    assert {tuple(row) for row in spelling.vocabulary(spelling.letter_runs(table), 3).collect()} == {("bcd", 3)}
    every = Counter(re.sub("[A-Z]", lambda found: found[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = spelling.vocabulary(spelling.letter_runs(documents))
    assert dict(map(tuple, words.collect())) == {word: n for word, n in every.items() if len(word) >= 7 and n > 1}
    assert spelling.group_variants(words.limit(0)).count() == 0


SOUND = re.compile("(s?(ua)+)?")


def _plain_repair(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """The cheapest edits of (role initial, must go, truncated), by trying them in order of cost and audit."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(waiting)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        if (at, roles) in seen or len(roles) > len(turns) + 3:
            continue
        seen.add((at, roles))
        for role in "ua":
            heapq.heappush(waiting, (cost + 2, audit + "I", at, roles + role))
        if at < len(turns):
            role, gone, truncated = turns[at]
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, roles))
            if not gone:
                heapq.heappush(waiting, (cost + truncated, audit + "K", at + 1, roles + role))
                for other in "ua":
                    heapq.heappush(waiting, (cost + 2 + truncated, audit + "R", at + 1, roles + other))


def test_repairs_are_the_cheapest_and_first_of_all():
    rng = random.Random(7)
    for _ in range(400):
        symbols = "".join(rng.choices("AEIM" * 3 + turn_repair.SYMBOLS, k=rng.randint(0, 6)))
        symbols = "".join(symbol * rng.choice([1, 1, 2]) for symbol in symbols)[:7]
        places = [divmod(turn_repair.SYMBOLS.index(symbol), 4) for symbol in symbols]
        cost, path = turn_repair.cheapest_path(symbols)
        assert (cost, path.translate(turn_repair.AUDIT)) == _plain_repair(
            [("suax"[role], fault in (1, 2), fault == 3) for role, fault in places]), symbols


def test_long_runs_cost_the_same_turn_by_turn():
    for symbols in ("E" * 3001, "I" * 500 + "M" * 700, "A" + "H" * 999 + "I"):
        after = turn_repair.AT_END
        for symbol in reversed(symbols):
            after = turn_repair.before_run(symbol, 1, after)
        cost, path = turn_repair.cheapest_path(symbols)
        assert cost == after[0] and len(re.findall("[DKua]", path)) == len(symbols)


def test_repaired_conversations_are_sound(spark, monkeypatch):
    """Made-up chats with every fault, null values, equal turn numbers, and one long conversation."""
    monkeypatch.setattr(turn_repair, "BLOCK_BITS", 3)
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (2, 0, "system", "Be kind."), (2, 3, "user", "So"), (2, 3, "user", "So"),
            (3, None, None, None), (3, 5, "user", " \n"), (4, 1, "assistant", "What?"), (5, 0, "user", "a.\t"), (5, 0, "user", "b."),
            (None, 1, "tool", "x.")]
    rows += [(9, turn, ["user", "assistant"][turn % 2], f"turn {turn}.") for turn in range(300) if turn != 150]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("mine"))
    faults, mended = turn_repair.repair_conversations(table.repartition(4))
    got = {row["conv_id"]: tuple(row)[1:] for row in faults.collect()}
    assert got.pop(9) == (1, 0, 0, 0, 1, 2, "K" * 150 + "I" + "K" * 149)
    assert got == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 0, 1, 1, 1, 6, "KKDI"), 3: (0, 2, 0, 0, 1, 6, "DD"),
                   4: (0, 0, 0, 0, 0, 2, "IK"), 5: (0, 0, 0, 0, 1, 2, "KR"), None: (0, 0, 0, 0, 0, 3, "D")}
    turns = defaultdict(list)
    for row in mended.orderBy("place", "part").collect():
        turns[row["conv_id"]].append((row["role"], row["text"]))
    assert all(SOUND.fullmatch("".join(role[0] for role, _ in own)) for own in turns.values())
    assert turns[2] == [("system", "Be kind."), ("user", "So"), ("assistant", "")] and turns[4][0] == ("user", "")
    assert turns[5] == [("user", "a.\t"), ("assistant", "b.")] and len(turns[9]) == 300 and turns[9][150] == ("user", "")
    none = turn_repair.repair_conversations(table.limit(0))
    assert [part.count() for part in none] == [0, 0]
