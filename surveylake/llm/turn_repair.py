"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's turn, or nothing at
all. Turns can be kept, given another role, deleted or inserted. Each turn is a symbol of role and fault;
equal consecutive symbols form a run, whose transition is a min-plus matrix over the states of that grammar. Powers of
two of these matrices are cached, so a run of any length is passed in a few steps. The choices are then
unrolled run by run, by halving, which again needs only the cached powers.

Turns are put in order by range, so a very long conversation is spread over many tasks. One task sees its
symbols only, one character for each turn, which is no more than the list of edits that the conversation gets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.llm.text import WORD

#: A turn's symbol is the letter at 4 * role + fault; roles count by their first letter.
SYMBOLS = "ABCDEFGHIJKLMNOP"
ROLES = "sua"  # all others are number 3
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
BLOCK_BITS = 16  # turns of 2^16 consecutive places are put together first

#: States: nothing yet, after the system turn, after a user's turn, after an assistant's.
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
STATES = range(4)
NEVER = 1 << 60
#: What is still to pay after the last turn: the insertions that complete a pair.
AT_END = (0, 4, 2, 0)
REROLE, DELETE, INSERT, LEFT_TRUNCATED = 2, 3, 2, 1
#: Steps of a path: delete, keep, reroled to user or assistant, inserted user or assistant turn.
AUDIT = str.maketrans("uaUA", "RRII")


def _inserted(state: int) -> tuple[str, int]:
    """The only turn that can be inserted in a state, and the state after it."""
    return ("A", 3) if state == 2 else ("U", 2)


@cache
def edits(symbol: str) -> tuple[tuple[tuple[int, str, int], ...], ...]:
    """For each state, how a turn can be passed: cost, step and next state, in the order of the audit's letters."""
    role, fault = divmod(SYMBOLS.index(symbol), 4)
    found = []
    for state in STATES:
        ways = [(DELETE, "D", state)]
        if fault not in (BLANK, DUPLICATE):
            extra = LEFT_TRUNCATED if fault == TRUNCATED else 0
            if role < 3 and state in NEXT[ROLES[role]]:
                ways.append((extra, "K", NEXT[ROLES[role]][state]))
            ways += [(REROLE + extra, own, NEXT[own][state]) for own in "ua" if state in NEXT[own]]
        found.append(tuple(ways))
    return tuple(found)


@cache
def transition(symbol: str, power: int) -> tuple[tuple[int, ...], ...]:
    """Least costs from state to state over 2^``power`` turns with the same symbol, insertions before each included."""
    if power:
        half = transition(symbol, power - 1)
        return tuple(tuple(min(row[k] + half[k][end] for k in STATES) for end in STATES) for row in half)
    costs = [[NEVER] * 4 for _ in STATES]
    for start in STATES:
        state, paid = start, 0
        for _ in range(3):  # after two insertions the states repeat
            for cost, _, end in edits(symbol)[state]:
                costs[start][end] = min(costs[start][end], paid + cost)
            state, paid = _inserted(state)[1], paid + INSERT
    return tuple(map(tuple, costs))


def before_run(symbol: str, count: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs to the end from each state before ``count`` equal turns, given those after them."""
    power = 0
    while count:
        if count & 1:
            after = tuple(min(cost + rest for cost, rest in zip(row, after, strict=True)) for row in transition(symbol, power))
        count, power = count >> 1, power + 1
    return after


def unroll(symbol: str, count: int, state: int, after: tuple[int, ...], known: dict) -> tuple[str, int]:
    """The steps through a run from ``state`` on, and the state after it; ties go to the first letter of D, I, K, R."""
    least = min(after)
    key = count, state, tuple(cost - least for cost in after)
    if key in known:
        return known[key]
    if count > 1:
        half = count // 2
        first, middle = unroll(symbol, half, state, before_run(symbol, count - half, after), known)
        second, end = unroll(symbol, count - half, middle, after, known)
        known[key] = first + second, end
        return known[key]
    steps, before = "", before_run(symbol, 1, after)
    while True:
        ways = {step: end for cost, step, end in edits(symbol)[state] if cost + after[end] == before[state]}
        inserted, beyond = _inserted(state)
        if "D" not in ways and INSERT + before[beyond] == before[state]:
            steps, state = steps + inserted, beyond
            continue
        step = next(iter(ways))
        known[key] = steps + step, ways[step]
        return known[key]


def cheapest_path(symbols: str) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the steps that do so."""
    if not symbols:
        return 0, ""
    runs = [(found[1], len(found[0])) for found in re.finditer(r"(.)\1*", symbols)]
    after = [AT_END]
    for symbol, count in reversed(runs):
        after.append(before_run(symbol, count, after[-1]))
    cost, state, path = after.pop()[0], 0, []
    for symbol, count in runs:
        steps, state = unroll(symbol, count, state, after.pop(), {})
        path.append(steps)
    return cost, "".join(path) + {0: "", 1: "UA", 2: "A", 3: ""}[state]


def count_faults(symbols: str) -> tuple[int, int, int, int]:
    """Blank, duplicate and truncated turns, and neighbours whose roles can't follow one another."""
    roles = symbols.translate({ord(symbol): "suax"[place // 4] for place, symbol in enumerate(SYMBOLS)})
    sound = sum(len(re.findall(f"(?={pair})", roles)) for pair in ("su", "ua", "au"))
    return (*(sum(symbols.count(symbol) for symbol in SYMBOLS[fault::4]) for fault in (BLANK, DUPLICATE, TRUNCATED)),
            max(0, len(symbols) - 1) - sound)


def _ordered(turns: DataFrame, key: str) -> DataFrame:
    """Turns without nulls in ``role`` and ``text``, in the order of their ``place``, which has no gaps inside a partition."""
    role, text = (F.coalesce(F.col(name), F.lit(" ")) for name in ("role", "text"))
    order = [F.col("_key").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("_digest")]
    return (turns.select(F.col(key).alias("_key"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
            .withColumn("_digest", F.md5(F.concat("role", F.lit("\0"), "text").cast("binary")))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("place", F.monotonically_increasing_id()).checkpoint())


def _symbol(repeated: Column) -> Column:
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = (F.when(~F.col("text").rlike(WORD), BLANK).when(repeated, DUPLICATE)
             .when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(FINE))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return F.substring(F.lit(SYMBOLS), 4 * role + fault + 1, F.lit(1))


def _repairs(symbols: Column) -> Column:
    """Cost, path, audit and fault counts for each conversation's symbols."""

    @F.pandas_udf("cost long, path string, audit string, blank long, duplicate long, truncated long, illegal long")
    def repair(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for own in batch:
                cost, path = cheapest_path(own)
                rows.append((cost, path, path.translate(AUDIT), *count_faults(own)))
            yield pd.DataFrame(rows, columns=["cost", "path", "audit", "blank", "duplicate", "truncated", "illegal"])

    return repair(symbols)


def repair_conversations(turns: DataFrame, key: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and how it is mended, and the mended turns.

    The first table has one row for each conversation: ``key``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal``, ``cost`` and ``audit``, the initials of the cheapest edits (Delete,
    Insert, Keep, Rerole). The second has ``key``, ``place`` and ``part`` (which give the order), ``role`` and ``text``.

    Turns are taken in the order of ``turn``, nulls first, those with equal numbers by role and content. Null
    roles and texts count as a space, so null texts are blank. A null key is a conversation of its own; an empty table
    gives two empty ones. Other columns are left out.
    """
    ordered = _ordered(turns, key)
    # Places are unique, so finding a turn's first copy by its place needs no join on hot texts.
    firsts = ordered.groupBy("_key", "_digest").agg(F.min("place").alias("_first")).select("_first")
    marked = ordered.select("_key", "turn", "place", "role", "text").join(firsts, F.col("place") == F.col("_first"), "left")
    symbols = marked.select("_key", "place", _symbol(F.col("_first").isNull()).alias("symbol"))
    blocks = (symbols.groupBy("_key", F.shiftright("place", BLOCK_BITS).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("place", "symbol"))).alias("own"))
              .select("_key", F.get("own", F.lit(0))["place"].alias("start"),
                      F.array_join(F.transform("own", lambda turn: turn["symbol"]), "").alias("symbols")))
    whole = blocks.groupBy("_key").agg(F.array_sort(F.collect_list(F.struct("start", "symbols"))).alias("blocks"))
    mended = whole.select("_key", F.transform("blocks", lambda block: F.struct(
        block["start"].alias("start"), F.length(block["symbols"]).alias("turns"))).alias("blocks"), _repairs(
        F.array_join(F.transform("blocks", lambda block: block["symbols"]), "")).alias("found")).checkpoint()

    numbers = ordered.select("_key", "turn").distinct().groupBy("_key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    numbers = numbers.withColumnRenamed("_key", "_own")
    faults = (mended.join(numbers, F.col("_key").eqNullSafe(F.col("_own")))
              .select(F.col("_key").alias(key), "gaps", *[f"found.{name}" for name in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")]))
    return faults, _mended_turns(ordered, mended).withColumnRenamed("_key", key)


def _mended_turns(ordered: DataFrame, mended: DataFrame) -> DataFrame:
    """The turns of all conversations after their edits.

    The path is cut into one piece for each old turn, with what is inserted before it (and after the last one).
    Pieces and turns meet by place.
    """
    pieces = F.regexp_extract_all("found.path", F.lit("[UA]*[DKua](?:[UA]+$)?"), F.lit(0))
    offset = F.transform("blocks", lambda block, number: F.struct(block["start"].alias("start"), F.aggregate(
        F.slice("blocks", 1, number), F.lit(0), lambda sum, before: sum + before["turns"]).alias("skipped"), block["turns"].alias("turns")))
    steps = (mended.select(pieces.alias("pieces"), F.explode(offset).alias("block"))
             .select("block.start", F.posexplode(F.slice("pieces", F.col("block.skipped") + 1, F.col("block.turns"))))
             .select((F.col("start") + F.col("pos")).alias("_at"), F.split("col", "").alias("steps")))
    step = F.col("step")
    role = (F.when(step == "K", F.col("role")).when(F.lower(step) == "u", "user").otherwise("assistant"))
    return (ordered.select("_key", "place", "role", "text").join(steps, F.col("place") == F.col("_at"))
            .select("_key", "place", "role", "text", F.posexplode("steps").alias("part", "step")).where("step NOT IN ('D', '')")
            .select("_key", "place", "part", role.alias("role"), F.when(step.isin("U", "A"), "").otherwise(F.col("text")).alias("text")))
