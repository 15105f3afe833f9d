"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the budget by weight. A source whose share exceeds ``max_epochs`` times its
size is clamped there, and what it leaves is dealt again among the others by weight, until no share is
above its limit. A source's target is then met by whole repetitions of all its documents plus one more of
those whose seeded hash lies under a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylake.llm.text import WORD, sent_if_small

#: Cells of one histogram step; two steps find a threshold to one in 16 million.
CELLS = 4096


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """``sources`` (``size``, ``weight``) with ``target``: the sum of sizes shared by weight, under the caps.

    Each step sums over the sources on Spark and brings one row to the driver. The water level only
    rises, so a clamped source stays clamped, and the loop ends at the latest when all are.
    """
    limit = F.col("size") * F.lit(float(max_epochs))
    level = -1.0
    while True:
        clamped = limit <= F.lit(level) * F.col("weight")
        sums = sources.agg(F.sum("size").alias("budget"), F.sum(F.when(clamped, limit)).alias("held"),
                           F.sum(F.when(~clamped, F.col("weight"))).alias("open")).first()
        if not sums["open"]:
            break
        risen = (sums["budget"] - (sums["held"] or 0.0)) / sums["open"]
        if risen <= level * (1 + 1e-12):
            break
        level = risen
    return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))


def mix_sources(documents: DataFrame, weights: DataFrame, size: Column, max_epochs: float = 3.0, seed: int = 7,
                source: str = "source") -> DataFrame:
    """``document``, the whole row as a struct, with ``size``, ``source_size``, ``target`` and ``repeats``.

    ``repeats`` is how often the mix takes the row. ``weights`` gives every source's ``weight`` (null is a source of
    its own; sources without a weight are not taken). The choice depends only on the row's own values and the seed, so
    reruns agree and equal rows are taken alike. Empty documents have size 0. Columns of any name stay as they are
    inside ``document``.
    """
    sized = documents.select(F.struct(*documents.columns).alias("document"), F.col(source).alias("_own"),
                             size.alias("size"), _draw(documents, seed).alias("_draw"))
    narrow = sized.select(F.col("_own").alias("_source"), "size", "_draw").checkpoint()
    sizes = narrow.groupBy("_source").agg(F.sum("size").alias("size"))
    weighted = weights.select(F.col(source).alias("_source"), "weight")
    plan = water_fill(sizes.join(weighted, sizes["_source"].eqNullSafe(weighted["_source"]))
                      .select(sizes["_source"], "size", "weight").checkpoint(), max_epochs)
    plan = plan.select("_source", F.col("size").alias("source_size"), "target",
                       F.floor(F.col("target") / F.greatest("size", F.lit(1))).alias("_whole"),
                       (F.col("target") % F.greatest("size", F.lit(1))).alias("_rest"))
    plan = sent_if_small(_thresholds(narrow, plan).checkpoint(), "_source")
    repeats = F.coalesce(F.col("_whole") + (F.col("_draw") < F.col("_under")).cast("long"), F.lit(0))
    return (sized.join(plan, F.col("_own").eqNullSafe(F.col("_source")), "left")
            .select("document", "size", "source_size", "target", repeats.alias("repeats")))


def _draw(documents: DataFrame, seed: int) -> Column:
    """A number from 0 up to CELLS squared, drawn by hash from the row's values."""
    plain = [F.col(name) for name, kind in documents.dtypes if not kind.startswith("map")]
    return F.pmod(F.xxhash64(F.lit(seed), *plain), F.lit(CELLS * CELLS))


def _thresholds(narrow: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with ``_under``: rows drawn below it add up to about ``_rest``.

    A histogram of the draws finds the cell where a source's sum passes the rest, and a second one splits
    that cell. Rows are summed before they meet the plan, and meet it by source and cell, so that no task
    gets all rows of a large source.
    """
    rows = narrow.withColumns({"_cell": F.floor(F.col("_draw") / CELLS), "_part": F.col("_draw") % CELLS})
    sums = rows.groupBy("_source", "_cell").agg(F.sum("size").alias("words"))
    rest = plan.select(F.col("_source").alias("_key"), F.col("_rest").alias("_left"))
    coarse = _crossing(sums.join(rest, F.col("_source").eqNullSafe(F.col("_key"))).drop("_key"), "_cell", 1.0)
    inside = rows.join(coarse.select(F.col("_source").alias("_key"), F.col("_cell").alias("_at"), "_left"),
                       F.col("_source").eqNullSafe(F.col("_key")) & (F.col("_cell") == F.col("_at")))
    parts = inside.groupBy("_source", "_at", "_left", "_part").agg(F.sum("size").alias("words"))
    # The last step takes the part that crosses the rest if that comes nearer to it.
    fine = _crossing(parts, "_part", 0.5, "_at")
    under = fine.select(F.col("_source").alias("_key"), (F.col("_at") * CELLS + F.col("_part")).alias("_under"))
    return (plan.join(under, F.col("_source").eqNullSafe(F.col("_key")), "left")
            .withColumn("_under", F.coalesce("_under", F.lit(0))).drop("_key", "_rest"))


def _crossing(sums: DataFrame, cell: str, share: float, *keep: str) -> DataFrame:
    """Each source's first cell of which less than ``share`` fits into what is left, and what is left there.

    If all cells fit, it is the one after the last.
    """
    upto = F.sum("words").over(Window.partitionBy("_source").orderBy(cell))
    fits = upto - (1 - share) * F.col("words") <= F.col("_left")
    return (sums.withColumn("_fits", fits).groupBy("_source", "_left", *keep)
            .agg(F.coalesce(F.min(F.when(~F.col("_fits"), F.col(cell))), F.max(cell) + 1).alias(cell),
                 F.coalesce(F.sum(F.when(F.col("_fits"), F.col("words"))), F.lit(0)).alias("_taken"))
            .withColumn("_left", F.col("_left") - F.col("_taken")).drop("_taken"))
