"""Aggregates, shares, ranks and wave-to-wave changes used by the marts and reports.

Medians of salary estimates are exact lower medians computed from per-value
counts: rows are first counted per (group, value) -- a hash aggregate with a
map-side combine, so the shuffle carries at most one row per group and value --
and the median is then read off the ordered counts.  The value domain is the band
table's midpoints, whose size is checked, so each group's list of counts is small
whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylake.functions.numbers import flag_value, rate_pct, share_pct

# Relative accuracy for sketch-based medians: rank error at most n / 10,000.
SKETCH_ACCURACY = 10_000


def count_by(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Frequency table in long form; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _lower_median(entries: Column, n_valid: Column) -> Column:
    """Smallest value whose cumulative count reaches half of ``n_valid`` (entries sorted by value)."""
    with_cum = F.transform(entries, lambda x, i: F.struct(
        x["v"].alias("v"),
        F.aggregate(F.slice(entries, 1, i + 1), F.lit(0).cast("long"),
                    lambda acc, y: acc + y["c"]).alias("cum")))
    return F.get(F.filter(with_cum, lambda x: x["cum"] * 2 >= n_valid), 0)["v"]


def median_summary(df: DataFrame, keys: list[str], value: str, count_rows: bool = False,
                   with_mean: bool = True, rows: str | None = None) -> DataFrame:
    """Exact lower median, mean and count of ``value`` per group.

    ``n`` counts non-NULL values, or every row of the group when ``count_rows``.
    Median and mean are NULL for a group without values.  ``value`` must take few
    distinct values per group (here: band midpoints).  ``rows`` names a column that says
    how many rows each row of ``df`` stands for.
    """
    counts = df.groupBy(*keys, value).agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("c"))
    grouped = counts.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col(value).isNotNull(),
                                           F.struct(F.col(value).alias("v"), F.col("c").alias("c"))))
                     ).alias("entries"),
        F.sum(F.when(F.col(value).isNotNull(), F.col("c"))).alias("n_valid"),
        F.sum("c").alias("n_rows"),
        F.sum(F.col(value).cast("long") * F.col("c")).alias("total"))
    n_valid = F.coalesce(F.col("n_valid"), F.lit(0)).cast("long")
    cols = [*keys, _lower_median(F.col("entries"), n_valid).cast("int").alias("median")]
    if with_mean:
        cols.append(F.try_divide(F.col("total").cast("double"), n_valid.cast("double")).alias("mean"))
    cols.append((F.col("n_rows") if count_rows else n_valid).cast("long").alias("n"))
    return grouped.select(*cols)


def sketch_median_summary(df: DataFrame, keys: list[str], value: str, count_rows: bool = False,
                          with_mean: bool = True, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Like ``median_summary`` with a one-pass quantile sketch for the median (rank error <= n/accuracy)."""
    cols = [F.percentile_approx(value, 0.5, accuracy).cast("int").alias("median")]
    if with_mean:
        cols.append(F.avg(value).alias("mean"))
    cols.append((F.count(F.lit(1)) if count_rows else F.count(value)).cast("long").alias("n"))
    return df.groupBy(*keys).agg(*cols)


def adoption_rate(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Sum of numeric flag answers over those who answered, as a percentage (divide first)."""
    return df.groupBy(*keys).agg(
        F.sum(flag_value(F.col(flag))).alias("selected"),
        F.count(flag).alias("answered"),
    ).withColumn("pct", rate_pct(F.col("selected"), F.col("answered")))


def option_adoption(df: DataFrame, keys: list[str], options: list[tuple[str, str]],
                    label: str = "technology") -> DataFrame:
    """``adoption_rate`` for each option of a multi-select block in one aggregate, a row per option.

    ``options`` pairs an output label with the column holding that option's flag;
    each option keeps its own denominator.
    """
    aggs = []
    for i, (_, col) in enumerate(options):
        aggs += [F.sum(flag_value(F.col(col))).alias(f"s{i}"), F.count(col).alias(f"a{i}")]
    wide = df.groupBy(*keys).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias(label), F.col(f"s{i}").alias("selected"),
                              F.col(f"a{i}").alias("answered"))
                     for i, (name, _) in enumerate(options)])
    long = wide.select(*keys, F.inline(rows))
    return long.withColumn("pct", rate_pct(F.col("selected"), F.col("answered")))


def share_within(df: DataFrame, partition: list[str], n_col: str = "n", name: str = "pct") -> DataFrame:
    """Each row's percentage of its partition total (multiply first); run over aggregated rows only."""
    total = F.sum(n_col).over(Window.partitionBy(*partition))
    return df.withColumn(name, share_pct(F.col(n_col), total))


def ordinal_rank(col: Column, order: list[str]) -> Column:
    """Position of a label in a declared order (1-based); NULL for unlisted labels."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in order]), col), F.lit(0)).cast("int")


def previous_in_wave_order(df: DataFrame, declared: DataFrame, keys: list[str],
                           value: str, prev_name: str) -> DataFrame:
    """Attach the value of the same keys in the survey's previous declared wave (no skipping back).

    ``df`` has ``survey_id``, ``wave_id``, the ``keys`` (NULL matches NULL) and ``value``.
    """
    order = declared.select("wave_id", "survey_id", "wave_order")
    prev_wave = order.select("survey_id", F.col("wave_id").alias("prev_wave_id"),
                             (F.col("wave_order") + 1).alias("wave_order"))
    current = df.join(order.select("wave_id", "wave_order"), "wave_id").join(
        prev_wave, ["survey_id", "wave_order"], "left")
    before = df.select("survey_id", F.col("wave_id").alias("prev_wave_id"),
                       *[F.col(k).alias(f"_k_{k}") for k in keys], F.col(value).alias(prev_name))
    cond = [current["survey_id"] == before["survey_id"],
            current["prev_wave_id"] == before["prev_wave_id"]]
    cond += [current[k].eqNullSafe(before[f"_k_{k}"]) for k in keys]
    joined = current.join(before, cond, "left")
    return joined.select(*[current[c] for c in df.columns], before[prev_name])


def dense_rank_desc(order_col: str, partition: list[str]) -> Column:
    """Dense rank by a measure descending, NULL values sharing the rank after all others."""
    w = Window.partitionBy(*partition).orderBy(F.col(order_col).desc_nulls_last())
    return F.dense_rank().over(w).cast("int")


def marginal_total(df: DataFrame, keys: list[str], n_col: str = "n", name: str = "total") -> DataFrame:
    """Roll a frequency table up to fewer keys."""
    return df.groupBy(*keys).agg(F.sum(n_col).cast("long").alias(name))


def numbered(df: DataFrame, partition: list[str], order: list[Column], name: str = "ord") -> DataFrame:
    """Number each partition's rows from 1 in the given order, so the order survives later shuffles."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def ordinal_order(col: str, order: list[str]) -> list[Column]:
    """Sort keys for a declared category order: listed labels first in that order, others after by text."""
    return [F.coalesce(ordinal_rank(F.col(col), order), F.lit(len(order) + 1)).asc(), F.col(col).asc_nulls_last()]


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int, name: str = "ord") -> DataFrame:
    """The first ``k`` rows of each partition in the given order (ties broken by the order's later keys)."""
    return numbered(df, partition, order, name).where(F.col(name) <= k)
