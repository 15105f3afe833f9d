"""Manual column aliases and the harmonised schema.

An alias names an output column (``target_column``, e.g. ``work_model``) and, for
each wave, the exact raw header of the column that answers it.  Aliases cover the
questions whose label drifted so much between waves that their keys differ.
Headers are compared exactly: case, inner and outer spaces and Unicode all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "found"
UNKNOWN_HEADER = "unknown_header"
NO_ALIAS = "no_alias"
CONFLICT = "conflict"
FOREIGN_WAVE = "foreign_wave"
COLLIDES_WITH_KEY = "collides_with_key"

WAVE_COLUMN = "survey_wave"


def _alias_groups(aliases: DataFrame) -> DataFrame:
    return aliases.groupBy("survey_id", "target_column", "wave_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("raw_header").alias("raw_header"))


def _header_positions(columns: DataFrame) -> DataFrame:
    """Smallest position of each exact header in each wave."""
    return columns.groupBy("wave_id", "raw_header").agg(
        F.min("position").cast("int").alias("position"))


def resolve_aliases(aliases: DataFrame, columns: DataFrame, declared: DataFrame) -> DataFrame:
    """Per (survey, target, declared wave): the aliased header's position and a status.

    ``found`` -- one alias row and an equal header; ``unknown_header`` -- one alias
    row, no equal header; ``no_alias`` -- no row for the wave (the target is NULL
    there); ``conflict`` -- two or more rows.
    """
    targets = aliases.select("survey_id", "target_column").distinct()
    grid = targets.join(declared.select("survey_id", "wave_id", "wave_label"), "survey_id")
    groups = _alias_groups(aliases)
    located = (grid.join(groups, ["survey_id", "target_column", "wave_id"], "left")
               .join(_header_positions(columns), ["wave_id", "raw_header"], "left"))
    single = F.col("n_rows") == 1
    status = (F.when(F.col("n_rows").isNull(), F.lit(NO_ALIAS))
              .when(F.col("n_rows") > 1, F.lit(CONFLICT))
              .when(F.col("position").isNotNull(), F.lit(FOUND))
              .otherwise(F.lit(UNKNOWN_HEADER)))
    return located.select(
        "survey_id", "target_column", "wave_id", "wave_label",
        F.when(single, F.col("raw_header")).alias("raw_header"),
        F.when(single, F.col("position")).cast("int").alias("position"),
        status.alias("status"))


def alias_validation(aliases: DataFrame, columns: DataFrame, declared: DataFrame,
                     safe: DataFrame) -> DataFrame:
    """One row per problem of the alias table; no rows means the aliases are valid."""
    waves = declared.select("survey_id", "wave_id")
    own = aliases.join(waves, ["survey_id", "wave_id"], "left_semi")
    foreign = (aliases.join(waves, ["survey_id", "wave_id"], "left_anti")
               .groupBy("survey_id", "target_column", "wave_id")
               .agg(F.count(F.lit(1)).alias("n_rows"))
               .withColumn("problem", F.lit(FOREIGN_WAVE)))
    headers = columns.select("wave_id", "raw_header").distinct()
    unknown = (own.join(headers, ["wave_id", "raw_header"], "left_anti")
               .groupBy("survey_id", "target_column", "wave_id")
               .agg(F.count(F.lit(1)).alias("n_rows"))
               .withColumn("problem", F.lit(UNKNOWN_HEADER)))
    conflict = (aliases.groupBy("survey_id", "target_column", "wave_id")
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("n_rows") > 1)
                .withColumn("problem", F.lit(CONFLICT)))
    collide = (aliases.join(safe.select("survey_id", F.col("key").alias("target_column")),
                            ["survey_id", "target_column"], "left_semi")
               .groupBy("survey_id", "target_column")
               .agg(F.count(F.lit(1)).alias("n_rows"))
               .select("survey_id", "target_column", F.lit(None).cast("bigint").alias("wave_id"),
                       "n_rows", F.lit(COLLIDES_WITH_KEY).alias("problem")))
    cols = ["survey_id", "target_column", "wave_id", "problem", "n_rows"]
    return (unknown.select(*cols).unionByName(conflict.select(*cols))
            .unionByName(foreign.select(*cols)).unionByName(collide.select(*cols))
            .select("survey_id", "target_column", "wave_id", "problem",
                    F.col("n_rows").cast("long").alias("n_rows")))


def silver_schema(safe: DataFrame, aliases: DataFrame, declared: DataFrame) -> DataFrame:
    """Ordered output columns per survey: safe keys, alias targets (by text), then ``survey_wave``."""
    surveys = declared.select("survey_id").distinct()
    safe_cols = safe.select("survey_id", F.col("key").alias("column_name"),
                            F.lit(1).alias("group"), F.col("key_order").alias("sub"),
                            F.lit("safe").alias("source"))
    alias_cols = (aliases.join(surveys, "survey_id", "left_semi")
                  .select("survey_id", F.col("target_column").alias("column_name")).distinct()
                  .select("survey_id", "column_name", F.lit(2).alias("group"),
                          F.lit(None).cast("int").alias("sub"), F.lit("alias").alias("source")))
    wave_col = surveys.select("survey_id", F.lit(WAVE_COLUMN).alias("column_name"),
                              F.lit(3).alias("group"), F.lit(None).cast("int").alias("sub"),
                              F.lit("wave").alias("source"))
    allcols = safe_cols.unionByName(alias_cols).unionByName(wave_col)
    order = Window.partitionBy("survey_id").orderBy("group", "sub", "column_name")
    return allcols.select("survey_id", "column_name",
                          F.row_number().over(order).cast("int").alias("ordinal"), "source")
