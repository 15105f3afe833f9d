"""From raw submission rows to harmonised answers.

A submission row holds its cells in header order.  For every wave the crosswalk
and the aliases give the position of each output column (a *wave plan*, one
small row per wave).  Answers are then a single narrow projection of the
submissions joined to the wave plans: ``cells[position]``, with an empty string
read as NULL.  The join's small side is broadcast only when the number of waves
proves it small; otherwise it is a shuffle join that adaptive execution splits
where one wave holds many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.operators.aliases import FOUND
from surveylake.operators.sizing import broadcast_bounded, broadcast_measured


def cell_at(cells: Column, position: Column) -> Column:
    """Cell at a 0-based position; NULL when the position is NULL, the row is short or the cell is empty."""
    return F.nullif(F.try_element_at(cells, position + F.lit(1)), F.lit(""))


def planned_position(plan: Column, column_name: Column) -> Column:
    """The 0-based position of a column in a wave plan; NULL when the wave or the survey lacks it."""
    return F.get(F.filter(plan, lambda p: p["column_name"] == column_name), F.lit(0))["position"]


def column_positions(crosswalk: DataFrame, safe: DataFrame, resolved: DataFrame,
                     schema: DataFrame, declared: DataFrame) -> DataFrame:
    """Per (survey, declared wave, output column): the column's 0-based position, NULL when absent."""
    outputs = schema.where(F.col("source") != "wave").select("survey_id", "column_name", "ordinal", "source")
    grid = outputs.join(declared.select("survey_id", "wave_id", "wave_label"), "survey_id")
    safe_pos = (crosswalk.join(safe.select("survey_id", "key"), ["survey_id", "key"], "left_semi")
                .select("survey_id", "wave_id", F.col("key").alias("column_name"), "position"))
    alias_pos = (resolved.where(F.col("status") == FOUND)
                 .select("survey_id", "wave_id", F.col("target_column").alias("column_name"), "position"))
    located = safe_pos.unionByName(alias_pos)
    return grid.join(located, ["survey_id", "wave_id", "column_name"], "left").select(
        "survey_id", "wave_id", "wave_label", "column_name", "ordinal", "source",
        F.col("position").cast("int").alias("position"))


def wave_plans(positions: DataFrame, declared: DataFrame) -> DataFrame:
    """One row per declared wave: survey, label and the ordered (ordinal, column_name, position) list."""
    plans = positions.groupBy("wave_id").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "column_name", "position"))).alias("plan"))
    return (declared.select("wave_id", "survey_id", "wave_label")
            .join(plans, "wave_id", "left")
            .select("wave_id", "survey_id", "wave_label",
                    F.coalesce("plan", F.array().cast(
                        "array<struct<ordinal:int,column_name:string,position:int>>")).alias("plan")))


def long_answers(submissions: DataFrame, plans: DataFrame) -> DataFrame:
    """Harmonised answers in long form: one row per (submission row, output column) with an answer."""
    sub = submissions.select("submission_id", "wave_id", "source_file", "row_no", "cells")
    joined = sub.join(broadcast_measured(plans), "wave_id")
    pairs = F.transform("plan", lambda p: F.struct(
        p["column_name"].alias("column_name"), cell_at(F.col("cells"), p["position"]).alias("answer")))
    exploded = joined.select("survey_id", "wave_id", "wave_label", "submission_id", "source_file",
                             "row_no", F.inline(pairs))
    return exploded.where(F.col("answer").isNotNull())


def wave_position_table(positions: DataFrame, declared: DataFrame,
                        wanted: dict[str, str]) -> DataFrame:
    """One row per declared wave with one position column per wanted output column.

    ``wanted`` maps a result column name to a harmonised column name (for example
    ``{"salary_band": "monthly salary band"}``).  The result has ``pos_<name>``
    columns, NULL where the survey or wave lacks the column.
    """
    names = list(wanted.items())
    sel = positions.where(F.col("column_name").isin([c for _, c in names]))
    pivot = sel.groupBy("wave_id").agg(*[
        F.max(F.when(F.col("column_name") == F.lit(col), F.col("position"))).alias(f"pos_{out}")
        for out, col in names])
    return (declared.select("wave_id", "survey_id", "wave_label")
            .join(pivot, "wave_id", "left"))


def respondent_view(submissions: DataFrame, wave_positions: DataFrame, wanted: dict[str, str],
                    wave_bound: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per submission row with the wanted harmonised answers as named string columns.

    Only ``wave_id`` and ``cells`` (plus ``keep``) are read from the submissions;
    the small per-wave position table is joined in (broadcast when proven small),
    so the projection runs in one pass with no shuffle of the large side.
    """
    sub = submissions.select("wave_id", "cells", *keep)
    joined = sub.join(broadcast_bounded(wave_positions, wave_bound), "wave_id")
    return joined.select("survey_id", "wave_id", "wave_label", *keep,
                         *[cell_at(F.col("cells"), F.col(f"pos_{out}")).alias(out) for out in wanted])


def category_drift(answers: DataFrame, declared: DataFrame) -> DataFrame:
    """Per (survey, column, answer): rows over all waves and the declared waves lacking it."""
    # Count per wave first (hash aggregate with map-side combine), then gather the
    # few waves of each answer; a survey has a handful of waves, so the lists are small.
    per_wave = answers.groupBy("survey_id", "column_name", "answer", "wave_id").agg(F.count(F.lit(1)).alias("c"))
    counts = per_wave.groupBy("survey_id", "column_name", "answer").agg(
        F.sum("c").alias("n"), F.collect_list("wave_id").alias("ids"))
    waves = declared.groupBy("survey_id").agg(
        F.collect_list(F.struct("wave_id", "wave_label")).alias("all_waves"))
    joined = counts.join(waves, "survey_id")
    seen = F.filter("all_waves", lambda w: F.array_contains(F.col("ids"), w["wave_id"]))
    unseen = F.filter("all_waves", lambda w: ~F.array_contains(F.col("ids"), w["wave_id"]))
    return joined.select(
        "survey_id", "column_name", "answer", F.col("n").cast("long").alias("n"),
        F.array_sort(F.transform(seen, lambda w: w["wave_label"])).alias("waves_present"),
        F.array_sort(F.transform(unseen, lambda w: w["wave_label"])).alias("waves_missing"))
