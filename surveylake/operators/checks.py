"""Data-quality checks over the raw rows, the band lookup, the flags and the marts.

Checks on submission rows pre-aggregate before any join: rows are first counted
per (wave, row width) or (wave, answer), and only those small counts meet the
metadata tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.functions.bands import band_lookup, band_midpoint
from surveylake.functions.numbers import is_number, share_pct
from surveylake.operators.marts import SALARY_BAND, TECHNOLOGIES, USES_LLM, WORK_MODEL, available_marts
from surveylake.operators.model import SurveyModel
from surveylake.operators.sizing import broadcast_bounded

FLAG_KEYS = (USES_LLM, *TECHNOLOGIES)


def header_widths(columns: DataFrame) -> DataFrame:
    """``wave_id, width``: the number of header cells of each wave."""
    return columns.groupBy("wave_id").agg(F.count(F.lit(1)).cast("int").alias("width"))


def rows_per_wave(submissions: DataFrame) -> DataFrame:
    """``wave_id, rows``: submission rows per wave, repeats included."""
    return submissions.groupBy("wave_id").agg(F.count(F.lit(1)).alias("rows"))


def ragged_rows(model: SurveyModel) -> DataFrame:
    """Per declared wave: header width, rows, rows shorter and rows longer than the header."""
    by_size = model.inputs.submissions.groupBy("wave_id", F.size("cells").alias("n_cells")).agg(
        F.count(F.lit(1)).alias("c"))
    widths = header_widths(model.inputs.columns)
    waves = model.declared.select("survey_id", "wave_id").join(widths, "wave_id", "left").select(
        "survey_id", "wave_id", F.coalesce("width", F.lit(0)).cast("int").alias("width"))
    joined = waves.join(by_size, "wave_id", "left")
    out = joined.groupBy("survey_id", "wave_id", "width").agg(
        F.sum("c").alias("rows"),
        F.sum(F.when(F.col("n_cells") < F.col("width"), F.col("c"))).alias("short_rows"),
        F.sum(F.when(F.col("n_cells") > F.col("width"), F.col("c"))).alias("long_rows"))
    return out.select("survey_id", "wave_id", "width",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("rows", "short_rows", "long_rows")])


def _band_surveys(model: SurveyModel) -> DataFrame:
    return model.safe.where(F.col("key") == SALARY_BAND).select("survey_id")


def salary_estimates(model: SurveyModel) -> DataFrame:
    """Per (survey, wave, band answer incl. NULL): rows and the exact-lookup midpoint."""
    v = model.view({"salary_band": SALARY_BAND}, _band_surveys(model))
    counts = v.groupBy("survey_id", "wave_id", F.col("salary_band").alias("answer")).agg(
        F.count(F.lit(1)).alias("n"))
    lookup = band_lookup(model.inputs.bands)
    return counts.select("survey_id", "wave_id", "answer",
                         band_midpoint(F.col("answer"), lookup).alias("midpoint"), "n")


def band_mapping_check(model: SurveyModel) -> DataFrame:
    """Per declared wave of surveys with a band question: rows, answered and mapped band answers."""
    est = salary_estimates(model)
    per_wave = est.groupBy("wave_id").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("answer").isNotNull(), F.col("n"))).alias("answered"),
        F.sum(F.when(F.col("midpoint").isNotNull(), F.col("n"))).alias("mapped"))
    waves = model.declared.join(_band_surveys(model), "survey_id", "left_semi").select(
        "survey_id", "wave_id")
    out = waves.join(per_wave, "wave_id", "left")
    return out.select("survey_id", "wave_id",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("rows", "answered", "mapped")])


def nonnumeric_flag_values(model: SurveyModel) -> DataFrame:
    """Answers of the flag questions that do not read as numbers, with their row counts."""
    wanted = {f"flag_{i}": k for i, k in enumerate(FLAG_KEYS)}
    surveys = model.safe.where(F.col("key").isin(list(FLAG_KEYS))).select("survey_id").distinct()
    v = model.view(wanted, surveys)
    pairs = F.array(*[F.struct(F.lit(k).alias("key"), F.col(c).alias("answer"))
                      for c, k in wanted.items()])
    long = v.select("survey_id", F.inline(pairs)).where(
        F.col("answer").isNotNull() & ~is_number(F.col("answer")))
    counts = long.groupBy("survey_id", "key", "answer").agg(F.count(F.lit(1)).alias("n"))
    safe_flags = model.safe.where(F.col("key").isin(list(FLAG_KEYS))).select("survey_id", "key")
    return counts.join(safe_flags, ["survey_id", "key"], "left_semi").select(
        "survey_id", "key", "answer", "n")


#: The marts with a row for each wave.
WAVE_MARTS = ("salary_by_seniority", "llm_adoption", "work_model_by_wave")


def waves_present(model: SurveyModel) -> DataFrame:
    """Per ready (survey, wave-keyed mart): declared waves with rows in the mart and those without.

    Any submission row puts its wave into the first two marts, and one with a work model answer into the
    third, so one scan that counts those answers per wave settles all of them.
    """
    answered = (model.view({"work_model": WORK_MODEL}).groupBy("survey_id", "wave_id")
                .agg(F.count("work_model").alias("work_models")))
    marts = F.array(*[F.lit(name) for name in WAVE_MARTS])
    held = F.when(F.col("work_models") > 0, marts).otherwise(F.array_remove(marts, "work_model_by_wave"))
    per_mart = (answered.select("survey_id", "wave_id", F.explode(held).alias("mart"))
                .groupBy("survey_id", "mart").agg(F.collect_set("wave_id").alias("ids")))
    ready = available_marts(model.schema).where(
        F.col("mart").isin(list(WAVE_MARTS)) & (F.col("status") == "ready")).select("survey_id", "mart")
    waves = model.declared.groupBy("survey_id").agg(
        F.collect_list(F.struct("wave_id", "wave_label")).alias("all_waves"))
    joined = ready.join(per_mart, ["survey_id", "mart"], "left").join(waves, "survey_id")
    ids = F.coalesce(F.col("ids"), F.array().cast("array<bigint>"))
    seen = F.filter("all_waves", lambda w: F.array_contains(ids, w["wave_id"]))
    unseen = F.filter("all_waves", lambda w: ~F.array_contains(ids, w["wave_id"]))
    return joined.select(
        "survey_id", "mart",
        F.array_sort(F.transform(seen, lambda w: w["wave_label"])).alias("waves_present"),
        F.array_sort(F.transform(unseen, lambda w: w["wave_label"])).alias("waves_missing"))


def gender_mart_total_check(gender_by_seniority: DataFrame, submissions: DataFrame,
                            declared: DataFrame, wave_bound: int) -> DataFrame:
    """Per survey covered by gender_by_seniority: the mart's total against the survey's rows."""
    totals = gender_by_seniority.groupBy("survey_id").agg(F.sum("n").cast("long").alias("mart_total"))
    waves = broadcast_bounded(declared.select("wave_id", "survey_id"), wave_bound)
    rows = rows_per_wave(submissions).join(waves, "wave_id").groupBy("survey_id").agg(
        F.sum("rows").cast("long").alias("silver_rows"))
    out = totals.join(rows, "survey_id", "left").select(
        "survey_id", "mart_total", F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"))
    return out.withColumn("matches", F.col("mart_total") == F.col("silver_rows"))


def column_catalog(crosswalk_like: DataFrame) -> DataFrame:
    """Lineage from each positional bronze column (``c<position>``) back to the exported header."""
    return crosswalk_like.select(
        "column_id", "survey_id", "wave_id", "wave_label", "position",
        F.concat(F.lit("c"), F.col("position").cast("string")).alias("bronze_column"),
        F.col("raw_header").alias("original_header"))


def late_rows_by_wave(model: SurveyModel) -> DataFrame:
    """Per declared wave: rows, rows received after the wave closed, and the latest arrival's delay.

    A wave still open (``closes_at`` NULL) has no late rows.  Rows are first
    aggregated per wave (a map-side combine), then joined to the small wave table.
    """
    waves = broadcast_bounded(model.declared.select("survey_id", "wave_id", "wave_label", "closes_at"),
                              model.wave_bound)
    joined = model.inputs.submissions.select("wave_id", "received_at").join(waves, "wave_id")
    late = F.col("closes_at").isNotNull() & (F.col("received_at") > F.col("closes_at"))
    delay_days = (F.unix_micros("received_at") - F.unix_micros("closes_at")) / F.lit(86_400_000_000.0)
    per_wave = joined.groupBy("wave_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, delay_days)).alias("max_days_late"))
    out = model.declared.select("survey_id", "wave_id", "wave_label").join(per_wave, "wave_id", "left")
    return out.select("survey_id", "wave_id", "wave_label",
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                      F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
                      share_pct(F.coalesce("late_rows", F.lit(0)), F.col("rows")).alias("pct_late"),
                      F.round("max_days_late", 2).alias("max_days_late"))


def duplicate_deliveries(model: SurveyModel) -> DataFrame:
    """Per declared wave: rows delivered, distinct submission ids, and extra copies (rows minus ids)."""
    per_id = model.inputs.submissions.groupBy("wave_id", "submission_id").agg(F.count(F.lit(1)).alias("c"))
    per_wave = per_id.groupBy("wave_id").agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("c") > 1).alias("repeated_ids"))
    out = model.declared.select("survey_id", "wave_id").join(per_wave, "wave_id", "left")
    cols = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "distinct_ids", "repeated_ids")]
    return out.select("survey_id", "wave_id", *cols).withColumn(
        "extra_copies", F.col("rows") - F.col("distinct_ids"))


def wave_answer_profile(model: SurveyModel) -> DataFrame:
    """Per survey, wave and harmonised column: rows, answered rows and the answered percentage.

    A question a wave skipped, or whose column moved, shows up as a wave with a
    far lower answered share than its other waves.  One aggregate per wave counts
    answered cells at every position (no row is multiplied); the harmonised
    positions then pick the counts.
    """
    width = header_widths(model.inputs.columns).agg(F.max("width")).first()[0] or 0
    cells = F.col("cells")
    per_wave = model.inputs.submissions.groupBy("wave_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(*[F.count_if(F.nullif(F.try_element_at(cells, F.lit(i + 1)), F.lit("")).isNotNull())
                  for i in range(width)]).alias("by_position"))
    answered = per_wave.select("wave_id", "rows", F.posexplode("by_position").alias("position", "answered"))
    grid = model.positions.select("survey_id", "wave_id", "wave_label", "column_name", "position")
    rows = per_wave.select("wave_id", "rows")
    out = (grid.join(rows, "wave_id", "left")
           .join(answered.drop("rows"), ["wave_id", "position"], "left"))
    rows_c = F.coalesce("rows", F.lit(0)).cast("long")
    answered_c = F.coalesce("answered", F.lit(0)).cast("long")
    return out.select("survey_id", "wave_id", "wave_label", "column_name", rows_c.alias("rows"),
                      answered_c.alias("answered"), share_pct(answered_c, rows_c).alias("pct_answered"))
