"""The schema crosswalk: which columns of a survey's waves ask the same question.

Every operator here is a DataFrame job over the header tables (``wave_columns``
and ``survey_waves``), so it runs distributed however many surveys, waves and
headers there are.  Keys are only ever compared within one survey.

Vocabulary (per survey, over its *declared* waves, i.e. its ``survey_waves`` rows):

* **complete** key -- every declared wave has at least one column with it;
* **ambiguous** key -- complete, but some wave has two or more columns with it;
* **safe** key -- not empty and exactly one column in every declared wave; safe
  keys are merged automatically into the harmonised table;
* **partial** key -- present in some but not all declared waves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylake.functions.headers import header_parsed, normalize_label, parse_header
from surveylake.operators.sizing import broadcast_bounded
from surveylake.sources.tables import SurveyInputs


def declared_waves(waves: DataFrame) -> DataFrame:
    """Each survey's declared waves with ``wave_order`` (by opens_at, then wave_id) and ``n_declared``."""
    by_open = Window.partitionBy("survey_id").orderBy("opens_at", "wave_id")
    per_survey = Window.partitionBy("survey_id")
    return waves.select(
        "survey_id", "wave_id", "wave_label", "header_dialect", "opens_at", "closes_at",
        F.row_number().over(by_open).cast("int").alias("wave_order"),
        F.count(F.lit(1)).over(per_survey).cast("int").alias("n_declared"),
    )


def _headers_with_waves(inputs: SurveyInputs) -> DataFrame:
    waves = broadcast_bounded(
        inputs.waves.select("wave_id", "survey_id", "wave_label", "header_dialect"),
        inputs.count_of("waves"))
    return inputs.columns.select("column_id", "wave_id", "position", "raw_header").join(waves, "wave_id")


def parse_headers(inputs: SurveyInputs) -> DataFrame:
    """Every header split into code and label by its wave's dialect."""
    parsed = _headers_with_waves(inputs).select(
        "column_id", "wave_id", F.col("position").cast("int").alias("position"), "raw_header",
        parse_header(F.col("raw_header"), F.col("header_dialect")).alias("p"))
    return parsed.select("column_id", "wave_id", "position", "raw_header",
                         F.col("p.code").alias("code"), F.col("p.label").alias("label"))


def normalize_header_labels(inputs: SurveyInputs) -> DataFrame:
    """Every header's parsed label and matching key."""
    return parse_headers(inputs).select("column_id", "label", normalize_label(F.col("label")).alias("key"))


def build_crosswalk(inputs: SurveyInputs) -> DataFrame:
    """One row per raw column: survey, wave (label and order), position, header, code and key."""
    waves = broadcast_bounded(
        declared_waves(inputs.waves).select("wave_id", "survey_id", "wave_label", "wave_order",
                                            "header_dialect"),
        inputs.count_of("waves"))
    parsed = (inputs.columns.select("column_id", "wave_id", "position", "raw_header")
              .join(waves, "wave_id")
              .select("column_id", "survey_id", "wave_id", "wave_label", "wave_order",
                      F.col("position").cast("int").alias("position"), "raw_header",
                      parse_header(F.col("raw_header"), F.col("header_dialect")).alias("p")))
    # The key is computed in a projection of its own (NFKD goes through reflect).
    return parsed.select("column_id", "survey_id", "wave_id", "wave_label", "wave_order",
                         "position", "raw_header", F.col("p.code").alias("code"),
                         normalize_label(F.col("p.label")).alias("key"))


def unparsed_headers(inputs: SurveyInputs) -> DataFrame:
    """Headers that do not follow their wave's dialect, with the key of the whole header."""
    rows = _headers_with_waves(inputs).where(
        ~header_parsed(F.col("raw_header"), F.col("header_dialect")))
    return rows.select("survey_id", "wave_id", "wave_label", "column_id",
                       F.col("position").cast("int").alias("position"), "raw_header",
                       normalize_label(F.col("raw_header")).alias("key"))


def empty_header_keys(crosswalk: DataFrame) -> DataFrame:
    """Columns whose matching key is empty and so can never name an output column."""
    return crosswalk.where(F.col("key") == "").select(
        "survey_id", "wave_id", "column_id", "position", "raw_header")


def survey_wave_counts(declared: DataFrame) -> DataFrame:
    """``survey_id, n_declared`` for every survey with declared waves."""
    return declared.groupBy("survey_id").agg(F.count(F.lit(1)).cast("int").alias("n_declared"))


def key_wave_counts(crosswalk: DataFrame) -> DataFrame:
    """Columns per (survey, key, wave)."""
    return crosswalk.groupBy("survey_id", "key", "wave_id").agg(
        F.count(F.lit(1)).alias("n_in_wave"))


def key_stats(crosswalk: DataFrame, declared: DataFrame) -> DataFrame:
    """Per (survey, key): waves with it, its columns, the most in one wave, and the class flags."""
    per_key = key_wave_counts(crosswalk).groupBy("survey_id", "key").agg(
        F.count(F.lit(1)).cast("int").alias("n_waves"),
        F.sum("n_in_wave").cast("long").alias("n_columns"),
        F.max("n_in_wave").alias("max_in_wave"))
    stats = per_key.join(survey_wave_counts(declared), "survey_id")
    complete = F.col("n_waves") == F.col("n_declared")
    return stats.select(
        "survey_id", "key", "n_waves", "n_columns", "n_declared",
        complete.alias("complete"),
        (complete & (F.col("max_in_wave") > 1)).alias("ambiguous"),
        (complete & (F.col("max_in_wave") == 1) & (F.col("key") != "")).alias("safe"))


def wave_coverage(crosswalk: DataFrame, declared: DataFrame) -> DataFrame:
    """Per (survey, key): declared waves with the key, its columns, the survey's waves, completeness."""
    return key_stats(crosswalk, declared).select(
        "survey_id", "key", "n_waves", "n_columns", "n_declared", "complete")


def complete_columns(crosswalk: DataFrame, declared: DataFrame) -> DataFrame:
    """Crosswalk rows whose key occurs in every declared wave of the survey."""
    complete = key_stats(crosswalk, declared).where("complete").select("survey_id", "key")
    return crosswalk.join(complete, ["survey_id", "key"], "left_semi").select(
        "survey_id", "wave_id", "column_id", "position", "key")


def ambiguous_questions(crosswalk: DataFrame, declared: DataFrame) -> DataFrame:
    """Complete keys with two or more columns in some wave: every wave's occurrences."""
    ambiguous = key_stats(crosswalk, declared).where("ambiguous").select("survey_id", "key")
    rows = crosswalk.join(ambiguous, ["survey_id", "key"], "left_semi")
    return rows.groupBy("survey_id", "key", "wave_id", "wave_label").agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        F.sort_array(F.collect_list("position")).alias("positions"),
    ).select("survey_id", "key", "wave_id", "wave_label", "n_columns", "positions")


def safe_questions(crosswalk: DataFrame, declared: DataFrame) -> DataFrame:
    """Each survey's safe keys with ``key_order`` by first appearance in its first wave."""
    safe = key_stats(crosswalk, declared).where("safe").select("survey_id", "key")
    first_wave = crosswalk.where(F.col("wave_order") == 1).join(safe, ["survey_id", "key"], "left_semi")
    order = Window.partitionBy("survey_id").orderBy("position", "column_id")
    return first_wave.select("survey_id", "key",
                             F.row_number().over(order).cast("int").alias("key_order"))


def _survey_wave_lists(declared: DataFrame) -> DataFrame:
    return declared.groupBy("survey_id").agg(
        F.collect_list(F.struct("wave_id", "wave_label", "wave_order")).alias("all_waves"))


def missing_waves(crosswalk: DataFrame, declared: DataFrame) -> DataFrame:
    """Keys in some but not all declared waves, with the labels of the waves lacking them."""
    present = crosswalk.groupBy("survey_id", "key").agg(
        F.collect_set("wave_id").alias("present_ids"))
    joined = present.join(_survey_wave_lists(declared), "survey_id")
    missing = F.filter("all_waves", lambda w: ~F.array_contains(F.col("present_ids"), w["wave_id"]))
    out = joined.select("survey_id", "key",
                        F.array_sort(F.transform(missing, lambda w: w["wave_label"])).alias("waves_missing"))
    out = out.select("survey_id", "key", "waves_missing",
                     F.size("waves_missing").cast("int").alias("n_missing"))
    return out.where(F.col("n_missing") > 0)


def alias_gap_audit(crosswalk: DataFrame, declared: DataFrame) -> DataFrame:
    """Keys present in all but one declared wave (N >= 2), for review as alias candidates.

    Rows whose missing wave is the survey's first come first; then by the key's
    first column.  The audit ignores aliases and never changes any mapping.
    """
    per_key = crosswalk.groupBy("survey_id", "key").agg(
        F.collect_set("wave_id").alias("present_ids"),
        F.array_sort(F.collect_list(F.struct("wave_order", "position", "column_id",
                                             "wave_label", "raw_header"))).alias("cols"))
    joined = per_key.join(_survey_wave_lists(declared), "survey_id").where(
        (F.size("all_waves") >= 2) & (F.size("present_ids") == F.size("all_waves") - 1))
    absent = F.get(F.filter("all_waves", lambda w: ~F.array_contains(F.col("present_ids"), w["wave_id"])), 0)
    here = F.filter("all_waves", lambda w: F.array_contains(F.col("present_ids"), w["wave_id"]))
    rows = joined.select(
        "survey_id", "key",
        F.array_sort(F.transform(here, lambda w: w["wave_label"])).alias("waves_present"),
        absent["wave_label"].alias("missing_wave"),
        F.transform("cols", lambda c: F.struct(c["wave_label"].alias("wave_label"),
                                               c["raw_header"].alias("raw_header"))).alias("columns"),
        (absent["wave_order"] == 1).alias("first_missing"),
        F.get(F.col("cols"), 0).alias("first_col"))
    rank = Window.partitionBy("survey_id").orderBy(
        F.col("first_missing").desc(), F.col("first_col.wave_order"), F.col("first_col.position"),
        F.col("first_col.column_id"))
    return rows.select("survey_id", "key", "waves_present", "missing_wave", "columns",
                       F.row_number().over(rank).cast("int").alias("priority_rank"))


def reconciliation_funnel(surveys: DataFrame, crosswalk: DataFrame, declared: DataFrame) -> DataFrame:
    """Per survey: raw columns -> distinct keys -> complete keys -> safe keys (zeros without waves)."""
    stats = key_stats(crosswalk, declared).groupBy("survey_id").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if("complete").alias("complete_keys"),
        F.count_if("safe").alias("safe_keys"))
    raw = crosswalk.groupBy("survey_id").agg(F.count(F.lit(1)).alias("raw_columns"))
    out = surveys.select("survey_id").join(raw, "survey_id", "left").join(stats, "survey_id", "left")
    return out.select("survey_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ("raw_columns", "keys", "complete_keys", "safe_keys")])


def crosswalk_counts(surveys: DataFrame, crosswalk: DataFrame, declared: DataFrame,
                     gap_audit: DataFrame | None = None) -> DataFrame:
    """Funnel counts plus ambiguous keys and partial keys (rows of the gap audit) per survey."""
    funnel = reconciliation_funnel(surveys, crosswalk, declared)
    amb = key_stats(crosswalk, declared).where("ambiguous").groupBy("survey_id").agg(
        F.count(F.lit(1)).alias("n_ambiguous"))
    audit = gap_audit if gap_audit is not None else alias_gap_audit(crosswalk, declared)
    partial = audit.groupBy("survey_id").agg(F.count(F.lit(1)).alias("n_partial"))
    out = funnel.join(amb, "survey_id", "left").join(partial, "survey_id", "left")
    return out.select(
        "survey_id",
        F.col("raw_columns").alias("n_columns"), F.col("keys").alias("n_keys"),
        F.col("complete_keys").alias("n_complete"), F.col("safe_keys").alias("n_safe"),
        F.coalesce("n_ambiguous", F.lit(0)).cast("long").alias("n_ambiguous"),
        F.coalesce("n_partial", F.lit(0)).cast("long").alias("n_partial"))
