"""Comparisons of answers: between spellings, between waves, with pay, and with columns left unmatched.

All of them count answers first (a hash aggregate with a map-side combine), so later
steps handle distinct answers instead of submission rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylake.functions.bands import band_lookup, band_midpoint
from surveylake.operators import crosswalk as cw
from surveylake.operators import harmonize as hz
from surveylake.operators import marts as mt
from surveylake.operators.model import SurveyModel
from surveylake.operators.sizing import broadcast_measured

WOMAN, MAN = "Woman", "Man"


def answer_value_mapping(answers: DataFrame) -> DataFrame:
    """Answers to one column that differ only in case or white space, with their most frequent spelling."""
    per_wave = answers.groupBy("survey_id", "column_name", "answer", "wave_id", "wave_label").agg(
        F.count(F.lit(1)).alias("c"))
    counts = per_wave.groupBy("survey_id", "column_name", "answer").agg(
        F.sum("c").alias("n"), F.array_sort(F.collect_list("wave_label")).alias("waves"))
    folded = F.trim(F.regexp_replace(F.lower("answer"), r"(?U)\s+", " "))
    variants = Window.partitionBy("survey_id", "column_name", "folded")
    return (counts.withColumn("folded", folded)
            .withColumn("suggested", F.first("answer").over(variants.orderBy(F.desc("n"), "answer")))
            .withColumn("spellings", F.count(F.lit(1)).over(variants))
            .where("spellings > 1").select("survey_id", "column_name", "answer", "suggested", "n", "waves"))


def answer_shift(model: SurveyModel) -> DataFrame:
    """How far each column's answers moved from the previous declared wave: share moved and chi-square.

    Every count is dealt to its own wave and to the one after it, which lines up the two
    waves of each step without joining answers to answers.
    """
    order = Window.partitionBy("survey_id").orderBy("wave_order")
    steps = model.declared.select("wave_id", F.lag("wave_id").over(order).alias("prev_wave_id"),
                                  F.lead("wave_id").over(order).alias("next_wave_id"))
    counts = model.answers().groupBy("column_name", "wave_id", "answer").agg(F.count(F.lit(1)).alias("c"))
    none = F.lit(0).cast("long")
    dealt = counts.join(steps.select("wave_id", "next_wave_id"), "wave_id").select("column_name", "answer", F.inline(F.array(
        F.struct(F.col("wave_id").alias("wave_id"), F.col("c").alias("now"), none.alias("before")),
        F.struct(F.col("next_wave_id").alias("wave_id"), none.alias("now"), F.col("c").alias("before")))))
    pairs = dealt.where("wave_id IS NOT NULL").groupBy("column_name", "wave_id", "answer").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"))
    totals = pairs.groupBy("column_name", "wave_id").agg(F.sum("now").alias("n"), F.sum("before").alias("prev_n"))
    now, before, n, prev_n = (F.col(c).cast("double") for c in ("now", "before", "n", "prev_n"))
    moved = pairs.join(totals.where("n > 0 AND prev_n > 0"), ["column_name", "wave_id"]).groupBy("column_name", "wave_id").agg(
        (F.sum(F.abs(now / n - before / prev_n)) / 2).alias("shift"),
        F.sum(F.pow(now * prev_n - before * n, 2) / (n * prev_n * (now + before))).alias("chi_square"),
        (F.count(F.lit(1)) - 1).alias("df"))
    grid = model.positions.select("survey_id", "column_name", "wave_id").join(
        steps.where("prev_wave_id IS NOT NULL").select("wave_id", "prev_wave_id"), "wave_id")
    return (grid.join(totals, ["column_name", "wave_id"], "left").join(moved, ["column_name", "wave_id"], "left")
            .select("survey_id", "column_name", "wave_id", "prev_wave_id", F.coalesce("n", none).alias("n"),
                    F.coalesce("prev_n", none).alias("prev_n"), "shift",
                    F.when(F.col("df") > 0, F.col("chi_square")).alias("chi_square"), "df"))


def salary_drivers(model: SurveyModel) -> DataFrame:
    """Share of the variation in salary estimates that each column's answers explain, adjusted for their number."""
    asked = model.safe.where(F.col("key") == mt.SALARY_BAND).select("survey_id")
    plans = model.plans.join(asked, "survey_id", "left_semi").select(
        "survey_id", "wave_id",
        F.get(F.filter("plan", lambda p: p["column_name"] == mt.SALARY_BAND), 0)["position"].alias("band_position"),
        F.filter("plan", lambda p: p["column_name"] != mt.SALARY_BAND).alias("plan"))
    rows = model.inputs.submissions.select("wave_id", "cells").join(broadcast_measured(plans), "wave_id")
    band = hz.cell_at(F.col("cells"), F.col("band_position"))
    rows = rows.withColumn("estimate", band_midpoint(band, band_lookup(model.inputs.bands))).where("estimate IS NOT NULL")
    answers = rows.select("survey_id", "estimate", F.inline(F.transform("plan", lambda p: F.struct(
        p["column_name"].alias("column_name"), hz.cell_at(F.col("cells"), p["position"]).alias("answer")))))
    groups = answers.where("answer IS NOT NULL").groupBy("survey_id", "column_name", "answer").agg(
        F.count(F.lit(1)).alias("c"), F.avg("estimate").alias("mean"), F.var_pop("estimate").alias("variance"),
        F.min("estimate").alias("low"), F.max("estimate").alias("high"))
    sums = groups.groupBy("survey_id", "column_name").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("k"), F.sum(F.col("variance") * F.col("c")).alias("within"),
        (F.sum(F.col("c") * F.pow("mean", F.lit(2))) - F.pow(F.sum(F.col("c") * F.col("mean")), F.lit(2)) / F.sum("c"))
        .alias("between"), (F.min("low") < F.max("high")).alias("varies"))
    explained = 1 - (F.col("within") / (F.col("n") - F.col("k"))) / (
        (F.col("within") + F.col("between")) / (F.col("n") - 1))
    columns = (model.schema.where((F.col("source") != "wave") & (F.col("column_name") != mt.SALARY_BAND))
               .join(asked, "survey_id", "left_semi").select("survey_id", "column_name"))
    return columns.join(sums, ["survey_id", "column_name"], "left").select(
        "survey_id", "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("k", F.lit(0)).cast("long").alias("k"),
        F.when(F.col("varies") & (F.col("n") > F.col("k")), explained).alias("explained"))


def gender_pay_ratio(model: SurveyModel) -> DataFrame:
    """Women's mean salary estimate over men's per wave, overall and within the same seniority and role."""
    names = ("gender", "seniority", "job_title", "salary_band")
    keys = [mt.VIEW_COLUMNS[name] for name in names]
    surveys = (model.safe.where(F.col("key").isin(keys)).groupBy("survey_id").agg(F.count(F.lit(1)).alias("found"))
               .where(F.col("found") == len(keys)))
    view = model.view({name: mt.VIEW_COLUMNS[name] for name in names}, surveys)
    paid = view.withColumn("estimate", band_midpoint(F.col("salary_band"), band_lookup(model.inputs.bands))).where(
        F.col("gender").isin(WOMAN, MAN) & F.col("estimate").isNotNull()
        & F.col("seniority").isNotNull() & F.col("job_title").isNotNull())
    woman, man = F.col("gender") == WOMAN, F.col("gender") == MAN
    wave = ["survey_id", "wave_id", "wave_label"]
    cells = paid.groupBy(*wave, "seniority", "job_title").agg(
        F.count_if(woman).alias("w"), F.count_if(man).alias("m"),
        F.coalesce(F.sum(F.when(woman, F.col("estimate"))), F.lit(0)).alias("w_pay"),
        F.coalesce(F.sum(F.when(man, F.col("estimate"))), F.lit(0)).alias("m_pay"))
    both = (F.col("w") > 0) & (F.col("m") > 0)
    return cells.groupBy(*wave).agg(
        F.sum("w").alias("women"), F.sum("m").alias("men"),
        F.try_divide(F.try_divide(F.sum("w_pay"), F.sum("w")), F.try_divide(F.sum("m_pay"), F.sum("m"))).alias("ratio"),
        F.coalesce(F.sum(F.when(both, F.col("w"))), F.lit(0)).alias("matched_women"),
        F.try_divide(F.sum(F.when(both, F.col("w_pay"))).cast("double"),
                     F.sum(F.when(both, F.col("w") * F.col("m_pay") / F.col("m")))).alias("matched_ratio"))


def new_wave_impact(model: SurveyModel) -> DataFrame:
    """What merging each survey's last wave does to the questions that are safe without it."""
    last = model.declared.groupBy("survey_id").agg(F.max("wave_order").alias("last_order")).where("last_order > 1")
    waves = model.declared.join(last, "survey_id")
    earlier = waves.where("wave_order < last_order").drop("last_order")
    newest = waves.where("wave_order = last_order").select("survey_id", "wave_id")
    before = model.crosswalk.join(earlier.select("wave_id"), "wave_id", "left_semi")
    safe = cw.safe_questions(before, earlier)
    positions = before.join(safe, ["survey_id", "key"]).select(
        "wave_id", F.col("key_order").alias("ordinal"), F.col("key").alias("column_name"), "position")
    answers = (hz.long_answers(model.inputs.submissions, hz.wave_plans(positions, earlier))
               .groupBy("survey_id", F.col("column_name").alias("key")).agg(F.count(F.lit(1)).alias("answers")))
    found = (model.crosswalk.join(newest, ["survey_id", "wave_id"], "left_semi")
             .groupBy("survey_id", "key").agg(F.count(F.lit(1)).alias("new_columns")))
    marts = F.array_sort(F.array_compact(F.array(*[
        F.when(F.col("key").isin(*spec.required), F.lit(spec.name)) for spec in mt.MART_SPECS])))
    none = F.lit(0).cast("long")
    return (safe.join(newest, "survey_id").join(found, ["survey_id", "key"], "left")
            .join(answers, ["survey_id", "key"], "left")
            .withColumn("new_columns", F.coalesce("new_columns", none))
            .select("survey_id", "wave_id", "key", "new_columns",
                    F.when(F.col("new_columns") == 1, "kept").when(F.col("new_columns") == 0, "absent")
                    .otherwise("repeated").alias("status"),
                    F.coalesce("answers", none).alias("answers"), marts.alias("marts")))


def alias_candidates(model: SurveyModel) -> DataFrame:
    """Each question that one wave lacks against that wave's unmatched columns, by answers and by wording.

    Evidence for a person who keeps the alias table; nothing is changed by it.
    """
    open_keys = model.key_stats.where("NOT complete")
    gaps = (open_keys.where("n_declared >= 2 AND n_waves = n_declared - 1").select("survey_id", "key")
            .join(model.declared.select("survey_id", "wave_id"), "survey_id")
            .join(model.crosswalk, ["survey_id", "key", "wave_id"], "left_anti")
            .withColumnRenamed("wave_id", "missing_wave_id"))
    columns = model.crosswalk.join(open_keys, ["survey_id", "key"], "left_semi")
    plans = hz.wave_plans(columns.select("wave_id", F.col("position").alias("ordinal"),
                                         F.col("column_id").cast("string").alias("column_name"), "position"), model.declared)
    counts = (hz.long_answers(model.inputs.submissions, plans)
              .groupBy(F.col("column_name").cast("long").alias("column_id"), "answer").agg(F.count(F.lit(1)).alias("c"))
              .join(columns.select("column_id", "survey_id", "key", "wave_id"), "column_id"))

    def shares(answers: DataFrame, keys: list[str], name: str) -> DataFrame:
        per_answer = answers.groupBy(*keys, "answer").agg(F.sum("c").alias("c"))
        totals = per_answer.groupBy(*keys).agg(F.sum("c").alias("total"))
        return per_answer.join(totals, keys).select(*keys, "answer", (F.col("c") / F.col("total")).alias(name))

    asked = shares(counts, ["survey_id", "key"], "asked").join(gaps, ["survey_id", "key"])
    offered = shares(counts, ["wave_id", "column_id"], "offered").withColumnRenamed("wave_id", "missing_wave_id")
    match = (asked.join(offered, ["missing_wave_id", "answer"]).groupBy("survey_id", "key", "column_id")
             .agg(F.sum(F.least("asked", "offered")).alias("answer_match")))
    candidates = columns.select(F.col("wave_id").alias("missing_wave_id"), "column_id", "raw_header",
                                F.col("key").alias("other_key"))
    words, other = F.split("key", " "), F.split("other_key", " ")
    wording = F.when((F.col("key") == "") | (F.col("other_key") == ""), 0.0).otherwise(
        F.size(F.array_intersect(words, other)) / F.size(F.array_union(words, other)))
    return (gaps.join(candidates, "missing_wave_id").join(match, ["survey_id", "key", "column_id"], "left")
            .select("survey_id", "key", "missing_wave_id", "column_id", "raw_header",
                    F.least(F.coalesce("answer_match", F.lit(0.0)), F.lit(1.0)).alias("answer_match"),
                    wording.alias("word_match")))
