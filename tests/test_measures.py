"""Medians, rates, shares, rounding order and ties on small made-up groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from surveylake.functions.numbers import rate_pct, share_pct
from surveylake.operators import measures as ms


def test_lower_median_and_mean(spark):
    df = spark.createDataFrame([("g", v) for v in (10, 20, 30, 40)] + [("h", None), ("h", None)],
                               "k string, v int")
    got = {r["k"]: (r["median"], r["mean"], r["n"]) for r in ms.median_summary(df, ["k"], "v").collect()}
    assert got == {"g": (20, 25.0, 4), "h": (None, None, 0)}


def test_median_counts_rows_when_asked(spark):
    df = spark.createDataFrame([("g", 5), ("g", None), ("g", 7)], "k string, v int")
    r = ms.median_summary(df, ["k"], "v", count_rows=True, with_mean=False).first()
    assert (r["median"], r["n"]) == (5, 3)


def test_sketch_median_on_exact_small_input(spark):
    df = spark.createDataFrame([("g", v) for v in (10, 20, 30, 40)], "k string, v int")
    assert ms.sketch_median_summary(df, ["k"], "v").first()["median"] == 20


def test_adoption_rate_flags(spark):
    df = spark.createDataFrame([("w", v) for v in ("1", "1.0", "0", "True", None, " 1 ", "yes")] +
                               [("z", None)], "w string, f string")
    got = {r["w"]: (r["selected"], r["answered"], r["pct"]) for r in ms.adoption_rate(df, ["w"], "f").collect()}
    assert got["w"] == (3.0, 6, 50.0)
    assert got["z"] == (None, 0, None)


def test_rounding_order_rate_vs_share(spark):
    df = spark.createDataFrame([(23, 80)], "a long, b long")
    r = df.select(rate_pct(F.col("a"), F.col("b")).alias("rate"), share_pct(F.col("a"), F.col("b")).alias("share")).first()
    assert (r["rate"], r["share"]) == (28.7, 28.8)


def test_share_of_zero_total_is_null(spark):
    df = spark.createDataFrame([(0, 0)], "a long, b long")
    assert df.select(share_pct(F.col("a"), F.col("b"))).first()[0] is None


def test_option_adoption_keeps_each_denominator(spark):
    df = spark.createDataFrame([("1", None), ("0", "1"), (None, "1")], "a string, b string").withColumn("s", F.lit(1))
    got = {r["technology"]: (r["selected"], r["answered"]) for r in
           ms.option_adoption(df, ["s"], [("alpha", "a"), ("beta", "b")]).collect()}
    assert got == {"alpha": (1.0, 2), "beta": (2.0, 2)}


def test_previous_wave_never_skips_back(spark):
    declared = spark.createDataFrame([(1, 1, 1), (1, 2, 2), (1, 3, 3)], "survey_id long, wave_id long, wave_order int")
    df = spark.createDataFrame([(1, 1, None, 10), (1, 3, None, 30), (1, 2, "x", 20)],
                               "survey_id long, wave_id long, k string, v int")
    got = {(r["wave_id"], r["k"]): r["prev"] for r in
           ms.previous_in_wave_order(df, declared, ["k"], "v", "prev").collect()}
    assert got == {(1, None): None, (3, None): None, (2, "x"): None}


def test_dense_rank_nulls_last(spark):
    df = spark.createDataFrame([(1, 5), (1, None), (1, 7), (1, 7)], "s long, m int")
    ranks = sorted((r["m"], r["r"]) for r in df.select("m", ms.dense_rank_desc("m", ["s"]).alias("r")).collect()
                   if r["m"] is not None)
    assert ranks == [(5, 2), (7, 1), (7, 1)]
    assert df.select("m", ms.dense_rank_desc("m", ["s"]).alias("r")).where("m is null").first()["r"] == 3
