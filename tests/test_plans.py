"""Physical plans: no Python evaluation, pruned scans, broadcast metadata, one scan per multi-option mart."""

from __future__ import annotations

import contextlib
import io

from surveylake.operators import checks as ck
from surveylake.operators import marts as mt
from surveylake.operators.model import SurveyModel
from surveylake.operators.sizing import broadcast_measured
from surveylake.sources.tables import load_inputs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[1]


def _logical(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Analyzed Logical Plan ==")[0]


def test_mart_plan_stays_in_the_jvm_and_prunes_the_scan(spark, sf0001):
    model = SurveyModel(load_inputs(spark, sf0001))
    plan = _plan(mt.salary_by_seniority(model))
    assert "EvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    scans = [line for line in plan.splitlines() if "submissions.parquet" in line]
    assert scans and all("ReadSchema: struct<wave_id:bigint,cells:array<string>>" in s for s in scans)


def test_technology_adoption_scans_submissions_once(spark, sf0001):
    model = SurveyModel(load_inputs(spark, sf0001))
    plan = _plan(mt.technology_adoption(model))
    assert sum("submissions.parquet" in line and "FileScan" in line for line in plan.splitlines()) == 1


def test_waves_present_scans_submissions_once(spark, sf0001):
    plan = _plan(ck.waves_present(SurveyModel(load_inputs(spark, sf0001))))
    assert sum("submissions.parquet" in line and "FileScan" in line for line in plan.splitlines()) == 1


def test_only_small_tables_of_long_rows_are_broadcast(spark):
    table = spark.range(100).selectExpr("id", "repeat('x', 1000) AS long")
    assert "broadcast" in _logical(broadcast_measured(table)) and "broadcast" not in _logical(broadcast_measured(table, 50_000))
