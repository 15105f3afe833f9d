"""Every job with reference SQL returns the same rows as DuckDB running that SQL over the same tables."""

from __future__ import annotations

import pytest

from surveylake import entrypoints as ep
from surveylake.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck_connection

# Jobs that store tables run the full harmonisation; they are checked on the smallest folder only.
HEAVY = {"build_silver", "silver_run_summary", "silver_row_check", "build_gold", "gold_run_summary",
         "resume_silver_after_stop", "resume_gold_after_stop", "crosswalk_review", "land_bronze",
         "refresh_one_wave", "publish_marts", "stream_silver", "build_respondents"}
NAMES = sorted(n for n in REFERENCE_SQL if hasattr(ep, n))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf0001, name):
    con = duck_connection(sf0001)
    got = getattr(ep, name)(spark, sf0001).collect()
    problem = diff(got, con.execute(REFERENCE_SQL[name]).fetchall())
    assert not problem, problem


@pytest.mark.parametrize("name", sorted(set(NAMES) - HEAVY))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    con = duck_connection(odd_dir)
    got = getattr(ep, name)(spark, odd_dir).collect()
    problem = diff(got, con.execute(REFERENCE_SQL[name]).fetchall())
    assert not problem, problem
