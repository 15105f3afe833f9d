"""Published responses and revised figures against plain versions over the same tables."""

from __future__ import annotations

from surveylake import entrypoints as ep
from surveylake.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck_connection

#: Each mart's label columns, respondents and value.
FIGURES = {
    "gender_by_seniority": ("[seniority, gender]", "n", "NULL"), "salary_by_seniority": ("[seniority]", "n", "median"),
    "llm_adoption": ("[]", "answered", "pct"), "technology_adoption": ("[technology]", "answered", "pct"),
    "region_by_seniority": ("[region, seniority]", "n", "NULL"), "salary_by_job": ("[job_title]", "n", "median"),
    "salary_by_education": ("[education]", "n", "median"), "work_model_by_wave": ("[work_model]", "n", "NULL")}
WITH_WAVES = {"salary_by_seniority", "llm_adoption", "work_model_by_wave"}


def _figures(con) -> dict:
    found = {}
    for mart, (labels, n, value) in FIGURES.items():
        wave = "wave_id" if mart in WITH_WAVES else "NULL"
        for survey, wave_id, names, count, figure in con.execute(
                f"SELECT survey_id, {wave}, {labels}, {n}, {value} FROM ({REFERENCE_SQL[mart]})").fetchall():
            found[survey, mart, wave_id, tuple(names)] = (count, figure)
    return found


def test_revisions_are_the_differences_of_two_builds(spark, sf0001):
    con = duck_connection(sf0001)
    now = _figures(con)
    con.execute(f"""CREATE OR REPLACE VIEW submissions AS SELECT s.* FROM read_parquet('{sf0001}/submissions.parquet') s
                    JOIN survey_waves w USING (wave_id) WHERE w.closes_at IS NULL OR s.received_at <= w.closes_at""")
    closing = _figures(con)
    expected = []
    for key, (n, value) in now.items():
        before = closing.get(key, (None, None))
        if n != before[0]:
            expected.append((*key, before[0], n, *(None if v is None else float(v) for v in (before[1], value))))
    found = ep.mart_revisions(spark, sf0001).collect()
    assert found and all(row["n"] >= (row["closing_n"] or 0) for row in found)
    problem = diff(found, expected)
    assert not problem, problem
