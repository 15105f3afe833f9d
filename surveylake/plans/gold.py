"""The mart job: harmonised tables -> the eight marts, a run summary and their commit.

The job reads the harmonised rows of all surveys from one store, in which the
questions of the marts have columns of their own, so the scan is column-pruned
however many surveys and questions there are.  One pass counts the answers of every
wave; the counts are stored and the marts add up from them.  Which surveys each mart covers is decided from
the harmonised schema (metadata), not from the data.  Every skip is recorded in
the summary; a mart that no survey can compute is stored empty with its schema.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.operators import marts as mt
from surveylake.operators.mart_counts import COUNT_SCHEMA, count_answers, mart_figures, marts_from_counts
from surveylake.operators.model import SurveyModel
from surveylake.plans.silver import RunStopped, read_store
from surveylake.sources.tables import SurveyInputs
from surveylake.sources.warehouse import Warehouse

GOLD = "gold"
COUNTS = "mart_counts"
GOLD_SUMMARY = "gold_summary"
GOLD_SUMMARY_TEXT = "gold_summary_report"
SUMMARY_SCHEMA = "survey_id bigint, mart string, status string, rows bigint, missing array<string>"
MART_THREADS = 4


def gold_table(mart: str) -> str:
    return f"{GOLD}/{mart}"


def silver_view(warehouse: Warehouse, surveys: list[int] | None = None, pending: dict[str, str] | None = None) -> DataFrame:
    """The stored harmonised rows of all (or the given) surveys with the columns that marts read."""
    rows = read_store(warehouse, list(mt.VIEW_COLUMNS), pending)
    return rows if surveys is None else rows.where(F.col("survey_id").isin(surveys))


def gold_summary(model: SurveyModel, mart_rows: DataFrame) -> DataFrame:
    """Per (survey with declared waves, mart): status, stored rows (0 when skipped), missing columns."""
    avail = mt.available_marts(model.schema)
    out = avail.join(mart_rows, ["survey_id", "mart"], "left")
    return out.select("survey_id", "mart", "status",
                      F.when(F.col("status") == "ready", F.coalesce("rows", F.lit(0)))
                      .otherwise(F.lit(0)).cast("long").alias("rows"),
                      "missing")


def summary_text(summary: DataFrame) -> DataFrame:
    return summary.select(F.format_string(
        "survey=%s mart=%s status=%s rows=%s missing=%s", "survey_id", "mart", "status", "rows",
        F.array_join("missing", "|")).alias("value"))


def build_gold(inputs: SurveyInputs, warehouse: Warehouse, stop_at: str | None = None,
               replace_surveys: list[int] | None = None, counted: bool = False) -> str:
    """Compute, store and commit all marts and the summary; return the run id.

    With ``replace_surveys`` only those surveys' rows are recomputed; every other
    survey's rows are carried over from the current marts, and ``CommitConflict`` is raised
    if those changed meanwhile.  With ``counted`` the stored answer counts are taken as they are.
    ``stop_at`` (``marts`` or ``summary``) stops the run after
    that step, before its commit.
    """
    model = SurveyModel(inputs, cache=True)
    try:
        since = warehouse.version()
        run_id = warehouse.new_run()
        written: dict[str, str] = {}
        if not counted:
            path = warehouse.write(count_answers(model, silver_view(warehouse, replace_surveys)), COUNTS, run_id)
            written.update({COUNTS: path} if replace_surveys is None else {f"{COUNTS}/survey_id={survey}": path for survey in replace_surveys})
        counts = warehouse.read_parts(COUNTS, COUNT_SCHEMA, written)
        if replace_surveys is not None:
            counts = counts.where(F.col("survey_id").isin(replace_surveys))
        marts = marts_from_counts(model, counts)
        if replace_surveys is not None:
            current = warehouse.current_paths(GOLD + "/")
            for name, df in list(marts.items()):
                table = gold_table(name)
                if table in current:
                    kept = (warehouse.spark.read.parquet(current[table])
                            .where(~F.col("survey_id").isin(replace_surveys)))
                    marts[name] = kept.unionByName(df)

        def write_mart(name: str):
            return gold_table(name), warehouse.write(marts[name], gold_table(name), run_id)

        with ThreadPoolExecutor(max_workers=MART_THREADS) as pool:
            written.update(dict(pool.map(write_mart, mt.MART_NAMES)))
        _stop(stop_at, "marts")

        spark = warehouse.spark
        counts = [spark.read.parquet(written[gold_table(n)]).groupBy("survey_id")
                  .agg(F.count(F.lit(1)).alias("rows")).withColumn("mart", F.lit(n))
                  for n in mt.MART_NAMES]
        mart_rows = counts[0]
        for c in counts[1:]:
            mart_rows = mart_rows.unionByName(c)
        summary = gold_summary(model, mart_rows).coalesce(1)
        written[GOLD_SUMMARY] = warehouse.write(summary, GOLD_SUMMARY, run_id)
        written[GOLD_SUMMARY_TEXT] = warehouse.write(
            summary_text(spark.read.parquet(written[GOLD_SUMMARY])).coalesce(1),
            GOLD_SUMMARY_TEXT, run_id, fmt="text")
        _stop(stop_at, "summary")
        warehouse.commit(run_id, written, None if replace_surveys is None else since, tuple(written))
        return run_id
    finally:
        model.unpersist()


def _stop(stop_at: str | None, step: str) -> None:
    if stop_at == step:
        raise RunStopped(f"run stopped at step {step!r}")


def read_gold_summary(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(GOLD_SUMMARY)


def read_mart(warehouse: Warehouse, mart: str) -> DataFrame:
    return warehouse.read(gold_table(mart))


def stored_figures(warehouse: Warehouse) -> DataFrame:
    """Every row of the eight stored marts in one form (``mart_figures``)."""
    return mart_figures({mart: read_mart(warehouse, mart) for mart in mt.MART_NAMES})
