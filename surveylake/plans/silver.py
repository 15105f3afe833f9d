"""The harmonisation job: raw submission rows -> bronze, column catalog, harmonised tables, summary.

The number of Spark jobs, the size of their plans and the driver's memory don't grow with the surveys:

1. validate the alias table; any problem stops the run before it writes;
2. land bronze: every wave's rows under positional columns ``c0..c(N-1)`` (N = the wave's header count; cells beyond it
   dropped, empty strings stored as NULL). Waves with equal header counts are written by one job, partitioned by wave,
   so that each wave's files have exactly its own columns;
3. store the column catalog (bronze column -> original header) and the columns of the harmonised tables;
4. harmonise all surveys in one job into one store, from the rows as they were landed (of waves landed earlier, from bronze);
5. store the run summary, then commit every table of the run at once.

In the harmonised store a question that the marts read has a column of its own name, so that marts read no others;
any other question is kept by its place in its survey's table (``q1``, ``q2``, ...). ``read_silver_table`` gives a
survey's table with its own column names. Its rows keep the order in which they were exported, wave by wave, so a reader of one
survey skips the others' row groups; a folder for each survey would need a sort of all rows and leave many small files. Because tables only become current at the commit, a run that stops part-way
leaves no partial table that reads as complete, and rerunning replaces every output.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.operators import checks as ck
from surveylake.operators import crosswalk as cw
from surveylake.operators.aliases import WAVE_COLUMN
from surveylake.operators.harmonize import cell_at
from surveylake.operators.marts import VIEW_COLUMNS
from surveylake.operators.model import SurveyModel
from surveylake.operators.sizing import broadcast_bounded, broadcast_measured
from surveylake.sources.tables import SurveyInputs
from surveylake.sources.warehouse import Warehouse

BRONZE = "bronze"
CATALOG = "column_catalog"
SILVER = "silver"
SILVER_COLUMNS = "silver_columns"
SILVER_SUMMARY = "silver_summary"
SILVER_SUMMARY_TEXT = "silver_summary_report"
LINEAGE = "submission_id bigint, source_file string, row_no bigint"
LINEAGE_NAMES = ("submission_id", "source_file", "row_no")
# Concurrent Spark jobs, one for each header count.
WRITE_THREADS = 8


class AliasProblems(ValueError):
    """The alias table is invalid; nothing was written."""


class RunStopped(RuntimeError):
    """Raised at a named step to stop a run part-way (used to exercise restarts)."""


def bronze_table(wave_id: int) -> str:
    return f"{BRONZE}/wave_id={wave_id}"


def silver_table(survey_id: int) -> str:
    return f"{SILVER}/survey_id={survey_id}"


@dataclass
class SilverResult:
    run_id: str
    tables: dict[str, str] = field(default_factory=dict)


# --- bronze ----------------------------------------------------------------------------------------

def rows_with_width(rows: DataFrame, widths: DataFrame, wave_bound: int) -> DataFrame:
    """Submission rows with the header count of their wave. They stay where they are, since cells take many times their stored size in a shuffle."""
    return rows.join(broadcast_bounded(widths, wave_bound), "wave_id")


@dataclass
class Landed:
    """The ``path`` of a bronze table, its rows per wave and the rows themselves with all ``cells``, stored until ``discard``."""

    path: str
    counts: DataFrame
    rows: DataFrame
    discard: Callable[[], None]


def land_bronze(model: SurveyModel, warehouse: Warehouse, run_id: str, submissions: DataFrame | None = None,
                waves: list[int] | None = None, table: str = BRONZE) -> Landed:
    """Write the given (or all) submission rows as bronze, one job for each header count of the given (or all) waves.

    Rows are first set down by header count as they are, so that no job reads the others' rows. No step shuffles or, up to
    ``OPEN_FILES`` waves or header counts in a task, sorts them.
    """
    widths = ck.header_widths(model.inputs.columns)
    rows = model.inputs.submissions if submissions is None else submissions
    if waves is not None:
        rows, widths = rows.where(F.col("wave_id").isin(waves)), widths.where(F.col("wave_id").isin(waves))
    rows = rows.select("wave_id", *LINEAGE_NAMES, "received_at", "cells")
    wave_rows = ck.rows_per_wave(rows).persist(StorageLevel.MEMORY_AND_DISK)
    staged = warehouse.write(rows_with_width(rows, widths, model.wave_bound), f"{table}_landing", run_id, partition_by=["width"])

    landed = (warehouse.spark.read.schema(f"wave_id bigint, {LINEAGE}, received_at timestamp, cells array<string>, width int")
              .parquet(staged))

    def write_width(width: int) -> str:
        cells = [F.nullif(F.try_element_at("cells", F.lit(i + 1)), F.lit("")).alias(f"c{i}") for i in range(width)]
        own = landed.where(F.col("width") == width)
        return warehouse.write(own.select("wave_id", *LINEAGE_NAMES, "received_at", *cells), table, run_id,
                               partition_by=["wave_id"], folder=f"columns={width}")

    counts = [row["width"] for row in widths.select("width").distinct().collect()]
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        list(pool.map(write_width, counts))

    def discard() -> None:
        warehouse.discard(staged)
        wave_rows.unpersist()

    return Landed(warehouse.path(table, run_id), wave_rows, landed, discard)


def bronze_schema(width: int) -> str:
    """How bronze is read: up to ``width`` cells; ``columns`` tells how many a wave has."""
    return "".join([f"{LINEAGE}, received_at timestamp, ", *(f"c{i} string, " for i in range(width)), "columns int, wave_id bigint"])


def read_bronze_wave(warehouse: Warehouse, wave_id: int) -> DataFrame:
    """A wave's bronze table with exactly its positional columns, also if it has no rows."""
    width = warehouse.read(CATALOG).where(F.col("wave_id") == wave_id).count()
    return (warehouse.read_parts(BRONZE, bronze_schema(width)).where(F.col("wave_id") == wave_id)
            .select("wave_id", *LINEAGE_NAMES, "received_at", *[f"c{i}" for i in range(width)]))


def bronze_rows(warehouse: Warehouse, pending: dict[str, str | None] | None = None) -> DataFrame:
    """Rows per wave of the bronze table (row-group counts; no data columns read)."""
    return warehouse.read_parts(BRONZE, bronze_schema(0), pending).groupBy("wave_id").agg(F.count(F.lit(1)).alias("rows"))


# --- the harmonised store ----------------------------------------------------------------------------

def store_columns(questions: int) -> list[str]:
    """The answer columns of the store: those of the marts' questions, then one for each place in a survey's table."""
    return [*VIEW_COLUMNS, *(f"q{ordinal}" for ordinal in range(1, questions + 1))]


def _slot(column_name: Column, ordinal: Column) -> Column:
    """The place of a question in ``store_columns``, from 0."""
    named = F.array_position(F.array(*[F.lit(name) for name in VIEW_COLUMNS.values()]), column_name)
    return F.when(named > 0, named - 1).otherwise(ordinal + (len(VIEW_COLUMNS) - 1)).cast("int")


def silver_columns(model: SurveyModel) -> DataFrame:
    """The harmonised schema with the store's ``slot`` of each column; the wave's label has none."""
    return model.schema.withColumn("slot", F.when(F.col("source") != "wave", _slot(F.col("column_name"), F.col("ordinal"))))


def write_columns(model: SurveyModel, warehouse: Warehouse, run_id: str) -> dict[str, str]:
    """Write the column catalog and the columns of the harmonised tables."""
    return {CATALOG: warehouse.write(ck.column_catalog(model.crosswalk), CATALOG, run_id),
            SILVER_COLUMNS: warehouse.write(silver_columns(model), SILVER_COLUMNS, run_id)}


def bronze_cells(bronze: DataFrame, width: int) -> DataFrame:
    """Bronze rows with their first ``width`` columns as ``cells``."""
    return bronze.select("wave_id", *LINEAGE_NAMES, F.array(*[f"c{i}" for i in range(width)]).cast("array<string>").alias("cells"))


def silver_frame(model: SurveyModel, rows: DataFrame) -> DataFrame:
    """Harmonised rows of the store, from landed rows with their ``cells``."""
    names = store_columns(model.schema.agg(F.max("ordinal")).first()[0] or 0)
    placed = F.map_from_entries(F.transform("plan", lambda p: F.struct(_slot(p["column_name"], p["ordinal"]), p["position"])))
    # Stored first: written into the function, a wave's map would be made again for every column.
    plans = model.plans.select("wave_id", "survey_id", "wave_label", placed.alias("placed")).checkpoint().select(
        "wave_id", "survey_id", "wave_label",
        F.transform(F.sequence(F.lit(0), F.lit(len(names) - 1)), lambda slot: F.try_element_at("placed", slot)).alias("at"))
    return rows.select("wave_id", *LINEAGE_NAMES, "cells").join(broadcast_measured(plans), "wave_id").select(
        "survey_id", "wave_id", "wave_label", *LINEAGE_NAMES,
        *[cell_at(F.col("cells"), F.get("at", F.lit(slot))).alias(name) for slot, name in enumerate(names)])


def read_store(warehouse: Warehouse, names: list[str], pending: dict[str, str] | None = None,
               table: str = SILVER, kind: str = "string") -> DataFrame:
    """The harmonised rows of all surveys with the given answer columns; ``table`` may be another one of this layout."""
    schema = f"wave_id bigint, wave_label string, {LINEAGE}, " + "".join(f"{name} {kind}, " for name in names) + "survey_id bigint"
    return warehouse.read_parts(table, schema, pending)


def read_silver_table(warehouse: Warehouse, survey_id: int, lineage: bool = False,
                      table: str = SILVER, kind: str = "string") -> DataFrame:
    """One survey's harmonised table under its own column names, with ``lineage`` also where each row comes from."""
    columns = sorted(warehouse.read(SILVER_COLUMNS).where(F.col("survey_id") == survey_id).collect(), key=lambda row: row["ordinal"])
    stored = store_columns(len(columns))
    named = [F.col("wave_label" if row["slot"] is None else stored[row["slot"]]).alias(row["column_name"]) for row in columns]
    rows = read_store(warehouse, stored, table=table, kind=kind).where(F.col("survey_id") == survey_id)
    return rows.select(*named, *(("survey_id", "wave_id", *LINEAGE_NAMES) if lineage else ()))


def answered_rows(warehouse: Warehouse, surveys: list[int] | None = None,
                  table: str = SILVER, kind: str = "string") -> DataFrame:
    """Harmonised rows with ``answers``: all columns of their survey in order, each with its answer."""
    columns = warehouse.read(SILVER_COLUMNS)
    names = store_columns(columns.agg(F.max("ordinal")).first()[0] or 0)
    rows = read_store(warehouse, names, table=table, kind=kind)
    if surveys is not None:
        rows, columns = rows.where(F.col("survey_id").isin(surveys)), columns.where(F.col("survey_id").isin(surveys))
    layouts = columns.groupBy("survey_id").agg(F.array_sort(F.collect_list(
        F.when(F.col("slot").isNotNull(), F.struct("ordinal", "column_name", "slot")))).alias("layout"))
    about = ["survey_id", "wave_id", "wave_label", *LINEAGE_NAMES]
    # The array is made below the join: written into the function, it would be made again for every column of a row.
    return rows.select(*about, F.array(*names).alias("stored")).join(broadcast_measured(layouts), "survey_id").select(
        *about, F.transform("layout", lambda column: F.struct(
            column["column_name"].alias("column_name"), F.get("stored", column["slot"]).alias("answer"))).alias("answers"))


def silver_long_answers(warehouse: Warehouse, surveys: list[int] | None = None) -> DataFrame:
    """The stored harmonised tables as long-form answers (one row per non-NULL answer)."""
    columns = warehouse.read(SILVER_COLUMNS)
    names = store_columns(columns.agg(F.max("ordinal")).first()[0] or 0)
    rows = read_store(warehouse, names)
    if surveys is not None:
        rows, columns = rows.where(F.col("survey_id").isin(surveys)), columns.where(F.col("survey_id").isin(surveys))
    about = ["survey_id", "wave_id", "wave_label", *LINEAGE_NAMES]
    given = rows.select(*about, F.posexplode(F.array(*names)).alias("slot", "answer")).where("answer IS NOT NULL")
    return (given.join(broadcast_measured(columns.select("survey_id", "slot", "column_name").where("slot IS NOT NULL")), ["survey_id", "slot"])
            .select(*about, "column_name", "answer"))


def silver_records(warehouse: Warehouse) -> DataFrame:
    """The stored harmonised tables as one row per exported row, its answers listed in column order."""
    return answered_rows(warehouse).select("survey_id", "wave_id", "wave_label",
                                            F.filter("answers", lambda a: a["answer"].isNotNull()).alias("answers"))


def silver_summary(model: SurveyModel, bronze_rows: DataFrame, surveys: list[int] | None = None) -> DataFrame:
    """Bronze rows and columns per declared wave; rows, columns and key counts per survey."""
    declared = model.declared
    if surveys is not None:
        declared = declared.where(F.col("survey_id").isin(surveys))
    widths = ck.header_widths(model.inputs.columns)
    bronze = (declared.select("survey_id", "wave_id").join(widths, "wave_id", "left")
              .join(bronze_rows, "wave_id", "left")
              .select(F.lit("bronze").alias("stage"), "survey_id", "wave_id",
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                      F.coalesce("width", F.lit(0)).cast("int").alias("columns"),
                      F.lit(None).cast("bigint").alias("complete_keys"),
                      F.lit(None).cast("bigint").alias("safe_keys")))
    per_survey_rows = bronze.groupBy("survey_id").agg(F.sum("rows").alias("rows"))
    ncols = model.schema.groupBy("survey_id").agg(F.count(F.lit(1)).cast("int").alias("columns"))
    funnel = cw.reconciliation_funnel(model.inputs.surveys, model.crosswalk, model.declared)
    silver = (per_survey_rows.join(ncols, "survey_id", "left").join(funnel, "survey_id", "left")
              .select(F.lit("silver").alias("stage"), "survey_id",
                      F.lit(None).cast("bigint").alias("wave_id"),
                      F.col("rows").cast("long").alias("rows"), "columns", "complete_keys", "safe_keys"))
    return bronze.unionByName(silver)


def summary_text(summary: DataFrame) -> DataFrame:
    """The run summary as lines of text, one per row."""
    return summary.select(F.format_string(
        "%s survey=%s wave=%s rows=%s columns=%s complete_keys=%s safe_keys=%s",
        "stage", "survey_id", F.coalesce(F.col("wave_id").cast("string"), F.lit("-")), "rows", "columns",
        F.coalesce(F.col("complete_keys").cast("string"), F.lit("-")),
        F.coalesce(F.col("safe_keys").cast("string"), F.lit("-"))).alias("value"))


def build_silver(inputs: SurveyInputs, warehouse: Warehouse, stop_at: str | None = None,
                 waves: list[int] | None = None, surveys: list[int] | None = None) -> SilverResult:
    """Run the harmonisation job; with ``waves`` and ``surveys`` only re-land and rebuild those.

    ``stop_at`` names a step (``bronze``, ``catalog``, ``silver``, ``summary``) after which the run raises ``RunStopped``
    without committing. A partial run raises ``CommitConflict`` if its surveys changed meanwhile.
    """
    model = SurveyModel(inputs, cache=True)
    try:
        since = warehouse.version()
        problems = model.alias_problems.limit(20).collect()
        if problems:
            raise AliasProblems(f"invalid aliases: {[r.asDict() for r in problems]}")
        run_id = warehouse.new_run()
        written: dict[str, str] = {}

        landed = land_bronze(model, warehouse, run_id, waves=waves)
        written.update({BRONZE: landed.path} if waves is None else {bronze_table(wave): landed.path for wave in waves})
        _maybe_stop(stop_at, "bronze")

        written.update(write_columns(model, warehouse, run_id))
        _maybe_stop(stop_at, "catalog")

        rows = landed.rows
        if surveys is not None:
            width = ck.header_widths(inputs.columns).agg(F.max("width")).first()[0] or 0
            own = model.declared.where(F.col("survey_id").isin(surveys)).select("wave_id").collect()
            bronze = warehouse.read_parts(BRONZE, bronze_schema(width), written)
            rows = bronze_cells(bronze.where(F.col("wave_id").isin([row["wave_id"] for row in own])), width)
        stored = warehouse.write(silver_frame(model, rows), SILVER, run_id)
        written.update({SILVER: stored} if surveys is None else {silver_table(survey): stored for survey in surveys})
        _maybe_stop(stop_at, "silver")

        summary = silver_summary(model, landed.counts if waves is None else bronze_rows(warehouse, written)).persist(
            StorageLevel.MEMORY_AND_DISK)
        written[SILVER_SUMMARY] = warehouse.write(summary.repartition(1), SILVER_SUMMARY, run_id)
        written[SILVER_SUMMARY_TEXT] = warehouse.write(
            summary_text(summary).repartition(1), SILVER_SUMMARY_TEXT, run_id, fmt="text")
        summary.unpersist()
        landed.discard()
        _maybe_stop(stop_at, "summary")

        # A partial run carries over the other surveys' summary rows, so nobody else may have changed those.
        warehouse.commit(run_id, written, None if waves is None else since, tuple(written))
        return SilverResult(run_id, written)
    finally:
        model.unpersist()


def _maybe_stop(stop_at: str | None, step: str) -> None:
    if stop_at == step:
        raise RunStopped(f"run stopped after step {step!r}")


def read_silver_summary(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(SILVER_SUMMARY)


def silver_rows_per_wave(warehouse: Warehouse) -> DataFrame:
    """Rows per wave of all current harmonised tables (reads only ``wave_id``)."""
    return read_store(warehouse, []).groupBy("wave_id").agg(F.count(F.lit(1)).alias("silver_rows"))


def silver_row_check(model: SurveyModel, warehouse: Warehouse) -> DataFrame:
    """Per declared wave: submission rows against rows of the stored harmonised table from that wave."""
    exported = ck.rows_per_wave(model.inputs.submissions).withColumnRenamed("rows", "export_rows")
    out = (model.declared.select("survey_id", "wave_id")
           .join(exported, "wave_id", "left").join(silver_rows_per_wave(warehouse), "wave_id", "left"))
    out = out.select("survey_id", "wave_id",
                     F.coalesce("export_rows", F.lit(0)).cast("long").alias("export_rows"),
                     F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"))
    return out.withColumn("matches", F.col("export_rows") == F.col("silver_rows"))


def wide_table_listing(warehouse: Warehouse) -> DataFrame:
    """Per stored harmonised table: survey, name, rows and harmonised columns (``survey_wave`` included)."""
    columns = warehouse.read(SILVER_COLUMNS).groupBy("survey_id").agg(F.count(F.lit(1)).cast("int").alias("columns"))
    rows = read_store(warehouse, []).groupBy("survey_id").agg(F.count(F.lit(1)).alias("rows"))
    return columns.join(rows, "survey_id", "left").select(
        "survey_id", F.concat(F.lit(f"{SILVER}/survey_id="), F.col("survey_id").cast("string")).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "columns")
