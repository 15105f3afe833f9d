"""Named jobs over a folder of survey tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds ``surveys.parquet``, ``survey_waves.parquet``, ``wave_columns.parquet``,
``submissions.parquet``, ``column_aliases.parquet`` and ``salary_bands.parquet``.
These are the functions a scheduler or notebook calls; each builds its plan from
the operators in ``surveylake.operators``. Jobs that store tables run at once and return what they
stored; all others return their plan unexecuted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.operators import analyses as an
from surveylake.operators import checks as ck
from surveylake.operators import comparisons as cp
from surveylake.operators import crosswalk as cw
from surveylake.operators import harmonize as hz
from surveylake.operators import mart_counts as mc
from surveylake.operators import marts as mt
from surveylake.operators import microdata as md
from surveylake.operators import table_book as tb
from surveylake.operators.associations import question_associations as associations_by_survey
from surveylake.operators.model import SurveyModel
from surveylake.operators.salary_model import salary_model as pay_effects
from surveylake.operators.weights import wave_weights as weights_by_wave
from surveylake.plans import catalog as cat
from surveylake.plans import gold as gd
from surveylake.plans import refresh as rf
from surveylake.plans import reports as rp
from surveylake.plans import respondents as rs
from surveylake.plans import review as rv
from surveylake.plans import silver as sv
from surveylake.plans.storage import layer_rows
from surveylake.session import shared_work_dir
from surveylake.sources.tables import load_inputs, metadata_fingerprint
from surveylake.sources.warehouse import Warehouse
from surveylake.streaming import jobs as st


# Built metadata per (application, header-table files): queries over the same tables in one
# session share the crosswalk, schema and wave plans instead of deriving them again.
_METADATA: dict[tuple, SurveyModel] = {}


def _model(spark: SparkSession, root: str) -> SurveyModel:
    """The survey model over fresh submissions, with cached metadata shared across queries.

    One model is kept, for the header-table files last read. A file that was added, removed or
    replaced since makes a new one. Each call swaps in a fresh read of the submissions.
    """
    inputs = load_inputs(spark, root)
    key = (spark.sparkContext.applicationId, metadata_fingerprint(inputs))
    model = _METADATA.get(key)
    if model is None:
        _METADATA.clear()
        model = _METADATA[key] = SurveyModel(inputs, cache=True)
    else:
        model.inputs = model.inputs.replace(submissions=inputs.submissions)
    return model


def fresh_warehouse(spark: SparkSession) -> Warehouse:
    """A new, empty warehouse below the session's shared work folder (``spark.checkpoint.dir``)."""
    return Warehouse(spark, f"{shared_work_dir(spark)}/surveylake-{Warehouse.new_run()}")


def _stored(spark: SparkSession, table: str, frame: DataFrame) -> DataFrame:
    """Store ``frame`` as ``table`` in a new warehouse and return it as stored."""
    wh = fresh_warehouse(spark)
    run = wh.new_run()
    wh.commit(run, {table: wh.write(frame, table, run)})
    return wh.read(table)


def _stored_mart(spark: SparkSession, root: str, mart: str) -> DataFrame:
    return _stored(spark, gd.gold_table(mart), mt.MART_BUILDERS[mart](_model(spark, root)))


# --- crosswalk -------------------------------------------------------------------------------

def parse_headers(spark: SparkSession, root: str) -> DataFrame:
    """Every header split into question code and label by its wave's dialect."""
    return cw.parse_headers(load_inputs(spark, root))


def normalize_header_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every header's label and matching key."""
    return cw.normalize_header_labels(load_inputs(spark, root))


def build_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Store every raw column with survey, wave, position, code and matching key."""
    return _stored(spark, "crosswalk", _model(spark, root).crosswalk)


def unparsed_headers(spark: SparkSession, root: str) -> DataFrame:
    """Headers that do not follow their wave's dialect."""
    return cw.unparsed_headers(load_inputs(spark, root))


def empty_header_keys(spark: SparkSession, root: str) -> DataFrame:
    """Columns whose matching key is empty."""
    return cw.empty_header_keys(_model(spark, root).crosswalk)


def wave_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per survey and key: waves and columns with it against the declared waves."""
    m = _model(spark, root)
    return cw.wave_coverage(m.crosswalk, m.declared)


def complete_columns(spark: SparkSession, root: str) -> DataFrame:
    """Crosswalk rows whose key occurs in every declared wave."""
    m = _model(spark, root)
    return cw.complete_columns(m.crosswalk, m.declared)


def ambiguous_questions(spark: SparkSession, root: str) -> DataFrame:
    """Complete keys with several columns in some wave, with every occurrence."""
    m = _model(spark, root)
    return cw.ambiguous_questions(m.crosswalk, m.declared)


def safe_questions(spark: SparkSession, root: str) -> DataFrame:
    """Each survey's automatically merged keys in output order."""
    return _model(spark, root).safe


def missing_waves(spark: SparkSession, root: str) -> DataFrame:
    """Partial keys with the waves that lack them."""
    m = _model(spark, root)
    return cw.missing_waves(m.crosswalk, m.declared)


def alias_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Keys present in all but one declared wave, for review."""
    m = _model(spark, root)
    return cw.alias_gap_audit(m.crosswalk, m.declared)


def reconciliation_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per survey: raw columns, keys, complete keys, safe keys."""
    m = _model(spark, root)
    return cw.reconciliation_funnel(m.inputs.surveys, m.crosswalk, m.declared)


def resolve_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Each alias target's column per declared wave, with a status."""
    return _model(spark, root).resolved


def alias_validation(spark: SparkSession, root: str) -> DataFrame:
    """Problems of the alias table (none means valid)."""
    return _model(spark, root).alias_problems


def silver_schema(spark: SparkSession, root: str) -> DataFrame:
    """Ordered harmonised output columns per survey."""
    return _model(spark, root).schema


# --- marts -----------------------------------------------------------------------------------

def available_marts(spark: SparkSession, root: str) -> DataFrame:
    """Which marts each survey can compute, and the missing columns."""
    return mt.available_marts(_model(spark, root).schema)


def gender_by_seniority(spark: SparkSession, root: str) -> DataFrame:
    return _stored_mart(spark, root, "gender_by_seniority")


def salary_by_seniority(spark: SparkSession, root: str) -> DataFrame:
    return _stored_mart(spark, root, "salary_by_seniority")


def llm_adoption(spark: SparkSession, root: str) -> DataFrame:
    return _stored_mart(spark, root, "llm_adoption")


def technology_adoption(spark: SparkSession, root: str) -> DataFrame:
    return _stored_mart(spark, root, "technology_adoption")


def region_by_seniority(spark: SparkSession, root: str) -> DataFrame:
    return _stored_mart(spark, root, "region_by_seniority")


def salary_by_job(spark: SparkSession, root: str) -> DataFrame:
    return _stored_mart(spark, root, "salary_by_job")


def salary_by_education(spark: SparkSession, root: str) -> DataFrame:
    return _stored_mart(spark, root, "salary_by_education")


def work_model_by_wave(spark: SparkSession, root: str) -> DataFrame:
    return _stored_mart(spark, root, "work_model_by_wave")


def approx_salary_by_seniority(spark: SparkSession, root: str) -> DataFrame:
    """salary_by_seniority with a sketch-based median (one-pass on very large waves)."""
    return mt.salary_by_seniority(_model(spark, root), sketch=True)


def approx_salary_by_job(spark: SparkSession, root: str) -> DataFrame:
    return mt.salary_by_job(_model(spark, root), sketch=True)


def approx_salary_by_education(spark: SparkSession, root: str) -> DataFrame:
    return mt.salary_by_education(_model(spark, root), sketch=True)


# --- checks on answers, bands and flags ---------------------------------------------------

def salary_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Band answers per wave with their exact-lookup midpoints and row counts."""
    return ck.salary_estimates(_model(spark, root))


def band_mapping_check(spark: SparkSession, root: str) -> DataFrame:
    """Per wave: rows, band answers and answers mapping to a known band."""
    return ck.band_mapping_check(_model(spark, root))


def nonnumeric_flag_values(spark: SparkSession, root: str) -> DataFrame:
    """Flag answers that do not read as numbers."""
    return ck.nonnumeric_flag_values(_model(spark, root))


def ragged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per wave: rows shorter or longer than the header."""
    return ck.ragged_rows(_model(spark, root))


def late_rows_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """Per wave: rows received after fieldwork closed and the longest delay in days."""
    return ck.late_rows_by_wave(_model(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per wave: rows, distinct submission ids and extra copies delivered."""
    return ck.duplicate_deliveries(_model(spark, root))


def wave_answer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per survey, wave and harmonised column: share of rows that answered it."""
    return ck.wave_answer_profile(_model(spark, root))


def waves_present(spark: SparkSession, root: str) -> DataFrame:
    """Declared waves present in and missing from each wave-keyed mart."""
    return ck.waves_present(_model(spark, root))


def gender_mart_total_check(spark: SparkSession, root: str) -> DataFrame:
    """gender_by_seniority totals against each survey's rows."""
    m = _model(spark, root)
    return ck.gender_mart_total_check(mt.gender_by_seniority(m), m.inputs.submissions, m.declared,
                                      m.wave_bound)


# --- analyses -------------------------------------------------------------------------------

def gender_share_by_wave(spark: SparkSession, root: str) -> DataFrame:
    return an.gender_share_by_wave(_model(spark, root))


def region_share(spark: SparkSession, root: str) -> DataFrame:
    return an.region_share(mt.region_by_seniority(_model(spark, root)))


def seniority_mix_by_region(spark: SparkSession, root: str) -> DataFrame:
    return an.seniority_mix_by_region(mt.region_by_seniority(_model(spark, root)))


def work_model_share(spark: SparkSession, root: str) -> DataFrame:
    return an.work_model_share(mt.work_model_by_wave(_model(spark, root)))


def salary_change_by_wave(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return an.salary_change_by_wave(mt.salary_by_seniority(m), m.declared)


def llm_adoption_change(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return an.llm_adoption_change(mt.llm_adoption(m), m.declared)


def work_model_change(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return an.work_model_change(an.work_model_share(mt.work_model_by_wave(m)), m.declared)


def job_frequency_vs_pay(spark: SparkSession, root: str) -> DataFrame:
    return an.job_frequency_vs_pay(mt.salary_by_job(_model(spark, root)))


def category_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every harmonised answer value with its count and the waves where it never occurs."""
    m = _model(spark, root)
    return hz.category_drift(m.answers(), m.declared)


def answer_value_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Answers that differ only in case or white space, as candidates for a recode table."""
    return cp.answer_value_mapping(_model(spark, root).answers())


def answer_shift(spark: SparkSession, root: str) -> DataFrame:
    """Per harmonised column and wave: how far the answers moved since the wave before."""
    return cp.answer_shift(_model(spark, root))


def salary_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Per harmonised column: the share of the variation in salary that its answers explain."""
    return cp.salary_drivers(_model(spark, root))


def gender_pay_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Women's pay over men's per wave, overall and for the same seniority and role."""
    return cp.gender_pay_ratio(_model(spark, root))


def new_wave_impact(spark: SparkSession, root: str) -> DataFrame:
    """The questions, answers and marts that merging each survey's newest wave would cost."""
    return cp.new_wave_impact(_model(spark, root))


def alias_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Columns that may ask a question which their wave seems to lack, with the evidence."""
    return cp.alias_candidates(_model(spark, root))


def wave_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights that give every wave its survey's mix of gender, seniority and home region."""
    return weights_by_wave(_model(spark, root))


def table_book(spark: SparkSession, root: str) -> DataFrame:
    """Every harmonised question by wave, gender, seniority and home region, with notable differences marked."""
    return tb.table_book(_model(spark, root))


def question_associations(spark: SparkSession, root: str) -> DataFrame:
    """How closely the answers to every pair of harmonised questions go together."""
    return associations_by_survey(_model(spark, root))


def salary_model(spark: SparkSession, root: str) -> DataFrame:
    """What wave, gender, seniority, region, role and education each add to pay when all the others are equal."""
    return pay_effects(_model(spark, root))


def public_microdata(spark: SparkSession, root: str) -> DataFrame:
    """Single responses that can be published: no ids, no rare answers, no rare combinations of traits."""
    return md.public_microdata(_model(spark, root))


def mart_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Figures of the marts that late rows changed, as at the close of fieldwork and now."""
    return mc.mart_revisions(_model(spark, root))


# --- stored layers: bronze, silver, gold, catalog -----------------------------------------

def land_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land every wave's rows as bronze; return rows and header columns per declared wave."""
    m = _model(spark, root)
    wh = fresh_warehouse(spark)
    run = wh.new_run()
    landed = sv.land_bronze(m, wh, run)
    landed.discard()
    wh.commit(run, {sv.BRONZE: landed.path})
    counts = sv.bronze_rows(wh)
    widths = ck.header_widths(m.inputs.columns)
    out = (m.declared.select("survey_id", "wave_id", "wave_label")
           .join(counts, "wave_id", "left").join(widths, "wave_id", "left"))
    return out.select("survey_id", "wave_id", "wave_label",
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                      F.coalesce("width", F.lit(0)).cast("int").alias("columns"))


def column_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Store the bronze-column lineage table and return it as stored."""
    return _stored(spark, sv.CATALOG, ck.column_catalog(_model(spark, root).crosswalk))


def _silver_run(spark: SparkSession, root: str) -> Warehouse:
    wh = fresh_warehouse(spark)
    sv.build_silver(load_inputs(spark, root), wh)
    return wh


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Run the harmonisation job; return the stored harmonised tables as long-form answers."""
    return sv.silver_long_answers(_silver_run(spark, root))


def build_respondents(spark: SparkSession, root: str) -> DataFrame:
    """Harmonise, then store every respondent once with cleaned answers; return the stored answers in long form."""
    wh = _silver_run(spark, root)
    rs.build_respondents(wh, load_inputs(spark, root).bands)
    return rs.respondent_answers(wh)


def silver_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run the harmonisation job; return its stored summary."""
    return sv.read_silver_summary(_silver_run(spark, root))


def harmonized_wide_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run the harmonisation job; list each survey's stored wide table with its rows and columns."""
    wh = _silver_run(spark, root)
    return sv.wide_table_listing(wh)


def silver_row_check(spark: SparkSession, root: str) -> DataFrame:
    """Per declared wave: exported rows against the rows of the stored harmonised table."""
    inputs = load_inputs(spark, root)
    wh = fresh_warehouse(spark)
    sv.build_silver(inputs, wh)
    return sv.silver_row_check(SurveyModel(inputs), wh)


def _gold_run(spark: SparkSession, root: str) -> tuple[Warehouse, SurveyModel]:
    inputs = load_inputs(spark, root)
    wh = fresh_warehouse(spark)
    sv.build_silver(inputs, wh)
    gd.build_gold(inputs, wh)
    return wh, SurveyModel(inputs)


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Run harmonisation and the mart job; return the stored run summary of the marts."""
    wh, _ = _gold_run(spark, root)
    return gd.read_gold_summary(wh)


def gold_run_summary(spark: SparkSession, root: str) -> DataFrame:
    wh, _ = _gold_run(spark, root)
    return gd.read_gold_summary(wh)


def crosswalk_review(spark: SparkSession, root: str) -> DataFrame:
    """Store the crosswalk and the gap audit for review; return per-survey counts."""
    inputs = load_inputs(spark, root)
    return rv.crosswalk_review(SurveyModel(inputs), fresh_warehouse(spark))


MART_DATABASE = "survey_marts"


def publish_marts(spark: SparkSession, root: str) -> DataFrame:
    """Build and register the marts in the ``survey_marts`` database; return rows per table."""
    wh, _ = _gold_run(spark, root)
    return cat.publish_marts(spark, wh, MART_DATABASE)


def list_marts(spark: SparkSession, root: str) -> DataFrame:
    wh, _ = _gold_run(spark, root)
    cat.publish_marts(spark, wh, MART_DATABASE)
    return cat.list_marts(spark, MART_DATABASE)


def describe_marts(spark: SparkSession, root: str) -> DataFrame:
    wh, _ = _gold_run(spark, root)
    cat.publish_marts(spark, wh, MART_DATABASE)
    return cat.describe_marts(spark, MART_DATABASE)


def run_validation_reports(spark: SparkSession, root: str) -> DataFrame:
    wh, _ = _gold_run(spark, root)
    cat.publish_marts(spark, wh, MART_DATABASE)
    return rp.run_validation_reports(spark, MART_DATABASE)


def _report_over_registered_mart(spark: SparkSession, root: str, report: str) -> DataFrame:
    """Compute the report's mart, store and register it in a database of its own, then run the SQL."""
    mart, _ = rp.REPORTS[report]
    m = _model(spark, root)
    wh = fresh_warehouse(spark)
    run = wh.new_run()
    table = gd.gold_table(mart)
    wh.commit(run, {table: wh.write(mt.MART_BUILDERS[mart](m), table, run)})
    database = f"reports_{run.replace('-', '_').lower()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{wh.root}/catalog/{database}.db'")
    cat.register_table(spark, database, mart, wh.current_paths(table)[table])
    return rp.run_report(spark, database, report)


def report_llm_trend(spark: SparkSession, root: str) -> DataFrame:
    return _report_over_registered_mart(spark, root, "report_llm_trend")


def report_gender_share(spark: SparkSession, root: str) -> DataFrame:
    return _report_over_registered_mart(spark, root, "report_gender_share")


def report_top_paid_jobs(spark: SparkSession, root: str) -> DataFrame:
    return _report_over_registered_mart(spark, root, "report_top_paid_jobs")


def report_salary_trend(spark: SparkSession, root: str) -> DataFrame:
    return _report_over_registered_mart(spark, root, "report_salary_trend")


def report_education_pay(spark: SparkSession, root: str) -> DataFrame:
    return _report_over_registered_mart(spark, root, "report_education_pay")


def report_region_totals(spark: SparkSession, root: str) -> DataFrame:
    return _report_over_registered_mart(spark, root, "report_region_totals")


def report_work_model(spark: SparkSession, root: str) -> DataFrame:
    return _report_over_registered_mart(spark, root, "report_work_model")


def report_technology_rank(spark: SparkSession, root: str) -> DataFrame:
    return _report_over_registered_mart(spark, root, "report_technology_rank")


def remove_replaced_data(spark: SparkSession, root: str, runs: int = 3) -> DataFrame:
    """Run all stored jobs several times, delete what was replaced but for one older version, and count what is stored."""
    inputs = load_inputs(spark, root)
    wh = fresh_warehouse(spark)
    for _ in range(runs):
        sv.build_silver(inputs, wh)
        gd.build_gold(inputs, wh)
    wh.discard_replaced(keep=1)
    return layer_rows(wh)


# --- restarts, refreshes and streams ---------------------------------------------------------

def resume_silver_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop the harmonisation job after its silver tables, rerun it, and return the final summary."""
    inputs = load_inputs(spark, root)
    wh = fresh_warehouse(spark)
    try:
        sv.build_silver(inputs, wh, stop_at="silver")
    except sv.RunStopped:
        pass
    sv.build_silver(inputs, wh)
    return sv.read_silver_summary(wh)


def resume_gold_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop the mart job after its marts are written, rerun it, and return the final summary."""
    inputs = load_inputs(spark, root)
    wh = fresh_warehouse(spark)
    sv.build_silver(inputs, wh)
    try:
        gd.build_gold(inputs, wh, stop_at="marts")
    except sv.RunStopped:
        pass
    gd.build_gold(inputs, wh)
    cat.publish_marts(spark, wh, MART_DATABASE)
    return gd.read_gold_summary(wh)


def refresh_one_wave(spark: SparkSession, root: str, wave_id: int | None = None) -> DataFrame:
    """Re-land one wave (default: the lowest wave id with rows) and rebuild only its survey.

    Returns the survey's long-form harmonised answers after the refresh.
    """
    inputs = load_inputs(spark, root)
    wh = fresh_warehouse(spark)
    sv.build_silver(inputs, wh)
    gd.build_gold(inputs, wh)
    return rf.refresh_wave(inputs, wh, wave_id)


def _streamed(spark: SparkSession, root: str, harmonise: bool) -> Warehouse:
    """Stream the submissions into a new warehouse; the second start finds nothing left to do."""
    m = _model(spark, root)
    wh = fresh_warehouse(spark)
    for _ in range(2):
        stream = st.submission_stream(spark, f"{root.rstrip('/')}/submissions*.parquet")
        st.start_landing_stream(m, stream, wh, f"{wh.root}/_checkpoints/landing", harmonise).awaitTermination()
    return wh


def stream_land_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land the submissions as a stream (restartable), then report what was landed per wave."""
    return st.landed_bronze_figures(_streamed(spark, root, harmonise=False))


def stream_silver(spark: SparkSession, root: str) -> DataFrame:
    """Keep the harmonised tables current from a submissions stream (restartable); return their long-form answers."""
    return sv.silver_long_answers(_streamed(spark, root, harmonise=True))


def stream_llm_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Maintain LLM adoption from a submissions stream (restartable); return the latest figures."""
    m = _model(spark, root)
    wh = fresh_warehouse(spark)
    sink, checkpoint = f"{wh.root}/stream/llm_adoption", f"{wh.root}/stream/_checkpoints/llm_adoption"
    for _ in range(2):
        q = st.start_llm_adoption_stream(
            m, st.submission_stream(spark, f"{root.rstrip('/')}/submissions*.parquet"), sink, checkpoint)
        q.awaitTermination()
    return st.latest_llm_adoption(spark, sink)
