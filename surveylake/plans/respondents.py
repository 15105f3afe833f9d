"""The table that analysts work on: every respondent once, each answer in one spelling, and numbers as numbers.

It is stored like the harmonised tables, with an answer's text and number side by side, and leaves those tables as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.functions.bands import band_lookup, band_midpoint
from surveylake.functions.numbers import flag_value
from surveylake.operators.comparisons import answer_value_mapping
from surveylake.operators.marts import SALARY_BAND, VIEW_COLUMNS
from surveylake.operators.sizing import broadcast_bounded, broadcast_measured
from surveylake.plans.silver import (
    LINEAGE_NAMES, SILVER_COLUMNS, answered_rows, read_silver_table, read_store, silver_long_answers, store_columns)
from surveylake.sources.warehouse import Warehouse

RESPONDENTS = "respondents"
ANSWER = "struct<answer: string, value: double>"
# Ids take a few bytes each, so more of them can be sent to every task than of other small rows.
MAX_BROADCAST_IDS = 2_000_000


def one_row_each(rows: DataFrame, names: list[str]) -> DataFrame:
    """One row per ``submission_id`` with its answers as ``texts``; of differing copies, the first by file and row.

    Only rows whose id comes again are brought together.
    """
    about = ["source_file", "row_no", "survey_id", "wave_id", "wave_label"]
    again = rows.groupBy("submission_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("submission_id", F.lit(True).alias("again")).checkpoint()
    marked = rows.select("submission_id", *about, F.array(*names).alias("texts")).join(
        broadcast_bounded(again, again.count(), MAX_BROADCAST_IDS), "submission_id", "left")
    copied = F.col("again").isNotNull() | F.col("submission_id").isNull()
    copies = marked.where(copied).groupBy("submission_id").agg(F.min(F.struct(*about, "texts")).alias("first"))
    return marked.where(~copied).drop("again").unionByName(copies.select("submission_id", "first.*"))


def _bucket(slot: Column, answer: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(slot.cast("int"), answer), F.lit(buckets)).cast("int")


def spelling_tables(spellings: DataFrame, buckets: int) -> DataFrame:
    """``spellings`` (survey_id, slot, answer, suggested) as one array of ``buckets`` lists per survey, so that an answer is looked up in a short list."""
    lists = spellings.groupBy("survey_id", _bucket(F.col("slot"), F.col("answer"), buckets).alias("bucket")).agg(
        F.collect_list(F.struct("slot", "answer", "suggested")).alias("entries"))
    places = spellings.select("survey_id").distinct().select("survey_id", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    filled = places.join(lists, ["survey_id", "bucket"], "left").groupBy("survey_id").agg(F.array_sort(F.collect_list(F.struct("bucket", "entries"))).alias("all"))
    return filled.select("survey_id", F.transform("all", lambda place: place["entries"]).alias("spellings"))


def respondent_frame(warehouse: Warehouse, bands: DataFrame) -> DataFrame:
    """One row per ``submission_id`` of the stored harmonised tables; of differing copies, the first by file and row counts.

    Spellings that differ only in case or white space become the most frequent one. An answer's ``value`` is the midpoint of
    its salary band or the number that it reads as. Answers stay in their row all the way.
    """
    columns = warehouse.read(SILVER_COLUMNS)
    names = store_columns(columns.agg(F.max("ordinal")).first()[0] or 0)
    spellings = (answer_value_mapping(silver_long_answers(warehouse)).where("answer <> suggested")
                 .join(columns.select("survey_id", "column_name", "slot"), ["survey_id", "column_name"])
                 .select("survey_id", "slot", "answer", "suggested").checkpoint())
    buckets = spellings.groupBy("survey_id").count().agg(F.max("count")).first()[0] or 1
    band_slot = list(VIEW_COLUMNS.values()).index(SALARY_BAND)

    def respelt(text: Column, slot: Column) -> Column:
        entries = F.get("spellings", _bucket(slot, text, buckets))
        own = F.get(F.filter(entries, lambda entry: (entry["slot"] == slot) & (entry["answer"] == text)), F.lit(0))
        return F.when(text.isNotNull(), F.coalesce(own["suggested"], text))

    def with_value(text: Column, slot: Column) -> Column:
        value = F.when(slot == band_slot, band_midpoint(text, F.col("midpoints")).cast("double")).otherwise(flag_value(text))
        return F.when(text.isNotNull(), F.struct(text.alias("answer"), value.alias("value")))

    people = one_row_each(read_store(warehouse, names), names).join(broadcast_measured(spelling_tables(spellings, buckets)), "survey_id", "left")
    # In a step of its own: written into the columns, all answers of a row would be made again for each of them.
    answered = people.withColumn("midpoints", band_lookup(bands)).withColumn("answers", F.transform(F.transform("texts", respelt), with_value))
    return answered.select("survey_id", "wave_id", "wave_label", *LINEAGE_NAMES,
                           *[F.get("answers", F.lit(slot)).alias(name) for slot, name in enumerate(names)])


def build_respondents(warehouse: Warehouse, bands: DataFrame) -> None:
    """Store the respondents of all surveys, partitioned by survey, in place of those of earlier runs."""
    run = warehouse.new_run()
    warehouse.commit(run, {RESPONDENTS: warehouse.write(respondent_frame(warehouse, bands), RESPONDENTS, run, partition_by=["survey_id"])})


def read_respondents(warehouse: Warehouse, survey_id: int) -> DataFrame:
    """One survey's respondents under its own column names; each column has ``answer`` and ``value``."""
    return read_silver_table(warehouse, survey_id, lineage=True, table=RESPONDENTS, kind=ANSWER)


def respondent_answers(warehouse: Warehouse) -> DataFrame:
    """The stored respondents in long form: one row per answer."""
    return (answered_rows(warehouse, table=RESPONDENTS, kind=ANSWER)
            .select("survey_id", "wave_id", "wave_label", "submission_id", F.inline("answers"))
            .where("answer IS NOT NULL").select("survey_id", "wave_id", "wave_label", "submission_id", "column_name", "answer.*"))
