"""What several operators share: the word definition, frequent items and table access."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than the six ASCII white-space characters.
#: ``bytes.split()`` splits UTF-8 text in the same way.
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``, on any storage that Spark reads."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(column, _UPPER, _UPPER.lower())


def sent_if_small(table: DataFrame, key: str, most_bytes: int = 16 << 20) -> DataFrame:
    """``table``, to be broadcast in a join if its keys and 32 bytes a row measure at most ``most_bytes``.

    Larger tables take part in an ordinary join, so the result is the same for any size.
    """
    size = table.agg(F.sum(F.coalesce(F.octet_length(key), F.lit(0)) + 32)).first()[0] or 0
    return F.broadcast(table) if size <= most_bytes else table


def spaced_words(documents: DataFrame, text: str, longest: int) -> DataFrame:
    """One row for each run of non-space characters of up to ``longest``, with one space in front."""
    return (documents.select(F.explode(F.split(F.col(text), " ")).alias("word"))
            .where(F.length("word").between(1, longest)).select(F.concat(F.lit(" "), "word").alias("word")))


def most_frequent(items: DataFrame, keep: int = 16_384, tracked: int = 65_536) -> list[str]:
    """The about ``keep`` most frequent values of a one-column string table.

    Every row counts. Each task keeps a frequent-items sketch of at most ``tracked`` values, and
    the sketches are merged in two steps, so no task or driver sees the values themselves.
    """
    name = items.columns[0]
    parts = (items.where(F.col(name).isNotNull())
             .groupBy(F.pmod(F.spark_partition_id(), F.lit(64)).alias("part"))
             .agg(F.expr(f"approx_top_k_accumulate(`{name}`, {tracked})").alias("sketch")))
    # Grouped by a constant, because sketches of no rows at all can't be merged.
    top = parts.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {keep})").alias("top")).first()
    return [row["item"] for row in top["top"]] if top else []
