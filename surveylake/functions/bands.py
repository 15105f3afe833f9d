"""Salary band label -> midpoint, by exact lookup in the band table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def band_lookup(bands: DataFrame) -> Column:
    """The band table as one ``map<band_label, midpoint>`` value, built on Spark by a scalar subquery."""
    pairs = bands.where(F.col("band_label").isNotNull()).groupBy("band_label").agg(F.min("midpoint").alias("midpoint"))
    return pairs.agg(F.map_from_entries(F.collect_list(F.struct("band_label", "midpoint")))).scalar()


def band_midpoint(answer: Column, lookup: Column) -> Column:
    """Midpoint of the band whose label equals the answer exactly; NULL for unknown or NULL."""
    return F.when(answer.isNotNull(), F.try_element_at(lookup, answer)).cast("int")
