"""Stored jobs: harmonisation, marts, catalog, restarts, refreshes and streams on the smallest tables."""

from __future__ import annotations

import os
import uuid

import pyarrow.parquet as pq
import pytest

from surveylake.operators.marts import MART_BUILDERS, MART_NAMES


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_backquoted_names_with_spaces(spark):
    # A made-up column whose name has a space; a double-quoted name would be a string literal.
    spark.createDataFrame([("1",), (None,)], "`a b` string").createOrReplaceTempView("spaced")
    assert spark.sql("SELECT * FROM spaced WHERE `a b` IS NOT NULL").count() == 1
