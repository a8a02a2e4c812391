"""Sinks (BI CSV with a byte-order mark, current and versioned copies) and reusable label codes."""

from __future__ import annotations

import glob

import pytest
from lendscope.sources.sinks import write_current_and_versioned


def test_current_and_versioned_copies_hold_the_same_rows(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, v string")
    current, versioned = write_current_and_versioned(df, f"{scratch_dir}/t", "ETL_20240101_000000")
    a, b = spark.read.parquet(current), spark.read.parquet(versioned)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
