"""Stored tables that are changed in place: existence on any file system, and merges that survive a stop."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendscope.sources.sinks import overwrite_partitions


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def read_if_stored(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The stored table with the given schema, or None when nothing is stored there yet.

    Any other failure to read is an error, never an empty table.
    """
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def replace_partitions(rows: DataFrame, store_path: str, partition_cols: Sequence[str]) -> None:
    """Replace the partitions that ``rows`` holds, by way of a complete staged copy.

    ``rows`` may be derived from the store itself.  A stop before the staged copy is
    complete leaves the store as it was.  After a stop during the replacement,
    ``finish_replacement`` completes it from the staged copy.  Once published, the copy is
    removed again.
    """
    spark = rows.sparkSession
    staged = f"{_staging(store_path)}/{time.time_ns():020d}"
    rows.write.parquet(staged)
    _publish(spark, staged, rows.schema, store_path, partition_cols)
    fs, folder = _file_system(spark, staged)
    fs.delete(folder, True)


def finish_replacement(spark: SparkSession, store_path: str, schema, partition_cols: Sequence[str]) -> None:
    """Complete a replacement that was stopped after its staged copy had been written.

    Call it before reading a store in order to change it.
    """
    if not path_exists(spark, _staging(store_path)):
        return
    fs, folder = _file_system(spark, _staging(store_path))
    for staged in sorted(status.getPath().toString() for status in fs.listStatus(folder)):
        if path_exists(spark, f"{staged}/_SUCCESS") and not path_exists(spark, f"{staged}/_PUBLISHED"):
            _publish(spark, staged, schema, store_path, partition_cols)


def _staging(store_path: str) -> str:
    return f"{store_path.rstrip('/')}_staging"


def _publish(spark: SparkSession, staged: str, schema, store_path: str, partition_cols: Sequence[str]) -> None:
    overwrite_partitions(spark.read.schema(schema).parquet(staged), store_path, partition_cols)
    fs, marker = _file_system(spark, f"{staged}/_PUBLISHED")
    fs.create(marker).close()
