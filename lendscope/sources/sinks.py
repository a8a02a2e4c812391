"""Sinks: versioned tables, partition overwrite, error areas, JSON and BI exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOM = "﻿"


def write_json_summary(summary: DataFrame, path: str) -> None:
    """Write a small summary table (a handful of rows) as one JSON file."""
    summary.coalesce(1).write.mode("overwrite").json(path)


def write_current_and_versioned(df: DataFrame, base_path: str, batch_id: str) -> tuple[str, str]:
    """Write the table as the current copy and as an immutable copy for ``batch_id``.

    Returns (current path, versioned path).  The versioned copy is written
    first and the current copy is rewritten from it, so both hold the same rows.
    """
    versioned = f"{base_path.rstrip('/')}/versions/batch_id={batch_id}"
    current = f"{base_path.rstrip('/')}/current"
    df.write.mode("overwrite").parquet(versioned)
    df.sparkSession.read.parquet(versioned).write.mode("overwrite").parquet(current)
    return current, versioned


def clustered(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    The rebalance hint lets adaptive execution cut the clustered data into
    tasks of the advisory size: a large partition value is split over several
    tasks and small ones are packed together, so each output partition gets a
    few right-sized files instead of one file per task per value.
    """
    return df.hint("rebalance", *partition_cols)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (clustered(df, partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def bi_formatted(df: DataFrame, places: int = 4) -> DataFrame:
    """Dates as yyyy-MM-dd text, floating values rounded half-to-even, decimals unchanged."""
    out = []
    for f in df.schema.fields:
        kind = f.dataType.simpleString()
        col = F.col(f.name)
        if kind in ("double", "float"):
            out.append(F.bround(col, places).alias(f.name))
        elif kind == "date":
            out.append(F.date_format(col, "yyyy-MM-dd").alias(f.name))
        elif kind.startswith("timestamp"):
            out.append(F.date_format(col, "yyyy-MM-dd HH:mm:ss").alias(f.name))
        else:
            out.append(col)
    return df.select(*out)


def write_bom_csv(df: DataFrame, path: str) -> None:
    """Write a reporting table as one UTF-8 CSV file whose first bytes are a byte-order mark.

    Spark's CSV writer has no byte-order-mark option, so the mark is put in
    front of the first header name.  Meant for report-sized tables.
    """
    first = df.columns[0]
    renamed = df.withColumnRenamed(first, BOM + first)
    (renamed.coalesce(1).write.mode("overwrite").option("header", True)
     .option("encoding", "UTF-8").csv(path))
