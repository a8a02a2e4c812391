"""Loading of files whose column types are unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendscope.operators.type_inference import infer_types, misfit_values, typed_rows
from lendscope.session import work_path


def load_untyped(rows: DataFrame, keys: list[str], folder: str | None = None) -> DataFrame:
    """Find the type of every text column, store the typed table and the misfits, and return the report on the columns.

    ``folder`` gets three tables: ``types``, ``typed`` and ``misfits``; without one they go to a fresh
    folder under the shared work folder.  ``keys`` name the columns that tell which row a misfit is from.
    """
    folder = folder or work_path(rows.sparkSession, "untyped_files")
    infer_types(rows).write.parquet(f"{folder}/types")
    report = rows.sparkSession.read.parquet(f"{folder}/types")
    # One row per column of the file.
    types = {row["column_name"]: row["chosen_type"] for row in report.collect()}
    typed_rows(rows, types).write.parquet(f"{folder}/typed")
    misfit_values(rows, types, keys).write.parquet(f"{folder}/misfits")
    return report
