"""Reader for the loan tape used by default, loss and exposure models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.nulls import TAPE_NULL_TOKENS, normalise_missing
from lendscope.functions.tape import REQUIRED_TAPE_COLUMNS, TAPE_DATE_COLUMNS, tape_date
from lendscope.operators.dedup import distinct_rows
from lendscope.sources.tables import read_table


class TapeStructureError(ValueError):
    """The tape is empty or lacks a required column."""


def read_tape(spark: SparkSession, base_dir: str, *, distinct: bool = True, parse_dates: bool = False) -> DataFrame:
    """The loan tape with its null markers and NaN as null, identical rows once.

    ``parse_dates`` turns the four text date columns into dates.
    """
    df = read_table(spark, base_dir, "loan_tape")
    if distinct:
        df = distinct_rows(df)
    df = normalise_missing(df, TAPE_NULL_TOKENS, skip=("loan_id",))
    if parse_dates:
        df = df.withColumns({c: tape_date(c) for c in TAPE_DATE_COLUMNS if c in df.columns})
    return df


def read_tape_csv(spark: SparkSession, path: str, *, parse_dates: bool = True) -> DataFrame:
    """A loan tape delivered as CSV: typed by the tape schema, markers and malformed values as null,
    identical rows once, dates parsed; fails on an empty file or a missing required column."""
    from lendscope.sources.csv_files import read_csv_table

    check_structure(read_csv_table(spark, path, "loan_tape", stored_columns=True))
    df = normalise_missing(distinct_rows(read_csv_table(spark, path, "loan_tape")), TAPE_NULL_TOKENS, skip=("loan_id",))
    if parse_dates:
        df = df.withColumns({c: tape_date(c) for c in TAPE_DATE_COLUMNS if c in df.columns})
    return df


def missing_required(df: DataFrame) -> list[str]:
    return sorted(c for c in REQUIRED_TAPE_COLUMNS if c not in df.columns)


def check_structure(df: DataFrame) -> None:
    """Fail on an empty tape or one missing a required column."""
    missing = missing_required(df)
    if missing:
        raise TapeStructureError(f"loan tape lacks required columns: {missing}")
    if df.isEmpty():
        raise TapeStructureError("loan tape is empty")
