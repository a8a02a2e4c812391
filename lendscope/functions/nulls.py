"""Missing-value conventions.

Loan files mark gaps in several ways. Spark keeps NaN as a value and empty
text as text, so jobs turn every marker into SQL null at the edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text markers of a missing value in application batches.
APPLICATION_NULL_TOKENS = ["", "n/a", "N/A", "null", "NULL"]
# Text markers of a missing value in the loan tape.
TAPE_NULL_TOKENS = ["", "n/a", "N/A", "null", "NaN"]
# Markers counted by the missing-value profile: empty text and the word NULL.
PROFILE_NULL_TOKENS = ["", "NULL"]

FLOATING = (T.DoubleType, T.FloatType)
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC)


def is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StringType)


def nan_as_null(column: Column) -> Column:
    """A floating value with NaN turned into null."""
    return F.when(~F.isnan(column), column)


def token_as_null(column: Column, tokens: list[str]) -> Column:
    """A text value with the given missing markers turned into null."""
    return F.when(~column.isin(tokens), column)


def is_missing(column: Column, dtype: T.DataType, tokens: list[str] | None = None) -> Column:
    """True when a cell is null, NaN (floating columns) or one of ``tokens`` (text)."""
    cond = column.isNull()
    if is_floating(dtype):
        cond = cond | F.isnan(column)
    if tokens is not None and is_text(dtype):
        cond = cond | column.isin(tokens)
    return F.coalesce(cond, F.lit(True))


def normalise_missing(df: DataFrame, tokens: list[str] | None = None, skip: tuple[str, ...] = ()) -> DataFrame:
    """Turn NaN in floating columns and missing markers in text columns into null."""
    exprs = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if field.name in skip:
            exprs.append(col)
        elif is_floating(field.dataType):
            exprs.append(nan_as_null(col).alias(field.name))
        elif tokens is not None and is_text(field.dataType):
            exprs.append(token_as_null(col, tokens).alias(field.name))
        else:
            exprs.append(col)
    return df.select(*exprs)
