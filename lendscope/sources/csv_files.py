"""CSV sources: loan files as delivered, read with the declared schema.

Every column is first read as text, so a malformed value (``1.2.3`` in a
number column, an impossible date) becomes null instead of failing the job or
turning the whole column into text.  Missing-value markers become null, and
each column is then converted with a ``try_cast`` to its declared type.  The
file is split across tasks like any other Spark source; nothing is inferred
from a sample of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.functions.nulls import APPLICATION_NULL_TOKENS, TAPE_NULL_TOKENS
from lendscope.sources.tables import schema_of

# Missing-value markers of each table when it arrives as a file.
FILE_NULL_TOKENS = {"loan_applications": APPLICATION_NULL_TOKENS, "loan_tape": TAPE_NULL_TOKENS}


def read_csv_table(spark: SparkSession, path: str, name: str, tokens: list[str] | None = None,
                   delimiter: str = ",", encoding: str = "UTF-8", stored_columns: bool = False) -> DataFrame:
    """A CSV file (or folder of files) with a header, typed by the declared schema of table ``name``.

    Columns absent from the file are null, or left out with ``stored_columns``; extra
    columns are ignored.
    """
    schema: T.StructType = schema_of(name)
    markers = FILE_NULL_TOKENS.get(name, APPLICATION_NULL_TOKENS) if tokens is None else tokens
    raw = (spark.read.option("header", True).option("delimiter", delimiter).option("encoding", encoding)
           .option("mode", "PERMISSIVE").option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            if stored_columns:
                continue
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.col(f"`{field.name}`")
        cleaned = F.when(~F.trim(text).isin(markers), text)
        if isinstance(field.dataType, T.StringType):
            cols.append(cleaned.alias(field.name))
        else:
            cols.append(F.trim(cleaned).try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header (text as is, blanks kept, null as an empty field)."""
    (df.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
