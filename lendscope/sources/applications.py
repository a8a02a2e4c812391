"""Readers for loan-application batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import applications as A
from lendscope.functions.nulls import APPLICATION_NULL_TOKENS, normalise_missing
from lendscope.operators.dedup import distinct_rows
from lendscope.sources.tables import read_table


def read_applications(spark: SparkSession, base_dir: str, *, distinct: bool = True,
                      nan_as_null: bool = True, tokens_as_null: bool = False) -> DataFrame:
    """Loan applications, optionally de-duplicated and with missing markers nulled.

    Batches are re-sent as identical copies, so ``distinct`` keeps one of each.
    ``nan_as_null`` turns NaN rates and ratios into null; ``tokens_as_null``
    also nulls the text markers ('', 'n/a', 'N/A', 'null', 'NULL').
    """
    df = read_table(spark, base_dir, "loan_applications")
    if distinct:
        df = distinct_rows(df)
    if nan_as_null or tokens_as_null:
        tokens = APPLICATION_NULL_TOKENS if tokens_as_null else None
        if nan_as_null:
            df = normalise_missing(df, tokens, skip=("application_id", "received_at"))
        else:
            df = df.select(*[
                F.when(~F.col(f.name).isin(tokens), F.col(f.name)).alias(f.name)
                if f.dataType.simpleString() == "string" else F.col(f.name)
                for f in df.schema.fields
            ])
    return df


def enrich(df: DataFrame) -> DataFrame:
    """Add default flag, proxy LGD and EAD, rule score, age group and income bracket."""
    return df.withColumns(A.enrichment_columns())


def read_enriched_applications(spark: SparkSession, base_dir: str, *, tokens_as_null: bool = False) -> DataFrame:
    """De-duplicated applications with NaN as null and the risk fields added."""
    return enrich(read_applications(spark, base_dir, tokens_as_null=tokens_as_null))
