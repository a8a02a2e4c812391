"""Checks of the structure see the columns that the files hold, not the declared ones."""

from __future__ import annotations

import pytest

from lendscope.plans import  tape
from lendscope.sources.csv_files import write_csv_table
from lendscope.sources.tape import TapeStructureError, read_tape_csv


def _without(spark, source: str, target: str, table: str, columns: list[str]) -> str:
    spark.read.parquet(f"{source}/{table}.parquet").drop(*columns).write.parquet(f"{target}/{table}.parquet")
    return target


def test_a_tape_without_required_columns_fails(spark, sf01_dir, scratch_dir):
    folder = _without(spark, sf01_dir, scratch_dir, "loan_tape", ["grade", "loan_amnt"])
    for job in (tape.structure_check, tape.loan_tape_preparation):
        with pytest.raises(TapeStructureError, match="grade"):
            job(spark, folder)
    write_csv_table(spark.read.parquet(f"{folder}/loan_tape.parquet").limit(5), f"{scratch_dir}/tape_csv")
    with pytest.raises(TapeStructureError, match="loan_amnt"):
        read_tape_csv(spark, f"{scratch_dir}/tape_csv")
