"""CSV sources: typed reads with missing markers and malformed values, and a round trip of a stored table."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from lendscope.sources.csv_files import read_csv_table, write_csv_table
from lendscope.sources.tables import read_table


def test_markers_and_malformed_values_become_null(spark, scratch_dir):
    path = Path(scratch_dir) / "apps.csv"
    # Made-up rows for the test: a malformed number, marker texts and a missing column.
    path.write_text(
        "application_id,person_age,person_income,loan_int_rate,person_home_ownership,received_at\n"
        "1,25,50000,11.5,RENT,2024-10-01 10:00:00\n"
        "2,1.2.3,n/a,NaN,NULL,2024-10-02 11:00:00\n"
        "3,-4,,12,,not a time\n",
        encoding="utf-8",
    )
    rows = {r["application_id"]: r for r in read_csv_table(spark, str(path), "loan_applications").collect()}
    assert rows[1]["person_age"] == 25 and rows[1]["person_income"] == 50_000 and rows[1]["loan_int_rate"] == 11.5
    assert rows[2]["person_age"] is None and rows[2]["person_income"] is None
    assert rows[2]["person_home_ownership"] is None
    assert rows[3]["person_age"] == -4 and rows[3]["received_at"] is None
    assert rows[1]["loan_status"] is None  # absent from the file


def test_round_trip_of_a_stored_table(spark, sf01_dir, scratch_dir):
    table = read_table(spark, sf01_dir, "loan_tape")
    path = f"{scratch_dir}/tape_csv"
    write_csv_table(table, path)
    back = read_csv_table(spark, path, "loan_tape", tokens=[])
    assert back.columns == table.columns
    def norm(df):
        # Empty text and null both travel as an empty field, and NaN as the text NaN.
        return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                           for c, t in df.dtypes])
    assert norm(table).exceptAll(norm(back)).count() == 0
    assert norm(back).exceptAll(norm(table)).count() == 0


def test_tape_from_csv_matches_the_stored_tape(spark, sf01_dir, scratch_dir):
    from lendscope.sources.tape import read_tape, read_tape_csv

    path = f"{scratch_dir}/tape_csv"
    write_csv_table(read_table(spark, sf01_dir, "loan_tape"), path)
    from_csv = read_tape_csv(spark, path)
    stored = read_tape(spark, sf01_dir, parse_dates=True)
    # Text markers and empty fields both arrive as null, so compare after the tape's own cleaning.
    assert from_csv.count() == stored.count()
    assert from_csv.select("loan_id", "issue_d", "loan_amnt").exceptAll(
        stored.select("loan_id", "issue_d", "loan_amnt")).count() == 0
