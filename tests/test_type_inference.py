"""Type inference on small made-up files."""

from __future__ import annotations

import json
from datetime import date

import pytest

from lendscope.operators.type_inference import infer_types, narrowest_type, present_text
from lendscope.plans.untyped_files import load_untyped

VALUES = {
    "integer": ["10000", "10000.0", "1e4", " -7 ", "+3.", "1.5e1", "100e-2", "0.000", "0e-9", "9223372036854775807.0", "-9223372036854775808", "007"],
    "number": ["1.5", ".5", "-1e-3", "9223372036854775808", "1e30", "1.0000000000000000000000001", "12345e-3"],
    "date": ["2024-02-29", "Dec-2015", "\t1999-01-01"],
    "text": ["2023-02-29", "2024-13-01", "Foo-2015", "1.2.3", "1,000", "Infinity", "1e999", "12d", "0x1F", "e5", ".", "-", "nan", "é"],
    "missing": ["", "  ", "n/a", "N/A", "null", "NULL", "NaN", None],
}


def test_notation_does_not_matter(spark):
    rows = [(kind, text) for kind, texts in VALUES.items() for text in texts]
    found = spark.createDataFrame(rows, "kind string, text string").select("kind", "text", narrowest_type(present_text("text")).alias("found")).collect()
    assert [(row.text, row.found) for row in found] == [(text, kind) for kind, text in rows]


def test_load_stores_typed_rows_and_misfits(spark, scratch_dir):
    rows = [(str(n), f"{n}.0", "2024-01-31" if n else "soon", "1.5" if n % 2 else "2", None, "Jan-2020") for n in range(20)]
    rows[3] = ("3", " ten ", "n/a", "x", "NaN", "Feb-2021")
    names = ["id", "a.b", "day", "rate", "none", "month"]
    report = load_untyped(spark.createDataFrame(rows, ", ".join(f"`{name}` string" for name in names)), ["id"], f"{scratch_dir}/untyped")
    found = {row.column_name: tuple(row)[1:] for row in report.collect()}
    assert found == {
        "id": (20, 0, 20, 20, 0, "integer", "integer", 0), "a.b": (20, 0, 19, 19, 0, "text", "integer", 1),
        "day": (19, 1, 0, 0, 18, "text", "text", 0), "rate": (20, 0, 10, 19, 0, "text", "number", 1),
        "none": (0, 20, 0, 0, 0, "text", "text", 0), "month": (20, 0, 0, 0, 20, "date", "date", 0)}
    typed = {row.id: tuple(row)[1:] for row in spark.read.parquet(f"{scratch_dir}/untyped/typed").collect()}
    assert typed[3] == (None, None, None, None, date(2021, 2, 1)) and typed[4] == (4, "2024-01-31", 2.0, None, date(2020, 1, 1))
    misfits = {(json.loads(row.row_key)["id"], row.column_name, row.original) for row in spark.read.parquet(f"{scratch_dir}/untyped/misfits").collect()}
    assert misfits == {("3", "a.b", " ten "), ("3", "rate", "x")}


@pytest.mark.parametrize("fitting, chosen", [(95, "integer"), (94, "text")])
def test_a_type_needs_95_per_cent_of_the_values(spark, fitting, chosen):
    rows = spark.range(100).selectExpr(f"if(id < {fitting}, string(id), 'word') AS v")
    assert infer_types(rows).first()["chosen_type"] == chosen


def test_empty_table(spark):
    assert tuple(infer_types(spark.createDataFrame([], "v string")).first()) == ("v", 0, 0, 0, 0, 0, "text", "text", 0)
