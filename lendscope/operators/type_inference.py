"""Narrowest types of text columns, judged on every value, and the table converted to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_MARKERS = ["", "n/a", "N/A", "null", "NULL", "NaN"]
# A type is chosen if at least so many per cent of the values fit it.
LEAST_PERCENT = 95
TYPES = ["integer", "number", "date", "text"]
_MISSING = "missing"
_BLANKS = " \t\r\n"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
_MONTH_AND_YEAR = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}$"


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _as_number(text: Column) -> Column:
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def _as_integer(text: Column) -> Column:
    """Exact 64-bit value of a number in any notation; null if it has a fraction or is too large."""
    whole, fraction = (F.regexp_extract(text, r"^[+-]?([0-9]*)\.?([0-9]*)", k) for k in (1, 2))
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    digits = F.concat(whole, fraction)
    significant = F.rtrim(digits, F.lit("0"))
    decimals = F.length(fraction) - (F.length(digits) - F.length(significant)) - exponent
    value = F.when(significant == "", F.lit(0).cast("long")).when(decimals <= 0, text.try_cast("decimal(38,0)").try_cast("long"))
    return F.when(text.rlike(_NUMBER), value)


def _as_date(text: Column) -> Column:
    month = ((F.instr(F.lit(_MONTHS), F.substring(text, 1, 3)) + 2) / 3).cast("int").cast("string")
    first_of_month = F.concat(F.substring(text, 5, 4), F.lit("-"), F.lpad(month, 2, "0"), F.lit("-01"))
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date")).when(text.rlike(_MONTH_AND_YEAR), first_of_month.try_cast("date"))


def present_text(name: str) -> Column:
    """The text of a column without outer blanks; null where a value is missing."""
    text = F.btrim(_quoted(name), F.lit(_BLANKS))
    return F.when(~text.isin(MISSING_MARKERS), text)


def narrowest_type(text: Column) -> Column:
    """The narrowest type of one value."""
    return (F.when(text.isNull(), _MISSING).when(_as_integer(text).isNotNull(), "integer").when(_as_number(text).isNotNull(), "number")
            .when(_as_date(text).isNotNull(), "date").otherwise("text"))


def infer_types(rows: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per text column: how many values fit each type, and the type to load it as.

    ``strict_type`` is the first of integer, number, date and text that every value fits;
    ``chosen_type`` the first that at least ``least_percent`` per cent fit, and ``misfits``
    the values that do not fit it.  Integers count as numbers too.  A column without
    values is text.  All columns are counted in one pass, by partial sums.
    """
    names = rows.columns
    kinds = rows.select(*[narrowest_type(present_text(name)).alias(f"c{k}") for k, name in enumerate(names)])
    counted = kinds.agg(*[F.count_if(F.col(f"c{k}") == kind).alias(f"c{k}_{kind}") for k in range(len(names)) for kind in [_MISSING, *TYPES]])
    columns = [F.struct(F.lit(name).alias("column_name"), *[F.col(f"c{k}_{kind}").alias(kind) for kind in [_MISSING, *TYPES]]) for k, name in enumerate(names)]
    found = counted.select(F.inline(F.array(*columns))).select(
        "column_name", (F.col("integer") + F.col("number") + F.col("date") + F.col("text")).alias("present"), "missing",
        F.col("integer").alias("integers"), (F.col("integer") + F.col("number")).alias("numbers"), F.col("date").alias("dates"))

    def first_fitting(percent: int) -> Column:
        fits = [(100 * F.col(count) >= percent * F.col("present")) & (F.col("present") > 0) for count in ("integers", "numbers", "dates")]
        return F.when(fits[0], "integer").when(fits[1], "number").when(fits[2], "date").otherwise("text")

    chosen = F.col("chosen_type")
    fitting = F.when(chosen == "integer", F.col("integers")).when(chosen == "number", F.col("numbers")).when(chosen == "date", F.col("dates")).otherwise(F.col("present"))
    return found.withColumns({"strict_type": first_fitting(100), "chosen_type": first_fitting(least_percent)}).withColumn("misfits", F.col("present") - fitting)


def _converted(name: str, kind: str) -> Column:
    text = present_text(name)
    return {"integer": _as_integer, "number": _as_number, "date": _as_date}.get(kind, lambda column: column)(text)


def typed_rows(rows: DataFrame, types: dict[str, str]) -> DataFrame:
    """The rows with every column converted to its type; missing values and misfits are null."""
    return rows.select(*[_converted(name, types[name]).alias(name) for name in rows.columns])


def misfit_values(rows: DataFrame, types: dict[str, str], keys: list[str]) -> DataFrame:
    """One row per value that does not fit its column's type: the row's ``keys``, the column and the original text."""
    judged = [name for name in rows.columns if types[name] != "text"]
    misfit = [F.when(present_text(name).isNotNull() & _converted(name, types[name]).isNull(),
                     F.struct(F.lit(name).alias("column_name"), _quoted(name).alias("original"))) for name in judged]
    none = F.lit(None).cast("struct<column_name:string,original:string>")
    row_keys = F.struct(*[_quoted(name) for name in keys]) if keys else F.lit(None).cast("struct<none:string>")
    return rows.select(F.to_json(row_keys).alias("row_key"), F.inline(F.array_compact(F.array(none, *misfit))))
