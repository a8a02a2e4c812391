"""Loan-tape jobs: status classes, observed targets, features, encoding, selection and splits.

The loan tape has one row per loan (identical re-sends are kept once).  These
jobs prepare it for default, loss and exposure models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.tape import clean_status, observed_targets, tape_features
from lendscope.operators import cleaning, selection
from lendscope.operators.profiling import collinearity
from lendscope.session import work_path
from lendscope.sources.sinks import write_json_summary
from lendscope.sources.tables import read_table
from lendscope.sources.tape import TapeStructureError, check_structure, missing_required, read_tape

# Numeric tape features screened for collinearity and ranked against default, in this order.
TAPE_FEATURES = ["loan_amnt", "funded_amnt", "int_rate", "installment", "annual_inc", "dti", "fico_range_low",
                 "fico_range_high", "open_acc", "revol_bal", "revol_util", "total_acc", "inq_last_6mths",
                 "credit_limit", "current_balance", "utilization_rate"]
# Categorical tape columns given integer codes.
ENCODED_COLUMNS = ["grade", "sub_grade", "home_ownership", "verification_status", "purpose", "addr_state",
                   "emp_length", "application_type"]
SPLIT_SEED = 42


def loan_status_normalisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw loan status and its clean class (Paid, Current, Default, Late, Other)."""
    tape = read_table(spark, base_dir, "loan_tape").select("loan_id", "loan_status").distinct()
    return tape.select("loan_id", "loan_status", clean_status().alias("loan_status_clean"))


def observed_loss_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default flag, observed loss and loss rate, and exposure and its ratio per loan."""
    tape = read_tape(spark, base_dir)
    return tape.select("loan_id", *[v.alias(k) for k, v in observed_targets().items()])


def prepared_tape(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tape with null markers removed, dates parsed, clean status and targets added."""
    check_structure(read_table(spark, base_dir, "loan_tape", stored_columns=True))
    tape = read_tape(spark, base_dir, parse_dates=True)
    return tape.withColumn("loan_status_clean", clean_status()).withColumns(observed_targets())


def loan_tape_preparation(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """Load and check the tape, parse its dates, normalise status and derive the targets.

    The kinds of its columns and the five most incomplete ones are reported as JSON.
    """
    prepared = prepared_tape(spark, base_dir)
    write_json_summary(structure_report(read_table(spark, base_dir, "loan_tape", stored_columns=True)), report_path or work_path(spark, "tape_structure"))
    return prepared.select("loan_id", "issue_d", "earliest_cr_line", "loan_status_clean", "default_flag",
                           "loss_amount", "loss_rate", "ead_amount", "ead_ratio")


def structure_report(tape: DataFrame) -> DataFrame:
    """One row: row count, missing required columns, pass flag, column kinds and the five most incomplete columns.

    Null counts (NaN counted as null) and the row count come from one aggregation.
    """
    missing = missing_required(tape)
    kinds = [f.dataType.simpleString() for f in tape.schema.fields]
    strings = sum(k == "string" for k in kinds)
    numerics = sum(k in ("int", "bigint", "double", "float", "smallint", "tinyint") or k.startswith("decimal")
                   for k in kinds)
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for f in tape.schema.fields:
        c = F.col(f.name)
        miss = c.isNull() | F.isnan(c) if f.dataType.simpleString() in ("double", "float") else c.isNull()
        aggs.append(F.count_if(miss).alias(f"n__{f.name}"))
    wide = tape.agg(*aggs)
    ranked = F.sort_array(F.array(*[
        F.struct((-F.col(f"n__{f.name}")).alias("k"), F.lit(f.name).alias("c")) for f in tape.schema.fields
    ]))
    return wide.select(
        "row_count",
        F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing_required"),
        ((F.col("row_count") > 0) & F.lit(not missing)).alias("passed"),
        F.lit(strings).alias("string_columns"), F.lit(numerics).alias("numeric_columns"),
        F.transform(F.slice(ranked, 1, 5), lambda s: s["c"]).alias("top_null_columns"),
    )


def structure_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the stored tape is non-empty with the required columns; fail the job otherwise."""
    report = structure_report(read_table(spark, base_dir, "loan_tape", stored_columns=True)).cache()
    row = report.first()
    if not row["passed"]:
        raise TapeStructureError(f"loan tape failed the structure check: {row.asDict()}")
    return report


def loan_tape_features(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Affordability, credit-history, FICO, grade and payment features per loan."""
    tape = read_tape(spark, base_dir)
    return tape.select("loan_id", *[v.alias(k) for k, v in tape_features(as_of).items()])


def label_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer code of each category label, in code-point order per column (null is 'nan')."""
    tape = read_table(spark, base_dir, "loan_tape").distinct()
    return cleaning.fit_label_codes(tape, ENCODED_COLUMNS)


def collinearity_pruning(spark: SparkSession, base_dir: str, threshold: float = 0.95) -> DataFrame:
    """Drop tape features with |r| above 0.95 against any earlier feature (pairwise complete rows)."""
    tape = read_tape(spark, base_dir)
    return collinearity(tape, TAPE_FEATURES, threshold)


def _scored_tape(spark: SparkSession, base_dir: str) -> DataFrame:
    tape = read_tape(spark, base_dir).withColumn("default_flag", observed_targets()["default_flag"])
    return selection.zero_filled(tape, TAPE_FEATURES)


def chi2_ranking(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """Chi-squared score of each tape feature's per-class sums; the top k are selected."""
    return selection.chi2_scores(_scored_tape(spark, base_dir), TAPE_FEATURES, "default_flag", k)


def anova_ranking(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """ANOVA F of each tape feature across default classes; the top k are selected."""
    return selection.anova_scores(_scored_tape(spark, base_dir), TAPE_FEATURES, "default_flag", k)


def mutual_info_ranking(spark: SparkSession, base_dir: str, k: int = 50, bins: int = 10) -> DataFrame:
    """Mutual information of each binned tape feature with default; the top k are selected."""
    return selection.mutual_information(_scored_tape(spark, base_dir), TAPE_FEATURES, "default_flag", bins, k)


def split_assignment(tape: DataFrame, seed: int = SPLIT_SEED, key: str = "loan_id") -> DataFrame:
    """Add ``split`` (70/15/15 within each default class) and ``fold`` (1-5) by seeded order of ``key``."""
    ranked = selection.rank_within(tape, ["default_flag"], key, seed)
    return ranked.withColumns({
        "split": selection.split_label(F.col("_rank"), F.col("_n")),
        "fold": (F.col("_rank") % 5 + 1).cast("int"),
    }).drop("_rank", "_n")


def stratified_split(spark: SparkSession, base_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Assign each tape loan to train, validation or test, 70/15/15 within each default class."""
    tape = read_tape(spark, base_dir).select("loan_id", observed_targets()["default_flag"].alias("default_flag"))
    return split_assignment(tape, seed).select("loan_id", "default_flag", "split")

