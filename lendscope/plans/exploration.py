"""Portfolio exploration of loan applications.

Risk fields, segment profiles, cohorts, concentration, correlations and
frequency tables over a de-duplicated application batch.  Each job takes
``(spark, base_dir)`` plus optional parameters and returns a DataFrame; most
are a single aggregation over one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions import applications as A
from lendscope.operators import order_stats
from lendscope.operators.profiling import descriptive, pearson_long, ranked_share, unpivot_values
from lendscope.session import work_path
from lendscope.sources.applications import enrich, read_applications, read_enriched_applications
from lendscope.sources.sinks import write_json_summary


# ---------------------------------------------------------------- row-level risk fields

def rule_risk_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based risk score with the proxy LGD and EAD of each application."""
    df = read_applications(spark, base_dir)
    return df.select(
        "application_id",
        A.risk_score().alias("risk_score"),
        A.lgd_estimate().alias("lgd_estimate"),
        F.col("loan_amnt").alias("ead_amount"),
    )


def demographic_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age group and income bracket of each applicant."""
    df = read_applications(spark, base_dir)
    return df.select("application_id", A.age_group().alias("age_group"), A.income_bracket().alias("income_bracket"))


def annuity_installments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rate, 36- and 60-month level instalments and the interest-only payment."""
    df = read_applications(spark, base_dir)
    return df.select(
        "application_id",
        A.monthly_rate().alias("interest_monthly_rate"),
        A.annuity_installment(36).alias("installment_36m"),
        A.annuity_installment(60).alias("installment_60m"),
        A.interest_only_payment().alias("monthly_payment_estimate"),
    )


def affordability_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan-to-income and debt-to-income ratios."""
    df = read_applications(spark, base_dir)
    return df.select(
        "application_id",
        A.loan_to_income().alias("loan_to_income_ratio"),
        F.col("loan_percent_income").alias("debt_to_income_ratio"),
    )


def risk_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score, DTI and tenure buckets, grade ordinal and risk segment."""
    df = read_applications(spark, base_dir).withColumn("risk_score", A.risk_score())
    return df.select(
        "application_id",
        A.risk_bucket().alias("risk_bucket"),
        A.dti_bucket().alias("dti_bucket"),
        A.emp_length_bucket().alias("emp_length_bucket"),
        A.grade_numeric().alias("grade_numeric"),
        A.risk_segment().alias("risk_segment"),
    )


def implied_term(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan term implied by amount, rate and the stated monthly payment."""
    df = read_applications(spark, base_dir)
    return df.select("application_id", A.implied_term().alias("loan_term_est"))


def batch_score_percentile(df: DataFrame, fraction: float = 0.3) -> float | None:
    """Exact interpolated percentile of the batch's rule scores (a fitted statistic)."""
    row = order_stats.quantiles_wide(df.select(A.risk_score().alias("s")), [], "s", {"p": fraction}).first()
    return None if row is None else row["p"]


def high_risk_expr(p30: float | None):
    ratio = A.loan_to_income()
    cond = (
        (F.col("loan_status") == "Default")
        | (F.col("loan_percent_income") > 0.40)
        | (ratio > 0.30)
        | (F.col("loan_int_rate") > 25)
    )
    if p30 is not None:
        cond = F.coalesce(cond, F.lit(False)) | (A.risk_score() < F.lit(p30))
    return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)


def high_risk_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-risk flag: default, affordability, rate, or a score below the batch's 30th percentile."""
    df = read_applications(spark, base_dir)
    p30 = batch_score_percentile(df)
    return df.select("application_id", high_risk_expr(p30).alias("high_risk_flag"))


def final_status(spark: SparkSession, base_dir: str, snapshot_date: str = "2024-12-31") -> DataFrame:
    """Final status with default date and outstanding amount at default."""
    df = read_applications(spark, base_dir)
    is_default = A.default_flag() == 1
    return df.select(
        "application_id",
        A.final_status().alias("status_final"),
        F.when(is_default, F.lit(snapshot_date).cast("date")).alias("default_date"),
        F.when(is_default, F.col("loan_amnt").cast("double")).alias("outstanding_at_default"),
    )


# ---------------------------------------------------------------- book-level KPIs

def simplified_expected_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected loss with PD 1 for defaults and the book's default rate otherwise.

    EL = sum over defaults of LGD*EAD + rate * sum over the others, so one
    aggregation pass gives every figure.
    """
    df = read_enriched_applications(spark, base_dir).filter(F.col("ead_amount").isNotNull())
    le = F.col("lgd_estimate") * F.col("ead_amount")
    agg = df.agg(
        F.avg("default_flag").cast("double").alias("default_rate"),
        F.sum(F.when(F.col("default_flag") == 1, le)).alias("_s1"),
        F.sum(F.when(F.col("default_flag") == 0, le)).alias("_s0"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("ead_amount").alias("_ead"),
    )
    total = F.coalesce(F.col("_s1"), F.lit(0.0)) + F.col("default_rate") * F.coalesce(F.col("_s0"), F.lit(0.0))
    total = F.when(F.col("_n") > 0, total)
    return agg.select(
        "default_rate", total.alias("total_el"), A.safe_ratio(total, "_n").alias("mean_el"),
        A.safe_ratio(total, "_ead").alias("el_rate"),
    )


def exposure_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and mean exposure, defaulted exposure and its share, means by default status."""
    df = read_enriched_applications(spark, base_dir).filter(F.col("loan_amnt").isNotNull())
    d = F.col("default_flag") == 1
    return df.agg(
        F.sum("loan_amnt").alias("total_exposure"),
        F.avg("loan_amnt").alias("mean_exposure"),
        F.sum(F.when(d, F.col("loan_amnt")).otherwise(0)).alias("defaulted_exposure"),
        A.safe_ratio(F.sum(F.when(d, F.col("loan_amnt")).otherwise(0)), F.sum("loan_amnt")).alias("defaulted_share"),
        F.avg(F.when(d, F.col("loan_amnt"))).alias("mean_exposure_default"),
        F.avg(F.when(~d, F.col("loan_amnt"))).alias("mean_exposure_non_default"),
    )


def _revenue() -> F.Column:
    return F.when(F.col("default_flag") == 0, F.col("loan_amnt") * F.col("loan_int_rate") / 100)


def _loss() -> F.Column:
    return F.when(F.col("default_flag") == 1, F.col("ead_amount") * F.col("lgd_estimate"))


def profitability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interest revenue of performing loans, loss on defaults, net result and ROA."""
    df = read_enriched_applications(spark, base_dir)
    agg = df.agg(
        F.coalesce(F.sum(_revenue()), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(_loss()), F.lit(0.0)).alias("loss"),
        F.sum("ead_amount").cast("double").alias("total_exposure"),
    )
    return agg.select(
        "revenue", "loss", (F.col("revenue") - F.col("loss")).alias("net"), "total_exposure",
        A.safe_ratio(F.col("revenue") - F.col("loss"), "total_exposure").alias("roa"),
    )


def portfolio_exploration_summary(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """One-row exploration summary, written as JSON (by default to the shared work folder) and read back."""
    df = read_enriched_applications(spark, base_dir, tokens_as_null=True)
    ncols = len(df.columns)
    summary = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(ncols).alias("columns"),
        F.sum("default_flag").cast("bigint").alias("default_count"),
        (F.avg("default_flag") * 100).alias("default_rate_pct"),
        F.sum("ead_amount").cast("double").alias("total_exposure"),
        F.coalesce(F.sum(_loss()), F.lit(0.0)).alias("loss_on_defaults"),
        F.avg("risk_score").alias("mean_risk_score"),
        A.safe_ratio((F.coalesce(F.sum(_revenue()), F.lit(0.0)) - F.coalesce(F.sum(_loss()), F.lit(0.0))) * 100, F.sum("ead_amount")).alias("roa_pct"),
    )
    path = output_path or work_path(spark, "exploration_summary")
    write_json_summary(summary, path)
    return spark.read.schema(summary.schema).json(path)


# ---------------------------------------------------------------- segment profiles

def _rate() -> F.Column:
    return F.avg("default_flag").cast("double")


def purpose_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, default rate, mean amount and mean rate per loan purpose."""
    df = read_enriched_applications(spark, base_dir)
    return df.groupBy("loan_intent").agg(
        F.count(F.lit(1)).alias("count"), _rate().alias("default_rate"),
        F.avg("loan_amnt").alias("mean_loan_amnt"), F.avg("loan_int_rate").alias("mean_int_rate"),
    )


def grade_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per grade: count, default rate, mean rate, amount and income, loss, revenue and ROA."""
    df = read_enriched_applications(spark, base_dir)
    g = df.groupBy("loan_grade").agg(
        F.count(F.lit(1)).alias("count"), _rate().alias("default_rate"),
        F.avg("loan_int_rate").alias("mean_int_rate"), F.avg("loan_amnt").alias("mean_loan_amnt"),
        F.avg("person_income").alias("mean_income"),
        F.coalesce(F.sum(_loss()), F.lit(0.0)).alias("loss"),
        F.coalesce(F.sum(_revenue()), F.lit(0.0)).alias("revenue"),
        F.sum("ead_amount").alias("_exposure"),
    )
    return g.withColumn("roa", A.safe_ratio(F.col("revenue") - F.col("loss"), "_exposure")).drop("_exposure")


def cohort_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-income (> 150,000) and high-score (> 90) cohorts; they may overlap."""
    df = read_enriched_applications(spark, base_dir)
    hi_inc = F.coalesce(F.col("person_income") > 150_000, F.lit(False))
    hi_sc = F.coalesce(F.col("risk_score") > 90, F.lit(False))
    agg = df.agg(
        F.count_if(hi_inc).alias("c1"), F.avg(F.when(hi_inc, F.col("default_flag"))).alias("r1"),
        F.avg(F.when(hi_inc, F.col("ead_amount"))).alias("m1"),
        F.count_if(hi_sc).alias("c2"), F.avg(F.when(hi_sc, F.col("default_flag"))).alias("r2"),
        F.avg(F.when(hi_sc, F.col("person_income"))).alias("m2"),
    )
    rows = F.array(
        F.struct(F.lit("high_income").alias("cohort"), F.col("c1").alias("count"),
                 F.col("r1").cast("double").alias("default_rate"), F.col("m1").cast("double").alias("mean_value")),
        F.struct(F.lit("high_score").alias("cohort"), F.col("c2").alias("count"),
                 F.col("r2").cast("double").alias("default_rate"), F.col("m2").cast("double").alias("mean_value")),
    )
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def prior_default_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, default rate and mean score for applicants with ('Y') and without ('N') a prior default."""
    df = read_enriched_applications(spark, base_dir).filter(F.col("cb_person_default_on_file").isin("Y", "N"))
    return df.groupBy("cb_person_default_on_file").agg(
        F.count(F.lit(1)).alias("count"), _rate().alias("default_rate"), F.avg("risk_score").alias("mean_risk_score"),
    )


def tenure_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, default rate, mean score and income per employment tenure band."""
    df = read_enriched_applications(spark, base_dir).filter(F.col("person_emp_length").isNotNull())
    return df.groupBy(A.tenure_band().alias("tenure_band")).agg(
        F.count(F.lit(1)).alias("count"), _rate().alias("default_rate"),
        F.avg("risk_score").alias("mean_risk_score"), F.avg("person_income").alias("mean_income"),
    )


def risk_segment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule-score segment, in severity order: count, share, default rate and means."""
    df = read_enriched_applications(spark, base_dir).withColumn("risk_segment", A.risk_segment())
    g = df.groupBy("risk_segment").agg(
        F.count(F.lit(1)).alias("count"), _rate().alias("default_rate"),
        F.avg("loan_amnt").alias("mean_loan_amnt"), F.avg("person_income").alias("mean_income"),
        F.avg("loan_int_rate").alias("mean_int_rate"),
    )
    # One row per segment (at most four), so the whole-table window is tiny.
    return g.select(
        "risk_segment", A.risk_segment_severity().alias("severity"), "count",
        (F.col("count") / F.sum("count").over(Window.partitionBy())).alias("share"),
        "default_rate", "mean_loan_amnt", "mean_income", "mean_int_rate",
    ).orderBy("severity")


def age_risk_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age group x risk segment counts and default rates, with empty cells as zero."""
    df = read_enriched_applications(spark, base_dir).filter(F.col("age_group").isNotNull())
    cells = df.groupBy("age_group", A.risk_segment().alias("risk_segment")).agg(
        F.count(F.lit(1)).alias("count"), _rate().alias("default_rate")
    )
    grid = spark.createDataFrame(
        [(a, s) for a in A.AGE_GROUPS for s in A.RISK_SEGMENTS], "age_group string, risk_segment string"
    )
    return grid.join(F.broadcast(cells), ["age_group", "risk_segment"], "left").select(
        "age_group", "risk_segment",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("default_rate", F.lit(0.0)).alias("default_rate"),
    )


BY_CATEGORY = ["age_group", "income_bracket", "person_home_ownership", "loan_intent", "loan_grade"]


def default_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans, defaults and default rate overall and per category value, in one grouping-sets pass."""
    df = read_enriched_applications(spark, base_dir)
    sets = [[]] + [[c] for c in BY_CATEGORY]
    g = df.groupingSets(sets, *BY_CATEGORY).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("default_flag").cast("bigint").alias("defaults"),
        F.grouping_id().alias("_gid"),
    )
    n = len(BY_CATEGORY)
    dim = F.when(F.col("_gid") == (1 << n) - 1, F.lit("overall"))
    value = F.lit(None).cast("string")
    for i, col in enumerate(BY_CATEGORY):
        gid = ((1 << n) - 1) ^ (1 << (n - 1 - i))
        dim = dim.when(F.col("_gid") == gid, F.lit(col))
        value = F.when(F.col("_gid") == gid, F.col(col).cast("string")).otherwise(value)
    return g.select(
        dim.alias("dimension"), value.alias("value"), "loans", "defaults",
        (F.col("defaults") / F.col("loans")).alias("default_rate"),
    )


HHI_COLUMNS = ["person_home_ownership", "loan_intent", "loan_grade", "cb_person_default_on_file",
               "age_group", "income_bracket"]


def herfindahl_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Herfindahl index of row shares per categorical column (1 = one value holds the book)."""
    df = read_enriched_applications(spark, base_dir)
    long = unpivot_values(df, HHI_COLUMNS, "string").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    hhi = counts.groupBy("column_name").agg(
        # As doubles: squared counts of a large book exceed the range of a bigint.
        (F.sum(F.col("n").cast("double") * F.col("n")) / (F.sum("n").cast("double") * F.sum("n"))).alias("hhi"),
        F.count(F.lit(1)).alias("distinct_values"),
    )
    listing = spark.createDataFrame([(c,) for c in HHI_COLUMNS], "column_name string")
    return listing.join(hhi, "column_name", "left").select(
        "column_name", F.col("hhi").cast("double").alias("hhi"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


FREQUENCY_COLUMNS = ["default_flag", "loan_grade", "loan_intent", "person_home_ownership",
                     "cb_person_default_on_file", "age_group", "income_bracket"]


def frequency_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, share and rank of each value of the target, categories and bands."""
    df = read_enriched_applications(spark, base_dir)
    long = unpivot_values(df, FREQUENCY_COLUMNS, "string")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    return ranked_share(counts, "column_name", "count",
                        [F.col("count").desc(), F.col("value").asc_nulls_last()]).select(
        "column_name", "value", "count", "share", F.col("rank").cast("int"),
    )


def categorical_importance(spark: SparkSession, base_dir: str, max_values: int = 20, top: int = 10) -> DataFrame:
    """Rank low-cardinality text columns by the spread of default rates across their values.

    importance = sum over non-null values of share * (value rate - overall rate)^2.
    The overall rate is one scalar over all rows; per-value counts and the
    per-column sums are plain aggregations, so a column with many distinct
    values (an id or free text) is spread over tasks and then dropped by the
    distinct-value limit.
    """
    df = read_enriched_applications(spark, base_dir, tokens_as_null=True)
    overall = df.agg(F.avg("default_flag")).first()[0]
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    long = df.select("default_flag", *text_cols).unpivot(["default_flag"], text_cols, "column_name", "value")
    present = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("default_flag").alias("d")
    )
    scored = present.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        (F.sum(F.col("n") * F.pow(F.col("d") / F.col("n") - F.lit(overall), 2)) / F.sum("n")).alias("importance"),
    ).filter(F.col("distinct_values") <= max_values)
    # At most one row per text column, so a global ranking window is small.
    ranked = scored.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("column_name")))
    )
    return ranked.filter(F.col("rank") <= top).select("column_name", "importance", F.col("rank").cast("int"))


# ---------------------------------------------------------------- statistics

DESCRIPTIVE_COLUMNS = ["loan_amnt", "person_income", "person_age", "loan_int_rate", "loan_percent_income", "risk_score"]


def descriptive_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, median, std, min, max and positional quartiles of key measures."""
    df = read_applications(spark, base_dir).withColumn("risk_score", A.risk_score())
    return descriptive(df, DESCRIPTIVE_COLUMNS)


def score_quartile_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications in the four right-closed score intervals cut at the positional quartiles."""
    df = read_applications(spark, base_dir).withColumn("risk_score", A.risk_score())
    cuts = descriptive(df, ["risk_score"]).first()
    q25, med, q75 = (None, None, None) if cuts is None else (cuts["q25"], cuts["median"], cuts["q75"])
    s = F.col("risk_score")
    bounds = [("Q1", None, q25), ("Q2", q25, med), ("Q3", med, q75), ("Q4", q75, None)]
    aggs = [F.count(s).alias("_n")]
    for name, lo, hi in bounds:
        cond = s.isNotNull()
        if lo is not None:
            cond = cond & (s > F.lit(lo))
        if hi is not None:
            cond = cond & (s <= F.lit(hi))
        if (lo is None and hi is None) or cuts is None:
            cond = F.lit(False)
        aggs.append(F.count_if(cond).alias(name))
    agg = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("quartile"), F.lit(lo).cast("double").alias("low"),
                 F.lit(hi).cast("double").alias("high"), F.col(name).alias("rows"),
                 A.safe_ratio(F.col(name), F.col("_n")).alias("share"))
        for name, lo, hi in bounds
    ])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


CORRELATION_MEASURES = ["person_age", "person_income", "person_emp_length", "loan_amnt", "loan_int_rate",
                        "loan_percent_income", "cb_person_cred_hist_length", "risk_score", "lgd_estimate"]


def target_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of each measure with default (missing cells as 0), ranked by |r|."""
    df = read_enriched_applications(spark, base_dir)
    pairs = [(m, "default_flag") for m in CORRELATION_MEASURES]
    r = pearson_long(df, [*CORRELATION_MEASURES, "default_flag"], pairs, zero_fill=True).select(
        F.col("var_a").alias("column_name"), F.coalesce("r", F.lit(0.0)).alias("r")
    )
    ranking = Window.orderBy(F.abs("r").desc(), F.col("column_name"))
    return r.select(
        "column_name", "r", (F.abs("r") * 100).alias("importance"),
        F.when(F.col("r") >= 0, "positive").otherwise("negative").alias("direction"),
        F.row_number().over(ranking).cast("int").alias("rank"),
    )


PAIRWISE_VARIABLES = ["loan_amnt", "person_income", "person_age", "loan_int_rate", "loan_percent_income", "risk_score"]


def pairwise_correlation(spark: SparkSession, base_dir: str, min_abs_r: float = 0.1) -> DataFrame:
    """Pearson r of every pair of six key variables (missing as 0), keeping |r| above 0.1."""
    df = read_applications(spark, base_dir).withColumn("risk_score", A.risk_score())
    r = pearson_long(df, PAIRWISE_VARIABLES, zero_fill=True)
    return r.select("var_a", "var_b", F.coalesce("r", F.lit(0.0)).alias("r")).filter(F.abs("r") > min_abs_r)


def pruned_target_ranking(spark: SparkSession, base_dir: str, threshold: float = 0.9, top: int = 10) -> DataFrame:
    """Drop collinear measures, then rank the rest by |r| with default and keep the top ten."""
    from lendscope.operators.profiling import collinearity

    df = read_enriched_applications(spark, base_dir, tokens_as_null=True)
    numeric = [f.name for f in read_applications(spark, base_dir).schema.fields
               if f.dataType.simpleString() in ("int", "bigint", "double") and f.name != "application_id"]
    measures = [*numeric, "lgd_estimate", "ead_amount", "risk_score"]
    kept = collinearity(df, measures, threshold).filter("kept").select("feature")
    pairs = [(m, "default_flag") for m in measures]
    r = pearson_long(df, [*measures, "default_flag"], pairs).select(F.col("var_a").alias("feature"), "r")
    r = r.join(kept, "feature").filter(F.col("r").isNotNull())
    ranked = r.withColumn("rank", F.row_number().over(Window.orderBy(F.abs("r").desc(), F.col("feature"))))
    return ranked.filter(F.col("rank") <= top).select("feature", "r", F.col("rank").cast("int"))


def sanity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rate with a warning, means and population std, distinct category counts."""
    df = read_applications(spark, base_dir, tokens_as_null=True).withColumn("risk_score", A.risk_score())
    means = ["loan_amnt", "person_income", "loan_int_rate", "loan_percent_income", "risk_score"]
    cats = ["person_home_ownership", "loan_intent", "loan_grade", "cb_person_default_on_file", "loan_status"]
    aggs = [F.avg(F.when(F.col("loan_status") == "Default", 1.0).otherwise(0.0)).alias("dr")]
    aggs += [F.avg(c).alias(f"mean__{c}") for c in means]
    aggs += [F.stddev_pop(c).alias(f"std__{c}") for c in means]
    aggs += [F.count_distinct(c).alias(f"nd__{c}") for c in cats]
    wide = df.agg(*aggs)
    dr = F.col("dr")
    def row(metric: str, column: str, value, warning):
        return F.struct(F.lit(metric).alias("metric"), F.lit(column).alias("column_name"),
                        value.cast("double").alias("value"), warning.alias("warning"))

    rows = [row("default_rate", "loan_status", dr, F.coalesce((dr < 0.05) | (dr > 0.50), F.lit(False)))]
    rows += [row("mean", c, F.col(f"mean__{c}"), F.lit(False)) for c in means]
    rows += [row("std_pop", c, F.col(f"std__{c}"), F.lit(False)) for c in means]
    rows += [row("distinct", c, F.col(f"nd__{c}"), F.lit(False)) for c in cats]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select(
        F.col("r.metric").alias("metric"), F.col("r.column_name").alias("column_name"),
        F.col("r.value").alias("value"), F.col("r.warning").alias("warning"),
    )


def target_candidate_profile(spark: SparkSession, base_dir: str, max_distinct: int = 20, top: int = 5) -> DataFrame:
    """Columns that may hold the target: top values of categorical ones, range of numeric ones."""
    df = read_applications(spark, base_dir, distinct=False, nan_as_null=False)
    words = ("default", "status", "class", "target")
    cands = [f for f in df.schema.fields if any(w in f.name.lower() for w in words)]
    numeric = [f.name for f in cands if f.dataType.simpleString() != "string"]
    distinct_counts = {}
    if numeric:
        row = df.agg(*[F.count_distinct(c).alias(c) for c in numeric]).first()
        distinct_counts = {c: row[c] for c in numeric}
    parts = []
    top_cols = [f.name for f in cands if f.name not in distinct_counts or distinct_counts[f.name] < max_distinct]
    range_cols = [c for c in numeric if c not in top_cols]
    if top_cols:
        long = unpivot_values(df, top_cols, "string")
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
        # A rank filter over a window is planned as a per-task group limit, so
        # each task passes at most ``top`` values per column to the final ranking.
        order = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
        ranked = counts.withColumn("rank", F.row_number().over(order))
        parts.append(ranked.filter(F.col("rank") <= top).select(
            "column_name", F.lit("top").alias("kind"), F.col("rank").cast("int"), "value", "count",
            F.lit(None).cast("string").alias("min_value"), F.lit(None).cast("string").alias("max_value"),
        ))
    if range_cols:
        wide = df.agg(*[F.min(c).cast("string").alias(f"min__{c}") for c in range_cols],
                      *[F.max(c).cast("string").alias(f"max__{c}") for c in range_cols])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"min__{c}").alias("min_value"),
                                  F.col(f"max__{c}").alias("max_value")) for c in range_cols])
        parts.append(wide.select(F.explode(rows).alias("r")).select(
            "r.column_name", F.lit("range").alias("kind"), F.lit(1).alias("rank"),
            F.lit(None).cast("string").alias("value"), F.lit(None).cast("bigint").alias("count"),
            "r.min_value", "r.max_value",
        ))
    if not parts:
        return spark.createDataFrame([], "column_name string, kind string, rank int, value string, count bigint, "
                                         "min_value string, max_value string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
