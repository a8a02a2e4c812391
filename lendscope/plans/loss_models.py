"""Loss-given-default and exposure-at-default models, and their accuracy metrics.

LGD learns the observed loss rate of defaulted tape loans and of finished
workouts; EAD learns the drawn share of the limit at default of revolving lines,
archived ones included, from their usage in the months before.  Both follow the
default model's recipe: a reproducible 70/15/15 split by loan or line id,
preprocessing fitted on training rows, a fixed number of boosted regression trees,
and metrics as aggregations over the scored table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import boosting, modeling
from lendscope.plans.backtests import line_months
from lendscope.plans.credit_lines import EAD_CATEGORICAL_FEATURES, EAD_NUMERIC_FEATURES, EAD_RATIO_CAP, ead_examples
from lendscope.plans.pd_model import model_dir_for, staged
from lendscope.plans.tape import prepared_tape, split_assignment
from lendscope.sources.stores import path_exists
from lendscope.sources.tables import read_table

LGD_CONFIG = {"max_iter": 1000, "max_depth": 6, "step_size": 0.05, "subsampling_rate": 0.8, "max_bins": 32, "seed": 42}
EAD_CONFIG = {"max_iter": 800, "max_depth": 5, "step_size": 0.08, "subsampling_rate": 0.8, "max_bins": 32, "seed": 42}
LGD_MARGIN = 0.05

# LGD inputs known at default: loan terms, borrower and bureau fields, vintage and seasoning.
# Recoveries, repaid principal, payments and outstanding principal are outcomes and stay out.
LGD_NUMERIC = ["loan_amnt", "funded_amnt", "int_rate", "installment", "annual_inc", "dti", "fico_range_low",
               "fico_range_high", "term_months", "issue_year", "seasoning_months", "months_to_default", "exposure_at_default", "ltv_ratio"]
LGD_CATEGORICAL = ["grade", "sub_grade", "purpose", "home_ownership", "collateral_type"]


def clip(c: Column, low: float, high: float) -> Column:
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(low)), F.lit(high)))


def fit_regressor(table: DataFrame, numeric: list[str], categorical: list[str], label: str,
                  config: dict) -> PipelineModel:
    """Preprocessing and trees fitted on the training split.

    One task grows all trees if it can hold the rows; otherwise every core takes part in each tree.
    """
    train = table.filter(F.col("split") == "train")
    prep = modeling.fit_preprocessing(train, numeric, categorical)
    fit_rows = prep.transform(train).select("features", F.col(label).cast("double").alias("label"))
    gbt = GBTRegressor(
        featuresCol="features", labelCol="label", maxIter=config["max_iter"], maxDepth=config["max_depth"],
        stepSize=config["step_size"], subsamplingRate=config["subsampling_rate"], maxBins=config["max_bins"], seed=config["seed"],
    )
    n_rows = train.count()
    if n_rows <= modeling.ROWS_PER_TASK:
        trees = boosting.fit_in_one_task(gbt, fit_rows)
    else:
        cores = train.sparkSession.sparkContext.defaultParallelism
        trees = gbt.fit(fit_rows.repartition(max(cores, 1 + n_rows // modeling.ROWS_PER_TASK)))
    return PipelineModel(stages=[*prep.stages, trees])


def split_accuracy(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """rows, RMSE, MAE and R² per split."""
    return modeling.regression_summary(scored, ["split"], label, prediction).select("split", "rows", "rmse", "mae", "r2")


def _store(spark: SparkSession, model_dir: str, model: PipelineModel, features: list[str], config: dict,
           metrics: DataFrame, scored: DataFrame | None = None) -> None:
    imp = modeling.importance_table(spark, model.stages[-1].featureImportances, features)
    extra = {"scores": scored} if scored is not None else None
    modeling.save_artefacts(spark, model_dir, model, features, config, metrics, imp, extra)


# ---------------------------------------------------------------- LGD

def lgd_table(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Defaulted tape loans and finished workouts with their loss rate, inputs and a split by loan id.

    An input that one of the two sources lacks is null there.
    """
    tape = prepared_tape(spark, base_dir).filter((F.col("default_flag") == 1) & F.col("loss_rate").isNotNull()).withColumns({
        "loss_rate": clip(F.col("loss_rate"), 0.0, 1.0),
        "term_months": F.regexp_extract(F.col("term"), r"(\d+)", 1).try_cast("double"),
        "seasoning_months": F.months_between(F.lit(as_of).cast("date"), F.col("issue_d")),
    })
    lost = F.col("exposure_at_default") - F.col("recovered_amount") + F.coalesce("collection_cost", F.lit(0.0))
    workouts = read_table(spark, base_dir, "loan_workouts").filter("exposure_at_default > 0").withColumns({
        "default_flag": F.lit(1), "loss_rate": clip(lost / F.col("exposure_at_default"), 0.0, 1.0),
        "months_to_default": F.months_between("default_month", "issue_d"),
    })
    inputs = ["loan_id", "default_flag", "loss_rate", "issue_d", *(c for c in [*LGD_NUMERIC, *LGD_CATEGORICAL] if c != "issue_year")]
    tape, workouts = (part.select(*[c for c in inputs if c in part.columns]) for part in (tape, workouts))
    derived = tape.unionByName(workouts, allowMissingColumns=True).withColumn("issue_year", F.year("issue_d").cast("double"))
    derived = modeling.categorical_inputs(modeling.numeric_inputs(derived, LGD_NUMERIC), LGD_CATEGORICAL)
    return split_assignment(derived.select("loan_id", "default_flag", "loss_rate", *LGD_NUMERIC, *LGD_CATEGORICAL))


def lgd_predictions(model: PipelineModel, rows: DataFrame, margin: float = LGD_MARGIN) -> DataFrame:
    """``lgd_pred`` clipped to [0, 1] and ``lgd_conservative`` with the margin added and clipped again."""
    scored = model.transform(rows).withColumn("lgd_pred", clip(F.col("prediction"), 0.0, 1.0))
    return scored.withColumn("lgd_conservative", clip(F.col("lgd_pred") + F.lit(margin), 0.0, 1.0))


def lgd_model_training(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                       config: dict = LGD_CONFIG) -> DataFrame:
    """Train the LGD model, store it with its features, metrics and margined scores; accuracy per split."""
    model_dir = model_dir or model_dir_for(spark, base_dir, "lgd")
    table = staged(lgd_table(spark, base_dir), "lgd_examples")
    model = fit_regressor(table, LGD_NUMERIC, LGD_CATEGORICAL, "loss_rate", config)
    scored = staged(lgd_predictions(model, table).select("loan_id", "split", "loss_rate", "lgd_pred", "lgd_conservative"), "lgd_scores")
    metrics = split_accuracy(scored, "loss_rate", "lgd_pred")
    train_mean = table.filter(F.col("split") == "train").agg(F.avg("loss_rate")).first()[0]
    baseline = modeling.regression_summary(scored.withColumn("_mean", F.lit(train_mean)), ["split"],
                                           "loss_rate", "_mean").select("split", F.col("rmse").alias("mean_rmse"))
    _store(spark, model_dir, model, LGD_NUMERIC + LGD_CATEGORICAL, config, metrics.join(baseline, "split", "left"),
           scored)
    return spark.read.parquet(f"{model_dir}/metrics").select("split", "rows", "rmse", "mae", "r2")


# ---------------------------------------------------------------- EAD

def ead_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One example per defaulted revolving line with its prior usage, and a split by line id."""
    ex = ead_examples(line_months(spark, base_dir)).filter(F.col("ead_ratio").isNotNull())
    ex = modeling.categorical_inputs(modeling.numeric_inputs(ex, EAD_NUMERIC_FEATURES), EAD_CATEGORICAL_FEATURES)
    ex = ex.withColumn("default_flag", F.lit(1)).withColumn("line_key", F.col("line_id").cast("string"))
    return split_assignment(ex, key="line_key").drop("line_key")


def ead_model_training(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                       config: dict = EAD_CONFIG) -> DataFrame:
    """Train the EAD model on defaulted lines, store it with its features and metrics; accuracy per split."""
    model_dir = model_dir or model_dir_for(spark, base_dir, "ead")
    table = staged(ead_table(spark, base_dir), "ead_examples")
    model = fit_regressor(table, EAD_NUMERIC_FEATURES, EAD_CATEGORICAL_FEATURES, "ead_ratio", config)
    scored = staged(model.transform(table).withColumn("ead_pred", clip(F.col("prediction"), 0.0, EAD_RATIO_CAP)).select(
        "line_id", "split", "ead_ratio", "ead_pred", "util_1m"), "ead_scores")
    metrics = split_accuracy(scored, "ead_ratio", "ead_pred")
    naive = modeling.regression_summary(scored, ["split"], "ead_ratio", "util_1m").select(
        "split", F.col("rmse").alias("last_utilisation_rmse"))
    _store(spark, model_dir, model, EAD_NUMERIC_FEATURES + EAD_CATEGORICAL_FEATURES, config,
           metrics.join(naive, "split", "left"), scored)
    return spark.read.parquet(f"{model_dir}/metrics").select("split", "rows", "rmse", "mae", "r2")


# ---------------------------------------------------------------- metrics of both

def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE, MAE, MAPE, R², MSLE and correlation of LGD and EAD predictions per split.

    For LGD the correlation is that of predicted and observed recovery rates
    (one minus the loss rate), which equals the loss-rate correlation.
    Models are trained and stored first when none is stored, both at once, as boosting
    is a long row of small jobs.
    """
    models = {"lgd": (lgd_model_training, "lgd_pred", "loss_rate"), "ead": (ead_model_training, "ead_pred", "ead_ratio")}
    folders = {name: model_dir_for(spark, base_dir, name) for name in models}
    missing = [name for name, folder in folders.items() if not path_exists(spark, f"{folder}/scores/_SUCCESS")]
    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        list(pool.map(lambda name: models[name][0](spark, base_dir, folders[name]), missing))
    out = []
    for name, (_, pred, label) in models.items():
        scored = spark.read.parquet(f"{folders[name]}/scores")
        m = modeling.regression_summary(scored, ["split"], label, pred)
        out.append(m.select(F.lit(name).alias("model"), "split", "rows", "rmse", "mae", "mape", "r2", "msle",
                            "correlation"))
    return out[0].unionByName(out[1])
