"""Default-probability model on the loan tape: train, evaluate, cross-validate, store, score and explain.

The tape is prepared once (null markers, dates, clean status, targets and
derived features).  Each loan gets a reproducible split (70/15/15 within each
default class) and fold from a seeded hash of its id.  Preprocessing is fitted
on training rows only.  Inputs and tree settings were chosen by AUC without the
test rows, which are only reported.  Every metric is an aggregation
over the scored table, per split.

Artefacts live under a model folder (by default in the session's shared
checkpoint folder, keyed by the data folder), so a later scoring job in any
session on the cluster finds the stored model.
"""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.tape import tape_features
from lendscope.operators import metrics as M
from lendscope.operators import modeling
from lendscope.operators import treeshap
from lendscope.plans.tape import prepared_tape, split_assignment
from lendscope.session import checkpoint_root, work_path

log = logging.getLogger(__name__)

# Application and bureau inputs known at origination.  Outcome columns
# (payments, recoveries, outstanding principal, status) are left out: they leak
# the target.  Line-usage fields exist only for revolving lines and are left out too.
# Further bureau fields and labels (open accounts, revolving balance, home ownership and the like) did not
# raise the cross-validated AUC of the training and validation rows.
PD_NUMERIC = ["loan_amnt", "funded_amnt", "int_rate", "installment", "annual_inc", "dti", "fico_range_low",
              "fico_range_high", "term_months", "dti_installment", "credit_history_length", "loan_to_income",
              "fico_avg", "high_risk_grade"]
PD_CATEGORICAL = ["grade", "sub_grade", "purpose"]
OUTCOME_COLUMNS = ["loan_status", "loan_status_clean", "out_prncp", "total_pymnt", "total_rec_prncp", "recoveries",
                   "loss_amount", "loss_rate", "ead_amount", "ead_ratio", "last_pymnt_d", "next_pymnt_d",
                   "payment_ratio"]

# Boosted-tree settings.  Leaves hold at least 8% of the training weight: without that
# the AUC on the validation rows falls by 0.04 or more.
PD_CONFIG = {
    "max_depth": 6, "step_size": 0.1, "subsampling_rate": 0.8, "feature_subset": "0.8",
    "max_iter": 60, "min_leaf_fraction": 0.08,
    "max_bins": 64, "seed": 42, "threshold": 0.5,
}
AUC_FLOOR = 0.70
GRADE_RISK = {"A": 0, "B": 1, "C": 2, "D": 3, "E": 4, "F": 5, "G": 6}


def model_dir_for(spark: SparkSession, base_dir: str, name: str = "pd") -> str:
    """The default model folder of a data folder, in the shared checkpoint folder."""
    digest = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/lendscope/models/{name}/{digest}"


def model_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per loan: id, default flag, split, fold and the model inputs."""
    tape = prepared_tape(spark, base_dir)
    feats = tape_features()
    derived = tape.withColumns({
        "term_months": F.regexp_extract(F.col("term"), r"(\d+)", 1).try_cast("double"),
        **{k: feats[k] for k in ("dti_installment", "credit_history_length", "loan_to_income", "fico_avg")},
        "high_risk_grade": feats["high_risk_grade"].cast("double"),
    })
    derived = modeling.numeric_inputs(derived, PD_NUMERIC)
    derived = modeling.categorical_inputs(derived, PD_CATEGORICAL)
    table = derived.select("loan_id", "default_flag", *PD_NUMERIC, *PD_CATEGORICAL)
    return split_assignment(table)


def staged(table: DataFrame, name: str) -> DataFrame:
    """The table written once and read back in as many parts as its size calls for.

    Fitting and judging a model read it in hundreds of small jobs.  A cached table would keep
    the partitions of its last shuffle, each a task in every job, however few rows it has.
    """
    spark = table.sparkSession
    path = work_path(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def _classifier(config: dict) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features", labelCol="label", maxDepth=config["max_depth"], stepSize=config["step_size"],
        subsamplingRate=config["subsampling_rate"], featureSubsetStrategy=config["feature_subset"],
        maxIter=config["max_iter"], maxBins=config["max_bins"], seed=config["seed"],
        minWeightFractionPerNode=config["min_leaf_fraction"],
    )


def fit_pd_pipeline(train: DataFrame, config: dict = PD_CONFIG, validation: DataFrame | None = None) -> PipelineModel:
    """Preprocessing and trees, both fitted on ``train``.

    With ``validation`` rows, boosting ends where their loss is least.  Spark's own early
    stopping ends at the first tree that does not help, which noise brings on too soon; so
    all trees are grown and judged, and the model is fitted again with the best number,
    which gives the same first trees.
    """
    prep = modeling.fit_preprocessing(train, PD_NUMERIC, PD_CATEGORICAL)
    labelled = lambda rows: modeling.boosting_rows(prep.transform(rows), "default_flag", "loan_id")
    fit_rows = labelled(train)
    trees = _classifier(config).fit(fit_rows)
    if validation is not None and not validation.isEmpty():
        losses = trees.evaluateEachIteration(labelled(validation))
        best = losses.index(min(losses)) + 1
        if best < len(losses):
            trees = _classifier({**config, "max_iter": best}).fit(fit_rows)
    return PipelineModel(stages=[*prep.stages, trees])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``pd_score``, the model's probability of default."""
    return model.transform(rows).withColumn("pd_score", modeling.positive_probability())


def evaluation(scored: DataFrame, groups: list[str], cut: float = 0.5) -> DataFrame:
    """rows, defaults, AUC, Gini, KS, log loss and threshold metrics per group."""
    s = scored.select(*groups, F.col("pd_score").alias("score"), F.col("default_flag").alias("target"))
    rank = M.ranking_metrics(s, groups).select(*groups, "auc", "ks")
    ll = M.log_loss(s, groups).select(*groups, "log_loss")
    th = M.threshold_counts(s, groups, cut).select(*groups, "rows", (F.col("tp") + F.col("fn")).alias("defaults"),
                                                    "precision", "recall", "f1", "accuracy")
    out = th.join(rank, groups, "left").join(ll, groups, "left")
    return out.select(*groups, "rows", "defaults", "auc", (2 * F.col("auc") - 1).alias("gini"), "ks", "log_loss",
                      "precision", "recall", "f1", "accuracy")


def grade_ranking_auc(table: DataFrame, groups: list[str]) -> DataFrame:
    """AUC of ranking loans by grade alone (A safest), the benchmark the model must beat."""
    risk = F.element_at(F.create_map(*[x for k, v in GRADE_RISK.items() for x in (F.lit(k), F.lit(v))]),
                        F.col("grade"))
    s = table.select(*groups, risk.cast("double").alias("score"), F.col("default_flag").alias("target"))
    return M.ranking_metrics(M.labelled(s), groups).select(*groups, F.col("auc").alias("grade_auc"))


def cross_validation(table: DataFrame, config: dict = PD_CONFIG, folds: int = 5, parallelism: int = 5) -> DataFrame:
    """Per fold: a fresh pipeline fitted on the other folds and scored on it; exact AUC, mean and population std."""
    spark = table.sparkSession

    def run_fold(k: int):
        model = fit_pd_pipeline(table.filter(F.col("fold") != k), config)
        scored = score(model, table.filter(F.col("fold") == k))
        return evaluation(scored, ["fold"]).select("fold", "rows", "defaults", "auc").first()

    # The folds are independent fits; like CrossValidator's ``parallelism`` they
    # are submitted from threads so their jobs share the cluster.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        per_fold = list(pool.map(run_fold, range(1, folds + 1)))
    aucs = [r["auc"] for r in per_fold if r["auc"] is not None]
    mean = sum(aucs) / len(aucs) if aucs else None
    std = (sum((a - mean) ** 2 for a in aucs) / len(aucs)) ** 0.5 if aucs else None
    rows = [(int(r["fold"]), int(r["rows"]), int(r["defaults"]), r["auc"], mean, std) for r in per_fold]
    return spark.createDataFrame(
        rows, "fold int, rows bigint, defaults bigint, auc double, mean_auc double, std_auc double")


def train_pd_model(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                   config: dict = PD_CONFIG, cross_validate: bool = True) -> DataFrame:
    """Train, evaluate per split, cross-validate, store and verify the stored model; returns the split metrics."""
    model_dir = model_dir or model_dir_for(spark, base_dir)
    table = staged(model_table(spark, base_dir), "pd_examples")
    model = fit_pd_pipeline(table.filter(F.col("split") == "train"), config, table.filter(F.col("split") == "validation"))
    config = {**config, "max_iter": model.stages[-1].getNumTrees}
    scored = staged(score(model, table).select("loan_id", "split", "default_flag", "pd_score"), "pd_training_scores")
    split_metrics = evaluation(scored, ["split"]).cache()
    bench = grade_ranking_auc(table, ["split"])
    features = PD_NUMERIC + PD_CATEGORICAL
    importances = modeling.importance_table(spark, model.stages[-1].featureImportances, features)
    extra = {"grade_benchmark": bench}
    if cross_validate:
        extra["cross_validation"] = cross_validation(table, config)
    modeling.save_artefacts(spark, model_dir, model, features, {**config, "base_dir": base_dir},
                            split_metrics, importances, extra)
    _check_reload(model_dir, table, scored)
    test = split_metrics.join(bench, "split").filter(F.col("split") == "test").first()
    if test is not None and (test["auc"] is None or test["auc"] <= max(AUC_FLOOR, test["grade_auc"] or 0)):
        log.warning("test AUC %s does not exceed the floor %s and the grade-only AUC %s",
                    test["auc"], AUC_FLOOR, test["grade_auc"])
    return split_metrics


def _check_reload(model_dir: str, table: DataFrame, scored: DataFrame) -> None:
    """Reload the stored pipeline and require identical scores."""
    again = score(modeling.load_pipeline(model_dir), table).select("loan_id", F.col("pd_score").alias("_again"))
    diff = scored.select("loan_id", "pd_score").join(again.hint("merge"), "loan_id").agg(
        F.max(F.abs(F.col("pd_score") - F.col("_again"))).alias("d")).first()["d"]
    if diff is not None and diff > 1e-12:
        raise RuntimeError(f"reloaded model scores differ by {diff}")


def pd_model_training(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the default model and return rows, defaults, AUC, Gini, KS, log loss and threshold metrics per split."""
    return train_pd_model(spark, base_dir, model_dir).select(
        "split", "rows", "defaults", "auc", "gini", "ks", "log_loss", "precision", "recall", "f1", "accuracy")


def cross_validated_auc(spark: SparkSession, base_dir: str, config: dict = PD_CONFIG) -> DataFrame:
    """Five-fold stratified cross-validated AUC: per fold rows, defaults and AUC, with mean and population std."""
    table = staged(model_table(spark, base_dir), "pd_examples")
    return cross_validation(table, config)


class ModelNotFoundError(FileNotFoundError):
    """No stored model in the model folder."""


def stored_model(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> tuple[str, PipelineModel]:
    model_dir = model_dir or model_dir_for(spark, base_dir)
    try:
        return model_dir, modeling.load_pipeline(model_dir)
    except Exception as exc:
        raise ModelNotFoundError(f"no stored default model in {model_dir}; train it first") from exc


def validate_scores(scores: DataFrame, col: str = "pd_score", low: float = 0.0, high: float = 1.0) -> dict:
    """Range and constancy of scores; a failure is logged as a warning, never raised."""
    s = F.col(col)
    row = scores.agg(F.count_if(s.isNull() | F.isnan(s) | ~s.between(low, high)).alias("outside"),
                     F.min(s).alias("mn"), F.max(s).alias("mx"), F.count(F.lit(1)).alias("rows")).first()
    report = {"rows": row["rows"], "outside": row["outside"], "all_equal": row["rows"] > 0 and row["mn"] == row["mx"]}
    if report["outside"]:
        log.warning("%s scores outside [%s, %s]", report["outside"], low, high)
    if report["all_equal"]:
        log.warning("all %s scores are equal", report["rows"])
    return report


def pd_batch_scoring(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                     output_path: str | None = None) -> DataFrame:
    """Score every tape loan with the stored default model, validate the scores and write the scored table."""
    _, model = stored_model(spark, base_dir, model_dir)
    scored = score(model, model_table(spark, base_dir)).select("loan_id", "pd_score")
    path = output_path or work_path(spark, "pd_scores")
    scored.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    validate_scores(stored)
    return stored


def feature_importance(spark: SparkSession, base_dir: str, model_dir: str | None = None, top: int = 10) -> DataFrame:
    """Top features of the stored default model by the trees' own importance (trained first if none is stored)."""
    model_dir = model_dir or model_dir_for(spark, base_dir)
    try:
        stored_model(spark, base_dir, model_dir)
    except ModelNotFoundError:
        train_pd_model(spark, base_dir, model_dir, cross_validate=False)
    return spark.read.parquet(f"{model_dir}/importances").filter(F.col("rank") <= top).orderBy("rank")


def shap_explanations(spark: SparkSession, base_dir: str, model_dir: str | None = None, top: int = 20,
                      output_path: str | None = None) -> DataFrame:
    """Per-loan TreeSHAP attributions of the default model's margin for every tape loan, written as a table;
    returns the top features by mean absolute attribution."""
    model_dir = model_dir or model_dir_for(spark, base_dir)
    try:
        _, model = stored_model(spark, base_dir, model_dir)
    except ModelNotFoundError:
        train_pd_model(spark, base_dir, model_dir, cross_validate=False)
        _, model = stored_model(spark, base_dir, model_dir)
    features = modeling.load_features(spark, model_dir)
    gbt = model.stages[-1]
    trees = treeshap.read_trees(spark, f"{model_dir}/pipeline/stages/{len(model.stages) - 1}_{gbt.uid}",
                                list(gbt.treeWeights))
    prep = PipelineModel(stages=model.stages[:-1])
    rows = prep.transform(model_table(spark, base_dir))
    explained = treeshap.explain(rows, trees, "loan_id", "features", features)
    path = output_path or work_path(spark, "pd_attributions")
    explained.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    long = stored.unpivot(["loan_id"], features, "feature", "attribution")
    summary = long.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"),
                                          F.avg("attribution").alias("mean_attribution"))
    # One row per feature: the ranking window spans the feature list only.
    order = Window.orderBy(F.col("mean_abs_attribution").desc(), "feature")
    return summary.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).orderBy("rank")
