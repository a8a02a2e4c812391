"""Default, loss and exposure models: splits, stored artefacts, reload, scoring and attributions."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from lendscope.operators import modeling
from lendscope.plans import credit_lines, loss_models, pd_model, tape
from lendscope.sources.tables import schema_of


def test_stratified_split_counts_and_stability(spark, sf01_dir):
    split = tape.stratified_split(spark, sf01_dir)
    counts = {(r["default_flag"], r["split"]): r["count"] for r in split.groupBy("default_flag", "split").count().collect()}
    for cls in (0, 1):
        n = sum(v for (c, _), v in counts.items() if c == cls)
        for name, share in (("train", 0.70), ("validation", 0.15), ("test", 0.15)):
            assert abs(counts.get((cls, name), 0) - share * n) <= 1
    again = tape.stratified_split(spark, sf01_dir).repartition(7)
    assert split.exceptAll(again).count() == 0
    assert split.select("loan_id").distinct().count() == split.count()


def test_pd_model_stores_reloads_scores_and_explains(spark, sf01_dir, scratch_dir):
    model_dir = f"{scratch_dir}/pd"
    metrics = pd_model.train_pd_model(spark, sf01_dir, model_dir, cross_validate=False)
    by_split = {r["split"]: r for r in metrics.collect()}
    assert set(by_split) == {"train", "validation", "test"}
    assert by_split["test"]["auc"] > 0.5
    scored = pd_model.pd_batch_scoring(spark, sf01_dir, model_dir, f"{scratch_dir}/scores")
    assert scored.filter(~F.col("pd_score").between(0, 1)).count() == 0
    assert scored.count() == scored.select("loan_id").distinct().count()
    mean = {r["default_flag"]: r["m"] for r in scored.join(tape.stratified_split(spark, sf01_dir), "loan_id")
            .groupBy("default_flag").agg(F.avg("pd_score").alias("m")).collect()}
    assert mean[1] > mean[0]
    again = pd_model.pd_batch_scoring(spark, sf01_dir, model_dir, f"{scratch_dir}/scores2")
    assert scored.exceptAll(again).count() == 0
    top = pd_model.shap_explanations(spark, sf01_dir, model_dir, output_path=f"{scratch_dir}/shap")
    assert top.count() > 0
    rows = spark.read.parquet(f"{scratch_dir}/shap")
    features = pd_model.PD_NUMERIC + pd_model.PD_CATEGORICAL
    total = sum((F.col(f"`{f}`") for f in features), F.col("base_value"))
    assert rows.filter(F.abs(total - F.col("margin")) > 1e-6).count() == 0
    # The margin of the attributions is the model's own: p = 1 / (1 + exp(-2 margin)).
    joined = rows.join(scored, "loan_id")
    p = 1 / (1 + F.exp(-2 * F.col("margin")))
    assert joined.filter(F.abs(p - F.col("pd_score")) > 1e-6).count() == 0


def test_scoring_without_a_stored_model_fails(spark, sf01_dir, scratch_dir):
    try:
        pd_model.pd_batch_scoring(spark, sf01_dir, f"{scratch_dir}/none")
    except pd_model.ModelNotFoundError:
        return
    raise AssertionError("scoring ran without a stored model")


def test_ead_conversion_orders_exposures(spark, data_root):
    for sample in ("sf0.01", "odd"):
        ead = credit_lines.ead_conversion(spark, str(data_root / sample))
        bal = spark.read.parquet(str(data_root / sample / "credit_line_months.parquet")).select(
            "line_id", "month_end", "current_balance")
        bad = ead.join(bal, ["line_id", "month_end"]).filter(
            F.col("ead_typical").isNotNull()
            & ((F.col("ead_stressed") < F.col("ead_typical")) | (F.col("ead_typical") < F.col("current_balance"))))
        assert bad.count() == 0


def _trees(model_dir: str):
    return modeling.load_pipeline(model_dir).stages[-1]


def test_lgd_model_follows_its_settings(spark, sf01_dir, scratch_dir):
    """Trained with fewer trees than in production, which only the number of trees tells."""
    assert (loss_models.LGD_CONFIG["max_iter"], loss_models.LGD_CONFIG["max_depth"], loss_models.LGD_CONFIG["step_size"]) == (1000, 6, 0.05)
    metrics = loss_models.lgd_model_training(spark, sf01_dir, f"{scratch_dir}/lgd", {**loss_models.LGD_CONFIG, "max_iter": 15})
    assert {r["split"] for r in metrics.collect()} == {"train", "validation", "test"}
    trees = _trees(f"{scratch_dir}/lgd")
    assert trees.getNumTrees == 15 and max(tree.depth for tree in trees.trees) == 6
    scores = spark.read.parquet(f"{scratch_dir}/lgd/scores")
    assert scores.filter(~F.col("lgd_pred").between(0, 1) | ~F.col("lgd_conservative").between(0, 1)).count() == 0
    expected = F.least(F.col("lgd_pred") + 0.05, F.lit(1.0))
    assert scores.filter(F.abs(F.col("lgd_conservative") - expected) > 1e-12).count() == 0
    workouts = spark.read.parquet(f"{sf01_dir}/loan_workouts.parquet").filter("exposure_at_default > 0")
    assert scores.join(workouts, "loan_id", "left_semi").count() == workouts.count()


def test_ead_model_learns_from_usage_before_default(spark, sf01_dir, scratch_dir):
    assert (loss_models.EAD_CONFIG["max_iter"], loss_models.EAD_CONFIG["max_depth"], loss_models.EAD_CONFIG["step_size"]) == (800, 5, 0.08)
    metrics = {r["split"]: r for r in loss_models.ead_model_training(
        spark, sf01_dir, f"{scratch_dir}/ead", {**loss_models.EAD_CONFIG, "max_iter": 15}).collect()}
    trees = _trees(f"{scratch_dir}/ead")
    assert trees.getNumTrees == 15 and max(tree.depth for tree in trees.trees) == 5
    scores = spark.read.parquet(f"{scratch_dir}/ead/scores").toPandas()
    assert scores["ead_pred"].between(0, 1.5).all() and len(scores) == sum(r["rows"] for r in metrics.values())
    test = scores[scores["split"] == "test"]
    error = test["ead_pred"] - test["ead_ratio"]
    assert metrics["test"]["rmse"] == pytest.approx((error ** 2).mean() ** 0.5)
    assert metrics["test"]["mae"] == pytest.approx(error.abs().mean())


def test_regression_summary_on_worked_values(spark):
    rows = spark.createDataFrame([("a", 1.0, 2.0), ("a", 3.0, 3.0), ("a", 0.0, 1.0), ("a", None, 1.0)], "g string, y double, p double")
    row = modeling.regression_summary(rows, ["g"], "y", "p").first()
    assert row["rows"] == 3 and row["rmse"] == pytest.approx((2 / 3) ** 0.5) and row["mae"] == pytest.approx(2 / 3)
    assert row["mape"] == pytest.approx(0.5) and row["r2"] == pytest.approx(1 - 2 / (14 / 3))
    assert row["correlation"] == pytest.approx(0.9819805060619657)


def test_cross_validation_and_importances(spark, sf01_dir, scratch_dir):
    config = {**pd_model.PD_CONFIG, "max_iter": 5}
    folds = pd_model.cross_validated_auc(spark, sf01_dir, config).collect()
    assert [r["fold"] for r in sorted(folds, key=lambda r: r["fold"])] == [1, 2, 3, 4, 5]
    aucs = [r["auc"] for r in folds]
    assert folds[0]["mean_auc"] == pytest.approx(sum(aucs) / 5) and min(aucs) > 0.5
    assert folds[0]["std_auc"] == pytest.approx((sum((a - folds[0]["mean_auc"]) ** 2 for a in aucs) / 5) ** 0.5)
    assert sum(r["rows"] for r in folds) == tape.stratified_split(spark, sf01_dir).count()
    pd_model.train_pd_model(spark, sf01_dir, f"{scratch_dir}/pd", config, cross_validate=False)
    top = pd_model.feature_importance(spark, sf01_dir, f"{scratch_dir}/pd").collect()
    assert [r["rank"] for r in top] == list(range(1, 11)) and [r["importance"] for r in top] == sorted((r["importance"] for r in top), reverse=True)


def test_default_model_beats_the_grade_ranking(spark, data_root, scratch_dir):
    """On the largest sample, whose test rows hold enough defaults for a stable AUC."""
    folder = str(data_root / "sf0.1")
    metrics = pd_model.train_pd_model(spark, folder, f"{scratch_dir}/pd", cross_validate=False).filter("split = 'test'").first()
    grade = spark.read.parquet(f"{scratch_dir}/pd/grade_benchmark").filter("split = 'test'").first()
    assert metrics["auc"] > max(0.70, grade["grade_auc"])
    # Boosting ended where the validation rows' loss was least, and the stored settings say so.
    trees = _trees(f"{scratch_dir}/pd").getNumTrees
    settings = json.loads(spark.read.json(f"{scratch_dir}/pd/config").first()["config"])
    assert settings["max_iter"] == trees < pd_model.PD_CONFIG["max_iter"]


def test_small_books_train_in_few_tasks(spark):
    """However many partitions the examples come in, each level of a tree is one task for a few rows."""
    value = (F.col("id") * 37 % 101).cast("double")
    rows = spark.range(400).select(
        F.col("id").cast("string").alias("loan_id"), (value > 60).cast("int").alias("default_flag"),
        *[(value + k).alias(c) for k, c in enumerate(pd_model.PD_NUMERIC)], *[F.lit("A").alias(c) for c in pd_model.PD_CATEGORICAL])
    spark.sparkContext.setJobGroup("few-tasks", "default model on many partitions")
    try:
        pd_model.fit_pd_pipeline(rows.repartition(40), {**pd_model.PD_CONFIG, "max_iter": 2})
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("few-tasks") for s in tracker.getJobInfo(job).stageIds]
    levels = [s.numTasks for s in stages if s is not None and "RandomForest" in s.name]
    assert levels and max(levels) == 1


def test_small_loss_tables_are_prepared_in_few_tasks(spark, scratch_dir):
    """However many partitions a shuffle has, each step of fitting the inputs is one task for a few rows."""
    workouts = [{"workout_id": i, "loan_id": f"L{i}", "issue_d": date(2020, 1 + i % 12, 1), "default_month": date(2022, 1, 31), "grade": "ABC"[i % 3],
                 "loan_amnt": 1000.0 + i, "exposure_at_default": 900.0, "recovered_amount": float(i * 7 % 900)} for i in range(60)]
    for name, rows in (("loan_workouts", workouts), ("loan_tape", [{"loan_id": "T1", "loan_status": "Fully Paid"}])):
        columns = schema_of(name)
        spark.createDataFrame([tuple(r.get(c) for c in columns.names) for r in rows], columns).write.parquet(f"{scratch_dir}/{name}.parquet")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.sparkContext.setJobGroup("few-loss-tasks", "loss model after shuffles of many partitions")
    try:
        loss_models.lgd_model_training(spark, scratch_dir, f"{scratch_dir}/lgd", {**loss_models.LGD_CONFIG, "max_iter": 2})
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("few-loss-tasks") for s in tracker.getJobInfo(job).stageIds]
    fitted = [s.numTasks for s in stages if s is not None and "modeling.py" in s.name]
    assert fitted and max(fitted) == 1


def test_splits_do_not_broadcast_the_rows(spark, scratch_dir, capsys):
    """Only tables with a row per class or bucket go to every executor, however small the files are."""
    spark.range(500).select(F.col("id").cast("string").alias("loan_id"), (F.col("id") % 5 == 0).cast("int").alias("default_flag")).write.parquet(f"{scratch_dir}/loans")
    split = tape.split_assignment(spark.read.parquet(f"{scratch_dir}/loans"))
    assert len(split.collect()) == 500
    split.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [" in line and "_h#" in line]
    assert joins and not any("Broadcast" in line for line in joins)
