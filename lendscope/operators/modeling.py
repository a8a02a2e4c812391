"""Model pipelines: preprocessing fitted on training rows, boosted trees, stored artefacts and metrics.

Preprocessing is a Spark ML pipeline (label indexing in text order with a
spare code for unseen labels, median imputation, assembly, standardisation)
fitted on the training split only.  Label codes enter the trees as plain
numbers: the standardised vector carries no categorical metadata, so large
categories never run into ``maxBins``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import ElementwiseProduct, Imputer, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MISSING_LABEL = "nan"
# Rows that one task of the boosting handles; small books train in few tasks, as every tree costs a round of them per level.
ROWS_PER_TASK = 200_000


def categorical_inputs(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Categorical columns as text with null as its own label."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LABEL)) for c in categorical})


def numeric_inputs(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Numeric columns as double with NaN as null."""
    def clean(c: str) -> Column:
        x = F.col(c).cast("double")
        return F.when(~F.isnan(x), x)
    return df.withColumns({c: clean(c) for c in numeric})


def preprocessing(numeric: Sequence[str], categorical: Sequence[str], empty: Sequence[str] = ()) -> Pipeline:
    """Index, impute, assemble and standardise; the feature order is numeric then categorical.

    ``empty`` names numeric columns with no value in the fitting rows: they
    have no median, so they are filled with 0 (and then standardise to 0).
    """
    numeric, categorical = list(numeric), list(categorical)
    stages = []
    idx_cols = [f"{c}__code" for c in categorical]
    if categorical:
        stages.append(StringIndexer(inputCols=categorical, outputCols=idx_cols, stringOrderType="alphabetAsc",
                                    handleInvalid="keep"))
    imputed = [c for c in numeric if c not in empty]
    if imputed:
        stages.append(Imputer(inputCols=imputed, outputCols=[f"{c}__filled" for c in imputed], strategy="median"))
    if empty:
        fills = ", ".join(f"coalesce(`{c}`, 0D) AS `{c}__filled`" for c in empty)
        stages.append(SQLTransformer(statement=f"SELECT *, {fills} FROM __THIS__"))
    imp_cols = [f"{c}__filled" for c in numeric]
    stages.append(VectorAssembler(inputCols=imp_cols + idx_cols, outputCol="_raw_features", handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="_raw_features", outputCol="_sample_scaled", withMean=True, withStd=True))
    return Pipeline(stages=stages)


def fit_preprocessing(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> PipelineModel:
    """Fit the preprocessing on ``train``, filling numeric columns that are empty there with 0."""
    numeric = list(numeric)
    counts = train.agg(*[F.count(c).alias(c) for c in numeric]).first() if numeric else None
    empty = [c for c in numeric if counts is not None and counts[c] == 0]
    fitted = preprocessing(numeric, categorical, empty=empty).fit(train)
    # Spark scales by the sample standard deviation; this factor makes it that of the population.
    rows = train.count()
    factor = (rows / (rows - 1)) ** 0.5 if rows > 1 else 1.0
    width = len(numeric) + len(list(categorical))
    rescale = ElementwiseProduct(scalingVec=Vectors.dense([factor] * width), inputCol="_sample_scaled", outputCol="features")
    return PipelineModel(stages=[*fitted.stages, rescale])


def boosting_rows(rows: DataFrame, label: str, key: str) -> DataFrame:
    """``features`` and ``label`` of preprocessed rows, in as many partitions as their number calls for.

    Boosting starts a task per partition for every level of every tree, and each reports to the driver.
    Rows are dealt and ordered by ``key``, since the trees' row samples depend on the place of a row.
    """
    n_tasks = 1 + rows.count() // ROWS_PER_TASK
    dealt = rows.select(key, "features", F.col(label).cast("double").alias("label")).repartition(n_tasks, key)
    return dealt.sortWithinPartitions(key).select("features", "label")


def positive_probability(prob_col: str = "probability") -> Column:
    return vector_to_array(F.col(prob_col))[1]


def save_artefacts(spark: SparkSession, model_dir: str, model: PipelineModel, features: Sequence[str],
                   config: dict, metrics: DataFrame | None = None, importances: DataFrame | None = None,
                   extra: dict[str, DataFrame] | None = None) -> None:
    """Store the fitted pipeline, its feature list and configuration, metrics and importances."""
    root = model_dir.rstrip("/")
    model.write().overwrite().save(f"{root}/pipeline")
    spark.createDataFrame([(i, f) for i, f in enumerate(features)], "position int, feature string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{root}/features")
    spark.createDataFrame([(json.dumps(config, sort_keys=True),)], "config string") \
        .coalesce(1).write.mode("overwrite").json(f"{root}/config")
    for name, table in {"metrics": metrics, "importances": importances, **(extra or {})}.items():
        if table is not None:
            table.write.mode("overwrite").parquet(f"{root}/{name}")


def load_pipeline(model_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{model_dir.rstrip('/')}/pipeline")


def load_features(spark: SparkSession, model_dir: str) -> list[str]:
    rows = spark.read.parquet(f"{model_dir.rstrip('/')}/features").orderBy("position").collect()
    return [r["feature"] for r in rows]


def importance_table(spark: SparkSession, importances, features: Sequence[str], top: int | None = None) -> DataFrame:
    """The trees' own importance per feature, largest first, ranked from 1."""
    values = importances.toArray().tolist()
    ranked = sorted(zip(features, values), key=lambda p: (-p[1], p[0]))
    if top is not None:
        ranked = ranked[:top]
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


def regression_summary(df: DataFrame, groups: Sequence[str], label: str, prediction: str) -> DataFrame:
    """rows, RMSE, MAE, R² (1 − SSE/SST about the group mean), MAPE over non-zero labels and MSLE
    (over labels and predictions above −1) per group."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    err = p - y
    g = df.filter(y.isNotNull() & p.isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.sum(y * y) - F.pow(F.sum(y), 2) / F.count(F.lit(1))).alias("_sst"),
        F.avg(F.when(y != 0, F.abs(err / y))).alias("mape"),
        F.avg(F.when((y > -1) & (p > -1), F.pow(F.log1p(p) - F.log1p(y), 2))).alias("msle"),
        F.corr(y, p).alias("correlation"),
    )
    r2 = F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
    return g.withColumn("r2", r2).drop("_sse", "_sst")
