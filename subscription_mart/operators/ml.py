"""Churn model and subscriber segments with Spark ML.

Both train and score on the cluster: feature encoding, logistic
regression and k-means are Spark ML estimators over DataFrames, so nothing
is collected to the driver but model coefficients and cluster centres.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_mart.session import checkpoint_dir
from subscription_mart.sources.sinks import current_version, publish_table, read_published

# Attributes a churn model may learn from (never the churn flag itself,
# total charges, which grow until a subscriber leaves, or the id).
CHURN_CATEGORICAL = [
    "gender", "is_senior_citizen", "has_partner", "has_dependents", "contract_type",
    "paperless_billing", "payment_method", "has_phone_service", "multiple_lines", "internet_service",
    "online_security", "online_backup", "device_protection", "tech_support", "streaming_tv",
    "streaming_movies", "tenure_segment", "customer_value_segment",
]
CHURN_NUMERIC = ["tenure_months", "monthly_charges"]
HOLDOUT_FRACTION = 0.2
# Passes within which the segments must settle; they usually do within 30.
MAX_PASSES = 300


@dataclass
class ChurnModelResult:
    """Scores of every clean subscriber row, the fitted model and its quality on held-out rows."""

    scores: DataFrame
    model: PipelineModel
    holdout_auc: float
    metrics: DataFrame


def _churn_pipeline() -> Pipeline:
    idx = [f"{c}_idx" for c in CHURN_CATEGORICAL]
    vec = [f"{c}_vec" for c in CHURN_CATEGORICAL]
    num = [f"{c}_num" for c in CHURN_NUMERIC]
    return Pipeline(stages=[
        StringIndexer(inputCols=CHURN_CATEGORICAL, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        Imputer(inputCols=CHURN_NUMERIC, outputCols=num, strategy="median"),
        VectorAssembler(inputCols=vec + num, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def churn_features(clean_subscribers: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Model input: id, the attributes a churn model may learn from, and the 0/1 label (NULL if unknown)."""
    label = F.when(F.col("churn_flag") == "YES", 1.0).when(F.col("churn_flag") == "NO", 0.0)
    return clean_subscribers.select(
        "customer_id", *CHURN_CATEGORICAL,
        *[F.col(c).cast("double").alias(c) for c in CHURN_NUMERIC],
        label.alias("label"), *carry)


def score_churn(model: PipelineModel, clean_subscribers: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Churn probability and 0/1 prediction of every clean subscriber row under a fitted model.

    Missing attributes, and values the model has never seen, are scored too.
    Columns named in ``carry`` follow the id.
    """
    scored = model.transform(churn_features(clean_subscribers, carry)).withColumn(
        "churn_probability", vector_to_array("probability")[1])
    return scored.select("customer_id", *carry, "churn_probability",
                         (F.col("churn_probability") >= 0.5).cast("int").alias("predicted_churn"))


def churn_model(clean_subscribers: DataFrame, seed: int = 42, model_path: str | None = None,
                overwrite_model: bool = False) -> ChurnModelResult:
    """Train on a seeded 80% of labelled rows, report held-out AUC, score every row.

    Rows whose churn flag is neither YES nor NO are scored but never
    trained on.  With ``model_path`` the fitted pipeline is saved there,
    with a one-row ``metrics`` table (held-out AUC and log loss, training and
    held-out rows) beside it.  The split is drawn once and materialised (checkpointed),
    so training, evaluation and scoring all see the same split.
    """
    checkpoint_dir(clean_subscribers.sparkSession)
    data = churn_features(clean_subscribers).withColumn("_u", F.rand(seed))
    data = data.withColumn(
        "in_holdout", F.col("label").isNotNull() & (F.col("_u") < HOLDOUT_FRACTION)).checkpoint(eager=True)
    train = data.where(F.col("label").isNotNull() & ~F.col("in_holdout"))
    model = _churn_pipeline().fit(train)
    scored = model.transform(data).withColumn(
        "churn_probability", vector_to_array("probability")[1])
    holdout = scored.where("in_holdout")
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(holdout)
    counts = data.agg(F.count_if(F.col("label").isNotNull() & ~F.col("in_holdout")).alias("training_rows"),
                      F.count_if("in_holdout").alias("holdout_rows"))
    p = F.least(F.greatest("churn_probability", F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = holdout.agg(F.avg(-F.log(F.when(F.col("label") == 1, p).otherwise(1 - p))).alias("log_loss"),
                       F.count_distinct("label").alias("classes"))
    metrics = counts.crossJoin(loss).select(
        F.when(F.col("classes") == 2, F.lit(auc)).alias("holdout_auc"), "log_loss", "training_rows", "holdout_rows")
    if model_path:
        writer = model.write().overwrite() if overwrite_model else model.write()
        writer.save(model_path)
        mode = "overwrite" if overwrite_model else "errorifexists"
        metrics.write.mode(mode).parquet(f"{model_path.rstrip('/')}/metrics")
    scores = scored.select(
        "customer_id", "churn_probability",
        (F.col("churn_probability") >= 0.5).cast("int").alias("predicted_churn"),
        "in_holdout")
    return ChurnModelResult(scores=scores, model=model, holdout_auc=auc, metrics=metrics)


def publish_churn_model(clean_subscribers: DataFrame, target: str) -> ChurnModelResult:
    """Train the churn model and make it the current one under ``target``.

    Each model lies in a folder of its own.  The published table names the
    current one and holds its metrics; it changes in one step, after the
    model is complete.
    """
    path = f"{target.rstrip('/')}/model-{uuid.uuid4().hex[:12]}"
    result = churn_model(clean_subscribers, model_path=path)
    publish_table(result.metrics.withColumn("model_path", F.lit(path)), target)
    return result


def load_churn_model(spark: SparkSession, target: str) -> PipelineModel | None:
    """The current churn model under ``target``, if one has been published."""
    if current_version(spark, target) is None:
        return None
    return PipelineModel.load(read_published(spark, target).first()["model_path"])


def subscriber_segments(clean_subscribers: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster subscribers by standardised tenure and monthly charge with k-means.

    Both values are standardised by their mean and population standard
    deviation.  Lloyd iterations run until no centre moves by more than
    1e-9, so every row's centre is its nearest and each centre is the mean of
    its rows.  It is an error if they do not settle.
    """
    checkpoint_dir(clean_subscribers.sparkSession)
    rows = clean_subscribers.where(
        F.col("tenure_months").isNotNull() & F.col("monthly_charges").isNotNull()).select(
        "customer_id", "tenure_months", "monthly_charges")
    stats = rows.agg(
        F.avg(F.col("tenure_months").cast("double")).alias("mt"),
        F.stddev_pop(F.col("tenure_months").cast("double")).alias("st"),
        F.avg(F.col("monthly_charges").cast("double")).alias("mc"),
        F.stddev_pop(F.col("monthly_charges").cast("double")).alias("sc")).first()

    def z(c: str, mean: float | None, std: float | None) -> F.Column:
        if not std:
            return F.lit(0.0)
        return (F.col(c).cast("double") - F.lit(mean)) / F.lit(std)

    standardised = rows.select(
        "customer_id", "tenure_months", "monthly_charges",
        z("tenure_months", stats["mt"], stats["st"]).alias("zt"),
        z("monthly_charges", stats["mc"], stats["sc"]).alias("zc"),
    ).checkpoint(eager=True)
    points = VectorAssembler(inputCols=["zt", "zc"], outputCol="features").transform(standardised)
    model = KMeans(k=k, seed=seed, maxIter=MAX_PASSES, tol=1e-9, featuresCol="features",
                   predictionCol="segment_id").fit(points)
    if model.summary.numIter >= MAX_PASSES:
        raise RuntimeError(f"subscriber segments did not settle within {MAX_PASSES} passes")
    spark = clean_subscribers.sparkSession
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "segment_id int, centre_tenure double, centre_charge double")
    assigned = model.transform(points).select("customer_id", "tenure_months", "monthly_charges",
                                              F.col("segment_id").cast("int"))
    return assigned.join(F.broadcast(centres), "segment_id").select(
        "customer_id", "tenure_months", "monthly_charges", "segment_id", "centre_tenure", "centre_charge")
