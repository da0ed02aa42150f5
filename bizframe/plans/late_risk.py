"""Late-delivery risk: learn the late flag of an order from its shipping
attributes and score every order.

Features are the shipping mode, the scheduled and real shipping days, the
difference between them, the market and the order region; the label and
the delivery status are never features.  Orders whose id is a multiple of
five are held out of training so accuracy can be measured on orders the
model never saw.  Training is Spark ML logistic regression, whose gradient
is a distributed tree aggregate over the orders, and scoring is a narrow
projection, so both scale with the order table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.plans import supply_chain
from bizframe.session import run_folder

CATEGORICAL = ["shipping_mode", "market", "order_region"]


def features(orders_df: DataFrame) -> DataFrame:
    """Numeric features with missing day counts flagged and zero-filled."""
    real = F.col("days_ship_real")
    sched = F.col("days_ship_scheduled")
    return orders_df.select(
        "order_id", F.col("late_delivery_risk").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        F.coalesce(real, F.lit(0)).cast("double").alias("real_days"),
        F.coalesce(sched, F.lit(0)).cast("double").alias("scheduled_days"),
        F.coalesce(real - sched, F.lit(0)).cast("double").alias("delay_days"),
        F.when(real > sched, 1.0).otherwise(0.0).alias("is_delayed"),
        F.when(real.isNull() | sched.isNull(), 1.0).otherwise(0.0).alias("days_missing"),
    )


def is_held_out(order_id) -> F.Column:
    return (order_id % F.lit(5)) == F.lit(0)


def fit(train: DataFrame) -> PipelineModel:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["real_days", "scheduled_days", "delay_days", "is_delayed", "days_missing",
                   *[f"{c}_vec" for c in CATEGORICAL]],
        outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train)


def late_risk_model(orders_df: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Train on labelled orders outside the hold-out and score every
    labelled order: (order_id, predicted, probability of late).

    With ``work_dir`` the feature table is written there once and read
    back, so fitting the indexers and the model's iterations do not
    recompute the order table from the raw extract each time.
    """
    data = features(orders_df.where(F.col("late_delivery_risk").isNotNull()))
    if work_dir is not None:
        data.write.mode("overwrite").parquet(work_dir)
        data = orders_df.sparkSession.read.parquet(work_dir)
    model = fit(data.where(~is_held_out(F.col("order_id"))))
    scored = model.transform(data)
    return scored.select("order_id", F.col("prediction").cast("int").alias("predicted"),
                         vector_to_array("probability")[1].cast("double").alias("probability"))


def holdout_accuracy(scored: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Accuracy of the predictions on the held-out orders."""
    truth = orders_df.select("order_id", "late_delivery_risk")
    held = scored.join(truth, "order_id").where(is_held_out(F.col("order_id")))
    return held.agg(F.avg((F.col("predicted") == F.col("late_delivery_risk")).cast("double")).alias("accuracy"),
                    F.count(F.lit(1)).alias("orders"))


def late_risk_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_risk_model(supply_chain.orders_job(spark, data_dir), run_folder(spark, "late_risk_features"))
