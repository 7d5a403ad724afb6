"""Purchase-propensity model for browsing sessions, trained with Spark ML on the clickstream."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import micros_between
from tablecraft.plans.common import unique_events
from tablecraft.sources.tables import read_table
from tablecraft.sources.workspace import shared_checkpoint_dir

EARLY_TYPES = ["view", "scroll", "click", "add_to_cart", "login", "error"]


def session_features(events: DataFrame, early: int = 5) -> DataFrame:
    """Sessions at each of their first `early` events (`n_events`): features of the events so far, and as
    label whether a purchase follows. `is_latest` marks the last of these moments that a session has.

    Moments after a purchase are left out, since there is nothing to predict for them. Sessions that end
    at a moment stand beside those that go on from it, so a short history doesn't give the label away.
    """
    e = unique_events(events, ["user_id", "session_id", "event_ts", "event_type", "page", "device"]).where(
        F.col("session_id").isNotNull()
    )
    session = Window.partitionBy("session_id")
    bought = F.col("kind") == "purchase"
    e = e.withColumn("_nth", F.row_number().over(session.orderBy("event_ts", "event_id"))).select(
        "*",
        F.min("user_id").over(session).alias("_user"),
        F.max("_nth").over(session).alias("_size"),
        F.coalesce(F.max(F.when(bought, F.col("_nth"))).over(session), F.lit(0)).alias("_last_purchase"),
    )
    moments = e.where(F.col("_nth") <= early).withColumn(
        "n_events", F.explode(F.sequence("_nth", F.least("_size", F.lit(early))))
    )
    first, last = F.min("event_ts"), F.max("event_ts")
    return (
        moments.groupBy("session_id", "n_events")
        .agg(
            F.max((F.col("_last_purchase") > F.col("n_events")).cast("double")).alias("label"),
            F.min("_user").alias("user_id"),
            F.max(F.col("n_events") == F.least("_size", F.lit(early))).alias("is_latest"),
            F.count_if(bought).alias("_bought"),
            *[F.count_if(F.col("kind") == t).cast("double").alias(f"f_{t}") for t in EARLY_TYPES],
            F.size(F.collect_set("page")).cast("double").alias("f_pages"),
            F.coalesce(micros_between(first, last) / F.lit(1e6), F.lit(0.0)).cast("double").alias("f_span_s"),
            F.count_if(F.col("device").isNull()).cast("double").alias("f_no_device"),
            F.coalesce(F.hour(first), F.lit(0)).cast("double").alias("f_hour"),
            F.max("n_events").cast("double").alias("f_events"),
        )
        .where(F.col("_bought") == 0)
        .drop("_bought")
    )


FEATURES = [f"f_{t}" for t in EARLY_TYPES] + ["f_pages", "f_span_s", "f_no_device", "f_hour", "f_events"]


def train_propensity(sessions: DataFrame, holdout_share: float = 0.2):
    """Fits scaled logistic regression on the sessions outside a hash-chosen hold-out; returns (model, scored).

    The model learns from all moments of the sessions. `scored` has every session once, at its latest
    moment, with its purchase score, the events that the score rests on and whether it was held out.
    """
    split = (F.pmod(F.xxhash64("session_id"), F.lit(1000)) < int(holdout_share * 1000)).alias("is_holdout")
    shared_checkpoint_dir(sessions.sparkSession)
    data = sessions.withColumn("is_holdout", split).checkpoint()
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(data.where(~F.col("is_holdout")))
    scored = model.transform(data.where("is_latest")).withColumn("purchase_score", vector_to_array("probability")[1])
    return model, scored.select("session_id", "user_id", "label", "purchase_score", "is_holdout", "n_events")


def session_purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Browsing sessions at their fifth event, or their last if they have fewer, with the model's score that a
    purchase follows; sessions that have bought by then are left out."""
    _model, scored = train_propensity(session_features(read_table(spark, folder, "web_events")))
    return scored
