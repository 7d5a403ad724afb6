"""Abandoned carts from the clickstream as it arrives, for reminders.

Cart and purchase events are kept in a plain Parquet table by month. Within a day only a user's last purchase
decides whether one followed, and across midnight only the first of the next day, so a cart is judged from
two rows however much the user buys. Every micro-batch judges its own carts again and those that its
purchases may settle, and appends the verdicts; the latest verdict on a cart counts. A micro-batch that runs
twice adds the same events and verdicts again, which changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.functions.columns import norm_text
from tablecraft.operators.dedup import dedup_keep_latest
from tablecraft.streaming.jobs import arrivals

EVENTS = "event_id long, user_id long, event_ts timestamp_ntz, page string, kind string, day date, month date"
VERDICTS = "event_id long, user_id long, cart_ts timestamp_ntz, page string, abandoned boolean, batch_id long"
#: The day of events without a time.
NO_DAY = dt.date(1970, 1, 1)


def judge_carts(events: DataFrame, carts: DataFrame) -> DataFrame:
    """Adds `abandoned` to `carts`: no purchase by the same user among `events` at that time or up to 24 hours later."""
    bought = events.where("kind = 'purchase' AND user_id IS NOT NULL").groupBy("user_id", "day").agg(
        F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last")
    )
    same_day = bought.select("user_id", "day", "_last")
    next_day = bought.select("user_id", F.date_sub("day", 1).alias("day"), "_first")
    settled = (F.col("_last") >= F.col("event_ts")) | (F.col("_first") <= F.col("event_ts") + F.expr("INTERVAL 24 HOURS"))
    judged = carts.join(same_day, ["user_id", "day"], "left").join(next_day, ["user_id", "day"], "left")
    return judged.withColumn("abandoned", ~F.coalesce(settled, F.lit(False))).drop("_first", "_last")


def stream_abandoned_carts(spark: SparkSession, source: str, schema: T.StructType, table_root: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Publishes `add_to_cart` events that no purchase by the same user followed within 24 hours.

    Runs over what has arrived and stops; a later run goes on from the checkpoint. A purchase counts however
    late it arrives, and takes back carts reported before. Returns `event_id`, `user_id`, `cart_ts`, `page`
    of the carts abandoned as of now; `<table_root>/verdicts` also has those taken back.
    """
    stored, verdicts = f"{table_root}/events", f"{table_root}/verdicts"

    def add(batch: DataFrame, batch_id: int) -> None:
        kind, day = norm_text("event_type"), F.coalesce(F.to_date("event_ts"), F.lit(NO_DAY))
        new = batch.select("event_id", "user_id", "event_ts", "page", kind.alias("kind"), day.alias("day"), F.trunc(day, "month").alias("month"))
        new = new.where(F.col("kind").isin("add_to_cart", "purchase")).persist()
        new.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(stored)
        # a purchase may settle carts of its own day and of the day before; a NULL user is a user like any other here
        reached = F.when(F.col("kind") == "purchase", F.array("day", F.date_sub("day", 1))).otherwise(F.array("day"))
        touched = new.select("user_id", F.explode(reached).alias("day")).distinct().select(F.struct("user_id", "day").alias("_at"))
        days = {r.day for r in touched.select("_at.day").distinct().collect()}
        near = days | {d + dt.timedelta(days=1) for d in days}
        if days:
            events = spark.read.schema(EVENTS).parquet(stored).where(F.col("month").isin(*{d.replace(day=1) for d in near}) & F.col("day").isin(*near))
            carts = events.where("kind = 'add_to_cart'").dropDuplicates(["event_id"]).withColumn("_at", F.struct("user_id", "day"))
            judged = judge_carts(events, carts.join(touched, "_at", "left_semi").drop("_at"))
            judged.select("event_id", "user_id", F.col("event_ts").alias("cart_ts"), "page", "abandoned", F.lit(batch_id).cast("long").alias("batch_id")) \
                .write.mode("append").parquet(verdicts)
        new.unpersist()

    query = arrivals(spark, source, schema, files_per_batch).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    spark.createDataFrame([], VERDICTS).write.mode("append").parquet(verdicts)  # so that a stream without carts has a table too
    latest = dedup_keep_latest(spark.read.schema(VERDICTS).parquet(verdicts), ["event_id"], ["batch_id"])
    return latest.where("abandoned").select("event_id", "user_id", "cart_ts", "page")
