"""Continuous versions of the clickstream, sales, sensor and ledger jobs.

Every job runs with `trigger(availableNow=True)`: it processes whatever input has arrived and
stops, and a later run resumes from the checkpoint. Counts and sums are state of the query, kept by
RocksDB on disk and saved with the checkpoint. Each micro-batch appends the groups it changed to a
Parquet table, with its number; the latest row of a group is its present state, so a micro-batch
that runs twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tablecraft.functions.columns import minutes_between, norm_text
from tablecraft.operators.dedup import dedup_keep_latest
from tablecraft.sources.loads import PART, merge_load

#: Settings of the streaming queries: state lies in RocksDB, a micro-batch saves only what it changed, and state that
#: has expired is dropped with the next arrivals instead of in a micro-batch of its own. Rows of state aren't counted,
#: as every write would then look for its key first.
SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
#: Size of the files in one micro-batch.
BATCH_BYTES = 1 << 30
#: How long an event is remembered to tell its repeats, and how late an event may come.
REMEMBERED = "365 days"
#: Sales in one partition of the sales table, by number.
SALES_PER_PART = 10_000_000


def _epoch_ntz() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def event_time(col: str) -> F.Column:
    """A TIMESTAMP_NTZ column as an absolute TIMESTAMP for watermarks and windows, independent of the
    session time zone (wall-clock microseconds are taken as UTC microseconds)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), F.col(col)))


def wall_clock(col) -> F.Column:
    """The inverse of `event_time`: an absolute TIMESTAMP back to TIMESTAMP_NTZ."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch_ntz())


def arrivals(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files that arrive in `path`, in micro-batches of BATCH_BYTES or of a given number of files.

    Every micro-batch opens and saves all of the query's state, so it pays to have few of them.
    """
    size = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*size).parquet(path)


def _run(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Processes what has arrived, with SETTINGS in force for this query only."""
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    try:
        for name, value in SETTINGS.items():
            spark.conf.set(name, value)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def _once(events: DataFrame, time: str) -> DataFrame:
    """Events without repeats of an `event_id`. `time` is the same for all repeats; `_at` holds it as a TIMESTAMP.

    Ids are forgotten, and events refused, once they are older than the newest by REMEMBERED.
    """
    return events.withColumn("_at", event_time(time)).withWatermark("_at", REMEMBERED).dropDuplicatesWithinWatermark(["event_id"])


def _kept_current(groups: DataFrame, keys: list[str], table: str, checkpoint: str) -> DataFrame:
    """Appends every change of the streamed `groups` to `table` and returns the latest row of each."""
    spark = groups.sparkSession
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in groups.schema] + [T.StructField("batch_id", T.LongType())])

    def add(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)

    spark.createDataFrame([], schema).write.mode("append").parquet(table)  # so that a stream without rows has a table too
    _run(spark, groups.writeStream.outputMode("update").foreachBatch(add), checkpoint)
    return dedup_keep_latest(spark.read.schema(schema).parquet(table), keys, ["batch_id"]).drop("batch_id")


def stream_event_dedup(spark: SparkSession, source: str, schema: T.StructType, sink: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Appends each clickstream event once to a Parquet table, dropping at-least-once repeats.

    Repeats are identical rows, arrival time included. Spark's file sink records which files each
    micro-batch finished, so a restart neither loses nor repeats an event.
    """
    events = _once(arrivals(spark, source, schema, files_per_batch), "received_at").drop("_at")
    _run(spark, events.writeStream.format("parquet").option("path", sink), checkpoint)
    return spark.read.schema(schema).parquet(sink)


def newest_sales(sales: DataFrame) -> DataFrame:
    """The row with the latest `ingested_at` of each sale."""
    return dedup_keep_latest(sales, [PART, "sale_id"], ["ingested_at"])


def merge_sales(load: DataFrame, root: str) -> DataFrame:
    """Merges a load of the sales feed into the sales table at `root`, keyed by sale_id, and returns the table.

    An older version never replaces a newer one, in whatever order loads come and however often.
    """
    return merge_load(load, root, F.floor(F.col("sale_id") / SALES_PER_PART), newest_sales)


def stream_purchase_upsert(spark: SparkSession, source: str, schema: T.StructType, table_root: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Merges every micro-batch of the sales feed into a table keyed by sale_id; the newest ingested_at wins."""

    def add(load: DataFrame, _: int) -> None:
        merge_sales(load, table_root)

    _run(spark, arrivals(spark, source, schema, files_per_batch).writeStream.foreachBatch(add), checkpoint)
    return merge_sales(spark.createDataFrame([], schema), table_root)


def stream_sensor_window_stats(spark: SparkSession, source: str, schema: T.StructType, table_root: str,
                               checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Ten-minute tumbling windows of reading_ts per sensor and metric: rows, readings, mean, min and max.

    There is no watermark: a row counts however late it arrives.
    """
    window = F.window(event_time("reading_ts"), "10 minutes").alias("w")
    stats = arrivals(spark, source, schema, files_per_batch).groupBy("sensor_id", "metric", window).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("reading").alias("n_readings"), F.avg("reading").alias("avg_reading"),
        F.min("reading").alias("min_reading"), F.max("reading").alias("max_reading"),
    )
    stats = stats.select("sensor_id", "metric", wall_clock("w.start").alias("window_start"), wall_clock("w.end").alias("window_end"), *stats.columns[3:])
    return _kept_current(stats, ["sensor_id", "metric", "window_start"], table_root, checkpoint)


def stream_account_balances(spark: SparkSession, source: str, schema: T.StructType, table_root: str,
                            checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Each account's running balance (credits minus debits), transaction count and latest time, kept current."""
    kind = norm_text("txn_type")
    signed = F.when(kind == "credit", F.col("amount")).when(kind == "debit", -F.col("amount")).otherwise(F.lit(0))
    balances = arrivals(spark, source, schema, files_per_batch).groupBy("account_id").agg(
        F.sum(signed).cast("decimal(28,2)").alias("balance"), F.count(F.lit(1)).alias("n_txns"), F.max("txn_ts").alias("last_txn_ts")
    )
    return _kept_current(balances, ["account_id"], table_root, checkpoint)


def sessions_from_buckets(buckets: DataFrame, key: str, gap_us: int) -> DataFrame:
    """Joins per-key time buckets (first, last, n) into gap sessions.

    Buckets are no wider than the gap, so no two events inside one bucket are more than the gap
    apart; a session can only end between one bucket's last event and the next non-empty bucket's
    first event. A key's bucket count is bounded by its active time, not by its number of events.
    """
    w = Window.partitionBy(key).orderBy("first_ts")
    prev_last = F.lag("last_ts").over(w)
    gap_before = F.timestamp_diff("MICROSECOND", prev_last, F.col("first_ts"))
    flagged = buckets.withColumn("_new", F.when(prev_last.isNull() | (gap_before > gap_us), 1).otherwise(0))
    numbered = flagged.withColumn("_s", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(key, "_s").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("_last"),
        F.sum("n").cast("bigint").alias("n_events"),
    )


def stream_session_windows(spark: SparkSession, source: str, schema: T.StructType, table_root: str,
                           checkpoint: str, gap_minutes: int = 30, files_per_batch: int | None = None) -> DataFrame:
    """Per-user activity sessions split by more than `gap_minutes` of silence, from a late-arriving stream.

    The stream keeps, per user and `gap_minutes`-wide bucket of event time, the first and last time and
    the number of events. Sessions are formed from the buckets when the table is read, so a late event
    can still join or extend them. A gap of exactly `gap_minutes` continues a session; session_end is the
    last event plus the gap.
    """
    gap_us = int(gap_minutes) * 60 * 1_000_000
    events = _once(arrivals(spark, source, schema, files_per_batch), "event_ts")
    buckets = events.groupBy("user_id", F.window("_at", f"{int(gap_minutes)} minutes").alias("w")).agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"), F.count(F.lit(1)).alias("n")
    )
    buckets = buckets.select("user_id", F.col("w.start").alias("bucket"), "first_ts", "last_ts", "n")
    sessions = sessions_from_buckets(_kept_current(buckets, ["user_id", "bucket"], table_root, checkpoint), "user_id", gap_us)
    return sessions.select(
        "user_id", "session_start",
        F.timestamp_add("MICROSECOND", F.lit(gap_us), F.col("_last")).alias("session_end"), "n_events",
    )


def stream_zombie_sessions(spark: SparkSession, source: str, schema: T.StructType, table_root: str,
                           checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Flags long, scroll-heavy sessions without purchases from the clickstream as it arrives.

    Every micro-batch judges the sessions of its events again; a late purchase takes a flag back.
    """
    kind = norm_text("event_type")
    events = _once(arrivals(spark, source, schema, files_per_batch).where(F.col("session_id").isNotNull()), "event_ts")
    sessions = events.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"),
        F.count_if(kind == "scroll").alias("scroll_count"), F.count_if(kind == "click").alias("_clicks"),
        F.count_if(kind == "purchase").alias("_purchases"),
    )
    flagged = (
        (F.col("duration_minutes") > 30) & (F.col("scroll_count") >= 5)
        & (F.col("_clicks") < F.lit(0.2) * F.col("scroll_count")) & (F.col("_purchases") == 0)
    )
    verdicts = sessions.withColumn("duration_minutes", minutes_between("_first", "_last")).select(
        "session_id", "user_id", "duration_minutes", "scroll_count", flagged.alias("flagged")
    )
    return _kept_current(verdicts, ["session_id"], table_root, checkpoint).where("flagged").drop("flagged")
