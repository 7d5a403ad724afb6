"""File jobs: loading and cleaning exports, merging feeds into partitioned CSV, chunked JSON output and
validated, date-partitioned clickstream tables. Every job takes its input and output paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.functions.columns import norm_text
from tablecraft.operators.dedup import priority_merge
from tablecraft.operators.rows import valid_email_filter
from tablecraft.sources.files import clean_load_csv, csv_partitioned_sink, csv_to_json_chunks
from tablecraft.sources.workspace import work_dir

STAFF_EXPORT_COLUMNS = ["emp_id", "emp_name", "email", "salary", "dept_id"]


def staff_csv_clean_load(spark: SparkSession, src: str, out: str, quarantine: str) -> DataFrame:
    """Loads a staff CSV export: well-formed lines as text columns to `out`, malformed lines verbatim to `quarantine`."""
    good, _bad = clean_load_csv(spark, src, STAFF_EXPORT_COLUMNS, out, quarantine)
    return good


def merge_valid_email_feeds(feed_a: DataFrame, feed_b: DataFrame, out: str, default_salary: int = 1000) -> DataFrame:
    """Merges two employee feeds by column name and writes one row per employee as CSV by department.

    Feed A lacks salary and gets `default_salary`; rows without exactly one '@' in the email are
    dropped; a feed-B row wins over a feed-A row, and the latest extracted_at wins inside a feed.
    The result is written to `out` (overwritten), one folder per dept_id, and returned.
    """
    a = valid_email_filter(feed_a, "email").withColumn("priority_source", F.lit("hr_core"))
    b = valid_email_filter(feed_b, "email").withColumn("priority_source", F.lit("payroll"))
    merged = priority_merge([b, a], ["emp_id"], {"salary": default_salary}, F.lit(True), ["extracted_at"])
    result = merged.select("emp_id", "emp_name", "age", "email", "dept_id", F.col("salary").cast("bigint"), "priority_source")
    csv_partitioned_sink(result, out, ["dept_id"])
    return result


def staff_csv_to_json_chunks(spark: SparkSession, src: str, out: str, size: int = 1000) -> DataFrame:
    """Converts a staff CSV (emp_id, emp_name, email, city) into one JSON-array file per `size` records.

    Records are ordered by numeric emp_id, then the other columns; record p goes to chunk p div size.
    Returns, read back from the written files, one row per chunk: its number, record count and first
    and last emp_id.
    """
    fields = ["emp_id", "emp_name", "email", "city"]
    order = [F.col("emp_id").cast("bigint").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in fields]
    back = csv_to_json_chunks(spark, src, out, order, fields, size)
    return back.select(
        "chunk",
        F.size("records").cast("bigint").alias("n_records"),
        F.get(F.col("records"), 0)["emp_id"].alias("first_emp_id"),
        F.get(F.col("records"), F.size("records") - 1)["emp_id"].alias("last_emp_id"),
    )


WEB_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("event_value", T.DoubleType()),
    T.StructField("device", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Event types the clickstream may carry (compared trimmed and lower-cased).
KNOWN_EVENT_TYPES = ["view", "scroll", "click", "add_to_cart", "purchase", "login", "logout", "error",
                     "trial_start", "paid_start"]

CLEAN_EVENT_COLUMNS = ["event_id", "user_id", "session_id", "event_ts", "event_date", "event_type", "page",
                       "event_value", "device", "received_at"]


def validate_and_partition_events(spark: SparkSession, src: str, out: str, quarantine: str) -> DataFrame:
    """Validates a raw clickstream and writes clean events partitioned by event_date.

    The input is read with an explicit schema. Rows of unknown or NULL type go unchanged to
    `quarantine`; known rows are deduplicated by event_id, get a normalised type and event_date,
    and are written to `out`, overwriting only the dates present in this input. Returns the
    written clean table.
    """
    raw = spark.read.schema(WEB_EVENTS_SCHEMA).parquet(src)
    kind = norm_text("event_type")
    known = kind.isin(KNOWN_EVENT_TYPES)
    raw.where(~F.coalesce(known, F.lit(False))).write.mode("overwrite").parquet(quarantine)
    clean = (
        raw.where(known)
        .distinct()
        .withColumn("event_type", kind)
        .withColumn("event_date", F.to_date("event_ts"))
        .select(*CLEAN_EVENT_COLUMNS)
    )
    (
        clean.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(out)
    )
    return spark.read.parquet(out).select(*CLEAN_EVENT_COLUMNS)


def clickstream_validate_and_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Runs `validate_and_partition_events` on the clickstream table into a fresh work folder."""
    base = work_dir(spark, "clickstream_clean")
    return validate_and_partition_events(spark, f"{folder.rstrip('/')}/web_events.parquet", f"{base}/events", f"{base}/quarantine")


CLICKSTREAM_VALIDATE_AND_PARTITION_SQL = """
SELECT DISTINCT event_id, user_id, session_id, event_ts, CAST(event_ts AS DATE) AS event_date,
       lower(trim(event_type)) AS event_type, page, event_value, device, received_at
FROM web_events
WHERE lower(trim(event_type)) IN ('view', 'scroll', 'click', 'add_to_cart', 'purchase', 'login', 'logout', 'error',
                                  'trial_start', 'paid_start')
"""
