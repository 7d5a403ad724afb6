"""Cleaning steps shared by many jobs: the current version of each sale, unique clickstream events and
each employee's current HR record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import norm_text
from tablecraft.operators.dedup import dedup_keep_latest


def current_sales(purchases: DataFrame) -> DataFrame:
    """One row per sale_id, the version with the latest ingested_at, plus `kind` = trimmed lower-case txn_type."""
    return dedup_keep_latest(purchases, ["sale_id"], ["ingested_at"]).withColumn("kind", norm_text("txn_type"))


def sale_amounts(sales: DataFrame) -> DataFrame:
    """Purchase rows that carry a price, with amount = quantity * unit_price."""
    return sales.where((F.col("kind") == "purchase") & F.col("unit_price").isNotNull()).withColumn(
        "amount", F.col("quantity") * F.col("unit_price")
    )


def unique_events(events: DataFrame, cols: list[str]) -> DataFrame:
    """Clickstream rows with at-least-once repeats removed, projected to `cols` (plus event_id) and with
    `kind` = trimmed lower-case event_type when the type is among `cols`.

    Repeats of an event_id are identical rows, so a distinct over the projected columns removes them
    with a hash aggregate that already combines map-side.
    """
    keep = ["event_id"] + [c for c in cols if c != "event_id"]
    out = events.select(*keep).distinct()
    if "event_type" in keep:
        out = out.withColumn("kind", norm_text("event_type"))
    return out


def current_staff(staff: DataFrame) -> DataFrame:
    """Each employee's staff row with the latest extracted_at (tied rows are identical copies)."""
    return dedup_keep_latest(staff, ["emp_id"], ["extracted_at"])


SALES_CTE = """s AS (
  SELECT *, lower(trim(txn_type)) AS kind FROM purchases
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
)"""

EVENTS_CTE = """e AS (
  SELECT DISTINCT *, lower(trim(event_type)) AS kind FROM web_events
)"""

STAFF_CTE = """cs AS (
  SELECT * FROM staff
  QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY extracted_at DESC) = 1
)"""
