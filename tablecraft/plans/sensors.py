"""Sensor jobs over `sensor_readings` (regular cadence with jitter, late arrivals, spikes and repeats)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.dedup import distinct_rows
from tablecraft.operators.sketches import approx_quantiles_per_group
from tablecraft.operators.ordered import neighbour_values
from tablecraft.operators.windows import next_delta
from tablecraft.sources.tables import read_table


def sensor_next_delta(spark: SparkSession, folder: str) -> DataFrame:
    """For each reading, the change to the sensor's next reading in time order; each sensor's last row dropped.

    A gateway sensor carries a large share of all readings, so the next reading is looked up
    hour by hour rather than in a window over each sensor.
    """
    r = distinct_rows(read_table(spark, folder, "sensor_readings"))
    order = [F.col("reading_ts"), F.col("received_at"), F.col("reading").asc_nulls_last(), F.col("metric")]
    return next_delta(r, "sensor_id", "reading", order, "delta", spread_keys=True).select(
        "sensor_id", "reading_ts", "received_at", "reading", "delta"
    )


SENSOR_NEXT_DELTA_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
l AS (
  SELECT sensor_id, reading_ts, received_at, reading,
         lead(reading) OVER w - reading AS delta, lead(1) OVER w AS has_next
  FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_ts, received_at, reading NULLS LAST, metric)
)
SELECT sensor_id, reading_ts, received_at, reading, delta FROM l WHERE has_next IS NOT NULL
"""


def approx_sensor_quantiles(spark: SparkSession, folder: str, accuracy: int = 1_000) -> DataFrame:
    """Per sensor: non-NULL reading count and approximate median and 95th percentile.

    The rank error is at most n / `accuracy` (0.1% by default, ten times inside the 1% asked for),
    and each sensor's sketch holds on the order of `accuracy` entries whatever its number of readings.
    """
    r = read_table(spark, folder, "sensor_readings")
    return approx_quantiles_per_group(r, ["sensor_id"], "reading", {"median": 0.5, "p95": 0.95}, accuracy, "n_readings")


def sensor_spike_flags(spark: SparkSession, folder: str, threshold: float = 100.0) -> DataFrame:
    """Readings that stand out by more than `threshold` from both the previous and the next reading of the
    same sensor and metric, with the jump from the previous one.

    The return to normal is no spike, and neither is a lasting change of level. Exact repeats count
    once and NULL readings are passed over. A first or last reading has only one neighbour and is not judged.
    """
    r = distinct_rows(read_table(spark, folder, "sensor_readings").where(F.col("reading").isNotNull()))
    series = r.withColumn("_series", F.struct("sensor_id", "metric"))
    order = ["reading_ts", "received_at", "reading"]
    both = neighbour_values(neighbour_values(series, "_series", order, ["reading"], "previous"), "_series", order, ["reading"], "next")
    jump = F.col("reading") - F.col("prev_reading")
    stands_out = (F.abs(jump) > threshold) & (F.abs(F.col("reading") - F.col("next_reading")) > threshold)
    return both.where(stands_out).select("sensor_id", "metric", "reading_ts", "reading", "prev_reading", jump.alias("jump"))


SENSOR_SPIKE_FLAGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE reading IS NOT NULL),
l AS (
  SELECT sensor_id, metric, reading_ts, reading, lag(reading) OVER w AS prev_reading, lead(reading) OVER w AS next_reading
  FROM r WINDOW w AS (PARTITION BY sensor_id, metric ORDER BY reading_ts, received_at, reading)
)
SELECT sensor_id, metric, reading_ts, reading, prev_reading, reading - prev_reading AS jump FROM l
WHERE abs(reading - prev_reading) > 100 AND abs(reading - next_reading) > 100
"""
