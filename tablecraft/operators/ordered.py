"""Order-dependent scans that stay parallel when one key holds a large share of the rows.

A plain `row_number()` over the whole input, or a window over a hot key, runs in one task. Positions
come from range-partitioned slices instead, checkpointed once so that they stay fixed. Work per key is
cut into blocks of time: each (key, block) is a group of its own, and a table with one row per block
carries what a block has to know of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.sources.workspace import shared_checkpoint_dir


def _num_slices(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sort_keys(order: list) -> list:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _block(df: DataFrame, by: Column) -> Column:
    """Cuts an ordering into blocks: one per hour of a time, one per thousand of a number."""
    kind = df.select(by).schema[0].dataType
    if isinstance(kind, T.NumericType):
        return F.floor(by / 1000)
    return F.unix_date(F.to_date(by)).cast("bigint") * 24 + F.hour(by)


def row_positions(df: DataFrame, order: list, pos_col: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Adds the 0-based position of each row in the total order `order`, computed without a single-task sort.

    Rows are range-partitioned and sorted on `order`; each row's position is its index inside its
    slice plus the number of rows in all earlier slices. The per-slice counts form a table with one
    row per partition, which is what gets broadcast.
    """
    shared_checkpoint_dir(df.sparkSession)
    keys = _sort_keys(order)
    n = _num_slices(df, num_partitions)
    sliced = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy("_slice")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_slice", "_offset")
    )
    return (
        sliced.join(F.broadcast(offsets), "_slice")
        .withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_slice", "_local", "_offset")
    )


def gap_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int = 1800, out_col: str = "session_no") -> DataFrame:
    """Numbers each key's sessions: a new session starts at an event more than `gap_seconds` after the
    key's previous event (exactly the gap continues the session). Numbers start at 1 per key.

    Time is cut into spans as long as the gap, so events of one span always share a session, and only
    the first and last time of each span decide where sessions start. A key has no more spans than its
    active time allows, however many events it has. NULL is a key like any other; an event without a
    time gets no number.
    """
    gap_us = int(gap_seconds) * 1_000_000
    us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))
    # a struct is never NULL itself, so rows with a NULL key find their span in the join
    events = df.withColumn("_span", F.struct(F.col(key).alias("key"), (us - F.pmod(us, F.lit(gap_us))).alias("start")))
    spans = events.where(F.col(ts).isNotNull()).groupBy("_span").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    by_key = Window.partitionBy("_span.key").orderBy("_span.start")
    silence = F.timestamp_diff("MICROSECOND", F.lag("_last").over(by_key), F.col("_first"))
    starts = spans.withColumn("_starts", F.when(silence <= gap_us, 0).otherwise(1))
    numbers = starts.select("_span", F.sum("_starts").over(by_key).cast("bigint").alias(out_col))
    return events.join(numbers, "_span", "left").drop("_span")


def neighbour_values(
    df: DataFrame, key: str, order: list, cols: list[str], direction: str = "next", prefix: str | None = None
) -> DataFrame:
    """Adds, for every row, `cols` of the next (or previous) row of the same key in `order`.

    The columns are named `<prefix><col>`, plus `<prefix>exists`, false on a key's last (or first)
    row, where the values are NULL. `order` begins with a time or a number, ascending. Each hour (or
    thousand) of a key is a group of its own, so a key holding a third of all rows spans many tasks;
    the one row of each block that faces the neighbouring block supplies the value across the border.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    prefix = prefix if prefix is not None else ("next_" if direction == "next" else "prev_")
    step, back = (F.lead, F.lag) if direction == "next" else (F.lag, F.lead)
    keys = _sort_keys(order)
    values = F.struct(F.lit(True).alias("exists"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(cols)])
    blocks = df.withColumn("_block", F.struct(F.col(key).alias("key"), _block(df, keys[0]).alias("at")))
    inside = Window.partitionBy("_block").orderBy(*keys)
    borders = (
        blocks.select("_block", values.alias("_values"), back(F.lit(True)).over(inside).alias("_inner"))
        .where("_inner IS NULL")
        .select("_block", step("_values").over(Window.partitionBy("_block.key").orderBy("_block.at")).alias("_beyond"))
    )
    out = blocks.withColumn("_near", step(values).over(inside)).join(borders, "_block", "left")
    near = F.coalesce("_near", "_beyond")
    return out.select(
        *df.columns,
        near.isNotNull().alias(f"{prefix}exists"),
        *[near[f"v{i}"].alias(f"{prefix}{c}") for i, c in enumerate(cols)],
    )


def record_versions(df: DataFrame, key: str, order: list[str], attributes: list[str]) -> DataFrame:
    """Turns repeated extracts of a record into versions: `version_no`, `attributes`, `valid_from`, `valid_to`, `is_current`.

    Neighbouring rows of a key with the same attributes are one version; NULL equals only NULL. A version
    holds from its first row's time, the first column of `order`, until the next version's; the last one
    has no end. Rows that agree in the key and in `order` count once.
    """
    rows = df.groupBy(key, *order).agg(F.min(F.struct(*attributes)).alias("_now"))
    near = neighbour_values(rows, key, order, ["_now"], "previous", "_prev_")
    starts = near.where(~F.col("_prev_exists") | ~F.col("_now").eqNullSafe(F.col("_prev__now")))
    by_key = Window.partitionBy(key).orderBy(*order)
    following = F.lead(F.struct(order[0])).over(by_key)
    return starts.select(
        key, F.row_number().over(by_key).alias("version_no"), "_now.*",
        F.col(order[0]).alias("valid_from"), following[order[0]].alias("valid_to"), following.isNull().alias("is_current"),
    )
