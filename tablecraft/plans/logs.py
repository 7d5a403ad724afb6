"""Web-server error-log jobs over `server_logs` (raw messages with labelled, comma-separated parts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.text import parse_log_fields
from tablecraft.sources.files import csv_quoted_scan
from tablecraft.sources.tables import read_table

PARSED_LOG_COLUMNS = ["log_id", "host_name", "error_code", "error_lvl", "message", "excess", "client", "server", "request", "host"]


def parse_server_log(logs: DataFrame) -> DataFrame:
    """One row per log line with its message split into message, excess, client, server, request and host."""
    parsed = parse_log_fields(logs.withColumnRenamed("host", "host_name"), "error_msg")
    return parsed.select(
        F.col("log_id").cast("bigint"), "host_name", F.col("error_code").cast("int"), "error_lvl",
        "message", "excess", "client", "server", "request", "host",
    )


def server_log_csv_parse_from(spark: SparkSession, path: str) -> DataFrame:
    """Reads a quoted multi-line CSV export of the server log (types inferred) and parses every message."""
    return parse_server_log(csv_quoted_scan(spark, path))


# Reference form of the message parse: strip quotes, split on commas, trim, then pick labelled pieces.
_PARSE_TEMPLATE = """
x AS (
  SELECT *, list_transform(string_split(replace(error_msg, '"', ''), ','),
                           lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')) AS pieces FROM server_logs
),
y AS (
  SELECT log_id, host AS host_name, error_code, error_lvl, pieces[1] AS message,
    {labels}
  FROM x
)"""
_LABEL_TEMPLATE = (
    "regexp_replace(substr(list_filter(pieces[2:], lambda p: starts_with(p, '{l}:'))[1], {n}), '^\\s+|\\s+$', '', 'g') AS {l}"
)
SERVER_LOG_PARSE_CTE = _PARSE_TEMPLATE.format(
    labels=",\n    ".join(_LABEL_TEMPLATE.format(l=lbl, n=len(lbl) + 2) for lbl in ["excess", "client", "server", "request", "host"])
)

SERVER_LOG_CSV_PARSE_SQL = f"WITH {SERVER_LOG_PARSE_CTE.strip()} SELECT * FROM y"


def server_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per server name, lower-cased level and code, with the number of distinct clients."""
    parsed = parse_server_log(read_table(spark, folder, "server_logs"))
    return parsed.groupBy("server", F.lower("error_lvl").alias("error_lvl"), "error_code").agg(
        F.count(F.lit(1)).alias("n_errors"), F.count_distinct("client").alias("n_clients")
    )


SERVER_ERROR_SUMMARY_SQL = f"""
WITH {SERVER_LOG_PARSE_CTE.strip()}
SELECT server, lower(error_lvl) AS error_lvl, error_code, count(*) AS n_errors, count(DISTINCT client) AS n_clients
FROM y GROUP BY 1, 2, 3
"""
