"""Bank-ledger jobs over `ledger` (amounts are non-negative decimals; the type says credit or debit)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import norm_text
from tablecraft.operators.aggregates import monthly_summary, signed_balance
from tablecraft.sources.loads import merge_load
from tablecraft.sources.tables import inline_table, read_table

MONEY = "decimal(28,2)"


def ledger_month_country_summary(ledger: DataFrame) -> DataFrame:
    """Per yyyy-MM month and country: counts and totals, overall and for approved transactions."""
    out = monthly_summary(ledger, "txn_ts", ["country"], "amount", norm_text("status") == "approved")
    return out.select(
        "month", "country", "trans_count", "approved_count",
        F.col("trans_total").cast(MONEY).alias("trans_total"),
        F.col("approved_total").cast(MONEY).alias("approved_total"),
    )


def monthly_ledger_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly per-country transaction counts and totals, overall and approved only."""
    return ledger_month_country_summary(read_table(spark, folder, "ledger"))


MONTHLY_LEDGER_SUMMARY_SQL = """
SELECT strftime(txn_ts, '%Y-%m') AS month, country, count(*) AS trans_count,
       count(*) FILTER (WHERE lower(trim(status)) = 'approved') AS approved_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS trans_total,
       CAST(COALESCE(sum(amount) FILTER (WHERE lower(trim(status)) = 'approved'), 0) AS DECIMAL(28,2)) AS approved_total
FROM ledger GROUP BY 1, 2
"""


def account_final_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's credits minus debits over the whole ledger."""
    ledger = read_table(spark, folder, "ledger")
    return signed_balance(ledger, "account_id", "amount", norm_text("txn_type")).withColumn(
        "balance", F.col("balance").cast(MONEY)
    )


ACCOUNT_FINAL_BALANCE_SQL = """
SELECT account_id,
       CAST(sum(CASE lower(trim(txn_type)) WHEN 'credit' THEN amount WHEN 'debit' THEN -amount ELSE 0 END) AS DECIMAL(28,2)) AS balance
FROM ledger GROUP BY account_id
"""

# Status lookup: (status as written after trimming and lower-casing, one-letter code, display label).
STATUS_CODES = [
    ("approved", "A", "Approved"),
    ("declined", "D", "Declined"),
    ("pending", "P", "Pending"),
]


def ledger_status_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per status code, through a small literal lookup table.

    The ledger is counted per normalised status first; the three-row lookup then joins the counts.
    """
    lookup = inline_table(spark, STATUS_CODES, "status string, status_code string, status_label string")
    counts = read_table(spark, folder, "ledger").groupBy(norm_text("status").alias("status")).agg(
        F.count(F.lit(1)).alias("txn_count")
    )
    return (
        counts.join(F.broadcast(lookup), "status")
        .groupBy("status_code", "status_label")
        .agg(F.sum("txn_count").cast("bigint").alias("txn_count"))
    )


LEDGER_STATUS_LOOKUP_SQL = """
WITH lk(status, status_code, status_label) AS (VALUES ('approved', 'A', 'Approved'), ('declined', 'D', 'Declined'), ('pending', 'P', 'Pending'))
SELECT lk.status_code, lk.status_label, count(*) AS txn_count
FROM ledger JOIN lk ON lower(trim(ledger.status)) = lk.status GROUP BY 1, 2
"""


def merge_ledger_batches(spark: SparkSession, batches: list[DataFrame], root: str) -> DataFrame:
    """Merges each batch of ledger rows into the monthly per-country summary at `root` and returns it.

    Merged transactions are recorded by month. A batch replaces the summary of its own months only, in which each
    txn_id counts once however often it was merged.
    """

    def summary(merged: DataFrame) -> DataFrame:
        return ledger_month_country_summary(merged.dropDuplicates(["txn_id"])).withColumn("part", F.coalesce("month", F.lit("none")))

    table = None
    for batch in batches:
        needed = batch.select("txn_id", "txn_ts", "country", "amount", "status")
        table = merge_load(needed, root, F.date_format("txn_ts", "yyyy-MM"), summary)
    return table


def account_monthly_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's opening balance, credits, debits and closing balance per month, quiet months included.

    Statements run from the account's first month to the latest month in the ledger.
    """
    ledger, kind, none = read_table(spark, folder, "ledger"), norm_text("txn_type"), F.lit(0).cast(MONEY)

    def total(name):
        return F.sum(F.when(kind == name, F.col("amount")).otherwise(none)).cast(MONEY)

    month = F.trunc(F.to_date("txn_ts"), "month")
    moved = ledger.groupBy("account_id", month.alias("m")).agg(total("credit").alias("credits"), total("debit").alias("debits"), F.count("*").alias("n_txns"))
    account = Window.partitionBy("account_id").orderBy("m")
    change = F.col("credits") - F.col("debits")
    balances = moved.withColumn("_closing", F.sum(change).over(account)).withColumn("_next", F.lead("m").over(account))
    # quiet months follow from the month before them, so only months with transactions are grouped and sorted
    last = F.coalesce(F.add_months("_next", -1), ledger.agg(F.max(month)).scalar())
    months = balances.select("*", F.posexplode_outer(F.sequence("m", last, F.expr("INTERVAL 1 MONTH"))).alias("_quiet", "_month"))
    quiet, closing = F.coalesce(F.col("_quiet"), F.lit(0)) > 0, F.col("_closing")
    amounts = {
        "opening_balance": F.when(quiet, closing).otherwise(closing - change), "credits": F.when(quiet, none).otherwise(F.col("credits")),
        "debits": F.when(quiet, none).otherwise(F.col("debits")), "closing_balance": closing,
    }
    return months.select(
        "account_id", F.date_format("_month", "yyyy-MM").alias("month"), *[c.cast(MONEY).alias(n) for n, c in amounts.items()],
        F.when(quiet, 0).otherwise(F.col("n_txns")).alias("n_txns"),
    )


ACCOUNT_MONTHLY_STATEMENTS_SQL = """
WITH t AS (SELECT account_id, date_trunc('month', txn_ts) AS m, amount, lower(trim(txn_type)) AS kind FROM ledger),
g AS (SELECT account_id, unnest(generate_series(min(m), (SELECT max(m) FROM t), INTERVAL 1 MONTH)) AS m FROM t GROUP BY account_id),
s AS (
  SELECT g.account_id, g.m, coalesce(sum(amount) FILTER (WHERE kind = 'credit'), 0) AS c, coalesce(sum(amount) FILTER (WHERE kind = 'debit'), 0) AS d, count(t.m) AS n
  FROM g LEFT JOIN t ON t.account_id IS NOT DISTINCT FROM g.account_id AND t.m = g.m GROUP BY 1, 2
)
SELECT account_id, strftime(m, '%Y-%m') AS month, sum(c - d) OVER w - (c - d) AS opening_balance, c AS credits, d AS debits,
       sum(c - d) OVER w AS closing_balance, n AS n_txns
FROM s WINDOW w AS (PARTITION BY account_id ORDER BY m)
"""
