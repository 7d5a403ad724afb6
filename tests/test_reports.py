"""Sales, ledger and clickstream reports on a few made-up rows whose results are worked out by hand."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tablecraft.operators.joins import table_diff
from tablecraft.plans import ledger, sales_reports, web

D1, D2, D3 = dt.datetime(2024, 11, 5), dt.datetime(2024, 12, 31, 23), dt.datetime(2025, 2, 1)


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="reports-")
    sales = [
        (1, 1, 7, 10, D1, 2, 5.0, "purchase"), (1, 1, 7, 10, D1, 2, 5.0, "purchase"),  # delivered twice
        (2, 1, 7, 11, D3, 1, None, " Purchase"), (3, 2, 7, 12, D1, 1, 3.0, "purchase"), (4, 2, 8, 10, D2, 1, 5.0, "REFUND "),
        (5, 3, 8, 99, D3, 1, 1.0, "purchase"), (6, 3, 8, 10, D3, 1, 1.0, "exchange"), (7, 3, 8, 99, D3, 1, None, None),
    ]
    tables = {
        "purchases": (sales, "sale_id long, customer_id long, store_id int, product_id long, sale_ts timestamp_ntz, quantity int, unit_price double, txn_type string"),
        "products": ([(10, "Toys", "a", 5.0), (11, None, "b", 2.0), (12, "Toys", None, 4.0)], "product_id long, category string, brand string, unit_price double"),
        "ledger": ([(1, D1, Decimal(10), "Credit"), (1, D3, Decimal(4), "debit"), (1, D3, Decimal(9), None), (2, D2, Decimal(1), " DEBIT")],
                   "account_id long, txn_ts timestamp_ntz, amount decimal(18,2), txn_type string"),
        "web_events": ([
            (1, "a", D1, "purchase"), (2, "a", D1, "VIEW"), (3, "a", D1, "add_to_cart"),  # at one instant, the event's number decides
            (4, "b", D1, "add_to_cart"), (5, "b", D2, "view"), (6, "b", D3, "purchase"), (7, None, D1, "view"),
            (8, "c", D1, "view"), (9, "c", D2, "scroll"), (10, "c", D2, "add_to_cart"), (11, "c", D3, "purchase"), (11, "c", D3, "purchase"), (12, "d", D3, "login"),
        ], "event_id long, session_id string, event_ts timestamp_ntz, event_type string"),
    }
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        if name == "purchases":
            df = df.selectExpr("*", "sale_ts AS ingested_at")
        df.write.parquet(f"{path}/{name}.parquet")
    return path


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_subtotals_tell_missing_categories_from_totals(spark, folder):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in sales_reports.sales_subtotals_report(spark, folder).collect()}
    assert got["total", None, None, None] == (5, 14.0)
    assert got["category", None, None, None] == (2, 1.0) and got["category", None, None, "Toys"] == (3, 13.0)
    assert got["year,category", 2025, None, None] == (2, 1.0) and got["year", 2025, None, None] == (2, 1.0)
    assert got["year,store_id,category", 2025, 7, None] == (1, 0.0)
    assert {level for level, *_ in got} == {"total", "year", "store_id", "category", "year,store_id", "year,category", "store_id,category", "year,store_id,category"}


def test_cohorts_have_empty_cells(spark, folder):
    assert _rows(sales_reports.customer_cohort_retention(spark, folder)) == [
        ("2024-11", 0, 2, 2, 1.0), ("2024-11", 1, 2, 0, 0.0), ("2024-11", 2, 2, 0, 0.0), ("2024-11", 3, 2, 1, 0.5), ("2025-02", 0, 1, 1, 1.0)
    ]


def test_every_sale_is_loaded_or_set_aside(spark, folder):
    purchases, products = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("purchases", "products"))
    target = tempfile.mkdtemp(prefix="mart-") + "/mart"
    loaded = sales_reports.load_sales_mart(purchases, products, target)
    assert [(r.sale_id, r.txn_type, r.amount) for r in loaded.orderBy("sale_id").collect()] == [(1, "purchase", 10.0), (3, "purchase", 3.0), (4, "refund", -5.0)]
    aside = spark.read.parquet(target).where("table = 'set_aside'")
    assert {r.sale_id: r.reason for r in aside.collect()} == {2: "no unit price", 5: "unknown product", 6: "unknown type", 7: "unknown type"}
    with pytest.raises(Exception, match="(?i)exists"):
        sales_reports.load_sales_mart(purchases, products, target)
    assert loaded.count() == 3 and aside.count() == 4


def test_statements_carry_balances_through_quiet_months(spark, folder):
    got = [(r.account_id, r.month, *(int(v) for v in tuple(r)[2:])) for r in ledger.account_monthly_statements(spark, folder).orderBy("account_id", "month").collect()]
    assert got == [
        (1, "2024-11", 0, 10, 0, 10, 1), (1, "2024-12", 10, 0, 0, 10, 0), (1, "2025-01", 10, 0, 0, 10, 0), (1, "2025-02", 10, 0, 4, 6, 2),
        (2, "2024-12", 0, 0, 1, -1, 1), (2, "2025-01", -1, 0, 0, -1, 0), (2, "2025-02", -1, 0, 0, -1, 0),
    ]


def test_funnel_counts_steps_in_order(spark, folder):
    assert _rows(web.web_conversion_funnel(spark, folder)) == [("2024-11", 3, 3, 2, 1, 1 / 3), ("2025-02", 1, 0, 0, 0, 0.0)]


def test_price_differences_and_baskets(spark, folder):
    assert _rows(sales_reports.catalogue_price_diff(spark, folder)) == [(11, "new in source", 2.0, None), (12, "mismatch", 4.0, 3.0), (99, "new in target", None, 1.0)]
    assert _rows(sales_reports.store_basket_size_trend(spark, folder)) == [(7, "2024-11", 1.0), (7, "2025-02", 1.0), (8, "2025-02", 1.0)]


def test_a_missing_key_on_both_sides_is_one_key(spark):
    one, other = (spark.createDataFrame([(None, v), (1, 5)], "k long, v long") for v in (3, 4))
    assert _rows(table_diff(one, other, ["k"], ["v"])) == [(None, "mismatch")] and _rows(table_diff(one, one, ["k"], ["v"])) == []


def test_quiet_months_are_added_after_the_last_shuffle(spark, folder):
    plan = ledger.account_monthly_statements(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")


def test_statements_of_rows_without_a_month(spark, tmp_path):
    one = [(1, None, Decimal(5), "credit"), (1, D1, Decimal(2), "debit"), (2, D3, Decimal(1), "credit")]
    spark.createDataFrame(one, "account_id long, txn_ts timestamp_ntz, amount decimal(18,2), txn_type string").write.parquet(f"{tmp_path}/ledger.parquet")
    out = ledger.account_monthly_statements(spark, str(tmp_path)).where("account_id = 1").orderBy("month").collect()
    assert [(r.month, int(r.opening_balance), int(r.closing_balance), r.n_txns) for r in out] == [
        (None, 0, 5, 1), ("2024-11", 5, 3, 1), ("2024-12", 3, 3, 0), ("2025-01", 3, 3, 0), ("2025-02", 3, 3, 0)
    ]
