"""Store-sales jobs over `purchases` (the sales feed) and `products` (the catalogue).

The feed redelivers rows and re-sends corrected sales, so most jobs first keep the latest version
of each sale (`current_sales`). Money is quantity times the sale's own unit_price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators import aggregates as ag
from tablecraft.operators import joins as jn
from tablecraft.operators import ranking as rk
from tablecraft.operators.dedup import dedup_keep_first
from tablecraft.operators.joins import extremes_imbalance
from tablecraft.functions.columns import micros_between, ratio_half_up
from tablecraft.operators.windows import running_and_group_total, running_total
from tablecraft.plans.common import SALES_CTE, current_sales, sale_amounts
from tablecraft.sources.tables import inline_table, read_table, sql_over_views


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return current_sales(read_table(spark, folder, "purchases"))


def seasonal_category_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Each season's top category by units sold, ties broken by revenue, years pooled; full ties kept."""
    sales = _sales(spark, folder).where(F.col("kind") == "purchase")
    products = read_table(spark, folder, "products")
    return rk.seasonal_leaders(sales, products, "product_id", "category", "sale_ts", "quantity", "unit_price")


SEASONAL_CATEGORY_LEADERS_SQL = f"""
WITH {SALES_CTE},
j AS (
  SELECT CASE WHEN month(s.sale_ts) IN (12, 1, 2) THEN 'Winter' WHEN month(s.sale_ts) IN (3, 4, 5) THEN 'Spring'
              WHEN month(s.sale_ts) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
         p.category, s.quantity, s.unit_price
  FROM s JOIN products p USING (product_id)
  WHERE s.kind = 'purchase' AND p.category IS NOT NULL
),
t AS (
  SELECT season, category, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         COALESCE(sum(quantity * unit_price), 0) AS total_revenue
  FROM j GROUP BY season, category
)
SELECT * FROM t
QUALIFY rank() OVER (PARTITION BY season ORDER BY total_quantity DESC, total_revenue DESC) = 1
"""


def category_pair_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of categories bought by at least three of the same customers, with that customer count."""
    sales = _sales(spark, folder).where(F.col("kind") == "purchase")
    products = read_table(spark, folder, "products")
    return jn.category_pairs(sales, products, "customer_id", "product_id", "category", 3)


CATEGORY_PAIR_RECOMMENDATIONS_SQL = f"""
WITH {SALES_CTE},
b AS (
  SELECT DISTINCT s.customer_id, p.category FROM s JOIN products p USING (product_id)
  WHERE s.kind = 'purchase' AND p.category IS NOT NULL
)
SELECT x.category AS category_1, y.category AS category_2, count(*) AS customer_count
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.category < y.category
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def product_pair_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of catalogue products bought by at least three of the same customers, with their categories."""
    sales = _sales(spark, folder).where(F.col("kind") == "purchase")
    products = read_table(spark, folder, "products")
    return jn.product_pairs(sales, products, "customer_id", "product_id", "category", 3)


PRODUCT_PAIR_RECOMMENDATIONS_SQL = f"""
WITH {SALES_CTE},
b AS (
  SELECT DISTINCT s.customer_id, s.product_id FROM s
  WHERE s.kind = 'purchase' AND s.product_id IN (SELECT product_id FROM products)
),
pr AS (
  SELECT x.product_id AS product_1, y.product_id AS product_2, count(*) AS customer_count
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT pr.product_1, pr.product_2, p1.category AS category_1, p2.category AS category_2, pr.customer_count
FROM pr JOIN products p1 ON p1.product_id = pr.product_1 JOIN products p2 ON p2.product_id = pr.product_2
"""


def store_stock_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Stores (selling at least three products) where a dearest product moved fewer units than a cheapest one."""
    sales = _sales(spark, folder).where(F.col("kind") == "purchase")
    products = read_table(spark, folder, "products").select("product_id", F.col("unit_price").alias("list_price"))
    stock = (
        sales.groupBy("store_id", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
        .join(products, "product_id")
    )
    out = extremes_imbalance(
        stock, "store_id", "product_id", "list_price", "units", 3,
        ("dearest_product_id", "cheapest_product_id", "dearest_units", "cheapest_units", "ratio"),
    )
    return out.select("store_id", "dearest_product_id", "cheapest_product_id", "dearest_units", "cheapest_units", "ratio")


STORE_STOCK_IMBALANCE_SQL = f"""
WITH {SALES_CTE},
u AS (
  SELECT s.store_id, s.product_id, CAST(sum(s.quantity) AS BIGINT) AS units, p.unit_price AS price
  FROM s JOIN products p USING (product_id) WHERE s.kind = 'purchase'
  GROUP BY s.store_id, s.product_id, p.unit_price
),
st AS (
  SELECT store_id, max(price) AS pmax, min(price) AS pmin FROM u GROUP BY store_id HAVING count(DISTINCT product_id) >= 3
)
SELECT d.store_id, d.product_id AS dearest_product_id, c.product_id AS cheapest_product_id,
       d.units AS dearest_units, c.units AS cheapest_units,
       CASE WHEN d.units = 0 THEN NULL ELSE ((2 * c.units * 100 + d.units) // (2 * d.units)) / 100.0 END AS ratio
FROM st JOIN u d ON d.store_id = st.store_id AND d.price = st.pmax
        JOIN u c ON c.store_id = st.store_id AND c.price = st.pmin
WHERE d.units < c.units
"""


def loyal_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with at least three purchases over at least thirty days and a refund rate under 20%."""
    sales = _sales(spark, folder)
    k = F.col("kind")
    return ag.loyal_entities(sales, "customer_id", F.to_date("sale_ts"), k == "purchase", k == "refund")


LOYAL_CUSTOMERS_SQL = f"""
WITH {SALES_CTE},
g AS (
  SELECT customer_id, count(*) FILTER (WHERE kind = 'purchase') AS purchase_count,
         count(*) FILTER (WHERE kind = 'refund') AS refund_count,
         CAST(date_diff('day', min(CAST(sale_ts AS DATE)), max(CAST(sale_ts AS DATE))) AS INTEGER) AS active_days
  FROM s GROUP BY customer_id
)
SELECT * FROM g WHERE purchase_count >= 3 AND active_days >= 30
  AND refund_count < 0.2 * (purchase_count + refund_count)
"""


def store_monthly_cumulative_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly store revenue with running and store totals, for stores whose every month reached 1000."""
    sales = sale_amounts(_sales(spark, folder))
    monthly = sales.groupBy("store_id", F.date_format("sale_ts", "yyyy-MM").alias("month")).agg(
        F.sum("amount").alias("revenue")
    )
    return running_and_group_total(monthly, "store_id", "revenue", "month", 1000, ("running_total", "store_total"))


STORE_MONTHLY_CUMULATIVE_SALES_SQL = f"""
WITH {SALES_CTE},
m AS (
  SELECT store_id, strftime(sale_ts, '%Y-%m') AS month, sum(quantity * unit_price) AS revenue
  FROM s WHERE kind = 'purchase' AND unit_price IS NOT NULL GROUP BY 1, 2
),
k AS (SELECT * FROM m WHERE store_id NOT IN (SELECT store_id FROM m WHERE revenue < 1000))
SELECT store_id, month, revenue,
       sum(revenue) OVER (PARTITION BY store_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       sum(revenue) OVER (PARTITION BY store_id) AS store_total
FROM k
"""


def original_sale_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The first delivered version (earliest ingested_at) of every sale, columns unchanged."""
    purchases = read_table(spark, folder, "purchases")
    return dedup_keep_first(purchases, ["sale_id"], ["ingested_at"])


ORIGINAL_SALE_VERSIONS_SQL = """
SELECT * FROM purchases
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at) = 1
"""


def latest_purchase_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's most recent sale of any type; ties on time go to the larger sale_id.

    (sale_ts, sale_id) is packed into one decimal, so the per-customer maximum is a plain hash
    aggregate combined map-side (a reseller with millions of sales costs one partial row per task).
    The winning sale_id is then joined back on sale_id, on which the deduplicated sales are
    already partitioned. Sale ids are non-negative.
    """
    sales = _sales(spark, folder)
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("sale_ts"))
    scale = F.lit(str(10**19)).cast("decimal(38,0)")
    packed = micros.cast("decimal(38,0)") * scale + F.col("sale_id").cast("decimal(38,0)")
    best = sales.groupBy("customer_id").agg(F.max(packed).alias("_k")).select(
        "customer_id", F.pmod(F.col("_k"), scale).cast("bigint").alias("sale_id")
    )
    return sales.join(best.select("sale_id"), "sale_id", "left_semi").select(
        "customer_id", "sale_id", "sale_ts", "product_id", "quantity"
    )


LATEST_PURCHASE_PER_CUSTOMER_SQL = f"""
WITH {SALES_CTE}
SELECT customer_id, sale_id, sale_ts, product_id, quantity FROM s
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sale_ts DESC, sale_id DESC) = 1
"""

REQUIRED_PRODUCTS = (100001, 100002, 100003)


def buyers_of_all_listed_products(spark: SparkSession, folder: str, required=REQUIRED_PRODUCTS) -> DataFrame:
    """Customers with a purchase of every product in `required` (other products do not count)."""
    sales = _sales(spark, folder).where(F.col("kind") == "purchase")
    req = inline_table(spark, [(int(p),) for p in required], "product_id bigint")
    return jn.relational_division(sales, F.broadcast(req), "customer_id", "product_id")


BUYERS_OF_ALL_LISTED_PRODUCTS_SQL = f"""
WITH {SALES_CTE}
SELECT customer_id FROM s
WHERE kind = 'purchase' AND product_id IN (100001, 100002, 100003)
GROUP BY customer_id HAVING count(DISTINCT product_id) = 3
"""


def top_customers_by_spend(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The `k` customers with the largest purchase spend, ranked 1..k, ties broken by smaller id."""
    sales = sale_amounts(_sales(spark, folder))
    return rk.top_k_by_total(sales, "customer_id", "amount", k, ("rank", "total_spend")).withColumn(
        "rank", F.col("rank").cast("int")
    )


TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH {SALES_CTE},
t AS (
  SELECT customer_id, sum(quantity * unit_price) AS total_spend FROM s
  WHERE kind = 'purchase' AND unit_price IS NOT NULL GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id) AS INTEGER) AS rank, customer_id, total_spend
FROM t ORDER BY total_spend DESC, customer_id LIMIT 3
"""


def top_customer_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """For every store, the customers with the highest purchase spend there; ties kept."""
    sales = sale_amounts(_sales(spark, folder))
    return rk.top_total_per_group(sales, ["store_id"], "customer_id", "amount", "total_spend")


TOP_CUSTOMER_PER_STORE_SQL = f"""
WITH {SALES_CTE},
t AS (
  SELECT store_id, customer_id, sum(quantity * unit_price) AS total_spend FROM s
  WHERE kind = 'purchase' AND unit_price IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM t QUALIFY total_spend = max(total_spend) OVER (PARTITION BY store_id)
"""


def top_product_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's best-selling catalogue products by units, with names; ties kept."""
    sales = _sales(spark, folder).where(F.col("kind") == "purchase")
    products = read_table(spark, folder, "products")
    out = rk.top_item_per_period(
        sales, products, F.year("sale_ts"), "product_id", "quantity", "product_name", "year", "units"
    )
    return out.withColumn("units", F.col("units").cast("bigint"))


TOP_PRODUCT_PER_YEAR_SQL = f"""
WITH {SALES_CTE},
t AS (
  SELECT CAST(year(sale_ts) AS INTEGER) AS year, product_id, CAST(sum(quantity) AS BIGINT) AS units FROM s
  WHERE kind = 'purchase' AND product_id IN (SELECT product_id FROM products) GROUP BY 1, 2
)
SELECT t.year, t.product_id, p.product_name, t.units FROM t JOIN products p USING (product_id)
QUALIFY t.units = max(t.units) OVER (PARTITION BY t.year)
"""


def largest_sale_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase rows with the year's largest amount; ties kept."""
    sales = sale_amounts(_sales(spark, folder)).withColumn("year", F.year("sale_ts"))
    best = rk.top_rows_per_group(sales.select("year", "sale_id", "customer_id", "product_id", "amount"), ["year"], "amount")
    return best.select("year", "sale_id", "customer_id", "product_id", "amount")


LARGEST_SALE_PER_YEAR_SQL = f"""
WITH {SALES_CTE},
a AS (
  SELECT CAST(year(sale_ts) AS INTEGER) AS year, sale_id, customer_id, product_id, quantity * unit_price AS amount
  FROM s WHERE kind = 'purchase' AND unit_price IS NOT NULL
)
SELECT * FROM a QUALIFY amount = max(amount) OVER (PARTITION BY year)
"""


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of every catalogue product; unsold products at 0, unknown products not reported."""
    sales = sale_amounts(_sales(spark, folder))
    products = read_table(spark, folder, "products")
    return ag.revenue_by_item(sales, products, "product_id", "quantity", "unit_price", "product_name")


REVENUE_BY_PRODUCT_SQL = f"""
WITH {SALES_CTE},
r AS (
  SELECT product_id, sum(quantity * unit_price) AS revenue FROM s
  WHERE kind = 'purchase' AND unit_price IS NOT NULL GROUP BY product_id
)
SELECT p.product_id, p.product_name, COALESCE(r.revenue, 0.0) AS revenue
FROM products p LEFT JOIN r USING (product_id)
"""


def daily_product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """For each sale date, the ascending distinct products sold (any type) and their number."""
    sales = _sales(spark, folder).withColumn("sale_date", F.to_date("sale_ts"))
    return ag.distinct_items_summary(sales, "sale_date", "product_id", "products", "num_products")


DAILY_PRODUCT_SUMMARY_SQL = f"""
WITH {SALES_CTE}
SELECT CAST(sale_ts AS DATE) AS sale_date, CAST(count(DISTINCT product_id) AS INTEGER) AS num_products,
       list_sort(list(DISTINCT product_id)) AS products
FROM s GROUP BY 1
"""


def customer_running_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Each priced purchase with its customer's cumulative spend up to and including its date.

    Spend is first summed per (customer, date), so the running window walks at most one row per
    day even for a reseller with a large share of all sales; the daily totals join back on
    (customer, date), a key that spreads such a customer over many tasks.
    """
    sales = sale_amounts(_sales(spark, folder)).withColumn("sale_date", F.to_date("sale_ts"))
    daily = sales.groupBy("customer_id", "sale_date").agg(F.sum("amount").alias("_day"))
    running = running_total(daily, "customer_id", "_day", "sale_date").drop("_day")
    return sales.select("sale_id", "customer_id", "sale_date", "amount").join(running, ["customer_id", "sale_date"]).select(
        "sale_id", "customer_id", "sale_date", "amount", "running_total"
    )


CUSTOMER_RUNNING_SPEND_SQL = f"""
WITH {SALES_CTE}
SELECT sale_id, customer_id, CAST(sale_ts AS DATE) AS sale_date, quantity * unit_price AS amount,
       sum(quantity * unit_price) OVER (PARTITION BY customer_id ORDER BY CAST(sale_ts AS DATE)
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM s WHERE kind = 'purchase' AND unit_price IS NOT NULL
"""

HIGH_VALUE_CUSTOMERS = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) AS rn FROM {purchases}
  ) v WHERE rn = 1
),
spend AS (
  SELECT customer_id, count(*) AS purchase_count, sum(quantity * unit_price) AS total_spend
  FROM latest
  WHERE lower(trim(txn_type)) = 'purchase' AND unit_price IS NOT NULL
  GROUP BY customer_id
)
SELECT customer_id, purchase_count, total_spend
FROM spend
GROUP BY customer_id, purchase_count, total_spend
HAVING purchase_count >= 5 AND total_spend > (SELECT avg(total_spend) FROM spend)
"""
HIGH_VALUE_CUSTOMERS_SQL = HIGH_VALUE_CUSTOMERS.format(purchases="purchases")


def high_value_customers_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with at least five purchases and above-average spend, stated in SQL over named views
    (a common table expression, HAVING and a scalar subquery)."""
    return sql_over_views(spark, HIGH_VALUE_CUSTOMERS, purchases=read_table(spark, folder, "purchases"))


def purchase_ingest_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale date: rows, rows that arrived more than 24 hours after the sale, and the worst delay in hours."""
    p = read_table(spark, folder, "purchases")
    lag = micros_between("sale_ts", "ingested_at")
    return p.groupBy(F.to_date("sale_ts").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lag > F.lit(24 * 3600 * 1_000_000)).alias("n_late"),
        (F.max(lag) / F.lit(3600 * 1_000_000.0)).alias("max_lag_hours"),
    )


PURCHASE_INGEST_LAG_REPORT_SQL = """
SELECT CAST(sale_ts AS DATE) AS sale_date, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(sale_ts) > 86400000000) AS n_late,
       max(epoch_us(ingested_at) - epoch_us(sale_ts)) / 3600000000.0 AS max_lag_hours
FROM purchases GROUP BY 1
"""


def store_refund_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and month: purchase rows, refund rows and the refund share of the two, to spot refund spikes."""
    sales = _sales(spark, folder)
    k = F.col("kind")
    g = sales.groupBy("store_id", F.date_format("sale_ts", "yyyy-MM").alias("month")).agg(
        F.count_if(k == "purchase").alias("purchases"), F.count_if(k == "refund").alias("refunds")
    )
    return g.withColumn("refund_rate", ratio_half_up("refunds", F.col("purchases") + F.col("refunds"), 4))


STORE_REFUND_RATE_BY_MONTH_SQL = f"""
WITH {SALES_CTE},
g AS (
  SELECT store_id, strftime(sale_ts, '%Y-%m') AS month, count(*) FILTER (WHERE kind = 'purchase') AS purchases,
         count(*) FILTER (WHERE kind = 'refund') AS refunds
  FROM s GROUP BY 1, 2
)
SELECT *, CASE WHEN purchases + refunds > 0
               THEN ((2 * refunds * 10000 + purchases + refunds) // (2 * (purchases + refunds))) / 10000.0 END AS refund_rate
FROM g
"""
