"""Reports and the reporting table over the sales feed (`purchases`) and `products`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.joins import table_diff
from tablecraft.plans.common import SALES_CTE, current_sales
from tablecraft.sources.tables import read_tables
from tablecraft.sources.workspace import work_dir


def sales_subtotals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue by year, store and category, with every subtotal and the grand total.

    `level` names the dimensions of a row, which tells a product without a category from a subtotal over
    all categories. Sales are summed up once before they are repeated for each of the eight levels.
    """
    purchases, products = read_tables(spark, folder, "purchases", "products")
    sales = current_sales(purchases).where("kind = 'purchase'").join(products.select("product_id", "category"), "product_id", "left")
    dimensions = ["year", "store_id", "category"]
    finest = sales.groupBy(F.year("sale_ts").alias("year"), "store_id", "category").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue")
    )
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
    level = F.when(F.grouping_id() == 7, F.lit("total")).otherwise(named)
    totals = finest.cube(*dimensions).agg(
        level.alias("level"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    )
    return totals.select("level", *dimensions, "units", "revenue")


SALES_SUBTOTALS_REPORT_SQL = f"""
WITH {SALES_CTE},
p AS (SELECT CAST(year(sale_ts) AS INTEGER) AS year, store_id, category, quantity, quantity * s.unit_price AS amount
      FROM s LEFT JOIN products USING (product_id) WHERE kind = 'purchase')
SELECT CASE grouping(year, store_id, category) WHEN 0 THEN 'year,store_id,category' WHEN 1 THEN 'year,store_id' WHEN 2 THEN 'year,category'
         WHEN 3 THEN 'year' WHEN 4 THEN 'store_id,category' WHEN 5 THEN 'store_id' WHEN 6 THEN 'category' ELSE 'total' END AS level,
       year, store_id, category, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(amount), 0) AS revenue
FROM p GROUP BY CUBE (year, store_id, category)
"""


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """For the customers of each first-purchase month, how many bought again in each later month, zeros included."""
    (purchases,) = read_tables(spark, folder, "purchases")
    bought = current_sales(purchases).where("kind = 'purchase'").select("customer_id", _month_number("sale_ts").alias("month"))
    active = bought.groupBy("customer_id", "month").count()
    first = active.groupBy(F.struct("customer_id").alias("who")).agg(F.min("month").alias("cohort"))
    members = active.withColumn("who", F.struct("customer_id")).join(first, "who").groupBy("cohort", "month").agg(F.count("*").alias("n"))
    latest = bought.agg(F.max("month")).scalar()
    cells = first.select("cohort").distinct().select("cohort", F.explode(F.sequence("cohort", latest)).alias("month"), F.lit(0).cast("long").alias("n"))
    grid = members.union(cells).groupBy("cohort", "month").agg(F.sum("n").alias("active_customers"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    month = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return grid.join(sizes, "cohort").select(
        month.alias("cohort_month"), (F.col("month") - F.col("cohort")).alias("months_since"), "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {SALES_CTE},
a AS (SELECT DISTINCT customer_id, date_trunc('month', sale_ts) AS m FROM s WHERE kind = 'purchase'),
f AS (SELECT customer_id, min(m) AS c FROM a GROUP BY 1),
g AS (SELECT c, count(*) AS size, unnest(generate_series(c, (SELECT max(m) FROM a), INTERVAL 1 MONTH)) AS m FROM f GROUP BY c)
SELECT strftime(g.c, '%Y-%m') AS cohort_month, CAST(date_diff('month', g.c, g.m) AS INTEGER) AS months_since, g.size AS cohort_size,
       count(a.m) AS active_customers, count(a.m) / g.size AS retention
FROM g LEFT JOIN (SELECT f.c, a.m FROM a JOIN f ON a.customer_id IS NOT DISTINCT FROM f.customer_id) a ON a.c = g.c AND a.m = g.m
GROUP BY g.c, g.m, g.size
"""


def classify_sales(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """The current version of every sale with its product's attributes and, in `reason`, why it can't be used, or NULL."""
    known = products.select("product_id", "category", "brand", F.lit(True).alias("_known"))
    kind, reason = F.col("kind"), F.lit(None).cast("string")
    for wrong, name in (
        (F.col("unit_price").isNull(), "no unit price"), (F.col("_known").isNull(), "unknown product"),
        (~F.coalesce(kind.isin("purchase", "refund"), F.lit(False)), "unknown type"),
    ):
        reason = F.when(wrong, name).otherwise(reason)
    return current_sales(purchases).join(known, "product_id", "left").withColumn("reason", reason).drop("_known")


def load_sales_mart(purchases: DataFrame, products: DataFrame, target: str) -> DataFrame:
    """Writes usable sales to `<target>/table=sales` and the others, with a `reason`, to `<target>/table=set_aside`.

    Every sale is classified once and goes to exactly one of the tables, which are the partitions of one
    write: neither is there without the other. A target that exists is refused and left as it is. Returns the sales.
    """
    amount = F.col("quantity") * F.col("unit_price")
    table = F.when(F.col("reason").isNull(), "sales").otherwise("set_aside")
    rows = classify_sales(purchases, products).select(
        "sale_id", F.to_date("sale_ts").alias("sale_date"), "store_id", "customer_id", "product_id", "category", "brand",
        F.when(F.col("reason").isNull(), F.col("kind")).otherwise(F.col("txn_type")).alias("txn_type"), "quantity",
        F.when(F.col("kind") == "refund", -amount).otherwise(amount).alias("amount"), "reason", table.alias("table"),
    )
    rows.write.partitionBy("table").parquet(target)
    return purchases.sparkSession.read.schema(rows.schema).parquet(target).where("table = 'sales'").drop("reason", "table")


def sales_mart_load(spark: SparkSession, folder: str) -> DataFrame:
    """The sales feed as a clean table with product attributes and signed amounts; unusable sales are set aside with a reason."""
    return load_sales_mart(*read_tables(spark, folder, "purchases", "products"), work_dir(spark, "sales_mart"))


SALES_MART_LOAD_SQL = f"""
WITH {SALES_CTE}
SELECT sale_id, CAST(sale_ts AS DATE) AS sale_date, store_id, customer_id, s.product_id, category, brand, kind AS txn_type, quantity,
       CASE kind WHEN 'refund' THEN -quantity * s.unit_price ELSE quantity * s.unit_price END AS amount
FROM s JOIN products USING (product_id) WHERE kind IN ('purchase', 'refund') AND s.unit_price IS NOT NULL
"""


def catalogue_price_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose list price differs from the price last charged, products never sold and sold products that the catalogue lacks."""
    purchases, products = read_tables(spark, folder, "purchases", "products")
    priced = current_sales(purchases).where("kind = 'purchase' AND unit_price IS NOT NULL")
    charged = priced.groupBy("product_id").agg(F.max_by("unit_price", F.struct("sale_ts", "sale_id")).alias("charged"))
    return table_diff(
        products, charged, ["product_id"], ["unit_price"], target_names={"unit_price": "charged"}, values={"unit_price": ("list_price", "charged_price")}
    )


CATALOGUE_PRICE_DIFF_SQL = f"""
WITH {SALES_CTE},
c AS (SELECT product_id, unit_price AS charged_price, true AS sold FROM s WHERE kind = 'purchase' AND unit_price IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sale_ts DESC, sale_id DESC) = 1),
p AS (SELECT product_id, unit_price AS list_price, true AS listed FROM products)
SELECT coalesce(p.product_id, c.product_id) AS product_id,
       CASE WHEN sold IS NULL THEN 'new in source' WHEN listed IS NULL THEN 'new in target' ELSE 'mismatch' END AS comment, list_price, charged_price
FROM p FULL JOIN c ON p.product_id IS NOT DISTINCT FROM c.product_id WHERE sold IS NULL OR listed IS NULL OR list_price IS DISTINCT FROM charged_price
"""


def store_basket_size_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and month, how many different products a purchasing customer buys on average."""
    (purchases,) = read_tables(spark, folder, "purchases")
    bought = current_sales(purchases).where("kind = 'purchase'").select("store_id", F.date_format("sale_ts", "yyyy-MM").alias("month"), "customer_id", "product_id")
    baskets = bought.distinct().groupBy("store_id", "month", "customer_id").agg(F.count("product_id").alias("products"))
    return baskets.groupBy("store_id", "month").agg(F.avg("products").alias("avg_products"))


STORE_BASKET_SIZE_TREND_SQL = f"""
WITH {SALES_CTE},
b AS (SELECT store_id, strftime(sale_ts, '%Y-%m') AS month, customer_id, count(DISTINCT product_id) AS n FROM s WHERE kind = 'purchase' GROUP BY 1, 2, 3)
SELECT store_id, month, avg(n) AS avg_products FROM b GROUP BY 1, 2
"""
