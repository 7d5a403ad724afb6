"""Product recommendations learned from all customers' purchases with alternating least squares (Spark ML)."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.ordered import row_positions
from tablecraft.plans.common import current_sales
from tablecraft.sources.tables import read_tables
from tablecraft.sources.workspace import shared_checkpoint_dir, work_dir

log = logging.getLogger(__name__)

#: Every task gets the factors of all products, so the catalogue has to be of a size to send around.
MOST_PRODUCTS = 1_000_000
FACTORS = 4


def numbered_purchases(sales: DataFrame, products: DataFrame) -> DataFrame:
    """`customer_id`, `product_id`, how often (`n`) they came together, and dense numbers for both (`customer`, `product`)."""
    known = sales.where("kind = 'purchase' AND customer_id IS NOT NULL").join(products.select("product_id").distinct(), "product_id")
    counts = known.groupBy("customer_id", "product_id").agg(F.count("*").alias("n"))
    for name in ("customer", "product"):
        numbers = row_positions(counts.select(f"{name}_id").distinct(), [f"{name}_id"], name)
        counts = counts.join(numbers.withColumn(name, F.col(name).cast("int")), f"{name}_id")
    return counts.checkpoint()


def best_unbought(tastes: DataFrame, bought: DataFrame, factors: np.ndarray, top: int) -> DataFrame:
    """The `top` products with the highest product of `taste` and factors that a customer has not bought.

    `tastes` has a vector for each `customer`; `factors` has a row for each product number, not a number for
    products that are no candidates. Returns `customer_id`, `rank`, `product`, `score`.
    """

    def pick(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for low in range(0, len(frame), 500):
                part = frame.iloc[low : low + 500]
                scores = np.stack(part["taste"].to_numpy()) @ factors.T
                scores[np.repeat(np.arange(len(part)), part["owned"].map(len)), np.concatenate(part["owned"].to_numpy())] = np.nan
                scores[np.isnan(scores)] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :top]
                score = np.take_along_axis(scores, best, axis=1)
                row, rank = np.nonzero(np.isfinite(score))
                yield pd.DataFrame({
                    "customer_id": part["customer_id"].to_numpy()[row], "rank": (rank + 1).astype(np.int32),
                    "product": best[row, rank].astype(np.int32), "score": score[row, rank],
                })

    owned = bought.groupBy("customer_id", "customer").agg(F.collect_set("product").alias("owned"))
    return owned.join(tastes, "customer").select("customer_id", "owned", "taste").mapInPandas(pick, "customer_id long, rank int, product int, score double")


def _learned(bought: DataFrame, n_products: int) -> tuple[DataFrame, np.ndarray]:
    """Customers' tastes and products' factors. Repeated purchases make a stronger sign of interest."""
    als = ALS(userCol="customer", itemCol="product", ratingCol="n", implicitPrefs=True, rank=FACTORS, regParam=1.0, alpha=1.0, maxIter=6, seed=7)
    model = als.fit(bought.select("customer", "product", F.col("n").cast("float").alias("n")))
    factors = np.full((n_products, FACTORS), np.nan)
    for row in model.itemFactors.collect():
        factors[row.id] = row.features
    return model.userFactors.select(F.col("id").alias("customer"), F.col("features").alias("taste")), factors


def held_back_hits(bought: DataFrame, n_products: int, top: int = 10) -> DataFrame:
    """How often recommendations hit purchases that the model has not seen, beside the same figure for best sellers.

    A tenth of all customers' products is held back. One row: `held_back` (pairs of customers that have
    other purchases left), `model_hit_rate`, `best_seller_hit_rate`.
    """
    hidden = F.pmod(F.xxhash64("customer_id", "product_id"), F.lit(10)) == 0
    seen, held = bought.where(~hidden), bought.where(hidden).select("customer_id", "product")
    tastes, factors = _learned(seen, n_products)
    sold = np.full((n_products, 1), np.nan)
    for row in seen.groupBy("product").count().collect():
        sold[row["product"]] = row["count"]
    alike = seen.select("customer", F.array(F.lit(1.0)).alias("taste")).distinct()
    out = held.join(seen.select("customer_id").distinct(), "customer_id")
    for name, found in (("model", best_unbought(tastes, seen, factors, top)), ("best_seller", best_unbought(alike, seen, sold, top))):
        out = out.join(found.select("customer_id", "product", F.lit(1).alias(name)), ["customer_id", "product"], "left")
    rates = [F.try_divide(F.count(name), F.count("*")).alias(f"{name}_hit_rate") for name in ("model", "best_seller")]
    return out.agg(F.count("*").alias("held_back"), *rates)


def recommend_products(bought: DataFrame, top: int = 10) -> DataFrame:
    """The `top` products for every customer among those that they never bought; `bought` is from `numbered_purchases`."""
    catalogue = bought.select("product", "product_id").distinct()
    n_products = catalogue.count()
    if n_products > MOST_PRODUCTS:
        raise ValueError(f"{n_products} products are too many to score in every task; the most is {MOST_PRODUCTS}")
    if not n_products:
        return bought.select("customer_id", F.lit(0).alias("rank"), "product_id", F.lit(0.0).alias("score"))
    tastes, factors = _learned(bought, n_products)
    return best_unbought(tastes, bought, factors, top).join(catalogue, "product").select("customer_id", "rank", "product_id", "score")


def customer_product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for every customer that they never bought, best first.

    The hit rate on held-back purchases is logged and written, beside that of overall best sellers, to a
    `recommendation-quality` table in the work folder.
    """
    purchases, products = read_tables(spark, folder, "purchases", "products")
    shared_checkpoint_dir(spark)
    bought = numbered_purchases(current_sales(purchases), products)
    quality = work_dir(spark, "recommendation-quality")
    held_back_hits(bought, bought.select("product").distinct().count()).write.json(quality)
    log.info("hit rates on held-back purchases: %s (in %s)", spark.read.json(quality).first(), quality)
    return recommend_products(bought)
