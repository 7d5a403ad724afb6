"""Text jobs over the product catalogue (`products`): names reshaped, encoded and displayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators import text as tx
from tablecraft.sources.tables import read_table


def _products(spark, folder) -> DataFrame:
    return read_table(spark, folder, "products")


def product_name_char_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Each product name as its distinct characters in code-point order, each followed by its count."""
    return tx.char_frequency(_products(spark, folder).select("product_id", "product_name"), "product_name").select(
        "product_id", "char_counts"
    )


PRODUCT_NAME_CHAR_FREQUENCY_SQL = """
WITH c AS (SELECT product_id, unnest(regexp_extract_all(product_name, '(?s).')) AS ch FROM products),
n AS (SELECT product_id, ch, count(*) AS k FROM c GROUP BY 1, 2),
g AS (SELECT product_id, string_agg(ch || CAST(k AS VARCHAR), '' ORDER BY ch) AS char_counts FROM n GROUP BY 1)
SELECT p.product_id, CASE WHEN p.product_name IS NULL THEN NULL ELSE COALESCE(g.char_counts, '') END AS char_counts
FROM products p LEFT JOIN g USING (product_id)
"""


def product_fields_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's name, brand and category as three rows, positions 0, 1 and 2."""
    p = _products(spark, folder)
    return tx.columns_to_rows(p, ["product_id"], ["product_name", "brand", "category"]).withColumn(
        "position", F.col("position").cast("int")
    )


PRODUCT_FIELDS_TO_ROWS_SQL = """
SELECT product_id, 0 AS position, product_name AS value FROM products
UNION ALL SELECT product_id, 1, brand FROM products
UNION ALL SELECT product_id, 2, category FROM products
"""


def reverse_product_name_words(spark: SparkSession, folder: str) -> DataFrame:
    """Product names with the characters of each space-separated word reversed."""
    return tx.reverse_words(_products(spark, folder).select("product_id", "product_name"), "product_name", "reversed_name").select(
        "product_id", "reversed_name"
    )


REVERSE_PRODUCT_NAME_WORDS_SQL = """
SELECT product_id, array_to_string(list_transform(string_split(product_name, ' '), lambda w: reverse(w)), ' ') AS reversed_name
FROM products
"""


def reverse_words_py(text: str) -> str:
    """Plain-Python word reversal: each space-separated piece reversed, spaces kept."""
    return " ".join(piece[::-1] for piece in text.split(" "))


def reverse_product_name_words_udf(spark: SparkSession, folder: str, fn=reverse_words_py) -> DataFrame:
    """The same word reversal applied through a user-supplied Python function (Arrow-batched)."""
    p = _products(spark, folder).select("product_id", "product_name")
    return tx.apply_scalar_udf(p, "product_name", fn, out="reversed_name").select("product_id", "reversed_name")


REVERSE_PRODUCT_NAME_WORDS_UDF_SQL = REVERSE_PRODUCT_NAME_WORDS_SQL


def product_rating_stars(products: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated products with a bar of '*' per rating point (empty for 0)."""
    return tx.rating_bars(products.select("product_id", "product_name"), ratings.select("product_id", "rating"),
                          "product_id", "rating").select("product_id", "product_name", "rating", "stars")
