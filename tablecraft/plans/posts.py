"""Social-post jobs over `posts` (nested: a reactions struct and an array of media structs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import ratio_half_up
from tablecraft.operators.nested import flatten_nested, nest_columns
from tablecraft.sources.files import json_document_scan
from tablecraft.sources.tables import read_table


def post_engagement_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: live posts, total likes (NULL reactions add 0) and attached media items."""
    p = read_table(spark, folder, "posts").where(~F.col("is_deleted"))
    n_media = F.when(F.col("media").isNull(), F.lit(0)).otherwise(F.size("media"))
    return p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.coalesce(F.sum(F.coalesce(F.col("reactions.likes"), F.lit(0))), F.lit(0)).cast("bigint").alias("total_likes"),
        F.sum(n_media).cast("bigint").alias("n_media"),
    )


POST_ENGAGEMENT_BY_USER_SQL = """
SELECT user_id, count(*) AS n_posts, CAST(sum(COALESCE(reactions.likes, 0)) AS BIGINT) AS total_likes,
       CAST(sum(COALESCE(len(media), 0)) AS BIGINT) AS n_media
FROM posts WHERE NOT is_deleted GROUP BY user_id
"""


def post_nest_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Posts reshaped: an author struct (user_id, created_at) and a one-element array of location structs."""
    p = read_table(spark, folder, "posts")
    return nest_columns(
        p,
        structs={"author": ["user_id", "created_at"]},
        arrays={"places": ["location", "lat", "lng"]},
        keep=["post_id", "title"],
    )


POST_NEST_COLUMNS_SQL = """
SELECT post_id, title, {'user_id': user_id, 'created_at': created_at} AS author,
       [{'location': location, 'lat': lat, 'lng': lng}] AS places
FROM posts
"""

POST_FIELDS = ["post_id", "user_id", "created_at", "msg", "is_deleted", "reactions", "media"]
FLAT_POST_COLUMNS = [
    "post_id", "user_id", "created_at", "msg", "is_deleted", "reactions_likes", "reactions_dislikes",
    "reactions_user_action", "media_id", "media_media_type", "media_name", "media_url", "media_like_count",
    "media_created_at", "media_place",
]


def flatten_posts(posts: DataFrame) -> DataFrame:
    """One row per media item of each post, with reaction and media fields as prefixed columns.

    Posts whose media array is empty or NULL give no row.
    """
    flat = flatten_nested(posts.select(*POST_FIELDS), outer=False)
    renames = {"media_media_id": "media_id"}
    return flat.select(*[F.col(c).alias(renames.get(c, c)) for c in flat.columns]).select(*FLAT_POST_COLUMNS)


def post_json_flatten_from(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Reads multi-line JSON post documents (files holding arrays of post objects) and flattens them."""
    return flatten_posts(json_document_scan(spark, path, schema))


POST_JSON_FLATTEN_SQL = """
WITH x AS (SELECT post_id, user_id, created_at, msg, is_deleted, reactions, unnest(media) AS md FROM posts)
SELECT post_id, user_id, created_at, msg, is_deleted, reactions.likes AS reactions_likes,
       reactions.dislikes AS reactions_dislikes, reactions.user_action AS reactions_user_action,
       md.media_id AS media_id, md.media_type AS media_media_type, md.name AS media_name, md.url AS media_url,
       md.like_count AS media_like_count, md.created_at AS media_created_at, md.place AS media_place
FROM x
"""


def post_media_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and media type: media items on the user's live posts, with the share of the user's live
    posts that carry any media (4 places, half up). Users without media items give no rows.

    Media arrays hold a handful of items per post, so exploding them is a narrow step; counts are
    combined map-side per (user, type) and per user.
    """
    p = read_table(spark, folder, "posts").where(~F.col("is_deleted")).select("post_id", "user_id", "media")
    n_media = F.when(F.col("media").isNull(), F.lit(0)).otherwise(F.size("media"))
    per_user = p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_posts"), F.count_if(n_media > 0).alias("_with_media")
    )
    items = p.select("user_id", F.explode("media").alias("m")).groupBy("user_id", F.col("m.media_type").alias("media_type")).agg(
        F.count(F.lit(1)).alias("n_items")
    )
    return items.join(per_user, "user_id").select(
        "user_id", "media_type", "n_items", ratio_half_up("_with_media", "_posts", 4).alias("media_post_share")
    )


POST_MEDIA_TYPE_MIX_SQL = """
WITH p AS (SELECT post_id, user_id, media FROM posts WHERE NOT is_deleted),
u AS (SELECT user_id, count(*) AS posts, count(*) FILTER (WHERE COALESCE(len(media), 0) > 0) AS with_media FROM p GROUP BY 1),
i AS (SELECT user_id, m.media_type AS media_type, count(*) AS n_items
      FROM (SELECT user_id, unnest(media) AS m FROM p) GROUP BY 1, 2)
SELECT i.user_id, media_type, n_items, ((2 * with_media * 10000 + posts) // (2 * posts)) / 10000.0 AS media_post_share
FROM i JOIN u USING (user_id)
"""
