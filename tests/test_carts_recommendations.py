"""Abandoned carts across restarts, and recommendations, on small made-up purchases and clicks."""

import datetime as dt
import os
import tempfile

from tablecraft.plans import recommendations
from tablecraft.streaming.carts import stream_abandoned_carts

T0 = dt.datetime(2024, 3, 1, 22, 0)
EVENTS = "event_id long, user_id long, event_ts timestamp_ntz, event_type string, page string"


def _hours(h):
    return T0 + dt.timedelta(hours=h)


def test_late_purchase_withdraws_a_reported_cart(spark):
    root = tempfile.mkdtemp(prefix="carts-")

    def arrive(*rows):
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(os.path.join(root, "src"))
        schema = spark.createDataFrame([], EVENTS).schema
        out = stream_abandoned_carts(spark, os.path.join(root, "src"), schema, os.path.join(root, "table"), os.path.join(root, "ckpt"))
        assert out.columns == ["event_id", "user_id", "cart_ts", "page"]
        return sorted(r.event_id for r in out.collect())

    assert arrive((90, 9, T0, "view", None)) == []
    cart = (1, 1, _hours(0), " ADD_to_cart", "/a")
    assert arrive(
        cart, cart, (2, 1, _hours(30), "add_to_cart", None), (3, 2, _hours(0), "add_to_cart", "/b"), (4, 2, _hours(24), "purchase", None),
        (5, 3, _hours(0), "add_to_cart", "/b"), (6, 3, _hours(24.001), "purchase", None), (7, 3, _hours(-0.001), "purchase", None),
        (8, None, _hours(0), "add_to_cart", "/n"), (9, None, _hours(1), "purchase", None), (10, 4, None, "add_to_cart", "/t"),
    ) == [1, 2, 5, 8, 10]
    # late: a purchase one hour after the first cart, and one before the second; the first cart's repeat changes nothing
    assert arrive((11, 1, _hours(1), "Purchase ", None), (12, 1, _hours(29), "purchase", None), cart) == [2, 5, 8, 10]
    assert arrive((13, 1, _hours(30), "purchase", None)) == [5, 8, 10]


def test_recommendations_follow_what_customers_bought(spark):
    """Customers of two made-up groups buy from 20 products each; one reseller has bought nearly everything."""
    rows = [(c, 100 + p + (c % 2) * 20, "purchase") for c in range(60) for p in range(20) if (c * 7 + p * 3) % 5]
    rows += [(999, 100 + p, "purchase") for p in range(36) for _ in range(3)] + [(998, 139, "purchase"), (997, 5, "purchase"), (996, 101, "refund"), (None, 101, "purchase")]
    sales = spark.createDataFrame(rows, "customer_id long, product_id long, kind string")
    catalogue = spark.createDataFrame([(100 + p,) for p in range(45)], "product_id long")
    bought = recommendations.numbered_purchases(sales, catalogue)
    got = {}
    for r in recommendations.recommend_products(bought).orderBy("customer_id", "rank").collect():
        got.setdefault(r.customer_id, []).append((r["rank"], r.product_id, r.score))
    assert set(got) == {*range(60), 998, 999}
    for customer, found in got.items():
        own, products = {p for c, p, _ in rows if c == customer}, [p for _, p, _ in found]
        assert [rank for rank, *_ in found] == list(range(1, len(found) + 1)) and len(found) == min(10, 40 - len(own))
        assert len(set(products)) == len(products) and not own & set(products) and max(products) < 140
        assert [s for *_, s in found] == sorted((s for *_, s in found), reverse=True)
        if customer < 60:  # the products still missing from the customer's own group come first
            assert all((p >= 120) == bool(customer % 2) for p in products[: 20 - len(own)])
    hits = recommendations.held_back_hits(bought, 40).first()
    assert hits.held_back > 50 and hits.model_hit_rate > hits.best_seller_hit_rate
    assert recommendations.recommend_products(bought.limit(0)).count() == 0
