"""The star operators are generic: a second, unrelated model over the orders table."""

import os
from collections import Counter

from pyspark.sql import functions as F

from starmart.model import Dimension, Fact, FactPart, Feed, Star, View, ViewColumn
from starmart.operators.merge import publish_views, refresh_star
from starmart.operators.star import build_dimension, build_fact, denormalize
from starmart.sources.catalog import StarStore

ORDERS = Feed("orders", (("o_orderstatus", "string"), ("o_orderpriority", "string"), ("o_orderkey", "bigint"),
                         ("o_totalprice", "double")),
              (("o_orderstatus", 1), ("o_orderpriority", 15)), "o_orderstatus", "o_orderpriority",
              "o_totalprice", None, "")
STATUS = Dimension("STATUS", "STATUS_ID", "STATUS_NAME", (("orders", "o_orderstatus"),))
PRIORITY = Dimension("PRIORITY", "PRIORITY_ID", "PRIORITY_NAME", (("orders", "o_orderpriority"),))
ORDER_FACT = Fact("ORDER_FACT", "orders", "ORDER_ID", FactPart("o_orderstatus", "STATUS"),
                  (FactPart("o_orderkey"), FactPart("o_orderpriority", "PRIORITY"),
                   FactPart("o_totalprice", kind="double")), "STATUS_ID")
ORDER_VIEW = View("ORDER_VIEW", "ORDER_FACT", (ViewColumn("STATUS_NAME", "STATUS"), ViewColumn("PRIORITY_NAME", "PRIORITY"),
                                               ViewColumn("o_orderkey"), ViewColumn("o_totalprice")))
ORDER_STAR = Star((ORDERS,), (STATUS, PRIORITY), (ORDER_FACT,), (ORDER_VIEW,))


def test_second_star_round_trips_orders(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "orders.parquet")
    orders = spark.read.parquet(path).select("o_orderstatus", "o_orderpriority", "o_orderkey", "o_totalprice")
    feeds = {"orders": orders}
    dims = {d.name: build_dimension(feeds, d) for d in ORDER_STAR.dimensions}
    fact = build_fact(orders, ORDER_FACT, ORDER_STAR)
    assert fact.count() == orders.count()
    view = denormalize(fact, dims, ORDER_VIEW, ORDER_STAR)
    want = orders.select(F.col("o_orderstatus").alias("STATUS_NAME"), F.col("o_orderpriority").alias("PRIORITY_NAME"),
                         "o_orderkey", "o_totalprice")
    assert Counter(tuple(r) for r in view.collect()) == Counter(tuple(r) for r in want.collect())


def test_second_star_upserts_and_publishes(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "orders.parquet")
    orders = spark.read.parquet(path).select("o_orderstatus", "o_orderpriority", "o_orderkey", "o_totalprice")
    store = StarStore.fresh(spark, "orders", ORDER_STAR)
    refresh_star(store, {"orders": orders.where("o_totalprice < 150000")})
    refresh_star(store, {"orders": orders})
    assert publish_views(store) == ["ORDER_VIEW"]
    assert store.table("ORDER_VIEW").count() == orders.count()
    assert store.table("STATUS").count() == orders.select("o_orderstatus").distinct().count()
