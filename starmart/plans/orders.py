"""A star for another subject, customer orders, declared as data and kept by the same operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import Dimension, Fact, FactPart, Feed, Star, View, ViewColumn
from starmart.operators.merge import publish_views, refresh_star
from starmart.sources.catalog import StarStore
from starmart.sources.feeds import read_table

LABELS = {"ORDER_STATUS": "o_orderstatus", "ORDER_PRIORITY": "o_orderpriority", "MARKET_SEGMENT": "c_mktsegment"}
ORDERS = Feed("orders", (("o_orderkey", "bigint"), *[(c, "string") for c in LABELS.values()], ("o_totalprice", "double")),
              (), "o_orderstatus", "o_orderpriority", "o_totalprice", None, "")
ORDERS_STAR = Star(
    (ORDERS,),
    tuple(Dimension(name, f"{name}_ID", label, (("orders", label),)) for name, label in LABELS.items()),
    (Fact("ORDERS", "orders", "ORDERS_ID", FactPart("o_orderstatus", "ORDER_STATUS"),
          (FactPart("o_orderkey"), FactPart("o_orderpriority", "ORDER_PRIORITY"), FactPart("c_mktsegment", "MARKET_SEGMENT"),
           FactPart("o_totalprice", kind="double")), "ORDER_STATUS_ID"),),
    (View("ORDERS_VIEW", "ORDERS", (ViewColumn("o_orderkey"), *[ViewColumn(label, name) for name, label in LABELS.items()],
                                    ViewColumn("o_totalprice"))),))


def orders_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders with an even key, then the others, refreshing the star after each, and read the view."""
    orders = (read_table(spark, data_dir, "orders")
              .join(read_table(spark, data_dir, "customer"), F.col("o_custkey") == F.col("c_custkey"))
              .select(*[name for name, _ in ORDERS.columns]))
    store = StarStore.fresh(spark, "orders", ORDERS_STAR)
    for odd in (0, 1):
        refresh_star(store, {"orders": orders.where(F.pmod("o_orderkey", F.lit(2)) == odd)})
    publish_views(store)
    return store.table("ORDERS_VIEW")


ORDERS_VIEW_SQL = """
SELECT o_orderkey, o_orderstatus, o_orderpriority, c_mktsegment, o_totalprice FROM orders JOIN customer ON o_custkey = c_custkey
WHERE o_orderstatus IS NOT NULL AND o_orderpriority IS NOT NULL AND c_mktsegment IS NOT NULL
"""
