"""Connected groups of orders tied together by shared sales orders or invoices.

Orders and the documents they share form a graph with an edge for each order and
document, so a document's orders are never expanded to pairs. Orders sort before
documents, so the smallest node of a group is its smallest (ref, file_name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrace.operators.components import connected_components
from ordertrace.session import checkpoint_root
from ordertrace.sources.schemas import FILE, REF


def _node(kind: int, first: Column, second: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), first.cast("string").alias("r"), second.cast("string").alias("f"))


def order_link_groups(orders: DataFrame, linked_headers: DataFrame, invoice_facts: DataFrame) -> DataFrame:
    """One row per order: its group's smallest (ref, file_name) and the group size."""
    checkpoint_root(orders.sparkSession)
    order = _node(0, F.col(REF), F.col(FILE))
    edges = linked_headers.select(order.alias("a"), _node(1, F.col("header_id"), F.lit(None)).alias("b")).unionAll(
        invoice_facts.select(order.alias("a"), _node(2, F.col("customer_trx_id"), F.lit(None)).alias("b"))
    )
    found = connected_components(edges, lambda df, _: df.checkpoint())
    labels = orders.select(order.alias("node")).distinct().join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    out = labels.join(sizes, "label")
    return out.select(
        F.col("node")["r"].alias(REF),
        F.col("node")["f"].alias(FILE),
        F.col("label")["r"].alias("group_ref"),
        F.col("label")["f"].alias("group_file"),
        "group_size",
    )
