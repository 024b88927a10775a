"""Groups of linked orders: membership by hand, and a long chain."""

from __future__ import annotations

from ordertrace.operators.links import order_link_groups

KEY = "customer_order_reference_nbr string, file_name string"


def groups(spark, orders, headers, invoices):
    got = order_link_groups(
        spark.createDataFrame(orders, KEY),
        spark.createDataFrame(headers, f"{KEY}, header_id long"),
        spark.createDataFrame(invoices, f"{KEY}, customer_trx_id long"),
    )
    return {(r[0], r[1]): (r[2], r[3], r[4]) for r in got.collect()}


def test_orders_are_grouped_by_shared_documents(spark):
    orders = [("A", "1"), ("A", "2"), ("B", "1"), ("C", "1"), ("D", "1")]
    headers = [("B", "1", 7), ("A", "2", 7), ("C", "1", 9)]
    invoices = [("C", "1", 7), ("B", "1", 5), ("D", "1", 5)]  # invoice 7 is not sales order 7
    assert groups(spark, orders, headers, invoices) == {
        ("A", "1"): ("A", "1", 1),
        ("A", "2"): ("A", "2", 3),
        ("B", "1"): ("A", "2", 3),
        ("D", "1"): ("A", "2", 3),
        ("C", "1"): ("C", "1", 1),
    }


def test_a_chain_of_a_thousand_orders_is_one_group(spark):
    orders = [(f"R{k:04d}", "f") for k in range(1000)]
    headers = [(r, f, k + step) for k, (r, f) in enumerate(orders) for step in (0, 1)]
    assert set(groups(spark, orders, headers, []).values()) == {("R0000", "f", 1000)}
