"""Pages of the order list with their paging record, re-sorts, the list screen's shape, and database reads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordertrace.operators import analytics as A
from ordertrace.operators import orders as O
from ordertrace.sources.extract import jdbc_connection, jdbc_ranges
from ordertrace.sources.loader import load_sources
from ordertrace.sources.schemas import FILE, KEY
from tests.builders import at, base_tables, fw, sources


@pytest.fixture(scope="module")
def src(spark, data_root):
    return load_sources(spark, f"{data_root}/odd")


@pytest.mark.parametrize("q", [None, "po-1"])
def test_a_page_and_its_record_come_together(src, q):
    """Pages list every summary once, in order, and the last one is partly filled."""
    summaries = {tuple(r) for r in O.order_summary(src, q).collect()}
    limit = max(3, len(summaries) // 2 - 1)
    got, offset, pages = [], 0, 1
    while len(got) < len(summaries):
        page = O.order_page(src, q, limit, offset)
        rows, record = page.rows.orderBy("position").collect(), page.paging.first()
        assert [r.position for r in rows] == list(range(offset + 1, offset + 1 + len(rows)))
        pages = -(-len(summaries) // limit)
        assert record.asDict() == {"limit": limit, "offset": offset, "returned": len(rows), "total": len(summaries), "page": offset // limit + 1, "total_pages": pages}
        got += [tuple(r)[:-1] for r in rows]
        offset += limit
    assert 0 < len(rows) < limit and set(got) == summaries
    times = [r[O.SUMMARY_COLUMNS.index("last_update_date")] for r in got]
    assert times == sorted(times, key=lambda t: (t is None, t or dt.datetime.min), reverse=True)


def test_only_the_page_is_summarised(src):
    """Whole orders are told apart by two narrow columns; other columns are read for the page's rows alone."""
    plan = O.order_page(src, None, 5, 0).rows._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.split("\n")
    summary = next(i for i, line in enumerate(lines) if "Aggregate" in line and "consignee_reference" in line)
    assert any("Join LeftSemi" in line for line in lines[summary:])
    ranked = [line for line in lines if "Aggregate" in line and "consignee" not in line and "last_update_date" in line]
    assert ranked and all("mark" not in line for line in ranked)


def test_resorted_page_and_list_view(spark):
    rows = [
        fw(1, "SSP", "P", at(8), at(12), file="a", interchange_sender="SND-0"),
        fw(2, "SSP", "X", None, at(11), file="b", interchange_sender="SND-1"),
        fw(3, "SSP", "E", at(9), None, file="c", interchange_sender=None),
        fw(4, "SSP", None, at(10), at(10), file=None, interchange_sender="SND-0"),
    ]
    names = [{"interchange_sender": "SND-0", "customer_name": "émile"}, {"interchange_sender": "SND-1", "customer_name": "Zoe"}]
    src = sources(spark, filewheel=rows, senders=names)
    order = lambda **how: [r[FILE] for r in O.resort_page(src, 3, 0, **how).orderBy("new_position").collect()]
    assert order() == ["c", "a", "b"]  # the order without a file is on the next page
    assert order(direction="asc") == ["b", "a", "c"]
    assert order(field="customer", direction="asc") == ["c", "a", "b"]
    with pytest.raises(ValueError):
        order(field="mark")
    view = {r[FILE]: (r.order_id, r.customer, r.order_date, r.status_text) for r in O.order_list_view(src, at(23)).collect()}
    assert view == {
        "a": ("PO-1-a", "émile", at(12), "Completed"),
        "b": ("PO-1-b", "Zoe", at(11), "Processing"),
        "c": ("PO-1-c", "-", at(23), "Error"),
        None: ("PO-1-null", "émile", at(10), "Pending"),
    }


def test_orders_by_sales_order_number(spark):
    t = base_tables()
    t["filewheel"].append(fw(5, "SSP", "P", at(8), None, file="b.dat"))
    found = A.search_by_sales_order_number(sources(spark, **t), " 5001 ")
    assert [tuple(r) for r in found.select(*KEY).collect()] == [("PO-1", "a.dat")]
    assert A.search_by_sales_order_number(sources(spark, **t), "05001").count() == 0


def test_database_reads_are_split_without_given_bounds():
    conf = {"format": "jdbc", "url": "jdbc:made-up", "table_prefix": "APPS.", "num_partitions": "12"}
    asked = []
    options = jdbc_ranges("filewheel", conf, lambda column: asked.append(column) or (17, 9_000))
    assert options == {"partitionColumn": "gvi_interface_line_id", "lowerBound": "17", "upperBound": "9000", "numPartitions": "12"}
    given = {**conf, "filewheel.lower": "1", "filewheel.upper": "5"}
    assert jdbc_ranges("filewheel", given, asked.append)["upperBound"] == "5" and asked == ["gvi_interface_line_id"]
    assert jdbc_ranges("filewheel", conf, lambda column: (None, None)) == {}  # an empty table
    assert jdbc_ranges("senders", conf, asked.append) == {}
    assert jdbc_connection("filewheel", conf) == {"url": "jdbc:made-up", "dbtable": "APPS.filewheel", "fetchsize": "10000"}
