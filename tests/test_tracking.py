"""Histories, backlogs, traces, quantities and audits on hand-worked orders, and their laws on whole tables.

The rows of the hand-worked orders are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ordertrace import jobs
from ordertrace.operators import analytics as A
from ordertrace.operators import backlog, history, quantities, trace
from ordertrace.operators import journey as J
from ordertrace.operators.versions import latest_interface_versions
from ordertrace.plans import audit
from ordertrace.sources.loader import load_sources
from ordertrace.sources.schemas import FILE, KEY
from tests.builders import at, base_tables, fw, internal, sources


@pytest.fixture(scope="module")
def src(spark, data_root):
    return load_sources(spark, f"{data_root}/odd")


def values(df, *columns):
    return [tuple(r) for r in df.select(*columns or df.columns).collect()]


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_status_follows_the_versions_that_hold(spark):
    rows = [
        fw(1, "SSP", "X", None, at(8)),
        fw(1, "SSP", "P", None, at(10)),
        fw(1, "SSP", "P", None, at(12)),  # no change
        fw(2, "SSP", "E1", None, at(9)),
        fw(2, "SSP", "P", None, at(11), file="b.dat"),  # the row moves to another order
        fw(3, "SSP", "E1", None, None),  # undated
        fw(4, "SSP", "X", None, at(13), file=None),
        fw(4, "SSP", "X", None, at(14)),
    ]
    got = history.order_status_history(sources(spark, filewheel=rows + rows[:3]).filewheel)
    assert sorted(values(got, FILE, "valid_from", "valid_to", "status"), key=str) == sorted(
        [
            ("a.dat", at(8), at(9), "In Progress"),
            ("a.dat", at(9), at(11), "Error"),
            ("a.dat", at(11), at(14), "Completed"),
            ("a.dat", at(14), None, "In Progress"),
            ("b.dat", at(11), None, "Completed"),
            (None, at(13), at(14), "In Progress"),
        ],
        key=str,
    )


def test_stretches_join_over_midnight(spark):
    day = lambda n: at(12).replace(day=n)
    rows = [fw(1, "SSP", "X", None, day(1)), fw(1, "SSP", "x", None, day(2)), fw(1, "SSP", "P", None, day(5)), fw(2, "SSP", "P", None, day(3))]
    got = history.order_status_history(sources(spark, filewheel=rows).filewheel)
    assert values(got.orderBy("valid_from"), "valid_from", "valid_to", "status") == [(day(1), day(5), "In Progress"), (day(5), None, "Completed")]


def test_lasting_stretches_are_the_latest_status(spark, src):
    dated = latest_interface_versions(src.filewheel).filter("last_update_date is not null")
    now = jobs.O.flag_status(src.map(lambda name, df: dated if name == "filewheel" else df)).select(*KEY, "status")
    assert same_rows(history.order_status_history(src.filewheel).filter("valid_to is null").select(*KEY, "status"), now)


def test_backlog_counts_each_order_at_its_furthest_step(spark):
    day = lambda n: at(12).replace(day=n)
    t = {
        "filewheel": [
            fw(1, "SSP", "P", day(1), None),
            fw(2, "ALPHA", "P", day(3), None),
            fw(3, "SSP", "P", day(2), None, file="b.dat"),
            fw(4, "ALPHA", "P", day(2), None, file="b.dat"),
            fw(5, "SSP", "P", None, None, file="c.dat"),
        ],
        "internal": [internal(9, 4, "ALPHA", None, "P", day(1), None), internal(9, 4, "ALPHA", None, "P", day(4), None)],
    }
    got = {(r.day.day, r.step_key): (r.entered, r.waiting) for r in backlog.daily_step_backlog(backlog.step_entries(sources(spark, **t))).collect()}
    assert len(got) == 3 * 6
    busy = {k: v for k, v in got.items() if v != (0, 0)}
    ssp, routed, inbound = backlog.STEPS[:3]
    # b.dat was validated before it was taken in, so it never waits at an earlier step.
    assert busy == {(1, ssp): (1, 1), (1, inbound): (1, 1), (2, ssp): (1, 1), (2, routed): (1, 0), (2, inbound): (0, 1), (3, routed): (1, 1), (3, inbound): (0, 1)}


def test_waiting_orders_add_up_to_all_that_entered(src):
    entries = backlog.step_entries(src)
    first = entries.select(F.least(*[F.col(f"entry_{k}") for k in range(6)]).alias("day")).filter("day is not null")
    entered = sorted(r[0] for r in first.collect())
    days = backlog.daily_step_backlog(entries).groupBy("day").agg(F.sum("waiting"), F.count("*")).collect()
    assert days and all((waiting, rows) == (sum(e <= day for e in entered), 6) for day, waiting, rows in days)


def test_traced_lines(spark):
    t = base_tables()
    t["filewheel"] += [fw(3, "SSP", "P", at(8), at(9), line=2), fw(4, "BETA", "e", at(8), at(9, 1), line=2, error_code="B"), fw(5, "BETA", "E", at(8), None, line=2, error_code="A")]
    t["filewheel"] += [fw(6, "SSP", "E", at(8), None, line=3), fw(7, "SSP", "P", at(8), None, line=None)]
    t["internal"] += [internal(103, 4, "BETA", "OUTBOUND", "E", at(8), at(7), line=2, error_code="0"), internal(104, 4, "BETA", "INBOUND", "E", at(8), at(23), line=2)]
    got = {r[0]: r[1:] for r in values(trace.order_line_trace(sources(spark, **t)), "line_number", "last_step", "skipped_steps", "error_step", "error_code", "last_update")}
    assert got == {
        1: ("gom_order_status", 0, None, None, at(12, 10)),
        2: ("gvi_internal_outbound", 1, "gvi_filewheel_normal", "A", at(9, 1)),
        3: ("gvi_filewheel_ssp", 0, "gvi_filewheel_ssp", None, None),
    }


def test_quantities_are_not_multiplied(spark):
    t = base_tables()
    # The reference was sent in two files, which both reach the sales order; the hand-off came twice.
    t["filewheel"] += [dict(r, file_name="b.dat") for r in t["filewheel"]]
    t["internal"] += [dict(t["internal"][1], requested_quantity=4.0), dict(t["internal"][1], gvi_internal_line_id=105, requested_quantity=float("nan"))]
    header, line = t["order_headers"][0], t["order_lines"][0]
    t["order_headers"] += [dict(header, header_id=11), dict(header, header_id=12, cust_po_number="PO-9")]
    t["order_lines"] += [dict(line, line_id=1001, ordered_quantity=2.5), dict(line, line_id=1002, flow_status_code="Cancelled - customer")]
    t["invoice_headers"] += [dict(t["invoice_headers"][0], customer_trx_id=21, complete_flag="N"), dict(t["invoice_headers"][0], customer_trx_id=22, complete_flag="y")]
    t["invoice_lines"] = [{"customer_trx_line_id": k, "customer_trx_id": trx, "quantity_invoiced": 1.5} for k, trx in enumerate((20, 20, 21, 22))]
    assert sorted(values(quantities.sales_order_quantities(sources(spark, **t)))) == [(10, 5001, 4.0, 3.5, 4.5), (11, 5001, 4.0, 0.0, 4.5)]


def test_resent_files_are_compared_with_the_one_before(spark):
    item = lambda id_, file, name, n, hour, **more: fw(id_, "SSP", "P", at(hour), at(hour), file=file, manufacturers_article_code=name, requested_quantity=n, **more)
    rows = [
        item(1, "z", "kept", 2.0, 8),
        item(2, "z", "gone", 1.0, 8),
        item(3, "z", None, None, 8, buyers_article_code="more"),
        item(4, "a", "kept", 1.5, 9),
        item(5, "a", "kept", 0.5, 9),
        item(6, "a", "more", 3.0, 9),
        item(7, "a", None, 1.0, 9),
        item(8, "b", "kept", 2.0, 10),
        item(9, "b", "kept", 2.0, 10, ref="PO-2"),
    ]
    rows += [fw(10, "ALPHA", "P", at(7), at(7), file="0"), rows[0]]
    got = quantities.resent_order_changes(sources(spark, filewheel=rows).filewheel)
    assert sorted(values(got, FILE, "previous_file", "item", "previous_quantity", "quantity", "change"), key=str) == sorted(
        [
            ("a", "z", "kept", 2.0, 2.0, "same"),
            ("a", "z", "gone", 1.0, 0.0, "removed"),
            ("a", "z", "more", 0.0, 3.0, "changed"),
            ("a", "z", None, 0.0, 1.0, "added"),
            ("b", "a", "kept", 2.0, 2.0, "same"),
            ("b", "a", "more", 3.0, 0.0, "removed"),
            ("b", "a", None, 1.0, 0.0, "removed"),
        ],
        key=str,
    )


def test_journeys_need_usable_rows_only(src, tmp_path):
    counts = audit.source_row_audit(src, str(tmp_path))
    per_table = {r[0]: r[1] for r in counts.groupBy("table_name").agg(F.sum("rows")).collect()}
    assert per_table == {name: src.table(name).count() for name in audit.AUDITED}
    usable = audit.usable_sources(src, str(tmp_path))
    assert usable.internal.count() < src.internal.count()
    assert same_rows(J.order_journey(usable), J.order_journey(src))


def test_rows_set_aside_keep_their_values(spark, tmp_path):
    t = base_tables()
    t["invoice_headers"].append(dict(t["invoice_headers"][0], customer_trx_id=21, interface_header_attribute1="05001"))
    t["invoice_lines"] += [{"customer_trx_line_id": 1, "customer_trx_id": 21}, {"customer_trx_line_id": 2, "customer_trx_id": 99}]
    src = sources(spark, **t)
    audit.source_row_audit(src, str(tmp_path))
    aside = {name: values(audit.read_audited(src, str(tmp_path), name).filter("verdict <> 'usable'"), src.table(name).columns[0], "verdict") for name in audit.AUDITED}
    assert {k: sorted(v) for k, v in aside.items() if v} == {"invoice_headers": [(21, "no_sales_order")], "invoice_lines": [(1, "header_set_aside"), (2, "no_header")]}


def test_orphans_whose_routed_rows_name_no_file(spark):
    rows = [fw(1, "ALPHA", "P", at(8), None, file=""), fw(2, "SSP", "P", at(8), None), fw(3, None, "P", at(8), None), fw(4, "ALPHA", "P", at(8), None)]
    inner = [internal(k, k, "ALPHA", None, "P", at(9), None) for k in (1, 2, 3, 4, 5)] + [internal(6, 4, "ALPHA", None, "P", at(9), None, ref="PO-2")]
    got = dict(values(A.orphan_internal_rows(sources(spark, filewheel=rows, internal=inner)), "gvi_internal_line_id", "reason"))
    assert got == {1: "no_file_name", 2: "intake_line", 3: "intake_line", 5: "no_such_line", 6: "other_reference"}
