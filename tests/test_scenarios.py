"""Hand-worked order journeys: the design's manual scenarios and the split case."""

from __future__ import annotations

import copy

import pytest
from pyspark.sql import functions as F

from ordertrace.operators import journey as J
from ordertrace.operators import orders as O
from tests.builders import at, base_tables, fw, sources

ABBR = {"Completed": "C", "In Progress": "I", "Error": "E", "Not Reached": "N"}


def steps_of(spark, tables, key=("PO-1", "a.dat")):
    src = sources(spark, **tables)
    journey = J.order_journey(src)
    rows = journey.filter((F.col("customer_order_reference_nbr") == key[0]) & (F.col("file_name") == key[1]))
    return sorted(rows.collect(), key=lambda r: r["step_seq"]), src


def short(rows):
    return [f"{ABBR[r['status']]}:{r['line_count']}" for r in rows]


def overall(spark, src, key=("PO-1", "a.dat")):
    out = J.overall_status(J.order_journey(src)).collect()
    return {(r[0], r[1]): r["overall_status"] for r in out}[key]


def summary_row(src, key=("PO-1", "a.dat")):
    return {(r[0], r[1]): r for r in O.order_summary(src).collect()}[key]


def mixed_lines(program_of_line_2: str) -> dict:
    t = base_tables()
    t["filewheel"] += [
        fw(3, "SSP", "P", at(8), at(8, 20), line=2),
        fw(4, program_of_line_2, "E1", at(9), at(9, 20), line=2, error_code="BAD_QTY"),
    ]
    return t


def test_split_order(spark):
    rows, src = steps_of(spark, mixed_lines("BETA"))
    assert len(rows) == 2 + 5 * 2
    keys = [(r["step_key"], r["program"]) for r in rows]
    assert keys == [
        ("gvi_filewheel_ssp", None),
        ("order_split", None),
        ("gvi_filewheel_normal", "ALPHA"),
        ("gvi_filewheel_normal", "BETA"),
        ("gvi_internal_inbound", "ALPHA"),
        ("gvi_internal_outbound", "ALPHA"),
        ("gom_order_status", "ALPHA"),
        ("gom_invoice_status", "ALPHA"),
        ("gvi_internal_inbound", "BETA"),
        ("gvi_internal_outbound", "BETA"),
        ("gom_order_status", "BETA"),
        ("gom_invoice_status", "BETA"),
    ]
    split = rows[1]
    assert split["status"] == "Completed" and split["line_count"] is None and split["event_time"] is None
    assert split["programs"] == ["ALPHA", "BETA"] and split["hide_lines"] is True
    assert short([rows[0]]) == ["C:2"]
    assert short(rows[2:4]) == ["C:1", "E:1"]
    assert rows[3]["error_code"] is None
    assert short(rows[4:8]) == ["C:1"] * 4
    assert short(rows[8:12]) == ["N:0"] * 4
    assert overall(spark, src) == "error"
    branches = J.order_branches(J.order_journey(src), J.JourneyInputs.build(src).branches).collect()
    by_program = {r["program"]: r for r in branches}
    assert by_program["ALPHA"]["step_seqs"] == [2, 4, 5, 6, 7]
    assert by_program["BETA"]["branch_index"] == 1


@pytest.mark.parametrize(
    "flags,expected",
    [
        (["P", "N", None], "Completed"),
        (["p", "X"], "In Progress"),
        (["x", "e9"], "Error"),
        (["N"], "Not Reached"),
        ([" P"], "Not Reached"),
    ],
)
def test_list_status_from_flags(spark, flags, expected):
    rows = [fw(i, "SSP", f, at(8), at(8, 10), line=i) for i, f in enumerate(flags, start=1)]
    src = sources(spark, filewheel=rows)
    assert O.flag_status(src).collect()[0]["status"] == expected


def test_first_error_code_by_line_number(spark):
    rows = [
        fw(1, "SSP", "P", at(8), at(8, 10), line=1, error_code="Z"),
        fw(2, "SSP", "E", at(8), at(8, 10), line=2, error_code="A"),
    ]
    src = sources(spark, filewheel=rows)
    out = J.order_journey(src).filter(F.col("step_seq") == 0).collect()[0]
    assert out["status"] == "Error" and out["error_code"] == "Z"


def test_header_without_lines_vanishes_with_its_invoices(spark):
    t = base_tables()
    t["order_lines"] = []
    rows, _ = steps_of(spark, t)
    assert short(rows[4:]) == ["N:0", "N:0"]


def test_missing_attribute_program(spark):
    t = base_tables()
    t["order_headers"][0]["attribute13"] = None
    rows, _ = steps_of(spark, t)
    assert short(rows) == ["C:1"] * 6
    t = mixed_lines("BETA")
    t["order_headers"][0]["attribute13"] = None
    rows, _ = steps_of(spark, t)
    gom = [r for r in rows if r["source_db"] == "GOM"]
    assert short(gom) == ["N:0"] * 4


def test_same_reference_in_two_files(spark):
    t = base_tables()
    t["filewheel"] += [
        fw(11, "SSP", "P", at(8), at(8, 10), file="b.dat"),
        fw(12, "ALPHA", "P", at(9), at(9, 10), file="b.dat"),
    ]
    t["internal"] += [
        dict(r, gvi_internal_line_id=r["gvi_internal_line_id"] + 100, gvi_fw_interface_line_id=12)
        for r in copy.deepcopy(t["internal"])
    ]
    for key in (("PO-1", "a.dat"), ("PO-1", "b.dat")):
        rows, _ = steps_of(spark, t, key)
        assert short(rows) == ["C:1"] * 6


def test_older_incomplete_invoice(spark):
    t = base_tables()
    t["invoice_headers"].append(
        dict(t["invoice_headers"][0], customer_trx_id=19, trx_number="INV-0", complete_flag="N", creation_date=at(12, 30))
    )
    t["invoice_lines"].append({"customer_trx_line_id": 1999, "customer_trx_id": 19, "line_number": 1, "creation_date": at(12, 31)})
    rows, _ = steps_of(spark, t)
    assert short([rows[5]]) == ["I:2"]
    assert rows[5]["flow_status_code"] == "COMPLETE" and rows[5]["invoice_number"] == "INV-1"


def test_order_numbers_link_as_plain_text(spark):
    t = base_tables()
    extra = [
        dict(t["invoice_headers"][0], customer_trx_id=30 + i, trx_number=f"X-{i}", interface_header_attribute1=v)
        for i, v in enumerate(["ABC", "05001"])
    ]
    t["invoice_headers"] += extra
    t["invoice_lines"] += [
        {"customer_trx_line_id": 3000 + i, "customer_trx_id": 30 + i, "line_number": 1, "creation_date": at(13, 1)}
        for i in range(2)
    ]
    rows, _ = steps_of(spark, t)
    assert rows[5]["line_count"] == 1


def test_null_file_name_is_listed_but_has_no_journey(spark):
    t = base_tables()
    t["filewheel"].append(fw(7, "SSP", "P", at(8), at(8, 10), file=None))
    src = sources(spark, **t)
    assert O.order_count(src).collect()[0][0] == 2
    assert O.order_summary(src).count() == 2
    assert J.order_journey(src).select("customer_order_reference_nbr", "file_name").distinct().count() == 1


def test_many_flags_and_no_flags(spark):
    many = [fw(i, "SSP", "P", at(8), at(8, 10), ref="PO-9", line=i) for i in range(1, 3001)]
    none = [fw(5000, "SSP", None, at(8), at(8, 10), ref="PO-8")]
    src = sources(spark, filewheel=many + none)
    out = {r[0]: r for r in O.order_summary(src).collect()}
    assert len(out["PO-9"]["process_flag"]) == 5999 and out["PO-9"]["status"] == "Completed"
    assert out["PO-8"]["process_flag"] is None and out["PO-8"]["status"] == "Not Reached"
