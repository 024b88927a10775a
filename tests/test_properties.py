"""Generated dirty inputs against a brute-force Python statement of the order list."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordertrace.operators import orders as O
from tests.builders import sources

REFS = st.sampled_from(["PO-1", "po-1", "PO-10", "", None, "A_B", "A%B", "Ölkanne", "x\\y"])
FILES = st.sampled_from(["a.dat", "A.DAT", "b_1.edi", "", None])
PROGRAMS = st.sampled_from(["SSP", "ssp", "ALPHA", "", None])
FLAGS = st.sampled_from(["P", "p", "X", "x", "E1", "e2", "N", " P", "", None])
SENDERS = st.sampled_from(["SND-0", "SND-9", "", None])
TIMES = st.one_of(st.none(), st.integers(0, 10_000).map(lambda m: dt.datetime(2026, 1, 1) + dt.timedelta(minutes=m)))

ROW = st.fixed_dictionaries(
    {
        "customer_order_reference_nbr": REFS,
        "file_name": FILES,
        "program": PROGRAMS,
        "process_flag": FLAGS,
        "interchange_sender": SENDERS,
        "consignee_reference": st.sampled_from(["R1", "R2", "", None]),
        "mark": st.sampled_from(["M", "m", None]),
        "creation_date": TIMES,
        "last_update_date": TIMES,
    }
)

DIRECTORY = {"SND-0": "North"}


def blank(v):
    return None if v == "" else v


def rank(flag):
    if flag is None:
        return 0
    if flag[:1] in ("E", "e"):
        return 3
    if flag in ("X", "x"):
        return 2
    if flag in ("P", "p"):
        return 1
    return 0


def upper1(s):
    return "".join(c.upper() if len(c.upper()) == 1 else c for c in s)


def like_contains(text, q):
    if text is None:
        return False
    pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in upper1(q))
    return re.search(pattern, upper1(text), re.S) is not None


def brute_summary(rows, q=None):
    groups = {}
    for r in rows:
        r = {k: blank(v) for k, v in r.items()}
        groups.setdefault((r["customer_order_reference_nbr"], r["file_name"]), []).append(r)
    out = {}
    for key, rs in groups.items():
        if q is not None and not (like_contains(key[0], q) or like_contains(key[1], q)):
            continue
        flags = sorted(r["process_flag"] for r in rs if r["process_flag"] is not None)
        status = {3: "Error", 2: "In Progress", 1: "Completed", 0: "Not Reached"}[max(rank(r["process_flag"]) for r in rs)]

        def mx(vals):
            vals = [v for v in vals if v is not None]
            return max(vals) if vals else None

        def mn(vals):
            vals = [v for v in vals if v is not None]
            return min(vals) if vals else None

        sender = mx(r["interchange_sender"] for r in rs)
        out[key] = (
            mn(r["creation_date"] for r in rs),
            mx(r["last_update_date"] for r in rs),
            sum(1 for r in rs if r["program"] == "SSP"),
            status,
            ",".join(flags) if flags else None,
            mx(r["consignee_reference"] for r in rs if r["program"] == "SSP"),
            mx(r["mark"] for r in rs),
            DIRECTORY.get(sender),
        )
    return out


def spark_summary(spark, rows, q=None):
    full = [dict(r, gvi_interface_line_id=i, line_number=1) for i, r in enumerate(rows)]
    src = sources(
        spark,
        filewheel=full,
        senders=[{"interchange_sender": k, "customer_name": v} for k, v in DIRECTORY.items()],
    )
    got = {}
    for r in O.order_summary(src, q).collect():
        got[(r[0], r[1])] = (
            r["creation_date"],
            r["last_update_date"],
            r["line_count"],
            r["status"],
            r["process_flag"],
            r["consignee_reference"],
            r["mark"],
            r["customer_name"],
        )
    count = O.order_count(src, q).collect()[0][0]
    return got, count


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25), q=st.sampled_from([None, "po-1", "_b", "%", "\\", "ö", "A%"]))
def test_summary_count_and_search_match_brute_force(spark, rows, q):
    rows = rows + rows[: len(rows) // 3]  # exact repeats count every time
    expected = brute_summary(rows, q)
    got, count = spark_summary(spark, rows, q)
    assert got == expected
    assert count == len(expected)
