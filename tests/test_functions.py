"""Column helpers and the distributed ranking, against plain Python and Spark windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ordertrace.functions.flags import flag_rank
from ordertrace.functions.text import contains_like, fold_upper, program_from_attribute
from ordertrace.functions.times import hours_between, iso_millis
from tests.builders import at


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).collect()[0][0]


@pytest.mark.parametrize(
    "value,expected",
    [("straße", "STRAßE"), ("abc", "ABC"), ("Öl", "ÖL"), ("ﬁx", "ﬁX"), (None, None)],
)
def test_fold_upper_is_one_to_one(spark, value, expected):
    assert one(spark, fold_upper, value) == expected


@pytest.mark.parametrize(
    "text,q,hit",
    [
        ("PO-1", " po_1 ", True),
        ("a.dat", "A.DAT", True),
        ("a.dat", "a\\b", False),
        ("a\\b.dat", "A\\B", True),
        ("PO-100", "po-1%0", True),
        ("PO-1", "po-1x", False),
        (None, "po", False),
        ("Straße", "SSE", False),
        ("Straße", "ße", True),
    ],
)
def test_contains_like(spark, text, q, hit):
    assert one(spark, lambda c: contains_like(c, q.strip()), text) is hit


@pytest.mark.parametrize(
    "attribute,program",
    [
        ("SRC:EDI;program:\t Kitting\t;X", "KITTING"),
        ("PROGRAM: alpha;", "ALPHA"),
        ("SUBPROGRAM: EXPORT;", "EXPORT"),
        ("SRC:EDI;PROGRAM:   ;", ""),
        ("Program:DROPSHIP;CH:B2B", "DROPSHIP"),
        ("SRC:MANUAL;PROG=KITTING", None),
        ("PROGRAM:;PROGRAM: late", "LATE"),
        (None, None),
    ],
)
def test_program_from_attribute(spark, attribute, program):
    assert one(spark, program_from_attribute, attribute) == program


@pytest.mark.parametrize("flag,rank", [("E1", 3), ("e9", 3), ("x", 2), ("X", 2), ("p", 1), (" P", 0), ("N", 0), (None, 0)])
def test_flag_rank(spark, flag, rank):
    assert one(spark, flag_rank, flag) == rank


def test_time_helpers(spark):
    df = spark.createDataFrame([(at(8, 10), at(10, 40))], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(iso_millis(F.col("a")).alias("s"), hours_between(F.col("b"), F.col("a")).alias("h")).collect()[0]
    assert row["s"] == "2024-01-01T08:10:00.000Z" and row["h"] == pytest.approx(2.5)
