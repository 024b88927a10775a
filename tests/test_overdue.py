"""Overdue validations from two streams against a plain look at all rows. Rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ordertrace.sources.schemas import TABLES
from ordertrace.streaming import overdue
from tests.builders import DAY, fw, internal, table

HOUR = dt.timedelta(hours=1)


def some_rows(seed: int):
    rng = random.Random(seed)
    when = lambda: rng.choice([None, *[DAY + HOUR * rng.uniform(0, 90) for _ in range(9)]])
    routed = [fw(rng.randrange(25), rng.choice(["ALPHA", "ALPHA", "BETA", "SSP", None]), "P", when(), None, ref=rng.choice(["PO-1", "PO-2", None]), file=rng.choice(["a", "b", ""])) for _ in range(90)]
    checks = [internal(k, rng.choice([None, *range(25)]), "ALPHA", rng.choice([None, None, "", "OUTBOUND"]), "P", when(), None, ref=rng.choice(["PO-1", "PO-2", None])) for k in range(60)]
    return routed + routed[:10], checks + checks[:5]


def plainly(routed, checks, hours):
    clock = max(r["creation_date"] for r in routed + checks if r["creation_date"])
    first = {}
    for r in routed:
        key = (r["customer_order_reference_nbr"], r["file_name"] or None, r["gvi_interface_line_id"])
        if None not in (*key, r["program"], r["creation_date"]) and r["program"] != "SSP":
            first[key] = min(first.get(key, r["creation_date"]), r["creation_date"])
    out = set()
    for (ref, file, line), at in first.items():
        times = [c["creation_date"] for c in checks if c["creation_date"] and not c["direction"] and c["customer_order_reference_nbr"] == ref and c["gvi_fw_interface_line_id"] == line]
        due, done = at + HOUR * hours, min(times, default=None)
        if due < clock and (done is None or done > due):
            out.add((ref, file, line, at, due, done))
    return out


def streamed(spark, tmp_path, routed, checks, files, stop_after=None):
    """Feed both tables in portions; with stop_after, only so many arrive before a stop and a restart."""
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    folders = {"filewheel": tmp_path / "fw", "internal": tmp_path / "int"}
    run = lambda: overdue.run_overdue_validation(
        *(spark.readStream.schema(TABLES[n]).option("maxFilesPerTrigger", 1).parquet(f"{f}/*") for n, f in folders.items()), out, checkpoint, merge_every=2
    )
    for k in range(files):
        for (name, folder), rows in zip(folders.items(), (routed, checks)):
            table(spark, name, rows[k::files]).coalesce(1).write.parquet(str(folder / str(k)))
        if k == stop_after:
            run()
    run()
    return out


@pytest.mark.parametrize(("files", "stop_after"), [(1, None), (3, 1)])
def test_alerts_do_not_depend_on_arrival(spark, tmp_path, files, stop_after):
    routed, checks = some_rows(5)
    want = plainly(routed, checks, 24)
    random.Random(files).shuffle(routed)
    out = streamed(spark, tmp_path, routed, checks, files, stop_after)
    got = [tuple(r) for r in overdue.read_overdue_validation(spark, out).collect()]
    assert len(got) == len(want) > 5 and set(got) == want
