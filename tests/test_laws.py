"""Laws the queries must keep on real-shaped data (the small sample and the odd copy)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ordertrace import jobs
from ordertrace.operators import correlate as C
from ordertrace.operators import journey as J
from ordertrace.operators import orders as O
from ordertrace.operators import versions as V
from ordertrace.sources.loader import conform, load_sources
from ordertrace.sources.schemas import KEY


@pytest.fixture(scope="module", params=["odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_step_count_per_order(spark, folder):
    src = load_sources(spark, folder)
    parts = J.JourneyInputs.build(src)
    counts = J.order_journey(src, parts).groupBy(*KEY).count()
    joined = counts.join(parts.programs, KEY)
    expected = F.when(F.col("program_count") < 2, 6).otherwise(2 + 5 * F.col("program_count"))
    assert joined.filter(F.col("count") != expected).count() == 0
    assert joined.count() == parts.programs.count()


def test_pages_are_disjoint_and_cover_the_list(spark, folder, monkeypatch):
    src = load_sources(spark, folder)
    total = O.order_count(src).collect()[0][0]
    limit = max(1, total // 5)
    seen = []
    for offset in range(0, total + limit, limit):
        page = O.order_list_page(src, limit, offset).collect()
        assert len(page) <= limit
        assert [r["position"] for r in page] == list(range(offset + 1, offset + 1 + len(page)))
        seen += [(r[0], r[1]) for r in page]
    assert len(seen) == len(set(seen)) == total
    # The deep-page path (a global ranking) returns the same page as the top-k path.
    top = O.order_list_page(src, limit, limit).collect()
    monkeypatch.setattr(O, "TOP_K_LIMIT", 0)
    deep = O.order_list_page(src, limit, limit).collect()
    assert top == sorted(deep, key=lambda r: r["position"])


def test_count_equals_summary_rows(spark, folder):
    src = load_sources(spark, folder)
    for q in (None, "po-1", "EDI", "%_"):
        assert O.order_count(src, q).collect()[0][0] == O.order_summary(src, q).count()


def test_search_positions_run_without_gaps(spark, folder):
    out = jobs.search_orders(spark, folder, q="Po-1").collect()
    assert sorted(r["position"] for r in out) == list(range(1, len(out) + 1))
    again = jobs.search_orders(spark, folder, q="  pO-1 ").collect()
    assert {(r[0], r[1], r["position"]) for r in out} == {(r[0], r[1], r["position"]) for r in again}


def test_conform_is_idempotent_and_leaves_no_blanks(spark, folder):
    src = load_sources(spark, folder)
    fw = src.filewheel
    again = conform(fw)
    assert fw.exceptAll(again).count() == 0 and again.exceptAll(fw).count() == 0
    strings = [f.name for f in fw.schema.fields if f.dataType.simpleString() == "string"]
    blank = F.lit(False)
    for c in strings:
        blank = blank | F.coalesce(F.col(c) == "", F.lit(False))
    assert fw.filter(blank).count() == 0


def test_latest_versions_are_unique_and_stable(spark, folder):
    fw = load_sources(spark, folder).filewheel
    latest = V.latest_interface_versions(fw)
    assert latest.count() == latest.select("gvi_interface_line_id").distinct().count()
    assert latest.count() == fw.select("gvi_interface_line_id").distinct().count()
    twice = V.latest_interface_versions(latest)
    assert sorted(twice.collect(), key=str) == sorted(latest.collect(), key=str)


def test_duplicates_report(spark, folder):
    dup = jobs.duplicate_interface_rows(spark, folder)
    assert dup.filter((F.col("copies") < 2) | (F.col("versions") > F.col("copies"))).count() == 0


def test_orphans_plus_attached_equal_internal_rows(spark, folder):
    src = load_sources(spark, folder)
    orphans = jobs.orphan_internal_rows(spark, folder).count()
    links = C.routed_links(src).select(
        F.col(KEY[0]).alias("__ref"), F.col("gvi_fw_interface_line_id").alias("__line")
    ).distinct()
    attached = src.internal.join(
        links,
        (F.col(KEY[0]) == F.col("__ref")) & (F.col("gvi_fw_interface_line_id") == F.col("__line")),
        "left_semi",
    ).count()
    assert orphans + attached == src.internal.count()


def test_linked_plus_unlinked_headers(spark, folder):
    src = load_sources(spark, folder)
    linked = jobs.link_sales_orders(spark, folder).select("header_id").distinct().count()
    unlinked = jobs.unlinked_sales_orders(spark, folder).count()
    assert linked + unlinked == src.order_headers.count()


def test_link_groups_partition_the_orders(spark, folder):
    groups = jobs.order_link_groups(spark, folder)
    sizes = groups.groupBy("group_ref", "group_file").agg(F.count("*").alias("n"), F.max("group_size").alias("s"))
    assert sizes.filter(F.col("n") != F.col("s")).count() == 0
    assert groups.count() == J.order_journey(load_sources(spark, folder)).select(*KEY).distinct().count()


def test_approximate_queries_stay_within_their_bounds(spark, folder):
    src = load_sources(spark, folder)
    approx = {r["day"]: r["approx_orders"] for r in jobs.approx_daily_orders(spark, folder).collect()}
    exact_df = (
        src.filewheel.filter(F.col("creation_date").isNotNull())
        .select(F.to_date("creation_date").alias("day"), *KEY)
        .distinct()
        .groupBy("day")
        .count()
    )
    for r in exact_df.collect():
        assert abs(approx[r["day"]] - r["count"]) <= 0.05 * r["count"]
    pct = {r["step_key"]: r for r in jobs.stage_latency_percentiles(spark, folder).collect()}
    assert all(r["p50"] <= r["p90"] <= r["p99"] for r in pct.values())


def test_partitioning_does_not_change_the_journey(spark, folder):
    src = load_sources(spark, folder)
    shuffled = src.map(lambda name, df: df.repartition(11).sortWithinPartitions(F.rand(seed=3)))
    a = J.order_journey(src)
    b = J.order_journey(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_salted_top_codes_equal_the_plain_ranking(spark, folder):
    from pyspark.sql import Window

    from ordertrace.operators import analytics as A

    src = load_sources(spark, folder)
    counts = A.error_code_counts(src)
    w = Window.partitionBy("step_key").orderBy(F.col("rows").desc(), F.col("error_code").asc())
    plain = counts.withColumn("rank", F.row_number().over(w).cast("long")).filter("rank <= 10")
    expected = {tuple(r) for r in plain.select("step_key", "error_code", "rank", F.col("rows").cast("double")).collect()}
    for buckets in (1, 3, 64):
        got = {tuple(r) for r in A.approx_top_error_codes(src, salt_buckets=buckets).collect()}
        assert got == expected
