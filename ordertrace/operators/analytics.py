"""Operational reports built on the journey, the lines and the raw tables.

Every report is a grouped aggregate with map-side combine over tables that
grow with the data; groups are only ever reduced, never collected, except
where a report's own output is a list (the files of one reference).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrace.functions.flags import ERROR, IN_PROGRESS, NOT_REACHED, is_error_flag
from ordertrace.functions.times import hours_between, ts_literal
from ordertrace.operators import correlate as C
from ordertrace.operators.joins import keyed_join, lookup_join
from ordertrace.operators.orders import is_ssp, key_not_null
from ordertrace.sources.loader import Sources
from ordertrace.sources.schemas import FILE, INTERNAL, KEY, REF


def stage_error_rows(src: Sources, correlated: DataFrame | None = None) -> DataFrame:
    """filewheel_stages and internal_stages rows of orders with a complete key."""
    fw = key_not_null(C.filewheel_stages(src)).select(
        *KEY, "step_key", "process_flag", "error_code", "creation_date", "last_update_date"
    )
    internal = C.internal_stages(src, correlated).select(
        *KEY, "step_key", "process_flag", "error_code", "creation_date", "last_update_date"
    )
    return fw.unionByName(internal)


def top_error_codes(src: Sources) -> DataFrame:
    """Most frequent error code of each order step (ties to the smallest code)."""
    rows = stage_error_rows(src).filter(F.col("error_code").isNotNull())
    counts = rows.groupBy(*KEY, "step_key", "error_code").agg(F.count(F.lit(1)).alias("n"))
    agg = counts.groupBy(*KEY, "step_key").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("error_code").alias("code"))).alias("__top"),
        F.count(F.lit(1)).alias("distinct_codes"),
    )
    return agg.select(
        *KEY,
        "step_key",
        F.col("__top")["code"].alias("top_error_code"),
        (-F.col("__top")["neg"]).cast("long").alias("occurrences"),
        F.col("distinct_codes").cast("long"),
    )


def error_code_counts(src: Sources) -> DataFrame:
    """Exact row count per (step, error code) over all orders, map-side combined."""
    rows = stage_error_rows(src).filter(F.col("error_code").isNotNull())
    return rows.groupBy("step_key", "error_code").agg(F.count(F.lit(1)).alias("rows"))


def approx_top_error_codes(src: Sources, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """Ten most frequent error codes per interface step with their row counts.

    Counts are exact (a grouped count is as cheap as a sketch here).  The
    top-k is taken in two rounds so that no step's codes meet in one task:
    first within hash buckets of the codes (every code lives in one bucket, so
    the overall top-k is among the buckets' top-ks), then over at most
    ``salt_buckets * k`` rows per step.
    """
    counts = error_code_counts(src).withColumn("__salt", F.pmod(F.xxhash64("error_code"), F.lit(salt_buckets)))
    order = [F.col("rows").desc(), F.col("error_code").asc()]
    local = Window.partitionBy("step_key", "__salt").orderBy(*order)
    candidates = counts.withColumn("__r", F.row_number().over(local)).filter(F.col("__r") <= k)
    w = Window.partitionBy("step_key").orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(w).cast("long")).filter(F.col("rank") <= k)
    return ranked.select("step_key", "error_code", "rank", F.col("rows").cast("double").alias("approx_rows"))


def error_code_trend(src: Sources) -> DataFrame:
    """Error-flagged interface rows per day, step and error code, with distinct orders."""
    rows = stage_error_rows(src).filter(is_error_flag(F.col("process_flag")))
    day = F.to_date(F.coalesce(F.col("last_update_date"), F.col("creation_date")))
    rows = rows.select(*KEY, "step_key", "error_code", day.alias("day")).filter(F.col("day").isNotNull())
    per_order = rows.groupBy("day", "step_key", "error_code", *KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_order.groupBy("day", "step_key", "error_code").agg(
        F.sum("n").cast("long").alias("error_rows"), F.count(F.lit(1)).cast("long").alias("orders")
    )


def approx_daily_orders(src: Sources, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders with intake or routing activity per creation day (HyperLogLog)."""
    fw = src.filewheel.filter(F.col("creation_date").isNotNull())
    key = F.struct(F.col(REF), F.col(FILE))
    return fw.groupBy(F.to_date("creation_date").alias("day")).agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_orders")
    )


def daily_order_intake(summary: DataFrame) -> DataFrame:
    """Orders per creation day and customer, with intake lines and error / in-progress counts."""
    return summary.groupBy(F.to_date("creation_date").alias("day"), "customer_name").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.coalesce(F.sum("line_count"), F.lit(0)).cast("long").alias("intake_lines"),
        F.count_if(F.col("status") == ERROR).cast("long").alias("error_orders"),
        F.count_if(F.col("status") == IN_PROGRESS).cast("long").alias("in_progress_orders"),
    )


def sender_directory_gaps(src: Sources) -> DataFrame:
    """Sender ids on filewheel rows that the directory cannot name, with rows and orders."""
    per_order = src.filewheel.groupBy("interchange_sender", *KEY).agg(F.count(F.lit(1)).alias("n"))
    per_sender = per_order.groupBy("interchange_sender").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("orders")
    )
    known = src.senders.select("interchange_sender").filter(F.col("interchange_sender").isNotNull()).distinct()
    return per_sender.join(known, "interchange_sender", "left_anti")


def reference_file_correlation(src: Sources) -> DataFrame:
    """Per reference: its distinct files (sorted), whether a row lacks a file, and its rows."""
    fw = src.filewheel.filter(F.col(REF).isNotNull())
    per_file = fw.groupBy(REF, FILE).agg(F.count(F.lit(1)).alias("n"))
    agg = per_file.groupBy(REF).agg(
        F.sort_array(F.collect_list(FILE)).alias("files"),
        F.bool_or(F.col(FILE).isNull()).alias("has_null_file"),
        F.sum("n").cast("long").alias("row_count"),
    )
    return agg.select(REF, F.size("files").cast("long").alias("file_count"), "files", "has_null_file", "row_count")


def orphan_internal_rows(src: Sources) -> DataFrame:
    """Internal rows that belong to no order, with the first reason that applies.

    Each internal row is looked up against the filewheel rows of its line id,
    reduced to four facts per (line id, ref): the id exists, the ref matches,
    some matching row is routed (non-SSP program), and some routed one names a file.
    """
    internal = src.internal
    fw = src.filewheel.filter(F.col("gvi_interface_line_id").isNotNull())
    routed = F.col("program").isNotNull() & ~is_ssp(F.col("program"))
    by_ref = fw.groupBy("gvi_interface_line_id", REF).agg(
        F.bool_or(routed).alias("__routed"), F.bool_or(routed & F.col(FILE).isNotNull()).alias("__in_file")
    )
    ids = fw.select("gvi_interface_line_id").distinct().withColumn("__id_exists", F.lit(True))
    ref_hit = by_ref.filter(F.col(REF).isNotNull()).select(
        F.col("gvi_interface_line_id").alias("__lid"), F.col(REF).alias("__ref"), "__routed", "__in_file"
    )
    ids = ids.withColumnRenamed("gvi_interface_line_id", "__id")
    j = keyed_join(internal, ids, {"gvi_fw_interface_line_id": "__id"}, "left").drop("__id")
    j = keyed_join(j, ref_hit, {"gvi_fw_interface_line_id": "__lid", REF: "__ref"}, "left")
    reason = (
        F.when(F.col("gvi_fw_interface_line_id").isNull(), F.lit("no_link"))
        .when(F.col("__id_exists").isNull(), F.lit("no_such_line"))
        .when(F.col("__lid").isNull(), F.lit("other_reference"))
        .when(~F.col("__routed"), F.lit("intake_line"))
        .when(~F.col("__in_file"), F.lit("no_file_name"))
    )
    out = j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return out.select(*[f.name for f in INTERNAL.fields], "reason")


def unlinked_sales_orders(src: Sources, linked: DataFrame | None = None) -> DataFrame:
    """Sales-order headers no interface order hands off to."""
    linked = C.link_sales_orders(src) if linked is None else linked
    ids = linked.select("header_id").distinct()
    return src.order_headers.join(ids, "header_id", "left_anti")


def uninvoiced_sales_orders(src: Sources, linked: DataFrame | None = None) -> DataFrame:
    """Linked CLOSED sales orders whose number no invoice header references."""
    from ordertrace.functions.text import fold_upper

    linked = C.link_sales_orders(src) if linked is None else linked
    closed = linked.filter(fold_upper(F.col("flow_status_code")) == "CLOSED")
    refs = src.invoice_headers.select(F.col("interface_header_attribute1").alias("__ref")).filter(
        F.col("__ref").isNotNull()
    ).distinct()
    keyed = closed.withColumn("__text", F.col("order_number").cast("string"))
    out = keyed_join(keyed, refs, {"__text": "__ref"}, "left_anti")
    return out.select(*KEY, "header_id", "order_number", "creation_date")


def search_by_sales_order_number(src: Sources, number: str, facts: DataFrame | None = None) -> DataFrame:
    """Orders whose sales-order facts carry the given order number (exact decimal text)."""
    facts = C.sales_order_facts(src) if facts is None else facts
    text = number.strip(" ")
    hits = facts.select(*KEY, F.col("order_number").cast("string").alias("order_number")).filter(
        F.col("order_number") == F.lit(text)
    )
    return hits.distinct()


def journey_dashboard_counts(journey: DataFrame) -> DataFrame:
    """Orders and lines per (step, program, status); each order has one row per (step, program)."""
    return journey.groupBy("step_key", "program", "status").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.coalesce(F.sum(F.coalesce(F.col("line_count"), F.lit(0))), F.lit(0)).cast("long").alias("lines"),
    )


BRANCH_STEPS = {
    "routed": C.STEP_ROUTED,
    "validated": C.STEP_INBOUND,
    "handed_off": C.STEP_OUTBOUND,
    "sales_ordered": C.STEP_SALES_ORDER,
    "invoiced": C.STEP_INVOICE,
}


def program_funnel(journey: DataFrame, programs: DataFrame) -> DataFrame:
    """Per program: orders routed, validated, handed off, sales-ordered, invoiced, errored.

    A branch is the steps of program p in a split order, or the five
    non-intake steps of an order with exactly one program.
    """
    single = programs.filter(F.col("program_count") == 1).select(*KEY, F.col("programs")[0].alias("__only"))
    steps = journey.join(single, KEY, "left")
    branch = F.when(F.col("program").isNotNull(), F.col("program")).when(
        F.col("__only").isNotNull() & (F.col("step_key") != C.STEP_SSP), F.col("__only")
    )
    steps = steps.select(*KEY, branch.alias("branch"), "step_key", "status").filter(F.col("branch").isNotNull())
    reached = F.col("status") != NOT_REACHED
    per_branch = steps.groupBy(*KEY, "branch").agg(
        *[F.max(F.when((F.col("step_key") == k) & reached, 1).otherwise(0)).alias(n) for n, k in BRANCH_STEPS.items()],
        F.max(F.when(F.col("status") == ERROR, 1).otherwise(0)).alias("errored"),
    )
    return per_branch.groupBy(F.col("branch").alias("program")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        *[F.sum(n).cast("long").alias(n) for n in BRANCH_STEPS],
        F.sum("errored").cast("long").alias("errored"),
    )


def stage_latency_percentiles(journey: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Hours from intake to each later completed step: n and approximate p50, p90, p99."""
    intake = journey.filter((F.col("step_key") == C.STEP_SSP) & F.col("event_time").isNotNull()).select(
        *KEY, F.col("event_time").alias("__intake")
    )
    later = journey.filter(
        (F.col("step_key") != C.STEP_SSP) & (F.col("status") == "Completed") & F.col("event_time").isNotNull()
    )
    timed = later.join(intake, KEY, "inner").select(
        "step_key", hours_between(F.col("event_time"), F.col("__intake")).alias("hours")
    )
    pct = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    agg = timed.groupBy("step_key").agg(F.count(F.lit(1)).cast("long").alias("n"), pct.alias("__p"))
    return agg.select(
        "step_key", "n", F.col("__p")[0].alias("p50"), F.col("__p")[1].alias("p90"), F.col("__p")[2].alias("p99")
    )


def stage_transition_times(journey: DataFrame) -> DataFrame:
    """Hours between each timed step and the nearest earlier timed step of the same order.

    The window is partitioned by order; an order has at most 2 + 5N steps.
    """
    timed = journey.filter(F.col("event_time").isNotNull())
    w = Window.partitionBy(*KEY).orderBy("step_seq")
    prev = timed.select(
        *KEY,
        "step_seq",
        "step_key",
        "program",
        "event_time",
        F.lag("step_seq").over(w).alias("prev_step_seq"),
        F.lag("event_time").over(w).alias("__prev_time"),
    ).filter(F.col("prev_step_seq").isNotNull())
    return prev.select(
        *KEY,
        "step_seq",
        "step_key",
        "program",
        F.col("prev_step_seq").cast("long"),
        hours_between(F.col("event_time"), F.col("__prev_time")).alias("hours"),
    )


def latest_event() -> Column:
    """Aggregate over an order's steps: the latest that has a time (among equals, the last step)."""
    return F.max(F.when(F.col("event_time").isNotNull(), F.struct("event_time", "step_seq", "step_key")))


def stalled_orders(overall: DataFrame, details: DataFrame, as_of: dt.datetime, max_age_hours: float) -> DataFrame:
    """Orders still processing whose latest step event is older than ``max_age_hours``.

    overall: each order's overall_status, with its latest_event in the column ``latest``.
    """
    if max_age_hours <= 0:
        raise ValueError("max_age_hours must be positive")
    age = hours_between(ts_literal(as_of), F.col("latest")["event_time"])
    j = overall.filter((F.col("overall_status") == "processing") & (age > F.lit(float(max_age_hours))))
    named = j.join(details.select(*KEY, "customer_name"), KEY, "left")
    return named.select(
        *KEY,
        F.col("latest")["event_time"].alias("last_event_time"),
        F.col("latest")["step_key"].alias("last_step_key"),
        hours_between(ts_literal(as_of), F.col("latest")["event_time"]).alias("age_hours"),
        "customer_name",
    )


def customer_names(src: Sources, orders: DataFrame) -> DataFrame:
    return lookup_join(orders, src.senders, "interchange_sender")


def order_status_mismatch(summary: DataFrame, overall: DataFrame) -> DataFrame:
    """Orders whose list status (intake and routing flags only) disagrees with their
    overall journey status, with both shown in the journey's labels."""
    status = F.col("status")
    list_label = (
        F.when(status == ERROR, F.lit("error"))
        .when(status == IN_PROGRESS, F.lit("processing"))
        .when(status == "Completed", F.lit("completed"))
        .otherwise(F.lit("pending"))
    )
    listed = summary.select(*KEY, status.alias("list_status"), list_label.alias("__label"))
    joined = listed.join(overall, KEY, "inner")
    return joined.filter(F.col("__label") != F.col("overall_status")).select(*KEY, "list_status", "overall_status")
