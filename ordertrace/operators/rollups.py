"""Per-step rollups of every order: status, event time, row count, error code.

All interface rows of an order (intake/routing rows and its correlated
internal rows) are reduced once, at the grain (order, origin, step, program),
by a map-side-combined aggregate; statuses travel as integer ranks.  That
single reduced table feeds everything else:

* the per-order program lists (routed filewheel programs first, then
  programs seen only on internal rows),
* the per-step rollup (re-aggregated to (order, step)),
* the per-branch rollup of split orders (the grain rows themselves).

Sales-order and invoice steps are built the same way: partial aggregates per
(order, program) that merge into per-order values, so both the unsplit and
the split view come from one pass.  All partials are mergeable (count, max,
bool_and, struct max), which is what keeps a hot order cheap: each task
reduces its share before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrace.functions.flags import COMPLETED, IN_PROGRESS, NOT_REACHED, flag_rank, status_of_rank
from ordertrace.functions.text import fold_upper
from ordertrace.functions.times import epoch_if_null
from ordertrace.operators import correlate as C
from ordertrace.operators.joins import keyed_join
from ordertrace.operators.orders import is_ssp, key_not_null
from ordertrace.sources.loader import Sources
from ordertrace.sources.schemas import KEY

FROM_FILEWHEEL = 0
FROM_INTERNAL = 1
BRANCH_GVI_STEPS = (C.STEP_ROUTED, C.STEP_INBOUND, C.STEP_OUTBOUND)


def interface_rows(src: Sources, correlated: DataFrame | None = None) -> DataFrame:
    """Every interface row of an order with a complete key, tagged with its step.

    Filewheel rows: intake (program SSP), routed (other program) or no step
    (NULL program).  Correlated internal rows: inbound (NULL direction),
    outbound ('OUTBOUND') or no step (any other direction).  Rows without a
    step still count for the order's existence and its program list.
    """
    program = F.col("program")
    fw = key_not_null(src.filewheel).select(
        *KEY,
        F.lit(FROM_FILEWHEEL).alias("origin"),
        program,
        F.when(program.isNull(), F.lit(None).cast("string"))
        .when(is_ssp(program), F.lit(C.STEP_SSP))
        .otherwise(F.lit(C.STEP_ROUTED))
        .alias("step_key"),
        "process_flag",
        "error_code",
        "line_number",
        "creation_date",
        "last_update_date",
    )
    corr = C.correlate_internal(src) if correlated is None else correlated
    direction = F.col("direction")
    internal = corr.select(
        *KEY,
        F.lit(FROM_INTERNAL).alias("origin"),
        program,
        F.when(direction.isNull(), F.lit(C.STEP_INBOUND))
        .when(direction == "OUTBOUND", F.lit(C.STEP_OUTBOUND))
        .alias("step_key"),
        "process_flag",
        "error_code",
        "line_number",
        "creation_date",
        "last_update_date",
    )
    return fw.unionByName(internal).select(
        *KEY,
        "origin",
        "program",
        "step_key",
        flag_rank(F.col("process_flag")).alias("rank"),
        F.greatest("creation_date", "last_update_date").alias("event_ts"),
        "line_number",
        "error_code",
    )


def _error_pick(line_number: Column, code: Column) -> Column:
    """Sort key choosing the error code: line number ascending with NULL last, then code."""
    return F.when(code.isNotNull(), F.struct(line_number.isNull().alias("n"), line_number.alias("l"), code.alias("c")))


def interface_grain(src: Sources, correlated: DataFrame | None = None) -> DataFrame:
    """Interface rows reduced to (order, origin, step, program)."""
    rows = interface_rows(src, correlated)
    return rows.groupBy(*KEY, "origin", "step_key", "program").agg(
        F.max("rank").alias("rank"),
        F.max("event_ts").alias("event_time"),
        F.count(F.lit(1)).alias("line_count"),
        F.min(_error_pick(F.col("line_number"), F.col("error_code"))).alias("err"),
    )


def programs_from_grain(grain: DataFrame) -> DataFrame:
    """Program list of every order with a complete key (empty when it has none).

    Routed filewheel programs first, then programs found only on internal rows
    (any direction, SSP included), each group by code point.  The lists are
    bounded by the number of distinct programs.
    """
    program = F.col("program")
    from_fw = F.when((F.col("origin") == FROM_FILEWHEEL) & (F.col("step_key") == C.STEP_ROUTED), program)
    from_internal = F.when(F.col("origin") == FROM_INTERNAL, program)
    agg = grain.groupBy(*KEY).agg(
        F.array_sort(F.collect_set(from_fw)).alias("__fw"),
        F.array_sort(F.collect_set(from_internal)).alias("__int"),
    )
    programs = F.concat(F.col("__fw"), F.array_except(F.col("__int"), F.col("__fw")))
    return agg.select(
        *KEY,
        programs.alias("programs"),
        F.size(programs).cast("long").alias("program_count"),
        (F.size(programs) >= 2).alias("is_split"),
    )


def _entry(step_key: Column, program: Column, rank: Column, event_time: Column, line_count: Column, error_code: Column) -> Column:
    none = F.lit(None).cast("string")
    return F.struct(
        step_key.alias("step_key"),
        program.alias("program"),
        status_of_rank(rank).alias("status"),
        event_time.alias("event_time"),
        line_count.cast("long").alias("line_count"),
        error_code.alias("error_code"),
        none.alias("flow_status_code"),
        none.alias("order_number"),
        none.alias("invoice_number"),
    )


GRAIN = ["origin", "step_key", "program", "rank", "event_time", "line_count", "err"]


def interface_steps(gathered: DataFrame, rows: str) -> DataFrame:
    """Add to each order its programs and program_count, and the values of its interface steps in ``entries``.

    The column ``rows`` holds an order's grain rows as structs of GRAIN, of which there are a few
    per program. The values are those that programs_from_grain, stage_rollup (NULL program) and
    branch_grain give, but the grain rows are shuffled once and not for each of the three.
    """
    g = F.col(rows)
    named = lambda rows: F.array_sort(F.array_distinct(rows["program"]))
    routed = named(F.filter(g, lambda x: (x["origin"] == FROM_FILEWHEEL) & (x["step_key"] == C.STEP_ROUTED)))
    internal = named(F.filter(g, lambda x: (x["origin"] == FROM_INTERNAL) & x["program"].isNotNull()))
    none = F.lit(None).cast("string")
    steps = F.array(*[F.lit(k) for k in (C.STEP_SSP, *BRANCH_GVI_STEPS)])
    by_step = F.transform(steps, lambda k: F.struct(k.alias("k"), F.filter(g, lambda x: x["step_key"] == k).alias("rows")))
    rolled = F.transform(
        F.filter(by_step, lambda s: F.size(s["rows"]) > 0),
        lambda s: _entry(
            s["k"],
            none,
            F.array_max(s["rows"]["rank"]),
            F.array_max(s["rows"]["event_time"]),
            F.aggregate(s["rows"]["line_count"], F.lit(0).cast("long"), lambda a, b: a + b),
            F.array_min(s["rows"]["err"])["c"],
        ),
    )
    branches = F.transform(
        F.filter(g, lambda x: x["step_key"].isin(*BRANCH_GVI_STEPS) & x["program"].isNotNull()),
        lambda x: _entry(x["step_key"], x["program"], x["rank"], x["event_time"], x["line_count"], none),
    )
    found = gathered.select("*", F.concat(routed, F.array_except(internal, routed)).alias("programs"), F.concat(rolled, branches).alias("entries"))
    return found.withColumn("program_count", F.size("programs").cast("long"))


def order_programs(src: Sources) -> DataFrame:
    return programs_from_grain(interface_grain(src))


def stage_rollup(src: Sources, grain: DataFrame | None = None) -> DataFrame:
    """Per order and interface step: worst status, latest time, rows, first error code."""
    grain = interface_grain(src) if grain is None else grain
    agg = grain.filter(F.col("step_key").isNotNull()).groupBy(*KEY, "step_key").agg(
        F.max("rank").alias("rank"),
        F.max("event_time").alias("event_time"),
        F.sum("line_count").cast("long").alias("line_count"),
        F.min("err").alias("err"),
    )
    return agg.select(
        *KEY,
        "step_key",
        status_of_rank(F.col("rank")).alias("status"),
        "event_time",
        "line_count",
        F.col("err")["c"].alias("error_code"),
    )


def branch_grain(grain: DataFrame) -> DataFrame:
    """Grain rows that can feed a branch step: routed, validation or hand-off with a program.

    Routed rows come only from filewheel and the other two only from internal
    rows, so (order, step, program) is already unique here.
    """
    rows = grain.filter(F.col("step_key").isin(*BRANCH_GVI_STEPS) & F.col("program").isNotNull())
    return rows.select(
        *KEY,
        "step_key",
        "program",
        status_of_rank(F.col("rank")).alias("status"),
        "event_time",
        F.col("line_count").cast("long").alias("line_count"),
        F.lit(None).cast("string").alias("error_code"),
    )


def _closed_status(n: Column, all_done: Column) -> Column:
    """Not Reached without rows; Completed when every non-NULL value is the done value
    (and there is one); else In Progress."""
    done = F.coalesce(all_done, F.lit(False))
    return F.when(n == 0, F.lit(NOT_REACHED)).when(done, F.lit(COMPLETED)).otherwise(F.lit(IN_PROGRESS))


def sales_partials(facts_with_program: DataFrame) -> DataFrame:
    """Mergeable sales-order aggregates per (order, attribute program)."""
    status = F.col("flow_status_code")
    newest_status = F.struct(
        epoch_if_null(F.col("header_creation_date")).alias("t"), F.col("order_number").alias("o"), status.alias("s")
    )
    newest_number = F.struct(
        epoch_if_null(F.col("header_creation_date")).alias("t"), F.col("order_number").alias("o")
    )
    return facts_with_program.groupBy(*KEY, "program").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_and(F.when(status.isNotNull(), fold_upper(status) == "CLOSED")).alias("all_done"),
        F.max("header_creation_date").alias("event_time"),
        F.max(F.when(status.isNotNull(), newest_status)).alias("latest_status"),
        F.max(F.when(F.col("order_number").isNotNull(), newest_number)).alias("latest_number"),
    )


def _merge_partials(partials: DataFrame, group: list[str], extra: list[str]) -> DataFrame:
    """Merge partial aggregates into those of larger groups."""
    return partials.groupBy(*group).agg(
        F.sum("n").alias("n"),
        F.bool_and("all_done").alias("all_done"),
        F.max("event_time").alias("event_time"),
        *[F.max(c).alias(c) for c in extra],
    )


def sales_values(facts_with_program: DataFrame) -> DataFrame:
    """Sales-order step values: per order (program NULL) and per attribute program."""
    partials = sales_partials(facts_with_program)
    per_order = _merge_partials(partials, KEY, ["latest_status", "latest_number"]).withColumn("program", F.lit(None).cast("string"))
    per_program = partials.filter(F.col("program").isNotNull())
    rows = per_order.unionByName(per_program)
    n = F.col("n").cast("long")
    return rows.select(
        *KEY,
        F.lit(C.STEP_SALES_ORDER).alias("step_key"),
        "program",
        _closed_status(n, F.col("all_done")).alias("status"),
        "event_time",
        n.alias("line_count"),
        F.lit(None).cast("string").alias("error_code"),
        F.col("latest_status")["s"].alias("flow_status_code"),
        F.col("latest_number")["o"].cast("string").alias("order_number"),
        F.lit(None).cast("string").alias("invoice_number"),
    )


def invoice_partial_aggs(rows: DataFrame, group: list[str]) -> DataFrame:
    flag = F.col("complete_flag")
    t = epoch_if_null(F.col("invoice_creation_date")).alias("t")
    newest_flag = F.struct(t, F.col("customer_trx_id").alias("i"), flag.alias("f"))
    newest_number = F.struct(
        epoch_if_null(F.col("invoice_creation_date")).alias("t"),
        F.col("customer_trx_id").alias("i"),
        F.col("trx_number").alias("x"),
    )
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_and(F.when(flag.isNotNull(), fold_upper(flag) == "Y")).alias("all_done"),
        F.max("invoice_creation_date").alias("event_time"),
        F.max(F.when(flag.isNotNull(), newest_flag)).alias("latest_flag"),
        F.max(F.when(F.col("trx_number").isNotNull(), newest_number)).alias("latest_number"),
    )


def invoice_branch_rows(inv_facts: DataFrame, facts_with_program: DataFrame) -> DataFrame:
    """Invoice facts (or partial aggregates of them) assigned to every program whose sales orders carry their order number."""
    numbers = facts_with_program.filter(F.col("program").isNotNull() & F.col("order_number").isNotNull()).select(
        *KEY, "program", F.col("order_number").cast("string").alias("__order_text")
    ).distinct()
    joined = keyed_join(inv_facts, numbers, {**{k: k for k in KEY}, "interface_header_attribute1": "__order_text"})
    return joined.select(*[F.col(c) for c in inv_facts.columns], F.col("program"))


def invoice_values(inv_facts: DataFrame, facts_with_program: DataFrame) -> DataFrame:
    """Invoice step values: per order (all its invoices) and per program branch.

    The facts are reduced to one row per order and sales-order number first: these rows fall
    to programs as their facts do.
    """
    partials = invoice_partial_aggs(inv_facts, [*KEY, "interface_header_attribute1"])
    newest = ["latest_flag", "latest_number"]
    per_order = _merge_partials(partials, KEY, newest).withColumn("program", F.lit(None).cast("string"))
    per_program = _merge_partials(invoice_branch_rows(partials, facts_with_program), [*KEY, "program"], newest)
    rows = per_order.unionByName(per_program)
    n = F.col("n").cast("long")
    flag = F.col("latest_flag")["f"]
    label = F.when(flag.isNull(), F.lit(None).cast("string")).when(
        fold_upper(flag) == "Y", F.lit("COMPLETE")
    ).otherwise(F.lit("INCOMPLETE"))
    return rows.select(
        *KEY,
        F.lit(C.STEP_INVOICE).alias("step_key"),
        "program",
        _closed_status(n, F.col("all_done")).alias("status"),
        "event_time",
        n.alias("line_count"),
        F.lit(None).cast("string").alias("error_code"),
        label.alias("flow_status_code"),
        F.lit(None).cast("string").alias("order_number"),
        F.col("latest_number")["x"].alias("invoice_number"),
    )


def delivery_checkpoint(src: Sources, correlated: DataFrame | None = None) -> DataFrame:
    """Reached when the order has intake rows; time = latest date over intake and hand-off rows."""
    fw = key_not_null(src.filewheel)
    ssp = is_ssp(F.col("program"))
    fw_part = fw.select(
        *KEY,
        ssp.alias("is_ssp"),
        F.when(ssp, F.greatest("creation_date", "last_update_date")).alias("ts"),
    )
    corr = C.correlate_internal(src) if correlated is None else correlated
    out_part = corr.filter(F.col("direction") == "OUTBOUND").select(
        *KEY, F.lit(False).alias("is_ssp"), F.greatest("creation_date", "last_update_date").alias("ts")
    )
    agg = fw_part.unionByName(out_part).groupBy(*KEY).agg(
        F.bool_or("is_ssp").alias("reached"), F.max("ts").alias("event_time")
    )
    # Only orders present in filewheel (hand-off rows always are).
    return agg.select(
        *KEY,
        F.when(F.col("reached"), F.lit(COMPLETED)).otherwise(F.lit(NOT_REACHED)).alias("status"),
        "event_time",
    )


def branch_invoices(src: Sources, grain: DataFrame | None = None) -> DataFrame:
    """Invoice facts of split orders, assigned to every branch whose sales orders carry
    the invoice's order number (one number under two programs lands in both)."""
    grain = interface_grain(src) if grain is None else grain
    branches = C.split_programs(programs_from_grain(grain)).select(*KEY, "program")
    facts = C.attribute_programs(C.sales_order_facts(src))
    rows = invoice_branch_rows(C.invoice_facts(src, C.sales_order_facts(src)), facts)
    kept = rows.join(branches, [*KEY, "program"], "left_semi")
    return kept.select(
        *KEY,
        "program",
        "invoice_creation_date",
        "line_creation_date",
        "customer_trx_id",
        "trx_number",
        "complete_flag",
        "interface_header_attribute1",
    )
