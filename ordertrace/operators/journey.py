"""The step-by-step journey of every order, and views derived from it.

An order with fewer than two programs has six steps: intake, routing,
validation, hand-off, sales order, invoice.  A split order with N programs has
an intake step, a split marker and five steps per program (2 + 5N).

The plan: a per-order scaffold of steps is generated with array expressions
and exploded (its size per order is bounded by 2 + 5N).  Its values come from a map
per order, keyed by step and program and bounded likewise, so that everything
meets by order alone and each table is shuffled once.  No per-order loop, no
collect, no Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrace.functions.flags import COMPLETED, NOT_REACHED, label_of_rank, label_of_status, rank_of_status
from ordertrace.functions.times import ts_literal
from ordertrace.operators import correlate as C
from ordertrace.operators import rollups as R
from ordertrace.operators.orders import order_details
from ordertrace.sources.loader import Sources
from ordertrace.sources.schemas import KEY

JOURNEY_COLUMNS = [
    *KEY,
    "step_seq",
    "step_key",
    "step",
    "description",
    "source_db",
    "status",
    "event_time",
    "line_count",
    "error_code",
    "program",
    "programs",
    "flow_status_code",
    "order_number",
    "invoice_number",
    "hide_lines",
]

# Display name and description of each step.
STEP_TEXT = {
    C.STEP_SSP: ("Intake (SSP)", "Order lines received on the intake interface"),
    C.STEP_ROUTED: ("Routing", "Lines routed from intake to a program"),
    C.STEP_INBOUND: ("Validation", "Internal validation of the routed lines"),
    C.STEP_OUTBOUND: ("Hand-off", "Lines handed off to order management"),
    C.STEP_SALES_ORDER: ("Sales order", "Sales order created in order management"),
    C.STEP_INVOICE: ("Invoice", "Invoice issued for the sales order"),
    C.STEP_SPLIT: ("Order split", "The order was split into program branches"),
}

UNSPLIT_STEPS = [C.STEP_SSP, C.STEP_ROUTED, C.STEP_INBOUND, C.STEP_OUTBOUND, C.STEP_SALES_ORDER, C.STEP_INVOICE]
BRANCH_TAIL = [C.STEP_INBOUND, C.STEP_OUTBOUND, C.STEP_SALES_ORDER, C.STEP_INVOICE]


@dataclass
class JourneyInputs:
    """Intermediate tables shared by the journey and its derived views."""

    src: Sources
    correlated: DataFrame
    grain: DataFrame
    programs: DataFrame
    facts: DataFrame
    invoice_facts: DataFrame

    @property
    def branches(self) -> DataFrame:
        return C.split_programs(self.programs)

    @classmethod
    def build(cls, src: Sources) -> "JourneyInputs":
        correlated = C.correlate_internal(src)
        grain = R.interface_grain(src, correlated)
        programs = R.programs_from_grain(grain)
        facts = C.sales_order_facts(src, C.link_sales_orders(src, correlated))
        inv_facts = C.invoice_facts(src, facts)
        return cls(src, correlated, grain, programs, C.attribute_programs(facts), inv_facts)


def _sql_list(values: list[str]) -> str:
    return "array(" + ", ".join(f"'{v}'" for v in values) + ")"


# Step layout as index arithmetic on step_seq: s = step_seq, n = program count.
# Unsplit: s indexes the six steps.  Split: 0 intake, 1 split marker, 2..n+1 the
# routed step of program s-2, then four steps per program i at 2+n+4i .. 5+n+4i.
_STEP_KEY_SQL = f"""
CASE WHEN n < 2 THEN element_at({_sql_list(UNSPLIT_STEPS)}, CAST(s + 1 AS INT))
     WHEN s = 0 THEN '{C.STEP_SSP}'
     WHEN s = 1 THEN '{C.STEP_SPLIT}'
     WHEN s < 2 + n THEN '{C.STEP_ROUTED}'
     ELSE element_at({_sql_list(BRANCH_TAIL)}, CAST(pmod(s - 2 - n, 4) + 1 AS INT)) END"""
_STEP_PROGRAM_SQL = """
CASE WHEN n < 2 OR s < 2 THEN CAST(NULL AS STRING)
     WHEN s < 2 + n THEN element_at(programs, CAST(s - 1 AS INT))
     ELSE element_at(programs, CAST(div(s - 2 - n, 4) + 1 AS INT)) END"""


def scaffold(programs: DataFrame, *keep: str) -> DataFrame:
    """One row per (order, step_seq) with its step_key and program (NULL when unsplit).

    The per-order row count is 6, or 2 + 5N for N >= 2 programs. Columns to ``keep`` go along.
    """
    counted = programs.select(*KEY, *keep, "programs", "program_count", F.col("program_count").alias("n"))
    last = F.when(F.col("n") < 2, F.lit(5)).otherwise(F.lit(1) + F.lit(5) * F.col("n"))
    seqs = counted.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))).alias("s"))
    return seqs.selectExpr(
        *KEY,
        *keep,
        "programs",
        "program_count",
        "s AS step_seq",
        f"{_STEP_KEY_SQL} AS step_key",
        f"{_STEP_PROGRAM_SQL} AS program",
    )


def _place(step_key: Column, program: Column) -> Column:
    """Name of a step among an order's steps; no step key begins with another and a hyphen."""
    return F.when(program.isNull(), step_key).otherwise(F.concat(step_key, F.lit("-"), program))


def step_values(parts: JourneyInputs, deal: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Per order: its programs, and every value that a step can take, as a map by step and program.

    Per-order values carry a NULL program (unsplit orders and the intake
    step); per-program values carry the program (branches of split orders).
    With ``deal`` all of them are gathered at once, where it puts the order. Without it they are
    joined, so that who only asks which steps there are doesn't pay for the later values.
    """
    names = ["step_key", "program", "status", "event_time", "line_count", "error_code", "flow_status_code", "order_number", "invoice_number"]
    later = R.sales_values(parts.facts).unionByName(R.invoice_values(parts.invoice_facts, parts.facts))
    later = later.select(*KEY, F.struct(*names).alias("__later"))
    found = parts.grain.select(*KEY, F.struct(*R.GRAIN).alias("__grain"))
    listed = lambda name: F.collect_list(name).alias(name)
    if deal:
        rows = found.unionByName(later, allowMissingColumns=True)
        dealt = deal(rows)
        by = [c for c in dealt.columns if c not in rows.columns]  # follow from the order, so they add no groups
        gathered = dealt.groupBy(*by, *KEY).agg(listed("__grain"), listed("__later"))
    else:
        gathered = found.groupBy(*KEY).agg(listed("__grain")).join(later.groupBy(*KEY).agg(listed("__later")), KEY, "left")
    entries = F.when(F.col("__later").isNull(), F.col("entries")).otherwise(F.concat("entries", "__later"))
    by_place = F.map_from_entries(F.transform(entries, lambda e: F.struct(_place(e["step_key"], e["program"]), e)))
    return R.interface_steps(gathered, "__grain").select(*KEY, "programs", "program_count", by_place.alias("values"))


def _step_name_sql(step_key: str, program: str, program_count: str) -> tuple[str, str]:
    names = " ".join(f"WHEN '{k}' THEN '{t}'" for k, (t, _) in STEP_TEXT.items())
    texts = " ".join(f"WHEN '{k}' THEN '{d}'" for k, (_, d) in STEP_TEXT.items())
    name = (
        f"CASE WHEN {step_key} = '{C.STEP_SPLIT}' THEN concat('Order split (', {program_count}, ' branches)') "
        f"WHEN {program} IS NOT NULL THEN concat(CASE {step_key} {names} END, ' (', {program}, ')') "
        f"ELSE CASE {step_key} {names} END END"
    )
    return name, f"CASE {step_key} {texts} END"


def _step_name(step_key: Column, program: Column, program_count: Column) -> tuple[Column, Column]:
    """Display name and description of a step (columns named step_key, program, program_count)."""
    name, desc = _step_name_sql("step_key", "program", "program_count")
    return F.expr(name), F.expr(desc)


def order_journey(
    src: Sources, parts: JourneyInputs | None = None, deal: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Every order's journey: one row per (order, step_seq).

    ``deal`` may say how orders are distributed to tasks: it repartitions rows by columns that
    follow from the order, and adds these columns.
    """
    parts = JourneyInputs.build(src) if parts is None else parts
    steps = scaffold(step_values(parts, deal), "values")
    value = F.element_at("values", _place(F.col("step_key"), F.col("program")))
    found = steps.withColumn("__v", value)
    taken = ["status", "event_time", "line_count", "error_code", "flow_status_code", "order_number", "invoice_number"]
    joined = found.select(*KEY, "programs", "program_count", "step_seq", "step_key", "program", *[F.col("__v")[c].alias(c) for c in taken])
    is_split_step = F.col("step_key") == C.STEP_SPLIT
    name, desc = _step_name(F.col("step_key"), F.col("program"), F.col("program_count"))
    return joined.select(
        *[F.col(c) for c in KEY],
        F.col("step_seq"),
        F.col("step_key"),
        name.alias("step"),
        desc.alias("description"),
        F.when(F.col("step_key").startswith("gom_"), F.lit("GOM")).otherwise(F.lit("GVI")).alias("source_db"),
        F.when(is_split_step, F.lit(COMPLETED))
        .otherwise(F.coalesce(F.col("status"), F.lit(NOT_REACHED)))
        .alias("status"),
        F.col("event_time"),
        F.when(is_split_step, F.lit(None).cast("long"))
        .otherwise(F.coalesce(F.col("line_count"), F.lit(0)).cast("long"))
        .alias("line_count"),
        F.col("error_code"),
        F.col("program"),
        F.when(is_split_step, F.col("programs")).alias("programs"),
        F.col("flow_status_code"),
        F.col("order_number"),
        F.col("invoice_number"),
        is_split_step.alias("hide_lines"),
    )


def _steps_of(journey: DataFrame, step_key: str) -> DataFrame:
    return journey.filter(F.col("step_key") == step_key)


def sales_order_status(src: Sources, journey: DataFrame | None = None) -> DataFrame:
    """Sales-order step of each unsplit order (program NULL) and of each branch of a split order.

    Completed when every non-empty header status is CLOSED (ignoring case),
    Not Reached without facts, else In Progress; never Error.
    """
    steps = _steps_of(order_journey(src) if journey is None else journey, C.STEP_SALES_ORDER)
    return steps.select(*KEY, "program", "status", "event_time", "line_count")


def latest_sales_order(src: Sources, journey: DataFrame | None = None) -> DataFrame:
    """Newest non-empty header status and order number of each sales-order step with facts."""
    steps = _steps_of(order_journey(src) if journey is None else journey, C.STEP_SALES_ORDER)
    return steps.filter(F.col("line_count") > 0).select(*KEY, "program", "flow_status_code", "order_number")


def invoice_status(src: Sources, journey: DataFrame | None = None) -> DataFrame:
    """Invoice step of each unsplit order and of each branch of a split order."""
    steps = _steps_of(order_journey(src) if journey is None else journey, C.STEP_INVOICE)
    return steps.select(*KEY, "program", "status", "event_time", "line_count")


def latest_invoice(src: Sources, journey: DataFrame | None = None) -> DataFrame:
    """Completion label and invoice number of the newest invoice rows of each invoice step."""
    steps = _steps_of(order_journey(src) if journey is None else journey, C.STEP_INVOICE)
    return steps.filter(F.col("line_count") > 0).select(
        *KEY, "program", F.col("flow_status_code").alias("status_label"), "invoice_number"
    )


def branch_rollup(src: Sources, parts: JourneyInputs | None = None) -> DataFrame:
    """Routed, validation and hand-off rows of split orders per program branch.

    One row per (order, program, step) that has rows; the error code is
    always NULL on branch steps.
    """
    parts = JourneyInputs.build(src) if parts is None else parts
    rows = R.branch_grain(parts.grain)
    return rows.join(parts.branches.select(*KEY, "program"), [*KEY, "program"], "left_semi").select(
        *KEY, "program", "step_key", "status", "event_time", "line_count", "error_code"
    )


def overall_status(journey: DataFrame, **more: Column) -> DataFrame:
    """error > processing > completed > pending over all steps of each order.

    ``more`` names further aggregates of an order's steps to take in the same pass.
    """
    agg = journey.groupBy(*KEY).agg(F.max(rank_of_status(F.col("status"))).alias("__rank"), *[c.alias(n) for n, c in more.items()])
    return agg.select(*KEY, label_of_rank(F.col("__rank")).alias("overall_status"), *more)


def label_steps(journey: DataFrame) -> DataFrame:
    return journey.select(*KEY, "step_seq", label_of_status(F.col("status")).alias("label"))


def step_metrics(journey: DataFrame) -> DataFrame:
    """Display metrics per step: id, totals, processed and error counts, times, labels."""
    total = F.coalesce(F.col("line_count"), F.lit(0)).cast("long")
    step_key = F.col("step_key")
    return journey.select(
        *KEY,
        "step_seq",
        F.when(F.col("program").isNotNull(), F.concat(step_key, F.lit("-"), F.col("program")))
        .otherwise(step_key)
        .alias("step_id"),
        total.alias("total_lines"),
        F.when(F.col("status") == NOT_REACHED, F.lit(0).cast("long")).otherwise(total).alias("processed_lines"),
        F.when(F.col("status") == "Error", F.lit(1)).otherwise(F.lit(0)).cast("long").alias("error_count"),
        F.lit(0).cast("long").alias("warning_count"),
        F.col("event_time").alias("start_time"),
        F.col("event_time").alias("end_time"),
        F.when(F.col("source_db") == "GOM", F.nullif(F.col("flow_status_code"), F.lit(""))).alias("status_label"),
        F.when(step_key == C.STEP_SALES_ORDER, F.nullif(F.col("order_number"), F.lit(""))).alias(
            "order_number_label"
        ),
        F.when(step_key == C.STEP_INVOICE, F.nullif(F.col("invoice_number"), F.lit(""))).alias(
            "invoice_number_label"
        ),
    )


def order_branches(journey: DataFrame, branches: DataFrame) -> DataFrame:
    """Steps of each split order grouped by program branch, in step order (five per branch)."""
    steps = journey.filter(F.col("program").isNotNull()).select(
        *KEY, "program", F.struct("step_seq", "step_key", "status").alias("s")
    )
    grouped = steps.groupBy(*KEY, "program").agg(F.sort_array(F.collect_list("s")).alias("__s"))
    joined = grouped.join(branches, [*KEY, "program"], "inner")
    return joined.select(
        *KEY,
        "program",
        "branch_index",
        F.transform("__s", lambda s: s["step_seq"]).alias("step_seqs"),
        F.transform("__s", lambda s: s["step_key"]).alias("step_keys"),
        F.transform("__s", lambda s: s["status"]).alias("statuses"),
    )


def order_dates(journey: DataFrame, lines: DataFrame, details: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Displayed order date: first step time in step order, else first line update, else as_of.

    Creation date: the details' creation date, else the order date.
    """
    first_step = journey.groupBy(*KEY).agg(
        F.min(F.when(F.col("event_time").isNotNull(), F.struct("step_seq", "event_time"))).alias("__s")
    )
    first_line = lines.filter(F.col("last_update_date").isNotNull()).groupBy(*KEY).agg(
        F.min(F.struct("line_seq", "last_update_date")).alias("__l")
    )
    created = details.select(*KEY, F.col("creation_date").alias("__created"))
    joined = first_step.join(first_line, KEY, "left").join(created, KEY, "left")
    order_date = F.coalesce(F.col("__s")["event_time"], F.col("__l")["last_update_date"], ts_literal(as_of))
    return joined.select(
        *KEY,
        order_date.alias("order_date"),
        F.coalesce(F.col("__created"), order_date).alias("creation_date"),
    )


def order_dates_for(src: Sources, lines: DataFrame, as_of: dt.datetime, parts: JourneyInputs | None = None) -> DataFrame:
    return order_dates(order_journey(src, parts), lines, order_details(src), as_of)
