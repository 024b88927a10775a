"""Orders entering and waiting at each journey step, day by day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrace.operators import correlate as C
from ordertrace.operators.orders import key_not_null
from ordertrace.sources.loader import Sources
from ordertrace.sources.schemas import KEY

#: The steps an order passes, in order; one that split into branches counts once.
STEPS = [C.STEP_SSP, C.STEP_ROUTED, C.STEP_INBOUND, C.STEP_OUTBOUND, C.STEP_SALES_ORDER, C.STEP_INVOICE]


def step_entries(src: Sources) -> DataFrame:
    """The first day on which each order with a complete key stood at each step: columns entry_0 to entry_5."""
    correlated = C.correlate_internal(src)
    facts = C.sales_order_facts(src, C.link_sales_orders(src, correlated))
    day = lambda rows, step, time: rows.select(*KEY, step.alias("step_key"), F.to_date(time).alias("day"))
    rows = [
        day(key_not_null(C.filewheel_stages(src)), F.col("step_key"), "creation_date"),
        day(C.internal_stages(src, correlated), F.col("step_key"), "creation_date"),
        day(facts, F.lit(C.STEP_SALES_ORDER), "header_creation_date"),
        day(C.invoice_facts(src, facts), F.lit(C.STEP_INVOICE), "invoice_creation_date"),
    ]
    first = [F.min(F.when(F.col("step_key") == step, F.col("day"))).alias(f"entry_{k}") for k, step in enumerate(STEPS)]
    return reduce(DataFrame.unionAll, rows).groupBy(*KEY).agg(*first)


def daily_step_backlog(entries: DataFrame) -> DataFrame:
    """For each day with an entry and each step: orders entering it, and orders waiting there at the day's end.

    An order waits at the furthest step it has entered, from its entry until the first entry
    of a step beyond. These arrivals and departures are summed per day, and running sums over
    the days give who waits. The waiting orders of a day add up to all that entered so far.
    """
    moves = []
    for k, step in enumerate(STEPS):
        entry = F.col(f"entry_{k}")
        beyond = [F.col(f"entry_{j}") for j in range(k + 1, len(STEPS))]
        leaving = F.least(*beyond) if len(beyond) > 1 else beyond[0] if beyond else F.lit(None).cast("date")
        waits = entry.isNotNull() & (leaving.isNull() | (entry < leaving))
        move = lambda day, entered, waiting: F.struct(day.alias("day"), F.lit(step).alias("step_key"), F.lit(entered).alias("entered"), waiting.alias("waiting"))
        moves += [move(entry, 1, waits.cast("int")), move(F.when(waits, leaving), 0, F.lit(-1))]
    daily = entries.select(F.inline(F.array(*moves))).filter("day is not null").groupBy("day", "step_key")
    daily = daily.agg(F.sum("entered").alias("entered"), F.sum("waiting").alias("moved"))
    # From here on there are at most six rows a day.
    steps = F.explode(F.array(*[F.lit(step) for step in STEPS])).alias("step_key")
    grid = daily.select("day").distinct().select("day", steps, F.lit(0).alias("entered"), F.lit(0).alias("moved"))
    whole = daily.unionAll(grid).groupBy("day", "step_key").agg(F.sum("entered").alias("entered"), F.sum("moved").alias("moved"))
    waiting = F.sum("moved").over(Window.partitionBy("step_key").orderBy("day"))
    return whole.select("day", "step_key", "entered", waiting.alias("waiting"))
