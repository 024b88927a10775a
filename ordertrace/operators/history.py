"""How each order's list status changed over time, rebuilt from stored row versions.

A version holds from its update until its row's next one. Every version thus adds one to
its order's count of rows with its flag rank, and takes it off again later; the worst rank
with a count above zero is the status. These changes are summed per order and moment
first. Running sums then go in two steps, over the days of an order and over the moments
of a day, so an order with a very large history is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrace.functions.flags import flag_rank, status_of_rank
from ordertrace.operators.joins import keyed_join
from ordertrace.operators.versions import ROW_ID
from ordertrace.sources.schemas import FILEWHEEL, KEY

RANKS = range(4)


def version_intervals(filewheel: DataFrame) -> DataFrame:
    """Each version's order and flag rank, and when it held: from ``since`` up to ``until``, or still (NULL).

    Of versions of one row and time, the largest counts, comparing columns left to right.
    """
    columns = [f.name for f in FILEWHEEL.fields]
    dated = filewheel.filter(F.col("last_update_date").isNotNull())
    settled = dated.groupBy(ROW_ID, F.col("last_update_date").alias("since")).agg(F.max(F.struct(*columns)).alias("v"))
    following = Window.partitionBy(ROW_ID).orderBy("since")
    return settled.select(
        *[F.col("v")[c].alias(c) for c in KEY],
        flag_rank(F.col("v")["process_flag"]).alias("rank"),
        "since",
        F.lead("since").over(following).alias("until"),
    )


def _worst(counts: list[Column]) -> Column:
    """The highest rank with a count above zero; NULL if there is none."""
    return F.coalesce(*[F.when(counts[rank] > 0, F.lit(rank)) for rank in reversed(RANKS)])


def order_status_history(filewheel: DataFrame) -> DataFrame:
    """One row per order (NULL key parts are values) and longest stretch of one status.

    ``valid_to`` is excluded, and NULL while the stretch lasts. An order has no status at
    times when none of its rows' versions holds. Rows without an update time are left out.
    """
    ends = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("by")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("by"))))
    steps = version_intervals(filewheel).select(*KEY, "rank", ends.alias("end")).filter("end.at is not null")
    moments = steps.groupBy(*KEY, F.col("end.at").alias("at")).agg(
        *[F.sum(F.when(F.col("rank") == rank, F.col("end.by")).otherwise(0)).alias(f"change_{rank}") for rank in RANKS]
    )
    moments = moments.withColumn("day", F.to_date("at"))
    earlier = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy(*KEY, "day").agg(*[F.sum(f"change_{rank}").alias(f"net_{rank}") for rank in RANKS])
    days = days.select(*KEY, "day", *[F.coalesce(F.sum(f"net_{rank}").over(earlier), F.lit(0)).alias(f"start_{rank}") for rank in RANKS])

    within = Window.partitionBy(*KEY, "day").orderBy("at")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = _by_day(moments, days)
    after = [F.col(f"start_{rank}") + F.sum(f"change_{rank}").over(so_far) for rank in RANKS]
    counted = both.select(*KEY, "day", "at", *[f"change_{rank}" for rank in RANKS], *[count.alias(f"now_{rank}") for rank, count in zip(RANKS, after)])
    judged = counted.select(
        *KEY,
        "day",
        "at",
        _worst([F.col(f"now_{rank}") for rank in RANKS]).alias("rank"),
        _worst([F.col(f"now_{rank}") - F.col(f"change_{rank}") for rank in RANKS]).alias("rank_before"),
    )
    changes = judged.filter(~F.col("rank").eqNullSafe(F.col("rank_before")))

    # The next change is one of the same day, or else the first one of a later day.
    later = Window.partitionBy(*KEY).orderBy("day").rowsBetween(1, 1)
    firsts = changes.groupBy(*KEY, "day").agg(F.min("at").alias("first"))
    firsts = firsts.select(*KEY, "day", F.min("first").over(later).alias("next_day"))
    stretches = _by_day(changes, firsts).select(*KEY, "at", "rank", F.coalesce(F.lead("at").over(within), F.col("next_day")).alias("valid_to"))
    return stretches.filter("rank is not null").select(*KEY, F.col("at").alias("valid_from"), "valid_to", status_of_rank(F.col("rank")).alias("status"))


def _by_day(rows: DataFrame, days: DataFrame) -> DataFrame:
    joined = keyed_join(rows, days, {c: c for c in (*KEY, "day")}, null_safe=tuple(KEY))
    return joined.select(*rows.columns, *[c for c in days.columns if c not in (*KEY, "day")])
