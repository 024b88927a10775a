"""Alerts on routed rows that get no validation row in time, from two streams.

Rows of both streams meet in Spark's streaming state under their reference and row id:
when the row was first routed (for each file), and when it was first validated. Late rows
can only move these times back, so the state after any order of arrival is the same. A
deadline passes when a row of either stream was created after it.

Each micro-batch logs the state it changed, judges all rows against the new clock, and logs
which alerts are new, altered or withdrawn since the batches before it. A batch that is
replayed after a failure writes its own folders anew, so no alert is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertrace.operators.orders import is_ssp
from ordertrace.operators.versions import ROW_ID
from ordertrace.sources.loader import conform
from ordertrace.sources.schemas import FILE, KEY, REF
from ordertrace.streaming.changelog import current_rows, merge_batches, write_batch

STATE_KEY = [REF, ROW_ID]
TIME = T.TimestampNTZType()
ROUTED = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("routed_at", TIME)])
STATE = T.StructType(
    [
        T.StructField(REF, T.StringType()),
        T.StructField(ROW_ID, T.LongType()),
        T.StructField("routed", T.ArrayType(ROUTED)),
        T.StructField("validated_at", TIME),
        T.StructField("seen", TIME),
    ]
)
ALERT_KEY = [*KEY, ROW_ID]
ALERT_COLUMNS = [*ALERT_KEY, "routed_at", "due_at", "validated_at"]
ALERT = T.StructType(
    [
        T.StructField(REF, T.StringType()),
        T.StructField(FILE, T.StringType()),
        T.StructField(ROW_ID, T.LongType()),
        *[T.StructField(c, TIME) for c in ("routed_at", "due_at", "validated_at")],
        T.StructField("standing", T.BooleanType()),
    ]
)
#: After so many batches their logs are merged for faster reading.
MERGE_EVERY = 50


def _observations(filewheel: DataFrame, internal: DataFrame) -> DataFrame:
    """What a row of either table tells about a routed row. Others share one key without names: they only move the clock."""
    created = F.col("creation_date")
    routed = F.coalesce(F.col("program").isNotNull() & ~is_ssp(F.col("program")) & F.col(REF).isNotNull() & F.col(FILE).isNotNull() & created.isNotNull(), F.lit(False))
    validated = F.coalesce(F.col("direction").isNull() & F.col(REF).isNotNull() & F.col("gvi_fw_interface_line_id").isNotNull() & created.isNotNull(), F.lit(False))
    ours = filewheel.select(
        F.when(routed, F.col(REF)).alias(REF),
        F.when(routed, F.col(ROW_ID)).alias(ROW_ID),
        F.when(routed, F.struct(F.col(FILE).alias("file_name"), created.alias("routed_at"))).alias("routed"),
        F.lit(None).cast("timestamp_ntz").alias("validated_at"),
        created.alias("seen"),
    )
    theirs = internal.select(
        F.when(validated, F.col(REF)).alias(REF),
        F.when(validated, F.col("gvi_fw_interface_line_id")).alias(ROW_ID),
        F.lit(None).cast(ROUTED).alias("routed"),
        F.when(validated, created).alias("validated_at"),
        created.alias("seen"),
    )
    return ours.unionByName(theirs)


def overdue_rows(state: DataFrame, max_hours: float) -> DataFrame:
    """Routed rows not validated within max_hours, as far as the clock has come."""
    clock = state.agg(F.max("seen").alias("clock"))
    rows = state.select(*STATE_KEY, "validated_at", F.explode("routed").alias("r"))
    rows = rows.groupBy(REF, F.col("r.file_name").alias(FILE), ROW_ID).agg(F.min("r.routed_at").alias("routed_at"), F.min("validated_at").alias("validated_at"))
    due = F.col("routed_at") + F.make_dt_interval(secs=F.lit(max_hours * 3600).cast("decimal(18,6)"))
    timed = rows.withColumn("due_at", due).join(F.broadcast(clock), F.col("due_at") < F.col("clock"))  # the clock is one row
    return timed.filter("validated_at is null or validated_at > due_at").select(*ALERT_COLUMNS)


def _changed_alerts(before: DataFrame, now: DataFrame) -> DataFrame:
    """Alerts that are new or altered, standing, and those that are withdrawn, with their last values."""
    times = F.struct("routed_at", "due_at", "validated_at")
    both = before.withColumn("new", F.lit(False)).unionByName(now.withColumn("new", F.lit(True)))
    pairs = both.groupBy(*ALERT_KEY).agg(F.max(F.when(F.col("new"), times)).alias("now"), F.max(F.when(~F.col("new"), times)).alias("was"))
    changed = pairs.filter(~F.col("now").eqNullSafe(F.col("was")))
    return changed.select(*ALERT_KEY, F.coalesce("now", "was").alias("times"), F.col("now").isNotNull().alias("standing")).select(*ALERT_KEY, "times.*", "standing")


def run_overdue_validation(
    filewheel_stream: DataFrame,
    internal_stream: DataFrame,
    out_path: str,
    checkpoint: str,
    max_hours: float = 24,
    available_now: bool = True,
    merge_every: int = MERGE_EVERY,
) -> None:
    """Keep the alerts under ``out_path`` current while both tables arrive; resumes from ``checkpoint``."""
    seen = _observations(conform(filewheel_stream), conform(internal_stream))
    # Repeated rows add nothing to a set, a minimum or a maximum.
    state = seen.groupBy(*STATE_KEY).agg(F.collect_set("routed").alias("routed"), F.min("validated_at").alias("validated_at"), F.max("seen").alias("seen"))
    state_path, alerts_path = _paths(out_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and batch_id % merge_every == 0:
            merge_batches(spark, state_path, STATE, STATE_KEY, batch_id)
            merge_batches(spark, alerts_path, ALERT, ALERT_KEY, batch_id)
        write_batch(batch, batch_id, state_path)
        now = overdue_rows(current_rows(spark, state_path, STATE, STATE_KEY), max_hours)
        before = current_rows(spark, alerts_path, ALERT, ALERT_KEY, batch_id).filter("standing").select(*ALERT_COLUMNS)
        write_batch(_changed_alerts(before, now), batch_id, alerts_path)

    query = state.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="30 seconds")
    started = query.start()
    if available_now:
        started.awaitTermination()


def _paths(out_path: str) -> tuple[str, str]:
    return f"{out_path.rstrip('/')}/state", f"{out_path.rstrip('/')}/alerts"


def read_overdue_validation(spark: SparkSession, out_path: str) -> DataFrame:
    """The alerts that stand after the last batch."""
    return current_rows(spark, _paths(out_path)[1], ALERT, ALERT_KEY).filter("standing").select(*ALERT_COLUMNS)
