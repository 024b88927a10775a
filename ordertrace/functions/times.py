"""Time formatting and arithmetic on ``TIMESTAMP_NTZ`` values holding UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)


def iso_millis(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds and Z, e.g. 2026-01-01T08:10:00.000Z."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def epoch_if_null(ts: Column) -> Column:
    return F.coalesce(ts, ts_literal(EPOCH))


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours as a double, negative when time runs backwards."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return micros.cast("double") / F.lit(3_600_000_000.0)


def ts_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal, built from ISO text so no time zone is applied."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
