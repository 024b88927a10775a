"""Join helpers: size-checked broadcast lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup table is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Cheap bound check: reads at most ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | list[str], max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join to a lookup table, broadcasting it only when its row count is proven small.

    Above the bound the join is left to the planner (a shuffle join, which
    adaptive execution may still turn into a broadcast once sizes are known).
    """
    side = F.broadcast(lookup) if has_at_most(lookup, max_rows) else lookup
    return df.join(side, on=on, how="left")


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    on: dict[str, str],
    how: str = "inner",
    null_safe: tuple[str, ...] = (),
    prefix: str = "__r_",
) -> DataFrame:
    """Join on pairs of differently named columns ``{left_col: right_col}``.

    Right-side columns whose names also exist on the left are renamed with
    ``prefix`` first, so every column is addressed by a unique name and joins
    of tables derived from the same source stay unambiguous.  Left columns in
    ``null_safe`` match NULL to NULL.
    """
    left_cols = set(left.columns)
    right_cols = right.columns
    renames = {c: f"{prefix}{c}" for c in right_cols if c in left_cols}
    r = right.toDF(*[renames.get(c, c) for c in right_cols]) if renames else right
    cond = None
    for lcol, rcol in on.items():
        rname = renames.get(rcol, rcol)
        term = F.col(lcol).eqNullSafe(F.col(rname)) if lcol in null_safe else F.col(lcol) == F.col(rname)
        cond = term if cond is None else cond & term
    return left.join(r, cond, how)
