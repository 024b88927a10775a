"""Process flags and step statuses as integer ranks.

Statuses are ranked as small integers so that "worst status wins" is a plain
``max`` that runs in a hash aggregate; labels are attached only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "Completed"
IN_PROGRESS = "In Progress"
ERROR = "Error"
NOT_REACHED = "Not Reached"

# Status names by rank: 3 is the worst.
STATUS_BY_RANK = {3: ERROR, 2: IN_PROGRESS, 1: COMPLETED, 0: NOT_REACHED}

# Display labels of the order detail view, by status.
LABEL_BY_STATUS = {
    COMPLETED: "completed",
    IN_PROGRESS: "processing",
    ERROR: "error",
    NOT_REACHED: "pending",
}


def flag_rank(flag: Column) -> Column:
    """3 if the flag starts with E, 2 if it is X, 1 if it is P (any case), else 0.

    No trimming: ``' P'`` and NULL rank 0.
    """
    first = F.substring(flag, 1, 1)
    return (
        F.when(first.isin("E", "e"), F.lit(3))
        .when(flag.isin("X", "x"), F.lit(2))
        .when(flag.isin("P", "p"), F.lit(1))
        .otherwise(F.lit(0))
    )


def status_of_rank(rank: Column) -> Column:
    expr = F.when(rank == 3, F.lit(ERROR)).when(rank == 2, F.lit(IN_PROGRESS)).when(rank == 1, F.lit(COMPLETED))
    return expr.otherwise(F.lit(NOT_REACHED))


def rank_of_status(status: Column) -> Column:
    return (
        F.when(status == ERROR, F.lit(3))
        .when(status == IN_PROGRESS, F.lit(2))
        .when(status == COMPLETED, F.lit(1))
        .otherwise(F.lit(0))
    )


def label_of_status(status: Column) -> Column:
    """completed / processing / error, and pending for anything else."""
    return (
        F.when(status == COMPLETED, F.lit("completed"))
        .when(status == IN_PROGRESS, F.lit("processing"))
        .when(status == ERROR, F.lit("error"))
        .otherwise(F.lit("pending"))
    )


def label_of_rank(rank: Column) -> Column:
    return (
        F.when(rank == 3, F.lit("error"))
        .when(rank == 2, F.lit("processing"))
        .when(rank == 1, F.lit("completed"))
        .otherwise(F.lit("pending"))
    )


def is_error_flag(flag: Column) -> Column:
    return F.coalesce(F.substring(flag, 1, 1).isin("E", "e"), F.lit(False))
