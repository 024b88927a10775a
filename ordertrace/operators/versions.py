"""Row versions of the intake and routing table.

Row ids repeat: exact re-deliveries and later versions with a newer update
time.  Both reports are grouped aggregates by row id with map-side combine, so
an id delivered millions of times is reduced inside each task first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrace.sources.schemas import FILEWHEEL

ROW_ID = "gvi_interface_line_id"


def latest_interface_versions(filewheel: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """The latest version of each row id.

    Greatest last_update_date (NULL oldest); among ties the row whose values
    are largest comparing columns left to right (NULL smallest), which makes
    exact copies collapse into one row.  Struct ``max`` is exactly that order.
    Rows that were dealt to tasks by columns that follow from their id are not
    shuffled again when ``dealt_by`` names these columns.
    """
    cols = [f.name for f in FILEWHEEL.fields]
    newest = F.struct(F.col("last_update_date").alias("__t"), *[F.col(c) for c in cols])
    agg = filewheel.groupBy(*dealt_by, ROW_ID).agg(F.max(newest).alias("__v"))
    return agg.select(*[F.col("__v")[c].alias(c) for c in cols])


def duplicate_interface_rows(filewheel: DataFrame) -> DataFrame:
    """Row ids that occur more than once: copies, distinct versions, first and last update."""
    cols = [f.name for f in FILEWHEEL.fields]
    # Distinct rows first (NULL equal to NULL), then per id.
    per_version = filewheel.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    per_id = per_version.groupBy(ROW_ID).agg(
        F.sum("__n").cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.min("last_update_date").alias("first_update"),
        F.max("last_update_date").alias("last_update"),
    )
    return per_id.filter(F.col("copies") >= 2)
