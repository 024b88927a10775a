"""Where each order line stopped, failed or skipped a step between intake and its sales order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrace.functions.flags import is_error_flag
from ordertrace.operators import correlate as C
from ordertrace.operators.lines import sales_line_flag
from ordertrace.operators.orders import is_ssp, key_not_null
from ordertrace.sources.loader import Sources
from ordertrace.sources.schemas import KEY

STEPS = [C.STEP_SSP, C.STEP_ROUTED, C.STEP_INBOUND, C.STEP_OUTBOUND, C.STEP_SALES_ORDER]


def _step_name(rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(step) for step in STEPS]), (rank + 1).cast("int"))


def order_line_trace(src: Sources) -> DataFrame:
    """One row per order and line number: the last step it reached, steps skipped before that, and its first error.

    Each row of a line sets the bit of its step; bits, the least error and the latest update are
    combined within every task before rows are shuffled. The error code is the smallest one
    among the rows in error of the earliest such step; sales-order lines have none.
    """
    program, direction = F.col("program"), F.col("direction")
    correlated = C.correlate_internal(src)
    sales = C.sales_order_lines(src, C.link_sales_orders(src, correlated))

    def rows(df: DataFrame, rank: Column, flag: Column, code: Column) -> DataFrame:
        return df.select(*KEY, "line_number", rank.alias("rank"), is_error_flag(flag).alias("failed"), code.alias("error_code"), "last_update_date")

    flag, code = F.col("process_flag"), F.col("error_code")
    intake = rows(key_not_null(src.filewheel).filter(program.isNotNull()), F.when(is_ssp(program), 0).otherwise(1), flag, code)
    checked = rows(correlated, F.when(direction.isNull(), 2).when(direction == "OUTBOUND", 3), flag, code)
    sold = rows(sales, F.lit(4), sales_line_flag(F.col("flow_status_code")), F.lit(None).cast("string"))
    steps = intake.unionAll(checked).unionAll(sold).filter("line_number is not null and rank is not null")

    # Least first: the earliest step in error, and there any code before none.
    error = F.when(F.col("failed"), F.struct("rank", code.isNull().alias("no_code"), "error_code"))
    lines = steps.groupBy(*KEY, "line_number").agg(
        F.expr("bit_or(shiftleft(1, rank))").alias("steps"),
        F.min(error).alias("error"),
        F.max("last_update_date").alias("last_update"),
    )
    last = F.length(F.bin("steps")) - 1
    return lines.select(
        *KEY,
        "line_number",
        _step_name(last).alias("last_step"),
        (last + 1 - F.bit_count("steps")).cast("long").alias("skipped_steps"),
        F.when(F.col("error").isNotNull(), _step_name(F.col("error.rank"))).alias("error_step"),
        F.col("error.error_code").alias("error_code"),
        "last_update",
    )
