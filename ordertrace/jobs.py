"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every job loads the seven tables (``<folder>/<table>.parquet``) with their
declared types, conforms them, and returns a lazy DataFrame over all orders.
Jobs that write (exports, stored tables, copies) write under the shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote.
Parameters have defaults so that every job runs as-is; pass others by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordertrace.operators import analytics as A
from ordertrace.operators import backlog as B
from ordertrace.operators import correlate as C
from ordertrace.operators import journey as J
from ordertrace.operators import lines as L
from ordertrace.operators import orders as O
from ordertrace.operators import rollups as R
from ordertrace.operators import history as H
from ordertrace.operators import quantities as Q
from ordertrace.operators import risk as RK
from ordertrace.operators import trace as T
from ordertrace.operators import versions as V
from ordertrace.operators.links import order_link_groups as _link_groups
from ordertrace.plans import audit as AU
from ordertrace.plans import documents as D
from ordertrace.plans import tables as TB
from ordertrace.session import work_folder
from ordertrace.sources.extract import source_extract as _extract
from ordertrace.sources.loader import Sources, load_sources, read_table
from ordertrace.sources.schemas import ORDER_OUTCOMES

# Example search text used when none is given.
DEFAULT_SEARCH = "po-1"
DEFAULT_STALL_HOURS = 72.0


def sources(spark: SparkSession, source_dir: str) -> Sources:
    return load_sources(spark, source_dir)


def data_as_of(src: Sources) -> dt.datetime:
    """Default reference time: the latest time present in the sources."""
    mark = TB.source_watermark(src)
    return mark if mark is not None else dt.datetime(1970, 1, 1)


# Order list ---------------------------------------------------------------


def order_summary(spark: SparkSession, source_dir: str, q: str | None = None) -> DataFrame:
    """Per order (NULL key parts included): dates, intake line count, list status, sorted flag list, maxima, customer."""
    return O.order_summary(sources(spark, source_dir), q)


def order_count(spark: SparkSession, source_dir: str, q: str | None = None) -> DataFrame:
    """Number of distinct orders, optionally only those matching a search text."""
    return O.order_count(sources(spark, source_dir), q)


def order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order with a complete key: dates, all-row count, consignee fields, mark, invoice type, customer."""
    return O.order_details(sources(spark, source_dir))


def search_orders(spark: SparkSession, source_dir: str, q: str | None = DEFAULT_SEARCH) -> DataFrame:
    """Orders whose reference or file name contains the search text, newest update first, with positions."""
    return O.search_orders(sources(spark, source_dir), q)


def match_text(spark: SparkSession, source_dir: str, q: str = DEFAULT_SEARCH) -> DataFrame:
    """Distinct orders whose reference or file name contains the search text (LIKE rules, any case)."""
    return O.match_text(sources(spark, source_dir), q)


def order_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's non-NULL process flags, sorted and comma-joined."""
    return O.order_flags(sources(spark, source_dir))


def flag_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's worst flag rank and list status."""
    return O.flag_status(sources(spark, source_dir))


def with_customer_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's largest sender id and its name in the sender directory."""
    return O.with_customer_name(sources(spark, source_dir))


def order_list_page(spark: SparkSession, source_dir: str, limit: int | None = 50, offset: int | None = 0) -> DataFrame:
    """One page of the order list, newest update first, with positions."""
    return O.order_list_page(sources(spark, source_dir), limit, offset)


def order_search_page(
    spark: SparkSession, source_dir: str, q: str | None = DEFAULT_SEARCH, limit: int | None = 50, offset: int | None = 0
) -> DataFrame:
    """One page of the orders matching a search text, with positions."""
    return O.order_search_page(sources(spark, source_dir), q, limit, offset)


def order_paging_stats(
    spark: SparkSession, source_dir: str, limit: int | None = 50, offset: int | None = 0, q: str | None = None
) -> DataFrame:
    """The paging record of a list page: limit, offset, returned, total, page, page count."""
    return O.order_paging_stats(sources(spark, source_dir), limit, offset, q)


def order_list_view(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Order summaries in the list screen's report shape, with display status and fallbacks."""
    src = sources(spark, source_dir)
    return O.order_list_view(src, as_of or data_as_of(src))


def resort_page(
    spark: SparkSession,
    source_dir: str,
    limit: int | None = 50,
    offset: int | None = 0,
    field: str = "creation_date",
    direction: str = "desc",
) -> DataFrame:
    """One fetched list page re-sorted by creation date or customer name, stably."""
    return O.resort_page(sources(spark, source_dir), limit, offset, field, direction)


def resort_page_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """One fetched list page re-sorted by customer name, ascending."""
    return resort_page(spark, source_dir, field="customer", direction="asc")


def export_order_list(
    spark: SparkSession, source_dir: str, page_size: int | None = 50, q: str | None = None, out_path: str | None = None
) -> DataFrame:
    """The whole order list written as JSON pages with paging records."""
    out = out_path or work_folder(spark, "order-list-export")
    return D.export_order_list(sources(spark, source_dir), out, page_size, q)


# Conforming and extraction -------------------------------------------------


def conform_filewheel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intake and routing rows with declared types, blanks and NaN as NULL."""
    return sources(spark, source_dir).filewheel


def conform_internal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation and hand-off rows with declared types, blanks and NaN as NULL."""
    return sources(spark, source_dir).internal


def conform_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales-order headers with declared types, blanks as NULL."""
    return sources(spark, source_dir).order_headers


def conform_invoice_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice headers with declared types, blanks as NULL."""
    return sources(spark, source_dir).invoice_headers


def source_extract(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """Extract all tables; here every database is a folder of Parquet extracts."""
    settings = {db: {"format": "parquet", "path": source_dir} for db in ("interface", "orders", "directory")}
    return _extract(spark, settings, out_path or work_folder(spark, "source-extract"))


# Correlation ----------------------------------------------------------------


def correlate_internal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Internal rows with the orders they belong to, through their routed filewheel line."""
    return C.correlate_internal(sources(spark, source_dir))


def filewheel_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filewheel rows tagged as intake (SSP) or routed steps."""
    return C.filewheel_stages(sources(spark, source_dir))


def internal_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlated internal rows tagged as validation or hand-off steps."""
    return C.internal_stages(sources(spark, source_dir))


def order_programs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's program branches and whether it splits."""
    return R.order_programs(sources(spark, source_dir))


def link_sales_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales-order headers each order handed off to."""
    return C.link_sales_orders(sources(spark, source_dir))


def sales_order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sales-order facts per order that drive its sales-order step."""
    return C.sales_order_facts(sources(spark, source_dir))


def sales_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sales-order lines reached by each order."""
    return C.sales_order_lines(sources(spark, source_dir))


def attribute_programs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales-order facts with the program named in their free-text attribute."""
    return C.attribute_programs(C.sales_order_facts(sources(spark, source_dir)))


def invoice_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct invoice facts per order, linked by its sales-order numbers."""
    return C.invoice_facts(sources(spark, source_dir))


def branch_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice facts of split orders assigned to their program branches."""
    return R.branch_invoices(sources(spark, source_dir))


# Rollups --------------------------------------------------------------------


def stage_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order and interface step: status, latest time, row count, first error code."""
    return R.stage_rollup(sources(spark, source_dir))


def branch_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per split order, program and interface step: status, latest time, row count."""
    return J.branch_rollup(sources(spark, source_dir))


def sales_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales-order step of each order or branch: status, time, count."""
    return J.sales_order_status(sources(spark, source_dir))


def latest_sales_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest header status and order number of each sales-order step."""
    return J.latest_sales_order(sources(spark, source_dir))


def invoice_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice step of each order or branch: status, time, count."""
    return J.invoice_status(sources(spark, source_dir))


def latest_invoice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completion label and invoice number of each invoice step."""
    return J.latest_invoice(sources(spark, source_dir))


def delivery_checkpoint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each order reached intake, with the latest intake or hand-off time."""
    return R.delivery_checkpoint(sources(spark, source_dir))


# Journey ----------------------------------------------------------------------


def order_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order's step-by-step journey (6 steps, or 2 + 5N when split)."""
    return J.order_journey(sources(spark, source_dir))


def overall_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """One overall status per order from all its journey steps."""
    return J.overall_status(order_journey(spark, source_dir))


def label_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display label of every journey step."""
    return J.label_steps(order_journey(spark, source_dir))


def step_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display metrics of every journey step."""
    return J.step_metrics(order_journey(spark, source_dir))


def order_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Steps of each split order grouped by program branch."""
    src = sources(spark, source_dir)
    parts = J.JourneyInputs.build(src)
    return J.order_branches(J.order_journey(src, parts), parts.branches)


def order_dates(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Each order's displayed order date and creation date, with fallbacks."""
    src = sources(spark, source_dir)
    parts = J.JourneyInputs.build(src)
    lines = L.unified_lines(src, parts.correlated)
    return J.order_dates(J.order_journey(src, parts), lines, O.order_details(src), as_of or data_as_of(src))


def journey_table_build(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Every order's journey written as a stored table, replacing it."""
    return TB.journey_table_build(sources(spark, source_dir), path or work_folder(spark, "journey-table"))


# Lines --------------------------------------------------------------------------


def unified_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All diagnostic lines of every order in one shape, numbered per order."""
    return L.unified_lines(sources(spark, source_dir))


def flag_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales-order lines with an interface-style process flag."""
    return L.flag_sales_lines(C.sales_order_lines(sources(spark, source_dir)))


def _journey_and_lines(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    src = sources(spark, source_dir)
    parts = J.JourneyInputs.build(src)
    return J.order_journey(src, parts), L.unified_lines(src, parts.correlated)


def step_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnostic lines attached to the journey steps they explain."""
    return L.step_lines(*_journey_and_lines(spark, source_dir))


def line_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attached lines rendered for display: item, quantity, status, error message."""
    return L.line_diagnostics(*_journey_and_lines(spark, source_dir))


def filtered_lines(
    spark: SparkSession,
    source_dir: str,
    errors_only: bool | None = None,
    program: str | None = None,
    direction: str | None = None,
    from_time: dt.datetime | None = None,
    to_time: dt.datetime | None = None,
) -> DataFrame:
    """Diagnostic lines passing the given filters; all lines without any."""
    lines = L.unified_lines(sources(spark, source_dir))
    return L.filtered_lines(lines, errors_only, program, direction, from_time, to_time)


def line_filter_page(spark: SparkSession, source_dir: str, page_size: int | None = None, **filters) -> DataFrame:
    """Every order's diagnostic lines that pass the filters of filtered_lines, cut into numbered pages."""
    return L.line_pages(filtered_lines(spark, source_dir, **filters), page_size)


# Documents ------------------------------------------------------------------------


def order_detail_export(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """One nested JSON document per order written as JSON lines."""
    return D.order_detail_export(sources(spark, source_dir), out_path or work_folder(spark, "order-documents"))


# Reports --------------------------------------------------------------------------


def program_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per program: orders routed, validated, handed off, sales-ordered, invoiced, errored."""
    src = sources(spark, source_dir)
    parts = J.JourneyInputs.build(src)
    return A.program_funnel(J.order_journey(src, parts), parts.programs)


def journey_dashboard_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and lines per journey step, program and status."""
    return A.journey_dashboard_counts(order_journey(spark, source_dir))


def stage_latency_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate hours from intake to each completed step: n, p50, p90, p99."""
    return A.stage_latency_percentiles(order_journey(spark, source_dir))


def stage_transition_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours between consecutive timed steps of each order."""
    return A.stage_transition_times(order_journey(spark, source_dir))


def stalled_orders(
    spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None, max_age_hours: float = DEFAULT_STALL_HOURS
) -> DataFrame:
    """Orders still processing whose latest step event is older than a given age."""
    src = sources(spark, source_dir)
    overall = J.overall_status(J.order_journey(src), latest=A.latest_event())
    return A.stalled_orders(overall, O.order_details(src), as_of or data_as_of(src), max_age_hours)


def order_status_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose list status disagrees with their overall journey status."""
    src = sources(spark, source_dir)
    return A.order_status_mismatch(O.order_summary(src), J.overall_status(J.order_journey(src)))


def order_error_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error risk of every open order, from a model trained on closed orders."""
    closings = spark.read.schema(ORDER_OUTCOMES).parquet(f"{source_dir.rstrip('/')}/order_outcomes.parquet")
    return RK.order_error_risk(sources(spark, source_dir), closings)


def top_error_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent error code of each order step."""
    return A.top_error_codes(sources(spark, source_dir))


def approx_top_error_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most frequent error codes per interface step."""
    return A.approx_top_error_codes(sources(spark, source_dir))


def error_code_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error-flagged interface rows per day, step and error code."""
    return A.error_code_trend(sources(spark, source_dir))


def approx_daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct orders with intake or routing activity per day."""
    return A.approx_daily_orders(sources(spark, source_dir))


def daily_order_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per creation day and customer, with intake lines and error counts."""
    return A.daily_order_intake(O.order_summary(sources(spark, source_dir)))


def sender_directory_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sender ids the directory cannot name, with their rows and orders."""
    return A.sender_directory_gaps(sources(spark, source_dir))


def reference_file_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference: how many files carry it, which, and its rows."""
    return A.reference_file_correlation(sources(spark, source_dir))


def orphan_internal_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Internal rows that belong to no order, with the reason."""
    return A.orphan_internal_rows(sources(spark, source_dir))


def unlinked_sales_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales-order headers no interface order hands off to."""
    return A.unlinked_sales_orders(sources(spark, source_dir))


def uninvoiced_sales_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linked closed sales orders with no invoice referencing their number."""
    return A.uninvoiced_sales_orders(sources(spark, source_dir))


def duplicate_interface_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filewheel row ids occurring more than once: copies and versions, by the values as they are stored."""
    return V.duplicate_interface_rows(load_sources(spark, source_dir, raw=True).filewheel)


def latest_interface_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of every filewheel row id, unchanged."""
    return V.latest_interface_versions(load_sources(spark, source_dir, raw=True).filewheel)


def order_link_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of orders tied together through shared sales orders or invoices."""
    src = sources(spark, source_dir)
    facts = C.sales_order_facts(src)
    return _link_groups(C.orders(src), C.link_sales_orders(src), C.invoice_facts(src, facts))


# Histories, traces and audits ----------------------------------------------


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's list status over time: one row per longest unbroken stretch of one status."""
    return H.order_status_history(sources(spark, source_dir).filewheel)


def daily_step_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each day and journey step: orders that entered it and orders waiting there at the day's end."""
    return B.daily_step_backlog(B.step_entries(sources(spark, source_dir)))


def order_line_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each order line: the last step it reached, how many it skipped, and its first error."""
    return T.order_line_trace(sources(spark, source_dir))


def sales_order_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity handed off, ordered and invoiced for each linked sales order."""
    return Q.sales_order_quantities(sources(spark, source_dir))


def resent_order_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items added, removed or changed in each file that a reference was sent again with."""
    return Q.resent_order_changes(sources(spark, source_dir).filewheel)


def source_row_audit(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write each table's usable rows and those set aside, by reason, and count them."""
    return AU.source_row_audit(sources(spark, source_dir), path or work_folder(spark, "source-audit"))


def raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table as stored, with its declared types."""
    return read_table(spark, source_dir, name)

