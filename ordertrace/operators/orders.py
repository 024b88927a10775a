"""Order list, search, count and details, computed for all orders at once.

An order is the pair ``(customer_order_reference_nbr, file_name)`` of its
intake and routing (``filewheel``) rows.  Every job here is one scan of
``filewheel``, one map-side-combined aggregate by the order key, and at most a
lookup against the (size-checked) sender directory.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrace.functions.flags import COMPLETED, ERROR, IN_PROGRESS, NOT_REACHED, flag_rank, status_of_rank
from ordertrace.functions.text import contains_like, normalize_search
from ordertrace.functions.times import epoch_if_null, ts_literal
from ordertrace.operators.joins import BROADCAST_MAX_ROWS, keyed_join, lookup_join
from ordertrace.operators.ranking import with_position
from ordertrace.sources.loader import Sources
from ordertrace.sources.schemas import FILE, KEY, REF

DEFAULT_PAGE_SIZE = 50
# Pages up to this depth are served by a top-k; deeper pages by a global ranking.
TOP_K_LIMIT = 100_000

SUMMARY_COLUMNS = [
    *KEY,
    "creation_date",
    "last_update_date",
    "line_count",
    "status",
    "process_flag",
    "consignee_code",
    "consignee_reference",
    "mark",
    "ssp_invoice_type",
    "customer_name",
]


def is_ssp(program: Column) -> Column:
    return F.coalesce(program == F.lit("SSP"), F.lit(False))


def key_not_null(df: DataFrame) -> DataFrame:
    return df.filter(F.col(REF).isNotNull() & F.col(FILE).isNotNull())


def key_matches(q: str) -> Column:
    """Row predicate: the order's ref or file name contains ``q`` (LIKE rules, any case)."""
    return contains_like(F.col(REF), q) | contains_like(F.col(FILE), q)


def match_text(src: Sources, q: str) -> DataFrame:
    """Distinct orders whose ref or file name contains the search text."""
    q = normalize_search(q)
    if q is None:
        raise ValueError("match_text needs a non-blank search text")
    return src.filewheel.filter(key_matches(q)).select(*KEY).distinct()


def order_flags(src: Sources) -> DataFrame:
    """Each order's non-NULL flags, sorted by code point and comma-joined; NULL if none."""
    return src.filewheel.groupBy(*KEY).agg(sorted_flags(F.col("process_flag")).alias("process_flags"))


def sorted_flags(flag: Column) -> Column:
    flags = F.collect_list(flag)
    return F.when(F.size(flags) > 0, F.array_join(F.array_sort(flags), ","))


def flag_status(src: Sources) -> DataFrame:
    """List status from the worst flag of each order: Error, In Progress, Completed or Not Reached."""
    agg = src.filewheel.groupBy(*KEY).agg(F.max(flag_rank(F.col("process_flag"))).cast("long").alias("flag_rank"))
    return agg.select(*KEY, "flag_rank", status_of_rank(F.col("flag_rank")).alias("status"))


def max_sender(src: Sources) -> DataFrame:
    return src.filewheel.groupBy(*KEY).agg(F.max("interchange_sender").alias("interchange_sender"))


def with_customer_name(src: Sources, orders: DataFrame | None = None) -> DataFrame:
    """Customer name from each order's largest sender id, through the sender directory."""
    base = max_sender(src) if orders is None else orders
    named = lookup_join(base, src.senders.select("interchange_sender", "customer_name"), "interchange_sender")
    return named.select(*base.columns, "customer_name")


def _summary_aggregate(fw: DataFrame, with_flags: bool) -> DataFrame:
    ssp = is_ssp(F.col("program"))
    aggs = [
        F.min("creation_date").alias("creation_date"),
        F.max("last_update_date").alias("last_update_date"),
        F.max("consignee_code").alias("consignee_code"),
        F.max(F.when(ssp, F.col("consignee_reference"))).alias("consignee_reference"),
        F.max("mark").alias("mark"),
        F.max("ssp_invoice_type").alias("ssp_invoice_type"),
        F.max("interchange_sender").alias("interchange_sender"),
    ]
    if with_flags:
        aggs += [
            F.count_if(ssp).cast("long").alias("line_count"),
            F.max(flag_rank(F.col("process_flag"))).alias("flag_rank"),
            sorted_flags(F.col("process_flag")).alias("process_flag"),
        ]
    else:
        aggs.append(F.count(F.lit(1)).alias("line_count"))
    return fw.groupBy(*KEY).agg(*aggs)


def order_summary(src: Sources, q: str | None = None) -> DataFrame:
    """One row per order (NULL key parts included), as the order list shows it.

    line_count counts intake (SSP) rows; status comes from all flags; an
    optional search keeps matching orders but uses all their rows.
    """
    fw = src.filewheel
    q = normalize_search(q)
    if q is not None:
        fw = fw.filter(key_matches(q))
    agg = _summary_aggregate(fw, with_flags=True)
    named = with_customer_name(src, agg)
    return named.select(
        *KEY,
        "creation_date",
        "last_update_date",
        "line_count",
        status_of_rank(F.col("flag_rank")).alias("status"),
        "process_flag",
        "consignee_code",
        "consignee_reference",
        "mark",
        "ssp_invoice_type",
        "customer_name",
    )


def order_details(src: Sources) -> DataFrame:
    """Header details of each order with a complete key; line_count counts all its rows."""
    agg = _summary_aggregate(key_not_null(src.filewheel), with_flags=False)
    named = with_customer_name(src, agg)
    return named.select(
        *KEY,
        "creation_date",
        "last_update_date",
        "line_count",
        "consignee_code",
        "consignee_reference",
        "mark",
        "ssp_invoice_type",
        "customer_name",
    )


def order_count(src: Sources, q: str | None = None) -> DataFrame:
    """Number of distinct orders (NULL key parts count), optionally matching a search."""
    fw = src.filewheel
    q = normalize_search(q)
    if q is not None:
        fw = fw.filter(key_matches(q))
    return fw.select(*KEY).distinct().agg(F.count(F.lit(1)).cast("long").alias("order_count"))


def list_order() -> list[Column]:
    """Newest update first (NULL first), then the key ascending (NULL first)."""
    return [
        F.col("last_update_date").desc_nulls_first(),
        F.col(REF).asc_nulls_first(),
        F.col(FILE).asc_nulls_first(),
    ]


def search_orders(src: Sources, q: str | None) -> DataFrame:
    """Every matching order with its latest update and its position, newest first, no limit.

    A blank search lists every order except one whose key is entirely NULL.
    """
    fw = src.filewheel
    q = normalize_search(q)
    if q is None:
        fw = fw.filter(F.col(REF).isNotNull() | F.col(FILE).isNotNull())
    else:
        fw = fw.filter(key_matches(q))
    latest = fw.groupBy(*KEY).agg(F.max("last_update_date").alias("last_update_date"))
    return with_position(latest, list_order(), "position")


def normalize_paging(limit: int | None, offset: int | None) -> tuple[int, int]:
    limit = DEFAULT_PAGE_SIZE if limit is None or limit <= 0 else int(limit)
    offset = 0 if offset is None or offset < 0 else int(offset)
    return limit, offset


def page_of(ranked_source: DataFrame, limit: int, offset: int) -> DataFrame:
    """Rows ranked offset+1 .. offset+limit in list order, with their ``position``.

    Shallow pages use a top-k (each task keeps at most offset+limit rows);
    deep pages rank the whole list across tasks and filter.
    """
    if offset + limit <= TOP_K_LIMIT:
        top = ranked_source.orderBy(*list_order()).limit(offset + limit)
        # The top-k holds at most offset+limit rows, so this window is bounded.
        numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*list_order())).cast("long"))
        return numbered.filter(F.col("position") > offset)
    ranked = with_position(ranked_source, list_order(), "position")
    return ranked.filter((F.col("position") > offset) & (F.col("position") <= offset + limit))


class Page(NamedTuple):
    """One page of the order list and its paging record (one row)."""

    rows: DataFrame
    paging: DataFrame


def order_page(src: Sources, q: str | None = None, limit: int | None = None, offset: int | None = None) -> Page:
    """One page of the order list, most recently updated first, optionally only of orders matching a search.

    The page's orders are found from keys and update times alone; only their rows are then
    read in full and summarised. Both results share those keys and times.
    """
    limit, offset = normalize_paging(limit, offset)
    latest = _latest_updates(src, q)
    listed = page_of(latest, limit, offset).select(*[F.col(c).alias(f"__p_{c}") for c in KEY], "position")
    # A page of usual size goes to every task.
    listed = F.broadcast(listed) if limit <= BROADCAST_MAX_ROWS else listed
    on = {c: f"__p_{c}" for c in KEY}
    rows = keyed_join(src.filewheel, listed, on, "left_semi", null_safe=tuple(KEY))
    summary = order_summary(replace(src, filewheel=rows))
    placed = keyed_join(summary, listed, on, null_safe=tuple(KEY)).select(*SUMMARY_COLUMNS, "position").orderBy("position")
    total = latest.agg(F.count(F.lit(1)).cast("long").alias("order_count"))
    return Page(placed, _paging_record(total, limit, offset))


def _latest_updates(src: Sources, q: str | None) -> DataFrame:
    """The latest update of every order, or of those matching a search."""
    q = normalize_search(q)
    fw = src.filewheel if q is None else src.filewheel.filter(key_matches(q))
    return fw.groupBy(*KEY).agg(F.max("last_update_date").alias("last_update_date"))


def order_list_page(src: Sources, limit: int | None = None, offset: int | None = None) -> DataFrame:
    """One page of the order list, most recently updated first."""
    return order_page(src, None, limit, offset).rows


def order_search_page(src: Sources, q: str | None, limit: int | None = None, offset: int | None = None) -> DataFrame:
    """One page of the order list filtered by a search on ref or file name."""
    return order_page(src, q, limit, offset).rows


def order_paging_stats(
    src: Sources, limit: int | None = None, offset: int | None = None, q: str | None = None
) -> DataFrame:
    """The paging record of a list page: limit, offset, returned, total, page, total_pages."""
    return _paging_record(order_count(src, q), *normalize_paging(limit, offset))


def _paging_record(count: DataFrame, limit: int, offset: int) -> DataFrame:
    total = F.col("order_count")
    lim = F.lit(limit).cast("long")
    off = F.lit(offset).cast("long")
    return count.select(
        lim.alias("limit"),
        off.alias("offset"),
        F.greatest(F.lit(0).cast("long"), F.least(lim, total - off)).alias("returned"),
        total.alias("total"),
        (F.floor(off / lim) + 1).cast("long").alias("page"),
        F.greatest(F.lit(1).cast("long"), F.ceil(total / lim).cast("long")).alias("total_pages"),
    )


STATUS_TEXT = {COMPLETED: "Completed", ERROR: "Error", IN_PROGRESS: "Processing", NOT_REACHED: "Pending"}


def list_view(summary: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Report shape of the order list screen: display id, customer and status, with fallbacks."""
    status = F.col("status")
    status_text = (
        F.when(status == COMPLETED, F.lit("Completed"))
        .when(status == ERROR, F.lit("Error"))
        .when(status == IN_PROGRESS, F.lit("Processing"))
        .when(status == NOT_REACHED, F.lit("Pending"))
        .otherwise(F.lit("Unknown"))
    )
    extra = [c for c in ("position",) if c in summary.columns]
    return summary.select(
        *KEY,
        F.concat(F.coalesce(F.col(REF), F.lit("")), F.lit("-"), F.coalesce(F.col(FILE), F.lit("null"))).alias(
            "order_id"
        ),
        F.coalesce(F.col("customer_name"), F.lit("-")).alias("customer"),
        F.coalesce(F.col("last_update_date"), ts_literal(as_of)).alias("order_date"),
        status_text.alias("status_text"),
        "creation_date",
        "process_flag",
        "consignee_code",
        "consignee_reference",
        "mark",
        "ssp_invoice_type",
        "line_count",
        *extra,
    )


def order_list_view(src: Sources, as_of: dt.datetime) -> DataFrame:
    return list_view(order_summary(src), as_of)


def resort_page(
    src: Sources,
    limit: int | None = None,
    offset: int | None = None,
    field: str = "creation_date",
    direction: str = "desc",
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Stable re-sort of one fetched page by creation date (NULL as epoch) or customer name.

    Customer names compare by the Unicode Collation Algorithm (root locale).
    """
    if field not in ("creation_date", "customer"):
        raise ValueError(f"unknown sort field {field!r}")
    if direction not in ("asc", "desc"):
        raise ValueError(f"unknown sort direction {direction!r}")
    limit, offset = normalize_paging(limit, offset)
    page = list_view(order_page(src, None, limit, offset).rows, as_of or dt.datetime(1970, 1, 1))
    if field == "creation_date":
        sort_key = epoch_if_null(F.col("creation_date"))
    else:
        sort_key = F.collate(F.col("customer"), "UNICODE")
    sort_key = sort_key.desc() if direction == "desc" else sort_key.asc()
    # The page holds at most ``limit`` rows, so this window is bounded.
    order = Window.orderBy(sort_key, F.col("position").asc())
    return page.select(*KEY, "position", F.row_number().over(order).cast("long").alias("new_position"))


def select_orders(src: Sources, keys: DataFrame) -> DataFrame:
    """All filewheel rows of the requested orders, matched exactly; each row once.

    ``keys`` has the two key columns; parts are trimmed of blanks, pairs missing
    a part are ignored and repeated pairs count once (a semi join never
    multiplies rows).
    """
    wanted = clean_requested_keys(keys)
    fw = src.filewheel
    return fw.join(wanted, on=KEY, how="left_semi").select(*fw.columns)


def clean_requested_keys(keys: DataFrame) -> DataFrame:
    trimmed = keys.select(
        *[F.nullif(F.btrim(F.col(c), F.lit(" ")), F.lit("")).alias(c) for c in KEY]
    )
    return key_not_null(trimmed).distinct()
