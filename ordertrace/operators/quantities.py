"""Quantities of sales orders from hand-off to invoice, and of files sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrace.functions.text import fold_upper
from ordertrace.operators import correlate as C
from ordertrace.operators.joins import keyed_join
from ordertrace.operators.lines import sales_line_flag
from ordertrace.operators.orders import is_ssp, key_not_null
from ordertrace.operators.ranking import with_position
from ordertrace.operators.versions import latest_interface_versions
from ordertrace.sources.loader import Sources
from ordertrace.sources.schemas import FILE, KEY, REF

#: Quantities that differ by less count as equal.
SAME_QUANTITY = 0.001


def sales_order_quantities(src: Sources) -> DataFrame:
    """Quantity handed off, ordered and invoiced for each sales order that some order was handed off to.

    Each of the three is summed to the grain of its link before it is joined, so no join can
    multiply an amount: hand-offs by reference and document (a row id once, with its largest
    quantity), order lines by header (without cancelled and failed ones), lines of complete
    invoices by order number. Sales orders that share a number each get all its invoices.
    """
    routed = C.routed_links(src).select(F.col(REF).alias("__ref"), F.col("gvi_fw_interface_line_id").alias("__line")).distinct()
    outbound = src.internal.filter((F.col("direction") == "OUTBOUND") & F.col("subs_order_number_from").isNotNull())
    attached = keyed_join(outbound, routed, {REF: "__ref", "gvi_fw_interface_line_id": "__line"}, "left_semi")
    document = [REF, "subs_order_number_from"]
    once = attached.groupBy(*document, "gvi_internal_line_id").agg(F.max("requested_quantity").alias("quantity"))
    handed_off = once.groupBy(*document).agg(F.sum("quantity").alias("handed_off_quantity"))

    counted = src.order_lines.filter(~sales_line_flag(F.col("flow_status_code")).eqNullSafe(F.lit("E")))
    ordered = counted.groupBy("header_id").agg(F.sum("ordered_quantity").alias("ordered_quantity"))

    complete = src.invoice_headers.filter(fold_upper(F.col("complete_flag")) == "Y").select("customer_trx_id", F.col("interface_header_attribute1").alias("order_text"))
    by_invoice = src.invoice_lines.groupBy("customer_trx_id").agg(F.sum("quantity_invoiced").alias("quantity"))
    invoiced = complete.join(by_invoice, "customer_trx_id").groupBy("order_text").agg(F.sum("quantity").alias("invoiced_quantity"))

    headers = src.order_headers.select("header_id", "order_number", "cust_po_number", "orig_sys_document_ref", F.col("order_number").cast("string").alias("order_text"))
    linked = keyed_join(headers, handed_off, {"cust_po_number": REF, "orig_sys_document_ref": "subs_order_number_from"})
    joined = linked.join(ordered, "header_id", "left").join(invoiced, "order_text", "left")
    amounts = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("handed_off_quantity", "ordered_quantity", "invoiced_quantity")]
    return joined.select("header_id", "order_number", *amounts)


def resent_order_changes(filewheel: DataFrame) -> DataFrame:
    """Each reference's intake files, each compared item by item with the one before it.

    Files of a reference follow each other by their first creation time (files without one
    come first), then by name. All files are ranked together across tasks, so a reference
    with very many files needs no task of its own. Every file's items are then counted
    twice, as its own and as what the next file had before it.
    """
    intake = key_not_null(latest_interface_versions(filewheel)).filter(is_ssp(F.col("program")))
    item = F.coalesce("manufacturers_article_code", "buyers_article_code").alias("item")
    items = intake.groupBy(*KEY, item).agg(F.sum(F.coalesce("requested_quantity", F.lit(0.0))).alias("amount"), F.min("creation_date").alias("created"))

    files = items.groupBy(*KEY).agg(F.min("created").alias("created"))
    placed = with_position(files, [F.col(REF), F.col("created").asc_nulls_first(), F.col(FILE)]).drop("created")
    before = placed.select(F.col(REF).alias("__ref"), F.col(FILE).alias("previous_file"), (F.col("position") + 1).alias("__next"))
    pairs = keyed_join(placed, before, {REF: "__ref", "position": "__next"}).select(*KEY, "previous_file")

    own = items.select(*KEY, "item", "amount").join(pairs, KEY).select(*KEY, "previous_file", "item", F.col("amount").alias("now"), F.lit(None).cast("double").alias("was"))
    theirs = items.select(F.col(REF).alias("__ref"), F.col(FILE).alias("__file"), "item", "amount")
    theirs = keyed_join(pairs, theirs, {REF: "__ref", "previous_file": "__file"}).select(*KEY, "previous_file", "item", F.lit(None).cast("double").alias("now"), F.col("amount").alias("was"))
    both = own.unionAll(theirs).groupBy(*KEY, "previous_file", "item").agg(F.max("now").alias("now"), F.max("was").alias("was"))
    change = (
        F.when(F.col("was").isNull(), "added")
        .when(F.col("now").isNull(), "removed")
        .when(F.abs(F.col("now") - F.col("was")) < SAME_QUANTITY, "same")
        .otherwise("changed")
    )
    return both.select(*KEY, "item", "previous_file", F.coalesce("was", F.lit(0.0)).alias("previous_quantity"), F.coalesce("now", F.lit(0.0)).alias("quantity"), change.alias("change"))
