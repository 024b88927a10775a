"""Linking rows of every stage to their orders.

The interface database links an internal row to an order only through the
routed filewheel row it came from (``gvi_fw_interface_line_id`` plus the
reference); sales orders link through the hand-off document reference and the
purchase-order number; invoices through the sales-order number as text.

Each link table is de-duplicated on its join columns before it is joined, so a
join never multiplies rows where an ``EXISTS`` would not, and the order key is
carried through every DISTINCT so that one sales order reachable from two
files belongs to both orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrace.functions.text import program_from_attribute
from ordertrace.operators.joins import keyed_join
from ordertrace.operators.orders import is_ssp, key_not_null
from ordertrace.sources.loader import Sources
from ordertrace.sources.schemas import FILE, INTERNAL, KEY, REF

STEP_SSP = "gvi_filewheel_ssp"
STEP_ROUTED = "gvi_filewheel_normal"
STEP_INBOUND = "gvi_internal_inbound"
STEP_OUTBOUND = "gvi_internal_outbound"
STEP_SPLIT = "order_split"
STEP_SALES_ORDER = "gom_order_status"
STEP_INVOICE = "gom_invoice_status"


def orders(src: Sources) -> DataFrame:
    """Distinct order keys with both parts present."""
    return key_not_null(src.filewheel.select(*KEY)).distinct()


def filewheel_stages(src: Sources) -> DataFrame:
    """Intake rows (program exactly SSP) and routed rows (any other non-NULL program).

    Rows with a NULL program feed no step.  The comparison is case-sensitive.
    """
    fw = src.filewheel.filter(F.col("program").isNotNull())
    step = F.when(F.col("program") == "SSP", F.lit(STEP_SSP)).otherwise(F.lit(STEP_ROUTED))
    return fw.select(
        *KEY,
        "gvi_interface_line_id",
        "program",
        "process_flag",
        "error_code",
        "creation_date",
        "last_update_date",
        step.alias("step_key"),
    )


def routed_links(src: Sources) -> DataFrame:
    """Distinct (order, ref, routed line id) of non-SSP rows: the correlation target.

    Dealt by reference and line id, as the rows that they are joined to, so they are shuffled once.
    """
    fw = key_not_null(src.filewheel).filter(F.col("program").isNotNull() & ~is_ssp(F.col("program")))
    links = fw.select(*KEY, F.col("gvi_interface_line_id").alias("gvi_fw_interface_line_id"))
    return links.repartition(REF, "gvi_fw_interface_line_id").distinct()


def correlate_internal(src: Sources) -> DataFrame:
    """Internal rows with the order(s) they belong to.

    An internal row belongs to an order when it has the order's ref and points
    at a routed (non-SSP) filewheel row of that order.  Equi join on
    (ref, line id) against the de-duplicated link set: repeated filewheel rows
    never multiply the output, repeated internal rows each stay.
    """
    links = routed_links(src).select(
        F.col(REF).alias("__ref"), F.col(FILE).alias("__file"), F.col("gvi_fw_interface_line_id").alias("__line")
    )
    joined = keyed_join(src.internal, links, {REF: "__ref", "gvi_fw_interface_line_id": "__line"})
    return joined.select(
        F.col(REF), F.col("__file").alias(FILE), *[F.col(f.name) for f in INTERNAL.fields if f.name != REF]
    )


def internal_stages(src: Sources, correlated: DataFrame | None = None) -> DataFrame:
    """Correlated internal rows tagged inbound (NULL direction) or outbound ('OUTBOUND').

    Any other direction ('INBOUND', 'outbound', ...) feeds no step.
    """
    corr = correlate_internal(src) if correlated is None else correlated
    direction = F.col("direction")
    step = F.when(direction.isNull(), F.lit(STEP_INBOUND)).when(direction == "OUTBOUND", F.lit(STEP_OUTBOUND))
    tagged = corr.select("*", step.alias("step_key")).filter(F.col("step_key").isNotNull())
    return tagged.select(
        *KEY,
        "gvi_internal_line_id",
        "program",
        "direction",
        "process_flag",
        "error_code",
        "subs_order_number_from",
        "creation_date",
        "last_update_date",
        "step_key",
    )


def split_programs(programs: DataFrame) -> DataFrame:
    """(order, program, branch_index) for every branch of a split order."""
    split = programs.filter(F.col("program_count") >= 2)
    return split.select(*KEY, F.posexplode("programs").alias("branch_index", "program")).select(
        *KEY, "program", F.col("branch_index").cast("long").alias("branch_index")
    )


def link_sales_orders(src: Sources, correlated: DataFrame | None = None) -> DataFrame:
    """Sales-order headers each order was handed off to.

    Distinct (order, document reference) of its OUTBOUND rows, whatever their
    flag, joined to headers on purchase-order number = ref and document
    reference, both exact.
    """
    corr = correlate_internal(src) if correlated is None else correlated
    handoffs = (
        corr.filter((F.col("direction") == "OUTBOUND") & F.col("subs_order_number_from").isNotNull())
        .select(*KEY, "subs_order_number_from")
        .distinct()
    )
    headers = src.order_headers
    joined = keyed_join(handoffs, headers, {REF: "cust_po_number", "subs_order_number_from": "orig_sys_document_ref"})
    return joined.select(F.col(REF), F.col(FILE), *[F.col(c) for c in headers.columns])


def _linked_with_lines(src: Sources, linked: DataFrame | None) -> DataFrame:
    linked = link_sales_orders(src) if linked is None else linked
    lines = src.order_lines
    h = linked.select(
        *KEY,
        "header_id",
        "order_number",
        F.col("flow_status_code").alias("header_status"),
        "attribute13",
        F.col("creation_date").alias("header_creation_date"),
    )
    ln = lines.select(
        "header_id",
        F.col("line_number").alias("line_line_number"),
        "ordered_item",
        "ordered_quantity",
        F.col("flow_status_code").alias("line_status"),
        F.col("creation_date").alias("line_creation_date"),
        F.col("last_update_date").alias("line_last_update_date"),
    )
    return h.join(ln, "header_id", "inner")


def sales_order_facts(src: Sources, linked: DataFrame | None = None) -> DataFrame:
    """Distinct (order, header time, line time, header status, attribute, order number).

    Lines of one header created at the same instant collapse into one fact;
    a header without lines yields nothing.
    """
    joined = _linked_with_lines(src, linked)
    return joined.select(
        *KEY,
        "header_creation_date",
        "line_creation_date",
        F.col("header_status").alias("flow_status_code"),
        "attribute13",
        "order_number",
    ).distinct()


def sales_order_lines(src: Sources, linked: DataFrame | None = None) -> DataFrame:
    """Distinct sales-order lines reached by each order, with the header attribute."""
    joined = _linked_with_lines(src, linked)
    return joined.select(
        *KEY,
        F.col("line_line_number").alias("line_number"),
        "ordered_item",
        "ordered_quantity",
        F.col("line_status").alias("flow_status_code"),
        F.col("line_last_update_date").alias("last_update_date"),
        "attribute13",
    ).distinct()


def attribute_programs(facts: DataFrame) -> DataFrame:
    """Sales-order facts with the program named in their attribute."""
    return facts.withColumn("program", program_from_attribute(F.col("attribute13")))


def invoice_facts(src: Sources, facts: DataFrame | None = None) -> DataFrame:
    """Distinct invoice facts per order, linked by the order's sales-order numbers as text.

    The headers join their lines; an invoice without lines yields nothing. Each side of a join
    is made distinct where it is joined. A fact holds all columns of the three sides, so the facts
    are distinct too, without being compared as a whole.
    """
    facts = sales_order_facts(src) if facts is None else facts
    numbers = facts.filter(F.col("order_number").isNotNull()).select(
        *KEY, F.col("order_number").cast("string").alias("__order_text")
    ).distinct()
    headers = src.invoice_headers.select(
        "customer_trx_id",
        "trx_number",
        "complete_flag",
        "interface_header_attribute1",
        F.col("creation_date").alias("invoice_creation_date"),
    )
    linked = keyed_join(numbers, headers, {"__order_text": "interface_header_attribute1"}).drop("__order_text")
    lines = src.invoice_lines.select("customer_trx_id", F.col("creation_date").alias("line_creation_date"))
    once = lambda rows: rows.repartition("customer_trx_id").distinct()
    with_lines = once(linked).join(once(lines), "customer_trx_id", "inner")
    return with_lines.select(
        *KEY,
        "invoice_creation_date",
        "line_creation_date",
        "customer_trx_id",
        "trx_number",
        "complete_flag",
        "interface_header_attribute1",
    )
