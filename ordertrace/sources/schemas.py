"""Declared schemas of the seven input tables.

The interface database holds ``filewheel`` (intake and routing rows) and
``internal`` (validation and hand-off rows); the order database holds sales
orders and invoices; ``senders`` maps sender ids to customer names.  Every
column is nullable and timestamps are ``TIMESTAMP_NTZ`` values holding UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["customer_order_reference_nbr", "file_name"]
REF, FILE = KEY

FILEWHEEL = T.StructType(
    [
        T.StructField("gvi_interface_line_id", T.LongType()),
        T.StructField("customer_order_reference_nbr", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("program", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("process_flag", T.StringType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("manufacturers_article_code", T.StringType()),
        T.StructField("buyers_article_code", T.StringType()),
        T.StructField("requested_quantity", T.DoubleType()),
        T.StructField("consignee_code", T.StringType()),
        T.StructField("consignee_reference", T.StringType()),
        T.StructField("mark", T.StringType()),
        T.StructField("ssp_invoice_type", T.StringType()),
        T.StructField("interchange_sender", T.StringType()),
        T.StructField("creation_date", T.TimestampNTZType()),
        T.StructField("last_update_date", T.TimestampNTZType()),
    ]
)

INTERNAL = T.StructType(
    [
        T.StructField("gvi_internal_line_id", T.LongType()),
        T.StructField("gvi_fw_interface_line_id", T.LongType()),
        T.StructField("customer_order_reference_nbr", T.StringType()),
        T.StructField("program", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("process_flag", T.StringType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("item_code", T.StringType()),
        T.StructField("requested_quantity", T.DoubleType()),
        T.StructField("subs_order_number_from", T.StringType()),
        T.StructField("creation_date", T.TimestampNTZType()),
        T.StructField("last_update_date", T.TimestampNTZType()),
    ]
)

ORDER_HEADERS = T.StructType(
    [
        T.StructField("header_id", T.LongType()),
        T.StructField("cust_po_number", T.StringType()),
        T.StructField("orig_sys_document_ref", T.StringType()),
        T.StructField("order_number", T.LongType()),
        T.StructField("flow_status_code", T.StringType()),
        T.StructField("attribute13", T.StringType()),
        T.StructField("creation_date", T.TimestampNTZType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("header_id", T.LongType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("ordered_item", T.StringType()),
        T.StructField("ordered_quantity", T.DoubleType()),
        T.StructField("flow_status_code", T.StringType()),
        T.StructField("creation_date", T.TimestampNTZType()),
        T.StructField("last_update_date", T.TimestampNTZType()),
    ]
)

INVOICE_HEADERS = T.StructType(
    [
        T.StructField("customer_trx_id", T.LongType()),
        T.StructField("trx_number", T.StringType()),
        T.StructField("complete_flag", T.StringType()),
        T.StructField("interface_header_attribute1", T.StringType()),
        T.StructField("creation_date", T.TimestampNTZType()),
    ]
)

INVOICE_LINES = T.StructType(
    [
        T.StructField("customer_trx_line_id", T.LongType()),
        T.StructField("customer_trx_id", T.LongType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("quantity_invoiced", T.DoubleType()),
        T.StructField("creation_date", T.TimestampNTZType()),
    ]
)

SENDERS = T.StructType(
    [
        T.StructField("interchange_sender", T.StringType()),
        T.StructField("customer_name", T.StringType()),
    ]
)

# How operations closed an order; open orders have no row, reopened ones several.
ORDER_OUTCOMES = T.StructType(
    [
        T.StructField("outcome_id", T.LongType()),
        T.StructField("customer_order_reference_nbr", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("closed_at", T.TimestampNTZType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "filewheel": FILEWHEEL,
    "internal": INTERNAL,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "invoice_headers": INVOICE_HEADERS,
    "invoice_lines": INVOICE_LINES,
    "senders": SENDERS,
}

# Which source database each table lives in.
DATABASE_OF = {
    "filewheel": "interface",
    "internal": "interface",
    "order_headers": "orders",
    "order_lines": "orders",
    "invoice_headers": "orders",
    "invoice_lines": "orders",
    "senders": "directory",
}
