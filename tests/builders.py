"""Small hand-built tables for tests.

Rows are dicts; missing columns are NULL.  Every table goes through the same
conforming step as real inputs, so ``''`` reads as NULL here too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ordertrace.sources.loader import Sources, conform
from ordertrace.sources.schemas import TABLES

DAY = dt.datetime(2024, 1, 1)


def at(hh: int, mm: int = 0) -> dt.datetime:
    return DAY.replace(hour=hh, minute=mm)


def table(spark: SparkSession, name: str, rows: list[dict]):
    schema = TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def sources(spark: SparkSession, **tables: list[dict]) -> Sources:
    return Sources(**{name: conform(table(spark, name, tables.get(name, []))) for name in TABLES})


def fw(id_, program, flag, created, updated, ref="PO-1", file="a.dat", line=1, **extra) -> dict:
    row = {
        "gvi_interface_line_id": id_,
        "customer_order_reference_nbr": ref,
        "file_name": file,
        "program": program,
        "line_number": line,
        "process_flag": flag,
        "creation_date": created,
        "last_update_date": updated,
        "manufacturers_article_code": f"ITEM-{line}",
        "requested_quantity": 1.0,
        "interchange_sender": "SND-0",
    }
    row.update(extra)
    return row


def internal(id_, link, program, direction, flag, created, updated, ref="PO-1", line=1, **extra) -> dict:
    row = {
        "gvi_internal_line_id": id_,
        "gvi_fw_interface_line_id": link,
        "customer_order_reference_nbr": ref,
        "program": program,
        "direction": direction,
        "line_number": line,
        "process_flag": flag,
        "creation_date": created,
        "last_update_date": updated,
        "item_code": f"ITEM-{line}",
        "requested_quantity": 1.0,
    }
    row.update(extra)
    return row


def base_tables() -> dict[str, list[dict]]:
    """One order (PO-1, a.dat) that went all the way: intake, routing (ALPHA),
    validation, hand-off, a closed sales order and a complete invoice."""
    return {
        "filewheel": [
            fw(1, "SSP", "P", at(8), at(8, 10)),
            fw(2, "ALPHA", "P", at(9), at(9, 10)),
        ],
        "internal": [
            internal(101, 2, "ALPHA", None, "P", at(10), at(10, 10)),
            internal(102, 2, "ALPHA", "OUTBOUND", "P", at(11), at(11, 10), subs_order_number_from="DOC-1"),
        ],
        "order_headers": [
            {
                "header_id": 10,
                "cust_po_number": "PO-1",
                "orig_sys_document_ref": "DOC-1",
                "order_number": 5001,
                "flow_status_code": "CLOSED",
                "attribute13": "PROGRAM: alpha;",
                "creation_date": at(12),
            }
        ],
        "order_lines": [
            {
                "line_id": 1000,
                "header_id": 10,
                "line_number": 1,
                "ordered_item": "ITEM-1",
                "ordered_quantity": 1.0,
                "flow_status_code": "CLOSED",
                "creation_date": at(12, 1),
                "last_update_date": at(12, 10),
            }
        ],
        "invoice_headers": [
            {
                "customer_trx_id": 20,
                "trx_number": "INV-1",
                "complete_flag": "Y",
                "interface_header_attribute1": "5001",
                "creation_date": at(13),
            }
        ],
        "invoice_lines": [
            {"customer_trx_line_id": 2000, "customer_trx_id": 20, "line_number": 1, "creation_date": at(13, 1)}
        ],
        "senders": [{"interchange_sender": "SND-0", "customer_name": "North"}],
    }
