"""Split every source table into rows an order's journey can use and rows set aside, with the reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertrace.operators import correlate as C
from ordertrace.operators.joins import keyed_join
from ordertrace.sources.loader import Sources
from ordertrace.sources.schemas import FILE, REF, TABLES

USABLE = "usable"
AUDITED = ["filewheel", "internal", "order_headers", "order_lines", "invoice_headers", "invoice_lines"]


def audit_folder(path: str, table: str) -> str:
    """Where a table's rows are written, in one folder for each verdict."""
    return f"{path.rstrip('/')}/{table}.parquet"


def read_audited(src: Sources, path: str, table: str) -> DataFrame:
    """All rows of a table with their verdict; verdict = 'usable' reads only the files of usable rows."""
    schema = T.StructType([*TABLES[table].fields, T.StructField("verdict", T.StringType())])
    return src.filewheel.sparkSession.read.schema(schema).parquet(audit_folder(path, table))


def usable_sources(src: Sources, path: str) -> Sources:
    """The audited tables' usable rows, as sources for any job."""
    usable = lambda name, df: read_audited(src, path, name).filter(F.col("verdict") == USABLE).drop("verdict") if name in AUDITED else df
    return src.map(usable)


def _marked(rows: DataFrame, keys: DataFrame, on: dict[str, str], mark: str) -> DataFrame:
    """rows with ``mark``: what the matching row of ``keys`` says, NULL without one. keys: one row per key."""
    names = {c: f"__{mark}_{c}" for c in keys.columns if c != mark}
    renamed = keys.withColumnsRenamed(names)
    return keyed_join(rows, renamed, {left: names[right] for left, right in on.items()}, "left").drop(*names.values())


def source_row_audit(src: Sources, path: str) -> DataFrame:
    """Write each table's rows by verdict under ``path`` and count them.

    The first reason that applies sets a row aside. Lines depend on their header's verdict
    and invoices on their sales order's, so headers are written first and read back. Every
    join is with distinct keys: each row, repeated ones too, is written exactly once.
    """
    yes = F.lit(True)

    def write(table: str, rows: DataFrame, *reasons: tuple[Column, str]) -> DataFrame:
        verdict = F.coalesce(*[F.when(applies, F.lit(reason)) for applies, reason in reasons], F.lit(USABLE))
        columns = [f.name for f in TABLES[table].fields]
        rows.select(*columns, verdict.alias("verdict")).write.mode("overwrite").partitionBy("verdict").parquet(audit_folder(path, table))
        return read_audited(src, path, table)

    def write_lines(table: str, headers: DataFrame, key: str) -> DataFrame:
        known = headers.groupBy(key).agg(F.bool_or(F.col("verdict") == USABLE).alias("header_usable"))
        rows = _marked(src.table(table), known, {key: key}, "header_usable")
        return write(table, rows, (F.col("header_usable").isNull(), "no_header"), (~F.col("header_usable"), "header_set_aside"))

    filewheel = write("filewheel", src.filewheel, (F.col(REF).isNull() | F.col(FILE).isNull(), "no_key"))

    routed = C.routed_links(src).select(REF, "gvi_fw_interface_line_id").distinct().withColumn("routed", yes)
    rows = _marked(src.internal, routed, {REF: REF, "gvi_fw_interface_line_id": "gvi_fw_interface_line_id"}, "routed")
    internal = write("internal", rows, (F.col("routed").isNull(), "no_order"))

    linked = C.link_sales_orders(src).select("header_id").distinct().withColumn("linked", yes)
    lined = src.order_lines.select("header_id").distinct().withColumn("lined", yes)
    rows = _marked(_marked(src.order_headers, linked, {"header_id": "header_id"}, "linked"), lined, {"header_id": "header_id"}, "lined")
    headers = write("order_headers", rows, (F.col("linked").isNull(), "no_order"), (F.col("lined").isNull(), "no_lines"))
    lines = write_lines("order_lines", headers, "header_id")

    sold = headers.filter(F.col("verdict") == USABLE).select(F.col("order_number").cast("string").alias("number")).distinct().withColumn("sold", yes)
    lined = src.invoice_lines.select("customer_trx_id").distinct().withColumn("lined", yes)
    rows = _marked(_marked(src.invoice_headers, sold, {"interface_header_attribute1": "number"}, "sold"), lined, {"customer_trx_id": "customer_trx_id"}, "lined")
    invoices = write("invoice_headers", rows, (F.col("sold").isNull(), "no_sales_order"), (F.col("lined").isNull(), "no_lines"))
    invoice_lines = write_lines("invoice_lines", invoices, "customer_trx_id")

    counts = None
    for name, rows in zip(AUDITED, (filewheel, internal, headers, lines, invoices, invoice_lines)):
        part = rows.groupBy(F.lit(name).alias("table_name"), "verdict").agg(F.count("*").alias("rows"))
        counts = part if counts is None else counts.unionAll(part)
    return counts
