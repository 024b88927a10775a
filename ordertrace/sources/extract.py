"""Extracting the source tables into typed copies for repeated bulk use.

The interface tables live in one database and the sales-order and invoice
tables in another; the sender directory may come from either or from a file.
Each database is configured separately; a table whose database has no
settings fails the job rather than being skipped.

JDBC reads are split into ranges of a numeric id column, between its least and
greatest value, so many tasks read a large table in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordertrace.sources.loader import conform, read_table
from ordertrace.sources.schemas import DATABASE_OF, TABLES

# Numeric column used to split a JDBC read of each table into ranges.
PARTITION_COLUMN = {
    "filewheel": "gvi_interface_line_id",
    "internal": "gvi_internal_line_id",
    "order_headers": "header_id",
    "order_lines": "line_id",
    "invoice_headers": "customer_trx_id",
    "invoice_lines": "customer_trx_line_id",
}


class MissingSourceSettings(ValueError):
    pass


def _jdbc_schema(name: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in TABLES[name].fields)


def jdbc_connection(name: str, conf: Mapping[str, str]) -> dict[str, str]:
    """Reader options that name a table and how to reach it."""
    given = {option: conf[option] for option in ("url", "user", "password", "driver") if option in conf}
    return {**given, "dbtable": f"{conf.get('table_prefix', '')}{name}", "fetchsize": conf.get("fetchsize", "10000")}


def jdbc_ranges(name: str, conf: Mapping[str, str], id_range: Callable[[str], tuple | None]) -> dict[str, str]:
    """Reader options that split a table by its id column; none for tables without one, or without rows.

    id_range(column) gives the column's least and greatest value; it is asked only if the
    settings don't name them. Rows outside the range, and those without an id, are read too.
    """
    column = PARTITION_COLUMN.get(name)
    if column is None:
        return {}
    bounds = conf.get(f"{name}.lower"), conf.get(f"{name}.upper")
    if None in bounds:
        bounds = id_range(column) or (None, None)
    if None in bounds:
        return {}
    lower, upper = bounds
    return {"partitionColumn": column, "lowerBound": str(lower), "upperBound": str(upper), "numPartitions": conf.get("num_partitions", "64")}


def _id_range(spark: SparkSession, connection: Mapping[str, str], column: str) -> tuple | None:
    """One row from the database, which an index on the column answers at once."""
    reach = {k: v for k, v in connection.items() if k != "dbtable"}
    query = f"SELECT MIN({column}) AS least, MAX({column}) AS greatest FROM {connection['dbtable']}"
    row = spark.read.format("jdbc").options(**reach, query=query).load().first()
    return None if row is None else tuple(row)


def read_source_table(spark: SparkSession, name: str, settings: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Read one table with its declared schema from its database's settings.

    Settings per database: ``{"format": "parquet" | "jdbc" | ..., "path": ...}``
    for files, or ``{"format": "jdbc", "url": ..., "table_prefix": ...,
    "user": ..., "password": ..., "num_partitions": ...}`` for a database. The id
    range to split is asked of the database, unless ``"<table>.lower"`` and
    ``"<table>.upper"`` give it.
    """
    db = DATABASE_OF[name]
    conf = settings.get(db)
    if not conf:
        raise MissingSourceSettings(f"no settings for the {db} database (table {name})")
    fmt = conf.get("format", "parquet")
    if fmt != "jdbc":
        if "path" not in conf:
            raise MissingSourceSettings(f"{db} settings need a path")
        return read_table(spark, conf["path"], name, fmt)
    if "url" not in conf:
        raise MissingSourceSettings(f"{db} settings need a JDBC url")
    connection = jdbc_connection(name, conf)
    ranges = jdbc_ranges(name, conf, lambda column: _id_range(spark, connection, column))
    df = spark.read.format("jdbc").options(**connection, **ranges, customSchema=_jdbc_schema(name)).load()
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[name].fields])


def source_extract(
    spark: SparkSession, settings: Mapping[str, Mapping[str, str]], out_path: str, fmt: str = "parquet"
) -> DataFrame:
    """Read every table with its declared types and write a conformed typed copy of each.

    Returns one row per table with the rows read and the rows written (read
    back from the copy).  Nothing is dropped, merged or de-duplicated.
    """
    # Fail before any work when a database is not configured.
    for name in TABLES:
        if not settings.get(DATABASE_OF[name]):
            raise MissingSourceSettings(f"no settings for the {DATABASE_OF[name]} database (table {name})")
    counts = []
    for name in TABLES:
        source = read_source_table(spark, name, settings)
        # Counted while they are copied, so the database is read once.
        read = Observation()
        target = f"{out_path.rstrip('/')}/{name}.{fmt}"
        conform(source.observe(read, F.count(F.lit(1)).alias("rows"))).write.mode("overwrite").format(fmt).save(target)
        rows_read = read.get["rows"]
        rows_written = read_table(spark, out_path, name, fmt).count()
        counts.append((name, rows_read, rows_written))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_written bigint")
