"""Reading the input tables with their declared types, and conforming them.

Conforming is one projection per table: every exactly-empty string becomes
NULL (the order database stores ``''`` as NULL, and the order-flow logic skips
empty strings everywhere) and NaN doubles become NULL.  Nothing is trimmed or
re-cased.  It is a narrow ``select`` that Catalyst fuses into the Parquet scan,
so downstream filters and column pruning still reach the files.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertrace.sources.schemas import TABLES


def conform_column(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return F.nullif(c, F.lit("")).alias(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.nanvl(c, F.lit(None).cast(dtype)).alias(name)
    return c.alias(name)


def conform_sql(name: str, dtype: T.DataType) -> str:
    """The same rule as :func:`conform_column`, as a SQL expression."""
    q = f"`{name}`"
    if isinstance(dtype, T.StringType):
        return f"nullif({q}, '') AS {q}"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"nanvl({q}, CAST(NULL AS {dtype.simpleString()})) AS {q}"
    return q


def conform(df: DataFrame) -> DataFrame:
    """Blank strings and NaN doubles to NULL; all else unchanged, row for row."""
    return df.selectExpr(*[conform_sql(f.name, f.dataType) for f in df.schema.fields])


@dataclass(frozen=True)
class Sources:
    """The seven inputs of the order-flow jobs, already conformed."""

    filewheel: DataFrame
    internal: DataFrame
    order_headers: DataFrame
    order_lines: DataFrame
    invoice_headers: DataFrame
    invoice_lines: DataFrame
    senders: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def map(self, fn) -> "Sources":
        return Sources(**{f.name: fn(f.name, getattr(self, f.name)) for f in fields(self)})


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``{path}/{name}.{fmt}`` with the table's declared schema."""
    return spark.read.schema(TABLES[name]).format(fmt).load(f"{path.rstrip('/')}/{name}.{fmt}")


def load_sources(spark: SparkSession, path: str, fmt: str = "parquet", raw: bool = False) -> Sources:
    """Load all seven tables from a folder holding one ``<table>.<fmt>`` each.

    With ``raw=False`` (the default) the tables are conformed.
    """
    tables = {}
    for name in TABLES:
        df = read_table(spark, path, name, fmt)
        tables[name] = df if raw else conform(df)
    return Sources(**tables)
