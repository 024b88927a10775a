"""Stored tables, incremental refreshes and streaming jobs against their batch results."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from ordertrace.operators import orders as O
from ordertrace.sources.extract import MissingSourceSettings, source_extract
from ordertrace.sources.loader import Sources, read_table
from ordertrace.sources.schemas import TABLES


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def as_of_fraction(src: Sources, fraction: float) -> dt.datetime:
    row = src.filewheel.agg(F.min("creation_date").alias("lo"), F.max("last_update_date").alias("hi")).collect()[0]
    return row["lo"] + (row["hi"] - row["lo"]) * fraction


def write_stream_files(spark, folder: str, name: str, target: str, files: int) -> list[str]:
    """Split a table into ``files`` Parquet files in stored row order; return their folders."""
    df = read_table(spark, folder, name).withColumn("__i", F.monotonically_increasing_id())
    parts = []
    bounds = df.agg(F.min("__i"), F.max("__i")).collect()[0]
    lo, hi = bounds[0], bounds[1] + 1
    step = max(1, (hi - lo + files - 1) // files)
    for k in range(files):
        part = f"{target}/part{k}"
        df.filter((F.col("__i") >= lo + k * step) & (F.col("__i") < lo + (k + 1) * step)).drop("__i").coalesce(
            1
        ).write.parquet(part)
        parts.append(part)
    return parts


def stream_of(spark, landing: str, name: str) -> DataFrame:
    return spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", 1).parquet(landing)


def copy_into(spark, part: str, landing: str, name: str) -> None:
    spark.read.schema(TABLES[name]).parquet(part).write.mode("append").parquet(landing)


def test_source_extract_copies_every_row(spark, folder, tmp_path):
    settings = {db: {"format": "parquet", "path": folder} for db in ("interface", "orders", "directory")}
    counts = {r["table_name"]: r for r in source_extract(spark, settings, str(tmp_path / "copy")).collect()}
    assert set(counts) == set(TABLES)
    for name, row in counts.items():
        assert row["rows_read"] == row["rows_written"] == read_table(spark, folder, name).count()
    with pytest.raises(MissingSourceSettings):
        source_extract(spark, {"interface": {"format": "parquet", "path": folder}}, str(tmp_path / "x"))
