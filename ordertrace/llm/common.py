"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrace.session import work_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts_of(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id and text (and further named columns) only, so that other columns can't clash."""
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), *more)


def fold_of(n: int) -> Column:
    """A document's remainder in a split of the corpus into n parts by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


#: Removes a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """df written once to the shared work folder and read back: nothing before it runs again.

    So the shuffle files that led to it are not kept either.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that stored() returned. Nothing made from them may run any more, unless it was stored too."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def matched(rows: DataFrame, table: DataFrame, key: str, heavy: int = 10_000) -> DataFrame:
    """rows joined with the columns of table by key, though few keys may hold most of the rows.

    table has each key once, with its number of rows as weight. Its `heavy` weightiest keys are
    broadcast, so only rows of lighter keys are shuffled. rows is read twice and table more
    often; both should be cheap to read.
    """
    top = table.orderBy(F.desc("weight"), key).limit(heavy)
    rest = table.join(F.broadcast(top.select(key)), key, "left_anti").drop("weight")
    lighter = rows.join(F.broadcast(top.select(key)), key, "left_anti")
    return rows.join(F.broadcast(top.drop("weight")), key).unionAll(lighter.join(rest, key))


def parts(spark: SparkSession) -> int:
    """How many parts to deal rows into; the cluster's setting follows the size of its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The batches' rows in order, in slices of about `most` bytes of a text column (one row at least)."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        lengths = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
        begin = size = 0
        for i, n in enumerate(lengths.tolist()):
            if size and size + n > most:
                yield batch.slice(begin, i - begin)
                begin, size = i, 0
            size += n
        if begin < batch.num_rows:
            yield batch.slice(begin)
