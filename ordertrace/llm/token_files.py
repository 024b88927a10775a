"""Token-id files: frequent ids take one byte, and numpy decodes whole blocks at once.

A folder of token files holds

* ``blocks``: Parquet rows, each a block of consecutive documents: their ids, token
  counts, the tokens before the block in its shard, the control bytes and the data bytes;
* ``ranks``: the vocabulary ids by falling frequency in the whole corpus.

Every token id is replaced by its frequency rank and written in one to four bytes, least
significant first. Its length stands apart, in two bits of a control byte, four tokens to
a byte, so a reader looks all lengths up in a table of 256 rows and adds them up to find
every token without a loop. Shards are numbered by ascending doc_id, and documents ascend
within a shard. Spark writes the files, so a lost executor costs only its own tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertrace.llm.common import parts, slices, stored, texts_of
from ordertrace.llm.tokens import text_encoder
from ordertrace.session import work_folder

BLOCK_TOKENS = 1 << 20
BLOCKS = "shard int, start long, doc_ids array<bigint>, counts array<bigint>, control binary, data binary"
#: Bytes of each of the four tokens that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_block(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of ranks below 2**32."""
    ranks = ranks.astype("<u4")
    code = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    quads = np.zeros(-(-len(code) // 4) * 4, np.uint8)
    quads[: len(code)] = code
    control = quads.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    used = np.arange(4) <= code[:, None]
    return control.sum(1, dtype=np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_block(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that encode_block was given."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    first = np.cumsum(length) - length
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = raw[first].astype("<u4")
    for k in (1, 2, 3):
        longer = np.flatnonzero(length > k)
        ranks[longer] |= raw[first[longer] + k].astype("<u4") << np.uint32(8 * k)
    return ranks


def _encoded(bounds: list[int], tokenizer: str, end_id: int):
    """Tokenizes texts; bounds are the first doc_ids of all shards but the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, edges = text_encoder(tokenizer), np.array(bounds, np.int64)
        for batch in slices(batches, "text"):
            ids, cuts = encoder.encode_all(batch.column("text"), end_id)
            doc_ids = pc.fill_null(batch.column("doc_id"), np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.searchsorted(edges, doc_ids, "right").astype(np.int32)), batch.column("doc_id"), pa.array([zlib.compress(narrow(ids[a:b]), 1) for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["shard", "doc_id", "ids"],
            )

    return run


def narrow(ids: np.ndarray) -> bytes:
    """The four bytes of all ids, plane by plane: the upper ones hardly take room once compressed."""
    return ids.view(np.uint8).reshape(-1, 4).T.tobytes()


def widen(planes: bytes) -> np.ndarray:
    return np.frombuffer(np.frombuffer(planes, np.uint8).reshape(4, -1).T.tobytes(), "<u4")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each id occurs in this task's documents."""
    total = np.zeros(0, np.int64)
    for batch in slices(batches, "ids"):
        more = np.bincount(np.concatenate([widen(zlib.decompress(ids)) for ids in batch.column("ids").to_pylist()]), minlength=len(total))
        more[: len(total)] += total
        total = more
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])


def _blocks(rank_of: np.ndarray):
    """Blocks of one shard's documents, which arrive in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, shard, docs, texts, size = 0, None, [], [], 0

        def block() -> pa.RecordBatch:
            control, data = encode_block(rank_of[np.concatenate(texts)])
            row = {"shard": shard, "start": start, "doc_ids": docs, "counts": [len(x) for x in texts], "control": control, "data": data}
            return pa.RecordBatch.from_pylist([row], SCHEMA)

        for batch in batches:
            for s, doc_id, ids in zip(*(batch.column(c).to_pylist() for c in ("shard", "doc_id", "ids"))):
                if docs and (size >= BLOCK_TOKENS or s != shard):
                    yield block()
                    start, docs, texts, size = start + size if s == shard else 0, [], [], 0
                shard = s
                docs.append(doc_id)
                texts.append(widen(zlib.decompress(ids)))
                size += len(texts[-1])
        if docs:
            yield block()

    return run


SCHEMA = pa.schema(
    [("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())]
)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 0, folder: str | None = None) -> str:
    """Encode every text, append end_id to each, and write them in ascending doc_id order.

    A null text counts as empty; a null doc_id comes first; repeated rows are all kept, in
    any order among themselves; an empty table gives a folder without blocks. Returns the
    folder, which must be new.
    """
    spark = docs.sparkSession
    folder = folder or work_folder(spark, "token-files")
    cuts = [k / parts(spark) for k in range(1, parts(spark))]
    bounds = docs.agg(F.percentile_approx("doc_id", cuts, 20 * len(cuts) + 1000)).first()[0] if cuts else None
    ids = stored(texts_of(docs).mapInArrow(_encoded(sorted(set(bounds or ())), tokenizer, end_id), "shard int, doc_id long, ids binary"), "token-ids")

    counts = ids.select("ids").mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranked = counts.orderBy(F.desc("n"), "id").collect()  # one row for each id of the vocabulary
    spark.createDataFrame([(k, r["id"], r["n"]) for k, r in enumerate(ranked)], "rank long, id long, n long").coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(max((r["id"] for r in ranked), default=0) + 1, "<u4")
    rank_of[[r["id"] for r in ranked]] = np.arange(len(ranked))

    shards = ids.repartitionById(parts(spark), F.col("shard")).sortWithinPartitions("shard", "doc_id")
    shards.mapInArrow(_blocks(rank_of), BLOCKS).write.option("compression", "zstd").parquet(f"{folder}/blocks")
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's ids as little-endian 32-bit bytes, and how many ids stand before it.

    Returns doc_id, start, n_tokens, ids.
    """
    id_of = np.array([r["id"] for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()], "<u4")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = np.array(row["counts"])
                ids = id_of[decode_block(row["control"], row["data"], int(n.sum()))].tobytes()
                first = np.cumsum(n) - n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(n), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(first + row["start"]), pa.array(n), pa.array([ids[4 * a : 4 * (a + k)] for a, k in zip(first.tolist(), n.tolist())], pa.binary())],
                    ["shard", "doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    docs = blocks.mapInArrow(decoded, "shard int, doc_id long, start long, n_tokens long, ids binary")
    totals = blocks.groupBy("shard").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    # One row for each shard.
    before = totals.select("shard", F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return docs.join(F.broadcast(before), "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
