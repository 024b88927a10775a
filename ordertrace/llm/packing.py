"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only lengths matter for packing, and there are at most `capacity` different ones. So Spark
counts the pieces of each length, the plan is made on that small table of counts, and each
piece finds its place from its length and its number among the pieces of that length.

The plan matches large items first. A sequence holds at most two pieces above a third of
the capacity, so the longest goes with the longest that still fits beside it, and so on
down. Smaller pieces then go, longest first, where they leave the smallest gap.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrace.llm.common import parts, slices, stored, texts_of
from ordertrace.llm.tokens import text_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Place(NamedTuple):
    """Pieces of one length, from number `rank` on, go to sequences from `sequence` on, at `offset`."""

    length: int
    rank: int
    sequence: int
    offset: int


def plan_places(counts: dict[int, int], capacity: int) -> list[Place]:
    """Where the pieces of each length go. counts: pieces by length, 1 to capacity."""
    left = {n: c for n, c in counts.items() if c > 0}
    used = dict.fromkeys(left, 0)
    places: list[Place] = []
    gaps: list[tuple[int, int, int]] = []  # gap, first sequence, number of sequences; in order
    sequences = 0

    def put(length: int, many: int, sequence: int, offset: int) -> None:
        places.append(Place(length, used[length], sequence, offset))
        used[length] += many
        left[length] -= many

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        k = bisect_left(large, capacity - a + 1) - 1
        b = large[k] if k >= 0 else None
        many = left[a] if b is None else left[a] // 2 if a == b else min(left[a], left[b])
        if b == a and not many:  # one is left, and the next shorter length goes with it
            b = large[k - 1] if k else None
            many = 1
        put(a, many, sequences, 0)
        if b is not None:
            put(b, many, sequences, a)
        if capacity > a + (b or 0):
            insort(gaps, (capacity - a - (b or 0), sequences, many))
        sequences += many
        large = [n for n in large if left[n]]

    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            k = bisect_left(gaps, (n,))
            gap, sequence, many = gaps.pop(k) if k < len(gaps) else (capacity, sequences, -(-left[n] // (capacity // n)))
            sequences = max(sequences, sequence + many)
            fit = min(many, left[n])
            put(n, fit, sequence, capacity - gap)
            if gap > n:
                insort(gaps, (gap - n, sequence, fit))
            if many > fit:
                insort(gaps, (gap, sequence + fit, many - fit))
    return places


def _cut(tokenizer: str, capacity: int, end_id: int):
    """Each document's pieces; only the first may be shorter when a document is cut."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in slices(batches, "text"):
            rows = []
            whole, cuts = encoder.encode_all(batch.column("text"), end_id)
            for doc_id, first, last in zip(batch.column("doc_id").to_pylist(), cuts.tolist(), cuts[1:].tolist()):
                ids, n = whole[first:last], last - first
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def _placed(places: list[Place]):
    """Turns a piece's length and rank into its sequence and offset."""
    places = sorted(places)
    first = np.array([(p.length << 44) + p.rank for p in places], np.int64)
    rank, sequence, offset = (np.array([p[k] for p in places], np.int64) for k in (1, 2, 3))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("rank").to_numpy(zero_copy_only=False)
            at = np.searchsorted(first, (batch.column("length").to_numpy() << 44) + own, "right") - 1
            keep = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(sequence[at] + own - rank[at]), pa.array(offset[at])], [*keep, "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents' token ids, each followed by end_id, into sequences of `capacity`.

    Documents longer than a sequence are cut into full pieces after a first, shorter one;
    others stay whole. A null text counts as empty and still has its end id; repeated rows
    are packed each; an empty table gives no rows. Returns a row for each piece: doc_id,
    piece, start and length within the document's ids, ids_crc32 of its little-endian
    32-bit ids, sequence_id and offset. Pieces fill each sequence from 0 without gaps.
    """
    spark = docs.sparkSession
    pieces = stored(texts_of(docs).mapInArrow(_cut(tokenizer, capacity, end_id), PIECES), "pieces")
    # A frequent length is numbered in as many groups as there are parts.
    group = ["length", "salt"]
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts(spark))))
    counts = salted.groupBy(*group).count()
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most `capacity` rows
    before = counts.select(*group, (F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")).alias("before"))
    order = Window.partitionBy(*group).orderBy("doc_id", "piece", "ids_crc32")
    ranked = salted.withColumn("nth", F.row_number().over(order) - 1).join(before, group).withColumn("rank", F.col("nth") + F.col("before"))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(_placed(plan_places(by_length, capacity)), f"{PIECES}, sequence_id long, offset long")
