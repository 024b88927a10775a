"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and their beginnings, hashed. Each term has a weight and a
short vector; the dot product of two terms' vectors is the weight of their meeting in one
text, so that an insult aimed at a group can count for more than either word.

Learning has two passes over the labelled rows: Spark counts in how many toxic and other
texts each term occurs, and the machine is fitted on the terms whose share clearly differs
and on common ones, whatever their share: two terms may tell nothing but by their meeting.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ordertrace.llm.common import discard, slices, stored, texts_of
from ordertrace.llm.words import words_of

TERM_BITS = 22
#: Bytes of the word beginnings that count as terms.
BEGINNINGS = (4, 5, 6)


class Machine(NamedTuple):
    """terms: sorted hashed terms; weights: one each; vectors: one row each; bias."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text, as (row, term) pairs in order."""
    words = words_of(texts)
    kinds = [words.hashes, *(words.prefix_hashes(n) + np.uint64(n) for n in BEGINNINGS)]
    pairs = np.unique(np.concatenate([(words.row.astype(np.uint64) << np.uint64(TERM_BITS)) | (h >> np.uint64(64 - TERM_BITS)) for h in kinds]))
    return (pairs >> np.uint64(TERM_BITS)).astype(np.int64), (pairs & np.uint64((1 << TERM_BITS) - 1)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of either label each term occurs, over this task's texts."""
    counts = np.zeros((2, 1 << TERM_BITS), np.int32)
    for batch in slices(batches, "text"):
        row, term = terms_of(batch.column("text"))
        label = batch.column("toxic").to_numpy(zero_copy_only=False).astype(int)[row]
        for k in (0, 1):
            np.add.at(counts[k], term[label == k], 1)
    seen = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c[seen].astype(np.int64)) for c in counts)], ["term", "n0", "n1"])


def _marked(terms: np.ndarray):
    """Each text's chosen terms, as positions in `terms`, packed into bytes that the driver can hold for many texts."""
    width = np.min_scalar_type(len(terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, at = _known(terms, batch.column("text"))
            edges = np.searchsorted(row, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array([at[a:b].astype(width).tobytes() for a, b in zip(edges, edges[1:])], pa.binary())], ["doc_id", "toxic", "terms"])

    return run


def _known(terms: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    row, term = terms_of(texts)
    if not len(terms):
        return row[:0], term[:0]
    at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
    hit = terms[at] == term
    return row[hit], at[hit]


def _raw(machine: Machine, row: np.ndarray, at: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each text, and the sum of its terms' vectors."""
    sums = np.stack([np.bincount(row, v[at], rows) for v in machine.vectors.T], 1)
    squares = np.bincount(row, (machine.vectors[at] ** 2).sum(1), rows)
    return machine.bias + np.bincount(row, machine.weights[at], rows) + ((sums**2).sum(1) - squares) / 2, sums


def fit_machine(terms: np.ndarray, texts: list[bytes], label: np.ndarray, factors: int = 4, passes: int = 12, batch_rows: int = 1024, rate: float = 0.02, decay: float = 2e-3) -> Machine:
    """Fit by gradient descent on the log loss, in batches, with momentum and step sizes of their own (Adam).

    texts: each text's terms, as _marked packs them; only those of one batch are unpacked at a time.
    Small inputs get more passes, so that there are 300 steps at least.
    """
    width = np.min_scalar_type(len(terms))
    rng = np.random.default_rng(20_240_503)
    theta = np.concatenate([np.zeros((len(terms), 1)), rng.normal(0, 0.05, (len(terms), factors))], 1)
    share = np.clip(label.mean(), 1e-4, 1 - 1e-4)
    bias, one, two = float(np.log(share / (1 - share))), np.zeros_like(theta), np.zeros_like(theta)
    order = np.argsort(rng.permutation(len(label)))
    texts, label = [texts[i] for i in order], label[order]
    begins = range(0, len(label), batch_rows)
    unpacked = lambda begin: np.frombuffer(b"".join(texts[begin : begin + batch_rows]), width).astype(np.int64)
    seen = np.maximum(sum(np.bincount(unpacked(begin), minlength=len(terms)) for begin in begins), 1)[:, None] / len(label)
    step = 0
    for _ in range(max(passes, -(-300 // len(begins)))):
        for begin in begins:
            step += 1
            own = label[begin : begin + batch_rows]
            t = unpacked(begin)
            r = np.repeat(np.arange(len(own)), [len(x) // width.itemsize for x in texts[begin : begin + batch_rows]])
            raw, sums = _raw(Machine(terms, theta[:, 0], theta[:, 1:], bias), r, t, len(own))
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - own
            e = error[r]
            grad = np.stack([np.bincount(t, e * x, len(terms)) for x in (np.ones(len(t)), *(sums[r] - theta[t, 1:]).T)], 1) / len(own) + decay * theta * seen
            one, two = 0.9 * one + 0.1 * grad, 0.99 * two + 0.01 * grad**2
            theta = theta - rate * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.99**step)) + 1e-8)
            bias -= rate * float(error.mean())
    return Machine(terms, theta[:, 0], theta[:, 1:], bias)


def learn_toxicity(docs: DataFrame, labels: DataFrame, training: Column, sample_rows: int = 40_000, most_terms: int = 4096, least_z: float = 4.0, common_terms: int = 2048) -> Machine:
    """Fit the machine on up to about `sample_rows` labelled texts, chosen by a hash of their id.

    docs: doc_id, text; labels: doc_id, toxic (1 or 0; other values and null ids are passed
    over). A term is used if its share among toxic texts is `least_z` standard errors above
    or below that among others, and at most `most_terms` are, the clearest first. So are the
    `common_terms` that vary most between texts, chosen without regard to labels; pairs of
    rarer terms, neither of which tells anything alone, are not learned. Repeated rows count
    each time.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & training).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = sample_rows / max(known.count(), 1)
    chosen = known.filter(F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * share))
    rows = texts_of(docs).join(F.broadcast(chosen), "doc_id")  # about sample_rows pairs of numbers
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return Machine(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 1)), 12.0 if n.get(1) else -12.0)
    counts = rows.mapInArrow(_counted, "term long, n0 long, n1 long").groupBy("term").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).filter("n0 + n1 >= 3")
    counts = stored(counts, "term-counts")
    p0, p1, p = (F.col("n0") + 0.5) / (n[0] + 1), (F.col("n1") + 0.5) / (n[1] + 1), (F.col("n0") + F.col("n1") + 1) / (n[0] + n[1] + 2)
    z = F.abs(p1 - p0) / F.sqrt(p * (1 - p) * (1 / n[0] + 1 / n[1]))
    clear = counts.withColumn("z", z).filter(F.col("z") >= least_z).orderBy(F.desc("z"), "term").limit(most_terms)
    texts = F.col("n0") + F.col("n1")
    common = counts.orderBy(F.desc(texts * (n[0] + n[1] - texts)), "term").limit(common_terms)
    terms = np.array(sorted(r["term"] for r in clear.select("term").union(common.select("term")).distinct().collect()), np.int64)
    discard(counts)
    marked = rows.mapInArrow(_marked(terms), "doc_id long, toxic int, terms binary").collect()  # about sample_rows short rows
    marked.sort(key=lambda r: r["doc_id"])
    return fit_machine(terms, [r["terms"] for r in marked], np.array([r["toxic"] for r in marked]))


def _scored(machine: Machine, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, at = _known(machine.terms, batch.column("text"))
            raw, _ = _raw(machine, row, at, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))], [*keep, "score"])

    return run


def score_toxicity(docs: DataFrame, machine: Machine, *keep: str) -> DataFrame:
    """doc_id, the named columns, and score: the probability that a text is toxic, for every row.

    Texts that are null or hold no known term get the share of toxic texts as the bias has it.
    """
    columns = [c for c in dict.fromkeys(("doc_id", *keep)) if c != "score"]
    rows = docs.select(*dict.fromkeys((*columns, "text")))
    return rows.mapInArrow(_scored(machine, columns), StructType([*rows.select(*columns).schema.fields, StructField("score", DoubleType())]))
