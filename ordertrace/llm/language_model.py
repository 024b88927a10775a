"""A Kneser-Ney bigram model of the corpus, for scoring texts by their perplexity.

Spark counts words and word pairs over all training texts. The model lies in the shared
folder as arrays sorted by word hash, cut by the hash's upper bits into parts that grow in
number with the cluster's partitions. Workers map these files into memory, so the workers
of one machine share their pages and load only what their texts touch.

A word's place in the sorted hashes is its id. The probability of word w after v is

    seen(v, w) + rest(v) * unigram(w)

with seen = (count(v, w) - D) / count(v), where the discount D depends on the count (modified
Kneser-Ney), rest(v) what seen leaves over, and unigram(w) from the number of different
words that come before w. A text starts after the end token, and ends with it.
"""

from __future__ import annotations

import os
import tempfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrace.llm.common import parts, slices, stored, texts_of
from ordertrace.llm.words import words_of
from ordertrace.session import work_folder

#: Stands for the end of a text; as good as any word's hash.
END = np.uint64(0xE4D0F7E87000A11D)
KINDS = {"hash": "<u8", "count": "<i8", "pair": "<u8", "seen": "<f4", "rest": "<f4", "unigram": "<f4"}
#: Distinct entries a task gathers before it hands them on.
GATHERED = 4_000_000


class Model(NamedTuple):
    """Where the arrays lie, the first id of each part (and the end), and what all words share."""

    folder: str
    bits: int
    first: np.ndarray
    tokens: int
    unseen: float


def _write(folder: str, kind: str, part: int, array: np.ndarray) -> None:
    """Write beside and rename, so that a task that runs twice leaves one whole file."""
    store, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    beside = f"{path}/{kind}-{part}.{os.getpid()}-{os.urandom(4).hex()}"
    with store.open_output_stream(beside) as out:
        out.write(np.ascontiguousarray(array, KINDS[kind]).tobytes())
    store.move(beside, f"{path}/{kind}-{part}")


_mapped: dict[tuple[str, str, int], np.ndarray] = {}


def _array(folder: str, kind: str, part: int) -> np.ndarray:
    """One part of an array, mapped from the shared folder, or from a copy if it isn't mounted here."""
    key = folder, kind, part
    if key not in _mapped:
        store, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        path = f"{path}/{kind}-{part}"
        if not isinstance(store, fs.LocalFileSystem):
            copy = os.path.join(tempfile.mkdtemp(prefix="model-"), "part")
            fs.copy_files(path, copy, source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
            path = copy
        _mapped[key] = np.memmap(path, KINDS[kind], "r") if os.path.getsize(path) else np.zeros(0, KINDS[kind])
    return _mapped[key]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's end included, and how many each text has."""
    words = words_of(texts)
    n = np.bincount(words.row, minlength=len(texts))
    return np.insert(words.hashes, np.cumsum(n), END), n + 1


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    key, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key, n = key[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    return key[first], np.add.reduceat(n, first) if len(first) else n[:0]


def _gathered(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Add up (keys, counts), and hand them on whenever there are many."""
    keys, counts, fresh, held = [], [], 0, 0
    for k, n in found:
        keys.append(k)
        counts.append(n)
        fresh += len(k)
        if fresh > max(held, GATHERED // 4):
            k, n = _added(keys, counts)
            keys, counts, fresh, held = [k], [n], 0, len(k)
            if held > GATHERED:
                yield k, n
                keys, counts, held = [], [], 0
    if keys:
        yield _added(keys, counts)


def _packed(key: np.ndarray, n: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted keys as their steps, which compress well, and counts."""
    steps = np.diff(key, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zlib.compress(steps.tobytes(), 1), zlib.compress(n.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(keys: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    plain = lambda raw, kind, size: np.ascontiguousarray(np.frombuffer(zlib.decompress(raw), np.uint8).reshape(size, -1).T).view(kind).reshape(-1)
    return np.cumsum(plain(keys, "<u8", 8), dtype=np.uint64), plain(counts, "<i8", 8)


BLOBS = "part int, keys binary, counts binary"


def _blobs(edges: np.ndarray, key: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cut sorted keys at the edges between parts."""
    cuts = np.searchsorted(key, edges)
    for part in np.flatnonzero(cuts[1:] > cuts[:-1]).tolist():
        a, b = cuts[part], cuts[part + 1]
        keys, counts = _packed(key[a:b], n[a:b])
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([keys], pa.binary()), pa.array([counts], pa.binary())], ["part", "keys", "counts"])


def _merged(key, table):
    """One part's keys and counts, added up over all tasks, and how many keys have a count of 1 to 4."""
    k, n = _added(*zip(*(_unpacked(a.as_py(), b.as_py()) for a, b in zip(table.column("keys"), table.column("counts")))))
    a, b = _packed(k, n)
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "keys": pa.array([a], pa.binary()), "counts": pa.array([b], pa.binary()), "total": [int(n.sum())], "few": [np.bincount(np.minimum(n, 5), minlength=6)[1:5].tolist()]})


def _discounts(few: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts of the counts 0, 1, 2 and 3 or more."""
    if not all(few):
        return np.array([0, 0.5, 1.0, 1.5])
    y = few[0] / (few[0] + 2 * few[1])
    return np.array([0, *(np.clip(k - (k + 1) * y * few[k] / few[k - 1], 0.05, k - 0.05) for k in (1, 2, 3))])


def _ids(model: Model, hashes: np.ndarray) -> np.ndarray:
    """Ids of words, -1 for those that the model doesn't know."""
    distinct, where = np.unique(hashes, return_inverse=True)
    part = (distinct >> np.uint64(64 - model.bits)).astype(np.int64)
    cuts = np.searchsorted(part, np.arange(len(model.first)))
    ids = np.full(len(distinct), -1)
    for k in np.flatnonzero(cuts[1:] > cuts[:-1]).tolist():
        own, known = distinct[cuts[k] : cuts[k + 1]], _array(model.folder, "hash", k)
        if len(known):
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            ids[cuts[k] : cuts[k + 1]] = np.where(known[at] == own, at + model.first[k], -1)
    return ids[where]


def _values(model: Model, kind: str, ids: np.ndarray, default: float) -> np.ndarray:
    """What an array holds for ids; default for unknown ones."""
    distinct, where = np.unique(ids, return_inverse=True)
    out = np.full(len(distinct), default, float)
    cuts = np.searchsorted(distinct, model.first)
    for k in np.flatnonzero(cuts[1:] > cuts[:-1]).tolist():
        out[cuts[k] : cuts[k + 1]] = _array(model.folder, kind, k)[distinct[cuts[k] : cuts[k + 1]] - model.first[k]]
    return out[where]


def _pairs(model: Model, hashes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all tokens and of those before them."""
    ids, end = _ids(model, hashes), _ids(model, np.array([END]))[0]
    before = np.concatenate([[end], ids[:-1]])  # the token before a text's first is another text's end
    return ids, before


def fit_model(docs: DataFrame, least_count: int = 1) -> Model:
    """Count all texts of docs and store the model in a new folder under the shared work folder.

    All pairs are stored. With a least_count above 1, pairs seen less often are counted like
    all, but not stored: the model gets smaller, and their share goes to rest(v). Null texts count as empty; an empty table gives a model that
    knows no word.
    """
    spark, texts = docs.sparkSession, docs.select(F.col("text").cast("string").alias("text"))
    folder = work_folder(spark, "language-model")
    bits = max(1, (parts(spark) - 1).bit_length())
    store, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    store.create_dir(path)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (np.unique(_tokens(b.column("text"))[0], return_counts=True) for b in slices(batches, "text"))
        for key, n in _gathered(found):
            yield from _blobs(np.append(np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits), np.uint64(2**64 - 1)), key, n)

    def save_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                key, n = _unpacked(row["keys"], row["counts"])
                _write(folder, "hash", row["part"], key)
                _write(folder, "count", row["part"], n)
                yield pa.RecordBatch.from_pylist([{"part": row["part"], "n": len(key), "total": int(n.sum())}], pa.schema([("part", pa.int32()), ("n", pa.int64()), ("total", pa.int64())]))

    merged = BLOBS + ", total long, few array<bigint>"
    saved = texts.mapInArrow(words, BLOBS).groupBy("part").applyInArrow(_merged, merged).mapInArrow(save_words, "part int, n long, total long").collect()  # a row for each part
    sizes = np.zeros(1 << bits, np.int64)
    sizes[[r["part"] for r in saved]] = [r["n"] for r in saved]
    for part in np.flatnonzero(sizes == 0).tolist():
        for kind in KINDS:
            _write(folder, kind, part, np.zeros(0))
    model = Model(folder, bits, np.concatenate([[0], np.cumsum(sizes)]), sum(r["total"] for r in saved), 1.0)
    if not saved:
        return model

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in slices(batches, "text"):
                ids, before = _pairs(model, *_tokens(batch.column("text")))
                yield np.unique((before.astype(np.uint64) << np.uint64(32)) | ids.astype(np.uint64), return_counts=True)

        for key, n in _gathered(found()):
            yield from _blobs(model.first.astype(np.uint64) << np.uint64(32), key, n)

    def followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many different words come before each word."""
        rows = (_unpacked(row["keys"], row["counts"])[0] for batch in batches for row in batch.to_pylist())
        for key, n in _gathered(np.unique(key & np.uint64(0xFFFFFFFF), return_counts=True) for key in rows):
            yield from _blobs(model.first.astype(np.uint64), key, n)

    counted = stored(texts.mapInArrow(pairs, BLOBS).groupBy("part").applyInArrow(_merged, merged), "word-pairs")
    preceded = stored(counted.mapInArrow(followers, BLOBS).groupBy("part").applyInArrow(_merged, merged), "preceding-words")
    few = lambda df: df.agg(F.sum("total").alias("total"), *(F.sum(F.col("few")[k]).alias(f"n{k}") for k in range(4))).first()
    pair_cut, word_cut, total = _discounts(list(few(counted))[1:]), _discounts(list(few(preceded))[1:]), few(preceded)["total"]

    def save_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part, (key, n) = row["part"], _unpacked(row["keys"], row["counts"])
                before = (key >> np.uint64(32)).astype(np.int64) - model.first[part]
                size = int(model.first[part + 1] - model.first[part])
                share = (n - pair_cut[np.minimum(n, 3)]) / np.maximum(np.bincount(before, n, size), 1)[before]
                keep = n >= least_count
                _write(folder, "pair", part, key[keep])
                _write(folder, "seen", part, share[keep])
                _write(folder, "rest", part, 1 - np.bincount(before[keep], share[keep], size))
                yield pa.RecordBatch.from_pylist([{"kept": int(keep.sum())}])

    def save_words_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = _unpacked(row["keys"], row["counts"])[1]  # every word comes after another or after an end
                _write(folder, "unigram", row["part"], (n - word_cut[np.minimum(n, 3)]) / total + unseen)
                yield pa.RecordBatch.from_pylist([{"cut": float(word_cut[np.minimum(n, 3)].sum())}])

    c = list(few(preceded))[1:]
    words_known = int(model.first[-1])
    left = (word_cut[1] * c[0] + word_cut[2] * c[1] + word_cut[3] * (words_known - c[0] - c[1])) / total
    unseen = float(left / (words_known + 1))
    counted.mapInArrow(save_pairs, "kept long").agg(F.sum("kept")).collect()
    preceded.mapInArrow(save_words_alone, "cut double").agg(F.sum("cut")).collect()
    return model._replace(unseen=unseen)


def score_texts(docs: DataFrame, model: Model, *keep: str) -> DataFrame:
    """Log10 probability of every text, by the model and by plain word frequencies.

    Returns doc_id, the named columns, n_tokens (words and one end), n_known (those that
    training saw), base_score (frequencies plus one) and score. A null text counts as empty.
    """
    vocabulary = int(model.first[-1])
    columns = ["doc_id", *keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, n = _tokens(batch.column("text"))
            ids, before = _pairs(model, hashes, n)
            count = _values(model, "count", ids, 0)
            chance = _values(model, "unigram", ids, model.unseen) * _values(model, "rest", before, 1)
            pair = np.where((ids < 0) | (before < 0), -1, (before << 32) | np.maximum(ids, 0))
            order = np.argsort(pair)
            cuts = np.searchsorted(pair[order], model.first << 32)
            for k in np.flatnonzero(cuts[1:] > cuts[:-1]).tolist():
                at, known = order[cuts[k] : cuts[k + 1]], _array(model.folder, "pair", k)
                if len(known):
                    place = np.minimum(np.searchsorted(known, pair[at].astype(np.uint64)), len(known) - 1)
                    chance[at] += np.where(known[place] == pair[at].astype(np.uint64), _array(model.folder, "seen", k)[place], 0)
            first = np.cumsum(n) - n
            sums = [np.add.reduceat(x, first) for x in ((count > 0).astype(np.int64), np.log10((count + 1) / (model.tokens + vocabulary + 1)), np.log10(chance))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(n), *map(pa.array, sums)], [*columns, "n_tokens", "n_known", "base_score", "score"])

    rows = texts_of(docs, *keep)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*columns).schema)
    return rows.mapInArrow(run, f"{kept}, n_tokens long, n_known long, base_score double, score double")


def held_out_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text by a model of the rows where `training` holds.

    Null texts count as empty, repeated rows are counted and scored each, and a null `training`
    holds a row out. An empty table gives an empty result. Returns doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score and score.
    """
    named = texts_of(docs).withColumn("held_out", F.coalesce(~training, F.lit(True)))
    model = fit_model(named.filter(~F.col("held_out")))
    return score_texts(named, model, "held_out").withColumn("train_tokens", F.lit(model.tokens).cast("long"))
