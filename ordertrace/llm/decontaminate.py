"""Find benchmark passages in documents, also slightly edited ones.

A passage of m bytes that stands in a text with at most e edits shares at least
m - q + 1 - q * e of its q-grams with it, all near one diagonal (text position less passage
position). So shared q-grams are counted in overlapping bands of diagonals, only bands that
reach the bound are kept, and a banded alignment gives their exact number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrace.llm.common import slices, texts_of

Q, FREQUENT = 8, 4
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[0x09:0x0E] = 0x20
FOUND = "doc_id long, item_id long, start long, end long, edits int"


def _plain(text: bytes) -> np.ndarray:
    """A-Z lower-cased and white space made spaces, byte for byte."""
    return _PLAIN[np.frombuffer(text, np.uint8)]


def _grams(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    g = raw.astype(np.uint64)
    for k in (1, 2, 4):
        g = g[:-k] | (g[k:] << np.uint64(8 * k)) if len(g) > k else g[:0]
    return g


def edits_within(item: np.ndarray, text: np.ndarray, width: int) -> tuple[int, int]:
    """Fewest edits that turn item into a part of text, and where that part ends.

    Only alignments are tried that begin within `width` bytes of the text's start and stay
    within that band of diagonals.
    """
    steps = np.arange(width + 1)
    padded = np.concatenate([text, np.full(max(0, len(item) + width - len(text)), -1)]).astype(np.int16)
    cost = np.zeros(width + 1, np.int64)
    for i, c in enumerate(item.tolist()):
        swap = cost + (padded[i : i + width + 1] != c)[: width + 1] if len(padded) >= i + width + 1 else cost + np.append(padded[i : i + width] != c, True)
        drop = np.append(cost[1:], 1 << 30) + 1
        best = np.minimum(swap, drop)
        cost = np.minimum.accumulate(best - steps) + steps
    k = int(cost.argmin())
    return int(cost[k]), min(len(item) + k, len(text))


class PassageIndex:
    """Where each q-gram of a block of passages stands, and how many a region must share."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items = [(i, _plain(t.encode("utf-8", "replace"))) for i, t in items]
        self.items = [(i, t) for i, t in self.items if len(t) >= 2 * Q]
        grams = [_grams(t) for _, t in self.items]
        sizes = np.array([len(g) for g in grams], np.int64)
        code, owner = (np.concatenate(x) if self.items else np.zeros(0, np.uint64) for x in (grams, [np.full(n, k) for k, n in enumerate(sizes)]))
        place = np.concatenate([np.arange(n) for n in sizes]) if self.items else np.zeros(0, np.int64)
        self.edits = np.minimum((edit_share * (sizes + Q - 1)).astype(np.int64), np.maximum((sizes - 1) // Q, 0))
        bound = sizes - Q * self.edits
        # Grams of many passages are common phrases. A passage that can spare them lowers its bound instead.
        _, which, many = np.unique(code, return_inverse=True, return_counts=True)
        frequent = many[which] > FREQUENT if len(code) else np.zeros(0, bool)
        spare = np.bincount(owner[frequent].astype(np.int64), minlength=len(sizes))
        can = bound - spare >= 1
        self.bound = np.where(can, bound - spare, bound)
        keep = ~(frequent & can[owner.astype(np.int64)]) if len(code) else frequent
        order = np.argsort(code[keep], kind="stable")
        self.code, self.owner, self.place = code[keep][order], owner[keep][order].astype(np.int64), place[keep][order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self._slot(self.code)] = True

    @staticmethod
    def _slot(code: np.ndarray) -> np.ndarray:
        return (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def search(self, text: bytes, edges: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item_id, start, end, edits) of passages in texts that stand one after another."""
        raw = _plain(text)
        grams = _grams(raw)
        at = np.flatnonzero(self.maybe[self._slot(grams)])
        low, high = (np.searchsorted(self.code, grams[at], side) for side in ("left", "right"))
        row = np.searchsorted(edges, at, "right") - 1
        hit = (high > low) & (at + Q <= edges[np.minimum(row + 1, len(edges) - 1)])
        at, low, many, row = at[hit], low[hit], (high - low)[hit], row[hit]
        entry = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        at, row, owner = np.repeat(at, many), np.repeat(row, many), self.owner[entry]
        band = (at - self.place[entry] + len(raw)) // np.maximum(self.edits[owner], 1)
        for shift in (0, 1):  # each band is two steps wide, so that a passage stands whole in one
            group = (band + shift) // 2
            order = np.lexsort((group, row, owner))
            first = np.flatnonzero(np.diff(np.stack([owner, row, group])[:, order], prepend=-1).any(0))
            n = np.diff(first, append=len(order))
            enough = first[n >= self.bound[owner[order[first]]]] if len(first) else first
            for k, r, b in zip(*(x[order[enough]].tolist() for x in (owner, row, group))):
                step = max(int(self.edits[k]), 1)
                yield from self._verified(k, r, raw[edges[r] : edges[r + 1]], (2 * b - shift) * step - len(raw) - int(edges[r]), 2 * step)

    def _verified(self, k: int, row: int, text: np.ndarray, diagonal: int, width: int) -> Iterator[tuple[int, int, int, int, int]]:
        item_id, item = self.items[k]
        most = int(self.edits[k])
        begin = max(0, diagonal - most)
        region = text[begin : diagonal + width + len(item) + most]
        edits, end = edits_within(item, region, width + 2 * most)
        if edits <= most:
            _, length = edits_within(item[::-1], region[:end][::-1], most)
            yield row, item_id, begin + end - length, begin + end, edits


def _searched(index: PassageIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [(t or "").encode("utf-8", "replace") for t in batch.column("text").to_pylist()]
            doc_ids, best = batch.column("doc_id").to_pylist(), {}
            for row, item_id, start, end, edits in index.search(b"".join(texts), np.cumsum([0, *map(len, texts)])):
                best[row, item_id, end] = min(best.get((row, item_id, end), (edits, start)), (edits, start))
            rows = [(doc_ids[row], item_id, len(texts[row][:start].decode("utf-8", "ignore")), len(texts[row][:end].decode("utf-8", "ignore")), edits) for (row, item_id, end), (edits, start) in best.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 4, pa.int32()))], ["doc_id", "item_id", "start", "end", "edits"])

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.08, block_chars: int = 4_000_000) -> DataFrame:
    """Where benchmark passages stand in documents, up to edit_share of a passage's bytes edited.

    docs: doc_id, text; benchmark: item_id, text. Case and the kind of white space don't
    count. Passages under 16 bytes, null ones too, are not looked for: they would match
    ordinary text. Null and empty documents have no row; repeated ones have each their own.
    All documents are searched for one block of passages after another, so that a task holds
    `block_chars` characters of them at most, or a single longer one. Returns doc_id, item_id,
    start and end (characters) and edits.
    """
    texts = texts_of(docs)
    blocks, block, size = [], [], 0
    for r in benchmark.filter(F.length("text") > 0).select(F.col("item_id").cast("long"), "text").toLocalIterator():
        if block and size + len(r["text"]) > block_chars:
            blocks.append(block)
            block, size = [], 0
        block.append((r["item_id"], r["text"]))
        size += len(r["text"])
    found = None
    for items in [*blocks, block]:
        more = texts.mapInArrow(_searched(PassageIndex(items, edit_share)), FOUND)
        found = more if found is None else found.unionAll(more)
    return found
