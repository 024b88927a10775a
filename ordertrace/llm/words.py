"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased. Hashes
depend on the word alone, so every task gives a word the same one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_VISIBLE = np.ones(256, bool)
_VISIBLE[[0x20, *range(0x09, 0x0E)]] = False
_CASED = np.random.default_rng(20_240_501).integers(1, 1 << 64, 256, np.uint64)
_BYTE = _CASED.copy()
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    if len(_powers[base]) < n:
        steps = np.full(1 << n.bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words(NamedTuple):
    """Words in text order. hashes: of the whole word; row: the text a word stands in."""

    hashes: np.ndarray
    row: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def prefix_hashes(self, n: int) -> np.ndarray:
        """Hashes of the first n bytes of each word (of the word, where it is shorter)."""
        return _hash(self.sums, self.starts, np.minimum(self.starts + n, self.ends))


def _hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow array of strings, and the edges between texts; a null text has none."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]]
    return raw, edges - edges[0]


def run_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of bytes as they stand, upper and lower case apart."""
    return _hash(_sums(raw, _CASED), starts, ends)


def _sums(raw: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(values[raw] * _power(_BASE, len(raw)), out=sums[1:])
    return sums


def words_of(texts: pa.Array) -> Words:
    """The words of an Arrow array of strings; a null text has none."""
    raw, edges = bytes_of(texts)
    visible = np.zeros(len(raw) + 1, bool)
    visible[:-1] = _VISIBLE[raw]
    begins = visible[:-1].copy()
    begins[1:] &= ~visible[:-2]
    ends = visible[:-1] & ~visible[1:]
    full = edges[:-1][edges[1:] > edges[:-1]]
    begins[full] = visible[full]
    last = edges[1:][edges[1:] > edges[:-1]] - 1
    ends[last] = visible[last]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = _sums(raw, _BYTE)
    return Words(_hash(sums, starts, stops), np.searchsorted(edges, starts, "right") - 1, starts, stops, sums)


def shingles_of(words: Words, rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted: their hashes, and the edges between texts.

    A text with fewer words than `width` has its whole word sequence as its only shingle.
    """
    h, row = words.hashes, words.row
    count = np.bincount(row, minlength=rows)
    grown = h.copy()
    for k in range(1, width):  # the hash of up to `width` words from here on, within the text
        same = row[k:] == row[:-k] if k < len(row) else np.zeros(0, bool)
        at = np.flatnonzero(same)
        grown[at] = mixed(grown[at] * np.uint64(_BASE) + h[at + k])
    first = np.cumsum(count) - count
    inside = np.arange(len(h)) - first[row] if len(h) else np.zeros(0, np.int64)
    keep = inside <= np.maximum(count - width, 0)[row]
    grown, row = grown[keep], row[keep]
    order = np.lexsort((grown, row))
    grown, row = grown[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (grown[1:] != grown[:-1]) | (row[1:] != row[:-1])
    return grown[new], np.searchsorted(row[new], np.arange(rows + 1))
