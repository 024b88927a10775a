"""Token ids of whole texts, at the speed of a table lookup.

A byte-level tokenizer never joins a visible character with white space that
follows it, so a text can be cut there and its runs encoded one by one: the ids
are those of the whole text. Most runs were seen before, so numpy looks up those of
many texts at once in a bounded table; only new ones go through the tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa

from ordertrace.llm.words import bytes_of, run_hashes

#: Unicode white space, as the tokenizer's split pattern sees it, and letters that are surely letters.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
LETTERS = "A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u024f"
#: Pieces at whose ends the tokenizer always cuts: a word up to its punctuation, or up to white space.
PIECE = re.compile(f"[{SPACE}]*[{LETTERS}]+(?![^{SPACE}.,;:!?])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: White space by its bytes: ASCII, and the last bytes of longer characters as numbers.
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LONG_WHITE = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
#: Pieces that a worker's table takes (some 150 bytes each) before it starts anew, and the longest one that is kept.
TABLE_PIECES, LONGEST_KEPT = 600_000, 48
#: Bits of a run's place in the table of runs, and the ids that it keeps before it starts anew.
RUN_BITS, KEPT_IDS = 21, 1 << 23

_encoders: dict[str, TextEncoder] = {}


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Pieces(dict):
    """Ids of pieces as little-endian 32-bit bytes; a new piece goes through the tokenizer.

    A full table starts anew, and takes what is still used from the one before.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.before: dict[str, bytes] = {}

    def renew_if_full(self) -> None:
        if len(self) > TABLE_PIECES:
            self.before = dict(self)
            self.clear()

    def __missing__(self, piece: str) -> bytes:
        ids = self.before.get(piece)
        if ids is None:
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(piece) <= LONGEST_KEPT:
            self[piece] = ids
        return ids


def _runs(raw: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where runs begin: at each text, and at ASCII white space behind a visible character."""
    white = _WHITE[raw]
    cut = white.copy()
    cut[1:] &= ~white[:-1]
    at = np.flatnonzero(cut[3:] & (raw[2:-1] >= 0x80)) + 3
    two = raw[at - 2].astype(np.int64) << 8 | raw[at - 1]
    cut[at] = ~np.isin(two, _LONG_WHITE) & ~np.isin(raw[at - 3].astype(np.int64) << 16 | two, _LONG_WHITE)
    cut[:3] = False  # too short to tell; a longer run is as right
    cut[edges[:-1][edges[1:] > edges[:-1]]] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = _Pieces(self.tokenizer)
        # A run's hash leads to its place; a newer run there replaces an older one. Its ids are kept[first : first + count].
        self.hashes = np.zeros(1 << RUN_BITS, np.uint64)
        self.first, self.count = np.zeros(1 << RUN_BITS, np.int32), np.zeros(1 << RUN_BITS, np.uint8)
        self.kept, self.used = np.zeros(1 << 16, "<u4"), 0

    def encode(self, text: str | None) -> bytes:
        return self.encode_all(pa.array([text], pa.string()))[0].tobytes()

    def encode_all(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by end_id if given, and the edges between texts."""
        self.pieces.renew_if_full()
        if self.used > KEPT_IDS:
            self.hashes[:], self.used = 0, 0
            self.kept = np.zeros(1 << 16, "<u4")
        raw, edges = bytes_of(texts)
        starts = _runs(raw, edges)
        ends = np.append(starts[1:], len(raw))[: len(starts)]
        hashes = run_hashes(raw, starts, ends)
        place = (hashes >> np.uint64(64 - RUN_BITS)).astype(np.int64)
        short = ends - starts <= LONGEST_KEPT
        first, count = self.first[place].astype(np.int64), self.count[place].astype(np.int64)
        new = np.flatnonzero((self.hashes[place] != hashes) | ~short)
        if len(new):
            data = raw.tobytes()
            found = [b"".join(map(self.pieces.__getitem__, PIECE.findall(data[a:b].decode()))) for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            count[new] = np.array([len(ids) // 4 for ids in found])
            first[new] = self.used + np.cumsum(count[new]) - count[new]
            self._keep(np.frombuffer(b"".join(found), "<u4"))
            # Of several runs for one place the last one stays, in all three columns alike.
            new = new[short[new]]
            self.hashes[place[new]], self.first[place[new]], self.count[place[new]] = hashes[new], first[new], count[new]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self.kept[np.repeat(first - before[:-1], count) + np.arange(before[-1])]
        cuts = before[np.searchsorted(starts, edges)]
        if end_id is None:
            return ids, cuts
        return np.insert(ids, cuts[1:], end_id), cuts + np.arange(len(cuts))

    def _keep(self, ids: np.ndarray) -> None:
        if self.used + len(ids) > len(self.kept):
            self.kept = np.concatenate([self.kept[: self.used], np.zeros(self.used + 2 * len(ids), "<u4")])
        self.kept[self.used : self.used + len(ids)] = ids
        self.used += len(ids)


def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; loaded once per worker."""
    if path not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
