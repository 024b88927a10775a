"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vectors of a three-letter sequence are
rotated by their position and multiplied into one; a text's profile is the sum over its
sequences, and a language's prototype is the sum over the texts known to be in it. A text
gets the language whose prototype has the highest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrace.llm.common import slices, texts_of

DIMENSIONS, SYMBOLS = 1024, 64
#: Texts and letter sequences that are bundled at a time.
TEXTS, SEQUENCES = 2048, 8192
LETTER = np.random.default_rng(20_240_502).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
_symbol = np.full(0x110000, 255, np.uint8)


def _symbols(text: str) -> np.ndarray:
    """0 for what stands between words, 1 to 26 for a to z, and a few shared numbers for other letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    found = _symbol[codes]
    if (found == 255).any():
        for c in np.unique(codes[found == 255]).tolist():
            _symbol[c] = 0 if not chr(c).isalpha() else c - 96 if 97 <= c <= 122 else 27 + c % (SYMBOLS - 27)
        found = _symbol[codes]
    return found


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the three-letter sequences of a text, word edges included, and how often each occurs."""
    s = np.concatenate(([0], _symbols(text or ""), [0])).astype(np.int32)
    s = s[np.concatenate(([True], (s[1:] > 0) | (s[:-1] > 0)))]
    if len(s) < 3:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    return np.unique((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], return_counts=True)


def gram_vectors(numbers: np.ndarray) -> np.ndarray:
    a, b, c = numbers // SYMBOLS**2, numbers // SYMBOLS % SYMBOLS, numbers % SYMBOLS
    return np.roll(LETTER, 2, 1)[a] * np.roll(LETTER, 1, 1)[b] * LETTER[c]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Share of each sequence in a text, summed over this task's texts by language."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            numbers, n = grams(text)
            if len(n):
                total.setdefault(lang, np.zeros(SYMBOLS**3))[numbers] += n / n.sum()
    for lang, sums in total.items():
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(sums[seen])], ["lang", "gram", "n"])


def learn_prototypes(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their unit-length prototypes, from a table with text and lang.

    What reaches the driver is a row for each language and letter sequence seen.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(F.col("lang").cast("string"), "text")
    rows = known.mapInArrow(_counted, "lang string, gram long, n double").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    prototypes = np.zeros((len(langs), DIMENSIONS))
    for k, lang in enumerate(langs):
        own = rows[rows["lang"] == lang].sort_values("gram")
        share = own["n"].to_numpy() / own["n"].sum()
        for i in range(0, len(own), 10_000):
            prototypes[k] += share[i : i + 10_000] @ gram_vectors(own["gram"].to_numpy()[i : i + 10_000])
    return langs, prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-12)


def _profiles(found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The bundled vectors of some texts' sequences, a few thousand sequences at a time."""
    seen = np.unique(np.concatenate([g for g, _ in found]))
    profiles = np.zeros((len(found), DIMENSIONS), np.float32)
    for i in range(0, len(seen), SEQUENCES):
        some = seen[i : i + SEQUENCES]
        counts = np.zeros((len(found), len(some)), np.float32)
        for row, (numbers, n) in zip(counts, found):
            a, b = np.searchsorted(numbers, (some[0], some[-1] + 1))
            row[np.searchsorted(some, numbers[a:b])] = n[a:b]
        profiles += counts @ gram_vectors(some).astype(np.float32)
    return profiles


def _compared(langs: list[str], prototypes: np.ndarray, keep: list[str]):
    prototypes = prototypes.T.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            found = [grams(t) for t in batch.column("text").to_pylist()]
            profiles = np.concatenate([_profiles(found[i : i + TEXTS]) for i in range(0, len(found), TEXTS)])
            cosines = profiles @ prototypes / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
            known = np.array([len(n) > 0 for _, n in found]) & bool(langs)
            best = cosines.argmax(1) if langs else np.zeros(len(found), int)
            score = np.clip(cosines[np.arange(len(found)), best], 0, 1) if langs else np.zeros(len(found))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array([langs[b] if k else "und" for b, k in zip(best, known)], pa.string()), pa.array(np.where(known, score, 0.0).astype(np.float64))],
                [*keep, "lang_pred", "score"],
            )

    return run


def identify_language(docs: DataFrame, training: Column) -> DataFrame:
    """Predict every text's language, learning from the rows where `training` holds.

    docs: doc_id, text, lang. A text that is null or has no letter gets `und` and score 0, as
    do all texts if no language can be learned; repeated rows are predicted each; ties go to
    the first language by name. Returns doc_id, held_out (not `training`), lang_pred and
    score, the cosine.
    """
    named = texts_of(docs, "lang").withColumn("held_out", F.coalesce(~training, F.lit(True)))
    langs, prototypes = learn_prototypes(named.filter(~F.col("held_out")))
    return named.select("doc_id", "text", "held_out").mapInArrow(_compared(langs, prototypes, ["doc_id", "held_out"]), "doc_id long, held_out boolean, lang_pred string, score double")
