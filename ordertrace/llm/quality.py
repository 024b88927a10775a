"""Quality rules: text statistics, and a decision list learned from labelled texts.

The statistics are DataFrame expressions over whole texts. Rules are conjunctions of
thresholds on them, such as "symbols per word > 0.4 and mean word length > 5". Each rule
is grown on one part of the labelled rows until it covers few good texts, pruned on
another part, and kept if it holds there; the texts it covers are set aside and the next
rule is learned from the rest. The ordered rules become one Spark conditional expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrace.llm.common import texts_of

SPACE = r"[\x20\x09-\x0D]+"
#: What rules may compare with a threshold, from the columns that text_statistics adds.
FEATURES = {
    "mean_word_chars": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "words_per_line": "n_words / n_lines",
    "capital_share": "n_capitals / word_chars",
    "digit_share": "n_digits / word_chars",
    "shouts_per_word": "n_shouts / n_words",
    "distinct_share": "n_distinct_words / n_words",
    "log_words": "ln(n_words)",
}


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts over each whole text; zero for a null or blank text. All are long.

    n_words: runs of characters other than ASCII white space; word_chars: code points in
    them; n_symbols: of #*$%&|<>; n_lines: lines with a word; n_dup_lines: those equal to an
    earlier one; n_repeat_words: words inside three-word windows that occur twice or more;
    n_capitals, n_digits: A-Z, 0-9; n_shouts: exclamation marks; n_distinct_words.
    """
    left = lambda pattern: F.length(F.regexp_replace("text", pattern, "")).cast("long")
    split = docs.select(
        "doc_id",
        *keep,
        F.array_remove(F.split("text", SPACE), "").alias("w"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        left(SPACE).alias("word_chars"),
        left("[^#*$%&|<>]+").alias("n_symbols"),
        left("[^A-Z]+").alias("n_capitals"),
        left("[^0-9]+").alias("n_digits"),
        left("[^!]+").alias("n_shouts"),
    )
    counts = [
        F.size("w").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("w")).cast("long").alias("n_distinct_words"),
    ]
    # A window's hash with its position in the low bits: sorted, equal windows are neighbours.
    sized = split.select("*", *counts, F.length(F.bin(F.size("w"))).alias("bits"))
    window = F.expr("if(n_words < 3, array(), transform(sequence(0, size(w) - 3), i -> shiftleft(xxhash64(w[i], w[i + 1], w[i + 2]), bits) | i))")
    ordered = sized.withColumn("s", F.sort_array(window)).drop("w", "lines")
    twice = "(i > 0 and shiftright(s[i - 1], bits) = shiftright(x, bits)) or (i < size(s) - 1 and shiftright(s[i + 1], bits) = shiftright(x, bits))"
    found = ordered.withColumn("p", F.expr(f"transform(filter(s, (x, i) -> {twice}), x -> x & (shiftleft(1L, bits) - 1))")).drop("s", "bits")
    covered = F.expr("size(array_union(array_union(p, transform(p, x -> x + 1)), transform(p, x -> x + 2)))")
    counted = found.withColumn("n_repeat_words", covered.cast("long")).drop("p")
    long = [c for c in counted.columns if c not in ("doc_id", *keep)]
    return counted.select("doc_id", *keep, *(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("long").alias(c) for c in long))


def feature(name: str) -> Column:
    """0 where the statistic has nothing to divide by."""
    top, _, under = FEATURES[name].partition(" / ")
    value = F.expr(f"{top} / nullif({under}, 0)") if under else F.expr("ln(greatest(n_words, 1))")
    return F.coalesce(value, F.lit(0.0))


def _covers(rule: list[Condition], x: dict[str, np.ndarray]) -> np.ndarray:
    hit = np.ones(len(next(iter(x.values()))), bool)
    for c in rule:
        hit &= (x[c.feature] > c.threshold) == c.above
    return hit


def _grown(x: dict[str, np.ndarray], bad: np.ndarray, most: int) -> list[Condition]:
    """Add the condition with the best information gain until no good text is covered."""
    rule: list[Condition] = []
    hit = np.ones(len(bad), bool)
    while len(rule) < most and (good := (hit & ~bad).sum()):
        now, best = np.log2((hit & bad).sum() / hit.sum()), (0.0, None)
        for name, values in x.items():
            v, b = values[hit], bad[hit]
            order = np.argsort(v, kind="stable")
            v, b = v[order], b[order]
            cut = np.flatnonzero(v[1:] > v[:-1])  # between these and the next
            low, many = np.cumsum(b)[cut], cut + 1
            for above, p, n in ((False, low, many), (True, b.sum() - low, len(b) - many)):
                gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - now), 0)
                if len(gain) and gain.max() > best[0] + 1e-9:
                    k = int(gain.argmax())
                    best = (float(gain[k]), Condition(name, above, float((v[cut[k]] + v[cut[k] + 1]) / 2)))
        if best[1] is None:
            break
        rule.append(best[1])
        hit &= _covers(rule[-1:], x)
    return rule


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, most_rules: int = 12, most_conditions: int = 4, least_precision: float = 0.85) -> list[list[Condition]]:
    """An ordered list of rules for bad texts; texts that none covers are good.

    Every third row prunes, the others grow. A rule is kept if it covers at least two
    bad texts there and `least_precision` of what it covers is bad.
    """
    rules: list[list[Condition]] = []
    prune = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    part = lambda rows: ({k: v[rows] for k, v in x.items()}, bad[rows])
    while len(rules) < most_rules and (left & ~prune & bad).sum() >= 4:
        rule = _grown(*part(left & ~prune), most_conditions)
        own, held = part(left & prune)
        worth = lambda r: ((2 * held[h].sum() - h.sum()) / max(h.sum(), 1), -len(r)) if (h := _covers(r, own)).any() else (-1.0, 0)
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=[])
        hit = _covers(rule, own) if rule else np.zeros(len(held), bool)
        if held[hit].sum() < 2 or held[hit].mean() < least_precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, x)
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """False where a rule covers a text, by the first that does; else true."""
    kept = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        covers = F.lit(True)
        for c in rule:
            covers &= feature(c.feature) > c.threshold if c.above else feature(c.feature) <= c.threshold
        kept = kept.when(covers, F.lit(False))
    return kept.otherwise(F.lit(True))


def judge_quality(docs: DataFrame, labels: DataFrame, training: Column, sample_rows: int = 20_000) -> DataFrame:
    """Statistics of every text, whether the base rule fails it, and whether it is kept.

    docs: doc_id, text; labels: doc_id, quality (1 good, 0 bad; others are passed over). The
    rules are learned from up to about `sample_rows` labelled texts, chosen by a hash of
    their id; without labels only the base rule decides. It fails texts under 50 words, null
    ones included, and those with over half their words repeated. Repeated rows are judged each.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & training).groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    share = int(1_000_000 * sample_rows / max(known.count(), 1))
    chosen = known.filter(F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1_000_000)) < share)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    labelled = text_statistics(texts_of(docs).join(F.broadcast(chosen), "doc_id"), "quality")  # about sample_rows pairs of numbers
    rows = labelled.select("doc_id", "quality", base_failed.alias("failed"), *(feature(f).alias(f) for f in FEATURES)).collect()
    rows = sorted((r for r in rows if not r["failed"]), key=lambda r: (r["doc_id"] * 0x9E3779B1 % (1 << 32), r["doc_id"]))
    rules = learn_rules({f: np.array([r[f] for r in rows]) for f in FEATURES}, np.array([r["quality"] == 0 for r in rows], bool)) if rows else []
    judged = text_statistics(texts_of(docs)).withColumn("base_failed", base_failed)
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules))
