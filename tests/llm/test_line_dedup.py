"""Lines that many documents share, against a plain count. All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from ordertrace.llm.line_dedup import drop_shared_lines

BLANKS = " \t\x0b\x0c\r\n"


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def plainly(texts, documents):
    lines = [(t or "").split("\n") for t in texts]
    count = Counter(k for row in lines for k in {key(x) for x in row})
    kept = [[x for x in row if not key(x) or count[key(x)] < documents] for row in lines]
    return [("\n".join(k), len(row), len(row) - len(k)) for row, k in zip(lines, kept)]


def test_drops_what_a_plain_count_drops(spark):
    rng = random.Random(1)
    common = ["Home | About", " home | ABOUT\t", "© Ünï GmbH", "© ünï gmbh", "", "  ", "x", "\x1cend", "end"]
    texts = ["\n".join(rng.choice(common) if rng.random() < 0.5 else f"line {rng.randrange(60)}" for _ in range(rng.randrange(1, 12))) for _ in range(200)]
    texts += [None, "", "\n", "\n\n", "Home | About", "home | about\n" * 500, "own words " * 30_000, "twice", "twice", "\r\nlast\r\n"]
    rows = [(None if i % 50 == 0 else i // 2, t, "k", 1) for i, t in enumerate(texts)]  # missing and repeated ids
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, at int")
    for documents in (2, 10):
        got = drop_shared_lines(docs, documents).collect()
        want = [(r[0], *w) for r, w in zip(rows, plainly(texts, documents))]
        assert Counter(map(tuple, got)) == Counter(want)
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_frequent_and_rare_lines_take_the_same_way(spark, monkeypatch):
    """Only the weightiest lines are looked up by broadcast; with room for one, the others are shuffled."""
    from ordertrace.llm import line_dedup

    docs = spark.createDataFrame([(i, f"footer\nbyline {i % 3}\nown {i}") for i in range(30)], "doc_id long, text string")
    whole = line_dedup.matched
    monkeypatch.setattr(line_dedup, "matched", lambda rows, table, key: whole(rows, table, key, heavy=1))
    assert {(r.text, r.n_dropped) for r in drop_shared_lines(docs).collect()} == {(f"own {i}", 2) for i in range(30)}
