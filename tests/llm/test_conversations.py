"""Repair of conversations against a search over all edits. All turns are made up for the test, faults included."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import product

from ordertrace.llm import conversations
from ordertrace.llm.queries import repaired_conversations

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """(cost, edits, turns after them) by a search over edit lists in order of cost, then of letters.

    turns: (role, text, fault). A whole list of roles is only matched with the grammar at its end.
    """
    queue, seen = [(0, "", "", 0, ())], set()
    while True:
        cost, audit, roles, at, kept = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, kept
        if (at, roles) in seen or not any(SOUND.fullmatch(roles + end) for end in ("", "a", "ua")):
            continue
        seen.add((at, roles))
        for initial, role in (("u", "user"), ("a", "assistant")):
            heapq.heappush(queue, (cost + 5, audit + "I", roles + initial, at, (*kept, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", roles, at + 1, kept))
            if fault not in ("blank", "duplicate"):
                late = 5 * (fault == "truncated")
                heapq.heappush(queue, (cost + late, audit + "K", roles + (role[:1] or "?"), at + 1, (*kept, (role, text))))
                for initial, new in (("u", "user"), ("a", "assistant")):
                    heapq.heappush(queue, (cost + late + 1, audit + "R", roles + initial, at + 1, (*kept, (new, text))))


def plainly(rows):
    rows = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    seen, judged = set(), []
    for _, role, text in rows:
        visible = VISIBLE.findall(text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else ""
        seen.add((role, text))
        judged.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [f for _, _, f in judged]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, audit, kept = cheapest(judged)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


def test_every_short_signature_is_solved_best():
    letters = {"x": ("user", "", "blank"), "o": ("tool", "t.", ""), "O": ("tool", "t", "truncated")}
    for initial, role in (("s", "system"), ("u", "user"), ("a", "assistant")):
        letters |= {initial: (role, "t.", ""), initial.upper(): (role, "t", "truncated")}
    signatures = sorted("".join(s) for n in range(5) for s in product(letters, repeat=n))
    for backwards, (cost, audit) in zip(signatures, conversations.solve_signatures(iter(signatures))):
        assert (cost, audit) == cheapest([letters[c] for c in reversed(backwards)])[:2], backwards


def test_repaired_conversations(spark):
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?  \n", "cut off", "", " \t", None, "Ünï.", "你好。", "Yes.\x1c"]
    talks = {}
    for conv in range(150):
        sound = ["system"] * rng.randrange(2) + ["user", "assistant"] * rng.randrange(5)
        rows = [(t, role if rng.random() < 0.8 else rng.choice(["user", "system", "tool", "", None]), rng.choice(texts) if rng.random() < 0.5 else f"Turn {t}.") for t, role in enumerate(sound)]
        rows = [r if rng.random() < 0.9 else (None, *r[1:]) for r in rows if rng.random() < 0.9]
        talks[conv] = rows + [r for r in rows if rng.random() < 0.1]
    talks[None] = [(1, "user", "No id.")]
    talks[500] = [(t, ("user", "assistant")[t % 2], f"Turn {t}." * 50) for t in range(3000)] + [(3000, "user", "long " * 200_000 + ".")]
    schema = "conv_id long, turn long, role string, text string, at int, audit string, weight int"
    turns = spark.createDataFrame([(c, *r, 1, "x", 2) for c, rows in talks.items() for r in rows], schema).repartition(5)
    expected = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repaired_conversations(turns, expected).collect()}
    assert got.keys() == talks.keys()
    long = got.pop(500)
    assert long[5:7] == (2, "K" * 3000 + "D")
    for conv, row in got.items():
        assert row == plainly(talks[conv]), (conv, talks[conv])
    assert repaired_conversations(turns.limit(0), expected.limit(0)).count() == 0
