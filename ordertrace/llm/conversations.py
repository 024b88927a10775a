"""Repair the structure of conversations: blank, repeated and cut-off turns, and roles out of order.

A sound conversation has an optional system turn, then user and assistant turns in pairs, or
nothing at all. A conversation is repaired by the cheapest edits of its turns that make it sound:

    K  keep a turn                               0
    R  give it the role user or assistant        1
    D  delete it; blank and repeated ones must   2
    I  insert an empty turn of user or assistant 5
    a cut-off turn that is not deleted costs 5 more

What the edits cost depends only on each turn's role and fault, a conversation's signature, and
the best edits from a turn on only on the signature's end. So equal signatures are solved once,
and they are dealt and sorted by their ends: those that share an end follow each other, as on the
branches of an automaton that is read backwards, and each of its nodes is solved once for the
four states of the grammar.

Turns travel to their conversation twice: first without their texts, to be judged, and then with
them, to be edited. Texts of a conversation are read one after the other and never held together;
its signature and its list of edits take one letter a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrace.llm.common import matched, parts, stored
from ordertrace.llm.line_dedup import BLANKS

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Signature letters: a turn that must go; otherwise the role's initial, in capitals if the turn is cut off.
GONE, OTHER = "x", "o"
#: States of the grammar: nothing read yet, after system, after user, after assistant. NEEDS: the role that a state must go on with.
START, SYSTEM, USER, ASSISTANT = range(4)
NEEDS = "uuau"
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}

#: The best edits from a node on, for each state: (cost, first edit, the edits behind it).
Node = tuple[tuple[int, str, tuple | None], ...]


def _insertions(best: list[tuple[int, str, tuple | None]]) -> Node:
    """Let a state begin with an inserted turn where that is cheaper, or as cheap and first in order.

    After an insertion the state is USER or ASSISTANT. Two in a row pay only from START or
    SYSTEM; more never do.
    """

    def inserted(then):
        return then[0] + INSERT, "I", then

    def better(a, b):
        return a if a[:2] <= b[:2] else b

    user, assistant = better(best[USER], inserted(best[ASSISTANT])), better(best[ASSISTANT], inserted(best[USER]))
    return better(best[START], inserted(user)), better(best[SYSTEM], inserted(user)), user, assistant


def _end() -> Node:
    whole, broken = (0, "", None), (1 << 60, "", None)
    return _insertions([whole, broken, broken, whole])


def _before(letter: str, then: Node) -> Node:
    """The best edits when a turn with this signature letter stands before what `then` solves."""
    best = []
    late = CUT_OFF * letter.isupper()
    initial = letter.lower()
    for state, needed in enumerate(NEEDS):
        options = [(DELETE + then[state][0], "D", then[state])]
        if letter != GONE:
            changed = then[AFTER[needed]]
            options.append((RELABEL + late + changed[0], "R", changed))
            if initial == needed or (initial == "s" and state == START):
                kept = then[AFTER[initial]]
                options.append((late + kept[0], "K", kept))
        best.append(min(options, key=lambda option: option[:2]))  # options differ in their first edit, so that decides ties
    return _insertions(best)


def _edits(best: tuple[int, str, tuple | None]) -> str:
    letters = []
    while best:
        letters.append(best[1])
        best = best[2]
    return "".join(letters)


def solve_signatures(backwards: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits for signatures that are given from their end to their start, in sorted order."""
    nodes, last = [_end()], ""
    for signature in backwards:
        shared = next((k for k, (a, b) in enumerate(zip(signature, last)) if a != b), min(len(signature), len(last)))
        del nodes[shared + 1 :]
        for letter in signature[shared:]:
            nodes.append(_before(letter, nodes[-1]))
        last = signature
        yield nodes[-1][START][0], _edits(nodes[-1][START])


def _turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, with what tells a turn's fault; null roles and texts are one space."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"))
    return rows.withColumn("digest", F.md5("text"))


def _in_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def judge_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Each conversation's faults and the cheapest edits that repair it.

    turns: conv_id, turn, role, text, read by turn (nulls first, ties by role and text). A null
    conv_id is a conversation of its own. A turn's first fault counts: blank (nothing but white
    space; null texts too), duplicate (its role and text were seen earlier), truncated (its last
    visible character is none of .!?). expected: conv_ids that get a row even without turns;
    zeros and no edits then. Returns conv_id, gaps (missing turn numbers between the first and
    the last), blank, duplicate, truncated, illegal (neighbours whose roles may not follow each
    other), cost and audit (the edits' letters; the first in order among the cheapest).
    """
    end = F.rtrim("text", F.lit(BLANKS))
    small = _turns(turns).select("conv_id", "turn", "role", "digest", (end == "").alias("blank"), (~F.substring(end, -1, 1).isin(*".!?")).alias("open"))
    same, whole = Window.partitionBy("conv_id", "role", "digest").orderBy("turn"), Window.partitionBy("conv_id").orderBy(*_in_order())
    initial = F.substring("role", 1, 1)
    read = small.repartition("conv_id").withColumn("copy", F.row_number().over(same) > 1).select(
        "conv_id",
        "turn",
        F.row_number().over(whole).alias("at"),
        F.lag("turn").over(whole).alias("turn_before"),
        F.concat(F.lag(initial).over(whole), initial).alias("pair"),
        F.when(F.col("blank"), "blank").when(F.col("copy"), "duplicate").when(F.col("open"), "truncated").otherwise("").alias("fault"),
        F.when(initial.isin(*"sua"), initial).otherwise(OTHER).alias("initial"),
    )
    letter = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    judged = read.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col("at"), letter.alias("letter")))), lambda x: x.letter), "").alias("signature"),
    )
    judged = stored(judged, "judged-conversations")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One generator over all batches keeps the nodes that neighbouring batches share.
        batches = iter(batches)
        kept: list[pa.RecordBatch] = []

        def signatures():
            for batch in batches:
                kept.append(batch)
                yield from batch.column("backwards").to_pylist()

        solved = solve_signatures(signatures())
        for first in solved:
            batch = kept.pop()
            rows = [first, *(next(solved) for _ in range(batch.num_rows - 1))]
            cost, audit = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column("signature"), batch.column("weight"), pa.array(cost, pa.int64()), pa.array(audit)], ["signature", "weight", "cost", "audit"])

    distinct = judged.groupBy("signature").agg(F.count("*").alias("weight")).withColumn("backwards", F.reverse("signature"))
    dealt = distinct.repartitionByRange(parts(turns.sparkSession), "backwards").sortWithinPartitions("backwards")
    solved = stored(dealt.mapInArrow(solve, "signature string, weight long, cost long, audit string"), "solved-signatures")
    result = matched(judged, solved, "signature").drop("signature")
    if expected is None:
        return result
    ids = expected.select(F.col("conv_id").alias("id")).distinct()
    filled = ids.join(result, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    return filled.select(F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit("" if c == "audit" else 0)).alias(c) for c in result.columns[1:]))


def repair_turns(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """The turns after the edits that judge_conversations found for them: conv_id, place (from 1), role and text.

    The turns of a conversation follow each other in one partition, in order. Conversations of
    which nothing is left have no rows.
    """
    heads = judged.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit(None).cast("string").alias("text"), F.lit("").alias("digest"), "audit")
    rows = heads.unionAll(_turns(turns).withColumn("audit", F.lit(None).cast("string")))
    # A conversation's edits come before its turns.
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_in_order())
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, edits, state, place = None, iter(""), START, 0
        out: list[tuple] = []

        def put(role: str, initial: str, text: str) -> None:
            nonlocal state, place
            state, place = AFTER[initial], place + 1
            out.append((conversation, place, role, text))

        def insert_until_turn() -> str:
            """Carry out the insertions that come next; returns the edit after them, if any."""
            for letter in edits:
                if letter != "I":
                    return letter
                put(ROLES[NEEDS[state]], NEEDS[state], "")
            return ""

        def batch_of(rows: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 4
            types = [like.schema.field("conv_id").type, pa.int64(), like.schema.field("role").type, like.schema.field("text").type]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "place", "role", "text"])

        batch = None
        for batch in batches:
            for conv_id, role, text, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                if audit is not None:
                    insert_until_turn()
                    conversation, edits, state, place = conv_id, iter(audit), START, 0
                    continue
                letter = insert_until_turn()
                if letter == "K":
                    put(role, role[0], text)
                elif letter == "R":
                    put(ROLES[NEEDS[state]], NEEDS[state], text)
            yield batch_of(out, batch)
            out.clear()
        insert_until_turn()
        if out:
            yield batch_of(out, batch)

    return dealt.select("conv_id", "role", "text", "audit").mapInArrow(edit, f"conv_id {id_type}, place long, role string, text string")


def digest_turns(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of each repaired conversation: its turns as role:text, joined by newlines.

    repaired: as repair_turns gives it, with each conversation's turns in order in one partition.
    """
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, running, field = None, None, None
        for batch in batches:
            done = []
            field = batch.schema.field("conv_id")
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 1:
                    if running:
                        done.append((open_id, running.hexdigest()))
                    open_id, running = conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (field.type, pa.string()))], ["conv_id", "repaired_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([open_id], field.type), pa.array([running.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, f"conv_id {id_type}, repaired_sha256 string")
