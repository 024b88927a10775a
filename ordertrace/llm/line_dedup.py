"""Remove lines that many documents share: menus, footers, notices and other boilerplate.

Lines are normalised and hashed, the documents of each hash counted, and the lines of
frequent hashes dropped by their position. Only hashes and positions travel while lines
are counted and looked up; texts are joined with their dropped positions once.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrace.llm.common import matched, stored, texts_of

#: What is stripped from both ends of a line before lines are compared.
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line as it is compared: without blanks at its ends, A-Z lower-cased."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def drop_shared_lines(docs: DataFrame, documents: int = 10, chars: int = 1) -> DataFrame:
    """Each document without the lines that stand in at least `documents` documents.

    Lines end at \\n and are compared by line_key; those of fewer than `chars` characters
    always stay. A row is a document, so a repeated row counts again, and a line counts once
    for a document however often it stands there. A null or empty text is one empty line.
    An empty table gives an empty result. Returns doc_id, text, n_lines (before dropping)
    and n_dropped; other columns are left out.
    """
    texts = texts_of(docs).withColumn("digest", F.xxhash64("text"))
    key = line_key(F.col("line"))
    hashed = texts.select("doc_id", "digest", F.transform(_lines("text"), lambda x: F.when(F.char_length(line_key(x)) >= chars, F.md5(line_key(x)))).alias("keys"))
    found = hashed.select(F.explode(F.array_distinct("keys")).alias("key")).filter("key is not null")
    shared = stored(found.groupBy("key").agg(F.count("*").alias("weight")).filter(F.col("weight") >= documents), "shared-lines")

    spots = texts.select("doc_id", "digest", F.posexplode(_lines("text")).alias("at", "line"))
    spots = spots.filter(F.char_length(key) >= chars).select("doc_id", "digest", "at", F.md5(key).alias("key"))
    # Rows of one id and text lose the same lines, so they can share one list of positions.
    dropped = matched(spots, shared, "key").groupBy("doc_id", "digest").agg(F.array_sort(F.collect_set("at")).alias("dropped"))
    dropped = dropped.select(F.col("doc_id").alias("id"), F.col("digest").alias("of"), "dropped")
    both = texts.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("digest").eqNullSafe(F.col("of")), "left")
    return both.select(
        "doc_id",
        F.coalesce(_without("text", "dropped"), F.coalesce("text", F.lit(""))).alias("text"),
        F.size(_lines("text")).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _without(text: str, dropped: str) -> Column:
    """The text's lines without those at the dropped positions: what lies between one and the next, joined."""
    cuts = F.col(dropped)

    def rest(lines: Column) -> Column:
        before = F.concat(F.array(F.lit(-1)), cuts)
        after = F.concat(cuts, F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1))), "\n")

    # The lines are bound to a lambda's argument, so the text is split once and not for every gap.
    return F.when(cuts.isNotNull(), F.transform(F.array(_lines(text)), rest)[0])
