"""Find license notices and license texts: telling shingles retrieve them, all shingles verify them.

Texts are compared by their two-word shingles. A notice counts if enough of its shingles
stand together. So few may then be missing that of a slightly larger number, one at least is
there: these are a notice's telling shingles, and the text is searched for them alone. The
longest are taken, since long words are rare elsewhere. No notice is missed by this search.

Long license texts are looked for in passages, so that a part of one is found too.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import lru_cache
from importlib.resources import files
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrace.llm.common import texts_of

#: Notices as they stand in texts, by license.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This program is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
#: What licenses are called behind "under" or "under the".
NAMES = {
    "MIT": ["MIT License", "MIT licence"],
    "ISC": ["ISC License", "ISC licence"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero v1.0"],
}
for _id, _name, _short in [("GPL-2.0", "General", "GPL"), ("GPL-3.0", "General", "GPL"), ("LGPL-2.1", "Lesser General", "LGPL"), ("LGPL-3.0", "Lesser General", "LGPL"), ("AGPL-3.0", "Affero General", "AGPL")]:
    _v = _id.rpartition("-")[2].removesuffix(".0")
    _long = f"GNU {_name} Public License"
    NAMES[_id] = [f"{_long}, version {_v}", f"{_long} v{_v}", f"{_long} {_v}", f"version {_v} of the {_long}", f"terms of version {_v} of the {_long}", f"{_short}v{_v}", f"{_short} v{_v}", f"{_short} {_v}", f"{_short} version {_v}", f"GNU {_short} v{_v}", f"GNU {_short} version {_v}", f"GNU {_short}v{_v}"]
for _id, _name in [("CC-BY-4.0", "Attribution"), ("CC-BY-SA-4.0", "Attribution-ShareAlike"), ("CC-BY-NC-4.0", "Attribution-NonCommercial")]:
    NAMES[_id] = [_id, f"Creative Commons {_name} 4.0", f"Creative Commons {_id[3:]}"]
GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version."
)
#: Headers of source files.
HEADERS = {
    "GPL-2.0": GNU_HEADER.format("General", "2"),
    "GPL-3.0": GNU_HEADER.format("General", "3"),
    "LGPL-2.1": GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("Lesser General", "3"),
    "AGPL-3.0": GNU_HEADER.format("Affero General", "3"),
    "Apache-2.0": "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
}
#: License texts that are another one's but for names: (license, the other, old name, new name).
ALIKE = [
    ("AGPL-3.0", "GPL-3.0", "General Public License", "Affero General Public License"),
    ("CC-BY-4.0", "CC-BY-SA-4.0", "Attribution-ShareAlike", "Attribution"),
    ("CC-BY-NC-4.0", "CC-BY-SA-4.0", "Attribution-ShareAlike", "Attribution-NonCommercial"),
]
#: Words in a passage of a long license text; texts of up to WHOLE words stay whole.
PASSAGE, WHOLE = 100, 300


@lru_cache(1)
def _known() -> list[tuple[str, str, str]]:
    """(license, text, kind) of all that is looked for.

    A "name" must be there in full, or a mere mention would count; of a "notice" or a passage of
    the license's own "text" a part may be missing.
    """
    names = {(name, f"{under} {x}") for name, called in NAMES.items() for x in called for under in ("under", "under the")}
    names |= {(name, f"SPDX-License-Identifier: {name}") for name in NAMES}
    texts = {f.name.removesuffix(".txt"): " ".join(f.read_text("utf-8").split()) for f in files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")}
    texts |= {new: texts[old].replace(a, b).replace(a.upper(), b.upper()) for new, old, a, b in ALIKE}
    own = []
    for name, text in sorted(texts.items()):
        words = text.split()
        step = len(words) if len(words) <= WHOLE else ceil(len(words) / (len(words) // PASSAGE))
        own += [(name, " ".join(words[k : k + step + 1]), "text") for k in range(0, len(words), step)]
    return [(*r, "notice") for r in (*NOTICES.items(), *HEADERS.items())] + [(*r, "name") for r in sorted(names)] + own


def _shingles(text: Column) -> Column:
    """The words that make shingles; letters and digits make words, case does not matter."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


HASHES = "if(size(w) < 2, cast(array() as array<bigint>), transform(sequence(0, size(w) - 2), i -> xxhash64(w[i], w[i + 1])))"


def _confused(rows: list, least_share: float) -> list[list[list[int]] | None]:
    """For each notice, sets of shingles of which one each must be there; None if nothing tells it.

    Where another license's notice or text holds enough of this one's shingles, one that the
    other lacks must be there.
    """
    others = []
    for k, r in enumerate(rows):  # passages of two licenses are cut at different words, so neighbours count too
        near = [x for x in rows[max(k - 1, 0) : k + 2] if r["kind"] == x["kind"] == "text" and x["license"] == r["license"]] or [r]
        others.append((r["license"], r["kind"] == "text", {h for x in near for h in x["h"]}))
    holders = defaultdict(list)
    for k, (_, _, h) in enumerate(others):
        for x in h:
            holders[x].append(k)
    out = []
    for r in rows:
        h = set(r["h"])
        shared = Counter(k for x in h for k in holders[x])
        alike = [others[k] for k, n in shared.items() if n >= least_share * len(h)]
        # A text may well quote another license's notice in full; that still is one.
        apart = {frozenset(h - x) for name, text, x in alike if name != r["license"] and (h - x or text == (r["kind"] == "text"))}
        out.append(None if frozenset() in apart else [sorted(x) for x in apart])
    return out


def find_notices(docs: DataFrame, notices: dict[str, str] | None = None, least_share: float = 0.85) -> DataFrame:
    """License notices in each text: doc_id, license, share, n_windows.

    Looks for common wordings, headers of source files and the licenses' own texts, or for
    `notices` only. share is the largest part of a notice's shingles found together
    (`least_share` or more); n_windows counts the telling shingles around which one was found.
    Notices need two words or more. What two licenses have in common tells neither. A text
    that is null, empty or without a notice has no row; rows that repeat a doc_id are taken
    together.
    """
    spark = docs.sparkSession
    given = _known() if notices is None else [(k, v, "notice") for k, v in notices.items()]
    rows = spark.createDataFrame([(k, *r) for k, r in enumerate(given)], "k int, license string, text string, kind string").withColumn("w", _shingles(F.col("text")))
    rows = [r for r in rows.select("k", "license", "kind", "w", F.expr(HASHES).alias("h")).orderBy("k").collect() if r["h"]]
    known = []
    for r, apart in zip(rows, _confused(rows, least_share)):
        if apart is not None:
            length = {h: len(a) + len(b) for h, a, b in zip(r["h"], r["w"], r["w"][1:])}
            least = 1.0 if r["kind"] == "name" else least_share
            missing = sum(k / len(length) >= least for k in range(len(length)))  # so many may be
            telling = sorted(length, key=lambda h: (-length[h], h))[: missing + 1]
            known.append((r["license"], len(r["h"]) + len(r["h"]) // 4, sorted(length), apart, least, telling))
    notice = spark.createDataFrame(known, "license string, around int, notice array<bigint>, apart array<array<bigint>>, least double, telling array<bigint>")
    notice = notice.select("license", "around", "notice", "apart", "least", F.explode("telling").alias("shingle"))

    telling = ", ".join(f"{h}L" if h > -(1 << 63) else "null" for h in sorted({h for *_, t in known for h in t})) or "null"
    most = max((x[1] for x in known), default=0)
    hashed = texts_of(docs).filter("text is not null").withColumn("w", _shingles(F.col("text"))).select("doc_id", F.expr(HASHES).alias("h"))
    at = f"filter(transform(h, (x, i) -> if(x in ({telling}), i, null)), i -> i is not null)"
    near = f"transform({at}, i -> struct(h[i] as shingle, least(i, {most}) as at, slice(h, greatest(i - {most}, 0) + 1, {2 * most + 1}) as near))"
    # explode() would add a filter below the projections and compute the hashes again for it.
    places = hashed.select("doc_id", F.explode_outer(F.expr(near)).alias("x")).select("doc_id", "x.*").filter("shingle is not null")
    found = places.join(F.broadcast(notice), "shingle").withColumn("near", F.expr("slice(near, greatest(at - around, 0) + 1, least(at, around) + around + 1)"))
    found = found.filter("forall(apart, x -> arrays_overlap(x, near))").select("doc_id", "license", "least", F.expr("size(array_intersect(notice, near)) / size(notice)").alias("share"))
    return found.filter(F.col("share") >= F.col("least")).groupBy("doc_id", "license").agg(F.max("share").alias("share"), F.count("*").alias("n_windows"))
