"""Find licence notices in texts.

Texts and notices are cut into overlapping windows of eight words.  A text's
windows begin at every fourth word and a notice's at every word, so a text
window inside a quoted notice has an exact counterpart.  Windows are looked up
by single MinHash values: two windows share one with a probability equal to
their similarity, and the worst case, a notice of five words in a window of
eight, has 4/7; all 14 values then miss it once in 140,000.  What the lookup
retrieves is verified by the share of the notice's word pairs that stand in the
retrieved windows and their surroundings, in the notice's order: at nearly the
same distance from their places in the notice.  So two notices side by side can't
pass for a third made of their words.  Notices of neighbouring licences differ in
a word or two, so the pairs with a version or a term such as NonCommercial must
all be there.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import words

_GNU = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"),
        "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Notices by licence; several may stand for one.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"],
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
    "ISC": ["Released under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Licensed under the Mozilla Public License, version 2.0"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0",
                "made available under the terms of the Eclipse Public License v. 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["Licensed under CC0 1.0", "This work is licensed under a Creative Commons CC0 1.0 Universal License"],
} | {
    name: [f"This work is licensed under the GNU {kind} Public License, version {version}",
           f"under the terms of the GNU {kind} Public License as published by the Free Software Foundation, either "
           f"version {version} of the License, or (at your option) any later version"]
    for name, (kind, version) in _GNU.items()
} | {
    f"CC-{short}-{version}": [f"Licensed under CC {short} {version}",
                              f"This work is licensed under a Creative Commons {long} {version} {scope} License"]
    for short, long in _CREATIVE_COMMONS.items() for version, scope in (("4.0", "International"), ("3.0", "Unported"))
}
#: Words that tell a licence from its neighbours, together with the word before them or the one after them.
TELLING_AFTER = r"^(?:\d.*|general|sa|nc|nd|sharealike|noncommercial|noderivatives)$"
TELLING_BEFORE = r"^(?:apache|mit|isc|mozilla|eclipse|boost|cc0)$"
#: Pairs of neighbouring words in a window of eight words, and the step between a text's windows.
WINDOW_PAIRS, STEP = 7, 4
#: Word pairs that a text window brings along on each side, for the verification.
MARGIN = 8
#: Words that a text may add to a notice or leave out.
DRIFT = 2
VALUES = 14
MIN_CONTAINMENT = 0.75
#: The notices' values are part of the plan and their table is broadcast; this bounds both.
MAX_NOTICE_CHARS = 100_000


def _with_pairs(texts: DataFrame, *keep: str) -> DataFrame:
    """``pairs``: hashes of neighbouring words, without regard to case and punctuation.

    The words are a column of their own, since a lambda would split the text
    anew for each word.
    """
    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}.]+|\.(?!\d)", " ")
    following = F.slice("plain", 2, F.greatest(F.size("plain") - 1, F.lit(0)))
    return (texts.select(*keep, words(plain).alias("plain"))
            .select(*keep, "plain", F.transform(following, lambda word, i: F.xxhash64(F.get("plain", i), word)).alias("pairs")))


def _min_hashes(pairs: str) -> list[Column]:
    """The MinHash values of a window.

    Under the permutation ``x -> x xor mask`` of already random hashes the
    minimum is a random element of the window.  Each value is tagged by its
    permutation.
    """
    values = []
    for i in range(VALUES):
        mask = F.xxhash64(F.lit(i))
        permuted = [F.get(pairs, j).bitwiseXOR(mask) for j in range(WINDOW_PAIRS)]
        values.append(F.least(*permuted).bitwiseXOR(F.lit(i)))
    return values


def notice_table(spark, notices: dict[str, list[str]]) -> DataFrame:
    """``notice, license, pairs, telling`` of every notice of three words or more; ``telling`` are the pairs it must have."""
    listed = [(license, text) for license, texts in notices.items() for text in texts if len(re.findall(r"\w+", text)) > 2]
    if sum(len(text) for _, text in listed) > MAX_NOTICE_CHARS:
        raise ValueError(f"the notices have more than {MAX_NOTICE_CHARS} characters")
    rows = [(i, license, text) for i, (license, text) in enumerate(listed)]
    tells = lambda pair, i: F.get("plain", i).rlike(TELLING_BEFORE) | F.get("plain", i + 1).rlike(TELLING_AFTER)
    return (_with_pairs(spark.createDataFrame(rows, "notice int, license string, text string"), "notice", "license")
            .select("notice", "license", "pairs",
                    F.array_distinct(F.filter("pairs", tells)).alias("telling")))


def _windows(docs: DataFrame, known_pairs: list[int]) -> DataFrame:
    """``doc_id, at, window, start, around``: the windows of each text that hold a word pair of some notice.

    The minimum of a window is one of its pairs, so others can't share a value with a notice.
    """
    places = F.filter(F.transform("pairs", lambda pair, i: F.when(pair.isin(known_pairs), i)), lambda i: i.isNotNull())
    covering = lambda i: F.filter(F.array(i - i % STEP, i - i % STEP - STEP), lambda at: (at >= 0) & (i - at < WINDOW_PAIRS))
    start = lambda at: F.greatest(at - MARGIN, F.lit(0))
    # A filter on these arrays, such as explode() adds, would move down to the texts and compute them word by word.
    return (_with_pairs(docs, "doc_id").select("doc_id", "pairs", places.alias("places"))
            .select("doc_id", F.explode_outer(F.transform(
                F.array_distinct(F.flatten(F.transform("places", covering))),
                lambda at: F.struct(at.alias("at"), F.slice("pairs", at + 1, WINDOW_PAIRS).alias("window"), start(at).alias("start"),
                                    F.slice("pairs", start(at) + 1, at - start(at) + WINDOW_PAIRS + MARGIN).alias("around")))).alias("w"))
            .where("w is not null").select("doc_id", "w.*"))


def find_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """``doc_id, license, containment, at`` of the licences that each document states.

    ``containment`` is the share of the best notice's word pairs found, and
    ``at`` about the word where it begins.  Null and empty texts state none.
    Rows that repeat an id are reported together.
    """
    known = notice_table(docs.sparkSession, notices or NOTICES)
    last = F.greatest(F.size("pairs") - WINDOW_PAIRS, F.lit(0))
    entries = (known.select("notice", F.explode(F.transform(
        F.sequence(F.lit(0), last), lambda i: F.slice("pairs", i + 1, WINDOW_PAIRS))).alias("window"))
        .select("notice", F.posexplode(F.array(*_min_hashes("window"))).alias("permutation", "value")).distinct())
    values = {i: [] for i in range(VALUES)}
    for row in entries.select("permutation", "value").distinct().collect():
        values[row["permutation"]].append(row["value"])
    of_notice = reduce(or_, (value.isin(values[i]) for i, value in enumerate(_min_hashes("window"))))
    placed = known.select("notice", "license", F.size(F.array_distinct("pairs")).alias("n_pairs"), F.size("telling").alias("n_telling"),
                          "telling", F.posexplode("pairs").alias("place", "pair"))
    placed = placed.withColumn("tells", F.array_contains("telling", F.col("pair"))).drop("telling")
    known_pairs = [row["pair"] for row in placed.select("pair").distinct().collect()]
    windows = (_windows(docs, known_pairs).where(of_notice)
               .select("doc_id", "at", "start", "around", F.explode(F.array(*_min_hashes("window"))).alias("value")))
    retrieved = windows.join(F.broadcast(entries), "value").select("doc_id", "at", "start", "around", "notice").distinct()
    # Places that drift by no more than DRIFT fall into one of two overlapping ranges.
    shift = F.col("start") + F.col("i") - F.col("place")
    ranges = F.explode(F.array(*[F.floor((shift + half) / (2 * DRIFT)) * 2 + int(half > 0) for half in (0, DRIFT)]))
    verified = (retrieved.select("doc_id", "at", "start", "notice", F.posexplode("around").alias("i", "pair"))
                .join(F.broadcast(placed), ["notice", "pair"])
                .select("doc_id", "license", "notice", "n_pairs", "n_telling", "pair", "tells", "at", ranges.alias("range"))
                .groupBy("doc_id", "license", "notice", "n_pairs", "n_telling", "range")
                .agg(F.size(F.collect_set("pair")).alias("found"),
                     F.size(F.collect_set(F.when(F.col("tells"), F.col("pair")))).alias("found_telling"),
                     F.min("at").cast("long").alias("at"))
                .withColumn("containment", F.col("found") / F.col("n_pairs"))
                .where((F.col("containment") >= MIN_CONTAINMENT) & (F.col("found_telling") == F.col("n_telling"))))
    return (verified.groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"), F.min("at").alias("at")))
