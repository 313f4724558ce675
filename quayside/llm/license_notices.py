"""Licence notices in texts, found by comparing passages with licence templates.

Passages and templates are compared by the Dice coefficient over their word
bigrams. A template meets every line, every paragraph and every run of as many
words as it has itself, so a notice is found alone on its line, among other
words and across line ends. Where matches overlap, the one with the most
agreeing bigrams, less the differing ones, is the notice.

A passage like a template misses few of its bigrams: it has one of any set
that is larger than what it may miss. The set with the longest words is taken,
and texts without any of these words, or any of these bigrams, are passed over
early. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.tables import read_table

THRESHOLD = 0.8

# Usual wordings of public licences and of the notices that refer to them, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                     "the following conditions are met:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                         "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                         "option) any later version."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]

# Licences by the names that short notices call them.
NAMES = [
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("Zlib", "zlib License"), ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("Unlicense", "Unlicense"),
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0 License"),
    ("MPL-2.0", "Mozilla Public License 2.0"), ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("EPL-1.0", "Eclipse Public License 1.0"), ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EUPL-1.2", "European Union Public Licence 1.2"), ("Artistic-2.0", "Artistic License 2.0"),
]
GNU = [("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
       ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
for _id, _kind, _version in GNU:
    _name = f"GNU {_kind} Public License"
    NAMES += [(f"{_id}-only", f"{_name}, version {_version}"), (f"{_id}-only", f"{_name} v{_version.split('.')[0]}.{_id[-1]}"),
              (f"{_id}-or-later", f"{_name}, version {_version} or later"),
              (f"{_id}-or-later", f"{_name}, version {_version} or any later version")]
    for _work in ("program", "library"):
        _terms = f"This {_work} is free software: you can redistribute it and/or modify it under the terms of the {_name}"
        TEMPLATES += [
            (f"{_id}-or-later", f"{_terms} as published by the Free Software Foundation, either version {_version} of the License, "
                                "or (at your option) any later version."),
            (f"{_id}-only", f"{_terms} as published by the Free Software Foundation, version {_version} of the License."),
            (f"{_id}-only", f"{_terms} version {_version} as published by the Free Software Foundation.")]
for _terms, _long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version, _reach in (("4.0", "International"), ("3.0", "Unported")):
        TEMPLATES += [(f"CC-{_terms}-{_version}", f"Licensed under CC {_terms} {_version}."),
                      (f"CC-{_terms}-{_version}", f"Licensed under a Creative Commons {_long} {_version} {_reach} License.")]
TEMPLATES += [(_id, f"{_lead} under the {_name}.") for _id, _name in NAMES for _lead in ("Licensed", "Released")]
TEMPLATES += [(_id, f"SPDX-License-Identifier: {_id}") for _id in sorted({_id for _id, _ in TEMPLATES})]


def _words(text: Column) -> Column:
    """The words of a text: lower-cased runs of letters and digits."""
    return F.split(F.lower(F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))), " ")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _bigrams(words: Column) -> Column:
    """Hashes of the pairs of neighbouring words, in order."""
    return _once(words, lambda words: F.zip_with(
        F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words)), lambda one, two: F.xxhash64(one, two)))


def _parts(text: Column, end: str) -> Column:
    """The parts of a text between matches of ``end``: the number of its first bigram and how many it has."""
    marked = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "\u0001", " "), end, "\u0001"), r"[^\p{L}\p{N}\x01]+", " ")
    tokens = F.filter(F.split(F.regexp_replace(marked, "\u0001", " \u0001 "), " "), lambda token: token != "")

    def ends(tokens: Column) -> Column:
        marks = F.filter(F.transform(tokens, lambda token, i: F.when(token == "\u0001", i)), lambda i: i.isNotNull())
        return F.concat(F.transform(marks, lambda i, k: i - k), F.array(F.size(F.filter(tokens, lambda token: token != "\u0001"))))

    def between(ends: Column) -> Column:
        begins = F.concat(F.array(F.lit(0)), F.slice(ends, F.lit(1), F.size(ends) - 1))
        return F.filter(F.zip_with(begins, ends, lambda a, b: F.struct(a.alias("first"), (b - a - 1).alias("own"))),
                        lambda part: part.own > 0)
    return _once(_once(tokens, ends), between)


def license_notices(docs: DataFrame, templates: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Passages of ``docs`` (``doc_id, text``) that match a template (``license, template``).

    A repeated bigram counts in a passage's size each time and matches once.
    Returns every notice once, with its best template: ``doc_id, passage,
    license, similarity``; equal matches go to the first identifier. Null and
    empty texts and texts of one word match nothing; repeated rows of ``docs``
    give repeated matches. ``templates`` is a list for people to keep, of
    hundreds of rows: its longest words reach the driver.
    """
    bound = threshold / (2 - threshold)  # the least ratio of sizes, and the least share of a template's bigrams in a match
    known = (templates.where("license IS NOT NULL").select("license", _words(F.col("template")).alias("words")).distinct()
             .where("size(words) > 1").withColumn("size", F.size("words") - 1))
    longest = F.zip_with(F.slice("words", F.lit(1), F.col("size")), F.slice("words", F.lit(2), F.col("size")), lambda one, two: F.struct(
        F.greatest(F.length(one), F.length(two)).alias("n"), F.when(F.length(one) > F.length(two), one).otherwise(two).alias("word"),
        F.xxhash64(one, two).alias("pair")))
    telling = F.slice(F.reverse(F.array_sort(longest)), F.lit(1), F.floor(F.col("size") * (1 - bound)).cast("int") + 1)
    words, pairs = known.select(telling.alias("telling")).agg(
        *[F.array_distinct(F.flatten(F.collect_list(F.col("telling")[name]))) for name in ("word", "pair")]).first()
    known = known.select("license", "size", _bigrams(F.col("words")).alias("known"))

    text = F.col("text")
    some = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.cast("string").alias("text"))
            .withColumn("words", _words(text))
            .where(F.arrays_overlap("words", F.array(*map(F.lit, words)).cast("array<string>")))
            .select("doc_id", "text", _bigrams(F.col("words")).alias("pairs"))
            .where(F.arrays_overlap("pairs", F.array(*map(F.lit, pairs)).cast("array<long>")))
            .select(F.monotonically_increasing_id().alias("place"), "doc_id", "text", "pairs",
                    F.array_union(_parts(text, r"\r?\n"), _parts(text, r"\r?\n[ \t]*\r?\n")).alias("parts")))
    enough = F.size(F.array_intersect("known", "pairs")) >= bound * F.col("size")
    hits = F.filter(F.transform("pairs", lambda pair, i: F.struct(i.alias("at"), F.array_position("known", pair).alias("which"))),
                    lambda hit: hit.which > 0)

    def match(near: Column, first: Column, own: Column) -> Column:
        inside = F.filter(near, lambda hit: (hit["at"] >= first) & (hit["at"] < first + own))
        return F.struct(first.alias("first"), own.alias("own"), F.size(F.array_distinct(inside["which"])).alias("common"))

    size = F.col("size")
    lines = F.transform(F.filter("parts", lambda part: part.own.between(size * bound, size / bound)),
                        lambda part: match(F.col("hits"), part["first"], part.own))
    runs = F.transform("hits", lambda hit, k: match(F.slice("hits", k + 1, size), hit["at"], size))
    similarity = 2 * F.col("common") / (F.col("own") + size)
    found = (some.join(F.broadcast(known), enough).withColumn("hits", hits)
             .select("place", "doc_id", "text", "license", "size", F.explode(F.concat(lines, runs)).alias("match"))
             .select("place", "doc_id", "text", "license", "size", "match.*")
             .where(similarity >= threshold)
             .select("place", "doc_id", "text", F.struct(
                 (F.col("own") + size - 3 * F.col("common")).alias("less"), (-similarity).alias("unlike"), "license", "first", "own").alias("match")))
    apart = lambda a, b: (a["first"] > b["first"] + b.own) | (b["first"] > a["first"] + a.own)
    kept = F.aggregate("matches", F.slice("matches", 1, 0), lambda best, match: F.when(
        F.forall(best, lambda other: apart(match, other)), F.concat(best, F.array(match))).otherwise(best))
    pieces = F.split("text", r"(?<![\p{L}\p{N}])(?=[\p{L}\p{N}])")  # each word with what follows it
    before = F.when(F.col("text").rlike(r"^[^\p{L}\p{N}]"), 1).otherwise(0)
    passage = F.array_join(F.slice("pieces", F.col("notice.first") + before + 1, F.col("notice.own") + 1), "")
    return (found.groupBy("place").agg(F.first("doc_id").alias("doc_id"), F.first("text").alias("text"),
                                       F.array_sort(F.collect_set("match")).alias("matches"))
            .select("doc_id", "text", pieces.alias("pieces"), F.explode(kept).alias("notice"))
            .select("doc_id", F.regexp_replace(passage, r"[\s(\[{]+$", "").alias("passage"), "notice.license",
                    (-F.col("notice.unlike")).alias("similarity")))


def license_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    templates = spark.createDataFrame(TEMPLATES, "license string, template string")
    return license_notices(read_table(spark, tables_dir, "documents"), templates)
