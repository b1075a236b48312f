"""Find each file's licence: from its own notice, or from the nearest directory above that has a licence file.

Lines, and spans of a notice's length that may cross line breaks, are compared
with notices of known licences by the cosine of sparse TF-IDF vectors.  Words of
low weight cannot reach the threshold by themselves, so only lines and spans
that contain one of the remaining words are taken apart.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drylands.llm.common import broadcast_if_small, materialise

#: Usual notices by SPDX name.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU General Public License, either version 3 of the License, or any later version"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, "
     "either version 3 of the License, or (at your option) any later version"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "GNU General Public License, either version 2 of the License, or any later version"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, "
     "either version 2 of the License, or (at your option) any later version"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
     "either version 2.1 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
     "either version 3 of the License, or (at your option) any later version"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
     "either version 3 of the License, or (at your option) any later version"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("proprietary", "All rights reserved."),
)
#: Words of these notices that ordinary texts are full of.
COMMON = frozenset("a all and any are as at be by can either for free in is it may not of option or person published that the "
                   "this to under use version with without work you your".split())
TOKEN = r"[a-z0-9](?:[a-z0-9.+-]*[a-z0-9])?"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"
THRESHOLD = 0.8


def weights(notices=NOTICES) -> tuple[dict[str, float], list[dict[str, float]], float]:
    """Inverse document frequency of each word, unit TF-IDF vector of each notice, and the frequency of unknown words."""
    counts = [Counter(re.findall(TOKEN, text.lower())) for _, text in notices]
    seen = Counter(w for c in counts for w in c)
    idf = {w: math.log((1 + len(counts)) / (1 + n)) + 1 for w, n in seen.items()}
    vectors = []
    for c in counts:
        norm = math.sqrt(sum((n * idf[w]) ** 2 for w, n in c.items()))
        vectors.append({w: n * idf[w] / norm for w, n in c.items()})
    return idf, vectors, math.log(1 + len(counts)) + 1


def anchors(vectors: list[dict[str, float]], threshold: float) -> list[str]:
    """Words of which any line that reaches the threshold contains one.

    What a line shares with a notice besides its anchors has a cosine below the
    threshold.  Numbers, then common and short words are left out first.
    """
    out = set()
    for vector in vectors:
        spare = threshold ** 2 * 0.999
        for word in sorted(vector, key=lambda w: (not w.isdigit(), w not in COMMON, len(w), w)):
            spare -= vector[word] ** 2
            if spare <= 0:
                out.add(word)
    return sorted(w for w in out if not any(o != w and o in w for o in out))


def aligned_spans(words: Column, anchored: list[str]) -> Column:
    """Spans of ``words`` that would match a notice word for word, laid out from each word they may share.

    "All rights reserved" counts only as a line of its own: inside a text it
    also stands beside other licences' notices.
    """
    places: dict[str, set] = {}
    for name, notice in NOTICES:
        listed = re.findall(TOKEN, notice.lower())
        for i, word in enumerate(listed):
            if name != "proprietary" and any(a in word for a in anchored):
                places.setdefault(word, set()).add((i, len(listed)))
    layouts = F.create_map(*[c for word, at in sorted(places.items()) for c in (
        F.lit(word), F.array(*[F.struct(F.lit(i).alias("before"), F.lit(n).alias("size")) for i, n in sorted(at)]))])
    hits = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda h: h["word"].isin(*places))
    return F.array_distinct(F.flatten(F.transform(hits, lambda h: F.transform(
        F.element_at(layouts, h["word"]),
        lambda p: F.slice(words, F.greatest(h["at"] - p["before"], F.lit(0)) + 1, p["size"])))))


def own_notices(spark: SparkSession, files: DataFrame, threshold: float) -> DataFrame:
    """Rows (path, licence, similarity) of files (path, text) with a line or span like a known notice."""
    idf, vectors, unknown = weights()
    words = spark.createDataFrame([(w, f, [v.get(w, 0.0) for v in vectors]) for w, f in idf.items()],
                                  "word string, idf double, notices array<double>")
    anchored = anchors(vectors, threshold)
    has_anchor = lambda c: reduce(Column.__or__, [F.contains(c, F.lit(a)) for a in anchored])
    words_of = lambda c: F.regexp_extract_all(c, F.lit(TOKEN), F.lit(0))
    files = files.select("path", F.lower("text").alias("text"))
    files = files.where(has_anchor(F.col("text")))
    lines = files.select("path", F.posexplode(F.split("text", r"\R")).alias("line", "text")).where(
        has_anchor(F.col("text"))).select("path", "line", words_of(F.col("text")).alias("words"))
    spans = files.select("path", words_of(F.col("text")).alias("words")).select(
        "path", F.posexplode(aligned_spans(F.col("words"), anchored)).alias("line", "words"))
    terms = (lines.union(spans.select("path", -1 - F.col("line"), "words"))
             .select("path", "line", F.explode("words").alias("word"))
             .groupBy("path", "line", "word").count().join(F.broadcast(words), "word", "left"))
    weight = F.col("count") * F.coalesce("idf", F.lit(unknown))
    similar = terms.groupBy("path", "line").agg(
        F.sqrt(F.sum(weight * weight)).alias("norm"),
        *[F.sum(weight * F.coalesce(F.col("notices")[i], F.lit(0.0))).alias(f"n{i}") for i in range(len(vectors))])
    best = F.array_max(F.array(*[F.struct((F.col(f"n{i}") / F.col("norm")).alias("similarity"), F.lit(name).alias("licence"))
                                 for i, (name, _) in enumerate(NOTICES)]))
    return similar.groupBy("path").agg(F.max(best).alias("best")).where(F.col("best.similarity") >= threshold).select(
        "path", "best.licence", "best.similarity")


def find_licences(files: DataFrame, key: str = "doc_id", path: str = "path", text: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """Rows (key, path, licence, similarity, origin, directory), one per input row.

    ``origin`` is ``own`` for a notice in the file, ``inherited`` for the
    licence file of the nearest directory above, in ``directory``, and null if
    there is neither.  Equally similar notices, and licence files of one
    directory, go by similarity, then name.  Rows that share a path count as
    one file.  Null and empty texts have no notice; a null path inherits
    nothing.  An empty table gives an empty one.  Other columns are not read,
    whatever their names.
    """
    spark = files.sparkSession
    files = files.select(F.col(key).alias("id"), F.col(path).alias("path"), F.col(text).alias("text"))
    own = materialise(own_notices(spark, files, threshold), "notices")
    folder = lambda c: F.regexp_extract(c, r"(?s)^(.*)/[^/]*$", 1)
    granted = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder(F.col("path")).alias("above")).agg(
        F.max(F.struct("similarity", "licence")).alias("grant"))
    # Directories are few against files, so ancestors are looked up once for each directory.
    steps = F.split("folder", "/")
    above = files.select(folder(F.col("path")).alias("folder")).where("folder is not null").distinct().select(
        "folder", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth")).withColumn(
        "above", F.array_join(F.slice(F.split("folder", "/"), F.lit(1), F.col("depth")), "/"))
    nearest = above.join(granted, "above").groupBy("folder").agg(
        F.max(F.struct("depth", "above", "grant")).alias("from"))
    return (files.select("id", "path", folder(F.col("path")).alias("folder"))
            .join(broadcast_if_small(own), "path", "left")
            .join(broadcast_if_small(materialise(nearest, "folders")), "folder", "left")
            .select(F.col("id").alias(key), F.col("path").alias(path),
                    F.coalesce("licence", "from.grant.licence").alias("licence"),
                    F.coalesce("similarity", "from.grant.similarity").alias("similarity"),
                    F.when(F.col("licence").isNotNull(), "own").when(F.col("from").isNotNull(), "inherited").alias("origin"),
                    F.when(F.col("licence").isNull(), F.col("from.above")).alias("directory")))
