"""Which licence each file is under: from its own header, or from the licence file nearest above it.

Every line, and every run of a few lines, is compared with statements, notices and
titles of known licences by the cosine of their TF-IDF vectors.  The end of a
sentence closes a line too.  How rare a word is comes from all files.  Lines
that deny something state no licence.  An SPDX line is taken at its word.  A file
without a statement of its own is under the licence that a licence file
states in the nearest folder at or above its own.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popflow.sources.staging import staged

SIMILAR = 0.6  # least cosine
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"
LINES_TOGETHER = 10  # a statement may be wrapped over so many lines
LEAST_SHARE = 0.1  # of a line's squared weight that words of licences must have in a longer statement
DENIALS = {"not", "never", "except"}
_BREAK = r"[^\p{L}\p{N}]+"
_LINE_ENDS = r"\n|[.:;]\s"
_SPDX = "SPDX-License-Identifier:"
_SPDX_NAME = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?\)*"
_SPDX_TERMS = rf"{_SPDX}[ \t]*({_SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_NAME})*)"


def _notice(name: str, version: str) -> str:
    """What files under a GNU licence say."""
    return f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version"


# Statements, notices and titles by which common licences are named in files.
TEMPLATES = {
    "AGPL-3.0": [
        "GNU Affero General Public License Version 3, 19 November 2007",
        _notice("GNU Affero General Public License", "3"),
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
    ],
    "Artistic-2.0": ["The Artistic License 2.0"],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "BSD 2-Clause License",
    ],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
        "BSD 3-Clause License",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0",
        "Boost Software License Version 1.0, August 17th, 2003",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    ],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
    ],
    "CC-BY-NC-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under CC BY-NC 4.0",
    ],
    "CC-BY-SA-4.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Licensed under CC BY-SA 4.0",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related rights to this work",
        "CC0 1.0 Universal",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Eclipse Public License - v 2.0",
    ],
    "GPL-2.0": [
        "This program is licensed under the GNU General Public License, version 2",
        "GNU General Public License Version 2, June 1991",
        _notice("GNU General Public License", "2"),
    ],
    "GPL-3.0": [
        "This program is licensed under the GNU General Public License, version 3",
        "GNU General Public License Version 3, 29 June 2007",
        _notice("GNU General Public License", "3"),
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "Released under the ISC License",
    ],
    "LGPL-2.1": [
        "GNU Lesser General Public License Version 2.1, February 1999",
        _notice("GNU Lesser General Public License", "2.1"),
    ],
    "LGPL-3.0": [
        "This library is licensed under the GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License Version 3, 29 June 2007",
        _notice("GNU Lesser General Public License", "3"),
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "WTFPL": ["Do What The Fuck You Want To Public License"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"],
}
# Licences whose text is that of another and a further clause.
WITH_MORE_CLAUSES = {"BSD-2-Clause": "BSD-3-Clause"}


def words_of(text: str) -> list[str]:
    """The words that the comparison goes by."""
    return re.findall(r"[^\W_]+", text.lower())


def _line_words(line: Column) -> Column:
    return F.filter(F.split(F.lower(line), _BREAK), lambda w: w != "")


def _telling_words(templates: list[tuple[str, dict[str, float]]]) -> list[str]:
    """Words of which every line similar to a template has at least one.

    The others, chosen from the commonest on, weigh too little in any template to
    make a line similar by themselves.
    """
    weights: dict[str, float] = {}
    for _, vector in templates:
        for word, weight in vector.items():
            weights[word] = min(weight, weights.get(word, weight))
    left_out: set[str] = set()
    for word in sorted(weights, key=lambda w: (weights[w], w)):
        tried = left_out | {word}
        if all(sum(v[w] ** 2 for w in v if w in tried) < SIMILAR**2 * 0.99 * sum(x * x for x in v.values()) for _, v in templates):
            left_out = tried
    return sorted(set(weights) - left_out)


def _spdx_licenses(files: DataFrame) -> DataFrame:
    """``path, similarity, license`` of the files with an SPDX line, without its clauses on later versions."""
    terms = F.regexp_replace(F.regexp_extract("text", _SPDX_TERMS, 1), r"(-only|-or-later|\+)(?![\w.-])", "")
    return files.where(F.col("text").contains(_SPDX)).select("path", F.lit(1.0).alias("similarity"), terms.alias("license")).where("license != ''")


def stated_licenses(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """``path, license, similarity`` of the files with an SPDX line or lines like a template: the most similar one.

    Equal similarities go to the licence whose name comes last.
    """
    spark = files.sparkSession
    statements = [(name, Counter(words_of(t))) for name, texts in templates.items() for t in texts]
    vocabulary = sorted({w for _, counts in statements for w in counts})
    words = files.select(F.explode(F.array_append(F.array_distinct(_line_words(F.col("text"))), "")).alias("word"))
    in_files = staged(words.groupBy("word").agg(F.count("*").alias("n_files")), "license-words")
    having = {r.word: r.n_files for r in in_files.where(F.col("word").isin([*vocabulary, ""])).collect()}  # a row for each template word
    rarity = lambda n: math.log((1 + having.get("", 0)) / (1 + n)) + 1
    weight = {w: rarity(having.get(w, 0)) for w in vocabulary}
    vectors = [(name, {w: n * weight[w] for w, n in counts.items()}) for name, counts in statements]
    telling = F.array(*map(F.lit, _telling_words(vectors)))
    rows = [(w, i, name, not DENIALS.isdisjoint(v), x / math.sqrt(sum(y * y for y in v.values()))) for i, (name, v) in enumerate(vectors) for w, x in v.items()]
    parts = F.broadcast(spark.createDataFrame(rows, "word string, statement int, license string, may_deny boolean, part double"))

    # Only lines in reach of a telling word go on; each of their words is looked up once.
    lines = F.filter(F.transform(F.split("text", _LINE_ENDS), _line_words), lambda words: F.size(words) > 0)
    tells = F.transform("lines", lambda words: F.arrays_overlap(words, telling))
    likely = files.where(F.arrays_overlap(_line_words(F.col("text")), telling)).select("path", F.monotonically_increasing_id().alias("file"), lines.alias("lines")).withColumn("tells", tells)
    in_reach = lambda i: F.exists(F.slice("tells", F.greatest(i - (LINES_TOGETHER - 2), F.lit(1)), F.lit(2 * LINES_TOGETHER - 1)), lambda t: t)
    numbered = F.transform("lines", lambda words, i: F.struct(i.alias("line"), F.get("tells", i).alias("tells"), F.when(in_reach(i), words).alias("words")))
    near = staged(likely.select("path", "file", F.inline(numbered)).where("words IS NOT NULL"), "license-lines")
    rare = F.log(F.lit(1.0 + having.get("", 0)) / (1 + F.coalesce("n_files", F.lit(0)))) + 1
    words = near.select("path", "file", "line", "tells", F.explode("words").alias("word")).groupBy("path", "file", "line", "tells", "word").agg(F.count("*").alias("n"))
    weighed = staged(words.join(in_files, "word", "left").select(*words.columns, rare.alias("rare")), "license-terms")

    # All that follows groups by file and needs one shuffle.  Lines that consist of other words end a run.
    square = F.pow(F.col("n") * F.col("rare"), F.lit(2))
    of_line = Window.partitionBy("path", "file", "line")
    share = F.sum(F.when(F.col("word").isin(vocabulary), square)).over(of_line) / F.sum(square).over(of_line)
    kept = weighed.repartition("path", "file").withColumn("share", share).where(F.col("tells") | (F.col("share") >= LEAST_SHARE)).drop("share")
    kept = kept.withColumn("stretch", F.col("line") - F.dense_rank().over(Window.partitionBy("path", "file").orderBy("line")))
    stretch = Window.partitionBy("path", "file", "stretch")
    kept = kept.withColumn("begin", F.min("line").over(stretch)).withColumn("end", F.max("line").over(stretch))
    # Each word counts in every run of lines around it.
    run = ["path", "file", "first", "last"]
    firsts = F.explode(F.sequence(F.greatest(F.col("line") - (LINES_TOGETHER - 1), F.col("begin")), F.col("line"))).alias("first")
    lasts = F.explode(F.sequence(F.col("line"), F.least(F.col("first") + (LINES_TOGETHER - 1), F.col("end")))).alias("last")
    in_runs = kept.select("*", firsts).select("*", lasts)
    terms = in_runs.groupBy(*run, "word", "rare").agg((F.sum("n") * F.col("rare")).alias("x"), F.max("tells").alias("tells"))
    known = F.when(F.col("word").isin(vocabulary), F.struct("word", "x"))
    runs = terms.groupBy(*run).agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("length"), F.collect_list(known).alias("known"), F.max("tells").alias("tells"), F.max(F.col("word").isin(*DENIALS)).alias("denies"))
    shared = runs.where("tells").select(*run, "length", "denies", F.inline("known")).join(parts, "word").where("may_deny OR NOT denies").groupBy(*run, "length", "statement", "license").agg(F.sum(F.col("x") * F.col("part")).alias("shared"))
    alike = shared.withColumn("similarity", F.col("shared") / F.col("length")).where(F.col("similarity") >= SIMILAR)
    alike = alike.select("path", "similarity", "license").union(_spdx_licenses(files))
    best = alike.groupBy("path").agg(F.max(F.struct(F.round("similarity", 6).alias("similarity"), "license")).alias("best"), F.collect_set("license").alias("stated"))
    license_ = F.col("best.license")
    for part, whole in WITH_MORE_CLAUSES.items():
        license_ = F.when((F.col("best.license") == part) & F.array_contains("stated", whole), whole).otherwise(license_)
    return best.select("path", license_.alias("license"), "best.similarity")


def file_licenses(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """``files`` (``path, text``) without the text, with ``license, similarity, stated_in``.

    ``stated_in`` is the path whose text names the licence: the file's own, or
    that of the nearest licence file at or above its folder.  All three are null
    where there is none.  Of several licence files in one folder the
    most similar statement counts.  A null text states nothing, a null
    path is in no folder.  Rows with the same path count as one file.
    """
    files = files.drop("license", "similarity", "stated_in")
    own = staged(stated_licenses(files, templates), "stated")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    name = F.regexp_extract("path", "[^/]*$", 0)
    stated = own.where(name.rlike(LICENSE_FILE)).groupBy(folder.alias("above")).agg(F.max_by(F.struct("license", "similarity", F.col("path").alias("stated_in")), F.struct("similarity", "license", "path")).alias("inherited"))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("above")))
    folders = files.select(folder.alias("folder")).distinct().select("folder", F.inline(above))
    nearest = folders.join(stated, "above").groupBy("folder").agg(F.max_by("inherited", "depth").alias("inherited"))
    own = own.select("path", F.struct("license", "similarity", F.col("path").alias("stated_in")).alias("own"))
    found = files.drop("text").withColumn("folder", folder).join(own, "path", "left").join(nearest, "folder", "left")
    return found.select(*(c for c in files.columns if c != "text"), F.inline_outer(F.array(F.coalesce("own", "inherited"))))
