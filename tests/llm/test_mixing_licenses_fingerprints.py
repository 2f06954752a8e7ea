"""The mix of sources, licences of files, and fingerprints of edited texts."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from popflow.llm import edit_fingerprints, licenses, mixing
from tests.llm.rows import documents, odd_documents


def targets(sizes: dict[str, int]) -> dict[str, float]:
    """Shares by weight; what a full source can't take goes to the others, until none is over."""
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes))}
    left, open_, out = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return out


def test_each_source_comes_near_its_target(spark):
    rng = random.Random(9)
    sizes = {"a": 900, "b": 40, "c": 300, "d": 5, "é": 120}
    rows = [(i * 10 + k, "word " * rng.randint(1, 30), source) for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).toPandas()
    again = mixing.mix(docs.repartition(7)).toPandas()
    assert found.set_index("doc_id").copies.sort_index().equals(again.set_index("doc_id").copies.sort_index())
    assert found.copies.between(0, 2).all()
    want = targets(found.groupby("source")["size"].sum().to_dict())
    for source, own in found.groupby("source"):
        assert abs(own.target.iloc[0] - want[source]) < 1e-6
        assert abs((own["size"] * own.copies).sum() - want[source]) <= 30


def test_odd_rows_in_a_mix(spark):
    docs = odd_documents(spark)
    found = mixing.mix(docs)
    assert found.count() == docs.count() and found.where("source IS NULL").count() == 3
    assert mixing.mix(documents(spark, [])).count() == 0
    assert found.where("copies > 2").isEmpty()


def test_nearest_license_file_counts(spark):
    files = [
        ("a/LICENSE", "MIT License\n\nReleased under the MIT License"),
        ("a/b/COPYING", "GNU General Public License\nVersion 3, 29 June 2007\n\nlicensed under the GNU General Public License, version 3"),
        ("a/x.py", "print()"),
        ("a/b/c/y.py", "print()"),
        ("a/b/z.py", "# Licensed under the Apache License, Version 2.0\nprint()"),
        ("d/w.py", "a licence to print"),
        ("d/null.py", None),
        (None, "Released under the MIT License"),
    ]
    found = {r.path: (r.license, r.stated_in) for r in licenses.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["a/x.py"] == ("MIT", "a/LICENSE")
    assert found["a/b/c/y.py"] == ("GPL-3.0", "a/b/COPYING")
    assert found["a/b/z.py"] == ("Apache-2.0", "a/b/z.py")
    assert found["d/w.py"] == found["d/null.py"] == found[None] == (None, None)
    nothing = spark.createDataFrame([], "path string, text string, license string")
    assert licenses.file_licenses(nothing).count() == 0


def test_statements_among_ordinary_words_and_over_lines(spark):
    ordinary = "this file is ours and you can find more of it on the site"
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."
    mit = licenses.TEMPLATES["MIT"][2]
    files = [(f"plain/{i}", ordinary) for i in range(300)] + [
        ("sentence", "This file is released under the MIT License and you can find more of it on the site"),
        ("wrapped", f"{gpl}\nprint()"),
        ("one line", f"MIT License Copyright (c) 2020 Somebody {mit}: The above copyright notice shall be included in all copies. print()"),
        ("spdx", "// SPDX-License-Identifier: MIT\nprint()"),
        ("spdx of two", "/* SPDX-License-Identifier: (GPL-2.0-or-later OR ISC) */"),
    ]
    found = {r.path: r.license for r in licenses.stated_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"sentence": "MIT", "wrapped": "GPL-3.0", "one line": "MIT", "spdx": "MIT", "spdx of two": "(GPL-2.0 OR ISC)"}


def test_licences_that_share_their_words(spark):
    opening = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
    two = opening + "1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions in binary form must reproduce the above copyright notice.\n"
    three = two + "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission.\n"
    boost = "Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software and accompanying documentation covered by\nthis license (the \"Software\") to use, reproduce, display, distribute"
    files = [(f"plain/{i}", "this file is not ours and you can find more of it on the site") for i in range(300)]
    files += [("two", two), ("three", three), ("boost", boost), ("denied", "This file is not released under the MIT License"), ("by word", " ".join(licenses.TEMPLATES["GPL-2.0"][2].split()).replace(" ", "\n", 8))]
    found = {r.path: r.license for r in licenses.stated_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"two": "BSD-2-Clause", "three": "BSD-3-Clause", "boost": "BSL-1.0", "by word": "GPL-2.0"}


def test_similarities_equal_plain_cosines(spark):
    rng = random.Random(12)
    templates = {"A": ["red green blue license", "some rather longer red license text"], "B": ["green notice of terms"]}
    words = "red green blue license notice of terms and other words that files have some text".split()
    files = [(str(i), "\n".join(" ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(rng.randint(1, 4)))) for i in range(80)]
    having = Counter(w for _, text in files for w in set(text.split()))
    rarity = lambda w: math.log((1 + len(files)) / (1 + having[w])) + 1
    vector = lambda text: {w: n * rarity(w) for w, n in Counter(text.split()).items()}
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    expected = {}
    for path, text in files:
        lines, best = text.split("\n"), 0
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                own = vector(" ".join(lines[i:j]))
                for t in (vector(t) for texts in templates.values() for t in texts):
                    best = max(best, sum(x * t.get(w, 0) for w, x in own.items()) / length(own) / length(t))
        if best >= licenses.SIMILAR:
            expected[path] = best
    found = licenses.stated_licenses(spark.createDataFrame(files, "path string, text string"), templates).collect()
    assert {r.path for r in found} == set(expected) and len(expected) > 5
    assert all(abs(r.similarity - expected[r.path]) < 1e-6 for r in found)


def test_likeness_falls_with_edits_and_moves(spark):
    rng = random.Random(10)
    words = [f"w{rng.randrange(900)}" for _ in range(600)]
    fewer = [w for w in words if rng.random() > 0.03]
    texts = {"same": words, "edited": fewer, "moved": words[300:] + words[:300], "repeated": words * 2, "other": [f"v{i}" for i in range(600)]}
    rows = [(k, " ".join(words), " ".join(v)) for k, v in texts.items()]
    df = spark.createDataFrame(rows, "k string, a string, b string").select("k", *(edit_fingerprints.fingerprint(F.col(c)).alias(c) for c in "ab"))
    near = {r.k: r.near for r in df.select("k", edit_fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert near["same"] == 1 and near["other"] == 0
    assert 0.5 < near["edited"] < 1 and 0.2 < near["moved"] < 0.8 and near["repeated"] < 0.8


def test_unspaced_texts_are_comparable(spark):
    rng = random.Random(11)
    rows = []
    for letters in (range(0x4E00, 0x5000), range(0x0E01, 0x0E2E), range(ord("a"), ord("z"))):
        text, other = ("".join(chr(rng.choice(letters)) for _ in range(2400)) for _ in range(2))
        rows.append((text, text[:1800] + other[:600], other))
    marks = spark.createDataFrame(rows, "text string, edited string, other string").select(*(edit_fingerprints.fingerprint(F.col(c)).alias(c) for c in ("text", "edited", "other")))
    near = marks.select(*(edit_fingerprints.likeness(F.col("text"), F.col(c)).alias(c) for c in ("edited", "other"))).collect()
    assert all(r.edited > 0.3 and r.other < 0.1 for r in near)


def test_fingerprints_of_odd_rows(spark):
    rows = odd_documents(spark).select("doc_id", edit_fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    marks = {r.doc_id: r.f for r in rows}
    assert marks[3] == marks[4] == marks[5] == edit_fingerprints.NO_MARK * 64
    assert all(len(r.f) == 256 for r in rows)


def test_fingerprints_stay_comparable_with_stored_ones(spark):
    rng = random.Random(13)
    words = ["".join(rng.choices("abcdefgh", k=rng.choice([1, 2, 5, 30, 60]))) for _ in range(400)]
    wide = "".join(chr(c) for c in range(1, 0xD800, 7)) + "".join(chr(c) for c in range(0xE000, 0x110000, 997))
    texts = [None, "", " \n", "one", "one two", "again " * 500, " ".join(words), " ".join(words + words[:90] + words[:40] * 3), wide, "a\u00a0b\x1fc\x7fd\u0e01e\u4e00\u4e00\u4e00"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", edit_fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    marks = "".join(r.f for r in sorted(rows))
    assert hashlib.sha256(marks.encode()).hexdigest() == "8c0bcb93604728afaba6fbf7dd9495b1dd57f9002393c36feba425ac0d11809f"
