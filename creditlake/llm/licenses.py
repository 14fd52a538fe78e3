"""License scan: which documents carry a licence notice, and of which family.

Every paragraph (a line with those it was wrapped into) is classified by a logistic regression on sparse hashed words
and word pairs. A long one is classified in parts, its sentences, and a long sentence in
overlapping windows of words, so that the text around a notice can't outvote it. The model is trained on known notices of each family, on grants that name
a licence of a family or one outside all families, and on paragraphs of the corpus without one. A prediction counts only if its probability reaches a threshold
that is calibrated on paragraphs kept aside, and if the part also contains most of
the word pairs of one of the family's notices, its own wording included. A part that is clearly a licence but
fails either test is reported as ``unknown``.

Everything runs as DataFrame and Spark ML transformations.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from creditlake.llm.small_tables import small_table

NONE = "none"
UNKNOWN = "unknown"
FEATURES = 1 << 12
CONFIRMED_SHARE = 0.6
#: Most words that are classified together, and how far on the next window starts. The longest notice below
#: has 22 words, of which some window holds 19 at least.
WINDOW = 24
STEP = 8
#: The break within a wrapped text, with the marks that begin a line of a comment.
WRAPPED = r"\n(?<=[^\n.!?:]{30}\n)[ \t]*(?:#+|//+|\*+|--+|;+)?[ \t]*(?=[a-z(])"

#: Usual notices of each licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
        "Distributed under the terms of the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This software is distributed under the terms of the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Released under the GNU General Public License.",
        "Licensed under the GPL, version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Released under the Creative Commons BY-NC-SA licence for non-commercial use.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "Released under CC0 1.0 into the public domain.",
    ],
}

#: Names of licences by family; those under ``UNKNOWN`` belong to none and stand for all others.
NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache Software License"],
    "mit": ["MIT License", "MIT/X11 License"],
    "gpl": ["GNU General Public License, version 2", "GNU GPL"],
    "agpl": ["GNU Affero General Public License", "GNU AGPL"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL"],
    "bsd": ["BSD 2-Clause License", "BSD License"],
    "mpl": ["Mozilla Public License 2.0", "Mozilla Public License"],
    "cc-by": ["Creative Commons Attribution License", "CC BY License"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial License", "CC BY-NC License"],
    UNKNOWN: [
        "Academic Free License",
        "Artistic License 2.0",
        "Common Development and Distribution License",
        "European Union Public Licence",
        "Microsoft Public License",
        "Open Software License, version 3.0",
        "Python Software Foundation License",
        "SIL Open Font License",
        "Zlib License",
    ],
}

#: How a text grants a licence that it names.
GRANTS = [
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the {}.",
    "The code is available under the {}.",
    "This software is distributed under the terms of the {}.",
    "You may use this work under the terms of the {}.",
]

#: Sentences with a notice's words that grant no licence.
NO_NOTICES = [
    "You need a driving license to rent a car.",
    "The city issued a new license to the restaurant under the old law.",
    "The general public is invited to the opening of the library.",
    "He worked at the university for four years and released a book.",
    "This work is a study of the public and its problems.",
    "The software is free to use and the files are in the archive.",
    "The terms of the agreement were not released to the public.",
    "A new version of the program was distributed to all schools.",
    "His license to practise was taken away after the trial.",
    "A license is needed to sell food and drinks in this street.",
    "The number of licenses under the new scheme went up.",
]


def words(text: Column) -> Column:
    """The lower-case words of a text; digits, stops and hyphens separate. Both spellings of licence count as one."""
    return F.filter(F.split(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), "[^a-z]+"), lambda w: w != "")


def pairs(own: Column) -> Column:
    """All neighbouring words, joined by a blank as Spark's n-grams are."""
    both = F.zip_with(own, F.slice(own, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_compact(both)


def _notice_pairs() -> list[dict]:
    """Each known notice's family, its word pairs, and those of them that neither other families' notices nor ``GRANTS`` have."""
    granting = {" ".join(pair) for grant in GRANTS for pair in pairwise(re.findall("[a-z]+", grant.lower()))}
    known = []
    for family, notices in NOTICES.items():
        for notice in notices:
            own = re.findall("[a-z]+", notice.lower().replace("licence", "license"))
            known.append({"family": family, "pairs": sorted({" ".join(pair) for pair in pairwise(own)})})
    for notice in known:
        others = {pair for other in known if other["family"] != notice["family"] for pair in other["pairs"]}
        notice["own"] = [pair for pair in notice["pairs"] if pair not in others | granting] or notice["pairs"]
    return known


def confirmed_families(own_pairs: Column) -> Column:
    """The families of which ``own_pairs`` holds most word pairs of some notice, and half of those that only this family has."""
    schema = "array<struct<family: string, pairs: array<string>, own: array<string>>>"
    notices = F.from_json(F.lit(json.dumps(_notice_pairs())), schema)
    share = lambda notice, kind: F.size(F.array_intersect(notice[kind], own_pairs)) / F.size(notice[kind])
    sure = F.filter(notices, lambda n: (share(n, "pairs") >= CONFIRMED_SHARE) & (share(n, "own") >= 0.5))
    return F.transform(sure, lambda n: n["family"])


def parts(sentences: Column) -> Column:
    """The words of a line's ``sentences`` as parts of at most ``WINDOW`` words: (sentence, start, words)."""
    part = lambda sentence, start, own: F.struct(sentence.alias("sentence"), start.alias("start"), own.alias("words"))
    starts = lambda own: F.sequence(F.lit(0), (F.ceil(F.greatest(F.size(own) - WINDOW, F.lit(0)) / STEP) * STEP).cast("int"), F.lit(STEP))
    windows = lambda own, k: F.transform(starts(own), lambda start: part(k, start, F.slice(own, start + 1, WINDOW)))
    together = F.flatten(sentences)
    whole = F.array(part(F.lit(0), F.lit(0), together))
    return F.when(F.size(together) <= WINDOW, whole).otherwise(F.flatten(F.transform(sentences, windows)))


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, sentence, start, words) for every part with a word of every paragraph, numbered from 0.

    A paragraph is a line. If it ends without a stop and the next goes on in lower case, that one belongs to it.
    """
    unwrapped = F.regexp_replace("text", WRAPPED, " ")
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split(unwrapped, "\n")).alias("paragraph", "line"))
    # Several stops in a row are emphasis and may follow every word, so they end no sentence.
    sentences = F.transform(F.split("line", "(?<=[^.!?][.!?]) "), words)
    found = lines.select("doc_id", "paragraph", sentences.alias("sentences"))
    return found.select("doc_id", "paragraph", F.inline(parts(F.col("sentences")))).where(F.size("words") > 0)


@dataclass
class LicenseModel:
    """The fitted stages, the classes in the order of their numbers, and the least probability that counts."""

    stages: PipelineModel
    classes: list[str]
    least: float

    def scored(self, parts: DataFrame) -> DataFrame:
        """Add ``pairs`` and ``chances``, the probability of every class, to rows with ``words``."""
        found = self.stages.transform(parts).withColumn("chances", vector_to_array("probability"))
        return found.select(*parts.columns, "pairs", "chances")


def train_license_model(docs: DataFrame, max_rows: int = 3000, copies: int = 10) -> LicenseModel:
    """Fit the classifier on the known notices and on at most ``max_rows`` paragraphs of ``docs``.

    Corpus paragraphs that contain a known notice are left out. Each known sentence
    counts ``copies`` times, so that the corpus doesn't outweigh it. A fifth of the
    corpus paragraphs is kept aside to calibrate the threshold, which at most one in a
    thousand of them may reach and which is one half at least.
    """
    steps = 1 << 30
    share = min(1.0, max_rows / 5 / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64(F.lit("licence"), F.col("doc_id")), F.lit(steps)) < int(steps * share))
    chosen = paragraphs(some).orderBy(F.xxhash64("doc_id", "paragraph", "sentence", "start")).limit(max_rows)
    plain = chosen.where(F.size(confirmed_families(pairs(F.col("words")))) == 0)
    aside = F.pmod(F.xxhash64("doc_id", "paragraph"), F.lit(5)) == 0
    classes = [NONE, *NOTICES, UNKNOWN]
    granted = {family: [grant.format(name) for name in names for grant in GRANTS] for family, names in NAMES.items()}
    known = {family: NOTICES.get(family, []) + granted.get(family, []) for family in classes} | {NONE: NO_NOTICES}
    sentences = [(k, text) for k, family in enumerate(classes) for text in known[family]]
    taught = small_table(docs.sparkSession, sentences * copies, "label double, sentence string")
    rows = (
        taught.select("label", words(F.col("sentence")).alias("words"), F.lit(False).alias("aside"))
        .union(plain.select(F.lit(0.0), "words", aside))
        .checkpoint()
    )
    stages = [
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="word_slots"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="pairs", outputCol="pair_slots"),
        VectorAssembler(inputCols=["word_slots", "pair_slots"], outputCol="features"),
        LogisticRegression(maxIter=40, regParam=0.0005, family="multinomial"),
    ]
    model = LicenseModel(Pipeline(stages=stages).fit(rows.where("not aside")), classes, 0.5)
    licensed = 1 - F.col("chances")[0]
    reached = model.scored(rows.where("aside")).agg(F.percentile_approx(licensed, 0.999, 10_000)).first()[0]
    model.least = min(0.95, max(0.5, reached or 0.0))
    return model


def license_notices(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """(doc_id, paragraph, family, score) for every licence family noticed in a paragraph of ``docs``.

    ``score`` is the highest probability of a part to be a notice of any family. The family is
    ``unknown`` unless a notice of the likeliest family confirms it. A window that
    overlaps a confirmed one holds the rest of its notice and adds no unknown one.
    """
    chances = F.col("chances")
    likeliest = F.array_position(chances, F.array_max(F.slice(chances, 2, len(NOTICES)))) - 1
    family = F.array(*map(F.lit, model.classes))[likeliest.cast("int")]
    found = model.scored(paragraphs(docs)).withColumn("score", 1 - chances[0]).where(F.col("score") >= model.least)
    sure = F.array_contains(confirmed_families(F.col("pairs")), family)
    named = found.withColumn("family", F.when(sure, family).otherwise(UNKNOWN))
    own = named.groupBy("doc_id", "paragraph").agg(F.collect_list(F.struct("sentence", "start", "family", "score")).alias("all"))
    overlap = lambda a, b: (a["sentence"] == b["sentence"]) & (F.abs(a["start"] - b["start"]) < WINDOW)
    confirmed = F.filter("all", lambda n: n["family"] != UNKNOWN)
    kept = F.filter("all", lambda n: (n["family"] != UNKNOWN) | ~F.exists("confirmed", lambda c: overlap(n, c)))
    notices = own.withColumn("confirmed", confirmed).select("doc_id", "paragraph", F.inline(kept))
    return notices.groupBy("doc_id", "paragraph", "family").agg(F.max("score").alias("score"))


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """The licence notices of every document: doc_id, families (distinct, sorted) and notices.

    Documents without a notice, with a null or an empty text have empty lists. Columns other
    than doc_id and text are ignored. Rows that repeat a doc_id share one result. An empty
    table gives an empty result.
    """
    notices = license_notices(docs, model).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("family")).alias("families"),
        F.sort_array(F.collect_set(F.struct("paragraph", "family", "score"))).alias("notices"),
    )
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    empty = lambda name: F.coalesce(name, F.array().cast(dict(notices.dtypes)[name])).alias(name)
    return ids.join(notices, "doc_id", "left").select("doc_id", empty("families"), empty("notices"))
