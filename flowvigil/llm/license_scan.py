"""Licence notices in documents.

A paragraph classifier finds them: sparse multinomial logistic regression over
the presence of word n-grams, trained on the notices, licence texts and other
paragraphs written out below.  Licences that are not listed form a class of
their own, ``unknown``.  A listed family is only reported when it is likely
enough, with the limit set on labelled paragraphs kept out of the training, and
when the paragraph shares most of its word triples with a template of the family.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NONE, UNKNOWN = "none", "unknown"
# most paragraphs are no notices, so the labelled ones that are none stand for many
NONE_WEIGHT = 20.0
# longer paragraphs are read in passages of this many words, each starting STEP after the last
PASSAGE, STEP = 40, 20
# a line break inside a sentence does not end a paragraph
PARAGRAPH_END = r"\r?\n[ \t]*\r?\n|(?<![\p{L}\p{N},;:(/\r-])\r?\n"

# Names under which each licence family is granted.
FAMILY_NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL version 3", "AGPL-3.0"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache 2 license"],
    "BSD": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD license", "BSD-3-Clause", "BSD-2-Clause"],
    "CC-BY": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0", "CC-BY-4.0"],
    "CC-BY-NC": ["Creative Commons Attribution-NonCommercial 4.0 License", "CC BY-NC 4.0", "CC BY-NC-SA 4.0"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike 4.0 License", "CC BY-SA 4.0", "CC BY-SA 3.0"],
    "CC0": ["CC0 1.0 Universal", "CC0 public domain dedication", "CC0-1.0"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License, version 2", "GNU GPL", "GPL-3.0", "GPLv2"],
    "ISC": ["ISC License", "ISC license terms"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL version 2.1", "LGPL-3.0"],
    "MIT": ["MIT License", "MIT license terms", "Expat MIT license"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL-2.0", "Mozilla Public License 2.0"],
}

# Names of licences outside these families: examples of the unknown class.
OTHER_NAMES = [
    "Artistic License 2.0",
    "Boost Software License 1.0",
    "European Union Public Licence 1.2",
    "Microsoft Public License",
    "Open Software License 3.0",
    "PostgreSQL License",
    "SIL Open Font License 1.1",
    "zlib License",
]

GRANTS = [
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This program is free software, distributed under the terms of the {}.",
    "Copyright 2020 the authors. Use of this source code is governed by the {}.",
    "SPDX-License-Identifier: {}",
    "The text of this page is available under the {}; see the license file for details.",
]

# Sentences that name a licence without granting it.
MENTIONS = [
    "The {} project has a new website.",
    "Many people prefer the {} to all others.",
    "He wrote a book about the {} and its history.",
    "We compared the {} with two other texts at the meeting.",
    "What does the {} say about patents?",
    "The {} was first published many years ago.",
]

# What stands in files under these licences: their texts or their customary headers.
LICENSE_TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.""",
    "CC0": """To the extent possible under law, the author has waived all copyright and related or neighboring rights to
this work.""",
    "GPL": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
later version.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "LGPL": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
option) any later version.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}

# Paragraphs that have nothing to do with these licences.
OTHER_PARAGRAPHS = [
    "She passed the test and got her driving license last week.",
    "The city will license more taxis and street vendors this year.",
    "A fishing license is required at the lake from May to September.",
    "The restaurant lost its liquor license after the third complaint.",
    "The school at MIT opened a new laboratory for students.",
    "An Apache helicopter landed near the village in the night.",
    "The Mozilla foundation published a report on its finances.",
    "The commons was open to the public, and creative people met there.",
    "The general spoke in public about the war and the terms of peace.",
    "Version 2.0 of the game is available for download today.",
    "Our terms of use are governed by the law of the state.",
    "The file is on the page with the details of the program.",
    "The work of the authors was released in two parts.",
    "Free software for students is distributed at the door.",
    "All rights reserved. No part of this text may be copied without permission.",
    "This page uses cookies to see how the text is read.",
    "The source of the river is in the hills, and its code name was north.",
    "The attribution of the painting to the master is in doubt.",
    "Contact the office for commercial use of this material.",
    "The wildebeest, or gnu, is an antelope of the plains.",
    "Read the license agreement of your landlord with care.",
    "The public domain of the town has four parks.",
    "International trade grew by 4.0 percent in 2020.",
    "The clause in the contract was changed in 3 places.",
    "You can use this to see or to do any of it, and if so, that is not all.",
    "It was either in the one or at the other, as with all of them, by and by.",
    "Er kam mit dem Zug und mit seinem Hund in die Stadt.",
    "Mit der Zeit und mit etwas Glück ist das im Mai fertig.",
    "Sie sprach mit mir, mit uns und mit den anderen.",
]


class LicenseModel(NamedTuple):
    """A fitted classifier with what its answers are checked against.

    ``least`` is the lowest share of a family among all licences at which it is
    reported by name.  ``templates`` holds the word triples of each family's
    notices.  A paragraph without any word of ``cues`` cannot be a notice: what
    all other n-grams together weigh is too little (see ``_needed_words``).
    """

    steps: PipelineModel
    labels: list[str]
    least: float
    templates: DataFrame
    cues: list[str]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9\x{80}-\x{10FFFF}]+"), lambda w: w != "")


def _ngrams(words: Column) -> tuple[Column, Column]:
    """Pairs and triples of neighbouring words."""
    after = lambda k: F.slice(words, k + 1, F.greatest(F.size(words) - k, F.lit(0)))
    joined = lambda a, b: F.when(a.isNotNull() & b.isNotNull(), F.concat_ws(" ", a, b))
    whole = lambda grams: F.filter(grams, lambda g: g.isNotNull())
    pairs = F.zip_with(words, after(1), joined)
    return whole(pairs), whole(F.zip_with(pairs, after(2), joined))


def _with_grams(passages: DataFrame) -> DataFrame:
    """Adds ``triples`` and ``grams``, which are the words, pairs and triples of ``notice``."""
    pairs, triples = _ngrams(F.col("words"))
    return (
        passages.withColumn("words", _words(F.col("notice")))
        .withColumn("triples", F.array_distinct(triples))
        .withColumn("grams", F.concat("words", pairs, "triples"))
    )


def _passages(text: Column) -> Column:
    """The passages of a paragraph, with one space between words."""
    words = F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " ")
    last = F.greatest(F.ceil((F.size(words) - PASSAGE) / STEP) * STEP, F.lit(0)).cast("int")
    return F.transform(
        F.sequence(F.lit(0), last, F.lit(STEP)),
        lambda start: F.array_join(F.slice(words, start + 1, PASSAGE), " "),
    )


def _parts(text: str) -> list[str]:
    """A whole text and its pieces, since notices often quote no more than an opening."""
    words = text.split()
    return [text, *(" ".join(words[k : k + STEP]) for k in range(0, len(words) - STEP // 2, STEP))]


def _needed_words(vocabulary: list[str], gains: list[list[float]], base: list[float]) -> list[str]:
    """Words of which every notice holds at least one.

    ``gains`` are each licence class's weights less those of ``none``, by n-gram,
    and ``base`` the same for the intercepts.  A paragraph is a notice when the
    classes' odds against ``none`` sum up to over 1.  Everyday words are left out
    as long as all n-grams made of left-out words cannot reach that together.
    """
    limit = -math.log(len(base))
    grams = [(g.split(" "), [max(row[k], 0.0) for row in gains]) for k, g in enumerate(vocabulary)]
    grams = [(words, gain) for words, gain in grams if any(gain)]
    needed = {w for words, _ in grams for w in words}
    everyday = [w for text in OTHER_PARAGRAPHS for w in "".join(c if c.isalnum() else " " for c in text.lower()).split()]
    for word in sorted(needed, key=lambda w: (-everyday.count(w), w)):
        rest = needed - {word}
        free = [gain for words, gain in grams if not rest.intersection(words)]
        if all(b + sum(gain[k] for gain in free) <= limit for k, b in enumerate(base)):
            needed = rest
    return sorted(needed)


def _least_share(scores: list[tuple[float, bool]]) -> float:
    """The limit with the fewest mistakes between listed (True) and unlisted licences."""
    shares = sorted({0.0, 1.0, *(share for share, _ in scores)})
    limits = [(a + b) / 2 for a, b in zip(shares, shares[1:])]
    return min(limits, key=lambda limit: sum((share >= limit) != listed for share, listed in scores))


def fit_license_model(spark: SparkSession) -> LicenseModel:
    """Train on the paragraphs above; a quarter of them only calibrates."""
    labels = [NONE, UNKNOWN, *FAMILY_NAMES]
    names = [(name, family) for family, all_names in FAMILY_NAMES.items() for name in all_names]
    names += [(name, UNKNOWN) for name in OTHER_NAMES]
    rows = [(g.format(n), f, (i + k) % 4 == 3) for i, (n, f) in enumerate(names) for k, g in enumerate(GRANTS)]
    rows += [(m.format(n), NONE, (i + k) % 4 == 3) for i, (n, _) in enumerate(names) for k, m in enumerate(MENTIONS)]
    rows += [(text, NONE, False) for text in ["", *OTHER_PARAGRAPHS] for _ in range(4)]
    rows += [(part, family, False) for family, text in LICENSE_TEXTS.items() for part in _parts(text) for _ in range(4)]
    values = ", ".join(f"('{text}', {labels.index(family)}D, {held})" for text, family, held in rows)
    table = spark.sql(f"SELECT * FROM VALUES {values} AS t(text, label, held)")
    table = _with_grams(table.select("label", "held", F.explode(_passages(F.col("text"))).alias("notice"))).withColumn(
        "weight", F.when(F.col("label") == 0, NONE_WEIGHT).otherwise(1.0)
    )
    learn = table.where("not held").coalesce(1).cache()
    vectors = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=2).fit(learn)
    regression = LogisticRegression(
        maxIter=50, regParam=2e-4, elasticNetParam=1.0, standardization=False, weightCol="weight", family="multinomial"
    ).fit(vectors.transform(learn))
    learn.unpersist()
    steps = PipelineModel([vectors, regression])

    held = steps.transform(table.where("held and label > 0")).select("label", vector_to_array("probability").alias("p"))
    least = _least_share([(max(r.p[2:]) / sum(r.p[1:]), r.label > 1) for r in held.collect()])
    templates = table.where("label > 1").groupBy("label").agg(F.collect_set("triples").alias("templates"))
    none, *others = regression.coefficientMatrix.toArray().tolist()
    first, *intercepts = regression.interceptVector.toArray().tolist()
    cues = _needed_words(
        vectors.vocabulary, [[a - b for a, b in zip(row, none)] for row in others], [b - first for b in intercepts]
    )
    return LicenseModel(steps, labels, least, templates, cues)


def find_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Licence notices in whole texts: ``doc_id, paragraph, family, probability, confirmed, notice``.

    One row for each licence family that a paragraph grants.  Paragraphs are
    counted from 0 and end at a blank line or at a line end after a full stop or
    another mark that ends a sentence, so notices may be wrapped.  ``notice`` is
    the passage that shows the licence best, with single spaces, and
    ``probability`` that of its being a notice.  ``family`` is ``unknown`` for
    licences that are not listed and for those that no template confirms.
    Null and empty texts have no notices; repeated rows give theirs once.
    """
    paragraphs = documents.select("doc_id", F.posexplode(F.split("text", PARAGRAPH_END)).alias("paragraph", "text"))
    possible = paragraphs.where(F.arrays_overlap(_words(F.col("text")), F.array(*map(F.lit, model.cues))))
    passages = possible.select(
        "doc_id", "paragraph", F.xxhash64("text").alias("text_key"), F.explode(_passages(F.col("text"))).alias("notice")
    )
    p = vector_to_array("probability")
    scored = (
        model.steps.transform(_with_grams(passages))
        .select("doc_id", "paragraph", "text_key", "notice", "triples", (1 - p[0]).alias("licence"), F.slice(p, 3, len(model.labels)).alias("p"))
        .where("licence > 0.5")
        .withColumn("share", F.array_max("p") / F.col("licence"))
        .withColumn("label", F.array_position("p", F.array_max("p")).cast("double") + 1)
    )
    # two thirds of the triples of the passage or of the template, whichever has fewer
    alike = lambda t: 3 * F.size(F.array_intersect(t, "triples")) >= 2 * F.greatest(F.least(F.size(t), F.size("triples")), F.lit(1))
    known = F.col("confirmed") & (F.col("share") >= model.least)
    # the templates are those of the listed licences, a dozen rows
    return (
        scored.join(F.broadcast(model.templates), "label")
        .withColumn("confirmed", F.exists("templates", alike))
        .withColumn("family", F.when(known, F.array(*map(F.lit, model.labels))[F.col("label").cast("int")]).otherwise(UNKNOWN))
        .groupBy("doc_id", "paragraph", "text_key", "family")
        .agg(F.max(F.struct("confirmed", F.col("licence").alias("probability"), "notice")).alias("best"))
        .select("doc_id", "paragraph", "family", "best.probability", "best.confirmed", "best.notice")
    )
