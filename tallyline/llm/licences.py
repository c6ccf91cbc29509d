"""Find licence notices in documents with a trained paragraph classifier.

The classifier is a logistic regression over hashed word 1- and 2-grams.  It learns from altered
copies of known notices, of notices of various other licences, and from ordinary paragraphs of
the corpus.  How sure it must be that a paragraph is a notice, and of its family, is calibrated on
copies it hasn't seen.  A family is named only if one of its templates reads much like the
paragraph; the licence of any other notice is ``unknown``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.working import stored

#: Usual notices of each licence family.
NOTICES = {
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "CC BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC BY-NC-SA": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0": [
        "Licensed under CC0 1.0.",
        "Released into the public domain under the CC0 1.0 Universal Public Domain Dedication.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "MIT": [
        "Released under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "rights reserved": [
        "All rights reserved.",
        "Copyright by the authors. All rights reserved.",
    ],
}
#: Notices of other licences, which teach the classifier what notices have in common.
OTHER_NOTICES = [
    "Licensed under the Eclipse Public License 2.0.",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Distributed under the terms of the ISC licence.",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Released under the zlib license.",
    "This software is provided as-is, without any express or implied warranty.",
    "This is free and unencumbered software released into the public domain.",
    "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "Licensed under the European Union Public Licence.",
    "The contents of this file are subject to the terms of the Common Development and Distribution License.",
    "This package is available under the Artistic License 2.0.",
    "Made available under the Open Database License.",
    "Contains public sector information licensed under the Open Government Licence v3.0.",
    "No part of this publication may be reproduced or distributed without the prior written permission of the publisher.",
    "Reproduction is prohibited without permission of the copyright holder.",
    "Use of this software is governed by the licence agreement.",
    "This text is proprietary and confidential. Unauthorised copying is prohibited.",
    "Copyright held by the author. Used with permission.",
]
UNKNOWN = "unknown"
#: Words that tell licences with otherwise like notices apart.  A paragraph and its template must agree in them.
TELLING = ["affero", "agpl", "alike", "apache", "bsd", "cc0", "commercial", "derivatives", "gpl", "lesser", "lgpl", "mit", "mozilla", "mpl",
           "nc", "nd", "noderivatives", "noncommercial", "sa", "sharealike"]
#: A paragraph that says what a work is not licensed under names no family.
DENIAL = r"(?i)\b(not|never|no longer)\b[^.;]{0,30}\b(licen[sc]ed|released|distributed|available|covered|subject)\b"
#: Altered copies of each notice, and ordinary paragraphs, that the classifier learns from.
COPIES, ORDINARY_PARAGRAPHS = 60, 5_000
#: Share of unseen copies that may be missed, and that may fall to ``unknown``.
MISSED = 0.01
#: Share of word pairs, of the shorter text, that a paragraph and a template must have in common.
SIMILARITY = 0.6


def _features(paragraphs: DataFrame) -> DataFrame:
    """Add ``pairs``, ``telling`` (the telling words, sorted) and ``features`` for the column ``paragraph``."""
    words = RegexTokenizer(inputCol="paragraph", outputCol="words", pattern=r"[^\p{L}\p{N}]+").transform(paragraphs)
    grams = NGram(n=2, inputCol="words", outputCol="pairs").transform(words).withColumns({
        "grams": F.concat("words", "pairs"), "telling": F.array_sort(F.array_intersect("words", F.array(*map(F.lit, TELLING))))})
    return HashingTF(numFeatures=1 << 14, binary=True, inputCol="grams", outputCol="features").transform(grams).drop("words", "grams")


def paragraphs_of(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per line that isn't blank: ``doc_id``, its number and the line."""
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.col(text), r"\R")).alias("line", "paragraph"))
    return lines.where("trim(paragraph) != ''")


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(family, notice) for family, notices in [*NOTICES.items(), (UNKNOWN, OTHER_NOTICES)] for notice in notices]
    return spark.createDataFrame(rows, "family string, paragraph string")


def _altered(templates: DataFrame) -> DataFrame:
    """Copies of each notice in which about every tenth word is missing, but no telling one."""
    copies = templates.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(COPIES))))
    kept = F.filter(F.split("paragraph", " "), lambda word, i: (F.pmod(F.xxhash64(F.col("copy"), i, word), F.lit(10)) > 0) | word.rlike(rf"(?i)\b({'|'.join(TELLING)})\b"))
    return copies.withColumn("paragraph", F.array_join(kept, " "))


@dataclass(frozen=True)
class LicenceClassifier:
    model: LogisticRegressionModel
    families: list[str]  # by class number; class 0 is ordinary text
    noticed: float  # probability from which a paragraph counts as a notice
    surest: float  # probability from which a family counts as known


def train(paragraphs: DataFrame) -> LicenceClassifier:
    """Fit the classifier on altered notices and about 5,000 paragraphs drawn by a hash of their text.

    Paragraphs that share a word pair with a notice are left out of the ordinary ones.
    """
    spark, families = paragraphs.sparkSession, ["", *sorted(NOTICES), UNKNOWN]
    templates = _features(_templates(spark))
    pairs = sorted({pair for row in templates.select("pairs").collect() for pair in row["pairs"]})
    share = min(1.0, ORDINARY_PARAGRAPHS / max(1, paragraphs.count()))
    drawn = paragraphs.where(F.pmod(F.xxhash64("paragraph"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).select("paragraph")
    ordinary = _features(drawn).where(~F.arrays_overlap("pairs", F.array(*map(F.lit, pairs)))).select(
        "features", F.lit(0.0).alias("label"), F.lit(0).alias("copy"))
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    notices = _features(_altered(_templates(spark))).select("features", number.alias("label"), "copy")
    rows = stored(ordinary.unionByName(notices), "licence-training")
    model = LogisticRegression(family="multinomial", regParam=0.001, maxIter=25).fit(rows.where("copy % 4 != 1"))
    chances = vector_to_array("probability")
    unseen = model.transform(rows.where("copy % 4 = 1")).select(
        (1 - chances[0]).alias("notice"),
        F.when(F.col("label") < len(families) - 1, F.element_at(chances, F.col("label").cast("int") + 1)).alias("sure"))
    return LicenceClassifier(model, families, *unseen.agg(*(F.percentile(name, F.lit(MISSED)) for name in ("notice", "sure"))).first())


def _likeness(pairs: Column, others: Column) -> Column:
    """Shared word pairs as a share of the shorter text's."""
    return F.size(F.array_intersect(pairs, others)) / F.greatest(F.lit(1), F.least(F.size(F.array_distinct(pairs)), F.size(F.array_distinct(others))))


def licence_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every paragraph that is a licence notice.

    Returns ``doc_id``, ``line`` (from 0), ``family``, ``probability``, ``similarity`` to the
    closest template of the likeliest family (0 where words that tell licences apart differ), and
    the ``paragraph``.  A notice of another licence,
    of whose family the classifier isn't sure, which reads unlike its family's templates or which
    denies a licence has
    the family ``unknown``; its probability is that of being a notice at all.  Null and empty
    texts have no paragraphs; repeated rows are reported each.
    """
    paragraphs = paragraphs_of(docs, doc_id, text)
    classifier = train(paragraphs)
    chances = vector_to_array("probability")
    scored = classifier.model.transform(_features(paragraphs)).select("doc_id", "line", "paragraph", "pairs", "telling", chances.alias("chances"))
    notices = scored.withColumn("notice", 1 - F.col("chances")[0]).where(F.col("notice") >= classifier.noticed)
    families, own = F.array(*map(F.lit, classifier.families[1:])), F.slice("chances", 2, len(classifier.families))
    found = notices.withColumn("sure", F.array_max(own)).withColumn(
        "family", F.element_at(families, F.array_position(own, F.col("sure")).cast("int")))
    templates = _features(_templates(docs.sparkSession)).groupBy("family").agg(F.collect_list(F.struct("pairs", "telling")).alias("templates"))
    compared = found.join(templates, "family").withColumn(
        "similarity", F.array_max(F.transform("templates", lambda other: F.when(
            other["telling"] == F.col("telling"), _likeness(F.col("pairs"), other["pairs"])).otherwise(0.0))))
    known = ~F.col("paragraph").rlike(DENIAL) & (F.col("family") != UNKNOWN) & (F.col("sure") >= classifier.surest) & (F.col("similarity") >= SIMILARITY)
    return compared.select(
        "doc_id", "line", F.when(known, F.col("family")).otherwise(UNKNOWN).alias("family"),
        F.when(known, F.col("sure")).otherwise(F.col("notice")).alias("probability"), "similarity", "paragraph")
