"""Licence scans: a trained paragraph classifier, confirmed by comparison with templates.

A paragraph is a run of lines up to a blank line or the end of a sentence, so a
notice wrapped over several lines is judged whole; its lines are judged on
their own as well, for short notices among other text.

Paragraphs become sparse sets of the word 1- and 2-grams that occur in licence
notices. A multinomial logistic regression tells licence families and `unknown` apart. It is trained on the
notices below, worded in several ways, against all other paragraphs of the
corpus, on which the probability that a family needs is calibrated too. A
prediction is confirmed if the paragraph covers enough of one of the family's
templates.
"""

from __future__ import annotations

import re

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"

#: Usual wordings of licence notices, by family.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "This software is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
        "to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation.",
        "Released under the GNU GPL version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "You can redistribute this library under the terms of the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "creative_commons": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "all_rights_reserved": (
        "All rights reserved.",
        "Copyright 2020 The Authors. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}
FAMILIES = [UNKNOWN, *TEMPLATES]
FEATURES = 1 << 12
#: Share of unlicensed paragraphs that may pass the calibrated threshold.
FALSE_SHARE = 0.001
#: Share of a template's pairs of neighbouring words that confirms a prediction.
COVERED = 0.6

_TOKEN = r"[^\p{L}\p{N}]+"
#: Blank lines, or a line break after the end of a sentence.
PARAGRAPH_END = r"""\n(?:\s*\n|(?<=[.!?:]["')\]]?[ \t\r]{0,2}\n))"""


#: The words of all notices; other words tell nothing about a family.
NOTICE_WORDS = sorted({w for bodies in TEMPLATES.values() for body in bodies for w in re.findall(r"[^\W_]+", body.lower())})


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _TOKEN), lambda w: w != "")


def _grams(words: Column) -> Column:
    """Notice words, and pairs of neighbouring notice words."""
    known = F.transform(words, lambda w: F.when(w.isin(NOTICE_WORDS), w).otherwise(""))
    both = lambda a, b: F.when((a != "") & (b != ""), F.concat_ws(" ", a, b)).otherwise("")
    return F.element_at(
        F.transform(F.array(known), lambda k: F.filter(F.concat(k, F.zip_with(k, F.slice(k, 2, F.size(k)), both)), lambda g: g != "")), 1
    )


def paragraphs(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(kept columns, paragraph, line, body): the paragraphs of every text, numbered from 0, and the lines of longer ones.

    `line` is null for a whole paragraph. Null texts and those without a letter
    or digit have none; repeated rows give theirs each.
    """
    found = docs.select(*keep, F.posexplode(F.split(text, PARAGRAPH_END)).alias("paragraph", "_whole"))
    line = lambda number, body: F.struct(number.cast("int").alias("line"), body.alias("body"))
    whole = F.array(line(F.lit(None), F.col("_whole")))
    lines = F.transform(F.split("_whole", "\n"), lambda body, number: line(number, body))
    parts = F.when(F.contains("_whole", F.lit("\n")), F.concat(whole, lines)).otherwise(whole)
    return found.select(*keep, "paragraph", F.inline(parts)).filter(F.col("body").rlike(r"[\p{L}\p{N}]"))


@dataclass
class LicenceModel:
    classifier: LogisticRegressionModel
    threshold: float


def _featurised(bodies: DataFrame) -> DataFrame:
    return _hashed(bodies.withColumn("words", _words(F.col("body"))).withColumn("grams", _grams(F.col("words"))))


def _hashed(grams: DataFrame) -> DataFrame:
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True).transform(grams)


def _worded(spark: SparkSession) -> DataFrame:
    """Every template as it stands, and with each of its words left out in turn."""
    rows = [(float(FAMILIES.index(family)), body) for family, bodies in TEMPLATES.items() for body in bodies]
    whole = spark.createDataFrame(rows, "label double, body string").withColumn("w", F.split("body", " "))
    kept = whole.select("label", "w", F.explode(F.sequence(F.lit(-1), F.size("w") - 1)).alias("out"))
    return kept.filter((F.col("out") < 0) | (F.size("w") > 3)).select(
        "label", F.concat_ws(" ", F.filter("w", lambda x, i: i != F.col("out"))).alias("body")
    )


def _unlicensed(found: DataFrame) -> DataFrame:
    """(grams, n): the distinct feature sets of paragraphs that are no notices, and how many paragraphs have each.

    Paragraphs that share three or more words in a row with a template are left
    out, since they may be notices.
    """
    known = {" ".join(t) for bodies in TEMPLATES.values() for body in bodies for t in _triples(body)}
    in_threes = lambda words: F.transform(words, lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1), F.get(words, i + 2)))
    near = lambda words: F.arrays_overlap(in_threes(words), F.array(*[F.lit(k) for k in sorted(known)]))
    # As the row of a generator a paragraph is split into words once.
    judged = found.select(F.explode(F.array(_words(F.col("body")))).alias("words"))
    grams = F.sort_array(F.array_distinct(_grams(F.col("words")))).alias("grams")
    return judged.filter(~near(F.col("words"))).select(grams).groupBy("grams").agg(F.count(F.lit(1)).alias("n"))


def train(found: DataFrame) -> LicenceModel:
    """Fit and calibrate on all `found` paragraphs.

    All that are no notices make up the unknown class. Those with the same
    features are one example, weighted by their number, which gives the same
    model as single ones. A corpus without paragraphs gives a model that knows
    the templates and `unknown` as an empty text.
    """
    spark = found.sparkSession
    unlicensed = _hashed(_unlicensed(found)).select("features", "n").persist()
    empty = spark.createDataFrame([(0.0, "")], "label double, body string")
    worded = _featurised(_worded(spark).unionByName(empty).coalesce(1)).select("label", "features", F.lit(1).cast("long").alias("n"))
    classes = worded.unionByName(unlicensed.select(F.lit(0.0).alias("label"), "features", "n"))
    sizes = {r["label"]: r["n"] for r in classes.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    weight = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, sum(sizes.values()) / n)]), F.col("label"))
    examples = classes.select("label", "features", (F.col("n") * weight).alias("weight"))
    classifier = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30, family="multinomial").fit(examples)
    sure = classifier.transform(unlicensed).select((1 - F.get(vector_to_array("probability"), F.lit(0))).alias("p"), "n")
    # Five decimals bound the number of different values that the exact percentile keeps.
    limit = sure.agg(F.percentile(F.floor(F.col("p") * 100_000) / 100_000, 1 - FALSE_SHARE, F.col("n"))).first()[0]
    unlicensed.unpersist()
    return LicenceModel(classifier, max(0.5, limit or 0.0))


def _triples(text: str) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def _pairs(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b)))


def _covered(family: Column, pairs: Column) -> Column:
    """Largest share of a template's word pairs that the paragraph holds, within the family."""
    out = F.lit(0.0)
    for name, bodies in TEMPLATES.items():
        shares = []
        for body in bodies:
            template = _pairs(_words(F.lit(body)))
            shares.append(F.size(F.array_intersect(template, pairs)) / F.size(template))
        best = F.greatest(*shares) if len(shares) > 1 else shares[0]
        out = F.when(family == name, best).otherwise(out)
    return out


def classify(found: DataFrame, model: LicenceModel) -> DataFrame:
    """The paragraphs predicted to be notices, with family, probability, template share and `confirmed`.

    Each row is judged by its `body` alone, so equal ones get equal results; of
    equally likely families the first in `FAMILIES` counts.
    """
    scored = model.classifier.transform(_featurised(found)).drop("features", "grams", "rawPrediction")
    likely = scored.filter((F.col("prediction") > 0) & (F.get(vector_to_array("probability"), F.lit(0)) <= 1 - model.threshold))
    family = F.get(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int"))
    return (
        likely.withColumn("family", family)
        .withColumn("score", F.array_max(vector_to_array("probability")))
        .withColumn("template_share", _covered(F.col("family"), _pairs(F.col("words"))))
        .withColumn("confirmed", F.col("template_share") >= COVERED)
        .drop("probability", "prediction", "words")
    )


def notices(docs: DataFrame, text: str = "text") -> DataFrame:
    """All predicted notices of (doc_id, text) documents, by a model trained on them.

    Within a paragraph that is confirmed as a whole, single lines aren't
    returned again; otherwise only its confirmed lines are.
    """
    key = F.xxhash64(text).alias("_text")
    found = paragraphs(docs.select("doc_id", text, key), text, ("doc_id", "_text"))
    judged = classify(found, train(found))
    same = Window.partitionBy("doc_id", "_text", "paragraph")
    is_line = F.col("line").isNotNull()
    whole = F.max(~is_line & F.col("confirmed")).over(same)
    part = F.max(is_line & F.col("confirmed")).over(same)
    kept = F.when(whole, ~is_line).when(part, is_line & F.col("confirmed")).otherwise(~is_line)
    return judged.withColumn("_kept", kept).filter("_kept").drop("_kept", "_text")
