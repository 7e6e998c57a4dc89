"""Licence notices in documents, found by a trained paragraph classifier and
confirmed by comparison with templates, by DataFrame operations alone.

A logistic regression over words and word pairs tells apart licence families
and an unknown class, and scores every paragraph. It learns from variants of the
families' usual notices, alone and amid other text, and from paragraphs of the
documents themselves. The probability a family must reach is calibrated on
paragraphs of the documents kept out of the training, so that hardly any without
a notice passes. A prediction is confirmed when the paragraph holds most words
and word pairs of one of the family's templates.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Usual notices of each family, as templates.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
        "Apache-2.0",
        "Apache License 2.0",
        "Apache-Lizenz 2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
        "SPDX: MIT",
        "Licencia MIT",
        "Licence MIT",
        "MIT-Lizenz",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "GPL-2.0",
        "GPL-3.0",
        "Distributed under GPLv3.",
        "Distributed under GPLv2.",
        "Released under the GNU GPL v3",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
        "BSD-3-Clause",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "MPL-2.0",
    ],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by": ["Licensed under CC BY 4.0.", "Text is available under CC BY 4.0.", "Content under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc0": ["Released into the public domain under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "reserved": ["All rights reserved.", "Copyright, all rights reserved. No part of this publication may be reproduced without permission."],
}
# Sentences that speak of licences or rights without granting any.
NO_NOTICES = [
    "A fishing license is required before you cast a line in this lake.",
    "She renewed her driver's license and kept a copy of the old one.",
    "The warranty covers the fridge for two years with permission of the seller.",
    "Voting rights were reserved for members of the public assembly.",
    "He asked the committee for permission to use the hall.",
    "The software license fees rose again this year, the board said.",
    "Copyright law is taught in the second year.",
]
UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *NOTICES]

VARIANTS = 40
# Paragraphs of the documents for training and calibration, about.
MAX_PARAGRAPHS = 12_000
CONFIRMED = 0.5


def _terms(paragraph: Column) -> Column:
    """Words and neighbouring word pairs, in lower case."""
    words = F.regexp_extract_all(F.lower(paragraph), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))
    shifted = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(F.slice(words, F.lit(1), F.size(shifted)), shifted, lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, pairs)


def _template_share(terms: str, notices: Column) -> Column:
    """The largest share of a notice's terms that are among ``terms``."""
    return F.array_max(F.transform(notices, lambda notice: F.size(F.array_intersect(notice, F.col(terms))) / F.size(notice)))


def _examples(documents: DataFrame, text: str, templates: DataFrame) -> DataFrame:
    """``(label, variant, terms)``: variants of the notices, with some words of
    the longer ones left out; a random paragraph of each sampled document (several, where
    documents are few) as an example of the unknown class, unless it holds a
    template; and such paragraphs with a notice after them."""
    spark = documents.sparkSession
    known = [(float(k), line) for k, family in enumerate(FAMILIES) for line in NOTICES.get(family, NO_NOTICES)]
    variants = (
        spark.createDataFrame(known, "label double, line string")
        .withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))))
        .withColumn("words", F.split("line", " "))
        .withColumn("line", F.array_join(F.filter("words", lambda w, i: (F.col("variant") == 0) | (F.size("words") < 4) | (F.pmod(F.xxhash64(w, i, F.col("variant")), F.lit(8)) > 0)), " "))
        .select("label", "variant", _terms(F.col("line")).alias("terms"))
    )
    total = max(1, documents.count())
    lines = F.split(text, "\n")
    sampled = documents.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < 1_000_000 * MAX_PARAGRAPHS / total)
    draws = sampled.select(lines.alias("lines"), F.explode(F.sequence(F.lit(1), F.lit(min(20, max(1, MAX_PARAGRAPHS // total))))).alias("k"))
    some = (
        draws.select(F.get("lines", F.pmod(F.xxhash64(F.element_at("lines", 1), "k"), F.size("lines")).cast("int")).alias("line")).distinct()
        .withColumn("draw", F.xxhash64("line")).withColumn("variant", F.pmod(F.shiftright("draw", 20), F.lit(VARIANTS)).cast("int"))
    )
    every_notice = templates.agg(F.flatten(F.collect_list("notices")).alias("every_notice"))
    plain = (
        some.where(F.regexp_like("line", F.lit(r"\S"))).withColumn("terms", _terms(F.col("line")))
        .crossJoin(F.broadcast(every_notice))  # a single row
        .where(_template_share("terms", F.col("every_notice")) < CONFIRMED)
    )
    notices = [(label, line) for label, line in known if label > 0]
    choice = F.pmod(F.shiftright("draw", 30), F.lit(len(notices))).cast("int")
    amid = F.concat_ws(" ", "line", F.get(F.array(*[F.lit(line) for _, line in notices]), choice))
    return (
        variants.unionByName(plain.select(F.lit(0.0).alias("label"), "variant", "terms"))
        .unionByName(plain.where("variant % 4 = 0").select(F.get(F.array(*[F.lit(label) for label, _ in notices]), choice).alias("label"), "variant", _terms(amid).alias("terms")))
    )


def find_licenses(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id_column, line_no, family, probability, template_share, confirmed)``
    for each paragraph that is more likely a licence notice than not. ``family``
    is ``unknown`` where none reaches its calibrated probability. Paragraphs are
    lines, numbered from 0; null and empty texts have none."""
    spark = documents.sparkSession
    notices = spark.createDataFrame([(family, line) for family, lines in NOTICES.items() for line in lines], "family string, line string")
    templates = notices.groupBy("family").agg(F.collect_list(F.array_distinct(_terms(F.col("line")))).alias("notices"))
    # Only words of the given sentences tell families apart, so their number is fixed.
    given = spark.createDataFrame([(line,) for lines in [*NOTICES.values(), NO_NOTICES] for line in lines], "line string")
    vocabulary = sorted(row[0] for row in given.select(F.explode(_terms(F.col("line")))).distinct().collect())
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features", binary=True)

    examples = vectors.transform(_examples(documents, text, templates)).persist()
    model = LogisticRegression(regParam=1e-4, maxIter=60, family="multinomial").fit(examples.where("variant % 4 <> 3"))
    chances = vector_to_array("probability")
    best_known = F.array_max(F.slice(chances, 2, len(FAMILIES) - 1))
    # What the held-out paragraphs without a notice hardly ever reach.
    reached = model.transform(examples.where("variant % 4 = 3 and label = 0")).agg(F.percentile(best_known, F.lit(0.999))).first()[0]
    examples.unpersist()
    least = max(0.5, reached or 0.0)

    paragraphs = (
        documents.select(F.col(id_column).alias("_id"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
        .where(F.regexp_like("line", F.lit(r"\S")))
        .select("_id", "line_no", _terms(F.col("line")).alias("terms"))
    )
    scored = model.transform(vectors.transform(paragraphs)).withColumn("chance", best_known).where("chance >= 0.5")
    named = F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position(chances, F.col("chance")).cast("int"))
    predicted = scored.withColumn("family", F.when(F.col("chance") >= least, named).otherwise(UNKNOWN))
    return (
        predicted.join(F.broadcast(templates), "family", "left")  # one row per family
        .withColumn("template_share", F.coalesce(_template_share("terms", F.col("notices")), F.lit(0.0)))
        .select(F.col("_id").alias(id_column), "line_no", "family", F.col("chance").alias("probability"), "template_share", (F.col("template_share") >= CONFIRMED).alias("confirmed"))
    )
