"""Licence of every file: notices in its own text, else the nearest licence file above it.

Sentences are compared with notice templates by the cosine of sparse TF-IDF vectors, both
line by line and with wrapped lines joined, as in the headers of source files. A
file without a notice of its own takes the licence of the nearest ancestor folder that
holds a licence file. Everything is joins and aggregates of DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Short notices by which texts and files name common licences.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
#: The sentences and titles by which standard source headers and licence files name their licence.
STANDARD_TEXTS = [
    ("MIT", _MIT),
    ("MIT", _MIT + " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-1.0", _GNU.format("General Public License", "1")),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-2.0", _GNU.format("Library General Public License", "2")),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
]
_MARGIN = r"\n[ \t*#/;%!=-]*"  # a line's start with its comment signs
LICENSE_FILES = r"(?i)^(licen[cs]e|copying|notice)(-[\w.+-]+)?(\.[a-z]+)?$"


def notice_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES + STANDARD_TEXTS, "license string, text string")


def _tokens(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _sentences(text: Column) -> Column:
    """The sentences of each line, and those of each paragraph with its lines joined."""
    lines = F.split(text, r"(?<=[.;!?])\s+|[\r\n]+")
    paragraphs = F.regexp_replace(F.regexp_replace(text, r"\r\n?", "\n"), f"{_MARGIN}(?:{_MARGIN})+", "\u2029")
    joined = F.split(F.regexp_replace(paragraphs, _MARGIN, " "), "(?<=[.!?])(?<!\\bv\\.)\\s+|\u2029")
    return F.array_distinct(F.concat(lines, joined))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def own_licenses(files: DataFrame, templates: DataFrame, threshold: float = 0.75) -> DataFrame:
    """``(path, license, score)`` of files with a sentence whose cosine to a template reaches ``threshold``.

    The best template wins, on ties the first licence by name. Inverse document frequencies
    count all files. A word in no template weighs as much as one found in a single file.
    Sentences are looked at only where they share one of the words without which a template
    can't reach the threshold, which leaves the result as it is.
    """
    spark = files.sparkSession
    texts = templates.select("license", "text").distinct().withColumn("template", F.xxhash64("license", "text"))
    counts = texts.select("license", "template", F.explode(_tokens("text")).alias("word")).groupBy("license", "template", "word").count()
    vocabulary = [r.word for r in counts.select("word").distinct().collect()]  # of a short list of notices
    if not vocabulary:
        return spark.createDataFrame([], "path string, license string, score double")
    known = F.array(*map(F.lit, sorted(vocabulary)))
    total = F.greatest(F.lit(1), F.lit(files.count())).cast("double")
    found = files.select(F.explode(F.array_intersect(_tokens("text"), known)).alias("word")).groupBy("word").agg(F.count("*").alias("files"))
    idf = lambda n: F.log((total + 1) / (n + 1)) + 1
    words = counts.join(found, "word", "left").withColumn("word_idf", idf(F.greatest(F.coalesce("files", F.lit(1)), F.lit(1)))).withColumn("weight", F.col("count") * F.col("word_idf"))
    heavy = Window.partitionBy("template").orderBy(F.desc("weight"), "word")
    rest = F.sqrt(F.sum(F.col("weight") ** 2).over(heavy.rowsBetween(0, Window.unboundedFollowing)) / F.sum(F.col("weight") ** 2).over(Window.partitionBy("template")))
    rows = words.withColumn("rest", rest).collect()
    norms: dict[int, float] = {}
    for r in rows:
        norms[r.template] = norms.get(r.template, 0.0) + r.weight**2
    vectors = spark.createDataFrame(
        [(r.license, r.template, r.word, r.weight / norms[r.template] ** 0.5, r.word_idf) for r in rows],
        "license string, template long, word string, share double, word_idf double",
    )
    telling = F.array(*(F.lit(w) for w in sorted({r.word for r in rows if r.rest >= threshold})))
    sentences = files.where(F.arrays_overlap(_tokens("text"), telling)).select("path", F.posexplode(_sentences(F.col("text"))).alias("at", "sentence"))
    words_in = sentences.withColumn("words", _tokens("sentence")).where(F.arrays_overlap("words", telling))
    terms = words_in.select("path", "at", F.explode("words").alias("word")).groupBy("path", "at", "word").count()
    weights = terms.join(vectors.select("word", "word_idf").distinct(), "word", "left").withColumn("weight", F.col("count") * F.coalesce("word_idf", idf(F.lit(1))))
    size = weights.groupBy("path", "at").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("size"))
    dots = weights.join(vectors.drop("word_idf"), "word").groupBy("path", "at", "template", "license").agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
    scores = dots.join(size, ["path", "at"]).withColumn("score", F.round(F.col("dot") / F.col("size"), 6)).where(F.col("score") >= threshold)
    best = scores.groupBy("path", "license").agg(F.max("score").alias("score")).groupBy("path").agg(F.min(F.struct(-F.col("score"), "license")).alias("best"))
    return best.select("path", F.col("best.license").alias("license"), (-F.col("best.col1")).alias("score"))


def inherited_licenses(paths: DataFrame, owned: DataFrame) -> DataFrame:
    """``(folder, license, from_folder)`` for each folder of ``paths`` that has a licence file in it or above it.

    The nearest such folder counts. Where its files bear several licences, as LICENSE-MIT and
    LICENSE-APACHE do, all are named in alphabetical order, with commas between them.
    """
    sources = owned.where(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILES)).groupBy(_folder(F.col("path")).alias("from_folder")).agg(F.array_join(F.sort_array(F.collect_set("license")), ", ").alias("license"))
    folders = paths.select(_folder(F.col("path")).alias("folder")).distinct()
    names = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/"))
    near = folders.select("folder", F.explode(F.array_distinct(above)).alias("from_folder")).join(sources, "from_folder")
    return near.groupBy("folder").agg(F.max_by(F.struct("license", "from_folder"), F.length("from_folder")).alias("x")).select("folder", "x.*")


def scan_licenses(files: DataFrame, templates: DataFrame, threshold: float = 0.75) -> DataFrame:
    """``files`` of ``(path, text)``, without the text, with ``license``, ``score``, ``found_in`` and ``from_folder``.

    ``found_in`` is ``text`` for a notice of the file's own or ``folder`` for an inherited
    licence; all four are null where neither is found. Files with the same path share their
    notices. A null path keeps its row and finds nothing, a null text has no notice.
    """
    new = ["license", "score", "found_in", "from_folder"]
    kept = files.drop(*new)
    owned = own_licenses(kept.where("path is not null").select("path", "text"), templates, threshold)
    above = inherited_licenses(kept.where("path is not null").select("path"), owned)
    out = kept.drop("text").withColumn("_folder", _folder(F.col("path"))).join(owned.withColumnRenamed("license", "_own"), "path", "left")
    out = out.join(above.select(F.col("folder").alias("_folder"), F.col("license").alias("_above"), "from_folder"), "_folder", "left")
    own = F.col("_own").isNotNull()
    return out.withColumns({
        "license": F.coalesce("_own", "_above"),
        "found_in": F.when(own, "text").when(F.col("_above").isNotNull(), "folder"),
        "from_folder": F.when(~own, F.col("from_folder")),
    }).select(*(c for c in kept.columns if c != "text"), *new)
