"""License texts in documents, found by voting on diagonals.

Every run of k words of a document is joined by its hash to the places where
license templates have the same words.  A match votes for the diagonal "place
in the document minus place in the template": an unchanged copy puts all its
votes on one diagonal, and a copy with a few words added or left out puts them
on neighbouring ones, which are merged.  A span counts if enough of the
template's words are found in it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Short names of licenses: label and phrase.
LICENSE_NAMES = [
    ("mit", "MIT license"),
    ("apache", "Apache license"),
    ("gpl", "general public license"),
]

# Notices by which works are put under a license: label and wording.
LICENSE_NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
            "the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
]

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # in lower-cased text; everything beyond ASCII belongs to words
SHORT, LONG = 2, 4  # words of a run, for short and for long templates
LONG_TEMPLATE = 10  # words from which a template is long
SLACK = 10  # neighbouring diagonals are at most one tenth of the template's length apart


def words(text: Column) -> Column:
    """The lower-cased words of ``text``; NULL has none."""
    # The Kelvin sign and the dotted capital I are the only other characters whose lower case holds an ASCII letter.
    ascii_safe = F.translate(F.coalesce(text, F.lit("")), "Kİ", "��")
    return F.array_remove(F.split(F.lower(ascii_safe), SEPARATORS), "")


def _runs(rows: DataFrame) -> DataFrame:
    """``rows`` once for every place in ``words``: ``at`` and the words from there on, ``w0`` to ``w3`` (NULL past the end)."""
    following = [F.slice("words", i + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{i}") for i in range(LONG)]
    others = [c for c in rows.columns if c != "words"]
    placed = rows.select(*others, F.posexplode(F.arrays_zip(*following)).alias("at", "run"))
    return placed.select(*others, "at", "run.*")


def _joined(length: int) -> Column:
    return reduce(lambda a, b: F.concat(a, F.lit(" "), b), [F.col(f"w{i}") for i in range(length)])


def template_runs(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """Every run of words of every template: ``h``, ``run``, ``template``, ``label``, ``place``, ``length``, ``template_words``."""
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, label string, text string")
    rows = rows.select("template", "label", words(F.col("text")).alias("words")).withColumn("template_words", F.size("words"))
    length = F.when(F.col("template_words") < LONG_TEMPLATE, SHORT).otherwise(LONG)
    run = F.when(F.col("template_words") < LONG_TEMPLATE, _joined(SHORT)).otherwise(_joined(LONG))
    runs = _runs(rows).select("template", "label", "template_words", F.col("at").alias("place"), length.alias("length"), run.alias("run"))
    return runs.filter("run IS NOT NULL").withColumn("h", F.xxhash64("run"))


def scan_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] | None = None, min_share: float = 0.8,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words`` and ``spans``, the places of license texts.

    A span has ``template`` (its number in ``templates``), ``label``,
    ``first_word``, ``last_word`` (from 0) and ``share``, the part of the
    template's words found there in order: at least ``min_share``, and all of a
    template of fewer than ten words.  Spans are sorted by place.  Templates are
    pairs of label and wording, of two words or more.

    Words are runs of digits, letters and characters beyond ASCII, whatever
    their case.  NULL and empty texts have no words and no spans.  Rows that
    repeat id and text give equal rows; rows that share only the id are
    scanned apart.  Other columns are not read.
    """
    places = template_runs(docs.sparkSession, templates or LICENSE_NAMES + LICENSE_NOTICES)
    # An empty word in front of each text matches an entry of its own, so that documents without a match stay.
    mark = docs.sparkSession.createDataFrame([("", 0, 1)], "run string, place int, length int").withColumn("h", F.xxhash64("run"))
    places = places.unionByName(mark, allowMissingColumns=True).withColumnRenamed("run", "template_run")

    texts = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.concat(F.array(F.lit("")), words(F.col(text_col))).alias("words")
    ).withColumn("n_words", F.size("words") - 1)
    inside = F.col("at") > 0
    run = F.explode(F.array(F.when(inside, _joined(SHORT)).otherwise(""), F.when(inside, _joined(LONG))))
    runs = _runs(texts).select("id", "text_hash", "n_words", F.col("at") - 1, run.alias("run")).toDF("id", "text_hash", "n_words", "at", "run")
    same_run = (F.xxhash64("run") == F.col("h")) & (F.col("run") == F.col("template_run"))
    hits = runs.join(F.broadcast(places), same_run)  # no larger than the list of templates, which the caller holds in memory

    votes = hits.groupBy(
        "id", "text_hash", "n_words", "template", "label", "template_words", "length", (F.col("at") - F.col("place")).alias("diagonal")
    ).agg(F.collect_set("place").alias("places"), F.count(F.lit(1)).alias("rows"))
    document = Window.partitionBy("id", "text_hash").orderBy("template", "diagonal")
    neighbour = (F.lag("template").over(document) == F.col("template")) & (
        F.col("diagonal") - F.lag("diagonal").over(document) <= F.floor(F.col("template_words") / SLACK)
    )
    merged = (
        votes.withColumn("apart", F.when(neighbour, 0).otherwise(1))
        .withColumn("span", F.sum("apart").over(document))
        .groupBy("id", "text_hash", "n_words", "span", "template", "label", "template_words", "length")
        .agg(
            F.flatten(F.collect_list("places")).alias("places"),
            F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
            F.max(F.col("diagonal") + F.array_max("places") + F.col("length") - 1).alias("last_word"),
            F.max("rows").alias("rows"),
        )
    )
    found = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("length") - 1))))
    share = F.size(found) / F.col("template_words")
    verified = (share >= F.when(F.col("template_words") < LONG_TEMPLATE, 1.0).otherwise(min_share)) & (
        F.col("last_word") - F.col("first_word") < F.col("template_words") + F.floor(F.col("template_words") / SLACK) * 2
    )
    span = F.when(verified, F.struct("first_word", "last_word", "template", "label", share.alias("share")))
    per_text = merged.groupBy("id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sort_array(F.collect_list(span)).alias("spans"),
        F.max(F.when(F.col("template").isNull(), F.col("rows"))).alias("rows"),
    )
    return per_text.select(F.col("id").alias(id_col), "n_words", "spans", F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("row")).drop("row")
