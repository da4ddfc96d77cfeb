"""Find licence names and notices in texts by diagonal voting of word pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.column import Column

from isobar.llm.common import table

#: Names of licences and their labels; every place of a name is counted.
NAMES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
#: Names with a version and passages of licence notices, their labels, and the share of their word pairs that a text must hold.
NOTICES = (
    ("Apache License, Version 2.0", "apache-2.0", 1.0),
    ("GNU General Public License, version 2", "gpl-2.0", 1.0),
    ("GNU General Public License, version 3", "gpl-3.0", 1.0),
    ("CC BY 4.0", "cc-by-4.0", 1.0),
    ("CC BY-NC 4.0", "cc-by-nc-4.0", 1.0),
    ("CC BY-SA 4.0", "cc-by-sa-4.0", 1.0),
    ("you may not use this file except in compliance with the License. You may obtain a copy of the License at", "apache", 0.8),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit", 0.8),
    ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "gpl", 0.8),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "bsd", 0.8),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc", 0.8),
    ("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl", 0.8),
    ("This is free and unencumbered software released into the public domain", "unlicense", 0.8),
)
#: Matches of one notice belong together if at most so many words were added or left out between them.
MAX_SHIFT = 3


def ascii_words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased; none for null.

    `lower` also changes letters beyond ASCII, which no licence name holds.  Only the Kelvin sign
    would turn into an ASCII letter, so another letter takes its place.
    """
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("κ")))
    return F.array_remove(F.split(plain, r"[\x00-/:-`{-\x7F]+"), "")


def word_pairs(rows: DataFrame, place: str) -> DataFrame:
    """One row for each pair of neighbours in the column `words`, with its `place` and its hash."""
    following = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    pairs = F.arrays_zip(F.col("words").alias("first"), following.alias("second"))
    found = rows.select(*[c for c in rows.columns if c != "words"], F.posexplode(pairs).alias(place, "pair"))
    return found.select("*", "pair.*").where("second IS NOT NULL").withColumn("pair", F.xxhash64("first", "second"))


def template_pairs(spark: SparkSession) -> DataFrame:
    """Word pairs of all names and notices; their number is fixed by the constants above."""
    known = [(text, label, True, 1.0) for text, label in NAMES] + [(text, label, False, share) for text, label, share in NOTICES]
    rows = [F.struct(F.lit(i).alias("template"), *[F.lit(v).alias(n) for v, n in zip(row, ("text", "label", "is_name", "share"))]) for i, row in enumerate(known)]
    texts = spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", ascii_words(F.col("text"))).drop("text")
    return word_pairs(texts.withColumn("n_pairs", F.size("words") - 1), "at")


def scan_licenses(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence names and notices of each whole text.

    Returns one row per input row: doc_id, n_words, n_base (places of the names), first_word
    and last_word (the first and last such place, in words from 0), base_labels (labels of the names),
    labels (those of notices too; both distinct, sorted and joined by commas) and score (the
    largest share of a name or notice that the text holds, among those it is labelled with; else 0).

    All pairs of neighbouring words are joined with the pairs of the names and notices.  Each hit
    votes for a diagonal, the place where the template would start.  The votes are kept as bits
    for the template's pairs, so repeated rows of a document change nothing.  A name needs all its
    bits on one diagonal.  For a notice, neighbouring diagonals are merged, which bridges words
    that were added or left out.  Null and empty texts have no words and no labels.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(f"`{text}`").alias("text_hash"), ascii_words(F.col(f"`{text}`")).alias("words"))
    one = ["doc_id", "text_hash"]
    hits = word_pairs(rows, "word").join(F.broadcast(template_pairs(docs.sparkSession)), ["pair", "first", "second"])
    template = ["template", "label", "is_name", "share", "n_pairs"]
    votes = hits.groupBy(*one, *template, (F.col("word") - F.col("at")).alias("start")).agg(F.expr("bit_or(shiftleft(1L, at))").alias("held"))

    along = Window.partitionBy(*one, "template").orderBy("start")
    # Places of a name stay apart, however close they are.
    apart = F.col("is_name") | (F.col("start") - F.lag("start", 1, -(1 << 30)).over(along) > MAX_SHIFT)
    spans = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
    spans = spans.groupBy(*one, *template, "span").agg(F.min("start").alias("start"), (F.bit_count(F.expr("bit_or(held)")) / F.col("n_pairs")).alias("found"))
    spans = spans.where("found >= share")

    joined = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    name = lambda column: F.when(F.col("is_name"), F.col(column))
    found = spans.groupBy(*one).agg(
        F.count_if("is_name").alias("n_base"), F.min(name("start")).alias("first_word"), F.max(name("start")).alias("last_word"),
        joined(name("label")).alias("base_labels"), joined("label").alias("labels"), F.max("found").alias("score"),
    ).withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    sizes = rows.select(*one, F.size("words").cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return sizes.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices of every document."""
    return scan_licenses(table(spark, data_dir, "documents"))
