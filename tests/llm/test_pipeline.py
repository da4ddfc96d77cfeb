"""Stages of the corpus pipeline on small built tables. All texts here are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars INT"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, text, lang, "s", len(text or "")) for i, text, lang in rows], DOCS)


def test_texts_with_letters_stay_when_no_language_is_known(spark):
    texts = ["plain words", "漢字", "12 34", "", None]
    for lang in (None, "und"):
        kept = corpus_pipeline.keep_known_languages(spark, table(spark, [(i, t, lang) for i, t in enumerate(texts)]), "")
        assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_one_row_of_each_group_survives_with_its_text(spark):
    rng = random.Random(8)
    base, other = words(rng, 120), words(rng, 120)
    near = base.replace(base.split()[60], "changed", 1)
    rows = [(3, base, "en"), (3, base, "en"), (3, other, "en"), (5, near, "en"), (5, near, "en"), (6, other, "en")]
    kept = corpus_pipeline.drop_near_copies(spark, table(spark, rows), "")
    cut = corpus_pipeline.drop_repeated_passages(spark, kept, "")
    assert sorted((r.doc_id, r.text) for r in cut.collect()) == sorted([(3, base), (3, other)])


def test_documents_without_an_id_lose_only_their_copies(spark):
    rng = random.Random(9)
    base, other, third = (words(rng, 120) for _ in range(3))
    rows = [(None, base, "en"), (None, base, "en"), (None, other, "en"), (4, third, "en"), (None, third, "en")]
    kept = corpus_pipeline.drop_near_copies(spark, table(spark, rows), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, base), (0, other), (4, third)])


def test_texts_without_an_id_are_cut_one_by_one(spark):
    passage, other = (" ".join(str(i**power) for i in range(100)) + " " for power in (2, 3))
    rows = table(spark, [(None, passage + "3535", "en"), (None, other + "15067", "en"), (1, passage + "x", "en")])
    assert rows.where("doc_id IS NULL").select(F.hash("text")).distinct().count() == 1  # their 32-bit hashes are equal
    cut = corpus_pipeline.drop_repeated_passages(spark, rows, "")
    assert sorted(r.text for r in cut.collect()) == sorted(["3535", other + "15067", "x"])
