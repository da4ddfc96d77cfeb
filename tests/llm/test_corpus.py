"""Corpus operators against brute-force versions, libraries and round trips on small built tables.

All texts, vectors and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isobar.llm import chat, hamming, language, lattice, mixing, near_copies, pieces, quality, repeats, token_counts
from isobar.llm.common import hash_bound, in_training_part, labelled_sample
from isobar.llm.components import connected_components

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id LONG, text STRING, lang STRING, source STRING, label INT"


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, periodic text, nulls, blanks, a long text and repeated rows."""
    rng = random.Random(4)
    base, passage = words(rng, 120), words(rng, 60, "xyzéß")
    edited = base.split()
    edited[60] = "changed"
    texts = [base, base, " ".join(edited), words(rng, 30) + passage + words(rng, 30), passage, "la " * 200, None, "", " \n", "one two", words(rng, 9000)]
    rows = [(i, t, "en", "s", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, base, None, None, None)], DOCS)


def test_repeats_match_a_count_of_all_windows(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    size, seen = repeats.LENGTH, {}
    for _, b in rows:
        for i in range(len(b) - size + 1):
            seen[b[i : i + size]] = seen.get(b[i : i + size], 0) + 1
    expected = []
    for key, b in rows:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - size + 1):
            gone[i : i + size] |= seen[b[i : i + size]] > 1
        expected.append((str(key), hashlib.sha256(bytes(np.frombuffer(b, np.uint8)[~gone])).hexdigest()))
    for crowd in (repeats.CROWD, 1):  # with 1, every group of different regions is settled window by window
        cut = repeats.cut_repeats(docs, crowd=crowd).select("doc_id", F.sha2("repeats.kept", 256)).collect()
        assert sorted((str(a), b) for a, b in cut) == sorted(expected)


def test_near_copies_share_a_component(docs):
    found = {r.doc_id: r for r in near_copies.group_near_copies(docs, width=4).where("doc_id IS NOT NULL").collect()}
    assert [found[i].component_id for i in range(11)] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 9, 10]
    assert found[6].n_shingles == found[8].n_shingles == 0 and found[9].n_shingles == 1


def test_links_reach_the_smallest_node(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80), (80, 80), (None, 3)], "a LONG, b LONG")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 80: 80, 90: 80}


def test_mixing_follows_the_targets(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"), F.when(F.col("id") < 5000, "big").otherwise("small").alias("source"), F.lit(1).alias("n"))
    mixed = mixing.mix_sources(rows, {"big": 1.0, "small": 1.0}, copy_column="copy_no")
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["big"] - 3000) < 250 and abs(sizes["small"] - 3000) < 250
    assert mixed.columns == [*rows.columns, "copy_no"] and mixing.mix_sources(rows.where("false")).count() == 0


def test_mixing_draws_for_each_text_without_an_id(spark):
    rows = spark.range(6000).select(F.lit(None).cast("long").alias("doc_id"), F.format_string("%05d", "id").alias("text"), F.when(F.col("id") < 5000, "big").otherwise("small").alias("source"))
    sizes = {r["source"]: r["count"] for r in mixing.mix_sources(rows, {"big": 1.0, "small": 1.0}).groupBy("source").count().collect()}
    assert abs(sizes["big"] - 3000) < 250 and abs(sizes["small"] - 3000) < 250


@pytest.mark.parametrize("mean", [0.3, 4.0, 40.0])
def test_poisson_counts_have_the_mean_and_variance(spark, mean):
    drawn = spark.range(20_000).select(mixing.poisson_count(F.lit(mean), F.col("id"), seed=1).alias("n"))
    average, variance = drawn.agg(F.avg("n"), F.variance("n")).first()
    assert abs(average - mean) < 0.05 * mean + 0.02 and abs(variance - mean) < 0.08 * mean + 0.02


def test_samples_of_large_tables_are_not_empty(spark):
    rows = spark.range(12_000_000).select(F.col("id").cast("string").alias("text"), F.lit(1).alias("label"))
    assert 0 < len(labelled_sample(rows, "text", "label", 10)) <= 20
    assert hash_bound(1500, 10**13) > -(1 << 63) and hash_bound(5, 3) == (1 << 63) - 1


def test_samples_hold_different_texts_of_every_label(spark):
    copies = spark.range(20_000).select(F.lit("copied").alias("text"), F.lit("big").alias("label"))
    big = spark.range(20_000).select(F.col("id").cast("string").alias("text"), F.lit("big").alias("label"))
    rare = spark.range(12).select(F.concat(F.lit("rare "), "id").alias("text"), F.lit("rare").alias("label"))
    found = labelled_sample(copies.union(big).union(rare), "text", "label", 100)
    assert len(found) == len(set(found)) == 100 and sum(label == "rare" for _, label in found) == 12


def test_languages_within_code_switched_text():
    rng = random.Random(1)
    sample = [(words(rng, 80, a), lang) for _ in range(40) for a, lang in (("abcdef", "aa"), ("uvwxyz", "zz"))]
    field = language.fit_field(sample)
    texts = pa.array([words(rng, 50, "abcdef"), words(rng, 90, "uvwxyz") + " " + words(rng, 20, "abcdef"), None, "12 34", ""])
    assert [r["lang_pred"] for r in field.predict(texts).to_pylist()] == ["aa", "zz", "und", "und", "und"]


def test_quality_votes_follow_the_labels():
    rng = random.Random(2)
    good, bad = (lambda: words(rng, 60)), (lambda: words(rng, 60).upper().replace(" ", "!! "))
    model = quality.fit_quality([(good(), 1) for _ in range(40)] + [(bad(), 0) for _ in range(40)])
    scores = model.score(pa.array([good(), bad(), None, ""]))
    assert scores[0] > 0.9 and scores[1] < 0.1 and ((scores >= 0) & (scores <= 1)).all()


ODD_PARTS = ["a", "the", " ", "  ", "\n", "\t", "'s", "é", "<|endoftext|>", "<s>", "12", "!", "\x85", "漢字", "😀", "▁", "====", " x", "　"]


def test_token_counts_equal_the_library():
    rng = random.Random(3)
    texts = ["".join(rng.choices(ODD_PARTS, k=rng.randint(0, 60))) for _ in range(800)]
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), "rb") as f:
        content = f.read()
    for counter in (token_counts.TokenCounter(content), token_counts.TokenCounter(content, chunk=40, overlap=12)):
        expected = [len(counter.tokenizer.encode(t, add_special_tokens=False)) for t in texts]
        assert counter.count(pa.array([*texts, None])).tolist() == [*expected, 0]


def test_pieces_equal_the_library_and_decode():
    rng = random.Random(3)
    texts = ["".join(rng.choices(ODD_PARTS, k=rng.randint(0, 60))) for _ in range(800)]
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as f:
        codec = pieces.PieceCodec(f.read())
    ids = codec.encode(pa.array([*texts, None]))
    assert ids.to_pylist() == [*(codec.processor.encode(t) for t in texts), []]
    assert codec.decode(ids).to_pylist() == [*(t.replace("▁", " ") for t in texts), ""]


def test_vectors_link_as_brute_force_says(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 32))
    near = base + rng.standard_normal(base.shape) * 0.17
    vectors = np.concatenate([base, near, base[:5]])
    rows = [(i, [float(x) for x in v], i % 60 % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, rows[0][1], None), (904, [1.0, None], 0)]
    found = {r.vec_id: r.n_links for r in lattice.link_vectors(spark.createDataFrame(rows + odd, "vec_id LONG, embedding ARRAY<DOUBLE>, label INT")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.array([r[2] for r in rows])
    links = ((unit @ unit.T >= 0.98) & (same[:, None] == same)).sum(axis=1) - 1
    assert sum(found[i] for i in range(len(rows))) >= 0.9 * links.sum() and all(found[i] <= n for i, n in enumerate(links))
    assert [found[i] for i in range(900, 905)] == [0] * 5


def test_nearest_codes_are_exact(spark):
    rng = np.random.default_rng(6)
    codes = rng.integers(-(1 << 63), 1 << 63, 300)
    codes[200:260] = codes[7]
    table = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)], "id LONG, code LONG")
    found = hamming.nearest_codes(table, table.where("id % 50 = 0 OR id = 7"), k=5).orderBy("query_id", "rank").collect()
    for q in (0, 7, 50, 100, 150, 200, 250):
        away = np.bitwise_count((codes ^ codes[q]).view(np.uint64)).astype(int)
        order = [i for i in np.lexsort((np.arange(300), away)) if i != q][:5]
        assert [(r.id, r.distance) for r in found if r.query_id == q] == [(i, away[i]) for i in order]


def test_chat_windows_read_back(spark):
    turns = [(1, 0, "system", "be [INST] brief"), *[(1, i, "user" if i % 2 else "assistant", f"turn {i} </s> " + "word " * 30) for i in range(1, 12)], (2, None, None, None), (2, 1, "assistant", "[\\INST]")]
    rows = spark.createDataFrame(turns, "conv_id LONG, turn LONG, role STRING, text STRING")
    windows = chat.chat_windows(rows, budget=120, history=50)
    assert windows.where("conv_id = 1").count() > 3 and windows.where("n_tokens > 120 AND size(loss) > 1").count() == 0
    found = {r.conv_id: r for r in chat.digest_conversations(windows).collect()}
    for conv in (1, 2):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        answers = "".join(text for role, text in own if role == "assistant")
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(answers), hashlib.sha256(answers.encode()).hexdigest())


def test_very_large_and_small_vectors_link_by_their_angle(spark):
    rows = [(1, [1e160, 0.0, 2e159]), (2, [0.0, 1e160, 0.0]), (3, [1e-170, 0.0, 2e-171]), (4, [5.0, 0.0, 1.0])]
    found = lattice.link_vectors(spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id LONG, embedding ARRAY<DOUBLE>, label INT")).collect()
    assert {r.vec_id: r.n_links for r in found} == {1: 2, 2: 0, 3: 2, 4: 2}


def test_long_texts_of_any_script_are_joined_from_chunks(monkeypatch):
    rng = random.Random(9)
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), "rb") as f:
        counter = token_counts.TokenCounter(f.read(), chunk=2000, overlap=64)
    sizes = []
    encode = counter._joint
    monkeypatch.setattr(counter, "_joint", lambda text, start, stop, *rest: sizes.append(stop - start) or encode(text, start, stop, *rest))
    for letters, gap in (("абвгдежзик", " "), ("日本語文字列長", "。"), ("abcdefgh", "-")):
        text = gap.join("".join(rng.choices(letters, k=rng.randint(2, 90))) for _ in range(1000))
        assert counter.count(pa.array([text])).tolist() == [len(counter.tokenizer.encode(text, add_special_tokens=False))]
    assert max(sizes) == 2000


def test_copies_replace_a_column_of_their_name(spark):
    rows = spark.createDataFrame([(i, "abc", "s", 9) for i in range(50)], "doc_id LONG, text STRING, source STRING, copy_no INT")
    mixed = mixing.mix_sources(rows, copy_column="copy_no")
    assert mixed.columns == ["doc_id", "text", "source", "copy_no"] and {r.copy_no for r in mixed.collect()} >= {0}


def test_other_tokenizer_files_count_as_their_library_does():
    rng = random.Random(5)
    texts = ["".join(rng.choices(ODD_PARTS, k=rng.randint(0, 60))) for _ in range(200)]
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), "rb") as f:
        counter = token_counts.TokenCounter(f.read(), chunk=40, overlap=12)
    assert counter.count(pa.array([*texts, None])).tolist() == [*(len(counter.tokenizer.encode(t, add_special_tokens=False)) if t else 0 for t in texts), 0]


def test_held_out_texts_get_their_language_and_quality(spark):
    rng = random.Random(12)
    kinds = {"aa": "abcdefg", "bb": "stuvwxyz", "cc": "fghijkst"}
    rows = []
    for i in range(600):
        lang, good = rng.choice(list(kinds)), rng.random() < 0.5
        text = words(rng, rng.randint(20, 90), kinds[lang])
        rows.append((i, text.capitalize() + "." if good else text.upper().replace(" ", " !! "), lang, int(good)))
    docs = spark.createDataFrame([*rows, (None, None, None, None), (700, "", "aa", 1)], "doc_id LONG, text STRING, lang STRING, quality INT")
    held_out = ~in_training_part(F.col("doc_id")) & (F.length("text") > 0)
    found = language.identify(docs, language.learn_languages(docs)).where(held_out)
    assert found.count() > 80 and found.where("language.lang_pred != lang").count() <= 0.05 * found.count()
    model = quality.learn_quality(docs, docs.select("doc_id", "quality"))
    scored = quality.score_quality(docs, model, into="score")
    assert scored.where(held_out & ((F.col("score") >= 0.3).cast("int") != F.col("quality"))).count() == 0
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0


def test_repetitions_equal_a_plain_poisson_inversion(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"), (F.col("id") % 7 % 3).cast("string").alias("source"))
    targets, epochs = {"0": 1.0, "1": 3.0}, 2.0
    mixed = {r.doc_id: r["count"] for r in mixing.mix_sources(docs, targets, epochs=epochs).groupBy("doc_id").count().collect()}
    rows = docs.select("*", F.shiftrightunsigned(F.xxhash64("doc_id", F.xxhash64("text"), F.lit(11), F.lit(1)), 11).alias("draw")).collect()
    size = {s: sum(len(r.text) for r in rows if r.source == s) for s in "012"}
    for r in rows:
        mean = epochs * sum(size.values()) * targets.get(r.source, 0.0) / sum(targets.values()) / size[r.source]
        count, p = 0, math.exp(-mean)
        below = p
        while mean and below < r.draw / (1 << 53):
            count += 1
            p *= mean / count
            below += p
        assert mixed.get(r.doc_id, 0) == count
