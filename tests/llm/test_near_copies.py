"""Near-duplicate groups against a comparison of all pairs. All texts here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from isobar.llm import near_copies


def shingles(text: str, width: int) -> frozenset:
    words = text.lower().split()
    return frozenset(tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)) if words else frozenset()


def edited(rng: random.Random, words: list[str], share: float) -> list[str]:
    return [f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in words]


def components(texts: list[str], width: int, percent: int) -> list[int]:
    sets = [shingles(t, width) for t in texts]
    part = list(range(len(sets)))

    def root(i: int) -> int:
        while part[i] != i:
            i = part[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and root(i) != root(j) and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                part[high] = low
    return [root(i) for i in range(len(sets))]


@pytest.mark.parametrize("percent", [50, 80])
@pytest.mark.parametrize("block", [4, near_copies.BLOCK])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, percent, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rng = random.Random(percent)
    texts = ["", " \n", "one two", "One  two"]
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(60)]
        texts += [" ".join(edited(rng, base, rng.choice([0.0, 0.02, 0.04, 0.08, 0.12]))) for _ in range(14)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    found = {r.doc_id: r for r in near_copies.group_near_copies(docs, width=3, percent=percent).collect()}
    assert [found[i].component_id for i in range(len(texts))] == components(texts, 3, percent)
    assert [found[i].n_shingles for i in range(len(texts))] == [len(shingles(t, 3)) for t in texts]


def test_a_group_larger_than_a_block_keeps_every_member(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(base)] + [" ".join([*base[: i % 100], f"x{i}", *base[i % 100 + 1 :]]) for i in range(near_copies.BLOCK + 90)]
    # A chain that reaches the group only through its last near copy.
    texts.append(" ".join([*base[:99], "x99", *base[100:110], *[f"y{i}" for i in range(9)]]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    found = near_copies.group_near_copies(docs, width=4, percent=80).collect()
    assert len(found) == len(texts) and {r.component_id for r in found} == set(components(texts, 4, 80))


def test_near_copies_of_a_centre_take_one_comparison_each(monkeypatch):
    sets = [np.arange(100, dtype=np.uint64)] + [np.append(np.arange(99, dtype=np.uint64), np.uint64(1000 + i)) for i in range(300)]
    asked = []
    monkeypatch.setattr(np, "bitwise_count", lambda x, count=np.bitwise_count: asked.append(len(x)) or count(x))
    links = list(near_copies.link_sets(sets, np.zeros((301, near_copies.SKETCH_WORDS), np.uint64), 80, 125, np.arange(301) == 0, np.zeros(301, bool)))
    assert len(links) == 300 and asked == [301]


def test_bands_suit_the_similarity():
    for percent in (30, 50, 80, 95, 100):
        bands, rows = near_copies.band_shape(percent)
        assert bands * rows <= near_copies.SAMPLES and (1 - (percent / 100) ** rows) ** bands <= near_copies.MISSED
    with pytest.raises(ValueError):
        near_copies.band_shape(5)


def test_an_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", 5, 6)], "doc_id LONG, text STRING, node INT, n INT")
    assert near_copies.group_near_copies(docs.where("false")).count() == 0
    assert [tuple(r) for r in near_copies.group_near_copies(docs).collect()] == [(1, 1, 1, True)]
