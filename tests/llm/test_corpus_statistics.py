"""Resampling, licence scan and tokenizer alignment against plain versions. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from isobar.llm import licenses, resampling, token_pairs

VOCABULARY, MODEL = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id LONG, text STRING, n_words INT, label STRING, pair INT, place INT"


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def table(spark, texts: list[str | None]):
    """Documents with further columns named like those that the operators use; the last text has no id and a copy."""
    rows = [(i if i < len(texts) - 1 else None, t, 1, "x", 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], DOCS).repartition(3)


def test_draws_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE_BYTES", 40)  # so that these texts are split into pieces, too
    rng = random.Random(1)
    some = ["Alpha", "beta", "Île", "x-1", "(2)", "", "\n", "GAMMA_delta"]
    texts = [" ".join(rng.choices(some, k=rng.randint(0, 80))) for _ in range(300)] + [None, "", "one", " ".join(some * 9)]
    target = [" ".join(rng.choices(some[:3], k=30)) for _ in range(5)] + [None]

    def features(text: str | None) -> list[int]:
        own = words(text)
        return [crc32(" ".join(own[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(own) - k + 1)]

    rows = [(i if i < len(texts) - 1 else None, t) for i, t in enumerate([*texts])]
    rows.append(rows[-1])
    corpus, wanted = (Counter(b for t in side for b in features(t)) for side in ([t for _, t in rows], target))
    s, t = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t)))
    scored = []
    for i, text in rows:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features(text)))
        scored.append((i, len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / (1 << 32)))), len(words(text))))
    able = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    expected = [(*r[:4], n if n <= len(able) * 5 // 100 else None) for n, r in enumerate(able, 1)] + [(*r[:4], None) for r in scored if r[4] < 20]
    found = resampling.resample(table(spark, texts), spark.createDataFrame([(x,) for x in target], "text STRING")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_names_are_found_wherever_they_stand(spark):
    rng = random.Random(2)
    some = ["the", "MIT", "License", "cc", "BY", "by", "gnu", "general", "public", "apache", "LİCENSE", "K", "a-b"]
    texts = [" ".join(rng.choices(some, k=rng.randint(0, 60))) for _ in range(400)] + ["GNU General Public License" * 3, None, "", "mit license mit license"]
    names = {tuple(name.split()): label for name, label in licenses.NAMES}
    expected = []
    for i, text in enumerate(texts):
        own = words(text)
        at = sorted((k, label) for name, label in names.items() for k in range(len(own)) if tuple(own[k : k + len(name)]) == name)
        expected.append((i if i < len(texts) - 1 else None, len(own), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({label for _, label in at}))))
    found = [tuple(r)[:6] for r in licenses.scan_licenses(table(spark, texts)).collect()]
    assert sorted(map(str, found)) == sorted(map(str, [*expected, expected[-1]]))


def test_notices_are_found_with_words_changed(spark):
    notice = next(text for text, label, _ in licenses.NOTICES if label == "mit").split()
    added, cut = [*notice[:8], "really", *notice[8:]], notice[:3] + notice[4:]
    texts = ["Licensed under the Apache License, Version 2.0.", "GNU General Public License, version 4", " ".join(added), " ".join(cut), " ".join(notice[:9]), "x"]
    found = {r.doc_id: r for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert [found[i].labels for i in range(5)] == ["apache,apache-2.0", "gpl", "mit", "mit", ""]
    assert [found[i].base_labels for i in range(5)] == ["apache", "gpl", "", "", ""] and 0.8 <= found[3].score < 1 == found[0].score


ODD_PARTS = ["a", "the", " ", "  ", "\n", "\t", "'s", "é", "<|endoftext|>", "<s>", "12", "!", "\x85", "漢字", "😀", "====", " x", "　", " ", "\0", " ", " don't", " Élan", "word"]


def aligned(texts: list[str | None]) -> list[tuple]:
    a, b = Tokenizer.from_file(VOCABULARY), SentencePieceProcessor(model_file=MODEL)
    a.encode_special_tokens = True
    letters, names = token_pairs.byte_letters(), {i: name for name, i in a.get_vocab().items()}
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    rows, links, total = [], [], Counter()
    for text in texts:
        sides = []
        if text:
            for ids, surface in ((a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in names[i])), (b.encode(text), piece)):
                parts = [surface(i) for i in ids]
                sides.append(list(zip(ids, accumulate(map(len, parts)))) if b"".join(parts) == (" " + text).encode() else [])
        if not text or not all(sides):
            rows.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        ends = sorted({e for _, e in sides[0]} & {e for _, e in sides[1]})
        groups = [[",".join(str(i) for i, e in side if low < e <= high) for side in sides] for low, high in zip([0, *ends], ends)]
        own, starts = [], [[0, *(e for _, e in side)] for side in sides]
        for (x, x_end), x_start in zip(sides[0], starts[0]):
            own += [(x, y) for (y, y_end), y_start in zip(sides[1], starts[1]) if x_start < y_end and y_start < x_end]
        rows.append((len(sides[0]), len(sides[1]), len(groups), len(own), hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest()))
        links.append(own)
        total.update(own)
    best: dict[int, int] = defaultdict(int)
    for (_, y), n in total.items():
        best[y] = max(best[y], n)
    return [(*r[:4], sum(total[p] == best[p[1]] for p in own), sum(total[p] for p in own), r[4]) for r, own in zip(rows, links)]


@pytest.mark.parametrize("block", [300, token_pairs.BLOCK_BYTES])
def test_token_pairs_equal_a_plain_alignment(spark, monkeypatch, block):
    monkeypatch.setattr(token_pairs, "BLOCK_BYTES", block)
    rng = random.Random(3)
    texts = ["".join(rng.choices(ODD_PARTS, k=rng.randint(0, 60))) for _ in range(400)] + ["word " * 70, None, "", " ", "a▁b", "▁", "  lead", "<0x41>", "last one"]
    index = token_pairs.index_links(table(spark, texts), VOCABULARY, MODEL)
    found = token_pairs.score_documents(index).collect()
    expected = [(i if i < len(texts) else None, *row) for i, row in enumerate(aligned([*texts, texts[-1]]))]
    expected[len(texts) - 1] = (None, *expected[len(texts) - 1][1:])
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    pairs = token_pairs.pair_counts(index).collect()
    assert sum(p["count"] for p in pairs) == sum(r.n_links for r in found) and all(0 < p.n_docs <= p["count"] for p in pairs)


def test_empty_tables_give_no_rows(spark):
    empty = table(spark, ["x"]).where("false")
    assert resampling.resample(empty, empty).count() == licenses.scan_licenses(empty).count() == 0
    assert token_pairs.score_documents(token_pairs.index_links(empty, VOCABULARY, MODEL)).count() == 0
