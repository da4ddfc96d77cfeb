"""Word-level language identification with a linear-chain conditional random field."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from isobar.llm.common import blocks, in_training_part, labelled_sample, on_arrays, table, text_buffers, word_bounds

#: Documents the field is fitted on; a fixed bound, so that the fit costs the same at any scale.
TRAINING_DOCS = 1500
#: Words of a run, and the most runs that one document adds to the fit; longer ones add evenly spread runs.
RUN_WORDS, DOCUMENT_RUNS = 40, 60
BUCKETS = 1 << 16
BLOCK_BYTES = 2_000_000
#: Result for texts without any letter; never learned from labels.
UNDETERMINED = "und"
#: Result for texts with letters as long as no language is known.
UNLEARNED = "mis"

_random = np.random.default_rng(20240501)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_LETTER = np.zeros(256, np.uint8)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(0xC2, 0xF5)]] = 1


def _bucket(h: np.ndarray) -> np.ndarray:
    return ((h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int32)


@dataclass
class Words:
    """Words of a block of texts with the hashed features that the field weighs."""

    start: np.ndarray
    text: np.ndarray
    letters: np.ndarray
    whole: np.ndarray  # lexicon entry, prefix and suffix: three buckets a word
    grams: np.ndarray  # one bucket for each byte: the three bytes around it
    gram_start: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, ends: np.ndarray) -> Words:
        start, stop, text = word_bounds(data, ends)
        low = _LOWER[data]
        low[(data >= 9) & (data <= 13)] = 32
        size = stop - start
        gram_start = np.concatenate([[0], np.cumsum(size)[:-1]]) if len(size) else np.zeros(0, np.int64)
        place = np.arange(size.sum(), dtype=np.int32) - np.repeat(gram_start.astype(np.int32), size)
        at = np.repeat(start.astype(np.int32), size) + place
        padded = np.concatenate([[32], low, [32]]).astype(np.uint8)
        before, here, after = padded[at], padded[at + 1], padded[at + 2]
        before[place == 0] = 32
        after[np.cumsum(size) - 1] = 32
        mark = _BYTE[here]
        if not len(start):
            none = np.zeros(0, np.int64)
            return cls(start, text, none, np.zeros((0, 3), np.int32), none.astype(np.int32), none)
        whole = np.add.reduceat(mark * _PLACE[place & 63], gram_start)
        head = np.add.reduceat(np.where(place < 3, mark * _PLACE[place & 3], np.uint64(0)), gram_start)
        behind = np.repeat(size.astype(np.int32), size) - 1 - place
        tail = np.add.reduceat(np.where(behind < 3, mark * _PLACE[16 + (behind & 3)], np.uint64(0)), gram_start)
        kinds = np.stack([_bucket(whole), _bucket(head + np.uint64(1)), _bucket(tail + np.uint64(2))], axis=1)
        grams = _bucket((before.astype(np.uint64) << np.uint64(16)) | (here.astype(np.uint64) << np.uint64(8)) | after.astype(np.uint64))
        return cls(start, text, np.add.reduceat(_IS_LETTER[here].astype(np.int64), gram_start), kinds, grams, gram_start)


@dataclass
class LanguageField:
    """Feature weights, learned transitions and the languages they tell apart."""

    languages: list[str]
    whole: np.ndarray  # 3 x buckets x languages
    grams: np.ndarray  # buckets x languages
    step: np.ndarray  # transition weights, from row to column

    def scores(self, words: Words) -> np.ndarray:
        """Emission score of each word for each language; a word without letters has none."""
        if not len(words.start):
            return np.zeros((0, len(self.languages)), np.float32)
        total = np.add.reduceat(self.grams[words.grams], words.gram_start)
        for kind in range(3):
            total += self.whole[kind][words.whole[:, kind]]
        total[words.letters == 0] = 0
        return total

    def posteriors(self, scores: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each language for each word, and the expected transitions, by forward-backward.

        Texts advance together, one word at a time, the longest first, so that the texts still
        running are always the leading ones.
        """
        n, k = scores.shape
        if not n:
            return scores, np.zeros((k, k))
        first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        length = np.diff(np.concatenate([first, [n]]))
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        running = np.searchsorted(-length, -np.arange(length[0]), side="left")  # texts longer than t
        emit = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)
        move = np.exp(self.step).astype(np.float32)
        ahead = np.empty_like(emit)
        state = emit[first]
        state /= state.sum(axis=1, keepdims=True)
        ahead[first] = state
        for t in range(1, length[0]):
            m = running[t]
            at = first[:m] + t
            state = (state[:m] @ move) * emit[at]
            state /= state.sum(axis=1, keepdims=True)
            ahead[at] = state
        chance = ahead  # overwritten from the end: a word's forward state is read before its chance is stored
        moves = np.zeros((k, k))
        back = np.ones((len(first), k), np.float32)
        for t in range(length[0] - 2, -1, -1):
            m = running[t + 1]
            at = first[:m] + t
            future = back[:m] * emit[at + 1]
            value = future @ move.T
            here = ahead[at]
            norm = (here * value).sum(axis=1, keepdims=True)
            moves += ((here / norm).T @ future) * move
            chance[at] = here * value / norm
            back[:m] = value / value.sum(axis=1, keepdims=True)
        return chance, moves

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Language and score of each text: the language with most letters in expectation."""
        names, shares = [], []
        for a, b in blocks(texts, BLOCK_BYTES):
            data, ends = text_buffers(texts.slice(a, b - a))
            words = Words.of(data, ends)
            chance, _ = self.posteriors(self.scores(words), words.text)
            k = len(self.languages)
            mass = np.stack([np.bincount(words.text, chance[:, y] * words.letters, b - a) for y in range(k)], axis=1)
            total = mass.sum(axis=1)
            best = mass.argmax(axis=1)
            share = np.where(total > 0, mass[np.arange(b - a), best] / np.maximum(total, 1e-9), 0.0)
            if self.languages == [UNLEARNED]:
                share[:] = 0.0
            named = [self.languages[y] for y in best]
            plain = np.bincount(words.text, np.add.reduceat((data < 128) & (_IS_LETTER[data] > 0), words.start, dtype=np.int64) if len(words.start) else None, b - a)
            for i in np.flatnonzero(plain == 0):
                text = texts[a + int(i)].as_py()
                if not text or not any(c.isalpha() for c in text):
                    named[i], share[i] = UNDETERMINED, 0.0
            names += named
            shares.append(np.clip(share, 0.0, 1.0))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(shares) if shares else [], pa.float64())], ["lang_pred", "score"]
        )


def word_runs(text: str, size: int = RUN_WORDS) -> list[str]:
    words = text.split()
    return [" ".join(words[i : i + size]) for i in range(0, len(words), size)]


def _spread_runs(texts: pa.Array) -> pa.Array:
    found = []
    for text in texts:
        runs = word_runs(text.as_py() or "")
        chosen = np.linspace(0, len(runs) - 1, min(len(runs), DOCUMENT_RUNS)).astype(int)
        found.append([runs[i] for i in chosen])
    return pa.array(found, pa.list_(pa.string()))


def fit_field(sample: list[tuple[str, str]], *, rounds: int = 4, run_words: int = RUN_WORDS, seed: int = 5) -> LanguageField:
    """Fit the field on labelled texts by gradient ascent of the sequence likelihood.

    The texts are cut into runs of up to `run_words` words, and runs of random languages are
    chained, five at a time: this shows the field code-switched text, from which it learns
    the transition weights.
    """
    languages = sorted({lang for _, lang in sample})
    k = max(len(languages), 1)
    field = LanguageField(languages or [UNLEARNED], np.zeros((3, BUCKETS, k), np.float32), np.zeros((BUCKETS, k), np.float32), np.zeros((k, k)))
    rng = np.random.default_rng(seed)
    runs = []
    for text, lang in sample:
        runs += [(run, languages.index(lang), run.count(" ") + 1) for run in word_runs(text, run_words)]
    squares = [np.full_like(field.whole, 1e-3), np.full_like(field.grams, 1e-3), np.full((k, k), 1e-3)]
    for _ in range(rounds if k > 1 else 0):
        order = rng.permutation(len(runs))
        for at in range(0, len(order), 500):
            batch = [runs[i] for i in order[at : at + 500]]
            chains = [" ".join(text for text, _, _ in batch[i : i + 5]) for i in range(0, len(batch), 5)]
            gold = np.repeat([y for _, y, _ in batch], [n for _, _, n in batch])
            data, ends = text_buffers(pa.array(chains, pa.string()))
            words = Words.of(data, ends)
            if len(gold) != len(words.start):
                raise ValueError("labels do not match the words of their texts")
            chance, moves = field.posteriors(field.scores(words), words.text)
            error = -chance.astype(np.float64)
            error[np.arange(len(gold)), gold] += 1
            error[words.letters == 0] = 0
            joined = words.text[1:] == words.text[:-1]
            seen = np.bincount(gold[:-1][joined] * k + gold[1:][joined], minlength=k * k).reshape(k, k)
            wide = np.repeat(error, np.diff(np.concatenate([words.gram_start, [len(words.grams)]])), axis=0)
            slopes = [
                np.stack([np.stack([np.bincount(words.whole[:, f], error[:, y], BUCKETS) for y in range(k)], 1) for f in range(3)]),
                np.stack([np.bincount(words.grams, wide[:, y], BUCKETS) for y in range(k)], 1),
                seen - moves,
            ]
            for weights, square, slope in zip((field.whole, field.grams, field.step), squares, slopes):
                square += slope * slope
                weights += 0.2 * slope / np.sqrt(square) - 1e-4 * weights
    return field


def identify(docs: DataFrame, field: LanguageField, text: str = "text", into: str = "language") -> DataFrame:
    """`docs` with a column `into` holding `lang_pred` and `score`.

    Every word of a text gets a chance for each language, so code-switched text is weighed by
    its parts.  A null text, or one without any letter, is `und` with score 0; no other text is.
    If the field knows no language, texts with letters are `mis` with score 0.  Other columns
    pass through, but one named `into` is replaced; a text's result does not depend on its row.
    """
    predict = on_arrays(lambda: field.predict, "lang_pred string, score double")
    return docs.withColumn(into, predict(F.col(f"`{text}`")))


def learn_languages(docs: DataFrame, size: int = TRAINING_DOCS) -> LanguageField:
    """Field fitted on a bounded sample of the documents in the training part, and of their runs of words."""
    known = docs.where(in_training_part(F.col("doc_id")) & (F.col("lang") != UNDETERMINED))
    runs = on_arrays(lambda: _spread_runs, "array<string>")(F.col("text"))
    return fit_field([(run, lang) for own, lang in labelled_sample(known, "text", "lang", size, features=runs) for run in own])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with a mark on those kept out of training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = (~in_training_part(F.col("doc_id"))).alias("held_out")
    found = identify(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out, "language.lang_pred", "language.score")
