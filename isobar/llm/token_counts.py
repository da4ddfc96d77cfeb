"""Exact token counts of whole texts, with huge texts encoded in overlapping chunks."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from isobar.llm.common import blocks, on_arrays, table

#: Texts of more characters than this are encoded in overlapping chunks of this size.
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
BLOCK_BYTES = 20_000_000
#: A blank between a visible character and a letter or ASCII sign, or a sign after a letter or digit.
STABLE = re.compile(r"(?<=\S) (?=[!-~]|[^\W_])|(?<=[^\W_])(?=[^\w\s])")
#: Token limit of the documents query.
CONTEXT_TOKENS = 1024


class TokenCounter:
    """Counts tokens as the tokenizer file's own library does, without adding special tokens.

    The split rule of byte-level vocabularies never joins a visible character with a blank, nor a
    letter or digit with a sign, that follows it, and looks only ahead.  So at these places a new
    word starts in the whole text and in every chunk of it, and what comes after does not
    depend on what came before.  They are the stable boundaries at which encodings may be cut
    and joined, in any script.
    """

    def __init__(self, vocabulary: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        rules = json.loads(vocabulary)
        split = rules.get("pre_tokenizer") or {}
        #: Other split rules have other boundaries, so their texts are encoded whole.
        self.may_cut = not rules.get("normalizer") and split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, min(overlap, chunk // 2)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null and empty texts have none."""
        counts = np.zeros(len(texts), np.int64)
        chars = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
        if not self.may_cut:
            full = np.flatnonzero(chars)
            for a, b in blocks(texts.take(pa.array(full)), BLOCK_BYTES):
                counts[full[a:b]] = self._encode(texts.take(pa.array(full[a:b])).to_pylist())
            return counts
        long = np.flatnonzero(chars > self.chunk)
        short = np.flatnonzero((chars > 0) & (chars <= self.chunk))
        for a, b in blocks(texts.take(pa.array(short)), BLOCK_BYTES):
            counts[short[a:b]] = self._count_by_word(texts.take(pa.array(short[a:b])))
        for i in long:
            counts[i] = self._count_in_chunks(texts[int(i)].as_py())
        return counts

    def _count_by_word(self, texts: pa.Array) -> np.ndarray:
        """Encode each distinct word of a block once and add the counts up by text."""
        parts = pc.split_pattern(texts, " ")
        owner = pc.list_parent_indices(parts).to_numpy()
        words = pc.list_flatten(parts)
        # A blank belongs to the word after it; a text's first part has none before it.
        first = np.concatenate([[True], owner[1:] != owner[:-1]])
        empty = pc.equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
        # Runs of blanks, and other white space at a word's edge, tie neighbours together: leave those texts whole.
        edge = pc.match_substring_regex(words, r"^[\s\x1c-\x1f\x85]|^[^\x00-\x7f]?\p{Z}").to_numpy(zero_copy_only=False)
        tied = np.unique(owner[empty | edge])
        loose = ~np.isin(owner, tied)
        counts = np.zeros(len(texts), np.int64)
        for leading in (True, False):
            chosen = loose & (first == leading)
            if chosen.any():
                coded = words.filter(pa.array(chosen)).dictionary_encode()
                distinct = coded.dictionary.to_pylist()
                sizes = self._encode([w if leading else " " + w for w in distinct])
                counts += np.bincount(owner[chosen], sizes[coded.indices.to_numpy()], len(texts)).astype(np.int64)
        if len(tied):
            counts[tied] = self._encode(texts.take(pa.array(tied)).to_pylist())
        return counts

    def _encode(self, texts: list[str]) -> np.ndarray:
        sizes = [len(e) for i in range(0, len(texts), 20_000) for e in self.tokenizer.encode_batch_fast(texts[i : i + 20_000], add_special_tokens=False)]
        return np.array(sizes, np.int64)

    def _count_in_chunks(self, text: str) -> int:
        """Encode overlapping chunks and join each to the next where both have a stable boundary.

        When an overlap holds no common boundary, it is widened up to the whole chunk; only then
        is the chunk itself encoded again, twice as far.
        """
        total, start, reach = 0, 0, self.chunk
        while True:
            stop = min(start + reach, len(text))
            encoded = self.tokenizer.encode(text[start:stop], add_special_tokens=False)
            if stop == len(text):
                return total + len(encoded)
            begins = np.array([a for a, _ in encoded.offsets], np.int64)
            overlap, joint = self.overlap, None
            while joint is None and overlap < stop - start:
                joint = self._joint(text, start, stop, begins, overlap)
                overlap *= 4
            if joint is None:
                reach *= 2
                continue
            total += int(np.searchsorted(begins, joint - start, side="left"))
            start, reach = joint, self.chunk

    def _joint(self, text: str, start: int, stop: int, begins: np.ndarray, overlap: int) -> int | None:
        """First stable boundary in the overlap at which this chunk and the next one agree."""
        low = stop - overlap
        found = [m.start() for m in STABLE.finditer(text, low, stop - 1)]
        if not found:
            return None
        after = self.tokenizer.encode(text[low : min(stop + self.overlap, len(text))], add_special_tokens=False)
        mine = set((begins + start).tolist())
        theirs = {low + a for a, _ in after.offsets}
        return next((at for at in found if at > start and at in mine and at in theirs), None)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """`docs` with the number of tokens of each whole text, by the `tokenizers` file at `vocabulary`.

    Null and empty texts have 0 tokens.  Special tokens are never added, and their strings
    inside a text count as the library counts them.  Other columns pass through, but one named
    `into` is replaced.
    """
    with open(vocabulary, "rb") as f:
        content = f.read()

    def counter():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        own = TokenCounter(content)
        return lambda texts: pa.array(own.count(texts), pa.int64())

    return docs.withColumn(into, on_arrays(counter, "long")(F.col(f"`{text}`")))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens.

    `vocabulary` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counted.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
