"""Align two tokenizers on a corpus: which of their tokens cover the same text, and how often.

Each block of documents is an inverted index: for every pair of tokens that meet in it,
compressed bitmaps tell in which documents, and how often.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from isobar.llm.common import blocks, release_memory, stored, table, text_buffers

MARK = "▁"
BLOCK_BYTES = 8_000_000
#: Places of documents in a block have 16 bits.
BLOCK_ROWS = 1 << 16
#: Leading UTF-8 bytes of characters among which some are white space.
_DOUBTFUL = np.isin(np.arange(256), [*range(33), 127, 0xC2, 0xE1, 0xE2, 0xE3])

DOCUMENT = "at int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
POSTINGS = "pair long, plane int, packed boolean, docs binary, n_docs long, n_times long"


def byte_letters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: visible ones as themselves, others from U+0100 on."""
    visible = [b for b in range(256) if b != 32 and chr(b).isprintable()]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


class TokenAligner:
    """Aligns the tokens of a byte-level vocabulary, A, with those of a SentencePiece model, B.

    Neither joins a visible character with a blank after it, so a text may be cut before such
    blanks.  The parts of many texts repeat, and each distinct part is encoded and aligned once.
    """

    def __init__(self, vocabulary: bytes, model: bytes):
        self.a = Tokenizer.from_buffer(vocabulary)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        letters = byte_letters()
        names = self.a.get_vocab()
        self.a_bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            if all(c in letters for c in name):
                self.a_bytes[i] = bytes(letters[c] for c in name)
        self.b_bytes = [b""] * self.b.get_piece_size()
        for i in range(len(self.b_bytes)):
            piece = self.b.id_to_piece(i)
            if self.b.is_byte(i):
                self.b_bytes[i] = bytes([int(piece[3:5], 16)])
            elif not self.b.is_control(i) and not self.b.is_unknown(i):
                self.b_bytes[i] = piece.replace(MARK, " ").encode()
                if MARK in piece.lstrip(MARK):
                    raise ValueError("the model has pieces that reach across words")
        self.a_size = np.array([len(x) for x in self.a_bytes])
        self.b_size = np.array([len(x) for x in self.b_bytes])
        #: Each id with the sign that follows it within a group and at its side's end.
        self.signs = pa.array([f"{i}{sign}".encode() for n, end in ((len(self.a_bytes), "|"), (len(self.b_bytes), ";")) for i in range(n) for sign in (",", end)])

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A's and B's ids of all words, their numbers by word, and whether both give the word's bytes back.

        Words of which a token's bytes are missing are left without ids.
        """
        a, n_a, b, n_b = [], [], [], []
        for i in range(0, len(words), 20_000):
            texts = words.slice(i, 20_000).to_pylist()
            for ids, sizes, found in ((a, n_a, [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]), (b, n_b, self.b.encode([t[1:] for t in texts], num_threads=1))):
                flat, size = _flat(found)
                ids.append(flat)
                sizes.append(size)
        a, n_a, b, n_b = map(np.concatenate, (a, n_a, b, n_b))
        data, ends = text_buffers(words)
        number, size = np.arange(len(words)), np.diff(ends)
        whole = np.ones(len(words), bool)
        for ids, sizes, lengths in ((a, n_a, self.a_size), (b, n_b, self.b_size)):
            whole &= np.bincount(np.repeat(number, sizes), lengths[ids], len(words)) == size
        a, b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)]
        data = data[np.repeat(whole, size)]
        same = whole.copy()
        for ids, surface in ((a, self.a_bytes), (b, self.b_bytes)):
            wrong = np.frombuffer(b"".join([surface[i] for i in ids.tolist()]), np.uint8) != data
            if wrong.any():
                same[np.repeat(number[whole], size[whole])[wrong]] = False
        return a, np.where(whole, n_a, 0), b, np.where(whole, n_b, 0), same

    def align(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray]:
        """Counts of each text, digests of its groups, and each (pair, text) that has links with their number.

        A pair of ids is written as a << 32 | b.
        """
        n = len(texts)
        data, ends = text_buffers(pc.binary_join_element_wise("", pc.fill_null(texts, ""), " "))
        begins = np.zeros(len(data), bool)
        begins[1:-1] = (data[1:-1] == 32) & (data[:-2] != 32) & ~_DOUBTFUL[data[2:]]
        begins[ends[:-1]] = True
        start = np.flatnonzero(begins)
        owner = np.searchsorted(ends, start, side="right") - 1
        parts = pa.StringArray.from_buffers(len(start), pa.py_buffer(np.append(start, len(data)).astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        part = parts.indices.to_numpy().astype(np.int64)
        words = parts.dictionary

        a, n_a, b, n_b, same = self._encode(words)
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        common = np.intersect1d(a_end, b_end, assume_unique=True)
        cuts = np.union1d(a_end, b_end)  # one link ends at each
        pairs = (a[np.searchsorted(a_end, cuts)] << 32) | b[np.searchsorted(b_end, cuts)]
        word_end = np.cumsum(np.bincount(np.repeat(np.arange(len(words)), n_a), self.a_size[a], len(words)).astype(np.int64))
        n_links = np.diff(np.searchsorted(cuts, word_end, side="right"), prepend=0)
        n_groups = np.diff(np.searchsorted(common, word_end, side="right"), prepend=0)

        a_group, b_group = np.searchsorted(common, a_end), np.searchsorted(common, b_end)
        signs = np.zeros(len(a) + len(b), np.int64)
        signs[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = 2 * a + (common[a_group] == a_end)
        signs[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = 2 * (len(self.a_bytes) + b) + (common[b_group] == b_end)
        offsets = pa.array(np.concatenate([[0], np.cumsum(n_a + n_b)]), pa.int32())
        groups = pc.binary_join(pa.ListArray.from_arrays(offsets, self.signs.take(pa.array(signs))), b"").to_pylist()

        valid = pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0).to_numpy(zero_copy_only=False).copy()
        valid[owner[~same[part]]] = False
        used = valid[owner]
        counts = {k: np.bincount(owner[used], v[part[used]], n).astype(np.int64) for k, v in (("n_a", n_a), ("n_b", n_b), ("n_groups", n_groups), ("n_links", n_links))}
        first = np.searchsorted(owner, np.arange(n + 1))
        digests = [hashlib.sha256(b"".join([groups[k] for k in part[first[i] : first[i + 1]].tolist()])[:-1]).hexdigest() if valid[i] else "" for i in range(n)]
        del groups, signs

        names, code = np.unique(pairs, return_inverse=True)
        part, owner = part[used], owner[used]
        size = n_links[part]
        begin = np.cumsum(n_links) - n_links
        place = np.arange(size.sum()) + np.repeat(begin[part] - (np.cumsum(size) - size), size)
        keys = code[place] * n + np.repeat(owner, size)
        keys.sort()
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.diff(np.append(new, len(keys)))
        return counts, digests, np.stack([names[keys[new] // n], keys[new] % n]), times


def _bitmaps(links: np.ndarray, times: np.ndarray, n: int) -> Iterator[dict[str, pa.Array]]:
    """Bitmaps of the documents of each pair, one for each binary digit of the number of links.

    A bitmap is a list of 16-bit places, or packed bits if those take less room.  `n_docs`, the
    size of a pair's united bitmaps, stands beside its lowest one.
    """
    pair, doc = links
    met = np.flatnonzero(np.diff(pair, prepend=-1))
    n_docs = dict(zip(pair[met].tolist(), np.diff(np.append(met, len(pair))).tolist()))
    width = (n + 7) // 8
    for plane in range(int(times.max(initial=0)).bit_length()):
        held = (times >> plane) & 1 == 1
        own, at = pair[held], doc[held].astype(np.uint16)
        start = np.flatnonzero(np.diff(own, prepend=-1))
        size = np.diff(np.append(start, len(own)))
        for packed in (False, True):
            chosen = (2 * size > width) == packed
            if not chosen.any():
                continue
            some, places = size[chosen], at[np.repeat(chosen, size)]
            if packed:
                bits = np.zeros((len(some), width), np.uint8)
                np.bitwise_or.at(bits, (np.repeat(np.arange(len(some)), some), places >> 3), np.uint8(1) << (places & 7).astype(np.uint8))
                content, ends = bits, np.arange(len(some) + 1) * width
            else:
                content, ends = places, np.concatenate([[0], np.cumsum(some) * 2])
            names = own[start[chosen]]
            yield {
                "pair": pa.array(names), "plane": pa.array(np.full(len(names), plane, np.int32)), "packed": pa.array(np.full(len(names), packed)),
                "docs": pa.BinaryArray.from_buffers(pa.binary(), len(names), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(content))]),
                "n_docs": pa.array([n_docs.pop(p, 0) for p in names.tolist()], pa.int64()), "n_times": pa.array(some << plane),
            }


def _index(vocabulary: bytes, model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = TokenAligner(vocabulary, model)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i in range(0, len(batch), BLOCK_ROWS):
                some = batch.slice(i, BLOCK_ROWS)
                for low, high in blocks(some.column("text"), BLOCK_BYTES):
                    own = some.slice(low, high - low)
                    counts, digests, links, times = aligner.align(own.column("text"))
                    yield _rows(own.column("doc_id"), block, {"at": pa.array(np.arange(len(own)), pa.int32()), **{k: pa.array(v) for k, v in counts.items()}, "groups_sha256": pa.array(digests)})
                    for found in _bitmaps(links, times, len(own)):
                        yield _rows(pa.nulls(len(found["pair"]), own.column("doc_id").type), block, found)
                    del links, times
                    block += 1
        release_memory()

    return run


def _rows(doc_id: pa.Array, block: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [field.split() for field in f"{DOCUMENT}, {POSTINGS}".split(", ")]
    whole = {"doc_id": doc_id, "block": pa.array(np.full(len(doc_id), block)), **{name: columns.get(name, pa.nulls(len(doc_id), kinds[kind])) for name, kind in fields}}
    return pa.RecordBatch.from_pydict(whole)


def _returned(postings: pa.Table) -> pa.Table:
    """Add up, for each document of one block, the counts of its links and how many of them are their piece's best."""
    scores, best = np.zeros(BLOCK_ROWS, np.int64), np.zeros(BLOCK_ROWS, np.int64)
    for packed in (False, True):
        own = postings.filter(pc.equal(postings["packed"], packed)).combine_chunks()
        if not len(own):
            continue
        times = np.int64(1) << own["plane"].to_numpy().astype(np.int64)
        counts, top = own["count"].to_numpy() * times, own["is_best"].to_numpy() * times
        content = own["docs"].chunk(0)
        sizes = pc.binary_length(content).to_numpy()
        data, _ = text_buffers(content.cast(pa.large_binary()))
        if packed:
            width = int(sizes[0])
            row, places = np.divmod(np.flatnonzero(np.unpackbits(data, bitorder="little")), 8 * width)
        else:
            row, places = np.repeat(np.arange(len(own)), sizes // 2), data.view(np.uint16)
        np.add.at(scores, places, counts[row])
        np.add.at(best, places, top[row])
    at = np.flatnonzero(scores)
    block = np.full(len(at), postings["block"][0].as_py())
    return pa.table({"block": block, "at": pa.array(at, pa.int32()), "n_best": best[at], "count_sum": scores[at]})


def index_links(docs: DataFrame, vocabulary: str, model: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align both tokenizers on every whole text and store the result in blocks of documents.

    `vocabulary` is a byte-level file of the `tokenizers` library (A), `model` a SentencePiece
    merge model (B).  Both encode the text with a blank before it and without special tokens.
    A block has a row for each document, with its numbers of tokens, groups and links, and rows
    for its pairs of tokens, with bitmaps of the documents that hold them.  Null and empty texts,
    and texts that one of the tokenizers does not give back, have no tokens.
    """
    with open(vocabulary, "rb") as f, open(model, "rb") as g:
        files = f.read(), g.read()
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    fields = StructType([rows.schema["doc_id"], StructField("block", LongType())] + StructType.fromDDL(f"{DOCUMENT}, {POSTINGS}").fields)
    return stored(rows.mapInArrow(_index(*files), fields), "token-links")


def pair_counts(index: DataFrame) -> DataFrame:
    """How many links and documents hold each pair of tokens, and whether its count is the highest of its B token.

    Blocks hold different documents, so their counts add up.
    """
    counts = index.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("n_times").alias("count"), F.sum("n_docs").alias("n_docs"))
    counts = stored(counts.select("pair", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("b"), "count", "n_docs"), "pair-counts")
    top = counts.groupBy("b").agg(F.max("count").alias("top"))  # no longer than B's vocabulary
    return counts.join(F.broadcast(top), "b").select("pair", "a", "b", "count", "n_docs", (F.col("count") == F.col("top")).alias("is_best"))


def score_documents(index: DataFrame) -> DataFrame:
    """Each document's numbers of tokens, groups and links, and what its links count in the whole corpus.

    Returns one row per document: doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair is
    the most frequent of its B token, ties included), count_sum (over all links) and groups_sha256,
    a digest of the ids in each group.  The bitmaps carry the pairs' counts back to the documents.
    """
    postings = index.where("pair IS NOT NULL").select("block", "pair", "plane", "packed", "docs")
    counted = postings.join(pair_counts(index).select("pair", "count", F.col("is_best").cast("long").alias("is_best")), "pair").drop("pair")
    scores = counted.groupBy("block").applyInArrow(_returned, "block long, at int, n_best long, count_sum long")
    own = index.where("pair IS NULL").join(scores, ["block", "at"], "left")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return own.select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")


def document_token_pairs(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Align byte_bpe_50k.json with piece_bpe_32k.model on every document.

    `folder` holds both files and defaults to the one that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return score_documents(index_links(table(spark, data_dir, "documents"), *files))
