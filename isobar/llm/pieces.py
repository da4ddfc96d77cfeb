"""SentencePiece encoding and decoding with one forward pass over a trie of distinct words."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from isobar.llm.common import blocks, on_arrays, table

#: SentencePiece's mark for a blank, which starts a word.
MARK = "▁"
BLOCK_BYTES = 20_000_000


class PieceCodec:
    """Encodes and decodes texts as SentencePiece does for a merge (BPE) model with byte fallback.

    No piece of such a model has a mark after another character, so marked words can be encoded
    one by one.  A word's encoding is the best path over its characters: the encoding of a
    prefix is unique, and its last piece is the one piece ending there that no earlier merge
    would have joined with the path before it.  The path up to a character therefore depends
    only on the prefix, and words that share a prefix share its path.
    """

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        skip = (self.processor.is_control, self.processor.is_unknown, self.processor.is_byte, self.processor.is_unused)
        pieces = {i: self.processor.id_to_piece(i) for i in range(size) if not any(f(i) for f in skip)}
        if any(self.processor.get_score(i) % 1 for i in pieces):  # merge models score a piece by its rank
            raise ValueError("the model is not a merge model")
        if any(MARK in p.lstrip(MARK) for p in pieces.values()):
            raise ValueError("the model has pieces that reach across words")
        self.bytes = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # A piece is known by its rank: the lower, the earlier it is merged.  Single characters come before all merges.
        order = sorted(pieces, key=lambda i: -self.processor.get_score(i))
        self.rank = {pieces[i]: n for n, i in enumerate((i for i in order if len(pieces[i]) > 1), 1)}
        self.ids = {p: i for i, p in pieces.items()}
        self.halves: dict[str, tuple[str, str]] = {}
        for piece in sorted(self.rank, key=self.rank.get):
            parts = self._merge(piece)
            if len(parts) == 2:
                self.halves[piece] = (parts[0], parts[1])
        tails: dict[str, set[int]] = {}
        for piece in self.halves:
            tails.setdefault(piece[-2:], set()).add(len(piece))
        #: Lengths, longest first, of the pieces that end in two given characters.
        self.tails = {tail: tuple(sorted(sizes, reverse=True)) for tail, sizes in tails.items()}
        self.joint: dict[tuple[str, str], bool] = {}
        self.surface = [b"" for _ in range(size)]
        for i, piece in pieces.items():
            self.surface[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(self.bytes):
            self.surface[i] = bytes([b])

    def _merge(self, piece: str) -> list[str]:
        """The last two parts from which merging builds `piece`, or what remains if it never does."""
        parts = list(piece)
        while len(parts) > 2:
            found = min((self.rank.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if found[0] >= self.rank[piece]:
                break
            parts[found[1] : found[1] + 2] = [parts[found[1]] + parts[found[1] + 1]]
        return parts

    def _apart(self, a: str, b: str) -> bool:
        """Whether neighbours `a` and `b` stay two pieces: no earlier merge crosses their border.

        Merges are undone from the latest on, and at each moment the pieces that touch at the
        border are tested: a joint of them that ranks before the last undone merge came first.
        """
        known = self.joint.get((a, b))
        if known is not None:
            return known
        left, right, limit = a, b, 1 << 30
        while True:
            if self.rank.get(left + right, 1 << 30) < limit:
                result = False
                break
            x, y = self.rank.get(left, 0), self.rank.get(right, 0)
            if x == 0 and y == 0:
                result = True
                break
            if x > y:
                limit, left = x, self.halves[left][1]
            else:  # of equal pieces, the left one was merged first
                limit, right = y + 1, self.halves[right][0]
        if len(self.joint) < 4_000_000:
            self.joint[(a, b)] = result
        return result

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all `words`, one after the other, and their number for each word.

        Sorted words are the leaves of a trie in depth-first order.  `last[i]` is the last piece
        of the path over the first i characters; of the word before, the entries up to the
        common prefix stay valid and only the rest is worked out.
        """
        order = sorted(range(len(words)), key=words.__getitem__)
        found: list[list[int]] = [[]] * len(words)
        last: list[str] = [""]
        before = ""
        ids, halves, tails, apart, joint = self.ids, self.halves, self.tails, self._apart, self.joint
        for w in order:
            word = words[w]
            shared, size = 0, min(len(before), len(word))
            while shared < size and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for size in tails.get(word[max(end - 2, 0) : end], ()):
                    start = end - size
                    if start >= 0 and (piece := word[start:end]) in halves:
                        if start == 0:
                            break
                        fits = joint.get((last[start], piece))
                        if apart(last[start], piece) if fits is None else fits:
                            break
                else:
                    piece = word[end - 1]
                last.append(piece)
            path, end = [], len(word)
            while end:
                piece = last[end]
                end -= len(piece)
                known = ids.get(piece)
                if known is None:
                    path.extend(self.bytes[b] for b in reversed(piece.encode()))
                else:
                    path.append(known)
            path.reverse()
            found[w] = path
            before = word
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for path in found for i in path), np.int32, int(sizes.sum())), sizes

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Piece ids of each text; null and empty texts have none."""
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for a, b in blocks(texts, BLOCK_BYTES):
            part = pc.replace_substring(pc.fill_null(texts.slice(a, b - a), ""), MARK, " ")  # both are the same symbol to the model
            words = pc.split_pattern(part, " ")
            owner = pc.list_parent_indices(words).to_numpy()
            coded = pc.list_flatten(words).dictionary_encode()
            word_ids, word_sizes, number = self._marked(coded, owner)
            begin = np.concatenate([[0], np.cumsum(word_sizes)])
            size = word_sizes[number]
            # An empty text is a single empty word, which stands for nothing.
            size[np.isin(owner, np.flatnonzero(pc.binary_length(part).to_numpy(zero_copy_only=False) == 0))] = 0
            first = np.concatenate([[0], np.cumsum(size)[:-1]]) if len(size) else size
            ids.append(word_ids[np.repeat(begin[number] - first, size) + np.arange(size.sum())])
            sizes.append(np.bincount(owner, size, b - a).astype(np.int64))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))

    def _marked(self, coded: pa.DictionaryArray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the distinct marked words; give ids, sizes and each word's number among them.

        Runs of blanks leave empty words.  Pieces of several marks join such a run with the word
        after it, so the run becomes part of that word and the empty words count as nothing.
        """
        number = coded.indices.to_numpy().astype(np.int64)
        distinct = coded.dictionary.to_pylist()
        marked = [MARK + w for w in distinct]
        blank = distinct.index("") if "" in distinct else -1
        empty = number == blank
        if empty.any():
            marked[blank] = ""
            final = np.concatenate([owner[1:] != owner[:-1], [True]])
            index = np.arange(len(number))
            begins = np.maximum.accumulate(np.where(~empty | np.concatenate([[True], final[:-1]]), index, 0))
            ends = np.flatnonzero((~empty & np.concatenate([[False], empty[:-1] & ~final[:-1]])) | (empty & final))
            longer: dict[tuple[int, int], int] = {}
            number = number.copy()
            for at in ends.tolist():
                run = at - 1 if at and not empty[at] else at
                start = begins[run] + (not empty[begins[run]])
                key = (at - start, int(number[at]))
                if key not in longer:
                    longer[key] = len(marked)
                    marked.append(MARK * (key[0] + 1) + distinct[key[1]])
                number[at] = longer[key]
        ids, sizes = self.encode_words(marked)
        return ids, sizes, number

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of lists of piece ids, without the blank that encoding puts first; a null list is null."""
        flat = pc.list_flatten(ids).to_numpy(zero_copy_only=False)
        texts, at = [], 0
        for size in pc.list_value_length(ids).to_pylist():
            if size is None:
                texts.append(None)
                continue
            text = b"".join([self.surface[i] for i in flat[at : at + size].tolist()])
            texts.append(text.removeprefix(b" ").decode("utf-8", "replace"))
            at += size
        return pa.array(texts, pa.string())


    def encode_checked(self, texts: pa.Array) -> pa.StructArray:
        """Piece ids of each text, and whether decoding them gives the text back."""
        ids = self.encode(texts)
        same = pc.equal(self.decode(ids), pc.fill_null(texts, "").cast(pa.string()))
        return pa.StructArray.from_arrays([ids, same], ["piece_ids", "round_trip"])


def _column(docs: DataFrame, model: str, name: str, into: str, kind: str, method: str) -> DataFrame:
    with open(model, "rb") as f:
        content = f.read()
    return docs.withColumn(into, on_arrays(lambda: getattr(PieceCodec(content), method), kind)(F.col(f"`{name}`")))


def encode_pieces(docs: DataFrame, model: str, text: str = "text", into: str = "piece_ids") -> DataFrame:
    """`docs` with the piece ids of each whole text, by the SentencePiece model file at `model`.

    Null and empty texts get an empty list.  Other columns pass through.
    """
    return _column(docs, model, text, into, "array<int>", "encode")


def decode_pieces(coded: DataFrame, model: str, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """`coded` with the text that its piece ids stand for; a null list gives null."""
    return _column(coded, model, ids, into, "string", "decode")


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Id, piece ids, their number and whether decoding them gives the text back.

    `model` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = _column(docs.select("doc_id", "text"), model, "text", "coded", "piece_ids array<int>, round_trip boolean", "encode_checked")
    return coded.select("doc_id", F.size("coded.piece_ids").cast("long").alias("n_pieces"), "coded.round_trip", "coded.piece_ids")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return encode_documents(table(spark, data_dir, "documents"))
