"""Chat conversations as training texts within a token budget, with a loss mask over the answers."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.column import Column

from isobar.llm.token_counts import count_tokens

BUDGET = 1024
#: Tokens of earlier turns that a window repeats at most.
HISTORY = 256

#: A turn reads `[INST]role[/INST]text</s>`.  A backslash after the first character keeps these
#: marks apart from the same strings inside a role or text; strings that have it get one more.
OPEN, MIDDLE, CLOSE = "[INST]", "[/INST]", "</s>"
_CONTROL = r"([\[<])(\\*/?(?:INST\]|s>))"
_MARKED = re.compile(r"([\[<])\\(\\*/?(?:INST\]|s>))")

WINDOWS = "conv_id long, window long, text string, loss array<struct<start:long,stop:long>>, repeated long, n_tokens long"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"$1\\$2")


def unescape(text: str) -> str:
    return _MARKED.sub(r"\1\2", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted window."""
    return [tuple(map(unescape, turn.removeprefix(OPEN).split(MIDDLE, 1))) for turn in text.split(CLOSE)[:-1]]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from batch.slice(start, 1000).to_pylist()


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def cut_windows(turns: Iterable[dict], budget: int, history: int) -> Iterator[tuple]:
    """Windows of one conversation, from its turns in order.

    Only the system turn and the turns of the window at hand are held, each with the sum of
    tokens up to it.  A window ends before the turn that would take that sum past the budget.
    """
    system: dict | None = None
    held: list[tuple[int, dict]] = []  # tokens of all turns up to and with this one
    repeated, number, total, base = 0, 0, 0, 0

    def window() -> tuple:
        parts, loss, at = [], [], 0
        shown = ([system] if system and number else []) + [turn for _, turn in held]
        again = repeated + (system is not None and number > 0)
        for i, turn in enumerate(shown):
            head = OPEN + turn["role"] + MIDDLE
            start = at + len(head)
            if i >= again and turn["role"] == "assistant" and turn["text"]:
                loss.append({"start": start, "stop": start + len(turn["text"])})
            parts += [head, turn["text"], CLOSE]
            at = start + len(turn["text"]) + len(CLOSE)
        return turn["conv_id"], number, "".join(parts), loss, again, sum(t["n_tokens"] for t in shown)

    for turn in turns:
        size = turn["n_tokens"]
        if len(held) > repeated and total + size - base > budget:
            yield window()
            number += 1
            room = min(history, budget - size - (system["n_tokens"] if system else 0))
            keep = [x for x in held if total - x[0] + x[1]["n_tokens"] <= room and x[1] is not system]
            held, repeated = keep, len(keep)
            base = (held[0][0] - held[0][1]["n_tokens"] if held else total) - (system["n_tokens"] if system else 0)
        total += size
        held.append((total, turn))
        if total == size and number == 0 and len(held) == 1 and turn["role"] == "system":
            system = turn
    if held:
        yield window()


def chat_windows(
    conversations: DataFrame, vocabulary: str | None = None, *, budget: int = BUDGET, history: int = HISTORY,
) -> DataFrame:
    """Formatted windows of every conversation: rows (conv_id, turn, role, text) become texts.

    A window shows whole turns within `budget` tokens; a longer turn fills a window of its own.
    After the first, each window begins with the conversation's opening system turn and up to
    `history` tokens of the turns before it; `repeated` counts these turns.  `loss` gives the
    spans of the text to train on: every assistant text, in the one window where it is new.

    Turns follow `turn`, nulls first; equal ones follow role and text, and repeated rows are
    repeated turns.  A null role or text is empty.  Tokens are those of the `tokenizers` file at
    `vocabulary`, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))
    framed = turns.withColumn("framed", F.concat(F.lit(OPEN), "role", F.lit(MIDDLE), "text", F.lit(CLOSE)))
    counted = count_tokens(framed, vocabulary, "framed").drop("framed")
    ordered = counted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("loss", pa.list_(span)), ("repeated", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (w for _, own in groupby(_rows(batches), lambda r: r["conv_id"]) for w in cut_windows(own, budget, history))
        return _batches(found, schema)

    return ordered.mapInArrow(run, WINDOWS)


def digest_conversations(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say, read back from their texts and loss masks.

    `windows` must hold each conversation's windows one after the other, as chat_windows
    returns them.  Per conversation: its turns, SHA-256 of role, line end, text, line end for
    each, and the code points and SHA-256 of all text under the loss mask.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_windows", pa.int64())])

    def digest(conv_id: int | None, own: Iterable[dict]) -> tuple:
        told, learned = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = n = 0
        for window in own:
            new = read_turns(window["text"])[window["repeated"] :]
            for role, text in new:
                told.update(f"{role}\n{text}\n".encode())
            for span in window["loss"]:
                text = unescape(window["text"][span["start"] : span["stop"]])
                learned.update(text.encode())
                loss_chars += len(text)
            n_turns, chars, n = n_turns + len(new), chars + len(window["text"]), n + 1
        return conv_id, n_turns, told.hexdigest(), loss_chars, learned.hexdigest(), chars, n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((digest(k, own) for k, own in groupby(_rows(batches), lambda r: r["conv_id"])), schema)

    return windows.mapInArrow(run, DIGESTS)
