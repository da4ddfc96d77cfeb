"""Exact removal of long repeated passages, by maximal repeats of a distributed sparse suffix array."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from isobar.llm.common import on_arrays, release_memory, stored, table, text_buffers

#: Length in bytes from which a repeated string counts.
LENGTH = 200
#: Length of the strings at which suffixes are sampled.
GRAM = 32
SEGMENT_BYTES = 1_500_000
#: Groups of more different regions are settled window by window instead of in one task.
CROWD = 20_000

_BYTE = np.random.default_rng(200).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each position on, by doubling."""
    h, size = _BYTE[data], 1
    while size < GRAM:
        h = h[:-size] * _BASE + _mix(h[size:])
        size *= 2
    return _mix(h)


def sampled_regions(data: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """Regions of the texts in `data`: runs of windows of LENGTH bytes that share an anchor.

    A window's anchor is its first gram of least hash, so equal windows have equal anchors at
    equal places, wherever they occur.  A region covers all windows of one anchor that follow
    each other; `gram` and `body` are hashes of the anchor's gram and of the region with the
    anchor's place in it.
    """
    none = {k: np.zeros(0, np.int64) for k in ("gram", "body", "text", "start", "anchor", "stop")}
    if len(data) < LENGTH:
        return none
    grams = _gram_hashes(data)
    low = np.uint64((1 << 23) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    span, size = LENGTH - GRAM + 1, 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(least) - (span - size)], least[span - size :])
    anchor = (least & low).astype(np.int64)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[: len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= ends[text + 1]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])])
    start = np.flatnonzero(new)
    last = np.concatenate([start[1:], [len(anchor)]]) - 1
    start, last = start[inside[start]], last[inside[start]]
    if not len(start):
        return none
    stop, anchor, text = last + LENGTH, anchor[start], text[start]
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), _BASE, np.uint64)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * powers[:-1], dtype=np.uint64)])
    body = (sums[stop] - sums[start]) * powers[len(data) - start]  # the same wherever the region starts
    body = _mix(body * _inverse(len(data)) + (anchor - start).astype(np.uint64) * _BYTE[7] + (stop - start).astype(np.uint64))
    origin = ends[text]
    return {"gram": grams[anchor].view(np.int64), "body": body.view(np.int64), "text": text, "start": start - origin, "anchor": anchor - origin, "stop": stop - origin}


def _inverse(n: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), -n, 1 << 64))


def _segments(texts: pa.Array) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Groups of texts of bounded size, and longer texts in parts that share LENGTH - 1 bytes."""
    data, ends = text_buffers(texts)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + SEGMENT_BYTES, side="right")) - 1)
        if stop == at + 1:
            for offset in range(0, max(int(ends[stop] - ends[at]), 1), SEGMENT_BYTES):
                part = data[ends[at] + offset : min(ends[at] + offset + SEGMENT_BYTES + LENGTH - 1, ends[stop])]
                yield at, stop, offset, part, np.array([0, len(part)])
        else:
            yield at, stop, 0, data[ends[at] : ends[stop]], ends[at : stop + 1] - ends[at]
        at = stop


def _find_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, offset, data, ends in _segments(batch.column("text")):
            r = sampled_regions(data, ends)
            rows = pa.array(r["text"] + a)
            place = [pa.array((r[k] + offset).astype(np.int32)) for k in ("start", "anchor", "stop")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(r["gram"]), pa.array(r["body"]), batch.column("doc").take(rows), batch.column("tag").take(rows), *place],
                ["gram", "body", "doc", "tag", "start", "anchor", "stop"],
            )
    release_memory()


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    low, high = 0, size
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def common_prefix_intervals(shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """Intervals (first, last, depth) of a sorted list whose neighbours share `shared` bytes.

    A stack holds the intervals that are still open; one closes where neighbours share less.
    """
    stack = [(0, 0)]
    for i, depth in enumerate([*shared, 0], 1):
        first = i - 1
        while stack[-1][1] > depth:
            first, held = stack.pop()
            yield first, i - 1, held
        if stack[-1][1] < depth:
            stack.append((first, depth))


def maximal_repeats(regions: list[tuple[bytes, int]]) -> Iterator[tuple[int, int, int]]:
    """Repeated strings of LENGTH bytes or more around a common anchor: (region, start, stop).

    `regions` are different byte strings, each with its anchor's place.  The suffixes from the
    anchors on are sorted; every interval of the common-prefix tree is a group of suffixes that
    agree for `depth` bytes.  Within it, the texts before the anchors are sorted backwards.
    Members that agree far enough to the left for LENGTH bytes in all are occurrences of a
    repeat; where their left extensions differ, the repeat is maximal there.
    """
    after = [body[anchor:] for body, anchor in regions]
    before = [body[:anchor][::-1] for body, anchor in regions]
    order = sorted(range(len(regions)), key=after.__getitem__)
    shared = [_common(after[a], after[b]) for a, b in zip(order, order[1:])]
    rank = {r: i for i, r in enumerate(sorted(range(len(regions)), key=before.__getitem__))}
    for first, last, depth in common_prefix_intervals(shared):
        members = sorted(order[first : last + 1], key=rank.__getitem__)
        left = 0
        for i, member in enumerate(members):
            right = _common(before[member], before[members[i + 1]]) if i + 1 < len(members) else 0
            reach = max(left, right)
            if reach + depth >= LENGTH:
                anchor = regions[member][1]
                yield member, anchor - reach, anchor + depth
            left = right


def _scan_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats within each group of regions with one gram; the groups come one after the other."""
    rows = (row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in ("gram", "body", "copies", "lead", "bytes"))))
    found: list[tuple[int, int, int, int]] = []

    def batch() -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        columns = zip(*found) if found else ((), (), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["gram", "body", "begin", "end"])

    for gram, group in groupby(rows, key=lambda r: r[0]):
        own = list(group)
        found += [(gram, body, 0, len(text)) for _, body, copies, _, text in own if copies > 1]
        if len(own) > 1:
            spans: dict[int, set[tuple[int, int]]] = {}
            for member, begin, end in maximal_repeats([(text, lead) for _, _, _, lead, text in own]):
                if own[member][2] == 1:
                    spans.setdefault(member, set()).add((begin, end))
            found += [(gram, own[m][1], begin, end) for m, ends in spans.items() for begin, end in ends]
        if len(found) > 20_000:
            yield batch()
            found = []
    yield batch()
    release_memory()


def _cut_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed region, cut from its document."""
    for batch in batches:
        for i in range(batch.num_rows):
            text = (batch.column("text")[i].as_py() or "").encode()
            own = batch.column("regions")[i].as_py()
            columns = [[r[k] for r in own] for k in ("gram", "body", "copies")]
            lead = [r["anchor"] - r["start"] for r in own]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), pa.array(lead, pa.int32()), pa.array([text[r["start"] : r["stop"]] for r in own], pa.binary())],
                ["gram", "body", "copies", "lead", "bytes"],
            )


def _cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of crowded regions as a 128-bit hash."""
    for batch in batches:
        for gram, body, copies, text in zip(*(batch.column(k).to_pylist() for k in ("gram", "body", "copies", "bytes"))):
            n = len(text) - LENGTH + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([gram] * n), pa.array([body] * n), pa.array([copies] * n), pa.array(range(n), pa.int32()), pa.array([hashlib.md5(text[i : i + LENGTH]).digest() for i in range(n)], pa.binary())],
                ["gram", "body", "copies", "begin", "window"],
            )


def repeated_spans(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Spans of repeated strings: doc, tag, start, stop, in bytes and possibly overlapping.

    `docs` has columns doc, tag and text; doc and tag together name a text.
    """
    regions = docs.mapInArrow(_find_regions, "gram long, body long, doc long, tag int, start int, anchor int, stop int")
    counts = regions.groupBy("gram").agg(F.count("*").alias("n"), F.min("body").alias("low"), F.max("body").alias("high"))
    shared = stored(counts.where("n > 1").select("gram", (F.col("low") == F.col("high")).alias("alike")), "shared-grams")
    met = stored(regions.join(shared, "gram"), "shared-regions")

    # Copies of a region are one entry of the suffix array, with their number.
    mixed = met.where("NOT alike")
    distinct = mixed.groupBy("gram", "body").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "tag", "start", "anchor", "stop")).alias("at"))
    listed = distinct.groupBy(F.col("at.doc").alias("doc"), F.col("at.tag").alias("tag")).agg(F.collect_list(F.struct("gram", "body", "copies", "at.start", "at.anchor", "at.stop")).alias("regions"))
    cut = docs.join(listed, ["doc", "tag"]).select("text", "regions").mapInArrow(_cut_regions, "gram long, body long, copies long, lead int, bytes binary")
    cut = stored(cut, "region-texts")
    crowded = stored(cut.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("gram"), "crowded-grams")
    grouped = cut.join(crowded, "gram", "left_anti").repartition("gram").sortWithinPartitions("gram")
    found = grouped.mapInArrow(_scan_groups, "gram long, body long, begin int, end int")
    if crowded.head(1):
        windows = cut.join(crowded, "gram").mapInArrow(_cut_windows, "gram long, body long, copies long, begin int, window binary")
        windows = stored(windows, "crowded-windows")
        again = windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
        found = found.union(windows.join(again, "window").select("gram", "body", "begin", F.col("begin") + LENGTH))
    found = stored(found, "repeats")

    alike = met.where("alike").select("doc", "tag", "start", "stop")
    other = mixed.join(found, ["gram", "body"]).select("doc", "tag", (F.col("start") + F.col("begin")).alias("start"), (F.col("start") + F.col("end")).alias("stop"))
    return alike.union(other)


def _merge(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(zip(starts, stops)):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _cut_spans(texts: pa.Array, spans: pa.Array, whole: pa.Array) -> pa.StructArray:
    """Merged spans of each text and what remains of it, on request without parts of characters."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    removed, kept = [], []
    for i in range(len(texts)):
        text, own = texts[i].as_py(), spans[i].as_py()
        data = (text or "").encode()
        merged = _merge([s["start"] for s in own], [s["stop"] for s in own]) if own else []
        parts, at = [], 0
        for start, stop in merged:
            parts.append(data[at:start])
            at = stop
        removed.append([{"start": a, "stop": b} for a, b in merged])
        rest = b"".join([*parts, data[at:]])
        kept.append(rest.decode("utf-8", "ignore").encode() if whole[i].as_py() else rest)
    return pa.StructArray.from_arrays([pa.array(removed, kind), pa.array(kept, pa.binary())], ["removed", "kept"])


def cut_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", into: str = "repeats", whole_characters: bool = False, crowd: int = CROWD) -> DataFrame:
    """`docs` with a column `into`: `removed`, the spans of repeated bytes, and `kept`, the rest as bytes.

    Every byte goes that lies in a string of LENGTH bytes which also starts anywhere else, in
    the same document or another; texts count as UTF-8 bytes and strings never cross them.
    Where a span starts or ends within a character, `kept` holds only a part of it, or with
    `whole_characters` nothing of it.  Null and short texts keep all.  Repeated rows are occurrences of their own, so both lose what they
    share.  Other columns pass through.
    """
    key = F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(-(1 << 63)))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    keyed = docs.select(key.alias("doc"), F.hash(f"`{text}`").alias("tag"), F.col(f"`{text}`").alias("text"), rest.alias("row"))
    spans = repeated_spans(keyed.select("doc", "tag", "text"), crowd)
    own = spans.groupBy("doc", "tag").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    cut = on_arrays(lambda: _cut_spans, "removed array<struct<start:long,stop:long>>, kept binary")(F.col("text"), F.col("spans"), F.lit(whole_characters))
    columns = [F.col("text").alias(text) if c == text else F.col(f"row.`{c}`") for c in docs.columns]
    return keyed.join(own, ["doc", "tag"], "left").select(*columns, cut.alias(into))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to repeated passages of 200 bytes, and a hash of what it keeps."""
    cut = cut_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("repeats.kept")).alias("n_removed"),
        F.size("repeats.removed").cast("long").alias("n_spans"), F.sha2("repeats.kept", 256).alias("kept_sha256"), F.col("repeats.removed").alias("removed"),
    )
