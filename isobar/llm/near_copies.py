"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from isobar.llm.common import blocks, on_arrays, release_memory, stored, table, text_buffers, word_bounds
from isobar.llm.components import connected_components

#: MinHash samples of a document at most, and the chance that two documents at the wanted similarity share no band.
SAMPLES, MISSED = 160, 4e-6
SKETCH_WORDS = 8
#: Members of a group that one task compares with as many others.
BLOCK = 512
BLOCK_BYTES = 1_500_000

_random = np.random.default_rng(160)
_FLIP = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint64).astype(np.uint32)
_TIMES = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def band_shape(percent: int) -> tuple[int, int]:
    """Number and length of the MinHash bands: the longest ones that miss few enough pairs of this similarity."""
    shape = None
    for rows in range(1, 17):
        alike = (percent / 100) ** rows
        bands = 1 if alike == 1 else math.ceil(math.log(MISSED) / math.log1p(-alike))
        if shape is None or bands * rows <= SAMPLES:
            shape = bands, rows
    if shape[0] * shape[1] > SAMPLES:
        raise ValueError(f"a similarity of {percent} % is too low to find")
    return shape


def max_odd_bits(percent: int, samples: int) -> int:
    """In how many bits the odd sketches of two documents at this similarity may differ.

    Samples that differ flip two bits each.  The bound lies six and a half deviations above the
    mean, so pairs beyond it are not worth an exact comparison.
    """
    bits, differ = SKETCH_WORDS * 64, samples * (1 - percent / 100)
    left = math.exp(-4 * differ / bits)
    spread = 4 * left**2 * differ * percent / 100 + bits / 4 * (1 - left**2)
    return math.ceil(bits / 2 * (1 - left) + 6.5 * math.sqrt(spread))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def shingle_hashes(data: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, text by text, and how many each text has.

    ASCII letters are lower-cased.  A text of fewer words has one shingle of all its words.
    """
    start, stop, owner = word_bounds(data, ends)
    n = len(ends) - 1
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(n, np.int64)
    size = stop - start
    begin = np.concatenate([[0], np.cumsum(size)[:-1]])
    place = np.arange(size.sum()) - np.repeat(begin, size)
    letters = _LOWER[data[place + np.repeat(start, size)]].astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.full(int(size.max()), 0x9E3779B97F4A7C15 | 1, np.uint64))
    word = _mix(np.add.reduceat(letters * powers[place], begin) + size.astype(np.uint64))
    words = np.bincount(owner, minlength=n)
    counts = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    first = np.concatenate([[0], np.cumsum(words)[:-1]])
    at = np.repeat(first - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
    left = np.minimum(np.repeat(words, counts), width)
    padded = np.concatenate([word, np.zeros(width, np.uint64)])
    joined = np.zeros(len(at), np.uint64)
    for i in range(width):
        joined = _mix(joined * np.uint64(0x9E3779B97F4A7C15) + np.where(i < left, padded[at + i], np.uint64(0)) + np.uint64(i))
    return joined, counts


def _signatures(texts: pa.Array, width: int, n_bands: int, n_rows: int) -> pa.StructArray:
    """For each text: size and two sums of its shingle set, band keys and odd sketch."""
    n = len(texts)
    sizes, sums = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
    bands, sketch = np.zeros((n, n_bands), np.uint64), np.zeros((n, SKETCH_WORDS), np.uint64)
    for a, b in blocks(texts, BLOCK_BYTES):
        hashes, counts = shingle_hashes(*text_buffers(texts.slice(a, b - a)), width)
        begin = np.concatenate([[0], np.cumsum(counts)])
        for i in np.flatnonzero(counts):
            own = np.unique(hashes[begin[i] : begin[i + 1]])
            sizes[a + i], sums[a + i] = len(own), (own.sum(dtype=np.uint64), _mix(own).sum(dtype=np.uint64))
        full = np.flatnonzero(counts)
        if not len(full):
            continue
        small, rows = (hashes >> np.uint64(32)).astype(np.uint32), a + full
        for k in range(n_bands * n_rows):
            least = np.minimum.reduceat((small ^ _FLIP[k]) * _TIMES[k], begin[full]).astype(np.uint64)
            band = k // n_rows
            bands[rows, band] = _mix(bands[rows, band] * np.uint64(31) + least + np.uint64(k))
            bit = _mix(least + (np.uint64(k) << np.uint64(32)))
            sketch[rows, (bit & np.uint64(SKETCH_WORDS - 1)).astype(np.int64)] ^= np.uint64(1) << (bit >> np.uint64(58))
    longs = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel().view(np.int64)))
    fields = [pa.array(sizes), pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)), longs(bands), longs(sketch)]
    return pa.StructArray.from_arrays(fields, ["n", "s1", "s2", "bands", "sketch"])


def _shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    values, sizes = [np.zeros(0, np.uint64)], [0]
    for a, b in blocks(texts, BLOCK_BYTES):
        hashes, counts = shingle_hashes(*text_buffers(texts.slice(a, b - a)), width)
        begin = np.concatenate([[0], np.cumsum(counts)])
        for i in range(b - a):
            values.append(np.unique(hashes[begin[i] : begin[i + 1]]))
            sizes.append(len(values[-1]))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(values).view(np.int64)))


def link_sets(sets: list[np.ndarray], sketches: np.ndarray, percent: int, max_bits: int, asked: np.ndarray, joined: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets among `sets` with those `asked` for, by their places in the list.

    Sets that are already connected, such as those `joined` beforehand, are not compared again.
    A pair whose odd sketches differ in more than `max_bits` bits has too few MinHash samples in
    common; the others are compared in full.
    """
    sizes = np.array([len(s) for s in sets])
    begin = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    part, marked = np.arange(len(sets)), np.zeros(len(element), np.int32)
    part[joined] = part[joined].min(initial=len(sets))
    for x in np.flatnonzero(asked):
        near = np.bitwise_count(sketches ^ sketches[x]).sum(axis=1, dtype=np.int64) <= max_bits
        if not (near & (part != part[x])).any():
            continue
        own = element[begin[x] : begin[x] + sizes[x]]
        marked[own] = 1
        common = np.add.reduceat(marked[element], begin)
        marked[own] = 0
        similar = near & (100 * common >= percent * (sizes + sizes[x] - common))
        for y in np.flatnonzero(similar):
            if part[y] != part[x]:
                part[part == part[y]] = part[x]
                yield int(x), int(y)


def _link_cells(percent: int, max_bits: int):
    schema = pa.schema([("centre", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            cells = zip(*(batch.column(k).to_pylist() for k in ("centre", "low", "high", "node", "asked", "joined")))
            shingles, sketches = batch.column("shingles"), batch.column("sketch")
            for i, (*cell, node, asked, joined) in enumerate(cells):
                yield cell, node, np.asarray(shingles[i].values).view(np.uint64), np.asarray(sketches[i].values).view(np.uint64), asked, joined

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int, int]] = []
        for (centre, _, _), cell in groupby(rows(batches), key=lambda r: r[0]):
            own = sorted(cell, key=lambda r: (r[1] != centre, r[1]))
            if len(own) > 1:
                _, nodes, sets, sketches, asked, joined = zip(*own)
                found += [(centre, nodes[x], nodes[y]) for x, y in link_sets(sets, np.stack(sketches), percent, max_bits, np.array(asked), np.array(joined))]
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], schema=schema)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], schema=schema)
        release_memory()

    return run


def _links(groups: DataFrame, sets: DataFrame, percent: int, max_bits: int) -> DataFrame:
    """Links that connect the similar members of each group.

    A group of up to BLOCK members is one cell, whose members are all compared.  In a larger one
    all members are first compared with the centre, in blocks that hold a copy of it.  Only those
    that are not linked with it then meet all other members, block by block.
    """

    def linked(cells: DataFrame) -> DataFrame:
        ordered = cells.join(sets, "node").repartition("centre", "low", "high").sortWithinPartitions("centre", "low", "high")
        return stored(ordered.mapInArrow(_link_cells(percent, max_bits), "centre long, a long, b long"), "links-of-cells")

    n_blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    dealt = groups.join(groups.groupBy("centre").agg(n_blocks.alias("blocks")), "centre").withColumn("own", F.pmod(F.hash("node"), "blocks"))
    every = lambda number: F.explode(F.sequence(F.lit(0), F.col(number) - 1))
    is_centre = F.col("node") == F.col("centre")
    low = F.when(is_centre, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    first = dealt.select("centre", "node", F.explode(low).alias("low"), F.lit(-1).alias("high"), (is_centre | (F.col("blocks") == 1)).alias("asked"), F.lit(False).alias("joined"))
    found = linked(first)

    large = dealt.where("blocks > 1")
    near = found.select("centre", F.col("b").alias("node")).union(found.select("centre", "centre")).distinct()
    left = stored(large.select("centre", "node").join(near, ["centre", "node"], "left_anti"), "unlinked-members")
    rounds = left.groupBy("centre").agg(n_blocks.alias("rounds"))
    shared = large.join(rounds, "centre")
    apart = shared.join(left, ["centre", "node"]).withColumn("round", F.pmod(F.hash("node"), "rounds"))
    asked = apart.select("centre", "node", F.col("round").alias("low"), every("blocks").alias("high"), F.lit(True).alias("asked"), F.lit(False).alias("joined"))
    met = apart.select("centre", "node", "round", every("rounds").alias("low"), F.col("own").alias("high"), F.lit(False).alias("asked"), F.lit(False).alias("joined")).where("low != round").drop("round")
    others = shared.join(left, ["centre", "node"], "left_anti")
    others = others.select("centre", "node", every("rounds").alias("low"), F.col("own").alias("high"), F.lit(False).alias("asked"), F.lit(True).alias("joined"))
    return found.union(linked(asked.union(met).union(others))).select("a", "b")


def group_near_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of `width`-word shingles have a Jaccard similarity of `percent` or more.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id
    reachable by links, itself included) and kept (doc_id is the component's).  A text with
    fewer words has one shingle of them all; null and blank texts have none and link with
    nothing.  Repeated rows of one doc_id share their result.

    Documents with equal sets are one class, and classes that share a MinHash band are
    candidates.  Every band has a centre: its member that meets most others over all bands, such
    as the original of many copies.  All members of a centre's bands form a group, so each
    candidate pair is in one.  Members are compared by their full sets, first with the centre, so
    that a group of its near copies takes one comparison each.
    """
    n_bands, n_rows = band_shape(percent)
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    shape = "n long, s1 long, s2 long, bands array<long>, sketch array<long>"
    signed = stored(rows.select("doc_id", on_arrays(lambda: lambda texts: _signatures(texts, width, n_bands, n_rows), shape)(F.col("text")).alias("x")).select("doc_id", "x.*"), "signatures")
    usable = signed.where("n > 0 AND doc_id IS NOT NULL")
    classes = stored(usable.groupBy("s1", "s2").agg(F.min("doc_id").alias("node")), "classes")
    heads = signed.join(classes.withColumnRenamed("node", "doc_id"), ["s1", "s2", "doc_id"], "left_semi").dropDuplicates(["doc_id", "s1", "s2"])
    heads = stored(heads.select(F.col("doc_id").alias("node"), "s1", "s2", "bands", "sketch"), "class-signatures")

    placed = heads.select("node", F.posexplode("bands").alias("band", "key")).select("node", F.xxhash64("band", "key").alias("key"))
    shared = stored(placed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-bands")
    members = stored(placed.join(shared, "key"), "band-members")
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    centres = members.join(met, "node").groupBy("key").agg(F.max(F.struct("met", "node")).alias("top")).select("key", F.col("top.node").alias("centre"))
    groups = stored(members.join(centres, "key").select("centre", "node").distinct(), "groups")

    nodes = stored(groups.select("node").distinct().join(heads.select("node", "sketch"), "node"), "candidates")
    chosen = rows.join(nodes, F.col("doc_id") == F.col("node"))
    sets = stored(chosen.select("node", "sketch", on_arrays(lambda: lambda texts: _shingle_sets(texts, width), "array<long>")(F.col("text")).alias("shingles")), "shingle-sets")
    links = _links(groups, sets, percent, max_odd_bits(percent, n_bands * n_rows))
    return _labelled(signed, classes, connected_components(links).select("node", F.col("component").alias("part")))


def _labelled(signed: DataFrame, classes: DataFrame, parts: DataFrame) -> DataFrame:
    named = classes.join(parts, "node", "left").select("s1", "s2", F.coalesce("part", "node").alias("part"))
    result = signed.select("doc_id", "n", "s1", "s2").join(stored(named, "class-components"), ["s1", "s2"], "left")
    component = F.when(F.col("n") > 0, F.coalesce("part", "doc_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, on four-word shingles."""
    return group_near_copies(table(spark, data_dir, "documents"), width=4)
