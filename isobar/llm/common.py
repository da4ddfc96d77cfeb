"""Helpers shared by the corpus operators: stored intermediate tables and views of Arrow text."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.column import Column

from isobar.session import checkpoint_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the shared checkpoint folder and read it back.

    Later jobs start from the files, so a lost executor costs them no recomputation, and
    Spark plans joins with the table's true size.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/isobar-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give freed memory back to the system: Python workers stay alive between tasks and jobs."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def on_arrays(make: Callable[[], Callable[..., pa.Array]], kind: str) -> Callable[..., Column]:
    """Column function of type `kind` from a function on Arrow arrays, which `make` sets up once per task."""

    def run(batches: Iterator) -> Iterator[pa.Array]:
        function = make()
        for batch in batches:
            yield function(*batch) if isinstance(batch, tuple) else function(batch)
        del function, batches
        release_memory()

    def apply(*columns: Column) -> Column:
        given = pa.Array if len(columns) == 1 else tuple[(pa.Array,) * len(columns)]
        run.__annotations__ = {"batches": Iterator[given], "return": Iterator[pa.Array]}
        return F.arrow_udf(run, kind)(*columns)

    return apply


def vector_blocks(vectors: pa.Array, max_rows: int = 2000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and values of vectors of one length at a time, a null component as NaN.

    Null and empty vectors are left out.
    """
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    begin = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        for i in range(0, len(rows), max_rows):
            some = rows[i : i + max_rows]
            yield some, flat[begin[some][:, None] + np.arange(size)]


def in_training_part(doc_id: Column) -> Column:
    """True for the four fifths of documents that classifiers may learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 != 0


def hash_bound(size: int, total: int) -> int:
    """Largest of the signed 64-bit hashes that about `size` of `total` values have; never below the least hash."""
    return min(max((size << 64) // max(total, 1), 1), 1 << 64) - (1 << 63) - 1


def fair_shares(counts: list[int], size: int) -> list[int]:
    """`size` dealt out as evenly as `counts` allow; what small counts leave goes to the larger ones."""
    shares = [0] * len(counts)
    for done, i in enumerate(sorted(range(len(counts)), key=counts.__getitem__)):
        shares[i] = min(counts[i], size // (len(counts) - done))
        size -= shares[i]
    return shares


def labelled_sample(rows: DataFrame, text: str, label: str, size: int, seed: int = 17, labels: DataFrame | None = None, features: Column | None = None) -> list[tuple]:
    """About `size` different (text, label) pairs, with a fair share for each label.

    With `features`, a column made from the text, pairs hold its values instead: they are worked
    out on the executors, so that no long text reaches the driver.

    Copies of a text count once, so neither a large group of copies nor a frequent label pushes
    out rare labels.  The texts with the least hashes are chosen.  The result is a bounded sample
    for fitting a classifier on the driver; null texts and labels are left out, and of more than
    `size` labels the rarest.  `labels` holds the labels by doc_id if `rows` does not; only hashes
    of the texts are joined with it.
    """
    hashed = rows.where(F.col(text).isNotNull()).withColumn("hash", F.xxhash64(text, F.lit(seed)))
    known = hashed if labels is None else hashed.select("doc_id", "hash").join(labels, "doc_id")
    known = known.where(F.col(label).isNotNull()).select(F.col(label).alias("label"), "hash")
    counts = known.groupBy("label").agg(F.approx_count_distinct("hash").alias("n")).orderBy(F.desc("n"), "label").limit(size).collect()
    if not counts:
        return []
    shares = dict(zip((r["label"] for r in counts), fair_shares([r["n"] for r in counts], size)))
    # Some more than each share, as counts are estimates and hashes fall at random.
    bounds = [F.lit(x) for r in counts for x in (r["label"], hash_bound(shares[r["label"]] * 5 // 4 + 10, r["n"]))]
    chosen: dict[object, list[int]] = {name: [] for name in shares}
    for r in sorted(known.where(F.col("hash") <= F.create_map(*bounds)[F.col("label")]).distinct().collect(), key=lambda r: r["hash"]):
        if len(chosen[r["label"]]) < shares[r["label"]]:
            chosen[r["label"]].append(r["hash"])
    wanted = {h for hashes in chosen.values() for h in hashes}
    texts = hashed.where(F.col("hash").isin(wanted)).dropDuplicates(["hash"])
    values = dict(texts.select("hash", F.col(text) if features is None else features).collect())
    return [(values[h], name) for h, name in sorted((h, name) for name, hashes in chosen.items() for h in hashes)]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the n + 1 offsets between them; a null text is empty."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def blocks(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about `max_bytes` of text each; a longer text makes a range of its own."""
    _, ends = text_buffers(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1)
        yield start, min(stop, len(texts))
        start = stop


def word_bounds(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each run of bytes other than ASCII white space."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = ends[(ends > 0) & (ends < len(data))]
    begins[edges] |= inside[edges]
    stops[edges - 1] |= inside[edges - 1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(stops) + 1, np.searchsorted(ends, start, side="right") - 1
