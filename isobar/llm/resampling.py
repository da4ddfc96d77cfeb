"""Draw the documents that look most like a target collection, by importance resampling."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from isobar.llm.common import on_arrays, release_memory, stored, table

#: Features share this many counters.
BUCKETS = 10_000
#: Longer texts are split into words in pieces of about this size.
PIECE_BYTES = 1_000_000
#: Lower-cases A-Z and turns every ASCII byte that is neither letter nor digit into a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def feature_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Words and the buckets of all runs of one to three words, for one piece of the text after another.

    The checksum of a run starts from that of the run without its last word.  A piece takes the
    last two words before it along, so no run is lost between pieces.
    """
    data = text.translate(WORD_BYTES)
    at, before = 0, []
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        words, known = before + data[at:end].split(), len(before)
        longer = [b" " + w for w in words[1:]]
        one = list(map(crc32, words))
        two = list(map(crc32, longer, one))
        three = list(map(crc32, longer[1:], two))
        new = one[known:] + two[max(known - 1, 0) :] + three[max(known - 2, 0) :]
        yield len(words) - known, np.array(new, np.int64) % BUCKETS
        at, before = end, words[-2:]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[int] = Counter()
    for batch in batches:
        for text in batch.column(0):
            for _, buckets in feature_buckets((text.as_py() or "").encode()):
                counts.update(buckets.tolist())
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(counts.keys(), pa.int32()), "n": pa.array(counts.values(), pa.int64())})
    release_memory()


def bucket_counts(docs: DataFrame, text: str = "text") -> list[int]:
    """How many features of all texts fall into each bucket; tasks count first, then Spark adds up."""
    counted = docs.select(F.col(f"`{text}`")).mapInArrow(_counted, "bucket int, n long")
    found = dict(counted.groupBy("bucket").agg(F.sum("n")).collect())
    return [found.get(b, 0) for b in range(BUCKETS)]


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, rounded down."""
    s, t = sum(corpus) + BUCKETS, sum(target) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus, target)], np.int64)


def _weighed(gains: np.ndarray):
    def weigh(texts: pa.Array) -> pa.StructArray:
        found = np.zeros((3, len(texts)), np.int64)
        for i, text in enumerate(texts):
            for words, buckets in feature_buckets((text.as_py() or "").encode()):
                found[:, i] += (words, len(buckets), gains[buckets].sum())
        return pa.StructArray.from_arrays([pa.array(row) for row in found], ["n_words", "n_features", "weight"])

    return weigh


def resample(
    docs: DataFrame, target: DataFrame, *, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
    percent: int = 5, min_words: int = 20, seed: int = 42,
) -> DataFrame:
    """Draw `percent` of the documents of at least `min_words` words, favouring those like `target`.

    Returns one row per document: doc_id, n_features, weight, score and rank.  Features are all
    runs of one to three words.  The weight adds up how much more frequent each feature is in
    the target than in all documents; the score adds Gumbel noise fixed by `seed` and the id, so that the
    highest scores are a draw without replacement in proportion to the weights.  Drawn documents
    are ranked from 1 by falling score, ties by rising id; the others have no rank.

    Null and empty texts have no features and a weight of 0.  Documents without an id share
    their noise and come first among ties; repeated rows take ranks next to each other.  An empty
    target is a target in which every feature is equally rare.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    weighed = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), on_arrays(lambda: _weighed(gains), "n_words long, n_features long, weight long")(F.col(f"`{text}`")).alias("x"))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / float(1 << 32))))
    scored = stored(weighed.select("doc_id", "x.*").select("*", (F.col("weight") + noise).alias("score"), F.monotonically_increasing_id().alias("row")), "scores")

    able = scored.where(F.col("n_words") >= min_words)
    ordered = [F.desc("score"), F.asc("doc_id"), F.asc("row")]
    # The upper bits of this id number the partitions, which hold falling scores; the lower 33 bits number their rows.
    placed = able.repartitionByRange(*ordered).sortWithinPartitions(*ordered).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed.select("doc_id", "n_features", "weight", "score", F.shiftright("place", 33).cast("int").alias("part"), F.col("place").bitwiseAND((1 << 33) - 1).alias("at")), "ordered-scores")
    sizes = sorted(placed.groupBy("part").count().collect())
    before = dict(zip([part for part, _ in sizes], accumulate((n for _, n in sizes), initial=0)))
    drawn = percent * sum(n for _, n in sizes) // 100
    begin = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("part")] if before else F.lit(0)
    rank = (begin + F.col("at") + 1).cast("long")
    others = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return placed.withColumn("rank", F.when(rank <= drawn, rank)).select(columns).union(others.select(columns))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a twentieth of the documents towards the benchmark passages."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
