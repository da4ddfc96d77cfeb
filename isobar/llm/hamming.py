"""Exact nearest neighbours of binary codes by multi-index hashing."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.column import Column

from isobar.llm.common import on_arrays, stored, table, vector_blocks

BITS = 64
NEIGHBOURS = 10


def _codes(column: pa.Array) -> pa.Array:
    codes = np.zeros(len(column), np.int64)
    known = np.zeros(len(column), bool)
    planes: dict[int, np.ndarray] = {}
    for rows, x in vector_blocks(column):
        dim = x.shape[1]
        if dim not in planes:
            planes[dim] = np.linalg.qr(np.random.default_rng([8, dim]).standard_normal((max(dim, BITS), BITS)))[0][:dim]
        known[rows] = np.isfinite(x).all(axis=1) & x.any(axis=1)
        side = np.where(known[rows][:, None], x, 0.0) @ planes[dim] > 0
        codes[rows] = np.packbits(side, axis=1, bitorder="little").view(np.int64)[:, 0]
    return pa.array(codes, mask=~known)


def binary_codes(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """`id` and `code`: on which side of 64 random planes each vector lies.

    Vectors that are null, empty, zero or not finite have no direction and are left out.
    """
    coded = vectors.select(F.col(vec_id).alias("id"), on_arrays(lambda: _codes, "long")(F.col(embedding)).alias("code"))
    return coded.where("id IS NOT NULL AND code IS NOT NULL")


def _segment_parts(code: Column, widths: list[int]) -> list[Column]:
    """The code cut into parts of the given widths, each a struct of segment and value."""
    parts, shift = [], 0
    for n, width in enumerate(widths):
        value = F.shiftrightunsigned(code, shift).bitwiseAND(F.lit((1 << width) - 1))
        parts.append(F.struct(F.lit(n).alias("segment"), value.alias("value")))
        shift += width
    return parts


def _flips(width: int, radius: int) -> np.ndarray:
    """All patterns that change exactly `radius` of `width` bits."""
    patterns = np.zeros(1, np.int64)
    for _ in range(radius):  # add a bit above the highest one set
        bits = np.int64(1) << np.arange(width, dtype=np.int64)
        patterns = (patterns[:, None] | bits[None, :])[bits[None, :] > patterns[:, None]]
    return patterns


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest other rows of `codes` for each row of `queries`, by Hamming distance, ties by id.

    Both have long columns `id` and `code`.  Returns query_id, rank, id, distance; a query gets
    fewer rows only when `codes` has fewer others.  An id counts once, with its smallest code.

    Codes are cut into segments of about log2(n) bits.  In round r every segment of an open
    query is looked up with exactly r bits changed.  After it, each code within m(r + 1) - 1 of
    the query has been met, for m segments: further ones differ in more than r bits everywhere.
    A query closes once its kth distance is within that bound, so its answer is proven exact.
    """
    # Of equal codes only the k + 1 smallest ids can be answers.
    first = codes.groupBy("id").agg(F.min("code").alias("code")).withColumn("n", F.row_number().over(Window.partitionBy("code").orderBy("id"))).where(F.col("n") <= k + 1)
    index = stored(first.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    total = index.count()
    m = max(2, min(8, round(BITS / max(8.0, math.log2(max(total, 2))))))
    widths = [BITS // m + (i < BITS % m) for i in range(m)]
    buckets = stored(index.select("code", F.col("ids")[0].alias("first_id"), F.explode(F.array(*_segment_parts(F.col("code"), widths))).alias("s")).select("s.segment", "s.value", "code", "first_id"), "code-segments")
    open_queries = stored(queries.groupBy(F.col("id").alias("query_id")).agg(F.min("code").alias("query")), "queries")
    answers: list[DataFrame] = []
    met: DataFrame | None = None
    best = Window.partitionBy("query_id").orderBy("distance", "id")
    for radius in range(max(widths) + 1):
        if not total or not open_queries.head(1):
            break
        parts = open_queries.select("query_id", "query", F.explode(F.array(*_segment_parts(F.col("query"), widths))).alias("s"))
        changed = F.when(F.lit(False), F.array().cast("array<long>"))
        for width in sorted(set(widths)):
            here = [n for n, w in enumerate(widths) if w == width]
            changed = changed.when(F.col("s.segment").isin(here), F.lit(_flips(width, radius)))
        probes = parts.select("query_id", "query", F.col("s.segment").alias("segment"), F.col("s.value").alias("start"), F.explode(changed).alias("flip"))
        probes = probes.select("query_id", "query", "segment", F.col("start").bitwiseXOR(F.col("flip")).alias("value"))
        # Exploded rows look few to the planner; merge joins keep it from broadcasting them.
        hits = probes.hint("merge").join(buckets, ["segment", "value"])
        change = F.col("query").bitwiseXOR(F.col("code"))
        # A code shows up in every segment that differs in r bits or fewer; count it where it is met first.
        parted = [F.bit_count(p["value"]) for p in _segment_parts(change, widths)]
        order = F.least(*[F.struct(bits.alias("bits"), F.lit(n).alias("segment")) for n, bits in enumerate(parted)])
        hits = hits.where((order["bits"] == radius) & (order["segment"] == F.col("segment")))
        hits = hits.select("query_id", "code", "first_id", F.bit_count(change).alias("distance"))
        # Every code brings an id, one of them the query's own: more than k + 1 codes are never needed.
        closest = Window.partitionBy("query_id").orderBy("distance", "first_id")
        hits = hits.withColumn("n", F.row_number().over(closest)).where(F.col("n") <= k + 1)
        near = hits.hint("merge").join(index, "code").select("query_id", "distance", F.explode("ids").alias("id"))
        near = near.where("id != query_id")
        near = near if met is None else near.union(met)
        ranked = stored(near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "neighbours")
        bound = m * (radius + 1) - 1 if radius < max(widths) else BITS
        closed = ranked.groupBy("query_id").agg(F.count("*").alias("n"), F.max("distance").alias("worst")).where((F.col("n") >= k) & (F.col("worst") <= bound))
        closed = closed.select("query_id")
        if radius < max(widths):
            answers.append(ranked.join(closed, "query_id", "left_semi"))
            open_queries = stored(open_queries.join(closed, "query_id", "left_anti"), "queries")
            met = ranked.join(closed, "query_id", "left_anti").select("query_id", "distance", "id")
        else:
            answers.append(ranked)
    if not answers:
        answers = [open_queries.select("query_id", F.lit(0).alias("distance"), F.col("query_id").alias("id"), F.lit(1).alias("rank")).where("false")]
    result = answers[0]
    for more in answers[1:]:
        result = result.unionByName(more)
    return result.select("query_id", "rank", "id", F.col("distance").cast("int").alias("distance"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest other vectors, by binary code, for each vector whose id is divisible by 100."""
    codes = stored(binary_codes(table(spark, data_dir, "embeddings")), "vector-codes")
    return nearest_codes(codes, codes.where("id % 100 = 0"))
