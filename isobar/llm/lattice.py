"""Near-duplicate vectors by hashing random projections to points of the E8 lattice."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.column import Column

from isobar.llm.common import on_arrays, stored, table, vector_blocks
from isobar.llm.components import connected_components

TABLES = 10
#: E8 points that make up one cell of a table; each covers eight projected dimensions.
POINTS = 2
PROBES = 6
#: Projected length of a unit vector is about this times the root of 8 / dimensions.
SCALE = 4.0


def _shortest_steps() -> np.ndarray:
    """The 240 shortest vectors of E8, from a point to the centres of the cells around it."""
    whole = []
    for i, j in itertools.combinations(range(8), 2):
        for a, b in itertools.product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[[i, j]] = a, b
            whole.append(step)
    half = [s for s in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.concatenate([np.array(whole), np.array(half)])


_STEPS = _shortest_steps()


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest whole-numbered points with an even sum."""
    point = np.round(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    rest = (x - point)[odd]
    worst = np.abs(rest).argmax(axis=1)
    point[odd, worst] += np.where(rest[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point of each row: whole numbers with an even sum, or all of them moved by a half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


def lattice_cells(vectors: np.ndarray, seed: int = 3) -> np.ndarray:
    """Hashes of the own cell and then the nearest neighbouring cells: rows x TABLES x (1 + PROBES)."""
    n, dim = vectors.shape
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    width = 8 * POINTS
    rng = np.random.default_rng([seed, dim])
    mixer = rng.integers(1, 1 << 62, width).astype(np.uint64) | np.uint64(1)
    found = np.empty((n, TABLES, 1 + PROBES), np.uint64)
    for t in range(TABLES):
        plane = np.linalg.qr(rng.standard_normal((max(dim, width), width)))[0][:dim]
        seen = unit @ plane * (SCALE * np.sqrt(dim / 64))
        centres, moves, costs = [], [], []
        for p in range(POINTS):
            part = seen[:, 8 * p : 8 * p + 8]
            centre = nearest_lattice_point(part)
            cost = 2 - 2 * (part - centre) @ _STEPS.T  # squared distance to the neighbour, less that to the own centre
            near = np.argpartition(cost, PROBES, axis=1)[:, :PROBES]
            centres.append((2 * centre).astype(np.int64).astype(np.uint64))
            costs.append(np.take_along_axis(cost, near, 1))
            steps = (2 * _STEPS).astype(np.int64).astype(np.uint64) * mixer[8 * p : 8 * p + 8]
            moves.append(steps.sum(axis=1, dtype=np.uint64)[near])
        home = (np.concatenate(centres, axis=1) * mixer).sum(axis=1, dtype=np.uint64)
        best = np.argsort(np.concatenate(costs, axis=1), axis=1, kind="stable")[:, :PROBES]
        found[:, t, 0] = home
        found[:, t, 1:] = home[:, None] + np.take_along_axis(np.concatenate(moves, axis=1), best, 1)
    return found


def _cells(column: pa.Array) -> pa.ListArray:
    cells = np.zeros((len(column), TABLES * (1 + PROBES)), np.int64)
    for rows, vectors in vector_blocks(column):
        cells[rows] = lattice_cells(vectors).reshape(len(rows), -1).view(np.int64)
    offsets = np.arange(len(column) + 1, dtype=np.int32) * cells.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(cells.ravel()))


def _scaled(vector: Column) -> Column:
    """The vector in double precision times a power of two, which is exact and keeps squares from overflowing."""
    top = F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double"))))
    factor = F.pow(F.lit(2.0), -F.floor(F.log2(top)))
    return F.transform(vector, lambda x: x.cast("double") * factor)


def _cosine(a: Column, b: Column) -> Column:
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda u, v: u.cast("double") * v), F.lit(0.0), lambda s, v: s + v)

    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))


def link_vectors(
    vectors: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", threshold: float = 0.98,
) -> DataFrame:
    """Links and component of every vector; only vectors of equal labels are compared.

    Returns one row per input row: vec_id, n_links (other vectors at a cosine of `threshold` or
    more), component_id (the smallest vec_id reachable by links, itself included) and kept
    (vec_id is the component's).  A vector that is null, empty, all zeros or holds nulls or
    non-finite numbers links with nothing, and so does one with a null label or of another
    length.  Repeated rows count as vectors of their own.

    Equal vectors are one class, compared once and counted with its size.  Two classes are
    compared when one's own cell is among the cells probed for the other in any of the tables.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("v"), F.col(label).alias("label"))
    fit = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(fit, F.lit(False)))
    classes = stored(usable.groupBy("label", "v").agg(F.count("*").alias("copies"), F.min("vec_id").alias("id")), "vector-classes")

    hashed = classes.select("id", "label", F.size("v").alias("dim"), on_arrays(lambda: _cells, "array<long>")(F.col("v")).alias("cells"))
    placed = stored(hashed.select("id", "label", "dim", F.posexplode("cells").alias("place", "cell")), "lattice-cells")
    keys = ["label", "dim", "table", "cell"]
    placed = placed.select("id", "label", "dim", F.floor(F.col("place") / (1 + PROBES)).alias("table"), "cell", (F.col("place") % (1 + PROBES) == 0).alias("home"))
    homes = placed.where("home").select(*keys, F.col("id").alias("a"))
    near = homes.join(placed.select(*keys, F.col("id").alias("b")), keys).where("a != b")
    pairs = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    left = classes.select(F.col("id").alias("a"), _scaled(F.col("v")).alias("va"), F.col("copies").alias("na"))
    right = classes.select(F.col("id").alias("b"), _scaled(F.col("v")).alias("vb"), F.col("copies").alias("nb"))
    links = pairs.join(left, "a").join(right, "b").where(_cosine(F.col("va"), F.col("vb")) >= threshold)
    links = stored(links.select("a", "b", "na", "nb"), "vector-links")

    counts = links.select(F.col("a").alias("id"), F.col("nb").alias("n")).union(links.select("b", "na")).groupBy("id").agg(F.sum("n").alias("n"))
    parts = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    known = classes.join(counts, "id", "left").join(parts, "id", "left").select(
        "label", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    result = rows.join(stored(known, "vector-components"), ["label", "v"], "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links, components and survivors of the embeddings table."""
    return link_vectors(table(spark, data_dir, "embeddings"))
