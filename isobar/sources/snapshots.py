"""Versioned Parquet snapshots, published last.

A table is a folder of versions.  A version is written completely into its
own folder; only then is a small marker written under ``_published``.
Readers take the newest published version, so a stopped writer never exposes
a partial snapshot.  Version ids are derived from the job's inputs and
parameters, so a rerun after a stop overwrites its own unpublished folder and
publishes the same snapshot, and a rerun after success changes nothing.

File system access goes through Hadoop's ``FileSystem`` API of the running
session, so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


# Version of the layout of everything written under the warehouse; part of
# every fingerprint, so outputs of an older layout are never reused.
LAYOUT_VERSION = 10


def input_fingerprint(spark: SparkSession, paths: list[str], params: dict | None = None) -> str:
    """Stable id of a job's inputs: file names, sizes and modification times,
    parameters and the warehouse layout version."""
    parts = []
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            parts.append((path, None))
            continue
        files = fs.listFiles(p, True)  # at any depth: tables may be partitioned into folders
        while files.hasNext():
            st = files.next()
            parts.append((str(st.getPath()), int(st.getLen()), int(st.getModificationTime())))
    blob = json.dumps({"inputs": sorted(map(str, parts)), "params": params or {}, "layout": LAYOUT_VERSION},
                      sort_keys=True, default=str)
    return hashlib.sha256(blob.encode("utf-8")).hexdigest()[:16]


class SnapshotTable:
    """A versioned table rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, version: str) -> str:
        return f"{self.root}/version={version}"

    def is_published(self, version: str) -> bool:
        return exists(self.spark, f"{self.root}/_published/{version}")

    def publish(self, df: DataFrame, version: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> str:
        """Write ``df`` as ``version`` (unless already published) and publish it last.

        ``sort_by`` orders rows within each written file (no shuffle), which
        keeps a series' rows together for compression and min/max pruning.
        """
        path = self.version_path(version)
        if not self.is_published(version):
            if sort_by:
                df = df.sortWithinPartitions(*sort_by)
            writer = df.write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
            write_text(self.spark, f"{self.root}/_published/{version}", path)
        return path

    def publish_bucketed(self, df: DataFrame, version: str, key: str, sort_by: str, buckets: int) -> None:
        """Write ``df`` in ``buckets`` files by ``key``, sorted by it and ``sort_by``, and publish it last.

        Windows, joins and groupings by ``key`` then read the snapshot without a shuffle.
        """
        if not self.is_published(version):
            layout = f"CLUSTERED BY ({key}) SORTED BY ({key}, {sort_by}) INTO {buckets} BUCKETS"
            name = self._register(version, df.schema.toDDL(), layout)
            df.repartition(buckets, key).write.mode("overwrite").insertInto(name)
            write_text(self.spark, f"{self.root}/_published/{version}", json.dumps({"columns": df.schema.toDDL(), "layout": layout}))

    def read_bucketed(self, version: str) -> DataFrame:
        """A snapshot of :meth:`publish_bucketed`, with its layout known to Spark."""
        about = json.loads(read_text(self.spark, f"{self.root}/_published/{version}"))
        return self.spark.table(self._register(version, about["columns"], about["layout"]))

    def _register(self, version: str, columns: str, layout: str) -> str:
        """Name of the session's table over the version's folder; the layout of files is known to tables only."""
        path = self.version_path(version)
        name = f"snapshot_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {layout} LOCATION '{path}'")
        return name

    def published_versions(self) -> list[str]:
        return list_names(self.spark, f"{self.root}/_published")

    def read(self, version: str) -> DataFrame:
        if not self.is_published(version):
            raise FileNotFoundError(f"version {version} of {self.root} is not published")
        return self.spark.read.parquet(self.version_path(version))


class DeltaLog:
    """Rows kept as small versions, merged when they are read and compacted now and then.

    A version holds only the rows that it brings, so a late correction costs
    no more than itself.  ``merge`` reduces rows to the current ones; it must
    give the same result whether or not some of them were merged before.
    Compaction writes the merged rows of all versions so far; readers start
    from the newest compaction and add the later versions.
    """

    def __init__(self, spark: SparkSession, root: str, schema, merge: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.schema = schema
        self.merge = merge
        self.versions = SnapshotTable(spark, f"{root}/deltas")
        self.compactions = SnapshotTable(spark, f"{root}/compacted")

    def append(self, rows: DataFrame, version: str) -> None:
        """Publish ``rows`` as ``version``; versions sort by age, and a published one stays as it is."""
        self.versions.publish(rows, version)

    def _paths(self) -> tuple[list[str], list[str]]:
        base = self.compactions.published_versions()[-1:]
        later = [v for v in self.versions.published_versions() if not base or v > base[0]]
        return [self.compactions.version_path(v) for v in base], [self.versions.version_path(v) for v in later]

    def rows(self) -> DataFrame:
        """The rows as they are stored, for readers that merge a part of them."""
        base, later = self._paths()
        if not base + later:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*base, *later)

    def read(self) -> DataFrame:
        """The current rows."""
        return self.merge(self.rows())

    def compact(self, after: int) -> None:
        """Merge all versions into one if more than ``after`` have come since the last compaction."""
        _, later = self._paths()
        if len(later) > after:
            self.compactions.publish(self.read(), self.versions.published_versions()[-1])
