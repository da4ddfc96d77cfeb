"""Snapshots and delta logs: partial writes stay invisible, reruns complete them,
replays change nothing, and a new version holds only its own rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from isobar.operators.current import latest_per_key
from isobar.sources.snapshots import DeltaLog, SnapshotTable


def test_unpublished_version_is_invisible_and_rerun_publishes(spark):
    root = tempfile.mkdtemp(prefix="isobar-snap-")
    table = SnapshotTable(spark, root)
    # a stopped writer left files behind but never wrote the marker
    spark.createDataFrame([(0, "partial")], "k INT, v STRING").write.parquet(table.version_path("v1"))
    assert not table.is_published("v1")
    with pytest.raises(FileNotFoundError):
        table.read("v1")
    table.publish(spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING"), "v1")
    assert sorted(r["k"] for r in spark_rows(table.read("v1"))) == [1, 2]
    # a replay of a published version keeps what was published
    table.publish(spark.createDataFrame([(9, "z")], "k INT, v STRING"), "v1")
    assert sorted(r["k"] for r in spark_rows(table.read("v1"))) == [1, 2]


def test_delta_log_merges_on_read_and_compaction_changes_no_result(spark, tmp_path):
    newest = lambda rows: latest_per_key(rows, ["k"], [F.col("t").desc()])
    table = lambda *rows: spark.createDataFrame(rows, "k INT, t INT, v STRING")
    log = DeltaLog(spark, str(tmp_path), table().schema, newest)
    assert log.read().count() == 0
    log.append(table((1, 1, "a"), (2, 1, "b")), "001")
    log.append(table((2, 2, "c"), (3, 0, "d")), "002")
    log.append(table((1, 0, "late")), "003")
    # a version holds its own rows only
    assert [r.v for r in log.versions.read("003").collect()] == ["late"]
    current = [(1, 1, "a"), (2, 2, "c"), (3, 0, "d")]
    assert sorted(map(tuple, log.read().collect())) == current
    log.compact(3)
    assert log.compactions.published_versions() == []
    log.compact(2)
    assert log.compactions.published_versions() == ["003"] and sorted(map(tuple, log.read().collect())) == current
    # a version that was written but never published is ignored, and a replay changes nothing
    table((9, 9, "partial")).write.parquet(log.versions.version_path("004"))
    log.append(table((9, 9, "replayed")), "002")
    assert sorted(map(tuple, log.read().collect())) == current
    log.append(table((3, 5, "e")), "004")
    assert sorted(map(tuple, log.read().collect())) == [*current[:2], (3, 5, "e")]
