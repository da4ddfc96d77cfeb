"""Stored tree models: hand-worked predictions, missing models and fallbacks; CSV bodies; table fingerprints."""

from __future__ import annotations

import csv
import datetime
import io
import re
import random

import pyarrow as pa
import pytest
from isobar.operators import features as FE
from isobar.sources import snapshots

TREES = "tree_id LONG, model_uri STRING, feature STRING, threshold DOUBLE, value_low DOUBLE, value_high DOUBLE"
RUNS = "run_id LONG, station_id LONG, horizon INT, trained_at TIMESTAMP, status STRING, model_uri STRING"


def test_case_variants_share_an_indicator(spark):
    rows = spark.createDataFrame([("Rain",), ("rain",), ("Clear",), (None,)], "conditions STRING")
    columns = FE.one_hot([("conditions", "Rain", "conditions_rain"), ("conditions", "rain", "conditions_rain")])
    assert [r[0] for r in rows.select(*columns).collect()] == [1.0, 1.0, 0.0, 0.0]


def test_a_file_in_a_nested_folder_changes_the_fingerprint(spark, tmp_path):
    folder = tmp_path / "table" / "y=2024" / "m=1"
    folder.mkdir(parents=True)
    (folder / "a.parquet").write_bytes(b"1")
    before = snapshots.input_fingerprint(spark, [str(tmp_path / "table")])
    (folder / "b.parquet").write_bytes(b"2")
    assert snapshots.input_fingerprint(spark, [str(tmp_path / "table")]) != before
