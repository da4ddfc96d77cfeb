"""Structured Streaming jobs over landed responses and the hourly fetch log.

Both jobs read their source as a file stream, whose checkpoint records
progress: a restart after a stop neither loses nor repeats a batch, and files
that are added later continue the stream.  Each micro-batch publishes what it
changes under its batch id, last of all, and a replayed batch id finds its
version published and changes nothing.

The merges are order independent (latest version wins; first copy is the
smallest fetch time), so the final result does not depend on how rows were
split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators.current import latest_per_key
from isobar.operators.hourly import DAILY_ROLLUP_COLUMNS, days_of, hourly_to_daily
from isobar.session import checkpoint_dir
from isobar.sources import landed as L
from isobar.sources.snapshots import DeltaLog, SnapshotTable, is_dir

STREAM_DAILY_COLUMNS = ["station_id", "datetime", "temp", "tempmax", "tempmin", "humidity", "precip",
                        "cloudcover", "windspeed", "conditions"]
COPY_MEASURES = ["temp", "humidity", "windspeed", "precip", "pressure", "cloudcover", "feelslike", "dew", "precipprob"]
HOURS_PER_DAY = 24
#: Size of the files in a micro-batch when their number is not given: enough to keep a cluster busy.
BATCH_BYTES = 1024 ** 3
#: Days after its end when a day that still lacks hours is closed.
PATIENCE_DAYS = 7
#: Versions of landed rows that readers merge at most before they are compacted.
MAX_DELTAS = 20


def _version(batch_id: int) -> str:
    """Version id of a micro-batch."""
    return f"{batch_id + 1:012d}"


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """A Parquet file stream over a table folder, or over a single-file table
    (its parent folder, filtered to the file's name).

    Without ``max_files_per_trigger`` a micro-batch takes files of ``BATCH_BYTES`` in all.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(schema).option(*limit)
    if is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def newest_rows(rows: DataFrame) -> DataFrame:
    """Per station and date the row of the greatest version time, ties to ingested rows, then the larger file."""
    return latest_per_key(rows, ["station_id", "datetime"], [F.col("updated_at").desc(), F.col("file_id").desc_nulls_last()])


def upsert_daily_stream(spark: SparkSession, landed_path: str, landed_schema, history: DataFrame,
                        root: str, max_files_per_trigger: int | None = 1, max_deltas: int = MAX_DELTAS) -> DataFrame:
    """Fold landed daily responses, read as a stream, into the daily table.

    ``history`` holds the stored rows with their version time ``updated_at``
    (the load time); ingested rows take their file's landing time.  The stored
    table is the base and is never copied: each batch writes only the rows it
    ingested, and both meet when the result is read.  Quarantined files and
    rows are written per batch.
    """
    checkpoint_dir(spark)
    quarantine = SnapshotTable(spark, f"{root}/quarantine")
    stored = history.select(*STREAM_DAILY_COLUMNS, "updated_at").withColumn("file_id", F.lit(None).cast("long"))
    ingested = DeltaLog(spark, root, stored.schema, newest_rows)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = L.parse_daily(batch)
        quarantine.publish(L.quarantine_rows(parsed), _version(batch_id))
        rows = L.good_rows(parsed, L.DAILY_OUTPUT).withColumn("updated_at", F.col("landed_at"))
        ingested.append(rows.select(*STREAM_DAILY_COLUMNS, "updated_at", "file_id"), _version(batch_id))

    run_available(file_stream(spark, landed_path, landed_schema, max_files_per_trigger), handle, f"{root}/checkpoint")
    ingested.compact(max_deltas)
    return newest_rows(stored.unionByName(ingested.read())).drop("file_id")


def first_copy() -> list[Column]:
    """Order in which the copies of an hour arrived: by fetch time, ties by batch."""
    return [F.col("fetched_at").asc(), F.col("batch_id").asc()]


def hourly_rollup_stream(spark: SparkSession, hourly_path: str, hourly_schema, root: str, max_files_per_trigger: int | None = 1,
                         patience_days: int = PATIENCE_DAYS, max_deltas: int = MAX_DELTAS) -> DataFrame:
    """Daily rollups of the first-arriving copy of each station-hour, kept current as hours stream in.

    The first copies of all hours are kept as delta files.  A batch adds its
    own and rolls up only the days that it touches.  A day closes when
    all its hours have arrived or, if some are missing, ``patience_days``
    after its end by the clock of the fetches.  The batch that closes a day
    writes its rollup to ``emitted``; days still open are carried on in
    ``open``.  A first copy that arrives even later emits its day again, and
    the later rollup counts.  The returned rollups cover every day.
    """
    checkpoint_dir(spark)
    emitted, still_open = SnapshotTable(spark, f"{root}/emitted"), SnapshotTable(spark, f"{root}/open")
    log = file_stream(spark, hourly_path, hourly_schema, max_files_per_trigger).where(F.col("datetime").isNotNull())
    log = log.select("station_id", "datetime", "fetched_at", "batch_id", *COPY_MEASURES)
    hours = DeltaLog(spark, f"{root}/hours", log.schema, lambda rows: latest_per_key(rows, ["station_id", "datetime"], first_copy()))
    key = ["station_id", "date"]
    copies = F.bit_xor(F.xxhash64("datetime", "fetched_at", "batch_id")).alias("copies")

    def handle(batch: DataFrame, batch_id: int) -> None:
        version, before = _version(batch_id), still_open.published_versions()
        if version in before:
            return
        hours.append(batch, version)
        known = hours.rows()
        clock, first, last = batch.agg(F.max("fetched_at"), F.min("datetime"), F.max("datetime")).first()
        if before:
            touched = batch.select("station_id", F.to_date("datetime").alias("date")).distinct()
            near = known.where(F.to_date("datetime").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
            known = near.withColumn("date", F.to_date("datetime")).join(touched, key, "left_semi").drop("date")
        fresh = days_of(known, first_copy(), extra=[copies]).withColumn("batch", F.lit(batch_id).cast("long")).checkpoint(eager=True)
        current = fresh
        if before:
            current = fresh.unionByName(still_open.read(before[-1]).join(fresh, key, "left_anti"))
        due = (F.col("n_hours") == HOURS_PER_DAY) | (F.date_add("date", 1 + patience_days) <= F.lit(clock))
        closed = current.where(due)
        if emitted.published_versions():
            seen = spark.read.schema(current.schema).parquet(*map(emitted.version_path, emitted.published_versions()))
            closed = closed.join(seen.select(*key, "copies"), [*key, "copies"], "left_anti").select(*current.columns)
        emitted.publish(closed, version)
        still_open.publish(current.where(~due), version)

    run_available(log, handle, f"{root}/checkpoint")
    hours.compact(max_deltas)
    versions = still_open.published_versions()
    if not versions:
        return hourly_to_daily(spark.createDataFrame([], hourly_schema))
    rest = still_open.read(versions[-1])
    whole = spark.read.schema(rest.schema).parquet(*map(emitted.version_path, versions)).unionByName(rest)
    return latest_per_key(whole, key, [F.col("batch").desc()]).select(*key, *DAILY_ROLLUP_COLUMNS)
