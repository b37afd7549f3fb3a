"""Structured Streaming jobs that keep playlist tables up to date as files arrive.

Each job reads new files of a folder as a stream with the table's declared
schema and merges every micro-batch with ``foreachBatch``. Progress lives in
the query's checkpoint folder; merging a micro-batch again changes nothing (and
appends skip batches already stored), so a restart that replays the last
unfinished micro-batch neither skips nor counts anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mixlens.plans.generation import append_into
from mixlens.plans.incremental import merge_count_batch, merge_snapshot_batch
from mixlens.schemas import PLAYLIST_DOCS, TRACK_APPENDS

# Trigger used unless the caller gives one: process what is there, then stop.
RUN_AVAILABLE = {"availableNow": True}


def _start(
    spark: SparkSession,
    source: str,
    schema,
    on_batch,
    checkpoint: str,
    files_per_batch: int | None,
    trigger: dict | None,
    name: str,
) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.parquet(source)
        .writeStream.queryName(name)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or RUN_AVAILABLE))
        .start()
    )


def start_snapshot_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep each playlist's current snapshot at ``table`` from document files in ``source``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_snapshot_batch(batch, table, batch_id)

    return _start(
        spark, source, PLAYLIST_DOCS, on_batch, checkpoint, files_per_batch, trigger, "snapshots"
    )


def start_count_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep per-playlist primary artist counts at ``table`` from document files in ``source``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_count_batch(batch, table, batch_id)

    return _start(
        spark, source, PLAYLIST_DOCS, on_batch, checkpoint, files_per_batch, trigger, "artist_counts"
    )


def start_append_stream(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply append batches arriving as files in ``source`` to the playlists in ``store``.

    ``store`` holds ``stored_playlists`` and ``stored_tracks`` as written by
    ``mixlens.plans.generation.seed_store``; each micro-batch's tracks take the
    next free positions of their playlist.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_into(batch.sparkSession, batch, store)

    return _start(
        spark, source, TRACK_APPENDS, on_batch, checkpoint, files_per_batch, trigger, "appends"
    )
