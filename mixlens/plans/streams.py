"""Stream jobs over the stored tables, each read as a stream of its files.

Every job starts its stream, lets it process what is there and returns the table
it kept. Progress and results lie in a fresh folder under the shared one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mixlens.plans.generation import seed_store
from mixlens.plans.incremental import counts_table, snapshot_table
from mixlens.session import new_run_dir
from mixlens.streaming.playlists import start_append_stream, start_count_stream, start_snapshot_stream

FILES_PER_BATCH = 64


def _files(root: str, name: str) -> str:
    """A pattern for the stored table ``name``, which fits a single file as well as a folder of files."""
    return f"{root.rstrip('/')}/{name}.parquet*"


def _finish(query: StreamingQuery) -> None:
    """Wait until ``query`` has processed all files; raises what made it fail."""
    query.awaitTermination()


def stream_playlist_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each playlist's current snapshot, kept while its pages stream in."""
    run = new_run_dir(spark, "stream-snapshots")
    _finish(start_snapshot_stream(spark, _files(root, "playlist_docs"), f"{run}/table", f"{run}/checkpoint", FILES_PER_BATCH))
    return snapshot_table(spark, f"{run}/table")


def stream_artist_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each playlist's artist counts, kept while its pages stream in."""
    run = new_run_dir(spark, "stream-counts")
    _finish(start_count_stream(spark, _files(root, "playlist_docs"), f"{run}/table", f"{run}/checkpoint", FILES_PER_BATCH))
    return counts_table(spark, f"{run}/table")


def stream_track_appends(spark: SparkSession, root: str) -> DataFrame:
    """The tracks that append batches add to the stored playlists as they stream in."""
    run = new_run_dir(spark, "stream-appends")
    store = seed_store(spark, root, f"{run}/store")
    _finish(start_append_stream(spark, _files(root, "track_appends"), store, f"{run}/checkpoint", FILES_PER_BATCH))
    tracks = spark.read.parquet(f"{store}/stored_tracks")
    return tracks.where(F.col("append_id").isNotNull()).select(
        "append_id", "batch_id", "playlist_id", "pos", "track_id", "added_at"
    )
