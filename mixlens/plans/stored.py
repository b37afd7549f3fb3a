"""Jobs over stored playlists, their tracks and the queue of track appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixlens.operators import stored as st
from mixlens.sources import read_table


def owner_playlist_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per owner: stored playlists, public ones, empty ones and tracks."""
    return st.owner_counts(read_table(spark, root, "stored_playlists"), read_table(spark, root, "stored_tracks"))


def append_batch_status(spark: SparkSession, root: str) -> DataFrame:
    """Per append batch: target, size, time span and whether a stored playlist receives it."""
    return st.batch_status(read_table(spark, root, "track_appends"), read_table(spark, root, "stored_playlists"))


def stored_position_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stored playlists whose positions are not exactly 0 to n-1."""
    return st.position_gaps(read_table(spark, root, "stored_tracks"))
