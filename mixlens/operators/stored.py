"""Stored playlists and their tracks: appends, positions and owner summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.operators.generation import ADDED, UNKNOWN_PLAYLIST
from mixlens.operators.ordering import number_within


def batch_times(appends: DataFrame) -> DataFrame:
    """A batch's time: the least ``requested_at`` of its rows."""
    return appends.groupBy("batch_id").agg(F.min("requested_at").alias("batch_at"))


def next_positions(stored_tracks: DataFrame) -> DataFrame:
    """Per stored playlist, the position its next appended track takes."""
    return stored_tracks.groupBy("playlist_id").agg((F.max("pos") + 1).alias("start"))


def place_appends(appends: DataFrame, playlists: DataFrame, stored_tracks: DataFrame) -> DataFrame:
    """Give every append row its position, or ``unknown_playlist`` with NULL ``pos``.

    Per playlist, batches apply in time order (ties: ``batch_id``), each in
    ``batch_pos`` order, continuing after the greatest stored position (0 for a
    playlist without tracks) with no gap.
    """
    timed = appends.join(batch_times(appends), "batch_id")
    known = playlists.select("playlist_id").distinct()
    ok = timed.join(known, "playlist_id", "left_semi")
    bad = timed.join(known, "playlist_id", "left_anti")
    numbered = number_within(
        ok, ["playlist_id"], ["batch_at", "batch_id", "batch_pos", "append_id"], "k", start=0
    ).join(next_positions(stored_tracks), "playlist_id", "left")
    added = numbered.select(
        "append_id",
        "batch_id",
        "playlist_id",
        (F.coalesce(F.col("start"), F.lit(0)) + F.col("k")).cast("bigint").alias("pos"),
        "track_id",
        "requested_at",
        F.lit(ADDED).alias("status"),
    )
    unknown = bad.select(
        "append_id",
        "batch_id",
        "playlist_id",
        F.lit(None).cast("bigint").alias("pos"),
        "track_id",
        "requested_at",
        F.lit(UNKNOWN_PLAYLIST).alias("status"),
    )
    return added.unionByName(unknown)


def batch_status(appends: DataFrame, playlists: DataFrame) -> DataFrame:
    """One row per append batch: target, size, time span and whether it can apply."""
    per_batch = appends.groupBy("batch_id").agg(
        F.min("playlist_id").alias("playlist_id"),
        F.count(F.lit(1)).alias("n_tracks"),
        F.countDistinct("track_id").alias("n_distinct"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )
    known = playlists.select("playlist_id", F.lit(True).alias("__hit")).distinct()
    return per_batch.join(known, "playlist_id", "left").select(
        "batch_id",
        "playlist_id",
        "n_tracks",
        "n_distinct",
        "first_at",
        "last_at",
        F.when(F.col("__hit"), F.lit("applicable")).otherwise(F.lit(UNKNOWN_PLAYLIST)).alias("status"),
    )


def position_gaps(stored_tracks: DataFrame) -> DataFrame:
    """Stored playlists whose positions are not exactly ``0 .. n-1``.

    ``first_gap`` is the smallest missing position from 0 (NULL when every
    position up to the greatest is present, i.e. only repeats break the rule).
    Found with an anti-join of each position's successor, never by sorting a
    playlist in one task.
    """
    stats = stored_tracks.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.countDistinct("pos").alias("n_distinct"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
    )
    broken = stats.where(
        (F.col("n_tracks") != F.col("n_distinct"))
        | (F.col("min_pos") != 0)
        | (F.col("max_pos") != F.col("n_tracks") - 1)
    )
    present = stored_tracks.select("playlist_id", "pos").distinct()
    bounds = broken.select("playlist_id", "max_pos")
    after = (
        present.join(bounds, "playlist_id")
        .select("playlist_id", (F.col("pos") + 1).alias("pos"), "max_pos")
        .where(F.col("pos") <= F.col("max_pos"))
        .where(F.col("pos") >= 0)
    )
    zero = bounds.select("playlist_id", F.lit(0).cast("bigint").alias("pos"), "max_pos")
    missing = (
        after.unionByName(zero)
        .join(present, ["playlist_id", "pos"], "left_anti")
        .groupBy("playlist_id")
        .agg(F.min("pos").alias("first_gap"))
    )
    return broken.join(missing, "playlist_id", "left").select(
        "playlist_id", "n_tracks", "max_pos", "first_gap"
    )


def owner_counts(playlists: DataFrame, stored_tracks: DataFrame) -> DataFrame:
    """Per owner: playlists, public ones, empty ones and tracks."""
    tracks = stored_tracks.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("t"))
    per = playlists.select("playlist_id", "owner_id", "is_public").join(tracks, "playlist_id", "left")
    return per.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("n_playlists"),
        F.count_if(F.col("is_public")).alias("n_public"),
        F.count_if(F.col("t").isNull()).alias("n_empty"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("n_tracks"),
    )
