"""Playlist generation: requests, seed artists and the tracks they contribute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.functions.playlist import playlist_body, track_uri
from mixlens.operators.ordering import number_within

CREATED, EXISTS = "created", "exists"
ADDED, UNKNOWN_PLAYLIST = "added", "unknown_playlist"

PLAYLIST_FIELDS = ["owner_id", "name", "description", "is_public"]


def latest_requests(requests: DataFrame) -> DataFrame:
    """Each playlist's latest request (greatest ``requested_at``, ties: greater ``request_id``)."""
    latest = requests.groupBy("playlist_id").agg(
        F.max(F.struct("requested_at", "request_id", *PLAYLIST_FIELDS)).alias("r")
    )
    return latest.select(
        "playlist_id",
        *[F.col(f"r.{c}").alias(c) for c in ["request_id", "requested_at", *PLAYLIST_FIELDS]],
    )


def creation_status(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per requested playlist: ``created`` from its latest request, or ``exists``.

    New playlists are private when the request leaves ``is_public`` NULL; an
    existing playlist keeps its stored fields, whatever a resubmission says.
    """
    latest = latest_requests(requests)
    have = stored.select(
        "playlist_id",
        F.lit(True).alias("__hit"),
        *[F.col(c).alias(f"s_{c}") for c in PLAYLIST_FIELDS],
    )
    joined = latest.join(have, "playlist_id", "left").withColumn(
        "__exists", F.coalesce(F.col("__hit"), F.lit(False))
    )
    pick = {
        c: F.when(F.col("__exists"), F.col(f"s_{c}")).otherwise(
            F.coalesce(F.col(c), F.lit(False)) if c == "is_public" else F.col(c)
        )
        for c in PLAYLIST_FIELDS
    }
    return joined.select(
        "playlist_id",
        F.when(F.col("__exists"), F.lit(EXISTS)).otherwise(F.lit(CREATED)).alias("status"),
        *[pick[c].alias(c) for c in PLAYLIST_FIELDS],
    )


def seed_rows(seeds: DataFrame) -> DataFrame:
    """Distinct seed rows with an artist: repeated ``(playlist_id, slot)`` rows are copies."""
    return seeds.select("playlist_id", "slot", "artist_id").distinct().where(
        F.col("artist_id").isNotNull()
    )


def concat_lists(seeds: DataFrame, top: DataFrame) -> DataFrame:
    """Concatenate the seed artists' top tracks per playlist, in slot then rank order.

    ``pos`` numbers each playlist's tracks from 0 with no gap; a repeated artist
    contributes again and a track shared by two seeds appears twice.
    """
    joined = seed_rows(seeds).join(
        top.select("artist_id", "track_rank", "track_id"), "artist_id", "inner"
    )
    numbered = number_within(joined, ["playlist_id"], ["slot", "track_rank"], "pos", start=0)
    return numbered.select("playlist_id", "pos", "slot", "artist_id", "track_id", "track_rank")


def playlists_to_fill(requests: DataFrame, stored_tracks: DataFrame) -> DataFrame:
    """Requested playlists that hold no stored track yet."""
    requested = requests.select("playlist_id").distinct()
    return requested.join(stored_tracks.select("playlist_id"), "playlist_id", "left_anti")


def generated_tracks(
    requests: DataFrame, seeds: DataFrame, top: DataFrame, stored_tracks: DataFrame
) -> DataFrame:
    """The tracks generation adds: ``(playlist_id, pos, track_id)`` for empty requested playlists."""
    targets = playlists_to_fill(requests, stored_tracks)
    chosen = seeds.join(targets, "playlist_id", "left_semi")
    return concat_lists(chosen, top).select("playlist_id", "pos", "track_id")


def outbound_calls(
    requests: DataFrame,
    stored: DataFrame,
    stored_tracks: DataFrame,
    seeds: DataFrame,
    top: DataFrame,
) -> DataFrame:
    """The create and add-track calls generation sends, in sending order per playlist.

    ``seq`` 0 is the create call (only for playlists not stored yet); the adds
    follow from ``seq`` 1 with the percent-encoded track URI as payload.
    """
    latest = latest_requests(requests).join(stored.select("playlist_id"), "playlist_id", "left_anti")
    creates = latest.select(
        "playlist_id",
        F.lit(0).cast("bigint").alias("seq"),
        F.lit("create").alias("kind"),
        playlist_body(
            F.col("name"), F.col("description"), F.coalesce(F.col("is_public"), F.lit(False))
        ).alias("payload"),
    )
    adds = generated_tracks(requests, seeds, top, stored_tracks).select(
        "playlist_id",
        (F.col("pos") + 1).cast("bigint").alias("seq"),
        F.lit("add").alias("kind"),
        track_uri(F.col("track_id")).alias("payload"),
    )
    return creates.unionByName(adds)
