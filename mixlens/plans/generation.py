"""Generation jobs: creating playlists and filling them with seed artists' top tracks.

Jobs that change stored tables work on a *store*: a folder holding
``stored_playlists/`` and ``stored_tracks/`` as Parquet tables. The rows a job
reports are written first and read back, so the report never re-reads the
store after the job has changed it. The ``(spark, root)`` entry points seed a
fresh store from the tables under ``root`` and run the job once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mixlens.functions.playlist import playlist_body
from mixlens.functions.text import split_on_line_feeds
from mixlens.operators import catalog as cat
from mixlens.operators import generation as gen
from mixlens.operators.snapshots import current_items
from mixlens.operators.stored import place_appends
from mixlens.schemas import STORED_PLAYLISTS, STORED_TRACKS
from mixlens.session import new_run_dir
from mixlens.sinks.tables import append_rows
from mixlens.sources import read_table

# Stored tracks added by an append also record which append placed them, so a
# rerun can tell applied batches from new ones.
APPENDED_TRACKS = StructType(
    STORED_TRACKS.fields
    + [StructField("append_id", LongType(), True), StructField("batch_id", StringType(), True)]
)


def _stored_playlists(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(STORED_PLAYLISTS).parquet(f"{store}/stored_playlists")


def _stored_tracks(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(APPENDED_TRACKS).parquet(f"{store}/stored_tracks")


def _materialize(spark: SparkSession, df: DataFrame, store: str, what: str) -> DataFrame:
    path = f"{store}/_reports/{what}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def seed_store(spark: SparkSession, root: str, store: str) -> str:
    """Copy the stored tables under ``root`` into a new store folder."""
    read_table(spark, root, "stored_playlists").write.parquet(f"{store}/stored_playlists")
    tracks = read_table(spark, root, "stored_tracks").select(
        *STORED_TRACKS.fieldNames(),
        F.lit(None).cast("bigint").alias("append_id"),
        F.lit(None).cast("string").alias("batch_id"),
    )
    tracks.write.parquet(f"{store}/stored_tracks")
    return store


def create_into(spark: SparkSession, requests: DataFrame, store: str) -> DataFrame:
    """Insert every requested playlist not stored yet; report ``created`` or ``exists``.

    A second run over the same requests reports every playlist as ``exists``
    and stores nothing.
    """
    status = gen.creation_status(requests, _stored_playlists(spark, store)).join(
        gen.latest_requests(requests).select("playlist_id", "requested_at"), "playlist_id"
    )
    report = _materialize(spark, status, store, "create")
    created = report.where(F.col("status") == gen.CREATED).select(
        "playlist_id", *gen.PLAYLIST_FIELDS, F.col("requested_at").alias("created_at")
    )
    append_rows(created, f"{store}/stored_playlists")
    return report.select("playlist_id", "status", *gen.PLAYLIST_FIELDS)


def create_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Create the requested playlists that do not exist yet, from their latest request."""
    store = seed_store(spark, root, new_run_dir(spark, "create_playlists"))
    return create_into(spark, read_table(spark, root, "playlist_requests"), store)


def append_into(spark: SparkSession, appends: DataFrame, store: str) -> DataFrame:
    """Append track batches to stored playlists, continuing after their last position.

    Placed rows are stored with their ``append_id`` and ``batch_id``; rows
    already stored are reported from the store and never added twice, so a
    batch split over two runs is completed by the second.
    """
    tracks = _stored_tracks(spark, store)
    applied = tracks.where(F.col("batch_id").isNotNull())
    fresh = appends.join(applied.select("append_id"), "append_id", "left_anti")
    placed = place_appends(fresh, _stored_playlists(spark, store), tracks)
    report = _materialize(spark, placed, store, "append")
    added = report.where(F.col("status") == gen.ADDED).select(
        "playlist_id",
        "pos",
        "track_id",
        F.col("requested_at").alias("added_at"),
        "append_id",
        "batch_id",
    )
    append_rows(added, f"{store}/stored_tracks")
    earlier = applied.join(appends.select("append_id"), "append_id", "left_semi").select(
        "append_id", "playlist_id", "pos", "track_id", F.lit(gen.ADDED).alias("status")
    )
    return report.select("append_id", "playlist_id", "pos", "track_id", "status").unionByName(earlier)


def append_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Append every batch of ``track_appends`` to the stored playlists."""
    store = seed_store(spark, root, new_run_dir(spark, "append_tracks"))
    return append_into(spark, read_table(spark, root, "track_appends"), store)


def top_se_tracks(spark: SparkSession, root: str) -> DataFrame:
    return cat.top_in_market(cat.clean_catalog(read_table(spark, root, "track_catalog")))


def generate_into(
    spark: SparkSession,
    requests: DataFrame,
    seeds: DataFrame,
    top: DataFrame,
    store: str,
) -> DataFrame:
    """Create requested playlists and fill those without tracks; report the added tracks.

    A rerun after success adds no playlist and no track.
    """
    create_into(spark, requests, store)
    added = gen.generated_tracks(requests, seeds, top, _stored_tracks(spark, store))
    report = _materialize(spark, added, store, "generate")
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    append_rows(
        report.select(
            "playlist_id",
            "pos",
            "track_id",
            F.lit(now).cast("timestamp").alias("added_at"),
            F.lit(None).cast("bigint").alias("append_id"),
            F.lit(None).cast("string").alias("batch_id"),
        ),
        f"{store}/stored_tracks",
    )
    return report


def generate_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Create the requested playlists and fill each empty one from its seeds' top SE tracks."""
    store = seed_store(spark, root, new_run_dir(spark, "generate_playlists"))
    return generate_into(
        spark,
        read_table(spark, root, "playlist_requests"),
        read_table(spark, root, "mix_artists"),
        top_se_tracks(spark, root),
        store,
    )


def concat_track_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each seeded playlist's track list: its seeds' top ten SE tracks, in slot order."""
    lists = gen.concat_lists(read_table(spark, root, "mix_artists"), top_se_tracks(spark, root))
    return lists.select("playlist_id", "pos", "slot", "artist_id", "track_id")


def generated_playlist_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist that generation would fill: how many of its tracks current playlists already hold.

    A generated playlist is a requested playlist without stored tracks whose
    seeds contribute at least one top SE track. ``n_tracks`` counts its tracks,
    ``n_known`` those that stand in some current playlist, whoever the artist;
    a track that several seeds contribute counts each time. A ``share`` of one
    marks a playlist that brings listeners nothing new.

    The current side is reduced to one row per track before the join, so a hot
    track is a many-to-one probe that adaptive execution can split.
    """
    targets = gen.playlists_to_fill(
        read_table(spark, root, "playlist_requests"), read_table(spark, root, "stored_tracks")
    )
    seeds = read_table(spark, root, "mix_artists").where(F.col("artist_id").isNotNull())
    tracks = (
        seeds.join(targets, "playlist_id", "left_semi")
        .join(top_se_tracks(spark, root).select("artist_id", "track_id"), "artist_id")
        .select("playlist_id", "track_id")
    )
    known = (
        current_items(read_table(spark, root, "playlist_docs"))
        .where(F.col("track_id").isNotNull() & (F.col("track_type") == "track"))
        .select("track_id")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    n_tracks, n_known = F.count(F.lit(1)), F.count("known")
    return (
        tracks.join(known, "track_id", "left")
        .groupBy("playlist_id")
        .agg(n_tracks.alias("n_tracks"), n_known.alias("n_known"), (n_known / n_tracks).alias("share"))
    )


def generation_preview(spark: SparkSession, root: str) -> DataFrame:
    """Per requested playlist: seeds, seeds that can contribute, tracks it would get."""
    requested = read_table(spark, root, "playlist_requests").select("playlist_id").distinct()
    seeds = read_table(spark, root, "mix_artists").select("playlist_id", "slot", "artist_id").distinct()
    per_artist = top_se_tracks(spark, root).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_top")
    )
    per_playlist = (
        seeds.join(per_artist, "artist_id", "left")
        .groupBy("playlist_id")
        .agg(
            F.count(F.lit(1)).alias("n_seeds"),
            F.count_if(F.col("n_top") > 0).alias("n_useful"),
            F.coalesce(F.sum("n_top"), F.lit(0)).alias("n_tracks"),
        )
    )
    has = read_table(spark, root, "stored_tracks").select(
        "playlist_id", F.lit(True).alias("has_tracks")
    ).distinct()
    return (
        requested.join(per_playlist, "playlist_id", "left")
        .join(has, "playlist_id", "left")
        .select(
            "playlist_id",
            F.coalesce("n_seeds", F.lit(0)).cast("bigint").alias("n_seeds"),
            F.coalesce("n_useful", F.lit(0)).cast("bigint").alias("n_useful"),
            F.coalesce("n_tracks", F.lit(0)).cast("bigint").alias("n_tracks"),
            F.coalesce("has_tracks", F.lit(False)).alias("has_tracks"),
        )
    )


def outbound_requests(spark: SparkSession, root: str) -> DataFrame:
    """The create and add-track calls generation would send, in sending order."""
    return gen.outbound_calls(
        read_table(spark, root, "playlist_requests"),
        read_table(spark, root, "stored_playlists"),
        read_table(spark, root, "stored_tracks"),
        read_table(spark, root, "mix_artists"),
        top_se_tracks(spark, root),
    )


def playlist_json(spark: SparkSession, root: str) -> DataFrame:
    """Each playlist request rendered as the JSON body that creates it."""
    req = read_table(spark, root, "playlist_requests")
    return req.select(
        "request_id", playlist_body(F.col("name"), F.col("description"), F.col("is_public")).alias("body")
    )


def split_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each request description split at line feeds, pieces numbered from 0."""
    req = read_table(spark, root, "playlist_requests").where(F.col("description").isNotNull())
    return req.select(
        "request_id", F.posexplode(split_on_line_feeds(F.col("description"))).alias("line_no", "line")
    ).select("request_id", F.col("line_no").cast("bigint").alias("line_no"), "line")


def request_resubmissions(spark: SparkSession, root: str) -> DataFrame:
    """Playlists requested more than once: span of requests and whether the name changed."""
    req = read_table(spark, root, "playlist_requests")
    per = req.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.countDistinct("name").alias("n_names"),
        F.max(F.struct("requested_at", "request_id", "name")).getField("name").alias("last_name"),
        F.min(F.struct("requested_at", "request_id", "name")).getField("name").alias("first_name"),
    )
    return per.where(F.col("n_requests") >= 2).select(
        "playlist_id",
        "n_requests",
        "first_at",
        "last_at",
        "n_names",
        (F.col("last_name") != F.col("first_name")).alias("renamed"),
    )
