"""Catalog jobs: reading, cleaning and ranking the track catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.functions.playlist import track_uri as track_uri_col
from mixlens.operators import catalog as cat
from mixlens.operators.snapshots import usable_entries
from mixlens.schemas import TRACK_CATALOG
from mixlens.session import new_run_dir
from mixlens.sinks.tables import replace_table
from mixlens.sources import read_table


def scan_track_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog as stored, read with its declared schema."""
    return read_table(spark, root, "track_catalog")


def cleaned_catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.clean_catalog(read_table(spark, root, "track_catalog"))


def store_clean_catalog(spark: SparkSession, catalog: DataFrame, out: str) -> DataFrame:
    """Write the cleaned catalog partitioned by market and return it as stored.

    Several tasks write a large market, each the rows of some artists.
    """
    clean = cat.clean_catalog(catalog).repartition("market", "artist_id")
    replace_table(clean, out, partition_by=["market"])
    stored = spark.read.schema(TRACK_CATALOG).parquet(out)
    return stored.select(*[f.name for f in TRACK_CATALOG.fields])


def load_track_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Clean the catalog into one row per artist, market and track, stored by market."""
    out = new_run_dir(spark, "track_catalog") + "/track_catalog"
    return store_clean_catalog(spark, read_table(spark, root, "track_catalog"), out)


def top_tracks(spark: SparkSession, root: str, k: int = cat.TOP_K) -> DataFrame:
    """Every artist's ``k`` best tracks per market in the cleaned catalog, ranked from 1."""
    return cat.top_tracks(cleaned_catalog(spark, root), k).select(
        "artist_id", "market", "track_rank", "track_id", "score"
    )


def store_top_tracks(spark: SparkSession, clean: DataFrame, out: str, k: int = cat.TOP_K) -> DataFrame:
    """Replace the top-tracks table at ``out`` in one write and return it as stored."""
    top = cat.top_tracks(clean, k).select("artist_id", "market", "track_rank", "track_id", "score")
    replace_table(top, out)
    return spark.read.parquet(out)


def refresh_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Publish every artist's top ten tracks per market from the cleaned catalog."""
    out = new_run_dir(spark, "top_tracks") + "/top_tracks"
    return store_top_tracks(spark, cleaned_catalog(spark, root), out)


def collect_track_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each artist and market's top ten track ids as one ordered list."""
    return cat.collect_ids(cat.top_tracks(cleaned_catalog(spark, root)))


def catalog_score_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Catalog keys fetched with different scores, their range and the score that counts."""
    rows = read_table(spark, root, "track_catalog").withColumn(
        "market", cat.normal_market(F.col("market"))
    )
    per_key = rows.groupBy(*cat.KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("score").alias("n_values"),
        F.max(F.col("score").isNull().cast("int")).alias("has_null"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.max(F.struct("fetched_at", "score")).getField("score").alias("latest_score"),
    )
    return per_key.where(F.col("n_values") + F.col("has_null") >= 2).select(
        *cat.KEY, "n_rows", "min_score", "max_score", "latest_score"
    )


def market_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For every catalog artist: its markets, and its distinct tracks over all of them."""
    rows = read_table(spark, root, "track_catalog").select(
        "artist_id", cat.normal_market(F.col("market")).alias("market"), "track_id"
    )
    markets = rows.select("artist_id", "market").distinct().groupBy("artist_id").agg(
        F.sort_array(F.collect_list("market")).alias("markets")
    )
    tracks = rows.groupBy("artist_id").agg(F.countDistinct("track_id").alias("n_tracks"))
    return markets.join(tracks, "artist_id").select(
        "artist_id", "markets", F.size("markets").cast("bigint").alias("n_markets"), "n_tracks"
    )


def track_uri(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog track's percent-encoded URI under the scheme ``music``."""
    ids = read_table(spark, root, "track_catalog").select("track_id").distinct()
    return ids.select("track_id", track_uri_col(F.col("track_id")).alias("uri"))


def select_artist_market(spark: SparkSession, root: str, market: str = cat.DEFAULT_MARKET) -> DataFrame:
    """Catalog rows of the seeded artists in one market (default SE), repeats kept."""
    rows = read_table(spark, root, "track_catalog").withColumn(
        "market", cat.normal_market(F.col("market"))
    )
    seeded = read_table(spark, root, "mix_artists").where(F.col("artist_id").isNotNull())
    chosen = rows.where(F.col("market") == market).join(
        seeded.select("artist_id"), "artist_id", "left_semi"
    )
    return chosen.select("artist_id", "market", "track_id", "score", "fetched_at")


def seed_problems(spark: SparkSession, root: str, market: str = cat.DEFAULT_MARKET) -> DataFrame:
    """Seed rows that cannot contribute tracks in the market, with the reason."""
    seeds = read_table(spark, root, "mix_artists").select("playlist_id", "slot", "artist_id").distinct()
    rows = read_table(spark, root, "track_catalog").select(
        "artist_id", cat.normal_market(F.col("market")).alias("market")
    )
    artists = rows.groupBy("artist_id").agg(
        F.max((F.col("market") == market).cast("int")).alias("in_market")
    )
    joined = seeds.join(artists, "artist_id", "left")
    reason = (
        F.when(F.col("artist_id").isNull(), F.lit("null_artist"))
        .when(F.col("in_market").isNull(), F.lit("unknown_artist"))
        .when(F.col("in_market") == 0, F.lit("no_se_tracks"))
    )
    return joined.select("playlist_id", "slot", "artist_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def top_track_reach(spark: SparkSession, root: str, market: str = cat.DEFAULT_MARKET) -> DataFrame:
    """For each artist's top ten tracks in the market: current playlists already holding each."""
    top = cat.top_in_market(cleaned_catalog(spark, root), market)
    held = (
        usable_entries(read_table(spark, root, "playlist_docs"))
        .where(F.col("track_id").isNotNull())
        .select("track_id", "playlist_id")
        .distinct()
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("n_playlists"))
    )
    return top.join(held, "track_id", "left").select(
        "artist_id",
        "track_rank",
        "track_id",
        F.coalesce(F.col("n_playlists"), F.lit(0)).cast("bigint").alias("n_playlists"),
    )


def uncatalogued_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks in current playlists that the catalog never lists under their primary artist."""
    entries = usable_entries(read_table(spark, root, "playlist_docs")).where(
        F.col("track_id").isNotNull() & F.col("artist_id").isNotNull()
    )
    listed = read_table(spark, root, "track_catalog").select("artist_id", "track_id")
    missing = entries.join(listed, ["artist_id", "track_id"], "left_anti")
    return missing.groupBy("track_id", "artist_id").agg(
        F.countDistinct("playlist_id").alias("n_playlists"),
        F.count(F.lit(1)).alias("n_entries"),
    )
