"""Merging batches of playlist pages into per-playlist tables.

Pages of one snapshot can arrive in several batches, late, or more than once,
and a snapshot that is not current now becomes current when a later-fetched
row of it arrives. The merge state therefore keeps one compact row per page
(per page and artist for counts) of every snapshot seen, never the items
themselves, and combines states with ``max``, which is associative and
idempotent: any split into batches, in any order, and any repeat of a batch
gives the state of all rows at once. A batch thus only adds its own rows to the
state and works out anew the playlists it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from mixlens.functions.playlist import primary_artist, reject_reason
from mixlens.operators.snapshots import page_rows

PAGE_KEY = ["playlist_id", "snapshot_id", "offset"]

# One row per page of every snapshot seen: the latest copy's time, the
# greatest name at that time, and that copy's item count.
PAGE_STATE = StructType(
    [
        StructField("playlist_id", StringType()),
        StructField("snapshot_id", StringType()),
        StructField("offset", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("name", StringType()),
        StructField("n_items", LongType()),
    ]
)

SNAPSHOT_TABLE = StructType(
    [
        StructField("playlist_id", StringType()),
        StructField("snapshot_id", StringType()),
        StructField("name", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("n_pages", LongType()),
        StructField("n_items", LongType()),
    ]
)

# One row per page copy and usable artist: the copy is the page's latest
# fetched content (ties: the greater content hash, as the batch jobs choose),
# ``artist`` NULL with ``n`` 0 for a copy with no usable entry.
PAGE_COUNTS = StructType(
    [
        StructField("playlist_id", StringType()),
        StructField("snapshot_id", StringType()),
        StructField("offset", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("copy", LongType()),
        StructField("artist", StringType()),
        StructField("n", LongType()),
    ]
)

COUNTS_TABLE = StructType(
    [
        StructField("playlist_id", StringType()),
        StructField("artist", StringType()),
        StructField("n", LongType()),
    ]
)


def combine_pages(rows: DataFrame) -> DataFrame:
    """One row per page from the page states of any batches."""
    best = F.max(F.struct("fetched_at", "name", "n_items")).alias("b")
    return rows.groupBy(*PAGE_KEY).agg(best).select(*PAGE_KEY, "b.fetched_at", "b.name", "b.n_items")


def page_state(docs: DataFrame) -> DataFrame:
    """Page state of a batch of document rows."""
    rows = docs.select(
        F.col("id").alias("playlist_id"),
        "snapshot_id",
        F.coalesce(F.col("tracks.offset"), F.lit(0)).alias("offset"),
        "fetched_at",
        "name",
        F.coalesce(F.array_size("tracks.items"), F.lit(0)).cast("bigint").alias("n_items"),
    )
    return combine_pages(rows)


def snapshot_rows(pages: DataFrame) -> DataFrame:
    """One row per playlist of a page state: its current snapshot and that snapshot's size."""
    heads = pages.groupBy("playlist_id").agg(
        F.max(F.struct("fetched_at", "snapshot_id", "name")).alias("h")
    )
    current = pages.join(
        heads.select("playlist_id", F.col("h.snapshot_id").alias("snapshot_id")),
        ["playlist_id", "snapshot_id"],
        "left_semi",
    )
    sizes = current.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("n_pages"), F.sum("n_items").alias("n_items")
    )
    return heads.join(sizes, "playlist_id").select(
        "playlist_id",
        F.col("h.snapshot_id").alias("snapshot_id"),
        F.col("h.name").alias("name"),
        F.col("h.fetched_at").alias("fetched_at"),
        F.col("n_pages").cast("bigint"),
        F.col("n_items").cast("bigint"),
    )


def page_counts(docs: DataFrame) -> DataFrame:
    """Per-page usable artist counts of a batch of document rows, one copy per page."""
    order = Window.partitionBy(*PAGE_KEY).orderBy(F.col("fetched_at").desc(), F.col("copy").desc())
    chosen = (
        page_rows(docs)
        .withColumn("copy", F.xxhash64("items"))
        .withColumn("__r", F.row_number().over(order))
        .where("__r = 1")
        .drop("__r")
    )
    track = F.col("item.track")
    counted = (
        chosen.select(*PAGE_KEY, F.explode("items").alias("item"))
        .where(reject_reason(track).isNull())
        .groupBy(*PAGE_KEY, primary_artist(track.getField("artists")).getField("name").alias("artist"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    marks = chosen.select(*PAGE_KEY, "fetched_at", "copy")
    return marks.join(counted, PAGE_KEY, "left").select(
        *PAGE_KEY, "fetched_at", "copy", "artist", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def combine_counts(rows: DataFrame) -> DataFrame:
    """The latest copy of every page from the page counts of any batches."""
    best = rows.groupBy(*PAGE_KEY).agg(F.max(F.struct("fetched_at", "copy")).alias("b"))
    keys = best.select(*PAGE_KEY, F.col("b.fetched_at").alias("fetched_at"), F.col("b.copy").alias("copy"))
    return rows.join(keys, [*PAGE_KEY, "fetched_at", "copy"], "left_semi").dropDuplicates(
        [*PAGE_KEY, "fetched_at", "copy", "artist"]
    )


def current_artist_counts(counts: DataFrame) -> DataFrame:
    """``playlist_id, artist, n`` over the current snapshot's pages of a page-count state."""
    heads = counts.groupBy("playlist_id").agg(
        F.max(F.struct("fetched_at", "snapshot_id")).getField("snapshot_id").alias("snapshot_id")
    )
    current = counts.join(heads, ["playlist_id", "snapshot_id"], "left_semi").where(
        F.col("artist").isNotNull()
    )
    return current.groupBy("playlist_id", "artist").agg(F.sum("n").cast("bigint").alias("n"))


def latest_rows(table: DataFrame) -> DataFrame:
    """Each playlist's rows from the latest batch that touched it, without the column ``batch``.

    A batch that was stopped and run again may have stored a row twice; it counts once.
    """
    latest = table.groupBy("playlist_id").agg(F.max("batch").alias("batch"))
    return table.join(latest, ["playlist_id", "batch"], "left_semi").drop("batch").distinct()
