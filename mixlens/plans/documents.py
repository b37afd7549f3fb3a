"""Document jobs: reading playlist pages, their items, snapshots and repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.operators import snapshots as snap
from mixlens.operators.ordering import number_within
from mixlens.session import new_run_dir
from mixlens.sources import read_playlist_docs, read_table


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "playlist_docs")


def summarize_pages(docs: DataFrame) -> DataFrame:
    """One row per document row: playlist, snapshot, time, offset, size and track ids."""
    items = F.col("tracks.items")
    return docs.select(
        "id",
        "snapshot_id",
        "fetched_at",
        F.coalesce(F.col("tracks.offset"), F.lit(0)).alias("offset"),
        F.coalesce(F.array_size(items), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce(F.transform(items, lambda it: it["track"]["id"]), F.array().cast("array<string>")).alias(
            "track_ids"
        ),
    )


def scan_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Every document row summarised: playlist, snapshot, offset, time and track ids in order."""
    return summarize_pages(_docs(spark, root))


def scan_playlist_files(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """``scan_playlists`` over exported document files (JSON lines by default)."""
    return summarize_pages(read_playlist_docs(spark, path, fmt))


def select_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Document rows of the playlists some comparison group names, each row once."""
    named = read_table(spark, root, "compare_groups").select(F.col("playlist_id").alias("id"))
    rows = _docs(spark, root).join(named, "id", "left_semi")
    return summarize_pages(rows).select("id", "snapshot_id", "fetched_at", "offset", "n_items")


def unnest_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of every document row, with its absolute position."""
    items = snap.explode_items(snap.page_rows(_docs(spark, root)))
    return items.select(
        "playlist_id", "snapshot_id", "fetched_at", "pos", F.col("track.id").alias("track_id")
    )


def project_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Usable entries of current snapshots: position, track name, primary artist, type."""
    usable = snap.usable_entries(_docs(spark, root), by_position=True)
    return usable.select("playlist_id", "pos", "track_name", "artist", "track_type")


def quarantined(docs: DataFrame) -> DataFrame:
    """Unusable items of current snapshots with their reason."""
    items = snap.current_items(docs, by_position=True).where(F.col("reason").isNotNull())
    return items.select("playlist_id", "pos", "track_id", "reason")


def quarantine_items(spark: SparkSession, root: str) -> DataFrame:
    """Unusable items of every current snapshot, with why each is rejected, as stored."""
    out = new_run_dir(spark, "quarantine") + "/quarantine"
    quarantined(_docs(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


INGEST_COLUMNS = [
    "playlist_id", "snapshot_id", "pos", "track_id", "track_name",
    "track_type", "artist", "artist_id", "reason",
]


def ingest_docs(spark: SparkSession, docs: DataFrame, out: str) -> DataFrame:
    """Store current-snapshot items: usable ones under ``kind=entries``, rejects under ``kind=quarantine``.

    One write job produces both tables (as two partitions of ``out``), so they
    always come from the same read of the documents.
    """
    items = snap.current_items(docs, by_position=True).select(*INGEST_COLUMNS)
    kind = F.when(F.col("reason").isNull(), F.lit("entries")).otherwise(F.lit("quarantine"))
    items.withColumn("kind", kind).write.partitionBy("kind").parquet(out)
    return spark.read.schema(items.schema).parquet(out).select(*INGEST_COLUMNS)


def ingest_playlist_docs(spark: SparkSession, root: str) -> DataFrame:
    """Turn raw documents into the table of every current item, with reject reasons."""
    out = new_run_dir(spark, "ingest") + "/items"
    return ingest_docs(spark, _docs(spark, root), out)


def playlist_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each playlist's current snapshot: size, usable and rejected items, artists, tracks."""
    docs = _docs(spark, root)
    heads = snap.playlist_heads(docs)
    items = snap.with_entry_fields(snap.explode_items(snap.pages_of(docs, heads)))
    usable = F.col("reason").isNull()
    per = items.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(usable).alias("n_usable"),
        F.countDistinct(F.when(usable, F.col("artist"))).alias("n_artists"),
        F.countDistinct(F.when(usable, F.col("track_id"))).alias("n_tracks"),
    )
    out = heads.join(per, "playlist_id", "left")
    z = F.lit(0)
    return out.select(
        "playlist_id",
        "snapshot_id",
        "name",
        F.coalesce("n_items", z).cast("bigint").alias("n_items"),
        F.coalesce("n_usable", z).cast("bigint").alias("n_usable"),
        (F.coalesce("n_items", z) - F.coalesce("n_usable", z)).cast("bigint").alias("n_rejected"),
        F.coalesce("n_artists", z).cast("bigint").alias("n_artists"),
        F.coalesce("n_tracks", z).cast("bigint").alias("n_tracks"),
    )


def _track_items(docs: DataFrame) -> DataFrame:
    """Current items that are tracks: track not NULL and type exactly ``'track'``."""
    items = snap.current_items(docs)
    return items.where(F.col("track").isNotNull() & (F.col("track_type") == "track"))


def credited_artist_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist, every credited artist (guests too) beside its primary-only count."""
    items = _track_items(_docs(spark, root))
    names = items.select(
        "playlist_id",
        F.get(F.col("track.artists"), 0).getField("name").alias("first"),
        F.explode(
            F.array_distinct(
                F.filter(F.transform("track.artists", lambda a: a["name"]), lambda n: n.isNotNull())
            )
        ).alias("artist"),
    )
    return names.groupBy("playlist_id", "artist").agg(
        F.count_if(F.col("artist") == F.col("first")).alias("n_primary"),
        F.count(F.lit(1)).alias("n_credited"),
    )


def track_reach(spark: SparkSession, root: str) -> DataFrame:
    """For every track: current playlists holding it and its number of items."""
    items = _track_items(_docs(spark, root)).where(F.col("track_id").isNotNull())
    return items.groupBy("track_id").agg(
        F.countDistinct("playlist_id").alias("n_playlists"), F.count(F.lit(1)).alias("n_entries")
    )


def repeated_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks held more than once by the same playlist, with their positions."""
    docs = _docs(spark, root)
    pages = snap.pages_of(docs, snap.playlist_heads(docs, with_name=False), snap.tracks_cut_to("id", "type"))
    tracks = snap.items_by_position(pages).where((F.col("track.type") == "track") & F.col("track.id").isNotNull())
    per = tracks.groupBy("playlist_id", F.col("track.id").alias("track_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("pos")).alias("positions")
    )
    return per.where(F.col("n") >= 2)


def _content(page: str) -> Column:
    """A digest of all of a ``page``'s items, so that grouping by it does not move the items themselves."""
    return F.md5(F.to_json(page, {"ignoreNullFields": "false"}))


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist: snapshots, rows, exact repeats, fetch span and current snapshot."""
    docs = _docs(spark, root)
    distinct_rows = (
        docs.groupBy("id", "snapshot_id", "name", "fetched_at", _content("tracks"))
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    per = docs.groupBy("id").agg(
        F.countDistinct("snapshot_id").alias("n_snapshots"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.max(F.struct("fetched_at", "snapshot_id")).getField("snapshot_id").alias("current_snapshot"),
    )
    return per.join(distinct_rows, "id").select(
        F.col("id").alias("playlist_id"),
        "n_snapshots",
        "n_rows",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
        "first_fetched",
        "last_fetched",
        "current_snapshot",
    )


def repeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sets of exactly equal document rows, nested items included, with their size."""
    docs = _docs(spark, root)
    offset = F.col("tracks.offset").alias("offset")
    sets = docs.groupBy("id", "snapshot_id", "name", offset, "fetched_at", _content("tracks")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return sets.where(F.col("copies") >= 2).select("id", "snapshot_id", "offset", "fetched_at", "copies")


def latest_two_snapshots(docs: DataFrame) -> DataFrame:
    """Per playlist, its newest and next-newest snapshot by latest fetch time.

    Two aggregations instead of a window, so no playlist's snapshots are
    gathered in one task.
    """
    snaps = docs.groupBy(F.col("id").alias("playlist_id"), "snapshot_id").agg(
        F.max("fetched_at").alias("t")
    )
    newest = snaps.groupBy("playlist_id").agg(F.max(F.struct("t", "snapshot_id")).alias("m")).select(
        "playlist_id", F.col("m.snapshot_id").alias("new_snapshot")
    )
    older = snaps.join(newest, "playlist_id").where(F.col("snapshot_id") != F.col("new_snapshot"))
    second = older.groupBy("playlist_id", "new_snapshot").agg(
        F.max(F.struct("t", "snapshot_id")).alias("m")
    )
    return second.select("playlist_id", "new_snapshot", F.col("m.snapshot_id").alias("old_snapshot"))


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Positions whose track differs between each playlist's two latest snapshots."""
    docs = _docs(spark, root)
    two = latest_two_snapshots(docs)
    chosen = two.select("playlist_id", F.col("new_snapshot").alias("snapshot_id")).unionByName(
        two.select("playlist_id", F.col("old_snapshot").alias("snapshot_id"))
    )
    items = snap.items_by_position(snap.pages_of(docs, chosen, snap.tracks_cut_to("id")))
    tagged = items.join(two, "playlist_id").select(
        "playlist_id",
        "pos",
        F.col("track.id").alias("track_id"),
        (F.col("snapshot_id") == F.col("new_snapshot")).alias("is_new"),
    )
    new = tagged.where("is_new").select("playlist_id", "pos", F.col("track_id").alias("new_track_id"))
    old = tagged.where("not is_new").select("playlist_id", "pos", F.col("track_id").alias("old_track_id"))
    both = old.join(new, ["playlist_id", "pos"], "full_outer")
    return both.where(~F.col("old_track_id").eqNullSafe(F.col("new_track_id"))).select(
        "playlist_id", "pos", "old_track_id", "new_track_id"
    )


def snapshot_sequence(docs: DataFrame) -> DataFrame:
    """``(playlist_id, snapshot_id, t, seq)``: each playlist's snapshots numbered from 1.

    Snapshots are ordered by their latest fetch ``t``, ties by snapshot id, the
    same order that picks the current snapshot. The numbering is range
    partitioned, so a playlist with many snapshots spans many tasks.
    """
    snaps = docs.groupBy(F.col("id").alias("playlist_id"), "snapshot_id").agg(
        F.max("fetched_at").alias("t")
    )
    return number_within(snaps, ["playlist_id"], ["t", "snapshot_id"], "seq")


def playlist_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist and pair of consecutive snapshots: tracks added, removed, moved and kept."""
    return snapshot_churn(_docs(spark, root))


def snapshot_churn(docs: DataFrame) -> DataFrame:
    """Tracks added, removed, moved and kept between consecutive snapshots of each playlist.

    Each snapshot's items are resolved with the usual page and position rules.
    A track is its id (items without one are skipped) at its first position in
    the snapshot. Added tracks are only in the newer snapshot, removed ones
    only in the older; a kept track is in both at the same first position and
    a moved one at different positions. The two snapshots meet in one join on
    ``(playlist, pair, track)``, so no playlist's history is gathered in one task.
    """
    seq = snapshot_sequence(docs).select("playlist_id", "snapshot_id", "seq")
    items = snap.items_by_position(snap.pages_of(docs, seq, snap.tracks_cut_to("id")))
    firsts = (
        items.where(F.col("track.id").isNotNull())
        .groupBy("playlist_id", "snapshot_id", F.col("track.id").alias("track_id"))
        .agg(F.min("pos").alias("pos"))
        .join(seq, ["playlist_id", "snapshot_id"])
    )
    new = firsts.select("playlist_id", "seq", "track_id", F.col("pos").alias("new_pos"))
    old = firsts.select(
        "playlist_id", (F.col("seq") + 1).alias("seq"), "track_id", F.col("pos").alias("old_pos")
    )
    in_both = F.col("old_pos").isNotNull() & F.col("new_pos").isNotNull()
    counts = (
        old.join(new, ["playlist_id", "seq", "track_id"], "full_outer")
        .groupBy("playlist_id", "seq")
        .agg(
            F.count_if(F.col("old_pos").isNull()).alias("n_added"),
            F.count_if(F.col("new_pos").isNull()).alias("n_removed"),
            F.count_if(in_both & (F.col("old_pos") != F.col("new_pos"))).alias("n_moved"),
            F.count_if(in_both & (F.col("old_pos") == F.col("new_pos"))).alias("n_kept"),
        )
    )
    pairs = seq.select("playlist_id", "seq", F.col("snapshot_id").alias("new_snapshot")).join(
        seq.select(
            "playlist_id", (F.col("seq") + 1).alias("seq"), F.col("snapshot_id").alias("old_snapshot")
        ),
        ["playlist_id", "seq"],
    )
    zero = F.lit(0).cast("bigint")
    return pairs.join(counts, ["playlist_id", "seq"], "left").select(
        "playlist_id",
        "old_snapshot",
        "new_snapshot",
        F.col("seq").alias("new_seq"),
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ["n_added", "n_removed", "n_moved", "n_kept"]],
    )


def incomplete_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Playlists whose current pages do not cover positions from 0 without gaps or overlaps.

    Pages are walked in offset order, the expected offset growing by each page's
    size. The first page that breaks the walk is the first page (by offset)
    that neither starts at 0 nor starts exactly where another page ends, and the
    expected offset there is the items of all pages before it. Both facts are
    joins and sums, so a playlist with many pages is never sorted in one task.
    """
    pages = snap.current_pages(_docs(spark, root)).select(
        "playlist_id",
        "snapshot_id",
        "offset",
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n"),
    )
    ends = pages.where(F.col("n") > 0).select(
        "playlist_id", (F.col("offset") + F.col("n")).alias("offset")
    )
    unlinked = pages.where(F.col("offset") != 0).join(ends, ["playlist_id", "offset"], "left_anti")
    first_break = unlinked.groupBy("playlist_id").agg(F.min("offset").alias("break_at"))
    before = (
        pages.join(first_break, "playlist_id")
        .where(F.col("offset") < F.col("break_at"))
        .groupBy("playlist_id")
        .agg(F.sum("n").alias("gap_at"))
    )
    totals = pages.groupBy("playlist_id", "snapshot_id").agg(
        F.count(F.lit(1)).alias("n_pages"), F.sum("n").alias("n_items")
    )
    return (
        totals.join(first_break.select("playlist_id"), "playlist_id", "left_semi")
        .join(before, "playlist_id", "left")
        .select(
            "playlist_id",
            "snapshot_id",
            "n_pages",
            F.col("n_items").cast("bigint").alias("n_items"),
            F.coalesce(F.col("gap_at"), F.lit(0)).cast("bigint").alias("gap_at"),
        )
    )
