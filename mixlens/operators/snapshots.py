"""A playlist's current snapshot, its pages and its items.

Playlist documents arrive as pages (up to 100 items, from ``tracks.offset``).
A playlist is fetched again under a newer ``snapshot_id``; pages repeat, and
some arrive late. Every playlist job starts from the same rules:

* the **current snapshot** of a playlist is the ``snapshot_id`` of its latest
  fetched row (ties: the greater ``snapshot_id``);
* within a snapshot, rows with equal offset (NULL read as 0) count once;
* an item's position is ``offset + index``; where two pages claim one position
  the later-fetched page wins (ties: the greater offset). Only jobs that list
  positions apply this last rule.

Each step aggregates or windows on keys as fine as a page or a position, so a
playlist with a tenth of all rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixlens.functions.playlist import primary_artist, reject_reason

# Positions in which pages are looked through for overlaps; a page holds up to 100 items.
BLOCK_POSITIONS = 2_000


def playlist_heads(docs: DataFrame, with_name: bool = True) -> DataFrame:
    """One row per playlist: ``playlist_id, snapshot_id, name, fetched_at`` of its latest row.

    ``with_name=False`` leaves the name out, so the scan never reads it.
    """
    fields = ["fetched_at", "snapshot_id"] + (["name"] if with_name else [])
    latest = docs.groupBy(F.col("id").alias("playlist_id")).agg(F.max(F.struct(*fields)).alias("h"))
    return latest.select(
        "playlist_id",
        F.col("h.snapshot_id").alias("snapshot_id"),
        *([F.col("h.name").alias("name")] if with_name else []),
        F.col("h.fetched_at").alias("fetched_at"),
    )


def page_rows(docs: DataFrame, items: Column | str = "tracks.items") -> DataFrame:
    """Documents as page rows: ``playlist_id, snapshot_id, offset, fetched_at, items``."""
    return docs.select(
        F.col("id").alias("playlist_id"),
        "snapshot_id",
        F.coalesce(F.col("tracks.offset"), F.lit(0)).alias("offset"),
        "fetched_at",
        (F.col(items) if isinstance(items, str) else items).alias("items"),
    )


def pages_of(docs: DataFrame, chosen: DataFrame, items: Column | str = "tracks.items") -> DataFrame:
    """The distinct pages of the ``(playlist_id, snapshot_id)`` pairs in ``chosen``.

    One row per page offset: repeats of a page collapse to the latest fetched
    copy (ties broken by content hash, so the choice is deterministic). ``items``
    is what the pages keep of their items.
    """
    # Repartition on the page key: after a sort-merge semi-join the rows are
    # hashed by snapshot only, and the windows below would accept that and put
    # a large snapshot in one task. Under a broadcast semi-join this is the
    # exchange the window adds anyway.
    rows = page_rows(docs, items).join(
        chosen.select("playlist_id", "snapshot_id"), ["playlist_id", "snapshot_id"], "left_semi"
    ).repartition("playlist_id", "snapshot_id", "offset")
    w = Window.partitionBy("playlist_id", "snapshot_id", "offset").orderBy(
        F.col("fetched_at").desc(), F.xxhash64("items").desc()
    )
    return rows.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r")


def current_pages(docs: DataFrame) -> DataFrame:
    """The distinct pages of every playlist's current snapshot."""
    return pages_of(docs, playlist_heads(docs, with_name=False))


def explode_items(pages: DataFrame) -> DataFrame:
    """One row per item: page columns plus ``idx``, ``pos`` and the ``track`` struct."""
    return pages.select(
        "playlist_id",
        "snapshot_id",
        "offset",
        "fetched_at",
        F.posexplode("items").alias("idx", "item"),
    ).select(
        "playlist_id",
        "snapshot_id",
        "offset",
        "fetched_at",
        (F.col("offset") + F.col("idx")).cast("bigint").alias("pos"),
        F.col("item.track").alias("track"),
    )


def contested_pages(pages: DataFrame) -> DataFrame:
    """``playlist_id, snapshot_id, offset`` of the pages that share a position with another page.

    Pages meet in blocks of positions, so a playlist with many pages is spread
    over many tasks, and only their bounds are moved.
    """
    page = ["playlist_id", "snapshot_id"]
    end = F.col("offset") + F.size("items")
    block = lambda position: F.floor(position / BLOCK_POSITIONS)
    spans = pages.where(F.size("items") > 0).select(
        *page, "offset", end.alias("end"), F.explode(F.sequence(block(F.col("offset")), block(end - 1))).alias("block")
    )
    others = Window.partitionBy(*page, "block").orderBy("offset")
    before = F.max("end").over(others.rowsBetween(Window.unboundedPreceding, -1))
    after = F.lead("offset").over(others)
    return (
        spans.withColumns({"before": before, "after": after})
        .where((F.col("before") > F.col("offset")) | (F.col("after") < F.col("end")))
        .select(*page, "offset")
        .distinct()
    )


def items_by_position(pages: DataFrame) -> DataFrame:
    """The items of ``pages``, one per position: the later-fetched page's (ties: greater offset).

    Only items of pages that overlap another are compared; all others stay where they are.
    """
    key = ["playlist_id", "snapshot_id", "offset"]
    marked = pages.join(contested_pages(pages).withColumn("contested", F.lit(True)), key, "left")
    w = Window.partitionBy("playlist_id", "snapshot_id", "pos").orderBy(
        F.col("fetched_at").desc(), F.col("offset").desc()
    )
    compared = explode_items(marked.where(F.col("contested"))).withColumn("__r", F.row_number().over(w))
    return explode_items(marked.where(F.col("contested").isNull())).unionByName(compared.where("__r = 1").drop("__r"))


def with_entry_fields(items: DataFrame) -> DataFrame:
    """Flatten the track: ids, names, type, primary artist and the reject reason.

    ``artist``/``artist_id`` are the first credited artist's, NULL when the item
    is rejected. Guests are never listed.
    """
    track = F.col("track")
    first = primary_artist(track.getField("artists"))
    reason = reject_reason(track)
    return items.select(
        "playlist_id",
        "snapshot_id",
        "pos",
        track.getField("id").alias("track_id"),
        track.getField("name").alias("track_name"),
        track.getField("type").alias("track_type"),
        F.when(reason.isNull(), first.getField("name")).alias("artist"),
        F.when(reason.isNull(), first.getField("id")).alias("artist_id"),
        reason.alias("reason"),
        "track",
    )


def current_items(docs: DataFrame, by_position: bool = False) -> DataFrame:
    """Every item of every current snapshot with its entry fields.

    ``by_position=True`` also applies the one-item-per-position rule.
    """
    pages = current_pages(docs)
    return with_entry_fields(items_by_position(pages) if by_position else explode_items(pages))


def usable_entries(docs: DataFrame, by_position: bool = False) -> DataFrame:
    """Items of current snapshots that can be counted (no reject reason)."""
    return current_items(docs, by_position).where(F.col("reason").isNull())


def _usable_artist(item: Column) -> Column:
    """The name of the item's primary artist, NULL if the item is rejected."""
    return F.when(reject_reason(item["track"]).isNull(), primary_artist(item["track"]["artists"])["name"])


def tracks_cut_to(*fields: str) -> Column:
    """A page's items with only these fields of their tracks."""
    cut = lambda track: F.when(track.isNotNull(), F.struct(*[track[f].alias(f) for f in fields]))
    return F.transform("tracks.items", lambda item: F.struct(cut(item["track"]).alias("track")))


def current_artist_positions(docs: DataFrame) -> DataFrame:
    """``playlist_id, pos, artist``: the usable entries of the current snapshots, one per position."""
    names = F.transform("tracks.items", lambda item: F.struct(_usable_artist(item).alias("track")))
    items = items_by_position(pages_of(docs, playlist_heads(docs, with_name=False), names))
    return items.select("playlist_id", "pos", F.col("track").alias("artist")).where(F.col("artist").isNotNull())


def current_artists(docs: DataFrame) -> DataFrame:
    """``playlist_id, artist``: the artist of every usable entry of the current snapshots.

    The same rows as ``usable_entries``, but pages are cut to their artists' names
    before they are shuffled.
    """
    names = F.filter(F.transform("tracks.items", _usable_artist), lambda n: n.isNotNull())
    pages = pages_of(docs, playlist_heads(docs, with_name=False), names)
    return pages.select("playlist_id", F.explode("items").alias("artist"))
