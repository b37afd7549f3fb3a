"""Artist counts per playlist and the artists shared by groups of playlists.

Artists are compared by exact name, so namesakes merge and spelling variants
stay apart. A group's size comes from its slots, never from the playlists
found in the data, so an unknown or empty playlist empties the intersection
instead of being silently skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.operators.ordering import number_within


def count_artists(names: DataFrame) -> DataFrame:
    """``(playlist_id, artist, n)``: how often each artist occurs in each playlist.

    NULL names are never counted. Partial aggregation runs before the shuffle,
    so a very frequent artist costs one row per map task, not one per entry.
    """
    return (
        names.where(F.col("artist").isNotNull())
        .groupBy("playlist_id", "artist")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rank_counts(counts: DataFrame) -> DataFrame:
    """Number each playlist's artists from 1 by count ascending, then artist."""
    return number_within(counts, ["playlist_id"], ["n", "artist"], "ordinal")


def group_slots(groups: DataFrame) -> DataFrame:
    """Distinct ``(group_id, slot, playlist_id)`` rows; repeated rows are copies."""
    return groups.select("group_id", "slot", "playlist_id").distinct()


def first_slots(slots: DataFrame, n: int) -> DataFrame:
    """Slots ``0 .. n-1`` of the groups that have all of them."""
    head = slots.where(F.col("slot").between(0, n - 1))
    complete = (
        head.groupBy("group_id")
        .agg(F.countDistinct("slot").alias("k"))
        .where(F.col("k") == n)
        .select("group_id")
    )
    return head.join(complete, "group_id", "left_semi")


def shared_artists(counts: DataFrame, slots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The artists that all playlists of a group share, found once for all groups naming the same playlists.

    Returns ``(group_id, playlists, set)``, the playlists in slot order, and
    ``(set, artist, by)``, ``by`` mapping each playlist to the artist's count.
    Only artists of a set's smallest playlist can be in all of them, so these
    alone are looked up in the others: a very long playlist in many groups is
    never unrolled for each. A playlist without counts leaves its set empty.
    """
    in_order = F.sort_array(F.collect_list(F.struct("slot", "playlist_id")))
    groups = slots.groupBy("group_id").agg(F.transform(in_order, lambda s: s["playlist_id"]).alias("playlists"))
    groups = groups.withColumn("members", F.array_sort(F.array_distinct("playlists")))
    sets = groups.groupBy("members").agg(F.min("group_id").alias("set"))
    smallest = (
        sets.select("set", "members", F.explode("members").alias("playlist_id"))
        .join(playlist_sizes(counts), "playlist_id")
        .groupBy("set", "members")
        .agg(F.min(F.struct("size", "playlist_id"))["playlist_id"].alias("playlist_id"), F.count(F.lit(1)).alias("k"))
        .where(F.col("k") == F.size("members"))
    )
    found = (
        smallest.join(counts, "playlist_id")
        .select("set", "artist", F.size("members").alias("n_members"), F.explode("members").alias("playlist_id"))
        .join(counts, ["playlist_id", "artist"])
        .groupBy("set", "artist", "n_members")
        .agg(F.collect_list(F.struct("playlist_id", "n")).alias("by"))
        .where(F.size("by") == F.col("n_members"))
    )
    return (
        groups.join(sets, "members").select("group_id", "playlists", "set"),
        found.select("set", "artist", F.map_from_entries("by").alias("by")),
    )


def playlist_sizes(counts: DataFrame) -> DataFrame:
    """``(playlist_id, size, n_entries)``: each playlist's distinct artists and its entries."""
    return counts.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("n_entries"))


def intersect_slots(counts: DataFrame, slots: DataFrame) -> DataFrame:
    """Artists counted in every slot of their group: ``(group_id, artist, counts)``.

    ``counts`` lists the artist's count per slot in slot order; a playlist in two
    slots counts in both. A slot whose playlist has no counts removes every artist
    of its group.
    """
    groups, found = shared_artists(counts, slots)
    per_slot = F.transform("playlists", lambda p: F.col("by")[p])
    return groups.join(found, "set").select("group_id", "artist", per_slot.alias("counts"))


def count_shared(counts: DataFrame, slots: DataFrame) -> DataFrame:
    """``(group_id, n_common)``: how many artists all slots share, for groups that share any."""
    groups, found = shared_artists(counts, slots)
    return groups.join(found.groupBy("set").agg(F.count(F.lit(1)).alias("n_common")), "set").select("group_id", "n_common")


def common_in_first(counts: DataFrame, groups: DataFrame, n: int) -> DataFrame:
    """Artists present in all of slots ``0 .. n-1`` of each group having them."""
    return intersect_slots(counts, first_slots(group_slots(groups), n))


def pair_overlap(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Shared and combined distinct artists for every slot pair of every group.

    The slot pairs come from the (small) group table. Every two playlists are
    compared once, by looking up the artists of the smaller one in the larger.
    """
    slots = group_slots(groups)
    a = slots.select("group_id", F.col("slot").alias("slot_a"), F.col("playlist_id").alias("pa"))
    b = slots.select("group_id", F.col("slot").alias("slot_b"), F.col("playlist_id").alias("pb"))
    pairs = a.join(b, "group_id").where(F.col("slot_a") < F.col("slot_b"))
    sizes = playlist_sizes(counts)
    size_of = lambda end: sizes.select(F.col("playlist_id").alias(f"p{end}"), F.col("size").alias(f"size_{end}"))
    two = pairs.select(F.least("pa", "pb").alias("pa"), F.greatest("pa", "pb").alias("pb")).distinct()
    two = two.join(size_of("a"), "pa", "left").join(size_of("b"), "pb", "left")
    a_first = F.col("size_a") <= F.col("size_b")
    shared = (
        two.where(F.col("size_a").isNotNull() & F.col("size_b").isNotNull())
        .select(
            "pa", "pb",
            F.when(a_first, F.col("pa")).otherwise(F.col("pb")).alias("playlist_id"),
            F.when(a_first, F.col("pb")).otherwise(F.col("pa")).alias("larger"),
        )
        .join(counts, "playlist_id")
        .select("pa", "pb", F.col("larger").alias("playlist_id"), "artist")
        .join(counts, ["playlist_id", "artist"])
        .groupBy("pa", "pb")
        .agg(F.count("n").alias("n_common"))
    )
    compared = two.join(shared, ["pa", "pb"], "left").withColumnsRenamed({"pa": "low", "pb": "high"})
    ends = (F.least("pa", "pb") == F.col("low")) & (F.greatest("pa", "pb") == F.col("high"))
    out = pairs.join(compared, ends, "left")
    n_common = F.coalesce("n_common", F.lit(0))
    n_union = F.coalesce("size_a", F.lit(0)) + F.coalesce("size_b", F.lit(0)) - n_common
    return out.select(
        "group_id",
        "slot_a",
        "slot_b",
        n_common.cast("bigint").alias("n_common"),
        n_union.cast("bigint").alias("n_union"),
        F.when(n_union > 0, n_common / n_union).alias("jaccard"),
    )


def dominant(counts: DataFrame) -> DataFrame:
    """Each playlist's most frequent artist (ties: smallest name), its count and share."""
    best = counts.groupBy("playlist_id").agg(
        F.min(F.struct(F.negative("n").alias("neg"), "artist")).alias("top"),
        F.sum("n").alias("total"),
    )
    return best.select(
        "playlist_id",
        F.col("top.artist").alias("artist"),
        F.negative("top.neg").alias("n"),
        (F.negative("top.neg") / F.col("total")).alias("share"),
    )
