"""Artist credit graphs: pairs credited together and their connected clusters.

Edges come from tracks: every two distinct artist ids credited on one track are
linked. A track's credit list is short, so its pairs are expanded with array
functions inside one row; tracks are made distinct first, so a track held by
many playlists adds its pairs once.

Clusters are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a grouped minimum and a join, no step gathers a cluster in one
task, and the number of rounds grows with the logarithm of the graph size
rather than with its diameter. Each round's edges are checkpointed to the
shared checkpoint folder so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlens.session import shared_dir


def credited_ids(track: Column) -> Column:
    """The distinct non-NULL artist ids credited on a track, in binary order."""
    ids = F.transform(track.getField("artists"), lambda a: a.getField("id"))
    return F.array_sort(F.array_distinct(F.filter(ids, lambda i: i.isNotNull())))


def track_credits(items: DataFrame) -> DataFrame:
    """``track_id, ids``: each distinct credit list of the items' tracks (NULL ids skipped)."""
    track = F.col("track")
    return (
        items.where(track.isNotNull() & (track.getField("type") == F.lit("track")))
        .select(track.getField("id").alias("track_id"), credited_ids(track).alias("ids"))
        .distinct()
    )


def credit_pairs(credits: DataFrame) -> DataFrame:
    """``artist_a, artist_b, track_id`` for every two ids credited together, a < b."""
    ids = F.col("ids")
    pairs = F.flatten(
        F.transform(
            ids,
            lambda a, i: F.transform(
                F.slice(ids, i + 2, F.greatest(F.size(ids) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("artist_a"), b.alias("artist_b")),
            ),
        )
    )
    return credits.where(F.size(ids) >= 2).select("track_id", F.explode(pairs).alias("p")).select(
        "p.artist_a", "p.artist_b", "track_id"
    )


def credit_links(credits: DataFrame) -> DataFrame:
    """``u, v``: each credit list's first id linked to its other ids, enough to connect them all."""
    ids = F.col("ids")
    others = F.slice(ids, 2, F.greatest(F.size(ids) - 1, F.lit(0)))
    return credits.where(F.size(ids) >= 2).select(ids[0].alias("u"), F.explode(others).alias("v"))


def pair_track_counts(credits: DataFrame) -> DataFrame:
    """Distinct tracks per pair of artists credited together (NULL track ids not counted)."""
    pairs = credit_pairs(credits.where(F.col("track_id").isNotNull())).distinct()
    return pairs.groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).cast("bigint").alias("n_tracks"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour greater than a node to the least of the node's neighbourhood."""
    adj = _both_ways(edges)
    least = adj.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (
        adj.where(F.col("v") > F.col("u"))
        .join(least, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its lesser neighbours to the least of them."""
    down = _both_ways(edges).where(F.col("v") < F.col("u"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").select(F.col("v").alias("u"), "m").where(F.col("u") != F.col("m"))
    return (
        moved.select("u", F.col("m").alias("v"))
        .unionByName(least.select("u", F.col("m").alias("v")))
        .distinct()
    )


def _signature(edges: DataFrame) -> tuple:
    """The number of edges and a sum of their hashes: equal for equal edge sets."""
    hashed = F.xxhash64("u", "v").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the least node connected to each node, itself included.

    ``nodes`` has a column ``node``; ``edges`` has ``u`` and ``v``. Rounds run
    until neither the large-star nor the small-star step changes the edge set.
    """
    shared_dir(nodes.sparkSession)
    current = edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct().checkpoint()
    before = _signature(current)
    while True:
        larger = _large_star(current).checkpoint()
        between = _signature(larger)
        current = _small_star(larger).checkpoint()
        after = _signature(current)
        if before == between == after:
            break
        before = after
    label = current.groupBy("u").agg(F.min("v").alias("m"))
    return nodes.join(label, nodes["node"] == label["u"], "left").select(
        "node", F.least(F.col("node"), F.coalesce("m", F.col("node"))).alias("component")
    )
