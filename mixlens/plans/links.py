"""Share-link jobs: extracting and resolving the ids in pasted links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.functions.links import link_id, link_kind, utc_day
from mixlens.operators.snapshots import playlist_heads
from mixlens.sources import read_table


def parse_links(links: DataFrame) -> DataFrame:
    """Each link with the ``kind`` and ``id`` it names, both NULL when it names none."""
    return links.select("url", "shared_at", link_kind(F.col("url")).alias("kind"), link_id(F.col("url")).alias("id"))


def id_from_url(spark: SparkSession, root: str) -> DataFrame:
    """The playlist or artist id in each shared link, or NULL when the link is not one."""
    return parse_links(read_table(spark, root, "share_links"))


def share_link_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Links per UTC day by the kind of id they carry, with the distinct ids of each kind."""
    parsed = parse_links(read_table(spark, root, "share_links"))
    return parsed.groupBy(
        utc_day(F.col("shared_at")).alias("day"),
        F.coalesce(F.col("kind"), F.lit("other")).alias("kind"),
    ).agg(F.count(F.lit(1)).alias("n_links"), F.countDistinct("id").alias("n_ids"))


def resolve_share_links(spark: SparkSession, root: str) -> DataFrame:
    """The ids named by links, resolved against known playlists and catalog artists."""
    parsed = parse_links(read_table(spark, root, "share_links")).where(F.col("kind").isNotNull())
    per_id = parsed.groupBy("kind", "id").agg(
        F.count(F.lit(1)).alias("n_links"), F.max("shared_at").alias("last_shared")
    )
    playlists = playlist_heads(read_table(spark, root, "playlist_docs")).select(
        F.lit("playlist").alias("kind"), F.col("playlist_id").alias("id"), "name", F.lit(True).alias("hit")
    )
    artists = (
        read_table(spark, root, "track_catalog")
        .select(F.col("artist_id").alias("id"))
        .distinct()
        .select(F.lit("artist").alias("kind"), "id", F.lit(None).cast("string").alias("name"), F.lit(True).alias("hit"))
    )
    known = playlists.unionByName(artists)
    return per_id.join(known, ["kind", "id"], "left").select(
        "kind", "id", "n_links", "last_shared", F.coalesce("hit", F.lit(False)).alias("known"), "name"
    )
