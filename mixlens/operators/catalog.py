"""Track catalog cleaning and per-artist top tracks.

The catalog lists tracks per artist and market with a popularity score. Keys
``(artist_id, market, track_id)`` may be fetched again with a changed score, and
markets arrive in mixed case; every ranking job reads the cleaned form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The market the generated playlists are filled from, and how many top
# tracks each artist contributes.
DEFAULT_MARKET = "SE"
TOP_K = 10

KEY = ["artist_id", "market", "track_id"]


def normal_market(market: Column) -> Column:
    """Markets compare trimmed and upper-cased."""
    return F.upper(F.trim(market))


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """One row per ``(artist_id, market, track_id)``: its latest fetch.

    The latest ``fetched_at`` wins; ties go to the greater score, NULL lowest
    (struct ordering puts NULL first). ``score``, ``track_name`` and
    ``fetched_at`` come from the winning row.
    """
    latest = catalog.withColumn("market", normal_market(F.col("market"))).groupBy(*KEY).agg(
        F.max(F.struct("fetched_at", "score", "track_name")).alias("w")
    )
    return latest.select(
        *KEY,
        F.col("w.score").alias("score"),
        F.col("w.track_name").alias("track_name"),
        F.col("w.fetched_at").alias("fetched_at"),
    )


def rank_order() -> list[Column]:
    """Top-track order: score descending with NULL last, then track id."""
    return [F.col("score").desc_nulls_last(), F.col("track_id").asc()]


def top_tracks(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each artist and market's first ``k`` tracks, numbered ``track_rank`` from 1.

    ``row_number() <= k`` becomes a partial ``WindowGroupLimit`` before the
    shuffle, so at most ``k`` rows per group and map task cross the network.
    """
    w = Window.partitionBy("artist_id", "market").orderBy(*rank_order())
    ranked = clean.withColumn("track_rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("track_rank") <= k)


def top_in_market(clean: DataFrame, market: str = DEFAULT_MARKET, k: int = TOP_K) -> DataFrame:
    """``top_tracks`` restricted to one market (the filter runs before ranking)."""
    return top_tracks(clean.where(F.col("market") == market), k)


def collect_ids(top: DataFrame) -> DataFrame:
    """Each ``(artist_id, market)``'s ranked track ids as one ordered array."""
    return top.groupBy("artist_id", "market").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("track_rank", "track_id"))),
            lambda x: x["track_id"],
        ).alias("track_ids")
    )
