"""Playlist document sources: Parquet tables or JSON-lines exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixlens.schemas import PLAYLIST_ARTISTS, PLAYLIST_DOCS
from mixlens.sources.tables import read_parquet, read_table, table_path


def read_playlist_docs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read playlist documents with the declared nested schema.

    ``fmt="json"`` reads one JSON document per line in FAILFAST mode: a truncated
    or malformed line fails the job instead of becoming a row of NULLs. A path
    that does not exist fails in both formats.
    """
    if fmt == "parquet":
        return read_parquet(spark, path, PLAYLIST_DOCS)
    if fmt == "json":
        return (
            spark.read.schema(PLAYLIST_DOCS)
            .option("mode", "FAILFAST")
            .option("multiLine", "false")
            .json(path)
        )
    raise ValueError(f"unknown document format {fmt!r}")


def read_playlist_artists(spark: SparkSession, root: str) -> DataFrame:
    """Playlist documents under ``root`` without track ids, track names, artist ids and playlist names."""
    read_table(spark, root, "playlist_docs")  # checks the stored columns
    return spark.read.schema(PLAYLIST_ARTISTS).parquet(table_path(root, "playlist_docs"))
