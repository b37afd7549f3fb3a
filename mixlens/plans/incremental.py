"""Incremental jobs: merging batches of playlist pages into kept tables.

A table kept by these jobs lives in one folder with two Parquet tables under it,
both with a partition for every batch:

* ``pages`` - what the batch says about its pages, one compact row per page (or
  per page and artist);
* ``table`` - the published rows of the playlists the batch touches, worked out
  from all their pages so far. A playlist's rows in its latest batch are current.

A batch therefore writes as much as it touches, however large the table is, and
nothing is ever rewritten. A stream uses its micro-batch id as the batch number; a
replayed micro-batch adds the same rows again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mixlens.operators import incremental as inc
from mixlens.session import new_run_dir
from mixlens.sinks.tables import append_rows
from mixlens.sources import read_table

# How many arrival-ordered batches the replay of a stored export uses.
REPLAY_BATCHES = 4


def _batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of every batch at ``path`` with their number in ``batch``; none before the first batch."""
    schema = StructType([*schema.fields, StructField("batch", LongType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _merge(
    summary: DataFrame,
    table: str,
    batch: int,
    combine: Callable[[DataFrame], DataFrame],
    publish: Callable[[DataFrame], DataFrame],
) -> None:
    """Add a batch's ``summary`` to the pages at ``table`` and publish the playlists it touches."""
    append_rows(summary, f"{table}/pages/batch={batch}")
    pages = _batches(summary.sparkSession, f"{table}/pages", summary.schema).where(F.col("batch") <= batch)
    touched = pages.where((F.col("batch") == batch) & F.col("playlist_id").isNotNull()).select("playlist_id").distinct()
    known = combine(pages.drop("batch").join(touched, "playlist_id", "left_semi"))
    # A playlist left without rows still gets one, which hides those of earlier batches.
    append_rows(touched.join(publish(known), "playlist_id", "left"), f"{table}/table/batch={batch}")


def merge_snapshot_batch(docs: DataFrame, table: str, batch: int) -> None:
    """Merge a batch of document rows into the per-playlist snapshot table at ``table``."""
    _merge(inc.page_state(docs), table, batch, inc.combine_pages, inc.snapshot_rows)


def merge_count_batch(docs: DataFrame, table: str, batch: int) -> None:
    """Merge a batch of document rows into the per-playlist artist counts at ``table``."""
    _merge(inc.page_counts(docs), table, batch, inc.combine_counts, inc.current_artist_counts)


def snapshot_table(spark: SparkSession, table: str) -> DataFrame:
    """The current snapshot of every playlist at ``table``."""
    return inc.latest_rows(_batches(spark, f"{table}/table", inc.SNAPSHOT_TABLE))


def counts_table(spark: SparkSession, table: str) -> DataFrame:
    """The current artist counts of every playlist at ``table``."""
    return inc.latest_rows(_batches(spark, f"{table}/table", inc.COUNTS_TABLE)).where(F.col("artist").isNotNull())


def arrival_batches(docs: DataFrame, n: int) -> list[DataFrame]:
    """Split stored rows into ``n`` batches in file order, the order they arrived in.

    Each file is cut into ``n`` slices by row index, so the batches follow the
    order rows were written without moving any row through one task.
    """
    indexed = docs.withColumn("__row", F.col("_metadata.row_index"))
    last = indexed.agg(F.max("__row")).first()[0]
    size = (last or 0) + 1
    cut = F.floor(F.col("__row") * F.lit(n) / F.lit(size))
    return [indexed.where(cut == k).drop("__row") for k in range(n)]


def upsert_playlist_snapshots(spark: SparkSession, root: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay the stored documents in arrival order, merging batch by batch.

    The result equals the snapshot table of all rows at once, whatever the
    batches: later or repeated pages never roll a playlist back.
    """
    table = new_run_dir(spark, "snapshots")
    docs = read_table(spark, root, "playlist_docs")
    for number, batch in enumerate(arrival_batches(docs, batches)):
        merge_snapshot_batch(batch, table, number)
    return snapshot_table(spark, table)
