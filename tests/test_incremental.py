"""Batch merges and streams give the table of all rows at once, whatever the batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, oracle_sql, run_duckdb
from mixlens.plans import streams
from mixlens.plans.generation import append_tracks, seed_store
from mixlens.plans.incremental import (
    arrival_batches,
    counts_table,
    merge_count_batch,
    merge_snapshot_batch,
    snapshot_table,
)
from mixlens.sources import read_table
from mixlens.streaming.playlists import start_append_stream, start_snapshot_stream


def _stage(df, folder, slices):
    for part in arrival_batches(df, slices):
        part.coalesce(1).write.mode("append").parquet(folder)


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_snapshot_merge_ignores_order_and_repeats(spark, scratch):
    root = data_dir("odd")
    batches = arrival_batches(read_table(spark, root, "playlist_docs"), 3)
    # Newest batch first, then the oldest twice: late and repeated rows.
    for version, batch in enumerate([batches[2], batches[1], batches[0], batches[0]]):
        merge_snapshot_batch(batch, scratch, version)
    assert_same_rows(snapshot_table(spark, scratch), run_duckdb(root, oracle_sql("playlist_snapshots")))


def test_a_batch_writes_only_the_playlists_it_touches(spark, scratch):
    docs = read_table(spark, data_dir("sf0.001"), "playlist_docs")
    merge_count_batch(docs, scratch, 0)
    one = docs.where(F.col("id").isNotNull()).orderBy("id").limit(1).collect()[0]["id"]
    before = counts_table(spark, scratch).collect()
    # A newer snapshot without any items: all counts of this playlist vanish, the others stay.
    emptied = docs.where(F.col("id") == one).withColumns(
        {
            "snapshot_id": F.lit("newer"),
            "fetched_at": F.col("fetched_at") + F.expr("interval 1 year"),
            "tracks": F.col("tracks").withField("items", F.slice("tracks.items", 1, 0)),
        }
    )
    merge_count_batch(emptied, scratch, 1)
    for kept in ("pages", "table"):
        written = spark.read.parquet(f"{scratch}/{kept}/batch=1").select("playlist_id").distinct().collect()
        assert [r.playlist_id for r in written] == [one]
    assert_same_rows(counts_table(spark, scratch), [r for r in before if r.playlist_id != one])


def test_tables_are_empty_before_the_first_batch(spark, scratch):
    assert counts_table(spark, f"{scratch}/none").count() == snapshot_table(spark, f"{scratch}/none").count() == 0


def test_snapshot_stream_matches_all_rows(spark, scratch):
    root = data_dir("odd")
    source = f"{scratch}/in"
    _stage(read_table(spark, root, "playlist_docs"), source, 3)
    _finish(start_snapshot_stream(spark, source, f"{scratch}/table", f"{scratch}/ck", files_per_batch=1))
    assert_same_rows(
        snapshot_table(spark, f"{scratch}/table"), run_duckdb(root, oracle_sql("playlist_snapshots"))
    )


def test_append_stream_in_one_batch_matches_batch_job(spark, scratch):
    root = data_dir("sf0.001")
    store = seed_store(spark, root, f"{scratch}/store")
    source = f"{scratch}/in"
    _stage(read_table(spark, root, "track_appends"), source, 1)
    _finish(start_append_stream(spark, source, store, f"{scratch}/ck"))
    streamed = spark.read.parquet(f"{store}/stored_tracks").where(F.col("append_id").isNotNull())
    batch = append_tracks(spark, root).where(F.col("status") == "added")
    assert_same_rows(
        streamed.select("append_id", "playlist_id", "pos", "track_id"),
        batch.select("append_id", "playlist_id", "pos", "track_id").collect(),
    )


def test_append_stream_keeps_positions_dense(spark, scratch):
    root = data_dir("sf0.001")
    store = seed_store(spark, root, f"{scratch}/store")
    source = f"{scratch}/in"
    appends = read_table(spark, root, "track_appends")
    _stage(appends, source, 3)
    _finish(start_append_stream(spark, source, store, f"{scratch}/ck", files_per_batch=1))
    tracks = spark.read.parquet(f"{store}/stored_tracks")
    added = tracks.where(F.col("append_id").isNotNull())
    known = read_table(spark, root, "stored_playlists").select("playlist_id")
    assert added.count() == appends.join(known, "playlist_id", "left_semi").count()
    per = tracks.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("pos").alias("d"), F.max("pos").alias("m")
    )
    stored = read_table(spark, root, "stored_tracks").groupBy("playlist_id").agg(
        F.max("pos").alias("m0"), F.count(F.lit(1)).alias("n0")
    )
    appended = added.groupBy("playlist_id").agg(
        F.min("pos").alias("lo"), F.max("pos").alias("hi"), F.count(F.lit(1)).alias("k"),
        F.countDistinct("pos").alias("kd"),
    )
    checked = appended.join(stored, "playlist_id", "left").where(
        (F.col("lo") != F.coalesce(F.col("m0") + 1, F.lit(0)))
        | (F.col("hi") - F.col("lo") + 1 != F.col("k"))
        | (F.col("kd") != F.col("k"))
    )
    assert checked.count() == 0
    assert per.count() > 0
