"""Physical plans: no Python outside name folding, top-k as a group limit, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import data_dir
from mixlens.plans import catalog, documents
from mixlens.schemas import TRACK_CATALOG

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        documents.playlist_summary,
        documents.playlist_churn,
        documents.project_tracks,
        catalog.refresh_top_tracks,
        catalog.top_tracks,
        catalog.collect_track_ids,
    ],
)
def test_no_python_in_the_plan(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_tracks_use_a_group_limit(spark):
    plan = _plan(catalog.collect_track_ids(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_several_tasks_write_a_large_market(spark, scratch):
    rows = spark.range(400).selectExpr(
        "concat('a', id) artist_id", "'SE' market", "concat('t', id) track_id", "1 score", "concat('n', id) track_name", "timestamp'2026-10-01' fetched_at"
    )
    tracks = rows.select(*[F.col(f.name).cast(f.dataType) for f in TRACK_CATALOG.fields])
    # Tiny partitions would otherwise be joined into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = catalog.store_clean_catalog(spark, tracks, f"{scratch}/catalog")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert stored.count() == 400
    assert len(stored.inputFiles()) > 1


def test_ingesting_no_documents_gives_an_empty_table(spark, scratch):
    none = documents._docs(spark, data_dir("sf0.001")).limit(0)
    assert documents.ingest_docs(spark, none, f"{scratch}/items").count() == 0
