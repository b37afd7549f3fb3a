"""Sketch-based jobs checked against exact counts within their stated error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import oracle_sql
from mixlens.operators.sketches import distinct_estimates, distinct_sketches

TABLES = ["sf0.001", "sf0.01", "odd"]


def test_stored_sketches_merge(spark, scratch):
    rows = spark.range(30_000).selectExpr("id % 3 part", "id % 7 day", "cast(id % 9000 as string) artist")
    distinct_sketches(rows, ["part", "day"], "artist").write.parquet(f"{scratch}/sketches")
    stored = spark.read.parquet(f"{scratch}/sketches")
    for by in (["part"], ["day"], []):
        exact = {tuple(r)[:-1]: r.n for r in rows.groupBy(*by).agg(F.count_distinct("artist").alias("n")).collect()}
        got = {tuple(r)[:-1]: r.n for r in distinct_estimates(stored, by).collect()}
        assert set(got) == set(exact) and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
