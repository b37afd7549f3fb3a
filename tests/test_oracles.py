"""Jobs compared with DuckDB SQL stating the same result, on the small and odd tables."""

from __future__ import annotations

import pytest

from support import assert_same_rows, data_dir, oracle_sql, run_duckdb
from mixlens.plans import (
    catalog,
    stored,
)


# Jobs that store a result already stated by another job's SQL.
STORED = {
    "refresh_top_tracks": (catalog.refresh_top_tracks, "top_tracks"),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_matches_sql(spark, name, tables):
    root = data_dir(tables)
    job, sql = STORED[name]
    assert_same_rows(job(spark, root), run_duckdb(root, oracle_sql(sql)))
