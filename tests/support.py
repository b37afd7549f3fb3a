"""Shared helpers: table folders, DuckDB oracles and row comparison.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; each holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "mixlens" / "plans" / "sql"


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def oracle_sql(name: str) -> str:
    """The SQL file ``name``, given the current items of every playlist as ``current_items``."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    if "current_items" not in body:
        return body
    items = (SQL_DIR / "current_entries.sql").read_text()
    return f"WITH current_items AS (\n{items}\n)\nSELECT * FROM (\n{body}\n)"


def run_duckdb(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')"
            )
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, expected: list[tuple]) -> None:
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    found, wanted = set(got), set(want)
    missing = [r for r in want if r not in found][:5]
    extra = [r for r in got if r not in wanted][:5]
    assert got == want, f"missing {missing}, unexpected {extra}"


def metrics_of(df, name):
    """Runs ``df``; gives its rows and this metric of every step it ran, broadcasts left out."""
    rows, found = df.collect(), []

    def walk(node):
        values, kind = node.metrics(), node.getClass().getSimpleName()
        if values.contains(name) and kind != "BroadcastExchangeExec":
            found.append(values.apply(name).value())
        if kind == "AdaptiveSparkPlanExec":
            walk(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            walk(node.plan())
        elif kind != "ReusedExchangeExec":
            for i in range(node.children().size()):
                walk(node.children().apply(i))

    walk(df._jdf.queryExecution().executedPlan())
    return rows, found
