"""Parquet table sinks used by the jobs that store results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path`` in one write job."""
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path`` with ``df`` in one write job."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
