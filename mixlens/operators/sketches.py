"""Distinct counts from sketches that can be stored and merged.

A sketch lists its first members and turns into a fixed table only when it has
many, so a short playlist costs a few bytes. Sketches of parts (days, markets,
playlists) merge into the sketch of the whole without reading the rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**13 cells: a relative standard error of about one percent.
LOG_CELLS = 13


def distinct_sketches(rows: DataFrame, by: Sequence[str], member: str) -> DataFrame:
    """``by..., sketch``: a sketch of the distinct ``member`` values of each group; NULL counts for nothing."""
    return rows.groupBy(*by).agg(F.hll_sketch_agg(member, LOG_CELLS).alias("sketch"))


def distinct_estimates(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """``by..., n``: the estimated distinct members of each group, over all of its ``sketches``."""
    return sketches.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n"))
