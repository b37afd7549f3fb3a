"""Finding the names that a text with lost characters may stand for.

Old exports wrote ``?`` for every character beyond ASCII. What could not be lost
is the outline of a name: its ASCII characters at their places. A damaged text
and the name it stands for have the same outline, so both are joined on it, and
only names with an equal outline are compared character by character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOST = "?"


def outline(name: Column) -> Column:
    """``name`` with ``?`` for every character beyond ASCII."""
    return F.regexp_replace(name, r"[^\x00-\x7F]", LOST)


def possible_names(texts: DataFrame, text: str, names: DataFrame, name: str) -> DataFrame:
    """``text, matches``: the names each distinct damaged text may stand for, in binary order.

    Both sides are expected in the same Unicode form. A ``?`` matches itself and
    any one character beyond ASCII; everything else matches only itself. A text
    that no name fits has no row.
    """
    damaged = texts.select(F.col(text).alias("text")).distinct()
    known = names.select(F.col(name).alias("name")).where(F.col("name").isNotNull()).distinct()
    same = F.zip_with(F.split("text", ""), F.split("name", ""), lambda own, its: (own == LOST) | (own == its))
    found = (
        damaged.withColumn("outline", outline(F.col("text")))
        .join(known.withColumn("outline", outline(F.col("name"))), "outline")
        .where(F.forall(same, lambda fits: fits))
    )
    return found.groupBy(F.col("text").alias(text)).agg(F.array_sort(F.collect_list("name")).alias("matches"))
