"""Column expressions over text: exported lines, descriptions and names."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The byte order mark an exported file may start with.
BOM = "\ufeff"


def clean_artist_line(line: Column, line_no: Column) -> Column:
    """The artist a line of an exported file names.

    One trailing carriage return is removed and, on line 1, one leading byte
    order mark. Nothing else changes: an empty line is the artist ``''``.
    """
    no_cr = F.when(line.endswith("\r"), F.substring(line, 1, F.length(line) - 1)).otherwise(line)
    first = (line_no == F.lit(1)) & no_cr.startswith(BOM)
    return F.when(first, F.substring(no_cr, 2, F.length(no_cr))).otherwise(no_cr)


def split_on_line_feeds(text: Column) -> Column:
    """The pieces of ``text`` between line feeds; empty pieces, trailing ones too, stay."""
    return F.split(text, "\n", -1)


def _renamed(name: Column, change: Callable[[str], str]) -> Column:
    """``name`` after ``change`` and in Unicode NFC.

    Spark has no Unicode normalization built in, so this is an Arrow-batched
    Python helper; callers apply it to distinct names only. The function is
    built here rather than at module level so that it travels to the workers
    by value and needs no copy of this package there.
    """

    @F.pandas_udf(StringType())
    def renamed(names: pd.Series) -> pd.Series:
        from unicodedata import normalize

        out = [None if v is None else change(normalize("NFC", v)) for v in names]
        return pd.Series(out, index=names.index, dtype=object)

    return renamed(name)


def fold_name(name: Column) -> Column:
    """Unicode NFC, then surrounding white space removed, then Unicode lower case."""
    return _renamed(name, lambda v: v.strip().lower())


def composed(name: Column) -> Column:
    """``name`` in Unicode NFC, otherwise unchanged."""
    return _renamed(name, lambda v: v)
