"""Corpus tables and helpers that several of the text operators share."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from mixlens.session import new_run_dir, share_package
from mixlens.sources.tables import read_parquet, table_path


def _fields(**types) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in types.items()])


S, L, I = StringType(), LongType(), IntegerType()

TABLES = {
    "documents": _fields(doc_id=L, text=S, lang=S, source=S, n_chars=L),
    "pages": _fields(page_id=L, url=S, html=S),
    "benchmark": _fields(item_id=L, text=S),
    "labels": _fields(doc_id=L, quality=I, toxic=I),
    "conversations": _fields(conv_id=L, turn=L, role=S, text=S),
}

# The characters that separate words: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"
BLANKS_PATTERN = r"[\x20\x09-\x0D]+"
BLANK_BYTE = re.compile(rb"[\x20\x09-\x0D]")


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read corpus table ``name`` stored as ``<root>/<name>.parquet``."""
    return read_parquet(spark, table_path(root, name), TABLES[name])


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage: rows that several later steps read are computed once, and
    a lost executor costs a reread, not a recomputation.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_tasks(
    df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``run`` over the Arrow batches of each partition, on executors that can import this package."""
    share_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of ``text`` (runs of non-blanks) in order; none for a NULL or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, BLANKS_PATTERN, -1)
    )


def pieces(batches: Iterator[pa.RecordBatch], text: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose ``text`` is about ``most`` bytes at the most.

    Keeps the memory of a task bounded when a batch holds very long texts; a
    single longer text is a slice of its own.
    """
    for batch in batches:
        size, start = 0, 0
        lengths = pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(False)
        for row, length in enumerate(lengths):
            if size + length > most and row > start:
                yield batch.slice(start, row - start)
                size, start = 0, row
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)


def words_in_parts(text: bytes, part: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``text``, about ``part`` bytes at a time, so that a very long text takes little memory."""
    start = 0
    while start < len(text):
        blank = BLANK_BYTE.search(text, start + part)
        end = blank.start() if blank else len(text)
        yield text[start:end].split()
        start = end


def word_runs(text: bytes, size: int, part: int = 1 << 20) -> Iterator[bytes]:
    """Every run of ``size`` words of ``text``, in lower case (A-Z only) and joined by blanks.

    A text with fewer words is one run, one without words has none.
    """
    words: list[bytes] = []
    short = True
    for more in words_in_parts(text.lower(), part):
        words += more
        if len(words) >= size:
            short = False
            yield from map(b" ".join, zip(*(words[i:] for i in range(size))))
            words = words[len(words) - size + 1 :]
    if short and words:
        yield b" ".join(words)
