"""MinHash near-duplicates: documents that share most of their word shingles.

A document's signature holds, at each of 48 coordinates, the least of its
shingles' hashes under that coordinate's own function. Two sets agree at a
coordinate as often as they are alike, so documents that are 0.85 alike agree at
27 or more of the 48, but for one pair in two million. The join works on an
inverted index from coordinate and value to documents:

* **Prefix**: documents that agree 27 times also agree at one of their 22 rarest
  values. Only these are posted, and a value that no other document has needs no
  posting at all, which leaves out nearly every document without a near copy.
* **Skip**: the documents under one value are first compared with one in their
  middle only. Those found alike form groups, and from then on a pair within a
  group is skipped, as is one that differs too much by what each has changed
  against the middle. What is left are a few pairs between groups.
* **Threshold**: pairs that agree 27 times are compared on their whole sets.

Thousands of copies of one text with small changes thus cost a few rows each,
not one row for every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from mixlens.llm.corpus import in_tasks, pieces, stored, word_runs
from mixlens.operators.graph import components

SHINGLE_WORDS = 5
# Least similarity of two linked documents, in percent.
SIMILARITY = 85
COORDINATES = 48
# Agreeing coordinates that a pair needs to be compared in full.
MATCHES = 27
PREFIX = COORDINATES - MATCHES + 1

_numbers = np.random.default_rng(5)
MASKS = _numbers.integers(0, 1 << 64, COORDINATES, np.uint64)
FACTORS = _numbers.integers(0, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """The distinct hashes of the runs of ``size`` words of ``text``, in order."""
    return np.unique(np.fromiter(map(xxh64_intdigest, word_runs(text or b"", size), repeat(0)), np.uint64))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of values for each set, none of which may be empty.

    A value's six highest bits number its coordinate, so that values of different
    coordinates never meet.
    """
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1])).astype(np.int64)
    hashes = np.concatenate(sets)
    out = np.empty((len(sets), COORDINATES), np.uint64)
    for i, (mask, factor) in enumerate(zip(MASKS, FACTORS)):
        least = np.minimum.reduceat((hashes ^ mask) * factor, starts)
        out[:, i] = (least >> np.uint64(6)) | np.uint64(i << 58)
    return out


def _lists(values: np.ndarray, sizes: list[int]) -> pa.Array:
    """``values`` as lists of the given ``sizes`` of signed longs."""
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _digest(some: np.ndarray) -> int:
    return xxh3_64_intdigest(some.tobytes())


def document_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """``key, digest, n, marks``: identity, size and signature of each text's set of shingles.

    An empty set has the size 0 and no signature.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            sets = [shingle_set(t, shingle_words) for t in batch["text"].to_pylist()]
            full = [s for s in sets if len(s)]
            marks = signatures(full).ravel() if full else np.empty(0, np.uint64)
            digests = np.fromiter(map(_digest, sets), np.uint64, len(sets)).view(np.int64)
            columns = [
                batch["key"],
                pa.array(digests),
                pa.array([len(s) for s in sets], pa.int64()),
                _lists(marks, [COORDINATES if len(s) else 0 for s in sets]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "digest", "n", "marks"])

    kind = texts.schema["key"].dataType.simpleString()
    return in_tasks(texts, measure, f"key {kind}, digest bigint, n bigint, marks array<bigint>")


def _whole_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """``digest, shingles`` of every text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            sets = [shingle_set(t, shingle_words) for t in batch["text"].to_pylist()]
            digests = np.fromiter(map(_digest, sets), np.uint64, len(sets)).view(np.int64)
            lists = _lists(np.concatenate(sets), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(digests), lists], ["digest", "shingles"])

    return in_tasks(texts, hashed, "digest bigint, shingles array<bigint>")


def _without(sets: DataFrame, members: str) -> DataFrame:
    """``sets`` with ``alone``: how many of its ``members`` no other set has."""
    single = (
        sets.select("digest", F.explode(members).alias("member"))
        .groupBy("member")
        .agg(F.count(F.lit(1)).alias("holders"), F.min("digest").alias("digest"))
        .where("holders = 1")
    )
    alone = single.groupBy("digest").agg(F.count(F.lit(1)).alias("alone"))
    return sets.join(alone, "digest", "left").withColumn("alone", F.coalesce("alone", F.lit(0)))


def _postings(near: DataFrame) -> DataFrame:
    """``mark, digest, n, alone`` for the rarest values of each set, if another set has them too."""
    marks = near.select("digest", F.explode("marks").alias("mark"))
    held = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("holders"))
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("holders", "mark"))), 1, PREFIX)
    prefix = marks.join(held, "mark").groupBy("digest").agg(rarest.alias("rarest"))
    posted = prefix.select("digest", F.inline("rarest")).where("holders > 1").select("digest", "mark")
    return posted.join(near.select("digest", "n", "alone"), "digest")


def _compared(pairs: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (columns ``u, v``) with ``linked`` and ``apart``, the shingles that only one of both has.

    Linked pairs agree at enough coordinates and are alike as whole sets.
    """
    side = lambda own: near.select(
        F.col("digest").alias(own), *[F.col(c).alias(f"{c}_{own}") for c in ("n", "marks", "shingles")]
    )
    both = pairs.join(side("u"), "u").join(side("v"), "v").select(
        "u",
        "v",
        (F.col("n_u") + F.col("n_v")).alias("total"),
        F.size(F.array_intersect("marks_u", "marks_v")).alias("matches"),
        F.size(F.array_intersect("shingles_u", "shingles_v")).alias("shared"),
    )
    apart = F.col("total") - 2 * F.col("shared")
    return both.select(
        "u", "v", apart.alias("apart"), ((F.col("matches") >= MATCHES) & _close(apart, F.col("total"), percent)).alias("linked")
    )


def _close(apart: Column, total: Column, percent: int) -> Column:
    """Whether sets of ``total`` members together are alike enough with ``apart`` of these in only one."""
    return (100 + percent) * apart <= (100 - percent) * total


def _open_postings(placed: DataFrame, percent: int) -> DataFrame:
    """Rows of ``placed`` that may have a link to another group under the same value.

    Two sets differ at least by what sets them ``apart`` from the middle, less what
    of this both may have in common, which leaves out all that is theirs ``alone``.
    """
    reach = placed.groupBy("mark").agg(
        F.max(F.col("apart") - 2 * F.col("alone")).alias("most"), F.max("n").alias("largest")
    )
    within = _close(F.col("apart") - F.col("most"), F.col("n") + F.col("largest"), percent)
    placed = stored(placed.join(reach, "mark").where(within).drop("most", "largest"), "minhash-reach")
    mixed = placed.groupBy("mark").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    return placed.join(mixed.select("mark"), "mark", "left_semi")


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY,
) -> DataFrame:
    """``key, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked if the sets of their distinct runs of ``shingle_words``
    words are at least ``percent`` percent alike (85 or more, for which the
    signature is laid out); a text with fewer words is one run.
    ``component_id`` is the smallest key reachable over links, and ``kept`` marks
    the row that has it. Texts without words (NULL, empty or blank) are linked
    with nothing. Repeated rows each get their row. A row with a NULL key is
    linked like any other but names no component. Other columns are not read.
    """
    if not SIMILARITY <= percent <= 100:
        raise ValueError(f"percent must be {SIMILARITY} to 100")
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    marked = stored(document_sets(texts, shingle_words), "minhash-marks")
    sets = stored(
        marked.where("n > 0").groupBy("digest").agg(F.min("key").alias("key"), F.first("n").alias("n"), F.first("marks").alias("marks")),
        "minhash-sets",
    )

    # Sets that may have a near copy at all: first by their signatures, then by all their shingles.
    hopeful = stored(_without(sets, "marks").where(F.lit(COORDINATES) - F.col("alone") >= MATCHES).drop("alone"), "minhash-hopeful")
    wanted = hopeful.select(F.col("key").alias("wanted")).distinct()
    whole = _whole_sets(texts.join(wanted, F.col("key").eqNullSafe(F.col("wanted")), "left_semi"), shingle_words)
    hopeful = stored(hopeful.drop("key").join(whole.dropDuplicates(["digest"]), "digest"), "minhash-shingles")
    near = _without(hopeful, "shingles")
    near = stored(near.where(100 * (F.col("n") - F.col("alone")) >= percent * F.col("n")), "minhash-near")

    # One set under each value is compared with all others there: the one with the fewest shingles of its own.
    posted = stored(_postings(near), "minhash-postings")
    middle = posted.groupBy("mark").agg(F.min(F.struct("alone", "digest")).alias("middle"))
    posted = posted.join(middle.select("mark", F.col("middle.digest").alias("middle")), "mark")
    pairs = posted.where("digest <> middle").select(F.col("digest").alias("u"), F.col("middle").alias("v")).distinct()
    first = stored(_compared(pairs, near, percent), "minhash-first")
    grouped = stored(components(near.select(F.col("digest").alias("node")), first.where("linked")), "minhash-groups")

    # Pairs within a group are skipped from here on.
    placed = (
        posted.join(grouped.withColumnRenamed("node", "digest"), "digest")
        .join(first.select(F.col("u").alias("digest"), F.col("v").alias("middle"), "apart"), ["digest", "middle"], "left")
        .withColumn("apart", F.coalesce("apart", F.lit(0)))
    )
    placed = stored(_open_postings(placed, percent), "minhash-open")
    placed = placed.join(placed.groupBy("digest").agg(F.collect_list("mark").alias("open")), "digest")
    side = lambda own: placed.select(
        "mark", *[F.col(c).alias(f"{c}_{own}") for c in ("digest", "n", "alone", "apart", "component", "open")]
    )
    alike = F.least(F.col("apart_u") - F.col("alone_u"), F.col("apart_v") - F.col("alone_v"))
    possible = _close(F.col("apart_u") + F.col("apart_v") - 2 * alike, F.col("n_u") + F.col("n_v"), percent)
    # A pair may share many values; it is made under the least of them only.
    once = F.col("mark") == F.array_min(F.array_intersect("open_u", "open_v"))
    across = side("u").join(side("v"), "mark").where((F.col("component_u") < F.col("component_v")) & possible & once)
    across = across.select(F.col("digest_u").alias("u"), F.col("digest_v").alias("v"))
    rest = _compared(across, near, percent).where("linked")
    label = lambda end: grouped.select(F.col("node").alias(end), F.col("component").alias("group_" + end))
    bridges = rest.join(label("u"), "u").join(label("v"), "v").select(F.col("group_u").alias("u"), F.col("group_v").alias("v"))
    joined = components(grouped.select(F.col("component").alias("node")).distinct(), bridges)
    joined = joined.select(F.col("node").alias("component"), F.col("component").alias("class"))

    classes = grouped.join(joined, "component").select(F.col("node").alias("digest"), "class")
    member = sets.select("digest", "key").join(classes, "digest", "left").withColumn("class", F.coalesce("class", "digest"))
    named = member.join(member.groupBy("class").agg(F.min("key").alias("component_id")), "class").select("digest", "component_id")
    smallest = F.when(F.col("n") == 0, F.col("key")).otherwise(F.col("component_id"))
    return marked.join(named, "digest", "left").select(
        F.col("key").alias(key),
        F.col("n").alias("n_shingles"),
        smallest.alias("component_id"),
        F.coalesce(F.col("key") == smallest, F.lit(False)).alias("kept"),
    )
