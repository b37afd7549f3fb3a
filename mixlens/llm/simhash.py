"""SimHash near-duplicates: documents whose fingerprints differ in a few bits.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles. By the pigeonhole principle two fingerprints that differ in ``d``
bits agree on at least two of ``d + 2`` blocks, so fingerprints are joined on
every pair of blocks and the few candidates verified by their Hamming distance.
Thousands of near copies may crowd one bucket. Their links are then found
through shared neighbours (each fingerprint with one bit changed), which costs a
fixed number of rows per fingerprint instead of every pair of the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mixlens.llm.corpus import in_tasks, pieces, stored, word_runs
from mixlens.operators.graph import components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Buckets with more fingerprints than this are linked through neighbours, not pairs.
CROWDED = 64
# Shingles whose bits are counted at a time; a count takes about 300 bytes for each.
COUNTED_AT_ONCE = 1 << 15


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One fingerprint per text from the concatenated ``hashes`` of ``counts`` shingles each."""
    votes = np.zeros((len(counts), 64), np.int64)
    owners = np.repeat(np.arange(len(counts)), counts)
    for start in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[start : start + COUNTED_AT_ONCE]
        owner = owners[start : start + COUNTED_AT_ONCE]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        firsts = np.flatnonzero(np.diff(owner, prepend=-1))
        votes[owner[firsts]] += np.add.reduceat(bits, firsts, axis=0, dtype=np.uint32)
    won = 2 * votes > counts[:, None]
    return np.packbits(won, axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``key, bits``: the fingerprint of every text, as a signed long.

    A text without words (NULL, empty or blank) has the fingerprint zero.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            runs = (word_runs(t or b"", shingle_words) for t in batch.column("text").to_pylist())
            hashes = [np.fromiter(map(xxh64_intdigest, some, repeat(HASH_SEED)), np.uint64) for some in runs]
            counts = np.fromiter(map(len, hashes), np.int64, len(hashes))
            bits = majority_bits(np.concatenate(hashes), counts).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(bits)], ["key", "bits"])

    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    return in_tasks(texts, vote, f"key {kind}, bits bigint").withColumnRenamed("key", key)


def _signed(mask: int) -> int:
    """A 64-bit mask as the signed long Spark holds."""
    return mask - (1 << 64) if mask >> 63 else mask


def _blocks(bits: Column, max_distance: int) -> Column:
    """A fingerprint's value on every pair of its ``max_distance + 2`` blocks, numbered."""
    count = max_distance + 2
    edges = [64 * i // count for i in range(count + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    pairs = [_signed(a | b) for a, b in combinations(masks, 2)]
    return F.array(
        *[F.struct(F.lit(i).alias("table"), bits.bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(pairs)]
    )


def _meeting_points(bits: Column, max_distance: int) -> Column:
    """Keys that two fingerprints share exactly if they differ in ``max_distance`` bits or fewer.

    At distance two the point halfway is one flipped bit away from both; at
    distance one both are equal once the differing bit is cleared.
    """
    point = lambda place, value: F.struct(F.lit(place).alias("place"), value.alias("value"))
    masks = [_signed(1 << b) for b in range(64)]
    if max_distance == 1:
        return F.array(*[point(b, bits.bitwiseAND(F.lit(~m))) for b, m in enumerate(masks)])
    return F.array(point(-1, bits), *[point(-1, bits.bitwiseXOR(F.lit(m))) for m in masks])


def close_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``u, v``: links that connect all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has distinct ``bits`` with a ``node`` each. Every pair in range is
    connected, directly or through others in range of both; no pair out of range is linked.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    bucket = ["block.table", "block.value"]
    placed = prints.select("node", "bits", F.explode(_blocks(F.col("bits"), max_distance)).alias("block"))
    placed = placed.select("node", "bits", *bucket)
    sizes = placed.groupBy("table", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(placed.join(sizes, ["table", "value"]), "simhash-buckets")

    few = shared.where(F.col("n") <= CROWDED)
    other = few.select("table", "value", F.col("node").alias("v"), F.col("bits").alias("others"))
    apart = F.bit_count(F.col("bits").bitwiseXOR(F.col("others")))
    pairs = few.join(other, ["table", "value"]).where(
        (F.col("bits") < F.col("others")) & (apart <= max_distance)
    )

    crowd = shared.where(F.col("n") > CROWDED).select("node", "bits").distinct()
    met = (
        crowd.select("node", F.explode(_meeting_points(F.col("bits"), max_distance)).alias("point"))
        .groupBy("point")
        # At most 65 distinct fingerprints are within one bit of a point.
        .agg(F.min("node").alias("u"), F.collect_list("node").alias("all"))
        .where(F.size("all") > 1)
        .select("u", F.explode("all").alias("v"))
        .where("u <> v")
    )
    return pairs.select(F.col("node").alias("u"), "v").unionByName(met).distinct()


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``key, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links of at most
    ``max_distance`` differing bits. Texts without words all share the fingerprint
    zero and are linked like any other. Repeated rows each get their row; a NULL
    key takes part with its fingerprint but never names a component, unless no
    other key shares it. Other columns of ``docs`` are not read.
    """
    marked = stored(
        fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "key", "text", shingle_words),
        "simhash-prints",
    )
    prints = stored(marked.groupBy("bits").agg(F.min("key").alias("node")), "simhash-nodes")
    known = prints.where(F.col("node").isNotNull())
    groups = components(known.select("node"), close_links(known, max_distance))
    named = prints.join(groups, "node", "left").select("bits", "component")
    return marked.join(named, "bits").select(
        F.col("key").alias(key),
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
