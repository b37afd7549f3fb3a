"""Ranked lexical search: the best documents for each of many items at once.

Items are texts, and a document scores for every term it shares with one. Many
items have terms in common, so what these add to a document's score is worked out
once for all of them:

1. Terms that the same items hold are set side by side, and neighbours that two or
   more items share are joined into a set, sets into larger sets, until none is
   shared any more. This gives a graph in which every set is the sum of two others.
2. Each document's terms are counted once, keeping only those of some item.
3. A task scores some hundred documents at a time: first the single terms, then
   every shared set from its two parts, and last every item from its sets.

A task hands on only its best documents for each item, from which the best of all
are chosen.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mixlens.llm.corpus import in_tasks, pieces, stored, words_in_parts

BEST = 20
# Items searched for at a time. Their terms and shared sets are sent to every executor.
ITEMS_AT_ONCE = 1_000
# Numbers that a task holds for the documents it scores at a time, 8 bytes each.
ACCUMULATORS = 4_000_000

# Terms consist of A-Z, a-z, 0-9 and everything beyond ASCII. Other characters turn into blanks.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of ``text`` in lower case (A-Z only), some at a time."""
    return words_in_parts((text or b"").translate(TERM_BYTES))


@dataclass(frozen=True)
class SharedTerms:
    """What several items look for, as sums of sums.

    Node ``i`` is the term ``terms[leaves[i]]``, counted ``times[i]`` times. The
    nodes after these are each the sum of a pair of earlier nodes, and an item is
    the sum of its ``nodes``.
    """

    terms: list[bytes]
    leaves: np.ndarray
    times: np.ndarray
    pairs: list[tuple[int, int]]
    nodes: list[list[int]]


def share_terms(items: list[Counter]) -> SharedTerms:
    """Find the sets of terms that several ``items`` (terms with their counts) hold in common."""
    users: dict[tuple[bytes, int], list[int]] = {}
    for i, counts in enumerate(items):
        for leaf in counts.items():
            users.setdefault(leaf, []).append(i)
    # Terms with the same users become neighbours.
    leaves = sorted(users, key=lambda leaf: (users[leaf], leaf))
    nodes: list[list[int]] = [[] for _ in items]
    for node, leaf in enumerate(leaves):
        for i in users[leaf]:
            nodes[i].append(node)
    pairs: dict[tuple[int, int], int] = {}
    while True:
        shared = Counter(pair for line in nodes for pair in zip(line, line[1:]))
        if max(shared.values(), default=0) < 2:
            break
        for i, line in enumerate(nodes):
            merged, at = [], 0
            while at < len(line):
                pair, following = tuple(line[at : at + 2]), tuple(line[at + 1 : at + 3])
                if shared[pair] >= max(2, shared[following]):
                    merged.append(pairs.setdefault(pair, len(leaves) + len(pairs)))
                    at += 2
                else:
                    merged.append(line[at])
                    at += 1
            nodes[i] = merged
    terms = sorted({term for term, _ in leaves})
    place = {term: i for i, term in enumerate(terms)}
    return SharedTerms(
        terms,
        np.array([place[term] for term, _ in leaves], np.int64),
        np.array([n for _, n in leaves], np.int64),
        list(pairs),
        nodes,
    )


def count_terms(docs: DataFrame, terms: list[bytes], key: str, text: str) -> DataFrame:
    """``key, n, term, tf``: each document's number of terms, and which of ``terms`` it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(terms)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = shared.value.get
        for batch in pieces(batches, "text", 1 << 20):
            sizes, found = [], []
            for value in batch["text"].to_pylist():
                n, own = 0, Counter()
                for some in terms_of(value):
                    n += len(some)
                    own.update(map(place, some))
                own.pop(None, None)
                sizes.append(n)
                found.append(own)
            lists = [pa.array([list(f.keys()) for f in found], pa.list_(pa.int32()))]
            lists.append(pa.array([list(f.values()) for f in found], pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sizes, pa.int64()), *lists], ["key", "n", "term", "tf"])

    texts = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("binary").alias("text"))
    return in_tasks(texts, count, "key bigint, n bigint, term array<int>, tf array<bigint>")


class _Best:
    """The highest-scoring documents of each item so far; of equals those with the smallest keys."""

    def __init__(self, items: int, most: int):
        self.most, self.least = most, np.ones(items, np.int64)
        self.item, self.score, self.key = (np.empty(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        """Take in ``scores`` (items by documents)."""
        item, column = np.nonzero(scores >= self.least[:, None])
        self.item = np.concatenate([self.item, item])
        self.score = np.concatenate([self.score, scores[item, column]])
        self.key = np.concatenate([self.key, keys[column]])
        order = np.lexsort([self.key, -self.score, self.item])
        sorted_items = self.item[order]
        rank = np.arange(len(order)) - np.searchsorted(sorted_items, sorted_items)
        order, rank = order[rank < self.most], rank[rank < self.most]
        self.item, self.score, self.key = self.item[order], self.score[order], self.key[order]
        # From now on an item with enough documents takes only better or equal ones.
        full = rank == self.most - 1
        self.least[self.item[full]] = self.score[full]


def _item_scores(batch: pa.RecordBatch, shared: SharedTerms, weights: np.ndarray, spread: tuple[int, int]) -> np.ndarray:
    """The score of every item (rows) in every document of ``batch`` (columns)."""
    n_docs, n_terms = spread
    n = batch["n"].to_numpy()
    longer = 75 + 25 * n * n_docs // n_terms
    column = np.repeat(np.arange(len(n)), batch["term"].value_lengths().to_numpy())
    term, tf = batch["term"].flatten().to_numpy(), batch["tf"].flatten().to_numpy()
    single = np.zeros((len(shared.terms), len(n)), np.int64)
    single[term, column] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * longer[column]))

    n_leaves = len(shared.leaves)
    sums = np.empty((n_leaves + len(shared.pairs), len(n)), np.int64)
    np.multiply(single[shared.leaves], shared.times[:, None], out=sums[:n_leaves])
    for node, (a, b) in enumerate(shared.pairs, n_leaves):
        np.add(sums[a], sums[b], out=sums[node])
    return np.stack([sums[nodes].sum(0) for nodes in shared.nodes])


def _best_of_tasks(counted: DataFrame, shared: SharedTerms, most: int) -> DataFrame:
    """``item, key, score``: for each item (by its place) the ``most`` best documents of every task."""
    spread = tuple(counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first())
    weights = np.zeros(len(shared.terms), np.int64)
    holders = counted.select(F.explode("term").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    for term, df in holders.collect():
        weights[term] = math.floor(1000 * math.log((2 * spread[0] + 2) / (2 * df + 1)))
    sent = counted.sparkSession.sparkContext.broadcast((shared, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, weights = sent.value
        best = _Best(len(shared.nodes), most)
        at_once = max(1, ACCUMULATORS // (2 * len(shared.leaves) + len(shared.pairs) + len(shared.nodes)))
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                best.add(_item_scores(part, shared, weights, spread), part["key"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.item, best.key, best.score)], ["item", "key", "score"])

    # A document without a key can't be named, and one without any of the terms scores nothing.
    found = counted.where(F.col("key").isNotNull() & (F.size("term") > 0))
    return in_tasks(found, score, "item bigint, key bigint, score bigint")


def search(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    item: str = "item_id",
    text: str = "text",
    best: int = BEST,
) -> DataFrame:
    """``item, rank, key, score``: the ``best`` documents for every item, the highest score first.

    A term adds the more the rarer it is among the documents, the more often the
    document has it (with falling gain) and the shorter the document is. Terms an
    item repeats count as often. Equal scores are ranked by ascending ``key``, a
    whole number; documents that share no term with an item are not listed. NULL
    and empty texts have no terms. Repeated documents each have their place;
    repeated items are searched once. Documents without a key count for the rarity
    of terms and are not listed. Other columns are not read.
    """
    wanted = stored(items.select(F.col(item).alias("item"), F.col(text).cast("binary").alias("text")).distinct(), "search-items")
    groups = math.ceil(wanted.count() / ITEMS_AT_ONCE)
    found = []
    for group in range(groups):
        own = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(groups)) == group).collect()
        counts = [sum(map(Counter, terms_of(r.text)), Counter()) for r in own]
        shared = share_terms(counts)
        if shared.terms:
            counted = stored(count_terms(docs, shared.terms, key, text), "search-terms")
            ranked = _best_of_tasks(counted, shared, best)
            first = Window.partitionBy("item").orderBy(F.desc("score"), "key")
            ranked = ranked.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best)
            names = docs.sparkSession.createDataFrame([(i, r.item) for i, r in enumerate(own)], StructType([StructField("item", LongType()), StructField("name", wanted.schema["item"].dataType)]))
            found.append(ranked.join(names, "item").select("name", "rank", "key", "score"))
    none = wanted.where("false").select(F.col("item").alias("name"), F.lit(0).alias("rank"), *(F.lit(0).cast("bigint").alias(c) for c in ("key", "score")))
    return reduce(DataFrame.unionByName, found, none).select(
        F.col("name").alias(item), "rank", F.col("key").alias(key), "score"
    )
