"""Spelling variants: words one letter apart, each led to its most frequent neighbour.

A word's letter counts are a point, and one inserted, deleted or replaced letter
moves it by a squared distance of two at the most. Words are therefore kept in
blocks, and the squared distances of two whole blocks come from one matrix
product; the few close pairs are then compared letter by letter.

The letters fall into six classes, and a block holds the words with the same
number of letters of each class, so all its words are equally long. One edit
leads to the same block, to one with a letter more or fewer, or to one with a
letter moved between classes. Only these are multiplied, each pair of blocks in a task of
its own, and a crowded block is cut into parts first.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlens.llm.corpus import in_tasks, stored

WORD_PATTERN = r"([A-Za-zÀ-ÿ]+)"
LETTERS = [*string.ascii_lowercase, *map(chr, range(0xC0, 0x100))]
MIN_LETTERS = 6
MIN_OCCURRENCES = 5
# A neighbour is taken for the right form if it is so many times as frequent.
FORM_FACTOR = 5
CLASSES = 6
# Words of one part of a block: its products hold at most four million distances.
PART_WORDS = 2_000
# What a letter of each class adds to the number of its word's block. Different blocks
# almost never share a number; if two do, more words are compared and none is lost.
CLASS_STEPS = np.random.default_rng(3).integers(1 << 20, 1 << 40, CLASSES).tolist()


def count_words(
    docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_occurrences: int = MIN_OCCURRENCES
) -> DataFrame:
    """``word, n``: the frequent words of all texts, in lower case (A-Z only), and how often each occurs."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(WORD_PATTERN), F.lit(1))).alias("run"))
    words = runs.where(F.length("run") >= min_letters).select(
        F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word")
    )
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_occurrences)


def _block(word: Column) -> Column:
    """The number of a word's block: the steps of all its letters added up."""
    number = F.lit(0).cast("bigint")
    for i, step in enumerate(CLASS_STEPS):
        own = "".join(LETTERS[i::CLASSES])
        number += F.lit(step) * (F.length(word) - F.length(F.translate(word, own, "")))
    return number


def _adjacent(block: Column) -> Column:
    """``block`` and those one edit further, each pair of blocks from one side only."""
    moves = [a - b for i, a in enumerate(CLASS_STEPS) for b in CLASS_STEPS[:i]]
    return F.array(*[block + F.lit(step) for step in (0, *CLASS_STEPS, *moves)])


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of ``words`` as rows, filled up with zeros, and their counts folded into 64 bins."""
    width = max(map(len, words))
    codes = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
    rows, columns = np.nonzero(codes)
    counts = np.bincount(rows * 64 + codes[rows, columns] % 64, minlength=len(words) * 64)
    return codes, counts.reshape(-1, 64).astype(np.float32)


def _one_edit(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether rows of code points are exactly one edit apart, an edit that makes none of the first shorter."""
    width = max(longer.shape[1], shorter.shape[1])
    longer, shorter = (np.pad(rows, ((0, 0), (0, width - rows.shape[1]))) for rows in (longer, shorter))
    size, other = np.count_nonzero(longer, 1), np.count_nonzero(shorter, 1)
    same = longer == shorter
    replaced = (size == other) & (np.count_nonzero(same, 1) == width - 1)
    # Behind the first difference, the longer word goes on one letter later.
    first = np.where(same.all(1), width, same.argmin(1))
    behind = np.arange(width - 1) >= first[:, None]
    inserted = (size == other + 1) & (~behind | (longer[:, 1:] == shorter[:, :-1])).all(1)
    return replaced | inserted


def near_pairs(words: list[str], others: list[str], same: bool) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``words`` and ``others`` of all pairs one edit apart; each once if both are the ``same``.

    ``others`` are as long as ``words`` or one letter shorter.
    """
    (codes, counts), (other_codes, other_counts) = _letters(words), _letters(others)
    length = lambda c: np.einsum("ij,ij->i", c, c)
    distance = length(counts)[:, None] + length(other_counts) - 2 * (counts @ other_counts.T)
    a, b = np.nonzero(distance <= 2.5)
    if same:
        a, b = a[a < b], b[a < b]
    keep = np.empty(len(a), bool)
    for start in range(0, len(a), 100_000):
        part = slice(start, start + 100_000)
        keep[part] = _one_edit(codes[a[part]], other_codes[b[part]])
    return a[keep], b[keep]


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: every ordered pair of the distinct ``words`` exactly one edit apart."""
    placed = words.select("word", _block(F.col("word")).alias("block"))
    parts = placed.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / PART_WORDS).alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts"))
    blocks = placed.join(parts, "block").groupBy("block", part.alias("part")).agg(F.collect_list("word").alias("words"))
    blocks = stored(blocks, "spelling-blocks")
    ahead = blocks.select(F.col("block").alias("from"), F.col("part").alias("other_part"), F.col("words").alias("others"), F.explode(_adjacent(F.col("block"))).alias("block"))
    same = (F.col("from") == F.col("block")) & (F.col("other_part") == F.col("part"))
    pairs = ahead.join(blocks, "block").where((F.col("from") != F.col("block")) | (F.col("other_part") <= F.col("part")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words_, others, both in zip(*(batch[name] for name in ("words", "others", "same"))):
                words_, others = words_.as_py(), others.as_py()
                a, b = near_pairs(words_, others, both.as_py())
                one, other = pa.array(words_, pa.string()).take(pa.array(a)), pa.array(others, pa.string()).take(pa.array(b))
                yield pa.RecordBatch.from_arrays([one, other], ["word", "near"])
                yield pa.RecordBatch.from_arrays([other, one], ["word", "near"])

    return in_tasks(pairs.select("words", "others", same.alias("same")), compare, "word string, near string")


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (distinct ``word``, count ``n``).

    ``form`` is the word's most frequent neighbour, the first in code-point order
    of equals, if it occurs at least five times as often; otherwise NULL, as is
    ``form_n``. ``root`` follows the forms to the last one, and is the word itself
    if it has none. ``n_near`` counts the words one edit apart.
    """
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # The most frequent neighbour, and of equals the first: the least by falling count.
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    led = (F.col("form_n") >= FORM_FACTOR * F.col("n")).eqNullSafe(F.lit(True))
    known = stored(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(led, F.col("form")).alias("form"),
            F.when(led, F.col("form_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    # Counts grow fivefold with every form, which bounds the way to the root. Each round doubles the steps taken.
    most = known.agg(F.max("n")).first()[0] or 1
    steps = known.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, FORM_FACTOR)))):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return known.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
