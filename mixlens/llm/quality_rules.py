"""Quality rules: a table of thresholds compiled into one projection.

Every rule bounds one ratio of a text: its length, symbols, stop words or lines.
``judge`` turns the table into plain column expressions, so a corpus is judged
in a single scan with no user function and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlens.llm.corpus import BLANKS_PATTERN, let, words_of

# Words that running text of each language can hardly avoid.
STOP_WORDS = {
    "en": "the of and to in is that for with as was on be by this are from at or an it not have",
    "de": "der die das und in zu den von ist mit für auf im nicht ein eine des dem sich als auch es",
    "es": "de la que el en y los las del se un una por con para su no es al lo como más",
    "fr": "de la le les et des en un une du est que dans pour par sur au qui pas plus ce il",
}

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class Threshold:
    """A text passes while ``low <= measure <= high``; an open side is None."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


THRESHOLDS = (
    Threshold("word_length", "mean_word_chars", low=2.0, high=15.0),
    Threshold("symbols", "symbol_ratio", high=0.2),
    Threshold("stop_words", "stop_word_ratio", low=0.05),
    Threshold("repeated_lines", "dup_line_ratio", high=0.5),
)


def _repeated_words(words: Column) -> Column:
    """How many words stand in a window of eight that occurs twice or more in the text."""

    def covered(windows: Column) -> Column:
        # Sorting (hash, start) brings equal windows together; a window with an
        # equal neighbour repeats. Starts in order then give the words covered.
        placed = F.array_sort(
            F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        )

        def repeats(pairs: Column) -> Column:
            same = lambda x, k: F.get(pairs, k)["h"].eqNullSafe(x["h"])
            kept = F.filter(pairs, lambda x, k: same(x, k - 1) | same(x, k + 1))
            return F.array_sort(F.transform(kept, lambda x: x["i"]))

        def total(starts: Column) -> Column:
            width = F.lit(REPEAT_WINDOW)
            steps = F.transform(
                starts, lambda s, k: F.least(width, F.coalesce(F.get(starts, k + 1) - s, width))
            )
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return let(let(placed, repeats), total)

    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW)))
    some = let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)),
    )
    return F.when(F.size(words) <= REPEAT_WINDOW, 0).otherwise(some)


def _measures(text: Column) -> Column:
    """Every count of a text, as one struct."""
    stop = sorted({w for words in STOP_WORDS.values() for w in words.split()})
    text = F.coalesce(text, F.lit(""))
    full_lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    by_line = let(
        full_lines,
        lambda x: F.struct(
            F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")
        ),
    )
    by_word = let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(stop))).alias("n_stop_words"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    return F.struct(
        by_word.alias("by_word"),
        by_line.alias("by_line"),
        without(BLANKS_PATTERN).alias("word_chars"),
        (F.length(text) - without("[#*$%&|<>]+")).alias("n_symbols"),
    )


def _passes(rule: Threshold) -> Column:
    value, tests = F.col(rule.measure), []
    if rule.low is not None:
        tests.append(value >= rule.low)
    if rule.high is not None:
        tests.append(value <= rule.high)
    out = tests[0]
    for test in tests[1:]:
        out = out & test
    return out


def _rate(rows: DataFrame, thresholds: Sequence[Threshold]) -> DataFrame:
    """``rows`` with a column ``m`` of measures turned into counts, ratios and the verdict."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    counts = (
        "by_word.n_words", "word_chars", "n_symbols", "by_line.n_dup_lines", "by_word.n_repeat_words",
        "by_word.n_stop_words", "by_line.n_lines",
    )
    others = [c for c in rows.columns if c != "m"]
    rated = rows.select(
        *others, *[F.col(f"m.{path}").cast("bigint").alias(path.split(".")[-1]) for path in counts]
    ).select(
        "*",
        share("word_chars", "n_words").alias("mean_word_chars"),
        share("n_symbols", "n_words").alias("symbol_ratio"),
        share("n_stop_words", "n_words").alias("stop_word_ratio"),
        share("n_dup_lines", "n_lines").alias("dup_line_ratio"),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    failed = F.filter(
        F.array(*[F.when(~_passes(t), F.lit(t.name)) for t in thresholds]), lambda x: x.isNotNull()
    )
    return rated.select("*", base_failed.alias("base_failed"), failed.alias("failed")).select(
        "*", (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept")
    )


def judge(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    thresholds: Sequence[Threshold] = THRESHOLDS,
) -> DataFrame:
    """One row per row of ``docs``: its key, counts, ratios, ``failed`` rules and ``kept``.

    A text with fewer than 20 words, or with over 30 % of its words in repeated
    windows of eight, fails outright (``base_failed``). Others are kept if they
    pass every threshold. A NULL or blank text has no words and so fails.
    Repeated rows are judged each by itself; other columns of ``docs`` are not read.
    """
    return _rate(docs.select(F.col(key), _measures(F.col(text)).alias("m")), thresholds)


def keep_passing(
    docs: DataFrame, text: str = "text", thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """The rows of ``docs`` whose text ``judge`` keeps, unchanged, in one scan without a join."""
    # The filter on a generated column stays above it, so each text is measured once;
    # on a projected one Spark would repeat the measures in every condition.
    measured = F.explode(F.array(_measures(F.col(text)))).alias("m")
    whole = docs.select(F.struct(*docs.columns).alias("row"), measured)
    return _rate(whole, thresholds).where("kept").select("row.*")
