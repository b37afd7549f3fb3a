"""Benchmark decontamination: find benchmark items inside documents.

A document's words are compared with an item in windows of the item's own length.
A window and an item are as alike as the runs of five words they share, in
whatever order these stand, so moved sentences do not hide an item. Every window is
rated exactly: each shared run counts for a range of window starts, and adding up
where these ranges begin and end gives the number of shared runs of all windows in
one sweep. All of it is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixlens.llm.corpus import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Word runs of the benchmark sent to every executor at the most; beyond it they are joined.
BROADCAST_RUNS = 1_000_000


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", -1)
    return F.filter(parts, lambda w: w != "")


def _runs(words: Column, size: Column | int) -> Column:
    """A hash of every run of ``size`` words; none if there are fewer."""
    size = F.lit(size) if isinstance(size, int) else size
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    hashed = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(F.size(words) < size, F.array().cast("array<bigint>")).otherwise(hashed)


def _steps(places: Column, times: Column, n_runs: Column) -> Column:
    """Where the windows begin and cease to count each of a run's ``places``.

    A window counts a run no more often than the item has it: a place counts only
    while the one ``times`` places before it lies outside.
    """
    step = lambda start, change: F.struct(start.cast("int").alias("start"), F.lit(change).alias("change"))
    return F.flatten(
        F.transform(
            places,
            lambda p, i: F.array(
                step(F.greatest(p - n_runs + 1, F.get(places, (i - times).cast("int")) + 1), 1), step(p + 1, -1)
            ),
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text"
) -> DataFrame:
    """``key, item, start_word, n_words, similarity``: every benchmark item found in a document.

    One row per document and item, for the most similar window, the first of
    equals. Words are compared without case and punctuation. An item of fewer
    than five words must appear as a whole. NULL and wordless texts and items
    match nothing; repeated rows count once. Other columns are not read.
    """
    words = benchmark.select(F.col(item).alias("item"), _words(F.col(text)).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    items = words.select("item", F.size("words").alias("n_words"), size.alias("size"), _runs(F.col("words"), size).alias("runs"))
    version = ["item", "item_digest", "n_words", "n_runs", "size"]
    runs = stored(
        items.distinct()
        .select("item", F.xxhash64("runs").alias("item_digest"), "n_words", F.size("runs").alias("n_runs"), "size", F.explode("runs").alias("run"))
        .groupBy(*version, "run")
        .agg(F.count(F.lit(1)).alias("times")),
        "benchmark-runs",
    )
    wanted = runs.select("size", "run").distinct()
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_RUNS else wanted
    sizes = sorted(r.size_ for r in runs.select(F.col("size").alias("size_")).distinct().collect())

    texts = docs.select(F.col(key).alias("key"), _words(F.col(text)).alias("words")).where(F.col("key").isNotNull())
    # Rows that share a key but not their words are texts of their own.
    texts = texts.select("key", "words", F.xxhash64("words").alias("digest"), F.size("words").alias("length"))
    own = ["key", "digest", "length"]
    if len(sizes) == 1:
        placed = texts.select(*own, F.lit(sizes[0]).alias("size"), F.posexplode(_runs(F.col("words"), sizes[0])).alias("place", "run"))
    else:
        by_size = F.array(*[F.struct(F.lit(s).alias("size"), _runs(F.col("words"), s).alias("runs")) for s in sizes or [1]])
        placed = texts.select(*own, F.explode(by_size).alias("s")).select(
            *own, "s.size", F.posexplode("s.runs").alias("place", "run")
        )
    hits = stored(placed.join(wanted, ["size", "run"]), "benchmark-hits")

    # A window alike enough lacks few of the item's runs, so it has one of any that are more than those.
    # Documents meet an item at its rarest runs only: a phrase that many of both share brings none together.
    holders = hits.groupBy("size", "run").agg(F.count(F.lit(1)).alias("holders"))
    rarer = Window.partitionBy(*version).orderBy("holders", "run").rowsBetween(Window.unboundedPreceding, -1)
    ranked = runs.join(holders, ["size", "run"], "left").withColumns({"holders": F.coalesce("holders", F.lit(0))})
    ranked = ranked.withColumn("before", F.coalesce(F.sum("times").over(rarer), F.lit(0)))
    rare = ranked.where(F.col("before") <= (1 - SIMILARITY) * F.col("n_runs") + 1e-6).select(*version, "run")
    pair = [*own, *version]
    met = hits.select(*own, "size", "run").join(rare, ["size", "run"]).select(*pair).distinct()

    # A window alike enough shares at least that part of the item's runs.
    places = hits.groupBy(*own, "size", "run").agg(F.sort_array(F.collect_set("place")).alias("places"))
    shared = (
        met.join(runs, version)
        .join(places, [*own, "size", "run"])
        .groupBy(*pair)
        .agg(F.sum(F.least(F.size("places"), "times")).alias("n"), F.collect_list(F.struct("places", "times")).alias("shared"))
        .where(F.col("n") / F.col("n_runs") >= SIMILARITY)
    )
    steps = shared.select(*pair, F.explode("shared").alias("s")).select(
        *pair, F.inline(_steps(F.col("s.places"), F.col("s.times"), F.col("n_runs")))
    )
    sweep = Window.partitionBy(*pair).orderBy("start")
    # From ``start`` up to ``last``, all windows share the same number of runs.
    stretches = steps.select(
        *pair, "start", (F.lead("start").over(sweep) - 1).alias("last"), F.sum("change").over(sweep).alias("common")
    ).where("start <= last and common > 0")

    # Windows are cut off where the text begins and ends, so the shortest of a stretch is its first or last.
    in_text = F.col("length") - F.col("size") + 1
    inside = lambda at: F.least(at + F.col("n_runs"), in_text) - F.greatest(at, F.lit(0))
    first, last = F.col("start"), F.col("last")
    start = F.when(inside(last) < inside(first), last).otherwise(first)
    similarity = F.col("common") / (F.least(inside(first), inside(last)) + F.col("n_runs") - F.col("common"))
    rated = stretches.select("key", "item", "n_words", F.greatest(start, F.lit(0)).alias("start"), similarity.alias("similarity"))
    best = rated.where(F.col("similarity") >= SIMILARITY).groupBy("key", "item").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n_words")).alias("best")
    )
    return best.select(
        F.col("key").alias(key),
        F.col("item").alias(item),
        (-F.col("best.back")).cast("bigint").alias("start_word"),
        F.col("best.n_words").cast("bigint").alias("n_words"),
        "best.similarity",
    )
