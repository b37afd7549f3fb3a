"""Quality classifier: a factorisation machine over words, structure and metadata.

A text is a sparse vector of hashed words plus a few measures of its structure.
The machine adds a weight for every feature and, through a short vector per
feature, a weight for every pair of features. The sum over all pairs is half of
(square of the sum minus sum of the squares), so a text is scored in time linear
in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from mixlens.llm.corpus import in_tasks, pieces

WORD_FEATURES = 1 << 16
STRUCTURE = (
    "bias", "symbols", "capitals", "digits", "word_length", "distinct_words", "echoed_words",
    "repeated_lines", "words", "stated_length",
)
FEATURES = WORD_FEATURES + len(STRUCTURE)
RANK = 4
# Labelled rows the machine is fitted on, at the most; chosen by a hash of their key.
TRAINING_ROWS = 3000
PASSES = 60
# Words seen in fewer of those rows tell nothing about other texts.
LEAST_ROWS = 4
# The length of a text's word vector, beside measures of up to 1 each.
WORD_SHARE = 0.5
ACCEPTED = 0.7

SYMBOLS = b"#*$%&|<>!?=~^_{}[]\\@+"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def _structure(text: bytes, n_words: int, n_distinct: int, n_echoed: int, stated: int | None) -> list[float]:
    size = max(len(text), 1)
    share = lambda chars: (len(text) - len(text.translate(None, chars))) / size
    lines = [line for line in text.split(b"\n") if line]
    return [
        1.0,
        min(4 * share(SYMBOLS), 1.0),
        share(CAPITALS),
        share(b"0123456789"),
        min(size / max(n_words, 1) / 16, 1.0),
        n_distinct / max(n_words, 1),
        n_echoed / max(n_words, 1),
        1 - len(set(lines)) / max(len(lines), 1),
        min(np.log10(n_words + 1) / 5, 1.0),
        0.0 if stated is None else min(np.log10(max(stated, 0) + 1) / 6, 1.0),
    ]


def features(texts: list[bytes | None], stated: list[int | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts, one after another, and how many each text has."""
    words = [(t or b"").split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    hashed = np.fromiter((xxh32_intdigest(w) for some in words for w in some), np.int64, int(counts.sum()))
    owner = np.repeat(np.arange(len(texts)), counts)
    pairs, times = np.unique(owner * WORD_FEATURES + hashed % WORD_FEATURES, return_counts=True)
    # Words that equal the word before them in the same text.
    echoed = np.bincount(owner[1:][(hashed[1:] == hashed[:-1]) & (owner[1:] == owner[:-1])], minlength=len(texts))
    owner, number = np.divmod(pairs, WORD_FEATURES)
    distinct = np.bincount(owner, minlength=len(texts))
    value = WORD_SHARE * np.sqrt(times / counts[owner])
    extra = np.array([_structure(t or b"", *x) for t, *x in zip(texts, counts, distinct, echoed, stated)], np.float64)
    at = np.repeat(np.cumsum(distinct), len(STRUCTURE))
    numbers = np.insert(number, at, np.tile(WORD_FEATURES + np.arange(len(STRUCTURE)), len(texts)))
    return numbers, np.insert(value, at, extra.ravel()), distinct + len(STRUCTURE)


@dataclass
class FactorisationMachine:
    """Weights of single features and the vectors whose products weigh pairs."""

    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, numbers: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of every text, and the summed vectors that a gradient needs."""
        starts = np.cumsum(sizes) - sizes
        scaled = self.vectors[numbers] * values[:, None]
        sums = np.add.reduceat(scaled, starts, axis=0)
        squares = np.add.reduceat((scaled * scaled).sum(1), starts)
        single = np.add.reduceat(self.weights[numbers] * values, starts)
        return single + 0.5 * ((sums * sums).sum(1) - squares), sums


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def train(numbers: np.ndarray, values: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> FactorisationMachine:
    """Fit by gradient descent with per-feature steps (Adam) on the logistic loss."""
    common = np.bincount(numbers, minlength=FEATURES)[numbers] >= LEAST_ROWS
    common |= numbers >= WORD_FEATURES
    sizes = np.add.reduceat(common, np.cumsum(sizes) - sizes, dtype=np.int64)
    numbers, values = numbers[common], values[common]
    rng = np.random.default_rng(7)
    model = FactorisationMachine(np.zeros(FEATURES), rng.normal(0, 0.05, (FEATURES, RANK)))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    params = np.column_stack([model.weights, model.vectors])
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, PASSES + 1):
        model.weights, model.vectors = params[:, 0], params[:, 1:]
        margin, sums = model.margin(numbers, values, sizes)
        error = ((_probability(margin) - labels) / len(labels))[owner] * values
        pull = error[:, None] * (sums[owner] - model.vectors[numbers] * values[:, None])
        slope = np.column_stack(
            [np.bincount(numbers, g, FEATURES) for g in (error, *pull.T)]
        ) + 1e-6 * params
        mean += 0.1 * (slope - mean)
        spread += 0.01 * (slope * slope - spread)
        params = params - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return FactorisationMachine(params[:, 0].copy(), params[:, 1:].copy())


def fit(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    stated_length: str = "n_chars", rows: int = TRAINING_ROWS,
) -> FactorisationMachine | None:
    """A machine learned from at most ``rows`` labelled rows; None if there are none.

    The rows with the smallest hashes of their keys are taken, whatever their
    order. Rows without a label or a key are not used.
    """
    chosen = (
        labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("key"), "key", "label")
        .limit(rows)
    )
    found = (
        docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"), F.col(stated_length).alias("stated"))
        .join(F.broadcast(chosen), "key")
        .drop("key")
    )

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            if batch.num_rows:
                numbers, values, sizes = features(batch["text"].to_pylist(), batch["stated"].to_pylist())
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (numbers, values)]
                yield pa.RecordBatch.from_arrays([batch["label"], *lists], ["label", "numbers", "values"])

    seen = in_tasks(found, featurise, "label double, numbers array<bigint>, values array<double>").toPandas()
    if seen.empty:
        return None
    sizes = seen["numbers"].map(len).to_numpy()
    return train(np.concatenate(seen["numbers"]), np.concatenate(seen["values"]), sizes, seen["label"].to_numpy())


def score(
    docs: DataFrame, model: FactorisationMachine | None, key: str = "doc_id", text: str = "text",
    stated_length: str = "n_chars",
) -> DataFrame:
    """``key, score, predicted`` for every row of ``docs``, from its whole text.

    ``score`` is the probability of label 1; ``predicted`` is 1 from 0.7 on. NULL
    and empty texts are scored by their structure alone. Without a model every
    score is 0.5. Repeated rows are scored each by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in pieces(batches, "text"):
            scores = np.full(batch.num_rows, 0.5)
            if machine is not None and batch.num_rows:
                margin, _ = machine.margin(*features(batch["text"].to_pylist(), batch["stated"].to_pylist()))
                scores = _probability(margin)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(scores)], ["key", "score"])

    rows = docs.select(
        F.col(key).alias("key"), F.col(text).cast("binary").alias("text"), F.col(stated_length).alias("stated")
    )
    kind = rows.schema["key"].dataType.simpleString()
    scored = in_tasks(rows, run, f"key {kind}, score double").withColumnRenamed("key", key)
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
