"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, up to four bytes deep and deep only where
its texts are frequent. A byte that a context does not predict costs an escape and
is predicted by the next shorter context, down to a uniform guess. The trees are
frozen after training, so what a byte costs depends on two places in them alone:
the longest known context, whose escapes may all have to be paid, and the longest
known string that ends in the byte. A text is thus walked once for all languages
together. The language that encodes it in the fewest bits wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.llm.corpus import in_tasks, pieces, stored

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
# Bytes of the longest context, and of a byte together with that context.
CONTEXT = 4
DEPTH = CONTEXT + 1
# A string is kept if at least one byte in so many ends it: at most so many strings of each length and language.
KEPT_STRINGS = 20_000
# A text begins as if after blanks.
BEFORE = b" " * CONTEXT
BLOCK = 1 << 20

# A string is written as one number: a leading 1, then its bytes. The empty string is 1.
EMPTY = 1


def _context(string: int) -> int:
    """``string`` without its last byte."""
    return string >> 8


def _shorter(string: int) -> int:
    """``string`` without its first byte."""
    top = 1 << (string.bit_length() - 9)
    return string & (top - 1) | top


def _blocks(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All bytes of ``texts``, a block at a time, and what each belongs to.

    A block starts with the ``CONTEXT`` bytes before it. Text ``i`` has the number
    ``2 * i + 1``; even numbers are the blanks between texts.
    """
    kept = [t or b"" for t in texts]
    data = np.frombuffer(BEFORE + BEFORE.join(kept), np.uint8)
    sizes = np.full(2 * len(kept), CONTEXT)
    sizes[1::2] = [len(t) for t in kept]
    owners = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    for start in range(CONTEXT, len(data), BLOCK):
        yield data[start - CONTEXT : start + BLOCK], owners[start : start + BLOCK]


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages in order, and one tree of the strings that any of them keeps.

    Node 0 stands for strings not in the tree and node 1 for the empty one.
    ``child`` leads from a node and a byte's ``place`` to the node one byte longer.
    For each language and node, ``escapes`` are the bits to escape from it and all
    shorter contexts, and ``last`` the bits of its last byte less the escapes from
    its context on, so that the sum of both is what a byte costs.
    """

    languages: list[str]
    place: np.ndarray
    child: np.ndarray
    escapes: np.ndarray
    last: np.ndarray

    def code_lengths(self, texts: list[bytes | None]) -> np.ndarray:
        """The bits that each language (row) needs for each text (column)."""
        bits = np.zeros((len(self.languages), 2 * len(texts)))
        for data, owners in _blocks(texts):
            places = self.place[data]
            node = self.child[1, places]
            longest = np.maximum(node, 1)
            for length in range(2, DEPTH + 1):
                context = longest
                node = self.child[np.concatenate(([0], node[:-1])), places]
                longest = np.where(node, node, longest)
            # ``context`` holds the longest strings that are short enough for a context.
            context, longest = context[CONTEXT - 1 : -1], longest[CONTEXT:]
            for own, escapes, last in zip(bits, self.escapes, self.last):
                own += np.bincount(owners, escapes[context] + last[longest], len(own))
        return bits[:, 1::2]


def _build(counts: dict[str, dict[int, int]]) -> LanguageModel:
    """The model of how often each language has each of its kept strings."""
    languages = sorted(counts)
    strings = {EMPTY}.union(*counts.values())
    for _ in range(CONTEXT):
        strings |= {_context(s) for s in strings if s != EMPTY}
    ordered = sorted(strings)
    number = {s: i for i, s in enumerate(ordered, 1)}

    used = sorted({s & 255 for s in ordered if s != EMPTY})
    place = np.zeros(256, np.intp)
    place[used] = np.arange(1, len(used) + 1)
    # The longest strings come last and have no children.
    inner = sum(s < 1 << 8 * DEPTH for s in ordered)
    child = np.zeros((inner + 1, len(used) + 1), np.int32)
    for s in ordered[1:]:
        child[number[_context(s)], place[s & 255]] = number[s]

    escapes, last = np.zeros((2, len(languages), len(ordered) + 1))
    for own, escape, ends in zip((counts[one] for one in languages), escapes, last):
        followed, kinds = defaultdict(int), defaultdict(int)
        for s, n in own.items():
            followed[_context(s)] += n
            kinds[_context(s)] += 1
        # Followers too rare to be kept are left to the escape.
        total = {c: max(own.get(c, 0), n) + kinds[c] for c, n in followed.items()}
        for s in ordered:
            i, shorter = number[s], 0 if s == EMPTY else number[_shorter(s)]
            escape[i] = escape[shorter] + (np.log2(total[s] / (total[s] - followed[s])) if s in total else 0)
            if s in own:
                ends[i] = np.log2(total[_context(s)] / own[s]) - escape[number[_context(s)]]
            else:
                ends[i] = ends[shorter] if shorter else 8.0
    return LanguageModel(languages, place, child, escapes, last)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn every language of ``docs`` from all rows that have a text and a language.

    The driver receives only strings that end at one in ``KEPT_STRINGS`` bytes of
    their language or more, however many rows there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(batch.column("text").to_pylist(), object)
            for one in set(langs):
                for data, owners in _blocks(texts[langs == one].tolist()):
                    strings = np.zeros(len(owners), np.int64)
                    for i in range(DEPTH):
                        strings = strings << 8 | data[i : i + len(owners)]
                    seen, n = np.unique(strings[owners % 2 == 1], return_counts=True)
                    names = pa.array([one] * len(seen), pa.string())
                    yield pa.RecordBatch.from_arrays([names, pa.array(seen), pa.array(n)], ["lang", "string", "n"])

    known = docs.select(F.col(lang).alias("lang"), F.col(text).cast("binary").alias("text")).dropna()
    parts = in_tasks(known, count, "lang string, string bigint, n bigint")
    longest = stored(parts.groupBy("lang", "string").agg(F.sum("n").alias("n")), "language-strings")
    # The last bytes of each string are the shorter strings that end in the same place.
    ends = F.array(*[F.col("string").bitwiseAND(F.lit((1 << 8 * k) - 1)) + F.lit(1 << 8 * k) for k in range(1, DEPTH + 1)])
    strings = longest.select("lang", F.explode(ends).alias("string"), "n").groupBy("lang", "string").agg(F.sum("n").alias("n"))
    sizes = longest.groupBy("lang").agg(F.sum("n").alias("size"))
    kept = strings.join(F.broadcast(sizes), "lang").where(F.col("n") * KEPT_STRINGS >= F.col("size"))
    counts: dict[str, dict[int, int]] = defaultdict(dict)
    for row in kept.select("lang", "string", "n").toPandas().itertuples(index=False):
        counts[row.lang][row.string] = row.n
    return _build(counts)


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score`` for every row of ``docs``, from its whole text.

    ``score`` is the winner's share of probability among the learned languages;
    equal languages are settled by name. A text that is NULL or has no letter is
    ``und`` with score 0, as is every text if no language was learned. Other
    columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in pieces(batches, "text"):
            texts = batch.column("text").to_pylist()
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if known.languages and texts:
                cost = known.code_lengths(texts)
                best = cost.argmin(0)
                share = 1 / np.exp2(np.maximum(cost.min(0) - cost, -1000)).sum(0)
                for i, t in enumerate(texts):
                    if t and LETTER.search(t.decode("utf-8", "replace")):
                        names[i], scores[i] = known.languages[best[i]], share[i]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(names, pa.string()), pa.array(scores)], ["key", "lang_pred", "score"]
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    out = in_tasks(rows, run, f"key {kind}, lang_pred string, score double")
    return out.withColumnRenamed("key", key)
