"""Byte-pair encoding of whole texts with a public tokenizer's vocabulary, and back.

The corpus' most frequent words are encoded once and compiled into a transducer
(``lexicon``) that every worker maps into memory. Other words are merged by the
vocabulary's merge ranks, many words at a time. Either way a word's ids are exactly those of the
tokenizer the vocabulary comes from: text in NFC and lower case, split into words,
numbers and signs, each ending in ``</w>``.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.llm.corpus import in_tasks, pieces, stored
from mixlens.llm.lexicon import Lexicon, compile_lexicon

# Frequent words kept in the lexicon, and chunks a worker remembers before it starts anew.
LEXICON_WORDS = 50_000
REMEMBERED = 1_000_000
# Distinct chunks counted in a task before their words are passed on.
COUNTED = 400_000

# White space as Unicode defines it; the separators 1C to 1F do not count.
SPACE = r"\t-\r\x20\x85\xa0  -     　"
# Letters and digits newer than Unicode 16, which count as signs.
NEW_LETTERS = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF "
    "10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 "
    "187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 "
    "1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED "
    "1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
NEW_DIGITS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
NEW = "".join("-".join(chr(int(end, 16)) for end in span.split("-")) for span in f"{NEW_LETTERS} {NEW_DIGITS}".split())
# Capitals added after Unicode 15.1 with their small letters; Python may not know them yet.
NEW_CAPITALS = {
    0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B,
    **{c: c + 0x20 for c in range(0x10D50, 0x10D66)},
    **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)},
}
HAS_NEW_CAPITAL = re.compile(f"[{''.join(map(chr, NEW_CAPITALS))}]")
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}--[{NEW}]]+|[\p{{N}}--[{NEW}]]|[[^{SPACE}\p{{L}}\p{{N}}]||[{NEW}]]+", regex.V1
)
WORD_OR_END = regex.compile(rf"{WORD.pattern}|\n", regex.V1)
CHUNK = regex.compile(rf"[^{SPACE}]+")
SEPARATOR = re.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


class WordBpe:
    """Vocabulary and merges of a tokenizer file; encodes one word at a time."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.inner = np.array([vocab.get(BYTE_LETTERS[b], -1) for b in range(256)])
        self.last = np.array([vocab.get(BYTE_LETTERS[b] + end, -1) for b in range(256)])
        # A pair of ids is one number; the sorted numbers are searched for many pairs at once.
        self.size = max(vocab.values()) + 1
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in model["merges"]])
        self.rank = np.argsort(pairs)
        self.pairs = pairs[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in model["merges"]])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = vocab | self.special
        self.names = [""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.names[i] = name
        marks = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.split_special = regex.compile(f"({'|'.join(marks)})") if marks else None

    def chunks(self, text: str) -> list[str]:
        """The parts of ``text`` between white space, normalised; special tokens stand alone."""
        if self.split_special and any(mark in text for mark in self.special):
            parts = self.split_special.split(text)
            return [c for p in parts for c in ([p] if p in self.special else self._plain(p))]
        return self._plain(text)

    @staticmethod
    def _plain(text: str) -> list[str]:
        if not text.isascii():
            # Each letter is lowered by itself: a final sigma is a sigma like any other.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            if HAS_NEW_CAPITAL.search(text):
                text = text.translate(NEW_CAPITALS)
        text = text.lower()
        # str.split() takes the separators 1C to 1F for white space as well.
        return CHUNK.findall(text) if SEPARATOR.search(text) else text.split()

    def words(self, chunks: list[str]) -> list[list[str]]:
        """The words, numbers and signs of each chunk, each of which is encoded by itself."""
        out: list[list[str]] = [[] for _ in chunks]
        places = iter(out)
        add = next(places, out).append
        for word in WORD_OR_END.findall("\n".join(chunks)):
            if word == "\n":
                add = next(places).append
            else:
                add(word)
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, or the number of merges if there is none."""
        pair = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.rank[at], len(self.merged))

    def merge(self, words: Sequence[bytes]) -> list[bytes]:
        """Packed token ids of each word: its bytes, merged by lowest rank until no merge is left."""
        out = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # Words of like length share a table, so that a long one doesn't widen it for all.
        scale = np.ceil(np.log2(np.maximum(sizes, 4))).astype(int)
        for one in np.unique(scale).tolist():
            own = np.flatnonzero(scale == one)
            for start in range(0, len(own), max(1, (1 << 21) >> one)):
                part = own[start : start + max(1, (1 << 21) >> one)]
                ids, counts = self._merge_table([words[i] for i in part.tolist()], sizes[part])
                packed, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
                for i, lo, hi in zip(part.tolist(), [0, *ends], ends):
                    out[i] = packed[lo:hi]
        return out

    def _merge_table(self, words: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words`` in order, and how many each word has. A row is a word."""
        width, none = int(sizes.max()), len(self.merged)
        columns = np.arange(width)
        letters = np.frombuffer(b"".join(words), np.uint8)
        table = np.full((len(words), width), -1, np.int32)
        table[columns < sizes[:, None]] = self.inner[letters]
        table[np.arange(len(words)), sizes - 1] = self.last[letters[np.cumsum(sizes) - 1]]
        ranks = np.full((len(words), width), none, np.int32)
        ranks[:, :-1] = self._ranks(table[:, :-1], table[:, 1:])
        final, rows = table.copy(), np.arange(len(words))
        while True:
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            over = best == none
            final[rows[over]] = table[over]
            if over.all():
                break
            rows, table, ranks, at, best = (x[~over] for x in (rows, table, ranks, at, best))
            # Close the gap behind the merged pair, then rank its two new neighbours.
            line = np.arange(len(rows))
            after = np.minimum(columns + (columns > at[:, None]), width - 1)
            table = np.take_along_axis(table, after, 1)
            table[:, -1] = -1
            table[line, at] = self.merged[best]
            ranks = np.take_along_axis(ranks, np.minimum(columns + (columns >= at[:, None]), width - 1), 1)
            ranks[:, -1] = none
            ranks[line, at] = self._ranks(table[line, at], table[line, np.minimum(at + 1, width - 1)])
            left = np.maximum(at - 1, 0)
            ranks[line, left] = np.where(at > 0, self._ranks(table[line, left], table[line, at]), ranks[line, left])
        known = final >= 0
        return final[known], known.sum(1)


def by_shape(chunks: Iterable[str]) -> tuple[list[str], list[str], list[str]]:
    """Chunks of letters only, those with one other ASCII character at the end, and the rest.

    The first are a word as they are and the second a word and a sign or digit,
    so only the rest needs the word pattern.
    """
    plain, ended, mixed = [], [], []
    for chunk in chunks:
        (plain if chunk.isalpha() else ended if chunk[-1].isascii() and chunk[:-1].isalpha() else mixed).append(chunk)
    return plain, ended, mixed


class _Remembered(dict):
    """Packed ids by chunk; ``learn`` takes them from the lexicon or merges them."""

    def __init__(self, bpe: WordBpe, lexicon: Lexicon):
        self.bpe, self.lexicon = bpe, lexicon
        self.start_anew()

    def start_anew(self) -> None:
        self.clear()
        self.update((mark, struct.pack("<I", i)) for mark, i in self.bpe.special.items())

    def learn(self, texts: list[list[str]]) -> None:
        """Make sure that every chunk of ``texts`` is known."""
        chunks = set().union(*texts)
        new = chunks.difference(self)
        if len(self) + len(new) > REMEMBERED:
            self.start_anew()
            new = chunks.difference(self)
        plain, ended, mixed = by_shape(new)
        split = self.bpe.words(mixed)
        words = {*plain, *(c[:-1] for c in ended), *(c[-1] for c in ended), *(w for some in split for w in some)}
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        packed = self.lexicon.find(raw)
        unseen = [i for i, p in enumerate(packed) if p is None]
        for i, ids in zip(unseen, self.bpe.merge([raw[i] for i in unseen])):
            packed[i] = ids
        ids_of = dict(zip(words, packed)).__getitem__
        self.update(zip(plain, map(ids_of, plain)))
        self.update((c, ids_of(c[:-1]) + ids_of(c[-1])) for c in ended)
        self.update((c, b"".join(map(ids_of, some))) for c, some in zip(mixed, split))


# What a worker process keeps from task to task: its memory of the lexicon it used last.
_kept: dict[str, _Remembered] = {}


def _remembered(tokenizer: str, lexicon: bytes) -> _Remembered:
    name = sha256(tokenizer.encode() + lexicon).hexdigest()
    if name not in _kept:
        _kept.clear()
        _kept[name] = _Remembered(WordBpe(tokenizer), Lexicon(lexicon))
    return _kept[name]


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, from the process that plans the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_words(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``word, n`` over every text of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, seen = WordBpe(shared.value), Counter()

        def counted() -> pa.RecordBatch:
            plain, ended, mixed = by_shape(chunk for chunk in seen if chunk not in bpe.special)
            words = Counter({chunk: seen[chunk] for chunk in plain})
            for chunk in ended:
                words[chunk[:-1]] += seen[chunk]
                words[chunk[-1]] += seen[chunk]
            for chunk, some in zip(mixed, bpe.words(mixed)):
                for word in some:
                    words[word] += seen[chunk]
            seen.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], ["word", "n"]
            )

        for batch in pieces(batches, "text"):
            for value in batch.column("text").to_pylist():
                seen.update(bpe.chunks(value or ""))
            if len(seen) >= COUNTED:
                yield counted()
        yield counted()

    parts = in_tasks(docs.select(F.col(text).alias("text")), count, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_lexicon(docs: DataFrame, tokenizer: str, text: str = "text", size: int = LEXICON_WORDS) -> bytes:
    """The compiled lexicon of the ``size`` most frequent words of ``docs``."""
    counts = stored(count_words(docs, tokenizer, text), "word-counts")
    # Words as frequent as the last one wanted are few, so only about ``size`` words are sorted.
    taken, least = 0, 0
    for n, words in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        taken, least = taken + words, n
        if taken >= size:
            break
    ranked = counts.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(size)
    bpe = WordBpe(tokenizer)
    words = [r.word.encode() for r in ranked.select("word").collect()]
    return compile_lexicon({w: array("I", ids) for w, ids in zip(words, bpe.merge(words))})


def _encoded(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _remembered(*shared.value)
        for batch in pieces(batches, "text"):
            texts = [ids.bpe.chunks(t or "") for t in batch["text"].to_pylist()]
            ids.learn(texts)
            packed = [b"".join(map(ids.__getitem__, t)) for t in texts]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(packed, pa.binary())], ["key", "ids"])

    return run


def _decoded(names: Sequence[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "ids"):
        texts = [" ".join(map(names.__getitem__, array("I", v or b""))) for v in batch["ids"].to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["key", "ids", "decoded"])


def _keyed(rows: DataFrame, key: str, value: str, name: str) -> tuple[DataFrame, str]:
    rows = rows.select(F.col(key).alias("key"), F.col(value).alias(name))
    return rows, rows.schema["key"].dataType.simpleString()


def encode(
    docs: DataFrame, tokenizer: str, lexicon: bytes, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, ids``: the token ids of every text, packed as little-endian unsigned 32-bit integers.

    A NULL, empty or blank text has no ids. Repeated rows are encoded each by
    itself. Special tokens written out in a text become their ids. Other columns
    of ``docs`` are not read.
    """
    rows, kind = _keyed(docs, key, text, "text")
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, lexicon))
    return in_tasks(rows, _encoded(shared), f"key {kind}, ids binary").withColumnRenamed("key", key)


def decode(encoded: DataFrame, tokenizer: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key, ids, decoded``: the tokens of the packed ids, joined by blanks."""
    rows, kind = _keyed(encoded, key, ids, "ids")
    shared = encoded.sparkSession.sparkContext.broadcast(WordBpe(tokenizer).names)
    run = lambda batches: _decoded(shared.value, batches)
    return in_tasks(rows, run, f"key {kind}, ids binary, decoded string").withColumnRenamed("key", key)


def encode_and_decode(
    docs: DataFrame, tokenizer: str, lexicon: bytes, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, ids, decoded``: what ``decode`` makes of ``encode``'s ids, in one pass over the texts."""
    rows, kind = _keyed(docs, key, text, "text")
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, lexicon))
    encoded = _encoded(shared)
    run = lambda batches: _decoded(_remembered(*shared.value).bpe.names, encoded(batches))
    return in_tasks(rows, run, f"key {kind}, ids binary, decoded string").withColumnRenamed("key", key)
