"""Suffix-array deduplication: remove every passage of 200 bytes that also stands elsewhere.

Sorting every suffix of a corpus would move it many times over. Instead each
window of 200 bytes names an anchor in it, the place of its least hashed string of
48 bytes. Equal windows name the same anchor, so only about one byte in eighty
starts a suffix. The windows of one anchor form a chunk:

1. Chunks that occur twice as a whole are repeated in full; a count finds them.
2. Chunks that share their anchor string but not the rest are compared. Their
   suffixes from the anchor on are sorted into runs, front-coded, exchanged, and
   merged by a tournament that keeps the prefixes neighbours share. Those tell
   for each window length how far the text after the anchor agrees; the few bytes
   before it settle the rest.
3. An anchor string with very many different surroundings would gather in one
   task, so its windows are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from mixlens.llm.corpus import in_tasks, pieces, stored
from mixlens.llm.run_merge import front_code, front_decode, merge_runs

WINDOW = 200
ANCHOR = 48
SPREAD = WINDOW - ANCHOR + 1
# Repeated anchor strings sent to every executor at the most; beyond it they are joined.
BROADCAST_KEYS = 2_000_000
# Chunks merged in one task, and different chunks of one anchor string from which windows are counted.
MERGED_CHUNKS = 40_000
CROWDED_CHUNKS = 20_000

BYTE_HASH = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)
STEP = 0x9E3779B1


def _string_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 48 bytes from every place on, built from hashes of 1, 2, 4, ... bytes."""
    hashed, width, sixteen = BYTE_HASH[data], 1, None
    while width < 32:
        if width == 16:
            sixteen = hashed
        factor = np.uint32(pow(STEP, width, 1 << 32))
        hashed, width = hashed[:-width] * factor + hashed[width:], 2 * width
    hashed = hashed[: len(data) - ANCHOR + 1] * np.uint32(pow(STEP, 16, 1 << 32)) + sixteen[32:]
    hashed ^= hashed >> np.uint32(15)
    return hashed * np.uint32(0x85EBCA6B)


def _least(hashed: np.ndarray) -> np.ndarray:
    """The least hash within every window."""
    width = 1
    while 2 * width <= SPREAD:
        hashed, width = np.minimum(hashed[:-width], hashed[width:]), 2 * width
    rest = SPREAD - width
    return np.minimum(hashed[:-rest], hashed[rest:])


def find_chunks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """``text, first, last, anchor`` of every chunk of the texts ``data[start:end]``.

    Windows that start from ``first`` to ``last`` all name ``anchor``, the first
    place of their least hash. Texts under 200 bytes have none.
    """
    none = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return none, none, none, none
    hashed = _string_hashes(data)
    least = _least(hashed)
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    first = np.unique(np.concatenate((change, starts[ends - starts >= WINDOW])))
    text = np.searchsorted(starts, first, "right") - 1
    last = np.minimum(np.append(first[1:], len(data)) - 1, ends[text] - WINDOW)
    # Empty texts share their start with the next one, which is the last of them.
    full = last >= first
    text, first, last = text[full], first[full], last[full]
    views, found = sliding_window_view(hashed, SPREAD), []
    while len(first):
        anchor = first + views[first].argmin(1)
        found.append((text, first, np.minimum(last, anchor), anchor))
        # Windows past their anchor name the next place with the same hash.
        more = last > anchor
        text, first, last = text[more], anchor[more] + 1, last[more]
    return tuple(map(np.concatenate, zip(*found))) if found else (none, none, none, none)


def _anchor_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of the anchor string of every chunk."""
    for batch in _mark(batches, whole=False):
        yield batch.select(["key"])


def _mark(batches: Iterator[pa.RecordBatch], whole: bool = True) -> Iterator[pa.RecordBatch]:
    """Every chunk of every text: hashes of its anchor string and, if asked for, of itself, and where it is."""
    for batch in pieces(batches, "text", 2 << 20):
        texts = [t or b"" for t in batch["text"].to_pylist()]
        joined = b"".join(texts)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes)
        text, first, last, anchor = find_chunks(np.frombuffer(joined, np.uint8), ends - sizes, ends)
        view, a, lo, hi = memoryview(joined), anchor.tolist(), first.tolist(), (last + WINDOW).tolist()
        keys = np.fromiter((xxh3_64_intdigest(view[i : i + ANCHOR]) for i in a), np.uint64, len(a))
        wholes = np.fromiter((xxh3_64_intdigest(view[i:j]) for i, j in zip(lo, hi)), np.uint64, len(a)) if whole else keys
        begin = (ends - sizes)[text]
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc"].take(pa.array(text)),
                batch["same"].take(pa.array(text)),
                pa.array(keys.view(np.int64)),
                pa.array(wholes.view(np.int64)),
                *(pa.array((x - begin).astype(np.int32)) for x in (first, last, anchor)),
            ],
            ["doc", "same", "key", "whole", "first", "last", "anchor"],
        )


RUNS = (
    "group int, shared array<int>, rests array<binary>, before array<binary>, doc array<bigint>, same array<bigint>, "
    "first array<int>, n array<bigint>, hashes array<bigint>"
)


def _run_batch(rows: list[tuple]) -> pa.RecordBatch:
    ints, longs, blobs = (pa.list_(t) for t in (pa.int32(), pa.int64(), pa.binary()))
    types = [pa.int32(), ints, blobs, blobs, longs, longs, ints, longs, longs]
    names = [c.split()[0] for c in RUNS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _sorted_runs(groups: int):
    """Chunks cut from their texts, sorted from the anchor on, one front-coded run for each group.

    Crowded chunks give the hashes of their windows instead, in a row without a group.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        held = 0

        def runs() -> Iterator[tuple]:
            for group, chunks in waiting.items():
                chunks.sort(key=lambda c: c[0])
                shared, rests = front_code([c[0] for c in chunks])
                _, *columns = zip(*chunks)
                yield (group, shared, rests, *columns, None)
            waiting.clear()

        for batch in pieces(batches, "text"):
            crowded = []
            for row in batch.to_pylist():
                text, view, doc, same = row["text"], memoryview(row["text"]), row["doc"], row["same"]
                for c in row["chunks"]:
                    first, at, end = c["first"], c["anchor"], c["last"] + WINDOW
                    if c["crowded"]:
                        starts = range(first, c["last"] + 1)
                        hashes = np.fromiter((xxh3_64_intdigest(view[i : i + WINDOW]) for i in starts), np.uint64)
                        crowded.append((None, None, None, None, [doc], [same], starts, [c["n"]], hashes.view(np.int64)))
                    else:
                        waiting.setdefault(c["key"] % groups, []).append(
                            (text[at:end], text[first:at], doc, same, first, c["n"])
                        )
                        held += 1
            if crowded:
                yield _run_batch(crowded)
            if held >= MERGED_CHUNKS:
                yield _run_batch(list(runs()))
                held = 0
        if held:
            yield _run_batch(list(runs()))

    return cut


def repeated_windows(shared: np.ndarray, after: np.ndarray, before: list[bytes]) -> np.ndarray:
    """Which windows of sorted chunks stand in another chunk too: a row per chunk, a column per distance.

    ``shared`` is the prefix each chunk's text from the anchor on shares with the
    chunk before it, ``after`` the length of that text and ``before`` the text
    ahead of the anchor. Column ``d`` is the window that starts ``d`` bytes ahead of it.
    """
    most = np.fromiter(map(len, before), np.int64, len(before))
    ahead = np.zeros((SPREAD, len(before)), np.uint64)
    for i, text in enumerate(before):
        ahead[: len(text), i] = np.frombuffer(text, np.uint8)[::-1]
    out = np.zeros((len(before), SPREAD + 1), bool)
    left = np.zeros(len(before), np.uint64)
    for d in range(int(most.max(initial=0)) + 1):
        own = np.flatnonzero((after >= WINDOW - d) & (most >= d))
        alike = np.cumsum(shared < WINDOW - d).astype(np.uint64)
        both = (left ^ (alike * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0xFF51AFD7ED558CCD)
        _, which, times = np.unique(both[own], return_inverse=True, return_counts=True)
        out[own, d] = times[which] > 1
        if d < SPREAD:
            left = (left + ahead[d] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            left ^= left >> np.uint64(29)
    return out


def _merge_group(table: pa.Table) -> pa.Table:
    """Merge the runs of one group and give the repeated spans of its chunks."""
    runs = table.to_pylist()
    texts = [front_decode(r["shared"], r["rests"]) for r in runs]
    order = list(merge_runs([(t, r["shared"]) for t, r in zip(texts, runs)]))
    shared = np.fromiter((s for _, _, s in order), np.int64, len(order))
    after = np.fromiter((len(texts[r][i]) for r, i, _ in order), np.int64, len(order))
    before = [runs[r]["before"][i] for r, i, _ in order]
    hit = repeated_windows(shared, after, before)
    # Chunks that occur twice as a whole are known to be repeated already.
    hit[[runs[r]["n"][i] > 1 for r, i, _ in order]] = False
    edge = np.diff(np.pad(hit, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, near = np.nonzero(edge == 1)
    _, past = np.nonzero(edge == -1)
    found = {"doc": [], "same": [], "lo": [], "hi": []}
    for i, d, e in zip(row.tolist(), near.tolist(), past.tolist()):
        r, k, _ = order[i]
        anchor = runs[r]["first"][k] + len(before[i])
        for name, value in zip(found, (runs[r]["doc"][k], runs[r]["same"][k], anchor - e + 1, anchor - d + WINDOW)):
            found[name].append(value)
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    return pa.table({name: pa.array(v, t) for (name, v), t in zip(found.items(), types)})


def _cut(whole_characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            kept, sizes, removed, count = [], [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                parts, end, gone, runs = [], 0, 0, 0
                for span in sorted((s["lo"], s["hi"]) for s in spans or ()):
                    if span[0] > end or not runs:
                        parts.append(text[end : span[0]])
                        runs, start = runs + 1, span[0]
                    else:
                        start = end
                    gone += max(span[1] - start, 0)
                    end = max(end, span[1])
                if text is not None:
                    parts.append(text[end:])
                    if whole_characters and runs:
                        parts = [p.decode("utf-8", "ignore").encode() for p in parts]
                kept.append(None if text is None else b"".join(parts))
                sizes.append(len(text or b""))
                removed.append(gone)
                count.append(runs)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, count))],
                ["row", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return run


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``doc, same, lo, hi``: byte spans of texts that are covered by repeated windows.

    ``texts`` has ``doc``, ``text`` as bytes and a hash ``same`` of it, which tells
    texts of a repeated ``doc`` apart.
    """
    # Finding the chunks again costs less than keeping all of them, most of which occur once.
    keys = in_tasks(texts, _anchor_strings, "key bigint").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    keys = stored(keys.where("n > 1").select("key"), "anchor-strings")
    known = F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
    marks = in_tasks(texts, _mark, "doc bigint, same bigint, key bigint, whole bigint, first int, last int, anchor int")
    shared = stored(marks.join(known, "key", "left_semi"), "shared-anchors")

    where = F.struct("doc", "same", "first", "last", "anchor")
    wholes = stored(
        shared.groupBy("key", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(where).alias("at")), "distinct-chunks"
    )
    spans = shared.join(wholes.where("n > 1").select("whole"), "whole", "left_semi").select(
        "doc", "same", F.col("first").alias("lo"), (F.col("last") + WINDOW).alias("hi")
    )

    kinds = wholes.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    crowded = (F.col("kinds") > CROWDED_CHUNKS).alias("crowded")
    mixed = stored(wholes.join(kinds, "key").select("key", crowded, "n", "at.*"), "mixed-chunks")
    by_text = mixed.groupBy("doc", "same").agg(
        F.collect_list(F.struct("key", "first", "last", "anchor", "n", "crowded")).alias("chunks")
    )
    groups = mixed.where("not crowded").count() // MERGED_CHUNKS + 1
    cut = _same_text(texts, by_text).select("doc", "same", "text", "chunks")
    runs = stored(in_tasks(cut, _sorted_runs(groups), RUNS), "sorted-runs")

    merged = runs.where("group is not null").groupBy("group").applyInArrow(
        _merge_group, "doc bigint, same bigint, lo int, hi int"
    )
    windows = runs.where("group is null").select(
        F.col("doc")[0].alias("doc"), F.col("same")[0].alias("same"), F.col("n")[0].alias("n"),
        F.explode(F.arrays_zip("first", "hashes")).alias("w"),
    ).select("doc", "same", "n", F.col("w.first").alias("lo"), F.col("w.hashes").alias("hash"))
    twice = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    counted = windows.where("n = 1").join(twice, "hash", "left_semi").select(
        "doc", "same", "lo", (F.col("lo") + WINDOW).alias("hi")
    )
    return spans.unionByName(merged).unionByName(counted)


def _same_text(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the document and its text's hash; a NULL document equals itself."""
    right = right.withColumnsRenamed({"doc": "doc_", "same": "same_"})
    match: Column = left["doc"].eqNullSafe(right["doc_"]) & (left["same"] == right["same_"])
    return left.join(right, match, how).drop("doc_", "same_")


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", whole_characters: bool = False
) -> DataFrame:
    """The rows of ``docs`` without every byte that a repeated 200-byte string covers.

    A string is repeated if it starts anywhere else too, in the same text or in
    another; all its occurrences go. Strings are judged on the input and never
    cross texts. ``text`` becomes the remaining bytes, which may cut characters
    unless ``whole_characters`` also drops what is left of those. ``n_bytes``,
    ``n_removed`` and ``n_spans`` tell the size before, the bytes removed and in
    how many runs; they replace columns of ``docs`` with those names. A NULL text
    stays NULL. Repeated rows repeat each other's text. Other columns are kept.
    """
    measures = ["n_bytes", "n_removed", "n_spans"]
    others = [c for c in docs.columns if c != text and c not in measures]
    rows = docs.select(
        F.col(key).cast("bigint").alias("doc"),
        F.xxhash64(text).alias("same"),
        F.col(text).cast("binary").alias("text"),
        F.struct(*others).alias("row"),
    )
    spans = repeated_spans(rows.select("doc", "same", "text"))
    by_text = spans.groupBy("doc", "same").agg(F.collect_set(F.struct("lo", "hi")).alias("spans"))
    kind = rows.schema["row"].dataType.simpleString()
    cut = in_tasks(
        _same_text(rows, by_text, "left").select("row", "text", "spans"),
        _cut(whole_characters),
        f"row {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint",
    )
    return cut.select("row.*", F.col("kept").alias(text), *measures)
