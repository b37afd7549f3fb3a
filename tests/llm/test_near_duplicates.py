"""Fingerprints and components equal those of a direct computation over all pairs."""

import random
import re
import tracemalloc

import numpy as np
from mixlens.llm import simhash
from mixlens.llm.corpus import word_runs
from mixlens.operators.graph import components
from xxhash import xxh64_intdigest


def fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(bits):
    """The smallest key linked to each key of ``bits``, over links of at most two bits."""
    found = {}
    for start in sorted(bits):
        if start not in found:
            found[start], todo = start, [start]
            while todo:
                one = todo.pop()
                for other in bits:
                    if other not in found and (bits[one] ^ bits[other]).bit_count() <= 2:
                        found[other] = start
                        todo.append(other)
    return found


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "one", "One", "one two", "É é", "a\x1cb c d", "a\xa0b c d"]
    for _ in range(12):
        base = rng.choices(words, k=400)
        texts.append(" ".join(base))
        for _ in range(4):
            near = list(base)
            near[rng.randrange(400)] = "changed"
            texts.append("\n".join(near))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")
    bits = {i: fingerprint(t) for i, t in rows}
    groups = smallest_reachable(bits)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert r.fingerprint == f"{bits[r.doc_id]:016x}"
        assert r.component_id == groups[r.doc_id]
    assert len(set(groups.values())) < len(rows) - 20


def test_crowded_buckets_lose_no_link(spark):
    rng = random.Random(2)
    bits = set()
    for _ in range(3):
        centre = rng.getrandbits(64)
        for _ in range(150):
            bits.add(centre ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(20)))
    numbered = dict(enumerate(sorted(bits)))
    signed = [(i, b - (1 << 64) if b >> 63 else b) for i, b in numbered.items()]
    prints = spark.createDataFrame(signed, "node long, bits long")
    groups = components(prints.select("node"), simhash.close_links(prints)).collect()
    assert {r.node: r.component for r in groups} == smallest_reachable(numbered)


def test_very_long_texts_are_read_in_parts():
    rng = random.Random(3)
    text = "".join(f"Word{rng.randrange(5000)}{rng.choice(' \n\t')}" for _ in range(3000)).encode()
    for size in (1, 3, 5, 4000):
        assert list(word_runs(text, size, part=100)) == list(word_runs(text, size))
    assert list(word_runs(b"x" * 500, 3, part=100)) == [b"x" * 500]


def test_votes_of_long_texts_take_little_memory():
    rng = np.random.default_rng(4)
    counts = np.array([3, 0, 2_000_000, 1])
    hashes = rng.integers(0, 1 << 64, counts.sum(), np.uint64)
    tracemalloc.start()
    found = simhash.majority_bits(hashes, counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20
    for one, own in zip(found.tolist(), np.split(hashes, np.cumsum(counts)[:-1])):
        assert one == sum(1 << b for b in range(64) if 2 * int((own >> np.uint64(b) & np.uint64(1)).sum()) > len(own))
