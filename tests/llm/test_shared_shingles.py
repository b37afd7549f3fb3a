"""Groups of documents that share most shingles equal those of a comparison of all pairs."""

import random
import re

import pytest
from mixlens.llm import minhash


def shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_linked(sets):
    """The smallest key that each key of ``sets`` reaches over pairs at least 85 % alike."""
    found = {}
    for start in sorted(sets):
        if start not in found:
            found[start], todo = start, [start]
            while todo:
                one = sets[todo.pop()]
                for other, its in sets.items():
                    if other not in found and one and its and 100 * len(one & its) >= 85 * len(one | its):
                        found[other] = start
                        todo.append(other)
    return found


def changed(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    stock = [f"w{i}" for i in range(400)]
    passage = rng.choices(stock, k=60)
    texts = [None, "", " \t\n", "one", "One", "É one", "é one", "a b c d e", "A\nb c  d e", "a b c d e f"]
    for size in (40, 100, 300):
        for _ in range(5):
            base = rng.choices(stock, k=size)
            texts += [" ".join(base), " ".join(base).upper()]
            # Copies of copies drift apart: the first and last may be linked only through the others.
            for _ in range(6):
                base = changed(rng, base, 1 + size // 100)
                texts.append(" ".join(base))
            texts.append(" ".join(passage + base))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", 0) for r in [*rows, rows[0]]], "doc_id long, text string, n string, marks int")
    sets = {i: shingles(t) for i, t in rows}
    groups = smallest_linked(sets)
    got = minhash.near_duplicates(docs).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), groups[r.doc_id])
        assert r.kept == (r.doc_id == r.component_id)
    assert 20 < len(set(groups.values())) < len(rows) - 40


def test_a_crowd_of_near_copies_equals_all_pairs(spark):
    rng = random.Random(2)
    base = rng.choices([f"w{i}" for i in range(400)], k=150)
    texts = [" ".join(changed(rng, base, rng.randrange(9))) for _ in range(400)]
    # A second centre, itself too far from the first, with texts halfway between both.
    other = changed(rng, base, 6)
    texts += [" ".join(changed(rng, other, rng.randrange(3))) for _ in range(60)]
    texts += [" ".join(a if i < 75 else b for i, (a, b) in enumerate(zip(base, other))) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = smallest_linked({i: shingles(t) for i, t in enumerate(texts)})
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(docs).collect()}
    assert got == groups


def test_rows_without_a_key_and_empty_tables(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (7, text), (None, "alone"), (3, None)], "doc_id long, text string")
    got = sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 3, 7, False), (7, 3, 7, True), (None, 1, None, False), (3, 0, 3, True)], key=str)
    assert minhash.near_duplicates(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        minhash.near_duplicates(docs, percent=50)
