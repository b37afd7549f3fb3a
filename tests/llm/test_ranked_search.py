"""The best documents equal those of a plain computation of every score."""

import math
import random
import re
from collections import Counter

from mixlens.llm import ranked_search


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs, items, best):
    counted = [(key, Counter(terms(text))) for key, text in docs]
    sizes = [c.total() for _, c in counted if c]
    df = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in set(items):
        scored = []
        for key, c in counted:
            m = c and 75 + 25 * c.total() * len(sizes) // sum(sizes)
            score = sum(
                math.floor(1000 * math.log((2 * len(sizes) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text)
                if c[t]
            )
            if score > 0 and key is not None:
                scored.append((-score, key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows)


def test_best_documents_equal_a_plain_computation(spark, monkeypatch):
    # Few items and documents at a time, so that there are several of each.
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 12)
    monkeypatch.setattr(ranked_search, "ACCUMULATORS", 2_000)
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("the", "É", "x9", "ß", "Une") for b in range(30)]
    text = lambda k: rng.choice([" ", "-", "\n", "_"]).join(rng.choices(words, weights=range(150, 0, -1), k=k))
    docs = [(i, text(rng.randrange(1, 200))) for i in range(300)]
    docs += [(300 + i, t) for i, t in docs[:40]] + [(900, None), (901, ""), (902, "é_É one_é"), (None, text(50)), docs[3]]
    docs.append((903, text(200_000)))
    items = [(i, text(rng.randrange(1, 40))) for i in range(30)]
    items += [(50, items[3][1] + " " + items[4][1]), (51, None), (52, "nowhere"), (53, "É é the0 the0 THE0"), items[0]]
    got = ranked_search.search(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string"),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"),
        best=7,
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected(docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).collect() == []
    assert ranked_search.search(docs, items.limit(0)).collect() == []


def test_shared_sets_add_up_to_the_items():
    rng = random.Random(2)
    items = [Counter(rng.choices([b"%d" % i for i in range(60)], k=40)) for _ in range(50)] + [Counter()]
    shared = ranked_search.share_terms(items)
    sums = [Counter({shared.terms[t]: n}) for t, n in zip(shared.leaves, shared.times.tolist())]
    for a, b in shared.pairs:
        sums.append(sums[a] + sums[b])
    assert [sum((sums[n] for n in nodes), Counter()) for nodes in shared.nodes] == items
    assert sum(map(len, shared.nodes)) + len(shared.pairs) < sum(map(len, items))
