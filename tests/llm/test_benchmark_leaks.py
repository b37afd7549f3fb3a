"""Benchmark items are found where a comparison with every window finds them."""

import random
import re
from collections import Counter

from mixlens.llm import decontaminate


def words_of(text):
    return [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]


def runs(words, size):
    return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def best_window(doc, item):
    """The greatest similarity of any window of the item's length, over runs with their repeats."""
    size = min(5, len(item))
    wanted, best = runs(item, size), 0.0
    for start in range(1 - len(item), len(doc)):
        own = runs(doc[max(start, 0) : start + len(item)], size)
        common = (own & wanted).total()
        if common:
            best = max(best, common / (own | wanted).total())
    return best


def test_leaks_equal_a_comparison_with_every_window(spark):
    rng = random.Random(10)
    word = lambda: f"w{rng.randrange(400)}"
    items = [" ".join(word() for _ in range(n)) for n in (3, 5, 6, 9, 12, 30, 60, 60)]
    items += ["a b c d e " * 6, "", None, items[3]]
    # An invented phrase that many items and documents share.
    phrase = "choose the one right answer to this question"
    items += [" ".join([phrase, *[word() for _ in range(n)]]) for n in (4, 20, 20, 40)]
    docs = [None, "", "w1", "a b c d e " * 9] + [" ".join([word(), phrase, word()])] * 5
    for item in [i for i in items if i] * 10:
        copy = item.split()
        for _ in range(rng.randrange(3)):
            place = rng.randrange(len(copy))
            copy[place : place + 1] = rng.choice([[], ["changed"], [copy[place], "added"]])
        text = [word() for _ in range(rng.randrange(40))] + copy + [word() for _ in range(rng.randrange(40))]
        docs.append(rng.choice([" ", ", ", "\n"]).join(text).upper())
    # Invented copies of the longest items with their sentences in another order.
    moved = range(len(docs), len(docs) + 6)
    for item in items[6:8]:
        copy = item.split()
        for cut in (10, 30, 45):
            docs.append(" ".join([word() for _ in range(20)] + copy[cut:] + copy[:cut] + [word() for _ in range(20)]))
    found = decontaminate.find_contamination(
        spark.createDataFrame([(i, t, i) for i, t in enumerate(docs)], "doc_id long, text string, size long"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    )
    want = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            if words_of(item):
                similarity = best_window(words_of(doc), words_of(item))
                if similarity >= 0.8:
                    want[d, i] = round(similarity, 9)
    rows = found.collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in rows} == want
    assert len(rows) == len(want) > 40
    assert {d for d, _ in want} >= {*moved}
    for r in rows:
        assert 0 <= r.start_word < len(words_of(docs[r.doc_id]))
