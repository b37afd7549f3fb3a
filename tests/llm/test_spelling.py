"""Spelling variants equal those of a comparison of all pairs of words."""

import random
from collections import Counter

from mixlens.llm import spelling


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(counts):
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
    out = {}
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (form, root, counts[word], len(near[word]), counts.get(form))
    return out


def test_variants_equal_all_pairs(spark, monkeypatch):
    # Small parts, so that blocks are cut although the words are few.
    monkeypatch.setattr(spelling, "PART_WORDS", 3)
    rng = random.Random(1)
    words = Counter()
    for _ in range(40):
        word = "".join(rng.choices("abcdeñéß×", k=rng.randrange(4, 9)))
        for power in (6, 5, 4, 3, 2, 1):
            words[word] += rng.choice([5**power, 5**power - 1])
            at = rng.randrange(len(word))
            shorter = word[:at] + word[at + 1 :] if len(word) > 3 else word
            word = rng.choice([shorter, word[:at] + "b" + word[at:], word[:at] + "é" + word[at + 1 :]])
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(rows).collect()}
    want = expected(words)
    assert got == want
    assert any(form and root != form for form, root, *_ in want.values())
    assert spelling.spelling_variants(rows.limit(0)).collect() == []


def test_words_are_counted_over_whole_texts(spark):
    long = "Straße " * 200_000
    texts = [None, "", "12 !?", long, "STRAße strasse", "ÉCOLES éCOLES xécoles1écoles", "short"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in spelling.count_words(docs, min_occurrences=1).collect()}
    assert got == {"straße": 200_001, "strasse": 1, "Écoles": 1, "écoles": 2, "xécoles": 1}
