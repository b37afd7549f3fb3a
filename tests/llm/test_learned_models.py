"""Languages and quality are predicted right on texts the models have not seen."""

import math
import random
from collections import Counter

import numpy as np
from mixlens.llm import language_id, quality_model
from mixlens.llm.quality_rules import STOP_WORDS

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def test_languages_of_unseen_texts(spark):
    rng = random.Random(14)
    write = lambda lang, n: " ".join(rng.choices(STOP_WORDS[lang].split(), k=n))
    learned = [(i, write(lang, 60), lang, 1) for i, lang in enumerate(list(STOP_WORDS) * 20)]
    learned += [(None, None, "en", 1), (None, "no language", None, 1)]
    model = language_id.fit(spark.createDataFrame(learned, SCHEMA))
    assert model.languages == sorted(STOP_WORDS)
    texts = [(i, write(lang, 25), lang, 1) for i, lang in enumerate(list(STOP_WORDS) * 25)]
    odd = [(1000, None, None, 1), (1001, "", None, 1), (1002, "12 + 3 !", None, 1), (1003, "日本", None, 1), (1003, "日本", None, 1)]
    rows = language_id.identify(spark.createDataFrame(texts + odd, SCHEMA), model).collect()
    assert len(rows) == len(texts) + len(odd)
    right = sum(r.lang_pred == texts[r.doc_id][2] for r in rows if r.doc_id < 1000)
    assert right >= 0.98 * len(texts)
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in rows if r.lang_pred == language_id.UNDETERMINED} == {1000, 1001, 1002}


def slow_code_length(kept, text):
    """Bits for ``text`` by going from context to context for every byte; ``kept`` counts a language's strings."""
    bits, padded = 0.0, b"    " + text
    for i in range(4, len(padded)):
        for size in (4, 3, 2, 1, 0):
            context = padded[i - size : i]
            after = [n for s, n in kept.items() if len(s) == size + 1 and s[:-1] == context]
            if after:
                total = max(kept.get(context, 0), sum(after)) + len(after)
                seen = kept.get(padded[i - size : i + 1])
                bits -= math.log2((seen or total - sum(after)) / total)
                if seen:
                    break
        else:
            bits += 8
    return bits


def test_code_lengths_equal_those_of_a_slow_coder(spark, monkeypatch):
    monkeypatch.setattr(language_id, "KEPT_STRINGS", 150)
    monkeypatch.setattr(language_id, "BLOCK", 37)
    learned = [(1, "the cat sat on the mat " * 3, "en", 1), (2, "der Hut und die Hüte", "de", 1), (3, "a the", "en", 1), (3, "", "de", 1)]
    learned += [(4, "".join(map(chr, range(40, 400))), "en", 1)]
    model = language_id.fit(spark.createDataFrame(learned, SCHEMA))
    texts = [b"the hat", None, b"", b"die Katze sat \xff\x00", "Hüte ".encode() * 30, b"t", b"t"]
    got = model.code_lengths(texts)
    for lang, own in zip(model.languages, got):
        counts, size = Counter(), 0
        for _, text, its, _ in learned:
            if its == lang:
                padded = b"    " + text.encode()
                size += len(padded) - 4
                counts.update(padded[i - k : i + 1] for i in range(4, len(padded)) for k in range(5))
        kept = {s: n for s, n in counts.items() if n * 150 >= size}
        assert lang == "de" or len(kept) < len(counts)
        assert np.allclose(own, [slow_code_length(kept, t or b"") for t in texts])


def test_pairs_are_summed_as_if_one_by_one():
    rng = np.random.default_rng(1)
    model = quality_model.FactorisationMachine(
        rng.normal(size=quality_model.FEATURES), rng.normal(size=(quality_model.FEATURES, quality_model.RANK))
    )
    numbers, values, sizes = quality_model.features([b"a b b c\nd", None, b"", b"a a"], [9, None, 0, 3])
    margin, _ = model.margin(numbers, values, sizes)
    start = 0
    for got, size in zip(margin, sizes):
        n, x = numbers[start : start + size], values[start : start + size]
        want = model.weights[n] @ x
        want += sum(model.vectors[n[i]] @ model.vectors[n[j]] * x[i] * x[j] for i in range(size) for j in range(i))
        assert np.isclose(got, want)
        start += size


def test_quality_of_unseen_texts(spark):
    rng = random.Random(15)
    good = lambda: " ".join(rng.choices(STOP_WORDS["en"].split() + ["river", "town", "people", "winter"], k=60))
    bad = lambda: " ".join(rng.choices(["buy", "now", "$$$", "click", "the", "free!", "1999"], k=60))
    texts = [(i, good() if i % 2 else bad(), None, 300) for i in range(400)]
    texts += [(1000, None, None, None), (1001, "", None, 0), (1001, "", None, 0)]
    docs = spark.createDataFrame(texts, SCHEMA)
    labels = [(i, i % 2) for i in range(200)] + [(None, 1), (5000, 1), (3, None)]
    model = quality_model.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    rows = quality_model.score(docs, model).collect()
    assert len(rows) == len(texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    unseen = [r for r in rows if 200 <= r.doc_id < 400]
    assert sum(r.predicted == r.doc_id % 2 for r in unseen) >= 0.95 * len(unseen)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    docs = spark.createDataFrame([(1, "some text", "en", 9)], SCHEMA)
    assert [r.lang_pred for r in language_id.identify(docs, language_id.fit(empty)).collect()] == ["und"]
    model = quality_model.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert model is None
    assert [r.score for r in quality_model.score(docs, model).collect()] == [0.5]
    assert quality_model.score(empty, model).count() == language_id.identify(empty, language_id.fit(docs)).count() == 0
