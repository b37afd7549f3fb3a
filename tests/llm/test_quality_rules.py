"""Counts and verdicts equal those of a plain reading of the rules."""

import random
import re
from collections import Counter

from mixlens.llm import quality_rules


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_plain_count(spark):
    rng = random.Random(8)
    texts = [None, "", " \n ", "a\n\na\n a\na", "#*$%&|<>" * 3, "é🙂 \x0b\x0c\r x\x1cy\xa0z", "the of " * 40, "w " * 8, "w " * 9]
    for _ in range(80):
        texts.append("".join(rng.choice(["the", "of", "is", "cat", "#", "🙂"]) + rng.choice(" \n\t ") for _ in range(rng.randrange(90))))
    phrase = " ".join(f"p{i}" for i in range(11))
    texts += [f"{phrase} x {phrase} y {phrase}", f"{phrase} {' '.join(f'u{i}' for i in range(90))} {phrase}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judged = quality_rules.judge(docs)
    for r in judged.collect():
        want = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, repr(texts[r.doc_id])
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
    kept = quality_rules.keep_passing(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in judged.where("kept").collect()}


def test_prose_is_kept_and_junk_is_not(spark):
    prose = "The road to the old harbour is closed in winter, and the people of the town walk along the river to reach it."
    texts = [prose, "buy now " * 30, " ".join(f"<{i}>|$%" for i in range(40)), "\n".join(["the same line is here"] * 9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in quality_rules.keep_passing(docs).collect()] == [0]
