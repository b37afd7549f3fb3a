"""Removed passages equal those of a count of every 200-byte window."""

import random
from collections import Counter

import pytest
from mixlens.llm import run_merge, suffix_dedup


def without_repeats(texts):
    """What is left of each text, the bytes removed and the number of runs, by counting all windows."""
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(t, gone) if not g)
        yield kept, sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


def sample_texts():
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choices("abcdefghij é\n", k=n))
    passages = [prose(n) for n in (150, 190, 199, 200, 201, 260, 700)]
    texts = [None, "", "short", "x" * 199, "y" * 200, "z" * 201, "ab" * 400, passages[5], passages[5]]
    for _ in range(60):
        parts = [prose(rng.randrange(300)), rng.choice(passages), prose(rng.randrange(3)), rng.choice(passages), prose(9)]
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_removal_equals_a_count_of_all_windows(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED_CHUNKS", crowded)
    texts = sample_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes long")
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    assert len(got) == len(texts)
    for i, (kept, removed, runs) in enumerate(without_repeats([(t or "").encode() for t in texts])):
        assert (bytes(got[i].text or b""), got[i].n_removed, got[i].n_spans) == (kept, removed, runs), i
        assert got[i].n_bytes == len((texts[i] or "").encode())
    assert got[0].text is None


def test_merged_runs_are_sorted_and_know_their_shared_prefixes():
    rng = random.Random(6)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(n)) for n in (0, 1, 7, 30, 12)]
    coded = [run_merge.front_code(r) for r in runs]
    assert [run_merge.front_decode(*c) for c in coded] == runs
    merged = list(run_merge.merge_runs([(r, c[0]) for r, c in zip(runs, coded)]))
    strings = [runs[r][i] for r, i, _ in merged]
    assert strings == sorted(s for r in runs for s in r)
    for before, after, (_, _, shared) in zip(strings, strings[1:], merged[1:]):
        assert shared == run_merge.shared_prefix(before, after)
