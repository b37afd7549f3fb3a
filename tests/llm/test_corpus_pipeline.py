"""The pipeline's stages take effect one after another and keep clean documents."""

import os
import random
import tempfile

import corpus_pipeline
import pytest
from mixlens.llm.corpus import TABLES
from mixlens.llm.quality_rules import STOP_WORDS


@pytest.fixture(autouse=True)
def _tokenizers():
    assert "TOKENIZER_DIR" in os.environ, "TOKENIZER_DIR names the folder of tokenizer files"


def _prose(rng, n):
    own = ["".join(rng.choices("abcdefghijklmnoprstu", k=rng.randrange(3, 9))) for _ in range(n // 2)]
    words = own + rng.choices(STOP_WORDS["en"].split(), k=n - n // 2)
    rng.shuffle(words)
    return " ".join(words)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(16)
    clean = {i: _prose(rng, 120) for i in range(12)}
    passage, item = _prose(rng, 80), _prose(rng, 40)
    documents = dict(clean)
    documents |= {20: clean[3], 21: clean[3], 22: f"{_prose(rng, 60)} {item} {_prose(rng, 60)}"}
    documents |= {30: f"{_prose(rng, 90)} {passage}", 31: f"{passage} {_prose(rng, 90)}", 40: "buy now " * 50, 41: None, 42: ""}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in documents.items()]
    _write(spark, scratch, "documents", [*rows, rows[0], (None, _prose(rng, 100), None, None, None)])
    _write(spark, scratch, "benchmark", [(1, item), (2, None)])
    got = corpus_pipeline.run(spark, scratch).collect()
    assert sorted((r.doc_id for r in got), key=lambda i: (i is None, i)) == [*clean, 30, 31, None]
    decoded = {r.doc_id: r.decoded.replace("</w>", "") for r in got}
    middle = " ".join(passage.split()[5:-5])
    assert middle not in decoded[30] and middle not in decoded[31]
    assert all(r.n_tokens * 4 == len(r.ids) > 0 for r in got)


def test_rows_without_an_id_or_with_a_shared_one_are_judged_by_their_text(spark, scratch):
    rng = random.Random(18)
    a, b, c, d, item = (_prose(rng, 80) for _ in range(5))
    leak = f"{_prose(rng, 30)} {item} {_prose(rng, 30)}"
    _write(spark, scratch, "benchmark", [(1, item)])
    rows = [(1, a), (1, b), (2, a), (None, a), (None, c), (None, c), (3, d), (3, leak), (None, leak)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)
    once = corpus_pipeline.keep_one_of_each(spark, docs, scratch)
    assert texts(once) == sorted([(1, a), (1, b), (None, c), (3, d), (3, leak)], key=str)
    clean = corpus_pipeline.remove_leaks(spark, docs, scratch)
    assert texts(clean) == sorted(rows[:7], key=str)


def test_stages_take_empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="mixlens-empty-")
    _write(spark, folder, "documents", [])
    _write(spark, folder, "benchmark", [])
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_stages_keep_extra_columns_with_the_names_they_use_themselves(spark, scratch):
    _write(spark, scratch, "benchmark", [(1, "one two three four five six")])
    text = _prose(random.Random(17), 60)
    extra = ["key", "bits", "n", "m", "row", "same", "doc", "kept", "spans", "words", "n_words", "size", "component_id"]
    rows = [(i, text if i < 2 else None, "en", "web", 9, *range(len(extra))) for i in range(4)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} long" for c in extra)
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        assert out.where("text is not null").count() > 0
    assert corpus_pipeline.encode_texts(spark, docs, scratch).count() == 4
