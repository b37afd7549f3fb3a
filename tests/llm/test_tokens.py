"""Token ids and decoded texts equal those of the tokenizers library."""

import os
import random
import struct

import numpy as np
from mixlens.llm import bpe
from mixlens.llm.lexicon import Lexicon, compile_lexicon
from tokenizers import Tokenizer

ODD_TEXTS = [
    None, "", "   ", "\n\t", "The cat sat on the mat.", "It's we're I'll don't CAN'T", "a" * 3000, "x1y22z333",
    "Café CAFÉ café", "ΣΑΣ Σ ς", "İstanbul ẞ ß", "日本語 テスト", "🙂🙂 ok 👩‍👩‍👧", "a\x1cb\x1db\x1eb\x1fb",
    "a\x85b\xa0c d　e​f", "<|endoftext|> after", "x<|endoftext|>y", "</w> <unk>", "\x00\x01",
    "don''t --- ... !!! 'S", "é́ ́x", "1²3 ½ Ⅷ", "naïve-co_op @user #tag", "The cat sat on the mat.",
]


def test_round_trip_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = Tokenizer.from_file(path)
    expected.no_truncation()
    expected.no_padding()
    rng = random.Random(3)
    letters = "abcdefgh einst'.,-123 \néß"
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randrange(1, 200))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = bpe.read_tokenizer(path)
    # A lexicon of twenty words leaves most words to be merged.
    lexicon = bpe.frequent_lexicon(docs, vocabulary, size=20)
    got = {r.doc_id: r for r in bpe.encode_and_decode(docs, vocabulary, lexicon).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = expected.encode(text or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(got[i].ids) // 4}I", got[i].ids)) == ids, repr(text)
        assert got[i].decoded == expected.decode(ids, skip_special_tokens=False), repr(text)
    apart = bpe.decode(bpe.encode(docs, vocabulary, lexicon), vocabulary).collect()
    assert {r.doc_id: r.decoded for r in apart} == {i: r.decoded for i, r in got.items()}


def test_lexicon_finds_its_words_and_no_others():
    rng = random.Random(5)
    words = {"".join(rng.choices("abc", k=rng.randrange(1, 8))).encode() for _ in range(600)}
    listed = dict.fromkeys(sorted(words)[::2])
    for n, word in enumerate(listed):
        listed[word] = [n, n * n][: 1 + n % 2]
    found = Lexicon(compile_lexicon(listed)).find(sorted(words))
    for word, ids in zip(sorted(words), found):
        assert ids == (struct.pack(f"<{len(listed[word])}I", *listed[word]) if word in listed else None)
    assert Lexicon(compile_lexicon({})).find([b"a"]) == [None]


def test_every_character_is_encoded_as_the_library_does():
    """Inside a word and alone, characters of the newest Unicode versions and unassigned ones included."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.WordBpe(bpe.read_tokenizer(path))
    library.no_truncation()
    library.no_padding()
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(points), 20_000):
        text = "\n".join(f"a{chr(c)}b {chr(c)}" for c in points[start : start + 20_000])
        plain, ended, mixed = bpe.by_shape(own.chunks(text))
        split = dict(zip(mixed, own.words(mixed))) | {c: [c] for c in plain} | {c: [c[:-1], c[-1]] for c in ended}
        words = [w.encode() for chunk in own.chunks(text) for w in split[chunk]]
        assert np.frombuffer(b"".join(own.merge(words)), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
