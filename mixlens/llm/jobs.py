"""Corpus jobs: each applies one text operator to its whole table.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
tables as ``<name>.parquet``, and returns its operator's whole result.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm import (
    bpe,
    chat,
    decontaminate,
    language_id,
    minhash,
    quality_model,
    quality_rules,
    ranked_search,
    simhash,
    suffix_dedup,
    url_filter,
    warc,
)
from mixlens.llm.corpus import read_corpus


def _fold(key: str, folds: int) -> Column:
    """The fold a row belongs to, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def word_tokenizer() -> str:
    """The vocabulary file of the word tokenizer in the folder ``TOKENIZER_DIR`` names."""
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the word tokenizer and decode it again; sizes and digests of both."""
    docs = read_corpus(spark, root, "documents")
    vocabulary = word_tokenizer()
    lexicon = bpe.frequent_lexicon(docs, vocabulary)
    back = bpe.encode_and_decode(docs, vocabulary, lexicon)
    return back.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a machine learned from three of four folds of the quality labels."""
    docs, labels = (read_corpus(spark, root, t) for t in ("documents", "labels"))
    held_out = _fold("doc_id", 4) == 2
    model = quality_model.fit(docs, labels.where(~held_out))
    scored = quality_model.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as WARC records in seekable bundles and read the archive back."""
    pages = read_corpus(spark, root, "pages")
    folder = warc.archive_folder(pages)
    index = warc.write_archive(pages, folder, date=datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.read_records(index, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


# Sections of the crawled hosts whose urls are known to be wanted or not.
URL_RULES = (
    url_filter.Rule("allow", "com/"),
    url_filter.Rule("block", "example.com/en/"),
    url_filter.Rule("allow", "www.example.com/en/"),
    url_filter.Rule("block", "net/es/"),
    url_filter.Rule("block", "net/fr/"),
)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.judge(read_corpus(spark, root, "pages"), URL_RULES)


def repaired_chats(spark: SparkSession, root: str) -> DataFrame:
    """Repair the roles of every conversation and render its turns."""
    return chat.format_chats(read_corpus(spark, root, "conversations"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the smallest document it is linked to."""
    return simhash.near_duplicates(read_corpus(spark, root, "documents"))


def shared_shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """The smallest document that each document is linked to by shared word shingles, and whether it stays."""
    return minhash.near_duplicates(read_corpus(spark, root, "documents"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by the table of quality rules."""
    return quality_rules.judge(read_corpus(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language, learned from two of three folds of the documents."""
    docs = read_corpus(spark, root, "documents")
    held_out = _fold("doc_id", 3) == 1
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return decontaminate.find_contamination(*(read_corpus(spark, root, t) for t in ("documents", "benchmark")))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return ranked_search.search(*(read_corpus(spark, root, t) for t in ("documents", "benchmark")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 200 bytes or more that repeat anywhere in the documents; sizes and digests."""
    kept = suffix_dedup.remove_repeats(read_corpus(spark, root, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit(b"")), 256)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", digest.alias("kept_sha256"))
