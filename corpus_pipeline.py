"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage before
it kept and ``root`` the folder of the tables. All but the last return documents
with their columns as they came; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm import bpe, decontaminate, quality_rules, simhash, suffix_dedup
from mixlens.llm.corpus import read_corpus, stored
from mixlens.llm.jobs import word_tokenizer


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules; a NULL or blank text does not."""
    return quality_rules.keep_passing(docs)


def _numbered(docs: DataFrame, job: str) -> tuple[DataFrame, str]:
    """``docs`` stored with a number of its own for every row, and the name of that column.

    Ids may be missing or shared by different texts, so they cannot tell rows apart.
    """
    number, taken = "row_number", {c.lower() for c in docs.columns}
    while number in taken:
        number += "_"
    return stored(docs.withColumn(number, F.monotonically_increasing_id()), job), number


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    A row without an id stays only if no row of its group has one.
    """
    rows, number = _numbered(docs, "numbered-copies")
    groups = simhash.near_duplicates(rows, number).select(number, "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", number)
    firsts = groups.join(rows.select(number, "doc_id"), number).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(firsts.select(f"first.{number}"), number, "left_semi").select(*docs.columns)


def remove_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document without the passages it shares; ``n_chars`` follows the text."""
    cut = suffix_dedup.remove_repeats(docs, whole_characters=True)
    text = F.col("text").cast("string")
    length = F.when(F.col("n_removed") > 0, F.length(text)).otherwise(F.col("n_chars"))
    changed = cut.withColumns({"n_chars": length.cast("bigint"), "text": text})
    return changed.select(*docs.columns)


def remove_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    rows, number = _numbered(docs, "numbered-leaks")
    leaks = decontaminate.find_contamination(rows, read_corpus(spark, root, "benchmark"), number)
    return rows.join(leaks.select(number).distinct(), number, "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id, ids, n_tokens, decoded``: packed token ids, and what they decode to."""
    vocabulary = word_tokenizer()
    tokens = bpe.encode_and_decode(docs, vocabulary, bpe.frequent_lexicon(docs, vocabulary))
    return tokens.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", remove_passages),
    ("benchmark_leaks", remove_leaks),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents, each on the stored result of the one before."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
