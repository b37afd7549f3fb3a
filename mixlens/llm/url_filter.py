"""URL filter: rules by host and path, and boosted trees for the urls no rule fits.

The urls that a rule decides are the labelled examples. Gradient-boosted trees
learn from lexical features alone: length, depth, share of digits, entropy,
parameters, and how often urls with the same host suffix are blocked. Features,
training and scoring all run inside Spark's own engine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlens.llm.corpus import stored

ALLOW, BLOCK = "allow", "block"
FEATURES = (
    "url_length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "labels", "hyphens",
    "suffix_blocked", "suffix_urls",
)
# Labelled urls the trees are fitted on, at the most; chosen by a hash of the url.
TRAINING_URLS = 20_000
TREES = 12


@dataclass(frozen=True)
class Rule:
    """``place`` is a host and the beginning of a path, as in ``example.com/en/``."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        own_host, slash, rest = self.place.partition("/")
        return ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + rest)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, in lower case, and the path; empty if there is no ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.greatest(F.length(text), F.lit(1))

    def part(c: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, c))) / size
        return -share * F.log2(share)

    parts = F.transform(F.array_distinct(F.filter(F.split(text, ""), lambda c: c != "")), part)
    return F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    count = lambda text, char: F.length(text) - F.length(F.replace(text, F.lit(char)))
    size = F.length(url)
    return {
        "url_length": size,
        "host_length": F.length(host),
        "depth": count(path, "/"),
        "digit_ratio": (size - F.length(F.regexp_replace(url, "[0-9]+", ""))) / F.greatest(size, F.lit(1)),
        "entropy": _entropy(url),
        "parameters": F.regexp_count(url, F.lit("[?&][^?&#=]+=")),
        "labels": count(host, "."),
        "hyphens": count(host, "-"),
    }


def judge(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """``key, host, path, rule, verdict`` for every row of ``pages``.

    A rule fits its host and all subdomains if the path begins with the rule's;
    the longest rule wins. Other urls, NULL and malformed ones included, get the
    trees' verdict. If the rules decide no url, everything else is allowed; if
    they decide all alike, everything else is treated alike. Other columns of
    ``pages`` are not read.
    """
    host, path = host_and_path(F.col("url"))
    longest_first = sorted(rules, key=lambda r: -len(r.place))
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in reversed(longest_first):
        fits = r.fits(F.col("host"), F.col("path"))
        rule = F.when(fits, r.place).otherwise(rule)
        ruled = F.when(fits, r.verdict).otherwise(ruled)
    placed = (
        pages.select(F.col(key).alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"))
        .select("key", "url", host.alias("host"), path.alias("path"))
        .select("*", rule.alias("rule"), ruled.alias("ruled"))
        .select("*", F.element_at(F.split("host", r"\."), -1).alias("suffix"))
    )
    lexical = _lexical(F.col("url"), F.col("host"), F.col("path"))
    placed = stored(placed.select("*", *[c.cast("double").alias(n) for n, c in lexical.items()]), "urls")

    blocked = (F.col("ruled") == BLOCK).cast("double")
    # Urls of a suffix that no rule decides count as blocked or allowed by halves.
    suffixes = placed.groupBy("suffix").agg(
        ((F.coalesce(F.sum(blocked), F.lit(0.0)) + 1) / (F.count("ruled") + 2)).alias("suffix_blocked"),
        F.log10(F.count(F.lit(1)).cast("double")).alias("suffix_urls"),
    )
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(placed.join(suffixes, "suffix"))
    examples = (
        ready.where("ruled is not null")
        .select(F.xxhash64("url").alias("order"), "url", "features", blocked.alias("label"))
        .orderBy("order", "url")
        .limit(TRAINING_URLS)
        .select("features", "label")
    )
    examples = stored(examples, "labelled-urls")
    kinds = {r.label for r in examples.select("label").distinct().collect()}
    if len(kinds) == 2:
        trees = GBTClassifier(maxIter=TREES, maxDepth=4, seed=7).fit(examples)
        ready = trees.transform(ready)
    else:
        ready = ready.withColumn("prediction", F.lit(max(kinds, default=0.0)))
    learned = F.when(F.col("prediction") > 0.5, BLOCK).otherwise(ALLOW)
    return ready.select(
        F.col("key").alias(key), "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict")
    )
