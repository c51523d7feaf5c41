"""Blocking web addresses by rules, and by boosted trees where no rule fits."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormant.llm.storage import stored

#: The trees are fitted on at most this many labelled addresses.
SAMPLE_ROWS = 50_000
#: Suffixes with fewer labelled addresses are drawn towards the share of all addresses.
PRIOR_ROWS = 20

LEXICAL = ("length", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "host_labels", "suffix_share")


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host with its subdomains, under paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    found = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def entropy(text: Column) -> Column:
    """Bits per character of a text's own letter frequencies."""
    share = lambda letter: 1 - F.length(F.replace(text, letter, F.lit(""))) / F.length(text)
    shares = F.transform(F.array_distinct(F.split(text, "(?!^)")), share)
    return F.coalesce(F.aggregate(shares, F.lit(0.0), lambda sum_, p: sum_ - F.when(p > 0, p * F.log2(p)).otherwise(0.0)), F.lit(0.0))


def suffix_of(url: Column) -> Column:
    """The last two labels of the host."""
    return F.substring_index(host_of(url), ".", -2)


def with_features(urls: DataFrame, suffixes: DataFrame, share: float) -> DataFrame:
    """``urls`` with the lexical features of its column ``url``; null counts as empty.

    ``suffixes`` has each known ``url_suffix`` and its ``known_share`` of
    blocked addresses; those of other suffixes get ``share``.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    digits = F.length(F.regexp_replace(url, "[^0-9]", ""))
    values = {
        "length": F.length(url),
        "depth": F.size(F.filter(F.split(path_of(url), "/"), lambda part: part != "")),
        "digit_ratio": digits / F.greatest(F.length(url), F.lit(1)),
        "entropy": entropy(url),
        "parameters": F.when(url.contains("?"), F.size(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&"))).otherwise(0),
        "hyphens": F.length(F.regexp_replace(host_of(url), "[^-]", "")),
        "host_labels": F.size(F.split(host_of(url), "[.]")),
        "suffix_share": F.coalesce("known_share", F.lit(share)),
    }
    joined = urls.withColumn("url_suffix", suffix_of(url)).join(suffixes, "url_suffix", "left")
    return joined.withColumns({f"url_{name}": value.cast("double") for name, value in values.items()})


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees with the suffix statistics of all labelled addresses."""

    trees: PipelineModel | None
    suffixes: DataFrame | None
    share: float

    def blocks(self, urls: DataFrame) -> DataFrame:
        """``urls`` with the column ``url_blocked`` (boolean)."""
        if self.trees is None:
            return urls.withColumn("url_blocked", F.lit(self.share > 0.5))
        judged = self.trees.transform(with_features(urls, self.suffixes, self.share))
        return judged.withColumn("url_blocked", F.col("url_prediction") == 1)


def fit_urls(labelled: DataFrame, rounds: int = 10, depth: int = 4) -> UrlModel:
    """Fit the trees to ``url`` and ``blocked`` (boolean), on a bounded sample of the labelled addresses.

    The share of blocked addresses under each suffix comes from all of them.

    Without addresses of both kinds there is nothing to tell apart, and every
    address gets the verdict of the labelled ones (allowed if there are none).
    """
    labelled = labelled.select("url", F.col("blocked").cast("int").alias("label")).dropna()
    counts = stored(
        labelled.groupBy(suffix_of(F.col("url")).alias("url_suffix")).agg(F.count("label").alias("n"), F.sum("label").alias("bad")),
        "url_suffixes",
    )
    total = counts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    share = (total.bad or 0) / max(1, total.n or 0)
    if not 0 < share < 1:
        return UrlModel(None, None, share)
    suffixes = counts.select("url_suffix", ((F.col("bad") + PRIOR_ROWS * share) / (F.col("n") + PRIOR_ROWS)).alias("known_share"))
    sample = labelled.orderBy(F.xxhash64("url"), "label").limit(SAMPLE_ROWS)
    stages = [
        VectorAssembler(inputCols=[f"url_{name}" for name in LEXICAL], outputCol="url_features"),
        GBTClassifier(
            featuresCol="url_features", labelCol="label", predictionCol="url_prediction",
            maxIter=rounds, maxDepth=depth, seed=7,
        ),
    ]
    return UrlModel(Pipeline(stages=stages).fit(with_features(sample, suffixes, share)), suffixes, share)


def judge_urls(pages: DataFrame, rules: list[Rule], model: UrlModel) -> DataFrame:
    """For each row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The rule with the longest name that fits decides; without one ``rule`` is
    null and the model decides. An address that is null or has no ``://`` has
    an empty host and path, which no rule fits. Only ``page_id`` and ``url``
    are read.
    """
    url = F.col("url")
    judged = model.blocks(pages.select("page_id", "url")).select(
        "page_id", host_of(url).alias("host"), path_of(url).alias("path"), "url_blocked"
    )
    by_length = sorted(rules, key=lambda rule: len(rule.name()))
    host, path = F.col("host"), F.col("path")
    pick = lambda value, other: reduce(lambda rest, rule: F.when(rule.fits(host, path), value(rule)).otherwise(rest), by_length, other)
    return judged.select(
        "page_id",
        "host",
        "path",
        pick(lambda rule: rule.name(), F.lit(None).cast("string")).alias("rule"),
        pick(lambda rule: rule.verdict, F.when(F.col("url_blocked"), "block").otherwise("allow")).alias("verdict"),
    )
