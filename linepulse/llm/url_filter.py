"""URL filtering: allow and block rules, then gradient-boosted trees on lexical features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.storage import stored
from linepulse.llm.urls import url_host, url_path

#: Labelled URLs that a model is fitted on at most; chosen by hash.
MAX_LABELLED = 20_000
#: Host endings whose share of blocked URLs is kept in a model, the most frequent first.
MAX_SUFFIXES = 500


@dataclass(frozen=True)
class Rule:
    """`verdict` for URLs of `host` and its subdomains whose path starts with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null. Of equal length, the first listed wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.text)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_suffix(url: Column) -> Column:
    return F.substring_index(url_host(url), ".", -1)


def lexical_features(url: Column) -> dict[str, Column]:
    """Length, depth, digits, character entropy and parameters of a URL; null counts as empty."""
    text, path = F.coalesce(url, F.lit("")), url_path(url)
    length = F.length(text)

    def add(bits: Column, char: Column) -> Column:
        share = (length - F.length(F.replace(text, char, F.lit("")))) / length
        return bits - share * F.log2(share)

    return {
        "length": length.cast("double"),
        "depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
        "digit_ratio": F.when(length > 0, F.regexp_count(text, F.lit("[0-9]")) / length).otherwise(0.0),
        "entropy": F.when(length > 0, F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add)).otherwise(0.0),
        "parameters": F.regexp_count(F.regexp_extract(text, r"(?s)\?([^#]*)", 1), F.lit("[^&=]+=")).cast("double"),
        "host_labels": F.size(F.split(url_host(url), r"\.")).cast("double"),
        "host_hyphens": F.regexp_count(url_host(url), F.lit("-")).cast("double"),
    }


@dataclass
class UrlModel:
    """Fitted trees and the blocked share of each host ending; without trees, the blocked share of all."""

    trees: GBTClassificationModel | None
    suffix_share: dict[str, float]
    share: float

    def features(self, urls: DataFrame, url: str) -> DataFrame:
        known = F.lit(None).cast("double")
        if self.suffix_share:
            known = F.create_map(*[F.lit(x) for pair in self.suffix_share.items() for x in pair])[host_suffix(F.col(url))]
        columns = lexical_features(F.col(url)) | {"suffix_share": F.coalesce(known, F.lit(self.share))}
        named = {f"__{name}": F.coalesce(value, F.lit(0.0)) for name, value in columns.items()}
        return VectorAssembler(inputCols=list(named), outputCol="__features").transform(urls.withColumns(named)).drop(*named)

    def score(self, urls: DataFrame, url: str, into: str) -> DataFrame:
        """Add the probability that a URL is one to block."""
        if self.trees is None:
            return urls.withColumn(into, F.lit(self.share))
        scored = self.trees.transform(self.features(urls, url))
        return scored.withColumn(into, vector_to_array("__probability")[1]).drop("__features", "__raw", "__probability", "__class")


def fit_url_model(labelled: DataFrame, url: str = "url", label: str = "blocked", max_rows: int = MAX_LABELLED,
                  rounds: int = 10, depth: int = 3, seed: int = 5) -> UrlModel:
    """Fit on at most `max_rows` labelled URLs (label 1 = block), taken in hash order; repeated ones count once.

    Without URLs of both labels there is nothing to separate, and every URL gets the share of label 1.
    """
    sample = stored(
        labelled.filter(F.col(url).isNotNull() & F.col(label).isNotNull())
        .select(F.col(url).alias("url"), F.col(label).cast("double").alias("label")).distinct()
        .orderBy(F.xxhash64(F.lit(seed), "url"), "url").limit(max_rows))
    rows, share = sample.agg(F.count(F.lit(1)), F.avg("label")).first()
    if not rows or share in (0.0, 1.0):
        return UrlModel(None, {}, float(share or 0.0))
    suffixes = (
        sample.groupBy(host_suffix(F.col("url")).alias("suffix")).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("bad"))
        .orderBy(F.desc("n"), "suffix").limit(MAX_SUFFIXES).collect())
    model = UrlModel(None, {r.suffix: (r.bad + 10 * share) / (r.n + 10) for r in suffixes}, float(share))
    trees = GBTClassifier(featuresCol="__features", labelCol="label", predictionCol="__class", maxIter=rounds,
                          maxDepth=depth, seed=seed).setRawPredictionCol("__raw").setProbabilityCol("__probability")
    model.trees = trees.fit(model.features(sample, "url"))
    return model


def judge_urls(pages: DataFrame, rules: list[Rule], model: UrlModel | None = None, url: str = "url",
               threshold: float = 0.5) -> DataFrame:
    """Add `host`, `path`, `rule`, `score` and `verdict` (allow or block) to each row.

    The longest fitting rule decides; where none fits, the model does. Without a model, one is fitted on
    the URLs that the rules decide. Null URLs and URLs without `://` have an empty host and path, so no
    rule fits. Columns of `pages` with these names are replaced; an empty table gives an empty result.
    """
    found = pages.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    found = found.withColumn("__rule", matching_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        decided = found.filter(F.col("__rule").isNotNull())
        model = fit_url_model(decided.select(F.col(url).alias("url"), (F.col("__rule.verdict") == "block").cast("int").alias("blocked")))
    scored = model.score(found, url, "score")
    learned = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return (scored.withColumn("rule", F.col("__rule.rule"))
            .withColumn("verdict", F.coalesce(F.col("__rule.verdict"), learned)).drop("__rule"))
