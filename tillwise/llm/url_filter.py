"""URL filtering with explicit allow/block rules and a fallback classifier trained on labelled URLs.

The classifier is a logistic regression on hashed character n-grams of the host and path. Everything runs in the JVM.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.evaluation import unique_column_name
from tillwise.session import cached

NGRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 1 << 16

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` (lowercase) or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier. If training lacked either class, ``regression`` is None and ``blocked_share`` is predicted."""

    regression: LogisticRegressionModel | None
    blocked_share: float


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, or empty."""
    return F.translate(
        _url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``, or an empty string if there is none."""
    return _url_part(url, 2)


def apply_rules(
    pages: DataFrame, rules: Iterable[UrlRule], url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and its ``verdict``, replacing existing columns with those names.

    The longest matching rule takes precedence; ties prefer the longer host, then ``block``. If no rule matches,
    ``rule`` and ``verdict`` are null. The rules compile to one expression, which scales to hundreds but not millions.
    """
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != "block",
        ),
    )
    parsed = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    dotted_host = F.concat(F.lit("."), "host")
    conditions = [
        (
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            rule,
        )
        for rule in sorted_rules
    ]
    null_string = F.lit(None).cast("string")
    return parsed.withColumns(
        {
            "rule": F.coalesce(
                *(
                    F.when(matches, rule.host + rule.path)
                    for matches, rule in conditions
                ),
                null_string,
            ),
            "verdict": F.coalesce(
                *(F.when(matches, rule.verdict) for matches, rule in conditions),
                null_string,
            ),
        }
    )


def train_url_model(
    labelled: DataFrame, *, max_examples: int = 10_000, penalty: float = 0.001
) -> UrlModel:
    """Train the classifier on the ``url`` and ``verdict`` columns, with L2 regularisation strength ``penalty``.

    Larger inputs are sampled down to the ``max_examples`` distinct rows with the lowest URL hashes. Rows with a null
    URL or a verdict other than ``allow`` or ``block`` are dropped.
    """
    valid = labelled.where(
        F.col("url").isNotNull() & F.col("verdict").isin("allow", "block")
    )
    examples = valid.select(
        "url", (F.col("verdict") == "block").cast("double").alias("label")
    ).distinct()
    with cached(
        examples.orderBy(F.xxhash64("url"), "url", "label").limit(max_examples)
    ) as sample:
        blocked_share = sample.agg(F.avg("label")).first()[0] or 0.0
        if blocked_share in (0, 1):
            return UrlModel(None, blocked_share)
        estimator = LogisticRegression(
            regParam=penalty, standardization=False, maxIter=40, tol=1e-4
        )
        return UrlModel(
            estimator.fit(_with_features(sample, "url", "features")), blocked_share
        )


def filter_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    model: UrlModel,
    threshold: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Add the ``apply_rules`` columns and ``block_probability``, replacing existing columns with those names.

    If no rule matches, ``verdict`` is ``block`` when the probability exceeds ``threshold`` and ``allow`` otherwise.
    Each row is classified independently from its full URL; a URL that is null or lacks ``://`` has an empty host and
    path. No shuffle is required.
    """
    if model.regression is None:
        scored = pages.withColumn("block_probability", F.lit(model.blocked_share))
    else:
        features_col = unique_column_name(pages, "features")
        probability_col = unique_column_name(pages, "chances")
        classifier = (
            model.regression.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(probability_col)
        )
        scored = (
            classifier.setPredictionCol("")
            .setRawPredictionCol("")
            .transform(_with_features(pages, url, features_col))
        )
        scored = scored.withColumn(
            "block_probability", vector_to_array(F.col(probability_col))[1]
        ).drop(features_col, probability_col)
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return apply_rules(scored, rules, url).withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )


def _url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))


def _with_features(df: DataFrame, url: str, features_col: str) -> DataFrame:
    ngrams_col = unique_column_name(df, "grams")
    hashing_tf = HashingTF(
        inputCol=ngrams_col,
        outputCol=features_col,
        numFeatures=NUM_FEATURES,
        binary=True,
    )
    ngrams = F.concat(
        _hashed_ngrams("host", url_host(url)), _hashed_ngrams("path", url_path(url))
    )
    return hashing_tf.transform(df.withColumn(ngrams_col, ngrams)).drop(ngrams_col)


def _hashed_ngrams(field: str, value: Column) -> Column:
    """Hash the n-grams of ``value`` with boundary markers, namespaced by ``field`` to separate host and path."""
    padded = F.concat(F.lit("^"), value, F.lit("$"))
    ngrams = (
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"))
        for length in NGRAM_LENGTHS
    )
    return F.transform(F.concat(*ngrams), lambda ngram: F.xxhash64(F.lit(field), ngram))
