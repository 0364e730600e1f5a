"""Document quality filters based on text metrics and per-host failure rates.

Hosts with mostly low-quality content are dropped entirely, including pages that pass every rule. Small samples are
noisy, so each host's failure rate is shrunk towards the global rate using a beta prior fitted to all hosts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    Words,
    to_utf8_bytes,
    hash_windows,
    mix64,
    run_starts,
    span_sums,
)
from tillwise.llm.frames import (
    filter_by_computed,
    with_computed_columns,
    with_lookup_columns,
)
from tillwise.sources.folders import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
METRIC_COLUMNS = dict.fromkeys(
    ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], "bigint"
)

# Minimum prior weight in documents, so that a single page cannot get a host rejected, however much hosts differ.
MIN_PRIOR_STRENGTH = 2.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    The first two reject a document outright. Failing any document rule counts towards the host's failure rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    mean_word_length: tuple[float, float] = (3.0, 10.0)
    max_dup_lines_per_word: float = 0.03
    max_host_failure_rate: float = 0.5

    @property
    def host_fails(self) -> Column:
        """Whether ``host_failure_rate`` exceeds the threshold. False if the rate is null."""
        return F.coalesce(
            F.col("host_failure_rate") > self.max_host_failure_rate, F.lit(False)
        )


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, with expected rate ``mean`` and a pseudo-count of ``strength`` documents."""

    mean: float
    strength: float


def check_documents(
    documents_df: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add metrics over each full text and rule failure flags, replacing existing columns with the same names.

    Words are split on ASCII whitespace. A null or blank text scores 0 on every metric and fails.

    - ``n_words``, ``word_chars``: the number of words and their total length in code points
    - ``n_symbols``: the number of characters that are in ``SYMBOLS``
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once in the text
    - ``base_failed``: too short or too repetitive; ``any_failed``: at least one rule failed
    """
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    soft_failed = (
        (F.col("n_symbols") > rules.max_symbols_per_word * n_words)
        | ~F.col("word_chars").between(
            *(length * n_words for length in rules.mean_word_length)
        )
        | (F.col("n_dup_lines") > rules.max_dup_lines_per_word * n_words)
    )
    metrics_df = with_computed_columns(
        documents_df, text, METRIC_COLUMNS, _compute_text_metrics
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "any_failed": base_failed | soft_failed}
    )


def apply_host_rules(
    checked_df: DataFrame,
    rates_df: DataFrame,
    rules: QualityRules = QualityRules(),
    host: str = "source",
) -> DataFrame:
    """Join ``host_failure_rate`` from ``rates_df`` and add a ``kept`` flag, replacing columns with the same names.

    A document is kept unless it is ``base_failed`` or its host's failure rate exceeds the threshold. If the host is
    null or has no rate, only ``base_failed`` applies. Empty input produces empty output.
    """
    joined_df = with_lookup_columns(
        checked_df, F.col(host), rates_df.select("host", "host_failure_rate")
    )
    return joined_df.withColumn("kept", ~F.col("base_failed") & ~rules.host_fails)


def drop_rejected(
    documents_df: DataFrame,
    rules: QualityRules = QualityRules(),
    host: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the documents that ``apply_host_rules`` would keep, with their original columns.

    Text metrics are computed twice, once for host rates and once for filtering, to avoid materializing the texts.
    The texts are shuffled only if the rejected hosts alone are too many to broadcast.
    """
    rates_df = compute_host_failure_rates(
        check_documents(documents_df.select(host, text), rules, text), host
    )
    bad_hosts_df = rates_df.where(rules.host_fails).select("host", "host_failure_rate")

    def apply_checks(df: DataFrame) -> DataFrame:
        return check_documents(
            with_lookup_columns(df, F.col(host), bad_hosts_df).where(~rules.host_fails),
            rules,
            text,
        )

    return filter_by_computed(
        documents_df, apply_checks, ~F.col("base_failed"), [host, text]
    )


def compute_host_failure_rates(
    checked_df: DataFrame, host: str = "source"
) -> DataFrame:
    """Compute ``documents``, ``failures`` and the posterior mean ``host_failure_rate`` for each non-null ``host``.

    Rows are not deduplicated before counting. Partial aggregation runs before the shuffle.
    """
    aggs = F.count("*").alias("documents"), F.count_if("any_failed").alias("failures")
    hosts_df = materialize(
        checked_df.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(*aggs)
    )
    prior = fit_prior(hosts_df)
    posterior_mean = (F.col("failures") + prior.mean * prior.strength) / (
        F.col("documents") + prior.strength
    )
    return hosts_df.withColumn("host_failure_rate", posterior_mean)


def fit_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to per-host ``documents`` and ``failures`` by the method of moments (Kleinman, 1973).

    If there is no overdispersion between hosts, the prior strength is the total number of documents.
    """
    size = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    sums = [
        F.sum(term)
        for term in (size, failures, size * size, failures * failures / size)
    ]
    num_hosts, total_docs, total_failures, squared_sizes, squared_failures = (
        hosts_df.agg(F.count("*"), *sums).first()
    )
    if not num_hosts:
        return BetaPrior(0.0, MIN_PRIOR_STRENGTH)
    mean = total_failures / total_docs
    variance = mean * (1 - mean)
    overdispersion = (
        squared_failures - mean * total_failures - variance * (num_hosts - 1)
    )
    max_overdispersion = variance * (
        total_docs - squared_sizes / total_docs - (num_hosts - 1)
    )
    strength = (
        max_overdispersion / overdispersion - 1 if overdispersion > 0 else total_docs
    )
    return BetaPrior(mean, max(min(strength, total_docs), MIN_PRIOR_STRENGTH))


def _compute_text_metrics(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    vocab_bytes, byte_lengths = to_utf8_bytes(words.vocabulary)
    char_counts = pc.utf8_length(words.vocabulary).to_numpy()
    symbol_counts = span_sums(
        np.isin(vocab_bytes, list(SYMBOLS), kind="table"), byte_lengths
    )
    return [
        words.per_text,
        span_sums(char_counts[words.codes], words.per_text),
        span_sums(symbol_counts[words.codes], words.per_text),
        _count_duplicate_lines(texts),
        span_sums(_in_repeated_window(words), words.per_text),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.from_lists(pc.split_pattern(texts.fill_null(""), "\n"))
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )
    line_keys = np.sort((lines.owners << 32 | lines.codes)[non_blank[lines.codes]])
    return np.bincount(line_keys[~run_starts(line_keys)] >> 32, minlength=len(texts))


def _in_repeated_window(words: Words) -> np.ndarray:
    text_ids = words.owners
    window_hashes, starts = hash_windows(
        mix64(text_ids << 32 | words.codes), text_ids, REPEAT_WINDOW
    )
    _, inverse, counts = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated
