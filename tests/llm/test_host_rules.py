"""Tests for document quality metrics, the beta prior and host-level filtering."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_by_key,
    query_corpus,
    make_documents_df,
    prose,
    table,
)
from tests.support import assert_same_rows, collect_sorted_tuples
from tillwise.llm import queries, queries_sql
from tillwise.llm.host_rules import (
    METRIC_COLUMNS,
    check_documents,
    drop_rejected,
    fit_prior,
    compute_host_failure_rates,
)

# Counts per text: words, word characters, symbols, duplicate lines and words in repeated n-grams.
EXPECTED_METRICS = {
    None: (0, 0, 0, 0, 0),
    "": (0, 0, 0, 0, 0),
    " \n \n\t\r\n": (0, 0, 0, 0, 0),
    " a\x0bb\x0cc\u00a0d 😀 ": (4, 6, 0, 0, 0),
    "#1 <b>|&": (2, 7, 5, 0, 0),
    "x\ny\nx\n\n\nx \nx": (5, 5, 0, 2, 0),
    "a a a": (3, 3, 0, 0, 0),
    "a a a a": (4, 4, 0, 0, 4),
    "a b c d A b c\nd e a b c": (12, 12, 0, 0, 10),
}


def make_host_documents(spark):
    """Create documents for 20 typical hosts, a spam host with five clean pages and a tiny host with a noisy failure rate."""
    spam_text = prose("junk").replace(" ", " | ")
    counts = {f"site{i}": (27 - i % 7, 3 + i % 7) for i in range(20)}
    counts |= {"farm": (5, 95), "unlucky": (1, 2), None: (1, 9)}
    rows = [
        (host, text)
        for host, (num_clean, num_spam) in counts.items()
        for text in [prose(host)] * num_clean + [spam_text] * num_spam
    ]
    return table(
        spark,
        [*rows, ("site0", None), (None, "too short")],
        source="string",
        text="string",
    )


def test_metrics_for_edge_case_texts(spark):
    metrics_df = check_documents(
        make_documents_df(spark, EXPECTED_METRICS).withColumn("N_WORDS", F.lit("stale"))
    )
    assert {
        text: tuple(values)
        for text, *values in metrics_df.select("text", *METRIC_COLUMNS).collect()
    } == EXPECTED_METRICS


def test_base_rules_at_thresholds_and_on_long_text(spark):
    def make_repetitive_text(num_words: int) -> str:
        return f"{prose(1, num_words)} {prose(2, 100 - 2 * num_words)} {prose(1, num_words)}"

    long_text = " ".join(map(str, range(400_000)))
    texts = [
        prose(0, 49),
        prose(0, 50),
        make_repetitive_text(25),
        make_repetitive_text(26),
        f"{long_text} 0 1 2",
    ]
    metrics_df = check_documents(make_documents_df(spark, texts))
    assert collect_sorted_tuples(
        metrics_df, "doc_id", "n_words", "n_repeat_words", "base_failed"
    ) == [
        (0, 49, 0, True),
        (1, 50, 0, False),
        (2, 100, 50, False),
        (3, 100, 52, True),
        (4, 400_003, 6, False),
    ]


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 200, 4000)
    failures = rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts)))
    prior = fit_prior(
        table(
            spark,
            zip(doc_counts, failures, strict=True),
            documents="bigint",
            failures="bigint",
        )
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 15), rel=0.1)


def test_shrinkage_is_stronger_for_small_hosts(spark):
    rates = collect_by_key(
        compute_host_failure_rates(check_documents(make_host_documents(spark))),
        "host",
        "host_failure_rate",
    )
    assert None not in rates
    assert 0.9 < rates["farm"] < 0.95
    assert rates["site1"] < rates["unlucky"] < 0.55


@pytest.mark.parametrize("plan", ["spark", "nothing_broadcast"])
def test_drops_entire_spam_host_and_preserves_columns(spark, request, plan):
    request.getfixturevalue(plan)
    input_df = make_host_documents(spark).where("source IS NULL OR source != 'unlucky'")
    input_df = input_df.withColumns({"kept": F.lit("mine"), "a.b": F.lit(1)})
    filtered_df = drop_rejected(input_df)
    assert filtered_df.columns == input_df.columns
    assert collect_sorted_tuples(filtered_df.select("kept").distinct()) == [("mine",)]
    assert dict(filtered_df.groupBy("source").count().collect()) == {None: 10} | {
        f"site{i}": 30 for i in range(20)
    }


def test_job_matches_sql_and_keeps_typical_hosts(spark, medium_data):
    result_df = queries.rule_verdicts(spark, medium_data)
    assert_same_rows(
        result_df.drop("kept", "host_failure_rate"),
        query_corpus(medium_data, queries_sql.DOCUMENT_METRICS),
    )
    assert result_df.where("kept = base_failed").isEmpty()
