"""Tests for language identification against a byte-by-byte prediction by partial matching (PPM) reference."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_key, make_documents_df, prose, stored, table
from tests.support import collect_sorted_tuples
from tillwise.llm import queries
from tillwise.llm.language_id import identify_language, train_language_model

SYLLABLES = {
    "aa": "ka ki ko ta ti to ré".split(),
    "bb": "ka lu mo schä ti ü ng".split(),
    "cc": "да ко ти ми".split(),
}
TRAINING = [
    (language, prose(seed, 40, syllables))
    for language, syllables in SYLLABLES.items()
    for seed in range(6)
]


def iter_contexts(text: str, order: int):
    padded = b"\xff" * order + text.encode()
    for end in range(order, len(padded)):
        yield [padded[end - length : end] for length in range(order, -1, -1)], padded[
            end
        ]


def reference_code_length(text: str, training_texts: list[str], order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for training_text in training_texts:
        for contexts, byte in iter_contexts(training_text, order):
            for context in contexts:
                counts_by_context[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text, order):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def train(spark, **kwargs):
    invalid_rows = [(None, "no language"), ("dd", None), ("ee", "")]
    return train_language_model(
        table(spark, TRAINING + invalid_rows, lang="string", text="string").repartition(
            3
        ),
        **kwargs,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


def assert_exact_code_lengths(spark, model):
    order = model.frequent.order
    texts = [
        "k",
        "zq 😀 x",
        *["да ka ü"] * 9,
        *(prose("new", 15, syllables) for syllables in SYLLABLES.values()),
    ]
    rows = sorted(
        identify_language(
            make_documents_df(spark, [None, "", *texts]).repartition(3), model
        ).collect()
    )
    assert [row[1:] for row in rows[:2]] == [
        (None, "und", 0.0, None),
        ("", "und", 0.0, None),
    ]
    assert [row.text for row in rows[2:]] == texts
    for row in rows[2:]:
        texts_by_language = {
            name: [text for language, text in TRAINING if language == name]
            for name in SYLLABLES
        }
        bits = {
            name: reference_code_length(row.text, training_texts, order)
            for name, training_texts in texts_by_language.items()
        }
        assert row.lang_pred == min(bits, key=bits.get)
        assert row.bits_per_byte * len(row.text.encode()) == pytest.approx(
            bits[row.lang_pred]
        )
        assert row.score == pytest.approx(
            1
            / sum(
                2 ** (bits[row.lang_pred] - code_length)
                for code_length in bits.values()
            )
        )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order):
    assert_exact_code_lengths(spark, train(spark, order=order))


@pytest.mark.parametrize(("bound", "plan"), [(150, "nothing_broadcast"), (0, "spark")])
def test_code_lengths_match_reference_above_broadcast_limit(
    spark, request, bound, plan
):
    request.getfixturevalue(plan)
    split_model = train(spark, broadcast_nodes=bound)
    assert (
        bound / 2
        <= sum(map(len, split_model.frequent.bits))
        <= bound
        < split_model.rare.count()
    )
    assert_exact_code_lengths(spark, split_model)


def test_probabilities_sum_to_one(model):
    assert model.rare is None
    for context in (b"kat", b" ti", b"qqk", b"qqq"):
        lengths = model.frequent.code_lengths(
            int.from_bytes(context) << 8 | np.arange(256)
        )
        assert [np.exp2(-bits).sum() for bits in lengths] == pytest.approx(
            [1] * len(SYLLABLES)
        )


def test_handles_edge_case_texts(spark, model):
    mixed_language_text = (
        f"{prose(1, 100_000, SYLLABLES['aa'])} {prose(1, 300_000, SYLLABLES['cc'])}"
    )
    input_df = make_documents_df(
        spark, [None, "", "12 ?! 😀", mixed_language_text]
    ).withColumn("score", F.lit("stale"))
    assert model.languages == list(SYLLABLES)
    assert collect_sorted_tuples(
        identify_language(input_df, model), "doc_id", "lang_pred", "score"
    ) == [
        *((doc_id, "und", 0.0) for doc_id in range(3)),
        (3, "cc", 1.0),
    ]


def test_breaks_ties_alphabetically_and_returns_und_without_training_data(spark):
    tied_df = table(
        spark, [("zz", "same text"), ("yy", "same text")], lang="string", text="string"
    )
    for training_df, expected in (
        (tied_df, ("yy", 0.5)),
        (tied_df.limit(0), ("und", 0.0)),
    ):
        assert (
            collect_sorted_tuples(
                identify_language(tied_df, train_language_model(training_df)),
                "lang_pred",
                "score",
            )
            == [expected] * 2
        )


def test_job_is_accurate_on_held_out_documents(spark, medium_data):
    predicted = collect_by_key(
        queries.document_languages(spark, medium_data).where("held_out"),
        "doc_id",
        "lang_pred",
    )
    actual = {row["doc_id"]: row["lang"] for row in stored(medium_data, "documents")}
    assert 0.25 < len(predicted) / len(actual) < 0.42
    assert (
        np.mean([actual[doc_id] == language for doc_id, language in predicted.items()])
        > 0.98
    )
