"""Tests for the quality classifier. Low-quality texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_by_key,
    make_documents_df,
    prose,
    stored,
    table,
    write_corpus,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples
from tillwise.llm import quality_classifier, queries
from tillwise.llm.quality_classifier import (
    drop_low_quality,
    fit_svm,
    extract_features,
    score_quality,
    train_quality_model,
)


def example(number: int) -> str:
    """Generate a sample text. Every third one is low quality: all caps, or with each word repeated three times."""
    words = prose(number, 60).split()
    if number % 3:
        return " ".join(words)
    return " ".join(
        f"{word.upper()}!!" if number % 2 else f"{word} {word} {word}" for word in words
    )


def labels(spark, count: int):
    return table(
        spark,
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(count)],
        doc_id="bigint",
        quality="int",
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        make_documents_df(spark, map(example, range(90))), labels(spark, 90)
    )


def test_features_do_not_depend_on_neighbouring_texts():
    texts = ["one one", "one Two 3!", None, " ", "3! Ünï"]
    features, feature_counts = extract_features(pa.array(texts))
    unbatched = [
        extract_features(pa.array([text], pa.string()))[0].tolist() for text in texts
    ]
    assert [
        part.tolist() for part in np.split(features, feature_counts.cumsum()[:-1])
    ] == unbatched
    assert unbatched[2] == unbatched[3] == []


def test_svm_converges_to_hinge_loss_optimum(monkeypatch):
    monkeypatch.setattr(quality_classifier, "TOLERANCE", 1e-5)
    monkeypatch.setattr(quality_classifier, "MAX_EPOCHS", 2000)
    rng = np.random.default_rng(3)
    indicators = rng.random((60, 12)) < 0.4
    is_positive = indicators[:, :4].sum(axis=1) + rng.normal(0, 0.7, 60) > 1.6
    svm = fit_svm([np.flatnonzero(row) for row in indicators], is_positive, cost=1.0)

    pos_counts = indicators[is_positive].sum(axis=0) + 1
    neg_counts = indicators[~is_positive].sum(axis=0) + 1
    scaled = indicators * np.log(
        (pos_counts / pos_counts.sum()) / (neg_counts / neg_counts.sum())
    )
    inputs = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(1e-9), np.ones(60)]
    )
    signed_inputs = inputs * np.where(is_positive, 1, -1)[:, None]
    duals = np.zeros(60)
    for _ in range(40_000):
        duals = np.clip(
            duals + (1 - signed_inputs @ (signed_inputs.T @ duals)) / 120, 0, 1
        )
    assert [*svm.weights[:12], svm.bias] == pytest.approx(
        signed_inputs.T @ duals, abs=0.01
    )


def test_drops_unseen_low_quality_texts_and_preserves_other_columns(spark, model):
    unseen_df = make_documents_df(spark, map(example, range(300, 360))).withColumn(
        "score", F.lit("mine")
    )
    filtered_df = drop_low_quality(unseen_df, model)
    assert collect_sorted_tuples(filtered_df, "doc_id", "score") == [
        (i, "mine") for i in range(60) if i % 3
    ]
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_scores_null_and_blank_texts_and_does_not_truncate_long_texts(spark, model):
    long_text = " ".join([example(1)] * 5000)
    docs_df = make_documents_df(
        spark, [None, "", " \n", long_text, f"{long_text} {example(3)}"]
    )
    scores = collect_by_key(score_quality(docs_df, model), "doc_id", "score")
    assert 0 < scores[0] == scores[1] == scores[2] < 1
    assert 0 < scores[4] < scores[3] < 1


def test_model_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, model
):
    docs_df = make_documents_df(spark, map(example, range(94)))
    invalid_df = table(
        spark,
        [(90, None), (91, 2), (92, 0), (92, 1), (None, 1), (999, 0)],
        key="bigint",
        label="int",
    )
    labels_df = labels(spark, 90).union(labels(spark, 9)).union(invalid_df)
    retrained = train_quality_model(docs_df.union(docs_df).repartition(5), labels_df)
    assert retrained.bias == model.bias
    assert (retrained.weights == model.weights).all()


@pytest.mark.parametrize(
    ("bound", "score"),
    [({"max_indicators": 1}, [1 / 2]), ({"max_examples": 1}, [1 / 3, 2 / 3])],
)
def test_sample_missing_a_class_falls_back_to_class_prior(spark, bound, score):
    docs_df = make_documents_df(spark, map(example, range(9)))
    scores_df = (
        score_quality(docs_df, train_quality_model(docs_df, labels(spark, 9), **bound))
        .select("score")
        .distinct()
    )
    assert collect_sorted_tuples(scores_df) in [
        [(pytest.approx(prior),)] for prior in score
    ]


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_data, tmp_path
):
    scored_df = queries.quality_scores(spark, medium_data)
    held_out = {
        doc_id
        for doc_id, is_held_out in collect_by_key(
            scored_df, "doc_id", "held_out"
        ).items()
        if is_held_out
    }
    doc_ids = [row["doc_id"] for row in stored(medium_data, "documents")]
    assert held_out == {
        doc_id for doc_id in doc_ids if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }

    label_rows = stored(medium_data, "labels")
    predicted = collect_by_key(scored_df, "doc_id", "predicted")
    assert (
        np.mean(
            [
                predicted[row["doc_id"]] == row["quality"]
                for row in label_rows
                if row["doc_id"] in held_out
            ]
        )
        > 0.97
    )

    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out)}
        for row in label_rows
    ]
    flipped_data_dir = write_corpus(
        tmp_path, documents=stored(medium_data, "documents"), labels=flipped_labels
    )
    assert_same_rows(queries.quality_scores(spark, flipped_data_dir), scored_df)
