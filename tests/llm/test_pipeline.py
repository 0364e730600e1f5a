"""Tests for the full pipeline on known cases and for every job on empty tables. Low-quality texts are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import replace_words, prose, write_corpus
from tests.support import assert_same_rows, collect_sorted_tuples
from tillwise.llm import queries
from tillwise.sources.folders import materialize


@pytest.mark.parametrize("job", [*queries.JOBS, corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, no_corpus, job):
    assert job(spark, no_corpus).collect() == []


@pytest.mark.parametrize(
    "job", [queries.embedding_neighbours, queries.archived_pages, corpus_pipeline.run]
)
def test_results_are_unchanged_with_shuffle_loss_and_broadcast_disabled(
    spark, small_data, request, job
):
    expected = job(spark, small_data).toArrow()
    request.getfixturevalue("nothing_broadcast")
    losses = request.getfixturevalue("losses")
    while not losses:
        assert_same_rows(job(spark, small_data), expected)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean = {doc_id: prose(doc_id) for doc_id in range(90)} | {90: prose("long", 3000)}
    rule_violations = {
        100: None,
        101: "",
        102: prose(1, 20),
        103: " ".join([prose(2, 10)] * 9),
    }
    content_farm = {200: prose("clean but on the farm")}
    content_farm |= {
        doc_id: prose(doc_id).replace(" ", " $ ") for doc_id in range(201, 240)
    }
    all_caps = {
        doc_id: prose(doc_id).upper().replace(" ", "!! ") for doc_id in range(300, 324)
    }
    duplicates = {
        400: clean[5],
        401: replace_words(clean[6], 60),
        402: replace_words(clean[90], 1, 2000),
    }
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": (
                "farm" if doc_id in content_farm else [None, "a", "b", "c"][doc_id % 4]
            ),
        }
        for doc_id, text in (
            clean | rule_violations | content_farm | all_caps | duplicates
        ).items()
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in clean)}
        for doc_id in [*clean, *all_caps]
        if doc_id % 2
    ]
    data_dir = write_corpus(tmp_path, documents=[*rows, rows[7]], labels=labels)

    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    expected_by_stage = [
        [*clean, 7, *all_caps, *duplicates],
        [*clean, 7, *duplicates],
        clean,
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert dict(docs_df.dtypes) == queries.TABLES["documents"]
        assert collect_sorted_tuples(docs_df, "doc_id") == [
            (doc_id,) for doc_id in sorted(expected)
        ]

    pieces = collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir), "doc_id", "piece"
    )
    assert [doc_id for doc_id, piece in pieces if piece == 0] == list(clean)
    assert {doc_id for doc_id, piece in pieces if piece} == {90}
