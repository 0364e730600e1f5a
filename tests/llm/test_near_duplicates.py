"""Tests for MinHash signatures, connected components and near-duplicate clustering against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_by_key,
    make_documents_df,
    replace_words,
    prose,
    stored,
    table,
)
from tests.support import collect_sorted_tuples
from tillwise.llm import near_duplicates, queries
from tillwise.llm.arrays import mix64
from tillwise.llm.components import connected_components
from tillwise.llm.darts import EMPTY, compute_dart_signatures
from tillwise.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    assign_duplicate_clusters,
)
from tillwise.llm.shingles import cluster_by_similarity


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_clusters(texts: dict[int, str]) -> dict[int, int]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = text.lower().split()
        shingles[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)

    def is_similar(left: Counter, right: Counter) -> bool:
        intersection = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        return intersection / (left.total() + right.total() - intersection) >= 0.8

    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    return reference_components(
        texts,
        [pair for pair in candidate_pairs if is_similar(*map(shingles.get, pair))],
    )


@pytest.mark.parametrize(("size", "scale"), [(3, 0.2), (40, 1), (40, 30), (5000, 1)])
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    rng = np.random.default_rng(size)
    elements = mix64(np.arange(size))
    weights_a = scale * rng.lognormal(0, 1, size)
    weights_b = weights_a * rng.uniform(0.4, 1.8, size)
    signatures = compute_dart_signatures(
        np.tile(elements, 2),
        np.concatenate([weights_a, weights_b]),
        np.array([size, 0, size]),
        4096,
    )
    expected = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(expected, abs=0.025)
    assert (signatures == EMPTY).sum(axis=1).tolist() == [0, 4096, 0]
    assert (
        compute_dart_signatures(elements[::-1], weights_a[::-1], np.array([size]), 4096)
        == signatures[0]
    ).all()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = (
        [(node, node + 1) for node in range(-20, 20)]
        + [(999, node) for node in range(500, 700)]
        + [(800, 800)]
    )
    edges += [
        (rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(170)
    ] * 2
    expected = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        table(spark, edges, one="bigint", other="bigint")
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_job_matches_brute_force(spark, medium_data):
    expected = reference_duplicate_clusters(
        {row["doc_id"]: row["text"] for row in stored(medium_data, "documents")}
    )
    assert len(set(expected.values())) < len(expected)
    assert collect_sorted_tuples(
        queries.near_duplicate_classes(spark, medium_data)
    ) == sorted(
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    )


def test_splitting_skewed_pivots_into_blocks_preserves_clusters(
    spark, nothing_broadcast
):
    rng = random.Random(4)
    base_text = prose("base", 150)
    boilerplate = prose("boilerplate", 110)
    texts = [base_text] * 60 + [f"{boilerplate} {prose(i, 40)}" for i in range(50)]
    # Each pair of variants is too dissimilar from the base text and the other pairs, so a single edge connects it.
    for i in range(60):
        variant = replace_words(
            base_text, *rng.sample(range(5, 150, 5), rng.randint(1, 6)), mark=i
        )
        texts += [
            variant,
            replace_words(variant, *rng.sample(range(2, 150, 5), 3), mark=i),
        ]
    rng.shuffle(texts)
    skewed_settings = SimilaritySettings(bands=20, band_rows=1, block_weight=1500)
    clusters_df = assign_duplicate_clusters(
        make_documents_df(spark, texts).repartition(4), skewed_settings
    )
    assert collect_by_key(
        clusters_df, "doc_id", "class_id"
    ) == reference_duplicate_clusters(dict(enumerate(texts)))


def test_skewed_bucket_of_dissimilar_variants_scales_linearly(spark, monkeypatch):
    rng = random.Random(5)
    base_text = prose("base", 150)
    row_counts = []
    # Variants with three edits match only the base text. Those with four match nothing, except for one that is
    # connected through a truncated copy of the base text.
    texts = [
        replace_words(base_text, *rng.sample(range(5, 145, 5), 3 + i % 2), mark=i)
        for i in range(1500)
    ]
    texts += [
        base_text,
        " ".join(base_text.split()[:135]),
        replace_words(base_text, 70, 135, 140, 145),
    ]

    def spy_on_links(candidates_df, *args, original_links=near_duplicates._links):
        row_counts.append(candidates_df.count())
        return original_links(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_on_links)
    cluster_ids = collect_by_key(
        assign_duplicate_clusters(
            make_documents_df(spark, texts), SimilaritySettings(block_weight=4000)
        ),
        "doc_id",
        "class_id",
    )
    assert cluster_ids == dict(
        enumerate(
            cluster_by_similarity(SimilaritySettings().shingles(pa.array(texts)), 0.8)
        )
    )
    assert cluster_ids[1502] == cluster_ids[1500] == 0 != cluster_ids[1]
    # Each text has a few pivots, at most one per band. Comparing all pairs of blocks would shuffle it 40 times.
    within_block_rows, cross_block_rows = row_counts
    assert within_block_rows < 10 * len(texts)
    assert cross_block_rows < 2 * len(texts)


def test_similarity_threshold_shingle_weights_and_edge_cases(spark):
    base_text = prose(1, 84)
    long_text = prose("long", 200_000)
    line = prose("line", 30)
    rows = [
        (1, base_text, 1),
        (2, f"{base_text} {prose(2, 20)}", 1),
        (3, f"{prose(3, 21)} {base_text}", 3),
        (4, base_text.upper().replace(" ", "\n "), 1),
        (None, base_text, None),
        (5, None, 5),
        (6, None, 6),
        (7, "", 7),
        (8, " ", 7),
        (-9, "two words", -9),
        (10, "two  words", -9),
        (10, "two  words", -9),
        (11, "two words more", 11),
        (12, long_text, 12),
        (13, replace_words(long_text, 7), 12),
        (14, f"{long_text[: len(long_text) // 2]} {prose('other end', 100_000)}", 14),
        (15, " ".join([line] * 2), 15),
        (16, " ".join([line] * 9), 16),
    ]
    input_df = table(
        spark, rows, doc_id="bigint", text="string", root="bigint"
    ).withColumn("class_id", F.lit("stale"))
    assert collect_sorted_tuples(
        assign_duplicate_clusters(input_df), "doc_id", "class_id"
    ) == collect_sorted_tuples(input_df, "doc_id", "root")
    unweighted_df = assign_duplicate_clusters(
        input_df.where("doc_id >= 15"), SimilaritySettings(max_weight=1)
    )
    assert collect_sorted_tuples(unweighted_df, "class_id") == [(15,), (15,)]


def test_keeps_one_row_per_cluster(spark):
    rows = [
        (2, prose(1)),
        (1, replace_words(prose(1), 0)),
        (3, prose(2)),
        (3, prose(2)),
        (4, prose(2)),
        (5, "a"),
        (5, "b c"),
    ]
    rows += [(None, prose(1)), (None, prose(1)), (6, None)]
    input_df = table(spark, rows, doc_id="bigint", text="string").withColumns(
        {"root": F.lit(0), "a.b": F.lit(1)}
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[1], rows[2], *rows[6:]]
    )
