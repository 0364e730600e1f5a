"""Near-duplicate document clustering using banded DartMinHash signatures and exact verification.

1. Compute a signature for every text in one pass. Only the first of any exact duplicates is processed further.
2. Bucket texts that match in a band. A bucket's *pivot* is the member with the most collisions across all bands,
   which in a group of near-duplicates is the one closest to the original. Buckets with the same pivot are merged, so
   a text is shuffled once per pivot instead of once per band or per pair.
3. Compare each pivot's texts exactly within a task, emitting one edge per text rather than all pairs. Oversized
   pivot groups are split into blocks, with the pivot replicated to each.
4. Compare across blocks to find the remaining matches. This skips only texts that are already in the same cluster,
   and texts whose sizes and unique shingles prove that they cannot be similar.
5. Compute the clusters as the connected components of the edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.evaluation import unique_column_name
from tillwise.llm.arrays import SLICE_BYTES, to_list_array, iter_runs
from tillwise.llm.components import connected_components
from tillwise.llm.darts import compute_band_keys, compute_dart_signatures
from tillwise.llm.frames import (
    columns_except,
    iter_sorted_groups,
    with_computed_columns,
    with_lookup_columns,
)
from tillwise.llm.shingles import Shingles, cluster_by_similarity
from tillwise.operators.joins import join_lookup
from tillwise.operators.ranking import get_first_per_group
from tillwise.sources.folders import materialize

# Minimum fraction of a block's capacity that one text takes up. This caps the number of texts per block.
MIN_LOAD = 1 / 500


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are similar if the weighted Jaccard index of their ``shingle_words``-word shingles reaches ``threshold``.

    A shingle's weight is its frequency in the text, capped at ``max_weight``; a cap of 1 gives the unweighted Jaccard
    index. The signature has ``bands`` times ``band_rows`` values. With the defaults, the false negative rate is 1 in
    17,000 at the threshold and 1 in 30 billion at 0.9. ``block_weight`` is the target total shingle weight per block.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    max_weight: int | None = None
    bands: int = 32
    band_rows: int = 6
    block_weight: int = 400_000

    def shingles(self, texts: pa.Array) -> Shingles:
        """Return the weighted shingle set of each text."""
        return Shingles.of(texts, self.shingle_words, self.max_weight)


def assign_duplicate_clusters(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``class_id``, the smallest integer ``key`` among documents transitively linked by whole-text similarity.

    An existing ``class_id`` column is replaced. Case and whitespace are ignored, and a text with fewer than five words
    (or none) matches only texts with the same words. A null text matches nothing, and a null key gets a null
    ``class_id``. Rows that share a key are treated as one document, which can match on any of their texts. Empty
    input produces empty output.
    """
    duplicates = _find_duplicates(documents, similarity, key, text).withColumnRenamed(
        "root", "class_id"
    )
    return with_lookup_columns(documents, F.col(key), duplicates).withColumn(
        "class_id", F.coalesce("class_id", key)
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key per cluster (see ``assign_duplicate_clusters``) and all rows with a null key.

    If several rows share a key, the one with the longest text is kept. The columns are unchanged.
    """
    root_col = unique_column_name(documents, "root")
    count_col = unique_column_name(documents, "rows")
    duplicates = _find_duplicates(documents, similarity, key, text).withColumnRenamed(
        "root", root_col
    )
    canonical = (
        with_lookup_columns(documents, F.col(key), duplicates)
        .where(F.col(root_col).isNull())
        .drop(root_col)
    )

    # Only rows with duplicate keys need a shuffle.
    duplicate_keys = materialize(
        documents.groupBy(key)
        .agg(F.count(key).alias(count_col))
        .where(F.col(count_col) > 1)
    )
    if duplicate_keys.isEmpty():
        return canonical
    with_counts = with_lookup_columns(canonical, F.col(key), duplicate_keys)
    packed = with_counts.where(F.col(count_col) > 1).select(
        key, text, F.struct(*columns_except(documents, [])).alias(root_col)
    )
    deduplicated = get_first_per_group(
        packed, [key], [F.length(text).desc(), F.to_json(root_col)]
    ).select(f"{root_col}.*")
    return (
        with_counts.where(F.col(count_col).isNull()).drop(count_col).union(deduplicated)
    )


def _find_duplicates(
    documents: DataFrame, similarity: SimilaritySettings, key: str, text: str
) -> DataFrame:
    """Return ``node`` and ``root`` for every document that is not the root of its cluster."""
    texts = documents.select(
        F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")
    ).dropna()
    # The ticket is a surrogate key that distinguishes texts with the same id.
    texts = texts.withColumn("ticket", F.xxhash64("id", "text"))
    signatures = materialize(_compute_signatures(texts, similarity))

    digest_groups = signatures.groupBy("digest").agg(
        F.min("id").alias("original"), F.max("id").alias("last")
    )
    originals = materialize(
        digest_groups.where(F.col("original") < F.col("last")).drop("last")
    )
    signatures = with_lookup_columns(signatures, F.col("digest"), originals).withColumn(
        "original", F.coalesce("original", "id")
    )
    members = materialize(
        _find_pivot_members(signatures.where(F.col("id") == F.col("original")))
    )
    candidates = materialize(_get_member_texts(members, texts).distinct())

    members = members.withColumn(
        "load", F.greatest(F.col("size") / similarity.block_weight, F.lit(MIN_LOAD))
    )
    num_blocks = F.ceil(F.sum("load")).alias("blocks")
    skewed_pivots = materialize(
        members.groupBy("pivot").agg(num_blocks).where(F.col("blocks") > 1)
    )
    members = with_lookup_columns(members, F.col("pivot"), skewed_pivots).fillna(
        {"blocks": 1}
    )
    exact_edges = signatures.where(F.col("id") != F.col("original")).select(
        "id", "original"
    )
    duplicates = connected_components(
        exact_edges.union(_links(_assign_blocks(members), candidates, similarity))
    )
    if skewed_pivots.isEmpty():
        return duplicates

    skewed_members = members.where(F.col("blocks") > 1)
    skewed_members = _with_max_match_size(
        skewed_members, _get_member_texts(skewed_members, candidates), similarity
    )
    skewed_members = skewed_members.join(
        duplicates.toDF("id", "root"), "id", "left"
    ).withColumn("class", F.coalesce("root", "id"))
    tiles = _build_cross_block_tiles(
        materialize(_with_probe_flag(materialize(skewed_members)))
    )
    return connected_components(duplicates.union(_links(tiles, candidates, similarity)))


def _compute_signatures(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def compute_buckets(chunk: pa.Array) -> list:
        shingles = similarity.shingles(chunk)
        bands = similarity.bands
        signatures = compute_dart_signatures(
            shingles.hashes,
            shingles.weights,
            shingles.per_text,
            bands * similarity.band_rows,
        )
        buckets = to_list_array(
            compute_band_keys(signatures, bands).ravel(), np.full(len(chunk), bands)
        )
        return [buckets, shingles.totals]

    with_digest = texts.withColumn("digest", F.unhex(F.sha2("text", 256)).substr(1, 16))
    return with_computed_columns(
        with_digest,
        "text",
        {"buckets": "array<bigint>", "size": "bigint"},
        compute_buckets,
    ).drop("text")


def _find_pivot_members(signatures: DataFrame) -> DataFrame:
    """Return the texts that share a bucket with another text, once per ``pivot``, including the pivot itself."""
    entries = signatures.select(
        "ticket", "id", "size", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = entries.groupBy("bucket").agg(
        F.when(F.min("ticket") < F.max("ticket"), F.count("*")).alias("company")
    )
    entries = with_lookup_columns(
        entries, F.col("bucket"), materialize(bucket_sizes.dropna()), "inner"
    ).distinct()
    entries = materialize(
        entries.withColumn(
            "company", F.sum("company").over(Window.partitionBy("ticket"))
        )
    )
    pivots = materialize(
        entries.groupBy("bucket").agg(
            F.max(F.struct("company", "ticket"))["ticket"].alias("pivot")
        )
    )
    return (
        with_lookup_columns(entries, F.col("bucket"), pivots)
        .select("pivot", "ticket", "id", "size")
        .distinct()
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return join_lookup(
        texts,
        members.select("ticket").distinct(),
        "ticket",
        "left_semi",
        at_most=members.count(),
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block of its pivot group, and replicate the pivot to every block."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("ticket") == F.col("pivot"), all_blocks).otherwise(
        F.array(_hash_to_block(F.col("blocks")))
    )
    tiles = F.transform(blocks, lambda block: F.xxhash64("pivot", block))
    return members.select("ticket", F.explode(tiles).alias("tile"))


def _with_max_match_size(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Add ``reach``, an upper bound on the ``size`` of any text that the member could match.

    Shingles that occur in only one of the ``texts`` cannot contribute to an intersection. Members with too many unique
    shingles to match anything, such as pages that share only boilerplate, are filtered out.
    """

    def extract_shingles(chunk: pa.Array) -> list:
        shingles = similarity.shingles(chunk)
        entries = pa.StructArray.from_arrays(
            [shingles.hashes.view(np.int64), shingles.weights], ["shingle", "weight"]
        )
        return [to_list_array(entries, shingles.per_text)]

    shingled = with_computed_columns(
        texts,
        "text",
        {"shingles": "array<struct<shingle: bigint, weight: bigint>>"},
        extract_shingles,
    )
    aggregations = (
        F.count("*").alias("holders"),
        F.min("ticket").alias("ticket"),
        F.min("weight").alias("weight"),
    )
    shingles = (
        shingled.select("ticket", F.inline("shingles"))
        .groupBy("shingle")
        .agg(*aggregations)
    )
    unique_weights = (
        shingles.where(F.col("holders") == 1)
        .groupBy("ticket")
        .agg(F.sum("weight").alias("own"))
    )

    size = F.col("size")
    threshold = similarity.threshold * (1 - 1e-9)
    max_match_size = F.floor(
        (size - F.coalesce("own", F.lit(0))) * (1 + 1 / threshold) - size
    )
    return (
        members.join(unique_weights, "ticket", "left")
        .withColumn("reach", max_match_size)
        .where(F.col("reach") >= threshold * size)
    )


def _with_probe_flag(members: DataFrame) -> DataFrame:
    """Flag enough members of each pivot group as probes (``seeking``) that no pair of non-probes could add an edge.

    Given a size cutoff, texts of at least that size need not be probes if they are in the largest cluster or their
    ``reach`` is below the cutoff. The cutoff is chosen to maximise the non-probe load: each text is exempt over an
    interval of cutoffs, and a running sum totals the overlapping intervals.
    """
    cluster_loads = members.groupBy("pivot", "class").agg(F.sum("load").alias("load"))
    largest_clusters = cluster_loads.groupBy("pivot").agg(
        F.max(F.struct("load", "class"))["class"].alias("largest")
    )
    members = with_lookup_columns(
        members, F.col("pivot"), materialize(largest_clusters)
    )
    min_cutoff = F.when(F.col("class") == F.col("largest"), 0).otherwise(
        F.col("reach") + 1
    )
    size = F.col("size")

    load_deltas = F.explode(
        F.create_map(min_cutoff, F.col("load"), size + 1, -F.col("load"))
    ).alias("floor", "step")
    non_probe_load = (
        F.sum(F.sum("step"))
        .over(Window.partitionBy("pivot").orderBy("floor"))
        .alias("resting")
    )
    cutoff_loads = (
        members.where(min_cutoff <= size)
        .select("pivot", load_deltas)
        .groupBy("pivot", "floor")
        .agg(non_probe_load)
    )
    cutoffs = materialize(
        cutoff_loads.groupBy("pivot").agg(F.max_by("floor", "resting").alias("floor"))
    )
    return with_lookup_columns(members, F.col("pivot"), cutoffs).withColumn(
        "seeking", ~F.col("floor").between(min_cutoff, size)
    )


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so that each probe (``seeking``) shares a tile with every other member of its pivot group.

    Probes fill the first blocks and non-probes the rest. A tile pairs a probe block with itself or a later block.
    """
    is_probe = F.col("seeking")
    probe_blocks = F.col("first")
    other_blocks = F.col("rest")
    block_counts = (
        F.ceil(F.sum(F.col("load") * condition.cast("int")))
        for condition in (is_probe, ~is_probe)
    )
    layouts = materialize(
        members.groupBy("pivot")
        .agg(*block_counts)
        .toDF("pivot", "first", "rest")
        .where(probe_blocks > 0)
    )
    assignments = with_lookup_columns(members, F.col("pivot"), layouts, "inner").select(
        "ticket",
        "pivot",
        F.when(is_probe, _hash_to_block(probe_blocks))
        .otherwise(probe_blocks + _hash_to_block(other_blocks))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_probe, probe_blocks + other_blocks).otherwise(probe_blocks)
                - 1,
            )
        ).alias("partner"),
    )
    tile = F.xxhash64(
        "pivot", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return assignments.select("ticket", tile.alias("tile"))


def _hash_to_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("pivot", "ticket"), blocks)


def _links(
    places: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Cluster the texts in each ``tile`` by exact similarity and return edges to each local cluster's smallest id."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            ids, shingles = batch["id"].to_numpy(), similarity.shingles(batch["text"])
            root_indices = [
                start
                + cluster_by_similarity(
                    shingles.between(start, end), similarity.threshold
                )
                for start, end in iter_runs(batch["tile"].to_numpy())
            ]
            roots = ids[np.concatenate(root_indices)]
            yield pa.record_batch(
                [ids[ids != roots], roots[ids != roots]], ["node", "root"]
            )

    # Shuffle size is a poor proxy for compute cost here, so set the partition count to prevent AQE from coalescing.
    num_partitions = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = (
        candidates.join(places, "ticket")
        .repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", "id")
    )
    return partitioned.mapInArrow(find_edges, "node bigint, root bigint")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that small tiles are shingled together and no tile is split across batches."""
    buffer, buffered_bytes = [], 0
    for chunks in iter_sorted_groups(batches, "tile"):
        for chunk in chunks:
            buffer.append(chunk)
            buffered_bytes += chunk["text"].nbytes
        if buffered_bytes >= SLICE_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
