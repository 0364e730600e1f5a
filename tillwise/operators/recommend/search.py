"""Distributed top-k search of query vectors against item vectors.

Tasks score their queries by matrix multiplication and emit only the top k, so the cross join is never materialized.
Queries have the columns ``query_id`` and ``vector``; any other columns are passed through. Items have
``item_id`` and ``vector``. Results add ``position``, ``item_id`` and ``value``; ties are broken by lower item id.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.functions.evaluation import unique_column_name
from tillwise.functions.numbers import hash_bucket, held_out
from tillwise.functions.vectors import norm
from tillwise.operators.joins import get_broadcast_row_limit, join_lookup
from tillwise.operators.ranking import get_top_per_group
from tillwise.operators.recommend.matching import (
    SearchObjective,
    HighestRatings,
    ShortestDistances,
    match_batch,
    build_item_arrays,
)
from tillwise.session import choose_task_count
from tillwise.sources.folders import materialize
from tillwise.sources.tables import union_all

# Minimum and maximum number of scores to compute per task.
SCORES_PER_TASK = (1_000_000, 20_000_000_000)
# Minimum size of the first tier in a search by rating, as an item count and as a multiple of k.
FIRST_TIER_ITEMS = 8192
FIRST_TIER_LISTS = 64
# Size ratio between consecutive tiers.
TIER_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class TilingSettings:
    """Approximate per-task limits on queries from one cell and on items from a large catalogue."""

    queries: int = 10_000
    items: int = 200_000


DEFAULT_TILING = TilingSettings()


def find_exact_matches(
    queries: DataFrame,
    items: DataFrame,
    objective: SearchObjective,
    tiling: TilingSettings = DEFAULT_TILING,
) -> DataFrame:
    """Return the exact top-k matches per query. Both inputs are counted, so they should be stored or materialized.

    Small item tables are broadcast. Larger ones are sharded and co-partitioned with the queries in one shuffle,
    and the per-shard results are merged.
    """
    spark = queries.sparkSession
    num_items = items.count()
    num_shards = (
        1
        if num_items <= get_broadcast_row_limit(spark)
        else math.ceil(num_items / tiling.items)
    )
    num_tasks = choose_task_count(spark, queries.count() * num_items, *SCORES_PER_TASK)
    if num_shards > 1:
        return _merge_top_matches(
            _search_shards(
                queries, items, objective, num_shards, math.ceil(num_tasks / num_shards)
            ),
            objective,
        )
    partitioned_queries = queries.repartition(num_tasks, "query_id")
    return _search_broadcast(
        partitioned_queries,
        spark.sparkContext.broadcast(build_item_arrays(items.toArrow(), objective)),
        objective,
    )


def find_top_rated_items(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    first_tier: int | None = None,
    only_last: bool = False,
) -> DataFrame:
    """Run ``find_exact_matches`` with ``HighestRatings``, pruning items whose norm is too small to reach the top k.

    A rating is bounded by the product of the two vector norms, and most items in a large catalogue are unpopular and
    so have small norms. A query's k-th rating among the highest-norm items therefore gives the minimum norm an item
    needs to beat it. If no other item qualifies, the initial result is final; otherwise the query is rerun on the
    smallest nested tier containing all qualifying items. With ``only_last``, only rows at position ``k`` are returned.
    """
    objective = HighestRatings(k)
    num_items = items.count()

    def search(query_subset: DataFrame, item_subset: DataFrame) -> DataFrame:
        matches = find_exact_matches(query_subset, item_subset, objective)
        return matches.where(F.col("position") == k) if only_last else matches

    first_tier = first_tier or max(FIRST_TIER_ITEMS, FIRST_TIER_LISTS * k)
    num_tiers = math.floor(math.log(max(num_items / first_tier, 1), TIER_GROWTH_FACTOR))
    if not num_tiers:
        return search(queries, items)

    items_with_norm = materialize(items.withColumn("length", norm(F.col("vector"))))
    probabilities = [
        1 - first_tier * TIER_GROWTH_FACTOR**tier / num_items
        for tier in range(num_tiers)
    ]
    # The result is exact for any thresholds, so approximate quantiles are sufficient.
    norm_thresholds = sorted(
        {*items_with_norm.approxQuantile("length", probabilities, 1e-4), 0.0},
        reverse=True,
    )
    # An all-zero query ties on every item and matches the lowest ids, so include those in every tier.
    (tiebreak_max_id,) = items.orderBy("item_id").limit(k).agg(F.max("item_id")).first()

    def get_tier_items(min_norm: float) -> DataFrame:
        return items_with_norm.where(
            (F.col("length") >= min_norm) | (F.col("item_id") <= tiebreak_max_id)
        ).drop("length")

    initial_matches = materialize(search(queries, get_tier_items(norm_thresholds[0])))
    cutoffs = initial_matches.where(F.col("position") == min(k, num_items)).select(
        "query_id", "value"
    )
    required_norm = F.coalesce(
        F.try_divide(F.col("value") * (1 - 1e-9), norm(F.col("vector"))),
        F.lit(math.inf),
    )
    tier_threshold = F.coalesce(
        *[
            F.when(F.col("_needed") >= min_norm, min_norm)
            for min_norm in norm_thresholds
        ],
        F.lit(0.0),
    )
    queries_with_bound = queries.join(cutoffs, "query_id").withColumn(
        "_needed", required_norm
    )
    rerun_queries = materialize(
        queries_with_bound.select(
            *queries.columns, tier_threshold.alias("_tier")
        ).where(F.col("_tier") < norm_thresholds[0])
    )
    rerun_thresholds = sorted(
        row["_tier"] for row in rerun_queries.select("_tier").distinct().collect()
    )
    return union_all(
        initial_matches.join(rerun_queries, "query_id", "left_anti"),
        *[
            search(
                rerun_queries.where(F.col("_tier") == min_norm).drop("_tier"),
                get_tier_items(min_norm),
            )
            for min_norm in rerun_thresholds
        ],
    )


def approximate_neighbours(
    vectors: DataFrame,
    objective: ShortestDistances,
    tiling: TilingSettings = DEFAULT_TILING,
    cells_per_item: int = 20,
) -> DataFrame:
    """Find approximate nearest neighbours, with exact distances, for each item in a stored table of unit vectors.

    Cell centres are sampled randomly from the vectors, so cells are small in dense regions. Each item is
    indexed in its ``cells_per_item`` nearest cells but probes only the nearest one, so results need no
    merging across cells. The cost is O(n^1.5).
    """
    # Ties are broken by lower id, so only the first k + 1 duplicates of a vector can be returned as neighbours.
    ranked_duplicates = get_top_per_group(
        vectors, ["vector"], ["item_id"], objective.count + 1
    )
    duplicate_ranks = ranked_duplicates.select(
        "item_id", F.col("position").alias("copy")
    )
    points = materialize(vectors.join(duplicate_ranks, "item_id", "left"))

    distinct_vectors = points.where(F.col("copy") == 1).select("item_id", "vector")
    num_distinct, min_item_id = distinct_vectors.agg(
        F.count("*"), F.min("item_id")
    ).first()
    cell_size = max(2.5 * objective.count, math.sqrt(num_distinct / cells_per_item))
    centres = distinct_vectors.where(
        held_out(1 / cell_size, 0, "item_id") | (F.col("item_id") == min_item_id)
    )

    centre_queries = points.select(
        F.col("item_id").alias("query_id"),
        "vector",
        F.col("vector").alias("point"),
        "copy",
    )
    assignments = find_exact_matches(
        centre_queries,
        centres,
        ShortestDistances(cells_per_item, decimals=14, skips_own_id=False),
        tiling,
    )
    assignments = materialize(
        assignments.withColumnsRenamed({"item_id": "cell", "point": "vector"})
    )

    is_nearest_cell = F.col("position") == 1
    is_candidate = F.isnotnull("copy")
    cell_layout = materialize(
        assignments.groupBy("cell").agg(
            F.greatest(
                F.ceil(F.count_if(is_nearest_cell) / tiling.queries), F.lit(1)
            ).alias("blocks"),
            F.greatest(F.ceil(F.count_if(is_candidate) / tiling.items), F.lit(1)).alias(
                "shards"
            ),
        )
    )
    assignments = join_lookup(assignments, cell_layout, "cell")
    queries = assignments.where(is_nearest_cell).select(
        "query_id", "vector", *cell_layout.columns
    )
    items = assignments.where(is_candidate).select(
        F.col("query_id").alias("item_id"), "vector", *cell_layout.columns
    )
    return _search_tiles(
        queries,
        items,
        objective,
        merge=not cell_layout.where(F.col("shards") > 1).isEmpty(),
    )


def _search_broadcast(
    queries: DataFrame, broadcast_items: Broadcast, objective: SearchObjective
) -> DataFrame:
    schema = _result_schema(queries)
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from match_batch(
                batch, *broadcast_items.value, objective, arrow_schema
            )

    return queries.mapInArrow(search_partition, schema)


def _search_shards(
    queries: DataFrame,
    items: DataFrame,
    objective: SearchObjective,
    num_shards: int,
    num_blocks: int,
) -> DataFrame:
    """Search sharded items. Each task holds one item shard in memory and scores one query block batch by batch."""
    schema = _result_schema(queries)
    partition_col = unique_column_name(queries, "task")
    arrow_schema = to_arrow_schema(schema)
    shard_offset = hash_bucket(num_shards, 0, "item_id") * num_blocks
    query_block = hash_bucket(num_blocks, 0, "query_id")
    replicated_items = items.select(
        "item_id",
        "vector",
        F.explode(F.sequence(shard_offset, shard_offset + num_blocks - 1)).alias(
            partition_col
        ),
    )
    replicated_queries = queries.withColumn(
        partition_col,
        F.explode(
            F.sequence(
                query_block, F.lit(num_shards * num_blocks - 1), F.lit(num_blocks)
            )
        ),
    )
    combined = replicated_items.unionByName(
        replicated_queries, allowMissingColumns=True
    ).repartitionById(num_shards * num_blocks, F.col(partition_col).cast("int"))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_batches = []
        for batch in batches:
            query_start = len(batch) - batch["item_id"].null_count
            item_batches.append(batch[:query_start].select(["item_id", "vector"]))
            if query_start < len(batch):
                item_arrays = build_item_arrays(
                    pa.Table.from_batches(item_batches), objective
                )
                for query_batch in chain([batch[query_start:]], batches):
                    yield from match_batch(
                        query_batch, *item_arrays, objective, arrow_schema
                    )

    return combined.sortWithinPartitions(F.isnull("item_id")).mapInArrow(
        search_partition, schema
    )


def _search_tiles(
    queries: DataFrame, items: DataFrame, objective: SearchObjective, merge: bool
) -> DataFrame:
    """Search within each ``cell``, hashing its queries into ``blocks`` buckets and items into ``shards`` buckets."""

    def assign_bucket(bucket_count_col: str, key_col: str) -> Column:
        return F.pmod(F.xxhash64(key_col), F.col(bucket_count_col))

    def explode_buckets(bucket_count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(bucket_count_col).cast("long") - 1))

    tile_cols = ["cell", "block", "shard"]
    schema = _result_schema(queries.drop("cell", "blocks", "shards"))
    arrow_schema = to_arrow_schema(schema)
    tiled_queries = queries.withColumn(
        "block", assign_bucket("blocks", "query_id")
    ).withColumn("shard", explode_buckets("shards"))
    tiled_items = items.withColumn("block", explode_buckets("blocks")).withColumn(
        "shard", assign_bucket("shards", "item_id")
    )
    # Both sides may derive from the same DataFrame, so re-alias the columns to avoid ambiguity in the cogroup.
    tiled_items = tiled_items.select(
        *[F.col(name).alias(name) for name in (*tile_cols, "item_id", "vector")]
    )

    def search_tile(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        item_arrays = build_item_arrays(item_table, objective)
        matches = (
            match_batch(batch, *item_arrays, objective, arrow_schema)
            for batch in query_table.to_batches()
        )
        return pa.Table.from_batches(chain.from_iterable(matches), arrow_schema)

    tile_matches = (
        tiled_queries.groupBy(*tile_cols)
        .cogroup(tiled_items.groupBy(*tile_cols))
        .applyInArrow(search_tile, schema)
    )
    return _merge_top_matches(tile_matches, objective) if merge else tile_matches


def _merge_top_matches(
    partial_matches: DataFrame, objective: SearchObjective
) -> DataFrame:
    return get_top_per_group(
        partial_matches,
        ["query_id"],
        [objective.sign * F.col("value"), "item_id"],
        objective.count,
    )


def _result_schema(queries: DataFrame) -> StructType:
    passthrough_schema = queries.drop("vector").schema.toNullable()
    return (
        passthrough_schema.add("position", "integer")
        .add("item_id", "long")
        .add("value", "double")
    )
