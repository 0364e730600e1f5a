"""Candidate generation from the factor model: top products per user and nearest neighbours per product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.vectors import divide_vector, norm
from tillwise.operators.recommend.factors import FactorModel
from tillwise.operators.recommend.matching import ShortestDistances
from tillwise.operators.recommend.search import (
    approximate_neighbours,
    find_exact_matches,
    find_top_rated_items,
)
from tillwise.sources.folders import materialize

NUM_USER_CANDIDATES = 500
# A similar-products list has 50 entries, including the viewed product itself.
NUM_NEIGHBOURS = 49


def recommend_top_products(
    model: FactorModel, k: int, users: DataFrame | None = None, only_last: bool = False
) -> DataFrame:
    """Return the top ``k`` products by ``rating`` for each of the distinct ``users`` present in the model.

    ``users`` defaults to all users in the model, and any extra columns it has are preserved. If ``only_last``
    is set, only the rows at position ``k`` are returned.
    """
    user_factors = (
        model.users
        if users is None
        else materialize(model.users.join(users, "user_id"))
    )
    queries = user_factors.withColumnsRenamed(
        {"user_id": "query_id", "features": "vector"}
    )
    matches = find_top_rated_items(
        queries, model.products.toDF("item_id", "vector"), k, only_last=only_last
    )
    return matches.withColumnsRenamed(
        {"query_id": "user_id", "item_id": "product_id", "value": "rating"}
    )


def normalise_factors(product_factors: DataFrame) -> DataFrame:
    """Return each product's ``norm`` and its features scaled to unit length. Zero vectors are left unchanged."""
    with_norm = product_factors.withColumn("norm", norm(F.col("features")))
    return with_norm.select(
        "product_id",
        "norm",
        divide_vector(F.col("features"), F.col("norm")).alias("unit_vector"),
    )


def find_nearest_products(
    product_factors: DataFrame,
    anchors: DataFrame,
    k: int = NUM_NEIGHBOURS,
    approximate: bool = False,
) -> DataFrame:
    """Find the ``k`` nearest other products, by unit-vector distance, for each ``product_id`` in ``anchors``.

    Exact search compares each anchor with every product. For ``approximate``, see ``find_approx_nearest_products``.
    """
    unit_vectors = _get_nonzero_unit_vectors(product_factors)
    objective = ShortestDistances(k)
    anchor_ids = anchors.select(F.col("product_id").alias("item_id")).distinct()
    queries = materialize(unit_vectors.join(anchor_ids, "item_id")).toDF(
        "query_id", "vector"
    )
    if approximate:
        return _to_neighbours(
            approximate_neighbours(unit_vectors, objective).join(
                queries, "query_id", "left_semi"
            )
        )
    return _to_neighbours(find_exact_matches(queries, unit_vectors, objective))


def find_approx_nearest_products(
    product_factors: DataFrame, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Approximate ``find_nearest_products`` for the whole catalogue. A few true neighbours may be missed."""
    return _to_neighbours(
        approximate_neighbours(
            _get_nonzero_unit_vectors(product_factors), ShortestDistances(k)
        )
    )


def prepend_anchors(neighbours: DataFrame, anchor_factors: DataFrame) -> DataFrame:
    """Prepend each anchor with a non-zero vector to its own neighbour list, at distance 0."""
    anchors = anchor_factors.where(norm(F.col("features")) > 0).select(
        F.col("product_id").alias("anchor_id"),
        F.lit(1).alias("position"),
        "product_id",
        F.lit(0.0).alias("distance"),
    )
    return anchors.unionByName(neighbours.withColumn("position", F.col("position") + 1))


def collect_ordered_list(*fields: str) -> Column:
    """Aggregate the rows of a small group into an array of structs ordered by ``position``."""
    ordered = F.sort_array(F.collect_list(F.struct("position", *fields)))
    return F.transform(ordered, lambda entry: entry.dropFields("position"))


def build_neighbour_lists(product_factors: DataFrame) -> DataFrame:
    """Return one row per product with its ``unit_vector`` and an array of its approximate nearest ``neighbours``."""
    neighbour_lists = (
        find_approx_nearest_products(product_factors)
        .groupBy("anchor_id")
        .agg(collect_ordered_list("product_id", "distance").alias("found"))
    )
    return (
        normalise_factors(product_factors)
        .join(
            neighbour_lists.withColumnRenamed("anchor_id", "product_id"),
            "product_id",
            "left",
        )
        .select(
            "product_id",
            "unit_vector",
            F.coalesce("found", F.array()).alias("neighbours"),
        )
    )


def _get_nonzero_unit_vectors(product_factors: DataFrame) -> DataFrame:
    """Return the unit vectors to search. Zero vectors have no direction and are excluded as queries and neighbours."""
    nonzero_factors = normalise_factors(product_factors).where(F.col("norm") > 0)
    return materialize(
        nonzero_factors.select(
            F.col("product_id").alias("item_id"), F.col("unit_vector").alias("vector")
        )
    )


def _to_neighbours(matches: DataFrame) -> DataFrame:
    return matches.withColumnsRenamed(
        {"query_id": "anchor_id", "item_id": "product_id", "value": "distance"}
    )
