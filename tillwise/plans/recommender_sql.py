"""DuckDB SQL equivalents of the ``recommender`` plans that use the saved model, comparing all pairs by brute force."""

from tillwise.plans.features_sql import (
    INTERACTION_MATRIX,
    PRODUCT_RELATIVE_PRICE,
    SMOOTHED_PRODUCT_RATES,
    USER_FEATURES,
)

_RATING = "list_dot_product(user_factors.features::DOUBLE[], product_factors.features::DOUBLE[])"

_SIGNALS = f"""
SELECT product_id, purchase_per_view, relative_price
FROM ({PRODUCT_RELATIVE_PRICE}) JOIN ({SMOOTHED_PRODUCT_RATES}) USING (product_id)
"""


def _top_products_sql(users_table: str, count: int) -> str:
    return f"""
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, product_id))::INT AS position,
        product_id, rating
    FROM (SELECT user_id, product_id, {_RATING} AS rating FROM user_factors, product_factors)
    WHERE user_id IN (SELECT user_id FROM {users_table})
    QUALIFY position <= {count}"""


def _position(partition_col: str, score_col: str = "score") -> str:
    return f"(row_number() OVER (PARTITION BY {partition_col} ORDER BY round({score_col}, 9) DESC, product_id))::INT AS position"


SAVED_MODEL_ERRORS = f"""
SELECT count(miss) AS scored_pairs, count(*) - count(miss) AS cold_pairs,
    sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (
    SELECT {_RATING} - interaction AS miss
    FROM ({INTERACTION_MATRIX}) LEFT JOIN user_factors USING (user_id) LEFT JOIN product_factors USING (product_id)
)
"""

SERVING_TABLE_TOP3 = _top_products_sql("user_factors", 3)

USER_TOP_CANDIDATES = _top_products_sql("recommendation_requests", 500)

RANKED_USER_RECOMMENDATIONS = f"""
SELECT *, {_position("user_id")}
FROM (
    SELECT user_id, product_id, rating, purchase_per_view, relative_price,
        0.8 * rating / 2 + 0.1 * purchase_per_view / 0.075
        - 0.1 * abs((coalesce(habit, 0) + 1) / 2 + 0.05 - (relative_price + 5) / 10) AS score
    FROM ({USER_TOP_CANDIDATES})
    JOIN ({_SIGNALS}) USING (product_id)
    LEFT JOIN (SELECT user_id, avg_relative_price_purchased AS habit FROM ({USER_FEATURES})) USING (user_id)
)
"""

UNSEEN_RECOMMENDATIONS = f"""
SELECT user_id, product_id, score, {_position("user_id")}
FROM ({RANKED_USER_RECOMMENDATIONS}) ANTI JOIN shop_events USING (user_id, product_id)
"""

PRODUCT_UNIT_VECTORS = """
SELECT product_id, norm, [CASE WHEN norm = 0 THEN 0 ELSE entry / norm END FOR entry IN vector] AS unit_vector
FROM (SELECT *, features::DOUBLE[] AS vector, sqrt(list_dot_product(vector, vector)) AS norm FROM product_factors)
"""

SIMILAR_PRODUCTS_EXACT = f"""
WITH directions AS (SELECT * FROM ({PRODUCT_UNIT_VECTORS}) WHERE norm > 0)
SELECT anchor_id,
    (row_number() OVER (PARTITION BY anchor_id ORDER BY product_id <> anchor_id, distance, product_id))::INT
        AS position,
    product_id, distance
FROM (
    SELECT anchor.product_id AS anchor_id, other.product_id,
        round(list_distance(anchor.unit_vector, other.unit_vector), 6) AS distance
    FROM directions AS anchor, directions AS other
    WHERE anchor.product_id IN (SELECT product_id FROM recommendation_requests)
)
QUALIFY position <= 50
"""

RANKED_SIMILAR_PRODUCTS = f"""
WITH signals AS ({_SIGNALS})
SELECT *, {_position("anchor_id")}
FROM (
    SELECT anchor_id, product_id, distance, purchase_per_view, relative_price,
        0.8 * (1 - distance / sqrt(2)) + 0.1 * purchase_per_view / 0.075
        - 0.1 * abs((anchor_price + 5) / 10 + 0.05 - (relative_price + 5) / 10) AS score
    FROM ({SIMILAR_PRODUCTS_EXACT})
    JOIN signals USING (product_id)
    JOIN (SELECT product_id AS anchor_id, relative_price AS anchor_price FROM signals) USING (anchor_id)
    WHERE product_id <> anchor_id
)
"""

HYBRID_RECOMMENDATIONS = f"""
WITH paired AS (
    SELECT request_id, user_id, anchor_id, product_id, item_score, found IS NOT NULL AS matched,
        CASE WHEN matched THEN score ELSE coalesce(0.9 * min(score) OVER (PARTITION BY request_id), 0) END AS user_score
    FROM (SELECT request_id, user_id, product_id AS anchor_id FROM recommendation_requests)
    JOIN (SELECT anchor_id, product_id, score AS item_score FROM ({RANKED_SIMILAR_PRODUCTS})) USING (anchor_id)
    LEFT JOIN (
        SELECT user_id, product_id, score, true AS found FROM ({RANKED_USER_RECOMMENDATIONS})
    ) USING (user_id, product_id)
)
SELECT *, {_position("request_id", "paired_score")}
FROM (SELECT *, (item_score + user_score) / 2 AS paired_score FROM paired)
"""
