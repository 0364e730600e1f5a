"""DuckDB reference queries for the ``churn`` plans that do not require a classifier."""

CHURN_ROWS_CLEANING = """
SELECT row_index, event_type, category_id, coalesce(brand, 'other') AS brand, price, churn_1, churn_2
FROM (
    SELECT * FROM churn_rows
    QUALIFY churn_1 IS NOT NULL OR 20 * count(*) FILTER (churn_1 IS NULL) OVER () >= count(*) OVER ()
)
QUALIFY churn_2 IS NOT NULL OR 20 * count(*) FILTER (churn_2 IS NULL) OVER () >= count(*) OVER ()
"""

CHURN_FEATURE_MATRIX = """
WITH coded AS (
    SELECT *,
        (dense_rank() OVER (ORDER BY category_id) - 1)::INT AS category_index,
        (dense_rank() OVER (ORDER BY coalesce(brand, 'other')) - 1)::INT AS brand_index
    FROM churn_rows
    WHERE churn_1 IS NOT NULL AND churn_2 IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
),
extent AS (
    SELECT max(category_index) AS last_category, max(brand_index) AS last_brand, min(price) AS low, max(price) AS high,
        list_sort(list(DISTINCT event_type))[2:] AS flagged
    FROM coded
)
SELECT row_index, category_index, brand_index,
    coalesce(category_index / nullif(last_category, 0), 0) AS category_scaled,
    coalesce(brand_index / nullif(last_brand, 0), 0) AS brand_scaled,
    coalesce((price - low) / nullif(high - low, 0), 0) AS price_scaled,
    [(event_type = kind)::INT FOR kind IN flagged] AS event_type_flags,
    churn_1 AS label
FROM coded, extent
"""

CHURN_SELF_LABELS = """
SELECT user_id,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT user_session) AS sessions,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS spent,
    (epoch_us(TIMESTAMP '2019-11-01') - epoch_us(max(event_time) FILTER (event_type = 'purchase')))
        / 86400e6 AS recency,
    (user_id NOT IN (
        SELECT user_id FROM shop_events
        WHERE event_type = 'purchase' AND event_time >= TIMESTAMP '2019-11-01' AND event_time < TIMESTAMP '2019-12-01'
    ))::INT AS churned
FROM shop_events WHERE event_time < TIMESTAMP '2019-11-01' GROUP BY user_id HAVING purchases > 0
"""
