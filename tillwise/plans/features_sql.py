"""DuckDB SQL equivalents of the ``features`` plans."""

from tillwise.plans.exploration_sql import CART_DEDUPLICATION

_COUNTS = """
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases"""

_RAW_RATES = """
    purchases / nullif(views, 0) AS purchase_per_view,
    carts / nullif(views, 0) AS cart_per_view,
    CASE WHEN carts = 0 THEN purchases ELSE purchases / carts END AS purchase_per_cart"""


def _smoothed_rates_sql(min_views: int, min_carts: int) -> str:
    rate_specs = [
        ("purchase_per_view", "own.purchases", "own.views", min_views),
        ("cart_per_view", "own.carts", "own.views", min_views),
        ("purchase_per_cart", "own.purchases", "own.carts", min_carts),
    ]
    return ", ".join(
        f"""CASE WHEN {n} = 0 THEN wider.{rate} WHEN {n} < {min_n} THEN ({conversions} + wider.{rate} * ({min_n} - {n})) / {min_n}
            ELSE {conversions} / {n} END AS {rate}"""
        for rate, conversions, n, min_n in rate_specs
    )


GLOBAL_FUNNEL_RATES = f"""
SELECT {_COUNTS},
    purchases / nullif(views, 0) AS purchase_per_view,
    carts / nullif(views, 0) AS cart_per_view,
    purchases / nullif(carts, 0) AS purchase_per_cart
FROM shop_events
"""

PRODUCT_FEATURES = f"""
WITH counted AS ({CART_DEDUPLICATION}),
homes AS (
    SELECT product_id, first(category_id ORDER BY event_time, category_id) AS home
    FROM counted WHERE category_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, home AS category_id, min(category_code) FILTER (counted.category_id = home) AS category_code,
    {_COUNTS}, avg(price) AS price, min(event_time) AS first_date, max(event_time) AS last_date, {_RAW_RATES}
FROM counted LEFT JOIN homes USING (product_id) GROUP BY product_id, home
"""

TOP_PURCHASED_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY purchases DESC, product_id))::INT AS position,
    product_id, views, carts, purchases, price
FROM ({PRODUCT_FEATURES}) QUALIFY position <= 50
"""

CATEGORY_FEATURES = f"""
WITH counted AS ({CART_DEDUPLICATION}),
launches AS (
    SELECT first(category_id ORDER BY event_time, category_id) FILTER (category_id IS NOT NULL) AS home,
        first(price ORDER BY event_time, price) FILTER (price IS NOT NULL) AS first_price
    FROM counted GROUP BY product_id
)
SELECT *, (SELECT avg(first_price) FROM launches WHERE home = category_id) AS average_price
FROM (
    SELECT category_id, min(category_code) AS category_code, count(DISTINCT product_id) AS number_of_products,
        {_COUNTS}, {_RAW_RATES}
    FROM counted WHERE category_id IS NOT NULL GROUP BY category_id
)
"""

PRODUCT_RELATIVE_PRICE = f"""
WITH priced AS (
    SELECT product_id, category_id, price FROM ({PRODUCT_FEATURES}) WHERE category_id IS NOT NULL AND price IS NOT NULL
),
ladders AS (SELECT category_id, list(price ORDER BY price) AS prices, count(*) AS n FROM priced GROUP BY category_id)
SELECT product_id, category_id, price,
    prices[ceil(0.25 * n)::INT] AS q1, prices[ceil(0.5 * n)::INT] AS median, prices[ceil(0.75 * n)::INT] AS q3,
    greatest(-5, least(5, (price - median) / greatest(1, q3 - q1))) AS relative_price
FROM priced JOIN ladders USING (category_id)
"""

_RELATIVE_PRICES = (
    f"(SELECT product_id, relative_price FROM ({PRODUCT_RELATIVE_PRICE}))"
)

USER_FEATURES = f"""
SELECT user_id, {_COUNTS},
    count(DISTINCT product_id) FILTER (event_type = 'view') AS distinct_products_viewed,
    count(DISTINCT product_id) FILTER (event_type = 'cart') AS distinct_products_carted,
    count(DISTINCT product_id) FILTER (event_type = 'purchase') AS distinct_products_purchased,
    avg(price) FILTER (event_type = 'view') AS average_price_viewed,
    avg(price) FILTER (event_type = 'purchase') AS average_price_purchased,
    avg(relative_price) FILTER (event_type = 'view') AS avg_relative_price_viewed,
    avg(relative_price) FILTER (event_type = 'purchase') AS avg_relative_price_purchased,
    min(event_time) AS first_date,
    max(event_time) AS last_date,
    CASE WHEN views = 0 THEN purchases ELSE purchases / views END AS purchase_per_view,
    CASE WHEN views = 0 THEN carts ELSE carts / views END AS cart_per_view,
    CASE WHEN carts = 0 THEN purchases ELSE purchases / carts END AS purchase_per_cart
FROM ({CART_DEDUPLICATION}) LEFT JOIN {_RELATIVE_PRICES} USING (product_id) GROUP BY user_id
"""

SMOOTHED_CATEGORY_RATES = f"""
SELECT category_id, own.views, own.carts, own.purchases, {_smoothed_rates_sql(2000, 200)}
FROM ({CATEGORY_FEATURES}) AS own, ({GLOBAL_FUNNEL_RATES}) AS wider
"""

SMOOTHED_PRODUCT_RATES = f"""
SELECT product_id, category_id, own.views, own.carts, own.purchases, {_smoothed_rates_sql(1000, 100)}
FROM ({PRODUCT_FEATURES}) AS own JOIN ({SMOOTHED_CATEGORY_RATES}) AS wider USING (category_id)
"""

_WEIGHTED_EVENTS = f"""
SELECT *, (epoch_us(max(event_time) OVER ()) - epoch_us(event_time)) / 86400e6 AS recency,
    pow(0.5, recency / 20) AS recency_coef
FROM ({CART_DEDUPLICATION})
"""

WEIGHTED_PRICED_EVENTS = f"""
SELECT event_time, event_type, product_id, user_id, user_session, relative_price, recency, recency_coef
FROM ({_WEIGHTED_EVENTS}) LEFT JOIN {_RELATIVE_PRICES} USING (product_id)
"""

INTERACTION_MATRIX = f"""
SELECT user_id, product_id,
    coalesce(sum(recency_coef) FILTER (event_type = 'view'), 0) AS views,
    coalesce(sum(recency_coef) FILTER (event_type = 'cart'), 0) AS carts,
    coalesce(sum(recency_coef) FILTER (event_type = 'purchase'), 0) AS purchases,
    least(2, log10(1 + 0.1 * views + 0.3 * carts + purchases)) AS interaction
FROM ({_WEIGHTED_EVENTS}) GROUP BY user_id, product_id
"""

STRONGEST_INTERACTIONS = f"""
SELECT (row_number() OVER (ORDER BY round(interaction, 9) DESC, user_id, product_id))::INT AS position, *
FROM ({INTERACTION_MATRIX}) QUALIFY position <= 20
"""

REQUESTED_USER_HISTORY = f"""
SELECT * EXCLUDE (interaction),
    (row_number() OVER (PARTITION BY user_id ORDER BY round(purchases, 9) DESC, product_id))::INT AS position
FROM ({INTERACTION_MATRIX}) WHERE user_id IN (SELECT user_id FROM recommendation_requests)
"""
