"""DuckDB SQL equivalents of the ``exploration`` plans."""

EVENT_LOG_OVERVIEW = """
SELECT
    count(*) AS events,
    count(*) - count(category_id) AS null_category_id,
    count(*) - count(category_code) AS null_category_code,
    count(*) - count(brand) AS null_brand,
    count(*) - count(price) AS null_price,
    count(*) - count(user_session) AS null_user_session,
    count(DISTINCT product_id) AS products,
    count(DISTINCT category_id) AS categories,
    count(DISTINCT category_code) AS category_codes,
    count(DISTINCT brand) AS brands,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_session) AS sessions,
    (
        SELECT count(*) FROM (SELECT 1 FROM shop_events GROUP BY product_id HAVING count(DISTINCT category_id) = 1)
    ) AS single_category_products,
    count(DISTINCT category_id) FILTER (category_code IS NOT NULL) AS coded_categories,
    min(event_time) AS first_event,
    max(event_time) AS last_event
FROM shop_events
"""

EVENT_NULL_PROFILE = """
SELECT column_name, null_rows, null_rows / nullif((SELECT count(*) FROM shop_events), 0) AS null_share
FROM (SELECT count(*) - count(COLUMNS(*)) AS "\\0" FROM shop_events)
UNPIVOT (null_rows FOR column_name IN (COLUMNS(*)))
"""

EVENT_VOCABULARY = """
SELECT column_name, value, count(*) AS occurrences
FROM shop_events UNPIVOT (value FOR column_name IN (event_type, category_code, brand))
GROUP BY ALL
"""

EVENT_TYPE_MIX = """
SELECT *, 100 * events / sum(events) OVER (PARTITION BY month) AS percent
FROM (SELECT strftime(event_time, '%Y-%m') AS month, event_type, count(*) AS events FROM shop_events GROUP BY ALL)
"""

DAILY_SESSIONS = """
SELECT event_time::DATE AS event_date, count(DISTINCT user_session) AS sessions FROM shop_events GROUP BY ALL
"""

PRODUCT_CATEGORY_CONFLICTS = """
SELECT product_id, list_sort(list(DISTINCT category_id)) AS category_ids,
    count(DISTINCT category_id)::INT AS categories, count(*) AS events
FROM shop_events WHERE category_id IS NOT NULL GROUP BY product_id HAVING categories > 1
"""

USER_PRODUCT_COUNTS = """
SELECT user_id, product_id,
    nullif(count(*) FILTER (event_type = 'view'), 0) AS views,
    nullif(count(*) FILTER (event_type = 'cart'), 0) AS carts,
    nullif(count(*) FILTER (event_type = 'purchase'), 0) AS purchases
FROM shop_events GROUP BY user_id, product_id
"""

TOP_CARTED_PAIRS = f"""
SELECT (row_number() OVER (ORDER BY carts DESC NULLS LAST, user_id, product_id))::INT AS position, *
FROM ({USER_PRODUCT_COUNTS}) QUALIFY position <= 20
"""

CART_DEDUPLICATION = """
SELECT * FROM shop_events
QUALIFY event_type <> 'cart' OR 1 = row_number() OVER (
    PARTITION BY event_type, product_id, user_id, user_session
    ORDER BY event_time, price NULLS LAST, category_id NULLS LAST, category_code NULLS LAST, brand NULLS LAST
)
"""

REPEATED_EVENT_REMOVAL = """
SELECT *, count(*) AS copies FROM shop_events GROUP BY ALL
"""
