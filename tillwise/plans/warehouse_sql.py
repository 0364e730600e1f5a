"""DuckDB SQL equivalents of the plans in ``warehouse`` that do not require model fitting."""

WAREHOUSE_EVENT_EXTRACT = """
SELECT transaction_id, full_date::TIMESTAMP AS event_time, event_type, user_session, revenue AS price,
    user_id, start_date, campion_1 AS campaign_1, campion_2 AS campaign_2, campion_3 AS campaign_3,
    campion_4 AS campaign_4, campion_5 AS campaign_5, used_discount
FROM (SELECT DISTINCT * FROM transaction_fact)
LEFT JOIN (SELECT DISTINCT * FROM campaign_fact) USING (transaction_id)
LEFT JOIN (
    SELECT customer_id, customer_id AS user_id, arg_max(start_date, load_id)::TIMESTAMP::DATE AS start_date
    FROM customer_dimension GROUP BY customer_id
) USING (customer_id)
LEFT JOIN time_dimension USING (time_id)
"""

WAREHOUSE_JOIN_AUDIT = """
SELECT
    count(*) AS fact_rows,
    count(DISTINCT transaction_id) AS transactions,
    count(DISTINCT transaction_id)
        FILTER (transaction_id NOT IN (SELECT transaction_id FROM campaign_fact)) AS without_campaign,
    count(DISTINCT transaction_id)
        FILTER (customer_id NOT IN (SELECT customer_id FROM customer_dimension)) AS without_customer,
    count(DISTINCT transaction_id) FILTER (time_id NOT IN (SELECT time_id FROM time_dimension)) AS without_time,
    (
        SELECT count(DISTINCT transaction_id) FROM campaign_fact ANTI JOIN transaction_fact USING (transaction_id)
    ) AS orphan_campaigns,
    (
        SELECT count(*) FROM (SELECT 1 FROM customer_dimension GROUP BY customer_id HAVING count(*) > 1)
    ) AS repeated_customers,
    (
        SELECT count(*) FROM transaction_fact
        LEFT JOIN campaign_fact USING (transaction_id)
        LEFT JOIN customer_dimension USING (customer_id)
        LEFT JOIN time_dimension USING (time_id)
    ) AS unreduced_rows
FROM transaction_fact
"""
