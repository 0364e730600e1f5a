"""DuckDB SQL equivalents of the ``lifetime`` plans that do not require model fitting."""

from tillwise.plans.segments_sql import ORDER_MEANS, SESSION_ORDERS

CLV_INPUTS = f"""
SELECT user_id, count(*) - 1 AS repeat_orders,
    (epoch_us(max(date_order)) - epoch_us(min(date_order))) / 86400e6 AS active_days,
    max(last_purchase) AS age_days, avg(money_spent) AS mean_spend
FROM ({SESSION_ORDERS}) GROUP BY user_id
"""

# Sum the published hypergeometric series, computing terms in log space and truncating well past the largest term.
PURCHASE_FORECAST = f"""
WITH horizons AS (
    SELECT user_id, repeat_orders AS x, t, 0.243e0 AS r, 4.414e0 AS alpha, 0.793e0 AS a, 2.426e0 AS b,
        t / (alpha + age_days + t) AS z,
        a + b + x - 1 AS c,
        (r + x) * ln((alpha + age_days) / (alpha + active_days)) AS silence,
        CASE WHEN x = 0 THEN 1 ELSE 1 / (1 + a / (b + x - 1) * exp(least(silence, 700))) END AS alive
    FROM ({CLV_INPUTS}), (VALUES (30), (60), (90)) AS days (t)
),
series AS (
    SELECT user_id, t, alive, alive * c / (a - 1) * (1 - fsum(exp(
        lgamma(r + x + n) - lgamma(r + x) + lgamma(b + x + n) - lgamma(b + x) - lgamma(c + n) + lgamma(c)
        - lgamma(n + 1) + n * ln(z) + (r + x) * ln(1 - z)
    ))) AS expected
    FROM (SELECT *, unnest(range(((3 * x + 60) / (1 - z))::BIGINT)) AS n FROM horizons)
    GROUP BY user_id, t, alive, a, c
)
SELECT user_id, alive AS probability_alive, max(expected) FILTER (t = 30) AS expected_30,
    max(expected) FILTER (t = 60) AS expected_60, max(expected) FILTER (t = 90) AS expected_90
FROM series GROUP BY user_id, alive
"""

EXPECTED_ORDER_VALUE = f"""
SELECT user_id, repeat_orders, mean_spend,
    6.25 * (15.44 + repeat_orders * mean_spend) / (6.25 * repeat_orders + 3.74 - 1) AS expected_value
FROM ({CLV_INPUTS})
"""

CLV_FORECAST = f"""
SELECT user_id,
    round(expected_value * (
        expected_30 / 1.01 + (expected_60 - expected_30) / 1.01 ^ 2 + (expected_90 - expected_60) / 1.01 ^ 3
    ), 2) AS predicted_clv,
    round(expected_value * round(expected_90, 2), 2) AS manual_predicted_clv,
    CASE WHEN predicted_clv > 0 THEN 'profitable' ELSE 'Non-profitable' END AS clv_label
FROM ({PURCHASE_FORECAST}) JOIN ({EXPECTED_ORDER_VALUE}) USING (user_id)
"""

CLV_LABEL_CAMPAIGN_MEANS = f"""
SELECT clv_label, count(DISTINCT user_id) AS buyers, buyers / sum(buyers) OVER () AS buyer_share, {ORDER_MEANS}
FROM ({SESSION_ORDERS}) JOIN ({CLV_FORECAST}) USING (user_id) GROUP BY clv_label
"""
