"""DuckDB SQL equivalents of the plans in ``segments``."""

from tillwise.plans.ingest_sql import ACCEPTED_LOG_EVENTS

_CAMPAIGN_AGGS = """
    max(campion_1) AS campaign_1, max(campion_2) AS campaign_2, max(campion_3) AS campaign_3,
    max(campion_4) AS campaign_4, max(campion_5) AS campaign_5,
    min(start_date) AS dt_customer, coalesce(sum(used_discount), 0)::BIGINT AS used_discount,"""

ORDER_MEANS = """
    count(*) AS orders, avg(quantity) AS quantity, avg(money_spent) AS money_spent, avg(used_discount) AS used_discount,
    avg(campaign_1) AS campaign_1, avg(campaign_2) AS campaign_2, avg(campaign_3) AS campaign_3,
    avg(campaign_4) AS campaign_4, avg(campaign_5) AS campaign_5"""


def _orders_sql(events_table: str, study_date: str, extra_aggs: str = "") -> str:
    return f"""
    SELECT user_id, user_session, max(event_time) AS date_order, count(*) AS quantity,
        coalesce(sum(price::DECIMAL(18, 2)), 0)::DOUBLE AS money_spent, {extra_aggs}
        (epoch_us(TIMESTAMP '{study_date}') - epoch_us(date_order)) / 86400e6 AS last_purchase
    FROM {events_table}
    WHERE event_type = 'purchase' AND event_time < TIMESTAMP '{study_date}' AND user_session IS NOT NULL
    GROUP BY user_id, user_session"""


def _buyer_metrics_sql(orders_query: str) -> str:
    return f"""
    SELECT user_id, min(last_purchase) AS recency, count(*) AS frequency,
        sum(money_spent::DECIMAL(18, 2))::DOUBLE AS monetary
    FROM ({orders_query}) GROUP BY user_id"""


def _bucket_sql(metric: str, num_buckets: int) -> str:
    """Build the expression for a metric's 1-based quantile bucket, using only integer arithmetic.

    Cut point j is strictly below a value if more than j(n - 1)/num_buckets values are below that value.
    """
    count_below = f"(rank() OVER (ORDER BY {metric}) - 1)"
    n = "count(*) OVER ()"
    cuts_exceeded = " + ".join(
        f"({count_below} * {num_buckets} > {cut} * ({n} - 1))::INT"
        for cut in range(1, num_buckets)
    )
    return f"(1 + {cuts_exceeded})"


def _quartile_scores_sql(buyers_query: str) -> str:
    return f"""
    SELECT *, concat(r_quartile, f_quartile, m_quartile) AS rfm_code, r_quartile + f_quartile + m_quartile AS rfm_score,
        CASE rfm_score
            WHEN 3 THEN 'Champions' WHEN 4 THEN 'Loyal Customers' WHEN 5 THEN 'Potential Loyalist'
            WHEN 6 THEN 'Promising' WHEN 7 THEN 'About To Sleep' WHEN 8 THEN 'Can’t Lose Them'
            WHEN 9 THEN 'Hibernating' ELSE 'Lost'
        END AS rfm_label
    FROM (
        SELECT *, {_bucket_sql("recency", 4)} AS r_quartile, 5 - {_bucket_sql("frequency", 4)} AS f_quartile,
            5 - {_bucket_sql("monetary", 4)} AS m_quartile
        FROM ({buyers_query})
    )"""


def quintile_segments_sql(events_table: str, study_date: str) -> str:
    """Build the query that assigns RFM quintile segments to the buyers in an events table or subquery."""
    return f"""
    SELECT *, concat(r, f, m) AS rfm_score,
        CASE
            WHEN r <= 2 AND f <= 2 THEN 'hibernating'
            WHEN r <= 2 AND f <= 4 THEN 'at risk'
            WHEN r <= 2 THEN 'can''t loose'
            WHEN r = 3 AND f <= 2 THEN 'about to sleep'
            WHEN r = 3 AND f = 3 THEN 'need attention'
            WHEN r <= 4 AND f >= 4 THEN 'loyal customers'
            WHEN r = 4 AND f = 1 THEN 'promising'
            WHEN f = 1 THEN 'new customers'
            WHEN f <= 3 THEN 'potential loyalists'
            ELSE 'champions'
        END AS segment
    FROM (
        SELECT *, 6 - {_bucket_sql("recency", 5)} AS r, {_bucket_sql("frequency", 5)} AS f, {_bucket_sql("monetary", 5)} AS m
        FROM ({_buyer_metrics_sql(_orders_sql(events_table, study_date))})
    )"""


_LOG_BUYERS = _buyer_metrics_sql(_orders_sql("shop_events", "2019-12-01"))

CSV_LOG_QUARTILE_SCORES = _quartile_scores_sql(
    _buyer_metrics_sql(_orders_sql(f"({ACCEPTED_LOG_EVENTS})", "2019-12-01"))
)

RFM_QUARTILE_SCORES = _quartile_scores_sql(_LOG_BUYERS)

RFM_LABEL_PROFILE = f"""
SELECT rfm_label, count(*) AS buyers, round_even(avg(recency), 1) AS recency_mean,
    round_even(avg(frequency), 1) AS frequency_mean, round_even(avg(monetary), 1) AS monetary_mean
FROM ({RFM_QUARTILE_SCORES}) GROUP BY rfm_label
"""

RFM_SUMMARY_STATISTICS = " UNION ALL ".join(
    f"""
    SELECT '{metric}' AS metric, count(*) AS buyers, avg(v) AS mean, stddev_samp(v) AS std_dev, min(v) AS minimum,
        quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS maximum
    FROM (SELECT {metric}::DOUBLE AS v FROM ({_LOG_BUYERS}))"""
    for metric in ("recency", "frequency", "monetary")
)

SESSION_ORDERS = _orders_sql("campaign_events", "2019-11-01", _CAMPAIGN_AGGS)

RFM_HISTOGRAMS = f"""
WITH buyers AS (
    SELECT epoch_us(TIMESTAMP '2019-11-01') - epoch_us(max(date_order)) AS micros, count(*) AS orders,
        (100 * sum(money_spent::DECIMAL(18, 2)))::BIGINT AS cents
    FROM ({SESSION_ORDERS}) GROUP BY user_id
),
cells AS (
    SELECT 'recency' AS metric, micros AS v, 86400e6 AS unit FROM buyers
    UNION ALL SELECT 'frequency', orders, 1 FROM buyers
    UNION ALL SELECT 'monetary', cents, 100 FROM buyers
),
ranges AS (SELECT metric, min(v) AS low, max(v) - min(v) AS width, count(*) AS n FROM cells GROUP BY metric),
placed AS (
    SELECT *, CASE WHEN width = 0 THEN 0 ELSE least(49, 50 * (v - low) // width) END::INT AS bin
    FROM cells JOIN ranges USING (metric)
)
SELECT metric, bin, (low + width * bin / 50) / unit AS lower_edge, (low + width * (bin + 1) / 50) / unit AS upper_edge,
    count(*) AS buyers, count(*) / n AS share
FROM placed GROUP BY metric, bin, low, width, unit, n
"""

RFM_QUINTILE_SEGMENTS = quintile_segments_sql("campaign_events", "2019-11-01")

SEGMENT_SHARES = f"""
SELECT segment, count(*) AS buyers, 100 * count(*) / sum(count(*)) OVER () AS percent
FROM ({RFM_QUINTILE_SEGMENTS}) GROUP BY segment
"""

DEAL_DISTRIBUTION = f"""
SELECT least(used_discount, 5)::INT AS deals, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM ({SESSION_ORDERS}) GROUP BY deals
"""

_SEGMENTED_ORDERS = f"""
SELECT *, least(used_discount, 5)::INT AS deals FROM ({SESSION_ORDERS}) JOIN ({RFM_QUINTILE_SEGMENTS}) USING (user_id)
"""

SEGMENTS_BY_DEALS = f"""
SELECT deals, segment, count(*) AS orders, 100 * count(*) / sum(count(*)) OVER () AS percent,
    100 * sum(count(*)) OVER (PARTITION BY deals) / sum(count(*)) OVER () AS deals_percent
FROM ({_SEGMENTED_ORDERS}) GROUP BY deals, segment
"""

HEAVY_DISCOUNT_SEGMENTS = f"""
SELECT segment, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM ({_SEGMENTED_ORDERS}) WHERE used_discount > 3 GROUP BY segment
"""

SEGMENT_CAMPAIGN_MEANS = f"""
SELECT segment, {ORDER_MEANS} FROM ({_SEGMENTED_ORDERS}) GROUP BY segment
"""
