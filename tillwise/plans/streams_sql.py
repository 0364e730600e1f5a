"""DuckDB SQL equivalents of the final outputs of the jobs in ``streams``."""

from tillwise.plans.features_sql import INTERACTION_MATRIX
from tillwise.plans.recommender_sql import SERVING_TABLE_TOP3
from tillwise.plans.segments_sql import quintile_segments_sql
from tillwise.sources.schemas import PAYLOAD_SCHEMA

# Valid JSON types for each payload field type.
_JSON_TYPES = {
    "string": "'VARCHAR'",
    "int": "'BIGINT', 'UBIGINT'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}

_FIELDS = ", ".join(
    f"""CASE WHEN json_type(document, '$.payload.{name}') IN ({_JSON_TYPES[data_type]})
        THEN try_cast(json_extract_string(document, '$.payload.{name}') AS {data_type}) END AS {name}"""
    for name, data_type in PAYLOAD_SCHEMA.items()
)

_INVALID_FIELD_CHECKS = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END"
    for name in sorted(PAYLOAD_SCHEMA)
    if name not in ("category_code", "brand", "revenue", "gender")
)

_MESSAGES = f"""
parsed AS (
    SELECT msg_offset, sent_at, body, coalesce(json_type(document, '$.payload') = 'OBJECT', false) AS has_payload,
        {_FIELDS}
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM change_messages)
),
messages AS (
    SELECT *, make_timestamp(event_time) AS moment,
        strftime(DATE '1970-01-01' + start_date, '%Y-%m-%dT00:00:00') AS joined,
        [fault FOR fault IN [{_INVALID_FIELD_CHECKS}] IF fault IS NOT NULL] AS faults
    FROM parsed
),
accepted AS (
    SELECT *, strftime(moment, '%Y%m%d%H')::BIGINT AS time_id,
        string_split(coalesce(category_code, 'other'), '.') AS levels,
        CASE WHEN event_type = 'purchase' THEN price ELSE 0 END AS takings
    FROM messages WHERE len(faults) = 0
)"""

STAR_SCHEMA_STREAM = f"""
WITH {_MESSAGES}
SELECT msg_offset, md5('change-message:' || msg_offset) AS transaction_id, user_id AS customer_id, user_session,
    time_id, product_id, event_type, event_type || '_' || levels[1] AS combined_event, takings AS revenue,
    campion_1 AS campaign_1, campion_2 AS campaign_2, campion_3 AS campaign_3, campion_4 AS campaign_4,
    campion_5 AS campaign_5, used_discount
FROM accepted
"""

_EVENTS_BY_DAY = (
    "(SELECT * REPLACE (moment::DATE::TIMESTAMP AS event_time) FROM accepted)"
)

STREAMED_BUYER_SEGMENTS = f"""
WITH {_MESSAGES}
{quintile_segments_sql(_EVENTS_BY_DAY, "2020-02-01")}
"""

CHANGE_MESSAGE_REJECTS = f"""
WITH {_MESSAGES}
SELECT msg_offset, sent_at, body, CASE WHEN has_payload THEN 'bad_fields' ELSE 'no_payload' END AS reason,
    CASE WHEN has_payload THEN faults ELSE [] END AS bad_fields
FROM messages WHERE len(faults) > 0
"""

WAREHOUSE_FACT_LOAD = f"""
WITH {_MESSAGES}
SELECT time_id, event_type, count(*) AS transactions, sum(revenue::DECIMAL(18, 2))::DOUBLE AS revenue,
    count(used_discount) AS campaign_rows, coalesce(sum(used_discount), 0)::BIGINT AS discounts
FROM (
    SELECT time_id, event_type, revenue, used_discount
    FROM (SELECT DISTINCT * FROM transaction_fact)
    LEFT JOIN (SELECT DISTINCT * FROM campaign_fact) USING (transaction_id)
    UNION ALL SELECT time_id, event_type, takings, used_discount FROM accepted
)
GROUP BY time_id, event_type
"""

PRODUCT_DIMENSION_UPSERT = f"""
WITH {_MESSAGES}
SELECT product_id, category_id, coalesce(category_code, 'other') AS category_code, coalesce(brand, 'other') AS brand,
    price, levels[1] AS main_category, coalesce(levels[2], 'Other') AS sub_category,
    coalesce(levels[3], 'Other') AS sub_category2,
    CASE WHEN price < 0 OR price >= 1000 THEN 'high' WHEN price < 500 THEN 'low' ELSE 'medium' END AS price_range
FROM accepted QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, msg_offset DESC) = 1
"""

CUSTOMER_DIMENSION_UPSERT = f"""
WITH {_MESSAGES}
SELECT user_id AS customer_id, first_name, last_name, joined AS start_date, email, phone_number AS phone, country, city,
    CASE gender WHEN 'M' THEN 'Male' ELSE 'Female' END AS gender, age
FROM accepted QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, msg_offset DESC) = 1
UNION ALL
SELECT * EXCLUDE (load_id) FROM customer_dimension WHERE customer_id NOT IN (SELECT user_id FROM accepted)
QUALIFY load_id = max(load_id) OVER (PARTITION BY customer_id)
"""

TIME_DIMENSION_UPSERT = f"""
WITH {_MESSAGES}
SELECT * FROM time_dimension
UNION ALL
SELECT DISTINCT time_id, strftime(moment, '%Y-%m-%d'), year(moment)::INT, 'Q' || quarter(moment), month(moment)::INT,
    dayname(moment), day(moment)::INT, dayofyear(moment)::INT, strftime(moment, '%U'), hour(moment)::INT
FROM accepted ANTI JOIN time_dimension USING (time_id)
"""

STREAM_PRODUCT_FUNNEL = f"""
WITH {_MESSAGES}
SELECT product_id,
    count(*) FILTER (event_type = 'view') AS views,
    count(DISTINCT (user_id, user_session)) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(takings) AS revenue, purchases / nullif(views, 0) AS purchase_per_view, max(moment) AS last_event_time
FROM accepted GROUP BY product_id
"""

STREAM_RFM_METRICS = f"""
WITH {_MESSAGES}
SELECT user_id, max(moment) AS last_order_time, (max(max(event_time)) OVER () - max(event_time)) / 86400e6 AS recency,
    count(DISTINCT user_session) AS frequency, sum(price::DECIMAL(18, 2))::DOUBLE AS monetary
FROM accepted WHERE event_type = 'purchase' GROUP BY user_id
"""

STREAM_INTERACTION_REFRESH = INTERACTION_MATRIX

RECOMMENDATION_DASHBOARD_FEED = f"""
WITH {_MESSAGES}
SELECT msg_offset, user_id, position AS seq, best.product_id, rating AS ratings
FROM messages JOIN ({SERVING_TABLE_TOP3}) AS best USING (user_id)
"""

LIVE_RECOMMENDATION_STREAM = f"""
SELECT msg_offset, user_id, list(struct_pack(product_id, rating := ratings) ORDER BY seq) AS recommendations
FROM ({RECOMMENDATION_DASHBOARD_FEED}) GROUP BY msg_offset, user_id
"""

RECOMMENDATION_ENGAGEMENT = f"""
WITH {_MESSAGES},
shown AS (
    SELECT user_id, best.product_id, count(*) AS showings, min(sent_at) AS first_shown
    FROM messages JOIN ({SERVING_TABLE_TOP3}) AS best USING (user_id) GROUP BY ALL
),
pairs AS (
    SELECT shown.*, list(event_type) AS responses, sum(takings::DECIMAL(18, 2)) AS spent
    FROM shown LEFT JOIN accepted
        ON shown.user_id = accepted.user_id AND shown.product_id = accepted.product_id AND moment > first_shown
    GROUP BY ALL
)
SELECT product_id, sum(showings)::BIGINT AS showings, count(*) AS users,
    count(*) FILTER (list_contains(responses, 'view')) AS viewers,
    count(*) FILTER (list_contains(responses, 'cart')) AS carters,
    count(*) FILTER (list_contains(responses, 'purchase')) AS buyers,
    viewers / users AS click_through_rate, buyers / users AS conversion_rate, coalesce(sum(spent), 0)::DOUBLE AS revenue
FROM pairs GROUP BY product_id
"""

TRANSACTION_DASHBOARD_FEED = f"""
WITH {_MESSAGES}
SELECT * EXCLUDE (sent_at, body, has_payload, moment, joined, faults)
    REPLACE (replace(strftime(moment, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS event_time, joined AS start_date)
FROM messages WHERE moment IS NOT NULL AND joined IS NOT NULL
"""

PRODUCT_USER_DASHBOARD_FEED = f"""
WITH {_MESSAGES}
SELECT msg_offset, product_id, user_id FROM messages WHERE has_payload
"""

SERVICE_OUTPUT_COUNTS = f"""
WITH {_MESSAGES},
answered AS (SELECT msg_offset FROM messages SEMI JOIN user_factors USING (user_id)),
star AS (SELECT count(*) AS records, count(*) AS messages, max(msg_offset) AS last_offset FROM accepted)
SELECT unnest(['transaction', 'campaign', 'product', 'customer', 'time']) AS output_name, * FROM star
UNION ALL SELECT 'rejects', count(*), count(*), max(msg_offset) FROM messages WHERE len(faults) > 0
UNION ALL SELECT 'recommendations', count(*), count(*), max(msg_offset) FROM answered
UNION ALL
SELECT 'recommendation_feed', count(*) * (SELECT least(3, count(*)) FROM product_factors), count(*), max(msg_offset)
FROM answered
UNION ALL
SELECT 'transaction_feed', count(*), count(*), max(msg_offset)
FROM messages WHERE moment IS NOT NULL AND joined IS NOT NULL
"""
