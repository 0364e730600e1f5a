"""DuckDB SQL equivalents of the ``ingest`` plans."""

_CHECKED_LINES = r"""
split_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*)){8}') THEN [
            nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,"]*)', 1)
        ] END AS f
    FROM event_file_lines
),
typed_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d UTC')
            THEN try_cast(f[1][:19] AS TIMESTAMP) END AS event_time,
        f[2] AS event_type,
        CASE WHEN regexp_full_match(f[3], '[+-]?\d+') THEN try_cast(f[3] AS BIGINT) END AS product_id,
        CASE WHEN regexp_full_match(f[4], '[+-]?\d+') THEN try_cast(f[4] AS BIGINT) END AS category_id,
        f[5] AS category_code,
        f[6] AS brand,
        CASE WHEN regexp_full_match(f[7], '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(f[7] AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(f[8], '[+-]?\d+') THEN try_cast(f[8] AS BIGINT) END AS user_id,
        f[9] AS user_session
    FROM split_lines
    WHERE f IS DISTINCT FROM [
        'event_time', 'event_type', 'product_id', 'category_id', 'category_code', 'brand', 'price', 'user_id',
        'user_session'
    ]
),
checked_lines AS (
    SELECT *,
        CASE
            WHEN f IS NULL THEN 'field_count'
            WHEN f[1] IS NULL OR f[2] IS NULL OR f[3] IS NULL OR f[8] IS NULL THEN 'missing_value'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN product_id IS NULL OR user_id IS NULL
                OR (f[4] IS NOT NULL AND category_id IS NULL) OR (f[7] IS NOT NULL AND price IS NULL) THEN 'bad_number'
        END AS reason
    FROM typed_lines
)"""

ACCEPTED_LOG_EVENTS = f"""
WITH {_CHECKED_LINES}
SELECT line_id, event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
    event_time::DATE AS event_date
FROM checked_lines WHERE reason IS NULL
"""

BROKEN_LOG_LINES = f"""
WITH {_CHECKED_LINES}
SELECT line_id, file_name, line_text, reason FROM checked_lines WHERE reason IS NOT NULL
"""
