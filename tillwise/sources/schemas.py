"""Input schemas, as mappings from column name to Spark type. Timestamps are UTC, stored without a time zone."""

from collections.abc import Mapping

# The source systems spell the five campaign flags ``campion_N``; outputs use ``campaign_N``.
CAMPAIGN_RENAMES = {f"campion_{number}": f"campaign_{number}" for number in range(1, 6)}
CAMPAIGNS = list(CAMPAIGN_RENAMES.values())
_SOURCE_CAMPAIGN_FLAGS = dict.fromkeys(CAMPAIGN_RENAMES, "int")

EVENT_SCHEMA = {
    "event_time": "timestamp_ntz",
    "event_type": "string",
    "product_id": "bigint",
    "category_id": "bigint",
    "category_code": "string",
    "brand": "string",
    "price": "double",
    "user_id": "bigint",
    "user_session": "string",
}

# The payload of a change message. ``event_time`` is in epoch microseconds, ``start_date`` in epoch days.
PAYLOAD_SCHEMA = {
    "event_time": "bigint",
    "event_type": "string",
    "product_id": "bigint",
    "category_id": "bigint",
    "category_code": "string",
    "brand": "string",
    "price": "double",
    "revenue": "double",
    "user_id": "bigint",
    "user_session": "string",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "phone_number": "string",
    "country": "string",
    "city": "string",
    "gender": "string",
    "age": "int",
    **_SOURCE_CAMPAIGN_FLAGS,
    "start_date": "int",
    "used_discount": "int",
}

TABLE_SCHEMAS = {
    "shop_events": EVENT_SCHEMA,
    "event_file_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "campaign_events": {
        "event_time": "timestamp_ntz",
        "event_type": "string",
        "price": "double",
        "user_id": "bigint",
        "user_session": "string",
        **_SOURCE_CAMPAIGN_FLAGS,
        "start_date": "date",
        "used_discount": "int",
    },
    "churn_rows": {
        "row_index": "bigint",
        **EVENT_SCHEMA,
        "month": "int",
        "churn_1": "int",
        "churn_2": "int",
    },
    "change_messages": {
        "msg_offset": "bigint",
        "sent_at": "timestamp_ntz",
        "body": "string",
    },
    "transaction_fact": {
        "transaction_id": "string",
        "customer_id": "bigint",
        "user_session": "string",
        "time_id": "bigint",
        "product_id": "bigint",
        "event_type": "string",
        "combined_event": "string",
        "revenue": "double",
    },
    "campaign_fact": {
        "transaction_id": "string",
        **_SOURCE_CAMPAIGN_FLAGS,
        "used_discount": "int",
    },
    "customer_dimension": {
        "load_id": "bigint",
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "start_date": "string",
        "email": "string",
        "phone": "string",
        "country": "string",
        "city": "string",
        "gender": "string",
        "age": "int",
    },
    "time_dimension": {
        "time_id": "bigint",
        "full_date": "string",
        "year": "int",
        "quarter": "string",
        "month": "int",
        "day_of_week": "string",
        "day_of_month": "int",
        "day_of_year": "int",
        "week_of_year": "string",
        "hour": "int",
    },
    "user_factors": {"user_id": "bigint", "features": "array<float>"},
    "product_factors": {"product_id": "bigint", "features": "array<float>"},
    "recommendation_requests": {
        "request_id": "bigint",
        "user_id": "bigint",
        "product_id": "bigint",
    },
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
