"""JSON serialization for change messages and recommendation messages."""

import secrets
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.evaluation import with_column_evaluated_once
from tillwise.functions.times import EPOCH, MICROS_PER_DAY
from tillwise.sources.schemas import PAYLOAD_SCHEMA, to_ddl

RECOMMENDATION_MESSAGE = (
    "user_id bigint, recommendations array<struct<product_id: bigint, rating: double>>"
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches strings that may have been coerced from a JSON array, object, boolean or number.
_NON_STRING_JSON_PATTERN = (
    r"\A(?:[\[{]|(?:true|false|-?\d[\d.eE+-]*+|\"-?Infinity\")\z)"
)

# Treat times outside the years 1 to 9999 and infinite prices as invalid so that they cannot fail a stream.
_FIRST_DAY = (date.min - EPOCH).days
_LAST_DAY = (date.max - EPOCH).days
_VALID_TIME_RANGES = {
    "start_date": (_FIRST_DAY, _LAST_DAY),
    "event_time": (_FIRST_DAY * MICROS_PER_DAY, (_LAST_DAY + 1) * MICROS_PER_DAY - 1),
    "price": (-sys.float_info.max, sys.float_info.max),
}


def decode_changes(
    messages: DataFrame, fields: Sequence[str] = tuple(PAYLOAD_SCHEMA)
) -> DataFrame:
    """Parse each message's ``body`` and add a typed ``payload`` struct with the requested ``fields``.

    ``payload`` is null unless the body is valid JSON with an object under that key. A field that is missing
    or has the wrong JSON type becomes null without affecting the other fields.
    """
    # Spark ignores content after the first JSON value, so append a sentinel that is reached only if the body is
    # exactly one complete value. The sentinel is randomized on each call so that a body cannot spoof it.
    sentinel = secrets.token_hex(16)
    wrapped_body = F.concat(F.lit("["), "body", F.lit(f',{{"end":"{sentinel}"}}]'))
    schema = f"array<struct<payload: struct<{to_ddl({name: PAYLOAD_SCHEMA[name] for name in fields})}>, end: string>>"
    parsed_df = with_column_evaluated_once(
        messages, "_parts", F.from_json(wrapped_body, schema, _STRICT_JSON)
    )

    raw_payload = F.get("_parts", 0)["payload"]
    is_valid = (
        (F.array_size("_parts") == 2)
        & (F.get("_parts", 1)["end"] == sentinel)
        & raw_payload.isNotNull()
    )
    payload = F.when(
        is_valid,
        F.struct(
            *[_validate_field(name, raw_payload[name]).alias(name) for name in fields]
        ),
    )
    return parsed_df.withColumn("payload", payload).drop("_parts")


def encode_recommendations(df: DataFrame) -> DataFrame:
    """Serialize ``user_id`` and ``recommendations`` into a JSON ``body``, preserving all other columns."""
    body_columns = ("user_id", "recommendations")
    return df.withColumn("body", F.to_json(F.struct(*body_columns))).drop(*body_columns)


def decode_recommendations(messages: DataFrame) -> DataFrame:
    """Parse ``body`` into ``user_id`` and ``recommendations``. The inverse of ``encode_recommendations``."""
    return messages.select(
        "*", F.inline(F.array(F.from_json("body", RECOMMENDATION_MESSAGE)))
    ).drop("body")


def _validate_field(name: str, value: Column) -> Column:
    if PAYLOAD_SCHEMA[name] == "string":
        # Spark coerces any JSON value to a string. Reparse ambiguous values as variants to check their JSON type.
        variant = F.from_json("body", f"payload struct<{name}: variant>")["payload"][
            name
        ]
        return F.when(~value.rlike(_NON_STRING_JSON_PATTERN), value).when(
            value.isNotNull() & (F.schema_of_variant(variant) == "STRING"), value
        )
    if name in _VALID_TIME_RANGES:
        return F.when(value.between(*_VALID_TIME_RANGES[name]), value)
    return value
