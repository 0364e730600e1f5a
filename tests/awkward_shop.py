"""A small synthetic shop dataset of edge cases: nulls, ties, duplicates and malformed text."""

import csv
import hashlib
import io
import random
from datetime import date, datetime, timedelta

from tests.support import ABSENT, OCTOBER_START, body, make_event, message
from tillwise.sources.schemas import EVENT_SCHEMA

# Includes a negative id and ids that would collide if cast to a double or a 32-bit integer.
USERS = [-5, 0, 3, 2**32 + 3, 2**62, 2**62 + 1, *range(100, 130)]
PRODUCTS = [-1, 9, 2**32 + 9, 2**62, 2**62 + 1, *range(200, 265)]
CATEGORIES = [None, 9, 10, 100, 81509000000000076, 81509000000000077]
CODES = [None, "", "a", "A", "a.b", "a..c", ".", "a.b.c.d", "é", "e\u0301"]
BRANDS = [
    None,
    "",
    "other",
    "Zed",
    "zed",
    "zed ",
    'say "hi", ok',
    "～",
    "\U0001f600",
    "back\\slash",
    "123",
    "true",
]
PRICES = [None, 0.0, 0.1, 0.2, 0.3, 4.35, 19.99, 499.99, 500.0, 1000.0, 25000.0]
TYPES = (
    ["view"] * 4 + ["cart"] * 3 + ["purchase"] * 3 + ["Purchase", "cart ", "wishlist"]
)

VALID_LINE = "2019-10-05 14:03:09 UTC,purchase,1,2,a.b,acme,9.50,3,s"
# Deliberately malformed lines, mapped to their expected rejection reasons.
MALFORMED_LINES = {
    "": "field_count",
    VALID_LINE + ",": "field_count",
    VALID_LINE.removesuffix(",s"): "field_count",
    VALID_LINE.replace("acme", '"acme'): "field_count",
    VALID_LINE.replace(",s", ',"s'): "field_count",
    ",,,,,,,,": "missing_value",
    VALID_LINE.replace("purchase", '""').replace("9.50", "x"): "missing_value",
    VALID_LINE.replace("10-05", "02-30").replace("9.50", "x"): "bad_time",
    VALID_LINE.replace("14:03", "24:00"): "bad_time",
    VALID_LINE.replace(":09", ":60"): "bad_time",
    VALID_LINE.replace(" UTC", ""): "bad_time",
    " " + VALID_LINE: "bad_time",
    "#" + VALID_LINE: "bad_time",
    VALID_LINE.replace(",1,", ",9223372036854775808,"): "bad_number",
    VALID_LINE.replace(",2,", ",2.0,"): "bad_number",
    VALID_LINE.replace(",3,", ", 3,"): "bad_number",
    VALID_LINE.replace("9.50", "1e3"): "bad_number",
    VALID_LINE.replace("9.50", "NaN"): "bad_number",
    VALID_LINE.replace("9.50", '"9,50"'): "bad_number",
}

# Deliberately corrupt message bodies with no parseable payload.
BODIES_WITHOUT_PAYLOAD = [
    None,
    "",
    "not json",
    "null",
    "{}",
    '{"payload": null}',
    '{"payload": [1]}',
    '{"payload": "text"}',
    body()[:-1],
    body() + " junk",
    body() + "," + body(),
    body() + "]",
    body() + ',{"end":true}] junk',
    body() + ',{"end":"0123456789abcdef0123456789abcdef"}]',
    f"[{body()}]",
    body().replace('"', "'"),
]


def tables() -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(7)
    events = _generate_events(rng)
    transactions, campaigns = _generate_facts(rng)
    return {
        "shop_events": events,
        "event_file_lines": _generate_log_lines(events),
        "campaign_events": _generate_campaign_events(rng),
        "churn_rows": [
            {
                **row,
                "row_index": index,
                "churn_1": _random_label(rng, 0.03),
                "churn_2": _random_label(rng, 0.2),
            }
            for index, row in enumerate(events)
        ],
        "change_messages": _generate_messages(rng),
        "transaction_fact": transactions,
        "campaign_fact": campaigns,
        "customer_dimension": [
            _generate_customer(rng, load_id) for load_id in rng.sample(range(1000), 70)
        ],
        "time_dimension": [
            _make_time_dimension_row(OCTOBER_START + timedelta(day))
            for day in range(-200, 100)
            if day % 17
        ],
        "user_factors": [
            {"user_id": user, "features": _random_vector(rng)} for user in USERS[:-5]
        ],
        "product_factors": [
            {"product_id": product, "features": _random_vector(rng)}
            for product in [*PRODUCTS[:-3], 777]
        ],
        "recommendation_requests": [
            {
                "request_id": index,
                "user_id": _skewed_choice(rng, [None, 999, *USERS]),
                "product_id": _skewed_choice(rng, [*PRODUCTS, None]),
            }
            for index in range(60)
        ],
    }


def _skewed_choice(rng: random.Random, values: list):
    """Return the first value with probability 1/3, otherwise a uniformly random value."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_label(rng: random.Random, null_rate: float) -> int | None:
    return None if rng.random() < null_rate else rng.randrange(2)


def _random_event_fields(rng: random.Random) -> dict:
    return {
        "event_type": rng.choice(TYPES),
        "product_id": _skewed_choice(rng, PRODUCTS),
        "category_id": rng.choice(CATEGORIES),
        "category_code": rng.choice(CODES),
        "brand": rng.choice(BRANDS),
        "price": rng.choice(PRICES),
        "user_id": _skewed_choice(rng, USERS),
        "user_session": rng.choice([None, "", "s", "S", "t", "u"]),
    }


def _generate_events(rng: random.Random) -> list[dict]:
    rows = [
        make_event(
            day=rng.choice([0, 3.25, 20, 30.5, 31, 33.0625, 45, 60.75, 61]),
            **_random_event_fields(rng),
        )
        for _ in range(600)
    ]
    return [
        *rows,
        *rng.choices(rows, k=60),
        make_event("cart", 62),
        make_event("cart", 70),
        make_event("cart", product_id=300, category_id=11),
        make_event("purchase", product_id=301, category_id=None, user_id=500),
        make_event("wishlist", product_id=302, category_id=12, price=None, user_id=501),
        make_event("view", -20_000, product_id=303, user_id=502),
    ]


def _generate_log_lines(events: list[dict]) -> list[dict]:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(EVENT_SCHEMA), lineterminator="\n")
    writer.writeheader()
    writer.writerows(
        {**row, "event_time": f"{row['event_time']} UTC"} for row in events
    )
    lines = [
        *buffer.getvalue().splitlines(),
        ",".join(EVENT_SCHEMA),
        VALID_LINE,
        VALID_LINE,
        *MALFORMED_LINES,
    ]
    return [
        {"line_id": n, "file_name": f"log-{n // 400}.csv", "line_text": line}
        for n, line in enumerate(lines)
    ]


def _generate_campaign_events(rng: random.Random) -> list[dict]:
    rows = [
        {
            **make_event(
                day=rng.choice([-204.9, -150, -59, -30.5, 0, 12.25, 29.5, 30.999, 31]),
                **_random_event_fields(rng),
            ),
            **{
                f"campion_{number}": rng.choice([None, 0, 0, 1])
                for number in range(1, 6)
            },
            "start_date": rng.choice(
                [None, date(2018, 1, 1), date(2019, 3, 7), date(2019, 9, 30)]
            ),
            "used_discount": rng.choice([None, 0, 1, 3]),
        }
        for _ in range(700)
    ]
    active_user_events = [
        make_event("purchase", day / 4 - 100, user_id=600, user_session=f"r{day}")
        for day in range(500)
    ]
    churned_user_events = [
        make_event("purchase", day / 40 - 250, user_id=601, user_session=f"v{day}")
        for day in range(300)
    ]
    return [
        *rows,
        *rng.choices(rows, k=40),
        *active_user_events,
        *churned_user_events,
        make_event("purchase", 30.9999, user_id=602),
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    # Covers a DST gap, a year boundary, fractional seconds and a pre-epoch timestamp.
    timestamps_us = [
        1552185000000000,
        1571097600000000,
        1577836799999999,
        1577836800000000,
        1578182400500000,
        -1,
    ]
    bodies = [
        body(
            **{**_random_event_fields(rng), "price": rng.choice([*PRICES, -1.5, 500])},
            event_time=rng.choice(timestamps_us),
            gender=rng.choice(["M", "F", "m", None, 1, ABSENT]),
            city=rng.choice(["Anytown", " x\n", "[1]", "{"]),
            phone_number=rng.choice(["5550100", "+999-000"]),
        )
        for _ in range(300)
    ]
    bodies += [
        *BODIES_WITHOUT_PAYLOAD,
        *bodies[:20],
        '{"payload": {}}',
        f" {body()}\n",
        body(extra={"deep": [1, 2]}, revenue="much", brand=5, category_code=["a"]),
        body(age="unknown", email=None, city=ABSENT),
        body(age=2**31, product_id=2**63),
        body(user_id="3", price="NaN"),
        body(
            user_id=3.5,
            user_session=17,
            first_name=True,
            last_name={"a": 1},
            country=1.5e300,
        ),
        body(event_time="soon", used_discount=[1, {"a": 2}]),
    ]
    rows = [
        message(offset, text)
        for offset, text in zip(
            rng.sample(range(900), len(bodies)), bodies, strict=True
        )
    ]
    return [*rows, *rng.choices(rows, k=40), *[rows[0]] * 150]


def _generate_facts(rng: random.Random) -> tuple[list[dict], list[dict]]:
    ids = [hashlib.md5(str(number).encode()).hexdigest() for number in range(420)]
    transactions = [
        {
            "transaction_id": transaction_id,
            "customer_id": _skewed_choice(rng, USERS),
            "user_session": rng.choice("abcdef"),
            "time_id": _make_time_dimension_row(
                OCTOBER_START + timedelta(rng.randrange(-200, 40))
            )["time_id"],
            "product_id": rng.choice(PRODUCTS),
            "event_type": rng.choice([*TYPES, "purchase", "purchase", "purchase"]),
            "combined_event": "any_other",
            "revenue": rng.choice(PRICES[1:]),
        }
        for transaction_id in ids[:400]
    ]
    campaigns = [
        {
            "transaction_id": transaction_id,
            **{f"campion_{number}": rng.randrange(2) for number in range(1, 6)},
            "used_discount": rng.randrange(4),
        }
        for transaction_id in ids[30:]
    ]
    return transactions + rng.choices(transactions, k=90), campaigns + rng.choices(
        campaigns, k=90
    )


def _generate_customer(rng: random.Random, load_id: int) -> dict:
    return {
        **dict.fromkeys(
            ("first_name", "last_name", "email", "phone", "country", "city", "gender"),
            f"v{load_id}",
        ),
        "load_id": load_id,
        "customer_id": _skewed_choice(rng, [*USERS, 700, 701]),
        "start_date": f"2019-0{rng.randrange(1, 10)}-07T00:00:00",
        "age": 40,
    }


def _make_time_dimension_row(timestamp: datetime) -> dict:
    return {
        **dict.fromkeys(("year", "month", "day_of_month", "day_of_year", "hour"), 1),
        **dict.fromkeys(("quarter", "day_of_week", "week_of_year"), "as stored"),
        "time_id": int(f"{timestamp:%Y%m%d%H}"),
        "full_date": f"{timestamp:%Y-%m-%d}",
    }


def _random_vector(rng: random.Random) -> list[float]:
    shared_vectors = [[0.0] * 10, [0.5, 0.25] + [0.0] * 8, [1.0, 0.5] + [0.0] * 8]
    return (
        rng.choice(shared_vectors)
        if rng.random() < 0.3
        else [rng.randrange(64) / 64 for _ in range(10)]
    )
