"""Test jobs on a tiny dataset against hand-computed results, independently of the reference SQL."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest

from tests.support import (
    OCTOBER_START,
    assert_same_rows,
    make_event,
    message,
    write_tables,
)
from tillwise.plans import (
    churn,
    exploration,
    features,
    recommender,
    segments,
    streams,
    warehouse,
)


def october_day(day_offset: float) -> datetime:
    return OCTOBER_START + timedelta(day_offset)


def micros_after_sending(offset: int, seconds: int) -> int:
    return (
        message(offset)["sent_at"] + timedelta(seconds=seconds) - datetime(1970, 1, 1)
    ) // timedelta(microseconds=1)


EVENTS = [
    # Product 1 first has a null category, then two categories at the same timestamp.
    # One view is an exact duplicate, and the product is added to the cart twice.
    make_event("view", 0, category_id=None, category_code="z", price=4.0),
    *[make_event("view", 1, category_code="b")] * 2,
    make_event(
        "view",
        1,
        category_id=8,
        category_code="a",
        price=None,
        user_id=2,
        user_session=None,
    ),
    make_event("cart", 2, category_code="B", price=6.0, brand=""),
    make_event("cart", 3, price=100.0),
    make_event("purchase", 3, price=20.0),
    # Product 2 has purchases but no view or cart events. Product 3 has a null price and no funnel events.
    make_event("purchase", 3, product_id=2, price=30.0, user_id=2, user_session="t"),
    make_event("purchase", 31, product_id=2, price=30.0, user_id=2, user_session="u"),
    make_event("purchase", 51, product_id=2, price=30.0, user_id=3, user_session="t"),
    make_event(
        "Purchase",
        4,
        product_id=3,
        category_id=9,
        price=None,
        user_id=3,
        user_session=None,
    ),
]

# Buyer 1 has three orders, the last one recent; buyer 2 has one old order; buyer 3's events do not count as orders.
CAMPAIGN_EVENTS = [
    make_event("purchase", 10, user_session="a", used_discount=3, campion_1=0),
    *[
        make_event("purchase", 20, user_session="b", used_discount=4, campion_1=flag)
        for flag in (0, 1)
    ],
    make_event("purchase", 30, user_session="c", price=None),
    make_event("purchase", 5, user_id=2, user_session="a", price=7.0, used_discount=4),
    make_event("purchase", 31, user_id=3, used_discount=9),
    make_event("purchase", 5, user_id=3, user_session=None, used_discount=9),
]

FACT = {
    "customer_id": 1,
    "user_session": "s",
    "time_id": 2019100215,
    "event_type": "purchase",
    "revenue": 5.0,
}
FLAGS = {f"campion_{number}": int(number == 2) for number in range(1, 6)} | {
    "used_discount": 3
}
LABELLED = [
    make_event("view", category_id=10, brand="Zeta", price=5.0, churn_1=1),
    make_event("cart", category_id=9, brand=None, price=5.0, churn_1=0),
    make_event("purchase", category_id=100, brand="other", price=5.0, churn_1=1),
    make_event("basket", category_id=1, brand="A", price=None, churn_1=1),
    make_event("basket", category_id=1, brand="A", price=1.0, churn_1=None),
]

TABLES = {
    "shop_events": EVENTS,
    "campaign_events": CAMPAIGN_EVENTS,
    "churn_rows": [
        row | {"row_index": index, "churn_2": 0} for index, row in enumerate(LABELLED)
    ],
    "transaction_fact": [
        *[FACT | {"transaction_id": "a"}] * 2,
        FACT | {"transaction_id": "b", "customer_id": 9, "time_id": 1},
    ],
    "campaign_fact": [
        FLAGS | {"transaction_id": transaction_id} for transaction_id in "aac"
    ],
    "customer_dimension": [
        {
            "load_id": load_id,
            "customer_id": 1,
            "start_date": f"2019-0{month}-01T00:00:00",
        }
        for load_id, month in ((1, 3), (9, 2), (5, 4))
    ],
    "time_dimension": [{"time_id": 2019100215, "full_date": "2019-10-02"}],
    "user_factors": [{"user_id": user, "features": [1.0]} for user in (1, 2, 4)],
    "product_factors": [
        {"product_id": product, "features": [1.0]} for product in (1, 2, 3, 4)
    ],
    "recommendation_requests": [
        {"request_id": n, "user_id": user}
        for n, user in enumerate((1, 1, 2, 3, 4, None))
    ],
    # User 1's first impression of products 1 to 3 is at message 10's send time.
    # Only strictly later events count as engagement.
    "change_messages": [
        message(10, event_type="cart", event_time=micros_after_sending(10, 0)),
        *[message(20, event_type="purchase", event_time=micros_after_sending(10, 1))]
        * 2,
        message(
            21,
            event_type="purchase",
            event_time=micros_after_sending(10, 1),
            price=-2.5,
        ),
        message(
            30,
            user_id=2,
            product_id=2,
            event_time=micros_after_sending(30, 5),
            age=None,
        ),
        message(40, user_id=3, product_id=2, event_time=micros_after_sending(40, 5)),
    ],
}

NO_CAMPAIGNS = (None,) * 4
EXPECTED = {
    features.product_features: [
        (1, 7, "B", 4, 1, 1, 10.0, october_day(0), october_day(3), 0.25, 0.25, 1.0),
        (2, 7, None, 0, 0, 3, 30.0, october_day(3), october_day(51), None, None, 3.0),
        (3, 9, None, 0, 0, 0, None, october_day(4), october_day(4), None, None, 0.0),
    ],
    features.category_features: [
        (7, "B", 2, 2, 1, 4, 2.0, 0.5, 4.0, 17.0),
        (8, "a", 1, 1, 0, 0, 0.0, 0.0, 0.0, None),
        (9, None, 1, 0, 0, 0, None, None, 0.0, None),
    ],
    # Category 7 has price quartiles of 10, 10 and 30, so products 1 and 2 have relative prices of 0 and 1.
    features.user_features: [
        (
            1,
            3,
            1,
            1,
            1,
            1,
            1,
            8.0,
            20.0,
            0.0,
            0.0,
            october_day(0),
            october_day(3),
            1 / 3,
            1 / 3,
            1.0,
        ),
        (
            2,
            1,
            0,
            2,
            1,
            0,
            1,
            None,
            30.0,
            0.0,
            1.0,
            october_day(1),
            october_day(31),
            2.0,
            0.0,
            2.0,
        ),
        (
            3,
            0,
            0,
            1,
            0,
            0,
            1,
            None,
            30.0,
            None,
            1.0,
            october_day(4),
            october_day(51),
            1.0,
            0.0,
            1.0,
        ),
    ],
    # The full event log has 4 views, 2 cart events (including the repeat) and 4 purchases.
    features.smoothed_category_rates: [
        (7, 2, 1, 4, 1.001, 0.5, 2.01),
        (8, 1, 0, 0, 0.9995, 0.49975, 2.0),
        (9, 0, 0, 0, 1.0, 0.5, 2.0),
    ],
    # Quartiles: recency 20, 30, 44 days; frequency 1, 1, 1.5 orders; monetary value 25, 30, 45.
    # A value equal to a boundary falls in the lower bucket.
    segments.rfm_quartile_scores: [
        (1, 58.0, 1, 20.0, 4, 4, 4, "444", 12, "Lost"),
        (2, 30.0, 2, 60.0, 2, 1, 1, "211", 4, "Loyal Customers"),
        (3, 10.0, 1, 30.0, 1, 4, 3, "143", 8, "Can\u2019t Lose Them"),
    ],
    segments.deal_distribution: [
        (0, 1, 0.25),
        (3, 1, 0.25),
        (4, 1, 0.25),
        (5, 1, 0.25),
    ],
    segments.segments_by_deals: [
        *[(deals, "champions", 1, 25.0, 25.0) for deals in (0, 3, 5)],
        (4, "hibernating", 1, 25.0, 25.0),
    ],
    segments.heavy_discount_segments: [("champions", 1, 0.5), ("hibernating", 1, 0.5)],
    segments.segment_campaign_means: [
        ("champions", 3, 4 / 3, 10.0, 11 / 3, 0.5, *NO_CAMPAIGNS),
        ("hibernating", 1, 1.0, 7.0, 4.0, None, *NO_CAMPAIGNS),
    ],
    warehouse.warehouse_event_extract: [
        (
            "a",
            october_day(1),
            "purchase",
            "s",
            5.0,
            1,
            date(2019, 2, 1),
            0,
            1,
            0,
            0,
            0,
            3,
        ),
        ("b", None, "purchase", "s", 5.0, *[None] * 8),
    ],
    warehouse.warehouse_join_audit: [(3, 2, 1, 1, 1, 1, 1, 13)],
    # Products 1 and 2 have smoothed conversion rates of 0.997996 and 1.001. User 2 has seen both, and user 4 neither.
    recommender.unseen_recommendations: [
        (1, 2, 0.395 + 1.001 / 0.75, 1),
        (4, 2, 0.395 + 1.001 / 0.75, 1),
        (4, 1, 0.395 + 0.997996 / 0.75, 2),
    ],
    streams.recommendation_engagement_job: [
        (1, 4, 2, 0, 0, 1, 0.0, 0.5, 10.0),
        *[(product, 4, 2, 0, 0, 0, 0.0, 0.0, 0.0) for product in (2, 3)],
    ],
    churn.churn_feature_matrix: [
        (0, 1, 0, 0.5, 0.0, 0.0, [0, 1], 1),
        (1, 0, 1, 0.0, 1.0, 0.0, [0, 0], 0),
        (2, 2, 1, 1.0, 1.0, 0.0, [1, 0], 1),
    ],
    churn.churn_self_labels: [
        (1, 3, 2, 1, 1, 20.0, 28.0, 1),
        (2, 1, 0, 1, 1, 30.0, 28.0, 0),
    ],
    exploration.event_log_overview_job: [
        (11, 1, 6, 10, 2, 2, 3, 3, 4, 1, 3, 3, 2, 2, october_day(0), october_day(51))
    ],
    exploration.event_type_mix: [
        ("2019-10", "view", 4, 400 / 9),
        ("2019-10", "cart", 2, 200 / 9),
        ("2019-10", "purchase", 2, 200 / 9),
        ("2019-10", "Purchase", 1, 100 / 9),
        ("2019-11", "purchase", 2, 100.0),
    ],
    exploration.daily_sessions: [
        (october_day(day).date(), sessions)
        for day, sessions in {0: 1, 1: 1, 2: 1, 3: 2, 4: 0, 31: 1, 51: 1}.items()
    ],
    exploration.product_category_conflicts: [(1, [7, 8], 2, 6)],
    exploration.user_product_counts: [
        (1, 1, 3, 2, 1),
        (2, 1, 1, None, None),
        (2, 2, None, None, 2),
        (3, 2, None, None, 1),
        (3, 3, None, None, None),
    ],
    exploration.top_carted_pairs: [
        (1, 1, 1, 3, 2, 1),
        (2, 2, 1, 1, None, None),
        (3, 2, 2, None, None, 2),
        (4, 3, 2, None, None, 1),
        (5, 3, 3, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def tiny_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("tiny"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_computed_rows(spark, tiny_data, job):
    actual = job(spark, tiny_data).toArrow()
    assert_same_rows(
        actual,
        pa.table(list(zip(*EXPECTED[job], strict=True)), names=actual.column_names),
    )


def test_event_deduplication_removes_only_exact_duplicates(spark, tiny_data):
    deduplicated_rows = exploration.repeated_event_removal(spark, tiny_data).collect()
    assert len(deduplicated_rows) == 10
    assert [
        (row.category_code, row.copies) for row in deduplicated_rows if row.copies > 1
    ] == [("b", 2)]
