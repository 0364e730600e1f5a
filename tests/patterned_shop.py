"""A small synthetic shop dataset with learnable customer patterns, mixed with edge cases from ``awkward_shop``."""

import random

from tests import awkward_shop
from tests.support import make_event

NUM_CATEGORIES = 8
PRODUCTS_PER_CATEGORY = 15


def tables() -> dict[str, list[dict]]:
    """Return the model training rows, keyed by table name."""
    rng = random.Random(11)
    edge_cases = awkward_shop.tables()
    events = [row for user in range(600) for row in _generate_visits(rng, 2**40 + user)]
    labelled = [
        _add_churn_labels(rng, row) for row in rng.sample(events, 2500)
    ] + edge_cases["churn_rows"][:100]
    return {
        "shop_events": events + edge_cases["shop_events"],
        "churn_rows": [
            {**row, "row_index": index} for index, row in enumerate(labelled)
        ],
        "campaign_events": [
            row for user in range(300) for row in _generate_orders(rng, 2**40 + user)
        ],
    }


def _generate_visits(rng: random.Random, user_id: int) -> list[dict]:
    """Generate a user's events in a single category. Users with many October views usually buy again in November."""
    category = rng.randrange(NUM_CATEGORIES)
    is_engaged = rng.random() < 0.5

    def generate_event(event_type: str, first_day: int = 0) -> dict:
        index = rng.randrange(PRODUCTS_PER_CATEGORY)
        day = first_day + rng.uniform(0, 30)
        product = {
            "product_id": 2**33 + 100 * category + index,
            "category_id": 10**category,
            "price": 5.0 + index,
        }
        return make_event(
            event_type, day, user_id=user_id, user_session=f"{day:.0f}", **product
        )

    rows = [
        generate_event("purchase"),
        *[generate_event("view") for _ in range(12 if is_engaged else 4)],
    ]
    return (
        [*rows, generate_event("purchase", 31)]
        if rng.random() < (0.8 if is_engaged else 0.2)
        else rows
    )


def _add_churn_labels(rng: random.Random, row: dict) -> dict:
    """Add noisy churn labels so that most customers with a category ID above 1000 churn."""
    return {
        **row,
        "churn_1": int((row["category_id"] > 1000) != (rng.random() < 0.15)),
        "churn_2": 0,
    }


def _generate_orders(rng: random.Random, user_id: int) -> list[dict]:
    """Generate orders at a per-user rate until the user churns. Some are duplicated or lack a price or session."""
    day = rng.uniform(-270, 20)
    purchase_rate = rng.gammavariate(2, 0.02)
    rows = []
    while day < 35 and (not rows or rng.random() < 0.85):
        session = None if rng.random() < 0.05 else str(day)
        row = make_event(
            "purchase",
            day,
            user_id=user_id,
            user_session=session,
            price=rng.choice(awkward_shop.PRICES),
        )
        rows += [row] * rng.choice([1, 1, 2])
        day += rng.expovariate(purchase_rate)
    return rows
