"""Tests that job results are unchanged when executors repeatedly lose all shuffle and cached data."""

import pytest

from tests.support import assert_same_rows, query_arrow
from tillwise.plans import (
    features,
    features_sql,
    recommender,
    recommender_sql,
    streams,
    streams_sql,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (features.requested_user_history, features_sql.REQUESTED_USER_HISTORY),
        (recommender.hybrid_recommendations, recommender_sql.HYBRID_RECOMMENDATIONS),
        (streams.star_schema_stream, streams_sql.STAR_SCHEMA_STREAM),
    ],
    ids=["numbered lists", "salted joins and search", "stream"],
)
def test_results_survive_lost_shuffles_and_caches(
    spark, medium_data, nothing_broadcast, losses, query, statement
):
    result = query(spark, medium_data).toArrow()
    assert losses
    assert_same_rows(result, query_arrow(medium_data, statement))
