"""Check physical plans for performance regressions that small datasets would not reveal."""

import re
import shutil

import pytest

from tests.support import get_physical_plan
from tillwise.plans import churn, exploration, features, lifetime, recommender, segments

EXPECTED_SHUFFLES = {
    exploration.approx_cardinalities: 1,
    exploration.cart_deduplication: 1,
    exploration.top_carted_pairs: 1,
    exploration.daily_sessions: 2,
    features.product_features: 4,
    segments.session_orders: 1,
    lifetime.clv_forecast: 2,
    churn.churn_self_labels: 2,
}


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES, ids=lambda query: query.__name__)
def test_queries_run_in_jvm_with_expected_shuffle_count(spark, small_data, query):
    plan = get_physical_plan(query(spark, small_data))
    assert plan.count("Exchange ") == EXPECTED_SHUFFLES[query]
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_orders_scan_pushes_down_purchase_filter_and_prunes_columns(spark, small_data):
    plan = get_physical_plan(lifetime.clv_inputs(spark, small_data), "formatted")
    assert "EqualTo(event_type,purchase)" in plan
    assert "campion" not in plan


def test_session_column_is_read_only_for_carts(spark, small_data):
    plan = get_physical_plan(features.product_features(spark, small_data))
    scans = [line for line in plan.splitlines() if "Scan" in line]
    assert sorted("user_session" in scan for scan in scans) == [False, True]
    assert not any("brand" in scan for scan in scans)


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (features.interaction_matrix, 1),
        (features.weighted_priced_events, 3),
        (recommender.recommender_training_job, 4),
    ],
)
def test_event_table_scan_count_across_all_job_steps(
    spark, small_data, tmp_path, job, scans
):
    events_path = shutil.copy(f"{small_data}/shop_events.parquet", tmp_path)
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    job(session, str(tmp_path)).write.format("noop").mode("append").save()

    spark._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    scan_count = 0
    executions = status_store.executionsList(
        max(status_store.executionsCount() - 100, 0), 100
    ).iterator()
    while executions.hasNext():
        nodes = (
            status_store.planGraph(executions.next().executionId())
            .allNodes()
            .iterator()
        )
        while nodes.hasNext():
            scan_count += bool(
                re.match(f"FileScan .*{re.escape(events_path)}", nodes.next().desc())
            )
    assert scan_count == scans
