"""Check that every query expressible in SQL matches its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import NO_BROADCAST_CONFIG, assert_same_rows, query_arrow
from tillwise.plans import (
    churn,
    churn_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    lifetime,
    lifetime_sql,
    recommender,
    recommender_sql,
    segments,
    segments_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)

STATEMENTS = {
    ingest.event_csv_ingest: ingest_sql.ACCEPTED_LOG_EVENTS,
    ingest.event_csv_rejects: ingest_sql.BROKEN_LOG_LINES,
    exploration.event_log_overview_job: exploration_sql.EVENT_LOG_OVERVIEW,
    exploration.event_null_profile: exploration_sql.EVENT_NULL_PROFILE,
    exploration.event_vocabulary: exploration_sql.EVENT_VOCABULARY,
    exploration.event_type_mix: exploration_sql.EVENT_TYPE_MIX,
    exploration.daily_sessions: exploration_sql.DAILY_SESSIONS,
    exploration.product_category_conflicts: exploration_sql.PRODUCT_CATEGORY_CONFLICTS,
    exploration.user_product_counts: exploration_sql.USER_PRODUCT_COUNTS,
    exploration.top_carted_pairs: exploration_sql.TOP_CARTED_PAIRS,
    exploration.cart_deduplication: exploration_sql.CART_DEDUPLICATION,
    exploration.repeated_event_removal: exploration_sql.REPEATED_EVENT_REMOVAL,
    features.global_funnel_rates: features_sql.GLOBAL_FUNNEL_RATES,
    features.product_features: features_sql.PRODUCT_FEATURES,
    features.top_purchased_products: features_sql.TOP_PURCHASED_PRODUCTS,
    features.category_features: features_sql.CATEGORY_FEATURES,
    features.user_features: features_sql.USER_FEATURES,
    features.product_relative_price: features_sql.PRODUCT_RELATIVE_PRICE,
    features.smoothed_category_rates: features_sql.SMOOTHED_CATEGORY_RATES,
    features.smoothed_product_rates: features_sql.SMOOTHED_PRODUCT_RATES,
    features.weighted_priced_events: features_sql.WEIGHTED_PRICED_EVENTS,
    features.interaction_matrix: features_sql.INTERACTION_MATRIX,
    features.strongest_interactions: features_sql.STRONGEST_INTERACTIONS,
    features.requested_user_history: features_sql.REQUESTED_USER_HISTORY,
    segments.monthly_rfm_job: segments_sql.CSV_LOG_QUARTILE_SCORES,
    segments.rfm_quartile_scores: segments_sql.RFM_QUARTILE_SCORES,
    segments.rfm_label_profile: segments_sql.RFM_LABEL_PROFILE,
    segments.rfm_summary_statistics: segments_sql.RFM_SUMMARY_STATISTICS,
    segments.session_orders: segments_sql.SESSION_ORDERS,
    segments.rfm_histograms: segments_sql.RFM_HISTOGRAMS,
    segments.rfm_quintile_segments: segments_sql.RFM_QUINTILE_SEGMENTS,
    segments.segment_shares: segments_sql.SEGMENT_SHARES,
    segments.deal_distribution: segments_sql.DEAL_DISTRIBUTION,
    segments.segments_by_deals: segments_sql.SEGMENTS_BY_DEALS,
    segments.heavy_discount_segments: segments_sql.HEAVY_DISCOUNT_SEGMENTS,
    segments.segment_campaign_means: segments_sql.SEGMENT_CAMPAIGN_MEANS,
    lifetime.clv_inputs: lifetime_sql.CLV_INPUTS,
    lifetime.purchase_forecast: lifetime_sql.PURCHASE_FORECAST,
    lifetime.expected_order_value: lifetime_sql.EXPECTED_ORDER_VALUE,
    lifetime.clv_forecast: lifetime_sql.CLV_FORECAST,
    lifetime.clv_label_campaign_means: lifetime_sql.CLV_LABEL_CAMPAIGN_MEANS,
    warehouse.warehouse_event_extract: warehouse_sql.WAREHOUSE_EVENT_EXTRACT,
    warehouse.warehouse_join_audit: warehouse_sql.WAREHOUSE_JOIN_AUDIT,
    recommender.saved_model_errors: recommender_sql.SAVED_MODEL_ERRORS,
    recommender.serving_table_top3: recommender_sql.SERVING_TABLE_TOP3,
    recommender.user_top_candidates: recommender_sql.USER_TOP_CANDIDATES,
    recommender.ranked_user_recommendations: recommender_sql.RANKED_USER_RECOMMENDATIONS,
    recommender.unseen_recommendations: recommender_sql.UNSEEN_RECOMMENDATIONS,
    recommender.product_unit_vectors: recommender_sql.PRODUCT_UNIT_VECTORS,
    recommender.similar_products_exact: recommender_sql.SIMILAR_PRODUCTS_EXACT,
    recommender.ranked_similar_products: recommender_sql.RANKED_SIMILAR_PRODUCTS,
    recommender.hybrid_recommendations: recommender_sql.HYBRID_RECOMMENDATIONS,
    churn.churn_rows_cleaning: churn_sql.CHURN_ROWS_CLEANING,
    churn.churn_feature_matrix: churn_sql.CHURN_FEATURE_MATRIX,
    churn.churn_self_labels: churn_sql.CHURN_SELF_LABELS,
    streams.star_schema_stream: streams_sql.STAR_SCHEMA_STREAM,
    streams.streamed_buyer_segments: streams_sql.STREAMED_BUYER_SEGMENTS,
    streams.change_message_rejects: streams_sql.CHANGE_MESSAGE_REJECTS,
    streams.warehouse_fact_load: streams_sql.WAREHOUSE_FACT_LOAD,
    streams.product_dimension_upsert: streams_sql.PRODUCT_DIMENSION_UPSERT,
    streams.customer_dimension_upsert: streams_sql.CUSTOMER_DIMENSION_UPSERT,
    streams.time_dimension_upsert: streams_sql.TIME_DIMENSION_UPSERT,
    streams.stream_product_funnel: streams_sql.STREAM_PRODUCT_FUNNEL,
    streams.stream_rfm_metrics: streams_sql.STREAM_RFM_METRICS,
    streams.stream_interaction_refresh: streams_sql.STREAM_INTERACTION_REFRESH,
    streams.live_recommendation_stream: streams_sql.LIVE_RECOMMENDATION_STREAM,
    streams.recommendation_engagement_job: streams_sql.RECOMMENDATION_ENGAGEMENT,
    streams.recommendation_dashboard_feed: streams_sql.RECOMMENDATION_DASHBOARD_FEED,
    streams.transaction_dashboard_feed: streams_sql.TRANSACTION_DASHBOARD_FEED,
    streams.product_user_dashboard_feed: streams_sql.PRODUCT_USER_DASHBOARD_FEED,
    streams.streaming_services_restart: streams_sql.SERVICE_OUTPUT_COUNTS,
}

# Queries that compute global aggregates, size their work from a row count, or wait for a first batch.
EMPTY_INPUT_QUERIES = [
    ingest.event_csv_ingest,
    exploration.event_log_overview_job,
    segments.rfm_summary_statistics,
    segments.segment_shares,
    warehouse.warehouse_join_audit,
    recommender.hybrid_recommendations,
    churn.churn_feature_matrix,
    streams.stream_interaction_refresh,
    streams.recommendation_engagement_job,
    streams.streaming_services_restart,
]

CASES = [
    *[("sample", query) for query in STATEMENTS],
    *[("awkward", query) for query in STATEMENTS],
    *[("empty", query) for query in EMPTY_INPUT_QUERIES],
]


@pytest.fixture(scope="module")
def shops(spark, medium_data, awkward_data, no_data):
    """Map each test dataset to its Spark session and data directory.

    The edge-case ("awkward") dataset runs with broadcast joins disabled to exercise the plans used for large data.
    """
    no_broadcast_session = spark.newSession()
    for key, value in NO_BROADCAST_CONFIG.items():
        no_broadcast_session.conf.set(key, value)
    return {
        "sample": (spark, medium_data),
        "awkward": (no_broadcast_session, awkward_data),
        "empty": (spark, no_data),
    }


@pytest.fixture(scope="module")
def results(request, shops):
    """Map each selected case to a future. Small queries mostly wait on Spark, so they run concurrently."""

    def run_query(shop, query):
        return query(*shops[shop]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["shop"], case["query"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("shop", "query"), CASES, ids=[f"{shop}-{query.__name__}" for shop, query in CASES]
)
def test_query_matches_reference_sql(shops, results, shop, query):
    _, data_dir = shops[shop]
    expected = query_arrow(data_dir, STATEMENTS[query])
    assert expected.num_rows or shop == "empty"
    assert_same_rows(results[shop, query].result(), expected)
