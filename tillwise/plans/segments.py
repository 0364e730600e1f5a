"""Plans for session orders, RFM scoring and segment comparisons."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.events import is_event_type
from tillwise.operators import orders, profiling, rfm
from tillwise.operators.joins import join_lookup
from tillwise.plans.settings import CAMPAIGN_STUDY_DATE, LOG_STUDY_DATE
from tillwise.sources.event_csv import EventArchive, get_accepted_events, parse_once
from tillwise.sources.folders import resolve_job_folder, materialize
from tillwise.sources.tables import read_table


def monthly_rfm_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_files: str | None = None,
    study_date: date = LOG_STUDY_DATE,
) -> DataFrame:
    """Score and label every buyer in the monthly CSV logs by RFM quartiles.

    Purchases are saved as a typed snapshot, so a rerun only reparses the logs if they have changed.
    """
    folder = resolve_job_folder(spark, output_dir)
    archive = EventArchive(folder)
    logs = archive.open_logs(data_dir, csv_files)

    def parse_purchases() -> DataFrame:
        parsed = parse_once(logs.lines, keep=is_event_type("purchase"))
        archive.set_aside(logs, parsed)
        return get_accepted_events(parsed)

    purchases = (folder / "purchases" / f"logs={logs.fingerprint()}").snapshot(
        parse_purchases
    )
    scored_buyers = rfm.assign_quartile_scores(
        _build_buyer_metrics(purchases, study_date)
    )
    folder.report_table("label_profile", rfm.label_profile(scored_buyers))
    return scored_buyers


def rfm_quartile_scores(
    spark: SparkSession, data_dir: str, study_date: date = LOG_STUDY_DATE
) -> DataFrame:
    """Score and label every buyer in the event log by RFM quartiles."""
    return rfm.assign_quartile_scores(
        _build_buyer_metrics(read_table(spark, data_dir, "shop_events"), study_date)
    )


def rfm_label_profile(
    spark: SparkSession, data_dir: str, study_date: date = LOG_STUDY_DATE
) -> DataFrame:
    """Return the buyer count and mean RFM metrics for each quartile label."""
    return rfm.label_profile(rfm_quartile_scores(spark, data_dir, study_date))


def rfm_summary_statistics(
    spark: SparkSession, data_dir: str, study_date: date = LOG_STUDY_DATE
) -> DataFrame:
    """Compute RFM summary statistics, including exact quartiles, for the buyers in the event log."""
    buyers = _build_buyer_metrics(
        read_table(spark, data_dir, "shop_events"), study_date
    )
    return profiling.describe(buyers, rfm.METRICS).withColumnRenamed("count", "buyers")


def session_orders(
    spark: SparkSession, data_dir: str, study_date: date = CAMPAIGN_STUDY_DATE
) -> DataFrame:
    """Aggregate the marketing export's purchases into orders with campaign and discount columns."""
    return orders.build_campaign_orders(
        read_table(spark, data_dir, "campaign_events"), study_date
    )


def rfm_histograms(
    spark: SparkSession,
    data_dir: str,
    study_date: date = CAMPAIGN_STUDY_DATE,
    bins: int = 50,
) -> DataFrame:
    """Compute an equal-width histogram of each RFM metric for the buyers in the marketing export."""
    buyers = _build_buyer_metrics(
        read_table(spark, data_dir, "campaign_events"), study_date
    )
    return profiling.histograms(buyers, rfm.METRIC_RESOLUTION, bins).withColumnRenamed(
        "count", "buyers"
    )


def approx_rfm_cut_points(
    spark: SparkSession, data_dir: str, study_date: date = CAMPAIGN_STUDY_DATE
) -> DataFrame:
    """Estimate the quintile cut points of each RFM metric with a quantile sketch."""
    return rfm.estimate_cut_points(
        rfm.compute_buyer_metrics(session_orders(spark, data_dir, study_date))
    )


def rfm_quintile_segments(
    spark: SparkSession, data_dir: str, study_date: date = CAMPAIGN_STUDY_DATE
) -> DataFrame:
    """Score every buyer in the marketing export by RFM quintiles and assign one of ten segments."""
    return rfm.assign_quintile_segments(
        _build_buyer_metrics(read_table(spark, data_dir, "campaign_events"), study_date)
    )


def segment_shares(
    spark: SparkSession, data_dir: str, study_date: date = CAMPAIGN_STUDY_DATE
) -> DataFrame:
    """Return the count and percentage of buyers in each segment."""
    return rfm.compute_segment_shares(
        rfm_quintile_segments(spark, data_dir, study_date)
    )


def deal_distribution(
    spark: SparkSession, data_dir: str, study_date: date = CAMPAIGN_STUDY_DATE
) -> DataFrame:
    """Count orders by number of discounts used."""
    return orders.compute_deal_distribution(session_orders(spark, data_dir, study_date))


def segments_by_deals(
    spark: SparkSession, data_dir: str, study_date: date = CAMPAIGN_STUDY_DATE
) -> DataFrame:
    """Count orders by number of discounts used and buyer segment."""
    return orders.count_orders_by_deals_and_segment(
        _build_segmented_orders(spark, data_dir, study_date)
    )


def heavy_discount_segments(
    spark: SparkSession, data_dir: str, study_date: date = CAMPAIGN_STUDY_DATE
) -> DataFrame:
    """Count orders with heavy discount usage by buyer segment."""
    return orders.count_heavy_discount_orders_by_segment(
        _build_segmented_orders(spark, data_dir, study_date)
    )


def segment_campaign_means(
    spark: SparkSession, data_dir: str, study_date: date = CAMPAIGN_STUDY_DATE
) -> DataFrame:
    """Compute mean order size, spend, discount usage and response to each campaign per segment."""
    return (
        _build_segmented_orders(spark, data_dir, study_date)
        .groupBy("segment")
        .agg(*orders.order_mean_aggs())
    )


def _build_buyer_metrics(events: DataFrame, study_date: date) -> DataFrame:
    return materialize(
        rfm.compute_buyer_metrics(orders.session_orders(events, study_date))
    )


def _build_segmented_orders(
    spark: SparkSession, data_dir: str, study_date: date
) -> DataFrame:
    campaign_orders = materialize(
        session_orders(spark, data_dir, study_date).drop("user_session")
    )
    buyers = rfm.assign_quintile_segments(
        materialize(rfm.compute_buyer_metrics(campaign_orders))
    )
    return join_lookup(campaign_orders, buyers.select("user_id", "segment"), "user_id")
