"""Streaming jobs. Each processes all available input from the stored stream and returns the output it wrote."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.events import PRICE_BANDS
from tillwise.operators import rfm
from tillwise.operators.interactions import (
    DEFAULT_WEIGHTING,
    INTERACTION_INPUT,
    Weighting,
)
from tillwise.operators.orders import session_orders
from tillwise.operators.recommend.factors import (
    DEFAULT_SETTINGS,
    FactorModel,
    FactorSettings,
)
from tillwise.operators.recommend.serving import ServingTable
from tillwise.operators.warehouse import denormalise_events, aggregate_hourly_totals
from tillwise.plans.settings import STREAM_STUDY_DATE
from tillwise.session import run_concurrently
from tillwise.sources.folders import Folder, resolve_job_folder, materialize
from tillwise.sources.streams import TableReplay, read_table_stream
from tillwise.sources.tables import read_table
from tillwise.sources.warehouse import StarTables, StreamedWarehouse
from tillwise.streaming import star
from tillwise.streaming.dashboards import (
    DashboardFeed,
    ProductUserFeed,
    RecommendationFeed,
    TransactionFeed,
)
from tillwise.streaming.engagement import UserResponses, Impressions, compute_engagement
from tillwise.streaming.live_services import LiveServices
from tillwise.streaming.metrics import BuyerMetrics, InteractionRefresh, ProductFunnel
from tillwise.streaming.receivers import Receiver
from tillwise.streaming.recommendations import LiveRecommendations, Retraining

POLL_INTERVAL = "400 milliseconds"


def star_schema_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    price_bands: tuple[float, float, float] = PRICE_BANDS,
) -> DataFrame:
    """Load the change stream into two fact tables, three dimensions and a quarantine. Returns the joined facts."""
    loader = star.StarSchemaLoader(
        resolve_job_folder(spark, output_dir), price_bands=price_bands
    )
    loader.catch_up(_read_change_stream(spark, data_dir))
    transactions, campaigns = (loader.tables[fact].read() for fact in star.FACTS)
    return transactions.join(campaigns, ["msg_offset", "transaction_id"])


def streamed_buyer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_date: date = STREAM_STUDY_DATE,
) -> DataFrame:
    """Load the change stream into a star schema, denormalise it into events and assign RFM segments to buyers."""
    loader = star.StarSchemaLoader(resolve_job_folder(spark, output_dir))
    loader.catch_up(_read_change_stream(spark, data_dir))
    orders = session_orders(
        denormalise_events(StarTables.read(StreamedWarehouse(loader.folder))),
        study_date,
    )
    return rfm.assign_quintile_segments(materialize(rfm.compute_buyer_metrics(orders)))


def change_message_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine change messages that fail validation for the star schema, listing their invalid fields."""
    loader = star.StarSchemaLoader(resolve_job_folder(spark, output_dir), outputs=())
    loader.catch_up(_read_change_stream(spark, data_dir))
    return loader.tables[star.REJECTS].read()


def warehouse_fact_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the change stream to the two warehouse fact tables. Returns totals per hour and event type."""
    loader = star.StarSchemaLoader(
        resolve_job_folder(spark, output_dir), outputs=star.FACTS
    )
    loader.seed_facts(
        read_table(spark, data_dir, "transaction_fact"),
        read_table(spark, data_dir, "campaign_fact"),
    )
    loader.catch_up(_read_change_stream(spark, data_dir))
    return aggregate_hourly_totals(*[loader.tables[fact].read() for fact in star.FACTS])


def product_dimension_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    price_bands: tuple[float, float, float] = PRICE_BANDS,
) -> DataFrame:
    """Upsert the change stream into the product dimension, keeping the latest row per product."""
    products = star.create_product_upsert(
        resolve_job_folder(spark, output_dir), price_bands
    )
    products.catch_up(_read_change_stream(spark, data_dir))
    return products.read()


def customer_dimension_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change stream into the warehouse's customer dimension, keeping the latest row per customer."""
    customers = star.create_customer_upsert(
        resolve_job_folder(spark, output_dir),
        read_table(spark, data_dir, "customer_dimension"),
    )
    customers.catch_up(_read_change_stream(spark, data_dir))
    return customers.read()


def time_dimension_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add new hours from the change stream to the warehouse's time dimension."""
    time_dimension = star.TimeDimensionUpsert(
        resolve_job_folder(spark, output_dir),
        read_table(spark, data_dir, "time_dimension"),
    )
    time_dimension.catch_up(_read_change_stream(spark, data_dir))
    return time_dimension.read()


def stream_product_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each product's funnel counts and revenue from the change stream."""
    funnel = ProductFunnel(resolve_job_folder(spark, output_dir))
    funnel.catch_up(_read_change_stream(spark, data_dir))
    return funnel.read()


def stream_rfm_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each buyer's recency, frequency and monetary value from the change stream."""
    buyer_metrics = BuyerMetrics(resolve_job_folder(spark, output_dir))
    buyer_metrics.catch_up(_read_change_stream(spark, data_dir))
    return buyer_metrics.read()


def stream_interaction_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weighting: Weighting = DEFAULT_WEIGHTING,
) -> DataFrame:
    """Incrementally update the interaction matrix from new event log files, reading them in place."""
    folder = resolve_job_folder(spark, output_dir)
    if (folder / "input").exists():
        raise ValueError(
            f"{folder.path} was fed from a copy of the event log, whose events would now count twice"
        )
    matrix = InteractionRefresh(folder, weighting)
    matrix.catch_up(
        read_table_stream(spark, data_dir, "shop_events").select(*INTERACTION_INPUT)
    )
    return matrix.read()


def live_recommendation_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Emit a JSON message with the user's top three recommended products for each change message."""
    return (
        _serve_live_recommendations(
            spark, data_dir, model_dir, resolve_job_folder(spark, output_dir)
        )
        .answers()
        .drop("version")
    )


def recommendation_engagement_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """For each product, count the users who viewed it, added it to a cart or bought it after an impression.

    Each run catches up with the change stream and publishes the table as ``engagement/version=N``.
    """
    folder = resolve_job_folder(spark, output_dir)
    impressions = Impressions(folder / "showings")
    responses = UserResponses(folder / "responses")
    actions = [
        lambda: impressions.catch_up(
            _serve_live_recommendations(
                spark, data_dir, model_dir, folder
            ).output_stream()
        ),
        lambda: responses.catch_up(_read_change_stream(spark, data_dir)),
    ]
    run_concurrently(spark, actions)
    return (
        (folder / "engagement")
        .next("version")
        .snapshot(lambda: compute_engagement(impressions, responses))
    )


def recommendation_dashboard_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    receiver: Receiver | None = None,
) -> DataFrame:
    """Read the recommendation messages as a second stream and deliver one ranked row per recommended product."""
    folder = resolve_job_folder(spark, output_dir)
    recommendations = _serve_live_recommendations(
        spark, data_dir, model_dir, folder
    ).output_stream()
    delivered = _deliver(
        RecommendationFeed(folder / "recommendation_feed", receiver), recommendations
    )
    return delivered.select("msg_offset", "user_id", "seq", "product_id", "ratings")


def transaction_dashboard_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    receiver: Receiver | None = None,
) -> DataFrame:
    """Deliver every change message as a dashboard row with formatted timestamps."""
    return _deliver(
        TransactionFeed(resolve_job_folder(spark, output_dir), receiver),
        _read_change_stream(spark, data_dir),
    )


def product_user_dashboard_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    receiver: Receiver | None = None,
) -> DataFrame:
    """Deliver the product ID and user ID of every change message to a dashboard."""
    return _deliver(
        ProductUserFeed(resolve_job_folder(spark, output_dir), receiver),
        _read_change_stream(spark, data_dir),
    )


def streaming_services_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the four live services concurrently, stop them with half of the stream pending, and restart them.

    Returns the row count of every output, to verify that the restart did not lose or duplicate records.
    """
    folder = resolve_job_folder(spark, output_dir)
    serving_table = _build_serving_table(spark, model_dir or data_dir, folder)
    replay = TableReplay(
        read_table(spark, data_dir, "change_messages"),
        folder / "input",
        parts=2,
        order="msg_offset",
    )
    batches = replay.arrivals()

    next(batches, None)
    services = LiveServices(folder, serving_table)
    services.start(replay.stream(), POLL_INTERVAL)
    try:
        services.wait_until_idle()
        next(batches, None)
    finally:
        services.stop()

    restarted_services = LiveServices(folder, serving_table)
    restarted_services.catch_up(replay.stream())
    if restarted_services.failures:
        raise RuntimeError(f"services have failed: {restarted_services.failures}")
    return restarted_services.output_counts()


def recommender_live_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parts: int = 3,
    settings: FactorSettings = DEFAULT_SETTINGS,
    search_dir: str | None = None,
    weighting: Weighting = DEFAULT_WEIGHTING,
) -> DataFrame:
    """Serve recommendations for the change stream without downtime while retraining on the data received so far.

    The initial model is trained on the event log. New messages are replayed in ``parts`` batches, in offset order,
    and every second batch arrives while a model is being fitted. Returns every recommendation message with the
    ``model_version`` that produced it.
    """
    folder = resolve_job_folder(spark, output_dir)
    settings = settings.tuned_by(spark, search_dir)
    serving_table = ServingTable(folder / "serving")
    retraining = Retraining(
        folder / "retraining", serving_table, settings=settings, weighting=weighting
    )
    recommender = LiveRecommendations(folder / "recommendations", serving_table)
    retraining.seed(read_table(spark, data_dir, "shop_events"))
    replay = TableReplay(
        read_table(spark, data_dir, "change_messages"),
        folder / "input",
        parts,
        order="msg_offset",
    )
    serving_query = recommender.start(replay.stream(), POLL_INTERVAL)
    batches = replay.arrivals()

    def process_next_batch() -> None:
        next(batches, None)
        serving_query.processAllAvailable()

    try:
        for _ in batches:
            run_concurrently(
                spark,
                [
                    serving_query.processAllAvailable,
                    lambda: retraining.catch_up(replay.stream()),
                ],
            )
            run_concurrently(spark, [retraining.retrain, process_next_batch])
        serving_query.processAllAvailable()
    finally:
        serving_query.stop()
    return recommender.answers().withColumnRenamed("version", "model_version")


def _read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "change_messages")


def _build_serving_table(
    spark: SparkSession, model_dir: str, folder: Folder
) -> ServingTable:
    serving_table = ServingTable(folder / "serving")
    serving_table.publish(FactorModel.load(spark, model_dir))
    return serving_table


def _serve_live_recommendations(
    spark: SparkSession, data_dir: str, model_dir: str | None, folder: Folder
) -> LiveRecommendations:
    recommender = LiveRecommendations(
        folder / "recommendations",
        _build_serving_table(spark, model_dir or data_dir, folder),
    )
    recommender.catch_up(_read_change_stream(spark, data_dir))
    return recommender


def _deliver(feed: DashboardFeed, stream: DataFrame) -> DataFrame:
    feed.catch_up(stream)
    if failure := feed.outstanding().select("error").first():
        raise RuntimeError(
            f"some deliveries have failed and wait for the next run: {failure['error']}"
        )
    return feed.delivered()
