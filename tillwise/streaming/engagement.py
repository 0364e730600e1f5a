"""User engagement metrics for live recommendations.

An arbitrarily late message can change a product's first impression time or add a response. Impressions and
responses are therefore maintained separately, pre-aggregated as far as possible, and joined at query time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.events import is_event_type
from tillwise.functions.numbers import money_sum
from tillwise.operators.joins import join_lookup
from tillwise.operators.star import accepted_events
from tillwise.sources.folders import Folder
from tillwise.sources.messages import decode_recommendations
from tillwise.streaming.service import DeduplicatingService, MicroBatchService
from tillwise.streaming.tables import MergedTable

USER_PRODUCT_KEY = ("user_id", "product_id")
# Each metric counts the distinct users who responded with the given event type.
EVENT_TYPE_BY_METRIC = {"viewers": "view", "carters": "cart", "buyers": "purchase"}


class Impressions(MicroBatchService):
    """Tracks impression count and first impression time per user and product. Assumes exactly-once input."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.table = MergedTable(folder / "pairs", self._combine)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Explode the batch's recommendation lists and merge them into the impressions table."""
        product_id = F.explode("recommendations.product_id").alias("product_id")
        impressions_df = decode_recommendations(batch_df).select(
            "user_id", product_id, F.col("sent_at").alias("first_shown")
        )
        self.table.merge(impressions_df.withColumn("showings", F.lit(1)), batch_id)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*USER_PRODUCT_KEY).agg(
            F.min("first_shown").alias("first_shown"),
            F.sum("showings").alias("showings"),
        )


class UserResponses(DeduplicatingService):
    """Tracks the latest view and cart events, and revenue by purchase time, per user and product."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.table = MergedTable(folder / "events", self._combine)

    def handle(self, decoded_df: DataFrame, batch_id: int) -> None:
        """Merge the batch's accepted view, cart and purchase events into the responses table."""
        events_df = accepted_events(decoded_df).where(
            F.col("event_type").isin(*EVENT_TYPE_BY_METRIC.values())
        )
        bought_at, revenue = (
            F.when(is_event_type("purchase"), F.col(column))
            for column in ("event_time", "price")
        )
        df = events_df.select(
            *USER_PRODUCT_KEY,
            "event_type",
            bought_at.alias("bought_at"),
            "event_time",
            revenue.alias("revenue")
        )
        self.table.merge(df, batch_id)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        agg_exprs = F.max("event_time").alias("event_time"), money_sum(
            F.col("revenue")
        ).alias("revenue")
        return df.groupBy(*USER_PRODUCT_KEY, "event_type", "bought_at").agg(*agg_exprs)


def compute_engagement(impressions: Impressions, responses: UserResponses) -> DataFrame:
    """Compute impressions, reach, and post-impression responses and revenue for each recommended product."""
    impressions_df = impressions.table.stored()
    join_key = F.struct(*USER_PRODUCT_KEY).alias("pair")
    joined_df = join_lookup(
        responses.table.stored().select("*", join_key),
        impressions_df.select(join_key, "first_shown"),
        "pair",
    )
    user_counts = [
        F.count_distinct(F.when(is_event_type(event_type), F.col("user_id"))).alias(
            metric
        )
        for metric, event_type in EVENT_TYPE_BY_METRIC.items()
    ]
    attributed_df = joined_df.where(F.col("event_time") > F.col("first_shown"))
    engagement_df = attributed_df.groupBy("product_id").agg(
        *user_counts, money_sum(F.col("revenue")).alias("revenue")
    )

    reach_df = impressions_df.groupBy("product_id").agg(
        F.sum("showings").alias("showings"), F.count("*").alias("users")
    )
    rate_numerators = {"click_through_rate": "viewers", "conversion_rate": "buyers"}
    rate_cols = [
        (F.col(numerator) / F.col("users")).alias(rate)
        for rate, numerator in rate_numerators.items()
    ]
    return (
        reach_df.join(engagement_df, "product_id", "left")
        .fillna(0)
        .select(*reach_df.columns, *EVENT_TYPE_BY_METRIC, *rate_cols, "revenue")
    )
