"""Build the segmentation table: orders enriched with each buyer's RFM segment and customer lifetime value (CLV)."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import join_lookup
from tillwise.operators.lifetime.fitting import Fit
from tillwise.operators.lifetime.purchases import PurchaseModel
from tillwise.operators.lifetime.spend import SpendModel
from tillwise.operators.lifetime.value import (
    DEFAULT_VALUATION,
    ValuationSettings,
    fit_value_models,
    forecast_value,
)
from tillwise.operators.orders import build_campaign_orders, capped_deal_count
from tillwise.operators.rfm import (
    METRICS,
    compute_buyer_metrics,
    assign_quintile_segments,
)
from tillwise.session import run_concurrently
from tillwise.sources.folders import materialize

# Customer age in days assigned to the most recently joined customer.
NEWEST_CUSTOMER_AGE = 90

# Maps each model input to the RFM column substituted for it. This table has always used RFM metrics rather than
# ``build_buyer_histories`` as model inputs, and downstream consumers compare runs over time.
RFM_MODEL_INPUTS = {
    "repeat_orders": "frequency",
    "active_days": "recency",
    "age_days": "t",
    "mean_spend": "monetary",
}

_SCORE_COLUMNS = [*METRICS, "r", "f", "m", "rfm_score", "segment"]
_VALUE_COLUMNS = ["t", "predicted_clv", "manual_predicted_clv", "clv_label"]


@dataclass(frozen=True)
class Segmentation:
    """Orders, scored buyers and CLV model fits for one study date."""

    orders: DataFrame
    buyers: DataFrame
    purchase_fit: Fit[PurchaseModel]
    spend_fit: Fit[SpendModel]

    @property
    def converged(self) -> bool:
        """Whether all fitted models converged. Fits with no model produce no predictions and are ignored."""
        return all(
            fit.converged or fit.model is None
            for fit in (self.purchase_fit, self.spend_fit)
        )

    def table(self) -> DataFrame:
        """Return one row per order, enriched with the buyer's RFM scores and CLV predictions."""
        return join_lookup(self.orders, self.buyers, "user_id", "left").select(
            *self.orders.columns,
            *_SCORE_COLUMNS,
            capped_deal_count().alias("num_deals_purchases"),
            *_VALUE_COLUMNS
        )


def segment_buyers(
    events: DataFrame,
    study_date: date,
    valuation: ValuationSettings = DEFAULT_VALUATION,
) -> Segmentation:
    """Aggregate campaign events into orders and buyers, score the buyers, and fit and apply both CLV models.

    Buyers without a start date have a null age ``t``, are excluded from fitting and get no forecast.
    """
    orders = materialize(build_campaign_orders(events, study_date))
    latest_start_date = orders.agg(F.max("dt_customer")).scalar()
    age_days = F.datediff(latest_start_date, "joined") + NEWEST_CUSTOMER_AGE
    buyers = materialize(
        compute_buyer_metrics(orders, F.min("dt_customer").alias("joined")).withColumn(
            "t", age_days
        )
    )
    buyers = buyers.withColumns(
        {name: F.col(metric) for name, metric in RFM_MODEL_INPUTS.items()}
    )

    segmented_buyers, (purchase_fit, spend_fit) = run_concurrently(
        events.sparkSession,
        [
            lambda: assign_quintile_segments(buyers),
            lambda: fit_value_models(buyers, valuation.penalizer),
        ],
    )
    buyers_with_clv = forecast_value(
        segmented_buyers,
        purchase_fit.model,
        spend_fit.model,
        valuation.months,
        valuation.discount_rate,
    )
    return Segmentation(
        orders,
        materialize(
            buyers_with_clv.select("user_id", *_SCORE_COLUMNS, *_VALUE_COLUMNS)
        ),
        purchase_fit,
        spend_fit,
    )
