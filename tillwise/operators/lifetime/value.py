"""Customer lifetime value (CLV): build model inputs from orders, fit the models and forecast value per buyer."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import money_sum
from tillwise.functions.times import days_between, timestamp_literal
from tillwise.operators.lifetime.fitting import PENALIZER, Fit
from tillwise.operators.lifetime.purchases import PurchaseModel, fit_purchase_model
from tillwise.operators.lifetime.spend import SpendModel, fit_spend_model
from tillwise.session import run_concurrently

DAYS_PER_MONTH = 30
FORECAST_MONTHS = 3
MONTHLY_DISCOUNT_RATE = 0.01
# Backtests put buyers with at least this many repeat orders in a single bucket.
BACKTEST_TOP_GROUP = 7


@dataclass(frozen=True)
class ValuationSettings:
    """CLV settings: the ``penalizer`` for both models, forecast horizon in ``months`` and monthly ``discount_rate``."""

    penalizer: float = PENALIZER
    months: int = FORECAST_MONTHS
    discount_rate: float = MONTHLY_DISCOUNT_RATE


DEFAULT_VALUATION = ValuationSettings()


def buyer_history_aggs() -> list[Column]:
    """Return aggregate expressions that compute the four model inputs from a buyer's orders."""
    return [
        (F.count("*") - 1).alias("repeat_orders"),
        days_between(F.min("date_order"), F.max("date_order")).alias("active_days"),
        F.max("last_purchase").alias("age_days"),
        (money_sum(F.col("money_spent")) / F.count("*")).alias("mean_spend"),
    ]


def build_buyer_histories(orders: DataFrame) -> DataFrame:
    """Aggregate orders into one row of model inputs per buyer."""
    return orders.groupBy("user_id").agg(*buyer_history_aggs())


def fit_value_models(
    buyers: DataFrame, penalizer: float = PENALIZER
) -> tuple[Fit[PurchaseModel], Fit[SpendModel]]:
    """Fit both models concurrently on buyers with non-null ``age_days``. ``buyers`` should be materialized."""
    valid_buyers = buyers.where(F.isnotnull("age_days"))
    fit_tasks = [
        lambda: fit_purchase_model(valid_buyers, penalizer),
        lambda: fit_spend_model(valid_buyers, penalizer),
    ]
    return tuple(run_concurrently(buyers.sparkSession, fit_tasks))


def forecast_orders(
    buyers: DataFrame, model: PurchaseModel | None, months: int = FORECAST_MONTHS
) -> DataFrame:
    """Add ``probability_alive`` and cumulative expected orders at each month end (``expected_30`` and so on).

    All added columns are null if ``model`` is None.
    """
    forecasts = {
        "probability_alive": model.probability_alive() if model else _null_double()
    }
    for days in _month_end_days(months):
        forecasts[f"expected_{days}"] = (
            model.expected_orders(days) if model else _null_double()
        )
    return buyers.withColumns(forecasts)


def forecast_value(
    buyers: DataFrame,
    purchase_model: PurchaseModel | None,
    spend_model: SpendModel | None,
    months: int = FORECAST_MONTHS,
    discount_rate: float = MONTHLY_DISCOUNT_RATE,
) -> DataFrame:
    """Add the ``forecast_orders`` columns and each buyer's CLV over ``months`` months.

    ``predicted_clv`` discounts each month's expected spend. ``manual_predicted_clv`` is an undiscounted cross-check:
    expected orders times order value. ``clv_label`` indicates whether ``predicted_clv`` is positive.
    """
    order_value = spend_model.expected_value() if spend_model else _null_double()
    cumulative_orders = [
        F.lit(0.0),
        *[F.col(f"expected_{days}") for days in _month_end_days(months)],
    ]
    discounted_orders = sum(
        (cumulative_orders[month] - cumulative_orders[month - 1])
        / (1 + discount_rate) ** month
        for month in range(1, months + 1)
    )
    clv_columns = {
        "predicted_clv": F.bround(order_value * discounted_orders, 2),
        "manual_predicted_clv": F.bround(
            order_value * F.bround(cumulative_orders[-1], 2), 2
        ),
    }
    label = F.when(F.col("predicted_clv") > 0, "profitable").otherwise("Non-profitable")
    return (
        forecast_orders(buyers, purchase_model, months)
        .withColumns(clv_columns)
        .withColumn("clv_label", label)
    )


def aggregate_value_by_segment(
    forecasts: DataFrame, months: int = FORECAST_MONTHS
) -> DataFrame:
    """Aggregate the ``forecast_value`` output for repeat buyers by ``segment``."""
    return forecasts.groupBy("segment").agg(
        F.count("*").alias("repeat_buyers"),
        F.avg("probability_alive").alias("mean_probability_alive"),
        F.sum(f"expected_{months * DAYS_PER_MONTH}").alias("expected_orders"),
        money_sum(F.col("predicted_clv")).alias("total_clv"),
    )


def build_histories_as_of(orders: DataFrame, split_date: date) -> DataFrame:
    """Build purchase model inputs as of ``split_date``, with each buyer's holdout order count in ``later_orders``."""
    cutoff = timestamp_literal(split_date)
    calibration_time = F.when(F.col("date_order") < cutoff, F.col("date_order"))
    buyers = orders.groupBy("user_id").agg(
        (F.count(calibration_time) - 1).alias("repeat_orders"),
        days_between(F.min(calibration_time), F.max(calibration_time)).alias(
            "active_days"
        ),
        days_between(F.min(calibration_time), cutoff).alias("age_days"),
        F.count_if(calibration_time.isNull()).alias("later_orders"),
    )
    return buyers.where(F.col("repeat_orders") >= 0)


def backtest(
    histories: DataFrame, model: PurchaseModel | None, holdout_days: float
) -> DataFrame:
    """Compare actual and predicted orders over ``holdout_days``, grouped by repeat order count before the split."""
    frequency_bucket = (
        F.least("repeat_orders", F.lit(BACKTEST_TOP_GROUP))
        .cast("int")
        .alias("repeat_orders")
    )
    predicted = model.expected_orders(holdout_days) if model else _null_double()
    return (
        histories.select(frequency_bucket, "later_orders", predicted.alias("predicted"))
        .groupBy("repeat_orders")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("later_orders").alias("actual_orders"),
            F.sum("predicted").alias("predicted_orders"),
        )
    )


def _month_end_days(months: int) -> list[int]:
    return [month * DAYS_PER_MONTH for month in range(1, months + 1)]


def _null_double() -> Column:
    return F.lit(None).cast("double")
