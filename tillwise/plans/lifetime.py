"""Fitting and applying the customer lifetime value (CLV) models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import orders, rfm
from tillwise.operators.joins import join_lookup
from tillwise.operators.lifetime import value
from tillwise.operators.lifetime.fitting import Fit
from tillwise.operators.lifetime.purchases import (
    PUBLISHED_PURCHASE_MODEL,
    fit_purchase_model,
)
from tillwise.operators.lifetime.spend import (
    PUBLISHED_SPEND_MODEL,
    fit_spend_model,
    filter_paying_repeat_buyers,
)
from tillwise.operators.lifetime.value import DEFAULT_VALUATION, ValuationSettings
from tillwise.plans.segments import session_orders
from tillwise.plans.settings import CAMPAIGN_STUDY_DATE
from tillwise.session import run_concurrently
from tillwise.sources.folders import resolve_job_folder, materialize
from tillwise.sources.tables import create_dataframe


def clv_inputs(
    spark: SparkSession, data_dir: str, study_date: date = CAMPAIGN_STUDY_DATE
) -> DataFrame:
    """Aggregate each buyer's orders into the four CLV model inputs."""
    return value.build_buyer_histories(session_orders(spark, data_dir, study_date))


def purchase_model_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_date: date = CAMPAIGN_STUDY_DATE,
    valuation: ValuationSettings = DEFAULT_VALUATION,
) -> DataFrame:
    """Fit the BG/NBD repeat purchase model to all buyers and report whether the fit converged."""
    fit = fit_purchase_model(
        materialize(clv_inputs(spark, data_dir, study_date)), valuation.penalizer
    )
    resolve_job_folder(spark, output_dir).report("purchase_model", fit.figures())
    return _fit_to_dataframe(spark, fit)


def spend_model_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_date: date = CAMPAIGN_STUDY_DATE,
    valuation: ValuationSettings = DEFAULT_VALUATION,
) -> DataFrame:
    """Fit the Gamma-Gamma model of spend per order to repeat buyers and report whether the fit converged."""
    fit = fit_spend_model(
        materialize(clv_inputs(spark, data_dir, study_date)), valuation.penalizer
    )
    resolve_job_folder(spark, output_dir).report("spend_model", fit.figures())
    return _fit_to_dataframe(spark, fit)


def purchase_forecast(
    spark: SparkSession,
    data_dir: str,
    study_date: date = CAMPAIGN_STUDY_DATE,
    valuation: ValuationSettings = DEFAULT_VALUATION,
) -> DataFrame:
    """Predict each buyer's probability of being active and expected order counts using the published parameters."""
    buyers = clv_inputs(spark, data_dir, study_date)
    return value.forecast_orders(
        buyers, PUBLISHED_PURCHASE_MODEL, valuation.months
    ).drop(*buyers.columns[1:])


def expected_order_value(
    spark: SparkSession, data_dir: str, study_date: date = CAMPAIGN_STUDY_DATE
) -> DataFrame:
    """Estimate each buyer's spend per order using the published parameters."""
    expected_value = PUBLISHED_SPEND_MODEL.expected_value().alias("expected_value")
    return clv_inputs(spark, data_dir, study_date).select(
        "user_id", "repeat_orders", "mean_spend", expected_value
    )


def clv_forecast(
    spark: SparkSession,
    data_dir: str,
    study_date: date = CAMPAIGN_STUDY_DATE,
    valuation: ValuationSettings = DEFAULT_VALUATION,
) -> DataFrame:
    """Forecast and label each buyer's CLV (three months by default) using the published parameters."""
    return _forecast_with_published_models(
        session_orders(spark, data_dir, study_date), valuation
    )


def clv_label_campaign_means(
    spark: SparkSession,
    data_dir: str,
    study_date: date = CAMPAIGN_STUDY_DATE,
    valuation: ValuationSettings = DEFAULT_VALUATION,
) -> DataFrame:
    """Compute mean order metrics by CLV label to show which campaigns reach profitable buyers."""
    orders_df = materialize(
        session_orders(spark, data_dir, study_date).drop("user_session")
    )
    labels = materialize(
        _forecast_with_published_models(orders_df, valuation).select(
            "user_id", "clv_label"
        )
    )
    return orders.compute_buyer_group_means(
        join_lookup(orders_df, labels, "user_id"), "clv_label"
    )


def fitted_clv_by_segment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_date: date = CAMPAIGN_STUDY_DATE,
    valuation: ValuationSettings = DEFAULT_VALUATION,
) -> DataFrame:
    """Fit both models and aggregate repeat buyers' predicted CLV (three months by default) by RFM segment."""
    buyers = materialize(
        rfm.compute_buyer_metrics(
            session_orders(spark, data_dir, study_date), *value.buyer_history_aggs()
        )
    )
    segmented, (purchase_fit, spend_fit) = run_concurrently(
        spark,
        [
            lambda: rfm.assign_quintile_segments(buyers),
            lambda: value.fit_value_models(buyers, valuation.penalizer),
        ],
    )
    folder = resolve_job_folder(spark, output_dir)
    folder.report("purchase_model", purchase_fit.figures())
    folder.report("spend_model", spend_fit.figures())
    models = purchase_fit.model, spend_fit.model
    forecasts = value.forecast_value(
        filter_paying_repeat_buyers(segmented),
        *models,
        valuation.months,
        valuation.discount_rate
    )
    return value.aggregate_value_by_segment(forecasts, valuation.months)


def purchase_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_date: date = CAMPAIGN_STUDY_DATE,
    days: int = 90,
    valuation: ValuationSettings = DEFAULT_VALUATION,
) -> DataFrame:
    """Fit the purchase model with the last ``days`` days held out and compare its forecast with the holdout orders."""
    orders_df = session_orders(spark, data_dir, study_date)
    histories = materialize(
        value.build_histories_as_of(orders_df, study_date - timedelta(days))
    )
    fit = fit_purchase_model(histories, valuation.penalizer)
    resolve_job_folder(spark, output_dir).report("purchase_model", fit.figures())
    return value.backtest(histories, fit.model, days)


def _forecast_with_published_models(
    orders_df: DataFrame, valuation: ValuationSettings
) -> DataFrame:
    models = PUBLISHED_PURCHASE_MODEL, PUBLISHED_SPEND_MODEL
    forecasts = value.forecast_value(
        value.build_buyer_histories(orders_df),
        *models,
        valuation.months,
        valuation.discount_rate
    )
    return forecasts.select(
        "user_id", "predicted_clv", "manual_predicted_clv", "clv_label"
    )


def _fit_to_dataframe(spark: SparkSession, fit: Fit) -> DataFrame:
    schema = {
        "buyers": "bigint",
        **dict.fromkeys(fit.parameters, "double"),
        "loss": "double",
    }
    return create_dataframe(
        spark, [(fit.buyers, *fit.parameters.values(), fit.loss)], schema
    )
