"""Test the lifetime value models against reference implementations of the published formulas."""

import math
from dataclasses import astuple
from datetime import date
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import (
    assert_same_rows,
    make_event,
    to_pandas,
    parametrize_shops,
    query_pandas,
    query_arrow,
    write_tables,
)
from tillwise.operators.lifetime import fitting, value
from tillwise.operators.lifetime.purchases import (
    PUBLISHED_PURCHASE_MODEL,
    PurchaseModel,
    fit_purchase_model,
)
from tillwise.operators.lifetime.spend import (
    PUBLISHED_SPEND_MODEL,
    SpendModel,
    fit_spend_model,
)
from tillwise.operators.segmentation import RFM_MODEL_INPUTS
from tillwise.plans import (
    lifetime,
    lifetime_sql,
    segments_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from tillwise.sources.folders import materialize

INPUT_SCHEMA = (
    "repeat_orders long, active_days double, age_days double, mean_spend double"
)
lgamma = np.vectorize(math.lgamma)


def log_odds(buyers, r, alpha, a, b):
    x = buyers["repeat_orders"]
    inactivity_term = (r + x) * np.log(
        (alpha + buyers["age_days"]) / (alpha + buyers["active_days"])
    )
    return np.where(
        x > 0, np.log(a / (b + np.maximum(x - 1, 0))) + inactivity_term, -np.inf
    )


def purchase_loss(buyers, r, alpha, a, b):
    x = buyers["repeat_orders"]
    log_beta_ratio = lgamma(b + x) - lgamma(a + b + x) - lgamma(b) + lgamma(a + b)
    log_likelihood = lgamma(r + x) - lgamma(r) + r * np.log(alpha) + log_beta_ratio
    log_likelihood += np.logaddexp(0, log_odds(buyers, r, alpha, a, b)) - (
        r + x
    ) * np.log(alpha + buyers["age_days"])
    return -log_likelihood.mean() + 0.01 * (r**2 + alpha**2 + a**2 + b**2)


def spend_loss(buyers, p, q, v):
    repeat_buyers = buyers.query("repeat_orders > 0 and mean_spend > 0")
    x = repeat_buyers["repeat_orders"]
    s = repeat_buyers["mean_spend"]
    log_likelihood = lgamma(p * x + q) - lgamma(p * x) - lgamma(q) + q * np.log(v)
    log_likelihood += (
        (p * x - 1) * np.log(s) + p * x * np.log(x) - (p * x + q) * np.log(x * s + v)
    )
    return -log_likelihood.mean() + 0.01 * (p**2 + q**2 + v**2)


def expected_orders(buyer, days, r, alpha, a, b):
    """Compute expected orders by summing the published hypergeometric series with 60-digit precision."""
    with localcontext(prec=60):
        r, alpha, a, b, t = map(Decimal, (r, alpha, a, b, days))
        x, recency, age = (
            Decimal(float(buyer[name]))
            for name in ("repeat_orders", "active_days", "age_days")
        )
        z, c = t / (alpha + age + t), a + b + x - 1
        term, total, n = Decimal(1), Decimal(1), 0
        while abs(term) > abs(total) * Decimal("1e-40"):
            term *= (r + x + n) * (b + x + n) / ((c + n) * (n + 1)) * z
            total, n = total + term, n + 1
        odds = (
            a / (b + x - 1) * ((alpha + age) / (alpha + recency)) ** (r + x) if x else 0
        )
        return float(c / (a - 1) * (1 - (1 - z) ** (r + x) * total) / (1 + odds))


def expected_order_value(buyer, p, q, v):
    x = buyer["repeat_orders"]
    return (
        p * (v + x * buyer["mean_spend"]) / (p * x + q - 1)
        if p * x + q > 1
        else math.nan
    )


def discounted_value(buyer, purchases, *spend):
    cumulative_orders = [
        0,
        *[expected_orders(buyer, days, *purchases) for days in (30, 60, 90)],
    ]
    return round(
        sum(
            expected_order_value(buyer, *spend)
            * (cumulative_orders[i] - cumulative_orders[i - 1])
            / 1.01**i
            for i in (1, 2, 3)
        ),
        2,
    )


def undiscounted_value(buyer, purchases, *spend):
    return round(
        expected_order_value(buyer, *spend)
        * round(expected_orders(buyer, 90, *purchases), 2),
        2,
    )


def assert_minimises_loss(loss_fn, buyers, parameters, reported_loss):
    """Assert that the reported loss matches the reference and that small and large perturbations do not lower it."""
    assert loss_fn(buyers, *parameters) == pytest.approx(reported_loss, abs=1e-9)
    rng = np.random.default_rng(0)
    for noise_scale in np.repeat([1e-4, 1e-2, 0.3, 2], 50):
        assert (
            loss_fn(
                buyers,
                *np.exp(
                    np.log(parameters) + rng.normal(0, noise_scale, len(parameters))
                ),
            )
            > reported_loss - 1e-9
        )


def read_reported_parameters(folder, name, fields):
    report = folder.read_report(name).first()
    assert report["converged"]
    return [report[field] for field in fields], report["loss"]


def test_models_match_published_examples(spark):
    buyer = spark.createDataFrame([(2, 30.43, 38.86, 22.35)], INPUT_SCHEMA)
    model = PUBLISHED_PURCHASE_MODEL
    result = buyer.select(
        model.probability_alive(),
        model.expected_orders(39),
        PUBLISHED_SPEND_MODEL.expected_value(),
    )
    assert tuple(result.first()) == pytest.approx((0.727, 1.226, 24.66), abs=0.005)


@pytest.mark.parametrize(
    "model",
    [
        PUBLISHED_PURCHASE_MODEL,
        PurchaseModel(0.5, 0.4, 1.0, 2.0),
        PurchaseModel(0.3, 2.0, 0.25, 0.75),
        PurchaseModel(0.3, 2.0, 1e-6, 1e-4),
        PurchaseModel(6.0, 40.0, 8.0, 30.0),
    ],
    ids=["published", "a is 1", "a + b is 1", "tiny", "large"],
)
def test_expected_orders_match_reference_for_extreme_inputs_and_parameters(
    spark, model
):
    rows = [
        (0, 0.0, 0.001),
        (0, 0.0, 300.0),
        (1, 0.0, 0.01),
        (7, 40.0, 45.0),
        (5000, 299.9, 300.0),
        (900, 5.0, 300.0),
    ]
    buyers = to_pandas(
        value.forecast_orders(
            spark.createDataFrame([(*row, 1.0) for row in rows], INPUT_SCHEMA), model
        )
    )
    r, alpha, a, b = astuple(model)
    perturbed_a = Decimal(a) + Decimal("1e-25")
    expected = [
        expected_orders(buyer, 90, r, alpha, perturbed_a, b)
        for _, buyer in buyers.iterrows()
    ]
    assert list(buyers["expected_90"]) == pytest.approx(expected, rel=1e-9, abs=1e-12)


def test_clv_is_null_when_spend_model_mean_is_undefined(spark):
    buyers = spark.createDataFrame([(0, 0.0, 10.0, 5.0)], INPUT_SCHEMA)
    forecast = value.forecast_value(
        buyers, PUBLISHED_PURCHASE_MODEL, SpendModel(3.0, 0.4, 3.0)
    )
    assert forecast.first()[-3:] == (None, None, "Non-profitable")


def test_fits_recover_parameters_from_simulated_data(spark):
    rng, size = np.random.default_rng(1), 40_000
    purchase_rate = rng.gamma(0.6, 1 / 12, size)
    dropout_prob = rng.beta(0.9, 3.0, size)
    age = rng.uniform(100, 300, size)
    potential_orders = rng.poisson(purchase_rate * age)
    x = np.minimum(potential_orders, rng.geometric(np.maximum(dropout_prob, 1e-9)))
    clipped_x = np.maximum(x, 1)
    recency = np.where(x > 0, age * rng.beta(clipped_x, potential_orders - x + 1), 0)
    spend = rng.gamma(5.0 * clipped_x, 1 / (clipped_x * rng.gamma(4.0, 1 / 20, size)))
    buyers = spark.createDataFrame(
        pa.table(
            {
                "repeat_orders": x,
                "active_days": recency,
                "age_days": age,
                "mean_spend": spend,
            }
        )
    )

    assert astuple(fit_purchase_model(buyers, penalizer=0).model) == pytest.approx(
        (0.6, 12, 0.9, 3.0), rel=0.1
    )
    assert astuple(fit_spend_model(buyers, penalizer=0).model) == pytest.approx(
        (5.0, 4.0, 20), rel=0.1
    )


@parametrize_shops("medium", "awkward")
@pytest.mark.parametrize(
    ("job", "loss"),
    [
        (lifetime.purchase_model_fit, purchase_loss),
        (lifetime.spend_model_fit, spend_loss),
    ],
)
def test_fits_minimise_loss(spark, data_dir, job, loss):
    _, *parameters, reported_loss = job(spark, data_dir).first()
    assert_minimises_loss(
        loss, query_pandas(data_dir, lifetime_sql.CLV_INPUTS), parameters, reported_loss
    )


def test_models_are_not_fitted_without_repeat_buyers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        campaign_events=[
            make_event("purchase", -100, user_id=user_id) for user_id in range(3)
        ],
    )
    assert tuple(lifetime.purchase_model_fit(spark, data_dir).first()) == (
        3,
        None,
        None,
        None,
        None,
        None,
    )
    assert tuple(lifetime.spend_model_fit(spark, data_dir).first()) == (
        0,
        None,
        None,
        None,
        None,
    )
    assert tuple(lifetime.purchase_forecast_backtest(spark, data_dir).first()) == (
        0,
        3,
        0,
        None,
    )
    assert lifetime.fitted_clv_by_segment(spark, data_dir).isEmpty()


def test_segment_clv_is_consistent_with_reported_parameters(
    spark, awkward_data, folder
):
    result = lifetime.fitted_clv_by_segment(spark, awkward_data, folder.path)
    purchase_params, _ = read_reported_parameters(
        folder, "purchase_model", ["r", "alpha", "a", "b"]
    )
    spend_params, _ = read_reported_parameters(folder, "spend_model", "pqv")

    buyers = query_pandas(awkward_data, lifetime_sql.CLV_INPUTS).query(
        "repeat_orders > 0 and mean_spend > 0"
    )
    buyers = buyers.merge(
        query_pandas(awkward_data, segments_sql.RFM_QUINTILE_SEGMENTS)
    )
    buyers["alive"] = np.exp(-np.logaddexp(0, log_odds(buyers, *purchase_params)))
    buyers["orders"] = buyers.apply(
        expected_orders, axis=1, args=(90, *purchase_params)
    )
    buyers["worth"] = buyers.apply(
        discounted_value, axis=1, args=(purchase_params, *spend_params)
    )
    expected = buyers.groupby("segment", as_index=False).agg(
        repeat_buyers=("alive", "size"),
        mean_probability_alive=("alive", "mean"),
        expected_orders=("orders", "sum"),
        total_clv=("worth", "sum"),
    )
    assert_same_rows(result, pa.Table.from_pandas(expected))


def test_unbounded_loss_is_reported_as_not_converged(spark):
    # When repeat orders share the first order's timestamp, the likelihood grows without bound as alpha approaches 0.
    buyers = spark.createDataFrame(
        [(3, 0.0, 50.0, 1.0), (2, 10.0, 50.0, 1.0), (0, 0.0, 50.0, 1.0)], INPUT_SCHEMA
    )
    assert not fit_purchase_model(materialize(buyers)).converged


@parametrize_shops("medium", "patterned")
def test_backtest_fits_on_calibration_period_only(spark, data_dir, folder):
    result = lifetime.purchase_forecast_backtest(spark, data_dir, folder.path)
    orders = query_pandas(data_dir, segments_sql.SESSION_ORDERS)
    order_ages = (orders["last_purchase"] - 90)[orders["last_purchase"] > 90].groupby(
        orders["user_id"]
    )
    buyers = pd.DataFrame(
        {
            "repeat_orders": order_ages.size() - 1,
            "active_days": order_ages.max() - order_ages.min(),
        }
    )
    buyers["age_days"] = order_ages.max()
    parameters, loss = read_reported_parameters(
        folder, "purchase_model", ["r", "alpha", "a", "b"]
    )
    assert_minimises_loss(purchase_loss, buyers, parameters, loss)

    buyers["predicted"] = buyers.apply(expected_orders, axis=1, args=(90, *parameters))
    buyers["actual"] = (orders["last_purchase"] <= 90).groupby(orders["user_id"]).sum()
    expected = buyers.groupby(buyers["repeat_orders"].clip(upper=7)).agg(
        buyers=("actual", "size"),
        actual_orders=("actual", "sum"),
        predicted_orders=("predicted", "sum"),
    )
    assert_same_rows(result, pa.Table.from_pandas(expected.reset_index()))


def assert_segmentation(segmentation, data_dir, folder, study_date="2019-11-01"):
    """Assert that the segmentation matches the marketing export in ``data_dir`` and the fits reported in ``folder``."""
    sql = f"""
        SELECT *, least(used_discount, 5) AS num_deals_purchases,
            90 + (max(dt_customer) OVER () - min(dt_customer) OVER (PARTITION BY user_id)) AS t
        FROM ({segments_sql.SESSION_ORDERS}) JOIN ({segments_sql.RFM_QUINTILE_SEGMENTS}) USING (user_id)"""
    sql = sql.replace("2019-11-01", study_date)
    assert_same_rows(
        segmentation.drop("predicted_clv", "manual_predicted_clv", "clv_label"),
        query_arrow(data_dir, sql),
    )

    column_mapping = {
        "frequency": "repeat_orders",
        "recency": "active_days",
        "t": "age_days",
        "monetary": "mean_spend",
    }
    buyers = to_pandas(
        segmentation.select(
            "user_id", *column_mapping, *segmentation.columns[-3:]
        ).distinct()
    ).rename(columns=column_mapping)
    assert buyers["user_id"].is_unique
    assert (
        (buyers["predicted_clv"] > 0) == (buyers["clv_label"] == "profitable")
    ).all()
    assert buyers["predicted_clv"][buyers["age_days"].isna()].isna().all()

    buyers = buyers.dropna(subset="age_days")
    purchase_params, loss = read_reported_parameters(
        folder, "purchase_model", ["r", "alpha", "a", "b"]
    )
    assert_minimises_loss(purchase_loss, buyers, purchase_params, loss)
    spend_params, loss = read_reported_parameters(folder, "spend_model", "pqv")
    assert_minimises_loss(spend_loss, buyers, spend_params, loss)
    for column, formula in (
        ("predicted_clv", discounted_value),
        ("manual_predicted_clv", undiscounted_value),
    ):
        expected = buyers.apply(formula, axis=1, args=(purchase_params, *spend_params))
        assert list(buyers[column]) == pytest.approx(
            list(expected), abs=0.011, nan_ok=True
        )


def read_warehouse_purchases(data_dir):
    """Return all warehouse purchases as marketing export rows, and the subset with a user ID and an event time."""
    extract = query_arrow(data_dir, warehouse_sql.WAREHOUSE_EVENT_EXTRACT)
    rows = extract.rename_columns(
        [name.replace("campaign", "campion") for name in extract.column_names]
    ).to_pylist()
    purchases = [row for row in rows if row["event_type"] == "purchase"]
    return purchases, [
        row for row in purchases if row["user_id"] is not None and row["event_time"]
    ]


@parametrize_shops("medium", "awkward")
def test_campaign_segmentation(spark, data_dir, folder):
    segmentation = warehouse.campaign_segmentation_job(spark, data_dir, folder.path)
    assert_segmentation(segmentation, data_dir, folder)
    for report in ("discount_use", "value_labels"):
        assert (
            to_pandas(folder.read_report(report))["orders"].sum()
            == segmentation.count()
        )
    assert to_pandas(folder.read_report("segment_sizes"))[
        "percent"
    ].sum() == pytest.approx(100)


def test_warehouse_segmentation_is_appended_once_per_study_date(
    spark, awkward_data, folder, tmp_path
):
    purchases, valid_purchases = read_warehouse_purchases(awkward_data)
    segmentation = warehouse.warehouse_segmentation_job(
        spark, awkward_data, folder.path
    )
    export_dir = write_tables(tmp_path / "export", campaign_events=valid_purchases)
    assert_segmentation(
        segmentation.withColumnRenamed("customer_id", "user_id"), export_dir, folder
    )
    assert (
        folder.read_report("left_out").first()["left_out"]
        == len(purchases) - len(valid_purchases)
        > 0
    )

    warehouse.warehouse_segmentation_job(spark, awkward_data, folder.path)
    earlier_segmentation = warehouse.warehouse_segmentation_job(
        spark, awkward_data, folder.path, date(2019, 8, 1)
    )
    assert (
        spark.read.parquet((folder / "segmentation").path).count()
        == segmentation.count() + earlier_segmentation.count()
    )


def test_computes_segments_and_clv_from_star_schema_stream_output(
    spark, large_data, folder
):
    study_date = date(2020, 2, 1)
    streams.star_schema_stream(spark, large_data, folder.path)
    segmentation = warehouse.warehouse_segmentation_job(
        spark, folder.path, folder.path, study_date
    )
    expected = query_arrow(large_data, streams_sql.STREAMED_BUYER_SEGMENTS)
    buyers = (
        segmentation.withColumnRenamed("customer_id", "user_id")
        .select(expected.column_names)
        .distinct()
    )
    assert_same_rows(buyers, expected)
    assert not segmentation.where("predicted_clv > 0").isEmpty()
    assert folder.read_report("load").first()["appended"]


@parametrize_shops("medium", "awkward")
def test_clv_includes_streamed_and_existing_warehouse_data(
    spark, data_dir, folder, tmp_path
):
    segmentation = warehouse.stream_to_lifetime_value_job(spark, data_dir, folder.path)

    def query_rows(sql):
        return query_arrow(data_dir, sql).to_pylist()

    streamed_rows = query_rows(
        streams_sql.STAR_SCHEMA_STREAM.replace("AS campaign", "AS campion")
    )
    warehouse_dir = write_tables(
        tmp_path / "loaded",
        transaction_fact=query_rows("FROM transaction_fact") + streamed_rows,
        campaign_fact=query_rows("FROM campaign_fact") + streamed_rows,
        customer_dimension=[
            row | {"load_id": 1}
            for row in query_rows(streams_sql.CUSTOMER_DIMENSION_UPSERT)
        ],
        time_dimension=query_rows(streams_sql.TIME_DIMENSION_UPSERT),
    )
    export_dir = write_tables(
        tmp_path / "export", campaign_events=read_warehouse_purchases(warehouse_dir)[1]
    )
    assert_segmentation(
        segmentation.withColumnRenamed("customer_id", "user_id"),
        export_dir,
        folder,
        "2020-02-01",
    )

    warehouse.stream_to_lifetime_value_job(spark, data_dir, folder.path)
    assert (
        spark.read.parquet((folder / "segmentation").path).select("campion_1").count()
        == segmentation.count()
    )


def test_unconverged_results_are_not_appended_and_study_date_can_be_rerun(
    spark, awkward_data, folder, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(fitting, "MOST_PASSES", 2)
        provisional = warehouse.warehouse_segmentation_job(
            spark, awkward_data, folder.path
        )
    assert not (folder / "segmentation").exists()

    valuation = value.ValuationSettings(penalizer=0.5, months=1, discount_rate=1.0)
    segmentation = to_pandas(
        warehouse.warehouse_segmentation_job(
            spark, awkward_data, folder.path, valuation=valuation
        )
    )
    assert (
        spark.read.parquet((folder / "segmentation").path).count()
        == provisional.count()
    )
    buyers = segmentation.rename(
        columns={metric: name for name, metric in RFM_MODEL_INPUTS.items()}
    ).dropna(subset="age_days")
    purchase_params, loss = read_reported_parameters(
        folder, "purchase_model", ["r", "alpha", "a", "b"]
    )
    default_penalty_loss = purchase_loss(
        buyers.drop_duplicates("customer_id"), *purchase_params
    )
    assert loss == pytest.approx(
        default_penalty_loss + 0.49 * np.square(purchase_params).sum()
    )
    spend_params, _ = read_reported_parameters(folder, "spend_model", "pqv")
    expected_clv = [
        expected_order_value(buyer, *spend_params)
        * expected_orders(buyer, 30, *purchase_params)
        / 2
        for _, buyer in buyers.iterrows()
    ]
    assert list(buyers["predicted_clv"]) == pytest.approx(
        expected_clv, abs=0.011, nan_ok=True
    )
