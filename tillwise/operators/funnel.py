"""Funnel and price features for products, categories and users.

The event log is aggregated once, by ``aggregate_listing_activity``. All product and category tables derive from
that rollup. ``deduped_events`` are events with duplicate carts removed (see ``cleaning.deduplicate_carts``).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.events import FUNNEL_STEPS, funnel_counts, is_event_type
from tillwise.functions.numbers import clamp, safe_ratio, sum_or_zero
from tillwise.operators.cleaning import deduplicate_carts_with_counts, replace_carts
from tillwise.operators.joins import join_lookup
from tillwise.operators.quantiles import compute_discrete_quantiles, approx_quantiles
from tillwise.session import run_concurrently
from tillwise.sources.folders import materialize

# Numerator and denominator columns for each conversion rate.
RATES = {
    "purchase_per_view": ("purchases", "views"),
    "cart_per_view": ("carts", "views"),
    "purchase_per_cart": ("purchases", "carts"),
}

# Rates based on fewer views or carts than this are smoothed towards their prior.
CATEGORY_SMOOTHING_THRESHOLDS = {"views": 2000, "carts": 200}
PRODUCT_SMOOTHING_THRESHOLDS = {"views": 1000, "carts": 100}

# Relative prices are clamped to this many interquartile ranges from the category median.
RELATIVE_PRICE_LIMIT = 5.0

_QUARTILES = ("q1", "median", "q3")


def compute_global_rates(events: DataFrame) -> DataFrame:
    """Return one row of global funnel counts and rates. A rate is null if its denominator is zero."""
    return _with_global_rates(events.agg(*funnel_counts()))


def aggregate_listing_activity(deduped_events: DataFrame) -> DataFrame:
    """Aggregate event counts and time span per listing (product, category ID, category code and price)."""
    listings = deduped_events.groupBy(
        "product_id", "category_id", "category_code", "price"
    )
    return listings.agg(
        F.count("*").alias("events"),
        *funnel_counts(),
        *_time_span_aggs("event_time", "event_time"),
    )


def build_product_features(listings: DataFrame) -> DataFrame:
    """Build product features: earliest category, funnel counts and rates, mean price and time span."""
    per_category = listings.groupBy("product_id", "category_id").agg(
        F.min("category_code").alias("category_code"),
        *_funnel_sum_aggs(),
        F.sum(F.col("price") * F.col("events")).alias("price_total"),
        F.sum(F.when(F.isnotnull("price"), F.col("events"))).alias("priced_events"),
        *_time_span_aggs(),
    )
    products = per_category.groupBy("product_id").agg(
        _earliest_value("category_id").alias("category_id"),
        _earliest_value("category_code", known="category_id").alias("category_code"),
        *_funnel_sum_aggs(),
        (F.sum("price_total") / F.sum("priced_events")).alias("price"),
        *_time_span_aggs(),
    )
    return products.withColumns(_catalogue_rate_columns())


def build_category_features(listings: DataFrame) -> DataFrame:
    """Build category features: code, product count, funnel counts and rates, and ``average_price``.

    Each product contributes to the average once, using its earliest price and category.
    """
    categories = (
        listings.where(F.isnotnull("category_id"))
        .groupBy("category_id")
        .agg(
            F.min("category_code").alias("category_code"),
            F.count_distinct("product_id").alias("number_of_products"),
            *_funnel_sum_aggs(),
        )
    )
    first_seen = listings.groupBy("product_id").agg(
        *[_earliest_value(name).alias(name) for name in ("category_id", "price")]
    )
    avg_prices = first_seen.groupBy("category_id").agg(
        F.avg("price").alias("average_price")
    )
    return categories.withColumns(_catalogue_rate_columns()).join(
        avg_prices, "category_id", "left"
    )


def compute_relative_prices(products: DataFrame) -> DataFrame:
    """Scale each product's price within its category as ``(price - median) / max(IQR, 1)``.

    Products with a null category or price are dropped. ``products`` should be stored or materialized.
    """
    priced_products = products.select("product_id", "category_id", "price").dropna()
    quartiles = compute_discrete_quantiles(
        priced_products, "category_id", "price", 4
    ).select("category_id", *_quartile_columns())
    scaled_price = (F.col("price") - F.col("median")) / F.greatest(
        F.col("q3") - F.col("q1"), F.lit(1.0)
    )
    relative_price = clamp(scaled_price, -RELATIVE_PRICE_LIMIT, RELATIVE_PRICE_LIMIT)
    return join_lookup(priced_products, materialize(quartiles), "category_id").select(
        *priced_products.columns, *_QUARTILES, relative_price.alias("relative_price")
    )


def estimate_price_quartiles(products: DataFrame) -> DataFrame:
    """Compute the priced product count and approximate price quartiles per category in one pass."""
    priced_products = products.select("category_id", "price").dropna()
    category_stats = priced_products.groupBy("category_id").agg(
        F.count("*").alias("products"), approx_quantiles("price", 4).alias("cuts")
    )
    return category_stats.select("category_id", "products", *_quartile_columns())


def smooth_category_rates(
    listings: DataFrame,
    global_rates: DataFrame,
    thresholds: Mapping[str, int] = CATEGORY_SMOOTHING_THRESHOLDS,
) -> DataFrame:
    """Return funnel counts and rates per category, smoothing small samples towards ``global_rates``."""
    counts = (
        listings.where(F.isnotnull("category_id"))
        .groupBy("category_id")
        .agg(*_funnel_sum_aggs())
    )
    with_prior = counts.withColumn(
        "prior", global_rates.select(F.struct(*RATES)).scalar()
    )
    return with_prior.select(*counts.columns, *_smoothed_rate_columns(thresholds))


def smooth_product_rates(
    products: DataFrame,
    category_rates: DataFrame,
    thresholds: Mapping[str, int] = PRODUCT_SMOOTHING_THRESHOLDS,
) -> DataFrame:
    """Return funnel counts per categorized product, with rates smoothed towards materialized ``category_rates``."""
    counts = products.select("product_id", "category_id", *FUNNEL_STEPS)
    priors = category_rates.select("category_id", F.struct(*RATES).alias("prior"))
    return join_lookup(counts, priors, "category_id").select(
        *counts.columns, *_smoothed_rate_columns(thresholds)
    )


def with_relative_price(
    df: DataFrame, prices: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Left-join ``relative_price`` from the materialized ``prices``. See ``join_lookup`` for ``keys_like``."""
    lookup_df = prices.select("product_id", "relative_price")
    return join_lookup(
        df,
        lookup_df,
        "product_id",
        "left",
        keys_like=keys_like,
        costly=keys_like is None,
    )


def build_user_features(deduped_events: DataFrame, prices: DataFrame) -> DataFrame:
    """Build user features: funnel counts and rates, distinct product counts, and mean prices viewed and purchased.

    Events are pre-aggregated by user and product. This replaces three distinct counts with plain counts
    and reduces the input to the price join.
    """
    priced_steps = {"viewed": "views", "purchased": "purchases"}
    price_aggs = []
    for suffix, step in priced_steps.items():
        price = F.when(is_event_type(FUNNEL_STEPS[step]), F.col("price"))
        price_aggs += [
            F.sum(price).alias(f"total_{suffix}"),
            F.count(price).alias(f"priced_{suffix}"),
        ]
    time_aggs = _time_span_aggs("event_time", "event_time")
    user_products = deduped_events.groupBy("user_id", "product_id").agg(
        *funnel_counts(), *price_aggs, *time_aggs
    )

    distinct_counts = [
        F.count_if(F.col(step) > 0).alias(f"distinct_products_{suffix}")
        for suffix, step in zip(
            ("viewed", "carted", "purchased"), FUNNEL_STEPS, strict=True
        )
    ]
    avg_prices = [
        F.try_divide(F.sum(f"total_{suffix}"), F.sum(f"priced_{suffix}")).alias(
            f"average_price_{suffix}"
        )
        for suffix in priced_steps
    ]
    avg_relative_prices = [
        _weighted_mean("relative_price", step).alias(f"avg_relative_price_{suffix}")
        for suffix, step in priced_steps.items()
    ]
    users = (
        with_relative_price(user_products, prices)
        .groupBy("user_id")
        .agg(
            *_funnel_sum_aggs(),
            *distinct_counts,
            *avg_prices,
            *avg_relative_prices,
            *_time_span_aggs(),
        )
    )
    return users.withColumns(
        {
            rate: safe_ratio(*map(F.col, count_columns))
            for rate, count_columns in RATES.items()
        }
    )


def compute_avg_relative_price_purchased(
    events: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute ``avg_relative_price_purchased`` as in ``build_user_features``, using only purchase events."""
    purchases = events.where(is_event_type("purchase")).select("user_id", "product_id")
    avg_relative_price = F.avg("relative_price").alias("avg_relative_price_purchased")
    return (
        with_relative_price(purchases, prices, keys_like=purchases)
        .groupBy("user_id")
        .agg(avg_relative_price)
    )


@dataclass
class Catalogue:
    """Product and category tables derived from an event log. Each is computed once, on first access."""

    events: DataFrame

    @cached_property
    def carts(self) -> DataFrame:
        """See ``deduplicate_carts_with_counts``."""
        return materialize(deduplicate_carts_with_counts(self.events.drop("brand")))

    @property
    def counted(self) -> DataFrame:
        """The event log with deduplicated carts. Each use scans the log once, without a shuffle."""
        return replace_carts(self.events.drop("brand"), self.carts)

    @cached_property
    def listings(self) -> DataFrame:
        """See ``aggregate_listing_activity``."""
        return materialize(aggregate_listing_activity(self.counted))

    @cached_property
    def products(self) -> DataFrame:
        """See ``build_product_features``."""
        return materialize(build_product_features(self.listings))

    @cached_property
    def prices(self) -> DataFrame:
        """See ``compute_relative_prices``."""
        return materialize(compute_relative_prices(self.products))

    @cached_property
    def category_rates(self) -> DataFrame:
        """See ``smooth_category_rates``. The prior includes duplicate cart events."""
        totals = self.listings.agg(*_funnel_sum_aggs())
        totals = totals.withColumn(
            "carts", self.carts.agg(sum_or_zero(F.col("logged"))).scalar()
        )
        return materialize(
            smooth_category_rates(self.listings, _with_global_rates(totals))
        )

    @cached_property
    def product_rates(self) -> DataFrame:
        """See ``smooth_product_rates``."""
        return smooth_product_rates(self.products, self.category_rates)

    @cached_property
    def signals(self) -> DataFrame:
        """Ranking signals: the smoothed conversion rate and relative price of every product that has both."""
        spark = self.listings.sparkSession
        prices, _ = run_concurrently(
            spark, [lambda: self.prices, lambda: self.category_rates]
        )
        joined = self.product_rates.join(prices, "product_id")
        return materialize(
            joined.select("product_id", "purchase_per_view", "relative_price")
        )

    def smoothed_products(self) -> DataFrame:
        """Return ``products`` with raw rates replaced by smoothed rates and ``relative_price`` added."""
        rates = self.product_rates.select("product_id", *RATES)
        prices = self.prices.select("product_id", "relative_price")
        return (
            self.products.drop(*RATES)
            .join(rates, "product_id", "left")
            .join(prices, "product_id", "left")
        )

    def smoothed_categories(self) -> DataFrame:
        """Return the output of ``build_category_features`` with raw rates replaced by smoothed rates."""
        rates = self.category_rates.select("category_id", *RATES)
        return (
            build_category_features(self.listings)
            .drop(*RATES)
            .join(rates, "category_id")
        )


def _with_global_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            rate: F.try_divide(numerator, divisor)
            for rate, (numerator, divisor) in RATES.items()
        }
    )


def _funnel_sum_aggs() -> list[Column]:
    return [F.sum(step).alias(step) for step in FUNNEL_STEPS]


def _time_span_aggs(
    start_column: str = "first_date", end_column: str = "last_date"
) -> list[Column]:
    return [
        F.min(start_column).alias("first_date"),
        F.max(end_column).alias("last_date"),
    ]


def _earliest_value(column: str, known: str | None = None) -> Column:
    """Aggregate to the value of ``column`` in the earliest row where ``known`` is not null.

    ``known`` defaults to ``column``. Ties are broken by the lowest value of ``known``.
    """
    known = known or column
    return F.min_by(column, F.when(F.isnotnull(known), F.struct("first_date", known)))


def _weighted_mean(value: str, weight: str) -> Column:
    return F.try_divide(
        F.sum(F.col(value) * F.col(weight)),
        F.sum(F.when(F.isnotnull(value), F.col(weight))),
    )


def _catalogue_rate_columns() -> dict[str, Column]:
    return {
        "purchase_per_view": F.try_divide("purchases", "views"),
        "cart_per_view": F.try_divide("carts", "views"),
        "purchase_per_cart": safe_ratio(F.col("purchases"), F.col("carts")),
    }


def _quartile_columns() -> list[Column]:
    return [F.col("cuts")[index].alias(name) for index, name in enumerate(_QUARTILES)]


def _smoothed_rate_columns(thresholds: Mapping[str, int]) -> list[Column]:
    """Smooth each rate by padding its views or carts to the threshold with pseudo-counts at the ``prior`` rate."""
    rates = []
    for rate, (numerator, divisor) in RATES.items():
        conversions = F.col(numerator)
        trials = F.col(divisor)
        min_trials = thresholds[divisor]
        prior = F.col("prior")[rate]
        smoothed = (conversions + prior * (min_trials - trials)) / min_trials
        rates.append(
            F.when(trials == 0, prior)
            .when(trials < min_trials, smoothed)
            .otherwise(conversions / trials)
            .alias(rate)
        )
    return rates
