"""Data profiling: row counts, null counts, cardinalities and distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.events import FUNNEL_STEPS, is_event_type
from tillwise.functions.numbers import sum_or_zero
from tillwise.operators.quantiles import compute_interpolated_quantiles
from tillwise.sources.folders import materialize

# The theta sketch retains 2^14 hashes: it is exact up to that cardinality, with a 0.8% standard error above it.
SKETCH_LOG_SIZE = 14


def profile_nulls(df: DataFrame) -> DataFrame:
    """Compute each column's null count (``null_rows``) and null fraction (``null_share``) in a single pass."""
    profiles = []
    for column in df.columns:
        null_count = F.count_if(F.isnull(column))
        profiles.append(
            _column_stats_struct(
                column,
                null_rows=null_count,
                null_share=F.try_divide(null_count, F.count("*")),
            )
        )
    return _aggregate_column_stats(df, profiles)


def count_value_occurrences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``occurrences`` of each non-null ``value``, cast to string, in each of the given columns."""
    value_structs = [
        _column_stats_struct(column, value=F.col(column).cast("string"))
        for column in columns
    ]
    non_null_values = df.select(F.inline(F.array(*value_structs))).dropna()
    return non_null_values.groupBy("column_name", "value").agg(
        F.count("*").alias("occurrences")
    )


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return an ``estimate`` of the number of distinct non-null values per column. Only sketches are shuffled."""
    estimates = []
    for column in columns:
        # Hash the values first because the sketch ignores empty strings.
        sketch = F.theta_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_LOG_SIZE
        )
        estimates.append(
            _column_stats_struct(column, estimate=F.theta_sketch_estimate(sketch))
        )
    return _aggregate_column_stats(df, estimates)


def summarise_event_log(events: DataFrame) -> DataFrame:
    """Return a one-row summary: event count, null counts, exact distinct counts, category consistency and time range.

    Catalogue statistics come from one small rollup. Users and sessions are counted separately to avoid
    the row expansion that six distinct counts in a single aggregation would cause.
    """
    null_count_cols = {
        f"null_{column}": column
        for column in ("category_id", "category_code", "brand", "price", "user_session")
    }
    listings = materialize(
        events.groupBy("product_id", "category_id", "category_code", "brand").agg(
            F.count("*").alias("events"),
            *[
                F.count_if(F.isnull(column)).alias(name)
                for name, column in null_count_cols.items()
            ],
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )
    products = listings.groupBy("product_id").agg(
        (F.min("category_id") == F.max("category_id")).alias("single")
    )

    def count_distinct_values(df: DataFrame, column: str) -> Column:
        return df.agg(F.count_distinct(column)).scalar()

    totals = listings.agg(
        *[
            sum_or_zero(F.col(name)).alias(name)
            for name in ("events", *null_count_cols)
        ],
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )
    return totals.select(
        "events",
        *null_count_cols,
        count_distinct_values(listings, "product_id").alias("products"),
        count_distinct_values(listings, "category_id").alias("categories"),
        count_distinct_values(listings, "category_code").alias("category_codes"),
        count_distinct_values(listings, "brand").alias("brands"),
        count_distinct_values(events, "user_id").alias("users"),
        count_distinct_values(events, "user_session").alias("sessions"),
        products.agg(F.count_if("single")).scalar().alias("single_category_products"),
        count_distinct_values(
            listings.where(F.isnotnull("category_code")), "category_id"
        ).alias("coded_categories"),
        "first_event",
        "last_event",
    )


def count_monthly_events_by_type(events: DataFrame) -> DataFrame:
    """Count ``events`` by month and event type, with each type's ``percent`` of the monthly total."""
    counts = events.groupBy(
        F.trunc("event_time", "month").alias("month"), "event_type"
    ).count()
    return counts.select(
        F.date_format("month", "yyyy-MM").alias("month"),
        "event_type",
        F.col("count").alias("events"),
        (
            100
            * F.col("count")
            / F.sum("count").over(Window.partitionBy(counts["month"]))
        ).alias("percent"),
    )


def count_daily_sessions(events: DataFrame) -> DataFrame:
    """Count distinct ``sessions`` per ``event_date``."""
    event_date = F.col("event_time").cast("date").alias("event_date")
    return events.groupBy(event_date).agg(
        F.count_distinct("user_session").alias("sessions")
    )


def find_category_conflicts(events: DataFrame) -> DataFrame:
    """Return products assigned to more than one category, with their category ids."""
    product_categories = (
        events.where(F.isnotnull("category_id"))
        .groupBy("product_id", "category_id")
        .count()
    )
    products = product_categories.groupBy("product_id").agg(
        F.sort_array(F.collect_list("category_id")).alias("category_ids"),
        F.count("*").cast("int").alias("categories"),
        F.sum("count").alias("events"),
    )
    return products.where(F.col("categories") > 1)


def count_user_product_events(events: DataFrame) -> DataFrame:
    """Count raw views, carts and purchases per user and product. A funnel step with no events is null, not 0."""
    counts = [
        F.sum(F.when(is_event_type(event_type), 1)).alias(name)
        for name, event_type in FUNNEL_STEPS.items()
    ]
    return events.groupBy("user_id", "product_id").agg(*counts)


def unpivot_metrics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns to long format, with ``metric`` and ``value`` columns."""
    numeric_df = df.select(*[F.col(column).cast("double") for column in columns])
    return numeric_df.unpivot([], list(columns), "metric", "value")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per numeric column of a materialized table."""
    summaries = []
    for column in columns:
        value = F.col(column).cast("double")
        dispersion_aggs = {
            "std_dev": F.stddev_samp(value),
            "minimum": F.min(value),
            "maximum": F.max(value),
        }
        summaries.append(
            _column_stats_struct(
                column, count=F.count(value), mean=F.avg(value), **dispersion_aggs
            )
        )
    stats = _aggregate_column_stats(df, summaries).withColumnRenamed(
        "column_name", "metric"
    )
    quartiles = compute_interpolated_quantiles(
        unpivot_metrics(df, columns), "metric", "value", 4
    )
    quartile_cols = [
        F.col("cuts")[index].alias(name)
        for index, name in enumerate(("q1", "median", "q3"))
    ]
    return stats.join(quartiles, "metric", "left").select(
        "metric", "count", "mean", "std_dev", "minimum", *quartile_cols, "maximum"
    )


def histograms(
    df: DataFrame, ticks_per_unit: Mapping[str, int], bins: int
) -> DataFrame:
    """Count the rows of a materialized table in equal-width bins between each column's minimum and maximum.

    ``ticks_per_unit`` maps each column to its resolution, such as 100 for currency. Binning on integer ticks is
    exact: a value on an interior edge always falls in the upper bin. Empty bins are omitted.
    """
    tick_structs = []
    for column, resolution in ticks_per_unit.items():
        ticks = F.rint(F.col(column) * resolution).cast("long")
        tick_stats = F.struct(
            F.min(ticks).alias("low"),
            F.max(ticks).alias("high"),
            F.count(ticks).alias("total"),
        )
        tick_structs.append(
            _column_stats_struct(
                column,
                ticks=ticks,
                resolution=F.lit(resolution),
                extent=df.agg(tick_stats).scalar(),
            )
        )

    min_tick = F.col("extent.low")
    tick_range = F.col("extent.high") - F.col("extent.low")
    bin_index = F.expr(
        f"{bins} * (ticks - extent.low) div greatest(extent.high - extent.low, 1)"
    )
    counts = (
        df.select(F.array(*tick_structs).alias("cells"))
        .select(F.inline("cells"))
        .where(F.isnotnull("ticks"))
        .groupBy(
            "column_name",
            "resolution",
            "extent",
            F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin"),
        )
        .count()
    )
    return counts.select(
        F.col("column_name").alias("metric"),
        "bin",
        ((min_tick + tick_range * F.col("bin") / bins) / F.col("resolution")).alias(
            "lower_edge"
        ),
        (
            (min_tick + tick_range * (F.col("bin") + 1) / bins) / F.col("resolution")
        ).alias("upper_edge"),
        "count",
        (F.col("count") / F.col("extent.total")).alias("share"),
    )


def _column_stats_struct(column: str, **stats: Column) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        *[stat.alias(name) for name, stat in stats.items()],
    )


def _aggregate_column_stats(df: DataFrame, summaries: list[Column]) -> DataFrame:
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))
