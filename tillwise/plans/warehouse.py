"""Warehouse extracts and audits, and the jobs that build the segmentation table."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.events import PRICE_BANDS, is_event_type
from tillwise.operators import orders, rfm
from tillwise.operators.lifetime.value import DEFAULT_VALUATION, ValuationSettings
from tillwise.operators.segmentation import Segmentation, segment_buyers
from tillwise.operators.warehouse import denormalise_events, audit_joins
from tillwise.plans.settings import CAMPAIGN_STUDY_DATE, STREAM_STUDY_DATE
from tillwise.session import run_concurrently
from tillwise.sources.folders import Folder, resolve_job_folder, materialize
from tillwise.sources.streams import read_table_stream
from tillwise.sources.tables import read_validated_table
from tillwise.sources.warehouse import (
    WAREHOUSE_COLUMN_RENAMES,
    StarTables,
    open_warehouse,
    spellings,
)
from tillwise.streaming.star import StarSchemaLoader

log = logging.getLogger(__name__)


def warehouse_event_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise the star schema into one campaign event per transaction."""
    return denormalise_events(StarTables.read(open_warehouse(spark, data_dir)))


def warehouse_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that a naive join of the star schema would drop or duplicate."""
    return audit_joins(StarTables.read(open_warehouse(spark, data_dir)))


def warehouse_segmentation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_date: date = CAMPAIGN_STUDY_DATE,
    target: str | None = None,
    connection: Mapping[str, str] | None = None,
    table_names: Mapping[str, str] | None = None,
    column_names: Mapping[str, str] | None = None,
    valuation: ValuationSettings = DEFAULT_VALUATION,
) -> DataFrame:
    """Compute buyer segments and lifetime values from the warehouse and append them to its segmentation table.

    The source ``data_dir`` and the ``target`` (default: the output folder) can each be a folder or a ``jdbc:`` URL.
    For JDBC, ``connection`` holds the connection properties and ``table_names`` overrides the default table names.
    The source may be the output folder of ``star_schema_stream``.

    The append is atomic and idempotent per study date, and uses the target table's column names. Use
    ``column_names`` to map names that differ by more than spelling. If a model fit does not converge, the rows are
    written to ``unconverged`` in the output folder instead, so the study date can be rerun with other settings.
    """
    folder = resolve_job_folder(spark, output_dir)
    star_tables = StarTables.read(
        open_warehouse(spark, data_dir, connection, table_names),
        is_event_type("purchase"),
    )
    purchases = materialize(denormalise_events(star_tables).drop("transaction_id"))

    missing_customer = F.isnull("user_id")
    missing_time = F.isnull("event_time")
    null_counts = purchases.agg(
        F.count("*").alias("purchases"),
        F.count_if(missing_customer).alias("without_customer"),
        F.count_if(missing_time).alias("without_time"),
        F.count_if(missing_customer | missing_time).alias("left_out"),
    )
    folder.report("left_out", null_counts.first().asDict())

    segmentation = _segment(
        purchases.where(~(missing_customer | missing_time)),
        study_date,
        valuation,
        folder,
    )
    segmented_orders = segmentation.table().withColumnRenamed("user_id", "customer_id")
    if not segmentation.converged:
        log.warning(
            "the rows of %s are not appended, as a fit has not converged", study_date
        )
        folder.report(
            "load", {"study_date": study_date, "converged": False, "appended": False}
        )
        return (folder / "unconverged").next("run").snapshot(lambda: segmented_orders)

    warehouse = open_warehouse(spark, target or folder.path, connection, table_names)
    column_mapping = spellings(
        segmented_orders.columns, warehouse.segmentation_columns(), column_names or {}
    )
    appended = warehouse.append_segmentation(
        segmented_orders.toDF(*column_mapping.values()), study_date
    )
    folder.report(
        "load", {"study_date": study_date, "converged": True, "appended": appended}
    )
    return (
        warehouse.segmentation(study_date)
        .select(*column_mapping.values())
        .toDF(*column_mapping)
    )


def stream_to_lifetime_value_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_date: date = STREAM_STUDY_DATE,
    target: str | None = None,
    connection: Mapping[str, str] | None = None,
    table_names: Mapping[str, str] | None = None,
    column_names: Mapping[str, str] | None = None,
    valuation: ValuationSettings = DEFAULT_VALUATION,
    price_bands: tuple[float, float, float] = PRICE_BANDS,
) -> DataFrame:
    """Load the change stream on top of the existing warehouse, then run ``warehouse_segmentation_job`` on the result.

    The updated warehouse and its quarantine are written to ``warehouse`` in the output folder. If the segmentation
    table does not exist, it is created with the warehouse's spelling of the campaign column names.
    """
    folder = resolve_job_folder(spark, output_dir)
    existing_tables = StarTables.read(open_warehouse(spark, data_dir))
    loader = StarSchemaLoader(folder / "warehouse", price_bands=price_bands)
    loader.seed_facts(existing_tables.transactions, existing_tables.campaigns)
    loader.seed_dimensions(existing_tables.customers, existing_tables.hours)
    loader.catch_up(read_table_stream(spark, data_dir, "change_messages"))
    column_mapping = {**WAREHOUSE_COLUMN_RENAMES, **(column_names or {})}
    return warehouse_segmentation_job(
        spark,
        loader.folder.path,
        folder.path,
        study_date,
        target,
        connection,
        table_names,
        column_mapping,
        valuation,
    )


def campaign_segmentation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_files: str | None = None,
    study_date: date = CAMPAIGN_STUDY_DATE,
    valuation: ValuationSettings = DEFAULT_VALUATION,
) -> DataFrame:
    """Enrich the marketing export's orders with buyer segment and lifetime value, and write summary reports."""
    folder = resolve_job_folder(spark, output_dir)
    segmentation = _segment(
        read_validated_table(spark, data_dir, "campaign_events", csv_files),
        study_date,
        valuation,
        folder,
    )
    segmented_orders = materialize(segmentation.table())

    def check_order_count() -> None:
        counts = {
            "orders": segmentation.orders.count(),
            "rows": segmented_orders.count(),
        }
        folder.report("order_count", counts)
        if counts["orders"] != counts["rows"]:
            raise RuntimeError(
                f"adding buyer values changed the number of orders: {counts}"
            )

    summaries = {
        "segment_sizes": rfm.compute_segment_shares(segmentation.buyers),
        "discount_use": orders.count_orders_by_deals_and_segment(segmented_orders),
        "value_labels": orders.compute_buyer_group_means(segmented_orders, "clv_label"),
    }
    run_concurrently(
        spark,
        [
            check_order_count,
            *[partial(folder.report_table, *entry) for entry in summaries.items()],
        ],
    )
    return segmented_orders


def _segment(
    events: DataFrame, study_date: date, valuation: ValuationSettings, folder: Folder
) -> Segmentation:
    segmentation = segment_buyers(events, study_date, valuation)
    folder.report("purchase_model", segmentation.purchase_fit.figures())
    folder.report("spend_model", segmentation.spend_fit.figures())
    return segmentation
