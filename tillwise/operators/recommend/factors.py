"""Matrix factorisation model with one latent factor vector per user and per product."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace
from typing import Literal

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.vectors import dot
from tillwise.operators.joins import join_lookup
from tillwise.session import run_concurrently
from tillwise.sources.folders import Folder
from tillwise.sources.tables import read_table, table_path

# Tuned hyperparameters and their Spark SQL types.
TUNED_PARAM_TYPES = {
    "factor_rank": "int",
    "regularisation": "double",
    "alpha": "double",
}


@dataclass(frozen=True, order=True)
class FactorSettings:
    """Training settings. A pair's confidence is ``1 + alpha * interaction``, so at alpha 0 only its presence matters.

    ``trainer`` is ``mllib``, or the slower ``sums`` for event logs that exceed MLlib's limits. The two use different
    initial vectors, so their models are equivalent in quality but not identical.
    """

    factor_rank: int = 10
    regularisation: float = 0.1
    alpha: float = 0.0
    iterations: int = 10
    seed: int = 0
    trainer: str = "mllib"

    def store(self, folder: Folder) -> None:
        """Write these settings to a hyperparameter search's output folder as its ``best_settings`` report."""
        folder.report("best_settings", asdict(self))

    def tuned_by(self, spark: SparkSession, search_dir: str | None) -> FactorSettings:
        """Return these settings with the tuned rank, regularisation and alpha from ``search_dir``, if given."""
        if search_dir is None:
            return self
        best_params = (
            Folder(spark, search_dir)
            .read_report("best_settings")
            .select(*TUNED_PARAM_TYPES)
            .first()
        )
        return replace(self, **best_params.asDict())


DEFAULT_SETTINGS = FactorSettings()


@dataclass(frozen=True)
class FactorModel:
    """Factor tables keyed by ``user_id`` and ``product_id``. A rating is the dot product of their ``features``."""

    users: DataFrame
    products: DataFrame
    # Upper bound on the row count of either table, if known.
    most_rows: float = math.inf

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Read both factor tables with ``load_factors``."""
        return cls(
            load_factors(spark, path, "user"), load_factors(spark, path, "product")
        )

    @classmethod
    def from_als(cls, als_model: ALSModel, max_rows: float = math.inf) -> FactorModel:
        """Build a factor model from an MLlib ``ALSModel``, preserving the ids it was trained with."""
        users, products = (
            factors.select(F.col("id").cast("long").alias(id_col), "features")
            for factors, id_col in (
                (als_model.userFactors, "user_id"),
                (als_model.itemFactors, "product_id"),
            )
        )
        return cls(users, products, max_rows)

    def write(self, folder: Folder) -> None:
        """Write both factor tables to a new folder."""
        run_concurrently(
            folder.spark,
            [
                lambda: self.users.write.parquet(
                    table_path(folder.path, "user_factors")
                ),
                lambda: self.products.write.parquet(
                    table_path(folder.path, "product_factors")
                ),
            ],
        )

    def save(self, models_folder: Folder) -> FactorModel:
        """Publish both tables together as the next ``version=N`` in ``models_folder`` and return the reloaded model."""
        version = models_folder.next("version")
        version.publish(self.write)
        return FactorModel.load(models_folder.spark, version.path)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's rating as ``prediction``, or null if the user or product is not in the model."""
        users = self.users.withColumnRenamed("features", "_user")
        products = self.products.withColumnRenamed("features", "_product")
        with_users = join_lookup(
            pairs, users, "user_id", "left", at_most=self.most_rows
        )
        joined = join_lookup(
            with_users,
            products,
            "product_id",
            "left",
            keys_like=pairs,
            at_most=self.most_rows,
        )
        return joined.select(
            *pairs.columns, dot(F.col("_user"), F.col("_product")).alias("prediction")
        )

    def stacked(self) -> DataFrame:
        """Union the user and product factors into one table keyed by ``kind`` and ``entity_id``."""
        users, products = (
            factors.select(
                F.lit(kind).alias("kind"),
                F.col(f"{kind}_id").alias("entity_id"),
                "features",
            )
            for kind, factors in (("user", self.users), ("product", self.products))
        )
        return users.unionByName(products)


def load_factors(
    spark: SparkSession, path: str, kind: Literal["user", "product"]
) -> DataFrame:
    """Load user or product factors from a folder containing a ``<kind>_factors`` table or a saved MLlib ``ALSModel``."""
    if not (Folder(spark, path) / "itemFactors").exists():
        return read_table(spark, path, f"{kind}_factors")
    model = FactorModel.from_als(ALSModel.read().session(spark).load(path))
    return model.users if kind == "user" else model.products


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the scored and cold-start pair counts, and the ``rmse`` and ``mae`` of the scored pairs."""
    error = F.col("prediction") - F.col("interaction")
    return predictions.agg(
        F.count("prediction").alias("scored_pairs"),
        F.count_if(F.isnull("prediction")).alias("cold_pairs"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    )
