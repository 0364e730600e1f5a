"""The Gamma-Gamma model of spend per order.

Fader and Hardie (2013), The Gamma-Gamma Model of Monetary Value.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.lifetime.fitting import (
    PENALIZER,
    Fit,
    digamma,
    fit_likelihood,
    log_gamma,
)


@dataclass(frozen=True)
class SpendModel:
    """Gamma-Gamma model: order value follows Gamma(p, rate), and the rate follows Gamma(q, v) across buyers."""

    p: float
    q: float
    v: float

    def expected_value(self) -> Column:
        """Return the buyer's expected spend per order: their observed mean shrunk towards the population mean.

        The result is null where the model has no finite mean, which requires q <= 1 and few repeat orders.
        """
        x = F.col("repeat_orders")
        divisor = self.p * x + self.q - 1
        return F.when(
            divisor > 0, self.p * (self.v + x * F.col("mean_spend")) / divisor
        )

    @staticmethod
    def count_terms(x: np.ndarray, p: float, q: float, v: float) -> list[np.ndarray]:
        """Return the log of Gamma(px+q) / (Gamma(px) Gamma(q)) * v^q, and its partial derivatives."""
        return [
            log_gamma(p * x + q) - log_gamma(p * x) - log_gamma(q) + q * np.log(v),
            x * (digamma(p * x + q) - digamma(p * x)),
            digamma(p * x + q) - digamma(q) + np.log(v),
            np.full_like(x, q / v),
        ]

    @staticmethod
    def buyer_terms(p: Column, q: Column, v: Column) -> list[Column]:
        """Return the log of s^(px-1) * x^(px) / (xs+v)^(px+q) for mean spend s, and its partial derivatives."""
        x = F.col("repeat_orders")
        mean_spend = F.col("mean_spend")
        total_spend = x * mean_spend
        return [
            -F.log(mean_spend)
            - p * x * F.log1p(v / total_spend)
            - q * F.log(total_spend + v),
            -x * F.log1p(v / total_spend),
            -F.log(total_spend + v),
            -(p * x + q) / (total_spend + v),
        ]


# Parameter estimates reported in the paper for its customer sample.
PUBLISHED_SPEND_MODEL = SpendModel(p=6.25, q=3.74, v=15.44)


def filter_paying_repeat_buyers(buyers: DataFrame) -> DataFrame:
    """Keep buyers with at least one repeat order and positive mean spend, as the model requires."""
    return buyers.where((F.col("repeat_orders") > 0) & (F.col("mean_spend") > 0))


def fit_spend_model(buyers: DataFrame, penalizer: float = PENALIZER) -> Fit[SpendModel]:
    """Fit the Gamma-Gamma model to the paying repeat buyers in a materialized table."""
    return fit_likelihood(SpendModel, filter_paying_repeat_buyers(buyers), penalizer)
