"""The BG/NBD model of repeat purchasing and dropout.

Fader, Hardie and Lee (2005), "Counting Your Customers" the Easy Way: An Alternative to the Pareto/NBD Model.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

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
class PurchaseModel:
    """BG/NBD model with a Gamma(r, alpha) daily order rate and a Beta(a, b) dropout probability after an order."""

    r: float
    alpha: float
    a: float
    b: float

    def probability_alive(self) -> Column:
        """Return the probability that the buyer has not dropped out."""
        log_odds = _dropout_log_odds(*map(F.lit, astuple(self)))
        return F.when(F.col("repeat_orders") == 0, 1.0).otherwise(
            1 / (1 + F.exp(log_odds))
        )

    def expected_orders(self, days: float) -> Column:
        """Return the buyer's expected number of orders in the next ``days`` days.

        The published formula uses 2F1(r+x, b+x; c; z), overflows for frequent buyers and is 0/0 at a = 1.
        Euler's transformation gives 2F1(a+b-1-r, a-1; c; z) instead, whose terms shrink as x grows. Every term
        after the leading 1 contains the factor (a-1)/c, which cancels the c/(a-1) prefactor.
        """
        r, alpha, a, b = astuple(self)

        def expected_orders_if_alive(args: Column) -> Column:
            c, z = args["c"], args["z"]
            # Terms grow at most like n^(a+r), then decay like z^n. Truncate once they fall below double precision.
            num_terms = F.ceil((36 + 4 * (a + r)) / -F.log(z))
            reversed_indices = F.sequence(num_terms - 1, F.lit(0), F.lit(-1)).cast(
                "array<double>"
            )
            series_sum = F.aggregate(
                reversed_indices,
                F.lit(1.0),
                lambda acc, n: 1.0
                + acc * z * (n + (a + b - r)) * (n + a) / ((n + 1.0 + c) * (n + 2.0)),
            )
            log_one_minus_z = F.log1p(-z)
            leading_term = (
                -log_one_minus_z
                if a == 1
                else F.expm1((a - 1) * log_one_minus_z) / (1 - a)
            )
            return (
                c * leading_term
                - F.exp((a - 1) * log_one_minus_z) * (a + b - 1 - r) * z * series_sum
            )

        # Pass c and z as a struct argument so they are evaluated once per buyer instead of once per term.
        series_args = F.struct(
            ((F.col("repeat_orders") - 1) + (a + b)).alias("c"),
            (days / (alpha + F.col("age_days") + days)).alias("z"),
        )
        return (
            self.probability_alive()
            * F.transform(F.array(series_args), expected_orders_if_alive)[0]
        )

    @staticmethod
    def count_terms(
        x: np.ndarray, r: float, alpha: float, a: float, b: float
    ) -> list[np.ndarray]:
        """Return the log of Gamma(r+x)/Gamma(r) * alpha^r * B(a, b+x)/B(a, b), and its partial derivatives."""

        def log_rising_factorial(base: float) -> np.ndarray:
            return log_gamma(base + x) - log_gamma(base)

        def digamma_diff(base: float) -> np.ndarray:
            return digamma(base + x) - digamma(base)

        return [
            log_rising_factorial(r)
            + r * np.log(alpha)
            + log_rising_factorial(b)
            - log_rising_factorial(a + b),
            digamma_diff(r) + np.log(alpha),
            np.full_like(x, r / alpha),
            -digamma_diff(a + b),
            digamma_diff(b) - digamma_diff(a + b),
        ]

    @staticmethod
    def buyer_terms(r: Column, alpha: Column, a: Column, b: Column) -> list[Column]:
        """Return the log of (1 + dropout odds) / (alpha+T)^(r+x), and its partial derivatives."""
        x = F.col("repeat_orders")
        alpha_age = alpha + F.col("age_days")
        alpha_recency = alpha + F.col("active_days")
        log_odds = _dropout_log_odds(r, alpha, a, b)
        log_one_plus_odds = F.greatest(log_odds, F.lit(0.0)) + F.log1p(
            F.exp(-F.abs(log_odds))
        )
        dropout_prob = 1 / (1 + F.exp(-log_odds))
        alive_terms = [
            -(r + x) * F.log(alpha_age),
            -F.log(alpha_age),
            -(r + x) / alpha_age,
            F.lit(0.0),
            F.lit(0.0),
        ]
        dropout_terms = [
            log_one_plus_odds,
            dropout_prob * F.log(alpha_age / alpha_recency),
            dropout_prob * (r + x) * (1 / alpha_age - 1 / alpha_recency),
            dropout_prob / a,
            -F.try_divide(dropout_prob, b + (x - 1)),
        ]
        return [
            base + F.coalesce(extra, F.lit(0.0))
            for base, extra in zip(alive_terms, dropout_terms, strict=True)
        ]


# Parameter estimates reported in the paper for its customer sample.
PUBLISHED_PURCHASE_MODEL = PurchaseModel(r=0.243, alpha=4.414, a=0.793, b=2.426)


def fit_purchase_model(
    buyers: DataFrame, penalizer: float = PENALIZER
) -> Fit[PurchaseModel]:
    """Fit the BG/NBD model to all buyers in a materialized table."""
    return fit_likelihood(PurchaseModel, buyers, penalizer)


def _dropout_log_odds(r: Column, alpha: Column, a: Column, b: Column) -> Column:
    """Return the dropout log-odds, or null for buyers without repeat orders, who cannot have dropped out yet."""
    x = F.col("repeat_orders")
    log_time_ratio = F.log((alpha + F.col("age_days")) / (alpha + F.col("active_days")))
    return F.log(a / F.when(x > 0, b + (x - 1))) + (r + x) * log_time_ratio
