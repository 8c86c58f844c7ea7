"""Model conversion odds as a function of the delivery-fee gap to rivals.

One logistic regression is fitted per zone type. Spark ML would need separate passes over the data
for each model; here a single aggregation computes the Newton step for all of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.competition.conversion import traffic_with_fee_gap
from offerlens.functions.money import ratio
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.session import checkpoint_reliably

MAX_STEPS = 200
TOLERANCE = 1e-7


def estimate_conversion_odds(
    observations: DataFrame,
    funnel_days: DataFrame,
    addresses: DataFrame,
    zone_types: DataFrame,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Estimate each zone type's conversion rate at equal fees and odds ratio per 10-peso increase.

    Both are null if the likelihood has no unique finite maximum.
    """
    # In cents both operands are integers, so equal gaps produce exactly the same double.
    gap = ratio(F.col("gap_numerator") * 100, F.col("gap_denominator") * 100)
    totals = [F.sum(name).alias(name) for name in ("n_sessions", "n_orders")]
    traffic_by_gap = checkpoint_reliably(
        traffic_with_fee_gap(observations, funnel_days, market)
        .join(addresses.select("address_id", "zone_type"), "address_id")
        .groupBy("zone_type", gap.alias("gap"))
        .agg(*totals)
        .join(zone_types, "zone_type", "left_semi")
    )
    coefs = _lookup_coefficients(_fit_by_zone_type(traffic_by_gap))
    return traffic_by_gap.groupBy("zone_type").agg(
        *totals,
        _logistic(coefs[0]).alias("base_rate"),
        F.exp(coefs[1] * 10).alias("odds_ratio_10"),
    )


@dataclass
class _NewtonOptimizer:
    """Newton's method for one model, with step halving when the log-likelihood decreases."""

    trial: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    best_likelihood: float = -np.inf

    def advance(
        self, log_likelihood: float, gradient: list[float], neg_hessian: list[float]
    ) -> bool:
        """Take one step using the statistics evaluated at `trial`; return True on convergence."""
        if log_likelihood < self.best_likelihood - 1e-12 * abs(self.best_likelihood):
            self.step /= 2
            self.trial -= self.step
            return False
        self.best_likelihood = log_likelihood
        self.step = np.linalg.lstsq(
            [neg_hessian[:2], neg_hessian[1:]], gradient, rcond=None
        )[0]
        self.trial += self.step
        return bool(np.abs(self.step).max() < TOLERANCE)


def _fit_by_zone_type(traffic_by_gap: DataFrame) -> dict[str, np.ndarray]:
    """Return the intercept and slope for each configured zone type that has a finite fit."""
    gap = F.col("gap")
    sessions = F.col("n_sessions")
    orders = F.col("n_orders")
    converted_gap = F.when(orders > 0, gap)
    unconverted_gap = F.when(orders < sessions, gap)
    # The slope diverges if a gap threshold separates converted from unconverted sessions.
    has_overlap = (F.min(converted_gap) < F.max(unconverted_gap)) & (
        F.min(unconverted_gap) < F.max(converted_gap)
    )
    odds = ratio(F.sum(orders), F.sum(sessions - orders))
    initial_intercepts = (
        traffic_by_gap.groupBy("zone_type")
        .agg(F.when(has_overlap, F.log(odds)))
        .dropna()
        .collect()
    )
    optimizers = {
        zone_type: _NewtonOptimizer(np.array([log_odds, 0.0]))
        for zone_type, log_odds in initial_intercepts
    }

    log_odds = F.col("log_odds")
    rate = _logistic(F.col("log_odds"))
    softplus = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    agg_exprs = [
        F.sum(orders * log_odds - sessions * softplus),
        F.array(
            *(F.sum((orders - sessions * rate) * gap**power) for power in range(2))
        ),
        F.array(
            *(F.sum(sessions * rate * (1 - rate) * gap**power) for power in range(3))
        ),
    ]
    fitted_coefs = {}
    for _ in range(MAX_STEPS):
        if not optimizers:
            return fitted_coefs
        coefs = _lookup_coefficients(
            {zone_type: optimizer.trial for zone_type, optimizer in optimizers.items()}
        )
        scored = traffic_by_gap.withColumn(
            "log_odds", coefs[0] + coefs[1] * gap
        ).dropna(subset="log_odds")
        for zone_type, *stats in scored.groupBy("zone_type").agg(*agg_exprs).collect():
            if optimizers[zone_type].advance(*stats):
                fitted_coefs[zone_type] = optimizers.pop(zone_type).trial
    raise RuntimeError(f"The fit did not converge for zone types {sorted(optimizers)}")


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _lookup_coefficients(coefs_by_zone_type: dict[str, np.ndarray]) -> Column:
    """Return [intercept, slope] for the row's zone type, or null if it has no coefficients."""
    cases = [
        F.when(F.col("zone_type") == z, F.lit(coefs.tolist()))
        for z, coefs in coefs_by_zone_type.items()
    ]
    return F.coalesce(*cases, F.lit(None).cast("array<double>"))
