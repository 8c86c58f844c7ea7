"""Estimate platform, address and product fixed effects on log price.

There is one effect per address, but these need not be solved for jointly: given the other
effects, each is the mean residual of its address. Absorbing them leaves a linear system with one
unknown per level, i.e. per platform and per product (the Frisch-Waugh-Lovell theorem), which is
solved with the conjugate gradient method. Offers are grouped by address once, and each iteration
is a single map-side aggregation over those groups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.literals import array_literal
from offerlens.observations import OFFER_KEY, filter_available, deduplicate_records
from offerlens.session import checkpoint_reliably

# Cap the catalog size because solver vectors have one entry per level and are sent to every task.
MAX_CATALOG_OFFERS = 1_000_000
MAX_STEPS = 10_000
TOLERANCE = 1e-11


def estimate_expected_prices(observations: DataFrame) -> DataFrame:
    """Return each offer's geometric mean price, the model's expected price, and their ratio.

    Raises ValueError if there are more than `MAX_CATALOG_OFFERS` (platform, product) pairs.
    """
    offers = checkpoint_reliably(
        deduplicate_records(
            filter_available(observations).where(F.col("price_product") > 0),
            "price_product",
        )
        .groupBy(*OFFER_KEY)
        .agg(
            F.count("*").alias("n_prices"),
            F.avg(F.log("price_product")).alias("log_price"),
        )
    )
    log_sum = F.sum(F.col("n_prices") * F.col("log_price")).alias("log_sum")
    catalog = offers.groupBy("platform", "product_id").agg(F.sum("n_prices"), log_sum)
    catalog = checkpoint_reliably(_with_levels(catalog.limit(MAX_CATALOG_OFFERS + 1)))
    pair_stats = catalog.drop("platform", "product_id").collect()
    if len(pair_stats) > MAX_CATALOG_OFFERS:
        raise ValueError(
            "The catalog is too large for one fit; fit each category by itself"
        )

    level_lookup = F.broadcast(catalog.select("platform", "product_id", "levels"))
    offers = offers.join(level_lookup, ["platform", "product_id"])
    effects = array_literal(
        _fit_effects(offers, pair_stats) if pair_stats else np.zeros(0)
    )
    combined_effect = effects[F.col("levels")[0]] + effects[F.col("levels")[1]]
    residual = _demean_by_address(F.col("log_price") - combined_effect)
    return offers.select(
        *OFFER_KEY,
        "n_prices",
        F.exp("log_price").alias("typical_price"),
        F.exp(F.col("log_price") - residual).alias("expected_price"),
        F.exp(residual).alias("price_ratio"),
    )


def _with_levels(catalog: DataFrame) -> DataFrame:
    """Add `levels` as [platform index, product index], indexing platforms from 0, then products."""
    ranks = {
        key: F.dense_rank().over(Window.orderBy(key))
        for key in ("platform", "product_id")
    }
    ranked = catalog.withColumn("rank", ranks["platform"])
    product_rank = F.max("rank").over(Window.partitionBy()) + ranks["product_id"]
    return ranked.withColumn(
        "levels", F.array(F.col("rank") - 1, product_rank - 1)
    ).drop("rank")


def _demean_by_address(value: Column) -> Column:
    """Subtract the weighted mean of `value` over each address's (platform, product) offers."""
    window = Window.partitionBy("address_id")
    weight = F.col("n_prices")
    return value - F.sum(value * weight).over(window) / F.sum(weight).over(window)


def _fit_effects(offers: DataFrame, pair_stats: list[tuple]) -> np.ndarray:
    """Fit one effect per level. `pair_stats` rows are (price count, log price sum, levels)."""
    counts, log_sums, levels = map(np.array, zip(*pair_stats))

    def sum_by_level(pair_values: np.ndarray) -> np.ndarray:
        return np.bincount(levels.ravel(), np.repeat(pair_values, 2))

    # Exploding the two levels counts every price twice, so halve the per-address sums.
    log_sum = F.sum(F.col("n_prices") * F.col("log_price")).alias("log_sum")
    address_stats = checkpoint_reliably(
        offers.repartition("address_id")
        .withColumn("level", F.explode("levels"))
        .groupBy("address_id", "level")
        .agg(F.sum("n_prices").alias("weight"), log_sum)
        .groupBy("address_id")
        .agg(
            F.collect_list(F.struct("level", "weight")).alias("weights"),
            (F.sum("weight") / 2).alias("n_prices"),
            (F.sum("log_sum") / 2).alias("log_sum"),
        )
    )

    def sum_address_means(address_sum: Column) -> np.ndarray:
        """Return each level's weighted sum of address means, the term address effects absorb."""
        means = address_stats.select(
            "weights", (address_sum / F.col("n_prices")).alias("mean")
        )
        by_level = means.select("mean", F.inline("weights")).groupBy("level")
        sums = by_level.agg(F.expr("sum(weight * mean)")).collect()
        return np.array([total for _, total in sorted(sums)])

    def matvec(vector: np.ndarray) -> np.ndarray:
        values = array_literal(vector)
        address_sum = F.aggregate(
            "weights", F.lit(0.0), lambda acc, x: acc + x.weight * values[x.level]
        )
        return sum_by_level(counts * vector[levels].sum(axis=1)) - sum_address_means(
            address_sum
        )

    rhs = sum_by_level(log_sums) - sum_address_means(F.col("log_sum"))
    return _solve_conjugate_gradient(matvec, rhs, sum_by_level(counts))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    direction = np.zeros_like(rhs)
    residual, previous_sq_norm = rhs, np.inf
    for _ in range(MAX_STEPS):
        scaled_residual = residual / preconditioner
        if np.abs(scaled_residual).max() < TOLERANCE:
            return solution
        sq_norm = residual @ scaled_residual
        direction = scaled_residual + direction * (sq_norm / previous_sq_norm)
        matvec_result = matvec(direction)
        step_size = sq_norm / (direction @ matvec_result)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_result
        previous_sq_norm = sq_norm
    raise RuntimeError("The price effects did not converge")
