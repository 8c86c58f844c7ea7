"""Market segmentation: k-means over each address's own and rival fees and delivery times.

Spark ML's KMeans initialisation depends on partitioning, so its clusters change with the file
layout. This implementation samples initial centroids by hash from all addresses and updates all
restarts in a single aggregation per iteration. The same data always gives the same segments.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.literals import array_literal
from offerlens.functions.measures import ETA
from offerlens.functions.money import mean_amount
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import filter_available, deduplicate_records
from offerlens.session import checkpoint_reliably

FEATURES = ("own_fee", "own_eta", "rival_fee", "rival_eta")

RESTARTS = 20
MAX_STEPS = 1000
MIN_IMPROVEMENT = 1e-3

# Values that feed into the next iteration are rounded to this many decimals to suppress
# floating-point noise from partition-dependent summation order.
_DECIMALS = 9


def cluster_addresses(
    observations: DataFrame,
    market: Market = DEFAULT_MARKET,
    n_segments: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Assign a segment to each address with all four features; segment 0 has the lowest own fee.

    If there are fewer distinct profiles than segments, the largest cluster is split by a hash of
    the address. Raises RuntimeError if the fit does not converge.
    """
    profiles = checkpoint_reliably(_build_address_profiles(observations, market))
    scaled_features = _standardise_features(profiles)
    if scaled_features is None:
        return profiles.withColumn("segment", F.lit(0))
    points = profiles.withColumn("point", scaled_features)
    centroids, sizes = _fit_kmeans(points, _init_centroids(points, n_segments, seed))

    centroids, sizes = zip(
        *sorted(pair for pair in zip(centroids.tolist(), sizes) if pair[1])
    )
    largest = sizes.index(max(sizes))
    n_empty = n_segments - len(sizes)
    segment = F.col("segment")
    offset = F.when(
        segment == largest, F.pmod(F.hash("address_id"), F.lit(n_empty + 1))
    )
    offset = offset.when(segment > largest, n_empty).otherwise(0)
    assigned = _assign_clusters(points, np.array([centroids]))
    return assigned.select(*profiles.columns, (segment + offset).alias("segment"))


def _build_address_profiles(observations: DataFrame, market: Market) -> DataFrame:
    fee = F.col("delivery_fee")
    eta = F.col("eta_mid")
    is_own = market.is_own()
    records = deduplicate_records(
        filter_available(observations), fee, ETA.of_record().alias("eta_mid")
    )
    profiles = records.groupBy("address_id").agg(
        mean_amount(F.when(is_own, fee)).alias("own_fee"),
        F.avg(F.when(is_own, eta)).alias("own_eta"),
        mean_amount(F.when(~is_own, fee)).alias("rival_fee"),
        F.avg(F.when(~is_own, eta)).alias("rival_eta"),
    )
    return profiles.dropna()


def _standardise_features(profiles: DataFrame) -> Column | None:
    """Return an array of feature z-scores (0 if constant), or None if `profiles` is empty."""
    means, stddevs = profiles.agg(
        F.array(*(F.round(F.avg(name), _DECIMALS) for name in FEATURES)),
        F.array(*(F.round(F.stddev_pop(name), _DECIMALS) for name in FEATURES)),
    ).first()
    if means[0] is None:
        return None
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    return F.array(
        *((F.col(f) - mean) * scale for f, mean, scale in zip(FEATURES, means, scales))
    )


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Find the nearest centroid (`segment`) and squared distance (`cost`) per point and restart."""
    distance_sql = " + ".join(
        f"pow(point[{n}] - centres[{{0}}][{n}], 2)" for n in range(len(FEATURES))
    )
    distances = F.array(
        *(F.expr(distance_sql.format(i)) for i in range(centroids.shape[1]))
    )
    restarts = points.select(
        "*", F.posexplode(array_literal(centroids)).alias("restart", "centres")
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return restarts.withColumns(
        {"segment": nearest.cast("int"), "cost": F.array_min(distances)}
    )


def _init_centroids(points: DataFrame, n_segments: int, seed: int) -> np.ndarray:
    """Return k-means++ initial centroids as an array indexed by (restart, segment, feature).

    Uses weighted sampling: each address draws an exponential variate with its cost as the rate,
    and the address with the smallest draw is selected.
    """
    centroids = np.zeros((RESTARTS, n_segments, len(FEATURES)))
    for segment in range(n_segments):
        row_hash = F.xxhash64(F.lit(seed), F.lit(segment), "restart", "address_id")
        exp_draw = -F.log((F.shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52)
        priority = (F.col("cost") if segment else 1) / exp_draw
        candidates = _assign_clusters(points, centroids[:, : max(segment, 1)]).groupBy(
            "restart"
        )
        for restart, point in candidates.agg(
            F.max_by("point", F.struct(priority, row_hash))
        ).collect():
            centroids[restart, segment] = point
    return centroids


def _fit_kmeans(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence; return the best restart's centroids and sizes."""
    means = F.array(
        *(F.round(F.avg(F.col("point")[n]), _DECIMALS) for n in range(len(FEATURES)))
    )
    aggs = [
        means,
        F.count("*"),
        F.sum("cost"),
        F.max_by("point", F.struct("cost", "point")),
    ]
    costs = np.full(len(centroids), np.inf)
    sizes = np.zeros(centroids.shape[:2], int)
    active = np.arange(len(centroids))
    for _ in range(MAX_STEPS):
        stats = (
            _assign_clusters(points, centroids[active])
            .groupBy("restart", "segment")
            .agg(*aggs)
        )
        previous_costs, outliers = costs[active], {}
        costs[active], sizes[active] = 0, 0
        for index, segment, mean, size, cost, farthest in sorted(stats.collect()):
            restart = active[index]
            cost = float(np.float32(round(cost, _DECIMALS)))
            centroids[restart, segment], sizes[restart, segment] = mean, size
            costs[restart] += cost
            outliers[restart] = max(outliers.get(restart, ()), (cost, farthest))
        is_unconverged = costs[active] < previous_costs * (1 - MIN_IMPROVEMENT)
        # Reinitialise an empty cluster at the farthest point of the highest-cost cluster.
        for index, restart in enumerate(active):
            if costs[restart] and not sizes[restart].all():
                centroids[restart, sizes[restart].argmin()] = outliers[restart][1]
                is_unconverged[index] = True
        active = active[is_unconverged]
        if not len(active):
            return centroids[costs.argmin()], sizes[costs.argmin()]
    raise RuntimeError("The segments did not converge")
