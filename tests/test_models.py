"""Tests for the models: dense reference solutions, held-out accuracy and data leakage."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from offerlens import Tables
from offerlens.definitions import load_sql_definitions
from offerlens.functions.calendar import start_of_day
from offerlens.models import (
    conversion_odds,
    delivery_time,
    fee_cuts,
    price_effects,
    queries,
    segments,
)
from offerlens.sources.stored import StoredTable
from tests.support import at, run_sql, table, values

SQL = load_sql_definitions()


@pytest.fixture(params=["collected", "awkward"])
def folder(request, data_root, awkward_folder):
    return awkward_folder if request.param == "awkward" else str(data_root / "sf0.01")


def assert_equals_dense_least_squares(fit_df):
    offers = fit_df.toPandas()
    design = pd.get_dummies(offers[["platform", "address_id", "product_id"]]).to_numpy(
        float
    )
    sqrt_n = np.sqrt(offers.n_prices.to_numpy())
    effects = np.linalg.lstsq(
        design * sqrt_n[:, None], np.log(offers.typical_price) * sqrt_n
    )[0]
    np.testing.assert_allclose(
        offers.expected_price, np.exp(design @ effects), rtol=1e-8
    )
    return offers


def test_expected_prices_match_dense_least_squares(spark, folder):
    offers = assert_equals_dense_least_squares(
        queries.expected_price_fit(spark, folder)
    )
    expected = run_sql(
        folder,
        f"""SELECT platform, address_id, product_id, count(*) AS n, exp(avg(ln(price_product))) AS p
            FROM ({SQL["distinct_valid_records"]}) WHERE price_product > 0 GROUP BY ALL""",
    )
    merged = offers.merge(expected.to_pandas(), how="outer")
    np.testing.assert_allclose(
        merged[["n_prices", "typical_price"]], merged[["n", "p"]], rtol=1e-9
    )


def test_expected_prices_with_large_product_catalog(spark):
    rng = random.Random(0)
    rows = [
        {"platform": platform, "address_id": str(address), "product_id": str(product)}
        | {"price_product": rng.randint(1, 900)}
        for address in range(40)
        for platform in ("own", "pilot")
        for product in rng.sample(range(700), 30)
    ]
    fit_df = price_effects.estimate_expected_prices(table(spark, "observations", *rows))
    assert assert_equals_dense_least_squares(fit_df).product_id.nunique() > 650


def test_expected_prices_with_weakly_connected_and_disconnected_components(spark):
    rng = random.Random(0)
    cells = [("own", n, n + step) for n in range(25) for step in (0, 1)]
    cells += [("pilot", 90 + n // 2, 90 + n % 2) for n in range(4)] + [("lone", 99, 99)]
    rows = [
        {"platform": p, "address_id": str(a), "product_id": str(i)}
        | {"price_product": rng.randint(1, 900)}
        for p, a, i in cells * 2
    ]
    fit_df = price_effects.estimate_expected_prices(table(spark, "observations", *rows))
    assert_equals_dense_least_squares(fit_df)


def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(spark, data_root):
    result = queries.segment_addresses(spark, str(data_root / "sf0.1")).toPandas()
    points = result[list(segments.FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_centroids(labels):
        return np.array(
            [points[labels == segment].mean(axis=0) for segment in range(4)]
        )

    def inertia(labels):
        return ((points - compute_centroids(labels)[labels]) ** 2).sum()

    def run_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(200):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = compute_centroids(labels)
        return labels

    assert set(result.segment) == {0, 1, 2, 3}
    assert inertia(result.segment.to_numpy()) <= 1.05 * min(
        inertia(run_kmeans(seed)) for seed in range(10)
    )


def test_segments_are_independent_of_partitioning(spark, folder):
    observations = Tables(spark, folder)["observations"]
    baseline = values(segments.cluster_addresses(observations))
    assert baseline == values(segments.cluster_addresses(observations.repartition(13)))


def test_outlier_address_gets_own_segment_and_no_segment_is_empty(spark):
    fees = [10] * 1400 + [20] * 1600 + [9000]
    offer = {"estimated_delivery_min": 20, "estimated_delivery_max": 30}
    rows = [
        offer | {"address_id": str(i), "platform": platform, "delivery_fee": fee}
        for i, fee in enumerate(fees)
        for platform in ("own", "pilot")
    ]
    result = segments.cluster_addresses(table(spark, "observations", *rows))
    assignments = values(result.select("own_fee", "segment").distinct())
    assert assignments == [(10, 0), (20, 1), (20, 2), (9000, 3)]


def test_segmentation_raises_on_non_convergence(spark, data_root, monkeypatch):
    monkeypatch.setattr(segments, "MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        queries.segment_addresses(spark, str(data_root / "sf0.01"))


def test_fee_cut_roc_auc_on_held_out_weeks(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.1")
    result = queries.predict_rival_fee_cuts(spark, folder, str(tmp_path)).toPandas()
    assert result.cut_probability.between(0, 1).all()
    pos, neg = (
        result.cut_probability[result.was_cut.isin([y])].to_numpy()
        for y in (True, False)
    )
    auc = (pos[:, None] > neg).mean() + (pos[:, None] == neg).mean() / 2
    assert len(pos) + len(neg) >= 300 and auc >= 0.7
    metrics = StoredTable(spark, f"{tmp_path}/fee_cut_quality").read().first()
    assert (metrics.n_cuts, metrics.roc_area) == (
        len(pos),
        pytest.approx(auc, abs=1e-9),
    )


def test_cut_probability_has_no_leakage_from_later_weeks(spark, folder):
    observations = Tables(spark, folder)["observations"]
    start = date(2025, 4, 7)
    truncated_df = observations.where(
        F.col("observed_at") < start_of_day(date(2025, 4, 14))
    )

    def predict_first_week(df):
        predictions = fee_cuts.predict_cuts(df, start).where(
            F.col("week_start") == start
        )
        return {
            (row.city, row.zone): row.cut_probability for row in predictions.collect()
        }

    assert predict_first_week(observations) == pytest.approx(
        predict_first_week(truncated_df)
    )


def test_cut_labels_are_exact_without_training_data(spark):
    fees = [(0, 0.35), (7, 0.28), (14, 0.23), (15, 0), (28, 0.01)]
    rows = [
        {"platform": "rival_b", "observed_at": at(day), "delivery_fee": f}
        for day, f in fees
    ]
    result = fee_cuts.predict_cuts(table(spark, "observations", *rows), at(0).date())
    assert [row[4:] for row in values(result)] == [
        (cut, 0.5) for cut in (True, False, None, None)
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_eta_model_beats_platform_mean_on_held_out_records(spark, data_root, scale):
    folder = str(data_root / scale)
    holdout = run_sql(
        folder,
        f"""SELECT run_id, platform, address_id, product_id, eta_mid,
                   avg(eta_mid) FILTER (observed_at < '2025-04-14')
                       OVER (PARTITION BY platform) AS mean
            FROM ({SQL["distinct_valid_records"]}) WHERE scrape_status <> 'error'
            QUALIFY observed_at >= '2025-04-14'""",
    ).to_pandas()
    result = queries.predict_delivery_eta(spark, folder).toPandas()
    merged = result.merge(holdout)
    assert (
        len(merged) == len(result) == len(holdout)
        and np.isfinite(merged.predicted_eta).all()
    )
    mae, naive_mae = (
        (merged[c] - merged.eta_mid).abs().mean() for c in ("predicted_eta", "mean")
    )
    assert mae <= 0.7 * naive_mae


def test_eta_model_has_no_leakage_and_handles_unseen_categories(spark):
    unseen = dict.fromkeys(["city", "zone", "zone_type", "restaurant"]) | {
        "address_id": "new"
    }
    later = {
        "observed_at": at(9),
        "estimated_delivery_min": 90,
        "estimated_delivery_max": 90,
    }
    earlier = {"estimated_delivery_min": 20, "estimated_delivery_max": 30}
    df = table(
        spark, "observations", earlier, later, later | unseen | {"platform": "new"}
    )
    result = delivery_time.predict_etas(df, at(9).date())
    assert values(result, "eta_mid", "predicted_eta") == [(90, 25), (90, 25)]
    untrained = delivery_time.predict_etas(df, at(0).date())
    assert (
        values(untrained, "predicted_eta") == [(delivery_time.DEFAULT_ETA_MINUTES,)] * 3
    )


def test_conversion_curves_maximise_likelihood(spark, folder):
    trials = run_sql(
        folder,
        f"""SELECT zone_type, gap, n_sessions, n_orders FROM ({SQL["traffic_with_fee_gap"]})
            JOIN addresses USING (address_id) JOIN zone_types USING (zone_type)""",
    ).to_pandas()
    fits = {
        row.zone_type: row
        for row in queries.conversion_gap_model(spark, folder).collect()
    }
    assert fits and set(fits) == set(trials.zone_type)
    for zone_type, group in trials.groupby("zone_type"):
        fit = fits[zone_type]
        assert (fit.n_sessions, fit.n_orders) == (
            group.n_sessions.sum(),
            group.n_orders.sum(),
        )
        odds = (
            fit.base_rate / (1 - fit.base_rate) * fit.odds_ratio_10 ** (group.gap / 10)
        )
        residuals = group.n_orders - group.n_sessions * odds / (1 + odds)
        assert (residuals.sum(), (residuals * group.gap).sum()) == pytest.approx(
            (0, 0), abs=1e-5
        )


def test_conversion_curves_are_null_without_finite_fit(spark):
    orders_at_gap = {
        "sound": {0: 500, 10: 200},
        "steep": {500: 999, 501: 1},
        "separated": {0: 1000, 5: 400, 10: 0},
        "one gap": {5: 300},
        "no orders": {0: 0, 10: 0},
    }
    rows, traffic = [], []
    for name, orders in orders_at_gap.items():
        for day, (gap, n_orders) in enumerate(orders.items()):
            base_row = {
                "address_id": name,
                "observed_at": at(day),
                "funnel_date": at(day).date(),
            }
            rows.append(base_row | {"delivery_fee": gap})
            rows.append(base_row | {"delivery_fee": 0, "platform": "pilot"})
            traffic.append(base_row | {"n_sessions": 1000, "n_orders": n_orders})
    zones = [{"address_id": name, "zone_type": name} for name in orders_at_gap]
    result = conversion_odds.estimate_conversion_odds(
        table(spark, "observations", *rows),
        table(spark, "funnel_days", *traffic),
        table(spark, "addresses", *zones),
        table(spark, "zone_types", *zones),
    )
    fits = {
        row.zone_type: (row.base_rate, row.odds_ratio_10) for row in result.collect()
    }
    assert fits.pop("sound") == pytest.approx((0.5, 0.25))
    assert fits.pop("steep") == pytest.approx((1, 999.0**-20), rel=1e-6, abs=0)
    assert list(fits.values()) == [(None, None)] * 3
