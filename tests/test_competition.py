"""Tests for competitor comparisons, using inputs small enough to verify by hand."""

import pytest

from offerlens.competition import conversion, geography, head_to_head, markups
from tests.support import at, table, values


def make_single_run_observations(spark, *rows):
    return table(spark, "observations", *({"run_id": 1} | row for row in rows))


def test_cheapest_share_counts_ties_as_shared_wins_and_ignores_duplicates(spark):
    unmatched_offer = {"product_id": "lone", "final_price_total": 5}
    totals = {"own": 100, "rival_a": 100, "pilot": 100.01}
    offers = [
        {"platform": name, "final_price_total": total} for name, total in totals.items()
    ]
    df = make_single_run_observations(spark, unmatched_offer, unmatched_offer, *offers)
    assert values(head_to_head.cheapest_platform_share(df).drop("product_id")) == [
        ("own", 1, 0, 1, 0),
        ("pilot", 1, 0, 0, 0.01),
        ("rival_a", 1, 0, 1, 0),
    ]


def test_price_index_ignores_unmatched_offers(spark):
    prices = [
        ("own", "a", 40),
        ("rival_a", "a", 10),
        ("own", "b", 7),
        ("rival_a", "b", 7),
    ]
    prices += [("own", "c", 999)]
    columns = ["platform", "product_id", "price_product"]
    df = make_single_run_observations(
        spark, *(dict(zip(columns, price)) for price in prices)
    )
    (row,) = head_to_head.matched_price_index(df).collect()
    assert (row.n_pairs, row.n_dearer, row.price_index) == (2, 1, pytest.approx(200))


def test_basket_cost_includes_common_products_and_one_delivery_fee(spark):
    offers = [("own", "a", 60, 10), ("own", "b", 40, 20), ("own", "c", 99, 90)]
    offers += [
        ("rival_a", "a", 50, 0),
        ("rival_a", "b", 50, 0),
        ("unconfigured", "a", 1, 0),
    ]
    columns = ["platform", "product_id", "price_product", "delivery_fee"]
    df = make_single_run_observations(
        spark, *(dict(zip(columns, offer)) for offer in offers)
    )
    platforms = table(
        spark, "platforms", {}, {"platform": "rival_a", "service_rate": 0.06}
    )
    assert [row[3:] for row in values(head_to_head.basket_costs(df, platforms))] == [
        ("own", 2, 100, 20, 128, 2),
        ("rival_a", 2, 100, 0, 106, 1),
    ]


def test_median_markup_is_interpolated_for_even_row_count(spark):
    df = table(
        spark, "observations", *({"price_product": p} for p in (0, 90, 100, 110, 200))
    )
    products = table(spark, "products", {"reference_price_mxn": 100})
    result = markups.markup_by_restaurant(df, products)
    assert values(result) == [("own", "Brasa", 4, 1, 2, 25, 5)]


def test_coverage_gaps_ignore_error_records(spark):
    df = table(
        spark,
        "observations",
        {"restaurant_available": False},
        {"scrape_status": "error"},
        {"platform": "pilot", "observed_at": at(1)},
        {"platform": "pilot", "address_id": "never checked by own"},
    )
    assert values(geography.find_coverage_gaps(df)) == [
        ("a1", "Brasa", 1, ["pilot"], at(1))
    ]


def test_fee_gap_buckets_round_down_without_floating_point_error(spark):
    fees = [
        ("a1", "own", 16.4),
        ("a1", "pilot", 6.4),
        ("a2", "own", 5),
        ("a2", "pilot", 5.5),
    ]
    assert 16.4 - 6.4 < 10
    columns = ["address_id", "platform", "delivery_fee"]
    df = make_single_run_observations(spark, *(dict(zip(columns, fee)) for fee in fees))
    traffic = [{"address_id": a, "n_sessions": 8, "n_orders": 2} for a in ("a1", "a2")]
    result = conversion.conversion_by_fee_gap(df, table(spark, "funnel_days", *traffic))
    assert values(result) == [(-10, 1, 8, 2, 25), (10, 1, 8, 2, 25)]
