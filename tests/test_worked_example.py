"""Test queries against hand-calculated results for a small market with synthetic text values."""

from decimal import Decimal

import pytest
from pytest import approx

from offerlens.catalog import get_query_registry
from tests.support import at, values, write_folder

LUNCH = at(0, 12)
MORNING = at(1, 9)
DAY = at(0).date()


def offer(run_id, platform, price, delivery_fee, service_fee, eta, **overrides):
    return {
        "run_id": run_id,
        "platform": platform,
        "observed_at": LUNCH if run_id == 1 else MORNING,
        "price_product": price,
        "delivery_fee": delivery_fee,
        "service_fee": service_fee,
        "final_price_total": price and price + delivery_fee + service_fee,
        "estimated_delivery_min": eta and eta - 5,
        "estimated_delivery_max": eta and eta + 5,
    } | overrides


TABLES = {
    "observations": [
        offer(1, "own", 100, 30, 10, 40, discounts_active=["2x1", None]),
        offer(1, "rival_b", 80, 0, 4, 30),
        offer(2, "own", 101, 15, 11, 25),
        offer(
            2, "own", *[None] * 4, address_id="a2", zone="Norte", scrape_status="error"
        ),
        offer(
            2,
            "rival_b",
            999,
            99,
            9,
            99,
            restaurant_available=False,
            product_name="Vieja",
        ),
    ],
    "platforms": [
        {"service_rate": 0.1},
        {"platform": "rival_b", "platform_label": "B", "service_rate": 0.05},
    ],
    "zone_types": [{"zone_type": "popular", "zone_label": "Barrio"}],
    "listed_cities": [{"city": "Miraluna"}, {"city": "Valdoria"}],
    "products": [{"category": "fast_food"}],
    "addresses": [
        {"city": "Valdoria", "zone": "Centro", "zone_type": "popular"},
        {
            "address_id": "a2",
            "city": "Valdoria",
            "zone": "Norte",
            "zone_type": "popular",
        },
        {"address_id": "a3", "city": "Miraluna", "zone_type": "rural"},
    ],
    "runs": [{"product_ids": ["torre_doble", "torre_doble", "gone"]}, {"list_id": 9}],
    "visits": [
        {},
        {"failure": "Timeout", "visited_at": at(minutes=9)},
        {"site_loaded": False},
        {"visited_at": at(minutes=10)},
    ],
    "captures": [
        {"fee_texts": ["Gratis desde $99"], "eta_texts": [None, "20 min"]},
        {"fee_texts": [None, "$0.50"], "visit_id": 4},
    ],
}

EXPECTED = {
    "price_by_product": [
        ("B", "Torre Doble", 80, "$80"),
        ("Own", "Torre Doble", 100.5, "$101"),
    ],
    "fee_by_zone_type": [
        ("B", "popular", "Barrio", 1, 0, "$0"),
        ("Own", "popular", "Barrio", 1, 22.5, "$23"),
    ],
    "free_delivery_by_city": [
        ("B", "Valdoria", 1, 100, "100.0%"),
        ("Own", "Valdoria", 1, 0, "0.0%"),
    ],
    "enrich_valid_observations": [
        (1, "own", "a1", "torre_doble", "Own", "Own", "Barrio", 40, False, 2),
        (1, "rival_b", "a1", "torre_doble", "B", "B", "Barrio", 30, True, 0),
        (2, "own", "a1", "torre_doble", "Own", "Own", "Barrio", 25, False, 0),
        (2, "own", "a2", "torre_doble", "Own", "Own", "Barrio", None, False, 0),
    ],
    "kpi_long": [
        (platform, kpi, value)
        for platform, kpi_values in [
            ("own", (100, 32.5, 22.5, 100.5, 100.5, 0)),
            ("rival_b", (50, 30, 0, 80, 80, 100)),
        ]
        for kpi, value in zip(
            (
                "availability_pct",
                "avg_eta",
                "avg_fee",
                "avg_price",
                "focus_price",
                "free_pct",
            ),
            kpi_values,
        )
    ],
    "run_summary": [
        (1, 2, 2, 100, ["own", "rival_b"], ["Valdoria"]),
        (2, 3, 2, 66, ["own", "rival_b"], ["Valdoria"]),
    ],
    "run_platform_summary": [
        (1, "own", 1, 1, 0, 1, 100, 30),
        (1, "rival_b", 1, 1, 0, 1, 80, 0),
        (2, "own", 2, 1, 1, 2, 101, 15),
        (2, "rival_b", 1, 1, 0, 0, None, None),
    ],
    "address_coverage": [
        ("city", "Miraluna", "Miraluna", 1, 2),
        ("city", "Valdoria", "Valdoria", 2, 1),
        ("zone_type", "popular", "Barrio", 2, 1),
        ("zone_type", "rural", "rural", 1, 2),
    ],
    "platform_summary": [
        ("own", 2, 100.5, 22.5, 10.5, 32.5, 0),
        ("rival_b", 1, 80, 0, 4, 30, 100),
    ],
    "availability_by_city": [
        ("own", "Valdoria", 3, 3, 100),
        ("rival_b", "Valdoria", 2, 1, 50),
    ],
    "briefing_chart_series": [
        ("eta_by_city", "own", "Valdoria", "Own", 32.5),
        ("eta_by_city", "rival_b", "Valdoria", "B", 30),
        ("fee_by_zone", "own", "popular", "Own", 22.5),
        ("fee_by_zone", "rival_b", "popular", "B", 0),
        ("free_by_city", "own", "Valdoria", "Own", 0),
        ("free_by_city", "rival_b", "Valdoria", "B", 100),
    ],
    "briefing_chart_labels": [
        ("eta_by_city", "own", "Valdoria", "Own", "Valdoria", 2, "33 min"),
        ("eta_by_city", "rival_b", "Valdoria", "B", "Valdoria", 2, "30 min"),
        ("fee_by_zone", "own", "popular", "Own", "Barrio", 1, "$23"),
        ("fee_by_zone", "rival_b", "popular", "B", "Barrio", 1, "$0"),
        ("free_by_city", "own", "Valdoria", "Own", "Valdoria", 2, "0%"),
        ("free_by_city", "rival_b", "Valdoria", "B", "Valdoria", 2, "100%"),
    ],
    "cost_structure_gap": [
        ("own", 100.5, 22.5, 10.5, 133.5, 0),
        ("rival_b", 80, 0, 4, 84, 49.5),
    ],
    "cost_reconciliation": [
        (2, "own", "a1", "torre_doble", 11, Decimal("10.10"), 127, Decimal("126.10"))
    ],
    "dimension_drift_check": [
        ("product_name", "torre_doble", "Vieja", "Torre Doble", 1, MORNING, MORNING)
    ],
    "run_config_check": [
        (1, 1, 3, 1, ["Norvalle"], False),
        (2, 9, 0, 1, ["Miraluna", "Norvalle", "Valdoria"], False),
    ],
    "selector_fallback_rates": [
        ("own", DAY, "eta", 2, 0, 1, 1),
        ("own", DAY, "fee", 2, 1, 1, 0),
    ],
    "fee_parity_subsidy": [("Valdoria", "Centro", 1, 1, 30, 30)],
    "market_gap_scan": [
        (
            "Valdoria",
            "popular",
            "rival_b",
            3,
            1,
            100,
            approx(25.625),
            2.5,
            -100,
            approx(2 / 3),
        )
    ],
    "kpi_rollup": [
        ("city", "own", "Valdoria", None, 3, 2, 133.5, 22.5, 32.5, 0),
        ("city", "rival_b", "Valdoria", None, 1, 1, 84, 0, 30, 100),
        ("platform", "own", None, None, 3, 2, 133.5, 22.5, 32.5, 0),
        ("platform", "rival_b", None, None, 1, 1, 84, 0, 30, 100),
        ("zone", "own", "Valdoria", "Centro", 2, 1, 133.5, 22.5, 32.5, 0),
        ("zone", "own", "Valdoria", "Norte", 1, 1, None, None, None, 0),
        ("zone", "rival_b", "Valdoria", "Centro", 1, 1, 84, 0, 30, 100),
    ],
    "worst_zones_by_city": [("Valdoria", 1, "Centro", 133.5, "rival_b", 84, 49.5)],
    "peak_hour_surge": [
        ("own", "popular", "lunch", 1, 30, 40, 2, 15),
        ("own", "popular", "off_peak", 2, 15, 25, 1, 0),
        ("rival_b", "popular", "lunch", 1, 0, 30, None, None),
    ],
    "fee_rule_effects": [
        ("own", "free_first", 2, 2, 1, 0.25),
        ("own", "number_first", 2, 2, 0, 49.75),
        ("own", "zero_prefix", 2, 2, 2, 0),
    ],
    "full_run_sizes": [(1, 3, 2, 1, 2, 6)],
    "stream_rolling_kpis": [
        (at(-1, 16), "own", "Valdoria", 1, 30, 140, 40, 0),
        (at(-1, 16), "rival_b", "Valdoria", 1, 0, 84, 30, 100),
        (at(0, 0), "own", "Valdoria", 1, 30, 140, 40, 0),
        (at(0, 0), "rival_b", "Valdoria", 1, 0, 84, 30, 100),
        (at(0, 8), "own", "Valdoria", 1, 30, 140, 40, 0),
        (at(0, 8), "rival_b", "Valdoria", 1, 0, 84, 30, 100),
        *((at(0, hour), "own", "Valdoria", 2, 15, 127, 25, 0) for hour in (16, 24, 32)),
    ],
    "stream_collection_health": [
        ("own", at(0), 3, 1, 1, True),
        ("own", at(minutes=10), 1, 0, 0, False),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_result(spark, folder, name):
    assert values(get_query_registry()[name](spark, folder)) == EXPECTED[name]


def test_free_delivery_payoff(spark, tmp_path):
    history_by_address = {
        "a1": [([0], 10, 3), ([0, 40], 100, 20), ([10], 50, 10)],
        "a2": [([30], 1000, 1)],
        "a3": [([0], 30, 10), ([5], 3, 1)],
    }
    observations, funnel_days = [], []
    for address, history in history_by_address.items():
        for day, (fees, n_sessions, n_orders) in enumerate(history):
            base_row = {
                "address_id": address,
                "observed_at": at(day),
                "funnel_date": at(day).date(),
            }
            observations += [base_row | {"delivery_fee": fee} for fee in fees]
            funnel_days.append(
                base_row | {"n_sessions": n_sessions, "n_orders": n_orders}
            )
    tables = TABLES | {"observations": observations, "funnel_days": funnel_days}
    payoff_df = get_query_registry()["free_delivery_payoff"](
        spark, write_folder(tmp_path, **tables)
    )
    assert values(payoff_df) == [
        ("Miraluna", 1, 3, 1, 5, 1, None),
        ("Valdoria", 1, 150, 30, 500, 45, approx(500 / 15)),
    ]
