"""A small edge-case dataset that only just satisfies the tables' data contracts.

All data is synthetic. It deliberately includes malformed text, skew (a third of the observations
share one address), tied timestamps and amounts, duplicate keys and orphaned foreign keys.
"""

import json
import random
from datetime import timedelta

from tests.support import at, write_folder

PLATFORMS = ["own", "rival_a", "rival_b", "pilot"]
CITIES = [
    "Valdoria",
    "Valdoria",
    "Miraluna",
    "Norvalle",
    "valdoria",
    " Ébano",
    "",
    "𝔸",
    "ｚ",
    None,
]
ZONE_TYPES = ["popular", "popular", "high_income", "suburban", "mid", "Rural", None]
PRODUCT_IDS = ["torre_doble", "papas", "cafe", "agua", "desconocido"]
PROMOS = [
    "Envío gratis",
    " Envío gratis\xa0",
    "ENVIO GRATIS hoy",
    "Free shipping",
    "20% OFF",
    "$30 de descuento",
    "Primer pedido",
    "Membresia nueva",
    "Usa tu codigo",
    '2x1 en "todo", hoy\r\nsolo \\ aquí 🔥',
    "ok",
    "\t\n",
    "",
    None,
]
FEE_TEXTS = [
    "$29.50",
    "GRATIS",
    "Free",
    "Gratis, $99",
    "gratis desde $99",
    "$0.90",
    "$ 1,250.005",
]
FEE_TEXTS += [",.5", "9" * 15, "1" + "0" * 15, "", None, None]
ETA_TEXTS = [
    "20-30 min",
    "40 – 30",
    "25\xa0min",
    "25 a 35 min",
    "25 MIN",
    "20—30 min",
    "007min",
]
ETA_TEXTS += ["5-9999999999", "999999999 min", "1000000000 min", "", None, None]
MENU_LINES = [
    "TORRE DOBLE $107.50",
    "Torre Doble agotada",
    "Combo torre doble $\xa01,139 $5",
]
MENU_LINES += [
    "Torre Doble $,",
    "Papas (+) $0",
    "papas (+) 35",
    "Café $38.555",
    "Agua $9",
    None,
]

PRODUCTS = [
    {
        "search_terms": ["doble", None, "Torre"],
        "category": "fast_food",
        "reference_price_mxn": 98,
    },
    {"product_id": "papas", "product_name": "Papas (+)", "reference_price_mxn": 49},
    {
        "product_id": "cafe",
        "restaurant": "Café Ñ",
        "search_terms": ["CAFÉ"],
        "category": "retail",
    },
    {
        "product_id": "agua",
        "restaurant": "Café Ñ",
        "search_terms": [],
        "reference_price_mxn": 0,
    },
]
LABELS = {
    "platforms": [
        {},
        {"platform": "rival_a", "platform_label": "Ágil", "fee_rule": "number_first"},
        {"platform": "rival_b", "platform_label": "Barato", "fee_rule": "zero_prefix"},
        {"platform": "unseen", "platform_label": "Barato", "fee_rule": "other"},
    ],
    "zone_types": [{"zone_type": z, "zone_label": z.title()} for z in ZONE_TYPES[1:5]],
    "listed_cities": [{"city": "Norvalle"}, {"city": "Nowhere"}, {"city": "Valdoria"}],
}


def write_edge_case_folder(folder, seed=0):
    """Write the edge-case dataset to `folder` and return its path."""
    rng = random.Random(seed)
    addresses = [_make_address(rng, index) for index in range(1, 61)]
    observations = _make_observations(rng, addresses)
    visits = [_make_visit(rng, visit_id) for visit_id in range(1, 121)]
    lines = [
        {"capture_id": capture_id, "pos": pos, "line_text": rng.choice(MENU_LINES)}
        for capture_id in range(1, 260)
        for pos in range(300 if capture_id == 1 else rng.randrange(6))
    ]
    return write_folder(
        folder,
        **LABELS,
        products=PRODUCTS,
        addresses=addresses,
        runs=[_make_run(rng) for _ in range(150)],
        observations=_shuffle_with_duplicates(rng, observations),
        snapshot_files=[
            _make_snapshot(rng, index, observations) for index in range(90)
        ],
        visits=_shuffle_with_duplicates(rng, visits),
        captures=[_make_capture(rng) for _ in range(250)],
        menu_lines=_shuffle_with_duplicates(rng, lines),
        funnel_days=_make_funnel_days(rng),
    )


def _random_list(rng, choices, max_size):
    return rng.choices(choices, k=rng.randint(0, max_size))


def _random_list_or_null(rng, choices, max_size):
    return None if rng.random() < 0.1 else _random_list(rng, choices, max_size)


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 60
    return rng.sample(rows, len(rows))


def _make_address(rng, index):
    return {
        "address_id": f"a{index}",
        "list_id": rng.choice([1, 1, 1, 1, 2, -3]),
        "pos": rng.randrange(-5, 200),
        "city": rng.choice(CITIES),
        "zone": rng.choice(["Centro", "centro", "Norte", "Sur", "Este", "", None]),
        "zone_type": rng.choice(ZONE_TYPES),
        "full_address": rng.choice([' Calle "1", \\ 2\n3 ', "", "#5\r6", None]),
        "lat": rng.choice([rng.uniform(0, 0.004)] * 6 + [0.0, 91.0, None]),
        "lng": rng.choice([rng.uniform(0, 0.004)] * 6 + [0.0, None]),
        "cp": "01040",
    }


def _make_run(rng):
    return {
        "list_id": rng.choice([1, 1, 1, 2, -3, 99]),
        "platform_keys": _random_list(rng, [*PLATFORMS, None], 4),
        "product_ids": _random_list(rng, [*PRODUCT_IDS, None], 6),
        "address_limit": rng.choice([None, 0, -1, 1, 1, 1, 3, 500]),
        "normalised": rng.random() < 0.6,
    }


def _make_observations(rng, addresses):
    rows = []
    for run_id in range(1, 161):
        started_at = at(days=rng.randrange(56), hours=rng.choice([0, 2, 8, 12, 19, 23]))
        for address in [
            addresses[0],
            *rng.sample([*addresses[1:20], {"address_id": "gone"}], 2),
        ]:
            for platform in rng.sample(PLATFORMS, rng.randint(2, 4)):
                for product_id in PRODUCT_IDS[: rng.randint(1, 5)]:
                    key = {
                        "run_id": run_id,
                        "platform": platform,
                        "product_id": product_id,
                    }
                    rows.append(address | key | _make_offer(rng, started_at))
    return rows


def _make_offer(rng, started_at):
    observed_at = started_at + timedelta(minutes=rng.choice([0, 0, 0, 30, 120, 121]))
    return {
        "observed_at": observed_at,
        "loaded_at": observed_at
        + timedelta(hours=rng.choice([0, 1, 1, 1, 24, 25, 900])),
        "scrape_status": rng.choice(["success"] * 6 + ["error", "mock"]),
        "product_name": rng.choice(
            ["Torre Doble", "Torre Doble", "torre doble ", None]
        ),
        "product_category": rng.choice(["fast_food", "fast_food", "retail", None]),
        "restaurant": rng.choice(["Brasa"] * 6 + ["Café Ñ", None]),
        "price_product": rng.choice(
            [100] * 6 + [98, 70, 180, 107.55, 69.99, 0, -5, 9e9, None]
        ),
        "delivery_fee": rng.choice([0, 0, 8, 10, 10, 20, 25, 80, 80.01, -1, None]),
        "service_fee": rng.choice([8, 8, 8.01, None]),
        "final_price_total": rng.choice([108, 118, 118, 128, 99.99, 0, None]),
        "estimated_delivery_min": rng.choice([10, 20, 25, 70, 71, 2**31 - 1, None]),
        "estimated_delivery_max": rng.choice([20, 30, 45, 2**31 - 1, None]),
        "discounts_active": _random_list_or_null(rng, PROMOS, 6),
        "restaurant_available": rng.choice([True] * 5 + [False, False, None]),
    }


def _make_snapshot(rng, index, observations):
    records = []
    for row in _random_list(rng, observations, 8):
        timestamp = row["observed_at"] + timedelta(microseconds=rng.choice([0, 1]))
        record = row | {
            "timestamp": rng.choice([timestamp.isoformat()] * 6 + ["sin fecha"])
        }
        record |= rng.choice(
            [{}, {}, {"delivery_fee": "n/a"}, {"price_product": 1.005}]
        )
        del record[
            rng.choice(
                ["platform", "address_id", "loaded_at", "loaded_at", "service_fee"]
            )
        ]
        records.append(record)
    text = json.dumps(records, default=str, indent=rng.choice([None, 2]))
    prefix = rng.choice(["own"] * 6 + ["combined", "Combined"])
    return {
        "folder": rng.choice(["busy"] * 12 + list("abcdefghijkl")),
        "file_name": f"{prefix}_{index}{rng.choice(['.json'] * 6 + ['.JSON', '.json.tmp'])}",
        "body": rng.choice(
            [text] * 14 + [text[:-1], text * 2, "{}", "[1]", "[null]", "", None]
        ),
    }


def _make_visit(rng, visit_id):
    return {
        "visit_id": visit_id,
        "run_id": rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 999]),
        "platform": rng.choice(PLATFORMS),
        "address_id": rng.choice(["a1"] * 30 + [f"a{n}" for n in range(2, 64)]),
        "visited_at": at(days=6, minutes=rng.randrange(-30, 200, 5)),
        "site_loaded": rng.random() < 0.8,
        "failure": rng.choice([None] * 6 + ["Timeout", ""]),
    }


def _make_capture(rng):
    return {
        "visit_id": rng.choice([1, rng.randint(1, 125), rng.randint(1, 125)]),
        "restaurant": rng.choice(["Brasa", "Brasa", "Café Ñ", "brasa"]),
        "captured_at": at(days=rng.randint(5, 6), hours=2, minutes=30),
        "card_texts": _random_list_or_null(
            rng, ["LA BRASA ★", "CAFÉ Ñ", "Cafe N", "Otro", None], 5
        ),
        "fee_texts": _random_list_or_null(rng, FEE_TEXTS, 3),
        "eta_texts": _random_list_or_null(rng, ETA_TEXTS, 3),
        "promo_texts": _random_list_or_null(rng, PROMOS, 12),
        "screenshot_path": rng.choice(["shot.png", None]),
    }


def _make_funnel_days(rng):
    return [
        {
            "address_id": f"a{index}",
            "funnel_date": at(days=day).date(),
            "channel": channel,
            "n_sessions": rng.choice([0, 5, 20, 40, None]),
            "n_orders": rng.choice([-1, 0, 2, 5, 8, None]),
        }
        for index in range(1, 21)
        for day in range(56)
        for channel in ("app", "web")
    ]
