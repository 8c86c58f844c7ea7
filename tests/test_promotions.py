"""Tests for promotion classes, mix, campaigns and families. The promotion texts are synthetic."""

import itertools
import random

from pyspark.sql import functions as F

from offerlens.promotions import families, mix, patterns, savings
from offerlens.promotions.classes import (
    BRIEFING_TAXONOMY,
    REPORT_TAXONOMY,
    UNCLASSIFIED,
)
from offerlens.promotions.queries import discover_promo_families
from tests.support import at, brute_force_components, table, values


def make_promo_observations(spark, *promo_lists):
    return table(
        spark, "observations", *({"discounts_active": texts} for texts in promo_lists)
    )


def test_report_and_briefing_taxonomies_classify_promo_texts(spark):
    membership = ("Suscripción / membresía", "Suscripción/membresía")
    expected = {
        "ENVÍO GRATIS y 15% de descuento": ("Envío gratis", "Envío gratis"),
        "Free shipping": ("Envío gratis", UNCLASSIFIED),
        "Coffee 100% local": ("% de descuento", "% de descuento"),
        "$30 de descuento en el primer pedido": membership,
        "Promociones": membership,
        "Membresia nueva": (membership[0], UNCLASSIFIED),
        "Membresía nueva": (UNCLASSIFIED, UNCLASSIFIED),
        "Cupón HOLA: $10 de descuento": ("Cupón / código", "Cupón / código"),
        "Usa tu codigo": ("Cupón / código", UNCLASSIFIED),
        "Descuento de $25": ("Descuento fijo ($)", "Descuento fijo ($)"),
        "Jueves de 2X1": ("Oferta 2x1 / regalo", UNCLASSIFIED),
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    result = df.select(
        "*", REPORT_TAXONOMY.classify("text"), BRIEFING_TAXONOMY.classify("text")
    )
    assert {row[0]: row[1:] for row in result.collect()} == expected


def test_promo_mix_counts_sessions_without_promotions_and_can_exceed_100_percent(spark):
    df = make_promo_observations(
        spark, ["2x1"] * 6 + ["Nuevo"], [], None, [" \xa0", None]
    )
    assert values(mix.promo_mix(df)) == [
        ("own", "Oferta 2x1 / regalo", 6, 150, 2, 180),
        ("own", UNCLASSIFIED, 1, 25, 1, 180),
    ]


def test_eight_day_gap_ends_campaign(spark):
    day_address_pairs = [(0, "a1"), (7, "a2"), (14, "a1"), (14, "a3"), (22, "a1")]
    rows = [
        {
            "observed_at": at(day),
            "address_id": address_id,
            "discounts_active": ["2x1", " 2x1"],
        }
        for day, address_id in day_address_pairs
    ]
    result = patterns.detect_campaigns(table(spark, "observations", *rows))
    assert [row[3:] for row in values(result)] == [
        (at(0).date(), at(14).date(), 3, 4, 3),
        (at(22).date(), at(22).date(), 1, 1, 1),
    ]


def test_frequent_bundles_ignore_long_list_of_rare_codes(spark):
    pair = ["Envío gratis", "2x1"]
    rows = [{"discounts_active": pair}] * 250
    rows.append({"discounts_active": pair + [f"code {i}" for i in range(300)]})
    bundles = patterns.find_frequent_bundles(table(spark, "observations", *rows))
    assert values(bundles) == [("own", sorted(pair), 251, 1, 1)]


def test_families_group_text_variants_and_report_unclassified_share(spark):
    groups = [
        ["Semana de cenas: gana 10 puntos", "SEMANA DE PANADERÍA: gana 25 puntos"],
        ["Usa el código BALMO07 y ahorra", "Ahorra: usa codigo ZETA99"],
        ["15% de descuento en caldos", "Botanas con descuento del 40 %"],
        ["Descuento de $15 al pedir caldos"],
        ["🔥🔥"],
        ["!!!"],
    ]
    result = families.build_promo_families(
        make_promo_observations(spark, *groups, *(group[:1] for group in groups))
    )
    assert dict(values(result, "promo_text", "family")) == {
        t: g[0] for g in groups for t in g
    }
    weekly_promo_df = result.where(result.promo_text == groups[0][1])
    metric_cols = ["family_texts", "family_promos", "family_unclassified_pct"]
    assert values(weekly_promo_df, *metric_cols) == [(2, 3, 100)]


def test_offer_variants_share_family_and_combined_offer_does_not_merge_families(spark):
    offers = {
        "free delivery": [
            "Envío gratis al pasar de $149",
            "ENVÍO GRATIS de madrugada",
            "Hoy tu envio gratis llega solo",
            "Envi\u0301o gratis en tu colonia",
            "Zero shipping all afternoon",
        ],
        "percent off": [
            "10% de descuento en postres",
            "botanas: 25% OFF por tiempo limitado",
            "5% de descuento en pedidos de $200",
        ],
        "free delivery + percent off": ["Envío gratis y 10% de descuento en postres"],
        "coupon": ["Cupón AB12 para tu próxima orden", "Escribe tu codigo al pagar"],
        None: ["Coffee break: 100% grano local"],
    }
    result = families.build_promo_families(
        make_promo_observations(spark, *offers.values())
    )
    expected = [
        (text, offer, min(texts)) for offer, texts in offers.items() for text in texts
    ]
    assert values(result, "promo_text", "offer", "family") == sorted(expected)


def test_families_match_brute_force(spark):
    rng = random.Random(0)
    words = ["x" + a + b for a in "bcdfg" for b in "aeiouh"]
    texts = {" ".join(sorted(rng.sample(words, rng.randint(1, 5)))) for _ in range(150)}

    def is_similar(a, b):
        a, b = set(a.split()), set(b.split())
        return len(a & b) >= 2 and len(a - b) <= 1 and len(b - a) <= 1

    edges = [pair for pair in itertools.combinations(texts, 2) if is_similar(*pair)]
    result = families.build_promo_families(make_promo_observations(spark, list(texts)))
    assert edges
    assert dict(values(result, "promo_text", "family")) == brute_force_components(
        texts, edges
    )


def test_families_reduce_cardinality_of_collected_texts(spark, data_root):
    rows = discover_promo_families(spark, str(data_root / "sf0.01")).collect()
    assert len({row.family for row in rows}) < len(rows) / 5
    assert any(
        row.family_texts > 1 and row.family_unclassified_pct == 100 for row in rows
    )


def test_computes_discount_for_price_100_and_fee_30(spark):
    expected = {
        "20% de descuento en postres": 20,
        "cenas: 12.5 % off": 12.5,
        "envío gratis y 10% de descuento": 40,
        "envío gratis al pasar de $100": 30,
        "envío gratis al pasar de $149": 0,
        "ENVI\u0301O gratis en tu colonia": 30,
        "15\xa0%\xa0de\ndescuento": 15,
        "descuento de $25 al pedir cenas": 25,
        "$1,000 de descuento": 100,
        "coffee break: 100% grano local": 0,
        "250% off": 0,
        None: 0,
    }
    df = spark.createDataFrame([(text,) for text in expected], "words string")
    discount = savings.compute_discount(
        savings.parse_promo_terms("words"), F.lit(100), F.lit(30)
    )
    assert dict(df.select("words", discount).collect()) == expected


def test_savings_use_only_best_promotion_per_offer(spark):
    offer = {"price_product": 100, "delivery_fee": 30, "final_price_total": 138}
    promoted = offer | {
        "run_id": 9,
        "discounts_active": ["20% OFF", "Envío gratis", None],
    }
    result = savings.compute_promo_savings(
        table(spark, "observations", offer, promoted, promoted)
    )
    assert values(result) == [("own", at(0).date(), 2, 1, 138, 15, 123)]
