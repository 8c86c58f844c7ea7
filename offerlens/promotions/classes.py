"""Keyword-based classification of promotion texts."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.text import has_content
from offerlens.observations import filter_available

UNCLASSIFIED = "Otra promoción"


@dataclass(frozen=True)
class PromoClass:
    """A promotion class matching texts that contain any of `keywords` and, if set, `sign`."""

    name: str
    keywords: tuple[str, ...]
    sign: str | None = None

    def matches(self, lowercase_text: Column) -> Column:
        """Return whether the lowercase text matches this class."""
        has_keyword = reduce(
            operator.or_,
            (lowercase_text.contains(keyword) for keyword in self.keywords),
        )
        return (
            has_keyword & lowercase_text.contains(self.sign)
            if self.sign
            else has_keyword
        )


@dataclass(frozen=True)
class Taxonomy:
    """Promotion classes in precedence order, and the chart's axis limit relative to its longest bar."""

    classes: Sequence[PromoClass]
    axis_headroom: float

    def classify(self, text: Column | str) -> Column:
        """Return the name of the first class that matches `text`, or `UNCLASSIFIED`.

        Keywords match as substrings, so 'primer pedido' and 'promociones' count as memberships.
        Published figures depend on this behaviour; use `families` to find misclassified texts.
        """
        lowercase_text = F.lower(text)
        class_names = [
            F.when(promo_class.matches(lowercase_text), promo_class.name)
            for promo_class in self.classes
        ]
        return F.coalesce(*class_names, F.lit(UNCLASSIFIED))


# Promotion classes and keywords used by the report and the briefing.
REPORT_TAXONOMY = Taxonomy(
    (
        PromoClass("Envío gratis", ("envío gratis", "envio gratis", "shipping")),
        PromoClass("% de descuento", ("descuento", "off"), sign="%"),
        PromoClass(
            "Suscripción / membresía", ("prime", "one", "suscripci", "membresia")
        ),
        PromoClass("Cupón / código", ("cupón", "cupon", "código", "codigo")),
        PromoClass("Descuento fijo ($)", ("descuento",), sign="$"),
        PromoClass("Oferta 2x1 / regalo", ("2x1", "gratis")),
    ),
    axis_headroom=1.2,
)
BRIEFING_TAXONOMY = Taxonomy(
    (
        PromoClass("Envío gratis", ("envío gratis", "envio gratis")),
        PromoClass("% de descuento", ("descuento", "off"), sign="%"),
        PromoClass("Suscripción/membresía", ("prime", "one", "suscripci")),
        PromoClass("Cupón / código", ("cupón", "cupon", "código")),
        PromoClass("Descuento fijo ($)", ("descuento",), sign="$"),
    ),
    axis_headroom=1.25,
)


def explode_promotions(observations: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode available records into one row per non-blank promotion, leaving the text unchanged."""
    promo_text = F.explode("discounts_active").alias("promo_text")
    return (
        filter_available(observations)
        .select(*extra_cols, promo_text)
        .where(has_content("promo_text"))
    )


def build_promo_catalog(
    observations: DataFrame, taxonomy: Taxonomy = REPORT_TAXONOMY
) -> DataFrame:
    """Count each platform's distinct promotion texts, then classify each one once."""
    counts = (
        explode_promotions(observations, "platform")
        .groupBy("platform", "promo_text")
        .count()
    )
    return counts.select(
        "platform",
        "promo_text",
        taxonomy.classify("promo_text").alias("promo_class"),
        F.col("count").alias("n_promos"),
    )
