"""Cluster promotion texts that describe the same offer into families.

Each text is normalised to a template: its tokens without stop words, with amounts, percentages
and codes masked. Keywords determine its offer types, and texts with the same types form a family.
A combination of two types is a separate family, so it never merges the two individual families.

Texts with no offer type are clustered by token similarity, which reveals new types. Two templates
are linked if they are equal after removing at most one token from each, and each connected
component is a family. Linked templates share a signature, so grouping by signature finds every
link without pairwise comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.text import matching_condition_names, normalize_text
from offerlens.operators.components import connected_components
from offerlens.operators.series import SeriesAggregate, Series
from offerlens.operators.skew import skew_aware_join
from offerlens.promotions.classes import (
    REPORT_TAXONOMY,
    UNCLASSIFIED,
    Taxonomy,
    explode_promotions,
)
from offerlens.promotions.savings import MINIMUM_ORDER
from offerlens.session import checkpoint_reliably

MIN_SHARED_WORDS = 2

# Spanish and English stop words, which carry no information about an offer.
STOP_WORDS = (
    "a al con de del el en la las lo los para por que se su sus tu tus un una y "
    "and at for in of on the to with your"
).split()

# Patterns for values that vary between texts of the same offer, with their placeholder tokens.
MASKS = (
    (MINIMUM_ORDER, " _minimum "),
    (r"\$\s*+\d[\d.,]*+", " _amount "),
    (r"(?<![\d.,])\d[\d.,]*+\s*+%", " _percent "),
    (r"\b\d++x\d++\b", " _multibuy "),
    (r"\b[a-z]++\d[a-z\d]*+", " _code "),
)

# Keyword groups for each offer type. A template must contain a token from every group to match.
OFFER_TERMS = {
    "free delivery": (
        "envio envios entrega shipping delivery",
        "gratis gratuito free zero",
    ),
    "percent off": ("_percent", "descuento dto off menos"),
    "amount off": ("_amount", "descuento dto off menos"),
    "multibuy": ("_multibuy",),
    "coupon": ("cupon codigo coupon code",),
    "membership": ("membresia suscripcion prime pase club membership",),
    "first order": ("primer primera first", "pedido orden compra vez order"),
}


def template(text: Column | str) -> Column:
    """Normalise and mask `text`, then return its sorted, distinct tokens without stop words."""
    masked = normalize_text(text)
    for pattern, placeholder in MASKS:
        masked = F.regexp_replace(masked, pattern, placeholder)
    tokens = F.regexp_extract_all(masked, F.lit(r"[\p{L}_]+"), 0)
    return F.sort_array(F.array_except(tokens, F.lit(STOP_WORDS)))


def classify_offer(tokens: Column | str) -> Column:
    """Return the offer types that a template matches, joined by ' + ', or null if none match."""

    def matches_all_groups(groups: tuple[str, ...]) -> Column:
        keyword_groups = F.lit([group.split() for group in groups])
        return F.forall(
            keyword_groups, lambda keywords: F.arrays_overlap(tokens, keywords)
        )

    offer_types = matching_condition_names(
        {name: matches_all_groups(groups) for name, groups in OFFER_TERMS.items()}
    )
    return F.nullif(F.array_join(offer_types, " + "), F.lit(""))


def build_promo_families(
    observations: DataFrame, taxonomy: Taxonomy = REPORT_TAXONOMY
) -> DataFrame:
    """Return one row per promotion text, with its keyword class, offer types and family.

    A family is named after its most frequent text. `family_unclassified_pct` is the percentage of
    its occurrences that match no class. A high value in a large family suggests a missing class.
    """
    tokens = template("promo_text")
    texts = checkpoint_reliably(
        explode_promotions(observations)
        .groupBy("promo_text")
        .agg(F.count("*").alias("n_promos"))
        .withColumn(
            "words", F.when(F.size(tokens) > 0, tokens).otherwise(F.array("promo_text"))
        )
        .withColumn("offer", classify_offer("words"))
        .withColumn("node", F.coalesce("offer", F.md5(F.array_join("words", " "))))
        .withColumn("promo_class", taxonomy.classify("promo_text"))
    )
    templates = texts.where(F.isnull("offer")).select("node", "words").distinct()
    components = connected_components(_build_template_edges(templates))
    members = skew_aware_join(texts.drop("words"), components, ["node"], "left")
    members = members.withColumn("component", F.coalesce("component", "node"))

    n_promos = F.col("n_promos")
    n_unclassified = F.when(F.col("promo_class") == UNCLASSIFIED, n_promos).otherwise(0)
    families = members.groupBy("component").agg(
        F.min_by("promo_text", F.struct(-n_promos, "promo_text")).alias("family"),
        F.count("*").alias("family_texts"),
        F.sum(n_promos).alias("family_promos"),
        (F.sum(n_unclassified) * 100 / F.sum(n_promos)).alias(
            "family_unclassified_pct"
        ),
    )
    return skew_aware_join(
        members, checkpoint_reliably(families), ["component"]
    ).select(
        "promo_text",
        "promo_class",
        "offer",
        "n_promos",
        *families.drop("component").columns,
    )


def _build_template_edges(templates: DataFrame) -> DataFrame:
    """Build edges from each template to the minimum node ID for each of its signatures."""
    # A token set's signature is the XOR of its token hashes, so removing a token takes one XOR.
    token_hashes = F.transform("words", lambda token: F.xxhash64(token))
    full_signature = F.aggregate(
        token_hashes, F.lit(0).cast("long"), lambda acc, h: acc.bitwiseXOR(h)
    )
    removable_hashes = F.when(
        F.size("words") > MIN_SHARED_WORDS, token_hashes
    ).otherwise(F.array())
    signatures = (
        templates.withColumn("whole", full_signature)
        .withColumn(
            "omitted",
            F.explode(F.array_append(removable_hashes, F.lit(0).cast("long"))),
        )
        .select("node", F.col("whole").bitwiseXOR(F.col("omitted")).alias("signature"))
    )
    buckets = Series.of(signatures, ["signature"], ["node"])
    return buckets.with_columns(peer=SeriesAggregate(F.min, F.col("node"))).rows()
