"""Estimate promotion savings, which neither listed totals nor promotion counts capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.calendar import week_start_of
from offerlens.functions.money import MONEY, mean_amount
from offerlens.functions.page_text import MENU_PRICE, amount
from offerlens.functions.text import normalize_text
from offerlens.observations import RECORD_KEY, filter_available
from offerlens.operators.skew import skew_aware_join
from offerlens.session import checkpoint_reliably

# Regex patterns for promotion terms, applied to the output of `normalize_text`.
PERCENT_OFF = r"(?<![0-9.])([0-9]{1,2}(?:\.[0-9]+)?|100) ?% ?(?:off|de descuento)"
AMOUNT_OFF = (rf"descuento de {MENU_PRICE}", rf"{MENU_PRICE} de descuento")
FREE_DELIVERY = r"envio gratis|(?:free|zero) shipping"
MINIMUM_ORDER = rf"(?:desde|pasar de|pedidos de) {MENU_PRICE}"


def parse_promo_terms(text: Column | str) -> Column:
    """Parse `text` into a struct of `percent` off, `pesos` off, `free_delivery` and order `minimum`."""
    normalized_text = normalize_text(text)

    def extract_amount(pattern: str) -> Column:
        return amount(F.regexp_extract(normalized_text, pattern, 1))

    return F.struct(
        extract_amount(PERCENT_OFF).cast("decimal(5,2)").alias("percent"),
        F.coalesce(*map(extract_amount, AMOUNT_OFF)).alias("pesos"),
        normalized_text.rlike(FREE_DELIVERY).alias("free_delivery"),
        extract_amount(MINIMUM_ORDER).alias("minimum"),
    )


def compute_discount(terms: Column, price: Column, delivery_fee: Column) -> Column:
    """Compute the discount that `terms` give on a single-product order, or 0 if none applies."""
    percent_discount = F.round(price * terms["percent"] / 100, 2)
    price_discount = F.least(
        F.coalesce(percent_discount, terms["pesos"], F.lit(0)), price
    )
    delivery_discount = F.when(terms["free_delivery"], delivery_fee).otherwise(0)
    return (
        F.when(price < terms["minimum"], 0)
        .otherwise(price_discount + delivery_discount)
        .try_cast(MONEY)
    )


def compute_promo_savings(observations: DataFrame) -> DataFrame:
    """Compute the mean total before and after each offer's best promotion, per platform and week.

    Promotions do not stack. Product and time-of-day restrictions are not parsed, so the saving
    is an upper bound.
    """
    price = F.col("price_product")
    fee = F.col("delivery_fee")
    total = F.col("final_price_total")
    best_saving = F.col("best_saving")
    exploded_promos = (
        filter_available(observations)
        .where((price > 0) & (fee >= 0) & total.isNotNull())
        .withColumn("text", F.explode_outer("discounts_active"))
    )
    # Parse each distinct text once instead of once per record.
    parsed_terms = checkpoint_reliably(
        exploded_promos.select("text")
        .distinct()
        .withColumn("terms", parse_promo_terms("text"))
    )
    return (
        skew_aware_join(exploded_promos, parsed_terms, ["text"], "left")
        .groupBy(*RECORD_KEY, week_start_of("observed_at").alias("week_start"), total)
        .agg(F.max(compute_discount(F.col("terms"), price, fee)).alias("best_saving"))
        .groupBy("platform", "week_start")
        .agg(
            F.count("*").alias("n_offers"),
            F.count_if(best_saving > 0).alias("n_with_saving"),
            mean_amount(total).alias("avg_total"),
            mean_amount(best_saving).alias("avg_saving"),
            mean_amount(total - best_saving).alias("avg_net_total"),
        )
    )
