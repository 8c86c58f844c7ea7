"""Our platform's conversion rate by delivery fee gap to its rivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.calendar import day_of
from offerlens.functions.money import mean_amount
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import filter_available, deduplicate_records

MIN_EXTRA_ORDERS = 1e-6

_ADDRESS_DAY_KEY = ["address_id", "funnel_date"]


def traffic_with_fee_gap(
    observations: DataFrame, funnel_days: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return valid funnel counts and the mean fee gap (ours minus rivals') per address and day.

    The gap is stored as the exact fraction `gap_numerator / gap_denominator` so that rounding
    cannot move a boundary value into the wrong band.
    """
    fee = F.col("delivery_fee")
    is_own = market.is_own()
    fees = deduplicate_records(
        filter_available(observations).where(fee.isNotNull()),
        fee,
        day_of("observed_at").alias("funnel_date"),
    )
    own_total = F.sum(F.when(is_own, fee))
    n_own = F.count_if(is_own).cast("decimal(18,0)")
    rival_total = F.sum(F.when(~is_own, fee))
    n_rival = F.count_if(~is_own).cast("decimal(18,0)")
    gaps = fees.groupBy(*_ADDRESS_DAY_KEY).agg(
        (own_total * n_rival - rival_total * n_own).alias("gap_numerator"),
        (n_own * n_rival).alias("gap_denominator"),
    )
    return _aggregate_valid_traffic(funnel_days).join(
        gaps.dropna(subset="gap_numerator"), _ADDRESS_DAY_KEY
    )


def conversion_by_fee_gap(
    observations: DataFrame,
    funnel_days: DataFrame,
    market: Market = DEFAULT_MARKET,
    band_width: int = 10,
) -> DataFrame:
    """Return sessions, orders and conversion rate per fee gap band of `band_width` pesos."""
    numerator = F.col("gap_numerator")
    denominator = F.col("gap_denominator")
    floored_numerator = numerator - F.pmod(numerator, denominator * band_width)
    return (
        traffic_with_fee_gap(observations, funnel_days, market)
        .groupBy(
            F.call_function("div", floored_numerator, denominator).alias("band_start")
        )
        .agg(
            F.count("*").alias("n_address_days"),
            F.sum("n_sessions").alias("n_sessions"),
            F.sum("n_orders").alias("n_orders"),
        )
        .withColumn("conversion_pct", F.col("n_orders") * 100 / F.col("n_sessions"))
    )


def free_delivery_payoff(
    observations: DataFrame,
    funnel_days: DataFrame,
    addresses: DataFrame,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Estimate orders and cost per extra order by city if paid-delivery days had been free.

    Each address's conversion rate on free-delivery days is applied to its paid-day sessions, so
    only addresses with both kinds of day are included. The cost is null unless orders would rise.
    """
    fee = F.col("delivery_fee")
    sessions = F.col("n_sessions")
    orders = F.col("n_orders")
    own_offers = filter_available(observations).where(market.is_own() & (fee >= 0))
    daily_fees = (
        deduplicate_records(own_offers, fee, day_of("observed_at").alias("funnel_date"))
        .groupBy(*_ADDRESS_DAY_KEY)
        .agg(mean_amount(fee).alias("delivery_fee"))
    )

    def sum_paid(value: Column) -> Column:
        return F.sum(F.when(fee > 0, value))

    def sum_free(value: Column) -> Column:
        return F.sum(F.when(fee == 0, value))

    # Sum per-address uplift rather than totals so that a small uplift is not lost to rounding.
    uplift = sum_paid(sessions).cast("double") * sum_free(orders) / sum_free(
        sessions
    ) - sum_paid(orders)
    metrics = {
        "paid_sessions": sessions,
        "paid_orders": orders,
        "fees_forgone": orders * fee,
    }
    per_address = (
        _aggregate_valid_traffic(funnel_days)
        .join(daily_fees, _ADDRESS_DAY_KEY)
        .groupBy("address_id")
        .agg(
            *(sum_paid(value).alias(name) for name, value in metrics.items()),
            uplift.alias("gain"),
        )
        .dropna(subset="gain")
    )
    extra_orders = F.sum("gain")
    cost = F.sum("fees_forgone") / F.when(extra_orders > MIN_EXTRA_ORDERS, extra_orders)
    return (
        per_address.join(addresses.select("address_id", "city").dropna(), "address_id")
        .groupBy("city")
        .agg(
            F.count("*").alias("n_addresses"),
            *(F.sum(name).alias(name) for name in metrics),
            (F.sum("paid_orders") + extra_orders).alias("expected_orders"),
            cost.alias("cost_per_extra_order"),
        )
    )


def _aggregate_valid_traffic(funnel_days: DataFrame) -> DataFrame:
    sessions = F.col("n_sessions")
    orders = F.col("n_orders")
    return (
        funnel_days.where((sessions > 0) & orders.between(0, sessions))
        .groupBy(*_ADDRESS_DAY_KEY)
        .agg(F.sum(sessions).alias("n_sessions"), F.sum(orders).alias("n_orders"))
    )
