"""Exact arithmetic on monetary amounts: checkout costs, means and rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def service_fee(subtotal: Column, rate: Column) -> Column:
    """Compute the platform's service fee on `subtotal`, rounded half up to cents."""
    return F.round(subtotal * rate, 2).try_cast(MONEY)


def checkout_costs(
    price: Column, delivery_fee: Column, rate: Column
) -> tuple[Column, Column]:
    """Return the service fee and total for a single-product order.

    Both are null if the delivery fee is null or the price is null or zero.
    """
    service_charge = F.when(
        (price != 0) & delivery_fee.isNotNull(), service_fee(price, rate)
    )
    return service_charge, (price + delivery_fee + service_charge).try_cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, count: Column, digits: int) -> Column:
    """Return the exact quotient as a decimal with `digits` places, rounding half away from zero.

    Rounding uses integer division: doubles could round exact ties in either direction, and
    decimal division would round twice.
    """
    scaled = F.abs(numerator).cast("decimal(32,2)") * (2 * 10**digits)
    units = F.call_function("div", scaled + count, F.when(count > 0, count * 2))
    return F.when(numerator < 0, -units).otherwise(units) * F.lit(
        Decimal(1).scaleb(-digits)
    )


def mean_amount(amount: Column | str) -> Column:
    """Aggregate `amount` into an unrounded mean, using an exact sum for row-order independence."""
    return ratio(F.sum(amount), F.count(amount))


def percent_of(part: Column, base: Column) -> Column:
    """Return `part` as a percentage of `base`, or null if `base` is not positive."""
    return F.when(base > 0, ratio(part, base) * 100)


def mean_is_at_most(
    percent: int, total: Column, count: Column, base_total: Column, base_count: Column
) -> Column:
    """Check whether a mean is at most `percent` of the base mean, using cross-multiplication."""
    return total * base_count * 100 <= base_total * count * percent
