"""Shared definitions of the measures used to compare platforms.

A measure is a sum divided by a count, both stored in tally columns. These are additive, so the
same definition works on raw and pre-aggregated observations. A job that writes several tables
can pre-aggregate its input in a single scan and derive every table from the tally columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.money import ratio, rounded_ratio

_RECORD_COUNT_COLUMN = "tally_records"


def _sum(tally_col: str, condition: Column | None) -> Column:
    return F.sum(
        tally_col if condition is None else F.when(condition, F.col(tally_col))
    )


@dataclass(frozen=True)
class Measure:
    """The mean of `expression / divisor`, ignoring nulls."""

    name: str
    expression: str
    divisor: int = 1

    @property
    def tallies(self) -> dict[str, str]:
        """Per-record SQL expressions for the measure's sum and count, keyed by column name."""
        return {
            f"tally_{self.name}_sum": self.expression,
            f"tally_{self.name}_count": f"if(({self.expression}) is null, 0, {self.divisor})",
        }

    def of_record(self) -> Column:
        """Return the measure's value for a single observation, as a double."""
        return F.expr(self.expression).cast("double") / self.divisor

    def parts(self, condition: Column | None = None) -> tuple[Column, Column]:
        """Aggregate tally columns into the numerator and denominator of the mean."""
        sum_col, count_col = self.tallies
        return _sum(sum_col, condition), _sum(count_col, condition)

    def mean(self, condition: Column | None = None) -> Column:
        """Aggregate tally columns into the unrounded mean, as a double."""
        return ratio(*self.parts(condition))

    def exact(self, digits: int, condition: Column | None = None) -> Column:
        """Aggregate tally columns into a decimal mean with `digits` places, for calculations."""
        return rounded_ratio(*self.parts(condition), digits)

    def rounded(self, digits: int, condition: Column | None = None) -> Column:
        """Aggregate tally columns into a mean with `digits` places, as a double for reporting."""
        return self.exact(digits, condition).cast("double")


PRICE = Measure("price", "price_product")
DELIVERY_FEE = Measure("fee", "delivery_fee")
SERVICE_FEE = Measure("service", "service_fee")
TOTAL = Measure("total", "final_price_total")
ETA = Measure(
    "eta", "bigint(estimated_delivery_min) + estimated_delivery_max", divisor=2
)
PROMOS_PER_SESSION = Measure("promos", "array_size(discounts_active)")
AVAILABILITY_PCT = Measure("availability", "100 * int(restaurant_available)")
# A null fee counts as not free, so it stays in the denominator.
FREE_PCT = Measure("free", "if(delivery_fee = 0, 100, 0)")

_MEASURES = (
    PRICE,
    DELIVERY_FEE,
    SERVICE_FEE,
    TOTAL,
    ETA,
    PROMOS_PER_SESSION,
    AVAILABILITY_PCT,
    FREE_PCT,
)
_TALLIES = {_RECORD_COUNT_COLUMN: "1"} | {
    name: expression
    for measure in _MEASURES
    for name, expression in measure.tallies.items()
}


def record_count(condition: Column | None = None) -> Column:
    """Aggregate tally columns into an observation count, returning 0 instead of null."""
    return F.coalesce(_sum(_RECORD_COUNT_COLUMN, condition), F.lit(0))


def with_tallies(observations: DataFrame) -> DataFrame:
    """Add the tally columns if they are missing. Spark prunes any that are unused."""
    if _RECORD_COUNT_COLUMN in observations.columns:
        return observations
    return observations.selectExpr(
        "*", *(f"{sql} as {name}" for name, sql in _TALLIES.items())
    )


def aggregate_tallies(observations: DataFrame, *keys: Column | str) -> DataFrame:
    """Group observations by `keys` and sum the tally columns."""
    sums = [F.expr(f"sum({name}) as {name}") for name in _TALLIES]
    return with_tallies(observations).groupBy(*keys).agg(*sums)
