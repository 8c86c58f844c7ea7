"""Market configuration: the competing platforms and the scope of the analyses."""

from __future__ import annotations

import json
from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Market:
    """The platforms, product and locations that the analyses focus on."""

    own: str = "own"
    fast_rival: str = "rival_a"
    cheap_rival: str = "rival_b"
    focus_product: str = "torre_doble"
    focus_category: str = "fast_food"
    premium_city: str = "Valdoria"
    premium_zone_type: str = "high_income"
    contested_city: str = "Miraluna"
    growth_zone_type: str = "popular"
    urban_zone_types: tuple[str, ...] = ("high_income", "mid_high", "mid", "popular")
    suburban_zone_types: tuple[str, ...] = ("suburban", "popular_suburban")
    required_cities: tuple[str, ...] = ("Miraluna", "Norvalle", "Valdoria")
    lunch_hours: tuple[int, ...] = (12, 13)
    dinner_hours: tuple[int, ...] = (19, 20)
    # Time zone of the records' local timestamps. Also used for file and load timestamps.
    time_zone: str = "UTC"

    @classmethod
    def from_json(cls, text: str) -> Market:
        """Parse settings from a JSON object, using defaults for missing keys."""
        settings = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(text).items()
        }
        if unknown_keys := settings.keys() - {field.name for field in fields(cls)}:
            raise ValueError(
                f"Unknown market settings: {', '.join(sorted(unknown_keys))}"
            )
        return cls(**settings)

    @property
    def rivals(self) -> tuple[str, ...]:
        """The distinct rival platforms; the fast and cheap rival may be the same."""
        return tuple(dict.fromkeys((self.fast_rival, self.cheap_rival)))

    def is_own(self) -> Column:
        """Return whether a row belongs to our own platform."""
        return F.col("platform") == self.own

    def is_focus(self) -> Column:
        """Return whether a row is for the focus product."""
        return F.col("product_id") == self.focus_product

    def daypart(self, timestamp: Column | str) -> Column:
        """Classify `timestamp` as 'lunch', 'dinner' or 'off_peak' by its hour."""
        hour = F.hour(timestamp)
        return (
            F.when(hour.isin(*self.lunch_hours), "lunch")
            .when(hour.isin(*self.dinner_hours), "dinner")
            .otherwise("off_peak")
        )


DEFAULT_MARKET = Market()
