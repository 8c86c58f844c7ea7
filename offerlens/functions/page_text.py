"""Parse fees, delivery times, prices and badges from store page text.

Unparseable text returns null instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlens.functions.money import MONEY
from offerlens.functions.text import SPACE_CLASS, strip

# Regex patterns for numbers, menu prices and delivery times. The look-behinds and possessive
# quantifiers keep matching linear on long runs of digits or spaces.
NUMBER = r"([0-9,]+(?:\.[0-9]+)?)"
MENU_PRICE = rf"\${SPACE_CLASS}*+{NUMBER}"
ETA_RANGE = rf"(?<![0-9])[0-9]++{SPACE_CLASS}*+[-–]{SPACE_CLASS}*+[0-9]+"
ETA_SINGLE = rf"(?<![0-9])[0-9]++{SPACE_CLASS}*+min"

# Holds amounts below 10**15, which leaves headroom to add fees without overflow.
PAGE_AMOUNT_TYPE = "decimal(17,2)"
MINUTES_LIMIT = 10**9
ASSUMED_ETA_SPREAD = 10
MIN_BADGE_LENGTH = 3


def amount(number: Column) -> Column:
    """Parse a `NUMBER` match, rounded to cents. Return null if it has no digits or overflows."""
    return F.replace(number, F.lit(",")).try_cast(PAGE_AMOUNT_TYPE).cast(MONEY)


def parse_fee_by_rule(text: Column) -> dict[str, Column]:
    """Parse the delivery fee in `text` with every rule and return the fees by rule name.

    The rules differ on text with both a keyword and a number, such as 'gratis desde $99'.
    """
    number = F.regexp_extract(text, NUMBER, 1)
    lower_text = F.lower(text)
    has_gratis = lower_text.contains("gratis")
    parsed_fee = amount(number)
    zero_fee = F.lit(0).cast(MONEY)
    return {
        "number_first": F.when(number != "", parsed_fee).when(
            has_gratis | lower_text.contains("free"), zero_fee
        ),
        "free_first": F.when(has_gratis, zero_fee).otherwise(parsed_fee),
        "zero_prefix": F.when(has_gratis | text.contains("$0"), zero_fee).otherwise(
            parsed_fee
        ),
    }


def delivery_fee(text: Column, rule: Column) -> Column:
    """Parse the delivery fee in `text` with the named rule. Return null for an unknown rule."""
    return F.coalesce(
        *(F.when(rule == name, fee) for name, fee in parse_fee_by_rule(text).items())
    )


def extract_eta_minutes(text: Column) -> Column:
    """Extract the first ETA range as an array of minutes, falling back to the first single ETA."""
    eta_text = F.coalesce(
        *(F.regexp_substr(text, F.lit(pattern)) for pattern in (ETA_RANGE, ETA_SINGLE))
    )
    return F.regexp_extract_all(eta_text, F.lit("[0-9]+"), 0).try_cast("array<int>")


def eta_bounds(minutes: Column) -> tuple[Column, Column]:
    """Return the lower and upper ETA bounds for the output of `extract_eta_minutes`.

    A range is used as is. For a single value, the upper bound adds `ASSUMED_ETA_SPREAD` minutes.
    """
    low = F.get(minutes, 0)
    last = F.try_element_at(minutes, F.lit(-1))
    high = F.when(F.size(minutes) == 1, low + ASSUMED_ETA_SPREAD).otherwise(last)
    is_within_limit = (low < MINUTES_LIMIT) & (last < MINUTES_LIMIT)
    return F.when(is_within_limit, low), F.when(is_within_limit, high)


def distinct_badges(badges: Column) -> Column:
    """Trim and deduplicate badges, dropping those too short to be promotions.

    The result preserves page order and is never null.
    """
    stripped = F.transform(F.coalesce(badges, F.array()), strip)
    return F.array_distinct(
        F.filter(stripped, lambda badge: F.length(badge) >= MIN_BADGE_LENGTH)
    )


def find_card_position(cards: Column, name: Column) -> Column:
    """Return the 1-based position of the first card containing `name` (ignoring case), or null."""
    matches = F.transform(cards, lambda card: F.lower(card).contains(F.lower(name)))
    return F.nullif(F.array_position(matches, True), F.lit(0)).cast("int")
