"""Text helpers that handle all Unicode whitespace, unlike Spark's `trim`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, and the regex class for them.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_CLASS = r"\p{IsWhite_Space}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace from `text`."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_content(text: Column | str) -> Column:
    """Return whether `text` contains a non-whitespace character, or null for null input."""
    return F.regexp_like(text, F.lit(f"[^{SPACE_CLASS}]"))


def normalize_text(text: Column | str) -> Column:
    """Lowercase `text`, remove Spanish accents (composed or combining) and collapse whitespace."""
    unaccented = F.regexp_replace(
        F.translate(F.lower(text), "áéíóúüñ", "aeiouun"), r"\p{M}", ""
    )
    return F.regexp_replace(unaccented, f"{SPACE_CLASS}+", " ")


def first_non_null(texts: Column | str) -> Column:
    """Return the first non-null element of an array, even if it is an empty string."""
    return F.get(F.array_compact(texts), 0)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.array_compact(F.array(*names).cast("array<string>"))
