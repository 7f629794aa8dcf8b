"""Numeric text rules.

Raw messages carry numbers as text ("512", " 7 ", "1.5000", "-5"). These rules
accept exactly the shapes listed in their docstrings and give NULL for any
other text, whatever ``spark.sql.ansi.enabled`` says, because they validate
with a regular expression before a ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.schemas import COUNT_SUFFIXES

# Optional sign and digits, then optionally a point and digits; group 1 is the
# signed integer part.
INTEGER_TEXT = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"

# A decimal number with optional exponent, surrounded by optional whitespace.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def integer_part(text: Column) -> Column:
    """32-bit integer from text: spaces trimmed, fraction truncated.

    ``' 7 '`` gives 7, ``'1.5000'`` gives 1, ``'-0.5'`` gives 0; anything that is
    not sign-digits[.digits], and values beyond 32 bits, give NULL.
    """
    whole = F.regexp_extract(F.trim(text), INTEGER_TEXT, 1)
    return whole.try_cast("int")


def expand_count_suffix(text: Column) -> Column:
    """Replace every 'k' with three zeros and every 'M' with six, as text.

    The replacement is textual and case-sensitive: '37k' becomes '37000',
    '1.5k' becomes '1.5000' and '2K' stays as it is.
    """
    out = text
    for suffix, digits in COUNT_SUFFIXES:
        out = F.replace(out, F.lit(suffix), F.lit(digits))
    return out


# Follower-count text with an optional k or M suffix, for the multiplying reading.
SCALED_COUNT_TEXT = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)([kM]?)\s*\z"


def follower_count(text: Column, scale: bool = False) -> Column:
    """Displayed follower count ('512', '37k', '8M') as a 32-bit integer.

    By default the suffixes are expanded as text, as the published reports
    do: '1.5k' reads as '1.5000' and gives 1. With ``scale=True`` the number is
    multiplied instead, so '1.5k' gives 1500 (fractions of a follower are
    truncated); values beyond 32 bits give NULL either way.
    """
    if not scale:
        return integer_part(expand_count_suffix(text))
    number = F.regexp_extract(text, SCALED_COUNT_TEXT, 1).try_cast("decimal(20,6)")
    suffix = F.regexp_extract(text, SCALED_COUNT_TEXT, 3)
    factor = F.when(suffix == "k", F.lit(1000)).when(suffix == "M", F.lit(1_000_000)).otherwise(F.lit(1))
    return (number * factor).try_cast("int")


def decimal_number(text: Column) -> Column:
    """Double from decimal or scientific text; NULL for any other text."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
