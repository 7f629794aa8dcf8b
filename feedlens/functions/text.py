"""Text rules: placeholders, markers, names and age bands."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedlens.schemas import AGE_BANDS, OPEN_BAND, PLACEHOLDERS


def remove_text(text: Column, fragment: str) -> Column:
    """Delete every occurrence of ``fragment`` (literal, not a pattern)."""
    return F.replace(text, F.lit(fragment), F.lit(""))


def null_if_placeholder(text: Column, values: Iterable[str] = PLACEHOLDERS) -> Column:
    """NULL when the whole value equals one of ``values``; exact, untrimmed, case-sensitive.

    Near misses ('untitled', 'Untitled ', '') stay as they are.
    """
    return F.when(~text.isin(list(values)), text)


def nullify_placeholders(
    df: DataFrame, values: Iterable[str] = PLACEHOLDERS, subset: Iterable[str] | None = None
) -> DataFrame:
    """Apply :func:`null_if_placeholder` to every string column (or to ``subset``) of ``df``."""
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    chosen = set(subset) if subset is not None else strings
    return df.select(
        *[
            null_if_placeholder(F.col(f"`{c}`"), values).alias(c) if c in chosen and c in strings else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def join_name(first: Column, last: Column) -> Column:
    """'first last' with one space; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def age_band(age: Column, bands=AGE_BANDS, open_band: str = OPEN_BAND) -> Column:
    """Label of the first band whose inclusive upper bound holds ``age``; NULL age gives NULL."""
    out = None
    for upper, label in bands:
        out = F.when(age <= upper, label) if out is None else out.when(age <= upper, label)
    last_upper = bands[-1][0]
    return out.when(age > last_upper, open_band)
