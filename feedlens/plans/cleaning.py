"""Cleaners: JSON messages in, typed feed rows out.

Each cleaner keeps the row count (no filter, no deduplication) and is a pair of
projections, so it runs without a shuffle on either a batch or a streaming
DataFrame. ``keep`` names input columns to carry through in front of the
cleaned ones (offsets, shard ids, arrival times).

Cleaned rows are observed (``DataFrame.observe``): every action reports the
number of messages cleaned and how many had no usable key, under a metric name
``clean_<feed>_<id>`` unique to the cleaned DataFrame. Spark does not push
filters through an observation, so a filter on a cleaned column (a NULL key, a
year range) runs on the cleaned value; pushed beneath the parsing projection it
would parse every JSON message again, once per reference.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.functions.numbers import decimal_number, follower_count, integer_part
from feedlens.functions.records import PRINTED_DOUBLE, PRINTED_EXPONENT, field_text, parse_record
from feedlens.functions.text import join_name, null_if_placeholder, remove_text
from feedlens.functions.times import parse_utc_timestamp
from feedlens.schemas import CLEAN_COLUMNS, RAW_FIELDS, SAVE_LOCATION_MARKER, raw_schema

_RAW, _TEXT = "_raw", "_message"


def parse_messages(
    messages: DataFrame,
    feed: str,
    text: str = "value",
    keep: Sequence[str] = (),
    fields: Sequence[str] | None = None,
    printed: str = PRINTED_DOUBLE,
) -> DataFrame:
    """Kept columns plus raw fields, all as text, parsed from JSON column ``text``.

    ``fields`` limits the parse to those raw fields (all of the feed's by
    default); the JSON reader then skips the others without building strings.
    ``printed`` tells which numbers are looked up as written (see :func:`field_text`).
    """
    names = [name for name in RAW_FIELDS[feed] if fields is None or name in fields]
    schema = StructType([f for f in raw_schema(feed).fields if f.name in names])
    parsed = messages.select(*keep, F.col(text).alias(_TEXT), parse_record(F.col(text), schema).alias(_RAW))
    return parsed.select(*keep, *[field_text(F.col(_TEXT), F.col(_RAW), name, printed).alias(name) for name in names])


def _pin_columns() -> dict[str, tuple[Column, tuple[str, ...]]]:
    """Clean pin column -> (expression over raw fields, raw fields it reads)."""
    columns = {"ind": (integer_part(F.col("index")), ("index",))}
    for name in RAW_FIELDS["pin"][1:]:
        columns[name] = (null_if_placeholder(F.col(name)), (name,))
    columns["follower_count"] = (follower_count(F.col("follower_count")), ("follower_count",))
    columns["save_location"] = (
        null_if_placeholder(remove_text(F.col("save_location"), SAVE_LOCATION_MARKER)),
        ("save_location",),
    )
    return columns


def _geo_columns() -> dict[str, tuple[Column, tuple[str, ...]]]:
    """Clean geo column -> (expression over raw fields, raw fields it reads)."""
    coordinates = F.struct(
        decimal_number(F.col("latitude")).alias("latitude"),
        decimal_number(F.col("longitude")).alias("longitude"),
    )
    return {
        "ind": (integer_part(F.col("ind")), ("ind",)),
        "country": (F.col("country"), ("country",)),
        "coordinates": (coordinates, ("latitude", "longitude")),
        "timestamp": (parse_utc_timestamp(F.col("timestamp")), ("timestamp",)),
    }


def _user_columns() -> dict[str, tuple[Column, tuple[str, ...]]]:
    """Clean user column -> (expression over raw fields, raw fields it reads)."""
    return {
        "ind": (integer_part(F.col("ind")), ("ind",)),
        "user_name": (join_name(F.col("first_name"), F.col("last_name")), ("first_name", "last_name")),
        "age": (integer_part(F.col("age")), ("age",)),
        "date_joined": (parse_utc_timestamp(F.col("date_joined")), ("date_joined",)),
    }


_COLUMNS = {"pin": _pin_columns, "geo": _geo_columns, "user": _user_columns}


def clean_fields(raw: DataFrame, feed: str, keep: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Typed feed rows from raw text fields: the feed's clean columns, or only ``columns``.

    pin: the key and follower count become integers (suffixes k and M
    expanded as text first), the save-location marker is removed wherever it
    occurs, and every text column equal to a placeholder becomes NULL.
    geo: integer key, country as sent, coordinates packed in a never-NULL
    struct of doubles, local time text read as UTC.
    user: integer key and age, 'first last' name (NULL if a part is NULL),
    joining time read as UTC.
    """
    specs = _COLUMNS[feed]()
    wanted = [c for c in CLEAN_COLUMNS[feed] if columns is None or c in columns]
    return raw.select(*keep, *[specs[c][0].alias(c) for c in wanted])


def raw_fields_for(feed: str, columns: Sequence[str] | None) -> list[str] | None:
    """Raw fields that the clean ``columns`` of a feed read (None: all of them)."""
    if columns is None:
        return None
    specs = _COLUMNS[feed]()
    return sorted({field for c in columns for field in specs[c][1]})


def observe_cleaning(cleaned: DataFrame, feed: str) -> DataFrame:
    """Attach the metrics 'messages' and 'null_keys' under a unique name ``clean_<feed>_<id>``."""
    return cleaned.observe(
        f"clean_{feed}_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("ind").isNull(), 1)).alias("null_keys"),
    )


def clean_messages(
    messages: DataFrame,
    feed: str,
    text: str = "value",
    keep: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Parse and clean one feed's JSON messages; one output row per message.

    ``columns`` restricts the output to some clean columns (the key is always
    included) and the parse to the raw fields they need.
    """
    if columns is not None:
        columns = ["ind", *[c for c in columns if c != "ind"]]
    raw = parse_messages(messages, feed, text, keep, raw_fields_for(feed, columns), PRINTED_EXPONENT)
    return observe_cleaning(clean_fields(raw, feed, keep, columns), feed)


def clean_pin(
    messages: DataFrame, text: str = "value", keep: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Typed pin rows from pin messages (see :func:`clean_fields`)."""
    return clean_messages(messages, "pin", text, keep, columns)


def clean_geo(
    messages: DataFrame, text: str = "value", keep: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Typed geo rows from geo messages (see :func:`clean_fields`)."""
    return clean_messages(messages, "geo", text, keep, columns)


def clean_user(
    messages: DataFrame, text: str = "value", keep: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Typed user rows from user messages (see :func:`clean_fields`)."""
    return clean_messages(messages, "user", text, keep, columns)
