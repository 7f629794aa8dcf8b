"""Column -> Column rules shared by the batch and streaming paths."""

from feedlens.functions.numbers import decimal_number, expand_count_suffix, follower_count, integer_part
from feedlens.functions.records import (
    decode_payload,
    is_json_object,
    is_parsed_object,
    parse_record,
    row_json,
    stream_envelope,
    timestamp_text,
    topic_envelope,
)
from feedlens.functions.text import age_band, join_name, null_if_placeholder, nullify_placeholders, remove_text
from feedlens.functions.times import in_utc_years, parse_utc_timestamp, utc_instant, utc_year

__all__ = [
    "age_band",
    "decimal_number",
    "decode_payload",
    "expand_count_suffix",
    "follower_count",
    "in_utc_years",
    "integer_part",
    "is_json_object",
    "is_parsed_object",
    "join_name",
    "null_if_placeholder",
    "nullify_placeholders",
    "parse_record",
    "parse_utc_timestamp",
    "remove_text",
    "row_json",
    "stream_envelope",
    "timestamp_text",
    "topic_envelope",
    "utc_instant",
    "utc_year",
]
