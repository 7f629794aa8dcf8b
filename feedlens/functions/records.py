"""JSON message rules: decode payloads, parse records, build envelopes.

Messages travel as JSON objects. Parsing uses ``from_json`` with an all-text
schema: field names match exactly (case-sensitive), extra fields are dropped,
missing fields and JSON null give NULL, numbers keep their written digits, and a
value that is not a JSON object gives a row of NULL fields. Encoding keeps NULL members and writes timestamps as
'yyyy-MM-dd HH:mm:ss', with '.ffffff' only when the second has a fraction.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType, TimestampNTZType, TimestampType

from feedlens.functions.numbers import integer_part
from feedlens.functions.times import MICROS_PER_DAY
from feedlens.schemas import KEY_FIELD

# Options for to_json: keep NULL members instead of omitting them.
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}

# Put behind a text while it is parsed; only a complete text leaves it readable.
_END = "_end"

# How from_json prints fractional numbers, and those of them that integer rules can't read.
PRINTED_DOUBLE = r"^-?([0-9]+\.[0-9]+(E-?[0-9]+)?|Infinity)\z"
PRINTED_EXPONENT = r"^-?([0-9]\.[0-9]+E-?[0-9]+|Infinity)\z"


def decode_payload(data: Column) -> Column:
    """UTF-8 text of a binary payload; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def parse_record(text: Column, schema: StructType) -> Column:
    """Struct of ``schema`` parsed from text that is one JSON object; NULL for any other text.

    ``from_json`` stops at the end of the first object. Here the text is the first of two
    elements of an array, the second being a marker. The marker is found there only if the
    text is one complete value, so text after the object, a second object, brackets that
    close the array early and single-quoted names all give NULL. The struct has a further
    field, ``_end``.
    """
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"1"}}]')), ArrayType(StructType([*schema.fields]).add(_END, StringType())), {"allowSingleQuotes": "false"}
    )
    return _with(elements, lambda found: F.when((F.size(found) == 2) & (F.get(found, F.lit(1))[_END] == "1"), found[0]))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def field_text(text: Column, parsed: Column, name: str, printed: str = PRINTED_DOUBLE) -> Column:
    """One field of a :func:`parse_record` result as text, a number as it is written in the message.

    ``from_json`` prints a fractional number anew, so that 1.50 becomes 1.5 and 12345678.0
    becomes 1.2345678E7. A value that matches ``printed`` is therefore looked up in the text,
    where a quoted name before a colon is always a field.
    """
    value = parsed.getField(name)
    written = F.nullif(F.regexp_extract(text, rf'"{name}"\s*:\s*(-?[0-9][-+.0-9eE]*)', 1), F.lit(""))
    return F.when(value.rlike(printed), F.coalesce(written, value)).otherwise(value)


def message_key(text: Column, feed: str) -> Column:
    """The post key of a feed's message; NULL if the text is no JSON object or the key no 32-bit integer."""
    name = KEY_FIELD[feed]
    schema = StructType().add(name, StringType())
    return _with(parse_record(text, schema), lambda parsed: integer_part(field_text(text, parsed, name, PRINTED_EXPONENT)))


def is_parsed_object(parsed: Column) -> Column:
    """True when a :func:`parse_record` result came from a JSON object."""
    return parsed.isNotNull()


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object; False for other JSON, junk or ''."""
    return F.json_object_keys(text).isNotNull()


def timestamp_text(ts: Column, dtype) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.ffffff]' text of a timestamp, fraction only when non-zero.

    TIMESTAMP_NTZ values print their wall-clock; TIMESTAMP instants print their
    UTC wall-clock, independently of the session time zone.
    """
    if isinstance(dtype, TimestampNTZType):
        # The cast needs no time zone; formatting would move times that a zone's clock change skips.
        text = ts.cast("string")
        base = F.substring_index(text, ".", 1)
        frac = F.when(F.contains(text, F.lit(".")), F.rpad(F.substring_index(text, ".", -1), 6, "0").cast("long")).otherwise(0)
    elif isinstance(dtype, TimestampType):
        micros = F.unix_micros(ts)
        day_micros = F.pmod(micros, F.lit(MICROS_PER_DAY))
        secs = (day_micros / 1_000_000).cast("long")
        base = F.format_string(
            "%s %02d:%02d:%02d",
            F.date_from_unix_date(((micros - day_micros) / MICROS_PER_DAY).cast("int")).cast("string"),
            (secs / 3600).cast("int"),
            ((secs % 3600) / 60).cast("int"),
            (secs % 60).cast("int"),
        )
        frac = day_micros % 1_000_000
    else:
        raise TypeError(f"not a timestamp type: {dtype}")
    return F.when(ts.isNull(), None).when(
        frac != 0, F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0"))
    ).otherwise(base)


def json_ready_columns(df: DataFrame) -> list[Column]:
    """Columns of ``df`` with timestamps turned into their message text."""
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            c = timestamp_text(c, field.dataType)
        out.append(c.alias(field.name))
    return out


def row_json(df: DataFrame) -> Column:
    """JSON text of each whole row: every column under its own name, NULLs kept."""
    return F.to_json(F.struct(*json_ready_columns(df)), JSON_WRITE_OPTIONS)


def topic_envelope(df: DataFrame) -> Column:
    """Bus envelope {"records": [{"value": ROW}]} of each row."""
    value = F.struct(*json_ready_columns(df))
    return F.to_json(
        F.struct(F.array(F.struct(value.alias("value"))).alias("records")), JSON_WRITE_OPTIONS
    )


def stream_envelope(df: DataFrame, stream_name: Column, partition_key: Column) -> Column:
    """Record-stream envelope {"StreamName": S, "Data": ROW, "PartitionKey": K} of each row."""
    data = F.struct(*json_ready_columns(df))
    return F.to_json(
        F.struct(
            stream_name.alias("StreamName"),
            data.alias("Data"),
            partition_key.cast("string").alias("PartitionKey"),
        ),
        JSON_WRITE_OPTIONS,
    )
