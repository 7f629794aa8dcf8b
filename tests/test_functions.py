"""Scalar rules on hand-made values, with ANSI mode on and off and in several time zones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions import (
    age_band,
    decimal_number,
    decode_payload,
    follower_count,
    integer_part,
    join_name,
    null_if_placeholder,
    parse_utc_timestamp,
    remove_text,
    timestamp_text,
    utc_year,
)
from feedlens.plans.cleaning import clean_geo, clean_pin, clean_user
from feedlens.workspace import session_conf
from pyspark.sql.types import TimestampNTZType, TimestampType

ANSI = pytest.mark.parametrize("ansi", ["true", "false"])


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@ANSI
def test_integer_rule(spark, ansi):
    values = ["512", " 7 ", "1.5000", "-5", "+3", "-0.5", "007", "2147483647", "2147483648", "1e3", "1,000", "", None, "1.", ".5", "x1"]
    with session_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        got = one_column(spark, values, integer_part)
    assert got == [512, 7, 1, -5, 3, 0, 7, 2147483647, None, None, None, None, None, None, None, None]


@ANSI
def test_follower_counts(spark, ansi):
    values = ["500", "10k", "2M", " 7 ", "1.5k", "2K", "3000M", "1,000", "1e3", "User Info Error", "", None, "-5"]
    with session_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        got = one_column(spark, values, follower_count)
    assert got == [500, 10000, 2000000, 7, 1, None, None, None, None, None, None, None, -5]


def test_save_location_and_placeholders(spark):
    values = ["Local save in /data/art", "x Local save in y", "Local save in Untitled", "Untitled", "untitled", "Untitled ", "", None]
    got = one_column(spark, values, lambda c: null_if_placeholder(remove_text(c, "Local save in ")))
    assert got == ["/data/art", "x y", None, None, "untitled", "Untitled ", "", None]


def test_every_placeholder_is_nulled(spark):
    from feedlens.schemas import PLACEHOLDERS

    near = ["Image src error", "No description available.", "N,o, ,T,a,g,s"]
    got = one_column(spark, [*PLACEHOLDERS, *near], null_if_placeholder)
    assert got == [None] * len(PLACEHOLDERS) + near


def test_names_and_bands(spark):
    df = spark.createDataFrame([("Ada", "Lee"), ("Ada", None), (None, "Lee"), (" Ada ", "Lee ")], "f string, l string")
    assert [r[0] for r in df.select(join_name(F.col("f"), F.col("l"))).collect()] == ["Ada Lee", None, None, " Ada  Lee "]
    ages = [17, 25, 26, 35, 36, 50, 51, 0, -1, 130, None]
    got = one_column(spark, ages, age_band, "int")
    assert got == ["18-24", "18-24", "25-35", "25-35", "35-50", "35-50", "50+", "18-24", "18-24", "50+", None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamps_are_utc_in_any_session_zone(spark, zone):
    values = [
        "2020-06-01 12:00:00",
        "2020-06-01T12:00:00",
        "2020-06-01 12:00:00.123456",
        "2020-03-08 02:30:00",
        "2020-06-01",
        "not a time",
        " 2020-06-01 12:00:00",
        "2020-06-01T12:00:00Z",
        "2020-02-30 00:00:00",
        None,
    ]
    with session_conf(spark, {"spark.sql.session.timeZone": zone}):
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = [
            (r[0], r[1])
            for r in df.select(
                F.unix_micros(parse_utc_timestamp(F.col("v"))), utc_year(parse_utc_timestamp(F.col("v")))
            ).collect()
        ]
    def micros(*a):
        return int((dt.datetime(*a, tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    assert got == [
        (micros(2020, 6, 1, 12), 2020),
        (micros(2020, 6, 1, 12), 2020),
        (micros(2020, 6, 1, 12, 0, 0, 123456), 2020),
        (micros(2020, 3, 8, 2, 30), 2020),
        (micros(2020, 6, 1), 2020),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_decimal_numbers(spark):
    values = ["12.25", "-3.5", " 2.5 ", "1e3", ".5", "NaN", "Infinity", "1.5d", "", None, "0x10"]
    assert one_column(spark, values, decimal_number) == [12.25, -3.5, 2.5, 1000.0, 0.5, None, None, None, None, None, None]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_timestamp_text(spark, zone):
    with session_conf(spark, {"spark.sql.session.timeZone": "UTC"}):
        df = spark.createDataFrame(
            [(dt.datetime(2020, 6, 1, 12, 0, 5),), (dt.datetime(2020, 6, 1, 12, 0, 5, 120),), (None,)],
            "t timestamp_ntz",
        )
    with session_conf(spark, {"spark.sql.session.timeZone": zone}):
        ntz = [r[0] for r in df.select(timestamp_text(F.col("t"), TimestampNTZType())).collect()]
        ltz = [
            r[0]
            for r in df.select(
                timestamp_text(parse_utc_timestamp(F.col("t").cast("string")), TimestampType())
            ).collect()
        ]
    assert ntz == ["2020-06-01 12:00:05", "2020-06-01 12:00:05.000120", None]
    assert ltz == ntz


def test_payload_decoding_replaces_invalid_bytes(spark):
    # Byte strings made up for the test: valid UTF-8, two invalid bytes, a cut multi-byte sequence.
    df = spark.createDataFrame(
        [(bytearray('{"ind": "é"}'.encode()),), (bytearray(b'{"a":"x\xff\xfey"}'),), (bytearray(b"\xe2\x82"),), (bytearray(b""),)],
        "d binary",
    )
    got = [r[0] for r in df.select(decode_payload(F.col("d"))).collect()]
    assert got == ['{"ind": "é"}', '{"a":"x��y"}', "�", ""]


@ANSI
def test_cleaners_on_odd_messages(spark, ansi):
    # Messages made up for the test: exact and near-miss field names, junk, JSON null, numbers as text.
    pins = [
        '{"index": 1, "follower_count": "1.5k", "save_location": "Local save in Untitled", "title": "untitled", "category": "Untitled", "extra": 3}',
        '{"INDEX": 2, "follower_count": "3000M", "poster_name": "User Info Error"}',
        '{"index": "3", "follower_count": null, "tag_list": "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e"}',
        '{bad',
        "",
        '[1, 2]',
    ]
    geos = [
        '{"ind": 5, "timestamp": "2018-01-01T00:00:00.5", "latitude": 95.5, "longitude": "-3", "country": "Untitled"}',
        '{"ind": "x", "timestamp": "2018-13-01 00:00:00", "latitude": null, "country": null}',
        "{",
    ]
    users = [
        '{"ind": 7, "first_name": "Ada ", "last_name": "Lee", "age": "130", "date_joined": "2015-01-01 00:00:00"}',
        '{"ind": 8, "first_name": "Bo", "last_name": null, "age": 13.9, "date_joined": "yesterday"}',
    ]
    with session_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        p = clean_pin(spark.createDataFrame([(v,) for v in pins], "value string")).collect()
        g = clean_geo(spark.createDataFrame([(v,) for v in geos], "value string")).collect()
        u = clean_user(spark.createDataFrame([(v,) for v in users], "value string")).collect()
    assert [(r.ind, r.follower_count, r.save_location, r.title, r.category) for r in p[:1]] == [(1, 1, None, "untitled", None)]
    assert (p[1].ind, p[1].follower_count, p[1].poster_name) == (None, None, None)
    assert (p[2].ind, p[2].follower_count, p[2].tag_list) == (3, None, None)
    assert all(all(v is None for v in r) for r in p[3:])
    assert len(p) == len(pins)
    assert (g[0].ind, g[0].country, g[0].coordinates.latitude, g[0].coordinates.longitude) == (5, "Untitled", 95.5, -3.0)
    assert g[0].timestamp is not None
    assert (g[1].ind, g[1].timestamp, g[1].coordinates.latitude) == (None, None, None)
    assert g[2].coordinates is not None and g[2].coordinates.latitude is None
    assert (u[0].ind, u[0].user_name, u[0].age) == (7, "Ada  Lee", 130)
    assert (u[1].ind, u[1].user_name, u[1].age, u[1].date_joined) == (8, None, 13, None)


def test_scaled_follower_counts(spark):
    values = ["1.5k", "2M", "512", " 7 ", "2K", "1e3", "3000M", None]
    got = one_column(spark, values, lambda c: follower_count(c, scale=True))
    assert got == [1500, 2000000, 512, 7, None, None, None, None]


def test_dataframe_placeholders_and_sql_over_views(spark):
    from feedlens.functions.text import nullify_placeholders
    from feedlens.plans.views import sql_over_views

    df = spark.createDataFrame([("Untitled", "Untitled", 1), ("x", "User Info Error", 2)], "a string, b string, n int")
    assert [tuple(r) for r in nullify_placeholders(df).collect()] == [(None, None, 1), ("x", None, 2)]
    assert [tuple(r) for r in nullify_placeholders(df, subset=["b"]).collect()] == [("Untitled", None, 1), ("x", None, 2)]
    out = sql_over_views(
        spark,
        "WITH t AS (SELECT n, a FROM posts) SELECT count(a) AS c FROM (SELECT * FROM t WHERE n > 0) d",
        posts=nullify_placeholders(df),
    )
    assert out.collect()[0].c == 1


def test_checked_parse_agrees_with_object_test(spark):
    from feedlens.functions.records import is_json_object, is_parsed_object, parse_record
    from pyspark.sql.types import StringType, StructField, StructType

    # Texts made up for the test: objects, truncated objects, other JSON values, blanks.
    values = ['{"a":1}', "{bad", "", "[1]", '"s"', "{}", '{"a": 1, "b": "x', "123", "null", '[{"a":2}]', " ", "[]", '{"A": 2}']
    schema = StructType([StructField("a", StringType(), True)])
    df = spark.createDataFrame([(v,) for v in values], "v string")
    parsed = df.select("v", parse_record(F.col("v"), schema).alias("p"))
    got = parsed.select(is_parsed_object(F.col("p")), is_json_object(F.col("v")), F.col("p.a")).collect()
    assert [r[0] for r in got] == [r[1] for r in got] == [True, False, False, False, False, True, False, False, False, False, False, False, True]
    assert [r[2] for r in got][:1] == ["1"]


def test_only_whole_json_objects_are_records(spark):
    from feedlens.functions.records import parse_record
    from pyspark.sql.types import StringType, StructField, StructType

    # Texts made up for the test: a complete object, then objects with something wrong around them.
    values = ['{"index": 1}', ' {"index": 12345678, "x": [1]} ', '{"index": 1} junk', '{"index":1}{"index":2}', '{"index":1},{"index":2}', "{'index': 1}"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    schema = StructType([StructField("index", StringType(), True)])
    got = [r[0] for r in df.select(parse_record(F.col("v"), schema).getField("index")).collect()]
    assert got == ["1", "12345678", None, None, None, None]


def test_numbers_and_times_reject_a_trailing_line_break(spark):
    from feedlens.functions.numbers import integer_part
    from feedlens.functions.times import parse_utc_timestamp

    row = spark.createDataFrame([("12\n", "2020-01-01 00:00:00\n")], "n string, t string")
    assert row.select(integer_part(F.col("n")), parse_utc_timestamp(F.col("t"))).first()[:] == (None, None)


def test_times_keep_their_text_across_clock_changes(spark):
    from feedlens.functions.records import timestamp_text
    from feedlens.functions.times import utc_wall_clock
    from feedlens.workspace import session_conf

    with session_conf(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        texts = ["2020-03-29 02:30:00", "2020-10-25 02:30:00.000500", "1969-12-31 23:59:59.5"]
        times = spark.createDataFrame([(t,) for t in texts], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
        got = [r[0] for r in times.select(timestamp_text(F.col("t"), times.schema["t"].dataType)).collect()]
        assert got == ["2020-03-29 02:30:00", "2020-10-25 02:30:00.000500", "1969-12-31 23:59:59.500000"]
        instants = spark.range(2).select(F.timestamp_micros(F.col("id") * 3_600_000_000 + 1603584000_000001).alias("t"))
        assert [str(r[0]) for r in instants.select(utc_wall_clock(F.col("t")).cast("string")).collect()] == [
            "2020-10-25 00:00:00.000001",
            "2020-10-25 01:00:00.000001",
        ]
