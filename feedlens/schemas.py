"""Field lists, schemas and fixed values shared by the batch and streaming paths."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

FEEDS = ("pin", "geo", "user")

# Raw message fields, in the order the producer sends them. Every raw field is
# read as text: JSON numbers keep their written digits, so one rule set can
# clean values that arrive as numbers or as quoted strings.
RAW_FIELDS = {
    "pin": (
        "index",
        "unique_id",
        "title",
        "description",
        "follower_count",
        "poster_name",
        "tag_list",
        "is_image_or_video",
        "image_src",
        "save_location",
        "category",
    ),
    "geo": ("ind", "timestamp", "latitude", "longitude", "country"),
    "user": ("ind", "first_name", "last_name", "age", "date_joined"),
}

# The raw field holding the post key in each feed.
KEY_FIELD = {"pin": "index", "geo": "ind", "user": "ind"}


def raw_schema(feed: str) -> StructType:
    """All-text schema of one feed's JSON message."""
    return StructType([StructField(name, StringType(), True) for name in RAW_FIELDS[feed]])


COORDINATES = StructType(
    [StructField("latitude", DoubleType(), True), StructField("longitude", DoubleType(), True)]
)

CLEAN_SCHEMAS = {
    "pin": StructType(
        [
            StructField("ind", IntegerType(), True),
            StructField("unique_id", StringType(), True),
            StructField("title", StringType(), True),
            StructField("description", StringType(), True),
            StructField("follower_count", IntegerType(), True),
            StructField("poster_name", StringType(), True),
            StructField("tag_list", StringType(), True),
            StructField("is_image_or_video", StringType(), True),
            StructField("image_src", StringType(), True),
            StructField("save_location", StringType(), True),
            StructField("category", StringType(), True),
        ]
    ),
    "geo": StructType(
        [
            StructField("ind", IntegerType(), True),
            StructField("country", StringType(), True),
            StructField("coordinates", COORDINATES, False),
            StructField("timestamp", TimestampType(), True),
        ]
    ),
    "user": StructType(
        [
            StructField("ind", IntegerType(), True),
            StructField("user_name", StringType(), True),
            StructField("age", IntegerType(), True),
            StructField("date_joined", TimestampType(), True),
        ]
    ),
}

CLEAN_COLUMNS = {feed: tuple(f.name for f in schema.fields) for feed, schema in CLEAN_SCHEMAS.items()}

# Texts the post service writes in place of a missing value. A pin text column
# holding exactly one of them (case and spaces included) becomes NULL.
PLACEHOLDERS = (
    "No description available Story format",
    "No description available",
    "Untitled",
    "No Title Data Available",
    "User Info Error",
    "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
    "Image src error.",
)

# Marker the service prefixes to save locations; removed wherever it occurs.
SAVE_LOCATION_MARKER = "Local save in "

# Follower-count suffixes and the digits each one stands for, replaced as text.
COUNT_SUFFIXES = (("k", "000"), ("M", "000000"))

# Author age bands: (inclusive upper bound, label), tested in order; ages above
# the last bound get OPEN_BAND. Labels are the published report labels, so
# 25 falls in '18-24' and younger ages also land there.
AGE_BANDS = ((25, "18-24"), (35, "25-35"), (50, "35-50"))
OPEN_BAND = "50+"

# Record streams, one per feed, and the message layout of a record log.
STREAM_NAMES = {"pin": "post-pin-feed", "geo": "post-geo-feed", "user": "post-user-feed"}

RECORD_LOG_SCHEMA = StructType(
    [
        StructField("sequence_number", StringType(), True),
        StructField("stream_name", StringType(), True),
        StructField("shard_id", StringType(), True),
        StructField("partition_key", StringType(), True),
        StructField("arrival_at", TimestampNTZType(), True),
        StructField("data", BinaryType(), True),
    ]
)

# Partition key the service's producer puts on every record unless told otherwise.
DEFAULT_PARTITION_KEY = "test"
