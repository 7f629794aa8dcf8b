"""Reading the feed tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TOPIC_TABLES = {"pin": "pin_topic", "geo": "geo_topic", "user": "user_topic"}
SOURCE_TABLES = {"pin": "pin_source", "geo": "geo_source", "user": "user_source"}
RECORDS_TABLE = "stream_records"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_topics(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Landed bus messages (topic_partition, topic_offset, value) of the three feeds."""
    return {feed: read_table(spark, root, table) for feed, table in TOPIC_TABLES.items()}


def read_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Source database rows of the three feeds."""
    return {feed: read_table(spark, root, table) for feed, table in SOURCE_TABLES.items()}


def read_table_stream(
    spark: SparkSession, root: str, name: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The table ``<root>/<name>.parquet`` read as a stream from its first file on.

    A table can be one file or a folder of files; files added to the folder later are
    picked up. A file stream accepts a single file only as a pattern, so the path is
    given as a pattern that no other name matches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet")
