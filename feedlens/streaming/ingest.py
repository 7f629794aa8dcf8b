"""Streaming ingest: record stream -> decoded, cleaned feed rows -> append-only table.

Each feed runs as its own Structured Streaming query with its own checkpoint
folder, so the three queries progress, fail and restart independently, and a
restarted query resumes from its committed offsets: the file sink's commit log
makes every micro-batch land exactly once. Between source and sink there is
only projection, so the plan has no shuffle and no state, and it uses the same
cleaning rules as the batch path.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.records import decode_payload
from feedlens.functions.times import utc_wall_clock
from feedlens.plans.cleaning import clean_messages, parse_messages
from feedlens.schemas import FEEDS, RECORD_LOG_SCHEMA, STREAM_NAMES
from feedlens.sources.records import STREAM_PARTITION

FILE_FORMATS = ("parquet", "json", "orc")

# Files per micro-batch when ingesting: bounds the first batch over a large backlog.
DEFAULT_FILES_PER_TRIGGER = 1000
STREAM_TABLES = {"pin": "pin_stream_table", "geo": "geo_stream_table", "user": "user_stream_table"}


def records_from_kafka(rows: DataFrame) -> DataFrame:
    """Record columns from Kafka source rows (topic, partition, offset, key, timestamp, value)."""
    return rows.select(
        F.col("offset").cast("string").alias("sequence_number"),
        F.col("topic").alias("stream_name"),
        F.col("partition").cast("string").alias("shard_id"),
        F.col("key").cast("string").alias("partition_key"),
        utc_wall_clock(F.col("timestamp")).alias("arrival_at"),
        F.col("value").alias("data"),
    )


def records_from_kinesis(rows: DataFrame) -> DataFrame:
    """Record columns from Kinesis source rows (stream, shardId, sequenceNumber, partitionKey, ...)."""
    return rows.select(
        F.col("sequenceNumber").alias("sequence_number"),
        F.col("stream").alias("stream_name"),
        F.col("shardId").alias("shard_id"),
        F.col("partitionKey").alias("partition_key"),
        utc_wall_clock(F.col("approximateArrivalTimestamp")).alias("arrival_at"),
        F.col("data"),
    )


# Source formats whose rows are mapped onto the record columns.
BROKER_RECORDS = {"kafka": records_from_kafka, "kinesis": records_from_kinesis}


def read_record_stream(
    spark: SparkSession,
    source: str,
    stream_name: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream of records from the earliest one, optionally only those of one named stream.

    ``source`` is a record log folder for the file formats; of a named stream only
    its own files are read, and one without records yet is an empty stream. For a broker pass ``fmt`` ("kafka" or
    "kinesis", whose connector must be on the classpath) and its ``options``
    (subscription, starting position); its rows are mapped onto the record
    columns. Other formats are returned as loaded.
    """
    reader = spark.readStream.format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if fmt not in FILE_FORMATS:
        stream = reader.load(source) if source else reader.load()
        if fmt in BROKER_RECORDS:
            stream = BROKER_RECORDS[fmt](stream)
        if stream_name is not None:
            stream = stream.where(F.col("stream_name") == stream_name)
        return stream
    stream = reader.schema(RECORD_LOG_SCHEMA).load(source)
    return stream if stream_name is None else stream.where(F.col(STREAM_PARTITION) == stream_name)


def decode_feed(records: DataFrame, feed: str, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned feed rows from records: UTF-8 decode (invalid bytes to U+FFFD), parse, clean."""
    texts = records.select(*keep, decode_payload(F.col("data")).alias("_text"))
    return clean_messages(texts, feed, "_text", keep)


def decode_raw_feed(records: DataFrame, feed: str, keep: Sequence[str] = ()) -> DataFrame:
    """Kept columns plus the feed's declared fields as text, decoded from record payloads."""
    texts = records.select(*keep, decode_payload(F.col("data")).alias("_text"))
    return parse_messages(texts, feed, "_text", keep)


def append_stream(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    table: str | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start appending a stream to the table stored at ``path``.

    With ``table`` the sink is registered in the catalog under that name
    (``toTable``); otherwise it is a path-based table. ``trigger`` takes the
    keyword arguments of ``DataStreamWriter.trigger``, for example
    ``{"availableNow": True}`` to drain what is available and stop.
    """
    writer = (
        rows.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.toTable(table) if table else writer.start()


def start_ingest(
    spark: SparkSession,
    source: str | DataFrame,
    tables_root: str,
    checkpoint_root: str,
    feeds: Iterable[str] = FEEDS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    catalog_tables: bool = False,
) -> dict[str, StreamingQuery]:
    """Start one ingest query per feed, each appending to its table with its own checkpoint.

    ``source`` is a record log folder, or a stream of records that is already open.
    Tables are ``<tables_root>/<feed>_stream_table`` with checkpoints under
    ``<checkpoint_root>/<feed>_stream_table``. Restarting with the same folders
    resumes every query where it stopped. Each micro-batch reads at most
    ``max_files_per_trigger`` files, so a start from the earliest record over a
    long backlog proceeds in bounded batches.
    """
    started = {}
    for feed in feeds:
        table = STREAM_TABLES[feed]
        if isinstance(source, DataFrame):
            records = source.where(F.col("stream_name") == STREAM_NAMES[feed])
        else:
            records = read_record_stream(spark, source, STREAM_NAMES[feed], max_files_per_trigger)
        started[feed] = append_stream(
            decode_feed(records, feed),
            f"{tables_root}/{table}",
            f"{checkpoint_root}/{table}",
            table=table if catalog_tables else None,
            trigger=trigger,
        )
    return started


def await_all(queries: dict[str, StreamingQuery]) -> None:
    """Wait until every query has stopped (for ``availableNow`` triggers: drained)."""
    for query in queries.values():
        query.awaitTermination()
