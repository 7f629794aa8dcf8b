"""Streaming queries give the same rows as batch computations over the same records."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlens.functions.records import decode_payload
from feedlens.plans.cleaning import clean_messages
from feedlens.schemas import STREAM_NAMES
from feedlens.sources.tables import read_table
from tests.compare import diff, rows_of


def _batch_feed(spark, root, feed, keep=()):
    records = read_table(spark, root, "stream_records").where(F.col("stream_name") == STREAM_NAMES[feed])
    texts = records.select(*keep, decode_payload(F.col("data")).alias("_t"))
    return clean_messages(texts, feed, "_t", keep)


def test_broker_rows_map_onto_record_columns(spark):
    import datetime as dt

    from feedlens.schemas import RECORD_LOG_SCHEMA
    from feedlens.streaming.ingest import decode_feed, records_from_kafka, records_from_kinesis

    # Rows made up for the test, in the column layouts of the two broker sources.
    payload = bytearray(b'{"ind": 3, "first_name": "Ada", "last_name": "Lee", "age": 30, "date_joined": "2016-01-01 00:00:00"}')
    when = dt.datetime(2024, 3, 4, 5, 6, 7)
    kafka = spark.createDataFrame(
        [(None, payload, "post-user-feed", 2, 41, when, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    kinesis = spark.createDataFrame(
        [("3", payload, "post-user-feed", "shardId-000000000001", "4930001", when)],
        "partitionKey string, data binary, stream string, shardId string, sequenceNumber string, approximateArrivalTimestamp timestamp",
    )
    for rows in (records_from_kafka(kafka), records_from_kinesis(kinesis)):
        assert rows.columns == RECORD_LOG_SCHEMA.fieldNames()
        (user,) = decode_feed(rows, "user").collect()
        assert (user.ind, user.user_name, user.age) == (3, "Ada Lee", 30)
