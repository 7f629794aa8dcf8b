"""Producing messages from the source tables: envelopes and record-stream appends.

The service's producer sends each source row as JSON, wrapped either in the
bus envelope ({"records": [{"value": ROW}]}) or in the record-stream envelope
({"StreamName": ..., "Data": ROW, "PartitionKey": ...}). Here whole tables are
encoded by Spark in one pass instead of one HTTP request per row.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.records import row_json, stream_envelope, topic_envelope
from feedlens.functions.times import utc_wall_clock
from feedlens.operators.sampling import sample_aligned
from feedlens.schemas import DEFAULT_PARTITION_KEY, KEY_FIELD, STREAM_NAMES
from feedlens.sources.records import RECORD_COLUMNS, append_records, shard_of


DRAW_DIGITS = 15


def _key(feed: str) -> str:
    return KEY_FIELD[feed]


def _partition_key(partition_key: str | None) -> Column:
    if partition_key is None:
        return F.lit(DEFAULT_PARTITION_KEY)
    return F.col(partition_key).cast("string")


def topic_envelopes(sources: dict[str, DataFrame]) -> DataFrame:
    """(feed, ind, envelope): every source row in the bus envelope."""
    parts = [
        df.select(F.lit(feed).alias("feed"), F.col(_key(feed)).cast("long").alias("ind"), topic_envelope(df).alias("envelope"))
        for feed, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def stream_envelopes(sources: dict[str, DataFrame], partition_key: str | None = None) -> DataFrame:
    """(feed, ind, envelope): every source row in the record-stream envelope.

    The partition key is the service producer's constant 'test', or the text
    of column ``partition_key`` (present in every table, such as the key).
    """
    parts = []
    for feed, df in sources.items():
        key = _key(feed) if partition_key in ("ind", "index") else partition_key
        parts.append(
            df.select(
                F.lit(feed).alias("feed"),
                F.col(_key(feed)).cast("long").alias("ind"),
                stream_envelope(df, F.lit(STREAM_NAMES[feed]), _partition_key(key)).alias("envelope"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def sampled_records(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    n: int,
    seed: int = 100,
    partition_key: str | None = None,
    shards: int = 2,
    run: int = 0,
) -> DataFrame:
    """Record-log rows for ``n`` seeded draws: one record per draw and feed holding the key.

    ``data`` is the source row as JSON (NULL members kept, timestamps as text);
    ``sequence_number`` is the run's number followed by the draw number, so records
    of different runs never share one.
    """
    keys = {feed: _key(feed) for feed in sources}
    draws = sample_aligned(spark, sources, keys, n, seed)
    parts = []
    for feed, df in sources.items():
        key = _key(feed) if partition_key in ("ind", "index") else partition_key
        # Source rows can be long texts that a size estimate from compressed files
        # undercounts; a sort-merge join keeps them from being broadcast. The JSON
        # text is built after the join, for the drawn rows only.
        drawn = draws.where(F.col("feed") == feed).select("draw", F.col("ind").alias("_ind"))
        joined = drawn.join(df.hint("merge"), F.col("_ind") == F.col(_key(feed)))
        rows = joined.select(
            "draw",
            row_json(df).alias("_json"),
            _partition_key(key).alias("partition_key"),
        )
        parts.append(
            rows.select(
                F.format_string(f"{run:016d}%0{DRAW_DIGITS}d", F.col("draw")).alias("sequence_number"),
                F.lit(STREAM_NAMES[feed]).alias("stream_name"),
                shard_of(F.col("partition_key"), shards).alias("shard_id"),
                "partition_key",
                utc_wall_clock(F.current_timestamp()).alias("arrival_at"),
                F.encode(F.col("_json"), "UTF-8").alias("data"),
            )
        )
    return reduce(DataFrame.unionByName, parts).select(*RECORD_COLUMNS)


def publish_sampled_records(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    n: int,
    log: str,
    seed: int = 100,
    partition_key: str | None = None,
) -> int:
    """Append the records of ``n`` seeded draws to the record log folder ``log``; returns the run's number."""
    run = time.time_ns() // 1000
    append_records(sampled_records(spark, sources, n, seed, partition_key, run=run), log)
    return run


def published_records(spark: SparkSession, log: str, run: int) -> DataFrame:
    """(draw, stream_name, partition_key, data) of the records that one run of this producer wrote to a log."""
    records = spark.read.parquet(log).where(F.col("sequence_number").startswith(f"{run:016d}"))
    return records.select(
        F.substring("sequence_number", -DRAW_DIGITS, DRAW_DIGITS).cast("long").alias("draw"),
        "stream_name",
        "partition_key",
        F.col("data").cast("string").alias("data"),
    )
