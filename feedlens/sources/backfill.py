"""Sending messages again: source rows that never arrived, and messages that arrived broken.

Messages sent from here extend a topic as bus partitions of their own, with negative
numbers. Their offsets follow from what they stand for, so each is sent once, and
readers treat them like any others (:func:`with_sent`).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.records import row_json
from feedlens.plans.cleaning import clean_messages
from feedlens.plans.quarantine import MESSAGE_ID, rejected_messages
from feedlens.schemas import KEY_FIELD
from feedlens.sources.topics import MESSAGE_SCHEMA

#: Backfilled rows: the offset is the post key.
BACKFILL_PARTITION = -1
#: Repaired messages: one partition per original one, counting down from here, with the original offsets.
REPAIR_PARTITION = -2

_SENT = "topic_partition int, topic_offset bigint, value string, run string, feed string"


def sent_messages(spark: SparkSession, folder: str) -> DataFrame:
    """(feed, topic_partition, topic_offset, value) of everything that earlier runs sent to ``folder``."""
    try:
        sent = spark.read.schema(_SENT).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        sent = spark.createDataFrame([], _SENT)
    return sent.select("feed", *MESSAGE_SCHEMA.fieldNames())


def with_sent(spark: SparkSession, topics: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """The topics' messages together with those sent to ``folder``."""
    sent = sent_messages(spark, folder)
    columns = MESSAGE_SCHEMA.fieldNames()
    return {feed: df.select(*columns).unionByName(sent.where(F.col("feed") == feed).select(*columns)) for feed, df in topics.items()}


def send_once(spark: SparkSession, messages: DataFrame, folder: str) -> DataFrame:
    """Add to ``folder`` the messages (as in :func:`sent_messages`) that it does not hold yet; the ones added.

    All feeds' messages are written in one job, so a failed run can be repeated.
    """
    place = ["feed", *MESSAGE_ID]
    path = f"{folder}/run={uuid.uuid4().hex}"
    new = messages.join(sent_messages(spark, folder).select(*place), place, "left_anti")
    new.select(*MESSAGE_SCHEMA.fieldNames(), "feed").write.partitionBy("feed").parquet(path)
    return spark.read.schema(_SENT).parquet(path).select("feed", *MESSAGE_SCHEMA.fieldNames())


def missing_rows(source: DataFrame, topic: DataFrame, feed: str) -> DataFrame:
    """A message for each source row whose key has not arrived in the topic."""
    arrived = clean_messages(topic, feed, columns=["ind"]).select(F.col("ind").alias("_arrived")).distinct()
    missing = source.join(arrived, source[KEY_FIELD[feed]] == arrived["_arrived"], "left_anti")
    return missing.select(
        F.lit(feed).alias("feed"),
        F.lit(BACKFILL_PARTITION).alias("topic_partition"),
        F.col(KEY_FIELD[feed]).cast("bigint").alias("topic_offset"),
        row_json(source).alias("value"),
    )


def backfill_missing_rows(spark: SparkSession, sources: dict[str, DataFrame], topics: dict[str, DataFrame], folder: str) -> DataFrame:
    """Send a message for every source row without one; the messages sent by this call: feed, ind, value.

    ``folder`` keeps the messages of all runs. A key that does not fit a message's 32 bits
    never arrives, but is also sent once only.
    """
    missing = reduce(DataFrame.unionByName, [missing_rows(df, topics[feed], feed) for feed, df in sources.items()])
    return backfilled_rows(send_once(spark, missing, folder))


def backfilled_rows(sent: DataFrame) -> DataFrame:
    """(feed, ind, value) of backfilled messages."""
    return sent.where(F.col("topic_partition") == BACKFILL_PARTITION).select("feed", F.col("topic_offset").alias("ind"), "value")


def readable_key(value: Column, feed: str) -> Column:
    """The post key written in a message, valid JSON or not: the first integer given for the key's name in any case."""
    pattern = rf'(?i)"{KEY_FIELD[feed]}"\s*:\s*"?\s*(-?[0-9]+)\s*"?\s*[,}}]'
    return F.regexp_extract(value, pattern, 1).try_cast("int")


def repaired_messages(sources: dict[str, DataFrame], topics: dict[str, DataFrame]) -> DataFrame:
    """Every rejected message (topic, topic_partition, topic_offset) with the source row it stood for: ind and value.

    Both are NULL where no key can be read or no source row has it.
    """
    parts = []
    for feed, source in sources.items():
        rejected = rejected_messages({feed: topics[feed]}).withColumn("ind", readable_key(F.col("value"), feed)).drop("value", "reason")
        wanted = rejected.where("ind is not null").select(F.col("ind").alias("_wanted")).distinct()
        rows = source.join(wanted, source[KEY_FIELD[feed]] == wanted["_wanted"]).select(F.col("_wanted").alias("ind"), row_json(source).alias("value"))
        # A source table with repeated keys still gives one row per message.
        rows = rows.groupBy("ind").agg(F.min("value").alias("value"))
        found = rejected.join(rows, "ind", "left")
        parts.append(found.select("topic", *MESSAGE_ID, F.when(F.col("value").isNotNull(), F.col("ind").cast("bigint")).alias("ind"), "value"))
    return reduce(DataFrame.unionByName, parts)


def replay_rejected_messages(spark: SparkSession, sources: dict[str, DataFrame], topics: dict[str, DataFrame], folder: str) -> DataFrame:
    """Send the source rows of rejected messages once more, each once; all rejected messages as in :func:`repaired_messages`."""
    repaired = repaired_messages(sources, topics).checkpoint()
    place = (F.lit(REPAIR_PARTITION) - F.col("topic_partition")).alias("topic_partition")
    send_once(spark, repaired.where("value is not null").select(F.col("topic").alias("feed"), place, "topic_offset", "value"), folder)
    return repaired
