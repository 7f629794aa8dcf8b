"""Watching the record streams: silent shards, posts without a location, trending categories.

Each watch is a stream query that reduces every micro-batch to small summaries and
appends them to its table. Summaries can be merged in any order and any number of
times, so late and repeated records, batch boundaries, replayed batches and restarts,
even with a new checkpoint, change nothing. A ``read_`` function gives the current
findings whenever it is called, while the stream runs or after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.records import decode_payload, message_key
from feedlens.functions.times import utc_wall_clock, wall_micros
from feedlens.operators.pauses import HOUR, active_slots, merged_slots, silences, slot_of
from feedlens.schemas import STREAM_NAMES
from feedlens.streaming.ingest import decode_feed
from feedlens.streaming.stateful import start_summaries

SHARD = ("stream_name", "shard_id")
TREND_HOURS = 24


def _wall_clock(micros: str) -> F.Column:
    return utc_wall_clock(F.timestamp_micros(F.col(micros))).alias(micros)


def start_shard_watch(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, pause: int = HOUR) -> StreamingQuery:
    """Note when each shard sent records: the first and last arrival in every ``pause`` microseconds."""

    def arrivals(batch: DataFrame) -> DataFrame:
        return active_slots(batch.select(*SHARD, wall_micros(F.col("arrival_at")).alias("at")), SHARD, pause)

    return start_summaries(records, arrivals, path, checkpoint, trigger)


def read_silent_shards(spark: SparkSession, path: str, pause: int = HOUR) -> DataFrame:
    """Silences of more than ``pause`` so far, the same as given to :func:`start_shard_watch`.

    A shard is still silent, with silent_until NULL, if the latest record of any stream
    came more than ``pause`` after its own last one.
    """
    slots = merged_slots(spark.read.parquet(path), SHARD)
    now = slots.agg(F.max("last")).first()[0]
    seconds = F.expr(f"(coalesce(silent_until, {now or 0}) - silent_from) div 1000000").alias("silent_seconds")
    return silences(slots, SHARD, pause, now).select(*SHARD, _wall_clock("silent_from"), _wall_clock("silent_until"), seconds)


def start_location_watch(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Note for each post when its first pin and its first location arrived."""

    def arrivals(batch: DataFrame) -> DataFrame:
        texts = batch.select("stream_name", "arrival_at", decode_payload(F.col("data")).alias("_text"))
        of_feed = {feed: F.col("stream_name") == STREAM_NAMES[feed] for feed in ("pin", "geo")}
        ind = F.when(of_feed["pin"], message_key(F.col("_text"), "pin")).when(of_feed["geo"], message_key(F.col("_text"), "geo"))
        first = [F.min(F.when(of_feed[feed], F.col("arrival_at"))).alias(name) for feed, name in (("pin", "post_arrived_at"), ("geo", "location_arrived_at"))]
        return texts.withColumn("ind", ind).groupBy("ind").agg(*first, F.max("arrival_at").alias("latest"))

    return start_summaries(records, arrivals, path, checkpoint, trigger)


def read_late_locations(spark: SparkSession, path: str, hours: int = 1) -> DataFrame:
    """Posts whose location came more than ``hours`` after them, or has not come although that time has passed."""
    arrivals = spark.read.parquet(path)
    latest = F.lit(arrivals.agg(F.max("latest").cast("string")).first()[0]).cast("timestamp_ntz")
    posts = arrivals.where("ind is not null").groupBy("ind").agg(F.min("post_arrived_at").alias("post_arrived_at"), F.min("location_arrived_at").alias("location_arrived_at"))
    return posts.where(F.coalesce("location_arrived_at", latest) > F.col("post_arrived_at") + F.expr(f"INTERVAL {hours} HOURS"))


def start_trend_watch(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Note in which hours each post arrived with which category (records of the pin stream)."""

    def hours(batch: DataFrame) -> DataFrame:
        pins = decode_feed(batch.where(F.col("stream_name") == STREAM_NAMES["pin"]), "pin", keep=("arrival_at",))
        pins = pins.where("ind is not null and category is not null")
        return pins.select("ind", "category", slot_of(wall_micros(F.col("arrival_at")), HOUR).alias("hour")).distinct()

    return start_summaries(records, hours, path, checkpoint, trigger)


def read_trending_categories(spark: SparkSession, path: str, hours: int = TREND_HOURS) -> DataFrame:
    """For every full hour and category: posts of the last ``hours``, those of as many hours before, growth and place.

    A post counts from the hour after it arrives until ``hours`` later, or until it arrives
    again. Adding up these comings and goings gives every hour's count without spreading a
    post over the hours in which it counts.
    """
    seen = spark.read.parquet(path).distinct()
    span = seen.agg(F.min("hour"), F.max("hour")).first()
    if span[0] is None:
        return seen.selectExpr("cast(null as timestamp_ntz) hour", "category", "0L posts", "0L posts_before", "0L growth", "0 place").limit(0)
    again = F.lead("hour").over(Window.partitionBy("ind", "category").orderBy("hour"))
    counted = seen.withColumn("_until", F.least(F.col("hour") + hours * HOUR, again))
    changes = counted.select("category", F.explode(F.array(F.struct("hour", F.lit(1).alias("n")), F.struct(F.col("_until").alias("hour"), F.lit(-1).alias("n")))).alias("c"))
    changes = changes.select("category", (F.col("c.hour") + HOUR).alias("hour"), "c.n").where(F.col("hour") <= span[1] + HOUR)
    every_hour = F.explode(F.sequence(F.lit(span[0] + HOUR), F.lit(span[1] + HOUR), F.lit(HOUR))).alias("hour")
    quiet = seen.select("category").distinct().select("category", every_hour, F.lit(0).alias("n"))
    in_order = Window.partitionBy("category").orderBy("hour")
    posts = changes.unionByName(quiet).groupBy("category", "hour").agg(F.sum("n").alias("n")).withColumn("posts", F.sum("n").over(in_order))
    ranked = posts.withColumn("posts_before", F.lag("posts", hours, 0).over(in_order)).where("posts > 0").withColumn("growth", F.expr("posts - posts_before"))
    place = F.rank().over(Window.partitionBy("hour").orderBy(F.desc("growth")))
    return ranked.select(_wall_clock("hour"), "category", "posts", "posts_before", "growth", place.alias("place"))
