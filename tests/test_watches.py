"""Stream watches against plain loops over all records, and after restarts and repeated deliveries."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedlens.schemas import RECORD_LOG_SCHEMA, STREAM_NAMES
from feedlens.streaming import watches
from feedlens.streaming.ingest import decode_feed
from tests.compare import diff, rows_of

HOUR = dt.timedelta(hours=1)


def plain_silences(records) -> set[tuple]:
    times, found = defaultdict(set), set()
    for r in records.select("stream_name", "shard_id", "arrival_at").collect():
        times[r.stream_name, r.shard_id].add(r.arrival_at)
    now = max(max(own) for own in times.values())
    for shard, own in times.items():
        own = sorted(own)
        for a, b in [*zip(own, own[1:], strict=False), (own[-1], None)]:
            if (b or now) - a > HOUR:
                found.add((*shard, a, b, ((b or now) - a) // dt.timedelta(seconds=1)))
    return found


def plain_late_locations(records) -> set[tuple]:
    first = {"pin": {}, "geo": {}}
    for feed, own in first.items():
        rows = decode_feed(records.where(F.col("stream_name") == STREAM_NAMES[feed]), feed, keep=("arrival_at",))
        for r in rows.where("ind is not null").select("ind", "arrival_at").collect():
            own[r.ind] = min(own.get(r.ind, r.arrival_at), r.arrival_at)
    now = records.agg(F.max("arrival_at")).first()[0]
    return {(ind, at, first["geo"].get(ind)) for ind, at in first["pin"].items() if first["geo"].get(ind, now) - at > HOUR}


def plain_trends(records) -> set[tuple]:
    pins = decode_feed(records.where(F.col("stream_name") == STREAM_NAMES["pin"]), "pin", keep=("arrival_at",))
    rows = pins.where("ind is not null and category is not null").select("ind", "category", "arrival_at").collect()
    floor = lambda at: at.replace(minute=0, second=0, microsecond=0)
    hour, last, found = floor(min(r.arrival_at for r in rows)) + HOUR, floor(max(r.arrival_at for r in rows)) + HOUR, set()
    while hour <= last:
        posts = [defaultdict(set), defaultdict(set)]
        for r in rows:
            for k in (0, 1):
                if hour - 24 * (k + 1) * HOUR <= r.arrival_at < hour - 24 * k * HOUR:
                    posts[k][r.category].add(r.ind)
        growth = {c: len(own) - len(posts[1][c]) for c, own in posts[0].items()}
        found |= {(hour, c, len(posts[0][c]), len(posts[1][c]), g, 1 + sum(other > g for other in growth.values())) for c, g in growth.items()}
        hour += HOUR
    return found


def test_findings_while_the_stream_runs(spark, scratch):
    """Records made up for the test. They arrive in three deliveries, the last one late and with a new checkpoint."""

    def deliver(number, *arrivals):
        rows = [(str(n), STREAM_NAMES[feed], shard, "test", dt.datetime(2024, 3, 10, hour, minute), bytearray(b'{"%s": 7, "category": "art"}' % (b"index" if feed == "pin" else b"ind")))
                for n, (feed, shard, hour, minute) in enumerate(arrivals)]
        log = f"{scratch}/log{number}"
        spark.createDataFrame(rows, "sequence_number string, stream_name string, shard_id string, partition_key string, arrival_at timestamp_ntz, data binary").write.parquet(log)
        for start, name in ((watches.start_shard_watch, "shards"), (watches.start_location_watch, "locations"), (watches.start_trend_watch, "trends")):
            start(spark.readStream.schema(RECORD_LOG_SCHEMA).parquet(log), f"{scratch}/{name}", f"{scratch}/ck/{name}{number}", {"availableNow": True}).awaitTermination()
        silent = {(r.shard_id, r.silent_from.hour, r.silent_until and r.silent_until.hour, r.silent_seconds) for r in watches.read_silent_shards(spark, f"{scratch}/shards").collect()}
        late = [(r.ind, r.location_arrived_at and r.location_arrived_at.hour) for r in watches.read_late_locations(spark, f"{scratch}/locations").collect()]
        return silent, late

    assert deliver(0, ("pin", "a", 1, 0), ("user", "b", 2, 0), ("user", "b", 2, 0)) == (set(), [])
    assert deliver(1, ("user", "b", 3, 0), ("user", "b", 2, 0)) == ({("a", 1, None, 7200)}, [(7, None)])
    assert deliver(2, ("geo", "a", 2, 30), ("pin", "a", 1, 0), ("pin", "a", 2, 20)) == ({("a", 1, 2, 4800)}, [(7, 2)])
    assert sorted((r.hour.hour, r.posts, r.growth) for r in watches.read_trending_categories(spark, f"{scratch}/trends").collect()) == [(2, 1, 1), (3, 1, 1)]
