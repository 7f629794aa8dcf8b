"""Sources, sinks and producers: round trips, reruns and envelope contents."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from feedlens.sources import delimited, publish
from feedlens.sources.tables import read_sources
from tests.compare import rows_of


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    # Rows made up for the test: spaces, accents, quotes, commas, empty text and NULLs.
    rows = [(1, " Ada ", "Lée", 30, dt.datetime(2016, 4, 23, 10, 17, 10)), (2, "", None, None, None), (3, 'Bo "B", Jr', "Ø", -1, dt.datetime(2020, 1, 1, 0, 0, 0, 5))]
    df = spark.createDataFrame(rows, "ind long, first_name string, last_name string, age long, date_joined timestamp_ntz")
    path = f"{scratch}/users_csv"
    delimited.write_csv(df, path)
    back = delimited.read_csv(spark, path)
    assert back.dtypes == [(c, "string") for c in df.columns]
    got = sorted(back.collect(), key=lambda r: int(r.ind))
    assert [(r.ind, r.first_name, r.last_name, r.age) for r in got] == [
        ("1", " Ada ", "Lée", "30"),
        ("2", "", None, None),
        ("3", 'Bo "B", Jr', "Ø", "-1"),
    ]
    assert got[0].date_joined.startswith("2016-04-23 10:17:10") and got[1].date_joined is None


def test_envelopes_parse_to_the_source_rows(spark, tables_odd):
    sources = read_sources(spark, tables_odd)
    env = publish.topic_envelopes(sources).where("feed = 'geo'").collect()
    stream = publish.stream_envelopes(sources, partition_key="ind").where("feed = 'user'").collect()
    geo = {r.ind: r for r in sources["geo"].collect()}
    user = {r.ind: r for r in sources["user"].collect()}
    assert len(env) == len(geo) and len(stream) == len(user)
    for row in env:
        parsed = json.loads(row.envelope)
        (record,) = parsed["records"]
        value, src = record["value"], geo[row.ind]
        assert set(value) == {"ind", "timestamp", "latitude", "longitude", "country"}
        assert value["latitude"] == src.latitude and value["country"] == src.country
        ts = src.timestamp
        want = None if ts is None else ts.strftime("%Y-%m-%d %H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "")
        assert value["timestamp"] == want
    for row in stream:
        parsed = json.loads(row.envelope)
        assert set(parsed) == {"StreamName", "Data", "PartitionKey"}
        assert parsed["StreamName"] == "post-user-feed" and parsed["PartitionKey"] == str(row.ind)
        src = user[row.ind]
        assert parsed["Data"]["last_name"] == src.last_name and parsed["Data"]["age"] == src.age


def test_runs_of_the_producer_never_share_record_ids(spark, tables_small, scratch):
    sources = read_sources(spark, tables_small)
    runs = [publish.publish_sampled_records(spark, sources, 20, scratch, seed) for seed in (1, 2)]
    records = spark.read.parquet(scratch)
    assert records.count() == records.select("stream_name", "shard_id", "sequence_number").distinct().count()
    assert records.where(F.col("sequence_number").try_cast("decimal(38,0)").isNull()).count() == 0
    assert sum(publish.published_records(spark, scratch, run).count() for run in runs) == records.count()
