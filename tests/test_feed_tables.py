"""Jobs that keep tables or files: quarantine, backfill, text reports, live posts and column profiles."""

from __future__ import annotations

import json
from functools import reduce

from feedlens.plans import from_tables, tags
from feedlens.plans.cleaning import clean_messages
from feedlens.plans.text_reports import ordered_reports
from feedlens.sources.backfill import replay_rejected_messages, with_sent
from feedlens.sources.tables import  read_topics
from tests.compare import diff, rows_of

MESSAGES = "topic_partition int, topic_offset bigint, value string"


def test_related_tags_count_each_post_once(spark):
    rows = [(1, "b, a"), (1, " a ,,c"), (2, "a,b,b"), (3, "a"), (4, None), (None, "a,b"), (5, "A,b")]
    got = rows_of(tags.related_tags(spark.createDataFrame(rows, "ind int, tag_list string")))
    assert got == {("a", "b", 2, 0.5): 1, ("a", "c", 1, 1 / 3): 1, ("b", "c", 1, 1 / 3): 1, ("A", "b", 1, 1 / 3): 1}


def test_rejected_messages_are_repaired_from_their_source_rows(spark, scratch):
    # Messages made up for the test, all of them deliberately broken.
    values = ['{"IND": 1, "age": 3}', '{"age": 3, "ind" : "2" , "x', '{"ind": 3', '{"ind": 99}]', '{"ind": 99999999999}', "", '{"ind": 2.5}]', '{"ind": x, "Ind": -4}']
    topics = {"user": spark.createDataFrame([(k % 2, k, value) for k, value in enumerate(values)] + [(0, 0, values[0])], MESSAGES)}
    sources = {"user": spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "c"), (-4, "d")], "ind bigint, first_name string")}
    for _ in range(2):
        got = {r.topic_offset: (r.ind, r.value and json.loads(r.value)) for r in replay_rejected_messages(spark, sources, topics, f"{scratch}/sent").collect()}
        row = lambda key, name: (key, {"ind": key, "first_name": name})
        assert got == {0: row(1, "a"), 1: row(2, None), 7: row(-4, "d"), **dict.fromkeys((2, 3, 4, 5, 6), (None, None))}
        extended = with_sent(spark, topics, f"{scratch}/sent")["user"]
        assert sorted(r.ind for r in clean_messages(extended, "user").where("ind is not null").collect()) == [-4, 1, 2]


def test_text_reports_are_in_order(spark, scratch, tables_small):
    rows = ordered_reports(spark, read_topics(spark, tables_small), scratch)
    found = {}
    for r in rows.orderBy("report", "position").collect():
        found.setdefault(r.report, []).append(r.cells)
        assert r.position == len(found[r.report])
    assert len(found) == 9
    years = [int(year) for year, _ in found["users_joined_by_year"]]
    assert years == sorted(years, reverse=True)
    counts = found["category_counts_by_year"]
    for year in {row[0] for row in counts}:
        names = [row[1] for row in counts if row[0] == year and row[1] is not None]
        assert names == sorted(names, reverse=True)
    report = from_tables.users_joined_by_year(spark, tables_small)
    assert {tuple(row) for row in found["users_joined_by_year"]} == {tuple(map(str, row)) for row in report.collect()}
    lines = [r.value for r in spark.newSession().table("users_joined_by_year_text").collect()]
    assert lines == ["year,number_users_joined", *(",".join(row) for row in found["users_joined_by_year"])]
