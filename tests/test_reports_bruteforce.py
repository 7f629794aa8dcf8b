"""Reports against plain-Python versions written from the cleaning and report rules.

The messages are parsed with the json module (numbers kept as written), the
rules are applied row by row, and the joins are done as nested loops, so the
check shares no code with the Spark plans or the DuckDB statements.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pytest

from feedlens.plans import from_tables
from feedlens.sources.tables import read_table

INTEGER = re.compile(r"^([+-]?[0-9]+)(\.[0-9]+)?$")
LOCAL_TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$")
PLACEHOLDERS = {
    "No description available Story format",
    "No description available",
    "Untitled",
    "No Title Data Available",
    "User Info Error",
    "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
    "Image src error.",
}


def parse(value):
    try:
        obj = json.loads(value, parse_int=str, parse_float=str)
    except ValueError:
        return {}
    return obj if isinstance(obj, dict) else {}


def field(obj, name):
    value = obj.get(name)
    return value if value is None or isinstance(value, str) else json.dumps(value)


def integer(text):
    match = INTEGER.match(text.strip(" ")) if text is not None else None
    if not match:
        return None
    value = int(match.group(1))
    return value if -(2**31) <= value < 2**31 else None


def local_time(text):
    if text is None or not LOCAL_TIME.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("T", " ")[:26])
    except ValueError:
        return None


def band(age):
    if age is None:
        return None
    return "18-24" if age <= 25 else "25-35" if age <= 35 else "35-50" if age <= 50 else "50+"


def lower_median(values):
    return sorted(values)[math.ceil(len(values) / 2) - 1] if values else None


@pytest.fixture(scope="module")
def feeds(spark, tables_odd):
    def values(table):
        return [r.value for r in read_table(spark, tables_odd, table).select("value").collect()]

    pins = defaultdict(list)
    for obj in map(parse, values("pin_topic")):
        followers = field(obj, "follower_count")
        if followers is not None:
            followers = integer(followers.replace("k", "000").replace("M", "000000"))
        category, poster = field(obj, "category"), field(obj, "poster_name")
        key = integer(field(obj, "index"))
        if key is not None:
            pins[key].append(
                (None if category in PLACEHOLDERS else category, None if poster in PLACEHOLDERS else poster, followers)
            )
    geos = [
        (integer(field(o, "ind")), field(o, "country"), local_time(field(o, "timestamp")))
        for o in map(parse, values("geo_topic"))
    ]
    users = [
        (integer(field(o, "ind")), integer(field(o, "age")), local_time(field(o, "date_joined")))
        for o in map(parse, values("user_topic"))
    ]
    return pins, geos, users


def spark_rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_top_category_by_country(spark, tables_odd, feeds):
    pins, geos, _ = feeds
    counts, groups = Counter(), set()
    for key, country, _ in geos:
        for category, _, _ in pins.get(key, []):
            groups.add((country, category))
            counts[(country, category)] += category is not None
    best = defaultdict(int)
    for country, category in groups:
        best[country] = max(best[country], counts[(country, category)])
    want = Counter(g for g in groups if counts[g] == best[g[0]])
    assert spark_rows(from_tables.top_category_by_country(spark, tables_odd)) == want


def test_top_posters(spark, tables_odd, feeds):
    pins, geos, _ = feeds
    rows = {(country, poster, followers) for key, country, _ in geos for _, poster, followers in pins.get(key, [])}
    best = {}
    for country, _, followers in rows:
        if followers is not None:
            best[country] = max(best.get(country, followers), followers)
    want = Counter(r for r in rows if r[0] not in best or r[2] == best[r[0]])
    assert spark_rows(from_tables.top_poster_by_country(spark, tables_odd)) == want
    order = lambda r: (r[2] is None, -(r[2] or 0), r[0] is None, r[0] or "", r[1] is None, r[1] or "")
    assert spark_rows(from_tables.top_poster_overall(spark, tables_odd)) == Counter([min(rows, key=order)])


def test_median_followers(spark, tables_odd, feeds):
    pins, _, users = feeds
    by_band, by_band_year = defaultdict(list), defaultdict(list)
    for key, age, joined in users:
        for _, _, followers in pins.get(key, []):
            by_band[band(age)].append(followers)
            if joined is not None and 2015 <= joined.year <= 2020:
                by_band_year[(band(age), joined.year)].append(followers)
    want = Counter((b, lower_median([f for f in v if f is not None])) for b, v in by_band.items())
    assert spark_rows(from_tables.median_followers_by_age_group(spark, tables_odd)) == want
    want = Counter((*k, lower_median([f for f in v if f is not None])) for k, v in by_band_year.items())
    assert spark_rows(from_tables.median_followers_by_age_and_join_year(spark, tables_odd)) == want
