"""How people post: bursts, growing audiences and neighbours, over cleaned pin and geo rows.

Repeated messages are collapsed before rows meet, and the posts of one poster are worked
through in stretches of time, so an account with a large share of all posts is shared out
over many tasks.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.pauses import DAY, active_slots, session_starts, slot_of

EARTH_RADIUS_KM = 6371.0
NEARBY_KM = 25.0
#: Stretches of time in which a poster's posts are compared one by one.
GROWTH_SLOT = 30 * DAY


def dated_posts(geo: DataFrame, pin: DataFrame, *columns: str) -> DataFrame:
    """Distinct (ind, ``at``, poster_name, ...) of joined geo and pin rows that have a time and a poster; ``at`` in microseconds."""
    placed = geo.where("ind is not null and timestamp is not null").select("ind", F.unix_micros("timestamp").alias("at")).distinct()
    posted = pin.where("ind is not null and poster_name is not null").select("ind", "poster_name", *columns).distinct()
    return placed.join(posted, "ind")


def posting_sessions(geo: DataFrame, pin: DataFrame, pause: int = DAY) -> DataFrame:
    """Each poster's bursts of posts without a pause longer than ``pause`` microseconds, with their number of posts."""
    posts = dated_posts(geo, pin)
    slots = session_starts(active_slots(posts, ["poster_name"], pause), ["poster_name"], pause)
    ends = slots.groupBy("poster_name", "session_start").agg(F.max("last").alias("session_end"))
    inside = posts.withColumn("slot", slot_of(F.col("at"), pause)).join(slots.select("poster_name", "slot", "session_start"), ["poster_name", "slot"])
    counts = inside.select("poster_name", "session_start", "ind").distinct().groupBy("poster_name", "session_start").agg(F.count("*").alias("posts"))
    return ends.join(counts, ["poster_name", "session_start"]).select(
        "poster_name",
        F.timestamp_micros("session_start").alias("session_start"),
        F.timestamp_micros("session_end").alias("session_end"),
        "posts",
    )


def follower_growth(geo: DataFrame, pin: DataFrame) -> DataFrame:
    """Each distinct post with the last follower count known before it, and the change since.

    The last count is that of the latest earlier moment with a known one, the highest if
    there are several. It is looked for within the post's stretch of time first, then in
    the sums of earlier stretches.
    """
    posts = dated_posts(geo, pin, "follower_count").withColumn("slot", slot_of(F.col("at"), GROWTH_SLOT))
    known = F.when(F.col("follower_count").isNotNull(), F.struct("at", "follower_count"))
    earlier = Window.partitionBy("poster_name", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    slots = posts.groupBy("poster_name", "slot").agg(F.max(known).alias("_last"))
    before = Window.partitionBy("poster_name").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("poster_name", "slot", F.max("_last").over(before).alias("_before"))
    found = posts.withColumn("_within", F.max(known).over(earlier)).join(slots, ["poster_name", "slot"])
    last = F.coalesce("_within", "_before")["follower_count"]
    return found.select(
        "ind",
        "poster_name",
        F.timestamp_micros("at").alias("timestamp"),
        "follower_count",
        last.alias("followers_before"),
        (F.col("follower_count").cast("bigint") - last).alias("growth"),
    )


def nearby_posts(geo: DataFrame, km: float = NEARBY_KM) -> DataFrame:
    """Pairs of posts made at most ``km`` kilometres apart, over the earth's surface.

    Positions are points in space, dealt into cubes whose edge is the greatest distance.
    A neighbour lies in the same cube or in one that touches it, also across the 180th
    meridian and the poles. Each pair of touching cubes is compared once.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    valid = "ind is not null and abs(latitude) <= 90 and abs(longitude) <= 180"
    positions = geo.select("ind", "coordinates.*").where(valid).distinct()
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = positions.select("ind", *((value * EARTH_RADIUS_KM).alias(name) for name, value in axes.items()))
    cubes = [F.floor(F.col(name) / km) for name in axes]
    left = points.select(F.struct("ind", *axes).alias("a"), *(cube.alias(f"c{name}") for name, cube in zip(axes, cubes, strict=True)))

    touching = [offset for offset in product((-1, 0, 1), repeat=3) if offset >= (0, 0, 0)]
    reached = F.explode(F.array(*(F.struct(*((cube + d).alias(f"c{name}") for name, cube, d in zip(axes, cubes, offset, strict=True)), F.lit(offset == (0, 0, 0)).alias("own")) for offset in touching)))
    right = points.select(F.struct("ind", *axes).alias("b"), reached.alias("_to")).select("b", "_to.*")

    pairs = left.join(right, [f"c{name}" for name in axes]).where("a.ind != b.ind and (not own or a.ind < b.ind)")
    chord = F.sqrt(sum((F.col(f"a.{name}") - F.col(f"b.{name}")) ** 2 for name in axes))
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    near = pairs.select(F.least("a.ind", "b.ind").alias("ind_a"), F.greatest("a.ind", "b.ind").alias("ind_b"), distance.alias("distance_km"))
    return near.where(F.col("distance_km") <= km).groupBy("ind_a", "ind_b").agg(F.min("distance_km").alias("distance_km"))
