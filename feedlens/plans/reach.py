"""How many people post: distinct posters per month and category, from small daily summaries.

A summary is a sketch of the poster names of one day and category. Sketches can be merged,
so months are computed from the stored days alone, and new messages only add summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.times import utc_date

#: Sketches of 2^14 counters are off by less than 2.5 % in 999 of 1000 cases.
SKETCH_BITS = 14


def daily_posters(geo: DataFrame, pin: DataFrame) -> DataFrame:
    """(day, category, posters): a sketch of the poster names among joined geo and pin rows, days in UTC."""
    placed = geo.where("ind is not null and timestamp is not null").select("ind", utc_date(F.col("timestamp")).alias("day")).distinct()
    posted = pin.where("ind is not null").select("ind", "category", "poster_name").distinct()
    return placed.join(posted, "ind").groupBy("day", "category").agg(F.hll_sketch_agg("poster_name", SKETCH_BITS).alias("posters"))


def add_daily_posters(new: dict[str, DataFrame], earlier: dict[str, DataFrame] | None, path: str) -> None:
    """Add what new cleaned ``geo`` and ``pin`` rows contribute to the summaries stored at ``path``.

    ``earlier`` holds the rows added before: a new pin can belong to a location that came
    earlier, and the other way round. Adding the same rows again changes no result.
    """
    summaries = daily_posters(new["geo"], new["pin"] if earlier is None else earlier["pin"].unionByName(new["pin"]))
    if earlier is not None:
        summaries = summaries.unionByName(daily_posters(earlier["geo"], new["pin"]))
    summaries.write.mode("append").parquet(path)


def poster_reach(spark: SparkSession, path: str) -> DataFrame:
    """Approximate number of posters per month and category, from the stored summaries."""
    month = F.trunc("day", "month").alias("month")
    merged = spark.read.parquet(path).groupBy(month, "category").agg(F.hll_union_agg("posters").alias("posters"))
    return merged.select("month", "category", F.hll_sketch_estimate("posters").alias("posters"))
