"""Seeded draws of post keys that pick the same key in every feed, and keys by position.

Draw ``i`` takes the first 15 hex digits of MD5('<seed>:<i>') as an integer h
and picks the key at position h mod K in ascending key order, K being the
number of keys. The draw depends only on the seed, the draw number and the set
of keys, not on how the tables are split or stored.

Positions come from :func:`key_ordinals`, which numbers keys without a global
sort in one task: approximate quantiles of the keys cut them into buckets of
about ``KEYS_PER_BUCKET`` keys each (at most ``MAX_BUCKETS`` buckets), a
running sum over the bucket sizes gives each bucket's first position, and keys
are numbered within their bucket only. Quantile edges keep buckets balanced
however the keys cluster; the bucket table is small enough to broadcast.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEYS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 65_536
QUANTILE_ACCURACY = 100_000


def draw_hash(seed: int, draw: Column) -> Column:
    """Integer value of the first 15 hex digits of MD5('<seed>:<draw>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), draw.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _bucket_by_quantiles(keys: DataFrame, key: str, buckets: int) -> DataFrame:
    """``keys`` with a ``_bucket`` number from approximate quantile edges of ``key``.

    Keys are compared as doubles for bucketing only; the mapping is monotone,
    so numbering within buckets by the exact key stays correct for any bigint.
    """
    as_double = keys.withColumn("_key_double", F.col(key).cast("double"))
    if buckets <= 1:
        return as_double.withColumn("_bucket", F.lit(0.0))
    probabilities = [i / buckets for i in range(1, buckets)]
    edges = as_double.agg(
        F.percentile_approx("_key_double", probabilities, QUANTILE_ACCURACY).alias("edges")
    ).first()["edges"]
    splits = [-math.inf, *sorted(set(edges)), math.inf]
    return Bucketizer(splits=splits, inputCol="_key_double", outputCol="_bucket").transform(as_double)


def key_ordinals(
    keys: DataFrame, key: str, keys_per_bucket: int = KEYS_PER_BUCKET, max_buckets: int = MAX_BUCKETS
) -> tuple[DataFrame, int]:
    """(key, ordinal) with ordinals 0..K-1 in ascending order of unique, non-NULL keys; and K."""
    keys = keys.where(F.col(key).isNotNull()).select(key)
    total = keys.count()
    if total == 0:
        return keys.select(key, F.lit(0).cast("long").alias("ordinal")).limit(0), 0
    buckets = min(max_buckets, max(1, math.ceil(total / keys_per_bucket)))
    bucketed = _bucket_by_quantiles(keys, key, buckets)
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # At most max_buckets rows: the running sum over them is a small single-task window.
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = sizes.select("_bucket", (F.sum("_size").over(running) - F.col("_size")).alias("_start"))
    within = Window.partitionBy("_bucket").orderBy(key)
    numbered = bucketed.join(F.broadcast(starts), "_bucket").select(
        key, (F.col("_start") + F.row_number().over(within) - 1).cast("long").alias("ordinal")
    )
    return numbered, total


def rows_at_key_positions(df: DataFrame, key: str, offset: int = 0, count: int = 1) -> DataFrame:
    """Rows numbered ``offset`` to ``offset + count - 1`` (from 0) in ascending order of unique ``key``, in that order."""
    numbered, _ = key_ordinals(df.select(key), key)
    wanted = numbered.where((F.col("ordinal") >= offset) & (F.col("ordinal") < offset + count)).select(key)
    return df.join(wanted, key, "left_semi").orderBy(key)


def draw_keys(spark: SparkSession, keys: DataFrame, key: str, n: int, seed: int = 100) -> DataFrame:
    """(draw, key) for draws 0..n-1, keys drawn with replacement."""
    ordinals, total = key_ordinals(keys, key)
    draws = spark.range(n).select(F.col("id").alias("draw"))
    if total == 0:
        return draws.select("draw", F.lit(None).cast("long").alias(key)).limit(0)
    positions = draws.select("draw", F.pmod(draw_hash(seed, F.col("draw")), F.lit(total)).alias("ordinal"))
    return positions.join(ordinals, "ordinal").select("draw", key)


def sample_aligned(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    keys: dict[str, str],
    n: int,
    seed: int = 100,
    anchor: str = "pin",
) -> DataFrame:
    """(draw, feed, ind): for every draw, the drawn key in each feed whose table holds it.

    Keys are drawn from the ``anchor`` feed's table; every table's key column
    must be unique. A feed without a row for the drawn key gives no row.
    """
    drawn = draw_keys(spark, tables[anchor], keys[anchor], n, seed).withColumnRenamed(keys[anchor], "ind")
    parts = []
    for feed, table in tables.items():
        present = table.select(F.col(keys[feed]).alias("ind")).where(F.col("ind").isNotNull())
        parts.append(drawn.join(present, "ind", "left_semi").select("draw", F.lit(feed).alias("feed"), "ind"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
