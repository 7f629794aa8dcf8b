"""Exact weighted lower median with a bounded amount of data per task.

The median reports weigh every follower count by the number of joined row
pairs it stands for. Replicating values by weight would rebuild the quadratic
join, and ``percentile_approx`` takes no weights, so the median is found
exactly in two passes over 16-bit value buckets:

1. Sum the weights per (group, value >> 16). A group has at most 65,536 such
   buckets for 32-bit values; a running sum over them finds the bucket that
   holds the ceil(W/2)-th unit of weight.
2. Keep only that bucket's values (at most 65,536 per group) and run the same
   search over them.

Every window therefore sorts at most 65,536 rows of one group, whatever the
input size, and the only shuffles carry pre-aggregated rows. The answer is the
exact lower median: with n weighted values sorted ascending, the ceil(n/2)-th.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.relational import null_safe_join

BUCKET_BITS = 16


def _pick(df: DataFrame, groups: Sequence[str], order: str, weight: str, target: str) -> DataFrame:
    """Rows where the running weight (by ``order`` within the group) first reaches ``target``."""
    running = (
        Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = df.withColumn("_upto", F.sum(weight).over(running))
    return df.where((F.col("_upto") >= F.col(target)) & (F.col("_upto") - F.col(weight) < F.col(target)))


def median_by_group(
    df: DataFrame, groups: Sequence[str], value: str, weight: str, out: str
) -> DataFrame:
    """Every group present in ``df`` with its weighted lower median (NULL when it has no values).

    Each row counts ``weight`` times (rows with non-positive weight are
    ignored). The (group, value) weights are aggregated once and every later
    step reads that aggregate: NULL values form a bucket of their own that
    keeps their group in the result without counting towards its median.
    """
    groups = list(groups)
    base = (
        df.where(F.col(weight) > 0)
        .groupBy(*groups, value)
        .agg(F.sum(weight).alias("_w"))
        .withColumn("_bucket", F.shiftright(F.col(value), BUCKET_BITS))
    )
    counted = F.when(F.col("_bucket").isNotNull(), F.col("_bw")).otherwise(F.lit(0))
    in_group = Window.partitionBy(*groups)
    running = in_group.orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    buckets = (
        base.groupBy(*groups, "_bucket")
        .agg(F.sum("_w").alias("_bw"))
        .select(
            *groups,
            "_bucket",
            counted.alias("_kw"),
            F.sum(counted).over(in_group).alias("_total"),
            F.sum(counted).over(running).alias("_upto"),
        )
    )
    target = ((F.col("_total") + 1) / 2).cast("long")
    crossing = (
        F.col("_bucket").isNotNull()
        & (F.col("_upto") >= target)
        & (F.col("_upto") - F.col("_kw") < target)
    )
    no_values = (F.col("_total") == 0) & F.col("_bucket").isNull()
    # Exactly one row per group: the bucket holding the median, or the NULL bucket.
    chosen = buckets.where(crossing | no_values).select(
        *groups, "_bucket", (target - (F.col("_upto") - F.col("_kw"))).alias("_need")
    )
    # No filter on ``base`` here: a filter would be pushed into the aggregate's input and
    # stop this branch from reusing the aggregate computed for ``buckets``. NULL
    # values sit in the NULL bucket, which never matches a chosen bucket.
    candidates = null_safe_join(base, chosen.where(F.col("_bucket").isNotNull()), [*groups, "_bucket"])
    medians = _pick(candidates, groups, value, "_w", "_need").select(*groups, F.col(value).alias(out))
    return null_safe_join(chosen.select(*groups), medians, groups, "left")


def weighted_lower_median(
    df: DataFrame, groups: Sequence[str], value: str, weight: str, out: str
) -> DataFrame:
    """Per group with at least one non-NULL value: the weighted lower median of ``value``."""
    return median_by_group(df, groups, value, weight, out).where(F.col(out).isNotNull())
