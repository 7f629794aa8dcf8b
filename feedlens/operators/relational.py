"""Relational building blocks for the feed reports.

The feeds repeat records: a post key received m times as a pin and n times as
a geo record yields m x n joined rows, and the reports count those rows. The
operators here compute such counts from per-key multiplicities instead of
materialising the pairs, so a key that carries a large share of all messages
costs one aggregated row per distinct value, not a quadratic join output.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Column of :func:`collapsed`: how many equal rows a row stands for.
ROWS = "_rows"


def keyed_multiplicity(df: DataFrame, key: str, cols: Sequence[str], name: str) -> DataFrame:
    """Rows per (key, *cols) as column ``name``; rows with a NULL key are dropped.

    Partial aggregation runs before the shuffle, so repeated records of a hot
    key collapse on the map side. Rows of :func:`collapsed` count as often as they stand for.
    """
    rows = F.sum(ROWS) if ROWS in df.columns else F.count(F.lit(1))
    return df.where(F.col(key).isNotNull()).groupBy(key, *cols).agg(rows.alias(name))


def collapsed(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Equal rows as one, with their number in ``ROWS``, dealt out by ``key``.

    When several reports aggregate and join the same feed by its key, they can share this:
    kept in memory, it needs no further shuffle for either.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed_multiplicity(df, key, cols, ROWS).repartition(partitions, key)


def of_rows(df: DataFrame, *cols: str | Column) -> DataFrame:
    """``df.select(*cols)`` that keeps the number of rows that each row stands for."""
    return df.select(*cols, *([ROWS] if ROWS in df.columns else []))


def pair_weights(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_cols: Sequence[str],
    right_cols: Sequence[str],
    weight: str = "pairs",
) -> DataFrame:
    """Inner equi-join on ``key`` expressed as weighted value combinations.

    Returns one row per (key, left values, right values) combination with the
    number of joined row pairs it stands for: the product of the two sides'
    multiplicities. Summing ``weight`` over any grouping equals counting the
    rows of ``left.join(right, key)`` under that grouping.
    """
    lw = keyed_multiplicity(left, key, left_cols, "_left_rows")
    rw = keyed_multiplicity(right, key, right_cols, "_right_rows")
    return lw.join(rw, key).select(
        key, *left_cols, *right_cols, (F.col("_left_rows") * F.col("_right_rows")).alias(weight)
    )


def weighted_count(weights: DataFrame, keys: Sequence[str], counted: str, weight: str, name: str) -> DataFrame:
    """Per group of ``keys``: the joined rows whose ``counted`` value is not NULL.

    A group whose ``counted`` values are all NULL is still present, with 0.
    """
    return weights.groupBy(*keys).agg(
        F.sum(F.when(F.col(counted).isNotNull(), F.col(weight)).otherwise(F.lit(0)))
        .cast("long")
        .alias(name)
    )


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int = 1) -> DataFrame:
    """Rows ranked within the first ``k`` of their group, ties kept.

    ``rank() <= k`` plans as a WindowGroupLimit on both sides of the shuffle,
    so each map task forwards only its own leaders of every group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= k).drop("_rank")


def top_overall(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows in one global order (TakeOrderedAndProject; no single-task sort)."""
    return df.orderBy(*order).limit(k)


def rows_at(df: DataFrame, order: Sequence[Column], offset: int = 0, count: int = 1) -> DataFrame:
    """Rows numbered ``offset`` to ``offset + count - 1`` (from 0) in the given order."""
    return df.orderBy(*order).offset(offset).limit(count)


def null_safe_join(
    left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on equal ``cols`` where NULL matches NULL; keeps the left copy of ``cols``."""
    lname, rname = "_nsl", "_nsr"
    cond = reduce(and_, [F.col(f"{lname}.{c}").eqNullSafe(F.col(f"{rname}.{c}")) for c in cols])
    joined = left.alias(lname).join(right.alias(rname), cond, how)
    right_only = [c for c in right.columns if c not in cols]
    return joined.select(
        *[F.col(f"{lname}.{c}").alias(c) for c in left.columns],
        *[F.col(f"{rname}.{c}").alias(c) for c in right_only],
    )
