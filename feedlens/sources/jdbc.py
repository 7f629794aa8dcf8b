"""Relational database tables read in parallel key ranges.

The post service keeps its rows in a relational database. Instead of fetching
one row per request, the extract reads the whole table with ``numPartitions``
concurrent range queries on the key. Spark's range predicates cover the whole
key line (the first range also takes NULL keys and everything below the lower
bound, the last everything above the upper bound), so no row is lost or read
twice whatever bounds are used; reading the bounds first only balances the
ranges. The JDBC driver of the database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """(min, max) of ``column``, computed by the database."""
    bounds = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) key_bounds"
    row = spark.read.jdbc(url, bounds, properties=properties or {}).first()
    values = {name.lower(): value for name, value in row.asDict().items()}
    return values["lo"], values["hi"]


def read_key_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: dict | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """All rows and columns of ``table``, read as ``num_partitions`` parallel key ranges."""
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, column, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "errorifexists") -> None:
    """Store ``df`` as a database table (used to seed a stand-in for the service's tables)."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})
