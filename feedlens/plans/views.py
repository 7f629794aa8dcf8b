"""Running SQL text over DataFrames named as session views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name and run ``sql``.

    The statement may use CTEs and nested derived tables; Catalyst plans it
    together with the DataFrames' own plans, so filters and column pruning
    still reach their scans.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
