"""Writing result tables so that a rerun replaces, and a failed run leaves, earlier output.

Each run writes its tables into a folder of its own; only after every write has
succeeded are the table names pointed at the new folders. The names are views in
the catalog, which other sessions see too, and each is replaced in one step. A
failed run therefore leaves all earlier tables, and a retry appends nothing twice.
While the names are switched one after another, a reader of several tables can meet
two runs. Earlier runs' files stay in place.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.workspace import session_conf

# Timestamps stored as INT64 microseconds keep Parquet min/max statistics usable,
# so time-range filters on the written tables skip row groups.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table."""
    counts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def write_tables(tables: dict[str, DataFrame], folder: str, parallel: int = 8) -> dict[str, str]:
    """Write each table as Parquet to ``<folder>/<name>``; returns the paths by name.

    The writes are independent jobs submitted from ``parallel`` threads, so
    small report jobs overlap instead of leaving executors idle between them.
    """
    paths = {name: f"{folder}/{name}" for name in tables}

    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for future in [pool.submit(write, name) for name in tables]:
            future.result()
    return paths


def register(spark: SparkSession, name: str, path: str) -> None:
    """Point the lasting name ``name`` at the Parquet folder ``path``."""
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")


def register_empty(spark: SparkSession, name: str, schema: StructType) -> None:
    """Point the lasting name ``name`` at a table without rows, whose folder may hold no file to read columns from."""
    columns = ", ".join(f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`" for field in schema)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {columns} WHERE false")


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write every table under ``folder``, then register all names; returns their row counts.

    ``folder`` should be new for each run (see :func:`feedlens.workspace.new_run_folder`).
    """
    with session_conf(spark, WRITE_SETTINGS):
        paths = write_tables(tables, folder)
    for name, path in paths.items():
        register(spark, name, path)
    return table_counts({name: spark.read.parquet(path) for name, path in paths.items()})
