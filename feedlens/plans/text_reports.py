"""The nine reports as text files for readers, each in its published order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.plans.batch import write_cleaned
from feedlens.plans.reports import all_reports, report_order
from feedlens.plans.tables_out import write_tables
from feedlens.sources.delimited import write_csv


def numbered(name: str, report: DataFrame) -> DataFrame:
    """A report with each row's position in the published order, from 1.

    A report has a row per group, not per message, and goes to one file, so one task numbers it.
    """
    position = F.row_number().over(Window.orderBy(*report_order(name, report))).cast("bigint")
    return report.select(position.alias("position"), *report.columns)


def ordered_reports(spark: SparkSession, topics: dict[str, DataFrame], run_folder: str) -> DataFrame:
    """Write each report as one CSV file with a header; rows (report, position, cells as text).

    ``run_folder`` must be new for each run. When all files are complete, the view
    ``<report>_text`` is pointed at the report's new lines.
    """
    with all_reports(*write_cleaned(spark, topics, f"{run_folder}/cleaned")) as reports:
        paths = write_tables({name: numbered(name, report) for name, report in reports.items()}, f"{run_folder}/numbered")
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    for name, table in tables.items():
        write_csv(table.coalesce(1).sortWithinPartitions("position").drop("position"), f"{run_folder}/text/{name}")
    for name in tables:
        spark.sql(f"CREATE OR REPLACE VIEW `{name}_text` AS SELECT * FROM text.`{run_folder}/text/{name}`")
    cells = [
        table.select(F.lit(name).alias("report"), "position", F.array(*(F.col(c).cast("string") for c in table.columns[1:])).alias("cells"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, cells)
