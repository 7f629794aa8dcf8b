"""Delimited text (CSV) exports and reads, every column as text.

Spark's CSV reader turns a field equal to its NULL text into NULL, quoted or
not, so with the default NULL text (the empty string) an empty value cannot
survive a round trip. Exports therefore write NULL as ``\\N`` and the reader
takes the same marker; pass ``null_text=""`` to read files that mark NULL with
empty fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NULL_TEXT = "\\N"

# Keep spaces around values, and write times with full microseconds.
WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, sep: str = ",", null_text: str = NULL_TEXT) -> None:
    """Write ``df`` as header-row CSV files under a new folder ``path``; NULL as ``null_text``."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).option("sep", sep).option(
        "nullValue", null_text
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, header: bool = True, sep: str = ",", null_text: str = NULL_TEXT
) -> DataFrame:
    """Read delimited text with a header row; every column is a string, values untrimmed."""
    return (
        spark.read.option("header", str(header).lower())
        .option("nullValue", null_text)
        .option("sep", sep)
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .option("multiLine", "true")
        .csv(path)
    )
