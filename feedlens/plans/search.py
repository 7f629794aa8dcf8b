"""A word index over posts: which posts have a word, how often, and how much it tells.

The index is stored as two tables. ``postings`` has a row per word and post, sorted by
word so that a search reads few row groups; ``words`` tells how many posts have each
word. A search reads only these, never the posts.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

TEXTS = ("title", "description", "tag_list")
WORD = r"[\p{L}\p{M}\p{N}]+"


@arrow_udf(StringType())
def composed(texts: pa.Array) -> pa.Array:
    """Unicode form NFC, in which an accented letter is one character where there is one for it."""
    return pa.array([text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()], pa.string())


def words_of(text: Column) -> Column:
    """The words of a text in lower case: its longest runs of letters, marks and digits."""
    return F.regexp_extract_all(F.lower(composed(text)), F.lit(WORD), F.lit(0))


def postings(pin: DataFrame) -> DataFrame:
    """(word, ind, occurrences) of cleaned pin rows: the highest number of times that one row of the post has the word."""
    rows = pin.where("ind is not null").select("ind", F.concat_ws("\n", *TEXTS).alias("text")).distinct()
    words = rows.select("ind", F.xxhash64("text").alias("_row"), F.explode(words_of(F.col("text"))).alias("word"))
    return words.groupBy("word", "ind", "_row").agg(F.count("*").alias("n")).groupBy("word", "ind").agg(F.max("n").alias("occurrences"))


def write_index(pin: DataFrame, path: str) -> None:
    """Build the index of all posts in ``pin`` and store it in the new folder ``path``."""
    spark = pin.sparkSession
    postings(pin).repartitionByRange("word", "ind").sortWithinPartitions("word", "ind").write.parquet(f"{path}/postings")
    stored = spark.read.parquet(f"{path}/postings")
    stored.groupBy("word").agg(F.count("*").alias("posts_with_word")).write.parquet(f"{path}/words")
    # Posts without any word count too.
    pin.agg(F.count_distinct("ind").alias("posts")).write.parquet(f"{path}/size")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """(word, ind, occurrences, weight) of the stored index; a word weighs more the fewer posts have it."""
    posts = spark.read.parquet(f"{path}/size").first()[0]
    weight = F.col("occurrences") * F.log(F.lit(float(max(posts, 1))) / F.col("posts_with_word"))
    rows = spark.read.parquet(f"{path}/postings").join(spark.read.parquet(f"{path}/words"), "word")
    return rows.select("word", "ind", "occurrences", weight.alias("weight"))


def search(spark: SparkSession, path: str, text: str) -> DataFrame:
    """(ind, score) of the posts that have every word of ``text``, the highest sum of weights first."""
    wanted = spark.range(1).select(F.array_distinct(words_of(F.lit(text)))).first()[0]
    if not wanted:
        return spark.createDataFrame([], "ind int, score double")
    any_word = reduce(Column.__or__, [F.col("word") == word for word in wanted])
    found = read_index(spark, path).where(any_word).groupBy("ind").agg(F.count("*").alias("n"), F.sum("weight").alias("score"))
    return found.where(F.col("n") == len(wanted)).select("ind", "score").orderBy(F.desc("score"), "ind")
