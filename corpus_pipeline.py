"""From raw documents to training shards: language, near-copies, benchmark passages, mix, shards.

``run(spark, root)`` reads ``<root>/documents.parquet`` and passes it through STAGES.
Each stage takes (spark, documents, root), works on all that the stage before kept, and
returns a table that is written as Parquet and read again for the next. ``root`` also
holds the ``benchmark`` table. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import decontaminate, language, mixing, sharding, simhash
from feedlens.llm.rows import set_aside
from feedlens.sources.tables import read_table
from feedlens.workspace import new_run_folder

MIN_LANGUAGE_CERTAINTY = 0.4


def keep_known_languages(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter and those whose words are not recognised; a clean mix of languages stays.

    The model learns from the documents' own ``lang`` values; if there are none, no
    document can be recognised and none is kept.
    """
    documents, restore = set_aside(documents, "doc_id", "text", "lang")
    model = language.fit(documents, documents.select("doc_id", "lang"))
    found = language.identify(documents, model)
    known = (F.col("language.lang") != language.UNKNOWN) & (F.col("language.certainty") >= MIN_LANGUAGE_CERTAINTY)
    return restore(found.where(known))


def keep_one_of_near_copies(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id."""
    return simhash.drop_near_duplicates(documents)


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    documents, restore = set_aside(documents, "text")
    judged = decontaminate.find_benchmark_passages(documents, read_table(spark, root, "benchmark"))
    return restore(judged.where(~decontaminate.is_contaminated()))


def mix_to_target_weights(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Take each document as often as its source's weight asks for, in the order of the mix."""
    documents, restore = set_aside(documents, "text", "source")
    sized = documents.withColumn("size", mixing.word_count())
    queued = mixing.queue_documents(sized, mixing.cycled_weights(documents))
    return restore(mixing.mixed_documents(queued))


def deal_into_shards(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Add the shard that each document belongs to."""
    return sharding.assign_shards(documents)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("mix", mix_to_target_weights),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The sharded training mix made from the documents under ``root``."""
    documents, folder = read_table(spark, root, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, documents, root).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
