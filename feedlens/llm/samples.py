"""Bounded, repeatable samples of labelled documents for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A label value rarer than this in a sample still gives so many rows, or all it has.
LEAST_ROWS = 200
#: Of a label with more values than this, only the most frequent are sampled.
MOST_VALUES = 1_000


def fold(key: str, folds: int) -> Column:
    """A key's fold number from the CRC-32 of its text; null for a null key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int) -> DataFrame:
    """About ``rows`` (text, label) rows, the same ones on every run, with every value of the label among them.

    labels: doc_id and ``label``. Rows without an id, a label or a text are left out.
    Each value gives its share of ``rows``, so that common values keep their
    proportions, but at least LEAST_ROWS, or less where all values together would then
    give over ``rows`` more. Values beyond the MOST_VALUES most frequent give none. Texts of up to ``max_chars`` are drawn by
    the hash of their id. Only a value with too few of them also gives longer ones,
    up to twice as long first. A longer text takes the place of several, which bounds
    what the driver holds; a value's shortest text is taken however long it is.
    """
    labelled = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label"))
    lengths = documents.where(F.col("text").isNotNull()).groupBy("doc_id").agg(F.min(F.length("text")).alias("length"))
    places = F.pow(F.lit(2), F.greatest(F.lit(0), F.ceil(F.log2(F.col("length") / max_chars))))
    known = lengths.join(labelled, "doc_id").withColumn("places", places).checkpoint()

    of_value = Window.partitionBy("label")
    shorter = of_value.orderBy("places").rowsBetween(Window.unboundedPreceding, -1)
    share = F.sum("n").over(of_value) / F.sum("n").over(Window.partitionBy())
    taken = F.coalesce(F.sum(F.col("n") * F.col("places")).over(shorter), F.lit(0))
    sizes = known.groupBy("label", "places").agg(F.count("*").alias("n"), F.min(F.struct("length", "doc_id")).alias("shortest"))
    frequency = Window.orderBy(F.desc("_of_label"), "label")
    sizes = sizes.withColumn("_of_label", F.sum("n").over(of_value)).withColumn("_place", F.dense_rank().over(frequency)).where(F.col("_place") <= MOST_VALUES)
    least = F.least(F.lit(LEAST_ROWS), rows / F.max("_place").over(Window.partitionBy()))
    rates = sizes.select(
        "label",
        "places",
        ((F.greatest(least, rows * share) - taken) / (F.col("n") * F.col("places"))).alias("rate"),
        F.when(taken == 0, F.col("shortest.doc_id")).alias("always"),
    )
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) < F.col("rate")
    ids = known.join(F.broadcast(rates), ["label", "places"]).where(drawn | (F.col("doc_id") == F.col("always"))).select("doc_id", "label")
    shortest = F.min(F.struct(F.length("text").alias("length"), "text"))["text"]
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(ids), "doc_id")
    return texts.groupBy("doc_id").agg(shortest.alias("text"), F.min("label").alias("label")).orderBy("doc_id").select("text", "label")
