"""Mix document sources to target weights by weighted fair queueing.

Every source's documents line up in a repeatable random order. A document is due at
its source's cumulative tokens, itself included, divided by the source's weight:
its virtual finish time. Taking documents in order of that time until the budget is
spent serves every source in proportion to its weight at each point of the mix. A
source that runs out lines up again, up to a fixed number of passes; after that its
share falls to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.rows import columns_of, row_hash
from feedlens.sources.tables import read_table

MAX_PASSES = 3
WEIGHTS = (1, 2, 3)
ROWS_PER_SLICE = 50_000


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint"), F.lit(0).cast("bigint"))


def _source_key(source: str = "source") -> Column:
    """A text that is never null and differs for a null and an empty source."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Give the distinct sources ``weights`` in turn, in code point order with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().select("source", F.get(F.array(*map(F.lit, weights)), place % len(weights)).alias("weight"))


def source_targets(sizes: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target``: the tokens each source gives to a mix as large as all sources together.

    sizes: source, source_size, weight; one row per source. A source gives at most
    ``max_passes`` times its size, and what it can't give is shared by weight among
    the rest. With the sources in the order in which they run out, running totals
    give the virtual time at which the budget is spent.
    """
    everything = Window.partitionBy()
    by_end = Window.orderBy("_ends", F.col("source").asc_nulls_last())
    ended = by_end.rowsBetween(Window.unboundedPreceding, -1)
    most = F.col("source_size") * max_passes
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(ended), F.lit(0))
    active = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ended), F.lit(0))
    return (
        sizes.withColumn("_ends", most / F.col("weight"))
        .withColumn("_time", left / active)
        .withColumn("_place", F.row_number().over(by_end))
        .withColumn("_spent", F.min(F.when(F.col("_time") <= F.col("_ends"), F.struct("_place", "_time"))).over(everything)["_time"])
        .withColumn("target", F.least(most.cast("double"), F.col("weight") * F.col("_spent")))
        .drop("_ends", "_time", "_place", "_spent")
    )


def _budget_end(queue: DataFrame, budget: int, max_passes: int) -> Row | None:
    """The first place in the global order of finish times that the budget doesn't reach; None if it reaches all.

    All passes of all documents are range-sorted together. Totals per range tell in which
    range the budget runs out, and only that range is summed row by row.
    """
    again = F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))).alias("_pass")
    due = queue.where("_own.source_size > 0").select("*", again).select(_finish(F.col("_pass")).alias("finish"), "_order", "_tie", "size")
    ranges = -(-max(1, queue.count()) * max_passes // ROWS_PER_SLICE)
    due = due.repartitionByRange(ranges, "finish", "_order", "_tie").withColumn("_range", F.spark_partition_id()).checkpoint()
    ahead = F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = due.groupBy("_range").agg(F.sum("size").alias("_size")).withColumn("_ahead", ahead)
    last = totals.where(F.col("_ahead") + F.col("_size") > budget).orderBy("_range").first()
    if last is None:
        return None
    so_far = Window.partitionBy("_range").orderBy("finish", "_order", "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spent = due.where(F.col("_range") == last["_range"]).withColumn("_spent", F.sum("size").over(so_far) + last["_ahead"])
    return spent.where(F.col("_spent") > budget).orderBy("finish", "_order", "_tie").first()


def _finish(number: Column | int) -> Column:
    """Virtual finish time of a queued document in its source's pass ``number``, counted from 0."""
    return (F.col("_due") + number * F.col("_own.source_size")) / F.col("_own.weight")


def queue_documents(documents: DataFrame, weights: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add a column ``mix``: weight, source_size, target, finish and passes of every document; all rows stay.

    documents: ``source`` (null is a source of its own) and ``size`` in tokens, never
    null. weights: source and weight, above 0, for every source. ``finish`` is the
    virtual finish time in the first pass; ``passes`` says how many times (0 to
    ``max_passes``) the document comes up before the budget, the size of all documents
    together, is spent in the order of finish times over all sources. A source without
    any token takes each document once.

    The order within a source follows from the rows' contents, so reruns agree; equal
    rows are interchangeable. A source is summed slice by slice, so a task sorts one
    slice of it however large the source is. An input column ``mix`` is replaced.
    """
    documents = documents.drop("mix")
    keyed = documents.withColumns({"_source": _source_key(), "_order": row_hash(documents), "_tie": row_hash(documents, 1)})
    narrow = keyed.select("_source", "source", "_order", "_tie", "size").checkpoint()
    slices = -(-max(1, narrow.count()) // ROWS_PER_SLICE)
    which = F.pmod("_order", F.lit(slices))
    sums = narrow.groupBy("_source", which.alias("_slice")).agg(F.sum("size").alias("_size"), F.first("source").alias("source")).checkpoint()
    sizes = sums.groupBy("_source").agg(F.sum("_size").alias("source_size"), F.first("source").alias("source"))
    sizes = sizes.join(weights.select(_source_key().alias("_source"), "weight"), "_source")
    ahead = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    places = sums.select("_source", "_slice", F.coalesce(F.sum("_size").over(ahead), F.lit(0)).alias("_ahead"))
    targets = source_targets(sizes, max_passes).select("_source", F.struct("weight", "source_size", "target").alias("_own"))
    places = places.join(targets, "_source")

    within = Window.partitionBy("_source", "_slice").orderBy("_order", "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def line_up(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_slice", which).join(places, ["_source", "_slice"]).withColumn("_due", F.col("_ahead") + F.sum("size").over(within))

    end = _budget_end(line_up(narrow), sums.agg(F.sum("_size")).first()[0] or 0, max_passes)
    passes = F.lit(max_passes)
    if end is not None:
        place = F.struct(F.lit(end["finish"]), F.lit(end["_order"]), F.lit(end["_tie"]))
        passes = sum((F.struct(_finish(k), "_order", "_tie") < place).cast("int") for k in range(max_passes))
    mix = F.struct(
        "_own.weight",
        "_own.source_size",
        "_own.target",
        _finish(0).alias("finish"),
        F.when(F.col("_own.source_size") == 0, 1).otherwise(passes).cast("int").alias("passes"),
    )
    return line_up(keyed).select(*columns_of(documents), mix.alias("mix"))


def mixed_documents(queued: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is due, all in order of virtual finish time."""
    again = F.explode(F.sequence(F.lit(0), F.col("mix.passes") - 1)).alias("_pass")
    finish = F.col("mix.finish") + F.col("_pass") * F.col("mix.source_size") / F.col("mix.weight")
    return queued.where("mix.passes > 0").select("*", again).orderBy(finish).drop("mix", "_pass")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size, its source's size and target, and the words that the mix takes of it."""
    documents = read_table(spark, root, "documents").select("doc_id", "source", word_count().alias("size")).checkpoint()
    queued = queue_documents(documents, cycled_weights(documents))
    return queued.select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.passes")).alias("taken"), "source", "mix.finish"
    )
