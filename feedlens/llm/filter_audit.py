"""Audit how corpus filters interact: what each one removes, alone and in every order, per part of the corpus.

Every filter judges every document once. The outcome is written down as a truth table,
a 32-bit word: bit s is set if the document survives the subset s of up to five
filters. How many words have each bit set is counted with carry-save adders, which
add three words at all 32 positions at once. These sums per part and label are all
that leaves the tasks; what a filter removes in any order is the difference of two.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedlens.llm import utf8
from feedlens.sources.tables import read_table

MAX_FILTERS = 5
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3

_CAPITALS = utf8.byte_class(bytes(range(0x41, 0x5B)))
_SYMBOLS = utf8.byte_class(b"#$%&*|")
_SUBSETS = np.arange(1 << MAX_FILTERS)
#: For each set of failed filters the word of the subsets that do not touch it.
_SURVIVAL = (((_SUBSETS[:, None] & _SUBSETS) == 0) << _SUBSETS).sum(axis=1).astype(np.uint32)

_CHECKS = "struct<short: boolean, repetitive: boolean, capitals: boolean, symbols: boolean, content: binary>"


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Three words of one weight add up to a word of that weight and a carry of twice the
    weight, until no more than two words of each weight are left.
    """
    total, weight = np.zeros(len(_SUBSETS), np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            carries.append((a & b) | (c & (a ^ b)))
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        total += weight * (words[:, None] >> _SUBSETS.astype(np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return total


def _count_survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, label, subset, n) for each batch; label 0 stands for all documents, label k + 1 for those with bit k."""
    for batch in filter(len, batches):
        parts = batch.column("part").dictionary_encode()
        part, labels = parts.indices.to_numpy(), batch.column("labels").to_numpy()
        words = _SURVIVAL[batch.column("fails").to_numpy()]
        order = np.argsort(part, kind="stable")
        keys, counts = [], []
        for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            for label in range(1 + int(np.bitwise_or.reduce(labels[own])).bit_length()):
                keys.append((part[own[0]], label))
                counts.append(positional_counts(words[own] if not label else words[own[labels[own] >> (label - 1) & 1 == 1]]))
        codes, label = np.repeat(np.array(keys).T, len(_SUBSETS), axis=1)
        columns = {"part": parts.dictionary.take(pa.array(codes)), "label": pa.array(label.astype(np.int32))}
        columns |= {"subset": pa.array(np.tile(_SUBSETS, len(keys)).astype(np.int32)), "n": pa.array(np.concatenate(counts))}
        yield pa.record_batch(columns)


def _all_orders(filters: list[str], labels: list[str]):
    """A function that turns a part's survivor counts into one struct per order of the filters and step."""
    orders = [order for order in permutations(range(len(filters)))]
    own = np.array(orders, np.int64).ravel()
    after = np.bitwise_or.accumulate(1 << np.array(orders, np.int64), axis=1).ravel()
    before, everything = after & ~(1 << own), (1 << len(filters)) - 1
    names = pa.array(["".join(filters[k] for k in order) for order in orders for _ in filters])
    steps = pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)))
    columns = ["kept", "removed", "redundant", "unique_fails", *(f"{label}_lost" for label in labels), "shapley"]

    @arrow_udf(f"array<struct<filter_order: string, step: int, {', '.join(f'{c}: bigint' for c in columns)}>>")
    def tables(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [pa.array([], names.type), pa.array([], steps.type), np.zeros((len(columns), 0), np.int64)]
            for counts in batch.to_pylist():
                n = np.zeros((len(labels) + 1, len(_SUBSETS)), np.int64)
                for count in counts:
                    n[count["label"], count["subset"]] = count["n"]
                removed = n[:, before] - n[:, after]
                fails, alone = n[0, 0] - n[0, 1 << own], n[0, everything & ~(1 << own)] - n[0, everything]
                shapley = np.bincount(own, removed[0], len(filters)).astype(np.int64)[own]
                values = np.stack([n[0, after], removed[0], fails - removed[0], alone, *removed[1:], shapley])
                found = [pa.concat_arrays([found[0], names]), pa.concat_arrays([found[1], steps]), np.concatenate([found[2], values], axis=1)]
            rows = pa.StructArray.from_arrays([*found[:2], *map(pa.array, found[2])], names=["filter_order", "step", *columns])
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(own)), rows)

    return tables


def audit_filters(judged: DataFrame, part: Column, filters: Mapping[str, Column], labels: Mapping[str, Column]) -> DataFrame:
    """What up to five filters remove from each part of a corpus, for every order in which they can run.

    judged: a row per document. part: its part as text; null counts as ''. filters: name
    (a letter) and whether the document fails the filter; labels: name and whether it has
    the label. Null means no for both.

    Returns a row per part, filter_order (the names in order) and step from 1 on. For the
    filter of that step: kept and removed documents; redundant ones, which fail it but were
    removed earlier; unique_fails, which fail no other filter; <label>_lost, the removed ones
    with that label; and shapley, what it removes summed over all orders. An empty table has
    no parts and gives no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters, not {len(filters)}")

    def bits(flags: Mapping[str, Column]) -> Column:
        return sum((F.when(flag, 1 << k).otherwise(0) for k, flag in enumerate(flags.values())), F.lit(0))

    rows = judged.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), bits(filters).alias("fails"), bits(labels).alias("labels"))
    counts = rows.mapInArrow(_count_survivors, "part string, label int, subset int, n bigint")
    counts = counts.groupBy("part", "label", "subset").agg(F.sum("n").alias("n"))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("label", "subset", "n")).alias("counts"))
    return parts.select("part", F.inline(_all_orders(list(filters), list(labels))("counts")))


def _check(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        flags, content = [np.zeros((4, 0), bool)], []
        for block in utf8.blocks(batch):
            data, offsets = block.data, block.offsets
            per_row = lambda inside, at=offsets: np.diff(np.searchsorted(np.flatnonzero(inside), at))
            starts, ends = utf8.spans(utf8.NOT_SPACE[data], offsets)
            rows = utf8.rows_of(starts, offsets)
            words = utf8.mix(utf8.byte_hashes(data, starts, ends) ^ utf8.mix(rows.astype(np.uint64)))
            _, first = np.unique(words, return_index=True)
            n, distinct = (np.bincount(x, minlength=len(offsets) - 1) for x in (rows, rows[first]))
            chars = np.diff(offsets) - per_row((data & 0xC0) == 0x80)
            capitals = 100 * per_row(_CAPITALS[data]) > MOST_CAPITALS_PERCENT * chars
            flags.append(np.stack([n < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * n, capitals, per_row(_SYMBOLS[data]) > 0]))
            content += [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        columns = [*map(pa.array, np.concatenate(flags, axis=1)), pa.array(content, pa.binary())]
        yield pa.StructArray.from_arrays(columns, names=["short", "repetitive", "capitals", "symbols", "content"])


def check_texts(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by ``checks``, five quality checks that are true if they fail; all rows and other columns stay.

    documents: ``doc_id`` and ``text``. short: under 200 words. repetitive: under half of the
    words are distinct. capitals: A to Z make up over 3% of the characters. symbols: any of
    #$%&*|. duplicate: the text equals that of a row with a smaller id; a row without an id is
    never a duplicate. A null text is empty: it fails the first check, and the last if there is
    an earlier empty one. An input column ``checks`` is replaced.
    """
    found = documents.withColumn("checks", arrow_udf(_check, _CHECKS)("text")).drop("text").checkpoint()
    first = found.groupBy(F.col("checks.content").alias("_content")).agg(F.min("doc_id").alias("_id")).where("_id is not null")
    # Joined by id, so that the copies of one text don't meet in one task.
    joined = found.join(first, (F.col("doc_id") == F.col("_id")) & (F.col("checks.content") == F.col("_content")), "left")
    duplicate = F.col("doc_id").isNotNull() & F.col("_id").isNull()
    return joined.select(*(found[c] for c in found.columns if c != "checks"), found["checks"].withField("duplicate", duplicate).dropFields("content").alias("checks"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The five text checks as filters A to E, audited per language, with good and toxic documents counted."""
    checked = check_texts(read_table(spark, root, "documents").select("doc_id", "text", "lang"))
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    checks = {letter: F.col(f"checks.{name}") for letter, name in zip("ABCDE", ("short", "repetitive", "capitals", "symbols", "duplicate"), strict=True)}
    return audit_filters(checked.join(labels, "doc_id", "left"), F.col("lang"), checks, {"good": F.col("good"), "toxic": F.col("toxic")})
