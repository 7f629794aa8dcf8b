"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray-code order.

Fingerprints that differ in at most 4 of 64 bits are linked. Of six groups of
bits, two such fingerprints agree in at least two whole groups, so every pair
meets in a bucket of fingerprints that share two groups; for billions of
fingerprints there are more groups, of which more are shared. Within a bucket the
fingerprints are sorted by their rank in Gray-code order, which puts similar ones
side by side. Runs of neighbours form leaves, and runs of leaves form upper nodes;
a node keeps the bits that all its members share. A search adds up the
differences against a node's shared bits and drops the whole node once they
exceed 4.

Equal fingerprints are one entry, and a bucket returns one link per fingerprint
to a member of its group, so a group of any size yields as many links as members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedlens.llm import utf8
from feedlens.llm.components import connected_components
from feedlens.llm.rows import columns_of, row_hash, whole_groups
from feedlens.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
FANOUT = 32
SEED = 42

#: Fingerprints that a bucket may hold on average before the bits are cut into more groups.
PER_BUCKET = 32
MOST_GROUPS = 8


def _bucket_masks(count: int) -> list[int]:
    """Masks of the bits that a bucket's fingerprints share, for ``count`` fingerprints in all.

    Of n groups of neighbouring bits, MAX_BITS differences leave n - MAX_BITS untouched.
    More groups mean more shared bits, so smaller buckets, but also more of them.
    """
    groups = MAX_BITS + 2
    while groups < MOST_GROUPS and count > PER_BUCKET << 64 * (groups - MAX_BITS) // groups:
        groups += 1
    edges = [64 * k // groups for k in range(groups + 1)]
    masks = [(1 << high) - (1 << low) for low, high in pairwise(edges)]
    return [sum(shared) for shared in combinations(masks, groups - MAX_BITS)]


def _shingles(block: utf8.Block, size: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased text with single spaces, each shingle's start and end in it, and its row."""
    inside = utf8.NOT_SPACE[block.data]
    starts, ends = utf8.spans(inside, block.offsets)
    keep = inside.copy()
    keep[ends[ends < len(keep)]] = True
    text = np.where(inside, utf8.LOWER[block.data], 0x20).astype(np.uint8)[keep]
    place = np.cumsum(keep)
    starts, ends, rows = place[starts] - 1, place[ends - 1], utf8.rows_of(starts, block.offsets)
    at = np.searchsorted(rows, np.arange(len(block.offsets)))
    first = np.flatnonzero(rows[: len(rows) - size + 1] == rows[size - 1 :]) if len(rows) >= size else np.zeros(0, np.int64)
    short = np.flatnonzero((np.diff(at) > 0) & (np.diff(at) < size))
    first, last = np.concatenate([first, at[short]]), np.concatenate([first + size - 1, at[short + 1] - 1])
    order = np.argsort(first, kind="stable")
    return text.tobytes(), starts[first[order]], ends[last[order]], rows[first[order]]


def fingerprints(texts: pa.Array, size: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text: a bit is set if it is set in over half of the shingles' hashes."""
    ones, shingles, digest = np.zeros((len(texts), 64), np.int32), np.zeros(len(texts), np.int32), xxhash.xxh64_digest
    for block in utf8.overlapping_blocks(texts, size - 1):
        text, starts, ends, rows = _shingles(block, size)
        if not len(rows):
            continue
        hashes = b"".join([digest(text[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        begins = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        ones[block.first + rows[begins]] += np.add.reduceat(bits, begins, axis=0, dtype=np.int32)
        shingles[block.first + rows[begins]] += np.diff(np.append(begins, len(rows))).astype(np.int32)
    return np.packbits(2 * ones > shingles[:, None], axis=1).view(">u8")[:, 0].astype(np.uint64)


def _hash_texts(size: int):
    @arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(fingerprints(texts, size).view(np.int64))

    return simhash


def gray_rank(fingerprint: Column) -> Column:
    """A fingerprint's position in the sequence in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprint = fingerprint.bitwiseXOR(F.shiftrightunsigned(fingerprint, shift))
    return fingerprint


def _level(shared: np.ndarray, pattern: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Upper nodes over runs of FANOUT nodes: the bits that all members share, and their values."""
    at = np.arange(0, len(pattern), FANOUT)
    ones = np.bitwise_and.reduceat(shared & pattern, at)
    zeros = np.bitwise_and.reduceat(shared & ~pattern, at)
    return ones | zeros, ones


def group_bucket(found: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of a bucket's fingerprints (in Gray order), the position of the member that stands for its group."""
    levels = [(np.full(len(found), ~np.uint64(0)), found)]
    while len(levels[-1][1]) > FANOUT:
        levels.append(_level(*levels[-1]))
    left = [np.bincount(np.arange(len(found)) // FANOUT**depth) for depth in range(len(levels))]
    group = np.full(len(found), -1)
    for root in range(len(found)):
        if group[root] >= 0:
            continue
        group[root], open_ = root, [root]
        for depth, counts in enumerate(left):
            counts[root // FANOUT**depth] -= 1
        while open_:
            at = found[open_.pop()]
            nodes = np.arange(len(levels[-1][1]))
            for depth in range(len(levels) - 1, -1, -1):
                shared, pattern = levels[depth]
                nodes = nodes[left[depth][nodes] > 0]
                nodes = nodes[np.bitwise_count((pattern[nodes] ^ at) & shared[nodes]) <= max_bits]
                if depth:
                    nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    nodes = nodes[nodes < len(levels[depth - 1][1])]
            group[nodes] = root
            for depth, counts in enumerate(left):
                np.subtract.at(counts, nodes // FANOUT**depth, 1)
            open_ += nodes.tolist()
    return group


def _group_leaves(bucket: np.ndarray, found: np.ndarray, max_bits: int) -> np.ndarray:
    """As group_bucket, for many buckets of at most one leaf each, side by side."""
    group, at, lag, pairs = np.arange(len(found)), np.arange(len(found)), 0, []
    while len(at):
        lag += 1
        at = at[at < len(found) - lag]
        at = at[bucket[at] == bucket[at + lag]]
        pairs.append(np.stack([at, at + lag])[:, np.bitwise_count(found[at] ^ found[at + lag]) <= max_bits])
    a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
    while (group[a] != group[b]).any():
        least = np.minimum(group[a], group[b])
        np.minimum.at(group, a, least)
        np.minimum.at(group, b, least)
    return group


def _link_buckets(max_bits: int):
    def linked(bucket: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        begins = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        n = np.diff(np.append(begins, len(bucket)))
        small = np.repeat(n <= FANOUT, n)
        group, own = np.arange(len(found)), np.flatnonzero(small)
        group[own] = own[_group_leaves(bucket[own], found[own], max_bits)]
        for start, size in zip(begins[n > FANOUT].tolist(), n[n > FANOUT].tolist(), strict=True):
            group[start : start + size] = start + group_bucket(found[start : start + size], max_bits)
        other = np.flatnonzero(group != np.arange(len(found)))
        return pa.record_batch({"a": found[other].view(np.int64), "b": found[group[other]].view(np.int64)})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            yield linked(table.column("bucket").to_numpy(), table.column("fingerprint").to_numpy().view(np.uint64))

    return link


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` (at most 4) of each other, directly or in steps.

    fingerprints: one bigint column ``fingerprint`` of distinct values.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in _bucket_masks(fingerprints.count())]
    buckets = F.array(*(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(mask))) for k, mask in enumerate(masks)))
    return (
        fingerprints.select("fingerprint", F.explode(buckets).alias("bucket"))
        .repartition("bucket")
        .sortWithinPartitions("bucket", gray_rank(F.col("fingerprint")))
        .select("bucket", "fingerprint")
        .mapInArrow(_link_buckets(max_bits), "a bigint, b bigint")
    )


def near_duplicates(documents: DataFrame, key: str = "doc_id", size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint (bigint) and component: (``key``, fingerprint, component_id), a row per input row.

    component_id is the smallest key that can be reached over links, the row's own
    included; null only if no document of the component has a key. Texts of fewer
    words than a shingle are one shingle; null and empty texts have fingerprint
    zero and are linked like any other.
    """
    hashed = documents.select(key, _hash_texts(size)("text").alias("fingerprint")).checkpoint()
    distinct = hashed.groupBy("fingerprint").agg(F.min(key).alias("least"))
    groups = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return hashed.join(grouped.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One whole row of each near-duplicate component: the one with the smallest key, nulls last.

    Among rows with that key the choice follows from their contents, and equal rows
    count as one, so exactly one row of a component stays.
    """
    marked = documents.withColumns({"_row": F.struct(F.col(key).isNull().alias("unkeyed"), F.col(key).alias("key"), row_hash(documents).alias("a"), row_hash(documents, 1).alias("b"))})
    found = near_duplicates(marked.select("_row", "text"), "_row", size, max_bits)
    first = found.where(F.col("_row") == F.col("component_id")).select(F.col("_row.a").alias("_a"), F.col("_row.b").alias("_b")).distinct()
    rows = documents.withColumns({"_a": row_hash(documents), "_b": row_hash(documents, 1)}).dropDuplicates(["_a", "_b"])
    return rows.join(first, ["_a", "_b"], "left_semi").select(*columns_of(documents))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest id of its near-duplicate component."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
