"""Deal documents into shards of bounded size by extendible hashing.

A document's hash is read as a string of bits. All documents start in one bucket; a
bucket over the byte limit splits on the next bit, and only such buckets do, so a
shard is the shortest hash prefix whose documents fit the limit. The directory maps
hash prefixes to shards. It is worked out from byte sums per prefix: first for
prefixes just long enough for the average shard, then, only within cells that are
still too large, for longer ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.rows import columns_of, row_hash
from feedlens.sources.tables import read_table

SHARD_BYTES = 64 << 20
#: Cells are this many bits finer than shards of average size.
SPARE_BITS = 3
MAX_DEPTH = 63


def _prefix(hashed: Column, depth: Column | int) -> Column:
    """The first ``depth`` bits (0 to 63) of a 64-bit hash as a number."""
    return F.call_function("shiftrightunsigned", F.shiftrightunsigned(hashed, 1), (F.lit(MAX_DEPTH) - depth).cast("int"))


def shard_directory(sizes: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """The shards as (cell, shards), and the cells' depth; ``shards`` lists depth, prefix, bytes and rows.

    sizes: hash, bytes. A cell lists one shard, or several where it had to be split.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth = min(MAX_DEPTH - 1, math.ceil(math.log2(max(1, total / max_bytes))) + SPARE_BITS) if total > max_bytes else 0
    sums = [F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"), F.min("first").alias("first"), F.max("last").alias("last")]
    fits = (F.col("bytes") <= max_bytes) | (F.col("first") == F.col("last"))
    rows = sizes.select("hash", "bytes", F.lit(1).alias("rows"), F.col("hash").alias("first"), F.col("hash").alias("last"))
    cells = rows.groupBy(_prefix(F.col("hash"), depth).alias("cell")).agg(*sums).checkpoint()

    levels = F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth")
    upper = cells.select("*", levels).groupBy("depth", F.expr(f"shiftright(cell, {depth} - depth)").alias("prefix")).agg(*sums)
    crowded = cells.where(~fits).select("cell")
    deeper = F.explode(F.sequence(F.lit(depth + 1), F.lit(MAX_DEPTH))).alias("depth")
    lower = rows.withColumn("cell", _prefix(F.col("hash"), depth)).join(crowded, "cell").select("*", deeper)
    lower = lower.groupBy("depth", _prefix(F.col("hash"), F.col("depth")).alias("prefix")).agg(*sums)
    nodes = upper.unionByName(lower).withColumn("fits", fits | (F.col("depth") == MAX_DEPTH)).checkpoint()

    split = nodes.where("not fits").select((F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
    shards = nodes.where("fits").join(split, ["depth", "prefix"], "left_semi").unionByName(nodes.where("fits and depth = 0"))
    first = F.expr(f"if(depth <= {depth}, shiftleft(prefix, greatest({depth} - depth, 0)), shiftright(prefix, greatest(depth - {depth}, 0)))")
    last = F.expr(f"if(depth <= {depth}, shiftleft(prefix + 1, greatest({depth} - depth, 0)) - 1, shiftright(prefix, greatest(depth - {depth}, 0)))")
    cells = shards.select(F.explode(F.sequence(first, last)).alias("cell"), F.struct("depth", "prefix", "bytes", "rows").alias("shard"))
    return cells.groupBy("cell").agg(F.collect_list("shard").alias("shards")), depth


def assign_shards(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add a column ``shard``: name (``b`` and the bits of its hash prefix), bytes and rows; all rows and other columns stay.

    A document's size is its text's UTF-8 length; a null counts 0. Every shard holds
    at most ``max_bytes``, unless one document alone is larger: it gets a shard of its
    own. The result depends on the rows' contents only, except that copies of one row
    which together exceed the limit are numbered as they are read. An input column
    ``shard`` is replaced.
    """
    documents = documents.drop("shard")
    dealt = documents.withColumns({"_hash": row_hash(documents), "_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")})
    sizes = dealt.select(F.col("_hash").alias("hash"), F.col("_bytes").alias("bytes"))
    directory, depth = shard_directory(sizes, max_bytes)
    if not directory.select(F.inline("shards")).where(f"bytes > {max_bytes} and rows > 1").isEmpty():
        # Equal rows have equal hashes, which no further bit tells apart. Stored with a number each, they can split.
        copies = sizes.groupBy(F.col("hash").alias("_hash")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
        copies = copies.where(f"bytes > {max_bytes} and n > 1").select("_hash").checkpoint()
        numbered = dealt.join(copies, "_hash", "left_semi").withColumn("_hash", F.xxhash64("_hash", F.monotonically_increasing_id())).checkpoint()
        dealt = dealt.join(copies, "_hash", "left_anti").unionByName(numbered)
        directory, depth = shard_directory(dealt.select(F.col("_hash").alias("hash"), F.col("_bytes").alias("bytes")), max_bytes)
    own = F.get(F.filter("_shards", lambda s: _prefix(F.col("_hash"), s.depth) == s.prefix), F.lit(0))
    name = F.concat(F.lit("b"), F.expr("if(_own.depth = 0, '', lpad(bin(_own.prefix), _own.depth, '0'))"))
    return (
        dealt.withColumn("_cell", _prefix(F.col("_hash"), depth))
        .join(directory.toDF("_cell", "_shards"), "_cell")
        .withColumn("_own", own)
        .select(*columns_of(documents), F.struct(name.alias("name"), "_own.bytes", "_own.rows").alias("shard"))
    )


def write_shards(documents: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write each shard as one Parquet file, ``<path>/shard=<name>/...``; ``path`` must not exist yet."""
    sharded = assign_shards(documents, max_bytes)
    sharded.withColumn("shard", F.col("shard.name")).repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard, with the shard's size in bytes and documents."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    documents = assign_shards(read_table(spark, root, "documents").withColumn("n_bytes", n_bytes))
    return documents.select(
        "doc_id",
        "n_bytes",
        F.col("shard.name").alias("shard"),
        F.col("shard.bytes").alias("shard_bytes"),
        F.col("shard.rows").alias("shard_rows"),
    )
