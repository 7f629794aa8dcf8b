"""Find documents that contain passages of evaluation benchmarks.

Every benchmark item is cut into windows of consecutive words. A window and a
document are joined on the window's *prefix*: its shingles are ordered by how
rare they are in the whole corpus, and since a contained window must hold every
one of its shingles, the rarest alone is a sufficient join key. A matching
shingle fixes where the window would have to lie; windows that would leave the
document are discarded by that bound, and the rest are compared word by word.
A window with a shingle that no document holds is dropped before the join.

The benchmark is the small side. It is sent to the executors in blocks of a
fixed number of windows, so a larger benchmark takes more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedlens.llm import utf8
from feedlens.sources.tables import read_table

WINDOW = 13
SHINGLE = 5
SHINGLES_PER_BLOCK = 1_000_000
WINDOWS_PER_BLOCK = 100_000
#: So many blocks of windows are matched in one pass over the documents; the result is stored in between.
BLOCKS_PER_PASS = 8
CONTAMINATED_SHARE = 20


def _words(block: utf8.Block) -> tuple[np.ndarray, np.ndarray]:
    """64-bit word ids of a block's lower-cased texts, and the row of each word."""
    data = utf8.LOWER[block.data]
    starts, ends = utf8.spans(utf8.LETTERS_DIGITS[data], block.offsets)
    return utf8.byte_hashes(data, starts, ends), utf8.rows_of(starts, block.offsets)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Ids of every run of ``size`` consecutive words."""
    at = np.arange(max(0, len(words) - size + 1))
    return utf8.range_hashes(words, at, at + size)


def _item_windows(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        found = []
        for block in utf8.blocks(batch):
            words, rows = _words(block)
            for row in range(len(block.offsets) - 1):
                own = words[np.searchsorted(rows, row) : np.searchsorted(rows, row, "right")]
                size = min(WINDOW, len(own))
                windows = [own[i : i + size] for i in range(len(own) - size + 1)] if size else []
                found.append([{"words": w.view(np.int64), "shingles": _runs(w, min(SHINGLE, size)).view(np.int64)} for w in windows])
        yield pa.array(found, pa.list_(pa.struct({"words": pa.list_(pa.int64()), "shingles": pa.list_(pa.int64())})))


_WINDOWS = "array<struct<words: array<bigint>, shingles: array<bigint>>>"


def _found_shingles(shingles, sizes: list[int]):
    """A function that lists, for each text, the benchmark shingles in it with their numbers of places."""

    @arrow_udf("array<struct<id: bigint, n: bigint>>")
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = utf8.IdSet(shingles.value)
        for batch in texts:
            out = [[] for _ in range(len(batch))]
            for block in utf8.blocks(batch):
                words, rows = _words(block)
                for size in sizes:
                    runs = _runs(words, size)
                    at, which = ids.find(runs)
                    whole = rows[at] == rows[at + size - 1]
                    pairs, n = np.unique(np.stack([rows[at[whole]], which[whole]]), axis=1, return_counts=True)
                    for row, k, times in zip(*pairs.tolist(), n.tolist(), strict=True):
                        out[block.first + row].append({"id": int(ids.ids[k].view(np.int64)), "n": times})
            yield pa.array(out, pa.list_(pa.struct({"id": pa.int64(), "n": pa.int64()})))

    return found


_MATCH = "struct<n_words: bigint, n_hit: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"
_MATCH_ARROW = pa.struct({
    "n_words": pa.int64(),
    "n_hit": pa.int64(),
    "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    "items": pa.list_(pa.string()),
})


def _match_windows(windows):
    """A function that adds the places and items of one block of windows to what earlier blocks found."""

    @arrow_udf(_MATCH)
    def match(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = windows.value
        prefixes = utf8.IdSet(known["prefix"])
        for texts, before in batches:
            out, before = [], before.to_pylist()
            for block in utf8.blocks(texts):
                words, rows = _words(block)
                n_rows = len(block.offsets) - 1
                first = np.searchsorted(rows, np.arange(n_rows + 1))
                begins, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for size in known["sizes"]:
                    at, window = prefixes.find(_runs(words, size))
                    start, length = at - known["offset"][window], known["length"][window]
                    fits = (start >= 0) & (start + length <= len(words)) & (np.minimum(length, SHINGLE) == size)
                    at, window, start, length = at[fits], window[fits], start[fits], length[fits]
                    equal = rows[start] == rows[start + length - 1]
                    for k in range(WINDOW):
                        inside = np.minimum(start + k, len(words) - 1)
                        equal &= (k >= length) | (words[inside] == known["words"][window, k])
                    begins.append(start[equal])
                    which.append(window[equal])
                start, window = np.concatenate(begins), np.concatenate(which)
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + known["length"][window], -1)
                items = [set(x["items"]) if x else set() for x in before[block.first : block.first + n_rows]]
                for row, x in enumerate(before[block.first : block.first + n_rows]):
                    for span in x["spans"] if x else ():
                        depth[first[row] + span["start"]] += 1
                        depth[first[row] + span["end"]] -= 1
                for row, k in np.unique(np.stack([rows[start], window]), axis=1).T.tolist():
                    items[row].update(known["items"][k])
                hit = np.cumsum(depth[:-1]) > 0
                from_, to = utf8.spans(hit, first)
                places = [[] for _ in range(n_rows)]
                for row, a, b in zip(rows[from_].tolist(), from_.tolist(), to.tolist(), strict=True):
                    places[row].append({"start": a - int(first[row]), "end": b - int(first[row])})
                n_hit = np.bincount(rows[hit], minlength=n_rows)
                out += [
                    {"n_words": int(first[i + 1] - first[i]), "n_hit": int(n_hit[i]), "spans": places[i], "items": sorted(items[i])}
                    for i in range(n_rows)
                ]
            yield pa.array(out, _MATCH_ARROW)

    return match


def benchmark_windows(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Distinct benchmark windows that the corpus may contain, each with its rarest shingle.

    Columns: words (word ids), items (item ids as text), prefix (id of the
    rarest shingle), offset (the shingle's place in the window).
    """
    windows = (
        benchmark.select(F.col("item_id").cast("string").alias("item"), F.explode(arrow_udf(_item_windows, _WINDOWS)("text")).alias("w"))
        .groupBy("w.words", "w.shingles")
        .agg(F.collect_set("item").alias("items"))
        .checkpoint()
    )
    shingles = windows.select(F.explode("shingles").alias("id")).distinct()
    sizes = [row.size for row in windows.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("size")).distinct().collect()]
    spark, counts = documents.sparkSession, None
    for block in _in_blocks(shingles, "id", SHINGLES_PER_BLOCK):
        ids = np.sort(block.column("id").to_numpy().view(np.uint64))
        found = documents.select(F.explode(_found_shingles(spark.sparkContext.broadcast(ids), sizes)("text")).alias("s"))
        found = found.groupBy("s.id").agg(F.sum("s.n").alias("n"))
        counts = found if counts is None else counts.unionByName(found)
    if counts is None:
        return windows.select("words", "items", F.lit(0).cast("long").alias("prefix"), F.lit(0).alias("offset"))
    return (
        windows.select("words", "items", F.posexplode("shingles").alias("offset", "id"))
        .join(counts, "id", "left")
        .groupBy("words")
        .agg(F.first("items").alias("items"), F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "id")).alias("rarest"))
        .where("rarest.n > 0")
        .select("words", "items", F.col("rarest.id").alias("prefix"), F.col("rarest.offset").alias("offset"))
    )


def _in_blocks(df: DataFrame, key: str, rows: int) -> Iterator[pa.Table]:
    """The rows of a table dealt by ``key`` into parts of about ``rows`` rows each."""
    parts = -(-df.count() // rows)
    for part in range(parts):
        yield df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part).toArrow()


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add what each document shares with the benchmark; a row per input row, all columns kept.

    documents: ``text``. benchmark: ``item_id``, ``text``. Words are runs of
    ASCII letters (in either case), digits and non-ASCII characters. An item's
    windows are its runs of 13 words; a shorter item is one window.

    Adds a column ``passages``: n_words, n_hit (words inside any window's
    occurrence), spans (those words' ranges) and items (ids, as text, of the
    items with an occurring window). A null or empty text has no words; an item
    with no words has no window; an item without an id marks words but is not
    listed. Repeated rows are judged alike. An input column named ``passages``
    is replaced.
    """
    windows = benchmark_windows(documents, benchmark).checkpoint()
    spark = documents.sparkSession
    judged = documents.withColumn("passages", F.lit(None).cast(_MATCH))
    for number, block in enumerate(_in_blocks(windows, "words", WINDOWS_PER_BLOCK) if windows.head(1) else [windows.limit(0).toArrow()]):
        if number and number % BLOCKS_PER_PASS == 0:
            judged = judged.checkpoint()
        prefix = block.column("prefix").to_numpy().view(np.uint64)
        order = np.argsort(prefix, kind="stable")
        words = [np.array(x, np.int64).view(np.uint64) for x in block.column("words").to_pylist()]
        padded = np.zeros((len(words), WINDOW), np.uint64)
        for row, k in enumerate(order):
            padded[row, : len(words[k])] = words[k]
        length = np.array([len(words[k]) for k in order], np.int64)
        items = block.column("items").to_pylist()
        known = {
            "prefix": prefix[order],
            "offset": block.column("offset").to_numpy().astype(np.int64)[order],
            "length": length,
            "sizes": sorted({min(SHINGLE, int(n)) for n in length}),
            "words": padded,
            "items": [items[k] for k in order],
        }
        judged = judged.withColumn("passages", _match_windows(spark.sparkContext.broadcast(known))("text", "passages"))
    return judged


def is_contaminated(passages: str = "passages") -> Column:
    """True if benchmark windows cover at least a twentieth of the document's words."""
    hit, words = F.col(f"{passages}.n_hit"), F.col(f"{passages}.n_words")
    return (hit > 0) & (CONTAMINATED_SHARE * hit >= words)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, the items involved and the verdict."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    judged = find_benchmark_passages(documents, read_table(spark, root, "benchmark"))
    return judged.select(
        "doc_id",
        "passages.n_words",
        "passages.n_hit",
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("passages.items"), ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "passages.spans",
    )
