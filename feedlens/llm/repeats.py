"""Remove text that repeats across a corpus: every byte inside a 200-byte string that starts anywhere else too.

Most of a corpus is ruled out, or settled, without sorting a suffix. Every 200-byte
window picks an anchor, the 64-byte string inside it with the smallest hash, so equal
windows pick equal anchors. Neighbouring windows with the same anchor form a place.
Places whose whole text occurs twice are repeated; places whose anchor occurs once
are not.

What remains are places that agree around the anchor and differ towards their ends.
They are cut into cells of 16 windows. All windows of a cell contain its core, so
the core is replaced by one symbol, and the suffixes of these short strings are
sorted: windows that start alike for 16 symbols are equal and stand side by side.

Equal places and cells are summed before they meet, and a core with very many
different surroundings is settled by counting its windows instead of in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedlens.llm import utf8
from feedlens.llm.rows import row_hash, whole_groups
from feedlens.llm.suffixes import suffix_array
from feedlens.sources.tables import read_table
from feedlens.workspace import new_run_folder

LENGTH = 200
ANCHOR = 64
CELL = 16
#: Cells that are sorted in one go; a core with more different surroundings is counted instead.
SORTED_CELLS = 2_000
LARGEST_CORE = 50_000

#: Bits of a position in a block, whose texts have up to 2 GB.
PLACE_BITS = 31

_REACH = LENGTH - ANCHOR + 1  # windows that can share an anchor
_PLACE = "array<struct<anchor: bigint, content: bigint, place: bigint>>"
_SPANS = "array<struct<start: bigint, end: bigint>>"


def _pack(at: np.ndarray, before: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """An anchor's position, how far before it the place begins, and the number of windows less one."""
    return (at << 16) | (before << 8) | (windows - 1)


def _anchored(block: utf8.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor hash, content hash and packed position of every place of a block."""
    data, offsets = block.data, block.offsets
    starts = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b - LENGTH + 1) for a, b in zip(offsets[:-1], offsets[1:], strict=True) if b - a >= LENGTH)])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = utf8.byte_hashes(data, at, at + ANCHOR)
    # Hashes lose the same bits in every block, or equal windows could pick different anchors.
    low = np.uint64(PLACE_BITS)
    least = ((hashes >> low) << low) | at.astype(np.uint64)
    reach = 1
    while reach < _REACH:  # the smallest over ever longer runs of strings, the first among equals
        step = min(reach, _REACH - reach)
        least = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    anchor = (least[starts] & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    first, windows, anchor = starts[new], np.diff(np.append(new, len(starts))), anchor[new]
    content = utf8.byte_hashes(data, first, first + windows + LENGTH - 1) ^ utf8.mix((anchor - first + 1).astype(np.uint64))
    rows = utf8.rows_of(first, offsets)
    return rows, hashes[anchor], content, _pack(anchor - offsets[rows], anchor - first, windows)


def _places(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        found = [(block.first + rows, *more) for block in utf8.blocks(batch) for rows, *more in [_anchored(block)]]
        rows, anchors, contents, places = map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4
        values = [pa.array(x.astype(np.uint64).view(np.int64)) for x in (anchors, contents, places)]
        ends = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        yield pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(values, names=["anchor", "content", "place"]))


def _cells(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Cut places into cells: core (hash), the bytes before and after it that the cell's windows cover, and the first window."""
    for texts, places in batches:
        out = []
        for text, own in zip(texts, places.to_pylist(), strict=True):
            text, cells = text.as_py().encode(), []
            for place in own:
                anchor, before, windows = place >> 16, place >> 8 & 255, (place & 255) + 1
                for cell in range((before - windows + 1) // CELL, before // CELL + 1):
                    start, end = anchor - CELL * cell, anchor - CELL * (cell + 1) + 1 + LENGTH  # the core
                    first = max(anchor - before, start - CELL + 1)
                    last = min(anchor - before + windows - 1, start)
                    core = xxhash.xxh64_intdigest(text[start:end], cell) - (1 << 63)
                    cells.append({"core": core, "left": text[first:start], "right": text[end : last + LENGTH], "at": first})
            out.append(cells)
        yield pa.array(out, pa.list_(pa.struct({"core": pa.int64(), "left": pa.binary(), "right": pa.binary(), "at": pa.int64()})))


def repeated_windows(cores: list[int], lefts: list[bytes], rights: list[bytes]) -> list[tuple[int, int]]:
    """(cell, offset) of every window that another cell, or another offset, repeats.

    Equal cells are sorted as one, and a core whose cells are all equal needs no sorting.
    """
    members: dict[tuple[int, bytes, bytes], list[int]] = {}
    for k, cell in enumerate(zip(cores, lefts, rights, strict=True)):
        members.setdefault(cell, []).append(k)
    kinds = Counter(core for core, _, _ in members)
    symbols, owner, names, found = [], {}, {}, set()
    for cell, own in members.items():
        core, left, right = cell
        offsets = range(len(left) + len(right) - CELL + 2)
        if len(own) > 1:
            found.update((cell, offset) for offset in offsets)
        if kinds[core] > 1:
            owner.update((len(symbols) + offset, (cell, offset)) for offset in offsets)
            symbols += [*left, 256 + names.setdefault(core, len(names)), *right, -1]
    before, before_at = None, -1
    for at in suffix_array(symbols):
        if at in owner:
            window = symbols[at : at + CELL]
            if window == before:
                found |= {owner[before_at], owner[at]}
            before, before_at = window, at
    return [(k, offset) for cell, offset in found for k in members[cell]]


def _sort_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "core"):
        cores, rows, at = (table.column(name).to_pylist() for name in ("core", "_row", "at"))
        lefts, rights = table.column("left").to_pylist(), table.column("right").to_pylist()
        a = 0
        while a < len(cores):
            b = min(a + SORTED_CELLS, len(cores))
            while b < len(cores) and cores[b] == cores[b - 1]:
                b += 1
            found = repeated_windows(cores[a:b], lefts[a:b], rights[a:b])
            starts = [at[a + k] + offset for k, offset in found]
            yield pa.record_batch({"_row": pa.array([rows[a + k] for k, _ in found], pa.int64()), "start": pa.array(starts, pa.int64())})
            a = b


def _count_windows(cells: DataFrame) -> DataFrame:
    """What _sort_cells finds, by counting equal windows."""
    offsets = F.sequence(F.lit(0), F.length("left") + F.length("right") - (CELL - 1))
    windows = cells.select("_row", "at", "core", "left", "right", F.explode(offsets).alias("offset"))
    windows = windows.select(
        "_row",
        (F.col("at") + F.col("offset")).alias("start"),
        "core",
        F.expr("substring(left, offset + 1)").alias("left"),
        F.expr(f"substring(right, 1, {CELL - 1} - length(left) + offset)").alias("right"),
    )
    key = ["core", "left", "right"]
    return windows.join(windows.groupBy(*key).count().where("count > 1"), key).select("_row", "start")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """For documents with repeated text: ``_row`` (the row's hash) and spans, the byte ranges of their repeated windows.

    documents: ``_row`` and ``text``.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "repeats")
    documents.select("_row", F.inline(arrow_udf(_places, _PLACE)("text"))).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    # Counts are written before they meet the places again: Spark splits a hot anchor in a join of stored tables only.
    places.groupBy("anchor").count().where("count > 1").select("anchor").write.parquet(f"{folder}/anchors")
    places.join(spark.read.parquet(f"{folder}/anchors"), "anchor").write.parquet(f"{folder}/shared")
    places = spark.read.parquet(f"{folder}/shared")
    kinds = places.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.first("_row").alias("_row"), F.first("place").alias("place"))
    start = F.shiftright("place", 16) - F.shiftright("place", 8).bitwiseAND(F.lit(255))
    kinds.where("n > 1").select("anchor", "content").write.parquet(f"{folder}/copies")
    whole = places.join(spark.read.parquet(f"{folder}/copies"), ["anchor", "content"])
    whole = whole.select("_row", start.alias("start"), (start + F.col("place").bitwiseAND(F.lit(255)) + LENGTH).alias("end"))

    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    partly = kinds.join(mixed, "anchor").groupBy("_row").agg(F.collect_list("place").alias("places"))
    texts = documents.join(partly, "_row")
    cells = texts.select("_row", F.inline(arrow_udf(_cells, "array<struct<core: bigint, left: binary, right: binary, at: bigint>>")("text", "places")))
    cells = cells.checkpoint()
    cores = cells.groupBy("core").agg(F.count("*").alias("cells")).where("cells > 1")
    small, large = (cells.join(cores.where(size), "core").drop("cells") for size in (f"cells <= {LARGEST_CORE}", f"cells > {LARGEST_CORE}"))
    ordered = small.repartition("core").sortWithinPartitions("core", "_row", "at")
    windows = ordered.mapInArrow(_sort_cells, "_row bigint, start bigint").unionByName(_count_windows(large))
    windows = windows.select("_row", "start", (F.col("start") + LENGTH).alias("end"))
    return whole.unionByName(windows).groupBy("_row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _cut_out(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        kept, removed = [], []
        for text, own in zip(texts, spans, strict=True):
            data, runs = (text.as_py() or "").encode(), []
            own = own.values.flatten() if own.is_valid else ()
            for start, end in sorted(zip(*(x.to_pylist() for x in own), strict=True)) if own else ():
                if runs and start <= runs[-1]["end"]:
                    runs[-1]["end"] = max(end, runs[-1]["end"])
                else:
                    runs.append({"start": start, "end": end})
            edges = [0, *(x for run in runs for x in (run["start"], run["end"])), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append(runs)
        kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, kind)], names=["kept", "removed"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Add a column ``unique``: kept (the remaining bytes) and removed (byte ranges); all rows and other columns stay.

    Repeats are judged on the texts as given, so every copy is removed, the first
    included; overlaps within one text count. A null text is empty. What is left may
    begin or end within a character, so it is binary. An input column named ``unique``
    is replaced.
    """
    documents = documents.drop("unique")
    documents = documents.withColumn("_row", row_hash(documents))
    spans = repeated_spans(documents.select("_row", "text")).withColumnRenamed("spans", "_spans")
    joined = documents.join(spans, "_row", "left")
    return joined.withColumn("unique", arrow_udf(_cut_out, f"struct<kept: binary, removed: {_SPANS}>")("text", "_spans")).drop("_row", "_spans")


def unrepeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, how many of them repeat, in how many runs, and a hash of the rest."""
    cleaned = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("unique.removed", F.lit(0).cast("bigint"), lambda total, run: total + run.end - run.start)
    return cleaned.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("unique.removed").cast("bigint").alias("n_spans"),
        F.sha2("unique.kept", 256).alias("kept_sha256"),
    )
