"""Quality rules: boosted trees over document statistics decide which documents to keep.

Two fixed rules come first: very short documents and documents that mostly repeat
themselves fail. The rest is judged by boosted trees, which may only lower a
document's score as it holds more symbols, repeated lines or repeated phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedlens.llm import boosting, utf8
from feedlens.llm.samples import labelled_sample
from feedlens.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_SCORE = 0.5
TRAIN_ROWS = 20_000
TRAIN_CHARS = 100_000

_SYMBOLS = utf8.byte_class(b"#*$%&|<>")
_UPPER = utf8.byte_class(bytes(range(0x41, 0x5B)))
_MARKS = utf8.byte_class(b"!?;:=_/\\{}[]()@^~`\"'+-")
_DIGITS = utf8.byte_class(b"0123456789")

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_digits", "n_distinct_words")
#: Ratios that the trees see, and the direction in which each may move a score.
FEATURES = {
    "symbols per character": -1,
    "repeated lines per line": -1,
    "repeated words per word": -1,
    "capitals per character": 0,
    "other marks per character": 0,
    "digits per character": 0,
    "characters per word": 0,
    "distinct words per word": 0,
    "words (log)": 0,
}


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether an equal key comes earlier, and whether it occurs more than once."""
    _, first, group, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return first[group] != np.arange(len(keys)), n[group] > 1


def statistics(block: utf8.Block) -> np.ndarray:
    """One row of STATISTICS for each text of a block."""
    data, offsets = block.data, block.offsets
    n_rows = len(offsets) - 1
    out = np.zeros((n_rows, len(STATISTICS)), np.int64)
    inside = utf8.NOT_SPACE[data]
    starts, ends = utf8.spans(inside, offsets)
    if not len(starts):
        return out
    rows = utf8.rows_of(starts, offsets)
    in_row = utf8.mix(np.arange(1, n_rows + 1, dtype=np.uint64))

    def count(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[offsets])

    words = utf8.byte_hashes(data, starts, ends)
    at = np.flatnonzero(rows[:-2] == rows[2:])
    _, again = _repeats(utf8.range_hashes(words, at, at + 3) ^ in_row[rows[at]])
    repeated = np.zeros(len(words), bool)
    for k in range(3):
        repeated[at[again] + k] = True

    breaks = data != 0x0A
    line_starts, line_ends = utf8.spans(breaks, offsets)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_rows = utf8.rows_of(line_starts, offsets)
    earlier, _ = _repeats(utf8.byte_hashes(data, line_starts, line_ends) ^ in_row[line_rows])
    first_use, _ = _repeats(words ^ in_row[rows])

    out[:, 0] = np.bincount(rows, minlength=n_rows)
    out[:, 1] = count(inside & ((data & 0xC0) != 0x80))
    out[:, 2] = count(_SYMBOLS[data])
    out[:, 3] = np.bincount(line_rows[earlier], minlength=n_rows)
    out[:, 4] = np.bincount(rows[repeated], minlength=n_rows)
    out[:, 5] = np.bincount(line_rows, minlength=n_rows)
    for k, marked in enumerate((_UPPER, _MARKS, _DIGITS), 6):
        out[:, k] = count(marked[data])
    out[:, 9] = np.bincount(rows[~first_use], minlength=n_rows)
    return out


def features(counts: np.ndarray) -> np.ndarray:
    """The FEATURES of each row of STATISTICS."""
    words, chars, symbols, dup_lines, repeats, lines, upper, marks, digits, distinct = np.maximum(counts, 0).astype(float).T
    w, c, n = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.stack([symbols / c, dup_lines / n, repeats / w, upper / c, marks / c, digits / c, chars / w, distinct / w, np.log1p(words)], axis=1)


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, max_chars: int = TRAIN_CHARS) -> boosting.Trees:
    """Trees for the label ``quality`` (0 or 1), fitted on about ``rows`` labelled documents."""
    sample = labelled_sample(documents, labels, "quality", rows, max_chars)
    found = sample.select(arrow_udf(_counts, "array<bigint>")("text").alias("counts"), "label").toArrow()
    counts = np.array(found.column("counts").to_pylist(), np.int64).reshape(-1, len(STATISTICS))
    return boosting.train(features(counts), np.array(found.column("label").to_pylist(), float), list(FEATURES.values()))


def _counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([row for block in utf8.blocks(batch) for row in statistics(block).tolist()], pa.list_(pa.int64()))


def judge(documents: DataFrame, trees: boosting.Trees) -> DataFrame:
    """Add a column ``quality`` with every document's statistics, score and verdicts; all rows and columns stay.

    ``base_failed``: fewer than 50 words, or over half the words lie in a
    three-word phrase that occurs more than once. ``kept``: not base_failed, and
    scored at least 0.5. A null text counts as empty, so it fails. An input
    column named ``quality`` is replaced.
    """
    kinds = {**dict.fromkeys(STATISTICS, "bigint"), "score": "double", "base_failed": "boolean", "kept": "boolean"}

    @arrow_udf(f"struct<{', '.join(f'{name}: {kind}' for name, kind in kinds.items())}>")
    def quality(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            counts = np.concatenate([np.zeros((0, len(STATISTICS)), np.int64), *(statistics(block) for block in utf8.blocks(batch))])
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
            scores = trees.scores(features(counts))
            columns = [*counts.T, scores, failed, ~failed & (scores >= KEEP_SCORE)]
            yield pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=list(kinds))

    return documents.withColumn("quality", quality("text"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document, with trees fitted on the labelled ones."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    judged = judge(documents, fit(documents, read_table(spark, root, "labels")))
    return judged.select("doc_id", "quality.*")
