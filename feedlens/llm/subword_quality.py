"""Quality classifier: averaged embeddings of hashed words and character n-grams, softmax output.

The model learns one vector per hash bucket of words and of character n-grams.
A document is the mean of its features' vectors; a softmax layer turns that into
a probability of good quality. Since both steps are linear up to the softmax, a
fitted model scores through one number per bucket, and a whole text costs a few
table look-ups per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedlens.llm import utf8
from feedlens.llm.samples import fold, labelled_sample
from feedlens.sources.tables import read_table

GRAMS = (3, 4)
BUCKET_BITS = 17
DIMENSIONS = 16
EPOCHS = 6
RATE = 2.0
TRAIN_ROWS = 5_000
TRAIN_CHARS = 20_000
GOOD_SCORE = 0.3


class Model(NamedTuple):
    """``logits[bucket]`` is what a feature adds to the log-odds of label 1, before averaging."""

    logits: np.ndarray
    bias: float


def _buckets(hashes: np.ndarray) -> np.ndarray:
    """Bucket numbers from 1; 0 stands for no feature."""
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) + 1


def features(block: utf8.Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature buckets of a block's texts, one kind at a time, with each row's offsets into them.

    Words, words that repeat the one before (all share one bucket), and character n-grams.
    """
    starts, ends = utf8.spans(utf8.NOT_SPACE[block.data], block.offsets)
    words, rows = utf8.byte_hashes(block.data, starts, ends), np.searchsorted(starts, block.offsets)
    yield _buckets(words), rows
    again = np.zeros(len(words), np.int64)
    again[1:][words[1:] == words[:-1]] = 1
    again[rows[:-1][rows[1:] > rows[:-1]]] = 0
    yield again, rows
    chars, places = utf8.characters(block.data)
    chars, rows = chars.astype(np.uint64), np.searchsorted(places, block.offsets)
    for n in GRAMS:
        hashes = np.full(max(0, len(chars) - n + 1), n, np.uint64)
        for k in range(n):
            hashes = (hashes + chars[k : k + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        ids = np.zeros(len(chars), np.int64)
        ids[: len(hashes)] = _buckets(hashes ^ (hashes << np.uint64(29)))
        for k in range(1, n):  # an n-gram that starts here would leave its text
            ids[np.maximum(rows[1:] - k, rows[:-1])[rows[1:] > rows[:-1]]] = 0
        yield ids, rows


def train(texts: pa.Array, labels: np.ndarray, seed: int = 7) -> Model:
    """Stochastic gradient descent over the documents in random order, the step size falling to zero."""
    bags = []
    for block in utf8.blocks(texts):
        kinds = list(features(block))
        for row in range(len(block.offsets) - 1):
            ids, n = np.unique(np.concatenate([ids[at[row] : at[row + 1]] for ids, at in kinds]), return_counts=True)
            n = n[ids > 0]
            bags.append((ids[ids > 0], (n / max(1, n.sum())).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, ((1 << BUCKET_BITS) + 1, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * len(bags)
    for step, k in enumerate(np.concatenate([random.permutation(len(bags)) for _ in range(EPOCHS)]) if bags else ()):
        ids, shares = bags[k]
        rate = RATE * (1 - step / steps)
        mean = shares @ vectors[ids]
        scores = mean @ output + bias
        error = np.exp(scores - scores.max())
        error /= error.sum()
        error[int(labels[k])] -= 1
        vectors[ids] -= rate * len(ids) ** 0.5 * np.outer(shares, output @ error)
        output -= rate * np.outer(mean, error)
        bias -= 0.1 * rate * error
    logits = vectors @ (output[:, 1] - output[:, 0])
    logits[0] = 0
    return Model(logits, float(bias[1] - bias[0]))


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, max_chars: int = TRAIN_CHARS) -> Model:
    """A model of the label ``quality`` (0 or 1), fitted on about ``rows`` labelled documents."""
    sample = labelled_sample(documents, labels, "quality", rows, max_chars).toArrow()
    return train(sample.column("text").combine_chunks(), sample.column("label").to_numpy())


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add a column ``quality_score``, the probability of label 1; all rows and other columns stay.

    A null or empty text has no features and gets the model's base rate.
    """
    table = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def quality(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        logits, bias = table.value
        for batch in texts:
            total, n = np.zeros(len(batch)), np.zeros(len(batch))
            for block in utf8.blocks(batch, in_pieces=True):
                own = slice(block.first, block.first + len(block.offsets) - 1)
                for ids, at in features(block):
                    total[own] += np.diff(np.concatenate([[0], np.cumsum(logits[ids], dtype=np.float64)])[at])
                    n[own] += np.diff(np.concatenate([[0], np.cumsum(ids > 0)])[at])
            yield pa.array(1 / (1 + np.exp(-bias - total / np.maximum(n, 1))))

    return documents.withColumn("quality_score", quality("text"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score; a fifth of the documents (by id) is held out of the fitting."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(fold("doc_id", 5) != 0)
    return score(documents, fit(documents, labels)).select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )
