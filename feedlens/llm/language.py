"""Language identification by labelling words with a linear-chain conditional random field.

Each word gets evidence for every language from its beginning and end (affixes),
its character n-grams and, for frequent words, the word itself (lexicon). Learned
transitions carry evidence from word to word, so text that switches language
keeps its parts apart. Forward-backward gives each word's probabilities; a
document's language is the one with the largest share of its words.

Chains are cut every 64 words, which lets all chains of a block run side by side
and keeps a very long text as cheap per word as a short one.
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

UNKNOWN = "und"
CHAIN = 64
AFFIXES = (1, 2, 3)
GRAMS = (2, 3)
BUCKET_BITS = 16
LEXICON_MIN_TEXTS = 5
EPOCHS = 3
RATE = 0.1
TRAIN_ROWS = 2_000
TRAIN_CHARS = 10_000

_LETTERS = utf8.byte_class(bytes([*range(0x61, 0x7B), *range(0x80, 0x100)]))


class Model(NamedTuple):
    """weights[bucket, language], transitions[from, to] (log-scale), lexicon (sorted word ids)."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray


class Words(NamedTuple):
    """Features of a block's words: buckets per character and per word (0: none), and where each word starts."""

    per_char: list[np.ndarray]
    per_word: list[np.ndarray]
    starts: np.ndarray
    rows: np.ndarray


def _buckets(hashes: np.ndarray, kind: int) -> np.ndarray:
    hashes = (hashes + np.uint64(kind << 50)) * np.uint64(0xD6E8FEB86659FD93)
    return ((hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) + 1


def _words(block: utf8.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Characters (lower-cased), the words' starts and ends among them, word ids and rows."""
    data = utf8.LOWER[block.data]
    chars, places = utf8.characters(data)
    at = np.searchsorted(places, block.offsets)
    starts, ends = utf8.spans(_LETTERS[data[places]], at)
    chars = chars.astype(np.uint64)
    return chars, starts, ends, utf8.range_hashes(utf8.mix(chars + np.uint64(1)), starts, ends), utf8.rows_of(starts, at)


def features(block: utf8.Block, lexicon: utf8.IdSet) -> Words:
    """Affix, n-gram and lexicon features of every word of a block."""
    chars, starts, ends, ids, rows = _words(block)
    left = np.zeros(len(chars) + 1, np.int64)  # characters from here to the word's end
    if len(starts):
        within = np.arange(int((ends - starts).sum())) - np.repeat(np.cumsum(ends - starts) - (ends - starts), ends - starts)
        left[np.repeat(starts, ends - starts) + within] = np.repeat(ends - starts, ends - starts) - within
    runs, per_char, per_word = {1: chars}, [], []
    for n in range(2, max(*AFFIXES, *GRAMS) + 1):
        runs[n] = runs[n - 1][: len(chars) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + chars[n - 1 :] if len(chars) >= n else chars[:0]
    for n in GRAMS:
        grams = np.zeros(len(chars), np.int64)
        grams[: len(runs[n])] = _buckets(runs[n], n)
        per_char.append(np.where(left[:-1] >= n, grams, 0))
    for n in AFFIXES:
        for kind, at in ((16 + n, starts), (32 + n, ends - n)):
            long_enough, found = np.flatnonzero(ends - starts >= n), np.zeros(len(starts), np.int64)
            found[long_enough] = _buckets(runs[n][at[long_enough]], kind)
            per_word.append(found)
    known = np.zeros(len(starts), np.int64)
    at, _ = lexicon.find(ids)
    known[at] = _buckets(ids[at], 64)
    return Words(per_char, [*per_word, known], starts, rows)


def _evidence(words: Words, weights: np.ndarray) -> np.ndarray:
    """Each word's summed weights, a column per language."""
    total = sum(weights[ids] for ids in words.per_word)
    for ids in words.per_char:
        total += np.add.reduceat(weights[ids], words.starts, axis=0)
    return total


def _chains(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chain and place in it: chains begin with a text and after every CHAIN words."""
    begins = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    within = np.arange(len(rows)) - np.repeat(begins, np.diff(np.append(begins, len(rows))))
    return np.cumsum(within % CHAIN == 0) - 1, within % CHAIN


def forward_backward(evidence: np.ndarray, rows: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for each word, and the expected number of each transition."""
    chain, place = _chains(rows)
    n, k = int(chain[-1]) + 1, evidence.shape[1]
    emit = np.ones((CHAIN, n, k), np.float32)
    emit[place, chain] = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    length = np.bincount(chain)[:, None]
    step = np.exp(transitions).astype(np.float32)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
    last = int(length.max())
    for t in range(1, last):
        ahead = (forward[t - 1] @ step) * emit[t]
        forward[t] = ahead / ahead.sum(axis=1, keepdims=True)
    expected = np.zeros((k, k))
    for t in range(last - 2, -1, -1):
        onward = emit[t + 1] * backward[t + 1]
        back = onward @ step.T
        inside = t + 1 < length
        joint = (forward[t] * back).sum(axis=1, keepdims=True)
        expected += ((forward[t] * (inside / joint)).T @ onward) * step
        backward[t] = np.where(inside, back / back.sum(axis=1, keepdims=True), 1)
    both = forward[place, chain] * backward[place, chain]
    return both / both.sum(axis=1, keepdims=True), expected


def train(texts: pa.Array, labels: list[str], seed: int = 7) -> Model:
    """Maximise the likelihood of the texts' languages (each word labelled as its text) by adaptive gradient steps."""
    languages = sorted(set(labels))
    order = np.random.default_rng(seed).permutation(len(labels))
    texts, y = texts.take(pa.array(order)), np.array([languages.index(labels[k]) for k in order], np.int64)
    seen: list[np.ndarray] = []
    for block in utf8.blocks(texts):
        _, _, _, ids, rows = _words(block)
        once = np.unique(np.stack([ids, rows.astype(np.uint64)]), axis=1)[0]
        seen.append(once)
    ids, n = np.unique(np.concatenate(seen), return_counts=True) if seen else (np.zeros(0, np.uint64), np.zeros(0))
    lexicon, k = ids[n >= LEXICON_MIN_TEXTS], len(languages)
    weights, transitions = np.zeros(((1 << BUCKET_BITS) + 1, k), np.float32), np.zeros((k, k))
    squares, step_squares = np.full(weights.shape, 1e-6, np.float32), np.full((k, k), 1e-6)
    known = utf8.IdSet(lexicon)
    for _ in range(EPOCHS):
        for block in utf8.blocks(texts, 1 << 16):
            words = features(block, known)
            if not len(words.starts):
                continue
            label = y[block.first + words.rows]
            chances, expected = forward_backward(_evidence(words, weights), words.rows, transitions)
            error = -chances
            error[np.arange(len(label)), label] += 1
            of_char = np.searchsorted(words.starts, np.arange(len(words.per_char[0])), "right") - 1
            gradient = np.zeros_like(weights)
            for ids, at in [*((ids, slice(None)) for ids in words.per_word), *((ids, of_char) for ids in words.per_char)]:
                for j in range(k):
                    gradient[:, j] += np.bincount(ids, error[at, j], len(weights))
            gradient[0] = 0
            chain, place = _chains(words.rows)
            follows = np.flatnonzero(place > 0)
            step = np.zeros((k, k))
            np.add.at(step, (label[follows - 1], label[follows]), 1)
            step -= expected
            squares += gradient**2
            step_squares += step**2
            weights += RATE * gradient / np.sqrt(squares)
            transitions += RATE * step / np.sqrt(step_squares)
    return Model(languages, weights, transitions, lexicon)


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, max_chars: int = TRAIN_CHARS) -> Model:
    """A model of the languages in ``labels`` (doc_id, lang), fitted on about ``rows`` documents."""
    sample = labelled_sample(documents, labels, "lang", rows, max_chars).toArrow()
    return train(sample.column("text").combine_chunks(), sample.column("label").to_pylist())


def _has_letter(block: utf8.Block, row: int) -> bool:
    text = block.data[block.offsets[row] : block.offsets[row + 1]]
    return bool(_LETTERS[:128][utf8.LOWER[text[text < 128]]].any()) or any(map(str.isalpha, text.tobytes().decode("utf-8", "ignore")))


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """Add a column ``language``: lang, score (share of the words, 0 to 1), certainty and n_words; all rows and other columns stay.

    ``certainty`` is the mean over the words of each word's highest probability. It
    says how surely the words were recognised, also where a text mixes languages and
    none has a large share. A text without a letter, a null text, or any text when the
    model knows no language is ``und`` with score and certainty 0.
    """
    fitted = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("struct<lang: string, score: double, certainty: double, n_words: bigint>")
    def language(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, weights, transitions, lexicon = fitted.value
        known = utf8.IdSet(lexicon)
        for batch in texts:
            n_words, letters = np.zeros(len(batch), np.int64), np.zeros(len(batch), bool)
            votes, sure = np.zeros((len(batch), len(languages))), np.zeros(len(batch))
            for block in utf8.blocks(batch, in_pieces=True) if languages else ():
                words, n_rows = features(block, known), len(block.offsets) - 1
                if not len(words.starts):
                    continue
                chances, _ = forward_backward(_evidence(words, weights), words.rows, transitions)
                own = slice(block.first, block.first + n_rows)
                votes[own] += np.stack([np.bincount(words.rows, column, n_rows) for column in chances.T], axis=1)
                sure[own] += np.bincount(words.rows, chances.max(axis=1), n_rows)
                n_words[own] += np.bincount(words.rows, minlength=n_rows)
                letters[own] |= [_has_letter(block, row) for row in range(n_rows)]
            best = votes.argmax(axis=1) if languages else np.zeros(len(batch), np.int64)
            share = votes.max(axis=1, initial=0) / np.maximum(n_words, 1)
            lang = [languages[k] if known else UNKNOWN for k, known in zip(best.tolist(), letters.tolist(), strict=True)]
            score, certainty = (np.where(letters, np.minimum(1.0, x), 0.0) for x in (share, sure / np.maximum(n_words, 1)))
            columns = [pa.array(lang, pa.string()), pa.array(score), pa.array(certainty), pa.array(n_words)]
            yield pa.StructArray.from_arrays(columns, names=["lang", "score", "certainty", "n_words"])

    return documents.withColumn("language", language("text"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents (by id) is held out of the fitting."""
    documents = read_table(spark, root, "documents")
    model = fit(documents, documents.where(fold("doc_id", 4) != 2).select("doc_id", "lang"))
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )
