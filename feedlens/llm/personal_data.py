"""Find e-mail addresses, IP addresses, card and phone numbers, also where they are written incompletely.

Patterns with checks find the complete ones. A skip-chain conditional random field then
labels the words around them: neighbouring words are linked in a chain, and distant words
of a document are linked if they are the same or share their last digits or their mailbox
name. So a number that is given in full once is also found where its country code is
missing. Words without a digit or an @ are never personal data, which cuts the chains into
short pieces. The links make loops, so messages are passed along chains and links in turn
for a fixed number of rounds.

The field learns from what the patterns find in a bounded sample of the documents; when
it labels a document, what the patterns find there is taken as known.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedlens.llm import utf8
from feedlens.llm.samples import labelled_sample
from feedlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
BUCKETS = 1 << 14
FEATURES = 7
CHAIN = 64
ROUNDS = 5
EPOCHS = 60
RATE = 0.1
DECAY = 0.05
TRAIN_ROWS = 2_000
TRAIN_CHARS = 10_000
#: A word that the patterns leave out counts as personal data from this probability on.
LEAST_CHANCE = 0.8
#: Words are similar if they share so many last digits.
SHARED_DIGITS = 7

# No pattern goes back over a long run of characters, so each takes time in proportion to the text.
_EMAIL = re.compile(rb"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?+")
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(rb"[^0-9]+")
_EDGES = b"\"'`,;:.!?<>[]{}|*"
_MARKS = utf8.byte_class(b"0123456789@")
_SHAPE = bytes(0x39 if chr(c) in "0123456789" else 0x61 if chr(c).isalpha() or c >= 0x80 else c for c in range(256))

_SPAN = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPAN_ARROW = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))


def _checksum(digits: bytes) -> bool:
    """The check that card numbers pass: from the right, every second digit counts double, less 9 if above 9."""
    values = [c - 0x30 for c in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _small(part: bytes) -> bool:
    part = part.lstrip(b"0")
    return len(part) <= 3 and int(part or 0) <= 255


def complete_spans(text: bytes) -> list[tuple[int, int, int]]:
    """(start, kind, end) in bytes of everything that the patterns find and that passes its check, in order."""
    found = []
    if b"@" in text:
        found += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(_small, m[0].split(b".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGIT.sub(b"", m[0])
            if 12 <= len(digits) <= 19 and _checksum(digits):
                found.append((m.start(), 2, m.end()))
    if b"+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub(b"", m[0])) <= 15]
    return sorted(found)


def _features(before: bytes, word: bytes, after: bytes) -> tuple[list[int], int, int]:
    """Buckets of a word's features, and two keys that the same and similar words share (0: none)."""
    core = word.strip(_EDGES).lower()
    digits = _NOT_DIGIT.sub(b"", core)
    shapes = [re.sub(b"a+", b"a", w[:40].translate(_SHAPE)) for w in (core, before, after)]
    marks = bytes(sorted(set(core.translate(_SHAPE)) - {0x39, 0x61}))
    sums = b"%d" % _checksum(digits) if 12 <= len(digits) <= 19 else b""
    kinds = [shapes[0], b"%d" % min(len(digits), 20), marks, before.strip(_EDGES).lower()[:20], shapes[1], shapes[2], sums]
    buckets = [zlib.crc32(b"%d " % k + value) % BUCKETS + 1 for k, value in enumerate(kinds)]
    similar = core.split(b"@")[0] if b"@" in core else digits[-SHARED_DIGITS:] if len(digits) >= SHARED_DIGITS else b""
    return buckets, zlib.crc32(core) + 1, zlib.crc32(similar) + 1 if similar else 0


class Words(NamedTuple):
    """The words of a block that hold a digit or an @.

    known: the kind (from 1) of the complete span that the word lies in, 0 for none. place:
    position in its chain. edge: whether a plain word stands before, and after. links: pairs
    of linked words.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    buckets: np.ndarray
    known: np.ndarray
    place: np.ndarray
    edge: np.ndarray
    links: np.ndarray


def _links(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Pairs of words of one text with the same key, 1, 2, 4, ... apart in their order, so that any two are a few links apart."""
    pairs = [np.zeros((2, 0), np.int64)]
    for key in keys.T:
        order = np.lexsort((key, rows))
        order, lag = order[key[order] > 0], 1
        while lag < len(order):
            a, b = order[:-lag], order[lag:]
            same = (key[a] == key[b]) & (rows[a] == rows[b])
            if not same.any():
                break
            pairs.append(np.stack([a[same], b[same]]))
            lag *= 2
    return np.unique(np.sort(np.concatenate(pairs, axis=1), axis=0), axis=1)


def read_words(block: utf8.Block, complete: list[list[tuple[int, int, int]]]) -> Words:
    """The block's words with a digit or an @; ``complete`` lists each row's complete spans."""
    data, offsets = block.data, block.offsets
    starts, ends = utf8.spans(utf8.NOT_SPACE[data], offsets)
    own = np.unique(np.searchsorted(starts, np.flatnonzero(_MARKS[data]), "right") - 1)
    all_rows = utf8.rows_of(starts, offsets)
    rows, text, seen = all_rows[own], memoryview(data), {}
    near = lambda k, row: text[starts[k] : min(ends[k], starts[k] + 64)].tobytes() if 0 <= k < len(starts) and all_rows[k] == row else b""
    found = []
    for k, row in zip(own.tolist(), rows.tolist(), strict=True):
        around = near(k - 1, row), text[starts[k] : ends[k]].tobytes(), near(k + 1, row)
        if around not in seen:
            seen[around] = _features(*around)
        found.append(seen[around])
    buckets = np.array([f[0] for f in found], np.int64).reshape(len(own), FEATURES)
    keys = np.array([f[1:] for f in found], np.int64).reshape(len(own), 2)
    known, starts, ends = np.zeros(len(own), np.int64), starts[own], ends[own]
    for row, spans in enumerate(complete):
        for start, kind, end in reversed(spans):
            a, b = np.searchsorted(ends, offsets[row] + start, "right"), np.searchsorted(starts, offsets[row] + end)
            known[a:b] = kind + 1
    new = np.concatenate([[True], (np.diff(own) != 1) | (np.diff(rows) != 0)])[: len(own)]
    begins = np.flatnonzero(new)
    place = np.arange(len(own)) - np.repeat(begins, np.diff(np.append(begins, len(own))))
    return Words(rows, starts, ends, buckets, known, place % CHAIN, np.stack([new, np.append(new[1:], True)[: len(own)]]), _links(rows, keys))


class Model(NamedTuple):
    """weights[bucket, label] (bucket 0: hidden), transitions[from, to] and ``same``, what linked words with one label gain; all on a log scale."""

    weights: np.ndarray
    transitions: np.ndarray
    same: float


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def _along_chains(words: Words, local: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label chances given its chain, and the expected number of each transition."""
    local = np.where(words.edge[0][:, None], step[0], 1) * np.where(words.edge[1][:, None], step[:, 0], 1) * local
    order = np.argsort(words.place, kind="stable")
    at_place = np.split(order, np.cumsum(np.bincount(words.place))[:-1])
    forward, backward, expected = _normal(local), np.ones_like(local), np.zeros_like(step)
    for at in at_place[1:]:
        forward[at] = _normal((forward[at - 1] @ step) * local[at])
    for at in at_place[:0:-1]:
        onward = local[at] * backward[at]
        joint = forward[at - 1][:, :, None] * step * onward[:, None, :]
        expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        backward[at - 1] = _normal(onward @ step.T)
    return _normal(forward * backward), expected


def label_chances(words: Words, model: Model, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, float]:
    """Each word's chances of being nothing or of each kind, the expected transitions and the expected number of agreeing links.

    known: words whose label is certain, from 1; 0 leaves it open.
    """
    scores = model.weights[words.buckets].sum(axis=1)
    local = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    if known is not None:
        local = np.where(known[:, None] > 0, np.arange(local.shape[1]) == known[:, None], local) + 1e-12
    step, gain = np.exp(model.transitions), np.exp(model.same) - 1
    ends = np.concatenate([words.links, words.links[::-1]], axis=1)  # every link carries a message each way
    messages = np.full((ends.shape[1], local.shape[1]), 1 / local.shape[1])
    half = words.links.shape[1]
    for _ in range(ROUNDS if half else 1):
        gathered = np.zeros_like(local)
        np.add.at(gathered, ends[1], np.log(messages))
        chances, expected = _along_chains(words, local * np.exp(gathered - gathered.max(axis=1, keepdims=True)) + 1e-12, step)
        without = _normal(chances[ends[0]] / np.roll(messages, half, axis=0))
        messages = _normal(1 + gain * without)
    agree = (without[:half] * without[half:]).sum(axis=1) * (gain + 1)
    return chances, expected, float((agree / (1 + agree * gain / (gain + 1))).sum())


def train(texts: pa.Array, seed: int = 7) -> Model:
    """Fit the field to what the patterns find in ``texts``, by gradient steps on the approximate likelihood, scaled by their recent size.

    In each step half of the words are hidden at random, so that chains and links learn to
    tell what a word alone does not.
    """
    parts = []
    for block in utf8.blocks(texts):
        data = block.data.tobytes()
        parts.append(read_words(block, [complete_spans(data[a:b]) for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]))
    labels = len(KINDS) + 1
    model, sizes = Model(np.zeros((BUCKETS + 1, labels)), np.zeros((labels, labels)), 0.0), [0.0, 0.0, 0.0]
    parts = [words for words in parts if len(words.known)]
    random = np.random.default_rng(seed)
    for step in range(EPOCHS * len(parts)):
        words = parts[step % len(parts)]
        words = words._replace(buckets=np.where(random.random((len(words.known), 1)) < 0.5, words.buckets, 0))
        chances, expected, agreeing = label_chances(words, model)
        error = (np.arange(labels) == words.known[:, None]) - chances
        places = words.buckets[:, :, None] * labels + np.arange(labels)
        weights = np.bincount(places.ravel(), np.broadcast_to(error[:, None], places.shape).ravel(), model.weights.size)
        weights[:labels] = 0
        follows = np.flatnonzero(words.place > 0)
        transitions = -expected
        np.add.at(transitions, (words.known[follows - 1], words.known[follows]), 1)
        transitions[0] += error[words.edge[0]].sum(axis=0)  # the words next to a chain are plain ones
        transitions[:, 0] += error[words.edge[1]].sum(axis=0)
        same = (words.known[words.links[0]] == words.known[words.links[1]]).sum() - agreeing
        gradients = weights.reshape(model.weights.shape) - DECAY * model.weights, transitions - DECAY * model.transitions, same - DECAY * model.same
        sizes = [0.9 * size + 0.1 * gradient**2 for size, gradient in zip(sizes, gradients, strict=True)]
        rate = RATE * (1 - step / (EPOCHS * len(parts)))
        model = Model(*(old + rate * gradient / np.sqrt(size + 1e-6) for old, gradient, size in zip(model, gradients, sizes, strict=True)))
    return model._replace(same=max(0.0, float(model.same)))


def fit(documents: DataFrame, rows: int = TRAIN_ROWS, max_chars: int = TRAIN_CHARS) -> Model:
    """A model of the personal data in about ``rows`` documents that hold a digit or an @."""
    cues = F.when(F.contains("text", F.lit("@")), "mail").when(F.col("text").rlike(r"[0-9]\.[0-9]+\.[0-9]"), "dots").when(F.col("text").rlike(r"\+[0-9]"), "plus")
    marked = documents.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text", cues.otherwise("digits").alias("cue"))
    return train(labelled_sample(marked, marked.select("doc_id", "cue"), "cue", rows, max_chars).toArrow().column("text").combine_chunks())


def _added_spans(block: utf8.Block, words: Words, chances: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(row, start, kind, end) in bytes of the block for words outside complete spans; parts of one number are joined."""
    kind = np.where((words.known == 0) & (chances.max(axis=1) >= LEAST_CHANCE), chances.argmax(axis=1), 0)
    open_ = None
    for k in np.flatnonzero(kind).tolist():
        word = block.data[words.starts[k] : words.ends[k]].tobytes()
        start = int(words.starts[k]) + len(word) - len(word.lstrip(_EDGES))
        end = start + len(word.strip(_EDGES))
        row, own = int(words.rows[k]), int(kind[k]) - 1
        if open_ and KINDS[own] in ("card", "phone") and open_[2] == own and kind[k - 1] == own + 1 and not words.edge[0][k]:
            open_ = (*open_[:3], end)
            continue
        if open_:
            yield open_
        open_ = (row, start, own, end)
    if open_:
        yield open_


def find_personal_data(documents: DataFrame, model: Model) -> DataFrame:
    """Add a column ``personal``: complete and added spans (kind, start, end in characters); all rows and other columns stay.

    complete: what the patterns find and their checks accept, by start, then by kind in the
    order of KINDS; spans of different kinds can overlap. added: what the field finds outside
    of these. A null or empty text has neither. An input column ``personal`` is replaced.
    """
    fitted = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(f"struct<complete: {_SPAN}, added: {_SPAN}>")
    def spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            complete, added = [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
            for block in utf8.blocks(batch):
                n_rows, places = len(block.offsets) - 1, block.offsets.tolist()
                marked = np.diff(np.searchsorted(np.flatnonzero(_MARKS[block.data]), block.offsets)) > 0
                found = [complete_spans(block.data[places[row] : places[row + 1]].tobytes()) if marked[row] else [] for row in range(n_rows)]
                words = read_words(block, found)
                if not len(words.known):
                    continue
                follows = np.flatnonzero((block.data & 0xC0) == 0x80)
                chars = lambda row, at: int(at - places[row] - np.searchsorted(follows, at) + np.searchsorted(follows, places[row]))
                span = lambda row, start, kind, end: {"kind": KINDS[kind], "start": chars(row, start), "end": chars(row, end)}
                for row, own in enumerate(found):
                    complete[block.first + row] = [span(row, places[row] + start, kind, places[row] + end) for start, kind, end in own]
                chances, _, _ = label_chances(words, fitted.value, words.known)
                for row, *more in _added_spans(block, words, chances):
                    added[block.first + row].append(span(row, *more))
            yield pa.StructArray.from_arrays([pa.array(complete, _SPAN_ARROW), pa.array(added, _SPAN_ARROW)], names=["complete", "added"])

    return documents.withColumn("personal", spans("text"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many complete spans it has of each kind, a hash of them, and all spans as text."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    order = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    every = F.transform(F.concat("personal.complete", "personal.added"), lambda s: F.struct(s.start.alias("start"), F.array_position(order, s.kind).alias("place"), s.kind.alias("kind"), s.end.alias("end")))
    found = find_personal_data(documents, fit(documents))
    return found.select(
        "doc_id",
        *(F.expr(f"size(filter(personal.complete, s -> s.kind = '{kind}'))").cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(F.col("personal.complete")).cast("binary"), 256).alias("base_sha256"),
        listed(F.array_sort(every)).alias("spans"),
    )
