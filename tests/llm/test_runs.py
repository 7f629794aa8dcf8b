"""Periodic runs against a search of every period, on texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np

from feedlens.llm import runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by trying each period from the smallest up."""
    found = {}
    for period in range(1, len(words) // runs.LEAST_POWER + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(runs.LEAST_WORDS, runs.LEAST_POWER * period):
                    found.setdefault((start, at), period)
                start = at - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_collapse(words: list[str]) -> str:
    gone = {k for start, length, period in plain_runs(words) for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up_words(rng: random.Random) -> list[str]:
    """Invented words with loops of several periods put in, some inside others."""
    words = rng.choices("abcdefgh"[: rng.choice([1, 2, 3, 8])], k=rng.randint(0, 40))
    for _ in range(rng.randint(0, 3)):
        loop = rng.choices("abcxyz", k=rng.randint(1, 12)) * rng.randint(2, 9)
        at = rng.randint(0, len(words))
        words[at:at] = loop[: rng.randint(0, len(loop))]
    return words * rng.choice([1, 1, 1, 5])


def test_runs_match_a_search_of_every_period():
    rng = random.Random(1)
    texts = [made_up_words(rng) for _ in range(600)]
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    ids = np.array([ord(w) for t in texts for w in t], np.uint64)
    start, end, period = runs.find_runs(ids, rows)
    first = np.searchsorted(rows, np.arange(len(texts) + 1))
    of = rows[start]
    for k, text in enumerate(texts):
        own = of == k
        assert list(zip((start[own] - first[k]).tolist(), (end - start)[own].tolist(), period[own].tolist(), strict=True)) == plain_runs(text), text


def test_wavelet_tree_finds_successors():
    rng = np.random.default_rng(2)
    for n in (1, 63, 64, 65, 500):
        values = rng.integers(0, 100, n)
        tree = runs.WaveletTree(values, 7)
        low, high = np.sort(rng.integers(0, n + 1, (2, 200)), axis=0)
        above = rng.integers(0, 100, 200)
        plain = [min((v for v in values[a:b].tolist() if v > x), default=-1) for a, b, x in zip(low, high, above, strict=True)]
        assert tree.successor(low, high, above).tolist() == plain


def test_collapsed_texts(spark):
    rng = random.Random(3)
    odd = [None, "", " \n ", "ha " * 5, "ha\n" * 6, "a\x0bb " * 900, "é ü " * 4 + "é", "x" * 3000, "word " * 200_000]
    texts = odd + [rng.choice(["", " "]) + rng.choice([" ", "\n", "  "]).join(made_up_words(rng)) for _ in range(80)]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)] + [(9, texts[9], "old")], "doc_id int, text string, periodic string")
    rows = runs.collapse_runs(docs.repartition(3)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        expected = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row.periodic.runs] == expected, row.text
        assert row.periodic.text == (plain_collapse(words) if len(words) < 10_000 else "word")
    assert runs.collapse_runs(docs.limit(0)).count() == 0
