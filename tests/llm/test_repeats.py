"""Suffix sorting and removal of repeated text against brute force, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from feedlens.llm import repeats
from feedlens.llm.suffixes import suffix_array


def test_suffix_array_matches_sorting():
    rng = random.Random(1)
    for _ in range(2000):
        symbols = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(30))]
        assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


@pytest.mark.parametrize("largest_core", [0, 50_000])
def test_removed_bytes_match_a_scan(spark, monkeypatch, largest_core):
    monkeypatch.setattr(repeats, "LARGEST_CORE", largest_core)
    rng = random.Random(3)
    fresh = lambda n: "".join(rng.choices("abcdefgé ü\n", k=n))
    passages = [fresh(n) for n in (185, 199, 205, 260, 700)]
    texts = [None, "", "short", "ab" * 150, "x" * 201, fresh(500), fresh(900)] + [fresh(250)] * 2
    for _ in range(50):
        text = fresh(rng.randint(0, 90)) + rng.choice(passages) + fresh(rng.randint(0, 90)) + rng.choice(passages)
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at + 1 :]
        texts.append(text)
    starts = defaultdict(list)
    for k, text in enumerate(texts):
        data = (text or "").encode()
        for i in range(len(data) - 199):
            starts[data[i : i + 200]].append((k, i))
    gone = defaultdict(set)
    for found in starts.values():
        if len(found) > 1:
            for k, i in found:
                gone[k].update(range(i, i + 200))
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)] + [(9, texts[9], "old")], "doc_id int, text string, unique string")
    texts_found = Counter()
    for row in repeats.remove_repeats(docs.repartition(3)).collect():
        data = (texts[row.doc_id] or "").encode()
        removed = set(range(len(data))) if row.doc_id == 9 else gone[row.doc_id]
        assert {b for run in row.unique.removed for b in range(run.start, run.end)} == removed, row.doc_id
        assert bytes(row.unique.kept) == bytes(b for i, b in enumerate(data) if i not in removed)
        texts_found[row.doc_id] += 1
    assert sum(texts_found.values()) == len(texts) + 1
