"""The filter audit against filters that really run one after another, on texts made up for the test."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import filter_audit


def made_up_texts(rng: random.Random) -> list[str | None]:
    """Invented texts on both sides of each check's limit, some of them equal."""
    texts = [None, "", "", " \n", "é" * 97 + "ABC", "é" * 96 + "ABC", "a b a b", "a b a"]
    for _ in range(150):
        n = rng.choice([3, 199, 200, 201, 260])
        words = [f"w{rng.randrange(rng.choice([n // 2, n * 3]))}" for _ in range(n)]
        words[0] = rng.choice(["Plain", "SHOUTING" * 20, "a|b", "50%", "-"])
        texts += [rng.choice([" ", "\n"]).join(words)] * rng.choice([1, 1, 1, 3])
    return texts


def fails(k: int, texts: list[str | None]) -> set[str]:
    text = texts[k] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": text in [t or "" for t in texts[:k]],
    }
    return {name for name, failed in found.items() if failed}


def test_audit_matches_filters_run_in_turn(spark, tmp_path):
    rng = random.Random(1)
    texts = made_up_texts(rng)
    langs = [rng.choice(["aa", "bb", None, "", "cc"]) for _ in texts]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, len(texts), 2)]
    documents = spark.createDataFrame([(k, t, lang, "x") for k, (t, lang) in enumerate(zip(texts, langs, strict=True))], "doc_id long, text string, lang string, good string")
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = {(r.part, r.filter_order, r.step): r for r in filter_audit.filter_interactions(spark, str(tmp_path)).collect()}
    judged = [fails(k, texts) for k in range(len(texts))]
    good, toxic = {k for k, q, _ in labels if q == 1}, {k for k, _, t in labels if t == 1}
    parts = {lang or "" for lang in langs}
    assert len(rows) == len(parts) * 600
    for part in parts:
        own = {k for k, lang in enumerate(langs) if (lang or "") == part}
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            kept = set(own)
            for step, name in enumerate(order, 1):
                removed = {k for k in kept if name in judged[k]}
                kept -= removed
                total[name] += len(removed)
                row = rows[part, "".join(order), step]
                failing = {k for k in own if name in judged[k]}
                assert (row.kept, row.removed, row.redundant) == (len(kept), len(removed), len(failing - removed))
                assert row.unique_fails == sum(judged[k] == {name} for k in own)
                assert (row.good_lost, row.toxic_lost) == (len(removed & good), len(removed & toxic))
        assert all(r.shapley == total[r.filter_order[r.step - 1]] for key, r in rows.items() if key[0] == part)


def test_positional_counts_match_plain_ones():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 3, 4, 5, 1000):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        assert filter_audit.positional_counts(words).tolist() == [int((words >> np.uint32(k) & 1).sum()) for k in range(32)]


def test_fewer_filters_and_odd_tables(spark):
    rows = spark.createDataFrame([(None, True, None), (None, None, True), ("x", False, False)], "part string, a boolean, b boolean")
    run = lambda table: filter_audit.audit_filters(table, F.col("part"), {"a": F.col("a"), "b": F.col("b")}, {})
    found = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.shapley) for r in run(rows).collect()}
    assert len(found) == 8 and found["", "ab", 1] == (1, 1, 2) and found["x", "ba", 2] == (1, 0, 0)
    assert run(rows.limit(0)).count() == 0
    with pytest.raises(ValueError, match="1 to 5 filters"):
        filter_audit.audit_filters(rows, F.col("part"), {}, {})


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "same", "old"), (1, "same", "old"), (2, "same", "old"), (None, "same", "old"), (None, "alone", "old"), (3, "other", "old")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, content string").withColumn("checks", F.lit(0))
    found = filter_audit.check_texts(docs)
    assert found.columns == ["doc_id", "content", "checks"]
    assert sorted((r.doc_id or 0, r.checks.duplicate) for r in found.collect()) == [(0, False), (0, False), (1, False), (1, False), (2, True), (3, False)]
