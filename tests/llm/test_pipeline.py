"""The corpus pipeline as a whole, on documents made up for the test, with extra columns of awkward names."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from feedlens.llm import repeats, sharding
from pyspark.sql import functions as F

AWKWARD = ["language", "passages", "size", "weight", "target", "mix", "shards", "spans", "source_size", "hash", "bytes", "depth", "cell", "rows", "a.b"]
WORDS = {"aa": ["kal", "kelu", "kim", "kalu", "kor", "keta"], "bb": ["mora", "mero", "mim", "moru", "mast", "mupo"]}


def made_up_documents(spark):
    rng = random.Random(1)
    langs = rng.choices(["aa", "bb"], k=400)
    texts = [" ".join(rng.choices(WORDS[lang], k=60)) for lang in langs]
    texts[10:13] = [texts[9]] * 3  # copies of one document
    texts[20] = texts[21] = None
    texts[22] = "12 — 34"
    exam = " ".join(rng.choices(WORDS["aa"], k=20))
    texts[30] += " " + exam
    rows = [(k, text, lang, rng.choice(["x", "y", None])) for k, (text, lang) in enumerate(zip(texts, langs, strict=True))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in AWKWARD}), exam


def test_pipeline_keeps_clean_documents_whole(spark, tmp_path):
    docs, exam = made_up_documents(spark)
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, exam), (2, None)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "shard"]
    rows, given = result.collect(), {r.doc_id: r for r in docs.collect()}
    assert all(tuple(r)[:-1] == tuple(given[r.doc_id]) for r in rows)
    taken = Counter(r.doc_id for r in rows)
    assert max(taken.values()) <= 3
    assert not {10, 11, 12, 20, 21, 22, 30} & set(taken)
    sizes = {source: sum(60 for r in rows if r.source == source) for source in ("x", "y", None)}
    clean = 60 * (400 - 7)
    weights = {"x": 1, "y": 2, None: 3}
    assert all(abs(sizes[s] - clean * w / 6) <= 60 for s, w in weights.items())


def test_each_stage_returns_every_column(spark, tmp_path):
    docs, exam = made_up_documents(spark)
    spark.createDataFrame([(1, exam)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns[: len(docs.columns)] == docs.columns, name
        assert all(r[c] == f"{c}{r.doc_id}" for r in found.collect() for c in AWKWARD), name
    assert all(r[c] == f"{c}{r.doc_id}" for r in repeats.remove_repeats(docs.drop("a.b")).collect() for c in AWKWARD[:-1])


def test_copies_of_a_row_split_over_shards(spark):
    copies = spark.createDataFrame([(1, "x" * 900)] * 7 + [(2, "y" * 900), (3, "z" * 2500), (4, None)], "doc_id int, text string")
    rows = sharding.assign_shards(copies, 1000).collect()
    held = Counter()
    for r in rows:
        held[r.shard.name] += len(r.text or "")
    assert len(rows) == 10 and Counter(r.doc_id for r in rows)[1] == 7
    assert all(r.shard.bytes == held[r.shard.name] and (r.shard.bytes <= 1000 or r.shard.rows == 1 or r.text is None or len(r.text) > 1000) for r in rows)
    assert sum(size > 1000 for size in held.values()) == 1
