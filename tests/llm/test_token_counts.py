"""Edited token counts against counting the edited text from scratch."""

from __future__ import annotations

import os
import random

import pytest

from feedlens.llm import token_counts


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def vocabulary(spark, request):
    return token_counts.read_vocabulary(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def test_edits_keep_counts_exact(spark, vocabulary):
    rng = random.Random(11)
    spaced = [" the", "  ", " ", "\n", "don't", " élan", " 12", "...", " word", "日本", "a"]
    unspaced = ["日", "本語", "の", "です", "。", "a", "the", "'", "'ll", "ing", "42", "\n", "\t\t", "\x1c", "\u2003", "   ", "é", "🙂", "--"]
    pieces = spaced + unspaced
    texts = ["".join(rng.choices(rng.choice([spaced, unspaced]), k=rng.randint(0, 1500))) for _ in range(60)] + [None, "", " ", "x" * 3000, " " * 3000]
    rows = []
    for k, text in enumerate(texts):
        n = len(text or "")
        at = sorted(rng.choices(range(n + 1), k=6))
        edits = [(at[i], at[i + 1], "".join(rng.choices(pieces, k=rng.choice([0, 1, 5, 1500])))) for i in (0, 2, 4)]
        rows.append((k, text, rng.choice([edits, edits[:1], edits + edits, [], None])))
    docs = spark.createDataFrame(rows, "doc_id int, text string, edits array<struct<start: int, end: int, text: string>>")
    counted = token_counts.count_tokens(docs, vocabulary)
    encode = token_counts.Tokenizer(vocabulary).encode
    for row in counted.collect():
        assert row.token_tree.tokens[1] == len(encode(row.text or ""))
    for row in token_counts.apply_edits(counted, vocabulary).collect():
        _, text, edits = rows[row.doc_id]
        for start, end, new in sorted(set(edits or ()), reverse=True):
            text = (text or "")[:start] + new + (text or "")[end:]
        assert row.text == text and row.token_tree.tokens[1] == len(encode(text or ""))
        assert row.token_tree.chars[1] == len(text or "")


def test_small_edit_encodes_little(spark, vocabulary):
    text = "some plain words in a row " * 4000
    docs = spark.createDataFrame([(text, [(50_000, 50_004, "other")])], "text string, edits array<struct<start: int, end: int, text: string>>")
    row = token_counts.apply_edits(token_counts.count_tokens(docs, vocabulary), vocabulary).first()
    assert row.token_tree.encoded_chars < 2000


def test_edits_of_text_without_spaces_encode_little(spark, vocabulary):
    rng = random.Random(12)
    text = "".join(rng.choices("日本語のはがをにでとする東京大学人間水火木金土山川", k=100_000))
    docs = spark.createDataFrame([(text, [(50_000, 50_001, "空")])], "text string, edits array<struct<start: int, end: int, text: string>>")
    row = token_counts.apply_edits(token_counts.count_tokens(docs, vocabulary), vocabulary).first()
    assert row.token_tree.encoded_chars < 3000


def test_very_long_white_space(spark, vocabulary):
    tokenizer = token_counts.Tokenizer(vocabulary)
    short = [len(tokenizer.encode(" " * n)) for n in (1 << 14, 1 << 15)]
    n = (1 << 21) + 1
    docs = spark.createDataFrame([(f"a{' ' * n}word", [(3, 4, "b")]), ("\n " * 700_000, [])], "text string, edits array<struct<start: int, end: int, text: string>>")
    counted = token_counts.count_tokens(docs, vocabulary)
    # Between the first letter and the last space lie 2^21 spaces, which repeat what 2^14 of them give.
    assert counted.first().token_tree.tokens[1] == 2 + short[0] + (short[1] - short[0]) * ((1 << 7) - 1)
    assert token_counts.apply_edits(counted, vocabulary).count() == 2
