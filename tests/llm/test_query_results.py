"""What each query over stored tables returns, column by column, against plain Python on a small made-up corpus."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from feedlens.llm import decontaminate, language, mixing, quality_rules, repeats, sharding, simhash, subword_quality
from tests.llm.test_llm import LETTERS, SPACED, lower, made_up_texts, plain_simhash

ITEM_WORDS = 13


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """(folder, texts): documents of two invented languages, odd texts, copies, shared passages and exam items."""
    rng, root = random.Random(11), str(tmp_path_factory.mktemp("corpus"))
    texts = made_up_texts(90)
    passage = " ".join(rng.choices(["kal", "mora", "x1"], k=80))
    texts += [f"{k} start {passage} end {k}" for k in range(4)] + [passage * 3, texts[30], "# | $ " * 40]
    rows = [(k, text, rng.choice(["aa", "bb", None]), rng.choice(["s", "t", None, ""])) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k in range(0, len(texts), 2)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    items = [(k, " ".join(LETTERS.findall(texts[40 + k])[:15])) for k in range(12)] + [(12, None), (13, "")]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts, dict(items)


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_benchmark_overlap(spark, corpus):
    root, texts, items = corpus
    found = by_id(decontaminate.benchmark_overlap(spark, root))
    verdicts = Counter()
    for k, text in enumerate(texts):
        words, hit, ids = LETTERS.findall(lower(text or "")), set(), set()
        for item, item_text in items.items():
            own = LETTERS.findall(lower(item_text or ""))
            windows = {tuple(own[a : a + ITEM_WORDS]) for a in range(max(1, len(own) - ITEM_WORDS + 1))} if own else set()
            for n in {len(w) for w in windows}:
                for at in range(len(words) - n + 1):
                    if tuple(words[at : at + n]) in windows:
                        hit.update(range(at, at + n))
                        ids.add(str(item))
        expected = (len(words), len(hit), len(ids), sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words))
        assert tuple(found[k])[1:6] == expected, text
        verdicts[expected[-1]] += 1
    assert len(found) == len(texts) and min(verdicts[True], verdicts[False]) > 5


def test_document_quality(spark, corpus):
    root, texts, _ = corpus
    found = by_id(quality_rules.document_quality(spark, root))
    for k, text in enumerate(texts):
        text = text or ""
        words, lines, places = SPACED.findall(text), [x for x in text.split("\n") if SPACED.search(x)], defaultdict(list)
        for at in range(len(words) - 2):
            places[tuple(words[at : at + 3])].append(at)
        repeated = {at + i for where in places.values() if len(where) > 1 for at in where for i in range(3)}
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert isinstance(row.kept, bool) and not (row.base_failed and row.kept)
    assert len(found) == len(texts)


def test_source_mix(spark, corpus):
    root, texts, _ = corpus
    found = by_id(mixing.source_mix(spark, root))
    sizes, taken = Counter(), Counter()
    for k, row in found.items():
        assert row["size"] == len(SPACED.findall(texts[k] or "")) and row.taken in {n * row["size"] for n in range(4)}
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
    longest = max(row["size"] for row in found.values())
    assert all(row.source_size == sizes[row.source] and abs(taken[row.source] - row.target) <= longest for row in found.values())
    assert len(found) == len(texts) and sum(taken.values()) <= sum(sizes.values()) < sum(taken.values()) + longest
    assert by_id(mixing.source_mix(spark, root)) == found


def test_unrepeated_text(spark, corpus):
    root, texts, _ = corpus
    starts, gone = defaultdict(list), defaultdict(set)
    for k, text in enumerate(texts):
        data = (text or "").encode()
        for at in range(len(data) - 199):
            starts[data[at : at + 200]].append((k, at))
    for where in starts.values():
        for k, at in where if len(where) > 1 else ():
            gone[k].update(range(at, at + 200))
    found = by_id(repeats.unrepeated_text(spark, root))
    for k, text in enumerate(texts):
        data = (text or "").encode()
        kept = bytes(b for at, b in enumerate(data) if at not in gone[k])
        runs = sum(at - 1 not in gone[k] for at in gone[k])
        assert tuple(found[k])[1:] == (len(data), len(gone[k]), runs, sha256(kept).hexdigest()), text
    assert len(found) == len(texts) and any(gone.values())


def test_near_duplicate_groups(spark, corpus):
    root, texts, _ = corpus
    prints, least = [plain_simhash(t) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        reached = [min(least[b] for b, other in enumerate(prints) if (p ^ other).bit_count() <= 4) for p in prints]
        changed, least = reached != least, reached
    found = by_id(simhash.near_duplicate_groups(spark, root))
    assert {k: (r.fingerprint, r.component_id) for k, r in found.items()} == {k: (f"{p:016x}", least[k]) for k, p in enumerate(prints)}


def test_predictions(spark, corpus):
    root, texts, _ = corpus
    crc = {k: zlib.crc32(str(k).encode()) for k in range(len(texts))}
    languages, scores = by_id(language.document_languages(spark, root)), by_id(subword_quality.quality_scores(spark, root))
    for k, text in enumerate(texts):
        lettered = any(c.isalpha() for c in text or "")
        assert languages[k].held_out == (crc[k] % 4 == 2) and languages[k].lang_pred in ({"aa", "bb"} if lettered else {"und"})
        assert scores[k].held_out == (crc[k] % 5 == 0) and scores[k].predicted == (scores[k].score >= 0.3)
        assert 0 <= languages[k].score <= 1 and 0 <= scores[k].score <= 1
    assert len(languages) == len(scores) == len(texts)


def test_document_shards(spark, corpus):
    root, texts, _ = corpus
    found, held = by_id(sharding.document_shards(spark, root)), defaultdict(list)
    for k, row in found.items():
        assert row.n_bytes == len((texts[k] or "").encode())
        held[row.shard].append(row.n_bytes)
    assert all((row.shard_bytes, row.shard_rows) == (sum(held[row.shard]), len(held[row.shard])) for row in found.values())
    assert len(found) == len(texts)
