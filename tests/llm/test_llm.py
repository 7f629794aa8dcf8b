"""The training-data operators against brute-force versions on small made-up texts, odd rows included."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from feedlens.llm import boosting, components, decontaminate, language, mixing, quality_rules, samples, sharding, simhash, subword_quality, url_filter, utf8

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " \n\t ", "a", "Été — ünï 日本", "x" * 5000, "one two", "one two", "\n\nsame line here\nsame line here\n", "a\x0bb\rc"]


def made_up_texts(n: int, seed: int = 1) -> list[str | None]:
    """Invented text over a small vocabulary, so that phrases and lines repeat; with odd texts."""
    rng = random.Random(seed)
    words = ["the", "The", "of", "é", "grün", "x1", "don't", "a|b", "über", "日本", "fin.", "WORD"]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(12)]
    return ODD + ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) + rng.choice(["", " ", "\n"]) for _ in range(n)]


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def documents(spark, texts, **more):
    rows = [(k, text, *(values[k] for values in more.values())) for k, text in enumerate(texts)]
    kinds = ", ".join(f"{name} {'int' if isinstance(next((v for v in values if v is not None), ''), int) else 'string'}" for name, values in more.items())
    return spark.createDataFrame(rows, "doc_id bigint, text string" + (", " + kinds if kinds else "")).repartition(3)


def test_benchmark_overlap_matches_a_scan(spark):
    texts = made_up_texts(60)
    rng = random.Random(2)
    source = [lower(t).replace("\n", "  ") for t in texts if t and len(LETTERS.findall(lower(t))) > 20]
    items = [" ".join(LETTERS.findall(t)[3 : 3 + rng.choice([2, 4, 13, 20])]) for t in source[:9]] + ["", None, "never seen here at all"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = decontaminate.find_benchmark_passages(documents(spark, texts, passages=["old"] * len(texts)), bench)
    found = {r.doc_id: r.passages for r in found.collect()}
    for k, text in enumerate(texts):
        words = LETTERS.findall(lower(text or ""))
        hit, with_window = set(), set()
        for i, item in enumerate(items):
            own = LETTERS.findall(lower(item or ""))
            for a in range(max(1, len(own) - 12)) if own else ():
                window = own[a : a + 13]
                for b in range(len(words) - len(window) + 1):
                    if words[b : b + len(window)] == window:
                        hit.update(range(b, b + len(window)))
                        with_window.add(str(i))
        assert (found[k]["n_words"], found[k]["n_hit"], found[k]["items"]) == (len(words), len(hit), sorted(with_window)), text
        assert {w for s in found[k]["spans"] for w in range(s.start, s.end)} == hit


def test_blocks_of_windows_add_up(spark, monkeypatch):
    texts = made_up_texts(30)
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(texts[12:20])], "item_id int, text string")
    whole = decontaminate.find_benchmark_passages(documents(spark, texts), bench).collect()
    monkeypatch.setattr(decontaminate, "WINDOWS_PER_BLOCK", 25)
    monkeypatch.setattr(decontaminate, "SHINGLES_PER_BLOCK", 40)
    assert sorted(decontaminate.find_benchmark_passages(documents(spark, texts), bench).collect()) == sorted(whole)


def test_statistics_match_a_plain_count():
    texts = made_up_texts(80)
    counts = np.concatenate([quality_rules.statistics(block) for block in utf8.blocks(pa.array(texts), 300)])
    for text, row in zip(texts, counts.tolist(), strict=True):
        text = text or ""
        words, lines = SPACED.findall(text), [line for line in text.split("\n") if SPACED.search(line)]
        phrases = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i, p in enumerate(zip(words, words[1:], words[2:], strict=False)) if phrases[p] > 1 for k in range(3)}
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]
        assert row[:5] == expected, text


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(3)
    x = rng.random((3000, 3))
    y = ((x[:, 0] > 0.4) & (x[:, 1] < 0.7) ^ (rng.random(3000) < 0.05)).astype(float)
    trees = boosting.train(x[:2000], y[:2000], [1, -1, 0])
    assert ((trees.scores(x[2000:]) > 0.5) == (y[2000:] > 0.5)).mean() > 0.9
    probe = np.repeat(rng.random((50, 3)), 40, axis=0)
    for feature, direction in ((0, 1), (1, -1)):
        moved = probe.copy()
        moved[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        steps = np.diff(trees.scores(moved).reshape(50, 40), axis=1)
        assert (direction * steps >= -1e-12).all()
    assert boosting.train(x[:0], y[:0], [0, 0, 0]).scores(x[:2]).tolist() == [0.5, 0.5]


def plain_simhash(text: str | None) -> int:
    words = SPACED.findall(lower(text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("per_bucket", [simhash.PER_BUCKET, 0])
def test_fingerprints_and_components_match_all_pairs(spark, monkeypatch, per_bucket):
    monkeypatch.setattr(simhash, "PER_BUCKET", per_bucket)
    texts = made_up_texts(40)
    assert simhash.fingerprints(pa.array(texts)).tolist() == [plain_simhash(t) for t in texts]
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(300):
        near = rng.choice(prints)
        for _ in range(rng.randint(0, 5)):
            near ^= 1 << rng.randrange(64)
        prints.append(near)
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"))
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    group = {p: p for p in signed}
    for a in signed:
        for b in signed:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {p: low if g == high else g for p, g in group.items()}
    assert {p: found.get(p, p) for p in signed} == group


def test_fingerprints_of_texts_in_pieces():
    rng = random.Random(6)
    texts = ["a b", " " * 3_000_000 + "A b c", "x" * 2_500_000 + " " * 1_100_000 + "y z" + " " * 2_200_000, None]
    for most in (9_000, 300_000, 1_500_000):
        texts.append("".join(rng.choice("aBé") * rng.randint(1, most) + rng.choice([" ", "\n\t", " " * most]) for _ in range(40)))
    texts.append(" ".join(f"w{k}" for k in range(3)) + " " * 1_050_000 + "last")
    assert simhash.fingerprints(pa.array(texts)).tolist() == [plain_simhash(t) for t in texts]
    assert simhash.fingerprints(pa.array([], pa.string())).tolist() == []


def test_large_buckets_group_like_small_ones():
    rng = np.random.default_rng(7)
    centres = rng.integers(0, 1 << 62, 12, dtype=np.uint64)
    found = np.unique(centres[rng.integers(0, 12, 900)] ^ (np.uint64(1) << rng.integers(0, 63, 900, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 63, 900, dtype=np.uint64)))
    group = simhash.group_bucket(found, 4)
    plain = np.arange(len(found))
    near = np.bitwise_count(found[:, None] ^ found) <= 4
    while (nearest := np.where(near, plain, len(found)).min(axis=1)).tolist() != plain.tolist():
        plain = nearest
    assert len(set(zip(group.tolist(), plain.tolist(), strict=True))) == len(set(plain.tolist())) == len(set(group.tolist()))


def test_one_row_of_each_near_duplicate_group_stays(spark):
    texts = made_up_texts(20) * 2
    docs = documents(spark, texts).union(spark.createDataFrame([(3, texts[3]), (None, "only text of its kind, without an id")], "doc_id bigint, text string"))
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    kept = [r.doc_id for r in simhash.drop_near_duplicates(docs).collect()]
    assert len(kept) == len(set(kept)) and set(kept) == groups


def test_language_labels_words_and_documents(spark):
    rng = random.Random(4)
    made_up = {"aa": ["kal", "kelu", "kim", "kalu"], "bb": ["mora", "mero", "mim", "moru"]}
    langs = [rng.choice(["aa", "bb"]) for _ in range(300)]
    texts = [" ".join(rng.choices(made_up[lang], k=rng.randint(5, 90))) for lang in langs]
    model = language.train(pa.array(texts), langs)
    docs = documents(spark, ["kal kelu kim", "Mora mero", None, "", "12 — 34", "kal kelu kim kalu " * 3000])
    found = {r.doc_id: r.language for r in language.identify(docs, model).collect()}
    assert [found[k].lang for k in range(6)] == ["aa", "bb", "und", "und", "und", "aa"]
    assert all(0 <= found[k].score <= 1 for k in range(6))
    block = next(utf8.blocks(pa.array(["kal kelu kim kalu kal kim mora mero moru mim mora mero"])))
    words = language.features(block, utf8.IdSet(model.lexicon))
    chances, _ = language.forward_backward(language._evidence(words, model.weights), words.rows, model.transitions)
    assert chances.argmax(axis=1).tolist() == [0] * 6 + [1] * 6


def test_texts_in_several_languages_stay(spark):
    rng = random.Random(5)
    made_up = {"aa": ["kal", "kelu", "kim"], "bb": ["mora", "mero", "muri"], "cc": ["tsik", "tsok", "tsef"]}
    langs = [*rng.choices(list(made_up), k=300), "aa", "aa"]
    texts = [" ".join(rng.choices(made_up[lang], k=30)) for lang in langs[:300]]
    texts += [" ".join(" ".join(rng.choices(words, k=20)) for words in made_up.values()), "12 — 34"]
    docs = documents(spark, texts, lang=langs)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == set(range(301))
    assert language.identify(docs, language.fit(docs, docs)).where("doc_id = 300").first().language.score < 0.4


def test_samples_hold_every_label(spark):
    short, long = ["kal kelu"] * 3000, ["mora mero " * k for k in (90, 80, 70)]
    texts, langs = [*short, *long, "tik tok", None, ""], [*["aa"] * 3000, *["bb"] * 3, "cc", "dd", "aa"]
    docs = documents(spark, texts, lang=langs)
    found = Counter(map(tuple, samples.labelled_sample(docs, docs.select("doc_id", "lang"), "lang", 400, 100).collect()))
    assert {(t, "bb") for t in long} | {("tik tok", "cc")} < set(found)
    assert 300 < found["kal kelu", "aa"] < 500 and {lang for _, lang in found} == {"aa", "bb", "cc"}
    huge = documents(spark, [t * 1000 for t in long], lang=["bb"] * 3)
    assert [r.text for r in samples.labelled_sample(huge, huge, "lang", 2, 100).collect()] == [long[2] * 1000]
    assert language.fit(docs, docs, 400, 100).languages == ["aa", "bb", "cc"]


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    evidence, transitions = rng.normal(size=(4, 2)), rng.normal(size=(2, 2))
    total = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(evidence[t, k] for t, k in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:], strict=False)))
        total[np.arange(4), path] += weight
    chances, _ = language.forward_backward(evidence, np.zeros(4, np.int64), transitions)
    assert np.allclose(chances, total / total.sum(axis=1, keepdims=True), atol=1e-5)


def test_subword_model_scores_held_out_texts(spark):
    rng = random.Random(6)
    good, bad = ["calm", "river", "stone", "light"], ["buy!!", "win!!", "free$$", "click"]
    labels = [rng.randint(0, 1) for _ in range(400)]
    texts = [" ".join(rng.choices(good if y else bad, k=rng.randint(3, 40))) for y in labels]
    model = subword_quality.train(pa.array(texts[:300]), np.array(labels[:300]))
    scored = {r.doc_id: r.quality_score for r in subword_quality.score(documents(spark, texts[300:] + ODD), model).collect()}
    assert all((scored[k] > 0.5) == y for k, y in enumerate(labels[300:]))
    assert all(0 <= s <= 1 for s in scored.values())


def test_url_rules_match_a_plain_loop(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("b.example.org", "/es/", "allow"), ("com", "/de/", "block")]
    rng = random.Random(8)
    urls = [None, "", "no scheme/x", "http://", "http://ORG", "ftp://x://example.org/", "https://b.Example.org/es/1?x#y", "http://example.org?/es/", "x\nhttp://a.com/de/\n"]
    urls += ["https://" + rng.choice(["", "a.", "b.", "notexample"]) + rng.choice(["example.org", "example.com", "com", "org"]) + rng.choice(["", "/", "/es/", "/en/12", "/de/x#a", "/es"]) for _ in range(200)]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, host string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    for row in judged.collect():
        match = re.search(r"://([^/?#]*)([^?#]*)", row.url or "")
        host, path = (lower(match[1]), match[2]) if match else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict), row.url


def test_cascade_is_exact_over_its_keys(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 17 == 0).alias("listed"))
    cascade = url_filter.Cascade(keys, "listed")
    assert len(cascade.levels) > 1
    assert keys.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0


def test_long_url_lists_are_split(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_FILTER_BITS", 256)
    rules = spark.range(400).selectExpr("concat('h', id, '.org') AS host", "'/' AS path", "if(id % 3 = 0, 'allow', 'block') AS verdict")
    pages = spark.range(800).selectExpr("id", "concat('http://h', id, '.org/x') AS url")
    for row in url_filter.judge_urls(pages, rules).collect():
        rule = f"h{row.id}.org/" if row.id < 400 else None
        assert (row.rule, row.verdict) == (rule, "block" if rule and row.id % 3 else "allow")


def test_mix_meets_targets_and_limits(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_SLICE", 100)
    rng = random.Random(9)
    sources = [rng.choices(["a", "b", "c", None, ""], [60, 30, 2, 5, 3])[0] for _ in range(2000)]
    texts = [" ".join(["w"] * rng.randint(0, 9)) for _ in sources]
    docs = documents(spark, texts, source=sources).withColumn("size", mixing.word_count())
    queued = mixing.queue_documents(docs, mixing.cycled_weights(docs))
    rows = queued.collect()
    sizes = Counter()
    for r in rows:
        assert r["size"] == len(texts[r.doc_id].split())
        sizes[r.source] += r["size"]
    order = sorted([s for s in sizes if s is not None]) + [None]
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    target, budget = {}, sum(sizes.values())
    while len(target) < len(sizes):
        open_ = [s for s in sizes if s not in target]
        share = {s: (budget - sum(target.values())) * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > 3 * sizes[s]]
        target |= {s: 3 * sizes[s] for s in over} if over else share
    taken = Counter()
    for r in rows:
        assert r.mix.target == pytest.approx(target[r.source]) and 0 <= r.mix.passes <= 3
        taken[r.source] += r["size"] * r.mix.passes
    assert all(abs(taken[s] - target[s]) <= 9 for s in sizes)
    due = sorted((r.mix.finish + k * r.mix.source_size / r.mix.weight, k >= r.mix.passes, r["size"]) for r in rows for k in range(3))
    cut = sum(not late for _, late, _ in due)
    first_late = next(size for _, late, size in due if late and size)
    assert max(f for f, late, _ in due if not late) <= min(f for f, late, _ in due if late)
    assert 0 < cut and sum(taken.values()) <= sum(sizes.values()) < sum(taken.values()) + max(first_late, 9)
    assert sorted(map(str, queued.collect())) == sorted(map(str, rows))
    assert Counter(r.doc_id for r in mixing.mixed_documents(queued).collect()) == Counter({r.doc_id: r.mix.passes for r in rows if r.mix.passes})


def test_shards_fit_and_lose_nothing(spark, scratch):
    texts = made_up_texts(300) + ["long " * 2000]
    docs = documents(spark, texts).union(documents(spark, texts[:5]))
    rows = sharding.assign_shards(docs, 3000).collect()
    assert Counter(r.text for r in rows) == Counter(texts + texts[:5])
    held = Counter()
    for r in rows:
        held[r.shard.name] += len((r.text or "").encode())
    names = sorted(held)
    assert len(names) > 5 and not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    for r in rows:
        assert r.shard.bytes == held[r.shard.name] and (r.shard.bytes <= 3000 or r.shard.rows == 1)
    sharding.write_shards(docs, f"{scratch}/shards", 3000)
    back = spark.read.parquet(f"{scratch}/shards")
    files = back.select("shard", F.input_file_name().alias("file")).distinct().groupBy("shard").count()
    assert files.where("count > 1").count() == 0
    assert Counter(r.text for r in back.collect()) == Counter(texts + texts[:5])


def test_empty_tables(spark):
    none = documents(spark, ["x"], source=["a"], lang=["en"]).limit(0)
    bench = spark.createDataFrame([], "item_id int, text string")
    assert decontaminate.find_benchmark_passages(none, bench).count() == 0
    assert decontaminate.find_benchmark_passages(documents(spark, ["a b"]), bench).first().passages.n_words == 2
    assert simhash.drop_near_duplicates(none).count() == 0
    assert sharding.assign_shards(none).count() == 0
    sized = none.withColumn("size", mixing.word_count())
    assert mixing.queue_documents(sized, mixing.cycled_weights(sized)).count() == 0
    assert language.identify(documents(spark, ["a b"]), language.fit(none, none)).first().language.lang == "und"
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality_rules.judge(documents(spark, ["a b " * 60]), quality_rules.fit(none, labels)).count() == 1
    assert subword_quality.score(documents(spark, ["a b"]), subword_quality.fit(none, labels)).first().quality_score == 0.5
