"""The word index against a plain one, and searches answered from it."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict

from feedlens.plans import from_tables, search


def plain_words(text: str) -> list[str]:
    text = unicodedata.normalize("NFC", text).lower()
    return "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text).split()


def test_index_matches_a_plain_one(spark, tables_odd):
    most, posts = defaultdict(int), set()
    for r in from_tables.clean_pin(spark, tables_odd).where("ind is not null").collect():
        posts.add(r.ind)
        for word, n in Counter(w for text in (r.title, r.description, r.tag_list) for w in plain_words(text or "")).items():
            most[word, r.ind] = max(most[word, r.ind], n)
    having = Counter(word for word, _ in most)
    got = {(r.word, r.ind): (r.occurrences, r.weight) for r in from_tables.post_search_index(spark, tables_odd).collect()}
    assert {key: n for key, (n, _) in got.items()} == most
    for (word, _), (n, weight) in got.items():
        assert math.isclose(weight, n * math.log(len(posts) / having[word]), abs_tol=1e-9)


def test_searches_read_the_stored_index(spark, scratch):
    rows = [(1, "Café au lait", None, "coffee"), (1, "CAFÉ café", None, None), (2, "café", "the Lait, the end", ""), (3, "tea", "no milk", "x-1"), (4, None, None, None), (None, "café lait", None, None)]
    search.write_index(spark.createDataFrame(rows, "ind int, title string, description string, tag_list string"), f"{scratch}/index")
    found = lambda text: [r.ind for r in search.search(spark, f"{scratch}/index", text).collect()]
    assert found("café Lait") == [1, 2] and found("THE end!") == [2] and found("1 x") == [3]
    assert found("café tea") == found("missing") == found(" - ") == []
    scores = {r.ind: r.score for r in search.search(spark, f"{scratch}/index", "café").collect()}
    assert math.isclose(scores[1], 2 * math.log(4 / 2)) and math.isclose(scores[2], math.log(4 / 2))
    assert re.fullmatch("café", spark.read.parquet(f"{scratch}/index/words").where("word like 'caf%'").first().word)
