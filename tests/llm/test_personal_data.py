"""Personal data: patterns against plain ones, exact message passing, and incomplete mentions.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa

from feedlens.llm import personal_data as pd
from feedlens.llm import utf8

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The patterns and checks as they are defined, one character at a time."""
    found = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
            valid = {
                "email": True,
                "ip": kind != "ip" or all(int(part) <= 255 for part in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            if valid[kind]:
                found.append((m.start(), place, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def made_up_person(rng: random.Random) -> dict[str, str]:
    card = "".join(rng.choices("0123456789", k=15))
    card += next(c for c in "0123456789" if pd._checksum((card + c).encode()))
    return {
        "email": f"{rng.choice(['kim', 'jo.lee'])}{rng.randrange(999)}@mail{rng.randrange(9)}.example.com",
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": card,
        "phone": f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}",
    }


def made_up_texts(rng: random.Random, n: int) -> list[str]:
    words = ["the", "and", "é", "version", "3.", "4.0.", "12", "in", "2021", "ünder", "key=9f3a77c01b"]
    own = [rng.choice(list(made_up_person(rng).values())) for _ in range(n)]
    return [" ".join(rng.choices(words, k=20) + [one] + rng.choices(words, k=9) + [one] * rng.randint(0, 2) + ["end"]) for one in own]


def test_patterns_match_plain_ones():
    rng = random.Random(1)
    pieces = ["a@b.c", "x", ".", "@", "+", "1", "25", "256", "-", " ", "(", ")", "0001", "4111111111111111", "\t", "é", "_", "+49 30 1234567", "1.2.3.4", "a@b"]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        found = [(pd.KINDS[kind], len(text.encode()[:start].decode()), len(text.encode()[:end].decode())) for start, kind, end in pd.complete_spans(text.encode())]
        assert found == plain_spans(text), text
    for hard in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" + " " * 300_000, "a@" * 150_000):
        pd.complete_spans(hard.encode())


def test_messages_are_exact_without_loops():
    """Over one chain and one link between two chains there is no loop, so the chances must equal those by enumeration."""
    rng = np.random.default_rng(2)
    block = next(utf8.blocks(pa.array(["11 22 x 33 44 y 11"])))
    words = pd.read_words(block, [[]])
    assert words.links.tolist() == [[0], [4]] and words.place.tolist() == [0, 1, 0, 1, 0]
    weights, transitions, same = rng.normal(size=(pd.BUCKETS + 1, 5)), rng.normal(size=(5, 5)), 0.7
    chances, _, agreeing = pd.label_chances(words, pd.Model(weights, transitions, same))
    scores, total, agree, everything = weights[words.buckets].sum(axis=1), np.zeros((5, 5)), 0.0, 0.0
    for labels in product(range(5), repeat=5):
        y = [0, *labels[:2], 0, *labels[2:4], 0, labels[4], 0]
        weight = np.exp(sum(scores[k, label] for k, label in enumerate(labels)) + sum(transitions[a, b] for a, b in zip(y, y[1:], strict=False)) + same * (labels[0] == labels[4]))
        total[np.arange(5), labels] += weight
        everything += weight
        agree += weight * (labels[0] == labels[4])
    assert np.allclose(chances, total / everything, atol=1e-6) and np.isclose(agreeing, agree / everything, atol=1e-6)


def test_incomplete_mentions_are_found(spark):
    rng = random.Random(3)
    model = pd.train(pa.array(made_up_texts(rng, 600)))
    person = made_up_person(rng)
    short = person["phone"].removeprefix("+1 ")
    texts = [f"call {person['phone']} today\nor é {short}, please", "version 4.0. of 2021 has 12 parts", None, "", f"mail {person['email']} now", "no such thing " * 9]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id int, text string, personal string")
    found = {r.doc_id: r.personal for r in pd.find_personal_data(docs.repartition(2), model).collect()}
    start = texts[0].index(short, 30)
    assert [tuple(s) for s in found[0].added] == [("phone", start, start + len(short))]
    for k, text in enumerate(texts):
        assert [tuple(s) for s in found[k].complete] == plain_spans(text or "")
        assert k == 0 or not found[k].added, text


def test_query_columns(spark, tmp_path):
    rng = random.Random(4)
    texts = [None, "", "é 1.2.3.4", *made_up_texts(rng, 200)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = pd.personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id] or "")
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == kind for s in spans) for kind in pd.KINDS]
        listed = [":".join(map(str, s)) for s in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(","))
    spark.createDataFrame([(1, "no digit")], "doc_id long, text string").write.parquet(f"{tmp_path}/b/documents.parquet")
    assert pd.personal_data(spark, f"{tmp_path}/b").first().spans == ""
