"""Operators against brute-force versions on generated inputs, odd values included."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedlens.operators.quantiles import BUCKET_BITS, median_by_group
from feedlens.operators.relational import pair_weights, weighted_count
from feedlens.operators.sampling import draw_keys, key_ordinals

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1), st.sampled_from([0, 1, -1, 65535, 65536, -65536, 2**31 - 1]))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), values, st.integers(1, 4)), min_size=0, max_size=60)


def lower_median(weighted):
    expanded = sorted(v for v, w in weighted for _ in range(w))
    if not expanded:
        return None
    return expanded[math.ceil(len(expanded) / 2) - 1]


@SETTINGS
@given(rows)
def test_weighted_median_is_exact_lower_median(spark, data):
    df = spark.createDataFrame(data, "g string, v int, w long")
    got = {r["g"]: r["m"] for r in median_by_group(df, ["g"], "v", "w", "m").collect()}
    groups = defaultdict(list)
    for g, v, w in data:
        groups[g].append((v, w))
    want = {g: lower_median([(v, w) for v, w in items if v is not None]) for g, items in groups.items()}
    assert got == want


def test_weighted_median_crosses_bucket_edges(spark):
    # Values on both sides of 16-bit bucket edges, with weights that put the median on an edge.
    edge = 1 << BUCKET_BITS
    data = [("x", edge - 1, 3), ("x", edge, 1), ("x", edge + 1, 3), ("x", -edge, 2), ("x", -1, 1)]
    df = spark.createDataFrame(data, "g string, v int, w long")
    got = median_by_group(df, ["g"], "v", "w", "m").collect()
    assert [(r.g, r.m) for r in got] == [("x", lower_median([(v, w) for _, v, w in data]))]


keyed = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.sampled_from(["p", "q", None])), max_size=30)


@SETTINGS
@given(keyed, keyed)
def test_pair_weights_count_like_the_join(spark, left, right):
    l = spark.createDataFrame(left, "ind int, a string")
    r = spark.createDataFrame(right, "ind int, b string")
    got = {
        (row.a, row.b): row.n
        for row in weighted_count(pair_weights(l, r, "ind", ["a"], ["b"]), ["a", "b"], "b", "pairs", "n").collect()
    }
    want = Counter()
    present = set()
    for ki, a in left:
        for kj, b in right:
            if ki is not None and ki == kj:
                present.add((a, b))
                want[(a, b)] += 1 if b is not None else 0
    assert got == {k: want[k] for k in present}


@SETTINGS
@given(
    st.sets(st.one_of(st.integers(-(10**12), 10**12), st.integers(0, 20), st.integers(2**62, 2**63 - 1)), max_size=80),
    st.integers(1, 9),
)
def test_key_ordinals_number_keys_in_order(spark, keys, per_bucket):
    # Clustered, spread and very large keys, numbered with small buckets so that many are used.
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    numbered, total = key_ordinals(df, "k", keys_per_bucket=per_bucket)
    assert total == len(keys)
    assert sorted((r.ordinal, r.k) for r in numbered.collect()) == list(enumerate(sorted(keys)))


def test_draws_follow_the_md5_rule(spark):
    keys = [3, 10, 11, 40, 41, 42, 1000, 5]
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(3)
    got = {r.draw: r.k for r in draw_keys(spark, df, "k", 50, seed=7).collect()}
    ordered = sorted(keys)
    want = {i: ordered[int(hashlib.md5(f"7:{i}".encode()).hexdigest()[:15], 16) % len(keys)] for i in range(50)}
    assert got == want


def test_rows_at_large_offsets_match_small_offset_path(spark):
    from feedlens.operators import sampling

    keys = list(range(0, 3000, 3)) + [10**9, -5]
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string").repartition(4)
    ordered = sorted(keys)
    for offset, count in [(0, 1), (5, 3), (995, 10), (2000, 2)]:
        small = [r.k for r in sampling.rows_at_key_positions(df, "k", offset, count).collect()]
        numbered = sampling.rows_at_key_positions(df, "k", offset, count)
        large = sorted(r.k for r in numbered.collect())
        assert small == ordered[offset : offset + count] == large


def test_rows_at_and_weighted_lower_median(spark):
    from pyspark.sql import functions as F

    from feedlens.operators.quantiles import weighted_lower_median
    from feedlens.operators.relational import rows_at

    df = spark.createDataFrame([(i, f"k{i % 4}") for i in range(20)], "v int, g string")
    got = [r.v for r in rows_at(df, [F.col("g").desc(), F.col("v").asc()], 3, 4).collect()]
    want = sorted(range(20), key=lambda v: (-(v % 4), v))[3:7]
    assert got == want
    # Weighted values made up for the test; group "empty" holds only NULL values.
    weights = spark.createDataFrame(
        [("a", 1, 1), ("a", 2, 1), ("a", 10, 3), ("empty", None, 5)], "g string, v int, w long"
    )
    assert {(r.g, r.m) for r in weighted_lower_median(weights, ["g"], "v", "w", "m").collect()} == {("a", 10)}
