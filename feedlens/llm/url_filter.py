"""Allow and block lists for page addresses, held in cascades of Bloom filters.

A Bloom filter never misses a listed key but also accepts some others. Since all
keys of the corpus are known, those others can be listed in a second filter, the
listed keys that the second filter accepts by mistake in a third, and so on until
no mistake is left. Testing the levels in turn is then exact for every key of the
corpus, and judging a page needs no join: the filters are a few bits per listed
key and travel with the query.

A page's keys are its host and parent domains, each with the beginnings of its
path, in the shapes (labels, path length) that the rules have.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.tables import read_table

#: A rule covers its host with all subdomains, and every path that begins with its own.
RULES = """
    SELECT * FROM VALUES
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block')
    AS rules(host, path, verdict)
"""
VERDICTS = ("allow", "block")
MAX_FILTER_BITS = 1 << 26

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the next ``/ ? #``, in lower case, and from there up to ``?`` or ``#``.

    Both are empty for a null and for an address without ``://``.
    """
    rest = F.when(F.locate("://", url) > 0, F.regexp_replace(url, r"^(?s).*?://", "")).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def page_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The keys under which a rule could cover a page, for rules of the given (host labels, path length) shapes."""
    return F.array_distinct(F.array(*(F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)) for labels, length in shapes)))


class Cascade:
    """Exact membership of corpus keys in a listed set, by alternating Bloom filters."""

    def __init__(self, keys: DataFrame, listed: str):
        """keys: distinct ``key`` values with a boolean column ``listed``; a key not among them may be misjudged."""
        self.levels: list[tuple[Column, int, int]] = []
        inside, outside = keys.where(listed).select("key"), keys.where(~F.col(listed)).select("key")
        n_inside, n_outside = inside.count(), outside.count()
        while n_inside:
            bits, hashes = _filter_size(n_inside, 0 if self.levels else n_outside)
            self.levels.append((_filter(inside, len(self.levels), bits, hashes), bits, hashes))
            mistaken = outside.where(self._accepts(len(self.levels) - 1, F.col("key"))).checkpoint()
            inside, outside, n_outside = mistaken, inside, n_inside
            n_inside = inside.count()

    def _accepts(self, level: int, key: Column) -> Column:
        words, bits, hashes = self.levels[level]
        found = F.lit(True)
        for place in _places(key, level, bits, hashes):
            found &= F.getbit(F.get(words, F.shiftright(place, 6).cast("int")), place.bitwiseAND(F.lit(63)).cast("int")) == 1
        return found

    def contains(self, key: Column) -> Column:
        """Whether a key of the corpus is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._accepts(level, key), answer).otherwise(F.lit(level % 2 == 1))
        return answer


class SplitCascade:
    """As Cascade, for any number of listed keys: keys are dealt by hash to as many cascades as keep each filter near MAX_FILTER_BITS."""

    def __init__(self, keys: DataFrame, listed: str):
        n_inside, n_outside = keys.agg(F.count_if(listed), F.count_if(~F.col(listed))).first()
        n_parts = -(-_filter_size(n_inside, n_outside)[0] // MAX_FILTER_BITS)
        self.parts = [Cascade(keys.where(_part(F.col("key"), n_parts) == k) if n_parts > 1 else keys, listed) for k in range(n_parts)]

    def contains(self, key: Column) -> Column:
        """Whether a key of the corpus is listed."""
        answer = self.parts[0].contains(key)
        for k, cascade in enumerate(self.parts[1:], 1):
            answer = F.when(_part(key, len(self.parts)) == k, cascade.contains(key)).otherwise(answer)
        return answer


def _part(key: Column, n_parts: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(-1)), F.lit(n_parts))


def _filter_size(n_inside: int, n_outside: int) -> tuple[int, int]:
    """Bits and hashes of a filter of ``n_inside`` keys that accepts few enough of ``n_outside`` others, half of them at most."""
    share = min(0.5, max(1, n_inside) / max(1, n_outside) * math.sqrt(0.5))
    hashes = max(1, math.ceil(-math.log2(share)))
    return max(64, math.ceil(n_inside * hashes / math.log(2))), hashes


def _places(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(bits)) for k in range(hashes)]


def _filter(keys: DataFrame, level: int, bits: int, hashes: int) -> Column:
    """The keys' Bloom filter as an array of 64-bit words."""
    place = keys.select(F.explode(F.array(*_places(F.col("key"), level, bits, hashes))).alias("place"))
    found = place.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("word"))
    words = [0] * -(-bits // 64)
    for row in found.collect():
        words[row.at] = row.word
    return F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add host, path, rule and verdict to every page; all rows and other columns stay.

    pages: ``url``. rules: host, path, verdict (allow or block); of a rule given
    with both verdicts, block counts. The rule with the longest text that covers a
    page decides; without one, ``rule`` is null and the page, being on no list, is
    allowed. Input columns named host, path, rule or verdict are replaced.
    """
    listed = rules.groupBy(F.concat("host", "path").alias("key")).agg(F.max("verdict").alias("verdict"))
    shapes = rules.select(F.size(F.split("host", r"\.")), F.length("path")).distinct().collect()
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    if not shapes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    keys = page_keys(F.col("host"), F.col("path"), sorted(map(tuple, shapes)))
    corpus = pages.select(F.explode(keys).alias("key")).distinct().join(listed, "key", "left")
    corpus = corpus.select("key", *(F.coalesce(F.col("verdict") == v, F.lit(False)).alias(v) for v in VERDICTS)).checkpoint()
    cascades = {v: SplitCascade(corpus, v) for v in VERDICTS}

    def judged(key: Column) -> Column:
        verdict = F.when(cascades["block"].contains(key), "block").when(cascades["allow"].contains(key), "allow")
        return F.struct(F.when(verdict.isNotNull(), F.length(key)).alias("length"), key.alias("rule"), verdict.alias("verdict"))

    best = F.array_max(F.transform(keys, judged))
    rule = F.when(best.verdict.isNotNull(), best.rule)
    return pages.withColumns({"rule": rule, "verdict": F.coalesce(best.verdict, F.lit("allow"))})


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under RULES."""
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"), spark.sql(RULES)).drop("url")
