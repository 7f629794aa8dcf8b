"""Token counts that are kept up to date as documents are edited.

A document is cut into segments where its tokenizer can't join tokens: before a
single space between two other characters, or, in text without such spaces, between
characters that no token of the vocabulary holds side by side. Each segment's tokens are counted once,
and a tree of sums over the segments gives the document's count and finds the
segment at any character. An edit re-encodes only the segments it touches, together
with the neighbours whose cut it might move, and then corrects the sums above them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT_CHARS = 512
MAX_VOCABULARY_BYTES = 64 << 20

#: How far ahead a cut before a single space is looked for before other places are tried.
REACH = 4 * SEGMENT_CHARS

_CUT = re.compile(r"(?<=\S) (?=\S)")
# White space as the tokenizer's pattern knows it, which runs out of stack on about a million such characters.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE, _NOT_SPACE = re.compile(f"[{_SPACE}]{{10000,}}"), re.compile(f"[^{_SPACE}]")
_TREE = "struct<tokens: array<bigint>, chars: array<bigint>, encoded_chars: bigint>"
_TREE_ARROW = pa.struct({"tokens": pa.list_(pa.int64()), "chars": pa.list_(pa.int64()), "encoded_chars": pa.int64()})


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file of base64 tokens and ranks, read through Spark from any storage it knows; at most 64 MB."""
    file = spark.read.format("binaryFile").load(path)
    size = file.select("length").first()[0]
    if size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"a vocabulary of {size} bytes is too large to send to every executor")
    return bytes(file.select("content").first()[0])


class Tokenizer:
    """Counts the tokens of a vocabulary file's contents, and cuts texts where no token crosses."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encode = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary

    @cached_property
    def _encode_spaces(self):
        return tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary

    @cached_property
    def _joined(self) -> set[tuple[bytes, bytes]]:
        """Up to two bytes before and after every place inside a token."""
        return {(token[max(0, k - 2) : k], token[k : k + 2]) for token in self.ranks for k in range(1, len(token))}

    def count(self, segments: list[str]) -> list[int]:
        """Number of tokens of each segment."""
        return [self._count(segment) if len(segment) > 10_000 else len(self.encode(segment)) for segment in segments]

    def _count(self, segment: str) -> int:
        # Of white space before a word, the last character belongs to what follows.
        total = start = 0
        for run in _LONG_SPACE.finditer(segment):
            end = run.end() - (run.end() < len(segment))
            total += len(self.encode(segment[start : run.start()])) + len(self._encode_spaces(segment[run.start() : end]))
            start = end
        return total + len(self.encode(segment[start:]))

    def _apart(self, text: str, at: int) -> bool:
        """No token can hold the characters on both sides, and the tokenizer's pattern cuts both sides as it cuts the whole.

        That is not certain beside an apostrophe, nor between white space and what follows it.
        """
        before, after = text[max(0, at - 2) : at], text[at : at + 2]
        if "'" in before + after[0] or (_NOT_SPACE.match(after) and not _NOT_SPACE.match(before[-1])):
            return False
        before, after = before.encode()[-2:], after.encode()[:2]
        return not any((a, b) in self._joined for a in {before, before[-1:]} for b in {after, after[:1]})

    def _place(self, text: str, at: int) -> int | None:
        """The next place from ``at`` on where the text can be cut."""
        while at < len(text):
            if found := _CUT.search(text, at, at + REACH):
                return found.start()
            if not _NOT_SPACE.match(text, at):
                end = _NOT_SPACE.search(text, at)
                if not end:
                    return None
                if end.start() - 1 > at:
                    return end.start() - 1
            for place in range(at, min(at + REACH, len(text))):
                if self._apart(text, place):
                    return place
            at += REACH
        return None

    def cut(self, text: str, parts: int | None = None) -> list[str]:
        """Segments of about SEGMENT_CHARS characters, or at most ``parts`` of them, that tokens never cross."""
        size = SEGMENT_CHARS if parts is None else -(-len(text) // parts)
        segments, start = [], 0
        while len(text) - start > size and (parts is None or len(segments) < parts - 1):
            place = self._place(text, start + max(1, size))
            if place is None:
                break
            segments.append(text[start:place])
            start = place
        return [*segments, text[start:]]


class Tree:
    """Sums over a document's segments; node 1 is the whole, nodes 2n and 2n + 1 are the halves of node n."""

    def __init__(self, tokens: list[int], chars: list[int]):
        self.tokens, self.chars = tokens, chars

    @classmethod
    def build(cls, segments: list[str], counts: list[int]) -> Tree:
        leaves = 1 << max(0, len(segments) - 1).bit_length()
        sums = []
        for values in (counts, [len(segment) for segment in segments]):
            tree = [0] * leaves + list(values) + [0] * (leaves - len(values))
            for node in range(leaves - 1, 0, -1):
                tree[node] = tree[2 * node] + tree[2 * node + 1]
            sums.append(tree)
        return cls(*sums)

    def at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character (the last one for the text's end), and where it starts."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if char >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def put(self, leaf: int, tokens: int, chars: int) -> None:
        """Set a leaf and correct the sums above it."""
        more, longer = tokens - self.tokens[leaf], chars - self.chars[leaf]
        while leaf:
            self.tokens[leaf] += more
            self.chars[leaf] += longer
            leaf //= 2


def edit(text: str, tree: Tree, start: int, end: int, new: str, tokenizer: Tokenizer) -> tuple[str, Tree, int]:
    """Replace ``text[start:end]``; gives the text, its tree and how many characters were encoded again."""
    first, begin = tree.at(max(0, start - 2))
    last, last_begin = tree.at(min(len(text), end + 1))
    stop = last_begin + tree.chars[last]
    region = text[begin:start] + new + text[end:stop]
    text = text[:begin] + region + text[stop:]
    places = last - first + 1
    if len(region) > 4 * SEGMENT_CHARS * places:  # too long for these leaves: lay out the whole document anew
        segments = tokenizer.cut(text)
        return text, Tree.build(segments, tokenizer.count(segments)), len(text)
    segments = tokenizer.cut(region, places)
    for leaf, segment, n in zip(range(first, last + 1), segments + [""] * (places - len(segments)), tokenizer.count(segments) + [0] * places, strict=False):
        tree.put(leaf, n, len(segment))
    return text, tree, len(region)


def count_tokens(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add a column ``token_tree``; the document's token count is ``token_tree.tokens[1]``. All rows and other columns stay.

    vocabulary: contents of a vocabulary file (read_vocabulary). A null text counts as
    empty, with 0 tokens. An input column ``token_tree`` is replaced.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf(_TREE)
    def trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer(vocabulary.value)
        for texts in batches:
            out = []
            for text in texts:
                segments = tokenizer.cut(text.as_py() or "")
                tree = Tree.build(segments, tokenizer.count(segments))
                out.append({"tokens": tree.tokens, "chars": tree.chars, "encoded_chars": sum(map(len, segments))})
            yield pa.array(out, _TREE_ARROW)

    return documents.withColumn("token_tree", trees("text"))


def apply_edits(counted: DataFrame, vocabulary: bytes, keep_text: bool = True) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and ``token_tree``; all rows and other columns stay.

    edits: array of (start, end, text) in characters of the old text. They are applied
    from the last to the first, so none moves another; equal edits count once, null
    bounds and bounds outside the text are moved to its nearest end, and an edit that
    reaches into the one applied before it is cut short there.
    ``token_tree.encoded_chars`` becomes the number of characters encoded for this call.
    Without ``keep_text`` the text column goes, which saves sending it back from Python.
    """
    vocabulary = counted.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf(f"struct<text: string, token_tree: {_TREE}>")
    def edited(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer(vocabulary.value)
        for texts, trees, edits in batches:
            out = []
            for text, known, changes in zip(texts, trees.to_pylist(), edits.to_pylist(), strict=True):
                text, tree, encoded = text.as_py(), Tree(known["tokens"], known["chars"]), 0
                before = len(text or "")
                for start, end, new in sorted({(x["start"] or 0, x["end"] or 0, x["text"] or "") for x in changes or () if x}, reverse=True):
                    start = min(max(start, 0), before)
                    text, tree, n = edit(text or "", tree, start, min(max(end, start), before), new, tokenizer)
                    before, encoded = start, encoded + n
                out.append({"text": text if keep_text else None, "token_tree": {"tokens": tree.tokens, "chars": tree.chars, "encoded_chars": encoded}})
            yield pa.array(out, pa.struct({"text": pa.string(), "token_tree": _TREE_ARROW}))

    result = counted.withColumn("_edited", edited("text", "token_tree", "edits"))
    result = result.withColumns({"text": F.col("_edited.text"), "token_tree": F.col("_edited.token_tree")}).drop("_edited")
    return result if keep_text else result.drop("text")
