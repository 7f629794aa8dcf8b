"""Vectorised reading of text columns: words, characters and hashes straight from Arrow's UTF-8 buffers.

Everything here works on a *block*: the texts of a run of rows laid end to end
as one byte array, with ``offsets[i]:offsets[i + 1]`` the bytes of row i. Blocks
hold about a megabyte (or one longer text), so memory stays bounded by the
longest single text however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def byte_class(chars: bytes, invert: bool = False) -> np.ndarray:
    """A lookup table over byte values: true for ``chars`` (or for all others)."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return ~table if invert else table


#: Bytes of words that are separated by ASCII white space.
NOT_SPACE = byte_class(b" \t\n\x0b\x0c\r", invert=True)
#: Bytes of words made of digits, lower-case letters and anything beyond ASCII; apply to lower-cased text.
LETTERS_DIGITS = byte_class(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))
#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Block(NamedTuple):
    """Texts of consecutive rows; ``first`` is the first row's position in its batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def _pieces(row: int, text: np.ndarray, size: int) -> Iterator[Block]:
    """A long text as several blocks, cut after white space, or after a character if there is none."""
    start = 0
    while start < len(text):
        end = min(start + size, len(text))
        if end < len(text):
            spaces = np.flatnonzero(~NOT_SPACE[text[start:end]])
            if len(spaces):
                end = start + int(spaces[-1]) + 1
            while text[end] & 0xC0 == 0x80:
                end -= 1
        yield Block(row, text[start:end], np.array([0, end - start]))
        start = end


def blocks(texts: pa.Array, size: int = BLOCK_BYTES, in_pieces: bool = False) -> Iterator[Block]:
    """Split a string column into blocks; a null reads as an empty text.

    With ``in_pieces``, a text longer than ``size`` comes as several blocks with the same
    ``first``, for those who can add up what they find in each.
    """
    if not len(texts):
        return
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        if in_pieces and offsets[end] - offsets[row] > size:
            yield from _pieces(row, data[offsets[row] : offsets[end]], size)
        else:
            yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def overlapping_blocks(texts: pa.Array, words: int, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks in pieces for those who look at ``words`` + 1 neighbouring words at a time.

    Each piece of a long text starts with the last ``words`` words of the piece before and
    has at least one more, so every such neighbourhood lies in exactly one piece. White space
    around and between words may be shorter than in the text.
    """
    waiting = None
    for block in blocks(texts, size, in_pieces=True):
        if waiting and waiting.first == block.first:
            data, added = waiting.data, block.data
            if not NOT_SPACE[added].any():
                data, added = data[:0], np.append(data, np.uint8(0x20))
            elif not NOT_SPACE[data[-1]]:
                starts, _ = spans(NOT_SPACE[data], waiting.offsets)
                if len(starts) > words:
                    yield waiting
                    data = data[starts[len(starts) - words] :] if words else data[:0]
            data = np.concatenate([data, added])
            waiting = Block(block.first, data, np.array([0, len(data)]))
        else:
            if waiting:
                yield waiting
            waiting = block
    if waiting:
        yield waiting


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true bytes; a run never crosses from one row to the next."""
    n = len(inside)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:n]
    ends[:-1] &= ~inside[1:] | cut[1:n]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        n = max(n, BLOCK_BYTES + 1)
        steps = np.full((2, n), [[_MULTIPLIER], [_INVERSE]], np.uint64)
        steps[:, 0] = 1
        _powers = np.cumprod(steps[0]), np.cumprod(steps[1])
    return _powers


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]``, equal for equal content wherever it stands."""
    up, down = _powers_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings ``data[start:end]``, given in ascending order of their starts."""
    if len(data) <= 2 * BLOCK_BYTES:
        return range_hashes(_BYTE_VALUES[data], starts, ends)
    # A long text is worked through in stretches, as every byte takes some 40 more while it is hashed.
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = int(np.searchsorted(starts, starts[at] + BLOCK_BYTES))
        low, high = int(starts[at]), int(ends[at:to].max())
        hashes[at:to] = range_hashes(_BYTE_VALUES[data[low:high]], starts[at:to] - low, ends[at:to] - low)
        at = to
    return hashes


def rows_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row within the block that each byte position lies in."""
    return np.searchsorted(offsets, positions, "right") - 1


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One number per character (its UTF-8 bytes packed) and the byte position of each."""
    follows = (data & 0xC0) == 0x80
    places = np.flatnonzero(~follows)
    packed = data[places].astype(np.uint32)
    if len(places) < len(data):
        wide = np.flatnonzero(packed >= 0xC0)
        padded, more = np.concatenate([data, np.zeros(3, np.uint8)]), np.ones(len(wide), bool)
        for k in (1, 2, 3):
            byte = padded[places[wide] + k]
            more &= (byte & 0xC0) == 0x80
            packed[wide] |= np.where(more, byte, 0).astype(np.uint32) << np.uint32(8 * k)
    return packed, places


class IdSet:
    """A sorted set of ids with a small table that rules out most others at once."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.seen = np.zeros(1 << 20, bool)
        self.seen[ids >> np.uint64(44)] = True

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``ids`` and in the set of all equal pairs (the set may repeat an id)."""
        at = np.flatnonzero(self.seen[ids >> np.uint64(44)])
        first, last = (np.searchsorted(self.ids, ids[at], side) for side in ("left", "right"))
        n = last - first
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(at, n), np.repeat(first, n) + within
