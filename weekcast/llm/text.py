"""Word and character n-gram hashes of whole Arrow batches of text, computed with numpy.

A word is a run of bytes other than space and the control characters 9 to 13. Hashes are 64 bits
wide and depend on the bytes alone, so every machine computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all bits depend on all input bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a batch and the limits of each text in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    limits = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[limits[0] : limits[-1]], limits - limits[0]


def _blocks(space: np.ndarray, limits: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts of about BLOCK_BYTES that fall on white space or between texts."""
    start, end = 0, len(space)
    while start < end:
        stop = min(start + BLOCK_BYTES, end)
        if stop < end:
            back = np.flatnonzero(space[start:stop])
            text = limits[np.searchsorted(limits, stop, "right") - 1]
            cut = max(start + back[-1] + 1 if len(back) else 0, text)
            if cut <= start:  # one word longer than a block
                ahead = limits[np.searchsorted(limits, stop)]
                found = np.flatnonzero(space[stop:ahead])
                cut = stop + found[0] + 1 if len(found) else ahead
            stop = int(cut)
        yield start, stop
        start = stop


class Words:
    """Words of a batch of texts.

    ``hashes`` holds one value per word of all texts in order, text ``i`` has those from
    ``limits[i]`` to ``limits[i + 1]``; ``starts`` and ``ends`` are byte positions in ``raw``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        raw, text_limits = text_bytes(texts)
        self.raw, self.text_limits = raw, text_limits
        hashes, starts, ends = [], [], []
        space = _SPACE[raw]
        for a, b in _blocks(space, text_limits):
            inside = ~space[a:b]
            first = inside.copy()
            first[1:] &= space[a : b - 1]
            borders = text_limits[np.searchsorted(text_limits, a) : np.searchsorted(text_limits, b)] - a
            first[borders] = inside[borders]
            begin = np.flatnonzero(first)
            if not len(begin):
                continue
            last = inside.copy()
            last[:-1] &= space[a + 1 : b] | first[1:]
            finish = np.flatnonzero(last) + 1
            chars = raw[a:b]
            place = np.arange(b - a) - np.repeat(
                np.append(0, begin), np.diff(np.concatenate([[0], begin, [b - a]]))
            )
            power = _powers(int((finish - begin).max()) + 1)
            value = _BYTE[_LOWER[chars] if lower else chars]
            value = value * power[np.minimum(place, len(power) - 1)]
            value[~inside] = 0
            hashes.append(mix(np.add.reduceat(value, begin)))
            starts.append(begin + a)
            ends.append(finish + a)
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.hashes = join(hashes, np.uint64)
        self.starts, self.ends = join(starts, np.int64), join(ends, np.int64)
        self.limits = np.searchsorted(self.starts, text_limits)

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.limits[i] : self.limits[i + 1]]


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words; empty with fewer than ``n``."""
    count = len(hashes) - n + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, n):
        out *= _BASE
        out += hashes[k : k + count]
    return mix(out)


def row_slices(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of a batch with about equal bytes; one long text makes a range alone."""
    _, limits = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(limits, limits[start] + most_bytes, "right")) - 1)
        yield start, min(stop, len(texts))
        start = stop


def crc32_remainder(column: str, modulus: int):
    """Column with the remainder of the CRC-32 of an id written as text."""
    from pyspark.sql import functions as F

    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The texts of ``words`` made of the words that ``kept`` marks, with single spaces between them."""
    chosen = np.flatnonzero(kept)
    sizes = words.ends[chosen] - words.starts[chosen] + 1
    limits = np.searchsorted(chosen, words.limits)
    filled = np.diff(limits) > 0
    done = np.append(0, np.cumsum(sizes))
    from_byte = np.repeat(words.starts[chosen] - done[:-1], sizes) + np.arange(done[-1])
    chars = np.append(words.raw, np.uint8(32))[from_byte]
    chars[done[1:] - 1] = 32
    last = np.ones(len(chars), bool)
    last[done[limits[1:][filled]] - 1] = False  # no space after the last word of a text
    offsets = done[limits] - np.append(0, np.cumsum(filled))
    return pa.LargeStringArray.from_buffers(len(limits) - 1, pa.py_buffer(offsets), pa.py_buffer(chars[last])).cast(pa.string())
