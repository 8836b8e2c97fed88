"""Hashed character n-grams of whole texts.

The text is taken as lower-case UTF-8 bytes with every run boundary at white space, so an n-gram
may begin or end at the edge of a word but never reaches across one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from weekcast.llm.text import _BASE, _BYTE, _LOWER, _SPACE, mix, text_bytes


def ngram_buckets(texts: pa.Array, sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of a batch, and the text that it belongs to.

    Texts should come in slices of a few megabytes, because each byte gives several values.
    """
    raw, limits = text_bytes(texts)
    padded = np.full(len(raw) + len(limits) + 1, 32, np.uint8)  # a space around every text
    owner = np.repeat(np.arange(len(texts)), np.diff(limits))
    at = np.arange(len(raw)) + owner + 1
    padded[at] = _LOWER[raw]
    padded[_SPACE[padded]] = 32
    text_of = np.zeros(len(padded), np.int32)
    text_of[at] = owner
    blank, value = padded == 32, _BYTE[padded]
    found, owners = [], []
    for n in sizes:
        count = len(padded) - n + 1
        if count < 1:
            continue
        hashed = value[:count].copy()
        inner = np.zeros(count, bool)
        for k in range(1, n):
            hashed *= _BASE
            hashed += value[k : k + count]
            if k < n - 1:
                inner |= blank[k : k + count]
        empty = blank[:count] & blank[min(n, 2) - 1 :][:count]
        keep = np.flatnonzero(~(inner | empty))
        found.append((mix(hashed[keep] + np.uint64(n)) >> np.uint64(64 - bits)).astype(np.int32))
        owners.append(text_of[keep + blank[keep]])
    return np.concatenate(found), np.concatenate(owners)
