"""Word hashes of whole Arrow text columns, without a Python object per word.

A word is a maximal run of word bytes inside one row.  The hash of every word
comes from one running sum over the bytes: byte ``b`` at position ``i`` adds
``value(b) * BASE**i``, so the difference of two sums, divided by the power at
the word's start, depends on the word's bytes alone.  All arithmetic is modulo
2**64, where the odd base has an inverse.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
WINDOW = 1 << 19

BYTE = np.arange(256)
LOWER = np.where((BYTE >= 65) & (BYTE <= 90), BYTE + 32, BYTE)

# Letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = (
    ((BYTE >= 48) & (BYTE <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (BYTE >= 128)
)


# Everything but ASCII white space.
PRINTED = ~((BYTE == 32) | ((BYTE >= 9) & (BYTE <= 13)))


class Words(NamedTuple):
    """The words of a text column in order: hash, row and byte range of each.

    ``prefixes`` has a line for each length asked for, with the hash of that
    many first bytes of each word, or 0 where the word is no longer than that.
    """

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    prefixes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


FOLDED = mix(LOWER.astype(np.uint64) + np.uint64(1))
CASED = mix(BYTE.astype(np.uint64) + np.uint64(1))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows together and each row's offset; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


_POWERS = {"up": _powers(BASE, WINDOW * 2), "down": _powers(INVERSE, WINDOW * 2)}


def word_hashes(
    texts: pa.Array,
    word_bytes: np.ndarray = ALPHANUMERIC,
    values: np.ndarray = FOLDED,
    prefixes: tuple[int, ...] = (),
) -> Words:
    """Hash every word of ``texts``.

    ``word_bytes`` says for each byte value whether it belongs to a word, and
    ``values`` what it adds to a hash: ``FOLDED`` counts A-Z as a-z.
    """
    data, offsets = text_bytes(texts)
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    heads = np.zeros((len(prefixes), len(starts)), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + WINDOW, "right")))
        n = int(ends[to - 1] - low)
        up, down = _POWERS["up"], _POWERS["down"]
        if n > len(up):
            up, down = _powers(BASE, n), _powers(INVERSE, n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[low : low + n]] * up[:n], out=sums[1:])
        here = starts[at:to] - low
        hashes[at:to] = (sums[ends[at:to] - low] - sums[here]) * down[here]
        for head, length in zip(heads, prefixes, strict=True):
            longer = np.flatnonzero(ends[at:to] - starts[at:to] > length)
            begin = here[longer]
            head[at + longer] = mix((sums[begin + length] - sums[begin]) * down[begin])
        at = to
    rows = np.searchsorted(offsets, starts, "right") - 1
    return Words(mix(hashes), rows, starts, ends, heads)


def shingles(words: Words, size: int, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``size`` words.

    A row with fewer words, but at least one, has a single shingle of them all.
    """
    n = len(words.hashes)
    counts = np.bincount(words.rows, minlength=n_rows)
    total = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words.hashes[k : k + len(total)]
    whole = words.rows[: len(total)] == words.rows[size - 1 :] if len(total) else np.zeros(0, bool)
    hashes, rows = mix(total[whole]), words.rows[: len(total)][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        begin = np.concatenate([[0], np.cumsum(counts)])
        joined = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            joined[has] = joined[has] * np.uint64(BASE) + words.hashes[begin[short[has]] + k]
        hashes = np.concatenate([hashes, mix(joined + counts[short].astype(np.uint64))])
        rows = np.concatenate([rows, short])
    return hashes, rows
