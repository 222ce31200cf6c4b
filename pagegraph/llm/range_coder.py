"""A range coder for token ids that learns while it codes, many blocks at a time.

Every block starts anew and can be decoded alone.  The next id is predicted from
the two ids before it (order 2), from the one before it (order 1) and from how
large ids have been so far (order 0).  Each prediction gets a part of the range,
as wide as it has lately been right in like situations.  Blocks are independent
of each other, so one numpy operation handles the same step of all of them.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np

BLOCK_IDS = 2048
TOTAL_BITS = 24
TOTAL = 1 << TOTAL_BITS
SLOT_BITS = 10  # remembered contexts of each order in a block
SITUATIONS = 16
LEARNING = 5
MOST_LEARNED = np.int32((1 << 16 - LEARNING) - 1)  # keeps chances above 0 and below 1
WORD = np.uint64(32)
LOW_WORD = np.uint64(2**32 - 1)

# Ids in groups of growing width: 0 to 15, 16 to 79, 80 to 335, ...
GROUP_BITS = np.array([4, 6, 8, 10, 12, 14, 16, 17])
GROUP_FIRST = np.append(0, np.cumsum(1 << GROUP_BITS))
GROUPS = len(GROUP_BITS)
GROUP_OF = np.repeat(np.arange(GROUPS), 1 << GROUP_BITS)
MOST_IDS = len(GROUP_OF)  # ids must be below this number
GROUP_ENDS = np.arange(GROUPS + 1)[:, None]


class _Predictions:
    """What all blocks have learned so far."""

    def __init__(self, blocks: int) -> None:
        self.followed = [np.zeros(blocks << SLOT_BITS, np.int32) for _ in range(2)]
        self.right = [np.full(blocks * SITUATIONS, 1 << 14, np.int32) for _ in range(2)]
        even = np.linspace(0, 1 << 16, GROUPS + 1).astype(np.int64)
        self.shares = np.tile(even[:, None], (1, blocks))
        self.lanes = np.arange(blocks)
        self.last = np.zeros(blocks, np.int64)
        self.context = np.zeros(blocks, np.int64)

    def next(self, active: int) -> None:
        """Predict the next id of the first ``active`` blocks.

        ``guess`` holds the ids predicted by orders 2 and 1, ``first`` and
        ``second`` where their parts of the range end.  What is left belongs to
        all ids by their group.
        """
        lanes = self.lanes[:active]
        base = lanes << SLOT_BITS
        hashed = self.last[:active] * 0x9E3779B1
        both = hashed + self.context[:active]
        self.context[:active] = hashed >> 7
        self.slots = [base + ((h >> (32 - SLOT_BITS)) & ((1 << SLOT_BITS) - 1)) for h in (both, hashed)]
        seen = [f[s] for f, s in zip(self.followed, self.slots, strict=True)]
        self.guess = [s >> 2 for s in seen]
        self.trust = [s & 3 for s in seen]
        self.situation = lanes * SITUATIONS + (self.trust[0] * 4 + self.trust[1])
        self.chance = [right[self.situation] for right in self.right]
        room = TOTAL - MOST_IDS - 1
        self.first = (self.chance[0].astype(np.int64) * room) >> 16
        more = ((room - self.first) * self.chance[1]) >> 16
        more *= self.guess[0] != self.guess[1]
        self.second = self.first + more
        self.spare = room + 1 - self.second  # beyond one place for each possible id

    def place(self, ids: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id's part of the range."""
        low = group * self.shares.shape[1] + self.lanes[: len(ids)]
        start = (self.spare * self.shares.take(low)) >> 16
        width = self.spare * self.shares.take(low + self.shares.shape[1]) >> 16
        width -= start
        width >>= GROUP_BITS.take(group)
        width += 1
        first = GROUP_FIRST.take(group)
        start += self.second
        start += first
        start += (ids - first) * width
        return self._guessed(ids, start, width)

    def _guessed(self, ids: np.ndarray, start: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.hits = [ids == guess for guess in self.guess]
        one = np.flatnonzero(self.hits[1])
        start[one] = self.first[one]
        width[one] = self.second[one] - self.first[one]
        two = np.flatnonzero(self.hits[0])
        start[two], width[two] = 0, self.first[two]
        return start, width

    def find(self, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """The id whose part of the range holds ``at``, its group, and that part."""
        n = len(at)
        rest = at - self.second
        starts = self.shares[:, :n] * self.spare
        starts >>= 16
        starts += GROUP_FIRST[:, None]
        group = (starts[1:-1] <= rest).sum(axis=0)
        low = group * n + self.lanes[:n]
        start = starts.take(low)
        bits = GROUP_BITS.take(group)
        width = (starts.take(low + n) - start) >> bits
        place = np.minimum((rest - start) // width, (1 << bits) - 1)
        ids = GROUP_FIRST.take(group) + place
        start += self.second
        start += place * width
        guessed = np.flatnonzero(rest < 0)
        ids[guessed] = np.where(at[guessed] < self.first[guessed], self.guess[0][guessed], self.guess[1][guessed])
        group[guessed] = GROUP_OF[ids[guessed]]
        return ids, group, *self._guessed(ids, start, width)

    def learn(self, ids: np.ndarray, group: np.ndarray) -> None:
        """Take in the ids that came next; ``place`` or ``find`` has seen them."""
        n = len(ids)
        packed = (ids << 2).astype(np.int32)
        for k in range(2):
            change = self.hits[k] * MOST_LEARNED - (self.chance[k] >> LEARNING)
            if k == 1:
                change *= ~self.hits[0]
            self.right[k][self.situation] = self.chance[k] + change
            self.followed[k][self.slots[k]] = packed + self.hits[k] * np.minimum(self.trust[k] + 1, 3)
        shares = self.shares[:, :n]
        shares += (((GROUP_ENDS > group) << 16) - shares) >> LEARNING
        self.last[:n] = ids


def _by_length(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks in order of length, the longest first, and how many reach each step."""
    order = np.argsort(-lengths, kind="stable")
    steps = int(lengths.max(initial=0))
    return order, len(lengths) - np.searchsorted(np.sort(lengths), np.arange(steps), "right")


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Each block of ids as bytes; a block's own length is not among them."""
    lengths = np.array([len(b) for b in blocks], np.int64)
    order, active = _by_length(lengths)
    ids = np.zeros((len(active), len(blocks)), np.int64)
    for lane, block in enumerate(order):
        ids[: lengths[block], lane] = blocks[block]
    if ids.size and not 0 <= ids.min() <= ids.max() < MOST_IDS:
        raise ValueError(f"token ids must lie between 0 and {MOST_IDS - 1}")
    groups = GROUP_OF[ids]
    model = _Predictions(len(blocks))
    low = np.zeros(len(blocks), np.uint64)
    size = np.full(len(blocks), 2**64 - 1, np.uint64)
    words = np.zeros((len(blocks), len(active) + 4), np.uint64)
    used = np.ones(len(blocks), np.int64)  # word 0 stays empty
    for step, n in enumerate(active):
        model.next(n)
        start, width = model.place(ids[step, :n], groups[step, :n])
        unit = size[:n] >> np.uint64(TOTAL_BITS)
        moved = low[:n] + unit * start.astype(np.uint64)
        over = np.flatnonzero(moved < low[:n])
        words[over, used[over] - 1] += np.uint64(1)
        low[:n], size[:n] = moved, unit * width.astype(np.uint64)
        full = np.flatnonzero(size[:n] <= LOW_WORD)
        words[full, used[full]] = low[full] >> WORD
        used[full] += 1
        low[full] <<= WORD
        size[full] <<= WORD
        model.learn(ids[step, :n], groups[step, :n])
    for part in (low >> WORD, low & LOW_WORD):
        words[np.arange(len(blocks)), used] = part
        used += 1
    for column in range(words.shape[1] - 1, 0, -1):  # carries go to the left
        words[:, column - 1] += words[:, column] >> WORD
    out = [b""] * len(blocks)
    for lane, block in enumerate(order):
        out[block] = words[lane, 1 : used[lane]].astype("<u4").tobytes()
    return out


def decode_blocks(coded: list[bytes], lengths: list[int]) -> list[np.ndarray]:
    """The ids of each block from its bytes and its number of ids."""
    order, active = _by_length(np.array(lengths, np.int64))
    longest = max((len(c) // 4 for c in coded), default=0)
    words = np.zeros((len(coded), longest + 2), np.uint64)
    for lane, block in enumerate(order):
        own = np.frombuffer(coded[block], "<u4")
        words[lane, : len(own)] = own
    model = _Predictions(len(coded))
    value = (words[:, 0] << WORD) | words[:, 1]
    size = np.full(len(coded), 2**64 - 1, np.uint64)
    used = np.full(len(coded), 2)
    ids = np.zeros((len(active), len(coded)), np.int64)
    for step, n in enumerate(active):
        model.next(n)
        unit = size[:n] >> np.uint64(TOTAL_BITS)
        at = np.minimum(value[:n] // unit, np.uint64(TOTAL - 1)).astype(np.int64)
        found, group, start, width = model.find(at)
        value[:n] -= unit * start.astype(np.uint64)
        size[:n] = unit * width.astype(np.uint64)
        full = np.flatnonzero(size[:n] <= LOW_WORD)
        read = np.minimum(used[full], words.shape[1] - 1)
        value[full] = (value[full] << WORD) | words[full, read]
        size[full] <<= WORD
        used[full] += 1
        model.learn(found, group)
        ids[step, :n] = found
    out = [np.zeros(0, np.int64)] * len(coded)
    for lane, block in enumerate(order):
        out[block] = ids[: lengths[block], lane].copy()
    return out


def checksum(ids: np.ndarray, before: int = 0) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit numbers, going on from ``before``."""
    return zlib.crc32(ids.astype("<u4").tobytes(), before)


def _times(a: int, b: int) -> int:
    """Product of two polynomials modulo the one of CRC-32, lowest power in the highest bit."""
    product = 0
    while a:
        if a & 0x80000000:
            product ^= b
        a = (a << 1) & 0xFFFFFFFF
        b = (b >> 1) ^ (0xEDB88320 if b & 1 else 0)
    return product


@lru_cache(maxsize=4 * BLOCK_IDS)
def _power(ids: int) -> int:
    """What a checksum is multiplied by when ``ids`` more ids follow."""
    power, factor, n = 1 << 31, 1 << 30, ids * 32
    while n:
        if n & 1:
            power = _times(factor, power)
        factor, n = _times(factor, factor), n >> 1
    return power


def joined_checksum(first: int, second: int, second_ids: int) -> int:
    """The checksum of two runs of ids together, from their own ones."""
    return _times(_power(second_ids), first) ^ second
