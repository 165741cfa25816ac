"""Adaptive range coding of token ids in independent, checksummed blocks.

Three predictions compete for every id. Order 2 is the id that last followed the same
two ids, order 1 the id that last followed the same one id, and order 0 is how often each
id comes in the whole message, which its head says once. The two contexts keep how often
they were right lately; that pair of confidences picks an adaptive mixture of the events
"order 2 is right", "order 1 is right" and "neither", and in the last case order 0 shares
out what is left. One step of the arithmetic coder codes event and id together.

Blocks start from the head alone and have a checksum each, so one damaged block leaves the
others readable. Being independent, they are also coded in step, one id of every block
at a time, which turns the per-id work into array operations over all blocks.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = b"IDRC2\x00\x00"  # and a byte that is 1 where all ids are under NARROW
NARROW = 1 << 20  # smaller ids are looked up in tables, and their codes fit 32 bits
BLOCK = 1024
KNOWN = 1 << 15  # ids that order 0 can tell apart; rarer ones follow an escape as they are
_SHARES = 16  # bits of an order 0 frequency
_EVENTS = 12  # bits of an event's frequency
_SLOTS1, _SLOTS2 = 1 << 8, 1 << 9
_U = np.uint64
_PART = _U(_SHARES + _EVENTS)


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(known ids, shares): the most frequent ids in rising order, and the share of each and of
    an escape for all others, which add up to 2^16. Only an escape can have none."""
    if ids.max() < NARROW:
        counts = np.bincount(ids)
        known = np.flatnonzero(counts)
        counts = counts[known]
    else:
        known, counts = np.unique(ids, return_counts=True)
    if len(known) > KNOWN:
        top = np.sort(np.argpartition(-counts, KNOWN)[:KNOWN])
        known, counts = known[top], counts[top]
    counts = np.append(counts, len(ids) - counts.sum())
    free = (1 << _SHARES) - np.count_nonzero(counts)
    shares = np.where(counts > 0, 1 + counts * free // max(len(ids), 1), 0)
    shares[np.argmax(shares)] += (1 << _SHARES) - shares.sum()
    return known, shares


class _Model:
    """The adaptive state of all blocks of a message. Ids go by a code: their place among the
    known ones, or 2^16 more than the id itself. ``kind`` is the integer type of the codes."""

    def __init__(self, blocks: int, kind: type):
        # A slot of all blocks lies together, as most blocks use the same few slots.
        self.blocks, self.row = blocks, np.arange(blocks)
        self.seen1 = np.full(blocks * _SLOTS1, -4, kind)
        self.seen2 = np.full(blocks * _SLOTS2, -4, kind)
        # How often both contexts were right, 16 bits each: order 2 above order 1.
        self.right = np.full(blocks * 16, 1 << 29 | 1 << 13, np.int32)
        self.last = np.zeros(blocks, kind)
        self.before = np.zeros(blocks, kind)

    def predict(self, n: int) -> None:
        """What both contexts of the first ``n`` blocks expect, and how likely: of 2^12 parts,
        order 2 has ``two`` and order 1 has ``one``."""
        last = self.last[:n] * 40503
        self.at1 = self.row[:n] + (last >> 4 & _SLOTS1 - 1) * self.blocks
        self.at2 = self.row[:n] + ((last ^ self.before[:n] * 30011) >> 3 & _SLOTS2 - 1) * self.blocks
        self.entry1, self.entry2 = self.seen1.take(self.at1), self.seen2.take(self.at2)
        self.guess1, self.guess2 = self.entry1 >> 2, self.entry2 >> 2
        self.mix = self.row[:n] + ((self.entry2 & 3) << 2 | self.entry1 & 3) * self.blocks
        right = self.right.take(self.mix)
        self.chance1, self.chance2 = right & 0xFFFF, right >> 16 & 0xFFFF
        self.two = 1 + (self.chance2 * 4000 >> 16)
        self.one = 1 + ((4094 - self.two) * self.chance1 >> 16)
        self.both = self.two + self.one

    def learn(self, codes: np.ndarray, hit1: np.ndarray, hit2: np.ndarray) -> None:
        """Adapt to the ids that came; ``hit1`` and ``hit2`` tell which guesses were right."""
        n = len(codes)
        hit1, hit2, only1 = (x.astype(np.int32) for x in (hit1, hit2, hit1 & ~hit2))
        chance1 = self.chance1 + ((only1 << 16) - self.chance1 >> 5)
        chance2 = self.chance2 + ((hit2 << 16) - self.chance2 >> 5)
        self.right[self.mix] = chance2 << 16 | chance1
        fresh = codes << 2
        self.seen1[self.at1] = fresh | np.minimum((self.entry1 & 3) + 1, 3) * hit1
        self.seen2[self.at2] = fresh | np.minimum((self.entry2 & 3) + 1, 3) * hit2
        self.before[:n] = self.last[:n]
        self.last[:n] = codes


def _codes(ids: np.ndarray, known: np.ndarray, kind: type) -> np.ndarray:
    """The code of each id, as :class:`_Model` describes it."""
    if kind is np.int32:
        code = np.arange(1 << 16, (1 << 16) + NARROW, dtype=kind)
        code[known] = np.arange(len(known))
        return code.take(ids)
    place = np.minimum(np.searchsorted(known, ids), len(known) - 1)
    return np.where(known[place] == ids, place, ids.astype(kind) + (1 << 16))


def _columns(ids: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids as one row for each place in a block and one column a block, and how many
    blocks have each place; only the last block can be short."""
    blocks = -(-len(ids) // block)
    table = np.zeros(blocks * block, ids.dtype)
    table[: len(ids)] = ids
    short = len(ids) - (blocks - 1) * block
    width = np.where(np.arange(min(block, len(ids))) < short, blocks, blocks - 1)
    return np.ascontiguousarray(table.reshape(blocks, block).T), width


def encode(ids: np.ndarray, block: int = BLOCK) -> bytes:
    """The coded form of unsigned 32-bit ``ids``; empty input gives a header only."""
    ids = np.ascontiguousarray(ids, "<u4")
    known, shares = _frequencies(ids) if len(ids) else (ids, np.zeros(0, np.int64))
    narrow_ids = bool(len(ids)) and int(ids.max()) < NARROW
    kind = np.int32 if narrow_ids else np.int64
    head = MAGIC + bytes([narrow_ids]) + np.array([len(ids), block, len(known)], "<u4").tobytes()
    if not len(ids):
        return head
    table, width = _columns(_codes(ids, known, kind), block)
    below, parts = (np.cumsum(shares) - shares).astype(np.int32), shares.astype(np.int32)
    n = table.shape[1]
    model = _Model(n, kind)
    low, span = np.zeros(n, _U), np.full(n, 2**64 - 1, _U)
    words = np.zeros((2 * len(width) + 4, n), np.uint32)
    used = np.zeros(n, np.int64)

    def narrow(at, start, size, shift):
        """Take the part [start, start + size) of the current span's 2^shift parts."""
        part = span[at] >> shift
        moved = low[at] + part * start
        carry = model.row[at][moved < low[at]]
        back = used[carry]
        while len(carry):  # into words already put out
            back -= 1
            words[back, carry] += np.uint32(1)
            more = words[back, carry] == 0
            carry, back = carry[more], back[more]
        low[at] = moved
        span[at] = part * size
        full = model.row[at][span[at] < _U(1 << 32)]
        rest, to = low[full], used[full]
        words[to, full] = rest >> _U(32)
        used[full] = to + 1
        low[full] = rest << _U(32)
        span[full] <<= _U(32)

    for t, m in enumerate(width):
        now = table[t, :m]
        model.predict(m)
        hit1, hit2 = now == model.guess1, now == model.guess2
        symbol = np.minimum(now, len(known))
        two, both, rest = model.two << _SHARES, model.both << _SHARES, 4096 - model.both
        start = np.where(hit2, 0, np.where(hit1, two, both + rest * below.take(symbol)))
        size = np.where(hit2, two, np.where(hit1, both - two, rest * parts.take(symbol)))
        narrow(slice(m), start.astype(_U), size.astype(_U), _PART)
        if shares[-1]:
            rare = np.flatnonzero((symbol == len(known)) & ~hit1 & ~hit2)
            for shift in (16, 0):
                narrow(rare, (now[rare] - (1 << 16) >> shift & 0xFFFF).astype(_U), _U(1), _U(16))
        model.learn(now, hit1, hit2)
    for shift in (32, 0):
        words[used, model.row] = (low >> _U(shift)) & _U(0xFFFFFFFF)
        used += 1
    sums = np.array([zlib.crc32(ids[i:i + block].tobytes()) for i in range(0, len(ids), block)], "<u4")
    body = words.T[np.arange(len(words)) < used[:, None]].astype("<u4")
    return b"".join([head, *(x.astype("<u4").tobytes() for x in (known, shares, used, sums, body))])


def decode(data: bytes) -> np.ndarray:
    """The ids that :func:`encode` was given. Raises ValueError where a checksum fails."""
    if data[:7] != MAGIC:
        raise ValueError("not a message of coded ids")
    kind = np.int32 if data[7] else np.int64
    count, block, size = np.frombuffer(data, "<u4", 3, 8).tolist()
    if not count:
        return np.zeros(0, np.uint32)
    n = -(-count // block)
    known, shares, used, sums, body = np.split(np.frombuffer(data, "<u4", offset=20), np.cumsum([size, size + 1, n, n]))
    shares, used = shares.astype(np.int64), used.astype(np.int64)
    if shares.sum() != 1 << _SHARES or used.sum() != len(body):
        raise ValueError("the head of the message is damaged")
    below, symbols = (np.cumsum(shares) - shares).astype(np.int32), np.repeat(np.arange(size + 1, dtype=np.int32), shares)
    parts = shares.astype(np.int32)
    body = np.append(body, np.zeros(2, np.uint32)).astype(_U)
    at = np.cumsum(used) - used
    code = body[at] << _U(32) | body[at + 1]
    at += 2
    span = np.full(n, 2**64 - 1, _U)
    table, width = _columns(np.zeros(count, kind), block)
    model = _Model(n, kind)

    def narrow(some, part, start, size):
        code[some] -= part * start
        span[some] = part * size
        full = model.row[some][span[some] < _U(1 << 32)]
        code[full] = code[full] << _U(32) | body[np.minimum(at[full], len(body) - 1)]
        at[full] += 1
        span[full] <<= _U(32)

    for t, m in enumerate(width):
        model.predict(m)
        part = span[:m] >> _PART
        place = np.minimum(code[:m] // part, _U((1 << 28) - 1)).astype(np.int32)
        two, both, rest = model.two << _SHARES, model.both << _SHARES, 4096 - model.both
        hit2 = place < two
        hit1 = (place < both) & ~hit2
        symbol = symbols.take(np.maximum(place - both, 0) // rest)
        start = np.where(hit2, 0, np.where(hit1, two, both + rest * below.take(symbol)))
        size_ = np.where(hit2, two, np.where(hit1, both - two, rest * parts.take(symbol)))
        narrow(slice(m), part, start.astype(_U), size_.astype(_U))
        now = np.where(hit2, model.guess2, np.where(hit1, model.guess1, symbol)).astype(kind, copy=False)
        if shares[-1]:
            rare = np.flatnonzero((symbol == size) & ~hit1 & ~hit2)
            value = np.zeros(len(rare), np.int64)
            for _ in range(2):
                part = span[rare] >> _U(16)
                digit = np.minimum(code[rare] // part, _U(0xFFFF))
                narrow(rare, part, digit, _U(1))
                value = value << 16 | digit.astype(np.int64)
            now[rare] = value + (1 << 16)
        model.learn(now, now == model.guess1, hit2)
        table[t, :m] = now
    codes = table.T.reshape(-1)[:count]
    ids = known.take(codes, mode="clip").astype("<u4", copy=False)
    rare = np.flatnonzero(codes >> 16)
    ids[rare] = codes[rare] - (1 << 16)
    for b in range(n):
        if zlib.crc32(ids[b * block:(b + 1) * block].tobytes()) != sums[b]:
            raise ValueError(f"checksum of block {b} fails")
    return ids
