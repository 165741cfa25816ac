"""Rising integer sequences in compact form, and an n-gram trie made of them."""

from __future__ import annotations

import os

import numpy as np


class EliasFano:
    """A rising sequence of unsigned integers under ``top``.

    Values are split into lower bytes, stored as they are, and an upper part, stored as one
    bit vector with a one for each value, set off by how far the upper part has risen. The place
    of every ``CHUNK``-th one is kept too, so that a part can be read without what is before it."""

    CHUNK = 1024

    def __init__(self, count: int, lower: np.ndarray, upper: np.ndarray, starts: np.ndarray):
        self.count, self.lower, self.upper, self.starts = count, lower, upper, starts

    @classmethod
    def of(cls, values: np.ndarray, top: int) -> "EliasFano":
        n = max(len(values), 1)
        width = max(0, min(7, round(np.log2(max(top / n, 1)) / 8)))
        values = values.astype(np.uint64)
        lower = np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width].copy()
        places = (values >> np.uint64(8 * width)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros(int(places[-1]) + 1 if len(places) else 0, np.uint8)
        bits[places] = 1
        return cls(len(values), lower, np.packbits(bits), np.append(places[:: cls.CHUNK], len(bits)))

    def read(self, first: int, last: int) -> np.ndarray:
        """The values from number ``first`` to before ``last``, whole chunks of them decoded."""
        if first >= last:
            return np.zeros(0, np.uint64)
        low, high = first // self.CHUNK, -(-last // self.CHUNK)
        start, end = int(self.starts[low]), int(self.starts[high])
        ones = np.flatnonzero(np.unpackbits(self.upper[start // 8:-(-end // 8)])[start % 8:])
        number = np.arange(low * self.CHUNK, min(high * self.CHUNK, self.count))
        rise = (start + ones[: len(number)] - number)[first - number[0]:last - number[0]].astype(np.uint64)
        width = self.lower.shape[1]
        wide = np.zeros((last - first, 8), np.uint8)
        wide[:, :width] = self.lower[first:last]
        return wide.view("<u8").reshape(-1) | (rise << np.uint64(8 * width))


class Trie:
    """N-grams as paths from the predicted word back through its context.

    A level holds the successors of all nodes above in a row. Ids rise only among the
    successors of one node; added to the node's number they rise over the whole level, and
    so do the pointers to each node's first successor. Both are Elias-Fano sequences. A
    node's values are each one of 65,536 steps between the level's least and greatest."""

    def __init__(self, levels: list[dict]):
        self.levels = levels

    @classmethod
    def build(cls, ids: list[np.ndarray], parents: list[np.ndarray], values: list[list[np.ndarray]]) -> "Trie":
        """Level by level: the nodes' ids (the first level's of 64 bits, the others' of 32),
        the numbers of their parents, and one or more columns of values; nodes in rising
        (parent, id) order."""
        levels, above = [], 1
        for depth, (own, parent, columns) in enumerate(zip(ids, parents, values)):
            key = own if depth == 0 else own.astype(np.uint64) | parent.astype(np.uint64) << np.uint64(32)
            columns = np.stack(columns)
            least, most = (columns.min(1), columns.max(1)) if len(own) else np.zeros((2, len(columns)))
            step = np.where(most > least, (most - least) / 65535, 1.0)
            levels.append({
                "keys": EliasFano.of(key, 2**64 if depth == 0 else above << 32),
                "pointers": EliasFano.of(np.searchsorted(parent, np.arange(above + 1)), len(own) + 1),
                "codes": np.round((columns - least[:, None]) / step[:, None]).astype(np.uint16),
                "scale": np.stack([least, step]),
            })
            above = len(own)
        return cls(levels)

    def save(self, folder: str) -> None:
        """One file for each array, ready for memory mapping."""
        for depth, level in enumerate(self.levels):
            for name in ("keys", "pointers"):
                for part in ("lower", "upper", "starts"):
                    np.save(os.path.join(folder, f"{depth}-{name}-{part}.npy"), getattr(level[name], part))
                np.save(os.path.join(folder, f"{depth}-{name}-count.npy"), level[name].count)
            np.save(os.path.join(folder, f"{depth}-codes.npy"), level["codes"])
            np.save(os.path.join(folder, f"{depth}-scale.npy"), level["scale"])

    @classmethod
    def open(cls, folder: str, depth: int) -> "Trie":
        """The saved trie, memory-mapped: pages are read when a level is searched."""
        def load(d, name):
            path = os.path.join(folder, f"{d}-{name}.npy")
            return np.load(path, mmap_mode="r" if os.path.getsize(path) > 1 << 16 else None)

        return cls([
            {name: EliasFano(int(load(d, f"{name}-count")), *(load(d, f"{name}-{part}") for part in ("lower", "upper", "starts")))
             for name in ("keys", "pointers")} | {"codes": load(d, "codes"), "scale": load(d, "scale")}
            for d in range(depth)
        ])

    def successors(self, depth: int, parent: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The node numbers of ``ids`` among the successors of ``parent``, -1 where there is
        none or the parent is -1.

        The pointers tell where a parent's successors lie, and only chunks with successors of
        some parent asked for are read. Fastest for queries in rising order."""
        level = self.levels[depth]
        found = np.full(len(ids), -1, np.int64)
        ask = np.flatnonzero(parent >= 0)
        if not len(ask) or not level["keys"].count:
            return found
        key, parents = ids[ask].astype(np.uint64), np.unique(parent[ask])
        if depth:
            key |= parent[ask].astype(np.uint64) << np.uint64(32)
        base = int(parents[0])
        pointers = level["pointers"].read(base, int(parents[-1]) + 2).astype(np.int64)
        first, last = pointers[parents - base], pointers[parents - base + 1]
        first, last = first[first < last], last[first < last]
        gap = np.flatnonzero(first[1:] // EliasFano.CHUNK > (last[:-1] - 1) // EliasFano.CHUNK + 1)
        for a, b in zip(first[np.append(0, gap + 1)] if len(first) else [], np.append(last[gap], last[-1:])):
            keys = level["keys"].read(int(a), int(b))
            here = slice(None) if not len(gap) else np.flatnonzero((key >= keys[0]) & (key <= keys[-1]))
            at = np.minimum(np.searchsorted(keys, key[here]), len(keys) - 1)
            found[ask[here]] = np.where(keys[at] == key[here], a + at, found[ask[here]])
        return found

    def value(self, depth: int, node: np.ndarray, column: int = 0) -> np.ndarray:
        """The stored values of nodes of a level."""
        least, step = self.levels[depth]["scale"][:, column]
        return least + step * self.levels[depth]["codes"][column][node]
