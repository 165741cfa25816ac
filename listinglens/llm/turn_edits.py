"""The cheapest edits that bring a conversation's turns into order.

A good conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn. Turns are kept (K), deleted (D, costs 3), given the role that is due (R, 2),
or added without text (I, 2). Blank and repeated turns have to go; a truncated turn that stays
costs 1 more.

What a turn does to the four states of this grammar is a small matrix of costs. Equal turns in
a row form a run, and a run of any length is a product of a few cached powers of its matrix. The
edits are told from the costs afterwards: a run is halved until single turns are left, and halves
that meet the same costs share their answer.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

FAR = float("inf")
# States: nothing yet, after the system turn, after a user's, after an assistant's turn.
DUE = ("user", "user", "assistant", "user")
_ADDED = (2, 2, 3, 2)  # the state after the turn that is due
_KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
_END = (0, 4, 2, 0)  # cost of the turns still due at the end
DELETE, RENAME, INSERT, TRUNCATED = 3, 2, 2, 1

Costs = tuple[float, ...]


def symbol(initial: str, gone: bool, truncated: bool) -> str:
    """What a turn's edits depend on: ``x`` if it has to go, else the initial of its role (``o`` for
    other roles), in upper case if it is truncated."""
    kind = "x" if gone else initial if initial in _KEPT else "o"
    return kind.upper() if truncated and not gone else kind


def _choices(turn: str, state: int) -> list[tuple[str, float, int]]:
    """(edit, cost, next state) of one turn, by edit; what is inserted before it is left out."""
    kind, more = turn.lower(), TRUNCATED * turn.isupper()
    edits = [("D", DELETE, state)]
    if kind != "x":
        if state in _KEPT.get(kind, ()):
            edits.append(("K", more, _KEPT[kind][state]))
        edits.append(("R", RENAME + more, _ADDED[state]))
    return edits


@lru_cache(None)
def power(turn: str, k: int) -> tuple[Costs, ...]:
    """Least cost between all states over 2^k equal turns."""
    if k:
        half = power(turn, k - 1)
        return tuple(tuple(min(a + half[m][t] for m, a in enumerate(row)) for t in range(4)) for row in half)
    rows = []
    for state in range(4):
        row, at, spent = [FAR] * 4, state, 0
        for _ in range(3):  # more than two insertions before a turn never pay
            for _, cost, after in _choices(turn, at):
                row[after] = min(row[after], spent + cost)
            at, spent = _ADDED[at], spent + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def advance(turn: str, length: int, after: Costs) -> Costs:
    """Costs to the end from each state before ``length`` equal turns, given those after them."""
    k = 0
    while length:
        if length & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in power(turn, k))
        length, k = length >> 1, k + 1
    return after


@lru_cache(200_000)
def _unroll(turn: str, length: int, state: int, after: Costs) -> tuple[str, int]:
    """(edits, state after them) of a run entered in ``state``."""
    if length > 1:
        half = length // 2
        first, state = _edits(turn, half, state, advance(turn, length - half, after))
        second, state = _edits(turn, length - half, state, after)
        return first + second, state
    before, done = advance(turn, 1, after), ""
    while True:
        best = [(edit, to) for edit, cost, to in _choices(turn, state) if cost + after[to] == before[state]]
        insert = INSERT + before[_ADDED[state]] == before[state]
        if insert and not (best and best[0][0] == "D"):
            done, state = done + "I", _ADDED[state]
        else:
            return done + best[0][0], best[0][1]


def _edits(turn: str, length: int, state: int, after: Costs) -> tuple[str, int]:
    """:func:`_unroll` with costs counted from their least, so that equal cases meet in its memory."""
    least = min(after)
    return _unroll(turn, length, state, tuple(x - least for x in after))


def cheapest(turns: str) -> tuple[int, str]:
    """(cost, edits) for a string of symbols; of equally cheap edits the first in ASCII order."""
    runs = [(turn, sum(1 for _ in same)) for turn, same in groupby(turns)]
    after = [_END]
    for turn, length in reversed(runs):
        after.append(advance(turn, length, after[-1]))
    cost, state, parts = after.pop()[0], 0, []
    for turn, length in runs:
        part, state = _edits(turn, length, state, after.pop())
        parts.append(part)
    parts.append("I" * (_END[state] // INSERT))
    return int(cost), "".join(parts)


def replay(edits: str, turns):
    """(role, text) of every turn after ``edits``, given the (role, text) pairs before them."""
    state, turns = 0, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "K":
            state = _KEPT[role[:1]][state]
            yield role, text
        elif edit != "D":
            yield DUE[state], text
            state = _ADDED[state]
