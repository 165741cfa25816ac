"""Repairs against a plain search over all edits. All conversations here are made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from listinglens.llm.conversation_repair import repair
from listinglens.llm.turn_edits import cheapest, replay, symbol


def _least(turns):
    """(cost, edits) by trying every edit of every turn; ``turns`` are (initial, gone, truncated)."""
    grammar = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i, last, added):
        ends = [(0, "")] if i == len(turns) and last in ("", "a") else []
        tries = []
        if added < 3:
            tries += [(2, "I", i, r, added + 1) for r in "ua" if r in grammar[last]]
        if i < len(turns):
            initial, gone, truncated = turns[i]
            tries.append((3, "D", i + 1, last, 0))
            if not gone:
                if initial in grammar[last] and initial:
                    tries.append((truncated, "K", i + 1, initial, 0))
                tries += [(2 + truncated, "R", i + 1, r, 0) for r in "ua" if r in grammar[last]]
        for cost, edit, *then in tries:
            more, rest = best(*then)
            ends.append((cost + more, edit + rest))
        return min(ends, default=(10**6, ""))

    return best(0, "", 0)


def test_cheapest_edits_equal_a_plain_search():
    rng = random.Random(4)
    for _ in range(4000):
        few = rng.choice(["ua", "suao", "u", "as"])
        turns = tuple((rng.choice(few), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randrange(9)))
        turns = tuple(t for t in turns for _ in range(rng.choice([1, 1, 1, 4])))
        cost, edits = cheapest("".join(symbol(*t) for t in turns))
        assert (cost, edits) == _least(turns), turns


@pytest.mark.parametrize("turns", ["u" * 100_001, "ua" * 50_000, "x" * 70_000, "s" * 1000 + "A" * 3000])
def test_long_conversations(turns):
    cost, edits = cheapest(turns)
    roles = {"s": "system", "u": "user", "a": "assistant", "A": "assistant"}
    result = "".join(role[0] for role, _ in replay(edits, ((roles.get(t, ""), "") for t in turns)))
    assert re.fullmatch("(s?(ua)+)?", result)
    price = {"K": 0, "D": 3, "R": 2, "I": 2}
    stayed = [t for t, e in zip(turns, edits.replace("I", "")) if e != "D"]
    assert cost == sum(price[e] for e in edits) + sum(t.isupper() for t in stayed)


def test_faults_and_repair(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, None, "user", "First?"), (2, 3, "user", "Go on"), (2, 3, "user", "Go on"), (2, 7, "assistant", " \n"),
        (3, 1, "tool", "x."), (3, 2, None, None), (None, 1, "user", "No id?"),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "1 AS cost")
    everyone = spark.createDataFrame([(1,), (9,), (9,)], "conv_id bigint")
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    found = {r.conv_id: tuple(r)[1:] for r in repair(turns, everyone).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hello.", "assistant:Hi!")),
        2: (3, 1, 1, 1, 2, 9, "KRDD", sha("user:First?", "assistant:Go on")),
        3: (0, 1, 0, 0, 1, 6, "DD", sha()),
        None: (0, 0, 0, 0, 0, 2, "KI", sha("user:No id?", "assistant:")),
        9: (0, 0, 0, 0, 0, 0, "", sha()),
    }


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert repair(none).count() == repair(none, none).count() == 0
