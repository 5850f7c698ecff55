"""Cheapest edits against a search through all of them. The chat turns are made up."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pytest

from patronage.llm import conversations
from patronage.llm.conversations import cheapest_edits, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def all_edits(messages, inserts=2):
    """(cost, letters) of every way to edit the messages with few inserts that gives a sound row of initials."""
    def options(initial, fault):
        more = 5 * (fault == "truncated")
        yield 2, "D", ""
        if fault not in ("blank", "duplicate"):
            yield more, "K", initial or "?"
            yield 1 + more, "R", "u"
            yield 1 + more, "R", "a"

    gaps = [(0, "", "")] + [(5 * n, "I" * n, "".join(x)) for n in range(1, inserts + 1) for x in product("ua", repeat=n)]
    parts = [gaps]
    for m in messages:
        parts += [list(options(*m)), gaps]
    for choice in product(*parts):
        if sum(c[1].count("I") for c in choice) <= inserts and SOUND.fullmatch("".join(c[2] for c in choice)):
            yield sum(c[0] for c in choice), "".join(c[1] for c in choice)


def test_cheapest_edits_match_all_edits():
    rng = np.random.default_rng(5)
    for _ in range(60):
        messages = [(str(rng.choice(["s", "u", "a", "t", ""], p=[.15, .4, .35, .05, .05])), rng.choice([None, "blank", "truncated"], p=[.7, .1, .2])) for _ in range(rng.integers(0, 4))]
        path = cheapest_edits(messages)
        assert (sum(m[1] for m in path), "".join(m[0] for m in path)) == min(all_edits(messages)), messages


def test_every_start_and_end_of_a_section():
    """Against the fewest costs found by relaxing all edits until nothing changes."""
    rng = np.random.default_rng(8)
    for _ in range(40):
        messages = [(str(rng.choice(["s", "u", "a"])), rng.choice([None, "blank", "truncated"], p=[.7, .1, .2])) for _ in range(rng.integers(0, 7))]
        for start, end in product(range(4), range(4)):
            costs, changed = {(0, start): 0}, True
            while changed:
                changed = False
                for (i, state), done in list(costs.items()):
                    for _, cost, *then in conversations.moves(messages, i, state):
                        if done + cost < costs.get(tuple(then), 999):
                            costs[tuple(then)], changed = done + cost, True
            path = cheapest_edits(messages, start, frozenset([end]))
            assert (path is not None and sum(m[1] for m in path)) == costs.get((len(messages), end), False), (messages, start, end)


def rows_of(spark, messages):
    frame = spark.createDataFrame(messages, "conv_id bigint, turn bigint, role string, text string, cost string")
    found = {}
    for r in sorted(repair_conversations(frame).collect(), key=lambda r: (r.conv_id or -1, r.position)):
        found.setdefault(r.conv_id, []).append(r)
    return found


@pytest.mark.parametrize("section", [64, 4])
def test_conversations_are_repaired(spark, monkeypatch, section):
    monkeypatch.setattr(conversations, "SECTION", section)
    rng = np.random.default_rng(6)
    messages = [(c, t, str(rng.choice(["user", "assistant"], p=[.6, .4])) if t else "system", f"Text {c} {t}" + "." * int(rng.random() < .9), "x") for c in range(12) for t in range(rng.integers(1, 9))]
    messages += [(20, 0, "user", "Hi.", "x"), (20, 1, "assistant", "Hello!", "x"), (20, 2, "user", "Hi.", "x"), (20, 3, "assistant", None, "x"), (20, None, None, "No role.", "x"), (20, 4, "user", " \t", "x")]
    messages += [(None, 0, "assistant", "Alone.", "x")] + [(21, t, "ua"[t % 2] + "x", f"Very long text {t} " + "word " * 5_000 + ".", "x") for t in range(60)]
    found = rows_of(spark, messages)
    assert set(found) == {*range(12), 20, 21, None}
    for conv, edits in found.items():
        assert [e.position for e in edits] == list(range(len(edits)))
        left = [e for e in edits if e.edit != "D"]
        assert SOUND.fullmatch("".join(e.role[0] for e in left))
        whole = [(e.old_role[0] if e.old_role else "", e.fault) for e in edits if e.edit != "I"]
        best = cheapest_edits(whole)
        assert "".join(e.edit for e in edits) == "".join(m[0] for m in best) and sum(e.cost for e in edits) == sum(m[1] for m in best)
    assert [(e.edit, e.fault) for e in found[20]] == [("D", None), ("K", None), ("K", None), ("D", "duplicate"), ("D", "blank"), ("D", "blank")]
    assert "".join(e.edit for e in found[21]) == "K" * 60 and found[None][0].edit == "D"


def test_empty_table(spark):
    assert rows_of(spark, []) == {}
