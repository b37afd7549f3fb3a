"""Repaired chats are well formed, at the least cost, however their turns are spread."""

import itertools
import random
import re

from mixlens.llm import chat

LEGAL = re.compile(r"s?(ua)+")


def least_cost(declared):
    """The cheapest repair of a few turns, by trying all roles, merges and empty turns."""
    best = float("inf")
    for roles in itertools.product("sua", repeat=len(declared)):
        cost = sum(0 if d == r else 1 if d is None else 2 for d, r in zip(declared, roles))
        for merges in itertools.product([False, True], repeat=len(declared)):
            if merges[0] or any(m and roles[i] != roles[i - 1] for i, m in enumerate(merges)):
                continue
            kept = [r for r, m in zip(roles, merges) if not m]
            for empty in itertools.product(["", "s", "u", "a"], repeat=len(kept)):
                text = "".join(e + r for e, r in zip(empty, kept))
                for end in ("", "a", "ua"):
                    if LEGAL.fullmatch(text + end):
                        best = min(best, cost + sum(merges) + 3 * (sum(map(bool, empty)) + len(end)))
    return best


def cost_of(declared, path):
    letter = {1: "s", 2: "u", 3: "a"}
    cost = sum(0 if d == letter[r] else 1 if d is None else 2 for d, (r, _, _) in zip(declared, path))
    cost += sum(merged + 3 * (inserted is not None) for _, merged, inserted in path)
    return cost + {1: 6, 2: 3, 3: 0}[path[-1][0]]


def test_repairs_cost_the_least():
    number = {"s": 1, "u": 2, "a": 3, None: None}
    for n in (1, 2, 3):
        for declared in itertools.product(["s", "u", "a", None], repeat=n):
            path = chat.repair([number[d] for d in declared])
            assert cost_of(declared, path) == least_cost(declared), declared


def rendered(rows):
    chats = {}
    for r in sorted(rows, key=lambda r: r.place):
        chats[r.conv_id] = chats.get(r.conv_id, "") + r.rendered
    return chats


def test_chats_are_rendered_well_formed(spark):
    rng = random.Random(12)
    roles = ["system", "user", "assistant", "User ", "tool", None]
    # Turns made up for the test; conversation 0 spans many partitions.
    turns = [(0, i, rng.choice(roles), f"<{i}>", 1) for i in range(900)]
    for c in range(1, 60):
        turns += [(c, i, rng.choice(roles), rng.choice([None, "", f"<{i}>"]), 1) for i in range(rng.randrange(1, 7))]
    turns += [(None, 1, "user", "<1>", 1), (None, None, "user", "<0>", 1), (1, 0, "user", "again", 1), (1, 0, "user", "again", 1)]
    rng.shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, part long")
    rows = chat.format_chats(table).collect()
    assert len(rows) == len(turns)
    chats = rendered(rows)
    assert len(chats) == 61
    for text in chats.values():
        parts = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.S)
        assert "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in parts) == text
        assert LEGAL.fullmatch("".join(r[0] for r, _ in parts))
    assert [int(n) for n in re.findall(r"<(\d+)>", chats[0])] == list(range(900))
    long = [t for t in sorted(turns, key=lambda t: t[1] or 0) if t[0] == 0]
    letter = {"system": "s", "user": "u", "assistant": "a"}
    declared = [letter.get((t[2] or "").strip().lower()) for t in long]
    number = {"system": 1, "user": 2, "assistant": 3, None: None}
    path = [(number[r.role], r.merged, number[r.inserted]) for r in sorted(rows, key=lambda r: r.place) if r.conv_id == 0]
    alone = chat.repair([{"s": 1, "u": 2, "a": 3, None: None}[d] for d in declared])
    assert cost_of(declared, path) == cost_of(declared, alone)


def test_more_turns_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(chat, "TASK_TURNS", 20)
    turns = [(c, i, "user", "x") for c in range(3) for i in range(200)]
    rows = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert rows.rdd.getNumPartitions() == 600 // 20 + 1
    assert all(text.count("x") == 200 for text in rendered(rows.collect()).values())


def test_no_turns(spark):
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
