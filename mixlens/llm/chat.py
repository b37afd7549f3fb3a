"""Chat formatting: repair the order of roles at the least cost, then render.

A well-formed chat is an optional system turn, then user and assistant turns in
alternation, ending with the assistant. Dynamic programming over that automaton
decides for every turn whether to keep its role, relabel it, merge it into the
turn before it, or put an empty turn first. A run of turns acts on the automaton's
states as a small cost matrix, and matrices of consecutive runs combine. So one
endless conversation is split over many tasks: each sums up its run, the few
matrices settle the states at the seams, and each task then repairs its own run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.llm.corpus import in_tasks
from mixlens.session import shared_dir

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
# What each repair costs; a turn with an unknown role takes any role at half the price.
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
# Turns and bytes of text that a task holds at a time, about.
TASK_TURNS, TASK_BYTES = 200_000, 64 << 20
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

NEVER = np.inf


def _steps(declared: int | None) -> tuple[np.ndarray, dict]:
    """Least cost from every state to every state over one turn, and the repair that achieves it.

    A repair is ``(merged, inserted)``: whether the turn joins the one before it,
    and the role of an empty turn put before it, if any.
    """
    cost, how = np.full((4, 4), NEVER), {}

    def offer(state: int, role: int, price: float, repair: tuple[bool, int | None]) -> None:
        if price < cost[state, role]:
            cost[state, role], how[state, role] = price, repair

    for state in range(4):
        for role in (SYSTEM, USER, ASSISTANT):
            label = 0.0 if role == declared else RELABEL / 2 if declared is None else RELABEL
            if role in FOLLOWS[state]:
                offer(state, role, label, (False, None))
            if role == state:
                offer(state, role, label + MERGE, (True, None))
            for between in FOLLOWS[state]:
                if role in FOLLOWS[between]:
                    offer(state, role, label + INSERT, (False, between))
    return cost, how


STEPS = {role: _steps(role) for role in (None, SYSTEM, USER, ASSISTANT)}
# The end is legal after the assistant; after anything else empty turns lead there.
ENDING = np.array([NEVER, 2 * INSERT, INSERT, 0.0])


def _declared(role: str | None) -> int | None:
    name = (role or "").strip().lower()
    return ROLES.index(name) + 1 if name in ROLES else None


def run_cost(turns: list[int | None]) -> np.ndarray:
    """The cost matrix of consecutive turns."""
    total = np.where(np.eye(4, dtype=bool), 0.0, NEVER)
    for turn in turns:
        total = (total[:, :, None] + STEPS[turn][0][None]).min(1)
    return total


def repair(turns: list[int | None], first: int = START, last: int | None = None) -> list[tuple[int, bool, int | None]]:
    """``(role, merged, inserted)`` for each turn on the cheapest path from state ``first``.

    The path ends in state ``last``, or where a chat ends most cheaply.
    """
    costs, back = np.where(np.arange(4) == first, 0.0, NEVER), []
    for turn in turns:
        options = costs[:, None] + STEPS[turn][0]
        back.append(options.argmin(0))
        costs = options.min(0)
    state = int((costs + ENDING).argmin()) if last is None else last
    path = []
    for turn, before in zip(reversed(turns), reversed(back)):
        came = int(before[state])
        path.append((state, *STEPS[turn][1][came, state]))
        state = came
    return path[::-1]


def _seams(runs: list[tuple]) -> dict[tuple[int, int], tuple[int, int | None]]:
    """The states before and after each run of a conversation that spans several partitions.

    ``runs`` holds ``(conversation, partition, matrix)`` in order of partition.
    """
    out = {}
    for conversation in {r[0] for r in runs}:
        own = [(p, m) for c, p, m in runs if c == conversation]
        costs, back = np.where(np.arange(4) == START, 0.0, NEVER), []
        for _, matrix in own:
            options = costs[:, None] + matrix
            back.append(options.argmin(0))
            costs = options.min(0)
        state = int((costs + ENDING).argmin())
        for (partition, _), before in zip(reversed(own), reversed(back)):
            out[conversation, partition] = int(before[state]), state
            state = int(before[state])
    return out


def _conversations(keys: list) -> Iterator[tuple[int, int]]:
    start = 0
    for i in range(1, len(keys) + 1):
        if i == len(keys) or keys[i] != keys[start]:
            yield start, i
            start = i


def format_chats(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per row of ``turns``: how it was repaired and the text it renders to.

    ``rendered`` joined in order of ``place`` is the conversation in its final
    form. ``role`` is the role the turn got, ``merged`` tells whether it joined
    the turn before it, ``inserted`` names an empty turn put before it. Turns with
    equal numbers are ordered by role, then by a hash of their text; a NULL or unknown role may become
    any role, a NULL text is empty, and rows without a key are one conversation.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    order = ["key", "turn", "role", F.xxhash64("text"), "spread"]
    n_turns, n_bytes = turns.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_turns // TASK_TURNS + 1, n_bytes // TASK_BYTES + 1)
    # Equal rows can stand in any order, so a number of their own lets them be split.
    placed = (
        turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
        .withColumn("spread", F.monotonically_increasing_id())
        .repartitionByRange(tasks, *order)
        .sortWithinPartitions(*order)
        .select("key", "turn", "role", "text", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
        .checkpoint()
    )
    kind = placed.schema["key"].dataType.simpleString()

    # Conversations that lie in more than one partition, at most two a partition.
    spans = placed.groupBy("key").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi")
    split = {r.key: (r.lo, r.hi) for r in spans.collect()}

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_pylist()
            for lo, hi in _conversations(keys):
                if keys[lo] in split:
                    cost = run_cost([_declared(r) for r in batch["role"].slice(lo, hi - lo).to_pylist()])
                    columns = [batch["key"].slice(lo, 1), batch["part"].slice(lo, 1), batch["place"].slice(lo, 1), pa.array([cost.ravel().tolist()])]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "part", "place", "cost"])

    seams = {}
    if split:
        parts = in_tasks(
            placed.select("key", "part", "place", "role"), sum_up, f"key {kind}, part int, place bigint, cost array<double>"
        )
        joined: dict[tuple, np.ndarray] = {}
        for r in sorted(parts.collect(), key=lambda r: r.place):
            cost = np.array(r.cost).reshape(4, 4)
            known = joined.get((r.key, r.part))
            joined[r.key, r.part] = cost if known is None else (known[:, :, None] + cost[None]).min(1)
        seams = _seams([(k, p, m) for (k, p), m in joined.items()])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = list(batches)
        if not run:
            return
        table = pa.Table.from_batches(run)
        keys = table["key"].to_pylist()
        texts, roles = table["text"].to_pylist(), [_declared(r) for r in table["role"].to_pylist()]
        for lo, hi in _conversations(keys):
            part = table["part"][lo].as_py()
            first, last = seams.get((keys[lo], part), (START, None))
            ends = keys[lo] not in split or split[keys[lo]][1] == part
            path = repair(roles[lo:hi], first, last)
            out, state = [], first
            for i, (got, merged, inserted) in enumerate(path, lo):
                head = "\n" if merged else ("" if state == START else CLOSE)
                if inserted is not None:
                    head += f"{OPEN}{ROLES[inserted - 1]}\n{CLOSE}"
                out.append(head + ("" if merged else f"{OPEN}{ROLES[got - 1]}\n") + (texts[i] or ""))
                state = got
            if ends:
                missing = {SYSTEM: ROLES[1:], USER: ROLES[2:], ASSISTANT: ()}[state]
                out[-1] += CLOSE + "".join(f"{OPEN}{name}\n{CLOSE}" for name in missing)
            own = table.slice(lo, hi - lo).combine_chunks()
            got, merged, inserted = zip(*path)
            yield from pa.table(
                {
                    "key": own["key"], "turn": own["turn"], "place": own["place"],
                    "role": pa.array([ROLES[g - 1] for g in got]),
                    "merged": pa.array(merged),
                    "inserted": pa.array([i and ROLES[i - 1] for i in inserted], pa.string()),
                    "rendered": pa.array(out, pa.string()),
                }
            ).to_batches()

    turn_kind = placed.schema["turn"].dataType.simpleString()
    out = in_tasks(
        placed,
        render,
        f"key {kind}, turn {turn_kind}, place bigint, role string, merged boolean, inserted string, rendered string",
    )
    return out.withColumnsRenamed({"key": key, "turn": turn})
