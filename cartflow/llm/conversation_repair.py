"""Repairing the turn order of conversations at the least cost.

A conversation should be an optional system turn followed by pairs of user
and assistant.  Turns can be kept, given the other role, deleted or inserted,
each at a price, and the cheapest repair is the best path through four states
(nothing yet, after system, after user, after assistant).

The path is found backwards, in parallel chunks: every chunk starts from a
guessed cost vector, and chunks are run again with the vector that their
successor really gives until that differs from the last one only by a
constant, which changes no choice.  The edits are then read forwards from the
stitched vectors.  Conversations are also cut into blocks of bounded size, so
a very long one is repaired by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow import config
from cartflow.llm import bytetext

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK_ROWS = 20_000
BLOCK_BYTES = 4 << 20
_CHUNK = 32
_FAR = 1 << 40
_SPACE = " \t\n\v\f\r"

# States: 0 nothing yet, 1 after a system turn, 2 after a user turn, 3 after an assistant turn.
_NEXT = [2, 2, 3, 2]                                   # the state after the turn that is due
_KEPT = {"s": [1, None, None, None], "u": [2, 2, None, 2], "a": [None, None, 3, None]}  # the state after such a turn
_END = np.array([0, 2 * INSERT, INSERT, 0])            # cost to end well from each state


def _price(code: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of all ways to use up a turn; code is role * 4 + must go * 2 + truncated."""
    role, gone, cut = "suax"[code >> 2], code & 2, TRUNCATED * (code & 1)
    ways = [("D", DELETE, state)]
    if not gone:
        kept = _KEPT.get(role, [None] * 4)[state]
        ways += [("K", cut, kept)] if kept is not None else []
        ways.append(("R", REROLE + cut, _NEXT[state]))
    return ways


def _step_costs() -> np.ndarray:
    """Per code, state and next state, the least cost to use up a turn, after any insertions."""
    costs = np.full((16, 4, 4), _FAR)
    for code in range(16):
        for state in range(4):
            at, inserted = state, 0
            for _ in range(3):
                for _, cost, after in _price(code, at):
                    costs[code, state, after] = min(costs[code, state, after], inserted + cost)
                at, inserted = _NEXT[at], inserted + INSERT
    return costs


_STEP = _step_costs()
_WAYS = [[_price(code, state) for state in range(4)] for code in range(16)]


def backward_costs(codes: np.ndarray, ends: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Costs from each turn and state to the end of its run of turns.

    ``ends`` has each run's end among the codes, ``last`` the cost vector
    behind it.  Returned are the vectors before every turn and behind every
    chunk, both up to a constant per chunk, and the true vector before each run.
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    per = -(-(ends - starts) // _CHUNK)
    owner = np.repeat(np.arange(len(ends)), per)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(per) - per, per)
    first = starts[owner] + number * _CHUNK
    size = np.minimum(ends[owner] - first, _CHUNK)
    inner = np.flatnonzero(number < per[owner] - 1)
    after = last[owner].copy()
    after[inner] = 0  # a guess for all but a run's last chunk
    before = np.zeros((len(codes), 4), np.int64)
    todo = np.arange(len(owner))
    while len(todo):
        v = after[todo]
        for step in range(int(size[todo].max()) - 1, -1, -1):
            on = np.flatnonzero(size[todo] > step)
            at = first[todo[on]] + step
            v[on] = (_STEP[codes[at]] + v[on][:, None, :]).min(axis=2)
            before[at] = v[on]
        # Chunks whose successor gives a vector that differs from the last one by more than a constant run again.
        shift = before[first[inner + 1]] - after[inner]
        wrong = (shift != shift[:, :1]).any(axis=1)
        todo = inner[wrong]
        after[todo] = before[first[todo + 1]]
    constants = np.bincount(owner[inner], weights=shift[:, 0], minlength=len(ends)).astype(np.int64) if len(owner) else 0
    return before, after, before[starts] + np.reshape(constants, (-1, 1)) if len(codes) else last


def trace(codes: list[int], before: list[list[int]], after: list[list[int]], state: int = 0,
          final: bool = True) -> tuple[str, int, int]:
    """The cheapest edits of a run, their cost and the state behind them; of equal costs, the first in the alphabet."""
    edits, cost, last = [], 0, len(codes) - 1
    for i, code in enumerate(codes):
        then = after[i // _CHUNK] if i % _CHUNK == _CHUNK - 1 or i == last else before[i + 1]
        edit = "I"
        while edit == "I":
            here = before[i]
            ways = [(e, c, s) for e, c, s in _WAYS[code][state] if c + then[s] == here[state]]
            if INSERT + here[_NEXT[state]] == here[state]:
                ways.append(("I", INSERT, _NEXT[state]))
            edit, price, state = min(ways)
            edits.append(edit)
            cost += price
    while final and _END[state]:
        edits.append("I")
        cost, state = cost + INSERT, _NEXT[state]
    return "".join(edits), cost, state


def _codes(block: dict) -> tuple[list[int], list[int]]:
    """Per turn its code, and the number of blank, repeated and truncated turns."""
    seen, codes, faults = set(block["repeated"] or ()), [], [0, 0, 0]
    for role, text, digest in zip(block["roles"], block["texts"], block["digests"]):
        bare = text.rstrip(_SPACE)
        fault = 0 if not bare else 1 if digest in seen else 2 if bare[-1] not in ".!?" else None
        seen.add(digest)
        if fault is not None:
            faults[fault] += 1
        codes.append(max("sua".find(role[:1]) if role else -1, -1) % 4 * 4 + (2 if fault in (0, 1) else 0) + (fault == 2))
    return codes, faults


def _solve(blocks: list[dict], copies: int = 1) -> Iterator[tuple[dict, list[int], list[int], np.ndarray, np.ndarray, np.ndarray]]:
    """Each block with its codes, faults and cost vectors, all found in one run.

    With four copies, a block is solved once for each state it may end in.
    """
    found = [_codes(b) for b in blocks]
    sizes = np.repeat([len(c) for c, _ in found], copies)
    codes = np.array([x for c, _ in found for _ in range(copies) for x in c], np.int64)
    last = (np.where(np.eye(4, dtype=bool), 0, _FAR)[np.tile(np.arange(4), len(blocks))] if copies == 4
            else np.array([b["costs_after"] or _END for b in blocks], np.int64).reshape(-1, 4))
    before, after, start = backward_costs(codes, np.cumsum(sizes), last)
    chunk = row = 0
    for k, (block, (own, faults)) in enumerate(zip(blocks, found)):
        n, chunks = len(own), -(-len(own) // _CHUNK)
        yield block, own, faults, before[row:row + n], after[chunk:chunk + chunks], start[k * copies:(k + 1) * copies]
        row, chunk = row + n * copies, chunk + chunks * copies


def _blocks(rows: DataFrame, conversation: str, turn: str, role: str, text: str, folder: str) -> DataFrame:
    """Conversations in the order of their turns, cut into blocks of bounded size; blocks are numbered in that order."""
    spark, limits = rows.sparkSession, (BLOCK_ROWS, BLOCK_BYTES)
    kind = rows.schema[conversation].dataType.simpleString()
    words = {c: F.coalesce(F.col(c), F.lit("")) for c in (role, text)}
    made = rows.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), words[role].alias("role"),
                       words[text].alias("text"))
    order = ["conversation", "turn", "role", F.substring("text", 1, 64), F.xxhash64("text")]

    def cut(batches):
        from pyspark import TaskContext
        number = TaskContext.get().partitionId() << 32
        own = {"conversation": None, "block": number, "roles": [], "texts": [], "digests": []}
        size = 0
        for batch in batches:
            done = []
            for c, r, t in zip(*(batch.column(n).to_pylist() for n in ("conversation", "role", "text"))):
                if own["roles"] and (c != own["conversation"] or len(own["roles"]) >= limits[0] or size > limits[1]):
                    done.append(own)
                    number, size = number + 1, 0
                    own = {"conversation": None, "block": number, "roles": [], "texts": [], "digests": []}
                own["conversation"] = c
                own["roles"].append(r)
                own["texts"].append(t)
                raw = t.encode("utf-8", "replace")
                own["digests"].append(xxhash.xxh64_intdigest(raw, xxhash.xxh32_intdigest(r.encode("utf-8", "replace"))) - (1 << 63))
                size += len(raw)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema(batch))
        if own["roles"]:
            yield pa.RecordBatch.from_pylist([own], schema(batch))

    def schema(batch):
        return pa.schema([("conversation", batch.schema.field("conversation").type), ("block", pa.int64()), ("roles", pa.list_(pa.string())),
                          ("texts", pa.list_(pa.string())), ("digests", pa.list_(pa.int64()))])

    (bytetext.bounded_batches(made).repartitionByRange(*order).sortWithinPartitions(*order).select("conversation", "role", "text")
     .mapInArrow(cut, f"conversation {kind}, block bigint, roles array<string>, texts array<string>, digests array<bigint>")
     .write.parquet(folder))
    return spark.read.parquet(folder)


def _stitched(stored: DataFrame, folder: str) -> DataFrame:
    """For blocks of conversations of several: turns repeated from earlier blocks, the costs behind and the state before."""
    spark = stored.sparkSession
    several = stored.groupBy("conversation").agg(F.collect_list("block").alias("b")).where(F.size("b") > 1).select(F.explode("b").alias("block"))
    long = stored.join(several, "block")
    digest = long.select("conversation", "block", F.explode(F.array_distinct("digests")).alias("digest"))
    first = F.min("block").over(Window.partitionBy("conversation", "digest"))
    repeated = digest.withColumn("first", first).where("first < block").groupBy("block").agg(F.collect_list("digest").alias("repeated"))
    long = long.join(repeated, "block", "left")
    kind = stored.schema["conversation"].dataType.simpleString()

    def transfers(batches):
        for batch in batches:
            rows = [{"conversation": b["conversation"], "block": b["block"], "costs": start.T.ravel().tolist(), "last": b["roles"][-1][:1]}
                    for b, _, _, _, _, start in _solve(batch.to_pylist(), 4)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("conversation", batch.schema.field("conversation").type), ("block", pa.int64()),
                                                              ("costs", pa.list_(pa.int64())), ("last", pa.string())]))

    def backwards(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        costs, v, before = [], _END, [None, *table.column("last").to_pylist()[:-1]]
        for flat in reversed(table.column("costs").to_pylist()):
            costs.append(v.tolist())
            v = (np.array(flat).reshape(4, 4) + v).min(axis=1)
        return pa.table({"block": table.column("block"), "costs_after": pa.array(costs[::-1], pa.list_(pa.int64())),
                         "role_before": pa.array(before, pa.string()),
                         "final": pa.array([False] * (len(costs) - 1) + [True])})

    ways = long.mapInArrow(transfers, f"conversation {kind}, block bigint, costs array<bigint>, last string")
    (ways.groupBy("conversation").applyInArrow(backwards, "block bigint, costs_after array<bigint>, role_before string, final boolean")
     .join(repeated, "block", "left").write.parquet(f"{folder}/costs"))
    known = spark.read.parquet(f"{folder}/costs")

    def exits(batches):
        for batch in batches:
            rows = [{"conversation": b["conversation"], "block": b["block"],
                     "exits": [trace(own, before.tolist(), after.tolist(), s, False)[2] for s in range(4)]}
                    for b, own, _, before, after, _ in _solve(batch.to_pylist())]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("conversation", batch.schema.field("conversation").type), ("block", pa.int64()),
                                                              ("exits", pa.list_(pa.int64()))]))

    def forwards(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        states = [0]
        for way in table.column("exits").to_pylist():
            states.append(way[states[-1]])
        return pa.table({"block": table.column("block"), "state": pa.array(states[:-1], pa.int64())})

    states = stored.join(known, "block").mapInArrow(exits, f"conversation {kind}, block bigint, exits array<bigint>").groupBy(
        "conversation").applyInArrow(forwards, "block bigint, state bigint")
    known.join(states, "block").write.parquet(f"{folder}/states")
    return spark.read.parquet(f"{folder}/states")


def repair(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest repair of every conversation, in order of turn (nulls first), then role and text.

    Blank turns and repeats of an earlier role and text must go; a turn whose
    last character isn't a full stop, exclamation or question mark is
    truncated and costs more unless it is deleted.  One row per block, and a
    conversation has one block unless it is very long: (conversation, block,
    whole, blank, duplicate, truncated, illegal, cost, edits, repaired).
    ``edits`` has one letter per edit (Keep, Rerole, Delete, Insert), and
    ``repaired`` holds the new turns.  Null roles and texts count as empty;
    rows without a conversation are one conversation; other columns are ignored.
    """
    spark = rows.sparkSession
    folder = config.run_folder(spark, "conversations")
    stored = _blocks(rows, conversation, turn, role, text, f"{folder}/blocks")
    known = _stitched(stored, folder)
    kind = stored.schema["conversation"].dataType.simpleString()
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def write(batches):
        for batch in batches:
            found = []
            for b, own, faults, before, after, _ in _solve(batch.to_pylist()):
                whole = b["state"] is None
                edits, cost, _ = trace(own, before.tolist(), after.tolist(), b["state"] or 0, whole or b["final"])
                first = [r[:1] for r in ([] if b["role_before"] is None else [b["role_before"]]) + b["roles"]]
                illegal = sum(x + y not in ("su", "ua", "au") for x, y in zip(first, first[1:]))
                found.append({"conversation": b["conversation"], "block": b["block"], "whole": whole, "edits": edits,
                              "repaired": _apply(edits, b["roles"], b["texts"], b["state"] or 0),
                              **dict(zip(counts, [*faults, illegal, cost]))})
            yield pa.RecordBatch.from_pylist(found, pa.schema(
                [("conversation", batch.schema.field("conversation").type), ("block", pa.int64()), ("whole", pa.bool_()),
                 *[(c, pa.int64()) for c in counts], ("edits", pa.string()), ("repaired", turns)]))

    columns = (f"conversation {kind}, block bigint, whole boolean, {', '.join(f'{c} bigint' for c in counts)}, edits string, "
               "repaired array<struct<role:string,text:string>>")
    return stored.join(known, "block", "left").mapInArrow(write, columns).withColumnRenamed("conversation", conversation)


def _apply(edits: str, roles: list[str], texts: list[str], state: int) -> list[dict]:
    """The turns after the edits, of which all but a kept one take the role that is due."""
    made, i = [], 0
    for edit in edits:
        due = "assistant" if state == 2 else "user"
        if edit == "K":
            made.append({"role": roles[i], "text": texts[i]})
            state = _KEPT[roles[i][0]][state]
        elif edit != "D":
            made.append({"role": due, "text": "" if edit == "I" else texts[i]})
            state = _NEXT[state]
        i += edit != "I"
    return made
