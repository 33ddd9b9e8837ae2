"""Repair of conversations whose turns got lost, emptied, cut short, repeated or mislabelled.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn. Turns may be kept, given another role, deleted or inserted, each at
a cost, and the cheapest repair is wanted.

What a repair costs depends only on the turns' roles and faults, a letter each: the
conversation's signature. Signatures are sorted from their ends, so that those with
the same ending follow each other, and form a graph in which every ending is one
node, shared by all conversations that close like that. The cost from there to the
end and the first edit of the best repair are worked out once per node and
grammar state; the edits that follow are those of the next node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
#: What each edit costs; a kept or rerolled turn that is cut short costs one more.
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED = 1
# Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a new user or assistant turn leads to: what is due in each state.
DUE = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: The state after a kept turn, by the turn's letter and the state before.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "o": {}}
#: Letter of a turn that has to go. Other letters tell the role: s, u, a, or o for any other; upper case if the turn is cut short.
FAULTY = "x"

_TURNS = "array<struct<edit:string,turn:int,role:string>>"
_FAULTS = "struct<signature:string,blank:long,duplicate:long,truncated:long,illegal:long>"


@dataclass(frozen=True)
class Node:
    """One ending: by grammar state, the cost to the end and the first edit of the best repair with the state after it."""

    turns: int
    following: Node | None
    cost: tuple[int, ...]
    edit: tuple[str, ...]
    after: tuple[int, ...]


def _with_inserts(turns: int, following: Node | None, best: list[tuple[float, str, int]]) -> Node:
    """Allow inserted turns before ``best``, the best edits of the next turn by state; of equal costs the first letter stays."""
    insert = COSTS[INSERT]
    # A user and an assistant turn in a row lead back to the same state, so one of them is enough there.
    pair = {state: min(best[state], (insert + best[DUE[state]][0], INSERT, DUE[state])) for state in (USER, ASSISTANT)}
    final = [min(best[state], (insert + pair[USER][0], INSERT, USER)) for state in (START, SYSTEM)] + [pair[USER], pair[ASSISTANT]]
    cost, edit, after = zip(*final)
    return Node(turns, following, cost, edit, after)


#: No turn is left: fine before the first turn or after an assistant's.
END = _with_inserts(0, None, [(0, "", START), (np.inf, "", SYSTEM), (np.inf, "", USER), (0, "", ASSISTANT)])


def before(letter: str, following: Node) -> Node:
    """The node of ``letter`` followed by the ending ``following``."""
    best = []
    for state in (START, SYSTEM, USER, ASSISTANT):
        options = [(COSTS[DELETE] + following.cost[state], DELETE, state)]
        if letter != FAULTY:
            more = TRUNCATED if letter.isupper() else 0
            options.append((COSTS[REROLE] + more + following.cost[DUE[state]], REROLE, DUE[state]))
            kept = KEPT[letter.lower()].get(state)
            if kept is not None:
                options.append((COSTS[KEEP] + more + following.cost[kept], KEEP, kept))
        best.append(min(options))
    return _with_inserts(following.turns + 1, following, best)


def edits(node: Node) -> list[tuple[str, int | None, str | None]]:
    """The best repair from the first turn on: each edit, the turn it takes and the role it gives."""
    out, state, total = [], START, node.turns
    while node is not None:
        edit, after = node.edit[state], node.after[state]
        if not edit:
            break
        taken = None if edit == INSERT else total - node.turns
        out.append((edit, taken, ROLE_NAMES[after] if edit in (INSERT, REROLE) else None))
        state = after
        if edit != INSERT:
            node = node.following
    return out


class Endings:
    """The nodes on the way from the end to the start of the latest signature.

    Signatures sorted from their ends never come back to an ending once it is left, so
    only the nodes of one signature are held, and each node is built once.
    """

    def __init__(self) -> None:
        self._letters: list[str] = []
        self._nodes = [END]

    def node(self, signature: str) -> Node:
        common = 0
        for old, new in zip(self._letters, reversed(signature)):
            if old != new:
                break
            common += 1
        del self._letters[common:], self._nodes[common + 1:]
        for letter in signature[len(signature) - common - 1::-1] if common < len(signature) else "":
            self._letters.append(letter)
            self._nodes.append(before(letter, self._nodes[-1]))
        return self._nodes[-1]


def signatures(turns: pa.ListArray) -> pa.StructArray:
    """Signature and fault counts of each list of turns (structs of turn, role and text), in order.

    A turn's first fault counts: no text, the role and text of an earlier turn, or
    no closing ``.``, ``!`` or ``?``.
    """
    flat = turns.flatten()
    sizes = pc.fill_null(pc.list_value_length(turns), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    own = np.repeat(np.arange(len(turns)), sizes)
    role, text = pc.struct_field(flat, "role"), pc.fill_null(pc.struct_field(flat, "text"), "")
    blank = ~pc.match_substring_regex(text, r"[^ \t-\r]").to_numpy(zero_copy_only=False)
    closed = pc.match_substring_regex(text, r"[.!?][ \t-\r]*$").to_numpy(zero_copy_only=False)
    roles = pc.fill_null(pc.dictionary_encode(role).indices, -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    texts = pc.dictionary_encode(text).indices.to_numpy(zero_copy_only=False).astype(np.int64)
    said = np.stack([own, roles, texts])
    order = np.lexsort(said[::-1])
    again = np.zeros(len(own), bool)
    again[order[1:]] = (said[:, order[1:]] == said[:, order[:-1]]).all(axis=0)
    duplicate = again & ~blank
    truncated = ~(blank | duplicate | closed)

    letter = np.full(len(own), "o")
    initial = pc.fill_null(pc.utf8_slice_codeunits(role, 0, 1), "").to_numpy(zero_copy_only=False)
    for known in "sua":
        letter[initial == known] = known
    pair = np.char.add(letter[:-1], letter[1:])
    wrong = np.append(~np.isin(pair, ["su", "ua", "au"]) & (own[:-1] == own[1:]), False)[:len(own)]
    signature = np.where(blank | duplicate, FAULTY, np.where(truncated, np.char.upper(letter), letter))
    joined = pa.Array.from_buffers(pa.string(), len(turns), [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer("".join(signature.tolist()).encode())])

    def count(flags: np.ndarray) -> pa.Array:
        return pa.array(np.bincount(own[flags], minlength=len(turns)).astype(np.int64))

    return pa.StructArray.from_arrays([joined, count(blank), count(duplicate), count(truncated), count(wrong)],
                                      ["signature", "blank", "duplicate", "truncated", "illegal"])


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of each signature; they arrive sorted from their ends."""
    endings = Endings()
    kind = pa.list_(pa.struct([("edit", pa.string()), ("turn", pa.int32()), ("role", pa.string())]))
    last, plan = None, []
    for batch in batches:
        costs, plans = [], []
        for signature in batch.column("signature").to_pylist():
            if signature != last:
                node, last = endings.node(signature), signature
                plan = [dict(zip(("edit", "turn", "role"), e)) for e in edits(node)]
            costs.append(int(node.cost[START]))
            plans.append(plan)
        kept = [batch.column(name) for name in ("id", "blank", "duplicate", "truncated", "illegal")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(costs, pa.int64()), pa.array(plans, kind)],
                                         ["id", "blank", "duplicate", "truncated", "illegal", "cost", "edits"])


def repair_conversations(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the
    turns with such a fault, ``illegal`` the neighbours whose roles cannot follow each
    other. ``edits`` lists the repair of lowest ``cost``; ``audit`` holds its letters (of
    equally cheap ones the first in ASCII order), and ``repaired`` the resulting turns.

    Turns are taken by turn number, missing ones first, then by role and text. A null
    text is blank, a null role fits nowhere, rows without a key form a conversation, and
    an empty table gives no rows. Other columns are not read. A conversation is one
    record, like a document, and has to fit into a task's memory with all its turns.
    """
    # A struct also groups and joins the rows whose key is null.
    said = F.struct(F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    whole = rows.select(F.struct(F.col(key).alias("key")).alias("id"), said.alias("said")).groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    @F.arrow_udf(_FAULTS)
    def judge(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield signatures(part)

    # Sorted from the end; the key splits a signature that very many conversations share.
    judged = whole.select("id", judge("turns").alias("found")).select("id", "found.*").withColumn("_ending", F.reverse("signature"))
    plans = (judged.repartitionByRange("_ending", "id").sortWithinPartitions("_ending").drop("_ending")
             .mapInArrow(_plan, f"id {judged.schema['id'].dataType.simpleString()}, blank long, duplicate long, truncated long, illegal long, cost long, edits {_TURNS}"))

    numbers = F.array_compact(F.transform("turns", lambda t: t["turn"]))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0))

    def edited(edit):
        old = F.get(F.col("turns"), edit["turn"])
        return F.struct(F.coalesce(edit["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    repaired = F.transform(F.filter("edits", lambda e: e["edit"] != DELETE), edited)
    return whole.join(plans, "id").select(
        F.col("id.key").alias(key), gaps.cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join(F.transform("edits", lambda e: e["edit"]), "").alias("audit"), "edits", repaired.alias("repaired"))
