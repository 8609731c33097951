"""Repair of conversations whose turns were lost, emptied, repeated, cut off or given a wrong role.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation, from a user turn to an assistant turn. Turns
are kept, given the other role, deleted or inserted, at the smallest total
cost; among equally cheap repairs the one whose edits' initials come first in
ASCII order is taken.

The search is a Viterbi pass over the turns with one survivor for each kind of
turn that the repaired part can end with. Survivors form a tree of edits with
counts of the nodes that stand on each: branches without a survivor are freed at once, and as
soon as all survivors share an ancestor the edits up to it are final and
written. So memory holds just the turns still in doubt, however long the
conversation is. Two survivors that cost the same compare by all of their
edits since they parted; since each turn settles that order once, it is kept as
a rank instead of being read from the tree again.

Turns are read in order of ``turn`` (nulls first), equal ones by role and text.
A null role or text is an empty one, a null conversation id is a conversation
of its own. Repeated rows are repeated turns. Other columns are left out.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "Keep", "Rerole", "Delete", "Insert"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF = 1  # for a truncated turn that stays
# What a repaired conversation can end with so far, and what may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
SOUND = {"su", "ua", "au"}
# What it costs at most to go on from one state as if from another. A survivor dearer than that is given up:
# otherwise the one that deletes every turn would keep all others from sharing an ancestor.
SWITCH = {
    START: {SYSTEM: 0, USER: 2, ASSISTANT: 0},
    SYSTEM: {START: 4, USER: 2, ASSISTANT: 4},
    USER: {START: 5, SYSTEM: 2, ASSISTANT: 2},
    ASSISTANT: {START: 3, SYSTEM: 0, USER: 2},
}
ROWS = 4096  # edits in a batch
EDITS = "turn long, role string, text string, fault string, edit string, new_role string"
FINDINGS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


class Node:
    """Edits at one turn, after those of ``parent``. As many nodes as are in ``children`` stand on it."""

    __slots__ = ("parent", "edits", "children")

    def __init__(self, parent: Node | None, edits: list[tuple]):
        self.parent, self.edits, self.children = parent, edits, []
        if parent:
            parent.children.append(self)

    def release(self) -> None:
        """Free this node, and those before it, as far as nothing stands on them."""
        node = self
        while not node.children and node.parent:
            node.parent.children.remove(node)
            node = node.parent


def inserted(state: int) -> tuple:
    return None, None, "", None, INSERT, ROLES[state]


def choices(state: int, turn: tuple) -> Iterator[tuple[int, int, str, list[tuple]]]:
    """``state, cost, initials, edits`` for each way to take a turn.

    One insertion before a turn can be of use, not before a deleted one: after it, it costs the same and sorts first.
    """
    _, role, _, fault = turn
    yield state, COST[DELETE], "D", [(*turn, DELETE, None)]
    if fault in ("blank", "duplicate"):
        return
    own, extra, edits, initials = INITIALS.get(role[:1]), CUT_OFF * (fault == "truncated"), [], ""
    for _ in range(2):
        following = FOLLOWS[state]
        if own == following or (own == SYSTEM and state == START):
            yield own, extra, initials + "K", [*edits, (*turn, KEEP, role)]
        yield following, extra + COST[REROLE], initials + "R", [*edits, (*turn, REROLE, ROLES[following])]
        state, extra, edits, initials = following, extra + COST[INSERT], [inserted(following)], "I"


def ending(state: int) -> list[tuple]:
    """Insertions that complete a conversation."""
    edits = []
    while state not in COMPLETE:
        state = FOLLOWS[state]
        edits.append(inserted(state))
    return edits


def repair_turns(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Edits of one conversation, from its turns ``(turn, role, text, fault)`` in order."""
    root = Node(None, [])
    survivors = {START: (0, 0, root)}  # state: cost, rank among all survivors by their edits' initials, last node
    for turn in turns:
        best: dict[int, tuple] = {}
        for state, (cost, rank, node) in survivors.items():
            for after, more, initials, edits in choices(state, turn):
                found = cost + more, rank, initials, node, edits
                if after not in best or found[:3] < best[after][:3]:
                    best[after] = found
        best = {state: found for state, found in best.items()
                if all(found[0] <= best[other][0] + SWITCH[other][state] for other in best if other != state)}
        before = [node for _, _, node in survivors.values()]
        survivors = {state: (best[state][0], rank, Node(*best[state][3:]))
                     for rank, state in enumerate(sorted(best, key=lambda state: best[state][1:3]))}
        for node in before:
            node.release()
        while len(root.children) == 1:
            yield from root.edits
            root = root.children[0]
            root.parent = None
    state = min(survivors, key=lambda state: (survivors[state][0] + COST[INSERT] * len(ending(state)), survivors[state][1]))
    path, node = [], survivors[state][2]
    while node:
        path.append(node.edits)
        node = node.parent
    for edits in reversed(path):
        yield from edits
    yield from ending(state)


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batched(found: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(found, ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), schema.types)], schema.names)


def by_conversation(turns: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], new_columns: str) -> DataFrame:
    """The rows that ``work`` makes of each conversation's rows, which stand together in ``turns``."""
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(new_columns)])
    kinds = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batched(((conv, *found) for conv, group in groupby(rows(batches), lambda row: row[0])
                        for found in work(row[1:] for row in group)), kinds)

    return turns.mapInArrow(run, schema)


def repair(turns: DataFrame) -> DataFrame:
    """All edits, in order: each turn with its first ``fault``, its ``edit`` and, unless deleted, its ``new_role``; and the turns inserted."""
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    # One exchange serves both orders.
    dealt = turns.select("conv_id", F.col("turn").cast("long"), role, text).repartition("conv_id")
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    said = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    fault = F.when(said == "", "blank").when(F.col("repeated"), "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    judged = dealt.withColumn("repeated", repeated).withColumn("fault", fault).drop("repeated")
    return by_conversation(judged.sortWithinPartitions("conv_id", "turn", "role", "text"), repair_turns, EDITS)


def findings(edits: Iterator[tuple]) -> Iterator[tuple]:
    """What :func:`summary` tells of one conversation."""
    counts, illegal, cost, initials, digest = Counter(), 0, 0, [], hashlib.sha256()
    first = last = previous = None
    distinct = repaired = 0
    for turn, role, text, fault, edit, new_role in edits:
        initials.append(edit[0])
        cost += COST[edit] + CUT_OFF * (fault == "truncated" and edit != DELETE)
        if edit != INSERT:
            counts[fault] += 1
            illegal += previous is not None and previous + role[:1] not in SOUND
            previous = role[:1]
            if turn is not None:
                distinct += turn != last
                first, last = turn if first is None else first, turn
        if edit != DELETE:
            digest.update(f"{chr(10) * (repaired > 0)}{new_role}:{text}".encode())
            repaired += 1
    gaps = last - first + 1 - distinct if distinct else 0
    yield gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, "".join(initials), digest.hexdigest()


def summary(edits: DataFrame) -> DataFrame:
    """For each conversation of :func:`repair`, whose order is kept: missing turn numbers, faults, neighbours of roles
    that may not follow each other, the repair's cost, its edits' initials and a digest of the repaired turns."""
    return by_conversation(edits, findings, FINDINGS)
