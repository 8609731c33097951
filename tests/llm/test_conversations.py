"""Conversation repair, against a search through all repairs."""

import hashlib
import random
import re
from collections import defaultdict

from orbitload.llm import conversations

TURNS = "conv_id long, turn long, role string, text string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Smallest cost and, of those that cost as much, the first initials in ASCII order, over all edits."""
    best = (3 * len(turns), "D" * len(turns))

    def go_on(i, end, cost, initials, added):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns):
            if end in ("", "a"):
                best = min(best, (cost, initials))
        else:
            role, fault = turns[i]
            go_on(i + 1, end, cost + 3, initials + "D", 0)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role[:1] == NEXT[end] or (role[:1] == "s" and end == ""):
                    go_on(i + 1, role[:1], cost + extra, initials + "K", 0)
                go_on(i + 1, NEXT[end], cost + extra + 2, initials + "R", 0)
        if added < 2:
            go_on(i, NEXT[end], cost + 2, initials + "I", added + 1)

    go_on(0, "", 0, "", 0)
    return best


def made_up(seed):
    """Turns invented for the test: repeated, blank and cut-off texts under all kinds of roles."""
    draw = random.Random(seed)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    texts = ["Hello.", "Hello.", "yes", "No!", "", " \n", None, "Why?\t", "a.b"]
    return [(draw.choice([None, i, i, i + 1]), draw.choice(roles), draw.choice(texts)) for i in range(draw.randrange(9))]


def test_repairs_are_the_cheapest_of_all(spark):
    given = {seed: made_up(seed) for seed in range(300)}
    turns = spark.createDataFrame([(conv, *turn) for conv, some in given.items() for turn in some], TURNS).repartition(4)
    edits = conversations.repair(turns)
    made = defaultdict(list)
    for row in edits.collect():
        made[row.conv_id].append(row)
    results = {row.conv_id: row for row in conversations.summary(edits).collect()}
    for conv, some in given.items():
        if not some:
            assert conv not in results
            continue
        ordered = sorted(((t, r or "", x or "") for t, r, x in some), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
        faults, seen = [], set()
        for _, role, text in ordered:
            said = text.strip()
            faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
            seen.add((role, text))
        row, edited = results[conv], made[conv]
        assert (row.cost, row.audit) == cheapest([(r, f) for (_, r, _), f in zip(ordered, faults)])
        assert [(e.turn, e.role, e.text, e.fault) for e in edited if e.edit != "Insert"] == [(*o, f) for o, f in zip(ordered, faults)]
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        kept = [e for e in edited if e.edit != "Delete"]
        assert re.fullmatch("(s?(ua)+)?", "".join(e.new_role[0] for e in kept))
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{e.new_role}:{e.text}" for e in kept).encode()).hexdigest()
        numbers = {t for t, _, _ in ordered if t is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_edits_are_written_while_a_long_conversation_is_read():
    read = 0

    def turns():
        nonlocal read
        draw = random.Random(1)
        for read in range(1, 50_001):
            yield read, draw.choice(["user", "assistant"]), "x", None

    doubtful = written = 0
    for edit in conversations.repair_turns(turns()):
        written += edit[4] != conversations.INSERT
        doubtful = max(doubtful, read - written)
    assert written == 50_000 and doubtful < 100


def test_null_ids_clashing_columns_and_no_rows(spark):
    turns = spark.createDataFrame([(None, 0, "user", "Hi."), (None, 1, "assistant", "Hi."), (1, None, None, None)], TURNS).selectExpr("*", "1 AS edit", "2 AS fault")
    found = {row.conv_id: (row.audit, row.cost) for row in conversations.summary(conversations.repair(turns)).collect()}
    assert found == {None: ("KK", 0), 1: ("D", 3)}
    assert conversations.summary(conversations.repair(turns.limit(0))).count() == 0
