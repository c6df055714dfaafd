"""Conversation repair on chat turns made up for the tests, against an exhaustive search over all edits."""

import heapq
import random

from matchlens.llm import conversation_repair
from matchlens.llm.conversation_repair import Conversation, repair_report, repaired_turns

MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def cheapest(rows):
    """Least (cost, letters) over every sequence of edits, cheapest first."""
    heap, best = [(0, "", 0, 0)], None
    while True:
        cost, letters, i, state = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if i == len(rows) and state in (0, 3):
            best = min(best or (cost, letters), (cost, letters))
        assigned = 3 if state == 2 else 2
        heapq.heappush(heap, (cost + 3, letters + "I", i, assigned))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, state))
            if text:
                extra = 0 if text.endswith(".") else 3
                heapq.heappush(heap, (cost + 3 + extra, letters + "R", i + 1, assigned))
                if (state, role[0]) in MOVES:
                    heapq.heappush(heap, (cost + extra, letters + "K", i + 1, MOVES[state, role[0]]))


def repaired(rows):
    conversation = Conversation("made up")
    for i, (role, text) in enumerate(rows):
        conversation.add(i, role, text and f"{i}{text}", False)
    return conversation.report()


def test_repair_equals_an_exhaustive_search(monkeypatch):
    monkeypatch.setattr(conversation_repair, "LEAST_UNDECIDED", 1)
    rng = random.Random(4)
    for _ in range(3000):
        rows = [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice([".", ".", "x", ""])) for _ in range(rng.randint(0, 6))]
        assert repaired(rows)[6:8] == cheapest(rows), rows


def test_memory_holds_only_the_undecided_end():
    rng, conversation, most = random.Random(5), Conversation("made up"), 0
    for i in range(20_000):
        conversation.add(i, rng.choice(["user", "assistant", "system"]), rng.choice(["a.", "b", "", f"c{i}."]), False)
        repair = conversation.repair
        most = max(most, max(edit.number for _, edit in repair.best.values()) - repair.root.number)
    assert len(conversation.report()[7]) >= 20_000 and most < 200


def test_odd_rows(spark):
    rows = [(1, 0, "user", "hi."), (1, 0, "user", "hi."), (1, 2, "assistant", "hello."), (1, None, "system", "be kind."),
            (2, 0, None, None), (None, 0, "user", "why?"), (3, 1, "assistant", "yes."), (3, 5, "assistant", "yes.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r["conv_id"]: tuple(r)[1:8] for r in repair_report(turns, spark.createDataFrame([(9,)], "conv_id long")).collect()}
    assert found == {9: (0, 0, 0, 0, 0, 0, "")}
    found = {r["conv_id"]: tuple(r)[1:8] for r in repair_report(turns).collect()}
    assert found == {1: (1, 0, 1, 0, 1, 4, "KKDK"), 2: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 3, "KI"),
                     3: (3, 0, 1, 0, 1, 7, "IKD")}
    kept = [tuple(r) for r in repaired_turns(turns.where("conv_id = 1")).collect()]
    assert kept == [(1, 0, "K", "system", "be kind."), (1, 1, "K", "user", "hi."), (1, 2, "K", "assistant", "hello.")]
    assert repair_report(turns.where("false")).count() == repaired_turns(turns.where("false")).count() == 0
