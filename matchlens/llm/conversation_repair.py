"""Repair of chat conversations so that they alternate: an optional system turn, then user and assistant in turns.

Turns may be lost, emptied, cut short, repeated or given to the wrong role. Each
row is kept, given to another role or deleted, and empty turns may be inserted;
the cheapest edits that give a well-formed conversation are searched with a
Viterbi pass over four states (nothing yet, after system, after user, after
assistant). Equally cheap edits are told apart by their letters, the smallest
string first.

The pass reads a conversation row by row. Its survivors, one per state, are
leaves of a tree of edits in which each edit counts its followers. Branches
without survivors vanish at once. As soon as all survivors descend from one
edit, everything up to it is final and leaves the memory, so a conversation of
any length is repaired with little more than its undecided end in memory. Ties
are decided on the whole of the undecided letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
BLANKS = " \t\n\r\v\f"
SENTENCE_ENDS = (".", "!", "?")
LEGAL_PAIRS = ("su", "ua", "au")

START, OPENED, ASKED, ANSWERED = range(4)
# The state after a role's initial, where that role may come next.
NEXT = {(START, "s"): OPENED, (START, "u"): ASKED, (OPENED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
# The role that may be assigned or inserted in each state, and the state that follows.
ASSIGNED = {START: ("user", ASKED), OPENED: ("user", ASKED), ASKED: ("assistant", ANSWERED), ANSWERED: ("user", ASKED)}
# Undecided edits held before the tree is searched for final ones.
LEAST_UNDECIDED = 32

TURN_SCHEMA = "conv_id string, position long, edit string, role string, text string"
REPORT_SCHEMA = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired_sha256 string")


class Edit:
    """One edit of the tree; ``followers`` counts the edits and survivors that build on it."""

    __slots__ = ("before", "letter", "turn", "followers", "number")

    def __init__(self, before: Edit | None, letter: str = "", turn: tuple[str, str] | None = None):
        self.before, self.letter, self.turn, self.followers = before, letter, turn, 0
        self.number = before.number + 1 if before else 0
        if before:
            before.followers += 1


def _letters_since_parting(a: Edit, b: Edit) -> tuple[str, str]:
    """The letters of two edits' paths from their last common edit on."""
    paths: tuple[list[str], list[str]] = ([], [])
    while a is not b:
        if a.number >= b.number:
            paths[0].append(a.letter)
            a = a.before
        else:
            paths[1].append(b.letter)
            b = b.before
    return "".join(reversed(paths[0])), "".join(reversed(paths[1]))


class Repair:
    """Searches the cheapest edits of one conversation; ``settled`` gets each final edit, role and text in order."""

    def __init__(self, settled: Callable[[str, str, str], None]):
        self.settled = settled
        self.root = Edit(None)
        self.root.followers = 1
        self.best: dict[int, tuple[int, Edit]] = {START: (0, self.root)}
        self.state, self.most_undecided = START, LEAST_UNDECIDED
        self._insert(self.best)

    def _offer(self, best: dict, state: int, cost: int, edit: Edit) -> None:
        """Let an edit survive in its state if it is cheaper, or as cheap with smaller letters."""
        edit.followers += 1
        if state in best:
            other_cost, other = best[state]
            if cost == other_cost:
                mine, others = _letters_since_parting(edit, other)
                wins = mine < others
            else:
                wins = cost < other_cost
            self._drop(other if wins else edit)
            if not wins:
                return
        best[state] = cost, edit

    @staticmethod
    def _drop(edit: Edit) -> None:
        """Forget a survivor, with the edits before it that nothing else builds on."""
        edit.followers -= 1
        while not edit.followers and edit.before:
            edit = edit.before
            edit.followers -= 1

    def _insert(self, best: dict) -> None:
        """Offer inserted turns after the given survivors; two in a row reach every state that more would."""
        for state in (START, OPENED, ANSWERED, ASKED):
            if state in best:
                cost, edit = best[state]
                self._offer(best, ASSIGNED[state][1], cost + COST[INSERT], Edit(edit, INSERT))

    def add(self, role: str, text: str, deleted: bool, truncated: bool) -> None:
        best: dict[int, tuple[int, Edit]] = {}
        for state, (cost, edit) in self.best.items():
            self._offer(best, state, cost + COST[DELETE], Edit(edit, DELETE))
            if deleted:
                continue
            extra = cost + TRUNCATED_COST * truncated
            if (state, role[:1]) in NEXT:
                self._offer(best, NEXT[state, role[:1]], extra + COST[KEEP], Edit(edit, KEEP, (role, text)))
            self._offer(best, ASSIGNED[state][1], extra + COST[REROLE], Edit(edit, REROLE, (role, text)))
        self._insert(best)
        for state in (START, OPENED):
            # A complete conversation can go on like these, but for a system turn that it would have to delete.
            if state in best and best[state][0] > best[ANSWERED][0] + COST[DELETE]:
                self._drop(best.pop(state)[1])
        for _, edit in self.best.values():
            self._drop(edit)
        self.best = best
        edit = next(iter(best.values()))[1]
        if edit.number - self.root.number > self.most_undecided:
            self._settle(edit)
            self.most_undecided = max(LEAST_UNDECIDED, 2 * (edit.number - self.root.number))

    def _settle(self, survivor: Edit) -> None:
        """Hand over the edits that all survivors share."""
        path = []
        while survivor is not self.root:
            path.append(survivor)
            survivor = survivor.before
        while path and self.root.followers == 1:
            self.root = path.pop()
            self.root.before = None
            self._hand_over(self.root)

    def _hand_over(self, edit: Edit) -> None:
        role, text = edit.turn or ("", "")
        if edit.letter in (REROLE, INSERT):
            role, self.state = ASSIGNED[self.state]
        elif edit.letter == KEEP:
            self.state = NEXT[self.state, role[:1]]
        self.settled(edit.letter, role, text)
        edit.turn = None

    def finish(self) -> int:
        """Settle the best well-formed conversation and return its cost."""
        ends: dict[int, tuple[int, Edit]] = {}
        for state in (START, ANSWERED):
            if state in self.best:
                self._offer(ends, START, *self.best[state])
        for _, edit in self.best.values():
            self._drop(edit)
        cost, edit = ends[START]
        self._settle(edit)
        return cost


class Conversation:
    """Faults, repair and digest of one conversation, read row by row in the order of its turns."""

    def __init__(self, conv_id: str | None, settled: Callable[[str, str, str], None] | None = None):
        self.conv_id, self.listener = conv_id, settled
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.distinct_turns = 0
        self.first_turn = self.last_turn = self.last = None
        self.audit: list[str] = []
        self.digest, self.separator = hashlib.sha256(), b""
        self.repair = Repair(self._settled)

    def _settled(self, letter: str, role: str, text: str) -> None:
        if self.listener:
            self.listener(letter, role, text)
        else:
            self.audit.append(letter)
        if letter != DELETE:
            self.digest.update(self.separator + f"{role}:{text}".encode())
            self.separator = b"\n"

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.distinct_turns = turn, self.distinct_turns + 1
        if self.last and self.last[1][:1] + role[:1] not in LEGAL_PAIRS:
            self.illegal += 1
        shown = text.rstrip(BLANKS)
        fault = ("blank" if not shown else "duplicate" if repeated or self.last == (turn, role, text)
                 else "truncated" if not shown.endswith(SENTENCE_ENDS) else None)
        if fault:
            self.faults[fault] += 1
        self.last = (turn, role, text)
        self.repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def report(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.distinct_turns if self.distinct_turns else 0
        cost = self.repair.finish()
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, cost, "".join(self.audit), self.digest.hexdigest())


def _conversations(batches: Iterator[pd.DataFrame], start: Callable[[str | None], Conversation]) -> Iterator[Conversation | None]:
    """Feed sorted rows to their conversations; yields each one at its end, and None after every batch."""
    now = None
    for batch in batches:
        for conv_id, turn, role, text, repeated in batch.itertuples(index=False, name=None):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    yield now
                now = start(conv_id)
            now.add(None if turn is None else int(turn), role, text, repeated)
        yield None
    if now is not None:
        yield now


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns, rows = [part.split()[0] for part in REPORT_SCHEMA.split(", ")], []
    for done in _conversations(batches, Conversation):
        if done:
            rows.append(done.report())
        else:
            yield pd.DataFrame(rows, columns=columns)
            rows = []
    yield pd.DataFrame(rows, columns=columns)


def _turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns, rows = [part.split()[0] for part in TURN_SCHEMA.split(", ")], []

    def start(conv_id: str | None) -> Conversation:
        position = iter(range(1 << 62))

        def settled(letter: str, role: str, text: str) -> None:
            if letter != DELETE:
                rows.append((conv_id, next(position), letter, role, text))

        return Conversation(conv_id, settled)

    for done in _conversations(batches, start):
        if done:
            done.report()
        else:
            yield pd.DataFrame(rows, columns=columns)
            rows.clear()
    yield pd.DataFrame(rows, columns=columns)


def _ordered(turns: DataFrame) -> DataFrame:
    """Rows by conversation and turn, each with whether an earlier turn has the same role and text."""
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    keyed = rows.withColumn("said", F.sha2(F.concat_ws("\n", F.sha2("role", 256), F.sha2("text", 256)), 256))
    first = keyed.groupBy(F.col("conv_id").alias("conversation"), "said").agg(
        F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
    later = F.col("turn").isNotNull() & (~F.col("first.col1") | (F.col("turn") > F.col("first.turn")))
    marked = keyed.join(first, (keyed.said == first.said) & keyed.conv_id.eqNullSafe(first.conversation)).select(
        "conv_id", F.col("turn").cast("string").alias("turn"), "role", "text", later.alias("repeated"), F.col("turn").alias("place"))
    return marked.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("place").asc_nulls_first(), "role", "text").drop("place")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position from 0, edit (K, R or I), role and text of every turn.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Rows
    count in the order of their turn, those without one first, and by role and
    text within a turn. Rows without text, and rows whose role and text occur
    earlier in their conversation, are deleted; repeated rows are such rows. Null
    roles and texts count as a blank. Rows without a conv_id form one
    conversation. An empty table gives no rows.

    A conversation's rows are sorted by Spark, on disk if need be, and pass
    through one task; only undecided edits are held in memory.
    """
    kind = turns.schema["conv_id"].dataType
    return _ordered(turns).mapInPandas(_turns, TURN_SCHEMA).withColumn("conv_id", F.col("conv_id").cast(kind))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and repair of each conversation, rows being read as in ``repaired_turns``.

    Returns conv_id; gaps (missing turn numbers between the first and the last);
    blank, duplicate and truncated (rows by their first fault); illegal (neighbours
    whose roles may not follow each other); cost; audit (the letters of all edits:
    K keep, R other role, D delete, I insert) and repaired_sha256 (of the
    ``role:text`` lines). ``conversations`` may name further conv_id values, which
    get a row with zeros, an empty audit and the digest of an empty text.
    """
    kind = turns.schema["conv_id"].dataType
    found = _ordered(turns).mapInPandas(_report, REPORT_SCHEMA)
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("string").alias("asked")).distinct()
        found = ids.join(found, F.col("asked").eqNullSafe(F.col("conv_id")), "left").drop("conv_id") \
            .withColumnRenamed("asked", "conv_id").fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    return found.withColumn("conv_id", F.col("conv_id").cast(kind))
