"""Repair of conversation structure: the cheapest edits after which roles alternate and no turn is blank or repeated.

Edits are found by depth-first branch and bound over (turn, last role). What the remaining turns cost at least cuts
branches that cannot reach the best solution so far, and a table per node cuts those that another way reached at no
higher cost. Branches are taken in the order of their edits' letters, so the first of several cheapest solutions wins.
Long conversations are searched a stretch at a time, keeping the best edits for each role the stretch can end in.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from .texts import stream

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: The last role so far: none yet, system, user, assistant; and the initial of the role that has to follow each.
NONE, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = "uuau"
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
#: Turns that are searched at a time.
STRETCH = 64
#: No stretch has to end in a role that costs so much more than its cheapest end: two inserted turns and a deleted one lead from any end to any other.
SWITCH = 2 * INSERT + DELETE
_WHITE = " \t\n\r\x0b\x0c"


class Turn(NamedTuple):
    """A turn to repair; ``text`` is None where the turn has to go."""

    turn: int | None
    role: str
    text: str | None
    fault: str | None
    illegal: bool

    def keeps(self, last: int) -> bool:
        """Whether the turn can stay as it is after the role ``last``."""
        first = self.role[:1]
        return self.text is not None and (first == FOLLOWS[last] or first == "s" and last == NONE)

    @property
    def flaw(self) -> int:
        return TRUNCATED if self.fault == "truncated" else 0

    @property
    def least(self) -> int:
        """What the turn costs at least, wherever it stands."""
        return DELETE if self.text is None else self.flaw + (0 if self.role[:1] in AFTER else REROLE)


class Ending(NamedTuple):
    """The best edits of a stretch that end in role ``last``, and which ending of the stretch before they follow."""

    before: int
    edits: str
    last: int
    cost: int


def first_guess(turns: list[Turn], start: Ending, final: bool) -> int:
    """The cost of a simple solution: keep what fits, change the role of what does not."""
    last, cost = start.last, start.cost
    for turn in turns:
        if turn.text is None:
            cost += DELETE
        else:
            keeps = turn.keeps(last)
            last = AFTER[turn.role[:1] if keeps else FOLLOWS[last]]
            cost += turn.flaw + (0 if keeps else REROLE)
    return cost + (INSERT * {SYSTEM: 2, USER: 1}.get(last, 0) if final else SWITCH)


def search(turns: list[Turn], starts: list[Ending], final: bool) -> list[Ending]:
    """The best edits of ``turns`` for each role they can end in, in the order of all edits so far.

    ``starts`` are the endings of the turns before, in that order too. Where ``final``, only the best complete
    solution is returned. Turns are inserted only before another turn or at the very end, so no solution's letters
    begin another one of the same cost.
    """
    rest = [0]
    for turn in reversed(turns):
        rest.append(rest[-1] + turn.least)
    rest.reverse()
    limit = first_guess(turns, min(starts, key=lambda s: s.cost), final)
    reached: dict[tuple[int, int], int] = {}
    found: dict[int, Ending] = {}
    stack = [(0, s.last, s.cost, k, "") for k, s in reversed(list(enumerate(starts)))]
    while stack:
        at, last, cost, before, edits = stack.pop()
        if cost + rest[at] > limit or cost >= reached.get((at, last), cost + 1):
            continue
        reached[at, last] = cost
        wanted = AFTER[FOLLOWS[last]]
        if at == len(turns):
            if not final or last in (NONE, ASSISTANT):
                found[last] = Ending(before, edits, last, cost)
                limit = min(limit, cost + (0 if final else SWITCH))
            if final:
                stack.append((at, wanted, cost + INSERT, before, edits + "I"))
            continue
        turn = turns[at]
        if turn.keeps(last):
            stack.append((at + 1, AFTER[turn.role[0]], cost + turn.flaw, before, edits + "K"))
        elif turn.text is not None:
            stack.append((at + 1, wanted, cost + REROLE + turn.flaw, before, edits + "R"))
        # The stack gives back the last entry first: D, I, K, R.
        stack.append((at, wanted, cost + INSERT, before, edits + "I"))
        stack.append((at + 1, last, cost + DELETE, before, edits + "D"))
    if final:
        return [min(found.values(), key=lambda e: (e.cost, e.before, e.edits))]
    return sorted(found.values())


class Conversation:
    """Takes the turns of one conversation in order and gives back its edits as soon as they are certain."""

    def __init__(self, key, stretch: int):
        self.key, self.stretch = key, stretch
        self.turns: list[Turn] = []
        self.open: list[tuple[list[Turn], list[Ending]]] = []  # stretches whose edits still depend on later turns
        self.starts, self.last, self.step = [Ending(0, "", NONE, 0)], NONE, 0

    def add(self, turn: Turn) -> Iterator[tuple]:
        self.turns.append(turn)
        if len(self.turns) > self.stretch:  # one more turn follows, so these are not the last ones
            yield from self.close(self.turns[:-1], final=False)
            self.turns = self.turns[-1:]

    def finish(self) -> Iterator[tuple]:
        return self.close(self.turns, final=True)

    def close(self, turns: list[Turn], final: bool) -> Iterator[tuple]:
        self.starts = search(turns, self.starts, final)
        self.open.append((turns, self.starts))
        ways, chosen = set(range(len(self.starts))), []
        for _, endings in reversed(self.open):
            chosen.append(ways)
            ways = {endings[k].before for k in ways}
        while chosen and len(chosen[-1]) == 1:  # all that is still possible begins with these edits
            done, endings = self.open.pop(0)
            yield from self.rows(done, endings[chosen.pop().pop()].edits)

    def rows(self, turns: list[Turn], edits: str) -> Iterator[tuple]:
        """One row per edit: key, step, edit, cost, turn, role, text, fault, illegal."""
        left = iter(turns)
        for edit in edits:
            turn = Turn(None, "", "", None, False) if edit == "I" else next(left)
            role = turn.role if edit in "KD" else NAMES[FOLLOWS[self.last]]
            if edit != "D":
                self.last = AFTER[role[0]]
            cost = {"K": 0, "D": DELETE, "I": INSERT, "R": REROLE}[edit] + (turn.flaw if edit != "D" else 0)
            text = None if edit == "D" else turn.text
            yield self.key, self.step, edit, cost, turn.turn, role, text, turn.fault, turn.illegal
            self.step += 1


def repair(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
           stretch: int = STRETCH) -> DataFrame:
    """The edits that repair each conversation at the least cost, one row per edit, in order.

    Afterwards a conversation is empty, or it is an optional system turn and then user and assistant turns in pairs.
    Edits: K keeps a turn (free), R makes it a user or an assistant turn (2), D deletes it (3; blank and repeated turns
    always go), I inserts an empty turn (2). A turn that stays without a closing full stop, exclamation or question
    mark costs 1 more. Of several cheapest solutions, the one whose letters come first is taken.

    Columns: conv_id, step, edit, cost, turn (null for inserted ones), role and text after the edit (text null where
    deleted), fault (the turn's first one: blank, duplicate, truncated), illegal (its role must not follow the role
    before it). The rows of a conversation follow each other in one partition.

    Turns are taken by ``turn``, nulls first, then by role and text. Null roles and texts count as empty; rows without
    a ``conv_id`` form a conversation. Repeated rows are repeated turns. An empty table gives no rows.
    """
    rows = turns.select(turns[conv_id].alias("conv_id"), turns[turn].cast("long").alias("turn"),
                        F.coalesce(turns[role], F.lit("")).alias("role"), F.coalesce(turns[text], F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.substring(F.rtrim("text", F.lit(_WHITE)), -1, 1)
    fault = (F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    goes = F.coalesce("fault", F.lit("")).isin("blank", "duplicate")
    rows = (rows.repartition("conv_id").withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "copy").drop("copy")
            .withColumn("text", F.when(~goes, F.col("text"))))

    def run(found: Iterator[tuple]) -> Iterator[tuple]:
        conversation, before = None, None
        for key, number, own_role, content, flaw in found:
            if conversation is None or conversation.key != key:
                if conversation is not None:
                    yield from conversation.finish()
                conversation, before = Conversation(key, stretch), None
            illegal = before is not None and before + own_role[:1] not in LEGAL_PAIRS
            before = own_role[:1]
            yield from conversation.add(Turn(number, own_role, content, flaw, illegal))
        if conversation is not None:
            yield from conversation.finish()

    text_type, long_type = StringType(), LongType()
    return stream(rows, StructType([
        StructField("conv_id", rows.schema["conv_id"].dataType), StructField("step", long_type), StructField("edit", text_type),
        StructField("cost", long_type), StructField("turn", long_type), StructField("role", text_type),
        StructField("text", text_type), StructField("fault", text_type), StructField("illegal", BooleanType())]), run)


class Report:
    """Adds up the edits of one conversation."""

    def __init__(self, key):
        self.key, self.faults, self.illegal, self.cost = key, {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0
        self.first = self.last = None
        self.numbers, self.edits, self.digest, self.empty = 0, [], sha256(), True

    def add(self, edit: str, cost: int, turn: int | None, role: str, text: str | None, fault: str | None, illegal: bool) -> None:
        if fault:
            self.faults[fault] += 1
        self.illegal += illegal
        self.cost += cost
        self.edits.append(edit)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        if edit != "D":
            self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return self.key, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation from the edits that :func:`repair` returns.

    gaps: missing turn numbers between the first and the last; blank, duplicate, truncated: turns by their first
    fault; illegal: turns whose role must not follow the one before; cost; audit: the edits' letters;
    repaired_sha256: digest of the repaired turns as ``role:text`` lines.
    """
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        report = None
        for key, _, *edit in rows:
            if report is None or report.key != key:
                if report is not None:
                    yield report.row()
                report = Report(key)
            report.add(*edit)
        if report is not None:
            yield report.row()

    counts = [StructField(c, LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return stream(edits, StructType([edits.schema["conv_id"], *counts, StructField("audit", StringType()),
                                     StructField("repaired_sha256", StringType())]), run)
