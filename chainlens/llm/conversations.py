"""Repair conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation has an optional system turn, then user and assistant turns in
pairs. The ways to edit a faulty one form a lattice: its nodes are places between rows, each with what
the roles so far allow next, and its edges are edits. The cheapest repair is found from both ends at once.

Only a short code of each row takes part in the search. A conversation of very many rows is searched in
pieces, from each state to each other, and the pieces are put together in pairs; texts are streamed in order and never gathered.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.rows import map_rows
from chainlens.session import staged

#: What each edit costs. A row that is cut off costs one more unless it is deleted.
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2

#: States: nothing yet, a system turn, a user turn last, an assistant turn last. Which role leads from one to another.
ROLES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
STATES, SOUND = range(4), (0, 3)

#: Rows that are searched as a whole.
PIECE = 1000

WHITE = " \t\n\x0b\x0c\r"


def _edits(codes: str, row: int, state: int, ahead: bool) -> Iterator[tuple]:
    """``(cost, letter, row, state)`` of the edits that lead on from a node, or back from it."""
    steps = [(role, after if ahead else before) for (before, role), after in ROLES.items() if (before if ahead else after) == state]
    for role, other in steps:
        if role != "s":
            yield INSERT, "I", row, other
    if row == (len(codes) if ahead else 0):
        return
    code, beyond = (codes[row], row + 1) if ahead else (codes[row - 1], row - 1)
    yield DELETE, "D", beyond, state
    if code != "-":
        cut_off = int(code.isupper())
        for role, other in steps:
            if role == code.lower():
                yield KEEP + cut_off, "K", beyond, other
            if role != "s":
                yield REROLE + cut_off, "R", beyond, other


@lru_cache(50_000)
def cheapest(codes: str, start: int = 0, ends: tuple[int, ...] = SOUND) -> tuple[float, str]:
    """Cost and letters of the cheapest edits from one state to one of others; the least letters where costs are equal.

    ``codes`` has a letter for each row: its role (``s u a``, or ``x`` for any other), a capital if
    the row is cut off, or ``-`` if it has to go. Dijkstra's algorithm runs from both ends. Where equal
    costs are left, nodes nearer to the own end come first, so a node's letters are final once it is settled: edits of equal
    cost over the same rows are never the beginning of one another. The search ends when no crossing of equal cost is left.
    """
    settled: tuple[dict, dict] = {}, {}
    heaps = [(0, 0, "", start)], [(0, 0, "", end) for end in sorted(ends)]
    best = (math.inf, "")
    while any(heaps) and sum(h[0][0] if h else 0 for h in heaps) <= best[0]:
        back = not heaps[0] or bool(heaps[1]) and heaps[1][0][0] <= heaps[0][0][0]
        cost, done, letters, state = heappop(heaps[back])
        row = len(codes) - done if back else done
        if (row, state) in settled[back]:
            continue
        settled[back][row, state] = cost, letters
        others = settled[not back]
        found = [(cost, letters, row, state)]
        for more, letter, next_row, next_state in _edits(codes, row, state, not back):
            edited = letter + letters if back else letters + letter
            found.append((cost + more, edited, next_row, next_state))
            if (next_row, next_state) not in settled[back]:
                heappush(heaps[back], (cost + more, len(codes) - next_row if back else next_row, edited, next_state))
        for cost, letters, *node in found:
            if tuple(node) in others:
                rest, beyond = others[tuple(node)]
                best = min(best, (cost + rest, beyond + letters if back else letters + beyond))
    return best


def _between(codes: str) -> dict[tuple[int, int], tuple[float, str]]:
    return {(p, q): cheapest(codes, p, (q,)) for p, q in product(STATES, STATES)}


def _joined(one: dict, other: dict) -> dict[tuple[int, int], tuple[float, str]]:
    """The cheapest edits over two neighbouring pieces, from each state to each other."""
    return {
        (p, q): min((one[p, r][0] + other[r, q][0], one[p, r][1] + other[r, q][1]) for r in STATES)
        for p, q in product(STATES, STATES)
    }


class _Conversation:
    """What is known of a conversation after reading some of its rows."""

    def __init__(self) -> None:
        self.codes, self.pieces = [], []
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first_turn = self.last_turn = self.last = self.initial = None

    def add(self, turn: int | None, initial: str, digest: bytes, fault: str | None) -> None:
        if fault != "blank" and digest == self.last:
            fault = "duplicate"
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.turns, self.last_turn = self.turns + 1, turn
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.last, self.initial = digest, initial
        if fault:
            setattr(self, fault, getattr(self, fault) + 1)
        role = initial if initial in ("s", "u", "a") else "x"
        self.codes.append("-" if fault in ("blank", "duplicate") else role.upper() if fault else role)
        if len(self.codes) == 2 * PIECE:
            self._close(PIECE)

    def _close(self, n: int) -> None:
        size, piece = 1, _between("".join(self.codes[:n]))
        del self.codes[:n]
        while self.pieces and self.pieces[-1][0] <= size:
            before, earlier = self.pieces.pop()
            size, piece = size + before, _joined(earlier, piece)
        self.pieces.append((size, piece))

    def row(self) -> tuple:
        if self.pieces:
            self._close(len(self.codes))
            whole = self.pieces.pop()[1]
            while self.pieces:
                whole = _joined(self.pieces.pop()[1], whole)
            cost, audit = min(whole[0, end] for end in SOUND)
        else:
            cost, audit = cheapest("".join(self.codes))
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, int(cost), audit


def _placed(conversations: DataFrame) -> DataFrame:
    """The rows with what orders them: turn (nulls first), role, and a digest of role and text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    return conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), digest.alias("digest"), text.alias("text")
    )


def _same_conversation(one: DataFrame, other: DataFrame) -> Column:
    return one["conv_id"].eqNullSafe(other["conv_id"])


def audited(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations (conv_id, turn, role, text)``: its faults and its cheapest repair.

    Rows are taken by turn, nulls first; rows of one turn by role and then by a digest of their text. Each row's first fault counts:
    ``blank``, ``duplicate`` (role and text occur earlier in the conversation) or ``truncated`` (the last character isn't
    ``.``, ``!`` or ``?``). ``gaps`` is the number of turns missing between the first and the last, ``illegal`` that of
    neighbouring rows whose roles can't follow each other. ``audit`` has a letter for each edit, in order: Keep,
    Rerole, Delete or Insert; ``cost`` is their sum. Null roles and texts count as empty; a null ``conv_id`` is a conversation
    of its own. Other columns are ignored. An empty table gives no rows.
    """
    trimmed = F.rtrim("text", F.lit(WHITE))
    cut_off = ~F.substring(trimmed, -1, 1).isin(".", "!", "?")
    rows = _placed(conversations).select(
        "conv_id",
        "turn",
        "role",
        "digest",
        F.when(trimmed == "", "blank").when(cut_off, "truncated").alias("fault"),
        F.coalesce("turn", F.lit(-(2**63))).alias("at"),
    )
    rows = staged(rows, "turns")
    # Most rows occur once, so the others are few enough to look up; a hot row is counted before it is shuffled.
    again = rows.filter("fault is null or fault != 'blank'").groupBy("conv_id", "digest")
    again = staged(again.agg(F.min("at").alias("first_at"), F.max("at").alias("last_at")).filter("first_at < last_at"), "repeats")
    same = _same_conversation(rows, again) & (rows["digest"] == again["digest"])
    repeated = F.when((F.col("at") > F.col("first_at")) & ~F.col("fault").eqNullSafe("blank"), "duplicate")
    marked = rows.join(again, same, "left").select(
        rows["conv_id"], "turn", "role", rows["digest"], F.coalesce(repeated, "fault").alias("fault")
    )
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")

    def audit(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
        conv_id, found = None, None
        for batch in batches:
            done = []
            for this, turn, role, digest, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if found is None or this != conv_id:
                    if found:
                        done.append((conv_id, *found.row()))
                    conv_id, found = this, _Conversation()
                found.add(turn, role, digest, fault)
            yield done
        if found:
            yield [(conv_id, *found.row())]

    initials = ordered.withColumn("role", F.substring("role", 1, 1))
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return map_rows(initials, f"conv_id {id_type}, {counts}", audit)


def repaired(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The rows of ``conversations`` after the edits in ``audits (conv_id, audit)``.

    Returns ``conv_id, place, turn, role, text, edit``; each partition holds whole conversations, one after the other, in order.
    ``edit`` is the letter of the edit that made the row. Inserted rows have an empty text and no turn.
    """
    placed = _placed(conversations).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select("conv_id", F.coalesce("audit", F.lit("")).alias("audit"))
    both = placed.unionByName(heads, allowMissingColumns=True).withColumn("is_row", F.col("audit").isNull())
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_row", "turn", "role", "digest")

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
        conv_id, audit, at, place, state = None, "", 0, 0, 0

        def inserted() -> Iterator[tuple]:
            nonlocal at, place, state
            while audit[at : at + 1] == "I":
                role = "assistant" if state == 2 else "user"
                yield conv_id, place, None, role, "", "I"
                at, place, state = at + 1, place + 1, ROLES[state, role[0]]

        for batch in batches:
            rows = []
            for this, turn, role, text, head in zip(*(c.to_pylist() for c in batch.columns)):
                if head is not None:
                    rows += inserted()
                    conv_id, audit, at, place, state = this, head, 0, 0, 0
                    continue
                rows += inserted()
                letter, at = audit[at], at + 1
                if letter != "D":
                    if letter == "R":
                        role = "assistant" if state == 2 else "user"
                    rows.append((conv_id, place, turn, role, text, letter))
                    place, state = place + 1, ROLES[state, role[0]]
            yield rows
        yield list(inserted())

    id_type = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, place long, turn long, role string, text string, edit string"
    return map_rows(ordered.select("conv_id", "turn", "role", "text", "audit"), schema, edit)
