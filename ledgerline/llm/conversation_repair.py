"""Repair of conversations whose turns are missing, repeated, empty, cut off or told
by the wrong speaker.

A sound conversation is empty, or has an optional system message and then pairs of
user and assistant messages. Each row is kept, given to the other speaker or
deleted, and messages without text may be inserted; the cheapest edits that give a
sound conversation are chosen by a Viterbi search over who may speak next.

The search takes a conversation's rows in order as they stream by. For each state it
keeps one history of edits, in a tree that counts who still refers to each edit.
Histories that no state continues are cut off, and once all that are left share an
edit, it is settled and given out. So a task holds only the rows still open. Of equally
cheap histories the first by letters is kept. Each ends with an edit of the same row,
so none is the beginning of another, and their order as a whole is that of their past
or, if that is the same, of their last letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLANKS = " \t\n\x0b\f\r"

START, SYSTEM, USER, ASSISTANT = range(4)
#: Who may be followed by whom, by the initials of their roles.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The states that inserted messages lead to, by their number; more would only go round.
INSERTED = {START: [START, USER, ASSISTANT], SYSTEM: [SYSTEM, USER, ASSISTANT], USER: [USER, ASSISTANT],
            ASSISTANT: [ASSISTANT, USER]}
ENDS = (START, ASSISTANT)

EDITS = "edit string, turn {turn}, fault string, old_role string, role string, text string"
BATCH_ROWS, BATCH_CHARS = 10_000, 1 << 23


def speaker_after(state: int) -> tuple[int, str]:
    """The speaker whom an inserted message or a changed role must have."""
    return (ASSISTANT, "assistant") if state == USER else (USER, "user")


def fault_of(text: str | None, repeated: bool) -> str | None:
    said = (text or "").strip(BLANKS)
    return "blank" if not said else "duplicate" if repeated else None if said[-1] in ".!?" else "truncated"


class Edit:
    """What a history does with one row: letters of the edits, inserted messages
    first. ``heirs`` are the edits of the next row that go on from here."""

    __slots__ = ("before", "letters", "row", "heirs")

    def __init__(self, before: Edit | None, letters: str, row: tuple):
        self.before, self.letters, self.row, self.heirs = before, letters, row, []
        if before is not None:
            before.heirs.append(self)


def cheapest_edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(edit, turn, fault, old role, role, text) in order, for the (turn, role, text,
    repeated) of one conversation; no role and text where a row is deleted."""
    settled = Edit(None, "", ())
    kept = {START: (0, 0, settled)}
    state = START

    def given_out(edit: Edit) -> Iterator[tuple]:
        nonlocal state
        for letter in edit.letters:
            if letter == INSERT:
                state, role = speaker_after(state)
                yield INSERT, None, None, None, role, ""
                continue
            turn, old, text, fault = edit.row
            if letter == DELETE:
                yield DELETE, turn, fault, old, None, None
            elif letter == KEEP:
                state = NEXT[state][old[0]]
                yield KEEP, turn, fault, old, old, text
            else:
                state, role = speaker_after(state)
                yield REROLE, turn, fault, old, role, text

    for turn, role, text, repeated in rows:
        fault = fault_of(text, repeated)
        worth, stays = TRUNCATED_COST * (fault == "truncated"), fault not in ("blank", "duplicate")
        found: dict[int, tuple] = {}

        def offer(target: int, cost: int, rank: int, letters: str, history: Edit) -> None:
            if target not in found or (cost, rank, letters) < found[target][:3]:
                found[target] = (cost, rank, letters, history)

        for was, (cost, rank, history) in kept.items():
            for n, now in enumerate(INSERTED[was]):
                paid, letters = cost + n * INSERT_COST, INSERT * n
                offer(now, paid + DELETE_COST, rank, letters + DELETE, history)
                if stays:
                    offer(speaker_after(now)[0], paid + REROLE_COST + worth, rank, letters + REROLE, history)
                    if role and role[0] in NEXT[now]:
                        offer(NEXT[now][role[0]], paid + worth, rank, letters + KEEP, history)
        order = sorted(found, key=lambda s: found[s][1:3])
        row, old = (turn, role, text, fault), kept
        kept = {s: (found[s][0], place, Edit(found[s][3], found[s][2], row)) for place, s in enumerate(order)}
        for _, _, edit in old.values():
            while not edit.heirs and edit.before is not None:
                edit.before.heirs.remove(edit)
                edit = edit.before
        while len(settled.heirs) == 1 and settled.heirs[0].heirs:
            settled = settled.heirs[0]
            settled.before = None
            yield from given_out(settled)

    _, _, letters, last = min((cost + n * INSERT_COST, rank, INSERT * n, edit) for s, (cost, rank, edit) in kept.items()
                              for n, end in enumerate(INSERTED[s]) if end in ENDS)
    open_edits = []
    while last is not settled:
        open_edits.append(last)
        last = last.before
    for edit in reversed(open_edits):
        yield from given_out(edit)
    yield from given_out(Edit(None, letters, ()))


def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    some, size = [], 0
    for row in rows:
        some.append(row)
        size += len(row[-1] or "")
        if len(some) >= BATCH_ROWS or size >= BATCH_CHARS:
            yield batch()
            some, size = [], 0
    if some:
        yield batch()


def per_conversation(fold: Callable[[Iterator[tuple]], Iterator[tuple]], columns: list[tuple]):
    """A function for mapInArrow that gives ``fold`` the rows of one conversation after
    another, without the id in their first column, and puts it before its results."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("id", first.schema.field(0).type)] + [
            (name, first.schema.field(kind).type if isinstance(kind, int) else kind) for name, kind in columns])

        def results() -> Iterator[tuple]:
            def all_batches():
                yield first
                yield from batches
            for key, rows in groupby(streamed(all_batches()), key=lambda row: row[0]):
                for result in fold(row[1:] for row in rows):
                    yield key, *result
        yield from batched(results(), schema)
    return run


def repair(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """(id, edit, turn, fault, old_role, role, text): what becomes of every row of every
    conversation and which messages are inserted, each conversation's in order and
    together. A row's ``edit`` is K (kept), R (other role), D (deleted) or I
    (inserted, without turn, fault and old role); rows not deleted have the role and text
    of the sound conversation. ``fault`` is blank, duplicate (an earlier row has the
    same role and text) or truncated (the text doesn't end in a full stop, exclamation or
    question mark). Blank and duplicate rows are always deleted.

    Rows go by turn, NULL first, then role and text. A NULL text is blank; a NULL role is
    nobody's, so its row is deleted or given to a speaker. Rows with a NULL id make one
    conversation. Other columns are not read. An empty table has no edits. One task reads
    a conversation's rows, however many, as their edits depend on each other.
    """
    rows = conversations.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                                F.col(text_col).alias("text"))
    same = Window.partitionBy("id", "role", "text").orderBy("turn")
    rows = rows.repartition("id").withColumn("repeated", F.row_number().over(same) > 1).sortWithinPartitions(
        "id", "turn", "role", "text")
    types = {name: rows.schema[name].dataType.simpleString() for name in ("id", "turn")}
    columns = [("edit", pa.string()), ("turn", 1), *[(n, pa.string()) for n in ("fault", "old_role", "role", "text")]]
    return rows.mapInArrow(per_conversation(cheapest_edits, columns), f"id {types['id']}, " + EDITS.format(**types))


REPORT = {"gaps": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint", "illegal": "bigint",
          "cost": "bigint", "audit": "string", "repaired_sha256": "string"}


def reported(edits: Iterator[tuple]) -> Iterator[tuple]:
    """The REPORT of one conversation's edits."""
    digest, letters = hashlib.sha256(), bytearray()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    cost = illegal = distinct = 0
    least = most = said = None
    line = ""
    for edit, turn, fault, old, role, text in edits:
        letters += edit.encode()
        cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
        if fault:
            faults[fault] += 1
            cost += TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
        if edit != INSERT:
            initial = (old or "")[:1]
            illegal += said is not None and said + initial not in ("su", "ua", "au")
            said = initial
            if turn is not None and turn != most:
                least, most, distinct = turn if least is None else least, turn, distinct + 1
        if role is not None:
            digest.update(f"{line}{role}:{text}".encode())
            line = "\n"
    gaps = most - least + 1 - distinct if distinct else 0
    yield gaps, *faults.values(), illegal, cost, letters.decode(), digest.hexdigest()


def repair_reports(conversations: DataFrame, id_col: str = "conv_id", **columns: str) -> DataFrame:
    """One row per conversation that has rows: missing turns, rows by fault, neighbours
    who can't follow each other, the edits' cost and letters, and the SHA-256 digest of
    the sound conversation's ``role:text`` lines. NULLs as in ``repair``."""
    edits = repair(conversations, id_col, **columns)
    kinds = [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in REPORT.items()]
    schema = f"id {edits.schema['id'].dataType.simpleString()}, " + ", ".join(f"{n} {k}" for n, k in REPORT.items())
    return edits.mapInArrow(per_conversation(reported, kinds), schema).withColumnRenamed("id", id_col)
