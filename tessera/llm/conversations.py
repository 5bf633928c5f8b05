"""Repair of chat transcripts at the least cost.

A sound transcript has an optional system turn, then pairs of a user and an
assistant turn. Turns can be kept, given another role or deleted, and empty turns
can be inserted. The cheapest edits follow from the costs of repairing what comes
after each turn, which are known only once the last turn has been read.

Each task therefore reads a conversation twice. Backwards it sees only what the
costs depend on, and stores them at about the square root of all turns. Forwards
it reads the turns between two such checkpoints, computes their costs anew and
picks the edits. So a conversation of any length needs little memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby, islice
from math import inf, isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
_SPACE = r"[\x20\x09-\x0D]"
_ROWS = 1_000  # rows sent back to Spark at a time

# What has been written so far: nothing, a system, a user or an assistant turn.
# Each state is followed by a user turn, or after one by an assistant turn.
_NEXT = (2, 2, 3, 2)
_ROLES = ("user", "user", "assistant", "user")
_KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("a", 2): 3, ("u", 3): 2}


class Turn(NamedTuple):
    conv_id: object
    at: int  # from 1; negative while reading backwards
    turn: int | None
    initial: str
    fault: int
    role: str | None
    text: str | None


class Edit(NamedTuple):
    kind: str  # D, I, K or R
    role: str | None
    text: str | None
    source: Turn | None


def _with_insertions(costs: list[float]) -> list[float]:
    """Costs when turns may be inserted first; more than two never help."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return costs


_END = _with_insertions([0, inf, inf, 0])


def _kept_cost(turn: Turn, state: int, after: list[float]) -> float:
    """The cost from here on if the turn is kept as it is."""
    if turn.fault in (BLANK, DUPLICATE) or (turn.initial, state) not in _KEPT:
        return inf
    return UNFINISHED * (turn.fault == TRUNCATED) + after[_KEPT[turn.initial, state]]


def _costs(turn: Turn, after: list[float]) -> list[float]:
    """For each state, the least cost of this turn and all that follow it."""
    rerole = inf if turn.fault in (BLANK, DUPLICATE) else REROLE + UNFINISHED * (turn.fault == TRUNCATED)
    return _with_insertions([
        min(DELETE + after[state], rerole + after[_NEXT[state]], _kept_cost(turn, state, after)) for state in range(4)
    ])


def _edits(turns: Iterator[Turn]) -> Iterator[Edit]:
    """The cheapest edits of one conversation; of several, those whose letters
    come first in the alphabet. It comes backwards first and then forwards."""
    first = next(turns)
    n = -first.at
    step = isqrt(n)
    costs, checkpoints = _END, [_END]
    for read, turn in enumerate(chain([first], islice(turns, n - 1)), start=1):
        costs = _costs(turn, costs)
        if read % step == 0:
            checkpoints.append(costs)
    state, left = 0, n
    while left:
        block = list(islice(turns, left % step or step))
        left -= len(block)
        after = [checkpoints[left // step]]
        for turn in reversed(block):
            after.append(_costs(turn, after[-1]))
        for turn in block:
            now = after.pop()
            while now[state] == INSERT + now[_NEXT[state]] and now[state] != DELETE + after[-1][state]:
                yield Edit("I", _ROLES[state], "", None)
                state = _NEXT[state]
            if now[state] == DELETE + after[-1][state]:
                yield Edit("D", None, None, turn)
            elif now[state] == _kept_cost(turn, state, after[-1]):
                yield Edit("K", turn.role, turn.text, turn)
                state = _KEPT[turn.initial, state]
            else:
                yield Edit("R", _ROLES[state], turn.text, turn)
                state = _NEXT[state]
    while _END[state]:
        yield Edit("I", _ROLES[state], "", None)
        state = _NEXT[state]


def _read_twice(turns: DataFrame) -> DataFrame:
    """Every turn twice, so that a task meets each conversation backwards and
    then forwards. Texts come with the second reading only."""
    # One shuffle by conversation serves both windows and the last sort.
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "text").repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("repeated", F.row_number().over(same) > 1)
    fault = (
        F.when(F.coalesce("text", F.lit("")).rlike(rf"\A{_SPACE}*\z"), BLANK)
        .when(F.col("repeated"), DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?]{_SPACE}*\z"), TRUNCATED)
        .otherwise(0)
    )
    rows = rows.withColumn("fault", fault)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "repeated")
    rows = rows.withColumn("place", F.row_number().over(order))
    rows = rows.withColumn("at", F.explode(F.array(-F.col("place"), "place")))
    forwards = F.col("at") > 0
    return rows.select(
        "conv_id", F.col("at").cast("bigint").alias("at"), "turn",
        F.coalesce(F.left("role", F.lit(1)), F.lit("")).alias("initial"), "fault",
        F.when(forwards, F.col("role")).alias("role"), F.when(forwards, F.col("text")).alias("text"),
    ).sortWithinPartitions("conv_id", "at")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Edit]]]:
    turns = (Turn(*row) for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    for conv_id, group in groupby(turns, key=lambda turn: turn.conv_id):
        yield conv_id, _edits(group)


def _run(turns: DataFrame, rows, fields: dict[str, T.DataType]) -> DataFrame:
    """``rows`` turns the id and edits of a conversation into rows of the id and ``fields``."""
    arrow = [pa.string() if kind == T.StringType() else pa.int64() for kind in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.types[0], *arrow]
        found = (row for conv_id, edits in _conversations(chain([first], batches)) for row in rows(conv_id, edits))
        while part := list(islice(found, _ROWS)):
            columns = [pa.array(values, kind) for values, kind in zip(zip(*part), types)]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", *fields])

    schema = T.StructType([turns.schema["conv_id"]])
    for name, kind in fields.items():
        schema = schema.add(name, kind)
    return _read_twice(turns).mapInArrow(run, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns of every conversation: conv_id, place (from 1), turn,
    role, text and edit (K for kept, R for another role, I for inserted).

    ``turns`` has conv_id, turn (a whole number), role and text; other columns are
    ignored. Turns are taken by number, nulls first, and equal ones by role and
    text. Only the first letter of a role counts. Turns without text and those that
    repeat an earlier one are deleted; a turn that doesn't end with ``.``, ``!`` or
    ``?`` costs more to keep. A null text counts as blank, a null role as one that
    fits nowhere, and rows without a conv_id as one conversation. One whose turns
    are all deleted gives no row.
    """

    def rows(conv_id, edits):
        kept = (edit for edit in edits if edit.kind != "D")
        for place, (kind, role, text, source) in enumerate(kept, start=1):
            yield conv_id, place, source and source.turn, role, text, kind

    return _run(turns, rows, dict.fromkeys(("place", "turn"), T.LongType()) | dict.fromkeys(("role", "text", "edit"), T.StringType()))


def review_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: what is wrong with it, what its repair by
    :func:`repair_conversations` costs and consists of, and a digest of the result.

    gaps counts the numbers missing between the first and the last turn; blank,
    duplicate and truncated the turns with that fault first; illegal the
    neighbours that may not follow each other. audit has a letter for each edit, D
    for a deleted turn. repaired_sha256 is taken of ``role:text`` of all repaired
    turns, joined by newlines, and read turn by turn.
    """

    def rows(conv_id, edits):
        faults, audit, cost, illegal = [0] * 4, [], 0, 0
        low = high = before = None
        distinct = 0
        total = sha256()
        written = False
        for kind, role, text, source in edits:
            audit.append(kind)
            cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[kind]
            if source is not None:
                faults[source.fault] += 1
                cost += UNFINISHED * (kind != "D" and source.fault == TRUNCATED)
                illegal += before is not None and before + source.initial not in ("su", "ua", "au")
                before = source.initial
                if source.turn is not None and source.turn != high:
                    low, high, distinct = source.turn if low is None else low, source.turn, distinct + 1
            if kind != "D":
                total.update(f"{chr(10) * written}{role}:{text}".encode("utf-8", "surrogatepass"))
                written = True
        gaps = 0 if low is None else high - low + 1 - distinct
        yield conv_id, gaps, *faults[1:], illegal, cost, "".join(audit), total.hexdigest()

    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), T.LongType())
    return _run(turns, rows, counts | dict.fromkeys(("audit", "repaired_sha256"), T.StringType()))
