"""Repair of conversations, so that each reads: an optional system turn, then pairs of
a user and an assistant turn.

Every turn has a role and at most one fault: it is blank, it repeats a turn of its
conversation, or it breaks off without a closing mark. The cheapest edits are found by
dynamic programming over the roles and faults alone, written as one letter a turn. Four
states tell what may follow. A letter maps the costs after a turn to those before it,
which is a 4 by 4 matrix under (min, +); a run of equal letters is advanced by binary powers
of its matrix. The edits are then read off run by run.

Turns go by number, those without one first; equal numbers go by role and text. A null role
or text counts as one space. A null id is a conversation like any other, and an empty
table gives an empty result. Columns besides the four named ones are ignored.

The letters of a conversation, one byte a turn, meet in one task, as does its list of edits.
Texts are streamed in order and never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwright.operators.common import write_out

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5

# What was read so far: nothing, a system turn, a user turn, a whole pair.
STATES = range(4)
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}

# One letter a turn: the role's initial, or o for others; which of the faults it has.
INITIALS = "suao"
# In this order, so that the first of equal turns sorts before its copies.
FAULTS = ("", "blank", "truncated", "duplicate")
WHITE = " \t\n\x0b\x0c\r"
NO_WAY = 1 << 60

Costs = tuple[int, ...]


def _letter(initial: str, fault: str) -> str:
    return chr(65 + 4 * FAULTS.index(fault) + INITIALS.index(initial))


def _meaning(letter: str) -> tuple[str, str]:
    fault, initial = divmod(ord(letter) - 65, 4)
    return INITIALS[initial], FAULTS[fault]


def _expected(state: int) -> str:
    """The role, user or assistant, that may come next."""
    return "u" if "u" in NEXT[state] else "a"


def _inserted(state: int) -> int:
    return NEXT[state][_expected(state)]


def _with_inserts(costs: list[int]) -> Costs:
    """The least costs when turns may be inserted first."""
    for _ in STATES:
        costs = [min(c, COST[INSERT] + costs[_inserted(q)]) for q, c in enumerate(costs)]
    return tuple(costs)


AT_END = _with_inserts([0 if q in COMPLETE else NO_WAY for q in STATES])


@lru_cache(None)
def _edits(letter: str, state: int) -> tuple[tuple[str, int, int], ...]:
    """(edit, cost, next state) of all that can be done with a turn."""
    initial, fault = _meaning(letter)
    found = [(DELETE, COST[DELETE], state)]
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED_COST * (fault == "truncated")
        if initial in NEXT[state]:
            found.append((KEEP, COST[KEEP] + more, NEXT[state][initial]))
        found.append((REROLE, COST[REROLE] + more, _inserted(state)))
    return tuple(found)


@lru_cache(None)
def _power(letter: str, k: int) -> tuple[Costs, ...]:
    """The (min, +) matrix of 2^k turns of one kind."""
    if k:
        half = _power(letter, k - 1)
        return tuple(zip(*(_advance(half, column) for column in zip(*half))))
    columns = []
    for end in STATES:
        columns.append(_with_inserts([
            min([c for _, c, to in _edits(letter, q) if to == end], default=NO_WAY)
            for q in STATES]))
    return tuple(zip(*columns))


def _advance(matrix: tuple[Costs, ...], costs: Costs) -> Costs:
    return tuple(min(min(a + b for a, b in zip(row, costs)), NO_WAY) for row in matrix)


def _before_run(letter: str, length: int, costs: Costs) -> Costs:
    for k in range(length.bit_length()):
        if length >> k & 1:
            costs = _advance(_power(letter, k), costs)
    return costs


@lru_cache(10_000)
def cheapest_edits(letters: str) -> tuple[int, str]:
    """(cost, edits) for a conversation; of equally cheap edits, the first in ASCII order."""
    runs = [(letter, len(list(same))) for letter, same in groupby(letters)]
    after = [AT_END]
    for letter, length in reversed(runs):
        after.append(_before_run(letter, length, after[-1]))
    total, state, edits = after.pop()[0], 0, []
    for letter, length in runs:
        left = [after.pop()]
        for _ in range(length):
            left.append(_advance(_power(letter, 0), left[-1]))
        before = left.pop()
        while left:
            behind = left.pop()
            while True:
                ways = [(edit, to) for edit, cost, to in _edits(letter, state)
                        if cost + behind[to] == before[state]]
                if COST[INSERT] + before[_inserted(state)] == before[state]:
                    ways.append((INSERT, _inserted(state)))
                edit, state = min(ways)
                edits.append(edit)
                if edit != INSERT:
                    break
            before = behind
    while state not in COMPLETE:
        edits.append(INSERT)
        state = _inserted(state)
    return total, "".join(edits)


def _turns(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(" "))
    return rows.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                       F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
                       F.unhex(F.md5(text)).alias("digest"), text.alias("text"))


def _lettered(turns: DataFrame) -> DataFrame:
    """The turns without their texts, each with its letter."""
    stripped = F.rtrim("text", F.lit(WHITE))
    seen = Window.partitionBy("conv", "role", "digest").orderBy("turn")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*INITIALS[:3]), initial).otherwise(F.lit("o"))
    rows = turns.select("conv", "turn", "role", "digest", (stripped == "").alias("blank"),
                        (~F.right(stripped, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    fault = (F.when(F.col("blank"), 1).when(F.row_number().over(seen) > 1, 3)
             .when(F.col("truncated"), 2).otherwise(0))
    place = F.expr(f"locate(initial, '{INITIALS}')")
    return (rows.withColumns({"initial": initial, "fault": fault})
            .select("conv", "turn", "role", "digest",
                    F.char(F.lit(64) + 4 * F.col("fault") + place).alias("letter")))


JUDGED = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _judged(letters: pd.Series) -> pd.DataFrame:
    found = []
    for word in letters:
        kinds = [_meaning(x) for x in word]
        faults = [fault for _, fault in kinds]
        roles = "".join(initial for initial, _ in kinds)
        illegal = sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
        found.append((*(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, *cheapest_edits(word)))
    return pd.DataFrame(found, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the edits that mend it.

    Turns are dealt to tasks by range, so that a long conversation is ordered piece by piece.
    """
    order = ["turn", "role", "digest"]
    pieces = (
        _lettered(turns).repartitionByRange("conv", *order)
        .withColumn("piece", F.spark_partition_id())
        .groupBy("conv", "piece").agg(
            F.sort_array(F.collect_list(F.struct(*order, "letter"))).alias("turns"))
        .select("conv", F.struct("piece", F.array_join("turns.letter", "").alias("letters")).alias("piece"))
    )
    whole = pieces.groupBy("conv").agg(F.sort_array(F.collect_list("piece")).alias("pieces")).select(
        "conv", F.pandas_udf(_judged, JUDGED)(F.array_join("pieces.letters", "")).alias("found"))
    gaps = turns.groupBy("conv").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    return whole.join(gaps.withColumnRenamed("conv", "_conv"), F.expr("conv <=> _conv")).select(
        "conv", "gaps", "found.*")


def _mended(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, role, text, edit) of every turn that stays, from turns in order.

    Each conversation starts with a row that holds its edits, here and in the result.
    """
    conv, edits, edit, state = None, iter(""), None, 0

    def inserted() -> Iterator[tuple]:
        """The turns inserted here; leaves the edit of the next turn in `edit`."""
        nonlocal edit, state
        while (edit := next(edits, None)) == INSERT:
            role = _expected(state)
            state = NEXT[state][role]
            yield conv, ROLES[role], "", INSERT

    for batch in batches:
        for this, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            yield from inserted()
            if audit is not None:
                conv, edits, state = this, iter(audit), 0
                yield conv, None, None, None
            elif edit != DELETE:
                role = ROLES[_expected(state)] if edit == REROLE else role
                state = NEXT[state][role[0]]
                yield conv, role, text, edit
    yield from inserted()


def _numbered(turns: Iterator[tuple]) -> Iterator[tuple]:
    place = 0
    for conv, role, text, edit in turns:
        place = 0 if role is None else place + 1
        if place:
            yield conv, place, role, text, edit


def _digests(turns: Iterator[tuple]) -> Iterator[tuple]:
    last = digest = None
    for conv, role, text, _ in turns:
        if role is None:
            if digest:
                yield last, digest.hexdigest()
            last, digest, separator = conv, hashlib.sha256(), ""
        else:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
    if digest:
        yield last, digest.hexdigest()


def _over_mended(ordered: DataFrame, make: Callable[[Iterator[tuple]], Iterator[tuple]],
                 columns: str) -> DataFrame:
    """A row (conversation, `columns`) for every tuple that `make` draws from the mended turns."""
    schema = f"_conv {ordered.schema['conv'].dataType.simpleString()}, {columns}"
    kinds = {"long": pa.int64(), "string": pa.string()}
    names, types = zip(*(column.split() for column in columns.split(", ")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        all_types = [first.schema.field("conv").type, *(kinds[t] for t in types)]
        for rows in batched(make(_mended(chain([first], batches))), 1000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), all_types)],
                names=["_conv", *names])

    return ordered.mapInArrow(run, schema)


def _in_order(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The turns of each conversation in order, after a row with its edits."""
    rows = turns.withColumn("audit", F.lit(None).cast("string")).unionByName(
        report.select("conv", "audit"), allowMissingColumns=True)
    return (rows.repartition("conv")
            .sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "role", "digest")
            .select("conv", "audit", "role", "text"))


def repair(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The mended conversations: one row per turn with its place from 1, and `edit` (K kept,
    R given another role, I inserted)."""
    turns = _turns(rows, conv_col, turn_col, role_col, text_col)
    report = write_out(_report(turns), "conversation-report")
    return _over_mended(_in_order(turns, report), _numbered,
                        "place long, role string, text string, edit string"
                        ).withColumnRenamed("_conv", conv_col)


def report_repairs(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Per conversation: missing turn numbers (gaps), turns by first fault, neighbours whose
    roles don't follow each other (illegal), the cost of the cheapest edits, the edits
    themselves (audit) and the SHA-256 of the mended `role:text` lines."""
    turns = _turns(rows, conv_col, turn_col, role_col, text_col)
    report = write_out(_report(turns), "conversation-report")
    digests = _over_mended(_in_order(turns, report), _digests, "repaired_sha256 string")
    return report.join(digests, F.expr("conv <=> _conv")).drop("_conv").withColumnRenamed(
        "conv", conv_col)
