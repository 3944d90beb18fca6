"""Finds the faults of conversations and repairs their turn order at the least cost.

A sound conversation is an optional system turn followed by pairs of user and assistant turns.  Turns
may be kept, given another role, deleted or inserted.  The cheapest edits follow from the costs of all
ways to go on, computed from the end.  Among equally cheap ones the alphabetically least edit letters
count: the edits that stay cheapest are ranked by their next 1, 2, 4, 8 ... letters, with pointers
that double their reach each time, and the ranks pick the path.

The order of turns comes from a sort over all conversations together, and a conversation's faults
shrink to a letter a turn before they meet in one task, as the letters of its edits must in any case.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atalaya.llm.tables import store

RELABEL, DELETE, INSERT, LEAVE_TRUNCATED = 2, 3, 2, 1
SPACE = " \t\n\x0b\x0c\r"
ROLES = ("user", "assistant")
# Turns whose edits are ranked together, and turns gathered into one string at first.
BLOCK_TURNS, PIECE_TURNS = 8192, 4096

# A turn is written as one letter, made of its fault and the first letter of its role; "@" ends a conversation.
_SOUND, _TRUNCATED, _BLANK, _DUPLICATE = range(4)
_INITIALS = "uas"
_END = ord("@")
# What has been said so far: nothing, a system turn, a user turn, or an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_KEEPS = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_EDITS = b"\nDIKR"
_INSERT = _EDITS.index(b"I")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Stored turns with ``at``, which numbers them by conversation, turn (nulls first), role and text.

    Null roles and texts become one space.
    """
    role, text = (F.coalesce(turns[c].cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select(turns["conv_id"], turns["turn"], role, text)
    dealt = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    return store(dealt.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id()),
                 "ordered-turns")


def _joined(place: str, letters: str) -> Column:
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, letters))), lambda x: x[letters]), "").alias(letters)


def turn_faults(ordered: DataFrame) -> DataFrame:
    """(conv_id, marks): one letter a turn for its first fault (blank, duplicate, truncated) and role."""
    spoken = F.rtrim("text", F.lit(SPACE))
    ends = F.substring(spoken, -1, 1)
    fault = F.when(ends == "", _BLANK).when(F.col("first").isNull(), _DUPLICATE).when(~ends.isin(".", "!", "?"), _TRUNCATED).otherwise(_SOUND)
    initial = (F.instr(F.lit(_INITIALS), F.substring("role", 1, 1)) + 3) % 4
    initial = F.when(F.col("role") == "", 3).otherwise(initial)
    first = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    marks = ordered.join(first, "at", "left").select("conv_id", "at", F.char(_END + 1 + 4 * fault + initial).alias("marks"))
    pieces = marks.groupBy("conv_id", F.expr(f"at div {PIECE_TURNS}").alias("piece")).agg(_joined("at", "marks"))
    return pieces.groupBy("conv_id").agg(_joined("piece", "marks"))


# ---- the cheapest edits -------------------------------------------------------------------

def _step(ahead: tuple[int, ...], mark: int) -> tuple[tuple[int, ...], np.ndarray]:
    """Least costs from before a turn, by state, given those after it; and where each cheapest edit leads.

    The second value has a row per state and a column per edit: the state reached, or -1.
    """
    ways = [[None] * len(_EDITS) for _ in ahead]
    fault, initial = divmod(mark - _END - 1, 4)
    for state in range(4):
        if mark == _END:
            if state in (_START, _ASSISTANT):
                ways[state][0] = (ahead[_START], _START)
            continue
        ways[state][1] = (DELETE + ahead[state], state)
        if fault < _BLANK:
            left = LEAVE_TRUNCATED * (fault == _TRUNCATED)
            kept = _KEEPS.get((state, (_INITIALS + "?")[initial]))
            if kept is not None:
                ways[state][3] = (left + ahead[kept], kept)
            ways[state][4] = (RELABEL + left + ahead[_NEXT[state]], _NEXT[state])
    costs = [min((w[0] for w in own if w), default=1 << 40) for own in ways]
    for _ in range(3):
        costs = [min(c, INSERT + costs[_NEXT[state]]) for state, c in enumerate(costs)]
    for state, own in enumerate(ways):
        own[_INSERT] = (INSERT + costs[_NEXT[state]], _NEXT[state])
    leads = [[w[1] if w and w[0] == costs[state] else -1 for w in own] for state, own in enumerate(ways)]
    return tuple(costs), np.array(leads, np.int8)


def _least_path(leads: np.ndarray, state: int) -> tuple[bytes, int]:
    """The least letters of cheapest edits over a block of turns, and the state that they end in."""
    turn, before, edit = np.nonzero(leads >= 0)
    ends = 4 * (turn + (edit != _INSERT)) + leads[turn, before, edit]
    # The first edit of a node has its least letter; the last entry stands for all ways out of the block.
    pointer = np.append(np.searchsorted(4 * turn + before, ends), len(turn))
    pointer[:-1][ends >= 4 * len(leads)] = len(turn)
    rank, pointers = np.append(edit + 1, 0), [pointer]
    entry = np.flatnonzero((turn == 0) & (before == state))
    while (pointers[-1][entry] < len(turn)).any():
        rank = np.unique(rank * (len(rank) + len(_EDITS)) + rank[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
    taken = np.zeros(len(rank), bool)
    taken[entry[rank[entry].argmin()]] = True
    for pointer in pointers:
        taken[pointer[taken]] = True
    path = np.flatnonzero(taken[:-1])
    path = path[np.lexsort((before[path], edit[path] != _INSERT, turn[path]))]
    return np.frombuffer(_EDITS, np.uint8)[edit[path]].tobytes(), int(ends[path[-1]] % 4)


def cheapest_edits(marks: list[str]) -> tuple[list[str], np.ndarray]:
    """For each conversation, the letters of its least cheapest edits and their cost.

    The conversations are solved as one chain, since each ends in the state that the next one starts from.
    """
    line = np.frombuffer(("@".join(marks) + "@").encode(), np.uint8)
    known: dict[tuple, tuple[int, tuple, int]] = {}
    leads, steps, paid = [], np.zeros(len(line), np.int32), np.zeros(len(line) + 1, np.int64)
    ahead = (0, 0, 0, 0)
    for i, mark in zip(range(len(line) - 1, -1, -1), reversed(line.tobytes())):
        if (ahead, mark) not in known:
            costs, leading = _step(ahead, mark)
            leads.append(leading)
            known[ahead, mark] = len(leads) - 1, tuple(c - costs[0] for c in costs), costs[0]
        steps[i], ahead, paid[i] = known[ahead, mark]
    leads, letters, state = np.array(leads), [], _START
    for at in range(0, len(line), BLOCK_TURNS):
        part, state = _least_path(leads[steps[at:at + BLOCK_TURNS]], state)
        letters.append(part)
    first = np.append(0, np.flatnonzero(line == _END)[:-1] + 1)
    return b"".join(letters).decode().split("\n")[:-1], np.add.reduceat(paid[:-1], first)


def _audited(marks: pa.Array) -> pa.Array:
    """Fault counts and cheapest edits of conversations that are written as marks."""
    names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    rows = marks.to_pylist()
    if not rows:
        return pa.StructArray.from_arrays([pa.array([], pa.int64())] * 5 + [pa.array([], pa.string())], names)
    audits, costs = cheapest_edits(rows)
    line = np.frombuffer(("@".join(rows) + "@").encode(), np.uint8).astype(np.int64)
    first = np.append(0, np.flatnonzero(line == _END)[:-1] + 1)
    fault, initial = np.divmod(line - _END - 1, 4)
    fault[line == _END] = -1
    pair = np.append(initial[:-1] * 4 + initial[1:], 0)
    legal = np.isin(pair, [4 * _INITIALS.index(a) + _INITIALS.index(b) for a, b in ("su", "ua", "au")])
    illegal = ~legal & (fault >= 0) & (np.append(fault[1:], -1) >= 0)
    counts = [np.add.reduceat(x.astype(np.int64), first) for x in (fault == _BLANK, fault == _DUPLICATE, fault == _TRUNCATED, illegal)]
    return pa.StructArray.from_arrays([pa.array(x) for x in (*counts, costs)] + [pa.array(audits, pa.string())], names)


def audits(ordered: DataFrame) -> DataFrame:
    """conv_id, fault counts, cost and audit (the letters of the cheapest edits) of every conversation."""
    found = F.arrow_udf(_audited, "blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return turn_faults(ordered).select("conv_id", found("marks").alias("found")).select("conv_id", "found.*")


# ---- the repaired turns -------------------------------------------------------------------

def _edited(turns: Iterator[tuple]) -> Iterator[tuple]:
    """(conv_id, edit, role, text) from (conv_id, at, role, text); a row with a negative ``at`` brings the edits to come."""
    conv, edits, said = None, iter(()), _START
    for found, at, role, text in chain(turns, [(None, -1, "", "")]):
        for edit in next(edits, ""):
            if edit != "D":
                said = _KEEPS[said, role[0]] if edit == "K" else _NEXT[said]
                yield conv, edit, role if edit == "K" else ROLES[said == _ASSISTANT], "" if edit == "I" else text
        if at < 0:
            conv, edits, said = found, (m[0] for m in re.finditer("I*[DKR]|I+$", text)), _START


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def repaired_turns(ordered: DataFrame, audited: DataFrame) -> DataFrame:
    """(conv_id, edit, role, text) of the turns that are left or inserted.

    The turns of a conversation lie in one partition, in order; they pass through its task as a stream.
    """
    edits = audited.select("conv_id", F.lit(-1).cast("long").alias("at"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = edits.unionByName(ordered.select("conv_id", "at", "role", "text"))
    ids = ordered.select("conv_id").limit(0).toArrow().schema.field(0).type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = _edited(_rows(batches))
        while part := list(islice(turns, 1000)):
            columns = [pa.array(c, kind) for c, kind in zip(zip(*part), [ids, *[pa.string()] * 3])]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "edit", "role", "text"])

    kind = ordered.schema["conv_id"].dataType.simpleString()
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "at")
            .mapInArrow(run, f"conv_id {kind}, edit string, role string, text string"))


def _digests(repaired: DataFrame) -> DataFrame:
    """(id, sha256) of each conversation's ``role:text`` lines, hashed as they stream by."""
    ids = repaired.select("conv_id").limit(0).toArrow().schema.field(0).type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, turns in groupby(_rows(batches), lambda row: row[0]):
            digest, line_end = hashlib.sha256(), ""
            for _, _, role, text in turns:
                digest.update(f"{line_end}{role}:{text}".encode())
                line_end = "\n"
            yield pa.RecordBatch.from_arrays([pa.array([conv], ids), pa.array([digest.hexdigest()])], ["id", "sha256"])

    return repaired.mapInArrow(run, f"id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")


def conversation_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the edits that repair it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Null roles and texts count as one
    space, turns without a number come first, and turns with one number are ordered by role and text.
    gaps counts the missing turn numbers; each turn has one fault at most: blank, duplicate (role and text
    occurred earlier) or truncated (it doesn't end in ``.``, ``!`` or ``?``); illegal counts neighbours whose roles
    can't follow each other.  audit holds the letters of the edits (delete, insert, keep, relabel), cost what
    they cost, and repaired_sha256 the hash of the repaired ``role:text`` lines.  An empty table gives no rows.
    """
    ordered = ordered_turns(turns)
    audited = store(audits(ordered), "conversation-audits")
    gaps = ordered.groupBy(F.col("conv_id").alias("id")).agg(F.expr(
        "coalesce(try_cast(cast(max(turn) as decimal(20,0)) - min(turn) + 1 - count(distinct turn) as long), 0)").alias("gaps"))
    digests = _digests(repaired_turns(ordered, audited))
    return (audited.join(gaps, audited["conv_id"].eqNullSafe(gaps["id"])).drop("id")
            .join(digests, audited["conv_id"].eqNullSafe(digests["id"]), "left")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")))
