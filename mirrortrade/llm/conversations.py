"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then user
and assistant in turn.  Blank and repeated turns are deleted; others may be kept,
given another role or deleted, and empty turns may be inserted.  The edits are
found by iterative-deepening A*: a depth-first search that tries edits in ASCII
order under a growing bound on their cost, and remembers for every state that
failed how much it would take at least.  The first path to the end is the answer:
the cheapest, and of several the first in ASCII order.

Every turn goes to the task of its conversation twice: first without its text,
for the search, and then with it.  A task holds a few numbers for each turn of
one conversation, and never a whole conversation's text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: Cost of leaving a truncated turn in.
TRUNCATED_COST = 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_DUE = (_USER, _USER, _ASSISTANT, _USER)  # the role that must come next
_FITS = {("s", _START): _SYSTEM, ("u", _START): _USER, ("u", _SYSTEM): _USER, ("u", _ASSISTANT): _USER, ("a", _USER): _ASSISTANT}
_ALLOWED = {"su", "ua", "au"}
_SPACE = " \t\n\x0b\x0c\r"


def _options(initial: str, fault: str | None) -> list[list[tuple[str, int, int, int]]]:
    """By state: the edits of one turn in ASCII order, as (edit, cost, turns used up, next state)."""
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    out = []
    for state in range(4):
        edits = [(DELETE, COSTS[DELETE], 1, state), (INSERT, COSTS[INSERT], 0, _DUE[state])]
        if fault not in (BLANK, DUPLICATE):
            if (initial, state) in _FITS:
                edits.append((KEEP, COSTS[KEEP] + extra, 1, _FITS[initial, state]))
            edits.append((REROLE, COSTS[REROLE] + extra, 1, _DUE[state]))
        out.append(edits)
    return out


_options = lru_cache(maxsize=1024)(_options)
_AT_END = [[(INSERT, COSTS[INSERT], 0, _DUE[state])] for state in range(4)]


def _least_costs(turns: tuple[tuple[str, str | None], ...]) -> list[int]:
    """What the turns from each place on cost at least.

    A faulty turn costs 2.  Two neighbouring sound turns whose roles cannot
    follow each other cost 1 more; such pairs are counted so that none overlap.
    """
    out = [0] * (len(turns) + 1)
    faults = pairs = pairs_after = 0  # pairs from the next sound turn on, and from the one after it
    following = None
    for i in range(len(turns) - 1, -1, -1):
        initial, fault = turns[i]
        if fault:
            faults += 1
        else:
            clash = following is not None and initial + following not in _ALLOWED
            pairs, pairs_after = max(pairs, 1 + pairs_after) if clash else pairs, pairs
            following = initial
        out[i] = 2 * faults + pairs
    return out


def cheapest_edits(turns: tuple[tuple[str, str | None], ...]) -> str:
    """The edits that repair turns given as (first letter of the role, fault)."""
    end = len(turns)
    options = [_options(*turn) for turn in turns] + [_AT_END]
    needs = [[least] * 4 for least in _least_costs(turns)]  # raised whenever a state fails
    while True:
        stack, path = [(0, _START, needs[0][_START], 0)], []
        while stack:
            at, state, left, tried = stack.pop()
            if at == end and state in (_START, _ASSISTANT):
                return "".join(path)
            edits = options[at][state]
            while tried < len(edits):
                edit, cost, used, after = edits[tried]
                tried += 1
                if cost + needs[at + used][after] <= left:
                    stack += [(at, state, left, tried), (at + used, after, left - cost, 0)]
                    path.append(edit)
                    break
            else:
                needs[at][state] = min(cost + needs[at + used][after] for _, cost, used, after in edits)
                if path:
                    path.pop()


_short_edits = lru_cache(maxsize=1 << 16)(cheapest_edits)


def _edits(turns: list[tuple[str, str | None]]) -> str:
    return (_short_edits if len(turns) <= 64 else cheapest_edits)(tuple(turns))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits of every conversation, one row each: conv_id, step, edit, fault, turn, old_role, role, text.

    Turns are taken in order, NULL first, and rows of one turn by role and by
    the first 64 characters of the text.  ``step`` counts from 0; rows with
    another ``edit`` than D are the repaired conversation.  Inserted turns have no turn
    number and no old role.  A row's first fault counts: blank (no text but white space, NULL too),
    duplicate (role and text seen earlier), truncated (not ended by one of .!?).
    A NULL role counts as one that fits nowhere.  Rows without a conversation
    form one.  A conversation's rows lie together and in order in one partition.
    """
    content, who = F.coalesce(text, F.lit("")), F.coalesce(role, F.lit(" "))
    ends = F.right(F.rtrim(content, F.lit(_SPACE)), F.lit(1))
    state = F.when(ends == "", BLANK).when(~ends.isin(".", "!", "?"), TRUNCATED)
    rows = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), who.alias("role"), content.alias("text"),
        F.substring(content, 1, 64).alias("begin"), F.unhex(F.sha2(F.concat(who, F.lit("\0"), content), 256)).alias("digest"), state.alias("state"),
        F.explode(F.array(F.lit(0), F.lit(1))).alias("part"),
    )
    order = ["conv_id", "part", "turn", "role", "begin", "digest"]
    rows = rows.select(*order, "state", F.when(F.col("part") == 1, F.col("text")).alias("text")).repartition("conv_id").sortWithinPartitions(*order)
    kind = {field.name: field.dataType.simpleString() for field in rows.schema}
    schema = f"conv_id {kind['conv_id']}, step long, edit string, fault string, turn {kind['turn']}, old_role string, role string, text string"
    return rows.drop("begin").mapInArrow(_repaired, schema)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, seen, found = (), set(), []  # conversation, digests of its turns, (role initial, fault) of each
    edits, step, state, place = "", 0, _START, 0
    names, types = None, None
    out: list[tuple] = []

    def inserted() -> Iterator[tuple]:
        nonlocal step, state
        while step < len(edits) and edits[step] == INSERT:
            state = _DUE[state]
            yield current[0], step, INSERT, None, None, None, _ROLE[state], ""
            step += 1

    def packed() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 8
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        if names is None:
            names = ["conv_id", "step", "edit", "fault", "turn", "old_role", "role", "text"]
            s = pa.string()
            types = [batch.schema.field("conv_id").type, pa.int64(), s, s, batch.schema.field("turn").type, s, s, s]
        for conversation, part, turn, role, digest, fault, text in _rows([batch]):
            if current != (conversation,):
                out += inserted()
                current, seen, found, edits = (conversation,), set(), [], ""
            if part == 0:
                if fault != BLANK and digest in seen:
                    fault = DUPLICATE
                seen.add(digest)
                found.append((role[:1], fault))
                continue
            if not edits:  # every conversation with a turn has an edit
                edits, step, state, place = _edits(found), 0, _START, 0
                seen = set()
            out += inserted()
            edit, fault = edits[step], found[place][1]
            after = role
            if edit == KEEP:
                state = _FITS[role[:1], state]
            elif edit == REROLE:
                state = _DUE[state]
                after = _ROLE[state]
            out.append((conversation, step, edit, fault, turn, role, after, text))
            step, place = step + 1, place + 1
        if out:
            yield packed()
            out = []
    out += inserted()
    if out:
        yield packed()


SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def summarise(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`: what was wrong with it, the edits, and a digest of the result.

    ``gaps`` counts missing turn numbers between the first and the last,
    ``illegal`` neighbouring turns whose roles cannot follow each other, and
    ``audit`` lists the edits.  The digest is that of the lines ``role:text``.
    Reads the rows as they lie, without another shuffle.
    """
    return repaired.mapInArrow(_summaries, f"conv_id {dict(repaired.dtypes)['conv_id']}, {SUMMARY}")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", *[field.split()[0] for field in SUMMARY.split(", ")]]
    current, kind, done = (), None, []

    def close() -> None:
        if current:
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            counts = [faults[name] for name in (BLANK, DUPLICATE, TRUNCATED)]
            done.append((current[0], gaps, *counts, illegal, cost, "".join(audit), digest.hexdigest()))

    def packed() -> pa.RecordBatch:
        types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conversation, _, edit, fault, turn, old, role, text in _rows([batch]):
            if current != (conversation,):
                close()
                current, turns, before = (conversation,), None, None
                faults, illegal, cost, audit = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, 0, 0, []
                digest, lines = hashlib.sha256(), 0
            audit.append(edit)
            cost += COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
            if edit != INSERT:
                if fault:
                    faults[fault] += 1
                illegal += before is not None and before + old[:1] not in _ALLOWED
                before = old[:1]
                if turn is not None:
                    turns = (turn, turn, 1) if turns is None else (turns[0], turn, turns[2] + (turn != turns[1]))
            if edit != DELETE:
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
        if done:
            yield packed()
            done = []
    close()
    if done:
        yield packed()
