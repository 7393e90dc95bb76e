"""Repair of damaged conversations with the fewest and lightest edits.

A conversation is sound if its roles read: at most one system message, then a
user and an assistant in turn. Messages may be kept, deleted or given the other
role, and empty ones may be inserted, each at a price. What the rest of a
conversation costs depends only on the role reached so far, so a row of four
costs describes it. With the smallest taken off, only a few such rows exist.

This allows tables, as in the method of the Four Russians: for each such row and
each block of messages, the row before the block and what the block adds are
worked out once. A conversation is read from its end by one lookup a block. Then its blocks
are opened again from the front, to choose the alphabetically first of the
cheapest edits at each message.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.llm.files import store
from chainmart.llm.words import slices

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
"""Prices of a new role, of a deletion, of an insertion and of keeping a text that breaks off."""
BLOCK = 4
"""Messages that one lookup covers."""

START, SYSTEM, USER, DONE = range(4)
"""Roles reached so far: none, a system message, a user's turn, an assistant's turn."""
NEXT = (USER, USER, DONE, USER)
"""What a user or an assistant, whichever may follow, leads to."""
REMOVED = 8
"""Symbol of a message that must go; others are s, u, a or another role (0 to 3), plus 4 if the text breaks off."""
SYMBOLS = 9
SPACE = " \t\n\x0b\f\r"
SOUND_PAIRS = ("su", "ua", "au")
ROLE_OF = {USER: "user", DONE: "assistant"}


def kept_state(state: int, role: int) -> int | None:
    """Role reached by keeping a message of this role, if it may stand here."""
    if role == 0:
        return SYSTEM if state == START else None
    wanted = {1: USER, 2: DONE}.get(role)
    return wanted if wanted == NEXT[state] else None


def _moves(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """(letter, price, role reached) of all that can be done with a message."""
    yield "D", DELETE, state
    if symbol != REMOVED:
        extra, kept = CUT_OFF * (symbol >= 4), kept_state(state, symbol % 4)
        if kept is not None:
            yield "K", extra, kept
        yield "R", RELABEL + extra, NEXT[state]


def _before(after: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], str]:
    """Costs before a message, from those after it, and the first letter of the best edits."""
    moves = [min((price + after[to], letter) for letter, price, to in _moves(state, symbol)) for state in range(4)]
    costs = [cost for cost, _ in moves]
    for _ in range(2):  # more than two insertions in a row lead nowhere new
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    letters = [min(([letter] if cost == own else []) + (["I"] if cost == INSERT + costs[NEXT[state]] else [])) for state, (cost, (own, letter)) in enumerate(zip(costs, moves))]
    return tuple(costs), "".join(letters)


@lru_cache
def step_tables(block: int = BLOCK) -> tuple[np.ndarray, np.ndarray, list[list[str]], np.ndarray, np.ndarray]:
    """(rows of costs, one message's table, its letters, a block's row before, what it adds).

    Rows of costs are numbered from 0, the row at the end of a conversation. The tables are indexed by
    row and by symbol, or by the symbols of a block as digits, the first highest.
    """
    end = (0, 2 * INSERT, INSERT, 0)
    rows, known, steps, letters = [end], {end: 0}, [], []
    for row in rows:
        steps.append([])
        letters.append([])
        for symbol in range(SYMBOLS):
            costs, choice = _before(row, symbol)
            least = min(costs)
            reduced = tuple(c - least for c in costs)
            if reduced not in known:
                known[reduced] = len(rows)
                rows.append(reduced)
            steps[-1].append((known[reduced], least))
            letters[-1].append(choice)
    one = np.array(steps)
    before, added = np.arange(len(rows))[:, None], np.zeros((len(rows), 1), int)
    for _ in range(block):  # put one more message in front of the block
        added = np.concatenate([added + one[before, s, 1] for s in range(SYMBOLS)], axis=1)
        before = np.concatenate([one[before, s, 0] for s in range(SYMBOLS)], axis=1)
    return np.array(rows), one, letters, before, added


def cheapest_edits(symbols: bytes, block: int = BLOCK) -> tuple[int, str]:
    """(price, letters) of the cheapest edits, the alphabetically first of them.

    K keeps a message, D deletes it, R changes its role, I inserts one.
    """
    rows, one, letters, before, added = step_tables(block)
    n = len(symbols) // block
    loose = len(symbols) - n * block  # messages at the end that fill no block
    row, cost, ends = 0, 0, []
    for symbol in reversed(symbols[n * block :]):
        row, cost = one[row, symbol, 0], cost + one[row, symbol, 1]
    codes = np.frombuffer(symbols[: n * block], np.uint8).reshape(n, block) @ SYMBOLS ** np.arange(block - 1, -1, -1)
    for code in codes[::-1]:
        ends.append(row)
        row, cost = before[row, code], cost + added[row, code]
    out, state = [], START
    for k in range(n + bool(loose)):
        part = symbols[k * block : (k + 1) * block]
        after = [ends[n - 1 - k] if k < n else 0]
        for symbol in part[:0:-1]:
            after.append(one[after[-1], symbol, 0])
        for symbol in part:
            choice = letters[after.pop()][symbol]
            while (letter := choice[state]) == "I":
                out.append(letter)
                state = NEXT[state]
            out.append(letter)
            state = state if letter == "D" else NEXT[state] if letter == "R" else kept_state(state, symbol % 4)
    while state in (SYSTEM, USER):
        out.append("I")
        state = NEXT[state]
    return int(cost + rows[row][START]), "".join(out)


_REPORT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple[int | None, Iterator[tuple]]]:
    """Each conversation's rows, one at a time; the rows come sorted."""
    rows = (row for batch in slices(batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(0))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and cheapest edits of each conversation; of a message only its symbol is held."""
    for conv, rows in _streamed(batches):
        turns, symbols, last = [], bytearray(), None
        faults = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        distinct = 0
        for _, turn, initial, copies, fault in rows:
            if not copies:
                continue
            if turn is not None and (not turns or turn != turns[-1]):
                turns, distinct = [turns[0] if turns else turn, turn], distinct + 1
            faults["illegal"] += copies - 1 + (last is not None and last + initial not in SOUND_PAIRS)
            last = initial
            if fault:
                faults[fault] += 1
            faults["blank" if fault == "blank" else "duplicate"] += copies - 1
            role = "sua".find(initial) if initial else -1
            symbol = REMOVED if fault in ("blank", "duplicate") else (role if role >= 0 else 3) + 4 * (fault == "truncated")
            symbols += bytes([symbol]) + bytes([REMOVED]) * (copies - 1)
        cost, audit = cheapest_edits(bytes(symbols))
        gaps = turns[1] - turns[0] + 1 - distinct if turns else 0
        yield pa.RecordBatch.from_pylist([{"conv_id": conv, "gaps": gaps, **faults, "cost": cost, "audit": audit}], schema=_REPORT)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint of each repaired conversation, whose texts pass by one at a time."""
    schema = pa.schema([*_REPORT, ("repaired_sha256", pa.string())])
    for _, rows in _streamed(batches):
        _, _, report, *_ = next(rows)
        edits, digest, state, empty = iter(report["audit"]), hashlib.sha256(), START, True

        def write(role: str, text: str) -> None:
            nonlocal empty
            digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
            empty = False

        for _, _, _, role, text, copies in rows:
            while copies:
                letter = next(edits)
                copies -= letter != "I"
                if letter == "D":
                    continue
                state = kept_state(state, "sua".find(role[:1])) if letter == "K" else NEXT[state]
                write(role if letter == "K" else ROLE_OF[state], "" if letter == "I" else text)
        for _ in edits:
            state = NEXT[state]
            write(ROLE_OF[state], "")
        yield pa.RecordBatch.from_pylist([{**report, "repaired_sha256": digest.hexdigest()}], schema=schema)


def repair_conversations(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conv_id of ``conversations``, one row each.

    ``messages`` has conv_id, turn, role and text; other columns are not read. A
    null role or text counts as one space. Messages are taken by turn, nulls first, then by
    role and text. The first fault of a message counts: blank, duplicate (role and text stood
    earlier) or truncated (the text does not end in ``.``, ``!`` or ``?``).

    Returns conv_id, ``gaps`` (missing turns), the three faults, ``illegal``
    (neighbours whose roles may not follow each other), ``cost``, ``audit`` (one letter an edit)
    and ``repaired_sha256`` (of ``role:text`` lines). Blank and duplicate messages
    are always deleted. A conversation without messages needs no edits. Rows without a conv_id
    are one conversation.

    Repeated messages are counted before they are shuffled. Of a conversation, a
    task holds one byte a message; its texts only pass through.
    """
    space = F.lit(SPACE)
    rows = messages.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    end = F.right(F.rtrim("text", space), F.lit(1))
    fault = F.when(end == "", "blank").when(seen, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    rows = store(rows.withColumn("fault", fault).withColumn("place", place), "messages")

    marks = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    short = rows.select("conv_id", "place", "turn", F.substring("role", 1, 1).alias("initial"), "copies", "fault")
    marked = short.unionByName(marks.withColumns({"place": F.lit(0), "copies": F.lit(0).cast("long")}), allowMissingColumns=True)
    dealt = marked.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
    columns = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    reports = dealt.mapInArrow(_report, columns)

    heads = reports.select("conv_id", F.lit(0).alias("place"), F.struct("*").alias("report"))
    lines = heads.unionByName(rows.select("conv_id", "place", "role", "text", "copies"), allowMissingColumns=True)
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_digest, f"{columns}, repaired_sha256 string")
