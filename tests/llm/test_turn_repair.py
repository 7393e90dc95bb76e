"""Conversation repair against a search over all edits. All messages are made up."""

import hashlib
import random
import re
from itertools import count

import pytest

from chainmart.llm.turn_repair import cheapest_edits, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest_by_search(rows):
    """(cost, audit, lines) over every way to edit the messages (role, text, must go, breaks off)."""
    best = None

    def go(i, cost, audit, lines, inserted):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(rows):
            if SOUND.fullmatch("".join(line[0] for line in lines)):
                best = min(best or (cost, audit, lines), (cost, audit, lines))
        else:
            role, text, gone, broken = rows[i]
            go(i + 1, cost + 2, audit + "D", lines, 0)
            if not gone:
                go(i + 1, cost + 5 * broken, audit + "K", lines + [f"{role}:{text}"], 0)
                for new in ("user", "assistant"):
                    go(i + 1, cost + 1 + 5 * broken, audit + "R", lines + [f"{new}:{text}"], 0)
        if inserted < 2:
            for new in ("user", "assistant"):
                go(i, cost + 5, audit + "I", lines + [f"{new}:"], inserted + 1)

    go(0, 0, "", [], 0)
    return best


def some_messages(n, seed):
    pick = random.Random(seed)
    for conv in range(n):
        turn = count()
        for _ in range(pick.choice([0, 1, 2, 3, 4, 5])):
            row = (conv, next(turn) if pick.random() < 0.9 else None, pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), pick.choice(["Yes.", "No!", "half a", " \n", "", None, "Yes."]))
            yield row
            if pick.random() < 0.1:
                yield row
            if pick.random() < 0.1:
                next(turn)


def plain_report(rows):
    rows = sorted(((c, t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in rows), key=lambda m: (m[1] is not None, m[1] or 0, m[2], m[3]))
    turns = {t for _, t, _, _ in rows if t is not None}
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen, judged = set(), []
    for _, _, role, text in rows:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        judged.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    initials = [r[2][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, lines = cheapest_by_search(judged)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repair_equals_search_over_all_edits(spark):
    rows = list(some_messages(150, 5))
    rows += [(None, 0, "user", "Hi."), (None, 1, "assistant", "Hello.")]
    schema = "conv_id long, turn long, role string, text string"
    messages = spark.createDataFrame(rows, schema).selectExpr("*", "1 as fault", "2 as copies", "3 as place").repartition(6)
    known = spark.createDataFrame([(i,) for i in [*range(151), 3, None]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(messages, known).collect()}
    assert len(found) == 152
    for conv in found:
        assert found[conv] == plain_report([r for r in rows if r[0] == conv]), conv


def test_no_messages(spark):
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(messages, messages).collect() == []
    row = repair_conversations(messages, spark.createDataFrame([(4,)], "conv_id long")).first()
    assert tuple(row) == (4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


@pytest.mark.parametrize("block", [1, 3, 4])
def test_block_length_makes_no_difference(block):
    pick = random.Random(block)
    for n in [*range(12), 500]:
        symbols = bytes(pick.choices(range(9), k=n))
        assert cheapest_edits(symbols, block) == cheapest_edits(symbols, 2)


def test_long_conversation(spark):
    """20,000 turns and a text of a megabyte pass through one conversation."""
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"No {i}.") for i in range(20_000)]
    rows[5] = (1, 5, "assistant", "long " * 200_000 + ".")
    messages = spark.createDataFrame(rows, schema)
    row = repair_conversations(messages, messages).first()
    text = "\n".join(f"{r}:{t}" for _, _, r, t in rows)
    assert row.cost == 0 and row.audit == "K" * 20_000 and row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
