"""Small documents that the tests build, and plain readings of the same rules."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

ODD_TEXTS = [None, "", " \n\t ", "one", "Two words", "É é\x0bÉ", "a\rb\fc", "x " * 3000, " wide space ", "🙂 🙂 🙂"]


def some_texts(n: int, seed: int = 1) -> list[str]:
    """Made-up texts from a small vocabulary: copies, near copies and shared passages."""
    pick = random.Random(seed)
    words = [a + b for a in ("ba", "Ke", "li", "mo", "Zu") for b in ("r", "n", "st", "ß", "", "x9")]
    passage = pick.choices(words, k=30)
    out: list[str] = []
    while len(out) < n:
        kind = pick.random()
        if out and kind < 0.1:
            text = pick.choice(out)
        elif out and kind < 0.4:
            parts = pick.choice(out).split(" ")
            for _ in range(pick.choice([1, 1, 2, 5])):
                parts[pick.randrange(len(parts))] = pick.choice(words)
            text = " ".join(parts)
        else:
            parts = pick.choices(words, k=pick.choice([1, 2, 3, 12, 40, 90, 200]))
            if kind > 0.8:
                parts[len(parts) // 2 :] = passage + parts[len(parts) // 2 :]
            text = pick.choice([" ", "  ", "\n"]).join(parts)
        out.append(text)
    return out


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return WORD.findall(text.translate(LOWER) if lower else text)


def smallest_reachable(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """Smallest id that each id reaches by links."""
    root = {i: i for i in ids}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in ids}


def odd_documents(spark, n: int = 150):
    """Numbered texts, odd ones included, with a repeated row, a row without doc_id
    and columns named like those that the operators use inside."""
    texts = ODD_TEXTS + some_texts(n)
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, i % 5) for i, t in enumerate(texts)]
    rows += [rows[20], (None, texts[25], "s1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key int").repartition(5)
    clashing = [F.col("key").alias(c) for c in ("score", "component", "edge", "anchors", "row", "doc", "tokens")]
    return texts, docs.select("*", *clashing)
