"""Drawing documents like a target, against a plain reading of the same rules."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainmart.llm import target_resampling
from tests.llm.texts import LOWER, ODD_TEXTS, odd_documents, some_texts

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORDS.findall((text or "").translate(LOWER))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_draw(rows, target, buckets, percent, min_words, seed):
    def held(texts):
        return Counter(crc32(f.encode()) % buckets for text in texts for f in features(text)[1])

    s, t = held(text for _, text in rows), held(target)
    n, m = s.total(), t.total()
    out, able = [], []
    for doc, text in rows:
        n_words, own = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (n + buckets) / ((s[b] + 1) * (m + buckets)))) for b in (crc32(f.encode()) % buckets for f in own)]
        weight = sum(gains) // len(gains) if gains else 0
        score = None
        if doc is not None:
            h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if n_words >= min_words:
                able.append((-score, doc, len(own), weight))
        out.append((doc, len(own), weight, score))
    drawn = {(doc, k, w, -s): rank for rank, (s, doc, k, w) in reversed(list(enumerate(sorted(able)[: percent * len(able) // 100], 1)))}
    return out, drawn


@pytest.mark.parametrize("percent", [25, 70])
def test_draw_equals_plain_version(spark, percent):
    texts, docs = odd_documents(spark)
    long_word = "w" * 500 + " X-y " + "é" * 90
    docs = docs.select("doc_id", "text", "score").unionByName(spark.createDataFrame([(900, long_word, 1)], "doc_id long, text string, score int"))
    target = [texts[12], None, "", "Keß zur LINEß"]
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    expected, drawn = plain_draw(rows, target, 97, percent, 3, 7)
    found = target_resampling.draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), 97, percent, 3, 7).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted((tuple(r)[:4] for r in found), key=key) == sorted(expected, key=key)
    ranks = sorted((r.rank, r.doc_id) for r in found if r.rank)
    assert [rank for rank, _ in ranks] == list(range(1, len(ranks) + 1))
    firsts = {}
    for r in sorted((r for r in found if r.rank), key=lambda r: r.rank):
        firsts.setdefault(tuple(r)[:4], r.rank)
    assert firsts == drawn


def test_documents_of_the_target_kind_are_preferred(spark):
    """Half of the texts use the target's words; most of those drawn do."""
    rows = [(i, " ".join(f"{'tea' if i % 2 else 'rock'}{(i * k) % 50}" for k in range(1, 40))) for i in range(400)]
    docs, target = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(rows[i][1],) for i in range(1, 40, 2)], "text string")
    drawn = [r.doc_id for r in target_resampling.draw_like_target(docs, target).where("rank is not null").collect()]
    assert len(drawn) == 100 and sum(i % 2 for i in drawn) > 80


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    none = docs.where("doc_id > 1")
    assert target_resampling.draw_like_target(none, docs).collect() == []
    row = target_resampling.draw_like_target(docs, none, min_words=1, percent=100).first()
    assert row.n_features == 5 and row["rank"] == 1


def test_long_texts_are_cut_in_parts(monkeypatch):
    texts = [*ODD_TEXTS, *some_texts(30), "w" * 300, "-" * 300]
    monkeypatch.setattr(target_resampling, "PART_CHARS", 50)
    found = [Counter() for _ in texts]
    for _, rows, own in target_resampling.feature_buckets(texts, 97):
        for row, bucket in zip(rows, own):
            found[row][bucket] += 1
    assert found == [Counter(crc32(f.encode()) % 97 for f in features(text)[1]) for text in texts]


def test_hashes_of_spans():
    data = np.frombuffer(bytes(range(256)) * 3, np.uint8)
    starts, ends = np.array([0, 5, 5, 7, 100]), np.array([1, 5, 70, 600, 164])
    assert target_resampling.window_crcs(data, starts, ends).tolist() == [crc32(data[a:b]) for a, b in zip(starts, ends)]
