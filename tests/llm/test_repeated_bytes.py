"""Removal of repeated byte strings, against a plain search."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from chainmart.llm import repeated_bytes
from chainmart.llm.files import store_hashes
from tests.llm.texts import odd_documents


def plain_cut(rows, length):
    """(doc_id, bytes, removed, runs, fingerprint) of texts with different doc_ids."""
    seen, out = set(), []
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            string = raw[i : i + length]
            if string in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(string)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("group, held", [(20_000, 100_000), (2, 50)])
def test_cut_equals_plain_search(spark, group, held):
    """The second setting takes most anchors apart and lets strings go on in other buckets."""
    _, docs = odd_documents(spark)
    pick = random.Random(2)
    more = ["-" * 500, "-" * 90, "ab" * 300 + "c" + "ab" * 80, "é" * 120] + ["".join(pick.choices("abc", k=40)) * pick.choice([1, 3, 5]) + "same end of many texts, 60 characters long at the least......" * 2 for _ in range(40)]
    more = spark.createDataFrame(list(enumerate(more, 1000)), "doc_id long, text string")
    docs = docs.select("doc_id", "text", "row", "doc").unionByName(more, allowMissingColumns=True)
    rows = {(r.doc_id, r.text) for r in docs.collect()}
    found = repeated_bytes.remove_repeated_bytes(docs, group=group, held=held).collect()
    assert len(found) == len(rows) + 1  # one row is there twice
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in found)
    assert {tuple(r)[:5] for r in found} == set(plain_cut(rows, 100))


def test_long_buffers_are_hashed_in_parts(monkeypatch):
    data = np.random.default_rng(1).integers(97, 100, 5000).astype(np.uint8)
    bounds = np.array([0, 40, 40, 900, 3500, 5000])
    whole = list(repeated_bytes.window_anchors(data, bounds, 100, 32))
    monkeypatch.setattr(repeated_bytes, "PART_BYTES", 700)
    parts = list(repeated_bytes.window_anchors(data, bounds, 100, 32))
    assert len(whole) == 1 and len(parts) == 8
    assert all((a == np.concatenate(b)).all() for a, b in zip(whole[0], zip(*parts)))


def test_two_texts_under_one_doc_id(spark):
    """One of them keeps the shared string."""
    shared = "".join(map(chr, range(200, 260)))
    docs = spark.createDataFrame([(1, "a" + shared), (1, "b" + shared), (1, "b" + shared)], "doc_id long, text string")
    removed = sorted(r.n_removed for r in repeated_bytes.remove_repeated_bytes(docs).collect())
    assert removed in ([0, 0, 120], [0, 120, 120])


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_bytes.remove_repeated_bytes(none).collect() == []


def test_common_anchor_is_told_apart_by_the_bytes_around_it():
    """Each string stays in one stretch, and a stretch is sent three times at most, not once a string."""
    pick, anchor = random.Random(3), b"thirty-two bytes that many have."
    texts = [bytes(pick.choices(b"abcdefgh", k=68)) + anchor + bytes(pick.choices(b"abcdefgh", k=68)) for _ in range(50)]
    rows = [(anchor, doc, 0, 7 + doc % 5, 69 - doc % 5, text[doc % 5 :]) for doc, text in enumerate(texts)]
    batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), repeated_bytes._STRETCH)], schema=repeated_bytes._STRETCH)
    parts = [r for b in repeated_bytes._longer(100, 32)([batch]) for r in b.to_pylist()]
    assert len(parts) == 3 * len(rows) and len({r["lead"] for r in parts}) == len(parts)
    strings = [(r["doc"], r["at"] + i, r["body"][i : i + 100]) for r in parts for i in range(r["n"])]
    assert sorted(strings) == [(doc, at + i, body[i : i + 100]) for _, doc, _, at, n, body in rows for i in range(n)]
    assert all(r["lead"] in r["body"][i : i + 100] and len(r["lead"]) == 78 for r in parts for i in range(r["n"]))


def test_stored_hashes_are_found_again(spark):
    values = np.random.default_rng(4).integers(-(1 << 63), (1 << 63) - 1, 600)
    stored = store_hashes(spark.createDataFrame([(int(v),) for v in values[:300]], "h long"), "hashes")
    assert stored.contains(values).tolist() == [True] * 300 + [False] * 300
    assert not store_hashes(spark.createDataFrame([], "h long"), "hashes").contains(values).any()
