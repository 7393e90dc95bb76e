"""Text quality classifier: logistic regression on hashed word n-grams.

Features are words, word pairs, the character classes of words, pairs of those,
and words said twice in a row. Each hashes to one of ``2 ** BITS`` weights, and
its value is its share of the text's words, so a score is one sparse dot product.

Training follows the regularised leader (the per-coordinate FTRL-Proximal
update): shards of the labelled rows train side by side and their weights are
averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow.compute import struct_field
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.llm.words import Words, mix, slices, text_words

BITS = 18
SHARDS = 8
SAMPLE = 20_000
"""Labelled rows to train on at most, those with the least hashed doc_id."""
EPOCHS = 10
RATE, SMOOTH, L1, L2 = 1.0, 1.0, 1e-3, 1e-3
THRESHOLD = 0.7

_CLASS = np.full(256, 2, np.uint8)
for _bit, _chars in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", None, "0123456789", ".,;:'\"()-", "!?", "|", "#*$%&@^~=+_", "<>{}[]\\/`")):
    for _c in _chars or "":
        _CLASS[ord(_c)] = 1 << _bit
_CLASS[[0x20, *range(0x09, 0x0E)]] = 0


def features(words: Words) -> list[np.ndarray]:
    """Weight index of each word's features; one array per kind of feature."""
    n = len(words.hashes)
    if not n:
        return []
    classes = np.bitwise_or.reduceat(_CLASS[words.data], words.starts).astype(np.uint64)
    starts_text = np.zeros(n + 1, bool)
    starts_text[words.bounds] = True

    def before(x: np.ndarray) -> np.ndarray:
        out = np.roll(x, 1)
        out[starts_text[:n]] = 0
        return out

    previous = before(words.hashes)
    kinds = (words.hashes, mix(previous) + words.hashes, classes, before(classes) * np.uint64(256) + classes, (previous == words.hashes).astype(np.uint64))
    return [(mix(x + np.uint64(0x9E3779B97F4A7C15 * (k + 1) % 2**64)) >> np.uint64(64 - BITS)).astype(np.int64) for k, x in enumerate(kinds)]


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights after FTRL-Proximal updates on (index, value, label) examples.

    The last weight is the constant term.
    """
    z, squares, weights = (np.zeros((1 << BITS) + 1) for _ in range(3))
    for _ in range(epochs):
        for at, x, y in examples:
            w = np.where(np.abs(z[at]) <= L1, 0.0, (np.sign(z[at]) * L1 - z[at]) / ((SMOOTH + np.sqrt(squares[at])) / RATE + L2))
            error = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y
            step = error * x
            grown = squares[at] + step * step
            z[at] += step - (np.sqrt(grown) - np.sqrt(squares[at])) / RATE * w
            squares[at] = grown
            weights[at] = w
    return weights


def _train_shard(table: pa.Table) -> pa.Table:
    table = table.combine_chunks().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    examples = []
    order = mix(np.asarray(table["doc_id"]).astype(np.uint64))
    texts = table["text"].combine_chunks()
    for words in text_words(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts):
        found, bounds = features(words), words.bounds
        for i, n in enumerate(words.counts):
            row = words.first + i
            own = np.concatenate([f[bounds[i] : bounds[i + 1]] for f in found]) if n else np.zeros(0, np.int64)
            at, count = np.unique(own, return_counts=True)
            at, x = np.append(at, 1 << BITS).astype(np.int32), np.append(count / max(n, 1), 1.0).astype(np.float32)
            examples.append((order[row], (at, x, int(table["label"][row].as_py()))))
    weights = train([e for _, e in sorted(examples, key=lambda e: e[0])])
    return pa.table([[weights.tobytes()]], schema=pa.schema([("weights", pa.binary())]))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, shards: int = SHARDS) -> np.ndarray:
    """Weights learned from ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs``.

    Rows with a null doc_id or quality are not used. Without any usable row all
    weights are zero, which scores every text 0.5.
    """
    known = labels.where("doc_id is not null and quality is not null").select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("quality") > 0).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
    shard = F.pmod(F.hash("doc_id"), F.lit(shards))
    rows = texts.groupBy(shard).applyInArrow(_train_shard, "weights binary").collect()
    parts = [np.frombuffer(r.weights) for r in rows]
    return reduce(np.add, parts) / len(parts) if parts else np.zeros((1 << BITS) + 1)


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.frombuffer(shared.value)
        for batch in slices(batches):
            scores = []
            for words in text_words(struct_field(batch["row"], "text")):
                sums = np.concatenate([[0.0], np.cumsum(sum((weights[f] for f in features(words)), np.zeros(len(words.hashes))))])
                total = np.diff(sums[words.bounds]) / np.maximum(words.counts, 1) + weights[-1]
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["row", "score"])

    return run


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``row`` (a struct of all columns) and ``score`` (0 to 1, higher is better) per row.

    Null and empty texts get the score of the constant term alone.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    shared = docs.sparkSession.sparkContext.broadcast(weights.tobytes())
    return rows.mapInArrow(_score(shared), f"row {rows.schema['row'].dataType.simpleString()}, score double")


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a quarter of the labels, chosen by doc_id, is held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    scored = score_quality(docs, fit_quality(docs, labels)).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
