"""Documents drawn so that their words resemble those of a target collection.

Texts are cut into words by a regular-expression pre-tokenizer, which has nothing
to train. Words and pairs of neighbouring words are hashed into buckets. How much
more often a bucket occurs in the target than in the corpus is its gain, and a
document's weight is the mean gain of what it holds. Adding Gumbel noise to the
weights and keeping the highest sums draws documents without replacement, with
chances that follow their weights.

Every task sends one row a bucket, so the corpus is counted with a small shuffle.
The gains are one number a bucket, whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from chainmart.llm.files import store
from chainmart.llm.words import slices

BUCKETS = 10_000
PERCENT = 25
MIN_WORDS = 20
SEED = 7
PART_CHARS = 1 << 20
"""Characters that are cut into words at a time; longer texts are split between words."""
LONG_BYTES = 64
"""Features above this length are hashed one by one instead of side by side."""

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _word_lists(texts: Iterable[str | None]) -> Iterator[tuple[int, list[str], bool]]:
    """(row, words, whether the first word only repeats the last one of the list before)."""
    splitter, gap = pre_tokenizers.Split(Regex(_BETWEEN), behavior="removed"), re.compile(_BETWEEN)
    for row, text in enumerate(texts):
        text = (text or "").encode().lower().decode()  # bytes.lower changes A-Z only
        start, last = 0, []
        while start < len(text):
            cut = gap.search(text, start + PART_CHARS)
            end = cut.end() if cut else len(text)
            words = last + [word for word, _ in splitter.pre_tokenize_str(text[start:end])]
            yield row, words, bool(last)
            start, last = end, words[-1:]


_STEP = ~np.array([crc32(bytes([i]), 0xFFFFFFFF) for i in range(256)], np.uint32)


def window_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``, worked out for all spans a byte at a time."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    n_long = int(np.searchsorted(-lengths[order], -LONG_BYTES, "left"))
    short, out = order[n_long:], np.empty(len(starts), np.uint32)
    for i in order[:n_long]:
        out[i] = crc32(data[starts[i] : ends[i]])
    at, left = starts[short], -lengths[short]
    crc = np.full(len(short), 0xFFFFFFFF, np.uint32)
    for k in range(LONG_BYTES):
        n = int(np.searchsorted(left, -k, "left"))  # spans longer than k
        if not n:
            break
        crc[:n] = _STEP[(crc[:n] ^ data[at[:n] + k]) & 0xFF] ^ (crc[:n] >> np.uint32(8))
    out[short] = ~crc
    return out


def feature_buckets(texts: Iterable[str | None], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row of each word, row of each feature, bucket of each feature), part after part.

    A feature is a word or two neighbouring words of one text joined by a space.
    """

    def hashed(lists: list[tuple[int, list[str], bool]]):
        counts = [len(words) for _, words, _ in lists]
        rows = np.repeat([row for row, _, _ in lists], counts)
        data = np.frombuffer(" ".join(w for _, words, _ in lists for w in words).encode(), np.uint8)
        ends = np.append(np.flatnonzero(data == 0x20), len(data))
        starts = np.append(0, ends[:-1] + 1)
        firsts = np.cumsum([0, *counts[:-1]])
        alone = np.ones(len(rows), bool)
        alone[firsts[[again for _, _, again in lists]]] = False
        pairs = np.ones(len(rows), bool)
        pairs[firsts[1:] - 1] = pairs[-1] = False
        pairs = np.flatnonzero(pairs)
        windows = np.append(starts[alone], starts[pairs]), np.append(ends[alone], ends[pairs + 1])
        return rows[alone], np.append(rows[alone], rows[pairs]), (window_crcs(data, *windows) % buckets).astype(np.int64)

    held, size = [], 0
    for row, words, again in _word_lists(texts):
        if words:
            held.append((row, words, again))
            size += sum(map(len, words))
        if size >= PART_CHARS:
            yield hashed(held)
            held, size = [], 0
    if held:
        yield hashed(held)


def bucket_counts(table: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts of a table: one number a bucket."""
    schema = pa.schema([("bucket", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            for _, _, features in feature_buckets(batch["text"].to_pylist(), buckets):
                totals += np.bincount(features, minlength=buckets)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], schema=schema)

    sums = table.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, rounded down."""
    n = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + float(n)) / ((corpus + 1.0) * (target.sum() + float(n)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weights(gains: np.ndarray):
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, n_features, total = np.zeros((3, batch.num_rows), np.int64)
            for words, rows, features in feature_buckets(batch["text"].to_pylist(), len(gains)):
                n_words += np.bincount(words, minlength=batch.num_rows)
                n_features += np.bincount(rows, minlength=batch.num_rows)
                np.add.at(total, rows, gains[features])
            columns = [n_words, n_features, total // np.maximum(n_features, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], schema=schema)

    return run


def draw_like_target(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``.

    Of the rows with ``min_words`` words or more, the ``percent`` % with the
    highest scores are drawn and ranked from 1, ties by smaller doc_id; the others
    have no rank. The noise in a score depends on ``seed`` and the doc_id only.

    A null text has no words, so its weight is 0. A row without a doc_id has no
    score and takes no part in the draw. Repeated rows are drawn one by one. An
    empty target leaves the weights to the rarity of the words. Only doc_id and
    text are read, so other columns may have any name.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    weighed = docs.mapInArrow(_weights(gains), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = store(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "target-weights")

    # Scores are whole thousandths within narrow limits, so there are few different ones.
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    counts = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    wanted = percent * scored.where(able).count() // 100
    higher = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    levels = counts.select("score", higher.alias("higher")).where(F.col("higher") < wanted)
    row = F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "n_features", "weight"))
    joined = scored.join(levels, "score", "left").withColumn("able", able & F.col("higher").isNotNull())
    place = F.col("higher") + row
    drawn = joined.where("able").withColumn("rank", F.when(place <= wanted, place))
    rest = joined.where("not able").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def document_target_draw(spark: SparkSession, root: str) -> DataFrame:
    """Draw a quarter of all documents so that they resemble the benchmark's texts."""
    return draw_like_target(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
