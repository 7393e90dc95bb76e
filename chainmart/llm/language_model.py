"""Word n-gram language model with interpolated modified Kneser-Ney smoothing.

Counting: tasks count the n-grams of their texts and send them to buckets by the
word before the last. A bucket so holds all that is needed for its shorter n-grams
too, down to pairs; its distinct pairs tell how many different words precede each
word. All buckets store their counts as arrays sorted by hash. Scoring tasks
memory-map these files, so a worker holds only the pages it touches, whatever the
size of the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.llm.files import map_array, new_file, write_array
from chainmart.llm.words import Words, mix, slices, text_words
from chainmart.sources.workspace import work_dir

BEGIN, END = np.uint64(1), np.uint64(2)
"""Hashes of the marks before and after each text; no word has them in practice."""
ORDER = 3
"""Words in the longest n-grams."""
HELD_WORDS = 2_000_000
"""Words whose n-grams a counting task combines before it sends them on."""
PRIOR = 0.1

_WORD = np.dtype([("word", "u8"), ("before", "u4"), ("count", "u8")])
_ROWS = pa.schema([("bucket", pa.int32()), ("kind", pa.string()), ("a", pa.binary()), ("b", pa.binary()), ("c", pa.binary()), ("totals", pa.list_(pa.float64()))])
_ROWS_SQL = "bucket int, kind string, a binary, b binary, c binary, totals array<double>"


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first) + second)


def bucket_of(words: np.ndarray, bits: int) -> np.ndarray:
    return (mix(words) >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(words), np.int32)


def context_hash(words: list[np.ndarray]) -> np.ndarray:
    """Hash of the words before a token, the nearest last."""
    out = words[-1]
    for word in words[-2::-1]:
        out = pair_hash(out, word)
    return out


def text_grams(words: Words, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The ``order`` - 1 words before every token and the token, ends included, and each text's first token.

    A word is stood for by 48 bits of its hash, which saves much of what is sent.
    """
    bounds = words.bounds
    starts = bounds[:-1] + np.arange(len(words.counts))
    tokens = np.insert(words.hashes >> np.uint64(16), bounds[1:], END)
    place = np.arange(len(tokens)) - np.repeat(starts, words.counts + 1)
    return [*(np.where(place >= k, np.roll(tokens, k), BEGIN) for k in range(order - 1, 0, -1)), tokens], starts


def combine(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, the place of one of each, and the sums of its values."""
    if not len(keys):
        return keys, np.zeros(0, np.int64), list(values)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[begins], order[begins], [np.add.reduceat(v[order], begins) for v in values]


def _rows(parts: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*parts), _ROWS)] if parts else [pa.array([], f.type) for f in _ROWS], schema=_ROWS)


def _split(buckets: np.ndarray, kind: str, *columns: np.ndarray) -> list[tuple]:
    """One row for each bucket, with its share of the columns."""
    order = np.argsort(buckets, kind="stable")
    numbers, begins = np.unique(buckets[order], return_index=True)
    cuts = np.append(begins, len(order))
    return [(int(n), kind, *(c[order[low:high]].tobytes() for c in columns), None) for n, low, high in zip(numbers, cuts[:-1], cuts[1:])]


def _planes(values: np.ndarray) -> bytes:
    """Compressed numbers: all their first bytes, then all second ones, and so on."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _from_planes(data: bytes, size: int, dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data, width * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(dtype).ravel()


def _pack(grams: list[np.ndarray]) -> tuple[bytes, bytes]:
    """The steps between the distinct words, after their number, and the places of all words among them."""
    names, which = np.unique(np.concatenate(grams), return_inverse=True)
    return len(names).to_bytes(4) + _planes(np.diff(names, prepend=np.uint64(0))), _planes(which.astype(np.uint32))


def _unpack(names: bytes, places: bytes, order: int, size: int) -> np.ndarray:
    words = np.cumsum(_from_planes(names[4:], int.from_bytes(names[:4]), np.uint64), dtype=np.uint64)
    return words[_from_planes(places, order * size, np.uint32)].reshape(order, size)


def _count_grams(bits: int, order: int):
    def flush(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        grams = [np.concatenate(x) for x in zip(*held)]
        _, at, (counts,) = combine(pair_hash(context_hash(grams[:-1]), grams[-1]), np.ones(len(grams[-1]), np.uint32))
        before, tokens = grams[-2][at], grams[-1][at]
        # By bucket, then by the last two words: equal neighbours compress well.
        by = np.argsort((mix(before) >> np.uint64(32) << np.uint64(32)) | (tokens >> np.uint64(32)))
        grams, counts = [g[at[by]] for g in grams], counts[by].astype(np.uint32)
        numbers, begins = np.unique(bucket_of(grams[-2], bits), return_index=True)
        cuts = np.append(begins, len(counts))
        return _rows([(int(n), "grams", *_pack([g[low:high] for g in grams]), counts[low:high].tobytes(), None) for n, low, high in zip(numbers, cuts[:-1], cuts[1:])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches):
            for words in text_words(batch["text"], lower=True):
                held.append(text_grams(words, order)[0])
                size += len(words.hashes)
                if size >= HELD_WORDS:
                    yield flush(held)
                    held, size = [], 0
        if held:
            yield flush(held)

    return run


def _column(table: pa.Table, name: str, dtype) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, dtype) for x in table[name].to_pylist()])


def _frequencies(counts: np.ndarray) -> list[float]:
    return [float((counts == k).sum()) for k in (1, 2, 3, 4)]


def _write_table(uri: str, keys: np.ndarray, *columns: np.ndarray) -> None:
    """Store sorted hashes and a number for each in every column.

    The first bits of a hash lead to a short stretch of the table, which holds the
    next 32 bits. An unknown hash is taken for a stored one in fewer than one of
    100 million lookups. Most numbers are small and take a byte; those from 255 on
    stand at the end, with their places.
    """
    bits = max(1, (len(keys) // 16).bit_length())
    begins = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    numbers = np.concatenate([*columns, np.zeros(-len(columns) * len(keys) % 4)])
    large = np.flatnonzero(numbers >= 255)
    parts = [np.array([bits]), begins, _short(keys, bits), np.minimum(numbers, 255).astype(np.uint8).view(np.uint32), large, numbers[large].astype(np.float32).view(np.uint32)]
    write_array(uri, np.concatenate([x.astype(np.uint32) for x in parts]))


def _short(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(32 - bits) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _look_up(table: np.ndarray, wanted: np.ndarray, columns: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted hashes a table holds, and their numbers, a row for each column."""
    bits = int(table[0])
    begins, rest = table[1 : (1 << bits) + 2], table[(1 << bits) + 2 :]
    size = int(begins[-1])
    if not size:
        return np.zeros(0, np.int64), np.zeros((columns, 0))
    stored, keys, slot = rest[:size], _short(wanted, bits), (wanted >> np.uint64(64 - bits)).astype(np.int64)
    low, end = begins[slot].astype(np.int64), begins[slot + 1].astype(np.int64)
    high = end
    for _ in range(int((end - low).max(initial=0)).bit_length()):
        middle = (low + high) >> 1
        less = (low < high) & (stored[np.minimum(middle, size - 1)] < keys)
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    found = np.flatnonzero((low < end) & (stored[np.minimum(low, size - 1)] == keys))
    places, end = np.arange(columns)[:, None] * size + low[found], size + -(-columns * size // 4)
    values = rest[size:end].view(np.uint8)[places].astype(np.float64)
    large = rest[end:].reshape(2, -1)
    values[values == 255] = large[1].view(np.float32)[np.searchsorted(large[0], places[values == 255])]
    return found, values


def _store_grams(folder: str, bits: int, order: int):
    """Store one bucket of n-grams of all lengths; pass on what it says about the last words."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        counts = _column(table, "c", np.uint32).astype(np.uint64)
        rows = zip(*(table[x].to_pylist() for x in "abc"))
        grams = list(np.concatenate([_unpack(a, b, order, len(c) // 4) for a, b, c in rows], axis=1))
        uri, total, frequencies = new_file(folder, f"grams-{key[0].as_py()}"), counts, []
        for length in range(order, 1, -1):
            grams = grams[-length:]
            keys, at, (counts, total) = combine(pair_hash(context_hash(grams[:-1]), grams[-1]), counts, total)
            grams = [g[at] for g in grams]
            once = counts == 1
            _write_table(f"{uri}.{length}.once", keys[once])
            _write_table(f"{uri}.{length}.more", keys[~once], counts[~once])
            contexts, _, sums = combine(context_hash(grams[:-1]), *(x.astype(np.float64) for x in (counts, once, counts == 2, counts > 2)))
            often = sums[0] > 1  # the others have one n-gram, seen once
            _write_table(f"{uri}.{length}.contexts", contexts[often], *(x[often] for x in sums))
            frequencies += _frequencies(counts)
            # A shorter n-gram counts the different words before it, or its uses if it begins a text.
            counts = np.where(grams[1] == BEGIN, total, np.uint64(1))
        words, _, (preceding, total) = combine(grams[-1], counts, total)
        done = (key[0].as_py(), "stored", uri.encode(), None, None, frequencies)
        return pa.Table.from_batches([_rows([done, *_split(bucket_of(words, bits), "words", words, preceding.astype(np.uint32), total.astype(np.uint64))])])

    return run


def _store_words(folder: str):
    """Store one bucket of words; return the names of all stored files."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        stored = table.filter(pa.compute.equal(table["kind"], "stored"))
        table = table.filter(pa.compute.equal(table["kind"], "words"))
        if not len(table):
            return stored
        words, _, (preceding, total) = combine(_column(table, "a", np.uint64), _column(table, "b", np.uint32).astype(np.uint64), _column(table, "c", np.uint64))
        array = np.empty(len(words), _WORD)
        array["word"], array["before"], array["count"] = words, preceding, total
        uri = new_file(folder, f"words-{key[0].as_py()}")
        write_array(uri, array)
        totals = [*_frequencies(preceding), float(len(words)), float(preceding.sum()), float(total.sum())]
        return pa.concat_tables([stored, pa.Table.from_batches([_rows([(key[0].as_py(), "words", uri.encode(), None, None, totals)])])])

    return run


def discounts(ones: float, twos: float, threes: float, fours: float) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more.

    Tables too small to estimate a discount from use half the count, 1.5 at most.
    """
    out, n = np.array([0.0, 0.5, 1.0, 1.5]), (ones, twos, threes, fours)
    share = ones / (ones + 2 * twos) if ones else 0.0
    for k in (1, 2, 3):
        value = k - (k + 1) * share * n[k] / n[k - 1] if n[k - 1] else 0.0
        if 0 < value < k:
            out[k] = value
    return out


@dataclass
class NgramModel:
    """Names of the model's files by bucket, and its totals; small, so it travels with tasks."""

    order: int
    bits: int
    grams: dict[int, str]
    words: dict[int, str]
    gram_discounts: dict[int, np.ndarray]
    word_discounts: np.ndarray
    word_frequencies: tuple[float, float, float]
    vocabulary: int
    distinct_pairs: float
    tokens: int
    _maps: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_maps": {}}

    def _array(self, uri: str, dtype) -> np.ndarray:
        if uri not in self._maps:
            self._maps[uri] = map_array(uri, np.dtype(dtype))
        return self._maps[uri]

    def _by_bucket(self, words: np.ndarray, names: dict[int, str]) -> Iterator[tuple[np.ndarray, str]]:
        buckets = bucket_of(words, self.bits)
        order = np.argsort(buckets, kind="stable")
        numbers, begins = np.unique(buckets[order], return_index=True)
        for n, at in zip(numbers, np.split(order, begins[1:])):
            if int(n) in names:
                yield at, names[int(n)]

    @cached_property
    def _left_for_unseen(self) -> float:
        return float(self.word_discounts[1:] @ np.array(self.word_frequencies)) / max(self.distinct_pairs, 1)

    def word_values(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count and lower-order probability of distinct words."""
        counts, before = np.zeros(len(words)), np.zeros(len(words))
        for at, uri in self._by_bucket(words, self.words):
            stored = self._array(uri, _WORD)
            place, found = _find(stored["word"], words[at])
            counts[at[found]], before[at[found]] = stored["count"][place], stored["before"][place]
        if not self.vocabulary:
            return counts, np.ones(len(words))
        taken = self.word_discounts[np.minimum(before, 3).astype(int)]
        return counts, (before - taken) / self.distinct_pairs + self._left_for_unseen / (self.vocabulary + 1)

    def gram_values(self, before: list[np.ndarray], tokens: np.ndarray, lower: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of tokens after the words before them, and which of these n-grams are known.

        ``lower`` are the probabilities after one word less, ``seen`` tells whether
        the words before occur in training.
        """
        length, context = len(before) + 1, context_hash(before)
        grams, taken = pair_hash(context, tokens), self.gram_discounts[length]
        out, known = lower.copy(), np.zeros(len(tokens), bool)
        rows = np.flatnonzero(seen)
        rows = rows[np.argsort(grams[rows])]  # near each other in the files
        for at, uri in self._by_bucket(before[-1][rows], self.grams):
            at = rows[at]
            sums = np.repeat([[1.0], [1.0], [0.0], [0.0]], len(at), axis=1)
            often, values = _look_up(self._array(f"{uri}.{length}.contexts", np.uint32), context[at], 4)
            sums[:, often] = values
            counts = np.zeros(len(at))
            more, values = _look_up(self._array(f"{uri}.{length}.more", np.uint32), grams[at], 1)
            counts[more] = values[0]
            rest = np.flatnonzero(counts == 0)
            counts[rest[_look_up(self._array(f"{uri}.{length}.once", np.uint32), grams[at[rest]])[0]]] = 1
            out[at] = (counts - taken[np.minimum(counts, 3).astype(int)] + taken[1:] @ sums[1:] * lower[at]) / sums[0]
            known[at] = counts > 0
        return out, known


def _find(stored: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a sorted array of the wanted values that it holds, and which those are."""
    if not len(stored):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(stored, wanted), len(stored) - 1)
    found = np.flatnonzero(stored[place] == wanted)
    return place[found], found


def fit_ngrams(texts: DataFrame, order: int = ORDER) -> NgramModel:
    """Count all texts (column ``text``; null counts as empty) and store the model.

    ``order`` is the number of words in the longest n-grams, 2 or more.
    A-Z count as a-z. The number of buckets follows ``spark.sql.shuffle.partitions``.
    """
    spark = texts.sparkSession
    bits = (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    folder = work_dir(spark, "ngrams")
    counted = texts.select("text").mapInArrow(_count_grams(bits, order), _ROWS_SQL)
    grams = counted.groupBy("bucket").applyInArrow(_store_grams(folder, bits, order), _ROWS_SQL)
    stored = grams.groupBy("bucket").applyInArrow(_store_words(folder), _ROWS_SQL).select("bucket", "kind", "a", "totals").collect()
    names = {kind: {r.bucket: bytes(r.a).decode() for r in stored if r.kind == kind} for kind in ("stored", "words")}
    of_grams = np.sum([r.totals for r in stored if r.kind == "stored"] or [[0.0] * 4 * (order - 1)], axis=0).reshape(-1, 4)
    of_words = np.sum([r.totals for r in stored if r.kind == "words"] or [[0.0] * 7], axis=0)
    ones, twos, threes, fours, vocabulary, distinct, tokens = map(float, of_words)
    taken = {order - k: discounts(*n) for k, n in enumerate(of_grams)}
    return NgramModel(order, bits, names["stored"], names["words"], taken, discounts(ones, twos, threes, fours), (ones, twos, vocabulary - ones - twos), int(vocabulary), distinct, int(tokens))


def _score(model: NgramModel):
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for words in text_words(batch["text"], lower=True):
                grams, starts = text_grams(words, model.order)
                distinct, which = np.unique(grams[-1], return_inverse=True)
                counts, lower = model.word_values(distinct)
                base = np.log10((counts + PRIOR) / (model.tokens + PRIOR * (model.vocabulary + 1)))
                chances, known = lower[which], (counts > 0)[which]
                for length in range(2, model.order + 1):
                    seen = np.roll(known, 1)  # the words before a token are the n-gram that ends there
                    seen[starts] = model.tokens > 0
                    chances, known = model.gram_values(grams[-length:-1], grams[-1], chances, seen)
                columns = [words.counts + 1, np.add.reduceat((counts > 0).astype(np.int64)[which], starts), np.add.reduceat(base[which], starts), np.add.reduceat(np.log10(chances), starts)]
                ids = batch["doc_id"].slice(words.first, len(words.counts)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema)

    return run


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Log10 probability of every text under the model and under plain word counts.

    One row per row of ``docs``: doc_id, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``base_score`` and ``score``. A null
    text is scored as an empty one.
    """
    return docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, n_tokens long, n_known long, base_score double, score double")


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them, chosen by doc_id."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    model = fit_ngrams(docs.where(~held_out))
    scored = score_texts(docs, model).withColumns({"held_out": held_out, "train_tokens": F.lit(model.tokens).cast("long")})
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
