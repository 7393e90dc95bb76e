"""Removal of long byte strings that already occurred earlier in the corpus.

A sorted array of suffixes puts equal strings next to each other. The suffixes of
a whole corpus are too many to send about, so only those that may repeat are
sorted. Every string of 100 bytes is stood for by its anchor, the run of 32 bytes
in it with the least hash. Equal strings have equal anchors and neighbours mostly
share theirs, so one anchor in about 35 bytes is counted. The hashes of those that
occur again are stored in files, in which each task looks up the anchors of its texts,
so no text is sent about for it. Only strings whose anchor occurs again go on, those
with one anchor together in one stretch of text.

Stretches are dealt out by ranges of their anchor's bytes, whose limits Spark
samples. Each bucket sorts the suffixes of its stretches by a multikey quicksort
on eight bytes at a time and keeps the first of equal ones. An anchor with very many
stretches is first told apart by the bytes around it, which few of them share. Only
where most of the string is as common is it taken apart into single strings.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.llm.files import StoredHashes, store, store_hashes
from chainmart.llm.words import mix, slices

LENGTH = 100
ANCHOR = 32
PART_BYTES = 1 << 20
"""Bytes that are hashed at a time."""
HELD = 100_000
"""Stretches that a task compares before it sends them on, and that a bucket sorts at a time."""
STRINGS = 1_000_000
"""Strings in them after which a bucket sorts them, however few the stretches."""
GROUP = 20_000
"""Stretches of one anchor above which they are taken apart."""

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


@lru_cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of a factor and of its inverse."""
    both = np.array([[1] + [x] * (n - 1) for x in (int(_ODD), pow(int(_ODD), -1, 1 << 64))], np.uint64)
    return tuple(np.multiply.accumulate(both, axis=1))


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column without nulls, and where each text starts in them."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def window_anchors(data: np.ndarray, bounds: np.ndarray, length: int, anchor: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(start of each string of ``length`` bytes within one text, its anchor's place and hash)."""
    width, low = length - anchor + 1, np.uint64((1 << 21) - 1)
    up, down = _powers(PART_BYTES + length)
    for first in range(0, len(data) - length + 1, PART_BYTES):
        part = data[first : first + PART_BYTES + length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * up[: len(part)], out=sums[1:])
        hashes = mix((sums[anchor:] - sums[:-anchor]) * down[: len(part) - anchor + 1])
        # The place in the low bits makes the first of equal hashes the least.
        least, covers = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
        while covers < width:
            step = min(covers, width - covers)
            least, covers = np.minimum(least[:-step], least[step:]), covers + step
        starts = np.arange(first, first + len(least))
        text = np.searchsorted(bounds, starts, "right")
        whole = bounds[text] - starts >= length
        place = (least[whole] & low).astype(np.int64)
        # Least hashes have their first bits in common; the factor spreads them.
        yield starts[whole], place + first, (hashes[place] * _ODD).view(np.int64)


def _own(batches: Iterator[pa.RecordBatch], copied: StoredHashes) -> Iterator[pa.RecordBatch]:
    """The texts that are no copies of others."""
    for batch in slices(batches):
        yield batch.filter(pa.array(~copied.contains(np.asarray(batch["id"]))))


def _anchors(length: int, anchor: int, copied: StoredHashes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _own(batches, copied):
            for _, places, hashes in window_anchors(*_buffer(batch["text"]), length, anchor):
                yield pa.RecordBatch.from_arrays([pa.array(hashes[np.diff(places, prepend=-1) != 0])], ["anchor"])

    return run


_STRETCH = pa.schema([("lead", pa.binary()), ("doc", pa.int64()), ("part", pa.int32()), ("at", pa.int32()), ("n", pa.int32()), ("body", pa.binary())])
_STRETCH_SQL = "lead binary, doc long, part int, at int, n int, body binary"


def _stretches(length: int, anchor: int, most: int, copied: StoredHashes, repeated: StoredHashes):
    """Stretches of text whose anchor occurs again.

    Of equal ones that a task holds at a time, only the first keeps its bytes; the
    others are known to repeat it.
    """

    def settle(held: dict[bytes, tuple], known: list[tuple]) -> pa.RecordBatch:
        rows = [(lead, *key, len(body) - length + 1, body) for body, (key, lead) in held.items()]
        for *text, at, n in sorted((*key, n) for key, n in known):
            if rows[-1][0] is None and rows[-1][1:3] == (*text,) and at <= rows[-1][3] + rows[-1][4]:
                at, n = rows[-1][3], max(rows[-1][4], at + n - rows.pop()[3])
            rows.append((None, *text, at, n, None))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _STRETCH)], schema=_STRETCH)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = {}, []
        for batch in _own(batches, copied):
            data, bounds = _buffer(batch["text"])
            raw, ids = data.tobytes(), list(zip(batch["doc"].to_pylist(), batch["part"].to_pylist()))
            for starts, places, hashes in window_anchors(data, bounds, length, anchor):
                new = np.flatnonzero(np.diff(places, prepend=-1))
                chosen = np.repeat(repeated.contains(hashes[new]), np.diff(np.append(new, len(places))))
                starts, places = starts[chosen], places[chosen]
                begins = np.flatnonzero((np.diff(places, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
                rows = (np.searchsorted(bounds, starts[begins], "right") - 1).tolist()
                ends = starts[np.append(begins[1:], len(starts)) - 1] + length
                for row, a, b, place in zip(rows, starts[begins].tolist(), ends.tolist(), places[begins].tolist()):
                    key, body = (*ids[row], a - int(bounds[row])), raw[a:b]
                    first = held.get(body)
                    if first is None or key < first[0]:
                        held[body] = (key, raw[place : place + anchor])
                        key = first and first[0]
                    if key and key != held[body][0]:
                        known.append((key, b - a - length + 1))
            if len(held) + len(known) >= most:
                yield settle(held, known)
                held, known = {}, []
        if held:
            yield settle(held, known)

    return run


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(index into ``starts``, group) of the suffixes whose first ``length`` bytes are not unique.

    A multikey quicksort that splits all groups at once: each step orders them by the next eight
    bytes. A group whose bytes agree stays as it is, and a suffix that stands alone needs no further look.
    """
    eights = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)
    left, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in [*range(0, length - 8, 8), length - 8]:
        key = eights[starts[left] + depth].view(">u8").ravel().astype(np.uint64)
        first = np.flatnonzero(np.diff(group, prepend=-1))
        mixed = np.logical_or.reduceat(key != np.repeat(key[first], np.diff(np.append(first, len(group)))), first) if len(first) else first
        slots = np.flatnonzero(np.repeat(mixed, np.diff(np.append(first, len(group)))))
        order = slots[np.lexsort((key[slots], group[slots]))]
        left[slots], key[slots] = left[order], key[order]
        new = (np.diff(group, prepend=-1) != 0) | np.append(True, key[1:] != key[:-1])[: len(left)]
        group = np.cumsum(new) - 1
        shared = np.bincount(group, minlength=1)[group] > 1
        left, group = left[shared], group[shared]
    return left, group


def _longer(length: int, anchor: int):
    """Stretches again, in up to three parts by where the anchor lies in their strings.

    The strings of a part have more bytes in common than the anchor, which take its place.
    """
    step = -(-(length - anchor + 1) // 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for lead, doc, part, at, n, body in zip(*(column.to_pylist() for column in batch.columns)):
                place = body.find(lead)
                for last in range(place, place - length + anchor - 1, -step):
                    a, b = max(0, last - step + 1), min(n - 1, last)
                    if a <= b:
                        rows.append((body[last : last - step + 1 + length], doc, part, at + a, b - a + 1, body[a : b + length]))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 6, _STRETCH)], schema=_STRETCH)

    return run


_FOUND = pa.schema([("doc", pa.int64()), ("part", pa.int32()), ("at", pa.int32()), ("n", pa.int32())])
_FOUND_SQL = "doc long, part int, at int, n int"


def _buckets(length: int, held: int):
    """The strings of a bucket that are not the first of their kind, in runs."""

    def distinct(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
        """The rows to sort, and what is settled: equal stretches repeat the first of them."""
        first: dict[bytes, tuple] = {}
        for row in sorted(rows, key=itemgetter(1, 2, 3)):
            first.setdefault(row[5], row)
        stretches = Counter(row[0] for row in first.values())
        later = [row[1:5] for row in rows if row[1:4] != first[row[5]][1:4]]
        return [row for row in first.values() if stretches[row[0]] > 1], later

    def repeats(rows: list[tuple]) -> pa.RecordBatch:
        rows, found = distinct(rows)
        _, doc, part, at, n, body = zip(*rows) if rows else [()] * 6
        doc, part, at, n = (np.array(x) for x in (doc, part, at, n)) if rows else np.zeros((4, 0), int)
        row = np.repeat(np.arange(len(n)), n)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        sizes = n + length - 1
        data = np.frombuffer(b"".join(body), np.uint8)
        left, group = sort_suffixes(data, (np.cumsum(sizes) - sizes)[row] + inner, length)
        row, at = row[left], (at[row] + inner)[left]
        order = np.lexsort((at, part[row], doc[row], group))
        row, at, group = row[order], at[order], group[order]
        first = np.flatnonzero(np.diff(group, prepend=-1))
        of = np.repeat(first, np.diff(np.append(first, len(group))))
        later = (doc[row] != doc[row[of]]) | (part[row] != part[row[of]]) | (at != at[of])
        doc_, part_, at = doc[row][later], part[row][later], at[later]
        order = np.lexsort((at, part_, doc_))
        doc_, part_, at = doc_[order], part_[order], at[order]
        begins = np.flatnonzero((np.diff(doc_, prepend=-1) != 0) | (np.diff(part_, prepend=-1) != 0) | (np.diff(at, prepend=-2) > 1))
        begins = np.union1d(begins, [0])[: len(at)].astype(int)
        ends = np.append(begins[1:], len(at))[: len(begins)] - 1
        found += list(zip(doc_[begins].tolist(), part_[begins].tolist(), at[begins].tolist(), (at[ends] - at[begins] + 1).tolist()))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found) if found else [[]] * 4, _FOUND)], schema=_FOUND)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, strings = [], 0
        for batch in slices(batches):
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if (len(rows) >= held or strings >= STRINGS) and row[0] != rows[-1][0]:
                    yield repeats(rows)
                    rows, strings = [], 0
                rows.append(row)
                strings += row[4]
        if rows:
            yield repeats(rows)

    return run


def _cut(length: int):
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")), ("kept_sha256", pa.string()), ("kept", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc, text, spans, copy_of in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans", "copy_of"))):
                raw, pieces, end, n_spans = text.encode(), [], 0, 0
                if copy_of is not None and len(raw) >= length:
                    spans = [{"at": 0, "n": len(raw) - length + 1}]
                for span in sorted(spans or (), key=lambda s: s["at"]):
                    if span["at"] > end or not n_spans:
                        pieces.append(raw[end : span["at"]])
                        n_spans += 1
                    end = max(end, span["at"] + span["n"] + length - 1)
                kept = b"".join([*pieces, raw[end:]])
                rows.append((doc, len(raw), len(raw) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 6, schema)], schema=schema)

    return run


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, group: int = GROUP, held: int = HELD) -> DataFrame:
    """Remove each byte covered by a string of ``length`` (8 or more) bytes that starts earlier too.

    Earlier means in a document with a smaller doc_id (null is largest), or at an earlier byte
    of the same document; strings do not cross documents and are judged on the input. Different
    texts under one doc_id stand in a fixed order; equal rows are one document. A null text is empty.

    Returns one row per row of ``docs``: doc_id, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs), ``kept_sha256`` and ``kept`` (the remaining bytes; a cut may split a
    character). Only doc_id and text are read, so other columns may have any name.
    """
    spark, last = docs.sparkSession, F.lit((1 << 63) - 1)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumns({"doc": F.coalesce("doc_id", last), "part": F.hash("text")})
    key = ["doc", "part"]
    prints = texts.select(*key, F.sha2("text", 256).alias("print"))
    firsts = prints.groupBy("print", "part").agg(F.min("doc").alias("copy_of"), F.max("doc").alias("latest")).where("copy_of < latest")
    copies = store(prints.join(firsts, ["print", "part"]).where("doc > copy_of").select(*key, "copy_of").distinct(), "copies")

    number = F.xxhash64(*key).alias("id")
    copied = store_hashes(copies.select(number), "copied")
    anchors = texts.select(number, "text").mapInArrow(_anchors(length, anchor, copied), "anchor long")
    repeated = store_hashes(anchors.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1").select("anchor"), "anchors")
    stretches = store(texts.select(number, *key, "text").mapInArrow(_stretches(length, anchor, held, copied, repeated), _STRETCH_SQL), "stretches")

    def by_size(table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Stretches whose lead few others have, and those whose lead very many have."""
        large = store(table.groupBy("lead").agg(F.count("*").alias("size")).where(F.col("size") > group), "large-groups")
        sized = table.join(large, "lead", "left")
        return tuple(sized.where(f"size is {kind}").select(*_STRETCH.names) for kind in ("null", "not null"))

    few, many = by_size(stretches.where("lead is not null"))
    longer, common = by_size(store(many.mapInArrow(_longer(length, anchor), _STRETCH_SQL), "longer"))
    found = few.unionByName(longer).repartitionByRange("lead").sortWithinPartitions("lead").mapInArrow(_buckets(length, held), _FOUND_SQL)

    # All places of a common string but its first; tasks look for the first among their own strings before they send it.
    place = [*key, "at"]
    single = common.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).withColumn("at", F.col("at") + F.col("i"))
    first = single.groupBy(F.substring("body", F.col("i") + 1, F.lit(length))).agg(F.min(F.struct(*place)).alias("first")).select("first.*")
    later = single.select(*place, F.lit(1).alias("n")).join(first, place, "left_anti")

    runs = stretches.where("lead is null").select(*place, "n").unionByName(found).unionByName(later)
    spans = runs.groupBy(*key).agg(F.collect_list(F.struct("at", "n")).alias("spans"))
    all_spans = spans.unionByName(copies, allowMissingColumns=True)
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return texts.join(all_spans, key, "left").select("doc_id", "text", "spans", "copy_of").mapInArrow(_cut(length), columns)


def document_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Remove from all documents the strings of 100 bytes that occurred earlier."""
    return remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet")).drop("kept")
