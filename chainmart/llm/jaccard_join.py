"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Finding the candidates: two sets this similar differ in few shingles. Cut the
range of shingle hashes into more parts than they can differ in, and at least one
part is equal in both. Documents that share such a part form a candidate
group, which holds near copies and hardly anything else: a passage that many
documents share falls into some parts only and leaves none of them equal. There are
many parts, and nearly all stand alone, so they are compared as packed arrays.

A passage that very many documents share still joins some of them to a large group.
Such a group is split by its rarest shingles: two similar documents share one of
them, while documents that only share the passage do not.

Deciding: groups are dealt out as tiles of documents of about equal set size.
Within a tile, hashed bitmaps bound each overlap from above; only pairs that
could still be similar enough have their sorted sets intersected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainmart.llm.components import connected_components
from chainmart.llm.files import store
from chainmart.llm.words import mix, shingles, slices, text_words

SHINGLE = 3
PERCENT = 90
CUTS = 16
"""Times that a set is cut anew at most to find its candidates."""
PART_KEYS = 3_000_000
"""Candidate keys that a task holds at a time."""
TILE_SHINGLES = 1_000_000
"""Shingles in one block of a tile, 8 MB; larger groups are cut into blocks."""


@lru_cache
def band_starts(percent: int, largest: int) -> np.ndarray:
    """Smallest set size of each band; similar sets lie in one band or in neighbours."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text.

    A text with fewer words than ``size`` has one shingle, its whole sequence;
    one without words has none.
    """
    for part in text_words(texts, lower=True):
        full, bounds = shingles(part.hashes, size), part.bounds
        for i, n in enumerate(part.counts):
            at = bounds[i]
            if n >= size:
                yield part.first + i, np.unique(full[at : at + n - size + 1])
            else:
                yield part.first + i, shingles(part.hashes[at : at + n], n) if n else np.zeros(0, np.uint64)


@lru_cache(maxsize=1024)
def _part_count(largest: int, differ: int) -> int:
    """Parts of which a set of ``largest`` shingles most likely fills more than ``differ``."""
    wanted, parts = differ + 1 + 0.3 * differ**0.5, differ + 1
    while differ and parts * -np.expm1(-largest / parts) < wanted and parts < 4 * largest:
        parts += 1 + parts // 100
    return parts


def _part_keys(values: np.ndarray, parts: int, salt: np.uint64) -> np.ndarray:
    """One key for each part of a sorted set that is not empty, equal for equal parts."""
    cuts = np.searchsorted(values, (np.arange(1, parts, dtype=np.float64) * 2.0**64 / parts).astype(np.uint64))
    cuts = np.concatenate([[0], cuts, [len(values)]])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64)])
    keys = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(np.arange(1, parts + 1, dtype=np.uint64) + salt))
    return keys[cuts[1:] > cuts[:-1]]


def candidate_keys(values: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets of the given similarity share at least one.

    A set that fills more parts than it can differ in has a filled part in common
    with each similar set. One that does not is cut anew by other hashes until it
    does. Of two similar sets, the one that is cut less often settles it. Sets that
    never get there share one key.
    """
    if not len(values):
        return np.zeros(0, np.int64)
    starts = band_starts(percent, 1 << 40)
    band = int(np.searchsorted(starts, len(values), "right")) - 1
    out = []
    for group in {band, max(band - 1, 0)}:
        largest = int(starts[group + 1] - 1)
        parts = _part_count(largest, (100 - percent) * largest // percent)
        differ = (100 - percent) * min(largest, len(values)) // percent
        for cut, salt in enumerate(mix(np.arange(CUTS, dtype=np.uint64) * np.uint64(1 << 32) + np.uint64(group + 1))):
            out.append(_part_keys(np.sort(mix(values ^ salt)) if cut else values, parts, salt))
            if len(out[-1]) > differ:
                break
        else:
            out.append(mix(np.array([group + 1], np.uint64)))
    return np.concatenate(out).view(np.int64)


def _fingerprint(values: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a whole set."""
    one, two = mix(values), mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    return int(one.sum(dtype=np.uint64).view(np.int64)), int(two.sum(dtype=np.uint64).view(np.int64))


def _sketch(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("print_1", pa.int64()), ("print_2", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s for _, s in shingle_sets(batch["text"], size)]
            prints = np.array([_fingerprint(s) for s in sets], np.int64).reshape(-1, 2)
            columns = [batch["doc_id"].cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return run


def _same_key(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, the first print of each, links from its other prints to the first)."""
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    to = np.repeat(prints[first], np.diff(np.append(first, len(keys))))
    links = np.stack([prints, to], axis=1)[prints != to]
    return keys[first], prints[first], np.unique(links, axis=0)


_PACK = pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("prints", pa.binary()), ("places", pa.binary()), ("links", pa.binary())])


def _packs(size: int, percent: int, parts: int, width: int):
    """Candidate keys in sorted arrays, one for each part of their range.

    Of a key only the ``width`` highest bytes are kept, enough to make chance agreement rare; a
    candidate too many does no harm. Prints are listed once an array. Keys that
    texts of the same task share are linked at once and sent once.
    """

    def pack(keys: list[np.ndarray], prints: list[int]) -> pa.RecordBatch:
        owners = np.repeat(np.array(prints, np.int64), [len(k) for k in keys])
        flat, owners, links = _same_key(np.concatenate(keys).view(np.uint64), owners)
        part = ((flat >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        cuts = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part))
        rows = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            listed, places = np.unique(owners[a:b], return_inverse=True)
            short = flat[a:b].astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width]
            rows.append((int(part[a]), short.tobytes(), listed.tobytes(), places.astype(np.uint32 if len(listed) > 1 << 16 else np.uint16).tobytes(), links.tobytes()))
            links = links[:0]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PACK)], schema=_PACK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints, n = [], [], 0
        for batch in slices(batches):
            for _, values in shingle_sets(batch["text"], size):
                if len(values):
                    keys.append(candidate_keys(values, percent))
                    prints.append(_fingerprint(values)[0])
                    n += len(keys[-1])
                if n >= PART_KEYS:
                    yield pack(keys, prints)
                    keys, prints, n = [], [], 0
        if keys:
            yield pack(keys, prints)

    return run


def _shared_keys(width: int):
    """Links between the texts that share a key of one part."""

    def run(packs: pa.Table) -> pa.Table:
        keys, prints, links = [], [], []
        for row in packs.to_pylist():
            short = np.frombuffer(row["keys"], np.uint8).reshape(-1, width)
            full = np.zeros((len(short), 8), np.uint8)
            full[:, :width] = short
            keys.append(full.view(">u8").ravel().astype(np.uint64))
            listed = np.frombuffer(row["prints"], np.int64)
            prints.append(listed[np.frombuffer(row["places"], np.uint32 if len(listed) > 1 << 16 else np.uint16)])
            links.append(np.frombuffer(row["links"], np.int64).reshape(-1, 2))
        found = np.unique(np.concatenate([*links, _same_key(np.concatenate(keys), np.concatenate(prints))[2]]), axis=0)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return run


def candidate_links(docs: DataFrame, size: int, percent: int, n_shingles: int) -> DataFrame:
    """(a, b) prints of different shingle sets that share a candidate key.

    Nearly all keys belong to one text only. So keys are dealt out by their range as packed arrays,
    a few bytes a key, and only links come back. ``n_shingles`` is the number of shingles in all texts.
    """
    parts = n_shingles // PART_KEYS + 1
    width = min(8, (n_shingles.bit_length() + 23) // 8)
    packs = docs.select("text").mapInArrow(_packs(size, percent, parts, width), "part long, keys binary, prints binary, places binary, links binary")
    return packs.groupBy("part").applyInArrow(_shared_keys(width), "a long, b long")


def texts_of(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the texts that ``docs`` has under their doc_id.

    Every doc_id of ``rows`` sets one of 32 times as many bits. They are sent to all tasks, so texts
    without their bit, which are most, need not be shuffled for the join.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(32 * rows.count() + 1))
    bucket, bit = F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place)
    marks = rows.select(bucket, bit.alias("bit")).groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = docs.select("*", bucket, bit.alias("bit")).join(F.broadcast(marks), "bucket").where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1)
    return marked.select(*docs.columns).join(rows, "doc_id")


def _chosen_shingles(size: int):
    """The shingles of each text that is the one chosen for its doc_id."""
    schema = pa.schema([("shingle", pa.int64()), ("print_1", pa.int64()), ("n_shingles", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = zip(batch["print_1"].to_pylist(), batch["print_2"].to_pylist())
            for chosen, (_, values) in zip(prints, shingle_sets(batch["text"], size)):
                if _fingerprint(values) == chosen:
                    columns = [values.view(np.int64), np.full(len(values), chosen[0]), np.full(len(values), len(values))]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    return run


def rare_links(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b) prints of texts that share one of their rarest shingles.

    A set has more than ``percent`` of its shingles left once it misses one more than a similar set
    may lack. So of the rarest ones, taken in the same order everywhere, similar sets share at least one.
    """
    rows = texts.mapInArrow(_chosen_shingles(size), "shingle long, print_1 long, n_shingles long")
    places = F.count("*").over(Window.partitionBy("shingle"))
    # Shingles of one text only come first in the order, and nothing can be found by them.
    repeated = rows.repartition("shingle").distinct().withColumn("places", places).where("places > 1")
    own = Window.partitionBy("print_1")
    wanted = F.floor(F.col("n_shingles") * (100 - percent) / 100) + 1 - (F.col("n_shingles") - F.count("*").over(own))
    rank = F.row_number().over(own.orderBy("places", "shingle"))
    rare = repeated.select("shingle", "print_1", rank.alias("rank"), wanted.alias("wanted")).where("rank <= wanted")
    return rare.select(F.col("print_1").alias("a"), F.min("print_1").over(Window.partitionBy("shingle")).alias("b")).distinct()


def tile_links(ids: np.ndarray, sets: list[np.ndarray], percent: int, below: int) -> list[tuple[int, int]]:
    """Links that connect the similar sets of one tile.

    In each pair the smaller set has fewer than ``below`` shingles.
    Pairs that earlier links already connect are passed over, so there are fewer
    links than sets; which sets are connected is exact.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    bits = 1 << int(np.clip(np.ceil(np.log2(2 * sizes[-1])), 8, 16))
    maps = np.zeros((len(order), bits // 64), np.uint64)
    for row, i in enumerate(order):
        flags = np.zeros(bits, np.uint8)
        flags[(mix(sets[i]) >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64)] = 1
        maps[row] = np.packbits(flags).view(np.uint64)
    label, links = np.arange(len(order)), []
    for i in range(min(len(order) - 1, int(np.searchsorted(sizes, below)))):
        last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        others = i + 1 + np.flatnonzero(label[i + 1 : last] != label[i])
        if not len(others):
            continue
        theirs = maps[others]
        shared = np.minimum(
            sizes[i] - np.bitwise_count(maps[i] & ~theirs).sum(1, dtype=np.int64),
            sizes[others] - np.bitwise_count(theirs & ~maps[i]).sum(1, dtype=np.int64),
        )
        for j in others[(100 + percent) * shared >= percent * (sizes[i] + sizes[others])]:
            if label[i] == label[j]:
                continue
            a, b = sets[order[i]], sets[order[j]]
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            if (100 + percent) * int((b[at] == a).sum()) >= percent * (len(a) + len(b)):
                links.append((int(ids[order[i]]), int(ids[order[j]])))
                label[label == label[j]] = label[i]
    return links


def _tiles(size: int, percent: int):
    """Links of each tile; a partition holds whole tiles, one after the other.

    Rows bring their texts, which are much shorter than their shingles. A row whose text
    is not the one that was chosen for its doc_id is passed over.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    starts = band_starts(percent, 1 << 40)

    def links(band: int, rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        distinct = sorted(set(rows))  # a doc_id with several texts has a set for each
        sets = [np.frombuffer(x, np.uint64) for _, x in distinct]
        found = np.array(tile_links(np.array([doc for doc, _ in distinct]), sets, percent, int(starts[band])), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, rows = None, []
        for batch in slices(batches):
            keys = zip(*(batch[c].to_pylist() for c in ("grp", "band", "i", "j")))
            prints = zip(batch["print_1"].to_pylist(), batch["print_2"].to_pylist())
            for key, doc, chosen, (_, values) in zip(keys, batch["doc_id"].to_pylist(), prints, shingle_sets(batch["text"], size)):
                if key != tile and rows:
                    yield links(tile[1], rows)
                    rows = []
                tile = key
                if _fingerprint(values) == chosen:
                    rows.append((doc, values.tobytes()))
        if rows:
            yield links(tile[1], rows)

    return run


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT, tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per row of ``docs``.

    Two documents link when their sets of ``size``-word shingles (A-Z as a-z)
    have a Jaccard similarity of ``percent`` or more; ``component_id`` is the
    smallest doc_id reachable by links. A document without words links with
    nothing. Rows with the same doc_id count as one node. A row without a doc_id
    takes its copies' component and has none if it has no copies. Only doc_id and
    text are read, so other columns may have any name.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = store(docs.mapInArrow(_sketch(size), "doc_id long, n_shingles long, print_1 long, print_2 long"), "shingle-sketches")
    total = sketch.agg(F.sum("n_shingles")).first()[0] or 0
    near = candidate_links(docs, size, percent, total)
    groups = connected_components(near).select(F.col("node").alias("print_1"), F.col("component").alias("grp"))

    same = ["print_1", "print_2", "n_shingles"]
    classes = sketch.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    chosen = store(classes.join(groups, "print_1").select(*same, F.col("first_id").alias("doc_id"), "grp"), "candidates")

    def with_sizes(rows: DataFrame) -> DataFrame:
        """The rows of groups with several members, and the shingles that their group holds."""
        sizes = rows.groupBy("grp").agg(F.sum("n_shingles").alias("held"), F.count("*").alias("members")).where("members > 1")
        return rows.join(sizes.drop("members"), "grp")

    # A group that fits is one tile; a larger one is split by rare shingles, then cut by set size and into blocks.
    starts = band_starts(percent, 1 << 40)
    sized = with_sizes(chosen)
    large = store(sized.where(F.col("held") > tile_shingles).drop("grp", "held"), "large-groups")
    if not large.isEmpty():
        split = connected_components(rare_links(texts_of(docs, large), size, percent))
        split = large.join(split.select(F.col("node").alias("print_1"), F.col("component").alias("grp")), "print_1")
        sized = store(sized.where(F.col("held") <= tile_shingles).unionByName(with_sizes(split)), "split-groups")
    whole = sized.where(F.col("held") <= tile_shingles).withColumns({"band": F.lit(len(starts) - 1), "i": F.lit(0), "j": F.lit(0)})
    band = F.size(F.filter(F.array(*[F.lit(int(x)) for x in starts]), lambda x: x <= F.col("n_shingles")))
    banded = sized.where(F.col("held") > tile_shingles).withColumn("band", F.explode(F.array(band, band - 1)))
    blocks = banded.groupBy("grp", "band").agg(F.ceil(F.sum("n_shingles") / tile_shingles).cast("int").alias("blocks"), F.count("*").alias("members"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    parts = (
        banded.join(blocks.where("members > 1"), ["grp", "band"])
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("other != block or blocks = 1")
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    )
    tile = ["grp", "band", "i", "j"]
    columns = [*tile, "doc_id", *same]
    tiles = store(whole.select(*columns).unionByName(parts.select(*columns)), "tiles")
    dealt = texts_of(docs, tiles).repartition(*tile).sortWithinPartitions(*tile)
    links = dealt.mapInArrow(_tiles(size, percent), "a long, b long")
    found = connected_components(links)

    linked = classes.join(found, classes["first_id"] == found["node"], "left").select(*same, "first_id", "copies", "component")
    linked = linked.where("copies > 1 or component is not null").select(*same, F.coalesce("component", "first_id").alias("linked_id"))
    return sketch.join(linked, same, "left").select("doc_id", "n_shingles", F.coalesce("linked_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose three-word shingles are at least 90 % the same."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
