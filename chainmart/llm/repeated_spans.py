"""Removal of long word sequences that already occurred earlier in the corpus.

Every window of 20 words is an edge of a De Bruijn graph. Most edges occur once,
so the job first looks for those that may repeat: each window is stood for by
its anchor, the run of 8 words in it with the least hash. Equal windows have
equal anchors and neighbours mostly share theirs, which leaves about one anchor
for seven words to count. Whole copies of a text are found by its hash before
that, and only the first of them takes part in the rest.

Only windows whose anchor occurs again become rows. A join gives each the place where
it occurred first. Windows that follow each other both here and there lie on an
unbranched path of the graph, which compacts into one span; the spans are what is
removed. Two windows count as equal if 96 bits of two independent hashes agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.compute import struct_field
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chainmart.llm.words import Words, inside, mix, shingles, slices, text_words
from chainmart.sources.workspace import shared_root

WINDOW = 20
ANCHOR = 8
COMMON = 20_000
"""Places of an anchor above which its windows are dealt out to several tasks."""


def _window_anchors(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window that lies in one text, and the place of its anchor."""
    runs = shingles(words.hashes, anchor)
    at = np.flatnonzero(inside(words.counts, window))
    if not len(at):
        return at, at
    width = window - anchor + 1
    place, least = np.arange(len(runs) - width + 1), runs[: len(runs) - width + 1].copy()
    for k in range(1, width):
        other = runs[k : k + len(least)]
        lower = other < least
        least[lower] = other[lower]
        place[lower] = np.flatnonzero(lower) + k
    return at, place[at]


def _anchors(window: int, anchor: int):
    """Each text's distinct anchors, and at how many places in it each stands."""
    schema = pa.schema([("anchor", pa.int64()), ("doc", pa.int64()), ("part", pa.int32()), ("places", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for words in text_words(struct_field(batch["row"], "text")):
                _, place = _window_anchors(words, window, anchor)
                place = place[np.diff(place, prepend=-1) != 0]
                text = np.searchsorted(words.bounds, place, "right") - 1
                runs = shingles(words.hashes, anchor)[place].view(np.int64) if len(place) else place
                order = np.lexsort((runs, text))
                runs, text = runs[order], text[order]
                begins = np.flatnonzero(np.append(True, (runs[1:] != runs[:-1]) | (text[1:] != text[:-1]))[: len(runs)])
                places = pa.array(np.diff(np.append(begins, len(runs))), pa.int32())
                row = pa.array(words.first + text[begins])
                yield pa.RecordBatch.from_arrays([pa.array(runs[begins]), batch["doc"].take(row), batch["part"].take(row), places], schema=schema)

    return run


def _edges(window: int, anchor: int, bits: int):
    """The windows whose anchor is among the repeated anchors of their text.

    ``edge`` and ``proof`` are independent hashes of the same words, ``edge`` of ``bits``
    bits. ``again`` marks a window that already occurred in the same text, ``deals`` is
    the number of tasks that share the windows of its anchor.
    """
    schema = pa.schema([
        ("edge", pa.int64()), ("proof", pa.int32()), ("doc", pa.int64()), ("part", pa.int32()), ("at", pa.int32()), ("again", pa.bool_()), ("deals", pa.int32()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            repeated = [(np.asarray(x.values.field("anchor")), np.asarray(x.values.field("deals"))) for x in batch["anchors"]]
            for words in text_words(struct_field(batch["row"], "text")):
                at, place = _window_anchors(words, window, anchor)
                if not len(at):
                    continue
                runs, bounds = shingles(words.hashes, anchor).view(np.int64), words.bounds
                edges = (shingles(words.hashes, window) >> np.uint64(64 - bits)).view(np.int64)
                proofs = (shingles(mix(~words.hashes), window) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                cuts = np.searchsorted(at, bounds)
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    known, deals = repeated[words.first + i]
                    order, wanted = np.argsort(known), runs[place[a:b]]
                    found = order[np.minimum(np.searchsorted(known, wanted, sorter=order), len(known) - 1)]
                    hit = known[found] == wanted
                    own, deals = at[a:b][hit], deals[found[hit]]
                    edge, proof = edges[own], proofs[own]
                    order = np.lexsort((proof, edge))  # keeps the order of equal windows
                    again = np.zeros(len(own), bool)
                    again[order[1:]] = (edge[order[1:]] == edge[order[:-1]]) & (proof[order[1:]] == proof[order[:-1]])
                    row = pa.array(np.full(len(own), words.first + i))
                    columns = [edge, proof, batch["doc"].take(row), batch["part"].take(row), (own - bounds[i]).astype(np.int32), again, deals]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    return run


def _bytes_of(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """True for each byte inside one of the given spans, which do not overlap."""
    steps = np.zeros(length + 1, np.int8)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1], dtype=np.int8) > 0


def _cut(schema: pa.Schema, window: int):
    """Cut the spans out of the texts; count and fingerprint what is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            column = dict(zip(batch["row"].type.names, batch["row"].flatten()))
            paths, copy_of = batch["spans"].to_pylist(), batch["copy_of"].to_pylist()
            texts, total, gone, prints = [], [], [], []
            for words in text_words(column["text"]):
                bounds, dropped = words.bounds, np.zeros(len(words.hashes), bool)
                for i, n in enumerate(words.counts):
                    row = words.first + i
                    if copy_of[row] is not None and n >= window:
                        paths[row] = [{"start": 0, "n_windows": int(n) - window + 1, "from_doc": copy_of[row], "from_start": 0}]
                    for span in paths[row] or ():
                        low = bounds[i] + span["start"]
                        dropped[low : low + span["n_windows"] + window - 1] = True
                kept = np.flatnonzero(~dropped)
                text = np.searchsorted(bounds, kept, "right") - 1
                last = np.append(text[1:] != text[:-1], True)[: len(kept)]
                line = words.data.copy()
                between = words.ends[kept[~last]]
                line[between] = 0x20
                shown = _bytes_of(words.starts[kept], words.ends[kept], len(line))
                shown[between] = True
                first_byte = np.searchsorted(np.flatnonzero(shown), words.starts[kept])
                packed = line[shown].tobytes()
                begins = np.searchsorted(text, np.arange(len(words.counts) + 1))
                edges = np.append(first_byte, len(packed))[begins]
                for i, n in enumerate(words.counts):
                    removed = int(dropped[bounds[i] : bounds[i + 1]].sum())
                    own = packed[edges[i] : edges[i + 1]]
                    total.append(int(n))
                    gone.append(removed)
                    prints.append(hashlib.sha256(own).hexdigest())
                    texts.append(own.decode("utf-8", "replace") if removed else column["text"][words.first + i].as_py())
            fields = [pa.array(texts, pa.string()) if f.name == "text" else column[f.name] for f in batch["row"].type]
            new = pa.StructArray.from_arrays(fields, fields=list(schema.field("row").type))
            yield pa.RecordBatch.from_arrays([new, pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(prints, pa.string()), pa.array(paths, schema.field("spans").type)], schema=schema)

    return run


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, common: int = COMMON, edge_bits: int = 64) -> DataFrame:
    """Remove each word covered by a window of ``window`` words that starts earlier too.

    Earlier means in a document with a smaller doc_id (null is largest), or at an
    earlier word of the same document. Windows are judged on the input, not on
    what is left. Rows with the same doc_id do not remove each other's words.

    Returns one row per row of ``docs``: ``row`` (a struct of all its columns,
    with the text's remaining words joined by one space if any were removed),
    ``n_words``, ``n_removed``, ``kept_sha256`` (of the remaining words joined by
    one space) and ``spans``, the removed paths (start word, number of windows,
    and the document and word where they occurred first). A null text has no words.
    """
    shared_root(docs.sparkSession)
    last = F.lit((1 << 63) - 1)
    texts = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"),
        F.hash("text").alias("part"),
    )
    key = ["doc", "part"]
    prints = texts.select(*key, F.xxhash64("row.text").alias("print"))
    firsts = prints.groupBy("print", "part").agg(F.min("doc").alias("copy_of"), F.max("doc").alias("latest")).where("copy_of < latest")
    copies = prints.join(firsts, ["print", "part"]).where("doc > copy_of").select(*key, "copy_of").distinct()

    # All joins with the texts deal them out in the same way, so Spark shuffles them once.
    # An anti join would be moved below the shuffle and cause another.
    dealt = texts.repartition(*key)
    own = dealt.join(copies, key, "left").where("copy_of is null").drop("copy_of")
    anchors = own.mapInArrow(_anchors(window, anchor), "anchor long, doc long, part int, places int")
    deals = F.ceil(F.col("n") / common).cast("int").alias("deals")
    repeated = anchors.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1").select("anchor", deals)
    hits = anchors.join(repeated, "anchor").groupBy(*key).agg(F.collect_set(F.struct("anchor", "deals")).alias("anchors"))

    same, place = ["edge", "proof"], ["from_doc", "from_start"]
    columns = "edge long, proof int, doc long, part int, at int, again boolean, deals int"

    def edges(wanted):
        """The windows of those repeated anchors, from the texts that have any."""
        own = hits.withColumn("anchors", F.filter("anchors", wanted)).where(F.size("anchors") > 0)
        return dealt.join(own, key).mapInArrow(_edges(window, anchor, edge_bits), columns)

    # Most windows meet their equals in one task, so each is sent once.
    earliest = Window.partitionBy(*same).orderBy("doc", "at")
    few = edges(lambda a: a["deals"] == 1).select(*same, *key, "at", "again")
    few = few.withColumns({"from_doc": F.first("doc").over(earliest), "from_start": F.first("at").over(earliest)})

    # Of common ones the first place is found in parts and copied to each task that shares them.
    many = edges(lambda a: a["deals"] > 1)
    source = F.min_by("at", F.when(~F.col("again"), F.col("doc"))).alias("from_start")
    first = many.groupBy(*same).agg(F.min("doc").alias("from_doc"), source, F.max("deals").alias("deals"))
    copied = first.select(*same, *place, F.explode(F.sequence(F.lit(0), F.col("deals") - 1)).alias("deal"))
    deal = F.pmod(F.hash("doc", "at"), F.col("deals")).alias("deal")
    many = many.select(*same, *key, "at", "again", deal).join(copied, [*same, "deal"])

    placed = [*key, "at", "again", *place]
    later = few.select(*placed).unionByName(many.select(*placed)).where("doc > from_doc or again")
    windows = later.groupBy(*key).agg(F.array_sort(F.collect_set(F.struct("at", "from_doc", "from_start"))).alias("windows"))

    def begins(x, i):
        before = F.get("windows", i - 1)
        follows = (before["at"] == x["at"] - 1) & (before["from_doc"] == x["from_doc"]) & (before["from_start"] == x["from_start"] - 1)
        return (i == 0) | ~follows

    def span(i, k):
        x, following = F.get("windows", i), F.coalesce(F.get("starts", k + 1), F.size("windows"))
        return F.struct(x["at"].alias("start"), (following - i).alias("n_windows"), x["from_doc"].alias("from_doc"), x["from_start"].alias("from_start"))

    starts = windows.withColumn("starts", F.array_compact(F.transform("windows", lambda x, i: F.when(begins(x, i), i))))
    spans = starts.select(*key, F.transform("starts", span).alias("spans"))

    found = dealt.join(spans.unionByName(copies, allowMissingColumns=True), key, "left").select("row", "spans", "copy_of")
    row, paths = found.schema["row"], found.schema["spans"]
    out = StructType([row, StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_sha256", StringType()), paths])
    return found.mapInArrow(_cut(to_arrow_schema(out), window), out)


def document_repeated_spans(spark: SparkSession, root: str) -> DataFrame:
    """Remove from all documents the 20-word windows that occurred earlier."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_spans(docs).select("row.doc_id", "n_words", "n_removed", "kept_sha256")
