"""Web archives (WARC): write them, make them seekable, read them back.

Archives often arrive as one gzip stream over the whole file, which no one can
enter in the middle. ``make_seekable`` inflates such a stream once, rewrites each
record as a gzip member of its own and stores an index of their places beside the
file. Readers then share out a file by ranges of its index.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.llm.files import locate, new_file, store
from chainmart.sources.workspace import work_dir

SHARED_BYTES = 100
"""Payloads of at least this size are stored once; later equals refer to the first."""
BLOCK = 1 << 20
RANGE_BYTES = 32 << 20
"""Compressed bytes that one reading task takes at a time."""
GZIP = zlib.MAX_WBITS | 16


def record_head(page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None) -> bytes:
    """Header of a response record, or of a revisit record without a block."""
    kind = "response" if refers_to is None else "revisit"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda c: f'%{ord(c[0]):02X}', url or '')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"X-Payload-Length: {size}",
        "Content-Type: text/html",
        f"Content-Length: {size if refers_to is None else 0}",
    ]
    if refers_to is not None:
        lines[4:4] = [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, "", ""]).encode()


def read_head(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header, as stored and by lower-case name; None at the end."""
    raw = stream.readline()
    while raw in (b"\r\n", b"\n"):
        raw = stream.readline()
    if not raw:
        return None
    lines = [raw]
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise ValueError("the archive ends within a record's header")
        lines.append(line)
    fields = (x.decode("utf-8", "replace").partition(":") for x in lines[1:])
    return b"".join([*lines, b"\r\n"]), {name.strip().lower(): value.strip() for name, _, value in fields}


def blocks(stream: BinaryIO, size: int) -> Iterator[bytes]:
    """``size`` bytes of the stream in bounded pieces."""
    while size:
        piece = stream.read(min(size, BLOCK))
        if not piece:
            raise ValueError("the archive ends within a record")
        size -= len(piece)
        yield piece


def make_seekable(source: BinaryIO, target: BinaryIO) -> Iterator[tuple[int, int]]:
    """Copy an archive with one gzip member per record; yield each member's place and size.

    ``source`` may be compressed as a whole, by record, or by anything between.
    Memory use does not depend on the size of the file or of its records.
    """
    place = 0
    with gzip.GzipFile(fileobj=source) as stream:
        while (head := read_head(stream)) is not None:
            packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
            size = target.write(packer.compress(head[0]))
            for piece in blocks(stream, int(head[1].get("content-length", 0))):
                size += target.write(packer.compress(piece))
            size += target.write(packer.compress(b"\r\n\r\n") + packer.flush())
            yield place, size
            place += size


def _write(folder: str):
    """Write each partition as one archive, compressed as a whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out, packer = new_file(folder, "pages"), None, zlib.compressobj(6, zlib.DEFLATED, GZIP)
        for batch in batches:
            out = out or locate(uri)[0].open_output_stream(locate(uri)[1], compression=None)
            payloads = batch["payload"]
            for page_id, url, digest, first, payload in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "digest", "first_id")), payloads):
                data = payload.as_buffer()
                out.write(packer.compress(record_head(page_id, url, digest, data.size, first)))
                if first is None:
                    out.write(packer.compress(data))
                out.write(packer.compress(b"\r\n\r\n"))
        if out:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([uri])], ["archive"])

    return run


def _normalise(folder: str):
    """Rewrite archives record by record, each with an index of its records beside it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                uri = new_file(folder, "records") + ".warc.gz"
                (store, path), (target, new) = locate(archive), locate(uri)
                with store.open_input_stream(path, compression=None) as source, target.open_output_stream(new, compression=None) as out, target.open_output_stream(f"{new}.index", compression=None) as index:
                    for place, size in make_seekable(source, out):
                        index.write(f"{place} {size}\n".encode())
                yield pa.RecordBatch.from_arrays([pa.array([uri])], ["archive"])

    return run


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of whole records of about ``RANGE_BYTES``, from the indexes."""
    for batch in batches:
        for archive in batch["archive"].to_pylist():
            store, path = locate(archive)
            ranges = [[0, 0]]
            with store.open_input_stream(f"{path}.index", compression=None) as index:
                for line in io.BufferedReader(pa.PythonFile(index, "r")):
                    place, size = map(int, line.split())
                    if ranges[-1][1] + size > RANGE_BYTES and ranges[-1][1]:
                        ranges.append([place, 0])
                    ranges[-1][1] += size
            places, sizes = zip(*ranges)
            yield pa.RecordBatch.from_arrays([pa.array([archive] * len(ranges)), pa.array(places, pa.int64()), pa.array(sizes, pa.int64())], ["archive", "place", "size"])


def _page(field: str | None) -> int | None:
    number = (field or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    for batch in batches:
        for archive, place, size in zip(*(batch[c].to_pylist() for c in ("archive", "place", "size"))):
            store, path = locate(archive)
            rows = []
            with store.open_input_file(path) as file:
                with gzip.GzipFile(fileobj=pa.PythonFile(file.get_stream(place, size), "r")) as stream:
                    while (head := read_head(stream)) is not None:
                        fields = head[1]
                        digest, length = hashlib.sha256(), 0
                        for piece in blocks(stream, int(fields["content-length"])):
                            digest.update(piece)
                            length += len(piece)
                        kind, stated = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha256:")
                        if kind == "revisit":
                            length = int(fields["x-payload-length"])
                        elif digest.hexdigest() != stated:
                            raise ValueError(f"the payload of {fields['warc-record-id']} in {archive} is damaged")
                        rows.append((_page(fields["warc-record-id"]), length, stated, kind, _page(fields.get("warc-refers-to"))))
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Store pages (page_id, url, html) as archives in ``folder``; one row per file.

    A null html is an empty payload. Among equal payloads of 100 bytes or more,
    the rows with the smallest page_id hold the payload and the others refer to
    it; a row without a page_id always holds its own.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = records.where(F.octet_length("payload") >= SHARED_BYTES).select("page_id", "digest")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")).where("first_id < last_id")
    again = large.join(firsts, "digest").where("page_id > first_id").select("page_id", F.xxhash64("digest").alias("print"), "first_id").distinct()
    stored = records.withColumn("print", F.xxhash64("digest")).join(again, ["page_id", "print"], "left")
    return store(stored.mapInArrow(_write(folder), "archive string"), "archive-names")


def _one_a_task(table: DataFrame) -> DataFrame:
    """A stored list of large pieces of work, one row each, dealt out evenly.

    Without a number of tasks Spark would merge the few short rows into one.
    """
    return table.coalesce(1).repartition(max(1, table.count()))


def index_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives so that each record can be read by itself, with an index beside each file; one row per file."""
    return store(_one_a_task(archives).mapInArrow(_normalise(folder), "archive string"), "indexed-archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record, with the size and SHA-256 of its whole payload.

    Large archives are read in several places at once, which their indexes tell. The
    payloads that are stored are checked against their stated digests.
    """
    ranges = store(archives.mapInArrow(_ranges, "archive string, place long, size long"), "archive-ranges")
    columns = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return _one_a_task(ranges).mapInArrow(_read, columns)


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, make the archives seekable and list what they hold."""
    folder = work_dir(spark, "archives")
    return read_archives(index_archives(write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder), folder))
