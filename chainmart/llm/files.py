"""Plain files in the folder that all executors share, written and read by tasks."""

from __future__ import annotations

import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.sources.workspace import work_dir


_stored: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def store(table: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder once and read it from there.

    This cuts its lineage as a checkpoint does, but computes it only once.
    """
    path = work_dir(table.sparkSession, label)
    table.write.parquet(path)
    stored = table.sparkSession.read.schema(table.schema).parquet(path)
    _stored[stored] = path
    return stored


def discard(stored: DataFrame) -> None:
    """Remove the files of a table that ``store`` returned and that nothing reads any more."""
    system, path = locate(_stored.pop(stored))
    system.delete_dir(path)


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; a path without a scheme is local."""
    local = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(uri)


def new_file(folder: str, stem: str) -> str:
    """URI of a file no other task attempt writes; its folder is made if missing.

    A task that runs twice leaves a second file, and only the one that its
    result names is ever read.
    """
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    return f"{folder}/{stem}-{uuid.uuid4().hex[:12]}"


def write_array(uri: str, values: np.ndarray) -> None:
    system, path = locate(uri)
    with system.open_output_stream(path, compression=None) as out:
        out.write(np.ascontiguousarray(values).tobytes())


def map_array(uri: str, dtype: np.dtype) -> np.ndarray:
    """The array in a file, memory-mapped.

    A file in a remote store is first copied to an unnamed local file, which
    disappears with the mapping.
    """
    system, path = locate(uri)
    if not system.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.TemporaryFile() as copy, system.open_input_stream(path, compression=None) as data:
        while block := data.read(1 << 22):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, dtype, "r")


class StoredHashes:
    """A set of 64-bit hashes in sorted files, by their first bits. Only the names of the files travel with tasks."""

    def __init__(self, bits: int, names: dict[int, str]):
        self.bits, self.names, self._maps = bits, names, {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_maps": {}}

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes (signed) are in the set."""
        order = np.argsort(hashes)
        wanted, found = hashes[order], np.zeros(len(hashes), bool)
        slots = wanted >> np.int64(64 - self.bits)
        begins = np.flatnonzero(np.diff(slots, prepend=1 << 62))
        for a, b in zip(begins, np.append(begins[1:], len(wanted))):
            if (slot := int(slots[a])) in self.names:
                if slot not in self._maps:
                    self._maps[slot] = map_array(self.names[slot], np.dtype(np.int64))
                stored = self._maps[slot]
                found[order[a:b]] = stored[np.minimum(np.searchsorted(stored, wanted[a:b]), len(stored) - 1)] == wanted[a:b]
        return found


def store_hashes(hashes: DataFrame, label: str) -> StoredHashes:
    """Write the only column of a table, 64-bit hashes, to files in which tasks can look them up."""
    spark = hashes.sparkSession
    folder, bits = work_dir(spark, label), int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length()

    def write(key: tuple, table: pa.Table) -> pa.Table:
        uri = new_file(folder, "hashes")
        write_array(uri, np.sort(table["hash"].to_numpy()))
        return pa.table({"slot": [key[0].as_py()], "uri": [uri]})

    slots = hashes.toDF("hash").withColumn("slot", F.shiftright("hash", 64 - bits))
    return StoredHashes(bits, dict(map(tuple, slots.groupBy("slot").applyInArrow(write, "slot long, uri string").collect())))
