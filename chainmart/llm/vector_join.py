"""Near-duplicate vectors: an exact range join in a metric space.

Unit vectors with a cosine of c or more lie within r = sqrt(2 - 2c) of each
other. Pivots divide the space into cells, each vector being at home in the cell
of its nearest pivot. If x and y are within r and y is at home with pivot q, then
by the triangle inequality x is at most 2r farther from q than from its own
pivot, so x is also sent to every cell for which that holds. Each cell is then
joined on its own, and large cells in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.llm.components import connected_components
from chainmart.sources.workspace import work_dir

COSINE = 0.98
PIVOTS = 16
SAMPLE = 1000
"""Vectors of which the pivots are chosen. They decide how the work is divided, not the result."""
BLOCK = 4000
"""Vectors in one block of a cell; a task compares two blocks at most."""


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, safe from overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def spread_pivots(vectors: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the vectors, each the farthest from those chosen before it."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(n, len(vectors)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return vectors[chosen]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _to_cells(pivots: dict[int, np.ndarray], reach: float):
    """Send each vector to its own cell and to later cells that it may reach into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = np.asarray(batch["dim"])
            for dim in np.unique(dims):
                rows = np.flatnonzero(dims == dim)
                part = batch.take(pa.array(rows))
                vectors = unit(np.asarray(part["embedding"].flatten()).reshape(-1, dim))
                mine = pivots.get(int(dim), vectors[:1] * 0)
                far = np.sqrt(np.maximum(2 - 2 * vectors @ mine.T, 0))
                home = far.argmin(1)
                sent = far - far.min(1)[:, None] <= 2 * reach + 1e-9
                sent &= np.arange(len(mine)) >= home[:, None]
                at, cell = np.nonzero(sent)
                data = pa.array([v.tobytes() for v in vectors], pa.binary())
                out = part.select(["id", "label", "dim", "copies"]).append_column("vector", data).take(pa.array(at))
                yield out.append_column("cell", pa.array(cell, pa.int32())).append_column("home", pa.array(cell == home[at]))

    return run


def compare_cell(ids: np.ndarray, copies: np.ndarray, home: np.ndarray, block: np.ndarray, vectors: np.ndarray, cosine: float):
    """Weighted link counts of a cell's vectors, and links that connect them.

    Only pairs with a vector at home are compared, since two visitors meet in a
    cell of their own; vectors of different blocks if there are two.
    """
    counts, label, links = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
    two = len(np.unique(block)) > 1
    for low in range(0, len(ids), 512):
        rows = np.arange(low, min(low + 512, len(ids)))
        near = vectors[rows] @ vectors.T >= cosine
        near &= home[rows][:, None] | home
        near &= (block[rows][:, None] != block) if two else (rows[:, None] != np.arange(len(ids)))
        counts[rows] = near @ copies
        for i in np.flatnonzero(near.any(1)):
            row = rows[i]
            for other in np.unique(label[near[i]]):
                if other != label[row]:
                    links.append((ids[row], ids[other]))
                    label[label == other] = label[row]
    return counts, links


def _join_cells(cosine: float):
    """Rows (a, b, n): n more links of a, or a link from a to b."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])

    def run(key: tuple, table: pa.Table) -> pa.Table:
        ids, copies = np.asarray(table["id"]), np.asarray(table["copies"])
        home, block = np.asarray(table["home"]), np.asarray(table["block"])
        counts, links = compare_cell(ids, copies, home, block, _matrix(table["vector"]), cosine)
        some = counts > 0
        a = [*ids[some].tolist(), *(int(x) for x, _ in links)]
        b = [*[None] * int(some.sum()), *(int(y) for _, y in links)]
        return pa.table([a, b, [*counts[some].tolist(), *[0] * len(links)]], schema=schema)

    return run


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, pivots: int = PIVOTS, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``vectors``.

    Two vectors link when their labels are equal and not null, they have as many
    components, and their cosine is ``cosine`` or more. ``component_id`` is the
    smallest vec_id reachable by links; ``kept`` marks that vector. A vector that
    is null, empty or zero, or that has null or non-finite components, links with
    nothing, and so does one without a vec_id. Equal vectors are compared once.
    Only vec_id, embedding and label are read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    distinct = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    path = work_dir(spark, "distinct-vectors")
    distinct.withColumn("dim", F.size("embedding")).write.parquet(path)
    distinct = spark.read.parquet(path)

    sample: dict[int, list] = {}
    for row in distinct.select("dim", "embedding").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect():
        sample.setdefault(row.dim, []).append(row.embedding)
    chosen = {dim: spread_pivots(unit(np.array(x)), pivots) for dim, x in sample.items()}

    kind = distinct.schema["label"].dataType.simpleString()
    columns = f"id long, label {kind}, dim int, copies long, vector binary, cell int, home boolean"
    members = distinct.mapInArrow(_to_cells(chosen, float(np.sqrt(2 - 2 * cosine))), columns)
    cells_path = work_dir(spark, "vector-cells")
    members.write.parquet(cells_path)
    members = spark.read.parquet(cells_path)
    cell = ["label", "dim", "cell"]
    sizes = members.groupBy(*cell).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = (
        members.join(sizes, cell)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .select(*cell, "i", "j", "id", "copies", "vector", "home", "block")
    )
    found = dealt.groupBy(*cell, "i", "j").applyInArrow(_join_cells(cosine), "a long, b long, n long")
    links_path = work_dir(spark, "vector-links")
    found.write.parquet(links_path)
    found = spark.read.parquet(links_path)

    groups = connected_components(found.where("b is not null").select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    classes = (
        distinct.join(counts, distinct["id"] == counts["a"], "left")
        .join(groups, distinct["id"] == groups["node"], "left")
        .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
        .where("n_links > 0")
    )
    linked = rows.withColumn("usable", usable).join(classes.withColumn("usable", F.lit(True)), ["label", "embedding", "usable"], "left")
    component = F.coalesce("component", "vec_id")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Link all embeddings of one label whose cosine is 0.98 or more."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
