"""Mix sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 and 1 and
the results are normalised: 1 leaves the shares alone, 0 makes them equal. The
exponent is the one that reaches a wanted entropy, or the smallest that repeats
no source too often; it is found by repeated division of its range.

The weights are then met by passes over each source: as many whole passes as fit
its budget, each in a new random order, and a last one that stops where the
budget ends. Only a document's own hash and its source's budget decide whether it
is used, so texts are never shuffled for it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainmart.llm.files import store

MAX_REPEATS = 2.0
STEPS = 32
BLOCK_TOKENS = 1_000_000
"""Tokens of a source that are put in order together to find where its budget ends."""


def _measures(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """(sum of p^a, sum of p^a ln p) over all sources for each exponent, in one job."""
    p = F.col("share")
    powers = [F.pow(p, F.lit(a)) for a in exponents]
    row = shares.agg(*[F.sum(x) for x in powers], *[F.sum(x * F.ln(p)) for x in powers]).first()
    return list(zip(row[: len(exponents)], row[len(exponents) :]))


def find_exponent(shares: DataFrame, entropy: float | None = None, max_repeats: float = MAX_REPEATS, budget_share: float | None = None) -> float:
    """Exponent for token shares (column ``share``, all above 0).

    With ``entropy`` (in nats), the mix whose entropy comes nearest to it.
    Otherwise the flattest mix that uses no source more than ``max_repeats``
    times, or 1 if there is none. ``budget_share`` is the budget divided by all
    tokens; None is the least budget that uses every source in full.
    """
    least, most = shares.agg(F.min("share"), F.max("share")).first()

    def fits(exponent: float, total: float, logs: float) -> bool:
        if entropy is not None:
            return math.log(total) - exponent * logs / total <= entropy
        used = most ** (1 - exponent) if budget_share is None else budget_share / total
        return used * least ** (exponent - 1) <= max_repeats * (1 + 1e-12)

    low, high = 0.0, 1.0
    for _ in range(5):
        tried = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        good = [a for a, (total, logs) in zip(tried, _measures(shares, tried)) if fits(a, total, logs)]
        if not good:
            return 1.0
        high = good[0]
        low = max([a for a in tried if a < high], default=high)
    return high


def _draw(key: Column, number: Column) -> Column:
    """Place of a row in the random order of one pass, from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(key, number), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, entropy: float | None = None, max_repeats: float = MAX_REPEATS, budget: int | None = None) -> DataFrame:
    """Use each document of ``docs`` as often as its source's weight asks for.

    Returns a row for each use: ``row`` (a struct of all columns), ``epoch`` (the
    pass over the source, from 0) and ``position``, from 0 up to 1. In the order
    of ``position``, any stretch holds the sources by their weights.

    A document counts its words and one end as tokens, so empty and null texts
    take part. ``budget`` is the number of tokens to use; by default it is the
    least that uses every document. A null source is a source of its own. Rows
    that are equal in doc_id and text are used equally often. Each source's
    budget is met up to one document.
    """
    key = F.xxhash64(F.col("doc_id"), F.col("text"))
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)) + 1
    counts = store(docs.select(F.struct("source").alias("origin"), key.alias("key"), tokens.cast("long").alias("tokens")), "token-counts")

    sizes = counts.groupBy("origin").agg(F.sum("tokens").alias("size"))
    every = sizes.agg(F.sum("size")).first()[0] or 0
    shares = sizes.withColumn("share", F.col("size") / F.lit(float(max(every, 1))))
    exponent = find_exponent(shares, entropy, max_repeats, budget / max(every, 1) if budget else None) if every else 1.0
    weight = F.pow("share", F.lit(exponent))
    scale = shares.agg((F.lit(float(budget)) / F.sum(weight)) if budget else F.max(F.col("size") / weight)).first()[0] or 0.0
    passes = F.round(weight * scale / F.col("size"), 9)
    # Stored, the tables of sources have a known size, by which Spark chooses the joins.
    targets = store(shares.select("origin", "size", passes.alias("passes"), F.floor(passes).alias("whole")), "source-passes")

    # Where the last pass ends: first the block, then the document.
    wanted = (F.col("passes") - F.col("whole")) * F.col("size")
    drawn = counts.join(targets.where("passes > whole"), "origin").select("origin", "tokens", wanted.alias("wanted"), _draw(F.col("key"), F.col("whole")).alias("draw"), F.floor(_draw(F.col("key"), F.col("whole")) * F.ceil(F.col("size") / BLOCK_TOKENS)).alias("block"))
    blocks = drawn.groupBy("origin", "block", "wanted").agg(F.sum("tokens").alias("held"))
    before = F.coalesce(F.sum("held").over(Window.partitionBy("origin").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = blocks.withColumn("before", before).where("before < wanted and before + held >= wanted").select("origin", "block", "before")
    so_far = F.col("before") + F.sum("tokens").over(Window.partitionBy("origin", "block").orderBy("draw"))
    cuts = drawn.join(last, ["origin", "block"]).withColumn("so_far", so_far).where("so_far >= wanted").groupBy("origin").agg(F.min("draw").alias("cut"))
    ended = targets.join(cuts, "origin", "left").select("origin", "passes", "whole", F.coalesce("cut", F.lit(-1.0)).alias("cut"))
    plan = store(ended, "source-plan")

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.struct("source").alias("origin"), key.alias("key"))
    uses = rows.join(plan, "origin").withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("whole"))))
    draw = _draw(F.col("key"), F.col("epoch"))
    used = uses.withColumn("draw", draw).where((F.col("epoch") < F.col("whole")) | (F.col("draw") <= F.col("cut")))
    return used.select("row", "epoch", ((F.col("epoch") + F.col("draw")) / F.greatest("passes", F.col("epoch") + F.col("draw") + 1e-9)).alias("position"))


def document_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the sources' shares as far as two uses of each document allow."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("row.doc_id", "row.source", "epoch", "position")
