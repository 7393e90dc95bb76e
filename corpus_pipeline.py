"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes the documents that its predecessor kept, works on all of them
and returns documents again; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.llm.jaccard_join import near_duplicates
from chainmart.llm.piece_tokens import encode_texts, read_model
from chainmart.llm.quality_classifier import fit_quality, score_quality
from chainmart.llm.repeated_spans import remove_repeated_spans
from chainmart.llm.source_mixing import mix_sources
from chainmart.sources.workspace import work_dir

KEEP_SCORE = 0.5
COPY_WORDS, COPY_PERCENT = 5, 80
"""Texts are near copies when this share of their runs of so many words is the same."""


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the classifier finds more likely bad than good."""
    weights = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(docs, weights).where(F.col("score") >= KEEP_SCORE).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Of rows equal in doc_id and text one stays. Other rows without a doc_id stay.
    """
    gone = near_duplicates(docs, COPY_WORDS, COPY_PERCENT).where("doc_id != component_id").select("doc_id").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", F.xxhash64("text").alias("print"))
    return rows.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "print"]).select("row.*")


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out the long word sequences that an earlier document already has."""
    left = remove_repeated_spans(docs).select("row.*")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Flatten the sources' shares. Every document is used once at least and twice at most.

    Stored rows keep no order, so the last stage gives the position of each use.
    """
    return mix_sources(docs).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turn each text into tokens, and say whether they decode to it again.

    Each row gets a random ``position``, from 0 up to 1.
    Sorted by it, any stretch holds the sources by their weights, and the uses of
    one document lie apart.
    """
    out = encode_texts(docs, read_model())
    # The row's number tells the uses of one document apart.
    draw = F.shiftrightunsigned(F.xxhash64("row.doc_id", F.monotonically_increasing_id()), 11) / F.lit(float(1 << 53))
    return out.select("row.doc_id", "row.lang", "row.source", F.size("tokens").cast("long").alias("n_tokens"), "restored", "tokens", draw.alias("position"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated spans", cut_repeated_spans),
    ("source mixing", mix_by_source),
    ("piece tokens", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each stage's result is stored."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
