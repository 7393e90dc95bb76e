"""Rule-based quality filter over whole texts, in built-in Spark expressions only.

``text_measures`` counts words, symbols, repeated lines and repeated phrases.
``apply_rules`` compiles a table of thresholds on ratios of these counts into
one projection that says whether a text is kept and which rules it breaks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
PHRASE = 5

STOP_WORDS = (
    # English
    "the of and to in a is that for it as was with be on by this are or from at an not have which "
    # German
    "der die das und den von zu mit sich des auf ist im dem nicht ein eine als auch es "
    # French
    "le la les de et un une du que qui dans pour pas sur est au par il plus "
    # Spanish
    "el los las y en por con para del se su una al lo como más"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text only while ``low <= over / under <= high`` (each bound optional).

    ``over`` and ``under`` name measures; a ratio with a zero divisor passes.
    """

    name: str
    over: str
    under: str
    low: float | None = None
    high: float | None = None

    def broken(self) -> Column:
        ratio = F.try_divide(F.col(self.over).cast("double"), F.col(self.under).cast("double"))
        tests = [ratio < self.low] if self.low is not None else []
        tests += [ratio > self.high] if self.high is not None else []
        return F.coalesce(reduce(Column.__or__, tests), F.lit(False))


RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.0, high=15.0),
    Rule("symbols", "n_symbols", "n_words", high=0.3),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", high=0.3),
)


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of each text, one row per input row.

    Words are runs of characters other than space and tab to carriage return.
    ``n_repeat_words`` counts words inside five-word phrases that occur twice or
    more in the text, first occurrence included. A null or empty text has zero
    for every count. Other columns of ``docs`` are ignored; repeated rows each
    get their own result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Each step reads the arrays of the one before several times, so Spark keeps
    # the steps as projections of their own and builds each array once.
    words = docs.select(
        "doc_id",
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0).alias("lines"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )

    def phrase(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *[F.get("words", i + k) for k in range(1, PHRASE)])

    counted = words.select(
        "doc_id",
        "word_chars",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.transform(F.slice("words", 1, F.greatest(F.size("words") - (PHRASE - 1), F.lit(0))), phrase).alias("phrases"),
    )
    placed = counted.withColumn(
        "placed",
        F.when(
            F.size(F.array_distinct("phrases")) < F.size("phrases"),
            F.array_sort(F.transform("phrases", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
        ),
    ).drop("phrases")

    def repeated(x: Column, i: Column) -> Column:
        before = (i > 0) & (F.get("placed", i - 1)["h"] == x["h"])
        return before | F.coalesce(F.get("placed", i + 1)["h"] == x["h"], F.lit(False))

    starts = placed.withColumn("starts", F.array_sort(F.transform(F.filter("placed", repeated), lambda x: x["at"])))
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, at: F.struct(
            (at + PHRASE).alias("end"), (a["n"] + at + PHRASE - F.greatest(a["end"], at)).alias("n")
        ),
    )["n"]
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("placed", "starts")


def apply_rules(measures: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``broken_rules`` in one projection.

    ``base_failed``: fewer than 10 words, or over a fifth of the words repeated
    in phrases. Such a text is never kept; any other is kept if it breaks no rule.
    """
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    broken = [r.broken() for r in rules]
    kept = reduce(Column.__and__, [~b for b in broken], ~base)
    names = F.array_compact(F.array(*[F.when(b, F.lit(r.name)) for r, b in zip(rules, broken)]))
    return measures.select("*", base.alias("base_failed"), kept.alias("kept"), names.alias("broken_rules"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document and decide by rules whether it is kept."""
    out = apply_rules(text_measures(spark.read.parquet(f"{root}/documents.parquet")))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return out.select(*first, "n_lines", "n_stop_words", "broken_rules")
