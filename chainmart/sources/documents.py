"""Option-chain documents that arrive as JSON text.

A document is taken whole or not at all. It is good if its text is complete JSON
and every declared field is missing, null or of its declared type; Spark's own
reader would take a number for a text. Bad ones are kept with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

from chainmart.sources.chain import chain_flatten
from chainmart.sources.schemas import CHAIN_DOCS
from chainmart.sources.sinks import publish_table

MALFORMED, WRONG_TYPE = "malformed", "wrong_type"
BODY = StructType([CHAIN_DOCS["timestamp"], CHAIN_DOCS["data"]])
"""Fields of the document itself; the others describe its landing."""


def _open_texts(kind: DataType) -> DataType:
    """The same type with texts left as any value, so that their type can be seen."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _open_texts(f.dataType)) for f in kind])
    if isinstance(kind, ArrayType):
        return ArrayType(_open_texts(kind.elementType))
    return VariantType() if isinstance(kind, StringType) else kind


def _is_text(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID")).isin("STRING", "VOID")


def _text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def parse_documents(landed: DataFrame) -> DataFrame:
    """The columns of landed chain documents and ``reason``, which is NULL for good ones.

    ``landed`` has landing_id, pull_date, ticker, provider, pull_ts_utc and the JSON text as
    ``document``. A NULL or empty text is malformed.
    """
    option = CHAIN_DOCS["data"].dataType["options"].dataType.elementType
    texts = [f.name for f in option if isinstance(f.dataType, StringType)]
    typed = StructType([*_open_texts(BODY), StructField("unread", StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unread", "allowNonNumericNumbers": "false"}
    parsed = landed.withColumn("body", F.from_json("document", typed, options))
    mistyped = F.exists("body.data.options", lambda o: ~F.coalesce(F.forall(F.array(*[o[t] for t in texts]), _is_text), F.lit(True)))
    # As the only element of a list, a document can't hide what follows its end.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("document"), F.lit("]")))
    first, second = (F.try_variant_get(listed, f"$[{i}]", "variant") for i in (0, 1))
    reason = (
        F.when(first.isNull() | second.isNotNull(), MALFORMED)
        .when(F.col("body.unread").isNotNull() | ~_is_text(F.col("body.timestamp")) | F.coalesce(mistyped, F.lit(False)), WRONG_TYPE)
    )

    def element(o: Column) -> Column:
        fields = [(_text(o[f.name]) if f.name in texts else o[f.name]).alias(f.name) for f in option]
        return F.when(o.isNotNull(), F.struct(*fields))

    data = F.struct(F.col("body.data.close").alias("close"), F.transform("body.data.options", element).alias("options"))
    return parsed.select(
        "landing_id", "pull_date", "ticker", "provider", "pull_ts_utc", "document", reason.alias("reason"),
        _text(F.col("body.timestamp")).alias("timestamp"), F.when(F.col("body.data").isNotNull(), data).alias("data"),
    )


def load_documents(landed: DataFrame, rejected: str) -> DataFrame:
    """Raw chain rows of the good documents; the bad ones are stored at ``rejected`` with their text and reason."""
    parsed = parse_documents(landed)
    publish_table(parsed.where("reason is not null").select("landing_id", "document", "reason"), rejected)
    return chain_flatten(parsed.where("reason is null"))


def load_report(landed: DataFrame) -> DataFrame:
    """One row per document: whether it was loaded, how many contract rows it gave, and why it was refused."""
    parsed = parse_documents(landed)
    good = F.col("reason").isNull()
    rows = F.size(F.filter("data.options", lambda o: o["option"].isNotNull()))
    return parsed.select(
        "landing_id", "pull_date", "ticker",
        F.when(good, "SUCCESS").otherwise("FAILED").alias("run_status"),
        F.when(good & F.col("data.options").isNotNull(), rows).otherwise(0).cast("bigint").alias("rows_ingested"),
        F.col("reason").alias("error_message"),
    )
