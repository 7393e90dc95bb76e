"""SentencePiece encoding and decoding of whole texts, however long.

A text is encoded by the model's own library in one go, unless it is so long that
it would hold up its task. Such a text is cut into chunks, wherever the cuts fall,
and the chunks are encoded side by side, with the same tokens as a result.

The token that covers a cut is not known when its chunk is encoded alone. But a
sequence of byte-pair tokens is right exactly when each two neighbours are, so a
chunk can tell for every token that may cover its first cut which token would then
cover its last. These transfers are matrices in the max-plus sense (minus the number
of tokens, or minus infinity where there is no way through); multiplied along the
text, they leave one token for each cut. Each chunk then traces its own way
between its two.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from chainmart.llm.words import slices

CHUNK = 100_000
"""Characters of a chunk; texts longer than that are cut."""
SPACE = "▁"
ROWS = 2000
"""Texts that are encoded or decoded together."""

Span = tuple[int, int]
"""Start and end of a token, counted from a cut."""
Transfer = dict[tuple[Span, Span], int]
START: Span = (-1, 0)


class PieceModel:
    """A byte-pair SentencePiece model, and which of its tokens may stand side by side."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, every = self.library, range(self.library.get_piece_size())
        plain = [i for i in every if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.scores = {lib.id_to_piece(i): lib.get_score(i) for i in plain}
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.written = pa.array([bytes([int(lib.id_to_piece(i)[3:5], 16)]) if lib.is_byte(i) else lib.id_to_piece(i).replace(SPACE, " ").encode() for i in every])
        self.longest = max(map(len, self.scores))
        self.adjoin = lru_cache(1 << 18)(self._adjoin)

    def merge(self, text: str) -> list[str]:
        """Tokens of a short string: join the best-scored neighbours until none are left."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(-self.scores.get(a + b, -np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            least, i = min(scored)
            if least == np.inf:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _adjoin(self, left: str, right: str) -> bool:
        return self.merge(left + right) == ([left, right] if left else [right])

    def tokens_at(self, text: str, start: int) -> Iterator[str]:
        """Tokens that may start at a place: known ones, and any single character."""
        yield text[start]
        for end in range(start + 2, min(start + self.longest, len(text)) + 1):
            if text[start:end] in self.scores:
                yield text[start:end]

    def ways(self, text: str, low: int, high: int, first: Span) -> tuple[dict[Span, Span], list[Span]]:
        """Follow all right sequences from the token over the cut at ``low``.

        Returns each token's forerunner, and the tokens reached over the cut at
        ``high``; spans count from the start of ``text``.
        """
        came: dict[Span, Span] = {}
        ending: dict[int, list[Span]] = {first[1]: [first]}
        reached = [first] if first[1] >= high else []
        for place in range(first[1], high):
            for before in ending.pop(place, ()):
                left = text[before[0] : before[1]] if before[0] >= 0 else ""
                for token in self.tokens_at(text, place):
                    if self.adjoin(left, token):
                        span = (place, place + len(token))
                        came[span] = before
                        if span[1] >= high:
                            reached.append(span)
                        else:
                            ending.setdefault(span[1], []).append(span)
        return came, reached

    def over_cut(self, text: str, cut: int) -> list[Span]:
        """Every token that may cover the character before a cut."""
        if not cut:
            return [START]
        starts = range(max(0, cut - self.longest), cut)
        return [(s, s + len(t)) for s in starts for t in self.tokens_at(text, s) if s + len(t) >= cut]

    def transfer(self, text: str, low: int, high: int) -> Transfer:
        """Which token over the cut ``high`` follows from each over the cut ``low``."""
        out: Transfer = {}
        for first in self.over_cut(text, low):
            came, reached = self.ways(text, low, high, first)
            for last in reached:
                count, at = 0, last
                while at != first:
                    count, at = count + 1, came[at]
                out[(first[0] - low, first[1] - low), (last[0] - high, last[1] - high)] = -count
        return out

    def trace(self, text: str, low: int, high: int, first: Span, last: Span) -> list[int]:
        """Token ids after ``first`` up to ``last``, both counted from their cuts."""
        begin, at = (first[0] + low, first[1] + low), (last[0] + high, last[1] + high)
        came, _ = self.ways(text, low, high, begin)
        ids: list[list[int]] = []
        while at != begin:
            piece = text[at[0] : at[1]]
            ids.append([self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()])
            at = came[at]
        return [i for token in reversed(ids) for i in token]


def multiply(left: Transfer, right: Transfer) -> Transfer:
    """The max-plus product: the best way through two neighbouring chunks."""
    by_first: dict[Span, list[tuple[Span, int]]] = {}
    for (first, last), score in right.items():
        by_first.setdefault(first, []).append((last, score))
    out: Transfer = {}
    for (first, middle), score in left.items():
        for last, more in by_first.get(middle, ()):
            out[first, last] = max(out.get((first, last), score + more), score + more)
    return out


def settle_cuts(transfers: list[Transfer]) -> list[Span]:
    """The token over each cut of a text, from its start to its end."""
    after = [transfers[-1]]
    for transfer in reversed(transfers[:-1]):
        after.append(multiply(transfer, after[-1]))
    spans = [START]
    for transfer, rest in zip(transfers, [*reversed(after[:-1]), None]):
        ways = [(score, last) for (first, last), score in transfer.items() if first == spans[-1]]
        if rest is not None:
            onward = {first for first, _ in rest}
            ways = [(score, last) for score, last in ways if last in onward]
        spans.append(max(ways)[1])
    return spans


@lru_cache(2)
def _model(content: bytes) -> PieceModel:
    """The model of a file's content, built once in each worker."""
    return PieceModel(content)


def _lists(values: list[list[int]]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.fromiter((i for x in values for i in x), np.int32, ends[-1])))


def encode_batch(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Token ids of each text.

    No token reaches over the start of a word, so each distinct word is encoded
    once for all texts. Texts with other than single spaces between their words
    go to the library as they are.
    """
    texts = pc.fill_null(texts, "")
    plain = pc.invert(pc.match_substring_regex(texts, f"^$|^ | $|  |{SPACE}"))
    others = model.library.encode(texts.filter(pc.invert(plain)).to_pylist(), num_threads=1)
    words = pc.split_pattern(texts.filter(plain), " ")
    found = words.flatten().dictionary_encode()
    tokens = _lists(model.library.encode(found.dictionary.to_pylist(), num_threads=1)).take(found.indices)
    ends = pa.array(np.asarray(tokens.offsets)[np.asarray(words.offsets)])
    both = pa.concat_arrays([pa.ListArray.from_arrays(ends, tokens.flatten()), _lists(others)])
    order = np.argsort(np.argsort(~np.asarray(plain), kind="stable"), kind="stable")
    return both.take(pa.array(order))


def decode_batch(model: PieceModel, tokens: pa.ListArray) -> pa.Array:
    """The text of each row's token ids."""
    ids, ends = tokens.flatten(), np.asarray(tokens.offsets) - tokens.offsets[0].as_py()
    if pc.min(ids).as_py() is not None and pc.min(ids).as_py() >= model.bytes[0]:
        pieces = model.written.take(ids)
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)
        places = np.frombuffer(pieces.buffers()[1], np.int32)[ends]
        shown = np.ones(places[-1], bool)
        starts = places[:-1][places[1:] > places[:-1]]
        shown[starts[data[starts] == 0x20]] = False  # the space that encoding put in front
        cut = np.concatenate([[0], np.cumsum(shown)])[places].astype(np.int32)
        try:
            return pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(cut), pa.py_buffer(data[: places[-1]][shown])]).cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are no character
            pass
    return pa.array((model.library.decode(x or [], num_threads=1) for x in tokens.to_pylist()), pa.string())


def _encode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared.value)
        for part in slices(batches, ROWS):
            texts = pc.struct_field(part["row"], "text")
            tokens = encode_batch(model, texts)
            restored = pc.equal(decode_batch(model, tokens), pc.fill_null(texts, ""))
            yield pa.RecordBatch.from_arrays([part["row"], tokens, restored], ["row", "tokens", "restored"])

    return run


def _transfers(shared):
    schema = pa.schema([("key", pa.int64()), ("chunk", pa.int32()), ("ways", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared.value)
        for batch in batches:
            ways = [[n for (a, b), score in model.transfer(t, low, high).items() for n in (*a, *b, score)] for t, low, high in zip(*(batch[c].to_pylist() for c in ("slice", "low", "high")))]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["chunk"], pa.array(ways, pa.list_(pa.int32()))], schema=schema)

    return run


def _settle(table: pa.Table) -> pa.Table:
    chunks = dict(sorted(zip(table["chunk"].to_pylist(), table["ways"].to_pylist())))
    transfers = [{((a, b), (c, d)): s for a, b, c, d, s in zip(*[iter(x)] * 5)} for x in chunks.values()]
    spans = settle_cuts(transfers)
    cuts = [[*a, *b] for a, b in zip(spans, spans[1:])]
    return pa.table([[table["key"][0].as_py()] * len(cuts), pa.array(list(chunks), pa.int32()), pa.array(cuts, pa.list_(pa.int32()))], ["key", "chunk", "cuts"])


def _trace(shared):
    schema = pa.schema([("key", pa.int64()), ("chunk", pa.int32()), ("tokens", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared.value)
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("slice", "low", "high", "cuts")))
            tokens = [model.trace(text, low, high, (c[0], c[1]), (c[2], c[3])) for text, low, high, c in rows]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["chunk"], pa.array(tokens, pa.list_(pa.int32()))], schema=schema)

    return run


def encode_texts(docs: DataFrame, model: bytes, chunk: int = CHUNK) -> DataFrame:
    """``row`` (a struct of all columns), ``tokens``, the ids of its text, and
    ``restored``, whether they decode to the same text.

    ``model`` is the content of a byte-pair SentencePiece model file whose
    normaliser changes nothing but spaces. Null and empty texts have no tokens.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    longest = PieceModel(model).longest
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    long = F.coalesce(F.length("row.text") > chunk, F.lit(False))
    kind = StructType([rows.schema["row"], StructField("tokens", ArrayType(IntegerType())), StructField("restored", BooleanType())])
    whole = rows.where(~long).mapInArrow(_encode(shared), kind)

    giant = rows.where(long).withColumn("key", F.xxhash64("row.text"))
    text = F.concat(F.lit(SPACE), F.translate("row.text", " ", SPACE))
    texts = giant.select("key", text.alias("text"), F.ceil(F.length(text) / chunk).cast("int").alias("chunks")).dropDuplicates(["key"])
    cut = F.col("chunk") * chunk
    start = F.greatest(cut - longest, F.lit(0))
    chunks = texts.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "key",
        "chunk",
        F.substring("text", start + 1, cut - start + chunk + longest).alias("slice"),
        (cut - start).alias("low"),
        (F.least(cut + chunk, F.length("text")) - start).alias("high"),
    )
    chunks = chunks.repartition("key", "chunk")
    transfers = chunks.mapInArrow(_transfers(shared), "key long, chunk int, ways array<int>")
    cuts = transfers.groupBy("key").applyInArrow(_settle, "key long, chunk int, cuts array<int>")
    traced = chunks.join(cuts, ["key", "chunk"]).mapInArrow(_trace(shared), "key long, chunk int, tokens array<int>")
    joined = traced.groupBy("key").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "tokens"))), lambda x: x["tokens"])).alias("tokens"))
    decoded = decode_tokens(giant.join(joined, "key").select("row", "tokens"), model)
    return whole.unionByName(decoded.select("row", "tokens", (F.col("decoded") == F.col("row.text")).alias("restored")))


def decode_tokens(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text that each row's ``tokens`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    kind = StructType([*encoded.schema, StructField("decoded", StringType())])
    schema = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, ROWS):
            yield pa.RecordBatch.from_arrays([*part.columns, decode_batch(_model(shared.value), part["tokens"])], schema=schema)

    return encoded.mapInArrow(run, kind)


def read_model(path: str | None = None) -> bytes:
    """Content of a model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_piece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents, decode the tokens and say whether the text came back."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, read_model()).select("row.doc_id", F.size("tokens").cast("long").alias("n_tokens"), "restored", "tokens")
