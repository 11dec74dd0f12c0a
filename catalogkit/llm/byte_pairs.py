"""Byte-level BPE on fragments between certain cuts.

A merge can only join bytes that stand side by side in some vocabulary token.
Where a text has a pair of bytes that no token holds, every encoding has a cut.
Texts are split at such cuts, the fragments are encoded independently, most of
them from memory, and their ids are put in a row.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.llm.corpus import table
from catalogkit.llm.fragments import encoder, tokenizer_text


# Fragments that a Python process remembers, twice over: whole texts' ids need room too.
REMEMBERED = 200_000
# Texts whose ids a task holds before it hands them on.
ROWS_AT_ONCE = 256


def byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character: those
    of Latin-1 stand for themselves, the other bytes follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def token_bytes(definition: str) -> list[bytes]:
    """The bytes of each token by id, added tokens included."""
    parsed, symbols = json.loads(definition), byte_of_symbol()
    tokens = {i: bytes(symbols[c] for c in t) if all(c in symbols for c in t) else t.encode()
              for t, i in parsed["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


@lru_cache(maxsize=2)
def certain_cuts(definition: str) -> np.ndarray:
    """Entry 256 * x + y tells whether a text may be split between bytes x and y.

    No token holds the pair, and splitting there changes nothing in how the
    tokenizer first divides text into words: x is no white space, whose runs are
    divided by what follows them, and y is no apostrophe, which begins a
    contraction only where a word begins.
    """
    held = np.zeros((256, 256), dtype=bool)
    for token in token_bytes(definition):
        b = np.frombuffer(token, dtype=np.uint8)
        held[b[:-1], b[1:]] = True
    cuts = ~held
    cuts[:0x21] = cuts[0x7F:] = False
    cuts[:, ord("'")] = False
    return cuts.ravel()


def split_at_cuts(text: bytes, cuts: np.ndarray) -> list[bytes]:
    b = np.frombuffer(text, dtype=np.uint8).astype(np.uint16)
    places = (np.flatnonzero(cuts[b[:-1] << 8 | b[1:]]) + 1).tolist()
    return [text[i:j] for i, j in zip([0, *places], [*places, len(text)])]


def decode(ids: bytes, tokens: list[bytes]) -> str:
    """The text of little-endian unsigned 32-bit ids; bytes that are no valid
    UTF-8 become replacement characters."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                 decoded: bool = False) -> DataFrame:
    """Rows (id, ids), one per row of ``docs``; ids are little-endian unsigned 32-bit numbers.

    ``definition`` is the content of a byte-level BPE tokenizer file. The ids are
    those of the whole text. With ``decoded``, the text that they decode to
    follows. Null texts count as empty and have no ids. Rows that repeat or lack
    an id are encoded like any other; other columns are ignored, whatever their
    names.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, cuts, tokens = encoder(definition, REMEMBERED).encode, certain_cuts(definition), token_bytes(definition)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                ids = [encode(split_at_cuts(t.as_py().encode(), cuts)) for t in part.column(1)]
                columns = {id_col: part.column(0), "ids": pa.array(ids, pa.binary())}
                if decoded:
                    columns["decoded"] = pa.array([decode(i, tokens) for i in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids binary"
    return rows.mapInArrow(run, schema + ", decoded string" * decoded)


def decode_ids(encoded: DataFrame, definition: str, ids_col: str = "ids") -> DataFrame:
    """``encoded``, as stored earlier, with the column ``decoded``: the text of each
    row's ids. Null ids have a null text."""
    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_bytes(definition)
        for batch in batches:
            yield pa.array([decode(i.as_buffer(), tokens) if i.is_valid else None for i in batch], pa.string())

    return encoded.withColumn("decoded", texts(F.col(ids_col)))


def encoding_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    definition = tokenizer_text("byte_bpe_50k.json")
    encoded = encode_texts(table(spark, sf_dir, "documents"), definition, decoded=True)
    return encoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
