"""Encode whole texts with a byte-level BPE vocabulary, and decode them again.

Long texts are cut into overlapping chunks that are pre-tokenised side by side.  A
chunk that begins inside a pre-token goes wrong at first and soon finds the same
boundaries as the chunk before it.  From the first common boundary on both are
right, so the text is cut there and the pieces are encoded independently.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.sources.tables import persist_table

#: How text is split before byte pairs are merged: contractions, words, numbers, symbols and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOKAHEAD = 4  # no pre-token depends on more characters after its end


@lru_cache(maxsize=4)
def ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def encoder(path: str, pattern: str):
    import tiktoken

    return tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks(path), special_tokens={})


def boundaries(chunk: bytes, pattern: str) -> np.ndarray:
    """Byte offsets in ``chunk`` where one pre-token ends and the next begins.

    The chunk may begin and end inside a character.  Boundaries near its end are
    left out, since they may depend on what follows, and so are those after white
    space, where a cut would change how the white space is split.
    """
    import regex

    skipped = next((i for i in range(min(4, len(chunk))) if chunk[i] & 0xC0 != 0x80), 0)
    text = chunk[skipped:].decode(errors="ignore")
    ends = np.array([m.end() for m in regex.finditer(pattern, text)], int)
    ends = ends[ends <= len(text) - LOOKAHEAD]
    ends = ends[[not text[end - 1].isspace() for end in ends]]
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    width = 1 + (codes >= 0x80).astype(int) + (codes >= 0x800) + (codes >= 0x10000)
    return skipped + np.concatenate([[0], np.cumsum(width)])[ends]


def seams(long: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """``(row, seams)``: byte offsets at which the texts of ``(row, bytes)`` can be cut.

    A seam counts only if the chunks before it met as well; after a chunk that finds
    no common boundary in the overlap the text stays in one piece.
    """
    @arrow_udf("struct<head array<bigint>, tail array<bigint>>")
    def ends(at: pa.Array, chunks: pa.Array) -> pa.Array:
        heads, tails = [], []
        for k, data in zip(at.to_pylist(), chunks.to_pylist(), strict=True):
            found = boundaries(data, pattern)
            heads.append(k * chunk + found[found < overlap])
            tails.append(k * chunk + found[found >= chunk])
        kind = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(heads, kind), pa.array(tails, kind)], ["head", "tail"])

    parts = (long.select("row", "bytes", F.explode(F.expr(f"sequence(0L, (octet_length(bytes) - 1L) div {chunk})")).alias("at"))
             .select("row", "at", F.expr(f"substring(bytes, cast(at * {chunk} + 1 as int), {chunk + overlap})").alias("chunk"))
             .repartition("row", "at"))
    found = persist_table(parts.select("row", "at", ends("at", "chunk").alias("e")).select("row", "at", "e.*"), "boundaries")
    before = found.select("row", (F.col("at") + 1).alias("at"), "tail")
    met = found.drop("tail").join(before, ["row", "at"]).select("row", "at", F.array_min(F.array_intersect("head", "tail")).alias("seam"))
    unmet = F.min(F.when(F.col("seam").isNull(), F.col("at")))
    return (met.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "seam"))).alias("all"), unmet.alias("stop"))
            .select("row", F.expr("transform(filter(all, s -> s.at < coalesce(stop, s.at + 1)), s -> s.seam)").alias("seams")))


def encode_texts(docs: DataFrame, vocabulary: str, pattern: str = PATTERN, text_col: str = "text", out: str = "tokens",
                 chunk: int = 1 << 16, overlap: int = 1 << 12) -> DataFrame:
    """Add ``out``: the token ids of each whole text as ``array<int>``; a null text has none.

    ``vocabulary`` is the path of a file of ranked tokens (base64 and rank on each
    line), readable on every executor.  Every match of ``pattern`` is encoded by
    itself, without special tokens.  Texts of more than ``chunk`` bytes are spread
    over tasks.  An existing column ``out`` is replaced.
    """
    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        to_ids = encoder(vocabulary, pattern).encode_ordinary
        ids, bounds = array("i"), [0]
        for text in texts:
            ids.extend(to_ids(text.as_py() or ""))
            bounds.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    encode = encode.asNondeterministic()  # or Spark would encode again for every use of the tokens
    kept = [c for c in docs.columns if c != out]
    columns = [F.col(f"`{c}`") for c in kept]
    size = F.coalesce(F.octet_length(text_col), F.lit(0))
    whole = docs.where(size <= chunk).select(*columns, encode(text_col).alias(out))
    long = persist_table(docs.where(size > chunk).select(F.monotonically_increasing_id().alias("row"), F.struct(*columns).alias("doc"),
                                                         F.col(text_col).cast("binary").alias("bytes")), "long-texts")
    cuts = F.concat(F.array(F.lit(0).cast("bigint")), F.coalesce("seams", F.expr("cast(array() as array<bigint>)")), F.array(F.octet_length("bytes").cast("bigint")))
    pieces = (long.select("row", "bytes").join(seams(long, pattern, chunk, overlap), "row", "left").withColumn("cuts", cuts)
              .select("row", "bytes", "cuts", F.explode(F.expr("sequence(0, size(cuts) - 2)")).alias("at"))
              .select("row", "at", F.expr("substring(bytes, cast(cuts[at] + 1 as int), cast(cuts[at + 1] - cuts[at] as int))").cast("string").alias("piece"))
              .repartition("row", "at"))
    encoded = pieces.select("row", F.struct("at", encode("piece").alias("ids")).alias("p")).groupBy("row").agg(F.sort_array(F.collect_list("p")).alias("all"))
    joined = (long.select("row", "doc").join(encoded, "row")
              .select(*[F.col(f"doc.`{c}`") for c in kept], F.flatten("all.ids").alias(out)))
    return whole.unionByName(joined)


def written_ids(tokens: Column | str) -> Column:
    """Token ids as decimal numbers joined by commas."""
    column = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.array_join(column.cast("array<string>"), ",")


def decode_tokens(tokens: Column | str, vocabulary: str) -> Column:
    """The bytes that lists of token ids stand for; an unknown id is an error."""
    @arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        known = ranks(vocabulary)
        table = [b""] * (max(known.values()) + 1)
        for token, rank in known.items():
            table[rank] = token
        lists = lists.fill_null([])
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        parts = pa.array(table, pa.binary()).take(lists.flatten())
        _, offsets, data = parts.buffers()
        ends = np.frombuffer(offsets, np.int32)[:len(parts) + 1] if len(parts) else np.zeros(1, np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends[bounds].astype(np.int32)), data or pa.py_buffer(b"")])

    return decode(tokens)
