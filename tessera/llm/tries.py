"""Find copies of texts with compressed tries over ranges of their openings."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import persist_table


def shared_start(a: bytes, b: bytes) -> int:
    """How many first bytes two texts have in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A radix trie of texts; the node where a text ends holds the smallest id that brought it.

    A node is ``[label, children by first byte, id]``.
    """

    def __init__(self):
        self.root, self.bytes = [b"", {}, None], 0

    def insert(self, text: bytes, key: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                node[1][text[at]] = [text[at:], {}, key]
                self.bytes += len(text) - at
                return
            label = child[0]
            if not text.startswith(label, at):
                same = shared_start(label, text[at:at + len(label)])
                child[0] = label[same:]
                child = node[1][text[at]] = [label[:same], {label[same]: child}, None]
            node, at = child, at + len(child[0])
        if node[2] is None or key < node[2]:
            node[2] = key

    def texts(self) -> Iterator[tuple[bytes, int]]:
        """Every text with its smallest id."""
        stack = [(b"", self.root)]
        while stack:
            before, (label, children, key) = stack.pop()
            text = before + label
            if key is not None:
                yield text, key
            stack += [(text, child) for child in children.values()]


def first_holders(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", task_bytes: int = 1 << 24) -> DataFrame:
    """``(<id_col>)``: the smallest id of every distinct text; a null text equals the empty one.

    Each task first collects the texts it reads in tries of about ``task_bytes``,
    so a text held by very many rows moves on once per trie.  These texts are then
    parted into ranges by their openings; Spark draws the borders from the texts
    themselves, and texts with one common opening are spread by a hash.  A trie
    over each range finds the smallest id of all.  Rows without an id take no part.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text")).where("id is not null")
    id_type = rows.schema["id"].dataType.simpleString()
    kind = pa.int64() if id_type == "bigint" else None

    def collect(room: float, columns: list[str]):
        def written(trie: TextTrie) -> Iterator[pa.RecordBatch]:
            found, size = [], 0
            for text, key in trie.texts():
                found.append((key, text))
                size += len(text)
                if size > 1 << 22:
                    yield batch_of(found)
                    found, size = [], 0
            if found:
                yield batch_of(found)

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            keys, texts = zip(*found, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(texts, pa.binary())][:len(columns)], columns)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trie = TextTrie()
            for batch in batches:
                for key, text in zip(batch.column(0), batch.column(1), strict=True):
                    trie.insert(text.as_py(), key.as_py())
                    if trie.bytes > room:
                        yield from written(trie)
                        trie = TextTrie()
            yield from written(trie)

        return run

    once = persist_table(rows.mapInArrow(collect(task_bytes, ["id", "text"]), f"id {id_type}, text binary"), "texts")
    total = once.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = once.repartitionByRange(math.ceil(total / task_bytes) or 1, F.substring("text", 1, 32), F.xxhash64("text"))
    return ranges.mapInArrow(collect(math.inf, ["id"]), f"id {id_type}").select(F.col("id").alias(id_col)).distinct()
