"""Find benchmark passages in training documents with suffix arrays.

Every shard of documents gets a suffix array over its words.  All suffixes of
the benchmark items are looked up in it by binary search, which gives every
verbatim match, its length and its place.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.words import PUNCTUATION, slices, word_hashes
from tessera.sources.tables import new_folder

MATCHES = "array<struct<item_id string, item_start bigint, start bigint, length bigint>>"


@dataclass
class Suffixes:
    """The suffixes of a block of benchmark items, cut after ``window`` words."""

    item_ids: list[str]
    vocabulary: np.ndarray  # word hashes in order; a word's number is its place, from 1
    item: np.ndarray
    start: np.ndarray
    width: np.ndarray  # words that must match: the window, or all words of a shorter item
    lowest: np.ndarray  # search keys: word numbers as bytes, filled up with 0 and 255
    highest: np.ndarray
    window: int


def keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(numbers.astype(">u4")).view(f"S{4 * numbers.shape[1]}").ravel()


def item_suffixes(items: list[tuple[str, str]], window: int) -> Suffixes:
    (data, offsets), = slices(pa.array([text for _, text in items]), 1 << 62)
    words, bounds = word_hashes(data, offsets, PUNCTUATION)
    vocabulary, numbers = np.unique(words, return_inverse=True)
    padded = np.concatenate((numbers + 1, np.zeros(window, np.int64)))
    item = np.repeat(np.arange(len(items)), np.diff(bounds))
    left = bounds[item + 1] - np.arange(len(words))
    whole = np.minimum(np.diff(bounds)[item], window)
    at = np.flatnonzero(left >= whole)
    width, inside = whole[at], np.arange(window) < whole[at][:, None]
    low = np.where(inside, padded[at[:, None] + np.arange(window)], 0)
    return Suffixes([key for key, _ in items], vocabulary, item[at], at - bounds[item[at]], width, keys(low),
                    keys(np.where(inside, low, 0xFFFFFFFF)), window)


def search(suffixes: Suffixes, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """All longest matches in a shard: document row, item, start in the item, start in the document, length."""
    none = (np.zeros(0, np.int64),) * 5
    if not len(words) or not len(suffixes.item):
        return none
    place = np.minimum(np.searchsorted(suffixes.vocabulary, words), len(suffixes.vocabulary) - 1)
    number = np.where(suffixes.vocabulary[place] == words, place + 1, 0)
    index, end = np.arange(len(words)), np.repeat(bounds[1:], np.diff(bounds))
    unknown = np.minimum.accumulate(np.where(number == 0, index, len(words))[::-1])[::-1]
    run = np.minimum(unknown, end) - index  # benchmark words from here on
    at = np.flatnonzero(run >= suffixes.width.min())  # no other suffix can match
    if not len(at):
        return none
    padded = np.concatenate((number, np.zeros(suffixes.window, np.int64)))
    ranks = np.where(np.arange(suffixes.window) < run[at][:, None], padded[at[:, None] + np.arange(suffixes.window)], 0)
    key = keys(ranks)
    order = np.argsort(key, kind="stable")
    array, at = key[order], at[order]
    low, high = np.searchsorted(array, suffixes.lowest, "left"), np.searchsorted(array, suffixes.highest, "right")
    count = high - low
    suffix = np.repeat(np.arange(len(count)), count)
    found = at[np.arange(len(suffix)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]
    item, start, width = suffixes.item[suffix], suffixes.start[suffix], suffixes.width[suffix]
    row = np.searchsorted(bounds, found, "right") - 1
    order = np.lexsort((found, found - start, item, row))
    row, item, start, found, width = (x[order] for x in (row, item, start, found, width))
    goes_on = np.zeros(len(found) + 1, bool)  # the match one word further belongs to the same longer match
    goes_on[1:-1] = ((row[1:] == row[:-1]) & (item[1:] == item[:-1]) & (found[1:] == found[:-1] + 1) & (start[1:] == start[:-1] + 1))
    first, last = np.flatnonzero(~goes_on[:-1]), np.flatnonzero(~goes_on[1:])
    return row[first], item[first], start[first], found[first] - bounds[row[first]], found[last] + width[last] - found[first]


def write_item_blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int) -> list[str]:
    """Write the distinct items as files of about ``block_bytes`` of text each, and return the names under which tasks find them.

    Every executor fetches the files by itself; no item passes through the driver's memory.
    """
    spark = items.sparkSession
    items = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder = new_folder(spark, "items")
    items.repartition(1 + size // block_bytes).write.parquet(folder)
    files = sorted(spark.read.schema("id string, text string").parquet(folder).inputFiles())
    for file in files:
        spark.sparkContext.addFile(file)
    return [unquote(file.rsplit("/", 1)[1]) for file in files]


@lru_cache(maxsize=1)
def read_suffixes(name: str, window: int) -> Suffixes | None:
    """The suffixes of one block of items; a worker holds one block at a time."""
    block = pq.read_table(SparkFiles.get(name))
    return item_suffixes(list(zip(*(block[c].to_pylist() for c in ("id", "text")), strict=True)), window) if len(block) else None


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", block_bytes: int = 1 << 22, n_words: str = "n_words", out: str = "matches") -> DataFrame:
    """Add the word count of each document and its verbatim matches with benchmark items.

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased.  ``out`` lists the longest matches of at least ``window`` words,
    or of the whole item where it is shorter: item id, start in the item, start in
    the document and length, in words.  Existing columns of these names are replaced.

    Spark writes the benchmark items to the shared folder in blocks of about
    ``block_bytes``, and each task searches one block after the other; a larger
    benchmark takes more passes over each batch of documents.  A null text has no
    words, and items without id, text or words match nothing.
    """
    def finder(name: str):
        @arrow_udf(f"struct<n_words bigint, matches {MATCHES}>")
        def find(texts: pa.Array) -> pa.Array:
            suffixes = read_suffixes(name, window)
            counts, parts, base = [], [], 0
            for data, offsets in slices(texts):
                words, bounds = word_hashes(data, offsets, PUNCTUATION)
                counts.append(np.diff(bounds))
                if suffixes:
                    row, *rest = search(suffixes, words, bounds)
                    parts.append((row + base, *rest))
                base += len(offsets) - 1
            row, item, item_start, start, length = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else [np.zeros(0, np.int64)] * 5
            matches = pa.StructArray.from_arrays(
                [pa.array([suffixes.item_ids[i] for i in item], pa.string()), *(pa.array(x, pa.int64()) for x in (item_start, start, length))],
                ["item_id", "item_start", "start", "length"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(base + 1)), pa.int32()), matches)
            return pa.StructArray.from_arrays([pa.array(np.concatenate(counts) if counts else [], pa.int64()), lists], ["n_words", "matches"])

        return find

    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (n_words, out)]
    found = docs.select(*rest, F.lit(None).cast("bigint").alias(n_words), F.expr(f"cast(array() as {MATCHES})").alias(out))
    for name in write_item_blocks(items, item_id_col, item_text_col, block_bytes):
        found = (found.withColumn("_found", finder(name)(text_col))
                 .withColumns({n_words: F.col("_found.n_words"), out: F.concat(out, "_found.matches")}).drop("_found"))
    return found


def judge_contamination(found: DataFrame, share: int = 20, n_words: str = "n_words", matches: str = "matches") -> DataFrame:
    """Add ``n_hit``, the words inside any match, and ``contaminated``: at least one word in ``share`` is hit."""
    hit = F.size(F.array_distinct(F.flatten(F.transform(matches, lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1)))))
    return (found.withColumn("n_hit", hit.cast("long"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col(n_words))))
