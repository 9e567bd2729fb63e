"""Which byte n-grams occur in each text, as blocks of a hashed presence matrix.

One more column, the last, marks texts where some word stands three times in a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from tessera.llm.words import SPACES, slices, word_hashes

SIZES = (1, 2, 3)
DIMS = 1 << 15
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def presence(texts: pa.Array, sizes: tuple[int, ...] = SIZES, rows: int = 64) -> Iterator[np.ndarray]:
    """0/1 matrices of up to ``rows`` texts by :data:`DIMS` hashed n-grams of whole texts, in row order."""
    for data, offsets in slices(texts):
        words, bounds = word_hashes(data, offsets, SPACES)
        thrice = np.flatnonzero((words[:-2] == words[1:-1]) & (words[1:-1] == words[2:]))
        owner = np.searchsorted(bounds, thrice, "right") - 1
        repeats = np.zeros(len(offsets) - 1, np.float32)
        repeats[owner[thrice + 2 < bounds[owner + 1]]] = 1
        for first in range(0, len(offsets) - 1, rows):
            cut = offsets[first:first + rows + 1]
            part, counts = data[cut[0]:cut[-1]].astype(np.uint32), np.diff(cut)
            found = np.zeros((len(counts), DIMS), np.float32)
            base = np.repeat(np.arange(len(counts)) * DIMS, counts)
            left = np.repeat(cut[1:] - cut[0], counts) - np.arange(len(part))
            for size in sizes:
                if len(part) < size:
                    continue
                code = np.full(len(part) - size + 1, size * 0x165667B1 & 0xFFFFFFFF, np.uint32)
                for k in range(size):
                    code += (part[k:len(part) - size + 1 + k] + np.uint32(1)) * MULTIPLIERS[k]
                    code ^= code >> np.uint32(15)
                code *= np.uint32(0x2C1B3C6D)
                at = base[:len(code)] + (code >> np.uint32(17))
                found.ravel()[at[left[:len(code)] >= size]] = 1
            found[:, -1] = repeats[first:first + rows]
            yield found


@arrow_udf(BinaryType())
def present_columns(texts: pa.Array) -> pa.Array:
    """The columns that are 1 in each text's presence row, as 16-bit numbers."""
    return pa.array([np.flatnonzero(row).astype("<u2").tobytes() for found in presence(texts) for row in found], pa.binary())


def dense(rows: list[np.ndarray]) -> np.ndarray:
    """Presence rows given by their columns, as a matrix."""
    out = np.zeros((len(rows), DIMS), np.float32)
    for row, columns in zip(out, rows, strict=True):
        row[columns] = 1
    return out


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, id_col: str, text_col: str, label_col: str) -> tuple[list[np.ndarray], list]:
    """Presence rows (by their columns) and labels of at most ``rows`` labelled documents, chosen by a hash of the id.

    The chosen ids are few enough to broadcast, so only their texts are processed.
    Rows without an id, text or label are not used.
    """
    chosen = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")).dropna()
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    taught = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).dropna()
              .join(F.broadcast(chosen), "_id").select("_id", "_label", present_columns("_text").alias("_row"))
              .toArrow().sort_by("_id"))
    return [np.frombuffer(row.as_py(), "<u2") for row in taught["_row"]], taught["_label"].to_pylist()
