"""Pack tokenised documents into as few fixed-size training sequences as possible.

The plan is made on the histogram of piece lengths, which has at most one entry
per possible length however large the corpus is.  Large lengths are rounded up
within groups of equal cardinality, sequences are filled with the best
combinations of these few sizes, the actual pieces take the places, and small
pieces go where they fit best.  Spark then looks every piece up in the plan.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.positions import number_in_groups
from tessera.sources.tables import persist_table


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


LAST_LATIN = "\u024f"


def byte_letters() -> dict[int, str]:
    """How byte-level BPE writes the characters up to ``LAST_LATIN``: one printable character for each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return {code: "".join(letters[b] for b in chr(code).encode()) for code in range(ord(LAST_LATIN) + 1)}


class ChunkTokens(dict):
    """Token ids (little-endian 32-bit) of chunks of text that follow a space, each tokenised once.

    Byte-level BPE never joins a space that stands between two characters other
    than white space to the text before it, so such a text is the sum of its
    space-led chunks.  Chunks that begin or end with white space have no entry
    of their own (``None``): texts with them are tokenised whole, and so are texts
    that hold one of the tokenizer's added tokens.

    BPE also parts a chunk at single line breaks and a letter from the marks after
    it.  Parts that follow no space have a space before their key, which no chunk
    has.  Words of Latin letters go straight to the tokenizer's BPE model: there is
    nothing in them to split first.
    """

    letters = byte_letters()

    def __init__(self, path: str, limit: int = 1_000_000):
        self.tokenizer, self.limit = load_tokenizer(path), limit
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge, self.line_break = self.tokenizer.model.tokenize, self.encode("\n")
        split = self.tokenizer.pre_tokenizer
        self.parted = self.tokenizer.normalizer is None and getattr(split, "use_regex", False) and not split.add_prefix_space

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, chunk: str) -> bytes | None:
        if len(self) >= self.limit:
            self.clear()
        key, before, text = (" ", "", chunk[1:]) if chunk[:1] == " " else ("", " ", chunk)
        if not text or text[0].isspace() or text[-1].isspace():
            ids = None
        elif not self.parted:
            ids = self.encode(before + text)
        elif text.isalpha() and (text.isascii() or max(text) <= LAST_LATIN):
            ids = array("I", [token.id for token in self.merge((before + text).translate(self.letters))]).tobytes()
        elif "\n" in text:
            first, *lines = text.split("\n")
            parts = [self[key + first], *[self[" " + line] for line in lines]]
            ids = self.encode(before + text) if None in parts else self.line_break.join(parts)
        elif (word := text.rstrip(punctuation)) != text and word[-1:].isalpha():
            ids = self[key + word] + self[" " + text[len(word):]]
        else:
            ids = self.encode(before + text)
        self[chunk] = ids
        return ids

    def whole(self, text: str) -> bytes:
        first, *chunks = text.split(" ")
        if first[-1:].isspace() or any(token in text for token in self.added):
            return self.encode(text)
        try:
            return self.encode(first) + b"".join(map(self.__getitem__, chunks))
        except TypeError:  # a chunk has no entry of its own
            return self.encode(text)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, text_col: str = "text") -> DataFrame:
    """Tokenise whole texts and cut those of more than ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library, readable on every executor.  Each document is its ids and the id
    ``end``; a null text has only ``end``.  One row per piece with the columns
    of ``docs`` and ``piece`` (from 0), ``start`` (ids before it), ``length`` and
    ``tokens`` (its ids, little-endian unsigned 32-bit); columns of ``docs`` with
    these names are replaced.  Only the first piece of a cut document is shorter.
    """
    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, stop = ChunkTokens(tokenizer), array("I", [end]).tobytes()  # known for one task, then the worker's memory is free again
        for texts in batches:
            yield pa.array([known.whole(text.as_py() or "") + stop for text in texts], pa.binary())

    size = (F.octet_length("_tokens") / 4).cast("long")
    first = (size - 1) % capacity + 1
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("piece", "start", "length", "tokens")]
    cut = (docs.withColumn("_tokens", encode(text_col))
           .select(*kept, "_tokens", first.alias("_first"), F.explode(F.sequence(F.lit(0), ((size - 1) / capacity).cast("int"))).alias("piece")))
    start = F.when(F.col("piece") == 0, F.lit(0)).otherwise(F.col("_first") + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, F.col("_first")).otherwise(F.lit(capacity))
    return (cut.withColumn("start", start.cast("long")).withColumn("length", length.cast("long"))
            .withColumn("tokens", F.expr("substring(_tokens, cast(start * 4 + 1 as int), cast(length * 4 as int))"))
            .drop("_tokens", "_first"))


class Groups:
    """Large lengths in groups of about equal cardinality, each rounded up to its largest length."""

    def __init__(self, counts: dict[int, int], groups: int):
        lengths, total, before = sorted(counts, reverse=True), sum(counts.values()), 0
        self.items: list[list[list[int]]] = []
        last = None
        for length in lengths:
            if (group := before * groups // total) != last:
                self.items.append([])
                last = group
            self.items[-1].append([length, 0, counts[length]])
            before += counts[length]
        self.sizes = [runs[0][0] for runs in self.items]
        self.left = [sum(n for _, _, n in runs) for runs in self.items]

    def fill(self, room: int, taken: int) -> list[int]:
        """The groups whose rounded sizes together come closest to ``room``; group ``taken`` has one item less."""
        reach, steps = 1, []
        within = (1 << room + 1) - 1
        for g in range(bisect_left(self.sizes, -room, key=lambda s: -s), len(self.sizes)):
            size = self.sizes[g]
            for _ in range(min(self.left[g] - (g == taken), room // size)):
                more = (reach | reach << size) & within
                if more == reach:
                    break
                steps.append((g, reach))
                reach = more
            if reach >> room & 1:
                break
        at, chosen = reach.bit_length() - 1, []
        for g, before in reversed(steps):
            if not before >> at & 1:
                chosen.append(g)
                at -= self.sizes[g]
        return chosen

    def take(self, g: int, n: int) -> list[tuple[int, int, int]]:
        """The next ``n`` actual items of group ``g``: runs of (length, first rank, count)."""
        out = []
        self.left[g] -= n
        while n:
            run = self.items[g][0]
            m = min(n, run[2])
            out.append((run[0], run[1], m))
            run[1], run[2], n = run[1] + m, run[2] - m, n - m
            if not run[2]:
                self.items[g].pop(0)
        return out


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 256, small: float = 1 / 8) -> list[tuple[int, ...]]:
    """Place ``counts[length]`` pieces of each length into sequences of ``capacity``.

    Returns rows ``(length, rank, count, sequence, offset)``: the pieces of that
    length ranked ``rank, rank + 1, ..`` lie at ``offset`` in the sequences
    ``sequence, sequence + 1, ..``.  Lengths above ``small * capacity`` are large.
    """
    plan: list[tuple[int, ...]] = []
    bins: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free room: (first sequence, count)
    open_rooms, sequences = 0, 0
    large = {length: n for length, n in counts.items() if length > small * capacity and n}
    sizes = Groups(large, groups)
    for g in range(len(sizes.sizes)):
        while sizes.left[g]:
            chosen = [g, *sizes.fill(capacity - sizes.sizes[g], g)]
            times = min(sizes.left[x] // chosen.count(x) for x in chosen)
            runs = [(sequences, times, 0)]  # first sequence, count, tokens used
            sequences += times
            for x in chosen:
                items, filled = sizes.take(x, times), []
                for first, n, used in runs:
                    while n:
                        length, rank, m = items[0]
                        m = min(m, n)
                        plan.append((length, rank, m, first, used))
                        filled.append((first, m, used + length))
                        items[0] = (length, rank + m, items[0][2] - m)
                        if not items[0][2]:
                            items.pop(0)
                        first, n = first + m, n - m
                runs = filled
            for first, n, used in runs:
                bins[capacity - used].append((first, n))
                open_rooms |= 1 << capacity - used
    for length in sorted((k for k, n in counts.items() if n and k not in large), reverse=True):
        rank, left = 0, counts[length]
        while left:
            fits = open_rooms >> length
            if fits:
                room = length + (fits & -fits).bit_length() - 1
                first, n = bins[room].pop()
                if not bins[room]:
                    open_rooms ^= 1 << room
            else:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            m = min(n, left)
            plan.append((length, rank, m, first, capacity - room))
            for free, start, size in ((room - length, first, m), (room, first + m, n - m)):
                if size:
                    bins[free].append((start, size))
                    open_rooms |= 1 << free
            rank, left = rank + m, left - m
    return plan


def pack_pieces(pieces: DataFrame, key_cols: list[str], capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens: their place in the packed sequences.

    ``key_cols`` tell pieces apart.  The pieces are written to the shared folder
    once, so they are not computed again for the histogram, for the ranks within
    each length and for the result.  The plan is broadcast: its size depends on
    ``capacity``, not on the number of pieces.
    """
    spark = pieces.sparkSession
    pieces = persist_table(pieces.drop("sequence_id", "offset"), "pieces")
    counts = {int(length): n for length, n in pieces.groupBy(length_col).count().collect()}
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    names = ["_length", "_from", "_count", "_sequence", "offset"]
    plan = spark.createDataFrame(pa.table({name: pa.array(column, pa.int64()) for name, column in
                                           zip(names, [*zip(*plan_sequences(counts, capacity), strict=True)] or [[]] * 5, strict=True)}))
    ranked = number_in_groups(pieces, [length_col], key_cols, "_rank")
    place = ((F.col(length_col) == F.col("_length")) & (F.col("_rank") >= F.col("_from"))
             & (F.col("_rank") < F.col("_from") + F.col("_count")))
    return (ranked.join(F.broadcast(plan), place)
            .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_from"))
            .drop("_rank", "_length", "_from", "_count", "_sequence"))
