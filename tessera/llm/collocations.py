"""Find phrases whose words stand together far more often than their frequencies suggest.

Every task counts phrases in hash containers under a shallow trie of word ids.  When
the trie is full, whole subtrees leave it as sorted runs, and Spark merges the runs
of all tasks.  Phrases are counted by length: one pass over the texts for single
words, one for pairs and so on, each leaving out phrases that hold a shorter one
found too rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import LOWER, mix, slices, span_hashes, word_spans
from tessera.sources.tables import persist_table

#: Phrases never cross these.
PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
SEPARATORS = PIECE_ENDS | np.isin(np.arange(256), [0x20, 0x09])

DIGITS = 20  # leading bits of a phrase's first word that the trie can branch on
PLACES = 22  # bits that number the rows while they are sorted


def phrases_of(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, words)`` of every phrase of ``size`` words, overlapping ones included; ``words`` has one column per word."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros((0, size), np.uint64)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, SEPARATORS)
    words = span_hashes(data, starts, ends)
    row = np.searchsorted(offsets, starts, "right") - 1
    piece = np.searchsorted(np.flatnonzero(PIECE_ENDS[data]), starts) + row
    last = len(words) - size + 1
    at = np.flatnonzero(piece[:max(last, 0)] == piece[size - 1:]) if last > 0 else np.zeros(0, np.int64)
    return row[at], np.stack([words[at + k] for k in range(size)], axis=1)


def merged(rows: np.ndarray) -> np.ndarray:
    """Rows ``(words.., language, count)`` in order of their first word, equal phrases (nearly always) added up."""
    if len(rows) < 2:
        return rows
    code = rows[:, 0].copy()
    for column in range(1, rows.shape[1] - 1):
        code = mix(code + rows[:, column])
    low = np.uint64(64 - DIGITS)
    key = (rows[:, 0] >> low << low) | (code >> np.uint64(DIGITS + PLACES) << np.uint64(PLACES)) | np.arange(len(rows), dtype=np.uint64)
    key.sort()
    rows = rows.take((key & np.uint64((1 << PLACES) - 1)).view(np.int64), axis=0)
    starts = np.ones(len(rows), bool)
    starts[1:] = rows[1:, 0] != rows[:-1, 0]
    for column in range(1, rows.shape[1] - 1):
        starts[1:] |= rows[1:, column] != rows[:-1, column]
    first = np.flatnonzero(starts)
    out = rows[first]
    out[:, -1] = np.add.reduceat(rows[:, -1], first)
    return out


class Container:
    """Counted phrases below one prefix of the trie; new rows wait until they are worth merging."""

    def __init__(self, depth: int, rows: list[np.ndarray]):
        self.depth, self.parts, self.size = depth, rows, sum(map(len, rows))
        self.clean = self.size

    def add(self, rows: np.ndarray) -> None:
        self.parts.append(rows)
        self.size += len(rows)

    def merge(self) -> np.ndarray:
        rows = merged(np.concatenate(self.parts))
        self.parts, self.size, self.clean = [rows], len(rows), len(rows)
        return rows


class PhraseTrie:
    """Phrase counts in containers that burst into sixteen deeper ones when they grow beyond ``burst`` rows.

    With more than ``room`` rows in all, the largest containers are emptied: :meth:`add` returns them as sorted runs.
    """

    def __init__(self, room: int = 1 << 20, burst: int = 1 << 17):
        self.room, self.burst, self.size = room, burst, 0
        self.prefixes, self.containers = [0], [Container(0, [])]

    def add(self, rows: np.ndarray) -> list[np.ndarray]:
        rows = merged(rows)
        cuts = [*np.searchsorted(rows[:, 0] >> np.uint64(64 - DIGITS), np.array(self.prefixes, np.uint64)), len(rows)]
        for i in range(len(self.containers) - 1, -1, -1):
            if cuts[i] < cuts[i + 1]:
                part, container = rows[cuts[i]:cuts[i + 1]].copy(), self.containers[i]
                container.add(part)
                self.size += len(part)
                if container.size > max(self.burst, 2 * container.clean):
                    self.tidy(i)
        return self.spill(self.room)

    def tidy(self, i: int) -> None:
        container = self.containers[i]
        self.size -= container.size
        rows = container.merge()
        self.size += len(rows)
        if len(rows) > self.burst and container.depth < DIGITS:
            step = 1 << DIGITS - container.depth - 4
            prefixes = [self.prefixes[i] + k * step for k in range(16)]
            parts = np.split(rows, np.searchsorted(rows[:, 0] >> np.uint64(64 - DIGITS), np.array(prefixes[1:], np.uint64)))
            self.prefixes[i:i + 1] = prefixes
            self.containers[i:i + 1] = [Container(container.depth + 4, [part.copy()]) for part in parts]

    def spill(self, room: int) -> list[np.ndarray]:
        """Empty the largest containers until at most half of ``room`` is taken, if more than ``room`` is."""
        if self.size <= room:
            return []
        out = []
        for container in sorted(self.containers, key=lambda c: -c.size):
            if self.size <= room // 2:
                break
            self.size -= container.size
            if container.size:
                out.append(container.merge())
            container.__init__(container.depth, [])
        return out


def marks(keys: DataFrame, columns: list[str], bits: int) -> np.ndarray:
    """A bit set in which every key has its bit; other keys may share one."""
    code = F.col(columns[0])
    for k, column in enumerate(columns[1:], 1):
        code = code.bitwiseXOR(F.shiftrightunsigned(F.col(column), 7 * k))
    found = keys.select(code.bitwiseAND(F.lit(bits - 1)).alias("code"))
    rows = found.groupBy(F.shiftright("code", 5).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(code & 31 as int))")).alias("held")).toArrow()
    out = np.zeros(bits // 32, np.uint32)
    out[rows["at"].to_numpy()] = rows["held"].to_numpy()
    return out


def marked(held: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which rows of word ids may be among the keys of :func:`marks`."""
    code = words[:, 0].copy()
    for k in range(1, words.shape[1]):
        code ^= words[:, k] >> np.uint64(7 * k)
    code &= np.uint64(len(held) * 32 - 1)
    return (held[code >> np.uint64(5)] >> (code & np.uint64(31)).astype(np.uint32) & np.uint32(1)).astype(bool)


def count_phrases(docs: DataFrame, size: int, held: np.ndarray | None, text_col: str, lang_col: str) -> DataFrame:
    """``(lang, w0, w1, .., n)``: all phrases of ``size`` words with their counts.

    With ``held``, the bit set of the shorter phrases that are frequent enough,
    phrases that hold any other are left out.
    """
    spark = docs.sparkSession
    names = [f"w{k}" for k in range(size)]
    known = None if held is None else spark.sparkContext.broadcast(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, langs = PhraseTrie(), {}

        def written(runs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            named = pa.array(list(langs), pa.string())
            for run in runs:
                columns = [pa.array(np.ascontiguousarray(run[:, k]).view(np.int64)) for k in [*range(size), size + 1]]
                yield pa.RecordBatch.from_arrays([named.take(pa.array(run[:, size].astype(np.int32))), *columns], ["lang", *names, "n"])

        for batch in batches:
            codes = np.array([langs.setdefault(lang, len(langs)) for lang in batch.column(1).to_pylist()], np.uint64)
            base = 0
            for data, offsets in slices(batch.column(0)):
                row, words = phrases_of(data, offsets, size)
                if known is not None:
                    use = marked(known.value, words[:, :-1]) & marked(known.value, words[:, 1:])
                    row, words = row[use], words[use]
                rows = np.column_stack((words, codes[base + row], np.ones(len(row), np.uint64)))
                base += len(offsets) - 1
                for at in range(0, len(rows), 1 << 20):
                    yield from written(trie.add(rows[at:at + (1 << 20)]))
        yield from written(trie.spill(0))

    lang = F.coalesce(lang_col, F.lit("und"))
    found = docs.select(text_col, lang.alias("lang")).mapInArrow(count, f"lang string, {', '.join(f'{n} bigint' for n in names)}, n bigint")
    return found.groupBy("lang", *names).agg(F.sum("n").alias("n"))


def spellings(docs: DataFrame, ids: DataFrame, text_col: str) -> DataFrame:
    """``(id, word)`` for the word ids in ``ids``, found by another pass over the texts."""
    wanted = docs.sparkSession.sparkContext.broadcast(marks(ids, ["id"], 1 << 24))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets in slices(batch.column(0)):
                if not len(data):
                    continue
                data = LOWER[data]
                starts, ends = word_spans(data, offsets, SEPARATORS)
                words, at = np.unique(span_hashes(data, starts, ends), return_index=True)
                use = marked(wanted.value, words[:, None])
                texts = [data[a:b].tobytes().decode() for a, b in zip(starts[at[use]], ends[at[use]], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(words[use].view(np.int64)), pa.array(texts, pa.string())], ["id", "word"])

    found = docs.select(text_col).mapInArrow(spell, "id bigint, word string")
    return found.join(ids, "id", "left_semi").groupBy("id").agg(F.min("word").alias("word"))


def mine_collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered: int = 50,
                      text_col: str = "text", lang_col: str = "lang", filter_bits: int = 1 << 26) -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Words are runs of anything but white space and ``.,;:!?`` with A-Z
    lower-cased; phrases of 2 to ``longest`` words lie between two of these marks
    or line ends.  ``a`` is how often a phrase occurs, at least ``least`` times.
    Cutting it in two gives parts that occur ``l`` and ``r`` times and the score
    ``floor(10**6 * a * a / (l * r))``; the cut with the lowest score counts, the
    first of several.  Phrases inside a longer one that occurs at least
    ``covered`` percent as often are left out.  ``n`` is the number of words of the
    language.  Ties in the score go to the more frequent phrase, then to the
    smaller one by its bytes.

    A missing language is ``und``; null and empty texts hold no phrases.  Words are
    told apart by 64-bit hashes.  ``filter_bits`` bounds the bit set sent to each
    executor; a larger corpus makes it leave out fewer rare phrases early, with the
    same result.
    """
    kept, totals, held = [], None, None
    for size in range(1, longest + 1):
        names = [f"w{k}" for k in range(size)]
        counts = count_phrases(docs, size, held, text_col, lang_col)
        if size == 1:
            counts = persist_table(counts, "words")
            totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        frequent = persist_table(counts.where(F.col("n") >= least), "phrases")
        kept.append(frequent.select("lang", F.array(*names).alias("words"), "n"))
        if size < longest:
            held = marks(frequent, names, filter_bits)
    counts = kept[0]
    for more in kept[1:]:
        counts = counts.unionByName(more)
    candidates = counts.where(F.size("words") > 1)

    cuts = candidates.select("lang", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = (cuts.withColumn("left", F.expr("slice(words, 1, k)")).withColumn("right", F.expr("slice(words, k + 1, size(words))"))
            .join(counts.select("lang", F.col("words").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("words").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    wide = "cast({} as decimal(19, 0))".format
    score = F.expr(f"cast(1000000 as decimal(7, 0)) * {wide('a')} * {wide('a')} div ({wide('l')} * {wide('r')})")
    scored = (cuts.groupBy("lang", "words").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))
              .select("lang", "words", "cut.*"))

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), s -> transform(sequence(1, size(words) - s + 1), i -> slice(words, i, s))))")
    longer = (candidates.where(F.size("words") > 2).select("lang", F.explode(inner).alias("words"), "n")
              .groupBy("lang", "words").agg(F.max("n").alias("outer")))
    open_ones = scored.join(longer, ["lang", "words"], "left").where(F.coalesce(100 * F.col("outer") < covered * F.col("a"), F.lit(True)))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = persist_table(open_ones.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).drop("place", "outer"), "leading")
    spelled = spellings(docs, leading.select(F.explode("words").alias("id")).distinct(), text_col)
    phrases = (leading.select("lang", "words", F.posexplode("words").alias("at", "id")).join(spelled, "id")
               .groupBy("lang", "words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("parts"))
               .select("lang", "words", F.array_join(F.col("parts.word"), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (leading.join(phrases, ["lang", "words"]).join(F.broadcast(totals), "lang")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
