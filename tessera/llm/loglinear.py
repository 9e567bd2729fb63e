"""Score texts with a log-bilinear language model over corpus-wide counts.

Every word that occurs often enough to learn from has vectors of its own, so the
vocabulary grows with the corpus.  The model predicts the class of a word from the
two words before it, and then the word within its class, which keeps normalised
scores cheap.  Rarer words share the probability of one entry by their frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.words import SPACES, slices, word_hashes
from tessera.sources.tables import persist_table

#: Stands for the end of a text, which counts as a word.
END = np.uint64(0x5E17D0F7E475EED1)


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of whole texts with :data:`END` after each, and the bounds of the rows."""
    for data, offsets in slices(texts):
        words, bounds = word_hashes(data, offsets, SPACES)
        yield np.insert(words, bounds[1:], END).view(np.int64), bounds + np.arange(len(bounds))


def count_values(docs: DataFrame, text_col: str, values) -> DataFrame:
    """``(value, n)``: how often each of ``values(words, bounds)`` occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [values(*part) for part in tokens(batch.column(0))]
            value, n = np.unique(np.concatenate(parts), return_counts=True) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(value, pa.int64()), pa.array(n, pa.int64())], ["value", "n"])

    return docs.select(text_col).mapInArrow(count, "value bigint, n bigint").groupBy("value").agg(F.sum("n").alias("n"))


def find(table: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The place of each word in a sorted table, or -1."""
    if not len(table):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(table, words), len(table) - 1)
    return np.where(table[at] == words, at, -1)


@dataclass
class Vocabulary:
    """Numbers for the words with vectors of their own, from 1 by falling frequency; 0 is any other word.

    Words are cut into classes of neighbouring numbers with about equal sums of
    the square roots of their counts, so that frequent words stand in small ones.
    """

    table: np.ndarray  # word hashes in order, also of words without vectors
    number: np.ndarray
    end: int
    classes: np.ndarray  # of each number
    first: np.ndarray  # number of each class, and the number after the last
    in_class: np.ndarray  # share of each word in the occurrences of its class
    shares: np.ndarray  # of each class in all occurrences

    def numbers(self, at: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word, given by its place in the table, the numbers of the two before it and its own; texts begin after ends."""
        now = np.where(at >= 0, self.number[at], 0) if len(self.table) else np.zeros(len(at), np.int64)
        first, second = np.roll(now, 2), np.roll(now, 1)
        starts = bounds[:-1]
        first[starts], second[starts] = self.end, self.end
        first[(starts + 1)[starts + 1 < bounds[1:]]] = self.end
        return first, second, now


def number_words(words: np.ndarray, counts: np.ndarray, least: int, others: int) -> Vocabulary:
    """Number the ``words`` with ``least`` occurrences, given by falling ``counts``; ``others`` is how often all other words occur."""
    order = np.argsort(words)
    counts = counts[counts >= least]
    number = np.where(order < len(counts), order + 1, 0)
    end = number[words[order] == END.view(np.int64)]
    n_classes = int(np.ceil(np.sqrt(len(counts)) / 2))
    heights = np.cumsum(np.sqrt(counts))
    cut = np.minimum((heights - np.sqrt(counts)) / heights[-1:] * n_classes, n_classes - 1).astype(int) if len(counts) else []
    classes = np.unique(np.concatenate([[-1], cut]), return_inverse=True)[1]
    n = np.concatenate([[max(others, 0.5)], counts]).astype(float)
    sums = np.bincount(classes, n)
    return Vocabulary(words[order], number, int(end[0]) if len(end) else 0, classes, np.searchsorted(classes, np.arange(len(sums) + 1)),
                      (n / sums[classes]).astype(np.float32), (sums / n.sum()).astype(np.float32))


class LogBilinear:
    """Vectors of words two places before, one place before and at the predicted place, and of classes, in one table.

    The two context vectors are added.  Their product with the vector of a class
    says how much likelier the class is here than by frequency, and that with the
    vector of a word how much likelier the word is within its class.  The first
    element of a context is always 1, which gives classes and words a bias.
    """

    def __init__(self, vocabulary: Vocabulary, dims: int = 16, seed: int = 3):
        self.vocabulary, self.size = vocabulary, len(vocabulary.classes)
        self.vectors = np.random.default_rng(seed).normal(0, 0.1, (3 * self.size + len(vocabulary.shares), dims)).astype(np.float32)
        self.vectors[2 * self.size:, 0] = 0

    def context(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        out = self.vectors.take(before, axis=0) + self.vectors.take(self.size + last, axis=0)
        out[:, 0] = 1
        return out

    def log_chances(self, before: np.ndarray, last: np.ndarray, now: np.ndarray) -> np.ndarray:
        """Log10 probability of each word: that of its class times that of the word within the class."""
        v, out = self.vocabulary, np.zeros(len(now))
        kind = v.classes[now]
        order = np.argsort(kind, kind="stable")
        edges = np.searchsorted(kind[order], np.arange(len(v.shares) + 1))
        context = self.context(before[order], last[order])

        def add(rows: slice, vectors: np.ndarray, shares: np.ndarray, chosen: np.ndarray) -> None:
            step = max(1, (1 << 18) // len(shares))
            for at in range(rows.start, rows.stop, step):
                part = slice(at, min(at + step, rows.stop))
                scores = context[part] @ vectors.T
                if scores.max() > 80 or scores.min() < -80:  # beyond what exp can take
                    scores -= scores.max(axis=1, keepdims=True)
                pick = chosen[part.start - rows.start:part.stop - rows.start]
                own = scores[np.arange(len(pick)), pick] + np.log(shares[pick])
                out[order[part]] += own - np.log(np.exp(scores, out=scores) @ shares)

        add(slice(0, len(now)), self.vectors[3 * self.size:], v.shares, kind[order])
        for k in np.flatnonzero((np.diff(edges) > 0) & (np.diff(v.first) > 1)):
            words, rows = slice(v.first[k], v.first[k + 1]), slice(edges[k], edges[k + 1])
            add(rows, self.vectors[2 * self.size:3 * self.size][words], v.in_class[words], now[order[rows]] - words.start)
        return out / np.log(10)

    def learn(self, before: np.ndarray, last: np.ndarray, now: np.ndarray, squares: np.ndarray, rate: float = 0.3) -> np.ndarray:
        """One step of noise-contrastive estimation on places in random order; returns the rows changed, each as often as it was used.

        Observed classes are told from those of other places, and observed words from
        those at other places with the same class: draws by frequency.
        """
        kind = self.vocabulary.classes[now]
        order = np.argsort(kind, kind="stable")
        before, last, now, kind = before[order], last[order], now[order], kind[order]
        context, mixed = self.context(before, last), np.argsort(order)
        back, words = contrast(context, self.vectors.take(2 * self.size + now, axis=0), kind)
        more, classes = contrast(context.take(mixed, axis=0), self.vectors.take(3 * self.size + kind[mixed], axis=0), np.zeros(len(now), np.int64))
        back += more.take(order, axis=0)
        back[:, 0] = 0
        rows = np.concatenate([before, self.size + last, 2 * self.size + now, 3 * self.size + kind[mixed]])
        order = np.argsort(rows)
        rows = rows[order]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        slope = np.add.reduceat(np.concatenate([back, back, words, classes]).take(order, axis=0), first, axis=0)
        changed = rows[first]
        squares[changed] += slope * slope
        self.vectors[changed] -= rate * slope / np.sqrt(squares[changed])
        return rows


def contrast(context: np.ndarray, target: np.ndarray, group: np.ndarray, tile: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Slopes for contexts and targets when each target is told from the others of its group among ``tile`` neighbours."""
    n, dims = context.shape
    fill = -n % tile
    context, target = (np.concatenate([x, np.zeros((fill, dims), x.dtype)]).reshape(-1, tile, dims) for x in (context, target))
    group = np.concatenate([group, -1 - np.arange(fill)]).reshape(-1, tile)
    same = group[:, :, None] == group[:, None, :]
    noise = (same.sum(axis=2, dtype=np.float32) - 1)[:, :, None]
    error = same / (1 + noise * np.exp(-np.clip(context @ target.transpose(0, 2, 1), -30, 30)))
    error[:, np.arange(tile), np.arange(tile)] -= 1
    return (error @ target).reshape(-1, dims)[:n], (error.transpose(0, 2, 1) @ context).reshape(-1, dims)[:n]


def fit_log_bilinear(training: DataFrame, text_col: str, model: LogBilinear, batch: int, start_texts: int = 4000,
                     enough: float = 50.0) -> None:
    """Train ``model`` on all texts, in steps of ``batch`` words.

    Every task goes through its own texts from the same start, and the changes of
    each vector are joined: added up while the tasks have seen it seldom, averaged
    once each has seen it more often than ``enough``.  A first round over a few
    texts gives all tasks a common direction.
    """
    dims = model.vectors.shape[1]
    names = [f"c{i}" for i in range(dims)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random, squares = np.random.default_rng(5), np.ones_like(model.vectors)
        old, used = model.vectors, np.zeros(len(model.vectors), np.int64)
        model.vectors = old.copy()
        for texts in batches:
            for part in tokens(texts.column(0)):
                numbers = model.vocabulary.numbers(find(model.vocabulary.table, part[0]), part[1])
                mixed = random.permutation(len(numbers[0]))
                for some in np.array_split(mixed, -(-len(mixed) // batch)):
                    used += np.bincount(model.learn(*(x[some] for x in numbers), squares), minlength=len(used))
        rows = np.flatnonzero(used)
        change = model.vectors[rows] - old[rows]
        model.vectors = old
        for at in range(0, len(rows), 1 << 16):
            part = slice(at, at + (1 << 16))
            yield pa.RecordBatch.from_arrays([pa.array(rows[part]), pa.array(used[rows[part]]), *(pa.array(x) for x in change[part].T.copy())],
                                             ["at", "n", *names])

    n, tasks = F.sum("n"), F.count(F.lit(1))
    scale = (n / tasks + enough) * tasks / (n + enough) / n
    for texts in (training.limit(start_texts), training):
        changes = texts.select(text_col).mapInArrow(learn, f"at bigint, n bigint, {', '.join(f'{c} float' for c in names)}")
        joined = changes.groupBy("at").agg(*((F.sum(F.col(c) * F.col("n")) * scale).cast("float").alias(c) for c in names)).toArrow()
        vectors = model.vectors.copy()
        for i, c in enumerate(names):
            vectors[joined["at"].to_numpy(), i] += joined[c].to_numpy()
        model.vectors = vectors


def counts_reached(counts: DataFrame, limits: list[int]) -> list[float]:
    """For each limit, the smallest count that at most so many words reach."""
    reached, held = [float("inf")] * len(limits), 0
    for n, words in counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).toLocalIterator():
        held += words
        if held > max(limits):
            break
        reached = [n if held <= limit else old for limit, old in zip(limits, reached, strict=True)]
    return reached


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", own_vectors: int = 100,
                vocabulary_growth: float = 2.0, table_words: int = 1 << 17, smoothing: float = 0.1) -> DataFrame:
    """One row per row of ``docs``: ``(<id_col>, n_tokens, n_known, train_tokens, base_score, score)``.

    Words are separated by white space with A-Z lower-cased, and each text ends
    with an end token.  ``base_score`` is the log10 probability of the text by
    smoothed word frequencies alone; ``score`` is that of the log-bilinear model.
    Both cover the whole text.  A null text has only the end token, and with no
    training texts every word is unknown.

    Words that occur ``own_vectors`` times in the training texts have their own
    vectors, about 200 bytes each, as long as they are among the most frequent
    ``vocabulary_growth * sqrt(training words)``: the model grows with the corpus
    and still fits in every task.  The counts of these and of the ``table_words``
    most frequent words go to every task too; all other words of the texts are
    joined with the corpus-wide counts.
    """
    counts = persist_table(count_values(training, text_col, lambda words, _: words), "word-counts")
    n_train, n_words = (x or 0 for x in counts.agg(F.sum("n"), F.count(F.lit(1))).first())
    least, listed = counts_reached(counts, [int(vocabulary_growth * n_train ** 0.5), table_words])
    least = max(own_vectors, least)
    top = counts.where(F.col("n") >= min(least, listed)).toArrow().sort_by([("n", "descending"), ("value", "ascending")])
    named = top["n"].to_numpy()[top["n"].to_numpy() >= least]
    others = n_train - int(named.sum())
    vocabulary = number_words(top["value"].to_numpy(), top["n"].to_numpy(), least, others)
    model = LogBilinear(vocabulary)
    if len(named):
        tasks = max(1, n_train // (20 * len(model.vectors)))  # each sends its changed vectors: at most one for 20 words in all
        fit_log_bilinear(training.coalesce(tasks), text_col, model, min(max(n_train >> 9, 512), 1 << 15))
    rest = np.log10(others + smoothing * (n_words - len(named) + 1))
    table, logs = vocabulary.table, np.log10(top.sort_by("value")["n"].to_numpy() + smoothing)

    @arrow_udf("struct<n_tokens bigint, known bigint, logs double, class_logs double, model double, words array<bigint>>")
    def measure(texts: pa.Array) -> pa.Array:
        columns = [[] for _ in range(6)]
        for words, bounds in tokens(texts):
            at = find(table, words)
            numbers = vocabulary.numbers(at, bounds)
            other, far = numbers[2] == 0, at < 0
            log = np.where(far, 0, logs[at]) if len(table) else np.zeros(len(words))
            add = [np.ones(len(words)), ~far, log, np.where(other, log, 0), model.log_chances(*numbers) - np.where(other, rest, 0)]
            for column, values in zip(columns, add, strict=False):
                column.append(np.add.reduceat(values.astype(float), bounds[:-1]))
            columns[5].append((words[far], np.diff(np.searchsorted(np.flatnonzero(far), bounds))))
        sums = [np.concatenate(c) if c else np.zeros(0) for c in columns[:5]]
        lengths = np.concatenate([[0], *[n for _, n in columns[5]]])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *[w for w, _ in columns[5]]])))
        return pa.StructArray.from_arrays([pa.array(sums[0].astype(int)), pa.array(sums[1].astype(int)), *map(pa.array, sums[2:]), lists],
                                          ["n_tokens", "known", "logs", "class_logs", "model", "words"])

    measured = persist_table(docs.select(F.col(id_col).alias("id"), measure(text_col).alias("m"))
                             .select(F.monotonically_increasing_id().alias("row"), "id", "m.*"), "measured")
    rare = (measured.select("row", F.explode("words").alias("value")).groupBy("row", "value").agg(F.count(F.lit(1)).alias("times"))
            .join(counts, "value", "left")
            .groupBy("row").agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(smoothing))).alias("rare_logs"),
                                F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("rare_known")))
    rare_logs, scale = F.coalesce("rare_logs", F.lit(0.0)), float(np.log10(n_train + smoothing * (n_words + 1)))
    return measured.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), (F.col("logs") + rare_logs - F.col("n_tokens") * F.lit(scale)).alias("base_score"),
        (F.col("model") + F.col("class_logs") + rare_logs).alias("score"))
