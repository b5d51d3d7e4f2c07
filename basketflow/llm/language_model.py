"""Score documents with a log-bilinear language model and with smoothed word counts.

Words are counted over all training documents. The model predicts every word
that occurs often enough to learn from, or "another word", from the word before:
the two words' vectors are multiplied and a bias is added. It is trained by
noise-contrastive estimation, so that no step has to normalise, and reads every
pair of neighbouring words of the training documents. A small sample gives the
vectors their first directions. Then each task trains a copy on its own part of
the documents, and the copies are averaged, each word's by how much they learnt
about it. What the model calls "another word" gets its share of that probability
by its smoothed count.

Probabilities are normalised exactly, per context word over all predicted words.

The vectors and the counts of the most frequent words go to every task; all other
counts are few enough per word to be joined to the documents that hold them.

A null text counts as an empty one, which has one token, its end. Repeated rows
are scored separately. Columns other than doc_id and text are ignored. Without
training documents every word is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm import textarrays as ta
from basketflow.llm.quality_neighbours import is_held_out
from basketflow.sources.tables import shared_dir

HELD_OUT_PARTS = 10
SMOOTHING = 0.1
SHIPPED_WORDS = 1 << 17  # most frequent words whose counts go to every task, besides those of all predicted words
MIN_COUNT = 50  # occurrences in training from which on a word is predicted and used as context
DIMENSIONS = 24
BATCH, NOISE, RATE = 1024, 64, 0.05
FIRST_PAIRS = 1_500_000  # trained on before the documents are dealt to tasks; a smaller corpus is repeated up to that
ROUNDS = 2  # of training in tasks, each on another part of the documents
HELD_PAIRS = 1 << 20  # shuffled at a time
BLOCK = 1024  # words whose vectors are averaged together
END = 1  # key of the token that ends a text; words have hashes as keys


def token_keys(chunk: ta.TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens of a chunk, letters A to Z in lower case, and the number of tokens before each document."""
    data = np.where((chunk.data >= 65) & (chunk.data <= 90), chunk.data | 32, chunk.data)
    starts, ends, before = ta.word_spans(chunk)
    bounds = before + np.arange(len(before))
    keys = np.full(len(starts) + len(chunk), END, np.int64)
    keys[np.arange(len(starts)) + ta.owners(before)] = (ta.SpanHasher(data)(starts, ends) >> np.uint64(1)).astype(np.int64)
    return keys, bounds


@dataclass
class Vocabulary:
    """Words with the end of the text first, then by falling count; the first `size` - 1 are predicted, class `size` - 1 is any other."""

    places: ta.IntMap
    counts: np.ndarray
    size: int

    def classes(self, places: np.ndarray) -> np.ndarray:
        return np.where(places < 0, self.size - 1, np.minimum(places, self.size - 1))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, ta.TextChunk, np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in ta.text_chunks(batch.column("text")):
            yield batch, chunk, *token_keys(chunk)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, keys, _ in _chunks(batches):
        words, counts = np.unique(keys, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])


_PART = np.repeat([0, 1], [DIMENSIONS, 1])  # vector and bias have step sizes of their own


@dataclass
class Model:
    """A vector for every class as context (0) and as prediction (1), whose last column is the bias, and the sums that set step sizes."""

    shares: np.ndarray  # of the classes, by which noise is drawn
    values: np.ndarray  # 2 x classes x (DIMENSIONS + 1)
    squares: np.ndarray  # 2 x classes x 2

    @classmethod
    def blank(cls, counts: np.ndarray, seed: int = 7) -> Model:
        shares = (counts + 0.5) / (counts.sum() + 0.5 * len(counts))
        values = np.random.default_rng(seed).normal(0, 0.05, (2, len(counts), DIMENSIONS + 1)).astype(np.float32)
        values[0, :, -1], values[1, :, -1] = 1, np.log(shares)
        return cls(shares, values, np.full((2, len(counts), 2), 1e-2, np.float32))

    def learn(self, before: np.ndarray, after: np.ndarray, rng: np.random.Generator) -> None:
        """Tell observed pairs apart from pairs whose second word is drawn by frequency alone.

        A batch shares its noise words, so that its scores and slopes are matrix products.
        """
        reached, log_noise = np.cumsum(self.shares), np.log(NOISE * self.shares).astype(np.float32)
        order = rng.permutation(len(before))
        for pick in np.array_split(order, -(-len(order) // BATCH)):
            first, true = before[pick], after[pick]
            drawn = np.minimum(np.searchsorted(reached, rng.random(NOISE)), len(reached) - 1)
            rows, seen, noise = self.values[0, first], self.values[1, true], self.values[1, drawn]
            error = _sigmoid((rows * seen).sum(1) - log_noise[true])[:, None] - 1
            wrong = _sigmoid(rows @ noise.T - log_noise[drawn])
            slopes = error * seen + wrong @ noise
            slopes[:, -1] = 0
            self._descend(0, first, slopes)
            self._descend(1, np.concatenate([true, drawn]), np.concatenate([error * rows, wrong.T @ rows]))

    def _descend(self, side: int, places: np.ndarray, slopes: np.ndarray) -> None:
        order = np.argsort(places, kind="stable")
        first = np.flatnonzero(np.diff(places[order], prepend=-1))
        rows, slopes = places[order][first], np.add.reduceat(slopes[order], first)
        squares = self.squares[side, rows] + np.stack([(slopes[:, :-1] ** 2).mean(1), slopes[:, -1] ** 2], 1)
        self.squares[side, rows] = squares
        self.values[side, rows] -= RATE * slopes / np.sqrt(squares)[:, _PART]

    def log_totals(self, first: int, last: int) -> np.ndarray:
        """Logarithm of the summed exponential scores of all classes after each of the contexts first to last - 1."""
        out = np.full(last - first, -np.inf)
        for at in range(0, last - first, 128):  # blocks of scores that fit into a core's cache
            rows, total = self.values[0, first + at : min(first + at + 128, last)], out[at : at + 128]
            for word in range(0, len(self.shares), 2048):
                scores = rows @ self.values[1, word : word + 2048].T
                most = scores.max(1)
                scores -= most[:, None]
                np.logaddexp(total, most + np.log(np.exp(scores, out=scores).sum(1)), out=total)
        return out


def _training_pairs(vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Classes of neighbouring tokens, many at a time; a text begins after the end of another."""
    held, n = [], 0
    for _, _, keys, _ in _chunks(batches):
        held.append(vocabulary.classes(vocabulary.places(keys)))
        n += len(keys)
        if n >= HELD_PAIRS:
            yield np.concatenate([[0], *held])[:-1], np.concatenate(held)
            held, n = [], 0
    if n:
        yield np.concatenate([[0], *held])[:-1], np.concatenate(held)


def _train_part(words, start, seed: int, repeats: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train a copy of the model; per block of words, what was learnt and the vectors weighted by it."""
    part, old = TaskContext.get().partitionId(), start.value
    model, rng = Model(old.shares, old.values.copy(), old.squares.copy()), np.random.default_rng([seed, part])
    for before, after in _training_pairs(words.value, batches):
        model.learn(np.tile(before, repeats), np.tile(after, repeats), rng)
    learnt = (model.squares - old.squares).reshape(-1, 2)
    values = model.values.reshape(-1, DIMENSIONS + 1)
    for block in range(-(-len(values) // BLOCK)):
        rows = slice(block * BLOCK, (block + 1) * BLOCK)
        if learnt[rows].any():
            packed = np.concatenate([learnt[rows], learnt[rows, :1] * values[rows]], 1).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([part]), pa.array([packed.tobytes()], pa.binary())], ["block", "part", "sums"])


def _add_parts(parts: pa.Table) -> pa.Table:
    """The sum over all tasks for one block, always in the same order."""
    parts = parts.sort_by("part")
    total = sum(np.frombuffer(x.as_py(), np.float32).astype(np.float64) for x in parts.column("sums"))
    return pa.table({"block": parts.column("block")[:1], "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def train_model(training: DataFrame, vocabulary: Vocabulary, counts: np.ndarray) -> Model:
    """Train on all pairs of neighbouring words of the documents; counts: of the classes."""
    context, tokens = training.sparkSession.sparkContext, int(counts.sum())
    model, words = Model.blank(counts), context.broadcast(vocabulary)
    if not tokens:
        return model
    turn = F.pmod(F.xxhash64("doc_id", "text", F.lit("training")), F.lit(1 << 20))
    share = min(1.0, FIRST_PAIRS / tokens)
    rounds = [training.where(turn < int(share * (1 << 20))).repartition(1)]
    if share < 1:
        rounds += [training.where(turn % ROUNDS == k).coalesce(context.defaultParallelism) for k in range(ROUNDS)]
    for number, docs in enumerate(rounds):
        start, repeats = context.broadcast(model), 1 if number else -(-FIRST_PAIRS // min(tokens, FIRST_PAIRS))
        parts = docs.mapInArrow(partial(_train_part, words, start, number, repeats), "block long, part long, sums binary")
        found = parts.groupBy("block").applyInArrow(_add_parts, "block long, sums binary").toArrow()
        values, squares = model.values.reshape(-1, DIMENSIONS + 1).copy(), model.squares.reshape(-1, 2).copy()
        for block, sums in zip(found.column("block").to_pylist(), found.column("sums"), strict=True):
            sums = np.frombuffer(sums.as_py(), np.float32).reshape(-1, DIMENSIONS + 3)
            rows = block * BLOCK + np.flatnonzero(sums[:, 0] > 0)
            sums = sums[sums[:, 0] > 0]
            values[rows] = sums[:, 2:] / sums[:, :1]
            squares[rows] += sums[:, :2]
        model = Model(model.shares, values.reshape(model.values.shape), squares.reshape(model.squares.shape))
        start.unpersist()
    return model


def _total_batches(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in batch.column(0).to_pylist():
            totals = shared.value.log_totals(first, min(first + BLOCK, len(shared.value.shares)))
            yield pa.RecordBatch.from_arrays([pa.array(first + np.arange(len(totals))), pa.array(totals)], ["context", "total"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _score_batches(words, shared, log_totals, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: tokens, sums over its frequent words, and the keys of its other words."""
    vocabulary, model, totals, row = words.value, shared.value, log_totals.value, TaskContext.get().partitionId() << 40
    for batch, chunk, keys, bounds in _chunks(batches):
        found = vocabulary.places(keys)
        kind, rare, seen = vocabulary.classes(found), found < 0, vocabulary.counts[found]
        log_counts = np.where(rare, 0, np.log10(seen + SMOOTHING))
        other, before = kind == vocabulary.size - 1, np.concatenate([[0], kind[:-1]])
        scores = (np.einsum("ij,ij->i", model.values[0, before], model.values[1, kind]) - totals[before]) / np.log(10)

        def total(values: np.ndarray, bounds: np.ndarray = bounds) -> pa.Array:
            return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[bounds]))

        arrays = {
            "row": pa.array(row + np.arange(len(chunk))), "doc_id": batch.column("doc_id").slice(chunk.first, len(chunk)),
            "n_tokens": pa.array(np.diff(bounds)), "n_known": total(~rare & (seen > 0)), "n_other": total(other), "log_counts": total(log_counts),
            "log_other": total(log_counts * other), "log_model": total(scores),
            "rare": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)])[bounds], pa.int32()), pa.array(keys[rare])),
        }
        row += len(chunk)
        yield pa.RecordBatch.from_arrays(list(arrays.values()), list(arrays))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """All words to predict, and of the others the most frequent up to SHIPPED_WORDS.

    A histogram of the counts tells from which count on there are few enough.
    """
    level = F.floor(16 * F.log2("n"))
    levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    fitting = [x["level"] for x, total in zip(levels, np.cumsum([x["count"] for x in levels]), strict=True) if total <= SHIPPED_WORDS]
    found = counts.where(((level >= min(fitting, default=1 << 20)) | (F.col("n") >= MIN_COUNT)) & (F.col("word") != END)).toArrow()
    keys, seen = (found.column(c).to_numpy() for c in ("word", "n"))
    order = np.lexsort((keys, -seen))
    ends = counts.where(F.col("word") == END).agg(F.sum("n")).first()[0] or 0
    places = ta.IntMap(np.concatenate([[END], keys[order]]), np.arange(len(keys) + 1))
    return Vocabulary(places, np.concatenate([[ends], seen[order]]), int((seen >= MIN_COUNT).sum()) + 2)


def score_documents(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known (seen in training), train_tokens, base_score (word counts) and score (model).

    Both scores are log10 probabilities of the whole text with its end. A tenth
    of the documents is held out of training.
    """
    shared_dir(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    docs = docs.select("doc_id", "text")
    training = docs.where(~F.coalesce(is_held_out(parts=HELD_OUT_PARTS), F.lit(False)))
    counts = training.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    tokens, words = (x or 0 for x in counts.agg(F.sum("n"), F.count("n")).first())

    vocabulary = _vocabulary(counts)
    predicted = vocabulary.counts[: vocabulary.size - 1]
    model = train_model(training, vocabulary, np.append(predicted, tokens - predicted.sum()))
    shared = context.broadcast(model)
    blocks = docs.sparkSession.range(0, vocabulary.size, BLOCK)
    totals = blocks.mapInArrow(partial(_total_batches, shared), "context long, total double").toArrow()
    log_totals = np.zeros(vocabulary.size)
    log_totals[totals.column("context").to_numpy()] = totals.column("total").to_numpy()

    # Words that are not predicted share the probability of the last class by smoothed count.
    other_total = tokens - int(predicted.sum()) + SMOOTHING * (words - int((predicted > 0).sum()) + 1)
    schema = "row long, doc_id long, n_tokens long, n_known long, n_other long, log_counts double, log_other double, log_model double, rare array<long>"
    parts = docs.mapInArrow(partial(_score_batches, context.broadcast(vocabulary), shared, context.broadcast(log_totals)), schema).checkpoint()
    rare = (
        parts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
        .groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more_log"))
    )
    more = F.coalesce("more_log", F.lit(0.0))
    base = F.col("log_counts") + more - F.col("n_tokens") * float(np.log10(tokens + SMOOTHING * (words + 1)))
    model = F.col("log_model") + F.col("log_other") + more - F.col("n_other") * float(np.log10(other_total))
    return parts.join(rare, "row", "left").select(
        "doc_id", is_held_out(parts=HELD_OUT_PARTS).alias("held_out"), "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), model.alias("score"))
