"""Quality scores by a vote of the most similar labelled documents.

A document is a vector of weighted term counts: its character trigrams and the
shapes of its words (case, symbols, length, repetition), hashed to a fixed
number of terms. Latent-semantic analysis of the labelled documents, a
truncated singular value decomposition, shortens the vectors. The labelled
vectors are few and go to every task, which takes the exact cosine of each of
its documents with all of them, in blocks, and lets the nearest vote with
their similarity as weight.

A document without words scores 0. Documents are scored row by row, so
repeated rows get equal scores. Labels of unknown documents, null labels and
documents outside the training set play no part in training; without any
labelled document every score is 0.5. Columns other than doc_id and text are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm import textarrays as ta

MAX_LABELLED = 4096  # labelled documents that are fitted and voted with, drawn by hash
RANK = 64  # latent dimensions
NEIGHBOURS = 25  # at most; with few labelled documents about the square root of their number
KEEP_FROM = 0.3  # smallest accepted score

TRIGRAM_TERMS, SHAPE_TERMS = 2048, 512
TERMS = TRIGRAM_TERMS + SHAPE_TERMS
BLOCK = 256  # documents in one matrix product


def term_counts(chunk: ta.TextChunk) -> Iterator[np.ndarray]:
    """Rows of term counts for the documents of a chunk, block by block."""
    data = chunk.data.astype(np.uint32)
    trigram = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA77 + data[2:] * 0xC2B2AE3D) >> np.uint32(32 - TRIGRAM_TERMS.bit_length() + 1) if len(data) > 2 else data[:0]
    starts, ends, before = ta.word_spans(chunk)
    hashed = ta.SpanHasher(chunk.data)(starts, ends)
    upper = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
    marks = np.concatenate([[0], np.cumsum((data < 128) & ~(((data | 32) >= 97) & ((data | 32) <= 122)) & ~ta.space_table()[chunk.data])])
    capitals, symbols, size = upper[ends] - upper[starts], marks[ends] - marks[starts], ends - starts
    again = np.zeros(len(starts), np.int64)
    again[1:] = hashed[1:] == hashed[:-1]
    shape = (((np.minimum(capitals, 3) * 5 + np.minimum(symbols, 4)) * 6 + np.minimum(size // 3, 5)) * 2 + again) * 2 + (symbols == size)
    for first in range(0, len(chunk), BLOCK):
        bounds = chunk.bounds[first : first + BLOCK + 1]
        rows, words = len(bounds) - 1, before[first : first + BLOCK + 1]
        inside = trigram[bounds[0] : max(bounds[0], bounds[-1] - 2)]
        flat = np.repeat(np.arange(rows) * TRIGRAM_TERMS, np.diff(bounds))[: len(inside)] + inside
        out = np.empty((rows, TERMS), np.float32)
        out[:, :TRIGRAM_TERMS] = np.bincount(flat, minlength=rows * TRIGRAM_TERMS).reshape(rows, -1)
        flat = np.repeat(np.arange(rows) * SHAPE_TERMS, np.diff(words)) + shape[words[0] : words[-1]] % SHAPE_TERMS
        out[:, TRIGRAM_TERMS:] = np.bincount(flat, minlength=rows * SHAPE_TERMS).reshape(rows, -1)
        out[np.diff(words) == 0] = 0
        yield out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourModel:
    """Labelled documents as unit vectors in latent space, and the way there."""

    weights: np.ndarray  # of each term
    axes: np.ndarray  # terms x latent dimensions
    vectors: np.ndarray
    good: np.ndarray  # 1 or 0 for each vector

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(weighted(counts, self.weights) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, weighted by similarity."""
        if not len(self.vectors):
            return np.where(counts.any(1), 0.5, 0.0)
        near = self.latent(counts) @ self.vectors.T
        k = min(NEIGHBOURS, int(near.shape[1] ** 0.5) + 1, near.shape[1])
        pick = np.argpartition(-near, k - 1, axis=1)[:, :k]
        share = min(max(float(self.good.mean()), 0.01), 0.99)
        votes = np.maximum(np.take_along_axis(near, pick, 1), 1e-6).astype(np.float64) ** 4
        votes /= np.where(self.good[pick] > 0, share, 1 - share)  # the rarer label must not drown
        return np.where(counts.any(1), (votes * self.good[pick]).sum(1) / votes.sum(1), 0.0)


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Damped and weighted counts; trigrams and shapes each give a vector of length 1."""
    rows = np.log1p(counts) * weights
    rows[:, :TRIGRAM_TERMS] = _unit(rows[:, :TRIGRAM_TERMS])
    rows[:, TRIGRAM_TERMS:] = _unit(rows[:, TRIGRAM_TERMS:])
    return rows


def fit(counts: np.ndarray, good: np.ndarray, seed: int = 11) -> NeighbourModel:
    """Latent-semantic analysis of labelled term counts, by a randomised decomposition."""
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    rows = weighted(counts, weights)
    rank = min(RANK, *rows.shape) if len(rows) else 0
    basis = np.random.default_rng(seed).standard_normal((TERMS, rank + 8 if rank else 0)).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0] if rank else basis
    _, _, turn = np.linalg.svd(rows @ basis, full_matrices=False) if rank else (0, 0, np.zeros((0, 0), np.float32))
    axes = basis @ turn[:rank].T if rank else np.zeros((TERMS, 0), np.float32)
    model = NeighbourModel(weights, axes, np.zeros((0, rank), np.float32), good.astype(np.float32))
    model.vectors = model.latent(counts) if rank else model.vectors
    return model


def is_held_out(doc_id: str = "doc_id", parts: int = 5) -> Column:
    """True for the part of the documents whose labels are kept for evaluation."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 0


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> NeighbourModel:
    """Fit on labelled documents (labels: doc_id, quality), at most max_labelled of them, drawn by hash."""
    chosen = (
        labels.where(F.col("quality").isNotNull() & ~is_held_out()).groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    pairs = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # a few thousand ids at most
    rows = pairs.select("doc_id", "text", "good").mapInArrow(_count_batches, "doc_id long, good int, counts binary").toArrow().sort_by([("doc_id", "ascending"), ("counts", "ascending")])
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.float32).reshape(-1, TERMS)
    return fit(counts, rows.column("good").to_numpy())


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ta.text_chunks(batch.column(1)):
            counts = [row.tobytes() for block in term_counts(chunk) for row in block]
            arrays = [batch.column(i).slice(chunk.first, len(chunk)) for i in (0, 2)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(counts, pa.binary())], ["doc_id", "good", "counts"])


def quality_scores(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: label 1 is likelier) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most MAX_LABELLED vectors
    return docs.select("doc_id", "text").mapInArrow(partial(_score_batches, shared), "doc_id long, score double")


def _score_batches(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ta.text_chunks(batch.column(1)):
            scores = np.concatenate([model.value.score(block) for block in term_counts(chunk)])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)), pa.array(scores)], ["doc_id", "score"])


def classify(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from keep_from on) of every document."""
    scores = quality_scores(docs, train(docs, labels))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= keep_from).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents, with all their columns, that score at least keep_from."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))
    return docs.mapInArrow(partial(_keep_batches, model, keep_from), docs.schema)


def _keep_batches(model, keep_from: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ta.text_chunks(batch.column("text")):
            scores = np.concatenate([model.value.score(block) for block in term_counts(chunk)])
            yield batch.slice(chunk.first, len(chunk)).filter(pa.array(scores >= keep_from))
