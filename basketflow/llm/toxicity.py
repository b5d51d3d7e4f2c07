"""Toxicity scores, learned from confirmed toxic documents and unlabelled text.

Reviewers confirm some toxic documents and overlook others, so a document
without a confirmation isn't taken for a clean one. Training compares the
confirmed documents with text drawn from the whole corpus. As the share of
toxic documents in the corpus is known, their part in the drawn text can be
subtracted, which leaves the risk on clean text alone (positive-unlabelled
learning). Where that estimate falls below zero, which no risk can, the model
has learned the drawn texts by heart, and the step is taken back.

A document is the set of its words and word beginnings, lower-cased, and of
their repetitions. Each has a danger of zero or more, and the dangers of a document add up, so neutral text
around a toxic passage, however long, doesn't hide it.

An empty text has the score of a text without any danger. Documents are scored
row by row, so repeated rows get equal scores. Null labels, labels of unknown
documents and documents outside the training set play no part in training;
without a confirmed document all texts get the same low score. Columns other
than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm import textarrays as ta
from basketflow.llm.lexical_search import lower_terms
from basketflow.llm.quality_neighbours import is_held_out
from basketflow.sources.tables import shared_dir

MAX_CONFIRMED, MAX_UNLABELLED = 4096, 8192  # documents that a model is fitted on, drawn by hash
BEGINNINGS = (4, 5, 6)  # bytes of a word that count as a feature of their own, for inflected and compound words
OCCURRENCES = 3  # of a feature in one document that are told apart
TOXIC_FROM = 0.5  # smallest score that is reported as toxic
LEAST_DOCUMENTS = 2  # confirmed documents that a feature must occur in
LEAST_LIFT = 2.0  # how many times more frequent than in the corpus it must be there
STEPS, RATE, SPARSITY = 400, 0.1, 1e-4
_KEY_BITS = np.uint64(44)  # of a feature's hash, beside the number of its document


def features(chunk: ta.TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all features of a chunk, each once for its document, and these documents in order.

    A first, second and further occurrence in a document are features of their own.
    """
    data, starts, ends = lower_terms(chunk)
    hashed, document = ta.SpanHasher(data), np.searchsorted(chunk.bounds, starts, "right").astype(np.uint64) - np.uint64(1)
    parts = [(document << _KEY_BITS) | (ta.mix(hashed(starts, ends), 1) >> np.uint64(64) - _KEY_BITS)]
    for size in BEGINNINGS:
        longer = ends - starts >= size
        parts.append((document[longer] << _KEY_BITS) | (hashed(starts[longer], starts[longer] + size) >> np.uint64(64) - _KEY_BITS))
    cells = np.sort(np.concatenate(parts))
    first = np.flatnonzero(np.diff(cells, prepend=~cells[:1]))
    occurrence = np.arange(len(cells)) - np.repeat(first, np.diff(first, append=len(cells)))
    cells, occurrence = cells[occurrence < OCCURRENCES], occurrence[occurrence < OCCURRENCES]
    keys = ta.mix((cells & ((np.uint64(1) << _KEY_BITS) - np.uint64(1))) * np.uint64(OCCURRENCES) + occurrence.astype(np.uint64))
    return (keys >> np.uint64(1)).astype(np.int64), (cells >> _KEY_BITS).astype(np.int64)


@dataclass
class ToxicityModel:
    """Dangers of the telling features, and that of a text without any."""

    places: ta.IntMap
    dangers: np.ndarray
    base: float

    def score(self, chunk: ta.TextChunk) -> np.ndarray:
        keys, document = features(chunk)
        place = self.places(keys)
        return -np.expm1(-self.base - np.bincount(document[place >= 0], self.dangers[place[place >= 0]], len(chunk)))


def corrected_risk(confirmed: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[float, float]:
    """Risk on toxic text and on clean text, from the dangers of confirmed and of unlabelled documents.

    Taking a text with danger h for toxic costs h if it is clean; taking it for
    clean costs -log(1 - exp(-h)) if it is toxic. The second figure may be below
    zero; no true risk is.
    """
    missed = -prior * np.log(-np.expm1(-confirmed)).mean()
    return float(missed), float(unlabelled.mean() - prior * confirmed.mean())


def fit_dangers(rows: np.ndarray, columns: np.ndarray, confirmed: np.ndarray, size: int, prior: float) -> tuple[np.ndarray, float]:
    """Dangers of `size` features and of none, from the cells (row, column) of the features that occur in each document."""
    values, momentum, squares = np.full(size + 1, 0.01), np.zeros(size + 1), np.zeros(size + 1)
    values[-1] = prior / 4
    rows, columns = np.concatenate([rows, np.arange(len(confirmed))]), np.concatenate([columns, np.full(len(confirmed), size)])
    share = np.where(confirmed, prior / max(1, confirmed.sum()), 1 / max(1, (~confirmed).sum()))
    sparsity = SPARSITY + prior / max(1, confirmed.sum())  # a feature must explain about one document more than chance would
    for step in range(1, STEPS + 1):
        total = np.bincount(rows, values[columns], len(confirmed))
        _, clean = corrected_risk(total[confirmed], total[~confirmed], prior)
        slope = np.where(confirmed, -share, share)  # of the risk on clean text
        if clean < 0:
            slope = -slope
        else:
            slope = slope - confirmed * share / np.expm1(np.maximum(total, 1e-9))
        slopes = np.bincount(columns, slope[rows], size + 1) + sparsity
        momentum += 0.1 * (slopes - momentum)
        squares += 0.01 * (slopes**2 - squares)
        pace = RATE * min(1, 4 * (1 - step / (STEPS + 1)))
        values -= pace * (momentum / (1 - 0.9**step)) / (np.sqrt(squares / (1 - 0.99**step)) + 1e-6)
        values = np.maximum(values, 0)
        values[-1] = min(max(values[-1], 1e-4), prior)
    return values[:-1], float(values[-1])


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ta.text_chunks(batch.column(0)):
            keys, document = features(chunk)
            offsets = np.searchsorted(document, np.arange(len(chunk) + 1)).astype(np.int32)
            columns = [batch.column(i).slice(chunk.first, len(chunk)) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys))], ["confirmed", "drawn", "keys"])


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> ToxicityModel:
    """Fit on confirmed toxic documents (labels: doc_id, toxic) and documents drawn from all, both bounded.

    prior is the share of toxic documents in the corpus. Where it isn't given,
    the share among the judged documents is taken, one half at most.
    """
    spark = docs.sparkSession
    judged = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = judged.agg(F.avg("toxic")).first()[0] or 0.0
    prior = min(max(share if prior is None else prior, 1e-3), 0.5)

    def lowest(ids: DataFrame, most: int, confirmed: bool) -> DataFrame:
        return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", F.lit(confirmed).alias("confirmed"))

    toxic = lowest(judged.where("toxic = 1").select("doc_id").join(docs.select("doc_id"), "doc_id", "left_semi"), MAX_CONFIRMED, True)
    drawn = lowest(docs.select("doc_id").where(F.col("doc_id").isNotNull() & ~is_held_out()), MAX_UNLABELLED, False)
    chosen = toxic.unionByName(drawn).groupBy("doc_id").agg(F.max("confirmed").alias("confirmed"), F.max(~F.col("confirmed")).alias("drawn"))
    shared_dir(spark)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "confirmed", "drawn")  # some thousand ids at most
    known = texts.mapInArrow(_feature_batches, "confirmed boolean, drawn boolean, keys array<bigint>").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    n_confirmed, n_drawn = known.agg(F.count_if("confirmed"), F.count_if("drawn")).first()
    counts = known.select("confirmed", "drawn", F.explode("keys").alias("key")).groupBy("key").agg(F.count_if("confirmed").alias("toxic"), F.count_if("drawn").alias("all"))
    telling = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") * n_drawn > LEAST_LIFT * n_confirmed * F.col("all"))).select("key")
    cells = known.select("row", F.explode("keys").alias("key")).join(telling, "key").toArrow()
    keys, columns = np.unique(cells.column("key").to_numpy(), return_inverse=True)
    flags = known.select("row", "confirmed", "drawn").toArrow().sort_by("row")
    place = np.searchsorted(flags.column("row").to_numpy(), cells.column("row").to_numpy())
    # A document that is both confirmed and drawn counts on both sides.
    sides, n = [], 0
    for name in ("confirmed", "drawn"):
        picked = flags.column(name).to_numpy()
        number = np.where(picked, np.cumsum(picked) - 1 + n, -1)
        n += int(picked.sum())
        sides.append(number[place])
    rows, columns = np.concatenate(sides), np.concatenate([columns, columns])
    if n_confirmed:
        order = np.lexsort((columns, rows))  # sums don't depend on the order in which rows arrive
        order = order[rows[order] >= 0]
        dangers, base = fit_dangers(rows[order], columns[order], np.arange(n) < n_confirmed, len(keys), prior)
    else:
        dangers, base = np.zeros(len(keys)), prior
    return ToxicityModel(ta.IntMap(keys[dangers > 0], np.arange(int((dangers > 0).sum()))), dangers[dangers > 0], base)


def _score_batches(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ta.text_chunks(batch.column(1)):
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)), pa.array(model.value.score(chunk))], ["doc_id", "score"])


def classify(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM, prior: float | None = None) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from toxic_from on) of every document."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, prior))  # features of at most MAX_CONFIRMED documents
    scores = docs.select("doc_id", "text").mapInArrow(partial(_score_batches, model), "doc_id long, score double")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= toxic_from).cast("int").alias("predicted"))
