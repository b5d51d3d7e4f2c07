"""Ranked word search over all documents, exact, with posting lists cut into blocks of similar documents.

The index holds, for every document, the searched terms it has. Each task takes
shards of it. Within a shard, the posting list of a term is clustered: documents
that share many terms lie in one block, and the block keeps the largest impact
that any of its documents has for each term. These maxima bound the score of
every document in the block. A query opens the lists of its terms from the most
to the least telling, reads a block only if its bound reaches the k-th best
score so far, and stops where the lists left cannot lift a document that far.
Blocks that are skipped can't hold a result, so rankings equal those of a full
search.

A term is a run of letters and digits; all characters beyond ASCII count as
letters, and only A to Z are lower-cased. Documents without an id are left out;
rows with the same id are ranked as documents of their own. Of a query id that
occurs more than once, the smallest text is taken. Null and empty texts have no
terms: such documents are never found, such queries find nothing. Columns other
than ids and texts are ignored.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm import textarrays as ta
from basketflow.sources.tables import shared_dir

QUERIES_A_PASS = 1024  # about so many queries are answered by one pass over the documents
SHARD_CELLS = 1 << 23  # documents x searched terms of one shard
BLOCK = 64  # documents in a block, on average
SKETCH = 16  # dimensions in which documents are compared for clustering
LENGTH_SHARE = 90  # per cent of a document's length norm that follow its length


@cache
def _letters() -> np.ndarray:
    """What each byte is in a term: itself, a to z for A to Z, and 0 for those between terms."""
    table = np.zeros(256, np.uint8)
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        table[first : last + 1] = np.arange(first, last + 1)
    table[0x41:0x5B] += 32
    return table


def lower_terms(chunk: ta.TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a chunk in lower case, and where its terms start and end."""
    data = _letters()[chunk.data]
    steps = np.diff((data > 0).astype(np.int8), prepend=0)
    return data, np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def terms(chunk: ta.TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all terms of a chunk, and for each document the number of terms before it."""
    data, starts, ends = lower_terms(chunk)
    return (ta.SpanHasher(data)(starts, ends) >> np.uint64(1)).astype(np.int64), np.searchsorted(starts, chunk.bounds)


@dataclass
class Queries:
    """Queries of one pass, each with the numbers of its terms."""

    ids: pa.Array
    keys: np.ndarray  # of all terms, in order
    terms: list[np.ndarray]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @classmethod
    def read(cls, table: pa.Table) -> Queries:
        found = [keys[before[i] : before[i + 1]] for chunk in ta.text_chunks(table.column(1)) for keys, before in [terms(chunk)] for i in range(len(chunk))]
        keys = np.unique(np.concatenate([np.zeros(0, np.int64), *found]))
        return cls(table.column(0).combine_chunks(), keys, [np.searchsorted(keys, np.unique(f)) for f in found])

    def companions(self) -> list[np.ndarray]:
        """For each term, all terms of the queries that hold it."""
        queries = np.repeat(np.arange(len(self.terms)), [len(t) for t in self.terms])
        flat = np.concatenate([np.zeros(0, np.int64), *self.terms])
        order = np.argsort(flat, kind="stable")
        held = np.split(queries[order], np.searchsorted(flat[order], np.arange(1, len(self.keys))))
        return [np.unique(np.concatenate([self.terms[q] for q in qs])) for qs in held] if len(self.keys) else []


def _index_batches(places, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, number of terms, and the searched terms with their counts."""
    for batch in batches:
        for chunk in ta.text_chunks(batch.column(1)):
            keys, before = terms(chunk)
            place = places.value(keys)
            hit = np.flatnonzero(place >= 0)
            cells, counts = np.unique(ta.owners(before)[hit] << 32 | place[hit], return_counts=True)
            offsets = pa.array(np.searchsorted(cells, np.arange(len(chunk) + 1) << 32).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (cells & 0xFFFFFFFF, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)), pa.array(np.diff(before)), *lists], ["doc_id", "n", "terms", "counts"])


class Shard:
    """Some documents with the impacts of the searched terms, and their posting lists in blocks."""

    def __init__(self, impacts: np.ndarray, weights: np.ndarray, companions: list[np.ndarray]):
        self.impacts, self.companions = impacts, companions
        self.highest = impacts.max(0) * weights
        around = np.random.default_rng(5).standard_normal((len(weights), SKETCH)).astype(np.float32)
        self.sketches = impacts @ (around * weights[:, None].astype(np.float32))
        self.sketches /= np.maximum(np.linalg.norm(self.sketches, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents block by block, where the blocks begin, and each block's largest impacts of the companion terms."""
        if term not in self.lists:
            docs = np.flatnonzero(self.impacts[:, term])
            firsts = np.zeros(1, np.int64)
            if len(docs) > BLOCK:
                centres = docs[:: BLOCK]
                nearest = np.argmax(self.sketches[docs] @ self.sketches[centres].T, axis=1)
                order = np.argsort(nearest, kind="stable")
                docs, firsts = docs[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))
            self.lists[term] = docs, firsts, np.maximum.reduceat(self.impacts[np.ix_(docs, self.companions[term])], firsts)
        return self.lists[term]

    def search(self, wanted: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of all documents that may be among the k best, given that a result scores at least `least`.

        All sums are whole numbers below 2 ** 53, which doubles hold exactly.
        """
        wanted = wanted[np.argsort(-self.highest[wanted], kind="stable")]
        weights = weights[wanted]
        reachable = np.cumsum(self.highest[wanted][::-1])[::-1]
        seen, scores = np.zeros(len(self.impacts), bool), np.zeros(0)
        rows = np.zeros(0, np.int64)
        for j, term in enumerate(wanted):
            if reachable[j] < least:
                break
            docs, firsts, summary = self.blocks(term)
            # Documents with an earlier term were judged there; for the others only the terms from here on count.
            bounds = summary[:, np.searchsorted(self.companions[term], wanted[j:])] @ weights[j:]
            docs = docs[np.repeat(bounds >= least, np.diff(firsts, append=len(docs)))]
            docs = docs[~seen[docs]]
            if not len(docs):
                continue
            seen[docs] = True
            found = self.impacts[np.ix_(docs, wanted)] @ weights
            rows, scores = np.concatenate([rows, docs[found >= least]]), np.concatenate([scores, found[found >= least]])
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
        return rows, scores


@dataclass
class Ranking:
    """What tasks need to search: queries with the weights of their terms, and how a document's length counts."""

    queries: Queries
    k: int
    documents: int
    length: int  # of all documents together, in terms

    def impacts(self, sizes: np.ndarray, terms: pa.ListArray, counts: pa.ListArray) -> np.ndarray:
        """Documents x searched terms: how much each occurrence count says, between 0 and 1,000,000."""
        norms = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * self.documents // max(self.length, 1)
        rows = np.repeat(np.arange(len(sizes)), np.diff(terms.offsets.to_numpy()))
        tf = counts.flatten().to_numpy().astype(np.int64)
        out = np.zeros((len(sizes), len(self.queries.keys)), np.float32)
        out[rows, terms.flatten().to_numpy()] = 1_000_000_000 * tf // (1000 * tf + 8 * norms[rows])
        return out


def _search_batches(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranking: Ranking = shared.value
    queries, k = ranking.queries, ranking.k
    companions, step = queries.companions(), max(1, SHARD_CELLS // max(1, len(queries.keys)))
    best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in queries.terms]
    for batch in batches:
        for first in range(0, len(batch), step):
            part = batch.slice(first, step)
            ids = part.column(0).to_numpy()
            shard = Shard(ranking.impacts(part.column(1).to_numpy(), part.column(2), part.column(3)), queries.weights, companions)
            for q, wanted in enumerate(queries.terms):
                docs, scores = best[q]
                rows, more = shard.search(wanted, queries.weights, k, int(scores[-1]) if len(scores) == k else 1)
                if len(rows):
                    docs, scores = np.concatenate([docs, ids[rows]]), np.concatenate([scores, more])
                    order = np.lexsort((docs, -scores))[:k]
                    best[q] = docs[order], scores[order]
    place = np.repeat(np.arange(len(best)), [len(docs) for docs, _ in best])
    docs, scores = (np.concatenate([np.zeros(0), *x]).astype(np.int64) for x in zip(*best, strict=True)) if best else (place, place)
    yield pa.RecordBatch.from_arrays([queries.ids.take(pa.array(place)), pa.array(docs), pa.array(scores)], ["item_id", "doc_id", "score"])


def _search_pass(docs: DataFrame, queries: Queries, k: int, schema: str) -> DataFrame:
    """The best documents that each task found for each query."""
    spark = docs.sparkSession
    places = spark.sparkContext.broadcast(ta.IntMap(queries.keys, np.arange(len(queries.keys))))
    index = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_index_batches, places), "doc_id long, n long, terms array<int>, counts array<int>")
    index.where("n > 0").write.parquet(path := f"{shared_dir(spark)}/lexical_search/{uuid.uuid4().hex}")
    index = spark.read.schema(index.schema).parquet(path)
    documents, length = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(queries.keys), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # searched terms only
        holders[term] = n
    queries.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders.tolist()], np.float64)
    shared = spark.sparkContext.broadcast(Ranking(queries, k, documents, length))
    return index.mapInArrow(partial(_search_batches, shared), schema)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k best documents for each query (item_id, text).

    A term that few documents hold weighs more. Repeating it adds less and less
    to a document's score, and the longer the document, the less each
    occurrence counts. Equal scores rank by doc_id.
    """
    asked = queries.groupBy("item_id").agg(F.min("text").alias("text"))
    passes = -(-asked.count() // QUERIES_A_PASS) or 1
    schema = f"item_id {asked.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    for part in range(passes):
        chosen = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).toArrow()
        found = found.unionByName(_search_pass(docs, Queries.read(chosen), k, schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
