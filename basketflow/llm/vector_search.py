"""Exact search for the largest inner products with a bit-sliced index.

Vectors are quantised to integers. A block of them is indexed by slices: for
each component and each binary digit, a bitmap of the rows that have it. To
score a query, the slices are added up with bitmap arithmetic, one addition for
each digit of the query's components; a negative component adds the inverted
slices instead. The lowest digits are left out, which makes scores coarse by a
known amount. The best rows are then selected from the most significant slice
of the scores downward, and all rows whose coarse score could still reach them
are resolved exactly.

Every query meets every row, block by block. Vectors that are null or hold null
or non-finite components take no part. Of an id that occurs more than once, the
smallest vector is taken. A shorter vector counts as filled up with zeros.
Columns other than vec_id and embedding are ignored.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.sources.tables import shared_dir

SCALE = 256
BLOCK_ROWS, BLOCK_QUERIES = 8192, 2048
DROPPED = 2  # lowest slices of the vectors, and lowest digits of a query, that coarse scores leave out


class SlicedBlock:
    """Bit slices of a block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        self.low = int(vectors.min(initial=0))
        self.digits = max(DROPPED + 1, int(vectors.max(initial=0) - self.low).bit_length())
        self.words = -(-len(ids) // 64)
        shifted = np.zeros((vectors.shape[1], self.words * 64), np.int64)
        shifted[:, : len(ids)] = self.vectors.T - self.low
        bits = [np.packbits((shifted >> k) & 1, axis=1, bitorder="little").view(np.uint64) for k in range(DROPPED, self.digits)]
        slices = np.stack(bits, 1).reshape(-1, self.words)
        self.slices = np.concatenate([slices, ~slices])  # component by component; then all of them inverted
        self.rows = np.packbits(np.arange(self.words * 64) < len(ids), bitorder="little").view(np.uint64)

    def coarse_scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of all rows' coarse scores, lowest first, and how far two of them may be off against each other."""
        size = np.abs(query)
        rounded = (size + (1 << DROPPED >> 1)) >> DROPPED
        kept, n = self.digits - DROPPED, len(query)
        weight: dict[int, list[np.ndarray]] = {}
        for digit in range(int(rounded.max(initial=0)).bit_length()):
            held = np.flatnonzero((rounded >> digit) & 1)
            first = (held + n * (query[held] < 0)) * kept
            for k in range(kept):
                weight.setdefault(digit + k, []).append(self.slices[first + k])
        out, place = [], 0
        while weight and place <= max(weight):
            column = np.concatenate(weight.pop(place)) if place in weight else np.zeros((0, self.words), np.uint64)
            while len(column) > 1:  # three bitmaps of a weight make one of it and one of the next
                third = max(1, len(column) // 3)
                a, b = column[:third], column[third : 2 * third]
                c = column[2 * third : 3 * third] if len(column) > 2 else np.zeros_like(a)
                half = a ^ b
                weight.setdefault(place + 1, []).append((a & b) | (half & c))
                column = np.concatenate([half ^ c, column[3 * third :]])
            out.append(column[0] if len(column) else np.zeros(self.words, np.uint64))
            place += 1
        # Dropped slices hide less than 2 ** DROPPED per unit of the query; rounding the query hides its rest times a vector's range.
        hidden = int((rounded << DROPPED).sum()) * ((1 << DROPPED) - 1) + int(np.abs(size - (rounded << DROPPED)).sum()) * ((1 << self.digits) - 1)
        return out, -(-hidden >> (2 * DROPPED)) + 1

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best rows other than the query's own; smaller ids first among equals."""
        slices, slack = self.coarse_scores(query)
        own = np.searchsorted(self.ids, query_id)
        others = self.rows.copy()
        if own < len(self.ids) and self.ids[own] == query_id:
            others[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        sure, open_rows, edge = np.zeros_like(others), others, 0
        for place in range(len(slices) - 1, -1, -1):
            better = sure | (open_rows & slices[place])
            if int(np.bitwise_count(better).sum()) >= k:
                open_rows, edge = open_rows & slices[place], edge | 1 << place
            else:
                sure, open_rows = better, open_rows & ~slices[place]
        # edge is the k-th best coarse score; what lies at most slack below it may belong to the best.
        least = max(0, edge - slack)
        above, equal = np.zeros_like(others), others
        for place in range(len(slices) - 1, -1, -1):
            if least >> place & 1:
                equal = equal & slices[place]
            else:
                above, equal = above | (equal & slices[place]), equal & ~slices[place]
        found = np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))
        scores = self.vectors[found] @ query
        best = np.lexsort((found, -scores))[:k]  # rows are in order of their ids
        return self.ids[found[best]], scores[best]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers, filled up with zeros."""
    flat = column.combine_chunks()
    values, sizes = flat.flatten().to_numpy(), np.diff(flat.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _search_block(width: int, k: int, rows: pa.Table, queries: pa.Table) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    found = []
    if len(rows) and len(queries):
        block = SlicedBlock(rows.column("vec_id").to_numpy(), _matrix(rows.column("vector"), width))
        for query_id, query in zip(queries.column("vec_id").to_pylist(), _matrix(queries.column("vector"), width), strict=True):
            ids, scores = block.search(query_id, query, k)
            found.append((np.full(len(ids), query_id), ids, scores))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(names, map(pa.array, columns), strict=True)))


def quantised(embedding: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component, or null for a vector that takes no part."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(scale * x.cast("double"))))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k rows with the largest inner products, for each query.

    is_query tells from vec_id which vectors are queries. All integers must stay
    below 2 ** 20 in size.
    """
    shared_dir(vectors.sparkSession)
    ready = vectors.select("vec_id", quantised(F.col("embedding")).alias("vector")).where("vector IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector")).checkpoint()
    total, asked, width = ready.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1)), F.max(F.size("vector"))).first()
    blocks, groups = -(-total // BLOCK_ROWS) or 1, -(-asked // BLOCK_QUERIES) or 1

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = ready.withColumn("block", part(blocks)).withColumn("queries", each(groups))
    queries = ready.where(is_query).withColumn("queries", part(groups)).withColumn("block", each(blocks))
    found = rows.groupBy("block", "queries").cogroup(queries.groupBy("block", "queries")).applyInArrow(
        partial(_search_block, width or 0, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
