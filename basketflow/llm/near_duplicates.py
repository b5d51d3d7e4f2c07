"""Groups of near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is its set of shingles (runs of five words), each weighted by how
often it occurs. Every shingle sends out arrivals of a Poisson process at the
rate of its weight, each to a random register; a register keeps the shingle
whose arrival is first. Two documents agree in a register with a probability
equal to their probability Jaccard similarity. A document's later arrivals are
never drawn once they come after the last of its registers is taken.

Links depend on the sets alone, so a document with repeated shingles also gets
registers in which all its shingles weigh the same. For one without repeats both
kinds are equal. Any two documents are thus compared by their sets as well,
however often a passage is repeated in one of them.

Documents that agree in all registers of a band fall into a bucket. The members
of a bucket meet in one task, which computes the exact Jaccard similarity of
their shingle sets and links those at or above the threshold. The groups are
the connected components of all links.

Exact copies (the same words in the same order) are put together first, so
that however many there are, one of them goes through this. Large buckets are
cut into cells, and each pair of cells is a piece of work of its own.

A document without words, null or empty, is a group of its own. One with fewer
than five words is a single shingle. Repeated rows are exact copies. A document
without an id belongs to no group. Columns other than doc_id and text are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm import textarrays as ta
from basketflow.operators.graph import component_labels
from basketflow.sources.tables import TableStore, shared_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 36, 7  # finds a pair at the threshold with a probability of 0.9998
REGISTERS = BANDS * BAND_REGISTERS
CELL = 256  # documents; a task compares two cells at a time

SIGNATURE = "doc_id long, content_1 long, content_2 long, bands array<long>, shingles binary"


def shingle_sets(chunk: ta.TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of each document: document, hash and number of occurrences; and hashes of each one's whole word sequence."""
    starts, ends, before = ta.word_spans(chunk)
    words, owner, size = ta.SpanHasher(chunk.data)(starts, ends), ta.owners(before), np.diff(before)
    runs = ta.ngram_hashes(words, SHINGLE_WORDS)
    inside = owner[: len(runs)] == owner[SHINGLE_WORDS - 1 :][: len(runs)]
    # The whole sequence: each word's hash, scrambled with its place, summed up.
    place = np.arange(len(words)) - before[owner]
    content = np.zeros((2, len(chunk)), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(2):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ta.mix(words + ta.mix(place, k + 1), k + 3))])
            content[k] = sums[before[1:]] - sums[before[:-1]]
    short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
    docs = np.concatenate([owner[: len(runs)][inside], short])
    hashes = np.concatenate([runs[inside], ta.mix(content[0][short])])
    _, pick, counts = np.unique(ta.mix(hashes ^ ta.mix(docs)), return_index=True, return_counts=True)
    return docs[pick], hashes[pick], counts, content


def signatures(docs: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_docs: int) -> np.ndarray:
    """ProbMinHash registers of each document: 32 bits of the shingle that arrived first."""
    registers = np.full(n_docs * REGISTERS, np.iinfo(np.uint64).max, np.uint64)  # arrival time as float bits, then the shingle
    time, drawn = np.zeros(len(docs)), 0
    shown = ta.mix(hashes, 9) & np.uint64(0xFFFFFFFF)
    while len(docs):
        batch = int(np.clip(20_000 // len(docs), 1, 64))  # few shingles left: draw several arrivals of each at once
        numbers = ta.mix(hashes[:, None] ^ ta.mix(np.arange(drawn, drawn + batch), 5))
        drawn += batch
        gaps = -np.log1p(-(numbers >> np.uint64(12)).astype(np.float64) / 2**52) / weights[:, None]
        times = time[:, None] + np.cumsum(gaps, 1)
        at = docs[:, None] * REGISTERS + ((numbers & np.uint64(0xFFF)) * np.uint64(REGISTERS) >> np.uint64(12)).astype(np.int64)
        packed = (times.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | shown[:, None]
        np.minimum.at(registers, at.ravel(), packed.ravel())
        time = times[:, -1]
        last = registers.reshape(n_docs, -1).max(1) >> np.uint64(32)  # of each document's registers
        going = time.astype(np.float32).view(np.uint32) <= last[docs]
        docs, hashes, weights, time, shown = (x[going] for x in (docs, hashes, weights, time, shown))
    return (registers & np.uint64(0xFFFFFFFF)).reshape(n_docs, REGISTERS)


def band_keys(docs: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_docs: int) -> np.ndarray:
    """The bucket of each document in each band."""
    first = signatures(docs, hashes, weights, n_docs).reshape(n_docs, BANDS, BAND_REGISTERS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (n_docs, 1))
    for k in range(BAND_REGISTERS):
        keys = ta.mix(keys ^ (first[:, :, k] << np.uint64(8)), k)
    return keys


def _sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ta.text_chunks(batch.column(1)):
            docs, hashes, counts, content = shingle_sets(chunk)
            weighted = band_keys(docs, hashes, 1 + np.log(counts), len(chunk))
            repeats = np.bincount(docs[counts > 1], minlength=len(chunk)) > 0
            own, even = repeats[docs], weighted.copy()
            even[repeats] = band_keys((np.cumsum(repeats) - 1)[docs[own]], hashes[own], np.ones(own.sum()), int(repeats.sum()))
            keys = np.concatenate([weighted, even], 1)
            order = np.argsort(docs, kind="stable")
            bounds = np.searchsorted(docs[order], np.arange(len(chunk) + 1))
            flat = (hashes[order] >> np.uint64(32)).astype(np.uint32)
            full = np.diff(bounds) > 0
            sets = [flat[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            listed = np.concatenate([np.tile(full[:, None], BANDS), even != weighted], 1)
            starts = np.concatenate([[0], np.cumsum(listed.sum(1))])
            arrays = [
                batch.column(0).slice(chunk.first, len(chunk)), *(pa.array(x.view(np.int64), mask=~full) for x in content),
                pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(keys[listed].view(np.int64))), pa.array(sets, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "content_1", "content_2", "bands", "shingles"])


def local_components(sets: list[np.ndarray], least: float = MIN_SIMILARITY) -> np.ndarray:
    """For each set, the first one that it is linked to, directly or through others, by a similarity of at least `least`."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, item, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[item] > 1
    column = (np.cumsum(counts > 1) - 1)[item[shared]]
    owner, common = owner[shared], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(1, 4_000_000 // len(sets))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        held = np.zeros((len(sets), min(width, int(column[-1]) + 1 - first)), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        common += held @ held.T
    linked = common >= least * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label, len(sets)).min(1)
        if (lower == label).all():
            return label
        label = lower


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each bucket; its rows follow each other, maybe over several batches."""
    def links(ids: list[int], sets: list[bytes]) -> list[tuple[int, int]]:
        label = local_components([np.frombuffer(x, np.uint32) for x in sets])
        return [(ids[i], ids[k]) for i, k in enumerate(label.tolist()) if i != k]

    current, ids, sets = None, [], []
    for batch in batches:
        found = []
        for key, doc, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != current:
                found += links(ids, sets) if len(ids) > 1 else []
                current, ids, sets = key, [], []
            ids.append(doc)
            sets.append(shingles)
        yield _pairs(found)
    yield _pairs(links(ids, sets) if len(ids) > 1 else [])


def _pairs(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(rows, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id and group_id of every document; the group's id is the smallest doc_id in it."""
    spark = docs.sparkSession
    store = TableStore(spark, f"{shared_dir(spark)}/near_duplicates")
    # Columns are read one by one below: the shingle sets only for documents that share a bucket.
    signed = spark.read.parquet(store.write(docs.select("doc_id", "text").mapInArrow(_sign_batches, SIGNATURE), "signatures"))
    content = ["content_1", "content_2"]
    texts = signed.where("content_1 IS NOT NULL AND doc_id IS NOT NULL")
    # Copies have the same bands, so any of them will do.
    different = texts.groupBy(*content).agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands")).checkpoint()
    banded = different.select("doc", F.explode("bands").alias("bucket"))
    # Buckets of other bands with the same members would only repeat the work.
    buckets = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc")).alias("members")).where("n > 1")
    buckets = buckets.groupBy("n", "members").agg(F.min("bucket").alias("bucket"))

    cells = F.ceil(F.col("n") / CELL)
    cell = F.pmod(F.xxhash64("doc", F.lit(3)), cells)
    partners = F.filter(F.sequence(F.lit(0), cells - 1), lambda x: (x != cell) | (cells == 1))
    met = banded.join(buckets.select("bucket", "n"), "bucket").select("doc", "bucket", cell.alias("cell"), F.explode(partners).alias("other"))
    met = met.select("doc", F.xxhash64("bucket", F.least("cell", "other"), F.greatest("cell", "other")).alias("meeting"))
    sets = texts.select(F.col("doc_id").alias("doc"), "shingles")
    met = met.join(sets, "doc").repartition("meeting").sortWithinPartitions("meeting", "doc")
    links = met.select("meeting", "doc", "shingles").mapInArrow(_link_batches, "src long, dst long")

    labels = component_labels(links)
    groups = different.join(labels, F.col("doc") == F.col("node"), "left").select(*content, F.coalesce("label", "doc").alias("group_id"))
    return signed.select("doc_id", *content).join(groups, content, "left").select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("group_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, one of each group: that with the smallest id. Those without an id stay."""
    kept = near_duplicate_groups(docs).where("doc_id = group_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL"))
