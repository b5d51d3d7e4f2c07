"""Quality rules for documents: length, symbols, and how much of a text repeats itself.

Every measure is taken over the whole text, inside Spark tasks, on flat numpy
arrays of a batch. Repetition coverage is the share of a text's word characters
that lie inside word n-grams found twice or more in the same text, for several
lengths, and the share inside lines that repeat an earlier line. Runs of the
same words are found by 64-bit rolling hashes.

A null text counts as an empty one, which fails the minimum length. Repeated
rows are judged separately; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketflow.llm import textarrays as ta

MIN_WORDS = 50
MAX_REPEAT_WORDS_PERCENT = 50

#: Largest accepted share of word characters inside repeated n-grams, by n-gram length.
MAX_NGRAM_COVERAGE = {3: 0.5, 5: 0.45, 8: 0.4}
#: Largest accepted share of word characters inside lines equal to an earlier line.
MAX_LINE_COVERAGE = 0.3
#: Largest accepted number of symbols per word.
MAX_SYMBOLS_PER_WORD = 0.5

SYMBOLS = b"#*$%&|<>"

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, line_coverage double, " + ", ".join(f"coverage_{n} double" for n in MAX_NGRAM_COVERAGE)
)


def quality_rules(docs: DataFrame) -> DataFrame:
    """One row per document with its measures, whether it fails the base rules, and whether it is kept."""
    return docs.select("doc_id", "text").mapInArrow(_judge_batches, SCHEMA)


def _judge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ta.text_chunks(batch.column(1)):
            measures = measure(chunk)
            ids = batch.column(0).slice(chunk.first, len(chunk))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, measures.values())], ["doc_id", *measures])


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def inside_repeats(words: np.ndarray, owner: np.ndarray, sizes: tuple[int, ...]) -> Iterator[np.ndarray]:
    """For each n-gram length, ascending: the words that lie in an n-gram found twice or more in their text."""
    starts = np.arange(len(words))
    for size in sizes:
        starts = starts[starts <= len(words) - size]
        starts = starts[owner[starts] == owner[starts + size - 1]]
        grams = ta.ngram_hashes(words, size)[starts] if len(starts) else np.zeros(0, np.uint64)
        starts = starts[repeated(ta.mix(grams ^ ta.mix(owner[starts])))]  # a longer repeat begins where a shorter one does
        edges = np.zeros(len(words) + 1, np.int32)
        edges[starts] += 1
        np.subtract.at(edges, starts + size, 1)
        yield np.cumsum(edges[:-1]) > 0


def measure(chunk: ta.TextChunk) -> dict[str, np.ndarray]:
    """All measures and verdicts for the documents of a chunk."""
    starts, ends, before = ta.word_spans(chunk)
    owner, hashed = ta.owners(before), ta.SpanHasher(chunk.data)
    points = np.zeros(len(chunk.data) + 1, np.int64)  # code points before each byte that belong to words
    np.cumsum(((chunk.data & 0xC0) != 0x80) & ~ta.space_table()[chunk.data], out=points[1:])
    chars = points[ends] - points[starts]
    n_words, word_chars = np.diff(before), np.diff(points[chunk.bounds])
    share = partial(np.divide, where=word_chars > 0)

    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    n_symbols = ta.sums_by_document(is_symbol[chunk.data], chunk.bounds)

    line_starts, line_ends, lines_before = ta.line_spans(chunk)
    line_owner, line_chars = ta.owners(lines_before), points[line_ends] - points[line_starts]
    full = np.flatnonzero(line_chars > 0)
    keys = ta.mix(hashed(line_starts[full], line_ends[full]) ^ ta.mix(line_owner[full]))
    again = np.ones(len(full), bool)
    again[np.unique(keys, return_index=True)[1]] = False  # the first of each line
    n_dup_lines = np.bincount(line_owner[full[again]], minlength=len(chunk))
    dup_line_chars = np.bincount(line_owner[full[again]], line_chars[full[again]], len(chunk))

    covered = list(inside_repeats(hashed(starts, ends), owner, tuple(MAX_NGRAM_COVERAGE)))
    n_repeat_words = ta.sums_by_document(covered[0], before)
    coverage = {n: share(ta.sums_by_document(chars * inside, before), word_chars, out=np.zeros(len(chunk))) for n, inside in zip(MAX_NGRAM_COVERAGE, covered, strict=True)}
    line_coverage = share(dup_line_chars, word_chars, out=np.zeros(len(chunk)))

    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_WORDS_PERCENT * n_words)
    kept = ~base_failed & (line_coverage <= MAX_LINE_COVERAGE) & (n_symbols <= MAX_SYMBOLS_PER_WORD * n_words)
    for n, most in MAX_NGRAM_COVERAGE.items():
        kept &= coverage[n] <= most
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols, "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words,
        "base_failed": base_failed, "kept": kept, "line_coverage": line_coverage,
    } | {f"coverage_{n}": x for n, x in coverage.items()}

