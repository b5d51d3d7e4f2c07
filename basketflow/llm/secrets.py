"""Find passwords, keys and other secrets in texts.

Rules find values assigned to a name like "password" or "token", access keys,
and long hexadecimal strings. A small character convolutional network then
reads every other long string of key characters with its surroundings, also what
a rule leaves of a string, and adds those that look like the values the rules found.

The network is trained on a bounded draw from the rule findings of all documents
(positives, half of them with the telling name before them blanked out, so
that it learns the values too) against a draw from the other strings. Its
scores are calibrated on held-out strings, and the threshold is the strictest
one that still recalls the wanted share of held-out findings, but never one that
would add unlikely ones. Where the documents hold few secrets, generated keys
make up for them, so that there is a network for small tables too.

A null text counts as an empty one and has no findings. Repeated rows are
searched separately; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm import textarrays as ta
from basketflow.sources.tables import shared_dir

SAMPLE_STRINGS = 8_000  # findings and as many other strings at most, drawn by hash from all documents
LEAST_KEYS = 256  # examples of secrets that a network is trained with; generated keys make up for missing findings
MIN_RECALL = 0.95
MIN_PROBABILITY = 0.9  # calibrated; the threshold never lies below it

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
MIN_ASSIGN, MIN_ACCESS, MIN_HEX, MIN_OTHER = 12, 18, 16, 12
KINDS = ("assign", "access", "hex", "model")  # in the order in which spans with the same start are listed

KEY_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
SPAN = "array<struct<kind:string,start:long,end:long,probability:double>>"

BEFORE, INSIDE = 24, 40  # characters of context and of the string in one window; a longer string takes several


def runs(data: np.ndarray, allowed: bytes, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of allowed bytes that have at least `least` of them."""
    table = np.zeros(256, np.int8)
    table[list(allowed)] = 1
    steps = np.diff(np.concatenate([[0], table[data], [0]]).astype(np.int8))
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    long = ends - starts >= least
    return starts[long], ends[long]


def rule_findings(chunk: ta.TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """All rule findings of a chunk as rows (kind, start byte, end byte), and the spans of the bare values of assignments."""
    text = chunk.data.tobytes()
    lower, holders = text.lower(), set()
    for name in NAMES:
        at = lower.find(name)
        while at >= 0:
            doc = int(np.searchsorted(chunk.bounds, at, "right")) - 1
            holders.add(doc)
            at = lower.find(name, chunk.bounds[doc + 1])
    found, values = [], []
    for doc in sorted(holders):
        for m in ASSIGN.finditer(text, chunk.bounds[doc], chunk.bounds[doc + 1]):
            if len(m[2]) >= MIN_ASSIGN:
                found.append((0, *m.span()))
                values.append(m.span(2))
    found += [(1, *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    values += [x[1:] for x in found if x[0] == 1]
    starts, ends = runs(chunk.data, b"0123456789abcdef", MIN_HEX)
    hexes = np.column_stack([np.full(len(starts), 2), starts, ends])
    rows = np.concatenate([np.array(found, np.int64).reshape(-1, 3), hexes])
    return rows[np.lexsort((rows[:, 0], rows[:, 1]))], np.array(values, np.int64).reshape(-1, 2)


def other_strings(chunk: ta.TextChunk, findings: np.ndarray, remainders: bool = True) -> np.ndarray:
    """Long strings of key characters outside all findings, as rows (start, end); remainders: also what is left of those that a finding touches."""
    taken = np.zeros(len(chunk.data) + 1, np.int32)
    np.add.at(taken, findings[:, 1], 1)
    np.add.at(taken, findings[:, 2], -1)
    inside = np.cumsum(taken)[:-1] > 0
    if remainders:
        return np.stack(runs(np.where(inside, 0, chunk.data), KEY_BYTES, MIN_OTHER), 1)
    starts, ends = runs(chunk.data, KEY_BYTES, MIN_OTHER)
    covered = np.concatenate([[0], np.cumsum(inside)])
    good = covered[ends] == covered[starts]
    return np.stack([starts[good], ends[good]], 1)


def windows(chunk: ta.TextChunk, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fixed windows of bytes: context before, then the string (or its next part) and what follows; and the span of each."""
    parts = -(-(spans[:, 1] - spans[:, 0]) // INSIDE)
    owner = np.repeat(np.arange(len(spans)), parts)
    starts = spans[owner, 0] + INSIDE * ta.flat_spans(np.zeros(len(spans), np.int64), parts)
    at = starts[:, None] + np.arange(-BEFORE, INSIDE + Network.WIDTH - 1)
    doc = np.searchsorted(chunk.bounds, starts, "right") - 1
    inside = (at >= chunk.bounds[doc][:, None]) & (at < chunk.bounds[doc + 1][:, None] - 1)
    return np.where(inside, chunk.data[np.clip(at, 0, len(chunk.data) - 1)] & 127, 0).astype(np.uint8), owner


@dataclass
class Network:
    """One layer of character filters, their strongest answers in the context and in the string, and a logistic unit."""

    filters: np.ndarray  # WIDTH x 128 characters x FILTERS
    offsets: np.ndarray
    mix: np.ndarray  # weights of the two pooled answers, then the bias
    scale: tuple[float, float] = (1.0, 0.0)  # calibration: slope and shift of the log-odds
    threshold: float = 2.0

    WIDTH, FILTERS = 5, 24

    @classmethod
    def blank(cls, seed: int = 5) -> Network:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.3, (cls.WIDTH, 128, cls.FILTERS)), np.zeros(cls.FILTERS), rng.normal(0, 0.1, 2 * cls.FILTERS + 1))

    def answers(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pooled filter answers and the positions they come from."""
        n = rows.shape[1] - self.WIDTH + 1
        found = sum(self.filters[k][rows[:, k : k + n]] for k in range(self.WIDTH)) + self.offsets
        place = np.stack([found[:, :BEFORE].argmax(1), BEFORE + found[:, BEFORE:].argmax(1)], 1)
        return np.maximum(np.take_along_axis(found, place, 1), 0).reshape(len(rows), -1), place

    def odds(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.answers(part)[0] @ self.mix[:-1] + self.mix[-1] for part in np.array_split(rows, len(rows) // 512 + 1)])

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale[0] * self.odds(rows) + self.scale[1])

    def learn(self, rows: np.ndarray, wanted: np.ndarray, steps: int = 3000, rate: float = 0.1, seed: int = 5) -> None:
        """Stochastic gradient descent on the logistic loss, both labels with equal weight."""
        rng = np.random.default_rng(seed)
        weight = np.where(wanted > 0, 0.5 / max(wanted.mean(), 1e-9), 0.5 / max(1 - wanted.mean(), 1e-9))
        for _ in range(1 + steps * 64 // len(rows)):
            for batch in np.array_split(rng.permutation(len(rows)), len(rows) // 64 + 1):
                pooled, place = self.answers(rows[batch])
                error = (_sigmoid(pooled @ self.mix[:-1] + self.mix[-1]) - wanted[batch]) * weight[batch] / len(batch)
                back = (error[:, None] * self.mix[:-1] * (pooled > 0)).reshape(len(batch), 2, -1)
                self.mix[:-1] -= rate * (pooled.T @ error + 1e-4 * self.mix[:-1])
                self.mix[-1] -= rate * error.sum()
                self.offsets -= rate * back.sum((0, 1))
                for k in range(self.WIDTH):
                    letters = np.take_along_axis(rows[batch], (place + k).reshape(len(batch), -1), 1).reshape(back.shape)
                    np.subtract.at(self.filters[k], (letters, np.arange(self.FILTERS)), rate * back)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def with_generated_keys(rows: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The examples and so many random keys that LEAST_KEYS are secrets, each in the place of a string that is none."""
    rng, count = np.random.default_rng(9), max(0, LEAST_KEYS - int(wanted.sum()))
    others = rows[wanted == 0]
    keys = others[rng.integers(len(others), size=count)]
    letters = np.frombuffer(KEY_BYTES, np.uint8)[rng.integers(len(KEY_BYTES), size=(count, INSIDE))]
    sizes, place = rng.integers(MIN_OTHER, INSIDE + 1, size=count)[:, None], np.arange(rows.shape[1] - BEFORE)
    after = np.tile(others[rng.integers(len(others), size=count), :BEFORE], 2)[:, : len(place)]  # text from elsewhere follows
    keys[:, BEFORE:] = np.where(place < sizes, np.pad(letters, ((0, 0), (0, len(place) - INSIDE))), np.where(place == sizes, 0x20, after))
    return np.concatenate([rows, keys]), np.concatenate([wanted, np.ones(count)])


def fit(rows: np.ndarray, wanted: np.ndarray) -> Network | None:
    """Train, calibrate and set the threshold; None if no string is left to the network, so that it has no work."""
    if wanted.all():
        return None
    rows, wanted = with_generated_keys(rows, wanted)
    held = np.random.default_rng(3).random(len(rows)) < 0.2
    network = Network.blank()
    network.learn(rows[~held], wanted[~held])
    odds, truth = network.odds(rows[held]), wanted[held]
    slope, shift = 1.0, 0.0
    for _ in range(200):  # logistic regression of the truth on the log-odds, drawn towards no change
        error = _sigmoid(slope * odds + shift) - truth
        slope, shift = slope - 0.05 * ((error * odds).mean() + 0.01 * (slope - 1)), shift - 0.05 * (error.mean() + 0.01 * shift)
    network.scale = (slope, shift)
    findings = np.sort(_sigmoid(slope * odds + shift)[truth > 0])
    network.threshold = max(float(findings[int((1 - MIN_RECALL) * len(findings))]), MIN_PROBABILITY) if len(findings) else 2.0
    return network


def train(docs: DataFrame) -> Network | None:
    """Learn from a draw of the rule findings and of the other strings of all documents."""
    shared_dir(docs.sparkSession)
    examples = docs.select("doc_id", "text").mapInArrow(_example_batches, "draw long, letters binary, wanted int").checkpoint()
    kinds = [examples.where(F.col("wanted") == k).orderBy("draw", "letters").limit(SAMPLE_STRINGS).toArrow() for k in (0, 1)]
    rows = pa.concat_tables(kinds)
    letters = np.frombuffer(b"".join(rows.column("letters").to_pylist()), np.uint8).reshape(-1, BEFORE + INSIDE + Network.WIDTH - 1)
    return fit(letters, rows.column("wanted").to_numpy().astype(np.float64))


def _draws(ids: np.ndarray, chunk: ta.TextChunk, spans: np.ndarray) -> np.ndarray:
    """A number for each span that looks random, from its document's id and its place there."""
    doc = np.searchsorted(chunk.bounds, spans[:, 0], "right") - 1
    return (ta.mix(ids[doc].astype(np.uint64) ^ ta.mix(spans[:, 0] - chunk.bounds[doc])) >> np.uint64(1)).astype(np.int64)


def _example_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each kind the examples with the lowest draws, as many as training takes at most from all tasks."""
    draws = [np.zeros(0, np.int64)] * 2
    letters = [np.zeros((0, BEFORE + INSIDE + Network.WIDTH - 1), np.uint8)] * 2
    for batch in batches:
        ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
        for chunk in ta.text_chunks(batch.column(1)):
            findings, values = rule_findings(chunk)
            for kind, spans in enumerate((other_strings(chunk, findings, remainders=False), values)):
                drawn = _draws(ids[chunk.first :], chunk, spans)
                if len(draws[kind]) == SAMPLE_STRINGS:
                    low = drawn <= draws[kind][-1]
                    spans, drawn = spans[low], drawn[low]
                rows, owner = windows(chunk, spans)
                drawn = drawn[owner]
                if kind:
                    blanked = rows.copy()
                    blanked[:, :BEFORE] = 0x20
                    rows, drawn = np.concatenate([rows, blanked]), np.tile(drawn, 2)
                drawn = np.concatenate([draws[kind], drawn])
                order = np.argsort(drawn, kind="stable")[:SAMPLE_STRINGS]
                draws[kind], letters[kind] = drawn[order], np.concatenate([letters[kind], rows])[order]
    for kind in range(2):
        rows = pa.array([x.tobytes() for x in letters[kind]], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(draws[kind]), rows, pa.array(np.full(len(rows), kind), pa.int32())], ["draw", "letters", "wanted"])


def find_secrets(docs: DataFrame, network: Network | None) -> DataFrame:
    """doc_id and spans of every document: kind, start and end (code points, end exclusive), probability (1 for rules).

    Spans are in order of start and kind. Those of kind "model" are what the network adds.
    """
    return docs.select("doc_id", "text").mapInArrow(partial(_find_batches, network), f"doc_id long, spans {SPAN}")


def chunk_secrets(chunk: ta.TextChunk, network: Network | None) -> tuple[np.ndarray, np.ndarray]:
    """Rows (document, kind, start, end in code points of the document) in order, and their probabilities."""
    rows, _ = rule_findings(chunk)
    sure = np.ones(len(rows))
    if network is not None and len(strings := other_strings(chunk, rows)):
        letters, owner = windows(chunk, strings)
        best = np.zeros(len(strings))
        np.maximum.at(best, owner, network.probability(letters))
        added = best >= network.threshold
        rows = np.concatenate([rows, np.column_stack([np.full(added.sum(), 3), strings[added]])])
        sure = np.concatenate([sure, best[added]])
        order = np.lexsort((rows[:, 0], rows[:, 1]))
        rows, sure = rows[order], sure[order]
    points = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
    doc = np.searchsorted(chunk.bounds, rows[:, 1], "right") - 1
    return np.column_stack([doc, rows[:, 0], points[rows[:, 1:]] - points[chunk.bounds[doc]][:, None]]), sure


def _find_batches(network: Network | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])
    for batch in batches:
        for chunk in ta.text_chunks(batch.column(1)):
            rows, sure = chunk_secrets(chunk, network)
            spans = pa.StructArray.from_arrays([pa.array(np.array(KINDS, object)[rows[:, 1]], pa.string()), pa.array(rows[:, 2]), pa.array(rows[:, 3]), pa.array(sure)], fields=list(kind))
            bounds = np.searchsorted(rows[:, 0], np.arange(len(chunk) + 1))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)], ["doc_id", "spans"])


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: findings of each rule, a digest of their places, and the places of all findings as text."""
    found = find_secrets(docs, train(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    rules = F.filter("spans", lambda x: x["kind"] != KINDS[3])
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(rules), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with all their columns and `mark` in place of every secret; n_chars, if there is one, is brought up to date."""
    clean = docs.mapInArrow(partial(_redact_batches, train(docs), mark), docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def _redact_batches(network: Network | None, mark: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.schema.get_field_index("text")
        for chunk in ta.text_chunks(batch.column(column)):
            part = batch.slice(chunk.first, len(chunk))
            rows, _ = chunk_secrets(chunk, network)
            texts = part.column(column).to_pylist() if len(rows) else []
            for doc in np.unique(rows[:, 0]).tolist():
                text, out, done = texts[doc], [], 0
                for start, end in rows[rows[:, 0] == doc][:, 2:].tolist():
                    if start >= done:
                        out += [text[done:start], mark]
                    done = max(done, end)
                texts[doc] = "".join([*out, text[done:]])
            yield part.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type)) if len(rows) else part
