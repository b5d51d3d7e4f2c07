"""Token counts of a byte-level BPE tokenizer from finite-state transducers, without making the tokens.

Two deterministic transducers read a text one after the other.

The splitter cuts it into the parts that BPE treats separately. Its eight
states read characters by class; a transition says whether a new part begins.
A text is read in many stretches at once: each stretch first gives its state
map (where it ends for each state it could begin in), the maps are composed in
a parallel prefix scan, and then every stretch knows the state it begins in.

The counter reads the bytes of a part. Each transition carries the change in
the number of tokens, so a part's count is the sum along its path. A state
holds what later bytes can still alter: the open beginnings of a longer token,
with the token before each. States and transitions are compiled when a text
first needs them and kept by the worker, up to a bound, after which the tables
start afresh. All different parts of a chunk walk through it together.

A null text counts as an empty one and has no tokens. Texts are read whole;
repeated rows are counted separately; columns other than doc_id and text are
ignored.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketflow.llm import textarrays as ta

CHUNK_BYTES = 2 << 20
STRETCH = 64  # characters that one state map covers
MAX_TRANSITIONS = 400_000  # kept by a worker; about 300 bytes each

# Character classes that the splitter reads. An apostrophe that a contraction follows, and white space
# before a word, are told apart by looking ahead, so that the transducer never has to go back.
LETTER, NUMBER, OTHER, SHORT, LONG, JOINING_SPACE, LAST_SPACE, SPACE, END, SPECIAL, SPECIAL_REST = range(11)
# Its states: what the last character was, or how many characters of a contraction are left.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINING, IN_SPACES, ONE_LEFT, TWO_LEFT = range(8)


@cache
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    import regex

    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        for found in regex.finditer(pattern, every):
            classes[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    return classes


@cache
def splitter() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a part begins at the character read, by character class and state."""
    follow, begins = np.zeros((11, 8), np.uint8), np.ones((11, 8), bool)
    for kind, inside in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS)):
        follow[kind] = inside
        begins[kind, [inside, JOINING]] = False
    for kind, left in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
        follow[kind] = left
        follow[kind, [IN_OTHERS, JOINING]] = IN_OTHERS
        begins[kind, [IN_OTHERS, JOINING]] = False
    follow[:3, ONE_LEFT], follow[:3, TWO_LEFT] = FRESH, ONE_LEFT
    begins[:3, [ONE_LEFT, TWO_LEFT]] = False
    follow[JOINING_SPACE], follow[LAST_SPACE], follow[SPACE] = JOINING, FRESH, IN_SPACES
    begins[SPACE, IN_SPACES] = False
    follow[[END, SPECIAL, SPECIAL_REST]] = FRESH
    begins[SPECIAL_REST] = False
    return follow, begins


def part_begins(kinds: np.ndarray) -> np.ndarray:
    """True for each character that begins a part."""
    follow, begins = splitter()
    columns = -(-len(kinds) // STRETCH)
    padded = np.full(columns * STRETCH, END, np.uint8)
    padded[: len(kinds)] = kinds
    rows = np.ascontiguousarray(padded.reshape(columns, STRETCH).T)
    flat = follow.ravel()
    maps = np.tile(np.arange(8, dtype=np.uint8), (columns, 1))
    for row in rows:
        maps = flat[(row.astype(np.uint16) << 3)[:, None] + maps]
    width = 1
    while width < columns:  # after each round a map covers twice as many stretches
        maps[width:] = np.take_along_axis(maps[width:], maps[:-width], 1)
        width *= 2
    state = np.zeros(columns, np.uint8)
    state[1:] = maps[:-1, FRESH]
    out = np.empty(rows.shape, bool)
    for k, row in enumerate(rows):
        at = (row.astype(np.uint16) << 3) + state
        out[k], state = begins.ravel()[at], flat[at]
    return out.T.ravel()[: len(kinds)]


class TokenCounter:
    """The counting transducer of one vocabulary, compiled as texts need it."""

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        model, before = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or before != {**before, "type": "ByteLevel", "add_prefix_space": False, "use_regex": True} or spec["normalizer"] or model["ignore_merges"] or model["dropout"]:
            raise ValueError("only byte-level BPE without normalisation or added spaces is supported")
        self.special = [x["content"] for x in spec["added_tokens"]]
        if any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in spec["added_tokens"]):
            raise ValueError("special tokens that take in their surroundings are not supported")
        # Printable characters stand for themselves, the other bytes for characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
        coded = {t: bytes(byte_of[c] for c in t) for t in model["vocab"] if all(c in byte_of for c in t)}
        self.ids = {b: model["vocab"][t] for t, b in coded.items()}
        self.bytes_of = {i: b for b, i in self.ids.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = {(self.ids[coded[a]], self.ids[coded[b]]): (rank, self.ids[coded[a + b]]) for rank, (a, b) in enumerate(merges)}
        self.child: dict[int, int] = {}  # of node * 256 + byte, in the tree of all tokens
        self.token: list[int] = [-1]
        self.inner: list[bool] = [False]
        for word, i in self.ids.items():
            node = 0
            for b in word:
                self.inner[node] = True
                if (step := node << 8 | b) not in self.child:
                    self.child[step] = len(self.token)
                    self.token.append(-1)
                    self.inner.append(False)
                node = self.child[step]
            self.token[node] = i
        self.fits: dict[tuple[int, int], bool] = {}
        self.clear()

    def clear(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.numbers, self.steps = [start], {start: 0}, {}

    def stay_apart(self, left: int, right: int) -> bool:
        """True if BPE leaves these two tokens as they are when one follows the other; left -1: at the beginning."""
        if (known := self.fits.get((left, right))) is None:
            text = (self.bytes_of[left] if left >= 0 else b"") + self.bytes_of[right]
            ids = [self.ids[bytes([b])] for b in text]
            while pairs := [(*self.merges[p], k) for k, p in enumerate(zip(ids, ids[1:], strict=False)) if p in self.merges]:
                _, made, k = min(pairs, key=lambda x: (x[0], x[2]))
                ids[k : k + 2] = [made]
            known = self.fits[left, right] = ids == ([left, right] if left >= 0 else [right])
        return known

    def compile(self, step: int) -> int:
        """The transition for state * 256 + byte, as next state * 256 + 128 + change in the number of tokens.

        A state lists its open beginnings: the node of the token tree that the
        bytes since then lead to, the token before, and the number of tokens
        up to there less that of the whole text.
        """
        byte, grown, last, change = step & 255, [], -1, 0
        for node, before, count in self.states[step >> 8]:
            if (child := self.child.get(node << 8 | byte)) is None:
                continue
            if last < 0 and (token := self.token[child]) >= 0 and self.stay_apart(before, token):
                last, change = token, count + 1  # exactly one token can end here
            if self.inner[child]:
                grown.append((child, before, count))
        state = (*((node, before, count - change) for node, before, count in grown), (0, last, 0))
        if (number := self.numbers.get(state)) is None:
            number = self.numbers[state] = len(self.states)
            self.states.append(state)
        return number << 8 | change + 128

    def count(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tokens of each part data[start : start + size]."""
        order = np.argsort(-sizes, kind="stable")
        starts, lengths = starts[order], sizes[order]
        state, total = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        if len(self.steps) > MAX_TRANSITIONS:
            self.clear()
        for k in range(int(lengths[0]) if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -k))  # parts longer than k
            steps, place = np.unique(state[:n] << 8 | data[starts[:n] + k], return_inverse=True)
            known = [self.steps.get(s, -1) for s in steps.tolist()]
            for i, s in enumerate(steps.tolist()):
                if known[i] < 0:
                    known[i] = self.steps[s] = self.compile(s)
            taken = np.array(known)[place]
            state[:n] = taken >> 8
            total[:n] += (taken & 255) - 128
        out = np.empty(len(starts), np.int64)
        out[order] = total
        return out


@cache
def load_counter(tokenizer: bytes) -> TokenCounter:
    """A tokenizer's transducer, shared by the tasks of a worker."""
    return TokenCounter(tokenizer)


def count_chunk(counter: TokenCounter, chunk: ta.TextChunk) -> np.ndarray:
    """Tokens of each document of a chunk."""
    text = chunk.data.tobytes().decode()
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lead = np.flatnonzero((chunk.data & 0xC0) != 0x80)  # the first byte of each character
    kinds = character_classes()[points]
    ends = np.searchsorted(lead, chunk.bounds[1:] - 1)
    kinds[ends] = END
    for special in counter.special:
        for found in re.finditer(re.escape(special), text):
            kinds[found.start()], kinds[found.start() + 1 : found.end()] = SPECIAL, SPECIAL_REST

    follows = np.append(kinds[1:], END)
    before_word = (kinds == SPACE) & (follows <= OTHER)
    mark = np.flatnonzero((points == ord("'")) & (kinds == OTHER))
    one, two = (np.append(points, [0, 0])[mark + k] for k in (1, 2))
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    kinds[before_word] = np.where(points[before_word] == 0x20, JOINING_SPACE, LAST_SPACE)
    kinds[mark[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    kinds[mark[np.any([(one == a) & (two == b) for a, b in pairs], 0)]] = LONG

    begins = part_begins(kinds)
    begins[ends] = True  # the line break after each document ends its last part and is no part itself
    starts = np.flatnonzero(begins)
    is_part = kinds[starts] != END
    stops = lead[np.append(starts[1:], starts[-1])][is_part]
    is_special = (kinds[starts] == SPECIAL)[is_part]
    starts = lead[starts[is_part]]

    _, pick, part = np.unique(ta.SpanHasher(chunk.data)(starts, stops), return_index=True, return_inverse=True)
    counts = counter.count(chunk.data, starts[pick], (stops - starts)[pick])[part]
    counts[is_special] = 1
    return ta.sums_by_document(counts, np.searchsorted(starts, chunk.bounds))


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens) of every document."""
    with open(tokenizer_path, "rb") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(partial(_count_batches, tokenizer, limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def _count_batches(tokenizer, limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ta.text_chunks(batch.column(1), CHUNK_BYTES):
            tokens = count_chunk(load_counter(tokenizer.value), chunk)
            arrays = [batch.column(0).slice(chunk.first, len(chunk)), *map(pa.array, (np.diff(chunk.bounds) - 1, tokens, tokens > limit))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_tokens", "over_limit"])
