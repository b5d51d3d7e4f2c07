"""SentencePiece BPE encoding and decoding of whole batches on flat numpy arrays.

A word's symbols are merged pair by pair, best-scored pair first and leftmost
first among equals, exactly as the sentencepiece library does. All different
words of a chunk take a merge round together: find each word's best pair, merge
it, close the gaps, and go on until no word has a pair left. The text splits
into words where no piece of the vocabulary can reach across.

A null or empty text has no ids and decodes to an empty text. Texts are taken
whole; repeated rows are encoded separately; columns other than doc_id and text
are ignored.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm import textarrays as ta

SPACE = "▁"  # stands for a space inside pieces
NO_RANK = (1 << 31) - 1
NO_PAIR = NO_RANK << 32
CHUNK_BYTES = 4 << 20  # larger chunks repeat more of their words


class PieceModel:
    """Lookup arrays of a sentencepiece BPE model with byte fallback and identity normalisation.

    Symbols are numbered: the pieces by their ids, then characters that occur
    in pieces without being one. A character outside all pieces is encoded as
    its UTF-8 bytes.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm, trainer = proto.normalizer_spec, proto.trainer_spec
        kinds = type(proto.pieces[0])
        plain = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if trainer.model_type != 2 or not trainer.byte_fallback or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
            raise ValueError("only BPE models with byte fallback, a leading space and unchanged text are supported")
        if any(SPACE in p.lstrip(SPACE) for p in plain):
            raise ValueError("pieces that go on after a space are not supported")
        self.byte_ids = np.array([i for _, i in sorted((int(p.piece[3:5], 16), i) for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE)])
        symbols = dict(plain)
        for c in sorted({c for p in plain for c in p}):
            symbols.setdefault(c, len(proto.pieces) + len(symbols) - len(plain))
        self.of_char = np.full(0x110000, -1, np.int32)
        self.of_char[[ord(s) for s in symbols if len(s) == 1]] = [i for s, i in symbols.items() if len(s) == 1]
        self.merging = np.zeros(0x110000, bool)  # characters that some longer piece holds
        self.merging[[ord(c) for c in {c for p in plain if len(p) > 1 for c in p}]] = True

        order = {s: k for k, s in enumerate(sorted({proto.pieces[i].score for i in plain.values()}, reverse=True))}
        pairs = [(symbols[p[:k]], symbols[p[k:]], i) for p, i in plain.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self.n_pieces, self.n_symbols = len(proto.pieces), max(symbols.values(), default=0) + 1
        self.rank = np.full(self.n_symbols + 1, NO_RANK, np.int64)  # the last entry stands for "no piece"
        self.rank[list(plain.values())] = [order[proto.pieces[i].score] for i in plain.values()]
        self.pairs = ta.IntMap(left * self.n_symbols + right, merged)

        self.decimals = np.array([b"%d," % i for i in range(self.n_pieces)], object)
        self.texts = np.array([p.piece.replace(SPACE, " ").encode() for p in proto.pieces], object)
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self.texts[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type == kinds.CONTROL:
                self.texts[i] = b""
            elif p.type == kinds.UNKNOWN:
                self.texts[i] = (trainer.unk_surface or " ⁇ ").encode()

    def merged_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, n_symbols where there is none."""
        made = self.pairs(np.where((left < 0) | (right < 0), -2, left.astype(np.int64) * self.n_symbols + right))
        return np.where(made < 0, self.n_symbols, made)


@cache
def load_model(model: bytes) -> PieceModel:
    """A model's lookup arrays, built once in each worker."""
    return PieceModel(model)


def merge_words(model: PieceModel, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge each word's symbols until no pair is left; returns the flat symbols and their number per word.

    Symbols below 0 merge with nothing. A round merges the best pair, leftmost
    among equals, of every word that still has one. A merged pair lives on in
    its first symbol; gaps are closed once half of the words are finished.
    """
    symbols, word, at = symbols.copy(), np.repeat(np.arange(len(sizes)), sizes), np.arange(len(symbols))
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(symbols):
        size = len(symbols)
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        after, before = np.arange(1, size + 2), np.arange(-1, size)  # neighbours; `size` stands for none
        after[np.append(starts[1:], size) - 1] = size
        before[starts] = size
        made, key = np.zeros(size + 1, np.int64), np.full(size + 1, NO_PAIR, np.int64)

        def rate(i: np.ndarray) -> None:
            """The piece that each symbol makes with the next one, and its place in the order of merges."""
            i = i[i < size]
            paired = after[i] < size
            key[i[~paired]] = NO_PAIR
            i = i[paired]
            made[i] = model.merged_pairs(symbols[i], symbols[after[i]])
            key[i] = (model.rank[made[i]] << 32) | i

        rate(np.arange(size))
        gone = np.zeros(size + 1, bool)
        while True:
            best = np.minimum.reduceat(key[:-1], starts)
            going = best < NO_PAIR
            if 2 * np.count_nonzero(going) < len(starts):
                break
            i = best[going] & 0xFFFFFFFF
            j = after[i]
            symbols[i], key[j], gone[j] = made[i], NO_PAIR, True
            after[i] = after[j]
            before[after[j]] = i
            rate(before[i])
            rate(i)
        keep = ~gone[:-1]
        more = np.repeat(going, np.diff(np.append(starts, size)))
        done.append(tuple(x[keep & ~more] for x in (at, word, symbols)))
        at, word, symbols = (x[keep & more] for x in (at, word, symbols))
    if not done:
        return np.zeros(0, np.int64), np.zeros(len(sizes), np.int64)
    at, word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
    return symbols[np.argsort(at)], np.bincount(word, minlength=len(sizes))


def encode_chunk(model: PieceModel, chunk: ta.TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Flat ids of all documents of a chunk, and where each document's begin and end."""
    points = np.frombuffer(chunk.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])[chunk.bounds]
    # The line break after each document becomes the space before the next one.
    points = np.concatenate([[ord(SPACE)], points[:-1]]).astype(np.uint32)
    points[bounds[:-1]] = ord(SPACE)
    points[points == 0x20] = ord(SPACE)
    space, alone = points == ord(SPACE), ~model.merging[points]
    begins = alone.copy()
    begins[1:] |= alone[:-1] | (space[1:] & ~space[:-1])
    begins[bounds[:-1]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(points))

    _, pick, word = np.unique(ta.SpanHasher(points)(starts, ends), return_index=True, return_inverse=True)
    sizes = (ends - starts)[pick]
    flat = points[ta.flat_spans(starts[pick], sizes)]
    symbols, counts = merge_words(model, np.where(model.of_char[flat] < 0, -1 - flat.astype(np.int64), model.of_char[flat]), sizes)
    ids, counts = _with_bytes(model, symbols, counts, flat)

    first = np.concatenate([[0], np.cumsum(counts)])
    per_word = counts[word]
    empty = np.flatnonzero(np.diff(bounds) == 1)  # nothing but the added space
    before = np.searchsorted(starts, bounds)
    per_word[before[empty]] = 0
    out = ids[ta.flat_spans(first[:-1][word], per_word)]
    return out, np.concatenate([[0], np.cumsum(per_word)])[before]


def _with_bytes(model: PieceModel, symbols: np.ndarray, counts: np.ndarray, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the ids of their UTF-8 bytes in place of characters that are no piece."""
    odd = np.flatnonzero((symbols < 0) | (symbols >= model.n_pieces))
    if not len(odd):
        return symbols, counts
    chars = {i: chr(np.flatnonzero(model.of_char == i)[0]) for i in np.unique(symbols[symbols >= model.n_pieces])}
    coded = [(chars[s] if s >= 0 else chr(-1 - s)).encode() for s in symbols[odd].tolist()]
    sizes = np.ones(len(symbols), np.int64)
    sizes[odd] = [len(x) for x in coded]
    out = np.repeat(symbols, sizes)
    out[ta.flat_spans(np.concatenate([[0], np.cumsum(sizes)])[odd], sizes[odd])] = model.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
    return out, ta.sums_by_document(sizes, np.concatenate([[0], np.cumsum(counts)]))


def _one_mark_per_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one_mark_per_byte", _one_mark_per_byte)


def decode_ids(model: PieceModel, ids: np.ndarray) -> str:
    """The text of one document's ids; every byte that is no valid UTF-8 becomes a replacement mark."""
    return b"".join(model.texts[ids].tolist()).decode("utf-8", "one_mark_per_byte").removeprefix(" ")


def _ship(docs: DataFrame, model_path: str):
    with open(model_path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids (array of int) and lossless (they decode to the text) of every document; no begin or end ids, no sampling."""
    return docs.select("doc_id", "text").mapInArrow(partial(_encode_batches, _ship(docs, model_path)), "doc_id long, ids array<int>, lossless boolean")


def _encode_batches(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ta.text_chunks(batch.column(1), CHUNK_BYTES):
            own, text = load_model(model.value), chunk.data.tobytes()
            ids, bounds = encode_chunk(own, chunk)
            lossless = [decode_ids(own, ids[bounds[i] : bounds[i + 1]]).encode() == text[chunk.bounds[i] : chunk.bounds[i + 1] - 1] for i in range(len(chunk))]
            arrays = [batch.column(0).slice(chunk.first, len(chunk)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())), pa.array(lossless)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "ids", "lossless"])


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id and text from doc_id and ids; null ids give an empty text."""
    return encoded.select("doc_id", F.col("ids").cast("array<int>")).mapInArrow(partial(_decode_batches, _ship(encoded, model_path)), "doc_id long, text string")


def _decode_batches(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [decode_ids(load_model(model.value), np.array(ids or [], np.int64)) for ids in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode every document, and keep the number of ids and digests of ids and decoded text.

    Digests let two corpora or two tokenizer versions be compared without storing their ids.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(partial(_round_trip_batches, _ship(docs, model_path)), schema)


def _round_trip_batches(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ta.text_chunks(batch.column(1), CHUNK_BYTES):
            own = load_model(model.value)
            ids, bounds = encode_chunk(own, chunk)
            rows = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            numbers = [hashlib.sha256(b"".join(own.decimals[x].tolist())[:-1]).hexdigest() for x in rows]
            texts = [hashlib.sha256(decode_ids(own, x).encode()).hexdigest() for x in rows]
            arrays = [batch.column(0).slice(chunk.first, len(chunk)), pa.array(np.diff(bounds)), pa.array(numbers, pa.string()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
