"""Token counts and SentencePiece ids compared with the libraries' own, text by text."""

import hashlib
import os
import random

import pytest

from basketflow.llm import pieces, token_counts
from tests.llm.helpers import ODD, documents, prose, rows_of

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    mixed = ["".join(rng.choices(" '▁aeinstrhlo\nTé.,!0189日vm", k=rng.randrange(200))) for _ in range(400)]
    return [*ODD, *ODD, *mixed, prose(1, 30_000), prose(2, 300)]


def test_token_counts_match_the_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    sizes = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    expected = sorted(((i, len((t or "").encode()), n, n > 1024) for i, (t, n) in enumerate(zip(texts, sizes, strict=True))), key=repr)
    assert rows_of(token_counts.token_counts(documents(spark, texts), path), "doc_id", "n_bytes", "n_tokens", "over_limit") == expected


def test_transducer_starts_afresh_when_full(monkeypatch, texts):
    import pyarrow as pa

    from basketflow.llm.textarrays import text_chunks

    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), "rb") as file:
        counter = token_counts.TokenCounter(file.read())
    whole = [token_counts.count_chunk(counter, c).tolist() for c in text_chunks(pa.array(texts))]
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 10)
    assert [token_counts.count_chunk(counter, c).tolist() for c in text_chunks(pa.array(texts))] == whole
    assert len(counter.steps) > 10


def test_pieces_match_the_library_and_decode(spark, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    ids = [library.encode(t or "") for t in texts]
    docs = documents(spark, texts)
    encoded = pieces.encode(docs, path)
    assert rows_of(encoded, "doc_id", "ids") == sorted(enumerate(ids), key=repr)
    assert rows_of(pieces.decode(encoded, path), "doc_id", "text") == sorted(((i, library.decode(x)) for i, x in enumerate(ids)), key=repr)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [(i, len(x), digest(",".join(map(str, x))), digest(library.decode(x))) for i, x in enumerate(ids)]
    assert rows_of(pieces.round_trip(docs, path), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected, key=repr)


def test_invalid_bytes_decode_like_the_library():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        model = pieces.PieceModel(file.read())
    for ids in ([3 + 0xE6, 3 + 0x97], [3 + 0xFF, 300, 3 + 0x80], [1, 300, 2]):
        assert pieces.decode_ids(model, ids) == library.decode(ids)


def test_no_documents(spark):
    docs = documents(spark, [])
    assert token_counts.token_counts(docs, os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
    assert pieces.encode(docs, os.path.join(FOLDER, "piece_bpe_32k.model")).count() == 0
