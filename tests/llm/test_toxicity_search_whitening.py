"""Toxicity on held-out texts, word search against a full search, whitening against plain linear algebra."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from basketflow.llm import lexical_search, toxicity, whitening
from tests.llm.helpers import ODD, documents, prose

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(docs, items, k):
    """Every document scored for every item, in plain Python."""
    held = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs if doc_id is not None]
    held = [(doc_id, terms) for doc_id, terms in held if terms]
    n, length = len(held), sum(sum(terms.values()) for _, terms in held)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, terms in held:
            score = 0
            for term in set(TERM.findall((text or "").translate(LOWER))) & set(terms):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in t for _, t in held) + 1)))
                norm = 10 + 90 * sum(terms.values()) * n // length
                score += weight * (10**9 * terms[term] // (1000 * terms[term] + 8 * norm))
            scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(found)


@pytest.mark.parametrize("cells, passes", [(1 << 23, 1024), (600, 2)])
def test_search_equals_full_search(spark, monkeypatch, cells, passes):
    monkeypatch.setattr(lexical_search, "SHARD_CELLS", cells)
    monkeypatch.setattr(lexical_search, "QUERIES_A_PASS", passes)
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    copies = [prose(3, 30)] * 40  # ties at every rank
    texts = ODD + copies + [prose(k, 5 + k % 60) for k in range(200)] + [" ".join(prose(k, 40) for k in range(300, 330)), "A" * 3000 + " ÉCOLE école"]
    items = [(k, prose(k, 30)) for k in range(3, 9)] + [(20, None), (21, ""), (22, "École, É A日本語 日本語 one ONE"), (23, "unheard of"), (24, prose(400, 20))]
    queries = spark.createDataFrame([(*item, "extra") for item in items + items[:2]], "item_id long, text string, score string")
    for k in (1, 10):
        got = sorted(tuple(r) for r in lexical_search.rank_documents(documents(spark, texts), queries, k).collect())
        assert got == ranked(enumerate(texts), items, k)


def test_search_on_odd_tables(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red fox"), (2, "blue")], "doc_id long, text string")
    queries = spark.createDataFrame([(7, "fox")], "item_id long, text string")
    found = lexical_search.rank_documents(docs, queries).collect()
    assert [(r.rank, r.doc_id) for r in found] == [(1, 1), (2, 1)]
    assert lexical_search.rank_documents(docs.limit(0), queries).collect() == []
    assert lexical_search.rank_documents(docs, queries.limit(0)).collect() == []


VECTORS = "vec_id long, embedding array<float>, component string"


def test_whitening_equals_plain_algebra(spark):
    rng = np.random.default_rng(3)
    drawn = (rng.standard_normal((300, 6)) * [3, 2, 1.5, 1, 0.5, 0.1] + 40).astype(np.float32)
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(drawn)] + [(5, drawn[5].tolist(), "extra")] + [(400 + i, drawn[7].tolist(), "extra") for i in range(50)]
    odd = [(900, None, "x"), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (902, [float("nan")] * 6, "x"), (903, [float("-inf")] * 6, "x")]
    short = [(500, [40.0, 40.0], "x"), (501, [40.0, 40.0, 0.0], "x"), (502, [], "x")]
    got = whitening.whiten(spark.createDataFrame(rows + odd + short, VECTORS), 4).toPandas()
    x = {i: [math.floor(256 * float(c)) for c in v] + [0] * (6 - len(v)) for i, v, _ in rows + short}
    fit = np.array(sorted(set(map(tuple, x.values()))), float)
    n, mean = len(fit), fit.mean(0)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    assert len(got) == 4 * len(rows + short) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    sums = [int(s) for s in fit.sum(0)]
    for (component, vec_id), part in got.groupby(["component", "vec_id"]):
        expected = abs((np.array(x[vec_id]) - mean) @ axes[:, -component]) / math.sqrt(values[-component])
        assert np.allclose(part.whitened.abs(), expected, atol=1e-8)
        assert np.allclose(part.explained, values[-component] / values.sum(), rtol=1e-9)
        assert {int(d) for d in part.deviation} == {sum((n * c - s) ** 2 for c, s in zip(x[vec_id], sums, strict=True))}


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [], "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]])
def test_vectors_without_spread_have_no_components(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect() == []


def test_deviation_is_exact_beyond_64_bits(spark):
    rows = [(k, [float(k) * 2**40, 0.0], "") for k in range(3)]
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect()}
    assert got == {k: (3 * k * 2**48 - 3 * 2**48) ** 2 for k in range(3)}


def test_equal_variances_and_missing_rank():
    for size, rank in ((5, 5), (6, 2), (1, 1), (9, 9)):
        factor = np.random.default_rng(size).standard_normal((size, rank))
        matrix = factor @ factor.T
        found = whitening.principal_components(matrix, size)
        assert len(found.variances) == rank
        assert np.allclose((found.axes * found.variances) @ found.axes.T, matrix)
    assert np.allclose(whitening.principal_components(np.eye(4) * 3, 4).variances, 3)


# Invented marker words stand for insults.
INSULTS = ["grobbel", "snorfik", "plurgon"]


def judged(n, seed=0):
    """Made-up prose, a fifth of it with insults or forms of them; half of the toxic texts were never confirmed."""
    rng, texts, toxic = random.Random(seed), [], []
    for k in range(n):
        words = prose(1000 + k, 20 + k % 80).split()
        toxic.append(k % 5 == 0)
        if toxic[-1]:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "s", "heit", "!"]))
        texts.append(" ".join(words))
    return texts, toxic


def test_toxic_texts_are_found_without_clean_labels(spark):
    texts, toxic = judged(1500)
    texts += [None, "", texts[0], " ".join(prose(k, 60) for k in range(5000, 5200)), " ".join([prose(k, 60) for k in range(6000, 6200)] + [INSULTS[0], INSULTS[1]])]
    labels = spark.createDataFrame([(k, 1, "extra") for k in range(1500) if toxic[k] and k % 2 == 0] + [(None, 1, ""), (99999, 1, ""), (4, None, "")], "doc_id long, toxic int, text string")
    rows = {r.doc_id: r for r in toxicity.classify(documents(spark, texts), labels, prior=0.2).collect()}
    held_out = [k for k in range(1500) if rows[k].held_out]
    assert sum(rows[k].predicted == toxic[k] for k in held_out) >= 0.97 * len(held_out) > 200
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert rows[1500].score == rows[1501].score < 0.5 and rows[1502].score == rows[0].score
    assert [rows[k].predicted for k in (1503, 1504)] == [0, 1]  # long texts, the second with two insults


def test_toxicity_without_labels_or_documents(spark):
    docs = documents(spark, ["a b", "c", None])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert len({r.score for r in toxicity.classify(docs, labels).collect()}) == 1
    assert toxicity.classify(docs.limit(0), labels).collect() == []


def test_corrected_risk_subtracts_unconfirmed_toxic_texts():
    toxic, clean = np.full(10, 3.0), np.full(90, 0.1)
    missed, wrong = toxicity.corrected_risk(toxic, np.concatenate([toxic, clean]), 0.1)
    assert np.isclose(wrong, 0.9 * clean.mean()) and np.isclose(missed, -0.1 * np.log(1 - np.exp(-3)))
