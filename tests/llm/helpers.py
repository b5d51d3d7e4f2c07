"""Small made-up documents with odd rows, shared by the tests of the text jobs."""

import random
import re

from pyspark.sql import types as T

WORD = re.compile("[^\x20\x09-\x0d]+")

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()), T.StructField("score", T.StringType()),
])


def prose(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiou rstlnm".replace(" ", ""), k=2 + int(x) % 7)) + ("." if x % 9 == 0 else "") for x in (rng.randrange(vocabulary) for _ in range(n)))


# Deliberately odd texts: nulls, only white space, control characters, long runs, other scripts, broken-looking strings.
ODD = [
    None, "", " ", "   ", "\n", "a", "a  b\t\tc \n", "\x00 null byte", "é é 日本語 テスト 你好", "😀😀 x", "a" * 5000, "ab" * 700 + " x", "    " * 30 + "x",
    "don't they'll 's 're'd I'M", "<|endoftext|> x <|endoftext|>", "▁▁ word ▁", "　wide\xa0space", "<s> </s> <0x0A> <unk>", "\r\n\x0b\x0c", "one two three four",
]


def documents(spark, texts, **columns):
    """Documents 0, 1, 2 ... with the given texts; `score` is an extra column whose name also occurs in results."""
    rows = [(i, t, "en", columns.get("source", lambda i: f"src{i % 3}")(i), len(t or ""), "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)
