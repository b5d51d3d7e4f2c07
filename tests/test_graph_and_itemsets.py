"""Graph, itemset and rule queries checked against brute-force computations."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from basketflow.operators import baskets, graph


def brute_pairs(bsk):
    counts = defaultdict(int)
    for items in bsk.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    return counts


def test_large_basket_is_split_and_exact(spark):
    # Made-up baskets: one bot-like session with 300 items plus small sessions sharing some of them.
    rows = [("BOT", f"ITEM_{i}") for i in range(300)]
    rows += [(f"S{j}", f"ITEM_{(j * 7 + d) % 320}") for j in range(40) for d in range(4)]
    df = spark.createDataFrame(rows, "session_id string, item_id string").distinct()
    bsk = defaultdict(set)
    for s, i in rows:
        bsk[s].add(i)
    got = baskets.basket_pairs(df, bucket_items=16).groupBy("item_1", "item_2").count().collect()
    assert {(r.item_1, r.item_2): r["count"] for r in got} == brute_pairs(bsk)
