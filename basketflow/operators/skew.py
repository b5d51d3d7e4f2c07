"""Equi-joins in which a few keys hold a large share of the rows.

A shared kiosk account or a best-selling item would put all its rows into one
task. Such keys are counted first; there can't be more than SLICES of them.
Their rows are dealt to several slices by a hash of the whole row, and the
other side's rows of these keys are repeated once a slice. All other keys join
as usual, in the same single join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICES = 256  # a key is heavy if it holds more than a share of 1 / SLICES of all rows


def heavy_keys(rows: DataFrame, key: str, slices: int = SLICES) -> DataFrame | None:
    """Keys with more than 1 / slices of the rows and the number of slices each needs; None if there are none."""
    total = rows.count()
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    found = counts.where(F.col("n") * slices > total).collect() if total > slices else []  # fewer than `slices` keys
    if not found:
        return None
    sized = [(row[key], -(-row.n * slices // total)) for row in found]
    return rows.sparkSession.createDataFrame(sized, f"{key} {rows.schema[key].dataType.simpleString()}, _slices int")


def join_sliced(left: DataFrame, right: DataFrame, key: str, heavy: DataFrame | None, how: str = "left") -> DataFrame:
    """``left.join(right, key, how)`` for an inner or left join, with the rows of ``heavy`` keys spread over tasks."""
    if how not in ("left", "inner"):
        raise ValueError(f"only left and inner joins can be sliced, not {how}")
    if heavy is None:
        return left.join(right, key, how)
    small = F.broadcast(heavy)  # at most SLICES keys
    slices = F.coalesce("_slices", F.lit(1))
    dealt = left.withColumn("_row", F.xxhash64(*left.columns)).join(small, key, "left")
    dealt = dealt.withColumn("_slice", F.pmod("_row", slices).cast("int")).drop("_row", "_slices")
    repeated = right.join(small, key, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), slices - 1))).drop("_slices")
    return dealt.join(repeated, [key, "_slice"], how).drop("_slice")
