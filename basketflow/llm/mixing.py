"""Mix the sources of a corpus to target weights by weighted fair queueing.

Each source is a queue of its documents in random but fixed order, and can be
read twice. A document's virtual finish time is the number of its source's
words up to its end, divided by the source's target. Served in the order of
these times, the sources advance at the speed of their targets, and because
the targets sum up to the budget, it is used up at time 1 in every queue.

A null text has no words. Sources are equal if their text is; null is a source
of its own. Repeated rows are documents of their own. Without any words all
targets are 0. Columns other than doc_id, source and text are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.sources.tables import shared_dir

WEIGHTS = (3, 1, 2)  # of the sources in the order of their names, over and over
BUDGET = 1.5  # words of the mix per word of the corpus
MAX_PASSES = 2  # how often a source may be read
ROWS_PER_STRETCH = 2000  # of a queue, ordered in one piece

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, max_passes: int = MAX_PASSES) -> DataFrame:
    """source, source_size and target of each source: shares of the budget by weight, none above max_passes times its size.

    What a source cannot take goes to the others by weight. Ordered by size
    per weight, the sources that are full come first; the others share the
    rest evenly per weight. One row per source goes into the ordering.
    """
    full = Window.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    sources = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("full_at", max_passes * F.col("source_size") / F.col("weight"))
        .withColumn("rest", budget * F.sum("source_size").over(everything) - max_passes * F.coalesce(F.sum("source_size").over(full), F.lit(0)))
        .withColumn("level", F.col("rest") / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0))))
    )
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))).over(everything)["level"]
    most = (max_passes * F.col("source_size")).cast("double")
    return sources.select("source", "source_size", F.coalesce(F.least(most, level * F.col("weight")), most).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, max_passes: int = MAX_PASSES, seed: int = 17) -> DataFrame:
    """One row per document, in the order in which the mix first serves it.

    doc_id, size (words), source_size, target (of its source), taken (words
    that the mix takes from it, over all passes), finish_time, and finish_times
    of all passes. The mix is over at time 1; a document that is being served
    then is taken in part.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1).alias("turn"),
    ).checkpoint()  # the texts are read once
    bits = max(0, (sized.count() // ROWS_PER_STRETCH).bit_length())
    sized = sized.withColumn("stretch", F.shiftright("turn", 63 - bits))

    # A queue's running total: that of its earlier stretches, then that within the stretch. A large source has many.
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = sized.groupBy("source", "stretch").agg(F.sum("size").alias("words")).select("source", "stretch", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    queues = stretches.alias("s").join(source_targets(sized, weights, budget, max_passes).alias("t"), F.expr("s.source <=> t.source")).select("s.*", "source_size", "target")
    within = Window.partitionBy("d.source", "d.stretch").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    served = sized.alias("d").join(queues.alias("q"), F.expr("d.source <=> q.source AND d.stretch = q.stretch")).select(
        "doc_id", "size", "source_size", "target", (F.col("before") + F.sum("size").over(within)).alias("end"))
    ends = [k * F.col("source_size") + F.col("end") for k in range(max_passes)]
    times = [F.coalesce(F.try_divide(end, F.col("target")), F.lit(0.0)) for end in ends]
    # What is finished by time 1 is taken whole; of the document being served then, what was served of it.
    taken = sum(
        F.when((time <= 1) & (F.col("target") > 0), F.col("size")).otherwise(F.greatest(F.lit(0), F.floor("target") - (end - F.col("size"))))
        for time, end in zip(times, ends, strict=True)
    )
    return served.select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), times[0].alias("finish_time"), F.array(*times).alias("finish_times")
    ).orderBy("finish_time", "doc_id")


def serve_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns; one that is read twice comes twice.

    The last document that a source gives comes whole if at least half of it is
    taken, and else not at all. Repeated rows, and documents without an id, are
    served alike.
    """
    # Half of a document is served half its own time before it is finished.
    half = F.try_divide(F.col("size") / 2, F.col("target"))
    copies = F.when(F.col("size") > 0, F.size(F.filter("finish_times", lambda time: time - half <= 1))).otherwise(0)
    served = mix_sources(docs, **options).groupBy("doc_id").agg(F.max(copies).alias("copies")).where("copies > 0")
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # keeps the columns of the documents apart from others
    joined = rows.join(served, F.expr("row.doc_id <=> doc_id")).select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return joined.select("row.*")
