"""Mixing sources to target weights along a training run.

Each source has a weight that moves in a straight line from a start to an
end value while training progresses from 0 to 1.  The integral of that
schedule sets the source's share of all words; inverting its cumulative
demand turns a word's place in the source's stream into the moment of
training at which it is read.  Sorting by that moment gives the training
order.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.words import WORD_PATTERN
from starmart.sources.workspace import materialize

# (start, end) weights, dealt to the sources in code-point order, null last, and repeated.
SCHEDULES = ((2.0, 4.0), (1.5, 0.5), (2.0, 2.0))
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES,
                   total_share: float = TOTAL_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add each source's number, schedule and target words to ``sizes`` (source, source_size).

    Targets follow the schedules' integrals and add up to ``total_share`` of
    all words; no target passes ``max_repeats`` times its source's words,
    and what a full source leaves goes to the others by weight.  There is
    one row per source, and that table is ordered in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ramp = F.element_at(F.array(*[F.struct(F.lit(float(a)).alias("first"), F.lit(float(b)).alias("last"))
                                  for a, b in schedules]), F.col("source_no") % len(schedules) + 1)
    weighed = (sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
                    .withColumn("ramp", ramp)
                    .withColumn("weight", (F.col("ramp.first") + F.col("ramp.last")) / 2)
                    .withColumn("most", F.col("source_size") * max_repeats))
    # Sources fill up in this order.  Counting all before one as full, the rest share at the
    # level computed there; it rises while sources are full and falls after, so the largest holds.
    fill = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * total_share
    return (weighed.withColumn("level", (total - full) / left)
                   .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
                   .select("source", "source_no", "source_size", "ramp", "target"))


def moment(share: Column, ramp: str = "ramp") -> Column:
    """When (0 to 1) a source whose weight runs from first to last has delivered ``share`` of its target."""
    first, last = F.col(f"{ramp}.first"), F.col(f"{ramp}.last")
    return share * (first + last) / (first + F.sqrt(first * first + (last * last - first * first) * share))


def mixing_plan(sized: DataFrame, max_repeats: float = MAX_REPEATS, **options) -> DataFrame:
    """What the mix takes of each document in ``sized`` (key, source, size).

    Returns one row per distinct (source, key) with source_size, target and
    ``passes``: for every pass over the source that reaches the document,
    its moment of training and the fraction of it that is read.  Documents
    of a source are laid end to end in an order drawn from a hash of the
    key, and passes repeat until the target is met, so only the document at
    the very end is read in part.  Rows repeating a key share one place.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, max_repeats=max_repeats, **options), "targets")
    runs = sized.groupBy("source", "key").agg(F.sum("size").alias("words")).alias("r")
    numbered = (runs.join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
                    .select("source_no", "key", "words"))
    order = ["source_no", F.xxhash64("key"), "key"]
    parts = int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = numbered.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged = materialize(ranged.withColumn("place", F.monotonically_increasing_id()), "ranged")
    ranged = ranged.withColumn("part", F.shiftright("place", 33))  # the id holds the partition above bit 33
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("source_no", "part").agg(F.sum("words").alias("words"))
                     .select("source_no", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("source_no", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = (ranged.withColumn("ahead", F.coalesce(F.sum("words").over(within), F.lit(0)))
                    .join(offsets, ["source_no", "part"]).join(targets, "source_no"))
    passes = []
    for k in range(ceil(max_repeats)):
        start = F.col("offset") + F.col("ahead") + F.col("source_size") * k
        read = F.least(F.floor("target") - start, F.col("words"))
        passes.append(F.when((read > 0), F.struct(moment(start / F.col("target")).alias("moment"),
                                                  F.lit(k).alias("pass"), (read / F.col("words")).alias("part"))))
    return placed.select("source", "key", "source_size", "target", F.array_compact(F.array(*passes)).alias("passes"))


def _planned(rows: DataFrame, sized: DataFrame, options: dict) -> DataFrame:
    plan = mixing_plan(sized, **options).alias("p")
    return rows.alias("d").join(plan, F.col("d.key").eqNullSafe(F.col("p.key"))
                                & F.col("d.source").eqNullSafe(F.col("p.source"))).drop(F.col("p.key"), F.col("p.source"))


def mix_report(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
               **options) -> DataFrame:
    """(key, size, source_size, target, taken, position) per row of ``docs``, in training order.

    ``taken`` counts the words the mix reads, repeats included; ``position``
    is the document's first moment of training, null if it is never read.
    Null texts have no words and are never read; rows with a null source
    form a source of their own.
    """
    sized = materialize(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                                    word_count(text).alias("size")), "sizes")
    taken = F.aggregate("passes", F.lit(0).cast("long"),
                        lambda n, p: n + F.round(p["part"] * F.col("size")).cast("long"))
    return (_planned(sized, sized, options)
            .select(F.col("key").alias(key), "size", "source_size", "target", taken.alias("taken"),
                    F.array_min("passes")["moment"].alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), key))


def mix_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                  **options) -> DataFrame:
    """The training stream: whole rows of ``docs``, repeated as often as the mix reads them, in training order.

    A document that the mix reads in part is kept if at least half of it is read.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(key).alias("key"), F.col(source).alias("source"))
    sized = materialize(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                                    word_count(text).alias("size")), "sizes")
    read = _planned(rows, sized, options).select("row", F.explode("passes").alias("p")).where("p.part >= 0.5")
    return read.orderBy("p.moment", f"row.{key}").select("row.*")
