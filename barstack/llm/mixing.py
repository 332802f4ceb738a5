"""Mix sources of documents to target weights by capped water-filling.

Each source is to give words in proportion to its weight, but no more than ``most_epochs``
times what it has. Sources above that are clamped, and what they can't give is shared among
the rest by weight, until none is above. A source's target is then met by whole repetitions
of all its documents and one more copy of a seeded part of them.

The part is found without sorting a source: documents are ordered by a seeded hash of their
id, word counts are summed per source and range of hashes, and only the range in which the
sum reaches the target is ordered in full. The result is one small row per source, so the
documents themselves are never shuffled. Every stage is a Spark aggregate or window, and one
source may hold any share of the rows.

Defined cases: null ``source`` is a source of its own; a null or empty text has size 0 and is
repeated like the others; a source without words has target 0 and gets no copy. Rows that
repeat a ``doc_id`` are taken alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barstack.llm import tables

WORD = r"[^\x20\x09-\x0D]+"
#: Word counts are summed per source for ranges of hashes that share this many leading bits.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def seeded_order(seed: int) -> Column:
    """Where a document stands in its source's random order: 63 bits, from 0."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Give sources in code-point order, null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def tempered_weights(sources: DataFrame, power: float = 0.8) -> DataFrame:
    """Weigh sources by a power of their size below 1, which lifts small sources."""
    return sources.withColumn("weight", F.pow(F.greatest("source_size", F.lit(1)), F.lit(power)))


def targets(sources: DataFrame, share: float, most_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Sources in the order of size to weight are clamped up to some place. Up to there an even
    share of what the earlier ones leave is above a source's cap; from there on that share holds.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    spent = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * share - spent) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    clamped = F.col("level") * F.col("weight") >= F.col("cap")
    return (
        sources.withColumn("cap", F.col("source_size") * F.lit(most_epochs))
        .withColumn("level", level)
        .withColumn("shared", F.max(F.when(~clamped, F.col("level"))).over(everything))
        .select("source", "source_size", F.when(clamped, F.col("cap")).otherwise(F.col("shared") * F.col("weight")).alias("target"))
    )


def plan(sized: DataFrame, weigh=cyclic_weights, share: float = 1.5, most_epochs: float = 2.0) -> DataFrame:
    """One row per source: ``target``, ``whole`` repetitions and ``cut``, the last place of which one more copy is taken.

    ``sized`` is a written table of ``source``, ``size`` and ``place`` (see ``seeded_order``).
    """
    totals = weigh(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    aims = targets(totals, share, most_epochs).withColumn("whole", whole)
    aims = tables.written(aims.withColumn("more", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")

    ranged = sized.where("size > 0").withColumn("range", F.shiftright("place", 63 - RANGE_BITS))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    summed = sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    of = aims.select(F.col("source").alias("of"), "more")
    last = summed.join(tables.small(of), F.col("source").eqNullSafe(F.col("of"))).where("before < more and before + words >= more")
    last = tables.written(last.select("of", F.col("range").alias("last"), "before", "more"), "mix-last-range")

    inside = ranged.join(tables.small(last), F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("last")))
    up_to = Window.partitionBy("of").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(up_to) - F.col("size") / 2
    taken = inside.select("of", "last", "place", (middle <= F.col("more")).alias("fits"))
    first_place = F.shiftleft(F.min("last"), 63 - RANGE_BITS)
    cuts = taken.groupBy("of").agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("place"))), first_place - 1).alias("cut"))
    joined = aims.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
    return tables.written(joined.select("source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")), "mix-plan")


def _planned(docs: DataFrame, plan_rows: DataFrame, place: Column) -> DataFrame:
    """``docs`` with their source's row of the plan as ``_plan`` and the times the mix takes each as ``_copies``."""
    rows = tables.small(plan_rows.select(F.struct("*").alias("_plan")))
    copies = F.col("_plan.whole") + (place <= F.col("_plan.cut")).cast("int")
    return docs.join(rows, docs["source"].eqNullSafe(F.col("_plan.source"))).withColumn("_copies", copies)


def mix(docs: DataFrame, weigh=tempered_weights, seed: int = 17, share: float = 1.5, most_epochs: float = 2.0) -> DataFrame:
    """``docs`` with each row as often as the mix takes it."""
    order = seeded_order(seed)
    sized = tables.written(docs.select("source", order.alias("place"), word_count(F.col("text")).alias("size")), "mix-sizes")
    return _planned(docs, plan(sized, weigh, share, most_epochs), order).where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 150% of all words takes, with sources weighed 3, 1, 2 in turn."""
    docs = tables.documents(spark, folder)
    sized = tables.written(docs.select("doc_id", "source", seeded_order(17).alias("place"), word_count(F.col("text")).alias("size")), "mix-sizes")
    planned = _planned(sized, plan(sized), F.col("place"))
    return planned.select("doc_id", "size", "_plan.source_size", "_plan.target", (F.col("size") * F.col("_copies")).alias("taken"))
