"""Mixing sources to target weights by repeating or thinning their documents.

Sizes are summed per source, each source gets a target, and its rate is the
target over its size.  A document is taken floor(rate) times, plus once more
with the probability of the rate's fraction, decided by a hash of its id, or
of its text and place if it has none.
Of several hash seeds each source uses the one whose draw comes nearest to
its target, so that small sources with a few long documents meet it too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.frames import WORD, small_if_counted, whole
from platewise.session import checkpointed

WEIGHTS = (3.0, 1.0, 2.0)
SEEDS = 32


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source its size and target, from rows of (source, size).

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share ``share`` times the total size.  No target exceeds ``most`` times
    its source's size; what is cut off goes to the others by weight.

    A source is cut off when the level (what is left, per unit of weight)
    exceeds its limit per unit of weight.  Going through the sources by that
    limit, each one's level follows from running sums.  The windows see one
    row per source, not documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordinal = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (ordinal % len(weights) + 1).cast("int"))
    every = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = sources.withColumn("weight", weight).withColumn("limit", most * F.col("source_size")).withColumn("level", left / F.sum("weight").over(onwards))
    free = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    level = F.first(free, ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", F.least("limit", F.coalesce(level * F.col("weight"), "limit")).alias("target"))


def stand_in(docs: DataFrame) -> Column:
    """``stand_in``: what tells rows without ``doc_id`` apart, null for the others.

    That is a hash of the text and, if ``docs`` are read from Parquet files, of
    the row's place in its file.
    """
    try:
        place = docs.metadataColumn("_metadata")["row_index"]
        docs.select(place)
    except AnalysisException:
        place = F.lit(None).cast("long")
    return F.when(docs["doc_id"].isNull(), F.xxhash64(docs["text"], place)).alias("stand_in")


def draw(seed: Column | int) -> Column:
    """A number from 0 to below 1 that depends on the document's id (or what stands in for it) and the seed alone."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64("doc_id", "stand_in", seed), 11) * F.lit(2.0**-53)


def copies(source: Column) -> Column:
    """How often a document is taken, given its source's row of the plan."""
    return F.floor(source["rate"]) + F.when(draw(source["seed"]) < source["rate"] % 1, 1).otherwise(0)


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``rate`` and the hash ``seed`` of its draw.

    ``sizes`` has a row of ``doc_id``, ``stand_in``, ``source`` and ``size`` per document.
    """
    targets = checkpointed(source_targets(sizes, weights, share, most))
    rated = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    known = rated.withColumnRenamed("source", "known")
    fraction = F.col("rate") % 1
    drawn = [F.sum(F.when(draw(seed) < fraction, F.col("size")).otherwise(0)).alias(f"drawn_{seed}") for seed in range(SEEDS)]
    totals = sizes.join(small_if_counted(known), F.col("source").eqNullSafe(F.col("known"))).groupBy("known").agg(*drawn)
    missed = [F.struct(F.abs(F.col(f"drawn_{seed}") - fraction * F.col("source_size")).alias("by"), F.lit(seed).alias("seed")) for seed in range(SEEDS)]
    plan = rated.join(totals, F.col("source").eqNullSafe(F.col("known")))
    return checkpointed(plan.select("source", "source_size", "target", "rate", F.array_min(F.array(*missed))["seed"].alias("seed")))


def document_sizes(docs: DataFrame) -> DataFrame:
    return checkpointed(docs.select("doc_id", stand_in(docs), "source", word_count(F.col("text")).alias("size")))


def with_copies(rows: DataFrame, source: Column, plan: DataFrame) -> DataFrame:
    """``rows`` with ``plan`` (the struct of their source's row) and ``copies``."""
    table = small_if_counted(plan.select(F.struct("*").alias("plan")))
    return rows.join(table, source.eqNullSafe(F.col("plan.source"))).withColumn("copies", copies(F.col("plan")))


def mixture_counts(docs: DataFrame) -> DataFrame:
    """Per document how the mix treats it: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    A null text has size 0, documents without a source form a source of their
    own, and rows that repeat an id are drawn alike; so are rows without an id
    whose texts are equal, unless they are read from Parquet files.  Sources
    without words are taken 0 times.
    """
    sizes = document_sizes(docs)
    rows = with_copies(sizes, F.col("source"), mixing_plan(sizes))
    return rows.select("doc_id", "source", "size", "plan.source_size", "plan.target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, all columns as they were.

    Documents meet only the small table of sources, so their texts are not shuffled.
    """
    plan = mixing_plan(document_sizes(docs))
    rows = with_copies(docs.select(whole(docs).alias("doc"), "doc_id", stand_in(docs)), F.col("doc.source"), plan)
    return rows.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
