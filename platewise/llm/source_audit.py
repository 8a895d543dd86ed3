"""How the word use of a language's sources differs, source by source.

Every group of documents (language and source) has a share of each term of
its language.  How far the shares p of one group are from those q of another
is the sum of (p - q)^2 / q over the whole vocabulary.

Most terms are rare, and many have the same counts in every group.  Such terms
are put side by side, so that each group's counts form a column of few runs.
For a pair of groups the runs' boundaries are intersected, and each common run
counts as often as it is long.  No list of the terms themselves is compared.

All arithmetic is exact: shares are whole billionths, quotients are floored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.frames import small_if_counted, text_slices
from platewise.session import checkpointed

#: What stands between terms once A-Z are lower-case: all ASCII but letters.
BETWEEN_TERMS = r"[\x00-\x60\x7B-\x7F]+"
DOCUMENTS_PER_TERM = 3
TERMS_LISTED = 200
SHARE_UNIT = 1_000_000_000
#: Distinct runs that one task encodes at once.
BLOCK_RUNS = 20_000


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, source, term, count and documents, added up per slice of texts; an empty term marks every group."""
    for part in text_slices(batches):
        groups = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"]).to_pylist()
        codes: dict[tuple, int] = {}
        group = np.array([codes.setdefault((one["lang"], one["source"]), len(codes)) for one in groups], np.int64)
        plain = pc.replace_substring_regex(pc.ascii_lower(part.column("text").cast(pa.large_string())), BETWEEN_TERMS, " ")
        lists = pc.split_pattern(plain, " ")
        words = lists.flatten().dictionary_encode()
        row = np.repeat(np.arange(len(group)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        terms = len(words.dictionary)
        # Once per document and term, then once per group and term.
        places, counts = np.unique(row * terms + words.indices.to_numpy(), return_counts=True)
        keys, inverse = np.unique(group[places // terms] * terms + places % terms, return_inverse=True)
        term = words.dictionary.take(pa.array(keys % terms)).cast(pa.string())
        names = list(codes)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([names[i][0] for i in keys // terms], pa.string()),
                pa.array([names[i][1] for i in keys // terms], pa.string()),
                term,
                pa.array(np.bincount(inverse, counts, len(keys)).astype(np.int64)),
                pa.array(np.bincount(inverse, minlength=len(keys)).astype(np.int64)),
            ],
            ["lang", "source", "term", "count", "documents"],
        )


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (count + 1) / (total + terms)), in whole numbers of any size."""
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * SHARE_UNIT, (total + terms).cast("decimal(20,0)")) + 1


def shares(counts: np.ndarray, divisor: int) -> np.ndarray:
    """The same for arrays, digit by digit to the base 1000, so that nothing overflows."""
    rest, result = counts + 1, np.zeros(len(counts), np.int64)
    for _ in range(3):
        result = result * 1000 + rest * 1000 // divisor
        rest = rest * 1000 % divisor
    return result + 1


def pair_sums(key: tuple, classes: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every pair of a language's groups over one block of its vocabulary."""
    if classes.empty or groups.empty:
        return pd.DataFrame(columns=["lang", "source", "item", "value"])
    # Terms with equal counts already are one row; sorted, rows that agree in their first sources are neighbours.
    cells = [tuple(zip(names, counts)) for names, counts in zip(classes.sources, classes.counts)]
    order = sorted(range(len(cells)), key=cells.__getitem__)
    ends = np.cumsum(classes.length.to_numpy()[order])
    found: dict[str, list[tuple[int, int]]] = {name: [] for name in groups.source}
    for place, row in enumerate(order):
        for name, count in cells[row]:
            found[name].append((place, count))
    columns = []
    for name, divisor in zip(groups.source, groups.total + groups.terms):
        column = np.zeros(len(order), np.int64)
        if found[name]:
            places, counts = np.array(found[name]).T
            column[places] = counts
        first = np.flatnonzero(np.diff(column, prepend=-1))
        starts = np.concatenate([[0], ends])[first]
        columns.append((name, starts, shares(column[first], int(divisor))))
    rows = []
    for i, (left, left_starts, left_shares) in enumerate(columns):
        for right, right_starts, right_shares in columns[:i]:
            starts = np.union1d(left_starts, right_starts)
            length = np.diff(starts, append=ends[-1])
            p = left_shares[np.searchsorted(left_starts, starts, side="right") - 1]
            q = right_shares[np.searchsorted(right_starts, starts, side="right") - 1]
            square = (p - q) ** 2
            rows += [(key[0], left, right, int((square // q * length).sum())), (key[0], right, left, int((square // p * length).sum()))]
    return pd.DataFrame(rows, columns=["lang", "source", "item", "value"])


def audit_sources(docs: DataFrame, listed: int = TERMS_LISTED) -> DataFrame:
    """lang, source, part, item, value and rank: what sets each source apart.

    Rows of part ``pair`` name every other source of the language with the
    group's divergence from it.  Rows of part ``term`` name the ``listed``
    terms that the group uses most above the language's own share.  Terms are
    runs of letters; those in fewer than three documents of a language
    don't count.

    A null text, lang or source counts as empty.  A group without terms takes
    part with a count of 0 everywhere; a language without terms gives pairs of
    value 0.  Repeated documents count each time.
    """
    rows = docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    partial = rows.mapInArrow(count_terms, "lang string, source string, term string, count long, documents long")
    counted = checkpointed(partial.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))

    cell = F.struct("source", "count")
    by_term = counted.where("term != ''").groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("in_lang"), F.sort_array(F.collect_list(cell)).alias("cells")
    )
    vocabulary = checkpointed(by_term.where(F.col("documents") >= DOCUMENTS_PER_TERM).drop("documents"))
    cells = vocabulary.select("lang", "term", "in_lang", F.inline("cells"))

    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = counted.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = checkpointed(groups.na.fill(0, ["total", "terms", "lang_total"]))

    # Terms with equal counts in every group are one run, however many they are.
    classes = checkpointed(vocabulary.groupBy("lang", "cells").agg(F.count("*").alias("length")))
    blocks = small_if_counted(checkpointed(classes.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_RUNS).alias("blocks"))))
    dealt = classes.join(blocks, "lang").select(
        "lang", F.pmod(F.xxhash64("cells"), "blocks").alias("block"), "length", F.col("cells.source").alias("sources"), F.col("cells.count").alias("counts")
    )
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    # Aliases, as both sides of the cogroup come from the same columns.
    everywhere = groups.join(blocks, "lang").select(F.col("lang").alias("lang"), every_block.alias("block"), "source", "total", "terms")
    sums = dealt.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInPandas(
        pair_sums, "lang string, source string, item string, value long"
    )
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select(F.col("lang").alias("lang"), F.col("source").alias("item"))
    every = groups.select("lang", "source").join(others, "lang").where("source != item")
    pairs = every.join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"]).withColumn("part", F.lit("pair"))

    judged = cells.join(small_if_counted(groups), ["lang", "source"]).withColumns(
        {"p": share(F.col("count"), F.col("total"), F.col("terms")), "q": share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))}
    )
    apart = F.expr("(p - q) * (p - q) div q")
    terms = judged.where("p > q").select("lang", "source", F.col("term").alias("item"), apart.alias("value"), F.lit("term").alias("part"))

    best = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    rank = F.row_number().over(best)
    ranked = pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= listed))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
