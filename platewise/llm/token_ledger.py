"""Token totals kept up to date by signed changes instead of recounts.

A ledger folder holds one small table of totals per committed batch.  Arriving
documents add their counts, deleted ones subtract theirs, and revised ones do
both; the totals of a corpus are the sums over all batches.  A batch has a
name and counts once, however often a job that failed half-way commits it.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.frames import text_slices
from platewise.llm.tokens import encode_texts
from platewise.session import exists, fresh_path, move_into_place

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def token_counts(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (the given version) and ``tokens`` of every document; null texts have 0."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tokens = np.diff(encode_texts(tokenizer, batch.column("text")).ends, prepend=0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tokens)], ["doc_id", "source", "lang", "tokens"])

    rows = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "source", "lang", "text").mapInArrow(counted, "doc_id long, source string, lang string, tokens long")
    return rows.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def signed_totals(counts: DataFrame, sign: int) -> DataFrame:
    return counts.groupBy(*KEYS).agg((sign * F.count("*")).alias("documents"), (sign * F.sum("tokens")).alias("tokens"))


def commit(ledger: str, batch: str, added: DataFrame | None = None, removed: DataFrame | None = None) -> bool:
    """Enter a batch of changes under its name; False, without any effect, if that name is in the ledger already.

    ``added`` and ``removed`` hold rows of ``token_counts``: new documents are
    added, deleted ones removed, and revised ones removed with their old count
    and added with the new one.  The batch is written aside and then renamed
    into place, so it is there whole or not at all.
    """
    changes = [signed_totals(counts, sign) for counts, sign in ((added, 1), (removed, -1)) if counts is not None]
    if not changes:
        raise ValueError("a batch needs rows that were added or removed")
    spark = changes[0].sparkSession
    place = f"{ledger}/batches/batch={quote(batch, safe='')}"
    if exists(spark, place):
        return False
    total = changes[0] if len(changes) == 1 else changes[0].unionByName(changes[1])
    aside = fresh_path(f"{ledger}/aside", "attempt")
    total.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).coalesce(1).write.parquet(aside)
    return move_into_place(spark, aside, place)


def ledger_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` over all batches; groups without documents are left out.

    Null sources and languages form groups of their own.
    """
    batches = spark.read.schema(TOTALS).parquet(f"{ledger}/batches")
    totals = batches.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0 OR tokens != 0")
