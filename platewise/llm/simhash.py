"""SimHash near-duplicate detection with multi-index hashing.

Fingerprints are 64 bits long.  Two that differ in at most d bits differ in
at most d // m bits in one of their m segments.  So each fingerprint looks up
every value within that small distance of each of its segments in a table of
all fingerprints' segments, and whole fingerprints are compared for the
matches.  Equal fingerprints are merged before, so large groups of copies
take part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from platewise.llm.components import connected_components
from platewise.llm.frames import small_if_counted, text_slices, whole
from platewise.session import checkpointed

BITS = 64
SEGMENTS = 2


def fingerprint(text: str | None, words: int, seed: int = 42) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's shingles, repeats counted.

    Words are runs without white space, A-Z lower-cased; a text of fewer words
    than a shingle has one shingle of all, one without words is 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    hashes = np.array([xxh64_intdigest(b" ".join(shingle), seed) for shingle in shingles], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` with ``fingerprint`` (its 64 bits as a signed long) instead of ``text``."""
    rest = docs.drop("text").schema.fields
    names = [field.name for field in rest]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            prints = np.array([fingerprint(text.as_py(), words) for text in batch.column("text")], np.uint64)
            columns = [*map(batch.column, names), pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "fingerprint"])

    return docs.mapInArrow(hashed, StructType([*rest, StructField("fingerprint", LongType())]))


def linked_fingerprints(prints: DataFrame, distance: int, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (``a`` below ``b``) of distinct ``fingerprint`` values that differ in 1 to ``distance`` bits."""
    width = BITS // segments
    ball = [sum(1 << bit for bit in bits) for size in range(distance // segments + 1) for bits in combinations(range(width), size)]
    parts = [
        F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1).alias("value"))
        for i in range(segments)
    ]
    table = prints.select("fingerprint", F.explode(F.array(*parts)).alias("part")).select("part.*", "fingerprint")
    near = F.explode(F.array(*map(F.lit, ball)))
    lookups = table.withColumnRenamed("fingerprint", "a").withColumn("flipped", near).withColumn("value", F.col("value").bitwiseXOR(F.col("flipped")))
    matches = lookups.drop("flipped").join(table.withColumnRenamed("fingerprint", "b"), ["segment", "value"])
    return matches.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b").distinct()


def grouped(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """``fingerprints`` of ``docs`` with ``first``: the row that comes first in the component, by ``doc_id`` (null last) and the other columns."""
    prints = checkpointed(fingerprints(docs, words))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), *docs.drop("text").columns)
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min(row).alias("first")))
    joined = connected_components(linked_fingerprints(distinct.select("fingerprint"), distance), "a", "b")
    # Fingerprints name the components so far; each is renamed after its first row.
    groups = distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = groups.withColumn("component", F.coalesce("component", "fingerprint"))
    names = groups.groupBy("component").agg(F.min("first").alias("first"))
    return prints.join(groups.select("fingerprint", "component").join(names, "component").drop("component"), "fingerprint")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents link if their fingerprints differ in at most ``distance`` bits;
    the component is the smallest ``doc_id`` that links lead to.  Null and
    empty texts have fingerprint 0 and link like any other.  Rows that repeat
    an id each keep their fingerprint; a component without any id has none.
    """
    found = grouped(docs.select(F.col("doc_id").cast("long"), "text"), words, distance)
    return found.select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document per component, the one with the smallest id; all columns as they were.

    Rows are told apart by their places, so of those that repeat an id, or have
    none, each is judged by its own text.  ``docs`` must be read straight from
    Parquet files.
    """
    source = docs.metadataColumn("_metadata")
    place = [source["file_path"].alias("file"), source["row_index"].alias("row")]
    found = grouped(docs.select(F.col("doc_id").cast("long"), *place, "text"), words, distance)
    later = (F.col("file") != F.col("first.file")) | (F.col("row") != F.col("first.row"))
    dropped = small_if_counted(checkpointed(found.where(later).select("file", "row")))
    rows = docs.select(whole(docs).alias("doc"), *place)
    return rows.join(dropped, ["file", "row"], "left_anti").select("doc.*")
