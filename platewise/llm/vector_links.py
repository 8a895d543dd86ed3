"""Near-duplicate embeddings by an exact metric range join.

Cosine similarity bounds the distance r of unit vectors.  Each vector lives in
the cell of its nearest pivot.  By the triangle inequality a vector within r
of a member of another cell is at most 2r farther from that cell's pivot than
from its own, so it visits all such cells with a smaller number, and every
close pair meets in exactly one cell.  Cells are joined independently, large
ones in blocks of bounded size.  Equal vectors are merged before, and each
vector length has pivots of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.session import checkpointed

#: Rows of one side of a block; also the members a cell is meant to have.
BLOCK_ROWS = 4000
MOST_PIVOTS = 4096
CHUNK_ROWS = 1000


def usable(vector: Column) -> Column:
    """Not null, without null or non-finite components, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: list) -> np.ndarray:
    rows = np.stack(vectors).astype(np.float64)
    # Scaled first, so that squares of very large or small components stay in range.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def chosen_pivots(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """For each vector length its first cell's number and its pivots, one per BLOCK_ROWS vectors."""
    order = F.xxhash64("vector")
    lengths = vectors.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows"), F.min_by("vector", order).alias("pivot")).orderBy("length").collect()
    pivots, first = {}, 0
    for length, rows, pivot in lengths:
        wanted = min(MOST_PIVOTS, -(-rows // BLOCK_ROWS))
        chosen = [pivot] if wanted == 1 else [row.vector for row in vectors.where(F.size("vector") == length).select("vector").orderBy(order).limit(wanted).collect()]
        pivots[length] = first, unit_rows(chosen)
        first += len(chosen)
    return pivots


def cells(vectors: DataFrame, pivots: dict[int, tuple[int, np.ndarray]], radius: float) -> DataFrame:
    """``vectors`` with their ``cell``, ``member`` true, and once more for each cell they visit; a cell holds one length."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                yield from visits(batch.filter(pa.array(lengths == length)), *pivots[int(length)])

    def visits(batch: pa.RecordBatch, first: int, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = unit_rows(batch.column("vector").to_numpy(zero_copy_only=False))
        away = np.sqrt(np.maximum(0, 2 - 2 * rows @ pivots.T))
        home = away.argmin(axis=1)
        nearest = away[np.arange(len(rows)), home]
        near = away <= nearest[:, None] + 2 * radius + 1e-6
        near &= np.arange(len(pivots)) < home[:, None]
        near[np.arange(len(rows)), home] = True
        row, cell = np.nonzero(near)
        for part in np.array_split(np.arange(len(row)), -(-len(row) // 50_000)):
            copied = batch.take(pa.array(row[part]))
            columns = [*copied.columns, pa.array((first + cell[part]).astype(np.int32)), pa.array(home[row[part]] == cell[part])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "cell", "member"])

    return vectors.mapInArrow(placed, "key long, copies long, vector array<double>, cell int, member boolean")


def in_blocks(placed: DataFrame) -> DataFrame:
    """Each cell's members (left) against all its rows (right), dealt into blocks of about BLOCK_ROWS rows a side."""
    sizes = placed.groupBy("cell").agg(F.count("*").alias("all"), F.count_if("member").alias("members"))
    parts = sizes.select("cell", *[F.ceil(F.col(name) / BLOCK_ROWS).cast("int").alias(side) for name, side in (("members", "lefts"), ("all", "rights"))])
    # One row per cell, so at most MOST_PIVOTS for each vector length.
    rows = placed.join(F.broadcast(parts), "cell")

    def part(count: str) -> Column:
        return F.pmod(F.xxhash64("key"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    kept = ["cell", "member", "key", "copies", "vector"]
    left = rows.where("member").select(*kept, F.lit(True).alias("is_left"), part("lefts").alias("left"), every("rights").alias("right"))
    right = rows.where("lefts > 0").select(*kept, F.lit(False).alias("is_left"), every("lefts").alias("left"), part("rights").alias("right"))
    return left.unionByName(right)


def block_links(least: float):
    """Joins one block: per row how many vectors it links with there, and a row it is connected to."""

    def joined(block: pd.DataFrame) -> pd.DataFrame:
        left, right = block[block.is_left], block[~block.is_left]
        if left.empty or right.empty:
            return pd.DataFrame({"key": [], "links": [], "to": []})
        ids, place = np.unique(np.concatenate([left.key, right.key]), return_inverse=True)
        left_at, right_at = place[: len(left)], place[len(left) :]
        left_rows, right_rows = unit_rows(left.vector.tolist()), unit_rows(right.vector.tolist())
        left_copies, right_copies = left.copies.to_numpy(), right.copies.to_numpy()
        members = right.member.to_numpy()
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for start in range(0, len(left), CHUNK_ROWS):
            chunk = slice(start, start + CHUNK_ROWS)
            close = left_rows[chunk] @ right_rows.T >= least
            # Two members meet twice, once on either side; the smaller key on the left counts.
            close &= ~members | (left_at[chunk, None] < right_at)
            a, b = np.nonzero(close)
            np.add.at(links, left_at[chunk][a], right_copies[b])
            np.add.at(links, right_at[b], left_copies[chunk][a])
            a, b = left_at[chunk][a], right_at[b]
            while (root[a] != root[b]).any():
                lower = np.minimum(root[a], root[b])
                for ends in (a, b):
                    np.minimum.at(root, root[ends], lower)
                    np.minimum.at(root, ends, lower)
                root = root[root]
        found = links > 0
        return pd.DataFrame({"key": ids[found], "links": links[found], "to": ids[root[found]]})

    return joined


def linked_vectors(embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vec_id`` and ``embedding``.

    Rows link if their vectors have the same length and a cosine similarity in
    double precision of at least ``least``; the component is the smallest
    ``vec_id`` that links lead to.  Vectors that are null, zero, or hold null
    or non-finite components link with nothing.  Rows that repeat an id, or
    have none, count as separate vectors.  An empty table gives an empty result.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    compared = usable(F.col("vector"))
    distinct = rows.where(compared).groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    # Keys ascend with the ids, so a component's smallest key has its smallest id.
    ordered = distinct.orderBy(F.col("vec_id").asc_nulls_last(), F.xxhash64("vector"))
    distinct = checkpointed(ordered.select(F.monotonically_increasing_id().alias("key"), "vec_id", "copies", "vector"))
    pivots = chosen_pivots(distinct)
    if not pivots:
        return unlinked(rows)
    placed = checkpointed(cells(distinct.select("key", "copies", "vector"), pivots, math.sqrt(2 - 2 * least)))
    found = checkpointed(in_blocks(placed).groupBy("cell", "left", "right").applyInPandas(block_links(least), "key long, links long, to long"))
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    roots = connected_components(found, "key", "to").withColumnRenamed("node", "key")
    groups = distinct.join(counts, "key", "left").join(roots, "key", "left")
    groups = groups.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "key").alias("component"))
    heads = distinct.select(F.col("key").alias("component"), F.col("vec_id").alias("component_id"))
    groups = groups.join(heads, "component", "left")
    return rows.where(compared).join(groups, "vector").select("vec_id", "n_links", "component_id").union(unlinked(rows.where(~compared)))


def unlinked(rows: DataFrame) -> DataFrame:
    return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
