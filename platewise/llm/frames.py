"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Java regular expressions for a run of white space (space, tab to carriage return) and for a word.
WHITE_SPACE = r"[ \t-\r]+"
WORD = r"[^ \t-\r]+"

#: A table of at most so many small rows is sent to every executor; a larger one is joined by a shuffle.
BROADCAST_ROWS = 100_000

#: Bytes of text that a Python task works on at once.
SLICE_BYTES = 5_000_000


def small_if_counted(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``rows`` rows, else as it is.

    Count tables that are already written (checkpointed): the count then reads
    that copy.
    """
    return F.broadcast(table) if table.count() <= rows else table


def whole(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, so that added columns cannot clash with them."""
    return F.struct(*[docs[f"`{name}`"] for name in docs.columns])


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each have about ``size`` bytes; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        filled = pc.cumulative_sum(lengths.cast(pa.int64())).to_numpy(zero_copy_only=False)
        start = 0
        while start < batch.num_rows:
            before = filled[start - 1] if start else 0
            end = max(start + 1, int(filled.searchsorted(before + size, side="right")))
            yield batch.slice(start, end - start)
            start = end
        # Workers outlive their tasks, and would keep this memory from the next one's JVM.
        del batch, lengths, filled
        pa.default_memory_pool().release_unused()
