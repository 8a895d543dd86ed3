"""Ranked top-k helper.

``orderBy().limit(k)`` plans as TakeOrderedAndProject: every partition keeps
its own k best rows and only those reach the final merge, so a top-k over
any number of groups moves at most k rows per partition.  The 1-based rank
is then numbered over those k rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, with a 1-based ``rank_col`` when given."""
    limited = df.orderBy(*order).limit(k)
    if rank_col is None:
        return limited
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
