"""Evaluating costly column expressions once per row.

Catalyst pushes a filter below the projection that defines the columns it
tests, and in doing so copies the defining expressions into the filter.
For regular-expression parsing that doubles or triples the work per row
(more when parsed values feed further expressions).  Producing the values
from a one-row generator (``inline`` of a one-element array) makes them
real outputs of that operator: filters on them stay above it, so each
expression runs exactly once per row, inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df.withColumns(columns)``, with each new value computed once per row.

    Existing columns of the same name are replaced in place; new ones are
    appended, as ``withColumns`` does.
    """
    kept = [c for c in df.columns if c not in columns]
    values = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    generated = df.select(*[F.col(f"`{c}`") for c in kept], F.inline(F.array(values)))
    order = list(df.columns) + [c for c in columns if c not in df.columns]
    return generated.select(*[F.col(f"`{c}`") for c in order])
