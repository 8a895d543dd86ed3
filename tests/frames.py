"""Comparing Spark results with expected pandas frames."""

from __future__ import annotations

import duckdb
import pandas as pd

SOURCE_TABLES = ["listings", "rec_requests", "chat_questions", "prediction_requests", "event_records", "listing_exports"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    return con


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; floats equal to ``rel``."""
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    if not len(got):
        return
    cols = list(got.columns)
    got, expected = _hashable(got), _hashable(expected)
    g = got.sort_values(cols, na_position="last").reset_index(drop=True)
    e = expected.sort_values(cols, na_position="last").reset_index(drop=True)
    for c in cols:
        a, b = g[c], e[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            a, b = a.astype(float), b.astype(float)
            bad = ~(((a - b).abs() <= rel * (1 + b.abs())) | (a.isna() & b.isna()))
        else:
            bad = ~((a.astype(object) == b.astype(object)) | (a.isna() & b.isna()))
        assert not bad.any(), f"column {c}: {g[bad].head(3).to_dict('records')} vs {e[bad].head(3).to_dict('records')}"


def _hashable(df: pd.DataFrame) -> pd.DataFrame:
    """Array cells as tuples, so rows can be sorted and compared."""
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, (str, bytes)) else v)
    return out
