"""Raw listing CSV exports: Latin-1, header row, '"' quoting with doubled
quotes, line breaks (LF or CRLF) allowed inside quoted fields.

Two ways in:

* ``parse_export_bodies``: exports stored as rows (file name + bytes).  Each
  body is decoded and split into records and fields with Spark's own
  regular-expression functions, so parsing runs in the executors, one body
  per task slot, with no Python in the path.
* ``read_export_files``: exports sitting as files; Spark's CSV reader with
  the encoding and quoting declared, not inferred.

Both rename headers to the listing names, turn missing-value tokens into
nulls, and keep cost, rating and votes as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.columns import evaluate_once
from platewise.functions.numbers import parse_number, whole

# Raw export headers and the listing column each becomes.
HEADER_NAMES = {
    "Restaurant ID": "restaurant_id",
    "Restaurant Name": "name",
    "City": "city",
    "Address": "address",
    "Cuisines": "cuisines",
    "Average Cost for two": "cost",
    "Currency": "currency",
    "Aggregate rating": "rating",
    "Votes": "votes",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Locality": "locality",
}

# Cell texts that mean "missing", besides the empty cell.
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"]

EXPORT_COLUMNS = [
    "file_name", "restaurant_id", "name", "city", "address", "cuisines", "cost", "currency", "rating", "votes",
    "latitude", "longitude",
]
LISTED_HEADERS = {raw: name for raw, name in HEADER_NAMES.items() if name in EXPORT_COLUMNS}

# One cell: quoted text (doubled quotes and line breaks inside) and what follows it, or text without quoting,
# in which a quote is an ordinary character.  Possessive quantifiers keep the matcher from backtracking.
CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\r\n]*+|[^,\r\n]*+)'
# One record: cells up to a line break outside quotes; blank lines are no records.
RECORD_PATTERN = rf"(?=[^\r\n]){CELL_PATTERN}(?:,{CELL_PATTERN})*+"
QUOTED = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)$'


def _unquote(cell: Column) -> Column:
    inside, after = F.regexp_extract(cell, QUOTED, 1), F.regexp_extract(cell, QUOTED, 2)
    return F.when(cell.rlike(QUOTED), F.concat(F.replace(inside, F.lit('""'), F.lit('"')), after)).otherwise(cell)


def missing_to_null(cell: Column) -> Column:
    return F.when(~cell.isin(*MISSING_TOKENS) & (cell != ""), cell)


def _split_fields(record: Column) -> Column:
    # With a comma before the first cell too, no match is empty, and none is lost.
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({CELL_PATTERN})"), 1), _unquote)


def data_lines(files: DataFrame, body_col: str, *keep: Column | str) -> DataFrame:
    """``header``, ``line`` (from 1), ``record`` and ``cells`` of every data line of CSV files held as bytes.

    A file without data lines gives one row in which ``line`` is null.
    """
    text = F.decode(F.col(body_col), "ISO-8859-1")
    records = files.select(*keep, F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0).alias("records"))
    lines = F.slice(F.col("records"), 2, F.greatest(F.size("records") - 1, F.lit(0)))
    kept = records.columns[:-1]
    with_header = records.select(*kept, _split_fields(F.get("records", F.lit(0))).alias("header"), F.posexplode_outer(lines).alias("line", "record"))
    return with_header.withColumns({"line": F.col("line") + 1, "cells": _split_fields(F.col("record"))})


def cell_at(position: Column) -> Column:
    return missing_to_null(F.get(F.col("cells"), position))


def listed_cells() -> dict[str, Column]:
    """The cell of each listing column in a row of ``data_lines``; null where its header is absent."""
    return {name: cell_at(F.array_position("header", F.lit(raw)).cast("int") - 1) for raw, name in LISTED_HEADERS.items()}


def other_cells() -> Column:
    """Cells under further headers, from header to cell, without the null ones; null if that leaves none.

    Of equal headers the first counts.
    """
    named = F.transform("header", lambda name, i: F.struct(name.alias("key"), cell_at(i).alias("value"), i.alias("i")))
    others = F.filter(
        named,
        lambda cell: ~cell.key.isin(*LISTED_HEADERS) & cell.value.isNotNull() & (F.array_position("header", cell.key) == cell.i + 1),
    )
    pairs = F.transform(others, lambda cell: F.struct(cell.key, cell.value))
    return F.when(F.size(others) > 0, F.map_from_entries(pairs))


def typed_cells(cells: dict[str, Column]) -> dict[str, Column]:
    """Ids and coordinates as numbers."""
    return cells | {
        "restaurant_id": whole(parse_number(cells["restaurant_id"])),
        "latitude": parse_number(cells["latitude"]),
        "longitude": parse_number(cells["longitude"]),
    }


def parse_export_bodies(exports: DataFrame, body_col: str = "body", name_col: str = "file_name") -> DataFrame:
    """One row per data line of every export body, columns named as listings.

    restaurant_id, latitude and longitude are parsed as numbers; all other
    cells stay text, with missing-value tokens as null.  Cells under unknown
    headers are in the map ``other_columns``.
    """
    lines = data_lines(exports, body_col, F.col(name_col).alias("file_name")).where("line IS NOT NULL")
    typed = typed_cells(listed_cells())
    return lines.select("file_name", *[typed[name].alias(name) for name in EXPORT_COLUMNS[1:]], other_cells().alias("other_columns"))


def checked_lines(files: DataFrame, body_col: str, name_col: str) -> DataFrame:
    """Data lines as fully typed listings, with the ``problem`` that keeps a line from being one.

    A line needs a cell under every header and numbers where a listing has
    them; ``problem`` is null for such lines.  As in ``data_lines``, a file
    without data lines has one row.
    """
    lines = data_lines(files, body_col, F.col(name_col).alias("file"))
    cells = listed_cells()
    typed = typed_cells(cells) | {name: parse_number(cells[name]) for name in ("cost", "rating")}
    typed["votes"] = whole(parse_number(cells["votes"]))
    gap = F.exists(F.transform("header", lambda _, i: cell_at(i).isNull()), lambda missing: missing)
    problem = (
        F.when(F.size("cells") > F.size("header"), "more cells than headers")
        .when(gap | F.greatest(*[cell.isNull() for cell in cells.values()]), "missing cell")
        .when(F.greatest(*[value.isNull() for value in typed.values()]), "not a number")
    )
    values = {name: typed[name] for name in EXPORT_COLUMNS[1:]} | {"other_columns": other_cells(), "problem": problem}
    return evaluate_once(lines, values).drop("header", "cells")


def read_export_files(spark: SparkSession, paths: list[str] | str, multiline: bool = True) -> DataFrame:
    """Read export files with the encoding and quoting declared.

    Quoted line breaks need ``multiline``, which makes each file one split;
    exports known to have none can turn it off so large files split.  Spark's
    reader turns a quoted CRLF into LF; ``parse_export_bodies`` keeps it.
    """
    raw = (
        spark.read.option("header", True)
        .option("encoding", "ISO-8859-1")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
        .withColumn("file_name", F.element_at(F.split(F.input_file_name(), "/"), -1))
    )
    renamed = canonical_columns(raw)
    cleaned = renamed.select(
        *[missing_to_null(F.col(f"`{c}`")).alias(c) if c != "file_name" else F.col(c) for c in renamed.columns]
    )
    return cleaned.withColumns(typed_cells({name: F.col(name) for name in ("restaurant_id", "latitude", "longitude")}))


def read_listing_csv(spark: SparkSession, paths: list[str] | str, schema=None) -> DataFrame:
    """Listing CSV files with a header row; types inferred unless ``schema`` is given.

    Inference costs an extra pass over the files, so pass a schema for
    large inputs; headers are renamed to the listing names either way.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return canonical_columns(reader.csv(paths))


def canonical_columns(df: DataFrame) -> DataFrame:
    """Rename raw export headers to listing names; absent headers are ignored, others pass through."""
    return df.withColumnsRenamed({raw: name for raw, name in HEADER_NAMES.items() if raw in df.columns})
