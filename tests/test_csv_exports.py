"""CSV export parsing against pandas' reader, on the export tables and on a made-up body."""

from __future__ import annotations

import io
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from platewise.plans.import_jobs import import_listing_folder
from platewise.sources.csv_exports import EXPORT_COLUMNS, LISTED_HEADERS, MISSING_TOKENS, parse_export_bodies, read_export_files

from .conftest import data_root
from .frames import assert_same_rows


def pandas_parse(exports: list[dict]) -> pd.DataFrame:
    frames = []
    for row in exports:
        pdf = pd.read_csv(
            io.BytesIO(row["body"]), encoding="latin-1", dtype=str, keep_default_na=False,
            na_values=MISSING_TOKENS + [""],
        ).rename(columns=LISTED_HEADERS)
        others = pdf[[c for c in pdf.columns if c not in EXPORT_COLUMNS]]
        pdf["other_columns"] = [tuple(sorted(cells.dropna().items())) or None for _, cells in others.iterrows()]
        pdf.insert(0, "file_name", row["file_name"])
        frames.append(pdf)
    out = pd.concat(frames, ignore_index=True)
    out["restaurant_id"] = pd.to_numeric(out["restaurant_id"], errors="coerce").astype("Int64")
    for c in ["latitude", "longitude"]:
        out[c] = pd.to_numeric(out[c], errors="coerce")
    return out


def parsed(exports) -> pd.DataFrame:
    """The parsed bodies, with the map of other columns as sorted pairs."""
    pdf = parse_export_bodies(exports).toPandas()
    pdf["other_columns"] = pdf.other_columns.map(lambda cells: tuple(sorted(cells.items())) if cells else None)
    return pdf


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bodies_parse_like_pandas(spark, folder):
    path = os.path.join(data_root(), folder, "listing_exports.parquet")
    got = parsed(spark.read.parquet(path))
    want = pandas_parse(pq.read_table(path).to_pylist())
    assert_same_rows(got, want[list(got.columns)])


# A made-up export: a Latin-1 name, doubled quotes, quoted CRLF and LF line
# breaks, thousands commas, "Rs. " costs, missing-value tokens, a blank line.
BODY = (
    "Restaurant ID,Restaurant Name,City,Address,Cuisines,Average Cost for two,Currency,Aggregate rating,Votes,"
    "Latitude,Longitude\r\n"
    '1,Caf\xe9 "Noir",Delhi,"12, Ring Road\r\nBlock ""A""",Cafe,"1,200",INR,4.1/5,"1,045",28.6,77.2\r\n'
    "2,Plain,Pune,NA,#N/A,Rs. 500,INR,NaN,n/a,,\n"
    "\r\n"
    '3,"Multi\nLine",<NA>,null,"Cafe, Bakery",800.0,INR, 4.5 ,None,0.0,0.0\n'
).encode("latin-1")


def test_made_up_body(spark):
    df = spark.createDataFrame([("x.csv", BODY)], "file_name string, body binary")
    got = parsed(df)
    want = pandas_parse([{"file_name": "x.csv", "body": BODY}])
    assert_same_rows(got, want[list(got.columns)])
    first = got.set_index("restaurant_id").loc[1]
    assert first["name"] == 'Café "Noir"' and first["address"] == '12, Ring Road\r\nBlock "A"'
    assert first["cost"] == "1,200" and first["votes"] == "1,045"
    assert got.set_index("restaurant_id").loc[3, "rating"] == " 4.5 "


def test_files_read_with_declared_options(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "wb") as fh:
        fh.write(BODY.replace(b"\r\n\r\n", b"\r\n"))
    got = read_export_files(spark, path).select(*EXPORT_COLUMNS).toPandas()
    want = pandas_parse([{"file_name": "export.csv", "body": BODY}])
    # Spark's CSV reader turns a quoted CRLF into LF; the body parser keeps it.
    want["address"] = want["address"].str.replace("\r\n", "\n")
    assert_same_rows(got, want[list(got.columns)])


def test_cells_under_other_headers(spark):
    # Made-up: "Rank" comes twice, its first column counts; a cell without a header is left out.
    body = b"City,Locality,Rank,Rank,Phone\nPune,Camp,1,2,NA\nDelhi,,,,\nPune,,NA,2,5,9\n"
    rows = parse_export_bodies(spark.createDataFrame([("x.csv", body)], "file_name string, body binary")).collect()
    assert [r.city for r in rows] == ["Pune", "Delhi", "Pune"] and rows[0].votes is None
    assert [r.other_columns for r in rows] == [{"Locality": "Camp", "Rank": "1"}, None, {"Phone": "5"}]


HEADER = ",".join(raw for raw in LISTED_HEADERS)
GOOD = "7,Caf\xe9,Pune,Road 1,Cafe, 250.5 ,INR,4.5,12,18.5,73.8"


def test_folder_import_takes_each_file_once(spark, tmp_path):
    # Made-up files: one good line and one of each fault, a file without data lines, and an empty one, which Spark passes over.
    lines = [HEADER, GOOD, "", GOOD + ",extra", GOOD.replace("Pune", "NA"), GOOD.replace(" 250.5 ", '"1,200"'), GOOD.replace(",12,", ",1.5,"), "7,short"]
    inbox, out = tmp_path / "inbox", str(tmp_path / "imported")
    inbox.mkdir()
    (inbox / "a b.csv").write_bytes("\r\n".join(lines).encode("latin-1"))
    (inbox / "header only.csv").write_bytes(HEADER.encode())
    (inbox / "nothing.csv").write_bytes(b"")

    def imported() -> tuple[set, int]:
        counts = {tuple(r) for r in import_listing_folder(spark, str(inbox), out).collect()}
        return counts, spark.read.parquet(f"{out}/listings").count()

    first = {("a b.csv", 6, 1, 5), ("header only.csv", 0, 0, 0)}
    assert imported() == (first, 1)
    assert imported() == (first, 1)
    late = inbox / "late.csv"
    late.write_bytes(f"{HEADER},Phone\n{GOOD},1\n{GOOD},1\n{GOOD},\n".encode("latin-1"))
    os.utime(late, (0, 0))
    assert imported() == (first | {("late.csv", 3, 2, 1)}, 3)
    loaded = spark.read.parquet(f"{out}/listings").where("file = 'late.csv'").first()
    assert (loaded.name, loaded.cost, loaded.votes, loaded.other_columns) == ("Caf\xe9", 250.5, 12, {"Phone": "1"})
    rejected = [(r.file, r.line, r.problem) for r in spark.read.parquet(f"{out}/rejected").orderBy("file", "line").collect()]
    assert rejected == [
        ("a b.csv", 2, "more cells than headers"), ("a b.csv", 3, "missing cell"), ("a b.csv", 4, "not a number"),
        ("a b.csv", 5, "not a number"), ("a b.csv", 6, "missing cell"), ("late.csv", 3, "missing cell"),
    ]
