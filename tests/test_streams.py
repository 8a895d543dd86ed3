"""Streams over several files equal the batch result, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from platewise.operators import cleaning, events, recommend
from platewise.plans.batch_jobs import cuisine_reports
from platewise.sources.tables import stream_table
from platewise.streaming.listings import batch_reports, microbatch_cuisine_report
from platewise.streaming.requests import REQUEST_SCHEMA, serve_recommendation_stream
from platewise.session import rename_new, write_replacing

from .conftest import data_root
from .frames import assert_same_rows


def split_into_files(table: str, folder: str, parts: int, start: int = 0) -> list[str]:
    """Write the small table as ``parts`` Parquet files (row order kept); return the paths."""
    data = pq.read_table(os.path.join(data_root(), "sf0.001", f"{table}.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{start + i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_request_stream_equals_batch(spark, scratch):
    folder = os.path.join(scratch, "requests")
    split_into_files("rec_requests", folder, 3)
    strict = cleaning.clean_strict(spark.read.parquet(os.path.join(data_root(), "sf0.001", "listings.parquet")))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        serve_recommendation_stream(strict, stream_table(spark, folder, REQUEST_SCHEMA, 1), out, ckpt)
    got = spark.read.parquet(out).select("request_id", "rank", "restaurant_id", "score")
    want = recommend.recommend_batch(strict, spark.read.parquet(folder)).select(
        "request_id", "rank", "restaurant_id", "score"
    )
    assert_same_rows(got.toPandas(), want.toPandas())


def test_microbatch_reports_one_folder_per_batch(spark, scratch):
    folder = os.path.join(scratch, "listings")
    split_into_files("listings", folder, 2)
    schema = spark.read.parquet(folder).schema
    out, ckpt = os.path.join(scratch, "reports"), os.path.join(scratch, "ckpt")
    microbatch_cuisine_report(stream_table(spark, folder, schema, 1), out, ckpt)
    got = spark.read.parquet(out)
    assert sorted(r.batch_id for r in got.select("batch_id").distinct().collect()) == [0, 1]
    assert got.where(F.col("report") == "cuisine_popularity").count() == 40


def test_reports_of_a_batch_take_one_pass(spark, small_dir):
    listings = spark.read.parquet(f"{small_dir}/listings.parquet")
    got, reports = batch_reports(listings), cuisine_reports(listings)
    want = reports["city_cuisine_rating"].unionByName(reports["cuisine_popularity"])
    assert_same_rows(got.toPandas(), want.toPandas())
    assert got._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


def test_a_run_takes_the_place_of_the_one_before(spark, scratch):
    place = os.path.join(scratch, "reports", "current")
    for rows in (1, 2, 3):
        written = write_replacing(place, one=spark.range(rows), other=spark.range(rows * 10))
        assert written["one"].count() == spark.read.parquet(f"{place}/one").count() == rows
        assert sorted(os.listdir(place)) == ["one", "other"] and written["other"].count() == rows * 10
    # What was there before is kept beside it.
    assert len(os.listdir(f"{place}.earlier")) == 2


def test_a_taken_name_is_left_as_it_is(spark, scratch):
    for name in ("a", "b"):
        os.makedirs(os.path.join(scratch, name, name))
    assert not rename_new(spark, f"{scratch}/a", f"{scratch}/b")
    assert os.listdir(f"{scratch}/b") == ["b"] and rename_new(spark, f"{scratch}/a", f"{scratch}/c")
    assert os.listdir(f"{scratch}/c") == ["a"]
