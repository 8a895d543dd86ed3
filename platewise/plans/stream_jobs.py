"""Streaming jobs over table folders: each runs until caught up on its
checkpoint and returns everything it has written so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import cleaning
from platewise.plans import model_jobs
from platewise.plans.event_jobs import read_result
from platewise.session import input_tag, work_path
from platewise.sources.tables import read_table, stream_table, table_path
from platewise.streaming.listings import microbatch_cuisine_report
from platewise.streaming.runner import read_batches
from platewise.streaming.requests import (
    PREDICTION_REQUEST_SCHEMA,
    REQUEST_SCHEMA,
    serve_prediction_stream,
    serve_recommendation_stream,
)


def _base(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    return work_path(spark, "jobs", job, input_tag(spark, table_path(data_dir, table), table_path(data_dir, "listings")))


def run_recommend_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests streamed against strict listings, which are prepared once."""
    base = _base(spark, "recommend_request_stream", data_dir, "rec_requests")
    strict = cleaning.clean_strict(read_table(spark, data_dir, "listings"))
    requests = stream_table(spark, table_path(data_dir, "rec_requests"), REQUEST_SCHEMA)
    serve_recommendation_stream(strict, requests, f"{base}/results", f"{base}/checkpoint")
    empty = spark.createDataFrame([], "request_id long, rank int, restaurant_id long, score double")
    return read_batches(spark, f"{base}/results", empty).select("request_id", "rank", "restaurant_id", "score")


def run_prediction_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction requests streamed through the forest model, loaded once before the stream starts."""
    base = _base(spark, "prediction_request_stream", data_dir, "prediction_requests")
    model = model_jobs.forest_model(spark, data_dir)
    requests = stream_table(spark, table_path(data_dir, "prediction_requests"), PREDICTION_REQUEST_SCHEMA)
    serve_prediction_stream(model, requests, f"{base}/predictions", f"{base}/checkpoint")
    empty = spark.createDataFrame([], "request_id long, votes long, cost double, prediction double")
    return read_result(spark, f"{base}/predictions", empty)


def run_microbatch_cuisine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _base(spark, "microbatch_cuisine_report", data_dir, "listings")
    listings_schema = read_table(spark, data_dir, "listings").schema
    stream = stream_table(spark, table_path(data_dir, "listings"), listings_schema, max_files_per_trigger=1)
    microbatch_cuisine_report(stream, f"{base}/reports", f"{base}/checkpoint")
    empty = spark.createDataFrame([], "report string, rank int, city string, cuisine string, value double")
    return read_batches(spark, f"{base}/reports", empty).select(
        "batch_id", "report", "rank", "city", "cuisine", "value"
    )
