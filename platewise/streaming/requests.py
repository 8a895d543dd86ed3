"""Request tables arriving as streams: recommendations and rating predictions.

Static inputs (strict listings, the fitted model) are prepared once before
the stream starts; each micro-batch of requests is then served against
them.  Results are appended under a checkpoint; a batch replayed after a
failure changes nothing that was written, so no request is lost or counted
twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from platewise.operators import recommend
from platewise.plans.service_jobs import score_prediction_requests
from platewise.streaming.runner import append_parquet, for_each_batch, write_batch

REQUEST_SCHEMA = "request_id long, requested_at timestamp, city string, budget double, min_rating double, cuisine string"
PREDICTION_REQUEST_SCHEMA = "request_id long, requested_at timestamp, votes long, cost double"


def serve_recommendation_stream(strict: DataFrame, requests: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Top-20 recommendations per streamed request against fixed strict listings."""
    listings = recommend.merged_listings(strict)

    def serve(batch: DataFrame, batch_id: int) -> None:
        top = recommend.serve_requests(listings, batch).select("request_id", "rank", "restaurant_id", "score")
        write_batch(top, out_dir, batch_id)

    for_each_batch(requests, serve, checkpoint)


def serve_prediction_stream(model: PipelineModel, requests: DataFrame, out_dir: str, checkpoint: str) -> None:
    """One prediction per streamed request, appended by the file sink."""
    append_parquet(score_prediction_requests(model, requests), out_dir, checkpoint)
