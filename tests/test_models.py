"""Rating models: the split law, beating the mean, the label range and save/load."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from platewise.operators import cleaning, ml
from platewise.plans import model_jobs
from platewise.plans.service_jobs import score_prediction_requests
from platewise.streaming.requests import PREDICTION_REQUEST_SCHEMA, serve_prediction_stream
from platewise.sources.tables import stream_table

from .frames import assert_same_rows


def test_split_depends_on_the_id_alone(spark, small_dir):
    rows = cleaning.clean_training(spark.read.parquet(os.path.join(small_dir, "listings.parquet")))
    one = {(r.restaurant_id, r.side) for r in ml.train_test_split(rows).collect()}
    other = {(r.restaurant_id, r.side) for r in ml.train_test_split(rows.repartition(5)).collect()}
    assert one == other
    sides = {}
    for rid, side in one:
        assert sides.setdefault(rid, side) == side
    share = sum(1 for s in sides.values() if s == "test") / len(sides)
    assert len(sides) >= 1000 and abs(share - 0.2) <= 0.02


def _mean_baseline(sided, label):
    mean = sided.where(F.col("side") == "train").agg(F.avg(label)).first()[0]
    test = sided.where(F.col("side") == "test")
    return test.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.lit(mean), 2)))).first()[0]


def test_boosted_trees_beat_the_mean_and_reload(spark, small_dir, scratch):
    path = os.path.join(scratch, "gbt")
    row = model_jobs.gbt_rating_model_job(spark, small_dir, path).first()
    sided = model_jobs.training_sides(spark, small_dir)
    assert row.train_rows + row.test_rows == sided.count()
    assert row.rmse < _mean_baseline(sided, "label")
    loaded = PipelineModel.load(path)
    test = sided.where(F.col("side") == "test")
    error = loaded.transform(test).agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))).first()[0]
    assert error == pytest.approx(row.rmse)


def test_forest_stays_within_the_label_range(spark, small_dir, scratch):
    row = model_jobs.forest_rating_model_job(spark, small_dir, os.path.join(scratch, "forest")).first()
    sided = model_jobs.strict_sides(spark, small_dir)
    assert row.rmse < _mean_baseline(sided, "rating")
    model = PipelineModel.load(os.path.join(scratch, "forest"))
    lo, hi = sided.where(F.col("side") == "train").agg(F.min("rating"), F.max("rating")).first()
    requests = spark.read.parquet(os.path.join(small_dir, "prediction_requests.parquet"))
    scored = score_prediction_requests(model, requests)
    bounds = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= bounds[0] and bounds[1] <= hi
    missing = scored.where(F.col("votes").isNull() | F.col("cost").isNull())
    assert missing.where(F.col("prediction").isNotNull()).count() == 0
    same = scored.groupBy("votes", "cost").agg(F.countDistinct("prediction").alias("n"))
    assert same.where(F.col("n") > 1).count() == 0


def test_prediction_stream_equals_batch(spark, small_dir, scratch):
    model = ml.forest_pipeline().fit(
        model_jobs.strict_sides(spark, small_dir).where(F.col("side") == "train")
    )
    folder = os.path.join(small_dir, "prediction_requests.parquet")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        serve_prediction_stream(model, stream_table(spark, folder, PREDICTION_REQUEST_SCHEMA), out, ckpt)
    want = score_prediction_requests(model, spark.read.parquet(folder))
    assert_same_rows(spark.read.parquet(out).toPandas(), want.toPandas())


@pytest.mark.parametrize("column", ["votes", "avg_cost"])
def test_scaling_keeps_ratios(spark, small_dir, column):
    rows = cleaning.clean_training(spark.read.parquet(os.path.join(small_dir, "listings.parquet")))
    scaled = ml.scaled_features(rows)
    joined = rows.join(scaled, "restaurant_id").where(F.col(column) != 0)
    out = "votes_scaled" if column == "votes" else "cost_scaled"
    ratios = joined.select((F.col(out) / F.col(column)).alias("r")).agg(F.min("r"), F.max("r")).first()
    assert ratios[0] > 0 and ratios[1] == pytest.approx(ratios[0])


def test_scoring_uses_the_saved_model(spark, small_dir, monkeypatch):
    first = model_jobs.run_gbt_score_requests(spark, small_dir).toPandas()

    def refuse(*_):
        raise AssertionError("fitted again")

    monkeypatch.setattr(model_jobs, "fit_gbt", refuse)
    assert_same_rows(model_jobs.run_gbt_score_requests(spark, small_dir).toPandas(), first)
    assert first.prediction.notna().any()
