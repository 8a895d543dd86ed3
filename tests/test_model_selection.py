"""Choosing between the rating models on shared folds."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel

from platewise.operators import ml
from platewise.plans import model_jobs


def test_models_share_folds_and_the_better_one_is_saved(spark, scratch):
    # Made-up listings, each twice, whose rating follows from their votes.
    rows = [(i, i * 7 % 300, 100.0 + i % 5, i * 7 % 300 / 60) for i in range(300)] * 2
    strict = spark.createDataFrame(rows, "restaurant_id long, votes long, cost double, rating double")
    path = f"{scratch}/chosen"
    found = model_jobs.rating_model_selection_job(strict, path).toPandas()
    assert len(found) == 9 and (found.train_rows + found.test_rows == 600).all()
    assert (found.groupby("fold").test_rows.nunique() == 1).all() and (found.test_rows % 2 == 0).all()
    errors = found.groupby("model").rmse.mean()
    chosen = found[found.chosen].model.unique()
    assert chosen.tolist() == [errors[["forest", "gbt"]].idxmin()] and errors[chosen[0]] < errors["mean"]
    assert PipelineModel.load(path).transform(strict).count() == 600


def test_ties_go_to_the_forest_and_empty_folds_have_no_error():
    assert model_jobs.better_model([("gbt", 1, 2, 1, 0.5), ("forest", 1, 2, 1, 0.5), ("mean", 1, 2, 1, 0.1)]) == "forest"
    assert model_jobs.better_model([("gbt", 1, 0, 0, None), ("forest", 1, 0, 0, None)]) == "forest"


def test_large_tables_are_merged_without_losing_a_row(spark, monkeypatch):
    monkeypatch.setattr(ml, "SINGLE_ROWS", 1000)
    monkeypatch.setattr(ml, "RANGES", 64)
    rows = spark.range(120_000).selectExpr("id AS restaurant_id", "id * 7 % 6000 AS votes", "100.0D + id % 900 AS cost", "id % 50 / 10 AS rating")
    merged = ml.weighted_rows(rows, ["votes", "cost"], "rating")
    found = merged.selectExpr("count(*) AS n", "sum(weight) AS rows", "sum(weight * rating) / sum(weight) AS mean").first()
    assert found.n < 60_000 and found.rows == 120_000 and found.mean == pytest.approx(2.45)
    few = ml.weighted_rows(rows.limit(1000), ["votes", "cost"], "rating")
    assert few.count() == 1000 and few.where("weight <> 1").isEmpty()
