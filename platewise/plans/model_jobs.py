"""Model jobs over a data folder: fit, evaluate, save, load and score.

Fitted models are saved under the session's checkpoint folder (the
cluster's shared storage).  A model's path depends on the state of the
listings it was fitted on, so scoring jobs find the model that belongs to
the present listings and fit one only if there is none; a new fit on the
same listings replaces the saved one.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import cleaning, ml
from platewise.session import exists, fresh_path, input_name, input_tag, replace_folder, work_path, write_replacing
from platewise.sources.tables import read_table, table_path

FOLDS = 3
#: The rating models to choose from, both on votes and cost of strict listings; the first wins a tie.
RATING_MODELS = {"forest": ml.forest_pipeline, "gbt": partial(ml.gbt_pipeline, cost="cost", label="rating")}


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def _model_path(spark: SparkSession, name: str, data_dir: str) -> str:
    return work_path(spark, "models", name, input_tag(spark, table_path(data_dir, "listings")), "current")


def training_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.train_test_split(cleaning.clean_training(_listings(spark, data_dir)))


def strict_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.train_test_split(cleaning.clean_strict(_listings(spark, data_dir)))


def run_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_sides(spark, data_dir).select("restaurant_id", "side")


def run_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.scaled_features(cleaning.clean_training(_listings(spark, data_dir)))


def _fit(pipeline: Pipeline, sided: DataFrame, *columns: str) -> PipelineModel:
    """Fit on the train side; its ``columns`` are kept in memory because fitting makes several passes over them."""
    train = sided.where(F.col("side") == "train").select("restaurant_id", *columns).persist()
    try:
        return ml.fit_trees(pipeline, train)
    finally:
        train.unpersist()


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save with the feature steps, replacing a model saved there earlier; returns the saved model, loaded."""
    aside = fresh_path(f"{path}.attempts")
    model.write().save(aside)
    return PipelineModel.load(replace_folder(SparkSession.active(), aside, path))


def fit_gbt(sided: DataFrame) -> PipelineModel:
    return _fit(ml.gbt_pipeline(), sided, "votes", "avg_cost", "label")


def fit_forest(sided: DataFrame) -> PipelineModel:
    return _fit(ml.forest_pipeline(), sided, "votes", "cost", "rating")


def fit_and_save_gbt(sided: DataFrame, path: str) -> PipelineModel:
    """Fit the boosted-tree model, save it and check that the saved copy predicts the same."""
    model = fit_gbt(sided)
    loaded = save_model(model, path)
    if ml.count_changed_predictions(model, loaded, sided.where(F.col("side") == "test")):
        raise RuntimeError(f"model saved at {path} predicts differently after loading")
    return loaded


def gbt_rating_model_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit and save the boosted-tree model and report its hold-out error."""
    sided = training_sides(spark, data_dir)
    loaded = fit_and_save_gbt(sided, model_path or _model_path(spark, "gbt_rating", data_dir))
    return ml.evaluate_split(loaded, sided, "label")


def run_gbt_rating_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _materialize(spark, gbt_rating_model_job(spark, data_dir), "gbt_rating_model_job", data_dir)


def _materialize(spark: SparkSession, df: DataFrame, name: str, data_dir: str) -> DataFrame:
    """Write a small job result and read it back, so callers do not refit models when they look at it."""
    return write_replacing(work_path(spark, "jobs", name, input_name(table_path(data_dir, "listings")), "current"), result=df)["result"]


def forest_rating_model_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the random forest on strict rows, report hold-out error and save it for the prediction service."""
    sided = strict_sides(spark, data_dir)
    model = fit_forest(sided)
    save_model(model, model_path or _model_path(spark, "forest_rating", data_dir))
    return ml.evaluate_split(model, sided, "rating")


def run_forest_rating_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _materialize(spark, forest_rating_model_job(spark, data_dir), "forest_rating_model_job", data_dir)


def forest_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved forest for these listings, fitted and saved first if there is none."""
    path = _model_path(spark, "forest_rating", data_dir)
    if exists(spark, path):
        return PipelineModel.load(path)
    return save_model(fit_forest(strict_sides(spark, data_dir)), path)


def gbt_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved boosted-tree model for these listings, fitted and saved first if there is none."""
    path = _model_path(spark, "gbt_rating", data_dir)
    if exists(spark, path):
        return PipelineModel.load(path)
    return fit_and_save_gbt(training_sides(spark, data_dir), path)


def cross_validate(rows: DataFrame, folds: int = FOLDS) -> list[tuple[str, int, int, int, float | None]]:
    """model, tested fold, train_rows, test_rows and rmse of each model and of the plain mean, all on the same folds.

    A fold without rows on either side has no rmse.
    """
    sizes = {row.fold: row["count"] for row in rows.groupBy("fold").count().collect()}
    total, results = sum(sizes.values()), []
    for fold in range(1, folds + 1):
        tested = sizes.get(fold, 0)
        train, test = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        mean = F.lit(train.agg(F.avg("rating")).first()[0]).cast("double")
        scored = {"mean": test.withColumn("prediction", mean)}
        if tested and tested < total:
            scored |= {name: ml.fit_trees(pipeline(), train).transform(test) for name, pipeline in RATING_MODELS.items()}
        for name in ["mean", *RATING_MODELS]:
            error = ml.rmse(scored[name], "rating").first()[0] if name in scored else None
            results.append((name, fold, total - tested, tested, error))
    return results


def better_model(results: list[tuple[str, int, int, int, float | None]]) -> str:
    """The model with the lower mean rmse over the folds; the forest if they are equal."""
    errors = {name: [row[4] for row in results if row[0] == name and row[4] is not None] for name in RATING_MODELS}
    return min(RATING_MODELS, key=lambda name: sum(errors[name]) / max(len(errors[name]), 1))


def rating_model_selection_job(strict: DataFrame, model_path: str) -> DataFrame:
    """Cross-validate both rating models, fit the better one on all rows and save it with its feature steps."""
    spark = strict.sparkSession
    rows = strict.select("restaurant_id", "votes", "cost", "rating", ml.fold_of(F.col("restaurant_id"), FOLDS).alias("fold")).persist()
    try:
        results = cross_validate(rows)
        chosen = better_model(results)
        if any(row[4] is not None for row in results):
            save_model(ml.fit_trees(RATING_MODELS[chosen](), rows), model_path)
    finally:
        rows.unpersist()
    schema = "model string, fold int, train_rows long, test_rows long, rmse double, chosen boolean"
    return spark.createDataFrame([(*row, row[0] == chosen) for row in results], schema)


def run_rating_model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rating model predicts better on unseen restaurants; that one is saved, fitted on all."""
    strict = cleaning.clean_strict(_listings(spark, data_dir))
    report = rating_model_selection_job(strict, _model_path(spark, "chosen_rating", data_dir))
    return _materialize(spark, report, "rating_model_selection_job", data_dir)


def run_gbt_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every prediction request with the saved boosted-tree model."""
    requests = read_table(spark, data_dir, "prediction_requests").withColumn("avg_cost", F.col("cost"))
    return ml.predict(gbt_model(spark, data_dir), requests, ["votes", "cost"], ["request_id", "votes", "cost"])
