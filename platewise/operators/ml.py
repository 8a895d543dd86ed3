"""Rating models: boosted trees on scaled [votes, cost] and a random forest
on raw [votes, cost].

* The train/test split hashes restaurant_id, so copies of a listing land on
  one side and the split is the same for any partitioning or cluster size
  (``randomSplit`` is neither).
* Training uses MLlib, which distributes tree growth over the executors.  A
  large table is first merged into weighted rows (``weighted_rows``): every
  listing counts, but the many passes of tree learners read a bounded number.
* Scoring is ``PipelineModel.transform``, which works on tables and streams
  alike; a request missing votes or cost gets a null prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import DECIMAL_TEXT

TEST_SHARE = 0.2
SPLIT_BUCKETS = 1000
SEED = 42
#: Up to so many training rows are learned from one by one.
SINGLE_ROWS = 200_000
#: Larger tables are merged: quantile ranges per feature, blocks per cell of these, and partitions of the merged rows.
RANGES, BLOCKS, PARTITIONS = 128, 12, 16


def split_side(restaurant_id: Column, test_share: float = TEST_SHARE) -> Column:
    """'test' for about ``test_share`` of ids, 'train' for the rest; depends on the id alone."""
    bucket = F.pmod(F.xxhash64(restaurant_id), F.lit(SPLIT_BUCKETS))
    return F.when(bucket < int(round(test_share * SPLIT_BUCKETS)), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(rows: DataFrame) -> DataFrame:
    return rows.withColumn("side", split_side(F.col("restaurant_id")))


def fold_of(restaurant_id: Column, folds: int) -> Column:
    """The fold, from 1, that an id is tested in; depends on the id alone, so copies share it."""
    return (F.pmod(F.xxhash64(restaurant_id, F.lit("fold")), F.lit(folds)) + 1).cast("int")


def scaled_features(training: DataFrame) -> DataFrame:
    """votes and avg_cost divided by their sample standard deviations over all rows (not centred).

    Like a fitted scaler: one aggregation pass computes both deviations,
    which come back as two numbers and are applied as constants, so the
    rows are read once more and never joined to the statistics.
    """
    s_votes, s_cost = training.agg(F.stddev_samp("votes"), F.stddev_samp("avg_cost")).first()

    def scale(col: str, s: float | None) -> Column:
        if s is None or s == 0:
            return F.lit(0.0)
        return F.col(col) / F.lit(s)

    return training.select(
        "restaurant_id", scale("votes", s_votes).alias("votes_scaled"), scale("avg_cost", s_cost).alias("cost_scaled")
    )


def gbt_pipeline(votes: str = "votes", cost: str = "avg_cost", label: str = "label") -> Pipeline:
    """[votes, cost] -> divide by sample std (no centring) -> 50 rounds of depth-5 boosted trees."""
    assembler = VectorAssembler(inputCols=[votes, cost], outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    gbt = GBTRegressor(
        featuresCol="features", labelCol=label, maxIter=50, maxDepth=5, stepSize=0.1, lossType="squared",
        maxBins=32, seed=SEED,
    )
    return Pipeline(stages=[assembler, scaler, gbt])


def forest_pipeline(votes: str = "votes", cost: str = "cost", label: str = "rating") -> Pipeline:
    """Unscaled [votes, cost] -> 100 depth-10 trees, every feature considered at each split."""
    assembler = VectorAssembler(inputCols=[votes, cost], outputCol="features", handleInvalid="keep")
    # Node-id caching and a larger node batch only change how the passes are
    # scheduled: the trees are the same, fitted in about half the time.
    forest = RandomForestRegressor(
        featuresCol="features", labelCol=label, numTrees=100, maxDepth=10, featureSubsetStrategy="all", seed=SEED,
        cacheNodeIds=True, maxMemoryInMB=512,
    )
    return Pipeline(stages=[assembler, forest])


def weighted_rows(rows: DataFrame, inputs: list[str], label: str) -> DataFrame:
    """Training rows with a ``weight``; more than ``SINGLE_ROWS`` are merged where they are alike.

    Tree learners sort features into a few ranges and use only sums of labels
    in these.  Merged rows keep such sums: each stands for the listings of a
    cell of much narrower ranges, with their mean features and label and their
    number as weight.  A cell's listings are dealt by id into blocks, so that a
    forest's resampling still varies a cell's mean as resampled listings would.
    """
    if rows.count() <= SINGLE_ROWS:
        return rows.withColumn("weight", F.lit(1.0))
    limits = rows.approxQuantile(inputs, [n / RANGES for n in range(1, RANGES)], 0.1 / RANGES)
    splits = [[float("-inf"), *sorted(set(values)), float("inf")] for values in limits]
    cells = [f"{name}_range" for name in inputs]
    ranged = Bucketizer(splitsArray=splits, inputCols=inputs, outputCols=cells).transform(rows)
    key = [*cells, "block"]
    merged = ranged.withColumn("block", F.pmod(F.xxhash64("restaurant_id"), F.lit(BLOCKS))).groupBy(*key).agg(
        *[F.avg(name).alias(name) for name in [*inputs, label]], F.count("*").cast("double").alias("weight")
    )
    # Resampling goes by a row's place, so that places must not change between runs.
    return merged.repartition(PARTITIONS, *key).sortWithinPartitions(*key)


def fit_trees(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit the feature steps on all training rows and the tree learner, the last stage, on their ``weighted_rows``."""
    *steps, trees = pipeline.getStages()
    features = Pipeline(stages=steps).fit(train)
    weighted = weighted_rows(train, steps[0].getInputCols(), trees.getLabelCol()).persist()
    try:
        return PipelineModel([*features.stages, trees.copy({trees.weightCol: "weight"}).fit(features.transform(weighted))])
    finally:
        weighted.unpersist()


def predict(model: PipelineModel, rows: DataFrame, inputs: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``prediction``; null when any of ``inputs`` is null."""
    scored = model.transform(rows)
    missing = F.lit(False)
    for name in inputs:
        missing = missing | F.col(name).isNull()
    return scored.select(*keep, F.when(~missing, F.col("prediction")).alias("prediction"))


def rmse(predictions: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: root mean squared error."""
    return predictions.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"))


def evaluate_split(model: PipelineModel, sided: DataFrame, label: str) -> DataFrame:
    """train_rows, test_rows and rmse on the test side, as one row."""
    test = sided.where(F.col("side") == "test")
    err = rmse(model.transform(test), label)
    counts = sided.agg(
        F.count(F.when(F.col("side") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("side") == "test", 1)).alias("test_rows"),
    )
    return counts.withColumn("rmse", err.select("rmse").scalar())


def count_changed_predictions(first: PipelineModel, second: PipelineModel, rows: DataFrame) -> int:
    """Rows that two models score differently, both scorings computed in one pass over ``rows``."""
    once = first.transform(rows).select(*rows.columns, F.col("prediction").alias("first_prediction"))
    twice = second.transform(once)
    return twice.where(~F.col("prediction").eqNullSafe(F.col("first_prediction"))).count()


# Training rows scaled by their sample standard deviations (DuckDB SQL over ``listings``).
SCALED_FEATURES_SQL = """
WITH parsed AS (
  SELECT restaurant_id,
         TRY_CAST(NULLIF(regexp_extract(rating, '{p}', 1), '') AS DOUBLE) AS label,
         TRY_CAST(NULLIF(regexp_extract(votes, '{p}', 1), '') AS DOUBLE) AS votes,
         TRY_CAST(NULLIF(regexp_extract(replace(cost, ',', ''), '{p}', 1), '') AS DOUBLE) AS avg_cost
  FROM listings),
training AS (SELECT * FROM parsed WHERE isfinite(label) AND isfinite(votes) AND isfinite(avg_cost)),
s AS (SELECT stddev_samp(votes) AS sv, stddev_samp(avg_cost) AS sc FROM training)
SELECT restaurant_id,
       CASE WHEN sv IS NOT NULL AND sv <> 0 THEN votes / sv ELSE 0.0 END AS votes_scaled,
       CASE WHEN sc IS NOT NULL AND sc <> 0 THEN avg_cost / sc ELSE 0.0 END AS cost_scaled
FROM training, s
""".replace("{p}", DECIMAL_TEXT)
