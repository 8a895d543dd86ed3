"""Per-micro-batch cuisine reports over a stream of listing files.

Each non-empty batch gets its own city-cuisine rating and cuisine
popularity reports, written to a folder named by the batch id.  Empty batches write nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.numbers import exact_mean
from platewise.operators import insights
from platewise.streaming.runner import for_each_batch, write_batch

ROWS_PER_REPORT = 20


def batch_reports(listings: DataFrame) -> DataFrame:
    """Both reports as (report, rank, city, cuisine, value), from one pass over the listings.

    A stream of many small files has as many batches, so that each should take few steps.
    """
    # One file may be read by a single task; the others share the parsing and counting.
    spread = listings.select("city", "cuisines", "rating", "votes").repartition("cuisines", "votes")
    groups = insights.exploded_rows(spread).groupingSets([["city", "cuisine"], ["cuisine"]], "city", "cuisine").agg(
        F.grouping("city").alias("all_cities"), exact_mean("rating").alias("rating"), F.count("*").cast("double").alias("count")
    )
    everywhere = F.col("all_cities") == 1
    values = groups.select(
        F.when(everywhere, "cuisine_popularity").otherwise("city_cuisine_rating").alias("report"),
        "city",
        "cuisine",
        F.when(everywhere, F.col("count")).otherwise(F.col("rating")).alias("value"),
    )
    best = Window.partitionBy("report").orderBy(F.col("value").desc(), "city", "cuisine")
    ranked = values.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= ROWS_PER_REPORT)
    return ranked.select("report", "rank", "city", "cuisine", "value")


def microbatch_cuisine_report(listings: DataFrame, out_dir: str, checkpoint: str) -> None:
    def report(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            write_batch(batch_reports(batch), out_dir, batch_id)

    for_each_batch(listings, report, checkpoint)
