"""Each function reads the tables it needs from ``data_dir`` and returns one
result DataFrame.  These are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.numbers import exact_mean
from platewise.operators import cleaning, graph, insights, questions, recommend
from platewise.session import fresh_path, work_path
from platewise.sources.tables import read_table


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def _strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_strict(_listings(spark, data_dir))


# -- cleaning profiles -------------------------------------------------------


def run_coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.coerce_numeric(_listings(spark, data_dir))


def run_clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strict(spark, data_dir)


def run_clean_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lenient(_listings(spark, data_dir))


def run_clean_regex_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_regex_numeric(_listings(spark, data_dir))


def run_clean_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_training(_listings(spark, data_dir))


def run_listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.listing_features(_strict(spark, data_dir)).select("restaurant_id", "cost_per_vote", "rating_weighted")


def run_explode_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.explode_cuisines(_listings(spark, data_dir))


# -- insights ----------------------------------------------------------------


def run_top_cities(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return insights.top_cities(_listings(spark, data_dir), k)


def run_top_cuisine_combos(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return insights.top_cuisine_combos(_listings(spark, data_dir), k)


def run_overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.overview_kpis(_strict(spark, data_dir))


def run_best_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.best_city(_strict(spark, data_dir))


def run_most_common_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.most_common_cuisine(_strict(spark, data_dir))


def run_max_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.max_rating(_strict(spark, data_dir))


def run_top_cities_by_count(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return insights.top_cities_by_count(_strict(spark, data_dir), k)


def run_city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.city_share(_strict(spark, data_dir))


def run_distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.distinct_cities(_strict(spark, data_dir))


def run_distinct_cuisine_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.distinct_cuisine_combos(_strict(spark, data_dir))


def run_cost_rating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.cost_rating_points(_strict(spark, data_dir))


def run_top_rated(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return insights.top_rated(_strict(spark, data_dir), k)


def run_most_voted(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return insights.most_voted(_strict(spark, data_dir), k)


def run_cheapest(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.cheapest(_strict(spark, data_dir))


def run_city_cuisine_rating(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return insights.city_cuisine_rating(insights.exploded_rows(_listings(spark, data_dir)), k)


def run_cuisine_popularity(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return insights.cuisine_popularity(insights.exploded_rows(_listings(spark, data_dir)), k)


def run_cuisine_avg_rating(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return insights.cuisine_avg_rating(insights.exploded_rows(_listings(spark, data_dir)), k)


# -- recommendation ----------------------------------------------------------


def _one_request(spark: SparkSession, data_dir: str, request: dict) -> tuple[DataFrame, dict]:
    """Strict listings of the requested city, and the request completed from the default one.

    The city is compared before anything is parsed, so the scan skips others.
    """
    request = recommend.DEFAULT_REQUEST | request
    return cleaning.clean_strict(_listings(spark, data_dir).where(F.col("city") == request["city"])), request


def run_votes_percentile(spark: SparkSession, data_dir: str, **request) -> DataFrame:
    strict, request = _one_request(spark, data_dir, request)
    return recommend.votes_percentile(strict, **request)


def run_recommend_score(spark: SparkSession, data_dir: str, **request) -> DataFrame:
    strict, request = _one_request(spark, data_dir, request)
    return recommend.recommend_score(strict, **request)


def run_recommend(spark: SparkSession, data_dir: str, **request) -> DataFrame:
    strict, request = _one_request(spark, data_dir, request)
    return recommend.recommend(strict, **request)


def run_recommend_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "rec_requests")
    return recommend.recommend_batch(_strict(spark, data_dir), requests).select("request_id", "rank", "restaurant_id", "score")


def run_recommend_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_match_count(_strict(spark, data_dir), read_table(spark, data_dir, "rec_requests"))


# -- questions ---------------------------------------------------------------


def run_question_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.classify_questions(read_table(spark, data_dir, "chat_questions")).select("question_id", "intent")


def run_answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    asked = read_table(spark, data_dir, "chat_questions")
    return questions.answer_questions(_strict(spark, data_dir), asked).select("question_id", "intent", "answer")


# -- graph -------------------------------------------------------------------


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_edges(_listings(spark, data_dir))


def _written(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Write a graph table to a fresh run folder and return it read back."""
    path = fresh_path(work_path(spark, "graph", name))
    table.write.parquet(path)
    return spark.read.parquet(path)


def run_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, graph.graph_vertices(_listings(spark, data_dir)), "vertices")


def run_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, _edges(spark, data_dir), "edges")


def run_graph_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.in_degree(_edges(spark, data_dir))


def run_graph_edge_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edge_rating(_edges(spark, data_dir))


def run_graph_cuisine_subset_count(spark: SparkSession, data_dir: str, text: str = graph.NORTH) -> DataFrame:
    return graph.subset_count(_edges(spark, data_dir), text)


def run_graph_cuisine_subset_rating(spark: SparkSession, data_dir: str, text: str = graph.NORTH) -> DataFrame:
    return graph.subset_rating(_edges(spark, data_dir), text)


def run_city_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.city_text_variants(_listings(spark, data_dir))


def run_cleaning_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each cleaning rule keeps and drops, with the mean rating and cost as the rule reads them."""
    listings = _listings(spark, data_dir)
    parsed = cleaning.coerce_numeric(listings)
    none = F.lit(None).cast("double")
    rules = {
        "strict": cleaning.clean_strict(listings).select("rating", "cost"),
        "lenient": cleaning.clean_lenient(listings).select("rating", "cost"),
        "regex": cleaning.clean_regex_numeric(listings).select(F.col("avg_rating").alias("rating"), F.col("avg_cost").alias("cost")),
        "training": cleaning.clean_training(listings).select(F.col("label").alias("rating"), F.col("avg_cost").alias("cost")),
        "graph": graph.graph_edges(listings).select("rating", none.alias("cost")),
        "exploded": parsed.where("rating IS NOT NULL AND votes IS NOT NULL").select("rating", none.alias("cost")),
    }
    every = listings.select(F.count("*")).scalar()
    reports = [
        rows.agg(F.count("*").alias("kept_rows"), exact_mean("rating").alias("avg_rating"), exact_mean("cost").alias("avg_cost")).select(
            F.lit(rule).alias("rule"), "kept_rows", (every - F.col("kept_rows")).alias("dropped_rows"), "avg_rating", "avg_cost"
        )
        for rule, rows in rules.items()
    ]
    return reduce(DataFrame.unionByName, reports)
