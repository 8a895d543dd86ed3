"""Plan shape: filters and columns reach the scan, no Python functions called
on columns (requests are searched in pandas, block by block), no cartesian
products, no sorting for maxima, and results do not depend on partitioning."""

from __future__ import annotations

import os
import re

import pytest

from platewise.operators import cleaning, insights, recommend
from platewise.plans import runs

from .frames import assert_same_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLANNED = [
    runs.run_top_cities, runs.run_recommend_batch, runs.run_answer_questions, runs.run_city_share,
    runs.run_graph_edge_rating, runs.run_cuisine_popularity, runs.run_recommend_match_count,
]


@pytest.mark.parametrize("run", PLANNED, ids=lambda f: f.__name__)
def test_no_python_columns_or_cartesian_products(spark, small_dir, run):
    plan = plan_of(run(spark, small_dir))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, bad


def test_answers_need_no_sorted_listings(spark, small_dir):
    assert "SortAggregate" not in plan_of(runs.run_answer_questions(spark, small_dir))


def read_columns(df) -> set[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    return {part.split(":")[0] for schema in found for part in schema.split(",")}


def test_scans_read_only_needed_columns(spark, small_dir):
    assert read_columns(runs.run_top_cities(spark, small_dir)) == {"city", "cost", "rating"}
    assert read_columns(runs.run_graph_edge_rating(spark, small_dir)) == {"city", "cuisines", "rating"}
    assert read_columns(runs.run_question_intent(spark, small_dir)) == {"question_id", "question"}


def test_a_requested_city_is_filtered_in_the_scan(spark, small_dir):
    strict, request = runs._one_request(spark, small_dir, {"city": "Ravangar"})
    found = recommend.candidates(strict, **request)
    assert {r.city for r in found.select("city").collect()} == {"Ravangar"}
    assert "EqualTo(city,Ravangar)" in plan_of(found)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    listings = spark.read.parquet(os.path.join(small_dir, "listings.parquet"))
    requests = spark.read.parquet(os.path.join(small_dir, "rec_requests.parquet"))
    strict = cleaning.clean_strict(listings)
    one = recommend.recommend_batch(strict, requests).select("request_id", "rank", "restaurant_id", "score")
    other = recommend.recommend_batch(cleaning.clean_strict(listings.repartition(7)), requests.repartition(3)).select(
        "request_id", "rank", "restaurant_id", "score"
    )
    assert_same_rows(one.toPandas(), other.toPandas())
    a = insights.top_cities(listings).toPandas()
    b = insights.top_cities(listings.repartition(5)).toPandas()
    assert a.equals(b)
