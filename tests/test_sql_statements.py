"""Each query against the SQL statement of what it returns, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from platewise.operators import cleaning, funnel, graph, insights, ml, questions, recommend, similar
from platewise.plans import batch_jobs, model_jobs, runs, service_jobs, stream_jobs

from .frames import assert_same_rows, duckdb_over

CASES = {
    "coerce_numeric": (runs.run_coerce_numeric, cleaning.COERCE_NUMERIC_SQL),
    "clean_strict": (runs.run_clean_strict, cleaning.CLEAN_STRICT_SQL),
    "clean_lenient": (runs.run_clean_lenient, cleaning.CLEAN_LENIENT_SQL),
    "clean_regex_numeric": (runs.run_clean_regex_numeric, cleaning.CLEAN_REGEX_NUMERIC_SQL),
    "clean_training": (runs.run_clean_training, cleaning.CLEAN_TRAINING_SQL),
    "listing_features": (runs.run_listing_features, cleaning.LISTING_FEATURES_SQL),
    "explode_cuisines": (runs.run_explode_cuisines, cleaning.EXPLODE_CUISINES_SQL),
    "top_cities": (runs.run_top_cities, insights.TOP_CITIES_SQL),
    "top_cuisine_combos": (runs.run_top_cuisine_combos, insights.TOP_CUISINE_COMBOS_SQL),
    "overview_kpis": (runs.run_overview_kpis, insights.OVERVIEW_KPIS_SQL),
    "best_city": (runs.run_best_city, insights.BEST_CITY_SQL),
    "most_common_cuisine": (runs.run_most_common_cuisine, insights.MOST_COMMON_CUISINE_SQL),
    "max_rating": (runs.run_max_rating, insights.MAX_RATING_SQL),
    "top_cities_by_count": (runs.run_top_cities_by_count, insights.TOP_CITIES_BY_COUNT_SQL),
    "city_share": (runs.run_city_share, insights.CITY_SHARE_SQL),
    "distinct_cities": (runs.run_distinct_cities, insights.DISTINCT_CITIES_SQL),
    "distinct_cuisine_combos": (runs.run_distinct_cuisine_combos, insights.DISTINCT_CUISINE_COMBOS_SQL),
    "cost_rating_points": (runs.run_cost_rating_points, insights.COST_RATING_POINTS_SQL),
    "top_rated": (runs.run_top_rated, insights.TOP_RATED_SQL),
    "most_voted": (runs.run_most_voted, insights.MOST_VOTED_SQL),
    "cheapest": (runs.run_cheapest, insights.CHEAPEST_SQL),
    "city_cuisine_rating": (runs.run_city_cuisine_rating, insights.CITY_CUISINE_RATING_SQL),
    "cuisine_popularity": (runs.run_cuisine_popularity, insights.CUISINE_POPULARITY_SQL),
    "cuisine_avg_rating": (runs.run_cuisine_avg_rating, insights.CUISINE_AVG_RATING_SQL),
    "votes_percentile": (runs.run_votes_percentile, recommend.VOTES_PERCENTILE_SQL),
    "recommend_score": (runs.run_recommend_score, recommend.RECOMMEND_SCORE_SQL),
    "recommend": (runs.run_recommend, recommend.RECOMMEND_SQL),
    "recommend_batch": (runs.run_recommend_batch, recommend.RECOMMEND_BATCH_SQL),
    "recommend_match_count": (runs.run_recommend_match_count, recommend.RECOMMEND_MATCH_COUNT_SQL),
    "question_intent": (runs.run_question_intent, questions.QUESTION_INTENT_SQL),
    "answer_questions": (runs.run_answer_questions, questions.ANSWER_QUESTIONS_SQL),
    "graph_vertices": (runs.run_graph_vertices, graph.GRAPH_VERTICES_SQL),
    "graph_edges": (runs.run_graph_edges, graph.GRAPH_EDGES_SQL),
    "graph_in_degree": (runs.run_graph_in_degree, graph.GRAPH_IN_DEGREE_SQL),
    "graph_edge_rating": (runs.run_graph_edge_rating, graph.GRAPH_EDGE_RATING_SQL),
    "graph_cuisine_subset_count": (runs.run_graph_cuisine_subset_count, graph.GRAPH_CUISINE_SUBSET_COUNT_SQL),
    "graph_cuisine_subset_rating": (runs.run_graph_cuisine_subset_rating, graph.GRAPH_CUISINE_SUBSET_RATING_SQL),
    "restaurant_insights_job": (batch_jobs.run_restaurant_insights_job, batch_jobs.RESTAURANT_INSIGHTS_JOB_SQL),
    "city_cuisine_graph_job": (batch_jobs.run_city_cuisine_graph_job, batch_jobs.CITY_CUISINE_GRAPH_JOB_SQL),
    "dashboard_overview_job": (batch_jobs.run_dashboard_overview_job, batch_jobs.DASHBOARD_OVERVIEW_JOB_SQL),
    "recommendation_funnel_job": (batch_jobs.run_recommendation_funnel_job, funnel.RECOMMENDATION_FUNNEL_SQL),
    "similar_restaurants_job": (batch_jobs.run_similar_restaurants_job, similar.SIMILAR_RESTAURANTS_SQL),
    "scaled_features": (model_jobs.run_scaled_features, ml.SCALED_FEATURES_SQL),
    "recommendation_service_job": (
        service_jobs.run_recommendation_service_job,
        service_jobs.RECOMMENDATION_SERVICE_JOB_SQL,
    ),
    "question_answer_service_job": (
        service_jobs.run_question_answer_service_job,
        service_jobs.QUESTION_ANSWER_SERVICE_JOB_SQL,
    ),
    "recommend_request_stream": (stream_jobs.run_recommend_request_stream, recommend.RECOMMEND_BATCH_SQL),
    "city_text_variants": (runs.run_city_text_variants, insights.CITY_TEXT_VARIANTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_small_tables(spark, small_dir, name):
    run, sql = CASES[name]
    got = run(spark, small_dir).toPandas()
    assert_same_rows(got, duckdb_over(small_dir).execute(sql).df())


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    run, sql = CASES[name]
    got = run(spark, odd_dir).toPandas()
    assert_same_rows(got, duckdb_over(odd_dir).execute(sql).df())
