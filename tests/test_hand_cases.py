"""Small hand-built inputs with answers worked out by hand: ties, boundaries,
dirty numbers and event fallbacks."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from platewise.operators import cleaning, events, graph, insights, questions, recommend, request_blocks
from platewise.sources.csv_exports import read_listing_csv

LISTING_SCHEMA = (
    "restaurant_id long, name string, city string, locality string, address string, cuisines string, "
    "cost string, currency string, rating string, votes string, latitude double, longitude double"
)


def listing(rid, name, city, cuisines, rating, cost, votes):
    return (rid, name, city, "Centre", f"{rid} Main Road", cuisines, cost, "INR", rating, votes, 28.6, 77.2)


SMALL = [
    listing(1, "Amber", "Delhi", "North Indian, Chinese", "4.5", "800", "20"),
    listing(2, "Basil", "Delhi", "Chinese", "4.5", "1000", "20"),
    listing(3, "Cumin", "Delhi", "South Indian", "3.5", "300", "40"),
    listing(4, "Dill", "Delhi", "North Indian, South Indian", "4.0", "500", "10"),
    listing(5, "Elm", "Delhi", "Cafe", "4.9", "1001", "900"),
    listing(6, "Fig", "Mumbai", "Chinese", "4.9", "0", "0"),
    listing(7, "Gum", "Mumbai", None, "0.0", "200", "1"),
    listing(8, "Hop", "delhi", "Cafe", "4.2", "400", "5"),
]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL, LISTING_SCHEMA)


@pytest.fixture(scope="module")
def strict(small):
    return cleaning.clean_strict(small)


def test_strict_drops_only_the_row_with_a_missing_value(strict):
    assert sorted(r.restaurant_id for r in strict.collect()) == [1, 2, 3, 4, 5, 6, 8]


def test_top_cities_keeps_rows_strict_would_drop(small):
    got = [(r.city, round(r.avg_rating, 9), r.total_restaurants) for r in insights.top_cities(small).collect()]
    assert got == [("Delhi", 4.28, 5), ("delhi", 4.2, 1), ("Mumbai", 2.45, 2)]


def test_overview_numbers(strict):
    row = insights.overview_kpis(strict).first()
    assert (row.cities, row.restaurants, row.avg_rating) == (3, 7, 4.36)


def test_best_city_and_most_common_cuisine(strict):
    assert insights.best_city(strict).first().city == "Mumbai"
    row = insights.most_common_cuisine(strict).first()
    assert (row.cuisines, row.restaurants) == ("Cafe", 2)


def test_cuisine_popularity_counts_single_cuisines(small):
    got = {r.cuisine: r["count"] for r in insights.cuisine_popularity(insights.exploded_rows(small)).collect()}
    assert got == {"Chinese": 3, "Cafe": 2, "North Indian": 2, "South Indian": 2}


def test_recommend_scores_with_averaged_vote_ranks(strict):
    request = {"city": "Delhi", "budget": 1000, "min_rating": 3.5}
    got = [(r.restaurant_id, r.score) for r in recommend.recommend(strict, **request).orderBy("rank").collect()]
    assert [g[0] for g in got] == [1, 2, 4, 3]
    assert [g[1] for g in got] == pytest.approx([3.3375, 3.3375, 2.875, 2.75], abs=1e-9)
    pct = {r.restaurant_id: r.votes_pct for r in recommend.votes_percentile(strict, **request).collect()}
    assert pct == pytest.approx({1: 0.625, 2: 0.625, 3: 1.0, 4: 0.25})


def test_recommend_with_a_cuisine_pattern(strict):
    request = {"city": "Delhi", "budget": 1000, "min_rating": 3.5, "cuisine": "Chinese"}
    got = [(r.restaurant_id, r.score) for r in recommend.recommend(strict, **request).orderBy("rank").collect()]
    assert [g[0] for g in got] == [1, 2]
    assert [g[1] for g in got] == pytest.approx([3.375, 3.375], abs=1e-9)


def test_requests_with_missing_fields_or_bad_patterns_get_nothing(spark, strict):
    requests = spark.createDataFrame(
        [(1, "Delhi", 1000.0, 3.5, "("), (2, None, 1000.0, 3.5, None), (3, "Delhi", None, 3.5, None),
         (4, "Delhi", 1000.0, 3.5, ""), (5, "Delhi", 50.0, 3.5, None)],
        "request_id long, city string, budget double, min_rating double, cuisine string",
    )
    counts = {r.request_id: r.results for r in recommend.recommend_match_count(strict, requests).collect()}
    assert counts == {1: 0, 2: 0, 3: 0, 4: 4, 5: 0}


def test_blocks_of_requests_find_what_single_requests_find(spark, monkeypatch):
    """Small blocks, many ties, repeated rows and repeated requests."""
    monkeypatch.setattr(request_blocks, "BLOCK_LISTINGS", 70)
    monkeypatch.setattr(request_blocks, "BLOCK_REQUESTS", 2)
    dice = random.Random(5)
    rows = [(i, f"place {i}", "Delhi", dice.choice(["Cafe", "Chinese, Cafe", "Thai"]), dice.randint(20, 50) / 10, float(dice.randint(1, 9)), dice.randint(0, 60)) for i in range(400)]
    strict = spark.createDataFrame(rows + rows[:60] + rows[:1] * 25, "restaurant_id long, name string, city string, cuisines string, rating double, cost double, votes long")
    asked = [(1, "Delhi", 5.0, 2.5, None), (2, "Delhi", 9.0, 2.0, "^C"), (3, "Delhi", 1.0, 4.0, "Thai|Cafe"), (4, "Delhi", 5.0, 2.5, ""), (5, "Delhi", 3.0, 3.0, None)]
    requests = spark.createDataFrame(asked, "request_id long, city string, budget double, min_rating double, cuisine string")
    served = recommend.recommend_batch(strict, requests).orderBy("request_id", "rank").collect()
    counts = {r.request_id: r.results for r in recommend.recommend_match_count(strict, requests).collect()}
    for request_id, city, budget, min_rating, cuisine in asked:
        one = recommend.recommend(strict, city=city, budget=budget, min_rating=min_rating, cuisine=cuisine).orderBy("rank").collect()
        got = [r for r in served if r.request_id == request_id]
        assert [(r.rank, r.restaurant_id) for r in got] == [(r.rank, r.restaurant_id) for r in one]
        assert [r.score for r in got] == pytest.approx([r.score for r in one], abs=1e-12)
        assert counts[request_id] == len(one)


def test_graph_vertices_edges_and_subsets(small):
    assert graph.graph_vertices(small).count() == 9
    assert graph.graph_vertices(small).where(F.col("id").isNull()).count() == 1
    edges = graph.graph_edges(small)
    assert edges.count() == 7
    assert [(r.src, r.edges) for r in graph.subset_count(edges, graph.NORTH).collect()] == [("Delhi", 2)]
    assert [(r.src, r.edges) for r in graph.subset_count(edges, graph.SOUTH).collect()] == [("Delhi", 2)]


def test_keyword_answers(spark, strict):
    # Questions made up for the test.
    asked = spark.createDataFrame(
        [(1, "best city"), (2, "CHEAP"), (3, "electricity"), (4, "popular"), (5, "cuisine"), (6, ""), (7, None),
         (8, "Bést"), (9, "ｂｅｓｔ")],
        "question_id long, question string",
    )
    got = {r.question_id: (r.intent, r.answer) for r in questions.answer_questions(strict, asked).collect()}
    assert got == {
        1: ("best", "Elm"),
        2: ("cheap", "Fig"),
        3: ("city", "Mumbai"),
        4: ("popular", "Elm"),
        5: ("help", "Try: best / cheap / popular"),
        8: ("help", "Try: best / cheap / popular"),
        9: ("help", "Try: best / cheap / popular"),
    }


def test_answers_over_no_listings_are_null_except_help(spark, strict):
    asked = spark.createDataFrame([(1, "best"), (2, "hello")], "question_id long, question string")
    got = {r.question_id: r.answer for r in questions.answer_questions(strict.limit(0), asked).collect()}
    assert got == {1: None, 2: "Try: best / cheap / popular"}


DIRTY = ["4.5", " 4.5 ", "1,200", "-5", "4.1/5", "Rs. 500", "1e3", "1.2.3", "NEW", "NaN", "1d", "inf", "", None]


def test_number_rules_on_dirty_text(spark):
    rows = [(i, "n", "c", "l", "a", "x", t, "INR", t, t, 1.0, 1.0) for i, t in enumerate(DIRTY)]
    df = spark.createDataFrame(rows, LISTING_SCHEMA)
    strict_rule = {r.restaurant_id: r.rating for r in cleaning.coerce_numeric(df).collect()}
    assert [strict_rule[i] for i in range(len(DIRTY))] == [
        4.5, 4.5, None, -5.0, None, None, 1000.0, None, None, None, None, None, None, None,
    ]
    regex_rule = {r.restaurant_id: r.avg_rating for r in cleaning.clean_regex_numeric(df).collect()}
    assert regex_rule == pytest.approx({0: 4.5, 1: 4.5, 2: 1200.0, 3: 5.0, 4: 4.15, 5: 0.5, 6: 13.0, 10: 1.0})
    training = {r.restaurant_id: r.avg_cost for r in cleaning.clean_training(df).collect()}
    assert training == {0: 4.5, 1: 4.5, 3: -5.0, 6: 1000.0}


def test_whole_votes_and_blank_text(spark):
    rows = [
        listing(1, "A", "X", "Cafe", "4.0", "100", "12.0"),
        listing(2, "B", "X", "Cafe", "4.0", "100", "12.5"),
        listing(3, "C", "", "Cafe", "4.0", "100", "12"),
        listing(4, "D", "X", "Cafe", "0", "100", "1,045"),
        listing(5, "E", "X", "Cafe", "0", "100", "7"),
    ]
    strict = cleaning.clean_strict(spark.createDataFrame(rows, LISTING_SCHEMA))
    assert {(r.restaurant_id, r.votes, r.rating) for r in strict.collect()} == {(1, 12, 4.0), (5, 7, 0.0)}


def test_explode_keeps_repeats_and_one_null_piece(spark):
    rows = [listing(1, "A", "X", "Cafe, Cafe", "4", "1", "1"), listing(2, "B", "X", "Cafe,Tea", "4", "1", "1"),
            listing(3, "C", "X", None, "4", "1", "1"), listing(4, "D", "X", "", "4", "1", "1")]
    got = sorted(cleaning.explode_cuisines(spark.createDataFrame(rows, LISTING_SCHEMA)).collect())
    assert [tuple(r) for r in got] == [(1, 1, "Cafe"), (1, 2, "Cafe"), (2, 1, "Cafe,Tea"), (3, 1, None), (4, 1, None)]


# Payloads made up for the test, by the rule that each one tries.
ROUTED = [
    (b'{"results":"many","event":"recommendation","city":null}', "Update trending restaurants: many recommendations for unknown city"),
    (b'{"event":"recommendation","results":null,"city":"Kochi"}', "Update trending restaurants for Kochi"),
    (b'{"event":"Chat_Query"}', "Update popular queries: 'unknown query'"),
    (b'{"predicted_rating":2.5,"prediction":false,"event":"rating_prediction"}', "Update ML stats: predicted rating = 2.50"),
    (b'{"event":null,"city":"Kochi"}', "Unhandled analytics event type: "),
    (b'{"event":12}', "Unhandled analytics event type: 12"),
    (b'{"event":"RECOMMENDATION","results":0}', "Update trending restaurants: 0 recommendations for unknown city"),
    (b'{"event":"rating_prediction","prediction":0,"predicted_rating":4.125}', "Update ML stats: predicted rating = 4.12"),
    (b'{"event":"rating_prediction","prediction":0}', "Update ML stats"),
    (b'{"event":"rating_prediction","predicted_rating":0}', "Update ML stats: predicted rating = 0.00"),
    (b'{"event":"rating_prediction","prediction":"4.3","predicted_rating":4.0}', "Update ML stats"),
    (b'{"event":"rating_prediction","prediction":true}', "Update ML stats"),
    (b"{}", "Unhandled analytics event type: "),
    (b'{"event":"chat_query","query":"a","query":"b"}', "Update popular queries: 'b'"),
]
INVALID = [b"[1]", b"{bad", b"", b"42", b"null", None, b"\xff\xfe"]


def _records(spark, values):
    now = dt.datetime(2026, 3, 1)
    rows = [(b"k", v, "events", 0, i, now, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, events.RECORD_SCHEMA)


def test_routing_messages(spark):
    records = _records(spark, [v for v, _ in ROUTED] + INVALID)
    got = {r.offset: (r.is_valid, r.route, r.message) for r in events.route_events(records).collect()}
    for i, (_, message) in enumerate(ROUTED):
        assert got[i][0] is True and got[i][2] == message, (i, got[i])
    for i in range(len(ROUTED), len(ROUTED) + len(INVALID)):
        assert got[i] == (False, "invalid", None)


def test_quarantine_reasons(spark):
    records = _records(spark, [b"{}"] + INVALID)
    got = {r.offset: r.reason for r in events.quarantine(records).collect()}
    assert got == {1: "not_object", 2: "bad_json", 3: "bad_json", 4: "not_object", 5: "not_object", 6: "null_value",
                   7: "bad_json"}


def test_normalize_reads_both_time_forms(spark):
    payloads = [
        {"event": "Recommendation", "timestamp": 1772324690.87266, "city": "X", "results": 7, "votes": "7"},
        {"event": "recommendation", "timestamp": "2026-03-01 05:43:20", "rating": 3.4, "votes": 498},
        {"event": 5, "timestamp": 1772324690872, "results": 2.5, "sample_id": True},
    ]
    records = _records(spark, [json.dumps(p).encode() for p in payloads])
    rows = {r.offset: r for r in events.normalize_events(records, zone="+05:30").collect()}
    assert rows[0].event == "Recommendation" and rows[0].results == 7 and rows[0].votes is None
    assert rows[0].event_time == dt.datetime(2026, 3, 1, 0, 24, 50, 872660)
    assert rows[1].event_time == dt.datetime(2026, 3, 1, 0, 13, 20) and rows[1].votes == 498
    assert rows[2].event is None and rows[2].event_time is None and rows[2].results is None and rows[2].sample_id is None


def test_interaction_events_round_trip(spark):
    served = spark.createDataFrame([("Delhi", 1000.0, 3.5, 0)], "city string, budget double, min_rating double, results int")
    manual = spark.createDataFrame([("Pune", 4.0, 500.0)], "city string, rating double, cost double")
    predicted = spark.createDataFrame([(10, 300.0, 3.25)], "votes long, cost double, prediction double")
    # A made-up question and answer.
    answered = spark.createDataFrame([("best", "Elm")], "query string, response string")
    records = events.interaction_events(served, manual, predicted, answered)
    wire = records.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                          F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
                          F.lit(0).alias("timestamp_type"))
    routed = sorted(r.message for r in events.route_events(wire).collect())
    assert routed == [
        "Update ML stats: predicted rating = 3.25",
        "Update popular queries: 'best'",
        "Update trending restaurants for Pune",
        "Update trending restaurants: 0 recommendations for Delhi",
    ]
    keys = sorted(bytes(r.key).decode() for r in records.collect())
    assert keys == ["chat_query", "rating_prediction", "recommendation", "recommendation"]


def test_csv_reader_infers_or_takes_a_schema(spark, scratch):
    path = f"{scratch}/listings.csv"
    with open(path, "w") as fh:
        fh.write("Restaurant ID,City,Aggregate rating,Votes\n1,Delhi,4.5,20\n2,Pune,3.9,7\n")
    inferred = read_listing_csv(spark, path)
    assert inferred.columns == ["restaurant_id", "city", "rating", "votes"]
    assert dict(inferred.dtypes)["rating"] == "double"
    declared = read_listing_csv(spark, path, "a long, b string, c string, d string")
    assert declared.columns == ["a", "b", "c", "d"]
