"""Legal but unusual input: huge numbers, text after JSON values, odd CSV cells, replaced files, torn output."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from platewise.operators import cleaning, events, graph, insights, questions
from platewise.plans import runs, service_jobs
from platewise.session import checkpoint_root, input_tag
from platewise.sources.csv_exports import parse_export_bodies

LISTING = "restaurant_id long, name string, city string, locality string, address string, cuisines string, cost string, currency string, rating string, votes string, latitude double, longitude double"


def listings(spark, *cells):
    """Made-up listings of (city, cost, rating, votes)."""
    rows = [(i, f"n{i}", city, "l", "a", "Thai, Cafe", cost, "INR", rating, votes, 1.0, 2.0) for i, (city, cost, rating, votes) in enumerate(cells)]
    return spark.createDataFrame(rows, LISTING)


def test_huge_numbers_neither_fail_nor_drop_rows(spark):
    rows = listings(spark, ("A", "1" * 28, "4.0", "5"), ("A", "100", "5.0", "9223372036854775807"), ("B", "100", "1e30", "7"), ("B", "100", "2.0", "7"))
    top = {r.city: r for r in insights.top_cities(rows).collect()}
    assert top["A"].total_restaurants == 2
    assert top["A"].avg_rating == 4.5
    assert top["A"].avg_cost == pytest.approx((int("1" * 28) + 100) / 2)
    strict = cleaning.clean_strict(rows)
    assert strict.count() == 4
    assert insights.best_city(strict).first().city == "B"
    assert insights.overview_kpis(strict).first().avg_rating == pytest.approx(2.5e29)
    exploded = insights.exploded_rows(rows)
    assert insights.cuisine_avg_rating(exploded).first().rating == pytest.approx(2.5e29)
    assert graph.edge_rating(graph.graph_edges(rows)).first().avg_rating == pytest.approx(5e29)
    assert {r.intent: r.answer for r in questions.answer_table(strict).collect()}["city"] == "B"


def test_equal_means_tie_whatever_the_group_size(spark):
    rows = listings(spark, ("B", "1", "4.1", "1"), ("B", "1", "4.1", "1"), ("B", "1", "4.1", "1"), ("A", "1", "4.1", "1"))
    assert [r.city for r in insights.top_cities(rows).collect()] == ["B", "A"]
    assert insights.best_city(cleaning.clean_strict(rows)).first().city == "A"


def test_text_after_a_json_value_makes_a_record_unusable(spark):
    bad = ['{"event":"a"} trailing', '{"event":"a"}{"event":"b"}', '{"event":"a"}}', "", " ", '{"event":"a"},"end"', '{"event":']
    good = ['{"event":"a"}', ' {"event":"a"}\n', '{"event":"a","event":"b"}']
    rows = [(b"k", text.encode(), "t", 0, i, None, 0) for i, text in enumerate(bad + good)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestamp_type int")
    assert {r.offset: r.reason for r in events.quarantine(records).select("offset", "reason").collect()} == dict.fromkeys(range(len(bad)), "bad_json")
    decoded = {r.offset: r.event for r in events.decode_events(records).collect()}
    assert [decoded[i] for i in range(len(bad))] == [None] * len(bad)
    assert [decoded[i] for i in range(len(bad), len(rows))] == ["a", "a", "b"]


def test_csv_cells_keep_their_places(spark):
    body = 'Restaurant ID,Restaurant Name,City,Votes\r\n1,Joe 5" Pizza,Delhi,3\r\n,Second,Agra,4\r\n\r\n3,"A ""b"", c\r\nd",,\r\n4,last,"Goa",5'
    exports = spark.createDataFrame([("f.csv", body.encode("latin-1"))], "file_name string, body binary")
    got = [(r.restaurant_id, r.name, r.city, r.votes) for r in parse_export_bodies(exports).collect()]
    assert got == [(1, 'Joe 5" Pizza', "Delhi", "3"), (None, "Second", "Agra", "4"), (3, 'A "b", c\r\nd', None, None), (4, "last", "Goa", "5")]


def test_services_publish_all_fields_with_nulls(spark, scratch):
    asked = spark.createDataFrame([(1, None, 100.0, 4.0, None), (2, "A", None, 3.0, "Thai")], "request_id long, city string, budget double, min_rating double, cuisine string")
    served = service_jobs.recommendation_service(listings(spark, ("A", "1", "4", "1")), asked, f"{scratch}/out", f"{scratch}/topic")
    assert served.count() == 2
    records = spark.read.parquet(f"{scratch}/topic").select(F.col("key").cast("string"), F.col("value").cast("string")).collect()
    payloads = sorted((json.loads(r.value) for r in records), key=lambda p: p["min_rating"])
    assert {r.key for r in records} == {"recommendation"}
    assert [set(p) for p in payloads] == [{"event", "timestamp", "city", "budget", "min_rating", "results"}] * 2
    assert payloads[0]["budget"] is None and payloads[1]["city"] is None
    assert all(isinstance(p["timestamp"], float) for p in payloads)


def test_input_tags_follow_a_files_state(spark, tmp_path):
    file = tmp_path / "t.parquet"
    file.write_bytes(b"one")
    first = input_tag(spark, str(file))
    assert input_tag(spark, str(file)) == first
    file.write_bytes(b"longer")
    assert input_tag(spark, str(file)) != first


def test_clusters_need_a_shared_checkpoint_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session)


def test_cleaning_rules_compared(spark, odd_dir):
    found = {r.rule: r for r in runs.run_cleaning_comparison(spark, odd_dir).collect()}
    total = spark.read.parquet(f"{odd_dir}/listings.parquet").count()
    assert len(found) == 6
    assert {r.kept_rows + r.dropped_rows for r in found.values()} == {total}
    assert min(r.kept_rows for r in found.values()) == found["strict"].kept_rows > 0
    assert found["graph"].avg_cost is None


def test_interaction_feed_is_published_by_page(spark, small_dir, scratch):
    feed = service_jobs.run_interaction_events_job(spark, small_dir, topic=f"{scratch}/topic")
    asked = spark.read.parquet(f"{small_dir}/rec_requests.parquet").count()
    pages = {r.page: r["count"] for r in feed.groupBy("page").count().collect()}
    assert pages["recommend"] == pages["live"] == asked
    assert set(pages) == {"recommend", "predict", "chat", "live"}
    sent = [json.loads(r.value.decode()) for r in spark.read.parquet(f"{scratch}/topic").collect()]
    assert len(sent) == feed.count()
    assert {frozenset(p) - {"event", "timestamp"} for p in sent} == {frozenset(fields) for fields in service_jobs.PAGE_FIELDS.values()}
