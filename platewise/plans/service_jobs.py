"""Services that answer every request in a table and publish one event per answer.

Events are (key, value) records: the key is the event type, the value the
JSON payload {event, timestamp, ...fields} with the timestamp in epoch
seconds at publishing time.  They go to a Kafka topic when broker options
are given, otherwise they are appended to a Parquet folder with the
topic's (key, value) columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import cleaning, ml, questions, recommend
from platewise.operators.events import encode_events
from platewise.plans import model_jobs
from platewise.session import fresh_path, input_tag, stage_table, work_path
from platewise.sources.event_topic import publish
from platewise.sources.tables import read_table, table_path


def _dirs(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    base = work_path(spark, "jobs", job, input_tag(spark, table_path(data_dir, "listings")))
    return f"{base}/output", f"{base}/topic"


def recommendation_service(
    listings: DataFrame, requests: DataFrame, out_dir: str, topic: str | None = None, kafka: dict | None = None
) -> DataFrame:
    """Recommend for every request, write the recommendations, publish one event per request.

    The match count is taken from the written recommendations, so the
    candidate search runs once.
    """
    spark = listings.sparkSession
    recs = recommend.recommend_batch(cleaning.clean_strict(listings), requests).select("request_id", "rank", "restaurant_id", "score")
    run = fresh_path(out_dir)
    recs.write.parquet(f"{run}/recommendations")
    written = spark.read.parquet(f"{run}/recommendations")
    counts = written.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
    rows = requests.join(counts, "request_id", "left").select(
        "request_id",
        F.lit("recommendation").alias("event"),
        "city",
        "budget",
        "min_rating",
        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("results"),
    )
    rows.write.parquet(f"{run}/served")
    served = spark.read.parquet(f"{run}/served")
    events = encode_events(served, F.lit("recommendation"), ["event", "city", "budget", "min_rating", "results"])
    publish(events, topic, kafka)
    return served


def run_recommendation_service_job(spark: SparkSession, data_dir: str, kafka: dict | None = None) -> DataFrame:
    out, topic = _dirs(spark, "recommendation_service_job", data_dir)
    listings = read_table(spark, data_dir, "listings")
    return recommendation_service(listings, read_table(spark, data_dir, "rec_requests"), out, topic, kafka)


def question_answer_service(
    listings: DataFrame, asked: DataFrame, out_dir: str, topic: str | None = None, kafka: dict | None = None
) -> DataFrame:
    """Answer every non-empty question and publish a chat_query event with the query and answer."""
    spark = listings.sparkSession
    answered = questions.answer_questions(cleaning.clean_strict(listings), asked).select(
        "question_id", F.lit("chat_query").alias("event"), F.col("question").alias("query"), F.col("answer").alias("response")
    )
    run = fresh_path(out_dir)
    answered.write.parquet(f"{run}/answers")
    written = spark.read.parquet(f"{run}/answers")
    publish(encode_events(written, F.lit("chat_query"), ["event", "query", "response"]), topic, kafka)
    return written


def run_question_answer_service_job(spark: SparkSession, data_dir: str, kafka: dict | None = None) -> DataFrame:
    out, topic = _dirs(spark, "question_answer_service_job", data_dir)
    listings = read_table(spark, data_dir, "listings")
    return question_answer_service(listings, read_table(spark, data_dir, "chat_questions"), out, topic, kafka)


def score_prediction_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """request_id, votes, cost and the model's unclamped prediction (null when an input is null)."""
    return ml.predict(model, requests, ["votes", "cost"], ["request_id", "votes", "cost"])


def rating_prediction_service(
    model: PipelineModel, requests: DataFrame, out_dir: str, topic: str | None = None, kafka: dict | None = None
) -> DataFrame:
    spark = requests.sparkSession
    scored = score_prediction_requests(model, requests).select(
        "request_id", F.lit("rating_prediction").alias("event"), "votes", "cost", "prediction"
    )
    run = fresh_path(out_dir)
    scored.write.parquet(f"{run}/predictions")
    written = spark.read.parquet(f"{run}/predictions")
    publish(encode_events(written, F.lit("rating_prediction"), ["event", "votes", "cost", "prediction"]), topic, kafka)
    return written


def run_rating_prediction_service_job(spark: SparkSession, data_dir: str, kafka: dict | None = None) -> DataFrame:
    out, topic = _dirs(spark, "rating_prediction_service_job", data_dir)
    model = model_jobs.forest_model(spark, data_dir)
    return rating_prediction_service(model, read_table(spark, data_dir, "prediction_requests"), out, topic, kafka)


# Fields that each page of the app sends besides event and timestamp.
PAGE_FIELDS = {
    "recommend": ["city", "budget", "min_rating", "results"],
    "predict": ["votes", "cost", "prediction"],
    "chat": ["query", "response"],
    "live": ["city", "rating", "cost"],
}


def interaction_feed(listings: DataFrame, asked: DataFrame, rated: DataFrame, chats: DataFrame, model: PipelineModel) -> DataFrame:
    """What the app's pages produced, one row per page and request.

    ``asked`` are recommendation requests, which also stand in for entries
    typed into the live page; ``rated`` prediction requests; ``chats``
    questions.  Columns that a page doesn't send are null.
    """
    strict = stage_table(cleaning.clean_strict(listings), "strict_listings")

    def seconds(column: str) -> Column:
        return (F.unix_micros(F.col(column).cast("timestamp")) / 1e6).alias("timestamp")

    def page(name: str, event: str, rows: DataFrame, key: str, time: str) -> DataFrame:
        return rows.select(F.lit(name).alias("page"), F.col(key).alias("source_id"), F.lit(event).alias("event"), seconds(time), *PAGE_FIELDS[name])

    counted = recommend.recommend_match_count(strict, asked)
    scored = score_prediction_requests(model, rated).select("request_id", "prediction")
    answered = questions.answer_questions(strict, chats).select("question_id", F.col("question").alias("query"), F.col("answer").alias("response"))
    typed = asked.select("request_id", "requested_at", "city", F.col("min_rating").alias("rating"), F.col("budget").alias("cost"))
    pages = [
        page("recommend", "recommendation", asked.join(counted, "request_id"), "request_id", "requested_at"),
        page("predict", "rating_prediction", rated.join(scored, "request_id"), "request_id", "requested_at"),
        page("chat", "chat_query", chats.select("question_id", "asked_at").join(answered, "question_id"), "question_id", "asked_at"),
        page("live", "recommendation", typed, "request_id", "requested_at"),
    ]
    feed = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), pages)
    columns = ["city", "budget", "min_rating", "results", "rating", "cost", "votes", "prediction", "query", "response"]
    return feed.select("page", "source_id", "event", "timestamp", *columns)


def run_interaction_events_job(spark: SparkSession, data_dir: str, kafka: dict | None = None, topic: str | None = None) -> DataFrame:
    """Write the feed of page events and publish each as a record of exactly its page's fields."""
    out, own_topic = _dirs(spark, "interaction_events_job", data_dir)
    tables = [read_table(spark, data_dir, name) for name in ("listings", "rec_requests", "prediction_requests", "chat_questions")]
    run = fresh_path(out)
    interaction_feed(*tables, model_jobs.forest_model(spark, data_dir)).write.parquet(run)
    feed = spark.read.parquet(run)
    for page, fields in PAGE_FIELDS.items():
        publish(encode_events(feed.where(F.col("page") == page), F.col("event"), ["event", *fields], F.col("timestamp")), topic or own_topic, kafka)
    return feed


# -- What the services return, as DuckDB SQL over the source tables. -----------

# One row per request with its number of recommendations after the top-20 cut.
RECOMMENDATION_SERVICE_JOB_SQL = (
    "WITH counted AS ("
    + recommend.RECOMMEND_MATCH_COUNT_SQL.strip()
    + ")\nSELECT q.request_id, 'recommendation' AS event, q.city, q.budget, q.min_rating, c.results\n"
    "FROM rec_requests q JOIN counted c ON q.request_id = c.request_id"
)

# One row per non-empty question with its answer.
QUESTION_ANSWER_SERVICE_JOB_SQL = (
    "WITH answered AS ("
    + questions.ANSWER_QUESTIONS_SQL.strip()
    + ")\nSELECT a.question_id, 'chat_query' AS event, q.question AS query, a.answer AS response\n"
    "FROM answered a JOIN chat_questions q ON a.question_id = q.question_id"
)
