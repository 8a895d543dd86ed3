"""Batch jobs that write their reports, over a data folder.

Each job takes its input DataFrames and an output folder, writes what it
produces and returns the written result read back.  The output folder always
holds the latest run, whole: a run writes aside and then takes the place of
the one before (``platewise.session.replace_folder``).  The ``run_*``
functions pick the inputs from a data folder and an output folder under the
session's checkpoint root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.operators import cleaning, funnel, graph, insights, similar
from platewise.functions.numbers import DIGITS_SCALE, exact_mean_expression
from platewise.operators.graph import EDGES_CTE
from platewise.operators.sql_fragments import (
    REGEX_LISTINGS_CTE,
    STRICT_LISTINGS_CTE,
    exact_mean_key_sql,
    exact_mean_sql,
)
from platewise.operators.topk import top_k
from platewise.session import input_name, stage_table, work_path, write_replacing
from platewise.sources.csv_exports import parse_export_bodies
from platewise.sources.tables import read_table, table_path

RESTAURANTS_VIEW = "restaurants"


def _out(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    return work_path(spark, "jobs", job, input_name(table_path(data_dir, table)), "current")


# -- SQL insights report -------------------------------------------------------

_REPORT_SQL = """
SELECT '{report}' AS report,
       CAST(row_number() OVER (ORDER BY avg_rating DESC, total_restaurants DESC, group_value ASC NULLS LAST) AS INT) AS rank,
       group_value, avg_rating, total_restaurants, avg_cost
FROM (
  SELECT {key} AS group_value,
         {rating} AS avg_rating,
         count(*) AS total_restaurants,
         {cost} AS avg_cost
  FROM {view}
  GROUP BY {key}
  ORDER BY avg_rating DESC, total_restaurants DESC, group_value ASC NULLS LAST
  LIMIT {k})
"""


def restaurant_insights_job(listings: DataFrame, out_dir: str, k: int = 20) -> DataFrame:
    """Digits-only cleaning, a named view, and two SQL reports written to their own folders."""
    spark = listings.sparkSession
    # Both reports read the view; it is registered over a written copy of the
    # cleaned rows, so the raw table is scanned and parsed once.
    stage_table(insights.regex_report_rows(listings), "restaurants").createOrReplaceTempView(RESTAURANTS_VIEW)
    rating = exact_mean_expression("rating", DIGITS_SCALE)
    reports = {
        "top_cities": spark.sql(
            _REPORT_SQL.format(report="top_cities", key="city", rating=rating, cost=exact_mean_expression("cost", DIGITS_SCALE), view=RESTAURANTS_VIEW, k=k)
        ),
        "top_cuisines": spark.sql(
            _REPORT_SQL.format(report="top_cuisines", key="cuisines", rating=rating, cost="CAST(NULL AS DOUBLE)", view=RESTAURANTS_VIEW, k=k)
        ),
    }
    written = write_replacing(out_dir, **reports)
    return written["top_cities"].unionByName(written["top_cuisines"])


def run_restaurant_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = read_table(spark, data_dir, "listings")
    return restaurant_insights_job(listings, _out(spark, "restaurant_insights_job", data_dir, "listings"))


# -- graph job -----------------------------------------------------------------


def city_cuisine_graph_job(listings: DataFrame, out_dir: str) -> DataFrame:
    """Write vertices, edges and the six summaries; edges are computed once for both."""
    edges = stage_table(graph.graph_edges(listings), "edges")
    return write_replacing(out_dir, vertices=graph.graph_vertices(listings), edges=edges, summaries=graph.graph_summaries(edges))["summaries"]


def run_city_cuisine_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = read_table(spark, data_dir, "listings")
    return city_cuisine_graph_job(listings, _out(spark, "city_cuisine_graph_job", data_dir, "listings"))


# -- CSV exports ---------------------------------------------------------------


def listing_csv_ingest(exports: DataFrame, out_dir: str) -> DataFrame:
    """Parse every export body into one typed listing table written as Parquet."""
    return write_replacing(out_dir, listings=parse_export_bodies(exports))["listings"]


def run_listing_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = read_table(spark, data_dir, "listing_exports")
    return listing_csv_ingest(exports, _out(spark, "listing_csv_ingest", data_dir, "listing_exports"))


def cuisine_reports(rows: DataFrame) -> dict[str, DataFrame]:
    """The three single-cuisine reports as (report, rank, city, cuisine, value)."""
    exploded = insights.exploded_rows(rows)
    no_city = F.lit(None).cast("string")

    def ranked(df: DataFrame, report: str, value: str, order) -> DataFrame:
        w = Window.orderBy(*order)
        return df.select(
            F.lit(report).alias("report"),
            F.row_number().over(w).cast("int").alias("rank"),
            F.col("city") if "city" in df.columns else no_city.alias("city"),
            "cuisine",
            F.col(value).cast("double").alias("value"),
        )

    return {
        "city_cuisine_rating": ranked(
            insights.city_cuisine_rating(exploded), "city_cuisine_rating", "rating",
            [F.col("rating").desc(), F.col("city").asc(), F.col("cuisine").asc()],
        ),
        "cuisine_popularity": ranked(
            insights.cuisine_popularity(exploded), "cuisine_popularity", "count",
            [F.col("count").desc(), F.col("cuisine").asc()],
        ),
        "cuisine_avg_rating": ranked(
            insights.cuisine_avg_rating(exploded), "cuisine_avg_rating", "rating",
            [F.col("rating").desc(), F.col("cuisine").asc()],
        ),
    }


def cuisine_report_job(exports: DataFrame, out_dir: str) -> DataFrame:
    """Parse the exports, split cuisine lists and write the three reports."""
    rows = stage_table(parse_export_bodies(exports).select("city", "cuisines", "rating", "votes"), "exported listings")
    return reduce(DataFrame.unionByName, write_replacing(out_dir, **cuisine_reports(rows)).values())


def run_cuisine_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = read_table(spark, data_dir, "listing_exports")
    return cuisine_report_job(exports, _out(spark, "cuisine_report_job", data_dir, "listing_exports"))


# -- dashboard overview --------------------------------------------------------

BOARD_COLUMNS = [*insights.BOARD_COLUMNS, "cost_per_vote", "rating_weighted"]


def dashboard_overview(listings: DataFrame, k: int = 10) -> DataFrame:
    """Strict rows with the two features; ten top-rated and ten most-voted as (board, rank, ...)."""
    featured = cleaning.listing_features(cleaning.clean_strict(listings))
    boards = {
        "top_rated": [F.col("rating").desc(), F.col("restaurant_id").asc()],
        "most_voted": [F.col("votes").desc(), F.col("restaurant_id").asc()],
    }
    parts = [
        top_k(featured, order, k).select(F.lit(board).alias("board"), "rank", *BOARD_COLUMNS)
        for board, order in boards.items()
    ]
    return parts[0].unionByName(parts[1])


def run_dashboard_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_overview(read_table(spark, data_dir, "listings"))


# -- What the jobs return, as DuckDB SQL over the source tables. ---------------

_DIGITS = DIGITS_SCALE

# Both digits-only reports, ranked.
RESTAURANT_INSIGHTS_JOB_SQL = f"""
WITH {REGEX_LISTINGS_CTE.strip()},
cities AS (
  SELECT NULLIF(city, '') AS group_value, {exact_mean_key_sql('r_dec', _DIGITS)} AS k,
         {exact_mean_sql('r_dec', _DIGITS)} AS avg_rating, COUNT(*) AS total_restaurants,
         {exact_mean_sql('c_dec', _DIGITS)} AS avg_cost
  FROM regex_rows GROUP BY NULLIF(city, '')),
cuisines AS (
  SELECT NULLIF(cuisines, '') AS group_value, {exact_mean_key_sql('r_dec', _DIGITS)} AS k,
         {exact_mean_sql('r_dec', _DIGITS)} AS avg_rating, COUNT(*) AS total_restaurants,
         CAST(NULL AS DOUBLE) AS avg_cost
  FROM regex_rows GROUP BY NULLIF(cuisines, ''))
SELECT * FROM (
  SELECT 'top_cities' AS report,
         CAST(row_number() OVER (ORDER BY k DESC, total_restaurants DESC, group_value ASC NULLS LAST) AS INTEGER) AS rank,
         group_value, avg_rating, total_restaurants, avg_cost FROM cities)
WHERE rank <= 20
UNION ALL
SELECT * FROM (
  SELECT 'top_cuisines' AS report,
         CAST(row_number() OVER (ORDER BY k DESC, total_restaurants DESC, group_value ASC NULLS LAST) AS INTEGER) AS rank,
         group_value, avg_rating, total_restaurants, avg_cost FROM cuisines)
WHERE rank <= 20
"""


def _ranked_sql(report: str, src: str, dst: str, key: str, value: str, source: str, group: str) -> str:
    return f"""
SELECT * FROM (
  SELECT '{report}' AS report,
         CAST(row_number() OVER (ORDER BY k DESC, src ASC NULLS LAST, dst ASC NULLS LAST) AS INTEGER) AS rank,
         src, dst, value
  FROM (SELECT {src} AS src, {dst} AS dst, {key}, {value} AS value FROM {source} GROUP BY {group}))
WHERE rank <= 20"""


_MEAN = f"{exact_mean_key_sql('rating')} AS k"
_COUNT = "COUNT(*) AS k"
_NORTH = "(SELECT * FROM edges WHERE contains(dst, 'North Indian'))"
_SOUTH = "(SELECT * FROM edges WHERE contains(dst, 'South Indian'))"

# The six graph summaries, ranked.
CITY_CUISINE_GRAPH_JOB_SQL = f"""
WITH {EDGES_CTE.strip()}
{_ranked_sql('in_degree', 'CAST(NULL AS VARCHAR)', 'dst', _COUNT, 'CAST(COUNT(*) AS DOUBLE)', 'edges', 'dst')}
UNION ALL
{_ranked_sql('edge_rating', 'src', 'dst', _MEAN, exact_mean_sql('rating'), 'edges', 'src, dst')}
UNION ALL
{_ranked_sql('north_count', 'src', 'CAST(NULL AS VARCHAR)', _COUNT, 'CAST(COUNT(*) AS DOUBLE)', _NORTH, 'src')}
UNION ALL
{_ranked_sql('south_count', 'src', 'CAST(NULL AS VARCHAR)', _COUNT, 'CAST(COUNT(*) AS DOUBLE)', _SOUTH, 'src')}
UNION ALL
{_ranked_sql('north_rating', 'src', 'dst', _MEAN, exact_mean_sql('rating'), _NORTH, 'src, dst')}
UNION ALL
{_ranked_sql('south_rating', 'src', 'dst', _MEAN, exact_mean_sql('rating'), _SOUTH, 'src, dst')}
"""

# Ten top-rated and ten most-voted strict rows with the two features.
DASHBOARD_OVERVIEW_JOB_SQL = f"""
WITH {STRICT_LISTINGS_CTE.strip()},
featured AS (
  SELECT *, CASE WHEN votes + 1 <> 0 THEN cost / CAST(votes + 1 AS DOUBLE) END AS cost_per_vote,
         rating * votes AS rating_weighted FROM strict)
SELECT * FROM (
  SELECT 'top_rated' AS board, CAST(row_number() OVER (ORDER BY rating DESC, restaurant_id) AS INTEGER) AS rank,
         restaurant_id, name, city, cuisines, rating, cost, votes, cost_per_vote, rating_weighted FROM featured)
WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'most_voted' AS board, CAST(row_number() OVER (ORDER BY votes DESC, restaurant_id) AS INTEGER) AS rank,
         restaurant_id, name, city, cuisines, rating, cost, votes, cost_per_vote, rating_weighted FROM featured)
WHERE rank <= 10
"""


# -- recommendation reports ----------------------------------------------------


def run_recommendation_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each recommendation request has few or no results."""
    strict = cleaning.clean_strict(read_table(spark, data_dir, "listings"))
    report = funnel.recommendation_funnel(strict, read_table(spark, data_dir, "rec_requests"))
    return write_replacing(_out(spark, "recommendation_funnel_job", data_dir, "rec_requests"), funnel=report)["funnel"]


def run_similar_restaurants_job(spark: SparkSession, data_dir: str, k: int = similar.SUGGESTIONS) -> DataFrame:
    """For every restaurant, the k of its city that offer the most similar cuisines."""
    strict = cleaning.clean_strict(read_table(spark, data_dir, "listings"))
    out = _out(spark, "similar_restaurants_job", data_dir, "listings")
    return write_replacing(out, similar=similar.similar_restaurants(strict, k))["similar"]
