"""The city-to-cuisine graph.

Vertices are cities and whole cuisine strings; each listing with a city,
cuisine string and parsable rating is one rated edge from its city to its
cuisine string.  Parallel edges are kept, so degrees count restaurants.
The summaries are grouped aggregates with partial aggregation and top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.columns import evaluate_once
from platewise.functions.numbers import decimal_value, exact_mean, finite
from platewise.operators.cleaning import blank_to_null
from platewise.operators.sql_fragments import exact_mean_key_sql, exact_mean_sql, number_sql
from platewise.operators.topk import top_k

TOP_N = 20
NORTH = "North Indian"
SOUTH = "South Indian"


def graph_vertices(listings: DataFrame) -> DataFrame:
    """Distinct cities typed 'city' and distinct cuisine strings typed 'cuisine'; a null id is a vertex."""
    cities = listings.select(blank_to_null(F.col("city")).alias("id")).distinct().withColumn("type", F.lit("city"))
    cuisines = (
        listings.select(blank_to_null(F.col("cuisines")).alias("id")).distinct().withColumn("type", F.lit("cuisine"))
    )
    return cities.unionByName(cuisines)


def graph_edges(listings: DataFrame) -> DataFrame:
    """One (src city, dst cuisine string, rating) edge per listing with all three present."""
    raw = evaluate_once(listings.select("city", "cuisines", "rating"), {"rating": decimal_value(F.col("rating"))})
    return raw.select(
        blank_to_null(F.col("city")).alias("src"),
        blank_to_null(F.col("cuisines")).alias("dst"),
        finite(F.col("rating")).alias("rating"),
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("rating").isNotNull())


def in_degree(edges: DataFrame, k: int = TOP_N) -> DataFrame:
    counts = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("inDegree"))
    return top_k(counts, [F.col("inDegree").desc(), F.col("dst").asc()], k, None)


def edge_rating(edges: DataFrame, k: int = TOP_N) -> DataFrame:
    means = edges.groupBy("src", "dst").agg(exact_mean("rating").alias("avg_rating"))
    return top_k(means, [F.col("avg_rating").desc(), F.col("src").asc(), F.col("dst").asc()], k, None)


def edges_containing(edges: DataFrame, text: str) -> DataFrame:
    """Edges whose cuisine string contains ``text`` literally (case-sensitive, no pattern meaning)."""
    return edges.where(F.col("dst").contains(F.lit(text)))


def subset_count(edges: DataFrame, text: str = NORTH, k: int = TOP_N) -> DataFrame:
    counts = edges_containing(edges, text).groupBy("src").agg(F.count(F.lit(1)).alias("edges"))
    return top_k(counts, [F.col("edges").desc(), F.col("src").asc()], k, None)


def subset_rating(edges: DataFrame, text: str = NORTH, k: int = TOP_N) -> DataFrame:
    return edge_rating(edges_containing(edges, text), k)


def graph_summaries(edges: DataFrame, k: int = TOP_N) -> DataFrame:
    """The six summaries as one table: report, rank, src, dst, value (unused key columns null)."""
    no_key = F.lit(None).cast("string")

    def ranked(grouped: DataFrame, report: str) -> DataFrame:
        order = [F.col("v").desc(), F.col("src").asc_nulls_last(), F.col("dst").asc_nulls_last()]
        return top_k(grouped, order, k).select(
            F.lit(report).alias("report"), "rank", "src", "dst", F.col("v").cast("double").alias("value")
        )

    def mean_by_pair(subset: DataFrame) -> DataFrame:
        return subset.groupBy("src", "dst").agg(exact_mean("rating").alias("v"))

    def count_by_city(subset: DataFrame) -> DataFrame:
        return subset.groupBy("src").agg(F.count(F.lit(1)).alias("v")).withColumn("dst", no_key)

    degree = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("v")).withColumn("src", no_key)
    north, south = edges_containing(edges, NORTH), edges_containing(edges, SOUTH)
    parts = [
        ranked(degree, "in_degree"),
        ranked(mean_by_pair(edges), "edge_rating"),
        ranked(count_by_city(north), "north_count"),
        ranked(count_by_city(south), "south_count"),
        ranked(mean_by_pair(north), "north_rating"),
        ranked(mean_by_pair(south), "south_rating"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Edges as a DuckDB CTE.
EDGES_CTE = f"""
edges AS (
  SELECT * FROM (SELECT NULLIF(city, '') AS src, NULLIF(cuisines, '') AS dst, {number_sql('rating')} AS rating
                 FROM listings)
  WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(rating))
"""

GRAPH_VERTICES_SQL = """
SELECT DISTINCT NULLIF(city, '') AS id, 'city' AS type FROM listings
UNION ALL
SELECT DISTINCT NULLIF(cuisines, '') AS id, 'cuisine' AS type FROM listings
"""

GRAPH_EDGES_SQL = f"WITH {EDGES_CTE.strip()} SELECT src, dst, rating FROM edges"

GRAPH_IN_DEGREE_SQL = f"""
WITH {EDGES_CTE.strip()}
SELECT dst, COUNT(*) AS inDegree FROM edges GROUP BY dst ORDER BY inDegree DESC, dst LIMIT 20
"""

GRAPH_EDGE_RATING_SQL = f"""
WITH {EDGES_CTE.strip()}
SELECT src, dst, avg_rating FROM (
  SELECT src, dst, {exact_mean_key_sql('rating')} AS k, {exact_mean_sql('rating')} AS avg_rating
  FROM edges GROUP BY src, dst)
ORDER BY k DESC, src, dst LIMIT 20
"""

# Cities by count of edges whose cuisine string contains 'North Indian'.
GRAPH_CUISINE_SUBSET_COUNT_SQL = f"""
WITH {EDGES_CTE.strip()}
SELECT src, COUNT(*) AS edges FROM edges WHERE contains(dst, '{NORTH}')
GROUP BY src ORDER BY edges DESC, src LIMIT 20
"""

# Mean rating per (city, cuisine string) over edges containing 'North Indian'.
GRAPH_CUISINE_SUBSET_RATING_SQL = f"""
WITH {EDGES_CTE.strip()}
SELECT src, dst, avg_rating FROM (
  SELECT src, dst, {exact_mean_key_sql('rating')} AS k, {exact_mean_sql('rating')} AS avg_rating
  FROM edges WHERE contains(dst, '{NORTH}') GROUP BY src, dst)
ORDER BY k DESC, src, dst LIMIT 20
"""
