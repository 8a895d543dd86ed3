"""Leaderboards and headline numbers over listings.

Every grouped report here is a hash aggregate with a map-side partial
aggregate, so at most one row per group and partition crosses the shuffle;
top-k reports then keep k rows per partition (see ``topk``).  Means are
taken over exact decimals so ties rank the same in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.columns import evaluate_once
from platewise.functions.numbers import (
    DIGITS_SCALE,
    decimal_value,
    digits_only_text,
    digits_only_value,
    exact_mean,
    finite,
)
from platewise.operators.cleaning import blank_to_null, split_cuisines
from platewise.operators.sql_fragments import (
    EXPLODED_CTE,
    REGEX_LISTINGS_CTE,
    STRICT_LISTINGS_CTE,
    exact_mean_key_sql,
    exact_mean_sql,
)
from platewise.operators.topk import top_k

# ---------------------------------------------------------------------------
# Digits-only reports: cities and whole cuisine strings by average rating.
# ---------------------------------------------------------------------------


def regex_report_rows(listings: DataFrame) -> DataFrame:
    """Rows kept by the digits-only rule, with rating and cost as doubles and blank keys as null."""
    kept = evaluate_once(
        listings.select("city", "cuisines", "rating", "cost"),
        {"rating_txt": digits_only_text(F.col("rating")), "cost_txt": digits_only_text(F.col("cost"))},
    )
    return kept.select(
        blank_to_null(F.col("city")).alias("city"),
        blank_to_null(F.col("cuisines")).alias("cuisines"),
        digits_only_value(F.col("rating_txt")).alias("rating"),
        digits_only_value(F.col("cost_txt")).alias("cost"),
    ).where(F.col("rating").isNotNull() & F.col("cost").isNotNull())


def _rank_by_rating(grouped: DataFrame, key: str, k: int) -> DataFrame:
    order = [F.col("avg_rating").desc(), F.col("total_restaurants").desc(), F.col(key).asc_nulls_last()]
    return top_k(grouped, order, k)


def top_cities(listings: DataFrame, k: int = 20, with_rank: bool = False) -> DataFrame:
    """Cities by average rating, then restaurant count; null city is its own group."""
    grouped = regex_report_rows(listings).groupBy("city").agg(
        exact_mean("rating", DIGITS_SCALE).alias("avg_rating"),
        F.count(F.lit(1)).alias("total_restaurants"),
        exact_mean("cost", DIGITS_SCALE).alias("avg_cost"),
    )
    out = _rank_by_rating(grouped, "city", k)
    cols = ["city", "avg_rating", "total_restaurants", "avg_cost"]
    return out.select(*(["rank"] if with_rank else []), *cols)


def top_cuisine_combos(listings: DataFrame, k: int = 20, with_rank: bool = False) -> DataFrame:
    """Whole cuisine strings (not split) by average rating, then restaurant count."""
    grouped = (
        regex_report_rows(listings)
        .groupBy(F.col("cuisines").alias("cuisine"))
        .agg(exact_mean("rating", DIGITS_SCALE).alias("avg_rating"), F.count(F.lit(1)).alias("total_restaurants"))
    )
    out = _rank_by_rating(grouped, "cuisine", k)
    return out.select(*(["rank"] if with_rank else []), "cuisine", "avg_rating", "total_restaurants")


# Cities by average digits-only rating (20 best).
TOP_CITIES_SQL = f"""
WITH {REGEX_LISTINGS_CTE.strip()},
g AS (
  SELECT NULLIF(city, '') AS city, {exact_mean_key_sql('r_dec', DIGITS_SCALE)} AS k,
         {exact_mean_sql('r_dec', DIGITS_SCALE)} AS avg_rating, COUNT(*) AS total_restaurants,
         {exact_mean_sql('c_dec', DIGITS_SCALE)} AS avg_cost
  FROM regex_rows GROUP BY NULLIF(city, ''))
SELECT city, avg_rating, total_restaurants, avg_cost FROM g
ORDER BY k DESC, total_restaurants DESC, city ASC NULLS LAST LIMIT 20
"""

# Whole cuisine strings by average digits-only rating (20 best).
TOP_CUISINE_COMBOS_SQL = f"""
WITH {REGEX_LISTINGS_CTE.strip()},
g AS (
  SELECT NULLIF(cuisines, '') AS cuisine, {exact_mean_key_sql('r_dec', DIGITS_SCALE)} AS k,
         {exact_mean_sql('r_dec', DIGITS_SCALE)} AS avg_rating, COUNT(*) AS total_restaurants
  FROM regex_rows GROUP BY NULLIF(cuisines, ''))
SELECT cuisine, avg_rating, total_restaurants FROM g
ORDER BY k DESC, total_restaurants DESC, cuisine ASC NULLS LAST LIMIT 20
"""

# ---------------------------------------------------------------------------
# Strict-profile numbers and boards.
# ---------------------------------------------------------------------------


def overview_kpis(strict: DataFrame) -> DataFrame:
    """One row: distinct cities, restaurants and mean rating rounded half-even to 2 places."""
    return strict.agg(
        F.count_distinct("city").alias("cities"),
        F.count(F.lit(1)).alias("restaurants"),
        F.bround(exact_mean("rating"), 2).alias("avg_rating"),
    )


def city_mean_ratings(strict: DataFrame) -> DataFrame:
    return strict.groupBy("city").agg(exact_mean("rating").alias("avg_rating"))


def best_city(strict: DataFrame) -> DataFrame:
    """The city with the highest mean rating; a tie goes to the smallest city text."""
    return top_k(city_mean_ratings(strict), [F.col("avg_rating").desc(), F.col("city").asc()], 1, None)


def most_common_cuisine(strict: DataFrame) -> DataFrame:
    """The most frequent whole cuisine string; a tie goes to the smallest string."""
    counts = strict.groupBy("cuisines").agg(F.count(F.lit(1)).alias("restaurants"))
    return top_k(counts, [F.col("restaurants").desc(), F.col("cuisines").asc()], 1, None)


def max_rating(strict: DataFrame) -> DataFrame:
    return strict.agg(F.max("rating").alias("max_rating"))


def city_counts(strict: DataFrame) -> DataFrame:
    return strict.groupBy("city").agg(F.count(F.lit(1)).alias("restaurants"))


def top_cities_by_count(strict: DataFrame, k: int = 10) -> DataFrame:
    return top_k(city_counts(strict), [F.col("restaurants").desc(), F.col("city").asc()], k, None)


def city_share(strict: DataFrame) -> DataFrame:
    """Every city's row count and its share of all rows.

    The total is a scalar subquery over the per-city counts, which add up
    within each task before they meet.
    """
    counts = city_counts(strict)
    total = counts.select(F.sum("restaurants")).scalar()
    return counts.select("city", "restaurants", (F.col("restaurants") / total).alias("share"))


def distinct_cities(strict: DataFrame) -> DataFrame:
    return city_counts(strict)


def distinct_cuisine_combos(strict: DataFrame) -> DataFrame:
    return strict.groupBy("cuisines").agg(F.count(F.lit(1)).alias("restaurants"))


def cost_rating_points(strict: DataFrame) -> DataFrame:
    return strict.select("restaurant_id", "cost", "rating")


BOARD_COLUMNS = ["restaurant_id", "name", "city", "cuisines", "rating", "cost", "votes"]


def top_rated(strict: DataFrame, k: int = 10) -> DataFrame:
    """k highest-rated rows; ties go to the smaller restaurant_id."""
    out = top_k(strict, [F.col("rating").desc(), F.col("restaurant_id").asc()], k)
    return out.select("rank", *BOARD_COLUMNS)


def most_voted(strict: DataFrame, k: int = 10) -> DataFrame:
    """k most-voted rows; ties go to the smaller restaurant_id."""
    out = top_k(strict, [F.col("votes").desc(), F.col("restaurant_id").asc()], k)
    return out.select("rank", *BOARD_COLUMNS)


def cheapest(strict: DataFrame) -> DataFrame:
    """The lowest-cost row (0 counts); ties go to the smaller restaurant_id."""
    out = top_k(strict, [F.col("cost").asc(), F.col("restaurant_id").asc()], 1, None)
    return out.select("restaurant_id", "name", "city", "cost")


_S = STRICT_LISTINGS_CTE.strip()

# Headline numbers of strict rows.
OVERVIEW_KPIS_SQL = f"""
WITH {_S}
SELECT COUNT(DISTINCT city) AS cities, COUNT(*) AS restaurants,
       CAST(round_even(AVG(CAST(rating AS DECIMAL(38,10))), 2) AS DOUBLE) AS avg_rating
FROM strict
"""

# City with the highest mean strict rating.
BEST_CITY_SQL = f"""
WITH {_S}
SELECT city, avg_rating FROM (
  SELECT city, {exact_mean_key_sql('rating')} AS k, {exact_mean_sql('rating')} AS avg_rating
  FROM strict GROUP BY city)
ORDER BY k DESC, city ASC LIMIT 1
"""

MOST_COMMON_CUISINE_SQL = f"""
WITH {_S}
SELECT cuisines, COUNT(*) AS restaurants FROM strict GROUP BY cuisines
ORDER BY restaurants DESC, cuisines ASC LIMIT 1
"""

MAX_RATING_SQL = f"WITH {_S} SELECT MAX(rating) AS max_rating FROM strict"

TOP_CITIES_BY_COUNT_SQL = f"""
WITH {_S}
SELECT city, COUNT(*) AS restaurants FROM strict GROUP BY city ORDER BY restaurants DESC, city ASC LIMIT 10
"""

CITY_SHARE_SQL = f"""
WITH {_S}
SELECT city, COUNT(*) AS restaurants, COUNT(*) / (SELECT COUNT(*) FROM strict) AS share
FROM strict GROUP BY city
"""

DISTINCT_CITIES_SQL = f"WITH {_S} SELECT city, COUNT(*) AS restaurants FROM strict GROUP BY city"

DISTINCT_CUISINE_COMBOS_SQL = f"WITH {_S} SELECT cuisines, COUNT(*) AS restaurants FROM strict GROUP BY cuisines"

COST_RATING_POINTS_SQL = f"WITH {_S} SELECT restaurant_id, cost, rating FROM strict"

TOP_RATED_SQL = f"""
WITH {_S}
SELECT CAST(row_number() OVER (ORDER BY rating DESC, restaurant_id ASC) AS INTEGER) AS rank,
       restaurant_id, name, city, cuisines, rating, cost, votes
FROM strict ORDER BY rating DESC, restaurant_id ASC LIMIT 10
"""

MOST_VOTED_SQL = f"""
WITH {_S}
SELECT CAST(row_number() OVER (ORDER BY votes DESC, restaurant_id ASC) AS INTEGER) AS rank,
       restaurant_id, name, city, cuisines, rating, cost, votes
FROM strict ORDER BY votes DESC, restaurant_id ASC LIMIT 10
"""

CHEAPEST_SQL = f"""
WITH {_S}
SELECT restaurant_id, name, city, cost FROM strict ORDER BY cost ASC, restaurant_id ASC LIMIT 1
"""

# ---------------------------------------------------------------------------
# Single-cuisine reports over the exploded profile.
# ---------------------------------------------------------------------------


def exploded_rows(rows: DataFrame) -> DataFrame:
    """(city, cuisine, rating) per cuisine piece.

    Input needs city, cuisines, rating and votes text.  Rating and votes must
    parse; pieces come from splitting on exactly ', '; null or empty city or
    piece is left out.
    """
    raw = evaluate_once(
        rows.select("city", "cuisines", "rating", "votes"),
        {"rating": decimal_value(F.col("rating")), "votes": decimal_value(F.col("votes"))},
    )
    parsed = raw.select("city", "cuisines", finite(F.col("rating")).alias("rating"), finite(F.col("votes")).alias("votes"))
    parsed = parsed.where(F.col("rating").isNotNull() & F.col("votes").isNotNull() & (F.col("city") != ""))
    return parsed.select("city", F.explode(split_cuisines(F.col("cuisines"))).alias("cuisine"), "rating").where(
        F.col("cuisine") != ""
    )


def city_cuisine_rating(exploded: DataFrame, k: int = 20) -> DataFrame:
    grouped = exploded.groupBy("city", "cuisine").agg(exact_mean("rating").alias("rating"))
    return top_k(grouped, [F.col("rating").desc(), F.col("city").asc(), F.col("cuisine").asc()], k, None)


def cuisine_popularity(exploded: DataFrame, k: int = 20) -> DataFrame:
    grouped = exploded.groupBy("cuisine").agg(F.count(F.lit(1)).alias("count"))
    return top_k(grouped, [F.col("count").desc(), F.col("cuisine").asc()], k, None)


def cuisine_avg_rating(exploded: DataFrame, k: int = 10) -> DataFrame:
    grouped = exploded.groupBy("cuisine").agg(exact_mean("rating").alias("rating"))
    return top_k(grouped, [F.col("rating").desc(), F.col("cuisine").asc()], k, None)


_E = EXPLODED_CTE.strip()

CITY_CUISINE_RATING_SQL = f"""
WITH {_E}
SELECT city, cuisine, rating FROM (
  SELECT city, cuisine, {exact_mean_key_sql('rating')} AS k, {exact_mean_sql('rating')} AS rating
  FROM exploded GROUP BY city, cuisine)
ORDER BY k DESC, city ASC, cuisine ASC LIMIT 20
"""

CUISINE_POPULARITY_SQL = f"""
WITH {_E}
SELECT cuisine, COUNT(*) AS count FROM exploded GROUP BY cuisine ORDER BY count DESC, cuisine ASC LIMIT 20
"""

CUISINE_AVG_RATING_SQL = f"""
WITH {_E}
SELECT cuisine, rating FROM (
  SELECT cuisine, {exact_mean_key_sql('rating')} AS k, {exact_mean_sql('rating')} AS rating
  FROM exploded GROUP BY cuisine)
ORDER BY k DESC, cuisine ASC LIMIT 10
"""


# ---------------------------------------------------------------------------
# Data quality: one city written several ways.
# ---------------------------------------------------------------------------


def city_key(city: Column) -> Column:
    """A city text trimmed and lower-cased: the spelling-insensitive key."""
    return F.lower(F.trim(city))


def city_text_variants(listings: DataFrame) -> DataFrame:
    """Cities written in more than one exact text (case, padding), with their spellings.

    Every report here groups by exact city text, so 'Ravangar' and
    'ravangar ' count as two cities; this lists where that happens and how
    many listings each key covers.  A key's spellings are few, so collecting
    them per key stays small.
    """
    spellings = listings.where(F.col("city").isNotNull() & (F.col("city") != "")).groupBy("city").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        spellings.groupBy(city_key(F.col("city")).alias("city_key"))
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").alias("listings"),
            F.sort_array(F.collect_list("city")).alias("texts"),
        )
        .where(F.col("variants") > 1)
    )


# Cities written in more than one exact text.
CITY_TEXT_VARIANTS_SQL = """
SELECT city_key, COUNT(*) AS variants, SUM(n) AS listings, list_sort(list(city)) AS texts
FROM (SELECT city, lower(trim(city)) AS city_key, COUNT(*) AS n FROM listings WHERE city <> '' GROUP BY city)
GROUP BY city_key HAVING COUNT(*) > 1
"""
