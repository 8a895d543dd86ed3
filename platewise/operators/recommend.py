"""Constraint-based restaurant recommendation.

A request (city, budget, min_rating, cuisine pattern) selects candidates from
strictly cleaned listings: same city (exact text), cost <= budget,
rating >= min_rating and, unless the pattern is null or empty, a
case-sensitive match of it, as a Python regular expression, somewhere in the
cuisines string.  An invalid pattern matches nothing.

Each candidate scores ``rating * 0.7 + votes_pct * 0.3``, where votes_pct is
the ascending rank of its votes among the request's candidates, ties
averaged, over their number.  The 20 best scores are kept, ties going to the
smaller restaurant_id.

One request is a filter with constants.  Many are served in two passes over
blocks of listings and requests (``request_blocks``), which never write one
row per request and candidate:

1. Each block yields the few listings that may be among the best of any
   request with the same pattern: those with fewer than 20 others that cost no
   more and beat them in rating and votes.  Each request then chooses among
   these alone.  Their number grows with the logarithm of the candidates.
2. The blocks count the candidates with fewer and with equal votes for these
   few alone, which gives their exact scores.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.funnel import recommendation_funnel
from platewise.operators.request_blocks import (
    BLOCK_SEARCHES,
    FOUND,
    HOPEFUL,
    VOTE_COUNTS,
    best_in_block,
    hopeful_in_block,
    in_blocks,
    of_searches,
    pattern_hits,
    votes_in_block,
    with_searches,
)
from platewise.operators.sql_fragments import STRICT_LISTINGS_CTE
from platewise.operators.topk import top_k
from platewise.session import checkpointed

RATING_WEIGHT = 0.7
VOTES_WEIGHT = 0.3
TOP_N = 20
#: Rating that a lead in votes can make up for; a little more, as these are binary fractions.
VOTES_WORTH = VOTES_WEIGHT / RATING_WEIGHT + 1e-6
#: Requests, about, that choose among their searches' finds together.
MERGED_REQUESTS = 1_000
SIGNATURE = ["city", "budget", "min_rating", "pattern"]
CANDIDATE_COLUMNS = ["restaurant_id", "name", "city", "cuisines", "rating", "cost", "votes"]
DEFAULT_REQUEST = {"city": "Ravangar", "budget": 1000.0, "min_rating": 3.5, "cuisine": None}


def best_first() -> list[Column]:
    """By score, rounded so that scores equal by the formula tie, then by id."""
    return [F.round("score", 12).desc(), F.col("restaurant_id").asc()]


def with_score(cands: DataFrame) -> DataFrame:
    """Adds votes_pct and score to candidates that know how many others have ``fewer`` and ``equal`` votes, of ``n``."""
    votes_pct = (F.col("fewer") + (F.col("equal") + 1) / F.lit(2.0)) / F.col("n")
    return cands.withColumn("votes_pct", votes_pct).withColumn(
        "score", F.col("rating") * F.lit(RATING_WEIGHT) + F.col("votes_pct") * F.lit(VOTES_WEIGHT)
    )


# -- one request ---------------------------------------------------------------


def candidates(strict: DataFrame, city: str, budget: float, min_rating: float, cuisine: str | None = None) -> DataFrame:
    """The listings that match one request."""
    found = strict.where((F.col("city") == city) & (F.col("cost") <= budget) & (F.col("rating") >= min_rating))
    if not cuisine:
        return found

    @F.pandas_udf("boolean")
    def matches(cuisines: pd.Series) -> pd.Series:
        return pd.Series(pattern_hits(cuisine, cuisines))

    return found.where(matches("cuisines"))


def scored_candidates(strict: DataFrame, **request) -> DataFrame:
    """Every candidate of one request with votes_pct and score.

    Ranks come from running sums over distinct votes, not over candidates.
    """
    cands = checkpointed(candidates(strict, **request).select(*CANDIDATE_COLUMNS))
    below = Window.orderBy("votes").rowsBetween(Window.unboundedPreceding, -1)
    ranks = cands.groupBy("votes").agg(F.count("*").alias("equal")).withColumns(
        {"fewer": F.coalesce(F.sum("equal").over(below), F.lit(0)), "n": F.sum("equal").over(Window.partitionBy())}
    )
    return with_score(cands.join(ranks, "votes"))


def votes_percentile(strict: DataFrame, **request) -> DataFrame:
    return scored_candidates(strict, **request).select("restaurant_id", "votes", "votes_pct")


def recommend_score(strict: DataFrame, **request) -> DataFrame:
    return scored_candidates(strict, **request).select("restaurant_id", "rating", "votes", "votes_pct", "score")


def recommend(strict: DataFrame, k: int = TOP_N, **request) -> DataFrame:
    """Top-k restaurants for one request, ranked by score, with their display columns."""
    return top_k(scored_candidates(strict, **request), best_first(), k).select("rank", *CANDIDATE_COLUMNS, "score")


# -- many requests ---------------------------------------------------------------


def merged_listings(strict: DataFrame) -> DataFrame:
    """What the search needs of strict listings, repeated rows merged into one with their number of ``copies``."""
    return checkpointed(strict.groupBy("restaurant_id", "city", "cuisines", "rating", "cost", "votes").agg(F.count("*").alias("copies")))


def _usable_requests(requests: DataFrame) -> DataFrame:
    """Requests with city, budget and min_rating, the pattern '' when none is given."""
    return requests.where(
        F.col("city").isNotNull() & F.col("budget").isNotNull() & F.col("min_rating").isNotNull()
    ).select("request_id", "city", "budget", "min_rating", F.coalesce(F.col("cuisine"), F.lit("")).alias("pattern"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct usable request with sig_id, its smallest request id, so that repeated ones are served once."""
    return _usable_requests(requests).groupBy(*SIGNATURE).agg(F.min("request_id").alias("sig_id"))


def _request_ids(requests: DataFrame) -> DataFrame:
    """request_id -> sig_id for usable requests."""
    return _usable_requests(requests).join(distinct_requests(requests), SIGNATURE).select("request_id", "sig_id")


def serve_requests(listings: DataFrame, requests: DataFrame, k: int = TOP_N) -> DataFrame:
    """Top-k per request over ``merged_listings``: request_id, rank, restaurant_id, rating, votes, votes_pct, score."""
    asked = checkpointed(with_searches(distinct_requests(requests)))
    searches = asked.groupBy("city", "pattern", F.col("search_id").alias("sig_id")).agg(F.collect_set("budget").alias("budgets"))
    hopeful = in_blocks(listings, searches, hopeful_in_block(k), HOPEFUL, block_requests=BLOCK_SEARCHES)
    group = F.pmod(F.xxhash64("search_id"), F.lit(asked.count() // MERGED_REQUESTS + 1))
    finalists = checkpointed(
        hopeful.groupBy(group).cogroup(asked.groupBy(group)).applyInPandas(best_in_block(k, VOTES_WORTH, of_searches), FOUND)
    )
    wanted = asked.join(finalists.groupBy("sig_id").agg(F.collect_set("votes").alias("wanted")), "sig_id")
    counts = in_blocks(listings, wanted, votes_in_block, VOTE_COUNTS)
    ranks = counts.groupBy("sig_id", "votes").agg(*[F.sum(name).alias(name) for name in ("fewer", "equal", "n")])
    scored = with_score(finalists.join(ranks, ["sig_id", "votes"]))
    rows = scored.withColumn("copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k)))))
    order = Window.partitionBy("sig_id").orderBy(*best_first())
    top = rows.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return _request_ids(requests).join(top, "sig_id").select("request_id", "rank", "restaurant_id", "rating", "votes", "votes_pct", "score")


def recommend_batch(strict: DataFrame, requests: DataFrame, k: int = TOP_N) -> DataFrame:
    """Top-k candidates per request: request_id, rank, restaurant_id, rating, votes, votes_pct, score."""
    return serve_requests(merged_listings(strict), requests, k)


def recommend_match_count(strict: DataFrame, requests: DataFrame, k: int = TOP_N) -> DataFrame:
    """Recommendations each request gets after the top-k cut, 0 included; counted without a search."""
    counts = recommendation_funnel(strict, requests)
    return counts.select("request_id", F.least(F.col("matching"), F.lit(k)).cast("int").alias("results"))


_S = STRICT_LISTINGS_CTE.strip()

# Every request's candidates, with votes_pct (ties averaged) and score.
_SCORED_CTE = f"""
{_S},
req AS (SELECT * FROM rec_requests WHERE city IS NOT NULL AND budget IS NOT NULL AND min_rating IS NOT NULL),
cand AS (
  SELECT r.request_id, s.restaurant_id, s.name, s.city, s.cuisines, s.rating, s.cost, s.votes
  FROM req r JOIN strict s
    ON s.city = r.city AND s.cost <= r.budget AND s.rating >= r.min_rating
   AND (r.cuisine IS NULL OR r.cuisine = '' OR regexp_matches(s.cuisines, r.cuisine))),
pct AS (
  SELECT *, ((rank() OVER (PARTITION BY request_id ORDER BY votes) - 1)
             + (COUNT(*) OVER (PARTITION BY request_id, votes) + 1) / 2.0)
            / COUNT(*) OVER (PARTITION BY request_id) AS votes_pct
  FROM cand),
scored AS (SELECT *, rating * 0.7 + votes_pct * 0.3 AS score FROM pct),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(score, 12) DESC, restaurant_id) AS INTEGER) AS rank
  FROM scored)
"""

# Top 20 recommendations per request.
RECOMMEND_BATCH_SQL = f"""
WITH {_SCORED_CTE.strip()}
SELECT request_id, rank, restaurant_id, score FROM ranked WHERE rank <= 20
"""

# Recommendations per request after the top-20 cut, every request included.
RECOMMEND_MATCH_COUNT_SQL = f"""
WITH {_SCORED_CTE.strip()}
SELECT q.request_id, CAST(LEAST(COALESCE(c.n, 0), 20) AS INTEGER) AS results
FROM rec_requests q LEFT JOIN (SELECT request_id, COUNT(*) AS n FROM cand GROUP BY request_id) c
  ON q.request_id = c.request_id
"""


def single_request_sql(city: str, budget: float, min_rating: float, cuisine: str | None, select: str) -> str:
    """SQL over one request given as constants, ending in ``select`` over ``ranked``."""
    cuisine_sql = "NULL" if cuisine is None else "'" + cuisine.replace("'", "''") + "'"
    city_sql = "'" + city.replace("'", "''") + "'"
    body = _SCORED_CTE.strip().replace(
        "req AS (SELECT * FROM rec_requests WHERE city IS NOT NULL AND budget IS NOT NULL AND min_rating IS NOT NULL)",
        f"req AS (SELECT 0 AS request_id, {city_sql} AS city, CAST({budget} AS DOUBLE) AS budget, "
        f"CAST({min_rating} AS DOUBLE) AS min_rating, {cuisine_sql} AS cuisine)",
    )
    return f"WITH {body}\n{select}"


# Candidates of the default request with their votes percentile.
VOTES_PERCENTILE_SQL = single_request_sql(**DEFAULT_REQUEST, select="SELECT restaurant_id, votes, votes_pct FROM ranked")

# Candidates of the default request with votes percentile and score.
RECOMMEND_SCORE_SQL = single_request_sql(
    **DEFAULT_REQUEST, select="SELECT restaurant_id, rating, votes, votes_pct, score FROM ranked"
)

# Top 20 of the default request.
RECOMMEND_SQL = single_request_sql(
    **DEFAULT_REQUEST,
    select="SELECT rank, restaurant_id, name, city, cuisines, rating, cost, votes, score FROM ranked WHERE rank <= 20",
)
