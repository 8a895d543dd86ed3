"""Why a recommendation request has few results: what each of its conditions leaves.

Counting restaurants within a budget and above a rating needs no scan per
request.  Listings that agree in city, cuisines, cost and rating are merged;
sorted by cost, their ratings form a sequence in which one pass per binary
digit of the rating's rank counts, for all requests at once, how many of the
affordable ones are rated well enough.  Work grows with listings plus
requests, not with their product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.request_blocks import in_blocks, matching
from platewise.operators.sql_fragments import STRICT_LISTINGS_CTE
from platewise.session import checkpointed

STEPS = ["in_city", "in_budget", "well_rated", "matching"]
CONDITIONS = ["city", "budget", "min_rating", "cuisine"]
ASKED = ["city", "budget", "min_rating", "pattern"]
#: Requests are cheap to count, so that many share one block of listings.
BLOCK_REQUESTS = 500_000
#: For so few requests with one pattern, a look at each one's affordable listings costs less than sorting them.
FEW_REQUESTS = 30


def running(weights: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(weights)])


def count_within(cost: np.ndarray, rating: np.ndarray, copies: np.ndarray, budget: np.ndarray, min_rating: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per request, the copies with cost <= budget, and those of them with rating >= min_rating."""
    order = np.argsort(cost, kind="stable")
    copies, rating = copies[order], rating[order]
    end = np.searchsorted(cost[order], budget, side="right")
    affordable = running(copies)[end]
    if len(end) <= FEW_REQUESTS:
        return affordable, np.array([copies[:last] @ (rating[:last] >= least) for last, least in zip(end, min_rating)], np.int64)
    ratings, rank = np.unique(rating, return_inverse=True)
    least = np.searchsorted(ratings, min_rating, side="left")
    start, well_rated = np.zeros_like(end), np.zeros_like(affordable)
    for digit in reversed(range(len(ratings).bit_length())):
        # Rows whose rank has this digit move behind the others; each request follows the rows that agree with its least rank.
        high = (rank >> digit & 1).astype(bool)
        highs, weights = running(high), running(copies * high)
        wants_high = (least >> digit & 1).astype(bool)
        well_rated += np.where(wants_high, 0, weights[end] - weights[start])
        lows = len(rank) - highs[-1]
        start, end = (np.where(wants_high, lows + highs[at], at - highs[at]) for at in (start, end))
        rank, copies = (np.concatenate([values[~high], values[high]]) for values in (rank, copies))
    total = running(copies)
    return affordable, well_rated + total[end] - total[start]


def funnel_in_block(listings: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
    """What each condition leaves of a block of listings, for a block of requests."""
    if listings.empty or requests.empty:
        return pd.DataFrame(columns=["sig_id", *STEPS])
    # Sorted once, as sorting rows in order again is cheap.
    listings = listings.sort_values("cost")
    cost, rating, copies = (listings[name].to_numpy() for name in ("cost", "rating", "copies"))
    found = requests[["sig_id"]].assign(in_city=copies.sum())
    found["in_budget"], found["well_rated"] = count_within(cost, rating, copies, requests.budget.to_numpy(), requests.min_rating.to_numpy())
    found["matching"] = found.well_rated
    for hit, same in matching(listings, requests[requests.pattern != ""]):
        found.loc[same.index, "matching"] = count_within(cost[hit], rating[hit], copies[hit], same.budget.to_numpy(), same.min_rating.to_numpy())[1]
    return found


def recommendation_funnel(strict: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, the restaurants left after each condition and the first condition that left none (``lost_at``).

    A missing city, budget or min_rating, or an invalid pattern, leaves none.
    Repeated listings count each time.
    """
    merged = checkpointed(strict.groupBy("city", "cuisines", "cost", "rating").agg(F.count("*").alias("copies")))
    asked = requests.select(
        "request_id",
        "city",
        F.coalesce(F.nanvl("budget", F.lit(float("-inf"))), F.lit(float("-inf"))).alias("budget"),
        F.coalesce(F.nanvl("min_rating", F.lit(float("inf"))), F.lit(float("inf"))).alias("min_rating"),
        F.coalesce("cuisine", F.lit("")).alias("pattern"),
    )
    distinct = checkpointed(asked.where("city IS NOT NULL").groupBy(*ASKED).agg(F.min("request_id").alias("sig_id")))
    schema = "sig_id long, " + ", ".join(f"{step} long" for step in STEPS)
    counts = in_blocks(merged, distinct, funnel_in_block, schema, ["cuisines", "rating", "cost"], BLOCK_REQUESTS)
    counts = counts.groupBy("sig_id").agg(*[F.sum(step).alias(step) for step in STEPS])
    rows = asked.join(distinct.join(counts, "sig_id"), ASKED, "left").na.fill(0, STEPS)
    lost = F.coalesce(*[F.when(F.col(step) == 0, F.lit(condition)) for step, condition in zip(STEPS, CONDITIONS)])
    return rows.select("request_id", *STEPS, lost.alias("lost_at"))


# What each condition of a request leaves, by joining every request with its city's listings.
RECOMMENDATION_FUNNEL_SQL = f"""
WITH {STRICT_LISTINGS_CTE.strip()},
step AS (
  SELECT r.request_id, COUNT(s.restaurant_id) AS in_city,
         COUNT(*) FILTER (s.cost <= r.budget) AS in_budget,
         COUNT(*) FILTER (s.cost <= r.budget AND s.rating >= r.min_rating) AS well_rated,
         COUNT(*) FILTER (s.cost <= r.budget AND s.rating >= r.min_rating
                          AND (r.cuisine IS NULL OR r.cuisine = '' OR regexp_matches(s.cuisines, r.cuisine))) AS matching
  FROM rec_requests r LEFT JOIN strict s ON s.city = r.city
  GROUP BY r.request_id)
SELECT *, CASE WHEN in_city = 0 THEN 'city' WHEN in_budget = 0 THEN 'budget'
               WHEN well_rated = 0 THEN 'min_rating' WHEN matching = 0 THEN 'cuisine' END AS lost_at
FROM step
"""
