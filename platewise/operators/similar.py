"""Restaurants of the same city that offer the most similar cuisines.

The similarity of two restaurants is the share of common cuisines among all
that either offers, so it is worked out once per pair of distinct cuisine
sets.  Pairs are never written: sets meet in blocks (``request_blocks``), which
give only the best few restaurants of each set.

Of a set with many restaurants only the best rated can be suggested.  If there
are enough of them, they are the most similar to each other, and their set is
not compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.cleaning import split_cuisines
from platewise.operators.request_blocks import in_blocks
from platewise.operators.sql_fragments import STRICT_LISTINGS_CTE
from platewise.session import checkpointed

SUGGESTIONS = 10
#: Sets from which a first bound for the best similarities is taken.
FIRST_SETS = 1_000
NEAR = "set_id long, similar_id long, rating double, similarity double"


def placed_in_sets(strict: DataFrame) -> DataFrame:
    """restaurant_id, rating and set_id, the smallest id with the same city and cuisines; that one's row also has these two."""
    pieces = F.array_sort(F.array_distinct(F.filter(split_cuisines(F.col("cuisines")), lambda piece: piece != "")))
    shops = strict.select("restaurant_id", "city", "rating", pieces.alias("cuisines")).dropDuplicates(["restaurant_id"]).where(F.size("cuisines") > 0)
    placed = shops.withColumn("set_id", F.min("restaurant_id").over(Window.partitionBy("city", "cuisines")))
    first = F.col("restaurant_id") == F.col("set_id")
    return placed.select("restaurant_id", "rating", "set_id", *[F.when(first, F.col(name)).alias(name) for name in ("city", "cuisines")])


def cuisine_sets(placed: DataFrame, k: int) -> DataFrame:
    """set_id, city and cuisines of each set, with ``ids`` and ``ratings`` of its k best rated restaurants, best first."""
    in_set = Window.partitionBy("set_id").orderBy(F.col("rating").desc(), "restaurant_id")
    best = placed.select("set_id", "rating", "restaurant_id").withColumn("n", F.row_number().over(in_set)).where(F.col("n") <= k)
    best = best.groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("n", "restaurant_id", "rating"))).alias("best"))
    sets = placed.where("city IS NOT NULL").select("set_id", "city", "cuisines")
    return sets.join(best, "set_id").select("set_id", "city", "cuisines", F.col("best.restaurant_id").alias("ids"), F.col("best.rating").alias("ratings"))


def nearest_in_block(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """For each set asked for, the k most similar restaurants of a block of sets."""

    def search(sets: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        columns = [column.split()[0] for column in NEAR.split(", ")]
        if sets.empty or asked.empty:
            return pd.DataFrame(columns=columns)
        # Equally similar sets are suggested in the order of their best restaurants, so k sets hold the k best restaurants.
        sets = sets.assign(rating=sets.ratings.str[0], first=sets.ids.str[0]).sort_values(["rating", "first"], ascending=[False, True])
        ids, ratings, sizes = sets.ids.tolist(), sets.ratings.tolist(), sets.cuisines.str.len().to_numpy()
        code, cuisines = pd.factorize(np.concatenate(sets.cuisines.tolist()))
        places = np.repeat(np.arange(len(sets)), sizes)[np.argsort(code, kind="stable")]
        offered = dict(zip(cuisines, np.split(places, np.cumsum(np.bincount(code))[:-1])))
        # What many sets offer is added for all sets at once.
        flags = {cuisine: np.bincount(at, minlength=len(sets)).astype(np.uint16) for cuisine, at in offered.items() if len(at) > len(sets) / 64}
        counts, near_ids, near_ratings, alike = [], [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0)]
        for wanted in asked.cuisines:
            common = np.zeros(len(sets), np.uint16)
            for cuisine in wanted:
                if cuisine in flags:
                    common += flags[cuisine]
                elif cuisine in offered:
                    common[offered[cuisine]] += 1
            similarity = common / (sizes + len(wanted) - common)
            least = np.partition(similarity[:FIRST_SETS], -k)[-k] if len(sets) > FIRST_SETS >= k else 0
            near = np.flatnonzero(similarity >= least if least else common)
            near = near[np.argsort(-similarity[near], kind="stable")[:k]]
            members = np.concatenate([near_ids[0], *[ids[place] for place in near]])
            rated = np.concatenate([near_ratings[0], *[ratings[place] for place in near]])
            reached = np.repeat(similarity[near], [len(ids[place]) for place in near])
            best = np.lexsort([members, -rated, -reached])[:k]
            counts.append(len(best))
            near_ids.append(members[best])
            near_ratings.append(rated[best])
            alike.append(reached[best])
        values = [np.repeat(asked.sig_id.to_numpy(), counts), *map(np.concatenate, (near_ids, near_ratings, alike))]
        return pd.DataFrame(dict(zip(columns, values)))

    return search


def similar_restaurants(strict: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """The k most similar other restaurants of each one's city: restaurant_id, rank, similar_id, similarity.

    Equal similarities go by rating, then by the smaller id.  Only restaurants
    with a common cuisine count, so there may be fewer than k.
    """
    placed = checkpointed(placed_in_sets(strict))
    # One more than k, as a restaurant may be among its own set's best.
    sets = checkpointed(cuisine_sets(placed, k + 1))
    enough = F.size("ids") > k
    alone = sets.where(enough).select("set_id", F.explode(F.arrays_zip("ids", "ratings")).alias("one"))
    alone = alone.select("set_id", F.col("one.ids").alias("similar_id"), F.col("one.ratings").alias("rating"), F.lit(1.0).alias("similarity"))
    asked = sets.where(~enough).select("set_id", "city", "cuisines").toDF("sig_id", "city", "cuisines")
    found = in_blocks(sets, asked, nearest_in_block(k + 1), NEAR, ["set_id"]).union(alone)
    nearest = Window.partitionBy("set_id").orderBy(F.col("similarity").desc(), F.col("rating").desc(), "similar_id")
    nearest_few = found.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
    lists = nearest_few.groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("n", "similar_id", "similarity"))).alias("near"))
    others = F.slice(F.filter("near", lambda one: one["similar_id"] != F.col("restaurant_id")), 1, k)
    rows = placed.select("restaurant_id", "set_id").join(lists, "set_id").select("restaurant_id", F.posexplode(others).alias("place", "one"))
    return rows.select("restaurant_id", (F.col("place") + 1).alias("rank"), "one.similar_id", "one.similarity")


# The ten most similar restaurants of each one's city, by comparing all pairs.
SIMILAR_RESTAURANTS_SQL = f"""
WITH {STRICT_LISTINGS_CTE.strip()},
shop AS (
  SELECT DISTINCT restaurant_id, city, rating,
         list_sort(list_distinct(list_filter(string_split(cuisines, ', '), lambda piece: piece <> ''))) AS offers
  FROM strict),
pair AS (
  SELECT a.restaurant_id, b.restaurant_id AS similar_id, b.rating,
         len(list_intersect(a.offers, b.offers)) AS common, len(a.offers) + len(b.offers) AS both_sizes
  FROM shop a JOIN shop b ON a.city = b.city AND a.restaurant_id <> b.restaurant_id),
ranked AS (
  SELECT restaurant_id, similar_id, common / (both_sizes - common) AS similarity,
         CAST(row_number() OVER (PARTITION BY restaurant_id
                                 ORDER BY common / (both_sizes - common) DESC, rating DESC, similar_id) AS INTEGER) AS rank
  FROM pair WHERE common > 0)
SELECT restaurant_id, rank, similar_id, similarity FROM ranked WHERE rank <= 10
"""
