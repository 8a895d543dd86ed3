"""Serving many recommendation requests without listing each one's candidates.

Listings and requests of a city meet in blocks of bounded size, so a city with
a large share of all rows is served by many tasks.  Inside a block, numpy
selects each request's candidates and keeps only what the caller needs of
them: the few that may be among the best, or counts of votes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from heapq import heappush, heapreplace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LISTINGS = 100_000
#: Many, as a pattern is looked up, and a listing sent, once per block of requests.
BLOCK_REQUESTS = 20_000
#: Searches are looked up in a block one after another, each for many budgets.
BLOCK_SEARCHES = 500
#: Tasks that blocks are spread over: their work has little to do with their size in bytes.
BLOCK_TASKS = 200
#: Pairs of request and listing that are compared at once.
COMPARED_PAIRS = 4_000_000
#: Rows after which those that can't be among the best any more are left out at once.
STRETCH = 500
#: Patterns without special characters, but for the choice between several.
PLAIN = re.compile(r"[\w ,&'/|-]*")
BEST_FIRST = {"rating": False, "votes": False, "restaurant_id": True}
FOUND = "sig_id long, restaurant_id long, rating double, votes long, copies long"
FOUND_COLUMNS = [column.split()[0] for column in FOUND.split(", ")]
HOPEFUL = "search_id long, restaurant_id long, rating double, cost double, votes long, copies long"
HOPEFUL_COLUMNS = [column.split()[0] for column in HOPEFUL.split(", ")]
VOTE_COUNTS = "sig_id long, votes long, fewer long, equal long, n long"


def pattern_hits(pattern: str, texts: Sequence[str]) -> np.ndarray:
    """Which texts hold a match of a regular expression; an invalid one matches nothing."""
    if PLAIN.fullmatch(pattern):
        # Plain texts, or a choice of them, need no regular expression.
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        hits = [pc.match_substring(texts, part).to_numpy(zero_copy_only=False) for part in set(pattern.split("|"))]
        return np.logical_or.reduce(hits).astype(bool)
    try:
        search = re.compile(pattern).search
    except re.error:
        return np.zeros(len(texts), bool)
    texts = texts.to_pylist() if isinstance(texts, pa.Array) else texts
    return np.fromiter((search(text) is not None for text in texts), bool, len(texts))


def undominated(votes: np.ndarray, k: int) -> np.ndarray:
    """Places of the rows that may be among the ``k`` best, of rows sorted by ``BEST_FIRST``.

    A score grows with the rating and with the votes, so a row is out once
    ``k`` rows before it have at least as many votes.
    """
    most: list[int] = []
    kept = []
    for start in range(0, len(votes), STRETCH):
        part = votes[start : start + STRETCH]
        hopeful = np.flatnonzero(part > most[0]) if len(most) == k else np.arange(len(part))
        for place, value in zip((hopeful + start).tolist(), part[hopeful].tolist()):
            if len(most) < k:
                heappush(most, value)
            elif value > most[0]:
                heapreplace(most, value)
            else:
                continue
            kept.append(place)
    return np.array(kept, np.int64)


class CuisineTexts:
    """Distinct cuisine lists, with the lists that each single cuisine stands in.

    A plain pattern is looked up among the few single cuisines first, then in
    the lists that hold the rarest part of it.
    """

    def __init__(self, texts: Sequence[str]):
        self.texts = pa.array(texts, pa.string())
        lists = pc.split_pattern(self.texts, ",")
        pieces = lists.flatten().dictionary_encode()
        self.pieces, code = pieces.dictionary, pieces.indices.to_numpy()
        holders = np.repeat(np.arange(len(self.texts)), pc.list_value_length(lists).to_numpy())
        self.holders = holders[np.argsort(code, kind="stable")]
        self.ends = np.cumsum(np.bincount(code, minlength=len(self.pieces)))

    def holding(self, part: str) -> np.ndarray:
        """Places of the lists with a cuisine that contains ``part``, which has no comma."""
        found = np.flatnonzero(pc.match_substring(self.pieces, part).to_numpy(zero_copy_only=False))
        starts = np.concatenate([[0], self.ends])
        chosen = np.zeros(len(self.texts), bool)
        for one in found:
            chosen[self.holders[starts[one] : starts[one + 1]]] = True
        return np.flatnonzero(chosen)

    def hits(self, pattern: str) -> np.ndarray:
        """The same as ``pattern_hits`` of all texts."""
        if not PLAIN.fullmatch(pattern):
            return pattern_hits(pattern, self.texts)
        hits = np.zeros(len(self.texts), bool)
        for choice in set(pattern.split("|")):
            parts = choice.split(",")
            places = min(map(self.holding, parts), key=len)
            if len(parts) > 1:
                places = places[pattern_hits(choice, self.texts.take(pa.array(places)))]
            hits[places] = True
        return hits


def matching(listings: pd.DataFrame, requests: pd.DataFrame) -> Iterator[tuple[np.ndarray, pd.DataFrame]]:
    """For each pattern of a block, the places of the listings that match it, and its requests."""
    code, cuisines = pd.factorize(listings.cuisines)
    texts = CuisineTexts(cuisines)
    for pattern, same in requests.groupby("pattern"):
        yield np.flatnonzero(texts.hits(pattern)[code]) if pattern else np.arange(len(listings)), same


def with_searches(requests: DataFrame) -> DataFrame:
    """Adds search_id to distinct requests: the same for up to ``BLOCK_REQUESTS`` of them that share city and pattern."""
    place = F.row_number().over(Window.partitionBy("city", "pattern").orderBy("sig_id")) - 1
    part = requests.withColumn("part", F.floor(place / BLOCK_REQUESTS))
    return part.withColumn("search_id", F.min("sig_id").over(Window.partitionBy("city", "pattern", "part"))).drop("part")


def of_searches(listings: pd.DataFrame, requests: pd.DataFrame) -> Iterator[tuple[np.ndarray, pd.DataFrame]]:
    """For each search, the places of the listings found for it, and its requests."""
    places = listings.groupby("search_id").indices
    for search_id, same in requests.groupby("search_id"):
        if search_id in places:
            yield places[search_id], same


def best_affordable(rows: np.ndarray, cost: np.ndarray, votes: np.ndarray, budgets: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """For each of some ascending budgets, those of ``rows`` within it that may be among the ``k`` best.

    A row that is out at one budget is out at all higher ones, so each step
    only adds the listings that have become affordable to the few that were
    left.
    """
    rows = rows[np.argsort(cost[rows], kind="stable")]
    start, best = 0, rows[:0]
    for end in np.searchsorted(cost[rows], budgets, side="right").tolist():
        if end > start:
            best = np.sort(np.concatenate([best, rows[start:end]]))
            best, start = best[undominated(votes[best], k)], end
        yield best


def hopeful_in_block(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Per search of a block, the candidates that may be among the ``k`` best at one of its ``budgets``, each once."""

    def search(listings: pd.DataFrame, searches: pd.DataFrame) -> pd.DataFrame:
        if listings.empty or searches.empty:
            return pd.DataFrame(columns=HOPEFUL_COLUMNS)
        listings = listings.sort_values([*BEST_FIRST], ascending=[*BEST_FIRST.values()])
        votes, cost = listings.votes.to_numpy(), listings.cost.to_numpy()
        ids, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for rows, same in matching(listings, searches):
            for search_id, budgets in zip(same.sig_id, same.budgets):
                hopeful = np.zeros(len(listings), bool)
                for best in best_affordable(rows, cost, votes, np.sort(budgets), k):
                    hopeful[best] = True
                places.append(np.flatnonzero(hopeful))
                ids.append(np.full(len(places[-1]), search_id))
        return listings.iloc[np.concatenate(places)].assign(search_id=np.concatenate(ids))[HOPEFUL_COLUMNS]

    return search


def best_in_block(k: int, votes_worth: float, found_for: Callable = matching) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Per request of a block, the candidates that may be among its ``k`` best; votes make up for ``votes_worth`` of rating at most."""

    def search(listings: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
        if listings.empty or requests.empty:
            return pd.DataFrame(columns=FOUND_COLUMNS)
        listings = listings.sort_values([*BEST_FIRST], ascending=[*BEST_FIRST.values()])
        rating, votes, cost = (listings[name].to_numpy() for name in ("rating", "votes", "cost"))
        ids, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for rows, asked in found_for(listings, requests[requests.budget.notna()].sort_values("budget")):
            last, ratings = None, None
            for sig_id, min_rating, best in zip(asked.sig_id, asked.min_rating, best_affordable(rows, cost, votes, asked.budget.to_numpy(), k)):
                if best is not last:
                    last, ratings = best, -rating[best]
                found = np.searchsorted(ratings, -min_rating, side="right")
                if found > k:
                    found = min(found, np.searchsorted(ratings, ratings[k - 1] + votes_worth, side="right"))
                ids.append(np.full(found, sig_id))
                places.append(best[:found])
        found = listings.iloc[np.concatenate(places)].assign(sig_id=np.concatenate(ids))
        return found[FOUND_COLUMNS]

    return search


def bitmap(chosen: np.ndarray) -> np.ndarray:
    """Truth values as the bits of 64-bit words, with at least one bit to spare; each row by itself."""
    words = np.zeros((*chosen.shape[:-1], chosen.shape[-1] // 64 + 1), np.uint64)
    packed = np.packbits(chosen, axis=-1, bitorder="little")
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def count_before(chosen: np.ndarray, places: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many bits are set before each place; the columns of ``chosen`` are bitmaps, places are pairs of bit and column."""
    at, column = places
    word, bit = at >> 6, (at & 63).astype(np.uint64)
    before = np.cumsum(np.bitwise_count(chosen), axis=0, dtype=np.int32)[word, column].astype(np.int64)
    # The count includes the place's whole word: take off what follows there.
    return before - np.bitwise_count(chosen[word, column] >> bit)


def votes_in_block(listings: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
    """Per request of a block and value in its ``wanted`` votes: candidates with fewer votes, with as many, and in all.

    The requests of one pattern are compared with its listings together;
    their candidates become bitmaps, so that 64 listings are counted at once.
    """
    if listings.empty or requests.empty:
        return pd.DataFrame(columns=["sig_id", "votes", "fewer", "equal", "n"])
    listings = listings.sort_values("votes")
    votes, copies, cost, rating = (listings[name].to_numpy() for name in ("votes", "copies", "cost", "rating"))
    counts = [np.empty((5, 0), np.int64)]
    for rows, asked in matching(listings, requests):
        if not len(rows):
            continue
        own_votes, own_cost, own_rating, own_copies = votes[rows], cost[rows], rating[rows], copies[rows]
        # Copies count by their binary digits: one bitmap for each.
        digits = [(1 << digit, bitmap(own_copies >> digit & 1)) for digit in range(int(own_copies.max()).bit_length())]
        sig_id, budget, min_rating, wanted = (asked[name].to_numpy() for name in ("sig_id", "budget", "min_rating", "wanted"))
        step = COMPARED_PAIRS // len(rows) + 1
        for part in (slice(start, start + step) for start in range(0, len(asked), step)):
            found = bitmap((own_cost <= budget[part, None]) & ~(own_rating < min_rating[part, None]))
            sizes, values = [len(one) for one in wanted[part]], np.concatenate(wanted[part])
            column = np.repeat(np.arange(len(sizes)), sizes)
            ends = [np.searchsorted(own_votes, values), np.searchsorted(own_votes, values, side="right"), np.full(len(values), len(rows))]
            places = np.concatenate(ends), np.tile(column, 3)
            fewer, upto, n = sum(weight * count_before((found & digit).T, places) for weight, digit in digits).reshape(3, -1)
            counts.append(np.stack([sig_id[part][column], values, fewer, upto - fewer, n]))
    return pd.DataFrame(np.concatenate(counts, axis=1).T, columns=["sig_id", "votes", "fewer", "equal", "n"])


def in_blocks(
    listings: DataFrame,
    requests: DataFrame,
    work: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    listing_key: Sequence[str] = ("restaurant_id", "rating", "cost", "votes"),
    block_requests: int = BLOCK_REQUESTS,
) -> DataFrame:
    """``work`` applied to every block of listings and of requests that share a city; ``listing_key`` deals the listings."""
    sizes = listings.groupBy("city").agg(F.ceil(F.count("*") / BLOCK_LISTINGS).alias("listing_blocks"))
    sizes = sizes.join(requests.groupBy("city").agg(F.ceil(F.count("*") / block_requests).alias("request_blocks")), "city")
    blocks = ["city", "listing_block", "request_block"]

    def dealt(rows: DataFrame, key: Sequence[str], own: str, other: str) -> DataFrame:
        """Every row in one block of its own side, for each block of the other."""
        rows = rows.join(sizes, "city").withColumn(f"{own}_block", F.pmod(F.xxhash64(*key), f"{own}_blocks"))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1))
        return rows.withColumn(f"{other}_block", every).drop("listing_blocks", "request_blocks")

    left = dealt(listings, listing_key, "listing", "request")
    right = dealt(requests, ["sig_id"], "request", "listing")
    left, right = (rows.repartition(BLOCK_TASKS, *blocks).groupBy(*blocks) for rows in (left, right))
    return left.cogroup(right).applyInPandas(work, schema)
