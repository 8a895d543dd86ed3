"""The search for many requests at once: what it looks at, and how it reads patterns."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

from platewise.operators import request_blocks


def test_listings_are_not_searched_again_for_every_budget(monkeypatch):
    seen = []
    undominated = request_blocks.undominated
    monkeypatch.setattr(request_blocks, "undominated", lambda votes, k: seen.append(len(votes)) or undominated(votes, k))
    n = 2000
    listings = pd.DataFrame({"restaurant_id": range(n), "cuisines": "Thai", "rating": [i * 37 % 50 / 10 for i in range(n)], "cost": [float(i) for i in range(n)], "votes": [i * 91 % 997 for i in range(n)], "copies": 1})
    requests = pd.DataFrame({"sig_id": range(200), "city": "Delhi", "budget": [i * 9.0 + 100 for i in range(200)], "min_rating": 1.0, "pattern": "", "request_block": 0})
    found = request_blocks.best_in_block(5, 0.5)(listings.assign(city="Delhi"), requests)
    assert found.sig_id.nunique() == 200 and sum(seen) < 20 * n


def test_plain_patterns_match_as_regular_expressions_do(monkeypatch):
    texts = ["Thai, Cafe", "thai", "", "North Indian", "Café"]
    patterns = ["Thai", "Cafe|Indian", "Thai|", "North Indian, ", "é", "^Thai", "a.", "("]
    want = [[bool(re.search(p, t)) for t in texts] if p != "(" else [False] * 5 for p in patterns]
    assert [request_blocks.pattern_hits(p, texts).tolist() for p in patterns] == want
    assert [request_blocks.CuisineTexts(texts).hits(p).tolist() for p in patterns] == want
    monkeypatch.setattr(request_blocks.re, "compile", None)
    assert request_blocks.pattern_hits("Cafe|Indian", texts).tolist() == want[1]


def test_votes_are_counted_for_many_listings_at_once(monkeypatch):
    draw, n, words = np.random.default_rng(5), 640, []
    count_before = request_blocks.count_before
    monkeypatch.setattr(request_blocks, "count_before", lambda chosen, places: words.append(len(chosen)) or count_before(chosen, places))
    listings = pd.DataFrame({name: draw.integers(0, top, n) for name, top in {"rating": 6, "cost": 30, "votes": 90}.items()})
    listings = listings.assign(cuisines=draw.choice(["Thai", "Cafe, Thai", "Cafe"], n), copies=draw.integers(1, 5, n))
    asked = [(i, float(draw.integers(0, 31)), float(draw.integers(0, 6)), pattern) for i, pattern in enumerate(["", "Thai", "^Cafe", "none"] * 9)]
    requests = pd.DataFrame(asked, columns=["sig_id", "budget", "min_rating", "pattern"]).assign(wanted=[np.array([0, 17, 89])] * len(asked))
    want = set()
    for i, budget, least, pattern in asked:
        found = listings[(listings.cost <= budget) & (listings.rating >= least) & listings.cuisines.str.contains(pattern)]
        for votes in (0, 17, 89):
            want.add((i, votes, found.copies[found.votes < votes].sum(), found.copies[found.votes == votes].sum(), found.copies.sum()))
    got = request_blocks.votes_in_block(listings, requests)[["sig_id", "votes", "fewer", "equal", "n"]]
    assert {row for row in got.itertuples(index=False, name=None)} == {row for row in want if row[0] % 4 != 3}
    assert max(words) == n // 64 + 1


def test_listings_found_for_a_pattern_are_listed_once_for_all_its_requests():
    draw, n = np.random.default_rng(8), 3000
    listings = pd.DataFrame({name: draw.integers(0, top, n) for name, top in {"rating": 50, "cost": 300, "votes": 900}.items()})
    listings = listings.assign(restaurant_id=range(n), cuisines=draw.choice(["Thai", "Cafe"], n), copies=1)
    requests = pd.DataFrame({"sig_id": range(400), "budget": draw.integers(0, 300, 400) * 1.0, "min_rating": draw.integers(0, 50, 400) * 1.0, "pattern": "Thai", "search_id": 0})
    searches = pd.DataFrame({"sig_id": [0], "pattern": ["Thai"], "budgets": [requests.budget.unique()]})
    hopeful = request_blocks.hopeful_in_block(5)(listings, searches)
    assert hopeful.restaurant_id.is_unique and len(hopeful) < n / 5
    want = request_blocks.best_in_block(5, 20)(listings, requests)
    got = request_blocks.best_in_block(5, 20, request_blocks.of_searches)(hopeful, requests)
    assert len(want) > 5 * len(hopeful)
    assert {*zip(got.sig_id, got.restaurant_id)} == {*zip(want.sig_id, want.restaurant_id)}
