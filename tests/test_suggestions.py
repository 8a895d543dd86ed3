"""Similar restaurants, request counts and hourly trends where small tables would not show a mistake."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from platewise.operators import events, funnel, similar


@pytest.mark.parametrize("k", [1, 4])
def test_similar_restaurants_where_most_offer_the_same_cuisine(spark, k):
    draw = random.Random(k)
    rare = [f"c{i}" for i in range(12)]
    shops = {}
    for i in range(250):
        offers = draw.sample(rare, draw.choice([0, 0, 1, 2, 5])) + ["Common"] * (draw.random() < 0.8)
        draw.shuffle(offers)
        shops[i] = (draw.choice(["x", "x", "y"]), float(draw.randint(0, 5)), offers)
    rows = [(i, city, rating, ", ".join(offers)) for i, (city, rating, offers) in shops.items()]
    table = spark.createDataFrame(rows + rows[:9], "restaurant_id long, city string, rating double, cuisines string")
    want = set()
    for i, (city, _, offers) in shops.items():
        near = []
        for j, (other_city, rating, others) in shops.items():
            common = len({*offers} & {*others})
            if i != j and city == other_city and common:
                near.append((-common / len({*offers} | {*others}), -rating, j))
        want |= {(i, rank, j, -least) for rank, (least, _, j) in enumerate(sorted(near)[:k], 1)}
    assert {tuple(row) for row in similar.similar_restaurants(table, k).collect()} == want


def test_counts_within_budget_and_rating():
    draw = np.random.default_rng(4)
    for size in (0, 1, 7, 300):
        cost, rating, copies = draw.integers(0, 20, size).astype(float), draw.integers(0, 9, size) / 2, draw.integers(1, 4, size)
        budget = np.append(draw.integers(-1, 22, 50).astype(float), [-np.inf, np.inf])
        least = np.append(draw.integers(-1, 11, 50) / 2, [0, np.inf])
        affordable, well_rated = funnel.count_within(cost, rating, copies, budget, least)
        assert affordable.tolist() == [int(copies[cost <= b].sum()) for b in budget]
        assert well_rated.tolist() == [int(copies[(cost <= b) & (rating >= r)].sum()) for b, r in zip(budget, least)]


def test_few_requests_are_counted_without_ranking_the_ratings(monkeypatch):
    cost, rating, copies = np.array([3.0, 1.0, 2.0]), np.array([4.0, 2.0, 5.0]), np.array([1, 2, 3])
    monkeypatch.setattr(np, "unique", None)
    affordable, well_rated = funnel.count_within(cost, rating, copies, np.array([2.0, 9.0, 0.0]), np.array([3.0, 4.5, 0.0]))
    assert affordable.tolist() == [5, 6, 0] and well_rated.tolist() == [3, 3, 0]


def test_a_block_of_sets_gives_only_the_best_of_each():
    draw = random.Random(8)
    names = [f"c{i}" for i in range(9)]
    offers = [np.array(draw.sample(names, 3), object) for _ in range(1200)]
    sets = pd.DataFrame({"cuisines": offers, "ids": [np.array([i]) for i in range(1200)], "ratings": [np.array([i % 50 / 10]) for i in range(1200)]})
    found = similar.nearest_in_block(4)(sets, sets[:30].assign(sig_id=range(30)))
    for i in range(30):
        near = sorted((-len({*offers[i]} & {*other}) / len({*offers[i]} | {*other}), -(j % 50) / 10, j) for j, other in enumerate(offers))[:4]
        assert found.similar_id[found.set_id == i].tolist() == [j for _, _, j in near]
    assert len(found) == 30 * 4
