"""Shop directory, recommendations, ingredient sets and the refreshed report, against plain Python."""

from __future__ import annotations

import csv
import os
from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
import pytest

from datadirs import data_root
from reviewlake.plans import ingredients, recommendations, shops
from reviewlake.schemas import FLAG_COLUMNS, REVIEW_COLUMNS, struct


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingredient_sets_equal_a_plain_count(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    table = pd.read_parquet(os.path.join(data_dir, "reviews.parquet"), columns=[*FLAG_COLUMNS, "overall"])
    counts, ratings = Counter(), defaultdict(list)
    for flags, overall in zip((table[FLAG_COLUMNS] == "x").to_numpy(), table.overall):
        has = [flag for flag, present in zip(FLAG_COLUMNS, flags) if present]
        for size in range(2, min(len(has), 6) + 1):
            for found in combinations(has, size):
                counts[found] += 1
                if overall == overall:
                    ratings[found].append(overall)
    expected = {",".join(found): n for found, n in counts.items() if 20 * n >= len(table)}
    rows = {r.ingredients: r for r in ingredients.run_ingredient_combinations(spark, data_dir).collect()}
    assert {name: r.n for name, r in rows.items()} == expected and max(map(len, (name.split(",") for name in rows))) < 6
    for name, r in rows.items():
        own = ratings[tuple(name.split(","))]
        assert r.share == r.n / len(table) and r.avg_overall == pytest.approx(sum(map(float, own)) / len(own))


def test_the_least_share_counts_and_large_sets_are_found(spark):
    flags = ["a", "b", "c", "d", "e", "f", "g"]
    rows = [("x",) * 7 + (None,)] + [("x", "X", " ", "", None, "x", "") + (4.0,)] + [("",) * 7 + (1.0,)] * 18
    table = spark.createDataFrame(rows, ", ".join(f"{flag} string" for flag in flags) + ", overall float")
    found = {r.ingredients: (r.n, r.share, r.avg_overall) for r in ingredients.ingredient_combinations(table, 0.05, flags).collect()}
    assert len(found) == 2**7 - 8 and found["a,b,c,d,e,f,g"] == (1, 0.05, None) and found["a,f"] == (2, 0.1, 4.0)
    assert ingredients.ingredient_combinations(table.limit(0), 0.05, flags).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommended_shops_are_new_and_better(spark, folder):
    reviews = pd.read_parquet(os.path.join(data_root(), folder, "reviews.parquet"), columns=["id", "location", "reviewer", "overall"]).dropna(subset=["location", "reviewer", "overall"])
    tested = (reviews.id % 5 == 0).astype(bool)
    learned, test = reviews[~tested], reviews[tested]
    found = recommendations.run_recommend_shops(spark, os.path.join(data_root(), folder)).toPandas()
    known = learned.groupby("reviewer").location.agg(set)
    assert set(found.reviewer) == set(known.index) and set(found.location) <= set(learned.location)
    assert all(location not in known[reviewer] for reviewer, location in zip(found.reviewer, found.location))
    assert not found.duplicated(["reviewer", "location"]).any() and found.predicted_overall.between(0, 5).all()
    for _, own in found.sort_values("rank").groupby("reviewer"):
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and own.predicted_overall.is_monotonic_decreasing
    means = test.groupby("location").overall.mean()
    assert found.location.map(means).dropna().mean() - test.overall.mean() >= 0.3


def test_each_reviewer_gets_the_best_shops_left(spark):
    """Reviewers who know some, most or all shops."""
    known = {"few": [0, 3], "most": [0, 1, 2, 3, 4, 6, 7], "all": list(range(9)), "last": [8]}
    rows = [(reviewer, f"shop{s}", 4.9 - s / 2) for reviewer, own in known.items() for s in own]
    found = defaultdict(list)
    for r in recommendations.recommend_shops(spark.createDataFrame(rows, "reviewer string, location string, overall float"), reviewer_weight=1e9).orderBy("rank").collect():
        found[r.reviewer].append((r["rank"], r.location))
    places = {r: own for r, own in found.items()}
    order = [f"shop{s}" for s in range(9)]
    assert places["most"] == [(1, "shop5"), (2, "shop8")] and "all" not in places
    assert places["few"] == list(enumerate([s for s in order if s not in ("shop0", "shop3")][:5], 1))
    assert places["last"] == list(enumerate(order[:5], 1))


def review(**fields) -> tuple:
    return tuple(fields.get(name) for name, _ in REVIEW_COLUMNS)


def test_directory_joins_rows_without_an_address_to_an_only_shop(spark):
    at = lambda location, address=None, **rest: review(id=1, location=location, address=address, **rest)
    rows = [
        at("Grill", "1 Main St", url="b"), at("GRILL ", " 1  main st", url="a"), at("Grill", "", neighborhood=""), at("Grill", None),
        at("Taqueria", "A"), at("Taqueria", "B"), at("Taqueria", None), at("", None), review(location="Location"), at(None, "A"),
    ]
    found = {(r.name_key, r.address_key): tuple(r)[2:] for r in shops.shop_directory(spark.createDataFrame(rows, struct(REVIEW_COLUMNS))).collect()}
    assert found == {
        ("grill", "1 main st"): ("Grill", None, "a", 2, 4),
        ("taqueria", "a"): ("Taqueria", None, None, 1, 1),
        ("taqueria", "b"): ("Taqueria", None, None, 1, 1),
        ("taqueria", None): ("Taqueria", None, None, 1, 1),
        ("", None): (None, None, None, 1, 1),
    }


def first_good_lines(lines: pd.DataFrame, problems: set[tuple]) -> list[tuple]:
    """Lines of first deliveries without a problem, in the order in which later ones win."""
    first = lines.groupby("file_name").arrived_at.transform("min")
    rows = lines[lines.arrived_at == first].sort_values(["arrived_at", "line_no", "file_name"])
    return [r.line for r in rows.itertuples() if (r.file_name, r.line_no, r.arrived_at.tz_localize(None)) not in problems]
