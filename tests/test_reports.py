"""Reports and summaries against their SQL definitions, plus hand-made edge rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from reviewlake.plans import accounts, history, maintenance, reports, shops, summaries
from reviewlake.schemas import REVIEW_COLUMNS, struct

WITH_SQL = [
    (reports, "cheapest_well_rated", True),
    (reports, "top_combined_rating", True),
    (reports, "best_meat_salsa_top", True),
    (reports, "best_meat_salsa_all", False),
    (reports, "well_rated_with_ingredients", False),
    (reports, "average_cost_in_area", False),
    (reports, "worst_without_ingredients", False),
    (reports, "well_rated_outside_area", False),
    (reports, "ratings_with_reviews", False),
    (reports, "combined_rating", False),
    (reports, "reviews_not_in_areas", False),
    (reports, "exclude_name_pattern", False),
    (reports, "reviews_with_all_flags", False),
    (reports, "reviews_without_flags", False),
    (reports, "count_matching_reviews", False),
    (reports, "rating_average_check", False),
    (summaries, "top_neighborhoods_combined_rating", True),
    (summaries, "top_shops_meat_salsa", True),
    (summaries, "cheapest_best_yelp", False),
    (summaries, "worst_meatless_type", False),
    (summaries, "yelp_google_gap", False),
    (summaries, "recommendation_share", False),
    (summaries, "shop_rank_in_neighborhood", False),
    (summaries, "dimension_correlation", False),
    (summaries, "shop_scorecard", False),
    (summaries, "neighborhood_cost_summary", False),
    (summaries, "ingredient_frequency", False),
    (summaries, "ingredient_overall_lift", False),
    (summaries, "reviewer_summary", False),
    (summaries, "monthly_review_trend", False),
    (summaries, "normalize_restaurant_names", False),
    (summaries, "shop_quarterly_trend", False),
    (summaries, "shop_rating_drift", False),
    (history, "query_history_shapes", False),
    (accounts, "login_match_count", False),
    (accounts, "quarantine_account_changes", False),
    (accounts, "update_password", False),
    (accounts, "delete_account", False),
    (accounts, "add_account", False),
    (history, "list_query_history", False),
    (maintenance, "dedupe_reviews", False),
    (maintenance, "rewrite_table", False),
    (history, "adhoc_sql", False),
    (history, "log_and_run_query", False),
    (history, "keep_query_result", False),
    (maintenance, "repair_ratings", False),
    (shops, "shop_directory", False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,ordered", WITH_SQL, ids=[w[1] for w in WITH_SQL])
def test_matches_sql_definition(spark, module, name, ordered, folder):
    import os

    from datadirs import data_root

    data_dir = os.path.join(data_root(), folder)
    df = getattr(module, f"run_{name}")(spark, data_dir)
    assert_same(df, data_dir, getattr(module, f"{name.upper()}_SQL"), ordered=ordered)


def test_ordered_outputs_are_sorted(spark, sf001):
    rows = reports.run_well_rated_outside_area(spark, sf001).collect()
    costs = [r.cost for r in rows]
    nulls = [c for c in costs if c is None]
    assert costs[: len(nulls)] == nulls
    rest = costs[len(nulls):]
    assert rest == sorted(rest)
    overall = [r.overall for r in reports.run_worst_without_ingredients(spark, sf001).collect()]
    assert overall == sorted(overall)
    meat = [r.meat for r in reports.run_best_meat_salsa_all(spark, sf001).collect()]
    assert meat == sorted(meat, reverse=True)


# Hand-made review rows; every value below is made up for the tests.
def _reviews(spark, rows):
    names = [n for n, _ in REVIEW_COLUMNS]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, struct(REVIEW_COLUMNS))


def test_thresholds_are_strict_and_typed(spark):
    df = _reviews(spark, [
        {"id": 1, "yelp": 4.0, "neighborhood": "A", "cost": 1.0},
        {"id": 2, "yelp": 4.25, "neighborhood": "A", "cost": 2.0},
        {"id": 3, "yelp": None, "neighborhood": "A", "cost": 3.0},
    ])
    got = [r.yelp for r in reports.well_rated_outside_area(df).collect()]
    assert got == [4.25]
    floaty = _reviews(spark, [{"id": 1, "yelp": 4.3, "neighborhood": "A"}])
    assert reports.well_rated_outside_area(floaty, yelp_above=4.3).count() == 0


def test_excluded_neighborhood_is_exact(spark):
    df = _reviews(spark, [
        {"id": 1, "yelp": 5.0, "neighborhood": "Houston", "cost": 1.0},
        {"id": 2, "yelp": 5.0, "neighborhood": "houston", "cost": 2.0},
        {"id": 3, "yelp": 5.0, "neighborhood": "", "cost": 3.0},
        {"id": 4, "yelp": 5.0, "neighborhood": None, "cost": 4.0},
        {"id": 5, "yelp": 5.0, "neighborhood": "Houston ", "cost": 5.0},
    ])
    got = sorted(r.neighborhood for r in reports.well_rated_outside_area(df).collect())
    assert got == ["", "Houston ", "houston"]


def test_flags_need_exact_marks(spark):
    marks = ["x", "X", "", " ", None]
    df = _reviews(spark, [{"id": i, "pico": m, "guac": m} for i, m in enumerate(marks)])
    assert [r.id for r in reports.reviews_with_all_flags(df).collect()] == [0]
    none = _reviews(spark, [{"id": i, "beef": m, "pork": m, "chicken": m, "shrimp": m, "fish": m}
                            for i, m in enumerate(marks)])
    assert [r.id for r in reports.reviews_without_flags(none).collect()] == [2]


def test_phrase_exclusion_ignores_case(spark):
    names = ["TACO STAND", "Old taco stand ", "Taco Shop", None, "TacoStand", "X Taco Stand #2"]
    df = _reviews(spark, [{"id": i, "location": n} for i, n in enumerate(names)])
    kept = sorted(r.location for r in reports.exclude_name_pattern(df).collect())
    assert kept == ["Taco Shop", "TacoStand"]
    upper = sorted(r.location for r in reports.exclude_name_pattern(df, "TACO stand").collect())
    assert upper == kept


def test_average_cost_of_nothing_is_null(spark):
    df = _reviews(spark, [{"id": 1, "neighborhood": "Hillcrest", "cost": None},
                          {"id": 2, "neighborhood": "hillcrest", "cost": 5.0}])
    assert reports.average_cost_in_area(df).collect()[0].avg_cost is None


def test_meatless_ignores_other_meats(spark):
    row = {"id": 1, "location": "A", "overall": 3.0, "bacon": "x",
           "beef": "", "pork": "", "chicken": "", "shrimp": "", "fish": ""}
    assert reports.worst_without_ingredients(_reviews(spark, [row])).count() == 1


def test_top_k_keeps_null_cost_first_and_repeats(spark):
    rows = [{"id": i, "location": f"S{i % 3}", "yelp": 4.5, "neighborhood": "A", "cost": float(i % 4) or None}
            for i in range(12)]
    df = _reviews(spark, rows)
    got = reports.cheapest_well_rated(df, k=5).collect()
    assert got[0].cost is None
    assert len({tuple(r) for r in got}) == len(got) == 5
    repeated = _reviews(spark, [{"id": i, "location": "A", "meat": 4.5, "salsa_quality": 4.5} for i in range(7)])
    assert reports.best_meat_salsa_top(repeated).count() == 5
    assert reports.best_meat_salsa_all(repeated).count() == 7


def test_join_keeps_unmatched_and_fans_out(spark):
    ratings = spark.createDataFrame(
        [(1, "A", 4.0, 4.0, 4.0), (2, "B", None, None, 0.0), (None, "C", 1.0, 1.0, 1.0)],
        "id_number bigint, location string, yelp float, google float, average float",
    )
    reviews = _reviews(spark, [{"id": 1, "location": "A1"}, {"id": 1, "location": "A2"}])
    got = reports.ratings_with_reviews(ratings, reviews).collect()
    assert len(got) == 4
    assert sorted(r.review_location or "-" for r in got) == ["-", "-", "A1", "A2"]


def test_combined_rating_needs_both_scores(spark):
    df = _reviews(spark, [{"id": 1, "yelp": 4.0, "google": 3.0}, {"id": 2, "yelp": 4.0}, {"id": 3}])
    assert [r.combined for r in reports.combined_rating(df).orderBy("id").collect()] == [3.5, 0.0, 0.0]


def test_count_matching_treats_values_as_data(spark):
    df = _reviews(spark, [{"id": 1, "neighborhood": "Hillcrest", "btype": "California"}])
    injected = {"neighborhood": "a' OR '1'='1", "btype": "California"}
    assert reports.count_matching_reviews(df, injected).collect()[0].matches == 0


def test_recommendation_share_ignores_case(spark):
    df = _reviews(spark, [{"id": 1, "location": "A", "rec": " YES"}, {"id": 2, "location": "A", "rec": "n"},
                          {"id": 3, "location": "A", "rec": "maybe"}, {"id": 4, "location": "B", "rec": None}])
    got = {r.location: (r.yes_count, r.no_count, r.share) for r in summaries.recommendation_share(df).collect()}
    assert got == {"A": (1, 1, 0.5), "B": (0, 0, None)}


def test_rank_shares_ties_and_skips(spark):
    df = _reviews(spark, [{"id": 1, "neighborhood": "N", "location": "A", "overall": 4.0},
                          {"id": 2, "neighborhood": "N", "location": "B", "overall": 4.0},
                          {"id": 3, "neighborhood": "N", "location": "C", "overall": 3.0}])
    got = {r.location: r.rank for r in summaries.shop_rank_in_neighborhood(df).collect()}
    assert got == {"A": 1, "B": 1, "C": 3}


def test_monthly_trend_uses_first_day(spark):
    df = _reviews(spark, [{"id": 1, "date": datetime.date(2021, 5, 17), "overall": 4.0}])
    assert summaries.monthly_review_trend(df).collect()[0].month == datetime.date(2021, 5, 1)


def test_name_keys_are_stable(spark, sf001):
    rows = summaries.run_normalize_restaurant_names(spark, sf001)
    again = rows.select("name_key", F.col("name_key").alias("location"))
    from reviewlake.functions.scalars import name_key

    assert again.where(name_key("location") != F.col("name_key")).count() == 0


def test_distributed_rank_matches_sql_rank(spark):
    import random

    import pandas as pd

    from reviewlake.operators.ranking import rank_descending

    rng = random.Random(3)
    rows = [("hot" if i % 10 else f"g{i % 7}", i, float(rng.randint(0, 40))) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k bigint, v double")
    got = {r.k: r.rank for r in rank_descending(df, "g", "v", parts=8).collect()}
    frame = pd.DataFrame(rows, columns=["g", "k", "v"])
    frame["r"] = frame.groupby("g").v.rank(method="min", ascending=False).astype(int)
    assert got == dict(zip(frame.k, frame.r))
