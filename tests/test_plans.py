"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from reviewlake.plans import reports, summaries
from reviewlake.plans.web_scores import with_web_scores
from reviewlake.schemas import RATING_COLUMNS, REVIEW_COLUMNS, struct


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filters_reach_the_scan(spark, sf001):
    text = plan(reports.run_cheapest_well_rated(spark, sf001))
    assert "PushedFilters: [IsNotNull(yelp), IsNotNull(neighborhood), GreaterThan(yelp,4.0)" in text
    assert "ReadSchema: struct<location:string,btype:string,neighborhood:string,yelp:float,google:float,cost:float>" in text


def test_top_k_avoids_a_full_sort(spark, sf001):
    for df in (reports.run_best_meat_salsa_top(spark, sf001), reports.run_cheapest_well_rated(spark, sf001)):
        text = plan(df)
        assert "TakeOrderedAndProject" in text
        assert "Sort " not in text.split("===== Subqueries")[0]


def test_aggregates_merge_map_side(spark, sf001):
    for df in (summaries.run_shop_scorecard(spark, sf001), summaries.run_reviewer_summary(spark, sf001),
               summaries.run_ingredient_overall_lift(spark, sf001)):
        text = plan(df)
        assert "partial_" in text


@pytest.mark.parametrize("name", [n for n in dir(reports) if n.startswith("run_")]
                         + [n for n in dir(summaries) if n.startswith("run_")])
def test_no_python_evaluation(spark, sf001, name):
    module = reports if hasattr(reports, name) else summaries
    text = plan(getattr(module, name)(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_whole_reviews_are_dealt_out_once_to_fill_scores(spark):
    reviews, ratings = [spark.createDataFrame([], struct(columns)) for columns in (REVIEW_COLUMNS, RATING_COLUMNS)]
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(with_web_scores(reviews, ratings))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    widths = [int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", text)]
    assert sum(n >= len(REVIEW_COLUMNS) for n in widths) == 1
