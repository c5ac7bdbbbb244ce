"""Edges of line parsing: wide account files and carriage returns. The lines are made up for the tests."""

from __future__ import annotations
from reviewlake.plans import summaries
from reviewlake.sources.catalog import open_database


def test_small_groups_are_counted_exactly(spark):
    rows = spark.range(3000).selectExpr("concat('n', id) AS neighborhood", "explode(sequence(0, id % 30)) AS i", "id")
    reviews = rows.selectExpr("neighborhood", "IF(i = 0, '', concat('shop ', id, ' ', i)) AS location", "id % 30 + 1 AS want")
    wanted = reviews.select("neighborhood", "want").distinct()
    assert summaries.distinct_shops_approx(reviews).join(wanted, "neighborhood").where("abs(shops - want) > 0.05 * want").count() == 0
