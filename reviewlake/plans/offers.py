"""Offers worth choosing: those that nothing else nearby beats."""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.sources.catalog import read_table

POINT = ["neighborhood", "yelp", "overall", "cost"]


def unbeaten(points: pd.DataFrame) -> pd.DataFrame:
    """The distinct points of one neighborhood that no other beats on cost, yelp and overall.

    From the cheapest on, a point stays unless an earlier one has scores at
    least as good. Of the earlier ones only those matter that no other earlier
    one beats on both scores; in order of yelp, their overall falls.
    """
    ordered = points[POINT].sort_values(POINT[:0:-1], ascending=[True, False, False])
    yelps, overalls, stays = [], [], []
    for yelp, overall in zip(ordered.yelp.tolist(), ordered.overall.tolist()):
        at = bisect_left(yelps, yelp)
        stays.append(at == len(yelps) or overalls[at] < overall)
        if stays[-1]:
            end = at + (at < len(yelps) and yelps[at] == yelp)
            while at and overalls[at - 1] <= overall:
                at -= 1
            yelps[at:end], overalls[at:end] = [yelp], [overall]
    return ordered[stays]


def best_value_offers(reviews: DataFrame, parts: int = 64) -> DataFrame:
    """Distinct offers that no other of their neighborhood beats: as cheap, rated as well twice, and better in one of the three.

    Offers lacking a place, a score or a known price are left out; equal offers
    don't beat each other. Each pair of scores first keeps its lowest price
    only. Then each neighborhood is searched in ``parts`` parts, and the points
    left in them together, so no task gets all offers of a busy neighborhood.
    """
    known = reviews.where("location IS NOT NULL AND neighborhood IS NOT NULL AND yelp IS NOT NULL AND overall IS NOT NULL AND cost > 0")
    cheapest = known.groupBy("neighborhood", "yelp", "overall").agg(F.min("cost").alias("cost"))
    schema = cheapest.select(POINT).schema
    part = F.pmod(F.xxhash64("yelp", "overall"), F.lit(parts))
    in_parts = cheapest.groupBy("neighborhood", part).applyInPandas(lambda points: unbeaten(points), schema)
    best = in_parts.groupBy("neighborhood").applyInPandas(unbeaten, schema)
    offers = known.select("location", "btype", "neighborhood", "yelp", "overall", "cost")
    return offers.join(best, POINT, "left_semi").select(offers.columns).distinct()


BEST_VALUE_OFFERS_SQL = """
WITH offers AS (
  SELECT DISTINCT location, btype, neighborhood, yelp, overall, cost FROM reviews
  WHERE location IS NOT NULL AND neighborhood IS NOT NULL AND yelp IS NOT NULL AND overall IS NOT NULL AND cost > 0)
SELECT * FROM offers o WHERE NOT EXISTS (
  SELECT 1 FROM offers b WHERE b.neighborhood = o.neighborhood AND b.cost <= o.cost AND b.yelp >= o.yelp AND b.overall >= o.overall
  AND (b.cost < o.cost OR b.yelp > o.yelp OR b.overall > o.overall))
"""


def run_best_value_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_value_offers(read_table(spark, data_dir, "reviews"))
