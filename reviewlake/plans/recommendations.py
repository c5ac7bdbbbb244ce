"""Shops that a reviewer has not been to and would probably like.

A rating is taken as the sum of the overall mean, the reviewer's habit and the
shop's quality; both are means that lean towards zero where there are few
reviews. All reviewers then agree on the order of shops, so a reviewer's list is
that order without the shops they know. The first places left for a reviewer
follow from counts alone, and no pairs of reviewers and shops are formed beyond
those that have reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.ranking import rank_descending
from reviewlake.sources.catalog import ensure_checkpoint_dir, read_table


def recommend_shops(reviews: DataFrame, k: int = 5, reviewer_weight: float = 5.0, shop_weight: float = 10.0) -> DataFrame:
    """(reviewer, rank, location, predicted_overall): the ``k`` best shops new to each reviewer, fewer if fewer exist.

    Reviews without a shop, a reviewer or a rating tell nothing. The weights say
    how many average reviews a reviewer and a shop start from.
    """
    ensure_checkpoint_dir(reviews.sparkSession)
    known = reviews.where("location IS NOT NULL AND reviewer IS NOT NULL AND overall IS NOT NULL")
    pairs = known.groupBy("reviewer", "location").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("overall").cast("double")).alias("total")).checkpoint()
    mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    habit = (F.sum("total") - mean * F.sum("n")) / (F.sum("n") + reviewer_weight)
    reviewers = pairs.groupBy("reviewer").agg(habit.alias("habit"), F.count(F.lit(1)).alias("shops"))
    quality = F.sum(F.col("total") - (mean + F.col("habit")) * F.col("n")) / (F.sum("n") + shop_weight)
    shops = pairs.join(reviewers, "reviewer").groupBy("location").agg(quality.alias("quality"))
    # Equal shops are told apart by name, so every shop has a place of its own.
    order = F.struct(F.col("quality"), F.col("location"))
    ranked = rank_descending(shops.select("location", "quality", F.lit(0).alias("all"), order.alias("order")), "all", "order", name="place").select("location", "quality", "place").checkpoint()

    # Of what a reviewer knows, only shops that come before the k-th unknown one matter.
    seen = pairs.select("reviewer", "location").join(ranked, "location").join(reviewers.select("reviewer", "shops"), "reviewer")
    seen = seen.where(F.col("place") < F.col("shops") + k).select("reviewer", (-F.col("place")).alias("before"))
    seen = rank_descending(seen, "reviewer", "before", name="nth")
    # So many unknown shops come before this known one.
    unknown = -F.col("before") - F.col("nth")
    passed = seen.groupBy("reviewer").agg(*[F.count_if(unknown < i).alias(f"passed{i}") for i in range(1, k + 1)])
    places = reviewers.select("reviewer", "habit").join(passed, "reviewer", "left").fillna(0)
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("rank"), (F.col(f"passed{i}") + i).alias("place")) for i in range(1, k + 1)])).alias("next")
    wanted = places.select("reviewer", "habit", each).select("reviewer", "habit", "next.*")
    predicted = F.greatest(F.lit(0.0), F.least(F.lit(5.0), mean + F.col("habit") + F.col("quality")))
    return wanted.join(ranked, "place").select("reviewer", "rank", "location", predicted.alias("predicted_overall"))


def learning_rows(reviews: DataFrame) -> DataFrame:
    """Reviews to learn from: all but those whose id is divisible by 5, which are kept to test with."""
    return reviews.where(F.coalesce(F.col("id") % 5 != 0, F.lit(True)))


def run_recommend_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_shops(learning_rows(read_table(spark, data_dir, "reviews")))
