"""Ingredients that often come together, and how burritos with them are rated.

Reviews are counted by their set of ingredients first, held as one bit for each
flag. Frequent sets are then found size by size: a set can only be frequent if
all its subsets are, so each size is counted for few candidates. How many sets
are frequent depends on the share asked for, not on the number of reviews.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.predicates import PRESENT
from reviewlake.schemas import FLAG_COLUMNS
from reviewlake.sources.catalog import ensure_checkpoint_dir, read_table


def joined_sets(sets: set[int]) -> list[int]:
    """The sets with one ingredient more than ``sets``, all of one size, whose subsets of that size are all among them."""
    bits = lambda found: [1 << i for i in range(found.bit_length()) if found >> i & 1]
    alike: dict[int, list[int]] = {}
    for found in sets:  # two sets that differ in their highest ingredient alone make a larger one
        alike.setdefault(found ^ bits(found)[-1], []).append(found)
    larger = [a | b for group in alike.values() for a, b in combinations(group, 2)]
    return [found for found in larger if all(found ^ bit in sets for bit in bits(found))]


def ingredient_combinations(reviews: DataFrame, min_share: float = 0.05, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """(ingredients, n, share, avg_overall) of all sets of two or more ``flags`` in at least ``min_share`` of the rows.

    A review may have other ingredients too, and one without any counts towards
    the total. ``avg_overall`` is the mean of known ratings, NULL without any.
    """
    spark = reviews.sparkSession
    ensure_checkpoint_dir(spark)
    bits = [F.when(F.col(flag) == PRESENT, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, flag in enumerate(flags)]
    overall = F.col("overall").cast("double")
    counts = reviews.groupBy(reduce(lambda a, b: a.bitwiseOR(b), bits).alias("has")).agg(
        F.count(F.lit(1)).alias("n"), F.count("overall").alias("rated"), F.coalesce(F.sum(overall), F.lit(0.0)).alias("total")
    ).checkpoint()
    rows = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    least = Fraction(str(min_share)) * rows
    candidates, found = [1 << i for i in range(len(flags))], []
    while rows and candidates:
        listed = F.split(F.lit(",".join(map(str, candidates))), ",").cast("array<bigint>")
        inside = F.explode(F.filter(listed, lambda one: one.bitwiseAND(F.col("has")) == one)).alias("one")
        sums = counts.select("n", "rated", "total", inside).groupBy("one").agg(*[F.sum(c).alias(c) for c in ("n", "rated", "total")])
        frequent = [row for row in sums.collect() if row["n"] >= least]
        found += frequent
        candidates = joined_sets({row["one"] for row in frequent})
    names = lambda one: ",".join(flag for i, flag in enumerate(flags) if one >> i & 1)
    sets = [(names(r["one"]), r["n"], r["n"] / rows, r["total"] / r["rated"] if r["rated"] else None) for r in found if r["one"].bit_count() > 1]
    return spark.createDataFrame(sets, "ingredients string, n bigint, share double, avg_overall double")


def run_ingredient_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredient_combinations(read_table(spark, data_dir, "reviews"))
