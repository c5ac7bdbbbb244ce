"""Shop names that are probably one shop misspelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.scalars import name_key
from reviewlake.sources.catalog import read_table


def find_misspelled_shops(reviews: DataFrame, ratings: DataFrame) -> DataFrame:
    """Pairs of shop names that differ in one character, with the rows that carry each.

    Letter case and white space around a name don't count. Names that differ in
    a digit are different branches and form no pair.

    Each name is cut at every character. Names with one character replaced leave
    the same rest at the same place; a name with one character more leaves the
    other name. So pairs meet by equality, and only true pairs meet.
    """
    spelled = reviews.select("location").unionAll(ratings.select("location")).where("location IS NOT NULL").groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    names = spelled.groupBy(name_key("location").alias("name")).agg(F.sum("n").alias("n")).where("name <> ''")
    cuts = names.select("*", F.explode(F.expr("sequence(1, length(name))")).alias("at")).selectExpr(
        "name", "n", "at", "substr(name, at, 1) AS cut", "substr(name, at + 1, 1) AS next", "concat(substr(name, 1, at - 1), substr(name, at + 1)) AS rest"
    ).where("cut NOT BETWEEN '0' AND '9'")
    other = cuts.select("at", "rest", F.col("name").alias("other"), F.col("n").alias("other_n"))
    replaced = cuts.join(other, ["at", "rest"]).where("name < other")
    # Any character of a run of equal ones leaves the same rest; the last stands for all.
    longer = cuts.where("cut <> next").join(names.select(F.col("name").alias("rest"), F.col("n").alias("other_n")), "rest").withColumn("other", F.col("rest"))
    pairs = replaced.select("name", "n", "other", "other_n").unionAll(longer.select("name", "n", "other", "other_n"))
    first = F.col("name") < F.col("other")
    either = lambda a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    return pairs.select(
        F.least("name", "other").alias("name_a"), F.greatest("name", "other").alias("name_b"), either("n", "other_n").alias("rows_a"), either("other_n", "n").alias("rows_b")
    )


def run_find_misspelled_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_misspelled_shops(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "ratings"))
