"""Yelp and Google scores that reviews lack, filled in from elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.functions.scalars import name_key
from reviewlake.plans import maintenance as M
from reviewlake.plans.shops import _key_sql
from reviewlake.sources import catalog as C

SCORES = ["yelp", "google"]


def with_web_scores(reviews: DataFrame, ratings: DataFrame) -> DataFrame:
    """``reviews`` with missing scores filled, and ``yelp_from`` and ``google_from`` saying where each came from.

    A stored score stays (``review``). A missing one is the mean of the ratings
    with the review's id (``rating``), else the mean that the shop's reviews
    store (``shop``), else NULL. Shops are told by name, however spelled.

    Scores are summed for each spelling before names are compared, so a busy
    shop is no larger than its spellings. What may fill a gap is looked up for
    each id and location that lack a score, so whole reviews are dealt out once.
    """
    rated = ratings.where("id_number IS NOT NULL").groupBy(F.col("id_number").alias("id")).agg(*[F.avg(F.col(c).cast("double")).alias(f"{c}_rating") for c in SCORES])
    sums = [f(F.col(c).cast("double")).alias(f"{c}_{name}") for c in SCORES for name, f in (("total", F.sum), ("n", F.count))]
    spelled = reviews.where("location IS NOT NULL").groupBy("location").agg(*sums).withColumn("key", name_key("location")).where("key <> ''")
    spellings = Window.partitionBy("key")
    shops = spelled.select("location", *[F.try_divide(F.sum(f"{c}_total").over(spellings), F.sum(f"{c}_n").over(spellings)).alias(f"{c}_shop") for c in SCORES])
    lacking = reviews.where(" OR ".join(f"{c} IS NULL" for c in SCORES)).select("id", "location").distinct()
    found = lacking.join(rated, "id", "left").join(shops, "location", "left").withColumnsRenamed({"id": "_id", "location": "_location"})
    filled, origin = {}, {}
    for c in SCORES:
        filled[c] = F.coalesce(c, F.col(f"{c}_rating").cast("float"), F.col(f"{c}_shop").cast("float"))
        origin[f"{c}_from"] = F.when(F.col(c).isNotNull(), "review").when(F.col(f"{c}_rating").isNotNull(), "rating").when(F.col(f"{c}_shop").isNotNull(), "shop")
    # Where scores come from is told before they are filled.
    same = F.col("id").eqNullSafe(F.col("_id")) & F.col("location").eqNullSafe(F.col("_location"))
    return reviews.join(found, same, "left").withColumns(origin).withColumns(filled).select(*reviews.columns, *origin)


def complete_web_scores(spark: SparkSession, table: str, ratings: DataFrame) -> DataFrame:
    """Replace the reviews ``table`` with its rows holding the filled scores; returns the scores and where they came from.

    The new version is complete before the table switches to it.
    """
    C.ensure_checkpoint_dir(spark)
    rows = with_web_scores(spark.table(table), ratings).checkpoint()
    C.replace_table(spark, table, lambda _: rows.drop("yelp_from", "google_from"))
    return rows.select("id", "location", "yelp", "yelp_from", "google", "google_from")


def _filled_sql(score: str) -> str:
    return (
        f"CAST(COALESCE(r.{score}, rated.{score}, shops.{score}) AS FLOAT) AS {score}, CASE WHEN r.{score} IS NOT NULL THEN 'review' "
        f"WHEN rated.{score} IS NOT NULL THEN 'rating' WHEN shops.{score} IS NOT NULL THEN 'shop' END AS {score}_from"
    )


COMPLETE_WEB_SCORES_SQL = f"""
WITH repaired_ratings AS ({M.REPAIR_RATINGS_SQL}),
rated AS (SELECT id_number, AVG(yelp) AS yelp, AVG(google) AS google FROM repaired_ratings GROUP BY id_number),
shops AS (SELECT {_key_sql("location")} AS name_key, AVG(yelp) AS yelp, AVG(google) AS google FROM reviews GROUP BY 1 HAVING name_key <> '')
SELECT r.id, r.location, {_filled_sql("yelp")}, {_filled_sql("google")}
FROM reviews r LEFT JOIN rated ON r.id = rated.id_number LEFT JOIN shops ON {_key_sql("r.location")} = shops.name_key
"""


def run_complete_web_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = data_dir.rstrip("/")
    table = C.attach(spark, C.open_database(spark), "reviews", f"{folder}/reviews.parquet")
    ratings = M.repaired_ratings(C.read_table(spark, data_dir, "ratings"), C.read_table(spark, data_dir, "reviews"))
    return complete_web_scores(spark, table, ratings)
