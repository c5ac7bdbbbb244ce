"""The review app's fixed reports, with their parameters exposed.

Each report takes DataFrames and returns a lazy DataFrame; nothing is
collected. Thresholds are strict (a score of exactly 4.0 does not pass
"above 4"), text comparisons are exact, and flags follow the ``'x'`` /
``''`` convention of :mod:`reviewlake.functions.predicates`.

Next to each report is its meaning written as SQL over tables named
``reviews`` and ``ratings``; the tests run that SQL in DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import predicates as P
from reviewlake.functions.scalars import combined_rating as combined_expr
from reviewlake.functions.scalars import expected_average, packed_review_columns
from reviewlake.operators.topk import boundary_filter, tie_break, top_k, top_k_distinct
from reviewlake.schemas import MEAT_FLAGS
from reviewlake.sources.catalog import read_table

OFFER_COLUMNS = ["location", "btype", "neighborhood", "yelp", "google", "cost"]


def well_rated_offers(
    reviews: DataFrame, yelp_above: float = 4, excluded: str = "Houston"
) -> DataFrame:
    """Distinct offers with Yelp above a threshold outside one neighborhood.

    ``neighborhood != excluded`` drops NULL neighborhoods but keeps ``''``.
    """
    return (
        reviews.where(P.above("yelp", yelp_above) & (F.col("neighborhood") != F.lit(excluded)))
        .select(*OFFER_COLUMNS)
    )


def cheapest_well_rated(
    reviews: DataFrame, yelp_above: float = 4, excluded: str = "Houston", k: int = 5
) -> DataFrame:
    """The k cheapest distinct offers with Yelp above 4 outside Houston.

    Missing prices sort first, as SQL orders NULLs first when ascending.
    """
    offers = well_rated_offers(reviews, yelp_above, excluded)
    return top_k_distinct(offers, "cost", k, ascending=True)


CHEAPEST_WELL_RATED_SQL = """
SELECT DISTINCT location, btype, neighborhood, yelp, google, cost
FROM reviews
WHERE yelp > 4 AND neighborhood <> 'Houston'
ORDER BY cost ASC NULLS FIRST, location ASC NULLS FIRST, btype ASC NULLS FIRST,
         neighborhood ASC NULLS FIRST, yelp ASC NULLS FIRST, google ASC NULLS FIRST
LIMIT 5
"""


def well_rated_outside_area(
    reviews: DataFrame, yelp_above: float = 4, excluded: str = "Houston"
) -> DataFrame:
    """Every distinct offer with Yelp above 4 outside Houston, cheapest first."""
    offers = well_rated_offers(reviews, yelp_above, excluded).distinct()
    others = [c for c in OFFER_COLUMNS if c != "cost"]
    return offers.orderBy(F.asc_nulls_first("cost"), *tie_break(others))


WELL_RATED_OUTSIDE_AREA_SQL = """
SELECT DISTINCT location, btype, neighborhood, yelp, google, cost
FROM reviews
WHERE yelp > 4 AND neighborhood <> 'Houston'
ORDER BY cost ASC NULLS FIRST
"""


def ratings_joined(ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Ratings left-joined to reviews on ``reviews.id = ratings.id_number``.

    Both sides grow with the data, so no join strategy is forced: Spark picks
    a broadcast only when its own size estimate (or AQE's runtime size) is
    under the broadcast threshold, and a sort-merge join otherwise.
    """
    r = ratings.alias("r")
    v = reviews.alias("v")
    return r.join(v, F.col("r.id_number") == F.col("v.id"), "left")


def top_combined_rating(ratings: DataFrame, reviews: DataFrame, k: int = 3) -> DataFrame:
    """The k highest stored combined ratings with shop name and neighborhood.

    Only ratings rows whose average can reach the top k distinct tuples are
    kept (see :mod:`reviewlake.operators.topk`), and reviews are first
    semi-joined to those rows' ids, so the outer join never shuffles the
    whole review table for a handful of ratings; AQE broadcasts the id list
    once its runtime size is known to be small.
    """
    candidates = ratings.where(boundary_filter(ratings.select("average"), "average", k, ascending=False))
    ids = candidates.where(F.col("id_number").isNotNull()).select("id_number").distinct()
    matching = reviews.join(ids, reviews.id == ids.id_number, "left_semi")
    joined = ratings_joined(candidates, matching).select(
        F.col("r.location").alias("location"),
        F.col("r.average").alias("average"),
        F.col("v.neighborhood").alias("neighborhood"),
    )
    return joined.distinct().orderBy(
        F.desc_nulls_last("average"), *tie_break(["location", "neighborhood"])
    ).limit(k)


TOP_COMBINED_RATING_SQL = """
SELECT DISTINCT r.location, r.average, v.neighborhood
FROM ratings r LEFT JOIN reviews v ON r.id_number = v.id
ORDER BY r.average DESC NULLS LAST, r.location ASC NULLS FIRST, v.neighborhood ASC NULLS FIRST
LIMIT 3
"""

MEAT_SALSA_COLUMNS = ["location", "btype", "neighborhood", "meat", "salsa_quality"]


def best_meat_salsa(reviews: DataFrame, above: float = 4) -> DataFrame:
    """Rows scoring above the threshold on both meat and salsa, repeats kept."""
    return reviews.where(P.above("meat", above) & P.above("salsa_quality", above)).select(
        *MEAT_SALSA_COLUMNS
    )


def best_meat_salsa_top(reviews: DataFrame, above: float = 4, k: int = 5) -> DataFrame:
    """The k best-meat rows among those above 4 on meat and salsa."""
    return top_k(best_meat_salsa(reviews, above), F.desc_nulls_last("meat"), k)


BEST_MEAT_SALSA_TOP_SQL = """
SELECT location, btype, neighborhood, meat, salsa_quality
FROM reviews
WHERE meat > 4 AND salsa_quality > 4
ORDER BY meat DESC, location ASC NULLS FIRST, btype ASC NULLS FIRST,
         neighborhood ASC NULLS FIRST, meat ASC NULLS FIRST, salsa_quality ASC NULLS FIRST
LIMIT 5
"""


def best_meat_salsa_all(reviews: DataFrame, above: float = 4) -> DataFrame:
    """Every row above 4 on meat and salsa, best meat first, no limit."""
    rows = best_meat_salsa(reviews, above)
    return rows.orderBy(F.desc_nulls_last("meat"), *tie_break(MEAT_SALSA_COLUMNS))


BEST_MEAT_SALSA_ALL_SQL = """
SELECT location, btype, neighborhood, meat, salsa_quality
FROM reviews
WHERE meat > 4 AND salsa_quality > 4
ORDER BY meat DESC
"""

INGREDIENT_OFFER_COLUMNS = ["location", "btype", "neighborhood", "overall", "pico", "guac"]


def well_rated_with_ingredients(
    reviews: DataFrame,
    above: float = 4,
    flags: Iterable[str] = ("pico", "guac"),
    excluded_phrase: str = "Taco Stand",
) -> DataFrame:
    """Distinct offers rated above 4 with every listed flag present.

    Shops whose name contains the phrase in any letter case are left out,
    and so are rows with no shop name.
    """
    flags = list(flags)
    columns = ["location", "btype", "neighborhood", "overall", *flags]
    rows = reviews.where(
        P.above("overall", above) & P.all_present(flags) & P.lacks_phrase("location", excluded_phrase)
    ).select(*columns).distinct()
    return rows.orderBy(F.desc_nulls_last("overall"), *tie_break(columns))


WELL_RATED_WITH_INGREDIENTS_SQL = """
SELECT DISTINCT location, btype, neighborhood, overall, pico, guac
FROM reviews
WHERE overall > 4 AND pico = 'x' AND guac = 'x'
  AND NOT contains(upper(location), upper('Taco Stand'))
ORDER BY overall DESC
"""


def average_cost_in_area(reviews: DataFrame, neighborhood: str = "Hillcrest") -> DataFrame:
    """Mean cost of the reviews in one neighborhood; always exactly one row."""
    return reviews.where(F.col("neighborhood") == F.lit(neighborhood)).agg(
        F.avg(F.col("cost").cast("double")).alias("avg_cost")
    )


AVERAGE_COST_IN_AREA_SQL = """
SELECT AVG(CAST(cost AS DOUBLE)) AS avg_cost FROM reviews WHERE neighborhood = 'Hillcrest'
"""

WORST_COLUMNS = ["location", "btype", "neighborhood", "cost", "overall"]


def worst_without_ingredients(
    reviews: DataFrame, flags: Iterable[str] = tuple(MEAT_FLAGS)
) -> DataFrame:
    """Distinct offers with every listed flag absent, lowest overall first."""
    rows = reviews.where(P.all_absent(flags) & F.col("overall").isNotNull()).select(
        *WORST_COLUMNS
    ).distinct()
    return rows.orderBy(F.asc_nulls_first("overall"), *tie_break(WORST_COLUMNS))


WORST_WITHOUT_INGREDIENTS_SQL = """
SELECT DISTINCT location, btype, neighborhood, cost, overall
FROM reviews
WHERE beef = '' AND pork = '' AND chicken = '' AND shrimp = '' AND fish = ''
  AND overall IS NOT NULL
ORDER BY overall ASC
"""


def reviews_not_in_areas(
    reviews: DataFrame, areas: Iterable[str] = ("Houston", "Hillcrest")
) -> DataFrame:
    """Rows whose neighborhood is known and none of ``areas``, repeats kept."""
    return reviews.where(P.not_in("neighborhood", areas)).select("id", "location", "neighborhood")


REVIEWS_NOT_IN_AREAS_SQL = """
SELECT id, location, neighborhood FROM reviews
WHERE neighborhood IS NOT NULL AND neighborhood NOT IN ('Houston', 'Hillcrest')
"""


def exclude_name_pattern(reviews: DataFrame, phrase: str = "Taco Stand") -> DataFrame:
    """Rows whose shop name lacks the phrase in any letter case."""
    return reviews.where(P.lacks_phrase("location", phrase)).select("id", "location")


EXCLUDE_NAME_PATTERN_SQL = """
SELECT id, location FROM reviews
WHERE location IS NOT NULL AND NOT contains(upper(location), upper('Taco Stand'))
"""


def reviews_with_all_flags(
    reviews: DataFrame, flags: Iterable[str] = ("pico", "guac")
) -> DataFrame:
    """Rows with every listed ingredient present, repeats kept."""
    return reviews.where(P.all_present(flags)).select("id", "location", "btype")


REVIEWS_WITH_ALL_FLAGS_SQL = """
SELECT id, location, btype FROM reviews WHERE pico = 'x' AND guac = 'x'
"""


def reviews_without_flags(
    reviews: DataFrame, flags: Iterable[str] = tuple(MEAT_FLAGS)
) -> DataFrame:
    """Rows with every listed ingredient absent, repeats kept."""
    return reviews.where(P.all_absent(flags)).select("id", "location", "btype", "overall")


REVIEWS_WITHOUT_FLAGS_SQL = """
SELECT id, location, btype, overall FROM reviews
WHERE beef = '' AND pork = '' AND chicken = '' AND shrimp = '' AND fish = ''
"""


def count_matching_reviews(
    reviews: DataFrame,
    values: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row: how many reviews equal every given column value exactly."""
    values = values if values is not None else {"neighborhood": "Hillcrest", "btype": "California"}
    return reviews.where(P.equals_all(values)).agg(F.count(F.lit(1)).alias("matches"))


COUNT_MATCHING_REVIEWS_SQL = """
SELECT COUNT(*) AS matches FROM reviews
WHERE neighborhood = 'Hillcrest' AND btype = 'California'
"""


def preview_reviews(reviews: DataFrame, n: int = 20) -> DataFrame:
    """The first n reviews by id, NULL ids first, in packed form."""
    packed = reviews.select(*packed_review_columns())
    return top_k(packed, F.asc_nulls_first("id"), n).orderBy(F.asc_nulls_first("id"))


def ratings_with_reviews(ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every rating with the details of each matching review, unmatched kept."""
    return ratings_joined(ratings, reviews.select("id", "location", "neighborhood", "cost", "overall")).select(
        F.col("r.id_number").alias("id_number"),
        F.col("r.location").alias("location"),
        F.col("r.yelp").alias("yelp"),
        F.col("r.google").alias("google"),
        F.col("r.average").alias("average"),
        F.col("v.location").alias("review_location"),
        F.col("v.neighborhood").alias("neighborhood"),
        F.col("v.cost").alias("cost"),
        F.col("v.overall").alias("overall"),
    )


RATINGS_WITH_REVIEWS_SQL = """
SELECT r.id_number, r.location, r.yelp, r.google, r.average,
       v.location AS review_location, v.neighborhood, v.cost, v.overall
FROM ratings r LEFT JOIN reviews v ON r.id_number = v.id
"""


def combined_rating(reviews: DataFrame) -> DataFrame:
    """Each review's combined web rating: mean of Yelp and Google, else 0."""
    return reviews.select("id", "location", combined_expr().alias("combined"))


COMBINED_RATING_SQL = """
SELECT id, location,
       CAST(CASE WHEN yelp IS NOT NULL AND google IS NOT NULL
                 THEN (CAST(yelp AS DOUBLE) + CAST(google AS DOUBLE)) / 2 ELSE 0 END AS FLOAT)
         AS combined
FROM reviews
"""


def rating_average_check(ratings: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Ratings rows whose stored average is NULL or off from their scores."""
    expected = expected_average()
    off = F.abs(F.col("average").cast("double") - F.col("expected")) > F.lit(tolerance)
    return (
        ratings.select("id_number", "location", "yelp", "google", "average", expected.alias("expected"))
        .where(F.col("average").isNull() | off)
    )


RATING_AVERAGE_CHECK_SQL = """
SELECT id_number, location, yelp, google, average, expected FROM (
  SELECT *, CASE WHEN yelp IS NOT NULL AND google IS NOT NULL
                 THEN (CAST(yelp AS DOUBLE) + CAST(google AS DOUBLE)) / 2 ELSE 0 END AS expected
  FROM ratings) t
WHERE average IS NULL OR abs(CAST(average AS DOUBLE) - expected) > 0.001
"""


# Entry points over a folder of Parquet tables ------------------------------


def run_cheapest_well_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return cheapest_well_rated(read_table(spark, data_dir, "reviews"))


def run_well_rated_outside_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_rated_outside_area(read_table(spark, data_dir, "reviews"))


def run_top_combined_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_combined_rating(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "reviews")
    )


def run_best_meat_salsa_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_meat_salsa_top(read_table(spark, data_dir, "reviews"))


def run_best_meat_salsa_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_meat_salsa_all(read_table(spark, data_dir, "reviews"))


def run_well_rated_with_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_rated_with_ingredients(read_table(spark, data_dir, "reviews"))


def run_average_cost_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_cost_in_area(read_table(spark, data_dir, "reviews"))


def run_worst_without_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return worst_without_ingredients(read_table(spark, data_dir, "reviews"))


def run_reviews_not_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews_not_in_areas(read_table(spark, data_dir, "reviews"))


def run_exclude_name_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return exclude_name_pattern(read_table(spark, data_dir, "reviews"))


def run_reviews_with_all_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews_with_all_flags(read_table(spark, data_dir, "reviews"))


def run_reviews_without_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews_without_flags(read_table(spark, data_dir, "reviews"))


def run_count_matching_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_matching_reviews(read_table(spark, data_dir, "reviews"))


def run_preview_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_reviews(read_table(spark, data_dir, "reviews"))


def run_ratings_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_with_reviews(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "reviews")
    )


def run_combined_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined_rating(read_table(spark, data_dir, "reviews"))


def run_rating_average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_average_check(read_table(spark, data_dir, "ratings"))
