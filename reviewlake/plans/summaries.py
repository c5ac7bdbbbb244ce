"""Per-shop, per-neighborhood, per-reviewer and per-month summaries, and the
menu questions answered as they are worded.

Every summary is a ``groupBy`` whose aggregates all merge partially on the
map side (counts, sums, means, min/max, sketches), so a shop holding a large
share of all rows costs one partial row per task, not a hot reducer. Group
keys are compared exactly as stored: case and spaces make different shops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import predicates as P
from reviewlake.operators.ranking import rank_descending
from reviewlake.schemas import DIMENSION_COLUMNS, FLAG_COLUMNS, MEAT_FLAGS
from reviewlake.sources.catalog import read_table


def _d(column: str):
    return F.col(column).cast("double")


def yelp_google_gap(reviews: DataFrame) -> DataFrame:
    """Per shop: mean Yelp, mean Google and their mean difference."""
    rated = reviews.where(
        F.col("location").isNotNull() & F.col("yelp").isNotNull() & F.col("google").isNotNull()
    )
    return rated.groupBy("location").agg(
        F.count(F.lit(1)).alias("rated_count"),
        F.avg(_d("yelp")).alias("avg_yelp"),
        F.avg(_d("google")).alias("avg_google"),
        F.avg(_d("yelp") - _d("google")).alias("avg_gap"),
    )


YELP_GOOGLE_GAP_SQL = """
SELECT location, COUNT(*) AS rated_count, AVG(CAST(yelp AS DOUBLE)) AS avg_yelp,
       AVG(CAST(google AS DOUBLE)) AS avg_google,
       AVG(CAST(yelp AS DOUBLE) - CAST(google AS DOUBLE)) AS avg_gap
FROM reviews
WHERE location IS NOT NULL AND yelp IS NOT NULL AND google IS NOT NULL
GROUP BY location
"""


def recommendation_share(reviews: DataFrame) -> DataFrame:
    """Per shop: yes and no recommendations and the share of yes."""
    answer = P.rec_answer("rec")
    grouped = reviews.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.when(answer == "yes", 1)).alias("yes_count"),
        F.count(F.when(answer == "no", 1)).alias("no_count"),
    )
    decided = F.col("yes_count") + F.col("no_count")
    return grouped.withColumn(
        "share",
        F.when(decided > 0, F.col("yes_count").cast("double") / decided),
    )


RECOMMENDATION_SHARE_SQL = """
SELECT location, yes_count, no_count,
       CASE WHEN yes_count + no_count > 0
            THEN CAST(yes_count AS DOUBLE) / (yes_count + no_count) END AS share
FROM (
  SELECT location,
         COUNT(*) FILTER (WHERE lower(trim(rec)) IN ('yes', 'y')) AS yes_count,
         COUNT(*) FILTER (WHERE lower(trim(rec)) IN ('no', 'n')) AS no_count
  FROM reviews WHERE location IS NOT NULL GROUP BY location) t
"""


def shop_rank_in_neighborhood(reviews: DataFrame) -> DataFrame:
    """Rank shops within each neighborhood by mean overall, ties sharing a rank.

    Rows are first reduced to one per (neighborhood, shop) pair with partial
    aggregation; the pairs are then ranked by
    :func:`reviewlake.operators.ranking.rank_descending`, which spreads a
    neighborhood with many shops over many tasks.
    """
    pairs = reviews.where(
        F.col("neighborhood").isNotNull() & F.col("location").isNotNull() & F.col("overall").isNotNull()
    ).groupBy("neighborhood", "location").agg(
        F.avg(_d("overall")).alias("avg_overall"),
        F.count(F.lit(1)).alias("reviews_count"),
    )
    return rank_descending(pairs, "neighborhood", "avg_overall")


SHOP_RANK_IN_NEIGHBORHOOD_SQL = """
SELECT neighborhood, location, avg_overall, reviews_count,
       CAST(RANK() OVER (PARTITION BY neighborhood ORDER BY avg_overall DESC) AS INTEGER) AS rank
FROM (
  SELECT neighborhood, location, AVG(CAST(overall AS DOUBLE)) AS avg_overall, COUNT(*) AS reviews_count
  FROM reviews
  WHERE neighborhood IS NOT NULL AND location IS NOT NULL AND overall IS NOT NULL
  GROUP BY neighborhood, location) t
"""


def _long(df: DataFrame, columns: list[str], key: str, value: str, keep: list) -> DataFrame:
    """One row per (input row, column): the column's name and its value.

    The expansion is a ``Generate`` inside the same generated-code stage as
    the scan and the partial aggregate that follows, so the extra rows never
    leave the task: only one partial row per name is shuffled.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias(key), F.col(c).alias(value)) for c in columns])
    return df.select(*keep, F.inline(pairs))


def dimension_correlation(reviews: DataFrame) -> DataFrame:
    """Pearson correlation of each rating dimension with the overall rating.

    Spark's ``corr`` merges partially and skips rows where either value is
    NULL. NULL when fewer than two rows or either side is constant.
    """
    rated = reviews.where(F.col("overall").isNotNull())
    long = _long(
        rated.select(_d("overall").alias("y"), *[_d(d).alias(d) for d in DIMENSION_COLUMNS]),
        DIMENSION_COLUMNS, "dimension", "x", [F.col("y")],
    ).where(F.col("x").isNotNull())
    grouped = long.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("x", "y").alias("r"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    defined = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0) & ~F.isnan("r")
    names = spark_names(reviews, DIMENSION_COLUMNS, "dimension")
    return names.join(grouped, "dimension", "left").select(
        "dimension",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(defined, F.col("r")).alias("correlation"),
    )


def spark_names(like: DataFrame, names: list[str], key: str) -> DataFrame:
    """A small frame listing ``names``, so names with no rows still appear."""
    return like.sparkSession.createDataFrame([(n,) for n in names], f"{key} string")


DIMENSION_CORRELATION_SQL = " UNION ALL ".join(
    f"""SELECT '{d}' AS dimension, COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND VAR_POP(CAST({d} AS DOUBLE)) > 0
                 AND VAR_POP(CAST(overall AS DOUBLE)) > 0
            THEN CORR(CAST({d} AS DOUBLE), CAST(overall AS DOUBLE)) END AS correlation
FROM reviews WHERE {d} IS NOT NULL AND overall IS NOT NULL"""
    for d in DIMENSION_COLUMNS
)


def overall_quantiles_approx(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of overall per neighborhood.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    work is partial-aggregated; ``accuracy`` 10000 bounds the rank error at
    1/10000 of the group size and every answer is an observed value.
    """
    rated = reviews.where(F.col("overall").isNotNull())
    return rated.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("overall", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "neighborhood",
        "n",
        F.col("q")[0].cast("float").alias("p50"),
        F.col("q")[1].cast("float").alias("p90"),
    )


def distinct_shops_approx(reviews: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Approximate distinct shop names per neighborhood (HyperLogLog sketches).

    A small group's sketch lists the hashes it has seen, so its count is exact;
    2^14 registers keep the standard error of large ones under 1%. Sketches
    take up to 16 KB for each group and merge map-side.
    """
    # The sketch skips empty strings, which are names here.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "location"), lg_registers)
    return reviews.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("reviews_count"),
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("shops"),
    )


def shop_scorecard(reviews: DataFrame) -> DataFrame:
    """Per shop: review count and the mean of each dimension, overall and cost."""
    measures = [*DIMENSION_COLUMNS, "overall", "cost"]
    return reviews.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("reviews_count"),
        *[F.avg(_d(m)).alias(f"avg_{m}") for m in measures],
    )


SHOP_SCORECARD_SQL = (
    "SELECT location, COUNT(*) AS reviews_count, "
    + ", ".join(
        f"AVG(CAST({m} AS DOUBLE)) AS avg_{m}" for m in [*DIMENSION_COLUMNS, "overall", "cost"]
    )
    + " FROM reviews WHERE location IS NOT NULL GROUP BY location"
)


def neighborhood_cost_summary(reviews: DataFrame) -> DataFrame:
    """Per neighborhood: reviews, priced reviews and mean, lowest, highest cost."""
    return reviews.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("reviews_count"),
        F.count("cost").alias("priced_count"),
        F.avg(_d("cost")).alias("avg_cost"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
    )


NEIGHBORHOOD_COST_SUMMARY_SQL = """
SELECT neighborhood, COUNT(*) AS reviews_count, COUNT(cost) AS priced_count,
       AVG(CAST(cost AS DOUBLE)) AS avg_cost, MIN(cost) AS min_cost, MAX(cost) AS max_cost
FROM reviews GROUP BY neighborhood
"""


def ingredient_frequency(reviews: DataFrame) -> DataFrame:
    """How often each ingredient flag is present, absent or neither."""
    long = _long(reviews, FLAG_COLUMNS, "ingredient", "flag", [])
    grouped = long.groupBy("ingredient").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("flag") == P.PRESENT).alias("present"),
        F.count_if(F.col("flag") == P.ABSENT).alias("absent"),
    )
    known = F.col("present") + F.col("absent")
    names = spark_names(reviews, FLAG_COLUMNS, "ingredient")
    # Every review yields one row per ingredient, so "rows" is the table size.
    return names.join(grouped, "ingredient", "left").select(
        "ingredient",
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        F.coalesce("absent", F.lit(0)).cast("bigint").alias("absent"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("present", F.lit(0)) - F.coalesce("absent", F.lit(0)))
        .cast("bigint").alias("other"),
        F.when(known > 0, F.col("present").cast("double") / known).alias("present_share"),
    )


INGREDIENT_FREQUENCY_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS ingredient,
       COUNT(*) FILTER (WHERE {f} = 'x') AS present,
       COUNT(*) FILTER (WHERE {f} = '') AS absent,
       COUNT(*) - COUNT(*) FILTER (WHERE {f} = 'x') - COUNT(*) FILTER (WHERE {f} = '') AS other,
       CASE WHEN COUNT(*) FILTER (WHERE {f} IN ('x', '')) > 0
            THEN CAST(COUNT(*) FILTER (WHERE {f} = 'x') AS DOUBLE)
                 / COUNT(*) FILTER (WHERE {f} IN ('x', '')) END AS present_share
FROM reviews"""
    for f in FLAG_COLUMNS
)


def ingredient_overall_lift(reviews: DataFrame) -> DataFrame:
    """Per ingredient: mean overall with it, without it, and the difference."""
    rated = reviews.where(F.col("overall").isNotNull()).select(
        _d("overall").alias("overall"), *FLAG_COLUMNS
    )
    long = _long(rated, FLAG_COLUMNS, "ingredient", "flag", [F.col("overall")])
    has, lacks = F.col("flag") == P.PRESENT, F.col("flag") == P.ABSENT
    grouped = long.where(has | lacks).groupBy("ingredient").agg(
        F.count_if(has).alias("n_with"),
        F.avg(F.when(has, F.col("overall"))).alias("avg_with"),
        F.count_if(lacks).alias("n_without"),
        F.avg(F.when(lacks, F.col("overall"))).alias("avg_without"),
    )
    names = spark_names(reviews, FLAG_COLUMNS, "ingredient")
    return names.join(grouped, "ingredient", "left").select(
        "ingredient",
        F.coalesce("n_with", F.lit(0)).cast("bigint").alias("n_with"),
        "avg_with",
        F.coalesce("n_without", F.lit(0)).cast("bigint").alias("n_without"),
        "avg_without",
        (F.col("avg_with") - F.col("avg_without")).alias("lift"),
    )


INGREDIENT_OVERALL_LIFT_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS ingredient,
       COUNT(*) FILTER (WHERE {f} = 'x') AS n_with,
       AVG(CAST(overall AS DOUBLE)) FILTER (WHERE {f} = 'x') AS avg_with,
       COUNT(*) FILTER (WHERE {f} = '') AS n_without,
       AVG(CAST(overall AS DOUBLE)) FILTER (WHERE {f} = '') AS avg_without,
       AVG(CAST(overall AS DOUBLE)) FILTER (WHERE {f} = 'x')
         - AVG(CAST(overall AS DOUBLE)) FILTER (WHERE {f} = '') AS lift
FROM reviews WHERE overall IS NOT NULL"""
    for f in FLAG_COLUMNS
)


def reviewer_summary(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct shops, mean overall, first and last date.

    The distinct shop count is exact. Rows are first reduced to one per
    (reviewer, shop) pair, carrying partial counts, sums and dates, so a
    prolific reviewer contributes one row per shop to the final aggregate.
    """
    mine = reviews.where(F.col("reviewer").isNotNull())
    pairs = mine.groupBy("reviewer", "location").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_d("overall")).alias("s"),
        F.count("overall").alias("c"),
        F.min("date").alias("d0"),
        F.max("date").alias("d1"),
    )
    return pairs.groupBy("reviewer").agg(
        F.sum("n").alias("reviews_count"),
        F.count("location").alias("shops"),
        F.try_divide(F.sum("s"), F.sum("c")).alias("avg_overall"),
        F.min("d0").alias("first_date"),
        F.max("d1").alias("last_date"),
    )


REVIEWER_SUMMARY_SQL = """
SELECT reviewer, COUNT(*) AS reviews_count, COUNT(DISTINCT location) AS shops,
       AVG(CAST(overall AS DOUBLE)) AS avg_overall, MIN(date) AS first_date, MAX(date) AS last_date
FROM reviews WHERE reviewer IS NOT NULL GROUP BY reviewer
"""


def monthly_review_trend(reviews: DataFrame) -> DataFrame:
    """Per calendar month: reviews, mean overall and mean cost."""
    dated = reviews.where(F.col("date").isNotNull())
    return dated.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews_count"),
        F.avg(_d("overall")).alias("avg_overall"),
        F.avg(_d("cost")).alias("avg_cost"),
    )


MONTHLY_REVIEW_TREND_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, COUNT(*) AS reviews_count,
       AVG(CAST(overall AS DOUBLE)) AS avg_overall, AVG(CAST(cost AS DOUBLE)) AS avg_cost
FROM reviews WHERE date IS NOT NULL GROUP BY 1
"""


def shop_quarterly_trend(reviews: DataFrame) -> DataFrame:
    """Per shop and calendar quarter: reviews, mean overall and mean cost.

    Shows which shops are getting better or worse over time; rows without a
    shop name or a date take no part.
    """
    dated = reviews.where(F.col("location").isNotNull() & F.col("date").isNotNull())
    return dated.groupBy("location", F.trunc("date", "quarter").alias("quarter")).agg(
        F.count(F.lit(1)).alias("reviews_count"),
        F.avg(_d("overall")).alias("avg_overall"),
        F.avg(_d("cost")).alias("avg_cost"),
    )


SHOP_QUARTERLY_TREND_SQL = """
SELECT location, CAST(date_trunc('quarter', date) AS DATE) AS quarter, COUNT(*) AS reviews_count,
       AVG(CAST(overall AS DOUBLE)) AS avg_overall, AVG(CAST(cost AS DOUBLE)) AS avg_cost
FROM reviews WHERE location IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
"""


def shop_rating_drift(reviews: DataFrame) -> DataFrame:
    """Per shop, how its mean overall rating moved from its first to its latest year of reviews.

    Rows without a shop, a date or an overall rating take no part. A positive
    drift means that the shop got better.
    """
    rated = reviews.where(F.col("location").isNotNull() & F.col("date").isNotNull() & F.col("overall").isNotNull())
    years = rated.groupBy("location", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(_d("overall")).alias("mean")
    )
    year = F.struct("year", "n", "mean")
    return years.groupBy("location").agg(F.min(year).alias("first"), F.max(year).alias("last")).select(
        "location",
        *[F.col(f"{end}.{field}").alias(f"{end}_{name}")
          for end in ("first", "last") for field, name in (("year", "year"), ("n", "count"), ("mean", "avg"))],
        (F.col("last.mean") - F.col("first.mean")).alias("drift"),
    )


SHOP_RATING_DRIFT_SQL = """
WITH years AS (
    SELECT location, CAST(YEAR(date) AS INTEGER) AS y, COUNT(*) AS n, AVG(CAST(overall AS DOUBLE)) AS mean
    FROM reviews WHERE location IS NOT NULL AND date IS NOT NULL AND overall IS NOT NULL GROUP BY 1, 2)
SELECT location, MIN(y) AS first_year, ARG_MIN(n, y) AS first_count, ARG_MIN(mean, y) AS first_avg,
       MAX(y) AS last_year, ARG_MAX(n, y) AS last_count, ARG_MAX(mean, y) AS last_avg,
       ARG_MAX(mean, y) - ARG_MIN(mean, y) AS drift
FROM years GROUP BY location
"""


# The menu questions, answered as worded --------------------------------------


def top_neighborhoods_combined_rating(
    ratings: DataFrame, reviews: DataFrame, threshold: float = 4.5, k: int = 3
) -> DataFrame:
    """Top k neighborhoods whose rated burritos average at least 4.5.

    Each rated ratings row pairs with every review of its id (an inner
    join); every pair counts. Reviews are reduced to (id, neighborhood,
    count) before the join so repeated review rows cost one row each.
    """
    rated = ratings.where(F.col("yelp").isNotNull() & F.col("google").isNotNull()).select(
        F.col("id_number").alias("id"), _d("average").alias("average")
    )
    places = reviews.where(
        F.col("id").isNotNull()
        & F.col("neighborhood").isNotNull()
        & (F.col("neighborhood") != F.lit(""))
    ).groupBy("id", "neighborhood").agg(F.count(F.lit(1)).alias("m"))
    pairs = rated.join(places, "id")
    grouped = pairs.groupBy("neighborhood").agg(
        F.try_divide(
            F.sum(F.col("average") * F.col("m")), F.sum(F.when(F.col("average").isNotNull(), F.col("m")))
        ).alias("avg_rating"),
        F.sum("m").alias("ratings_count"),
    )
    return (
        grouped.where(F.col("avg_rating") >= F.lit(threshold))
        .orderBy(F.desc("avg_rating"), F.asc("neighborhood"))
        .limit(k)
    )


TOP_NEIGHBORHOODS_COMBINED_RATING_SQL = """
SELECT v.neighborhood, AVG(CAST(r.average AS DOUBLE)) AS avg_rating, COUNT(*) AS ratings_count
FROM ratings r JOIN reviews v ON v.id = r.id_number
WHERE r.yelp IS NOT NULL AND r.google IS NOT NULL
  AND v.neighborhood IS NOT NULL AND v.neighborhood <> ''
GROUP BY v.neighborhood
HAVING AVG(CAST(r.average AS DOUBLE)) >= 4.5
ORDER BY avg_rating DESC, neighborhood ASC
LIMIT 3
"""


def top_shops_meat_salsa(reviews: DataFrame, threshold: float = 4, k: int = 5) -> DataFrame:
    """Top k shops whose meat and salsa scores average at least 4 together."""
    scored = reviews.where(
        F.col("meat").isNotNull() & F.col("salsa_quality").isNotNull() & F.col("location").isNotNull()
    )
    grouped = scored.groupBy("location").agg(
        F.avg((_d("meat") + _d("salsa_quality")) / 2).alias("meat_salsa_avg"),
        F.count(F.lit(1)).alias("reviews_count"),
    )
    return (
        grouped.where(F.col("meat_salsa_avg") >= F.lit(threshold))
        .orderBy(F.desc("meat_salsa_avg"), F.asc("location"))
        .limit(k)
    )


TOP_SHOPS_MEAT_SALSA_SQL = """
SELECT location, AVG((CAST(meat AS DOUBLE) + CAST(salsa_quality AS DOUBLE)) / 2) AS meat_salsa_avg,
       COUNT(*) AS reviews_count
FROM reviews
WHERE meat IS NOT NULL AND salsa_quality IS NOT NULL AND location IS NOT NULL
GROUP BY location
HAVING AVG((CAST(meat AS DOUBLE) + CAST(salsa_quality AS DOUBLE)) / 2) >= 4
ORDER BY meat_salsa_avg DESC, location ASC
LIMIT 5
"""


def cheapest_best_yelp(reviews: DataFrame) -> DataFrame:
    """The cheapest offers among the rows with the best Yelp score.

    One aggregate finds (best Yelp, cheapest cost at it) as the minimum of
    (-yelp, cost); a second scan keeps the rows holding exactly that pair.
    """
    priced = reviews.where(F.col("yelp").isNotNull() & F.col("cost").isNotNull())
    best = priced.agg(F.min(F.struct((-F.col("yelp")).alias("ny"), F.col("cost").alias("c")))).scalar()
    return (
        priced.where((F.col("yelp") == -best.getField("ny")) & (F.col("cost") == best.getField("c")))
        .select("location", "neighborhood", "yelp", "cost")
        .distinct()
    )


CHEAPEST_BEST_YELP_SQL = """
WITH priced AS (SELECT * FROM reviews WHERE yelp IS NOT NULL AND cost IS NOT NULL),
best AS (SELECT MAX(yelp) AS y FROM priced),
cheap AS (SELECT MIN(cost) AS c FROM priced, best WHERE yelp = best.y)
SELECT DISTINCT location, neighborhood, yelp, cost
FROM priced, best, cheap WHERE yelp = best.y AND cost = cheap.c
"""


def worst_meatless_type(reviews: DataFrame) -> DataFrame:
    """The burrito type(s) without meat flags with the lowest mean overall."""
    meatless = reviews.where(
        P.all_absent(MEAT_FLAGS) & F.col("overall").isNotNull() & F.col("btype").isNotNull()
    )
    grouped = meatless.groupBy("btype").agg(
        F.avg(_d("overall")).alias("avg_overall"),
        F.count(F.lit(1)).alias("reviews_count"),
    )
    lowest = grouped.agg(F.min("avg_overall")).scalar()
    return grouped.where(F.col("avg_overall") == lowest)


WORST_MEATLESS_TYPE_SQL = """
WITH g AS (
  SELECT btype, AVG(CAST(overall AS DOUBLE)) AS avg_overall, COUNT(*) AS reviews_count
  FROM reviews
  WHERE beef = '' AND pork = '' AND chicken = '' AND shrimp = '' AND fish = ''
    AND overall IS NOT NULL AND btype IS NOT NULL
  GROUP BY btype)
SELECT * FROM g WHERE avg_overall = (SELECT MIN(avg_overall) FROM g)
"""


def normalize_restaurant_names(reviews: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every distinct shop spelling in either table with its canonical key."""
    from reviewlake.functions.scalars import name_key

    a = reviews.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("review_rows")
    )
    b = ratings.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("rating_rows")
    )
    both = a.join(b, "location", "full")
    return both.select(
        "location",
        name_key("location").alias("name_key"),
        F.coalesce("review_rows", F.lit(0)).cast("bigint").alias("review_rows"),
        F.coalesce("rating_rows", F.lit(0)).cast("bigint").alias("rating_rows"),
    )


NORMALIZE_RESTAURANT_NAMES_SQL = r"""
WITH a AS (SELECT location, COUNT(*) AS review_rows FROM reviews
           WHERE location IS NOT NULL GROUP BY location),
     b AS (SELECT location, COUNT(*) AS rating_rows FROM ratings
           WHERE location IS NOT NULL GROUP BY location)
SELECT COALESCE(a.location, b.location) AS location,
       lower(regexp_replace(regexp_replace(COALESCE(a.location, b.location),
             '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+',
             ' ', 'g'), '^ | $', '', 'g')) AS name_key,
       COALESCE(review_rows, 0) AS review_rows, COALESCE(rating_rows, 0) AS rating_rows
FROM a FULL OUTER JOIN b ON a.location = b.location
"""


# Entry points over a folder of Parquet tables ------------------------------


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def run_yelp_google_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return yelp_google_gap(_reviews(spark, data_dir))


def run_recommendation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendation_share(_reviews(spark, data_dir))


def run_shop_rank_in_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_rank_in_neighborhood(_reviews(spark, data_dir))


def run_dimension_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_correlation(_reviews(spark, data_dir))


def run_overall_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return overall_quantiles_approx(_reviews(spark, data_dir))


def run_distinct_shops_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_shops_approx(_reviews(spark, data_dir))


def run_shop_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_scorecard(_reviews(spark, data_dir))


def run_neighborhood_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighborhood_cost_summary(_reviews(spark, data_dir))


def run_ingredient_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredient_frequency(_reviews(spark, data_dir))


def run_ingredient_overall_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredient_overall_lift(_reviews(spark, data_dir))


def run_reviewer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_summary(_reviews(spark, data_dir))


def run_monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_review_trend(_reviews(spark, data_dir))


def run_top_neighborhoods_combined_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_neighborhoods_combined_rating(
        read_table(spark, data_dir, "ratings"), _reviews(spark, data_dir)
    )


def run_top_shops_meat_salsa(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_shops_meat_salsa(_reviews(spark, data_dir))


def run_cheapest_best_yelp(spark: SparkSession, data_dir: str) -> DataFrame:
    return cheapest_best_yelp(_reviews(spark, data_dir))


def run_worst_meatless_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return worst_meatless_type(_reviews(spark, data_dir))


def run_normalize_restaurant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_restaurant_names(_reviews(spark, data_dir), read_table(spark, data_dir, "ratings"))



def run_shop_quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_quarterly_trend(_reviews(spark, data_dir))


def run_shop_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_rating_drift(_reviews(spark, data_dir))
