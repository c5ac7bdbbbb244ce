"""Shops across tables: the directory of shops, and the report that new deliveries refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.scalars import name_key
from reviewlake.plans import maintenance as M
from reviewlake.plans.loading import QUARANTINE_SCHEMA
from reviewlake.schemas import struct
from reviewlake.sources import catalog as C
from reviewlake.sources import lines as L

REPORT_SCHEMA = struct([("location", "string"), ("reviews_count", "bigint"), ("avg_overall", "double"), ("avg_combined", "double")])


def shop_directory(reviews: DataFrame) -> DataFrame:
    """One row per shop, a distinct name and address however spelled, with its usual name, neighborhood and web page.

    Reviews without an address belong to the shop of that name if there is only
    one, and else form a shop without an address. Of equally frequent values the
    first in code point order is the usual one; NULL and '' never are.

    Equal spellings are counted before anything else, so keys are worked out and
    joined once for each, and a busy shop is no larger than its spellings.
    """
    header = F.col("id").isNull() & (F.col("location") == M.HEADER_LOCATION)
    spelled = reviews.where(F.col("location").isNotNull() & ~header).groupBy("location", "address", "neighborhood", "url").agg(F.count(F.lit(1)).alias("n"))
    keyed = spelled.select("*", name_key("location").alias("name_key"), F.nullif(name_key("address"), F.lit("")).alias("known_key"))
    single = keyed.groupBy("name_key").agg(F.min("known_key").alias("only"), F.max("known_key").alias("last")).where("only = last").select("name_key", "only")
    placed = keyed.join(single, "name_key", "left").withColumn("address_key", F.coalesce("known_key", "only"))
    shop, columns = ["name_key", "address_key"], ["location", "neighborhood", "url"]
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("v")
    counted = placed.select(*shop, "n", values).groupBy(*shop, "v.column", "v.value").agg(F.sum("n").alias("n"))
    named = F.col("column") == "location"

    def usual(column: str):
        choice = F.struct((-F.col("n")).alias("order"), F.col("value").alias("value"))
        return F.min(F.when((F.col("column") == column) & (F.col("value") != ""), choice))["value"].alias(column)

    return counted.groupBy(*shop).agg(*map(usual, columns), F.count_if(named).alias("spellings"), F.sum(F.when(named, F.col("n"))).alias("reviews_count"))


def _key_sql(column: str) -> str:
    spaces = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+"
    return f"lower(regexp_replace(regexp_replace({column}, '{spaces}', ' ', 'g'), '^ | $', '', 'g'))"


def _usual_sql(column: str) -> str:
    return (
        f"(SELECT {column} FROM placed p WHERE p.name_key = s.name_key AND p.address_key IS NOT DISTINCT FROM s.address_key "
        f"AND {column} <> '' GROUP BY {column} ORDER BY COUNT(*) DESC, {column} LIMIT 1) AS {column}"
    )


SHOP_DIRECTORY_SQL = f"""
WITH keyed AS (
  SELECT location, neighborhood, url, {_key_sql("location")} AS name_key, NULLIF({_key_sql("address")}, '') AS known_key
  FROM reviews WHERE location IS NOT NULL AND NOT (id IS NULL AND location = 'Location')),
single AS (SELECT name_key, MIN(known_key) AS only_key FROM keyed GROUP BY name_key HAVING COUNT(DISTINCT known_key) = 1),
placed AS (SELECT keyed.*, COALESCE(known_key, only_key) AS address_key FROM keyed LEFT JOIN single USING (name_key)),
s AS (SELECT name_key, address_key, COUNT(DISTINCT location) AS spellings, COUNT(*) AS reviews_count FROM placed GROUP BY ALL)
SELECT name_key, address_key, {_usual_sql("location")}, {_usual_sql("neighborhood")}, {_usual_sql("url")}, spellings, reviews_count
FROM s
"""


def shop_report(reviews: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per shop name: reviews, their mean rating, and the mean stored average of all their fully rated web ratings.

    Web ratings are summed by id first, so ids that repeat on both sides do not multiply rows.
    """
    rated = ratings.where("yelp IS NOT NULL AND google IS NOT NULL").groupBy(F.col("id_number").alias("id")).agg(
        F.count("average").alias("web_n"), F.sum(F.col("average").cast("double")).alias("web_total")
    )
    overall = F.col("overall").cast("double")
    rows = reviews.where("location IS NOT NULL").groupBy("location", "id").agg(F.count(F.lit(1)).alias("n"), F.count("overall").alias("rated"), F.sum(overall).alias("total"))
    return rows.join(rated, "id", "left").groupBy("location").agg(
        F.sum("n").alias("reviews_count"),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("avg_overall"),
        F.try_divide(F.sum(F.col("n") * F.col("web_total")), F.sum(F.col("n") * F.col("web_n"))).alias("avg_combined"),
    )


def refresh_shop_report(
    spark: SparkSession, reviews: str, ratings: str, review_lines: DataFrame, rating_lines: DataFrame, quarantine: str, report: str
) -> DataFrame:
    """Merge newly delivered lines into ``reviews`` and ``ratings`` and publish ``report``; returns the report's table.

    Lines that would not load cleanly go to ``quarantine`` with their reason, and
    those it already has are not added again. Of each file name only the first
    delivery counts. New versions of both tables are complete before either is
    switched to, so a failure leaves both as they were, and running the job again
    on its own result changes nothing.
    """
    C.ensure_checkpoint_dir(spark)
    C.create_if_absent(spark, quarantine, None, QUARANTINE_SCHEMA)
    staged = {}
    for table, lines, problems, parse, key in (
        (reviews, review_lines, L.review_line_problems, L.reviews_from_csv, "id"),
        (ratings, rating_lines, L.rating_line_problems, L.ratings_from_csv, "id_number"),
    ):
        bad = problems(lines).checkpoint()
        C.append_rows(spark, quarantine, bad.join(spark.table(quarantine), M.LINE_KEY, "left_anti"))
        good = M.first_deliveries(lines).join(bad.select(*M.LINE_KEY), M.LINE_KEY, "left_anti")
        winners = M.latest_rows(parse(good, keep=M.LINE_KEY), key).checkpoint()
        staged[table] = C.stage_version(spark, table, M.merged_by_id(spark.table(table), winners, key))
    merged = shop_report(*[spark.read.schema(spark.table(table).schema).parquet(path) for table, path in staged.items()])
    C.create_if_absent(spark, report, None, REPORT_SCHEMA)
    staged[report] = C.stage_version(spark, report, merged)
    for table, path in staged.items():
        C.switch_version(spark, table, path)
    return spark.table(report)


def run_shop_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_directory(C.read_table(spark, data_dir, "reviews"))


def run_refresh_shop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    database = C.open_database(spark)
    reviews, ratings = [C.attach(spark, database, name, f"{data_dir.rstrip('/')}/{name}.parquet") for name in ("reviews", "ratings")]
    lines = [C.read_table(spark, data_dir, name) for name in ("review_lines", "rating_lines")]
    return refresh_shop_report(spark, reviews, ratings, *lines, f"{database}.bad_lines", f"{database}.shop_report")
