"""Whole-table maintenance of the reviews and ratings tables.

* ``dedupe_reviews`` drops exact repeated rows and header lines that were
  loaded as data.
* ``upsert_review_lines`` merges newly delivered review lines by review id.
* ``fix_rating_averages`` (the ``rewrite_table`` job) recomputes combined
  averages that disagree with their scores.
* ``repair_ratings`` puts back the columns of ratings that were cut at a comma
  inside a quoted shop name.
* ``update_rows`` / ``delete_rows`` change or remove the rows of any table
  that meet a condition.

All of them replace their table through
:func:`reviewlake.sources.catalog.replace_table`, so readers see the old
table or the new one and a failed job leaves the old one in place.
``purge_replaced_versions`` frees the storage that the old ones still hold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.scalars import combined_rating, expected_average, packed_review_columns
from reviewlake.schemas import REVIEW_NAMES
from reviewlake.sources import catalog as C
from reviewlake.sources import lines as L

HEADER_LOCATION = "Location"


def without_copies(reviews: DataFrame) -> DataFrame:
    """One row per distinct full row, header rows loaded as data removed.

    ``distinct`` aggregates map-side first, so a row copied many times is
    collapsed within each task before any shuffle.
    """
    header = F.col("id").isNull() & F.coalesce(F.col("location") == F.lit(HEADER_LOCATION), F.lit(False))
    return reviews.where(~header).distinct()


def _dedupe_sql() -> str:
    from reviewlake.plans.loading import _packed_review_sql

    packed = _packed_review_sql(lambda i, name, kind: name)
    return (
        f"SELECT DISTINCT {packed} FROM reviews "
        "WHERE NOT (id IS NULL AND location IS NOT DISTINCT FROM 'Location')"
    )


def dedupe_reviews(spark: SparkSession, table: str) -> DataFrame:
    """Replace ``table`` with its distinct non-header rows."""
    return C.replace_table(spark, table, without_copies)


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the earliest delivery (by ``arrived_at``) of each file name."""
    firsts = lines.groupBy("file_name").agg(F.min("arrived_at").alias("first_arrival"))
    return lines.join(
        firsts,
        (lines.file_name == firsts.file_name) & (lines.arrived_at == firsts.first_arrival),
        "left_semi",
    )


LINE_KEY = ["file_name", "line_no", "arrived_at"]


def latest_rows(parsed: DataFrame, id_column: str) -> DataFrame:
    """Per non-NULL id, the parsed line that wins: latest arrival, then line, then file.

    ``parsed`` holds the columns of ``LINE_KEY`` besides the row's own.
    ``max_by`` merges partially, so an id delivered many times costs one
    candidate per task rather than a sort of all its lines in one task.
    """
    rank = F.struct("arrived_at", "line_no", "file_name")
    row = F.struct(*[F.col(c) for c in parsed.columns if c not in LINE_KEY])
    known = parsed.where(F.col(id_column).isNotNull())
    return known.groupBy(F.col(id_column).alias("_id")).agg(F.max_by(row, rank).alias("r")).select("r.*")


def winning_lines(lines: DataFrame) -> DataFrame:
    """The winning line of every review id, parsed."""
    return latest_rows(L.reviews_from_csv(first_deliveries(lines), keep=LINE_KEY), "id")


def merged_by_id(rows: DataFrame, winners: DataFrame, id_column: str) -> DataFrame:
    """``rows`` with every id found in ``winners`` replaced by its row there."""
    replaced = winners.select(F.col(id_column).alias("_id"))
    return rows.join(replaced, F.col(id_column) == F.col("_id"), "left_anti").unionByName(winners.select(*rows.columns))


def merged_reviews(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Reviews with every id found in ``lines`` replaced by its winning line.

    The winning lines are parsed and stored once, as they are read twice.
    """
    C.ensure_checkpoint_dir(lines.sparkSession)
    return merged_by_id(reviews.select(*REVIEW_NAMES), winning_lines(lines).checkpoint(), "id")


DEDUPE_REVIEWS_SQL = _dedupe_sql()


def upsert_review_lines(spark: SparkSession, table: str, lines: DataFrame) -> DataFrame:
    """Merge delivered review lines into ``table`` by review id."""
    return C.replace_table(spark, table, lambda current: merged_reviews(current, lines))


def fixed_averages(ratings: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Ratings whose stored average is NULL or off get the recomputed one."""
    expected = expected_average()
    off = F.col("average").isNull() | (F.abs(F.col("average").cast("double") - expected) > F.lit(tolerance))
    return ratings.withColumn("average", F.when(off, expected.cast("float")).otherwise(F.col("average")))


def repaired_ratings(ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Ratings with shifted columns put back and averages recomputed, and whether each was ``repaired``.

    A row is shifted if its name begins but does not end with a quote and its
    Yelp score is missing: the name was cut at a comma. Its name is that of the
    review with its id, if all reviews with that id agree on one.
    """
    header = F.col("id_number").isNull() & F.coalesce(F.col("location") == F.lit(HEADER_LOCATION), F.lit(False))
    name = F.col("location")
    cut = F.coalesce(name.startswith('"') & ~name.endswith('"') & F.col("yelp").isNull(), F.lit(False))
    rows = ratings.where(~header)
    shifted = rows.where(cut)
    wanted = shifted.select(F.col("id_number").alias("id")).distinct()
    names = reviews.select("id", "location").join(wanted, "id", "left_semi").groupBy("id").agg(F.min("location").alias("first"), F.max("location").alias("last"))
    names = names.where("first = last").select(F.col("id").alias("id_number"), "first")
    back = shifted.join(names, "id_number", "left").select(
        "id_number",
        F.coalesce("first", F.substr("location", F.lit(2))).alias("location"),
        F.col("google").alias("yelp"),
        F.col("average").alias("google"),
        F.lit(True).alias("repaired"),
    )
    others = rows.where(~cut).select("id_number", "location", "yelp", "google", F.lit(False).alias("repaired"))
    return others.unionAll(back).select("id_number", "location", "yelp", "google", combined_rating().alias("average"), "repaired")


REPAIR_RATINGS_SQL = """
WITH kept AS (
  SELECT *, COALESCE(starts_with(location, '"') AND NOT ends_with(location, '"') AND yelp IS NULL, FALSE) AS repaired
  FROM ratings WHERE NOT (id_number IS NULL AND location IS NOT DISTINCT FROM 'Location')),
names AS (SELECT id, MIN(location) AS name FROM reviews GROUP BY id HAVING COUNT(DISTINCT location) = 1),
moved AS (
  SELECT id_number, CASE WHEN repaired THEN COALESCE(name, substr(location, 2)) ELSE location END AS location,
         CASE WHEN repaired THEN google ELSE yelp END AS yelp,
         CASE WHEN repaired THEN average ELSE google END AS google, repaired
  FROM kept LEFT JOIN names ON repaired AND id_number = id)
SELECT id_number, location, yelp, google,
       CAST(COALESCE((CAST(yelp AS DOUBLE) + google) / 2, 0) AS FLOAT) AS average, repaired
FROM moved
"""


def repair_ratings(spark: SparkSession, table: str, reviews: DataFrame) -> DataFrame:
    """Replace ``table`` with its repaired rows; returns them with their ``repaired`` mark."""
    C.ensure_checkpoint_dir(spark)
    rows = repaired_ratings(spark.table(table), reviews).checkpoint()
    C.replace_table(spark, table, lambda _: rows.drop("repaired"))
    return rows


def purge_replaced_versions(spark: SparkSession, tables: Sequence[str], min_age_seconds: float = 0) -> DataFrame:
    """Free the storage of versions of ``tables`` that were replaced at least so long ago.

    Only versions written and replaced by this process are removed, so it is the
    last step of the job that rewrites the tables, or a regular one of a service.
    Returns each table's name, rows and remaining versions, the current included.
    """
    left = {table: C.purge_versions(spark, table, min_age_seconds) for table in tables}
    counts = [
        spark.table(table).agg(F.lit(table.rpartition(".")[2]).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.lit(n).cast("long").alias("copies_left"))
        for table, n in left.items()
    ]
    return reduce(DataFrame.unionAll, counts)


def update_rows(spark: SparkSession, table: str, condition: Column, values: Mapping[str, object]) -> DataFrame:
    """Set columns to new values in every row where ``condition`` is true.

    A false or NULL condition leaves the row as it is. Values travel as
    literals, never as SQL text.
    """
    hit = F.coalesce(condition, F.lit(False))

    def change(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {c: F.when(hit, F.lit(v).cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, v in values.items()}
        )

    return C.replace_table(spark, table, change)


def delete_rows(spark: SparkSession, table: str, condition: Column) -> DataFrame:
    """Remove every row where ``condition`` is true; unknown (NULL) keeps the row."""
    return C.replace_table(spark, table, lambda df: df.where(~F.coalesce(condition, F.lit(False))))


REWRITE_TABLE_SQL = """
SELECT id_number, location, yelp, google,
       CASE WHEN average IS NULL OR abs(CAST(average AS DOUBLE) - expected) > 0.001
            THEN CAST(expected AS FLOAT) ELSE average END AS average
FROM (SELECT *, CASE WHEN yelp IS NOT NULL AND google IS NOT NULL
                     THEN (CAST(yelp AS DOUBLE) + CAST(google AS DOUBLE)) / 2 ELSE 0 END AS expected
      FROM ratings) t
"""


def rewrite_table(spark: SparkSession, table: str, compute) -> DataFrame:
    """Replace ``table`` with ``compute(table)``; readers see old or new."""
    return C.replace_table(spark, table, compute)


# Entry points over a folder of Parquet tables ------------------------------


def _working_copy(spark: SparkSession, data_dir: str, name: str) -> str:
    """A table in a new database reading the folder's data in place.

    These jobs only replace the table, and a replacement is written to the
    new database's folder, so the data folder is never written.
    """
    database = C.open_database(spark)
    return C.attach(spark, database, name, f"{data_dir.rstrip('/')}/{name}.parquet")


def run_dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _working_copy(spark, data_dir, "reviews")
    return dedupe_reviews(spark, table).select(*packed_review_columns())


def run_upsert_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _working_copy(spark, data_dir, "reviews")
    lines = C.read_table(spark, data_dir, "review_lines")
    return upsert_review_lines(spark, table, lines).select(*packed_review_columns())


def run_rewrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _working_copy(spark, data_dir, "ratings")
    return rewrite_table(spark, table, fixed_averages)


def run_repair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _working_copy(spark, data_dir, "ratings")
    return repair_ratings(spark, table, C.read_table(spark, data_dir, "reviews"))
