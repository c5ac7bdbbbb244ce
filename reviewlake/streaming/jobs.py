"""The stream jobs: loading review and rating files as they land, and
keeping per-shop and per-day review totals current.

Each ``start_*`` function starts a Structured Streaming query over a landing
folder of delivered lines and returns it; each ``read_*`` function reads the
job's result so far. ``root`` is the job's own folder (output, register of
loaded files and streaming checkpoint); a restarted job must be given the
same ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.functions.scalars import utc_date
from reviewlake.schemas import RATING_COLUMNS, REVIEW_COLUMNS, struct
from reviewlake.sources import lines as L
from reviewlake.streaming import deliveries as D

REVIEWS_SCHEMA = struct(REVIEW_COLUMNS)
RATINGS_SCHEMA = struct(RATING_COLUMNS)
SHOP_PARTIAL_SCHEMA = struct([("location", "string"), ("n", "bigint"), ("overall_sum", "double")])
DAY_PARTIAL_SCHEMA = struct([("date", "date"), ("n", "bigint"), ("late", "bigint")])
LATE_AFTER_DAYS = 30


def start_review_lines(
    spark: SparkSession, landing: str, root: str, table: str | None = None, files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every line of each review file's first delivery, text-table parsed."""
    return D.start_file_loader(
        spark, landing, root, L.reviews_from_text_table, REVIEWS_SCHEMA, table, files_per_batch, available_now
    )


def read_review_lines(spark: SparkSession, root: str) -> DataFrame:
    """The rows loaded so far by a job that was started without a table."""
    return D.read_output(spark, root, REVIEWS_SCHEMA)


def start_rating_lines(
    spark: SparkSession, landing: str, root: str, table: str | None = None, files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every line of each rating file's first delivery, text-table parsed."""
    return D.start_file_loader(
        spark, landing, root, L.ratings_from_text_table, RATINGS_SCHEMA, table, files_per_batch, available_now
    )


def read_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    """The rows loaded so far by a job that was started without a table."""
    return D.read_output(spark, root, RATINGS_SCHEMA)


def _csv_rows(lines: DataFrame) -> DataFrame:
    return L.reviews_from_csv(lines, keep=["arrived_at"])


def _shop_partials(rows: DataFrame) -> DataFrame:
    rated = rows.where(
        F.col("location").isNotNull() & (F.col("location") != F.lit("")) & F.col("overall").isNotNull()
    )
    return rated.groupBy("location").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("overall").cast("double")).alias("overall_sum")
    )


def start_shop_ratings(
    spark: SparkSession, landing: str, root: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Keep each shop's review count and overall sum current as files land."""
    return D.start_running_totals(
        spark, landing, root, _csv_rows, _shop_partials, SHOP_PARTIAL_SCHEMA, files_per_batch, available_now
    )


def read_shop_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per shop: reviews so far and their mean overall rating."""
    partials = D.read_output(spark, root, SHOP_PARTIAL_SCHEMA)
    return partials.groupBy("location").agg(
        F.sum("n").alias("reviews_count"), F.try_divide(F.sum("overall_sum"), F.sum("n")).alias("avg_overall")
    )


def _day_partials(rows: DataFrame) -> DataFrame:
    dated = rows.where(F.col("date").isNotNull())
    late = F.datediff(utc_date(F.col("arrived_at")), F.col("date")) > LATE_AFTER_DAYS
    return dated.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(late, 1)).alias("late")
    )


def start_daily_reviews(
    spark: SparkSession, landing: str, root: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Count reviews per review date, and late ones, as files land.

    No watermark: a review dated years before it arrives still adds to its
    date's count, so per-date totals stay open.
    """
    return D.start_running_totals(
        spark, landing, root, _csv_rows, _day_partials, DAY_PARTIAL_SCHEMA, files_per_batch, available_now
    )


def read_daily_reviews(spark: SparkSession, root: str) -> DataFrame:
    partials = D.read_output(spark, root, DAY_PARTIAL_SCHEMA)
    return partials.groupBy("date").agg(
        F.sum("n").alias("reviews_count"), F.sum("late").alias("late_count")
    )
