"""Reading delivered files straight from storage.

The same parsing rules as :mod:`reviewlake.sources.lines`, applied to files
read with Spark's own sources:

* :func:`read_lines` reads text files one line per row, splitting only at
  ``\\n`` so a ``\\r`` before it stays part of the line, and records each
  line's file name and the file's modification time as ``arrived_at``;
* :func:`read_reviews` / :func:`read_ratings` type those lines, by the plain
  text-table rules or (reviews) as quoted CSV;
* :func:`read_accounts` is Spark's CSV reader with the header naming the
  columns, empty fields NULL and every value kept as text;
* :func:`load_file` appends a file's rows to a table; loading the same file
  twice appends it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.sources import catalog as C
from reviewlake.sources import lines as L


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: file_name, line, arrived_at."""
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def read_reviews(spark: SparkSession, path: str, mode: str = "text") -> DataFrame:
    """Typed review rows from delimited files; ``mode`` is ``text`` or ``csv``."""
    lines = read_lines(spark, path)
    if mode == "csv":
        return L.reviews_from_csv(lines)
    if mode == "text":
        return L.reviews_from_text_table(lines)
    raise ValueError(f"unknown mode {mode!r}")


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Typed rating rows from delimited files, by the plain text-table rules."""
    return L.ratings_from_text_table(read_lines(spark, path))


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Accounts from CSV files whose header line names the columns."""
    rows = spark.read.option("header", True).option("escape", '"').csv(path)
    return rows.select(F.col("username").cast("string"), F.col("password").cast("string"))


def load_file(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Append the rows read from a file to ``table``, with no duplicate check."""
    C.append_rows(spark, table, rows)
