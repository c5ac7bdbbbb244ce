"""Ad-hoc SQL against the catalog, and the history of submitted statements.

A statement runs with a chosen database as the current one, so its
unqualified table names (``reviews``, ``ratings``, ``accounts``,
``query_history``) resolve there; the session's own current database is
restored afterwards. Values can be passed as bound parameters (``:name``)
instead of being spliced into the text.

Every submitted statement is appended to the history table *before* it
runs, exactly as typed, so statements that fail stay on record.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.schemas import QUERY_HISTORY_COLUMNS, struct
from reviewlake.sources import catalog as C

QUERY_HISTORY_SCHEMA = struct(QUERY_HISTORY_COLUMNS)
_log = logging.getLogger(__name__)


def adhoc_sql(
    spark: SparkSession,
    statement: str,
    database: str | None = None,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run one statement (query, DDL or DML) and return its result.

    Queries stay lazy; commands run when called, as ``spark.sql`` does.
    """
    if database is None:
        return spark.sql(statement, args=dict(args) if args else None)
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(statement, args=dict(args) if args else None)
    finally:
        spark.catalog.setCurrentDatabase(previous)


def log_statement(spark: SparkSession, history: str, statement: str) -> None:
    """Append the statement text, unchanged, to the history table."""
    row = spark.createDataFrame([(statement,)], QUERY_HISTORY_SCHEMA)
    if C.table_exists(spark, history):
        C.append_rows(spark, history, row)
    else:
        C.create_table(spark, history, row, QUERY_HISTORY_SCHEMA)


def log_and_run_query(
    spark: SparkSession,
    history: str,
    statement: str,
    database: str | None = None,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Record the statement, run it, and return the whole history.

    A query's result is computed in full (into Spark's no-op sink) so the
    statement has really run; a failing statement keeps its history entry.
    """
    log_statement(spark, history, statement)
    try:
        result = adhoc_sql(spark, statement, database, args)
        result.write.format("noop").mode("overwrite").save()
    except Exception as error:
        # The statement's own failure: its history entry stays.
        _log.warning("statement failed: %s: %s", type(error).__name__, error)
    return spark.table(history)


def list_query_history(history: DataFrame) -> DataFrame:
    """Every stored statement, repeats, failures and NULL entries included."""
    return history.select("query")


def keep_query_result(
    spark: SparkSession, statement: str, table: str, database: str | None = None, args: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a query and add its rows to ``table``, which is created if it is missing; returns the table.

    Columns go by name, and nothing is deduplicated: each run adds its rows.
    """
    C.append_rows(spark, table, adhoc_sql(spark, statement, database, args))
    return spark.table(table)


LIST_QUERY_HISTORY_SQL = "SELECT query FROM query_history"


# Entry points over a folder of Parquet tables ------------------------------

BASE_TABLES = ("reviews", "ratings", "accounts", "query_history")


def attach_tables(spark: SparkSession, data_dir: str, names=BASE_TABLES) -> str:
    """A new database whose tables read the folder's Parquet files in place.

    The tables are external: statements run against this database must only
    read them, since writes would land in the folder itself.
    """
    database = C.open_database(spark)
    for name in names:
        path = f"{data_dir.rstrip('/')}/{name}.parquet"
        spark.sql(f"CREATE TABLE `{database}`.`{name}` USING parquet LOCATION '{path}'")
    return database


# The statement below groups reviews per neighborhood with a bound value.
SAMPLE_STATEMENT = (
    "SELECT neighborhood, COUNT(*) AS reviews_count, AVG(overall) AS avg_overall "
    "FROM reviews WHERE location <> :skipped GROUP BY neighborhood"
)


# What the sample statement computes, with its value written in.
ADHOC_SQL_SQL = (
    "SELECT neighborhood, COUNT(*) AS reviews_count, AVG(overall) AS avg_overall "
    "FROM reviews WHERE location <> 'Los Tres Palomos' GROUP BY neighborhood"
)

# A statement holding a quote, logged and run against the reviews.
LOGGED_STATEMENT = "SELECT location, COUNT(*) AS n FROM reviews WHERE location = 'El Mar''s' GROUP BY location"

LOG_AND_RUN_QUERY_SQL = (
    "SELECT query FROM query_history UNION ALL SELECT '" + LOGGED_STATEMENT.replace("'", "''") + "'"
)


def run_adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    database = attach_tables(spark, data_dir)
    return adhoc_sql(spark, SAMPLE_STATEMENT, database, {"skipped": "Los Tres Palomos"})


def run_log_and_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    database = attach_tables(spark, data_dir, ("reviews", "ratings", "accounts"))
    history = C.copy_in(spark, database, "query_history", C.read_table(spark, data_dir, "query_history"))
    return log_and_run_query(spark, history, LOGGED_STATEMENT, database)


def run_list_query_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_query_history(C.read_table(spark, data_dir, "query_history"))


def query_history_shapes(history: DataFrame) -> DataFrame:
    """How often each shape of statement was run, and in how many texts.

    A shape has ``?`` for every quoted text and number, lower case, and single
    spaces. Equal statements are counted first, so each text is changed once.
    """
    quoted = r"""'[^']*+(?:''[^']*+)*+(?:'|\z)|"[^"]*+(?:""[^"]*+)*+(?:"|\z)"""
    shape = F.regexp_replace("query", quoted, "?")
    shape = F.regexp_replace(shape, r"(?<![\p{L}0-9_])[0-9]++(?:\.[0-9]++)?", "?")
    shape = F.btrim(F.regexp_replace(F.lower(shape), r"\s+", " "))
    texts = history.where(F.col("query").isNotNull()).groupBy("query").agg(F.count(F.lit(1)).alias("n"))
    return texts.groupBy(shape.alias("shape")).agg(F.sum("n").alias("runs"), F.count(F.lit(1)).alias("statements"))


QUERY_HISTORY_SHAPES_SQL = r"""
SELECT trim(regexp_replace(lower(regexp_replace(regexp_replace(query,
           '''[^'']*(''''[^'']*)*(''|$)|"[^"]*(""[^"]*)*("|$)', '?', 'g'),
           '(^|[^\pL0-9_])[0-9]+(\.[0-9]+)?', '\1?', 'g')), '\s+', ' ', 'g')) AS shape,
       COUNT(*) AS runs, COUNT(DISTINCT query) AS statements
FROM query_history WHERE query IS NOT NULL GROUP BY 1
"""


def run_query_history_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return query_history_shapes(C.read_table(spark, data_dir, "query_history"))


KEPT_STATEMENT = "SELECT location, btype, neighborhood, meat, salsa_quality FROM reviews WHERE meat > 4 AND salsa_quality > 4"

KEEP_QUERY_RESULT_SQL = f"{KEPT_STATEMENT} UNION ALL {KEPT_STATEMENT}"


def run_keep_query_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best meat and salsa, kept by two runs of the same query."""
    database = attach_tables(spark, data_dir, ("reviews",))
    for _ in range(2):
        kept = keep_query_result(spark, KEPT_STATEMENT, f"{database}.best_meat_salsa", database)
    return kept
