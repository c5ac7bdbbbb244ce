"""Table maintenance laws and approximate summaries within their bounds."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from datadirs import data_root
from reviewlake.functions.scalars import packed_review_columns
from reviewlake.plans import history, maintenance, reports, summaries
from reviewlake.sources import catalog as C


def _packed_set(df):
    return [repr(tuple(tuple(x) if isinstance(x, list) else x for x in r)) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedupe_laws(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    out = _packed_set(maintenance.run_dedupe_reviews(spark, data_dir))
    assert len(out) == len(set(out))
    source = C.read_table(spark, data_dir, "reviews")
    header = (source.id.isNull()) & (source.location == "Location")
    kept = set(_packed_set(source.where(~header | header.isNull()).select(*packed_review_columns())))
    assert set(out) == kept


def test_quantiles_within_bounds(spark, odd):
    got = summaries.run_overall_quantiles_approx(spark, odd).toPandas()
    rv = pd.read_parquet(os.path.join(odd, "reviews.parquet"))
    rv = rv[rv.overall.notna()]
    for _, row in got.iterrows():
        group = rv[rv.neighborhood.isna()] if row.neighborhood is None else rv[rv.neighborhood == row.neighborhood]
        values = group.overall.astype("float32").values
        n = len(values)
        assert n == row.n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in set(values)
            assert (values < v).sum() <= (q + 0.01) * n
            assert (values <= v).sum() >= (q - 0.01) * n


def test_distinct_shops_within_bounds(spark, sf001):
    got = summaries.run_distinct_shops_approx(spark, sf001).toPandas()
    rv = pd.read_parquet(os.path.join(sf001, "reviews.parquet"))
    for _, row in got.iterrows():
        group = rv[rv.neighborhood.isna()] if row.neighborhood is None else rv[rv.neighborhood == row.neighborhood]
        exact = group.location.dropna().nunique()
        assert row.reviews_count == len(group)
        assert abs(row.shops - exact) <= 0.05 * exact


def test_history_keeps_failing_statement(spark, sf0001):
    database = history.attach_tables(spark, sf0001, ("reviews",))
    table = C.copy_in(spark, database, "query_history", C.read_table(spark, sf0001, "query_history"))
    before = spark.table(table).count()
    # A made-up statement with both quote kinds that fails on purpose.
    text = """SELECT "x" FROM reviews WHERE location = 'El Mar''s' AND nonexistent = 1"""
    got = history.log_and_run_query(spark, table, text, database)
    rows = [r.query for r in got.collect()]
    assert len(rows) == before + 1 and rows.count(text) >= 1


def test_adhoc_sql_binds_values(spark, sf0001):
    database = history.attach_tables(spark, sf0001, ("reviews",))
    got = history.adhoc_sql(spark, "SELECT COUNT(*) AS n FROM reviews WHERE neighborhood = :n", database,
                            {"n": "a' OR '1'='1"})
    assert got.first().n == 0
    assert spark.catalog.currentDatabase() != database


def test_update_and_delete_by_condition(spark):
    from collections import Counter

    from pyspark.sql import functions as F

    database = C.open_database(spark)
    # Made-up accounts; two share a password, one has no name.
    rows = spark.createDataFrame([("a", "pw"), ("b", "pw"), ("c", "x"), (None, "pw")], "username string, password string")
    table = C.copy_in(spark, database, "accounts", rows)
    by_value = maintenance.update_rows(spark, table, F.col("password") == "pw", {"password": "new"})
    assert Counter(tuple(r) for r in by_value.collect()) == Counter(
        {("a", "new"): 1, ("b", "new"): 1, ("c", "x"): 1, (None, "new"): 1})
    by_key = maintenance.update_rows(spark, table, F.col("username") == "a", {"password": "only-a"})
    assert Counter(tuple(r) for r in by_key.collect()) == Counter(
        {("a", "only-a"): 1, ("b", "new"): 1, ("c", "x"): 1, (None, "new"): 1})
    kept = maintenance.delete_rows(spark, table, F.col("username").isin("b", "zz"))
    assert Counter(tuple(r) for r in kept.collect()) == Counter({("a", "only-a"): 1, ("c", "x"): 1, (None, "new"): 1})


def test_purge_frees_replaced_versions_only(spark):
    table = f"{C.open_database(spark)}.rows"
    C.create_table(spark, table, spark.range(7), spark.range(7).schema)
    assert maintenance.purge_replaced_versions(spark, [table]).collect() == [("rows", 7, 1)]
    for _ in range(3):
        C.replace_table(spark, table, lambda rows: rows)
    assert maintenance.purge_replaced_versions(spark, [table], min_age_seconds=3600).collect() == [("rows", 7, 4)]
    for _ in range(2):
        assert maintenance.purge_replaced_versions(spark, [table]).collect() == [("rows", 7, 1)]


def test_purge_keeps_data_that_a_table_was_attached_to(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "given"))
    table = C.attach(spark, C.open_database(spark), "rows", str(tmp_path / "given"))
    C.replace_table(spark, table, lambda rows: rows.where("id > 0"))
    assert maintenance.purge_replaced_versions(spark, [table]).collect() == [("rows", 4, 1)]
    assert spark.read.parquet(str(tmp_path / "given")).count() == 5


def test_kept_results_create_a_table_and_add_to_it(spark):
    table = f"{C.open_database(spark)}.kept"
    assert history.keep_query_result(spark, "SELECT 1 AS a, 'x' AS b", table).collect() == [(1, "x")]
    assert sorted(history.keep_query_result(spark, "SELECT 'y' AS b, :n AS a", table, args={"n": 2}).collect()) == [(1, "x"), (2, "y")]


def test_preview_has_the_first_rows_by_id(spark, sf001):
    ids = pd.read_parquet(os.path.join(sf001, "reviews.parquet"), columns=["id"]).id.sort_values(na_position="first")
    assert [r.id for r in reports.run_preview_reviews(spark, sf001).collect()] == [None if pd.isna(i) else int(i) for i in ids[:20]]
