"""Account jobs: table rewrites, the change log, and failure safety."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brute import change_reason, replay_changes
from datadirs import data_root
from reviewlake.plans import accounts as A
from reviewlake.sources import catalog as C
from reviewlake.streaming import account_changes as AC

ACCOUNTS = "username string, password string"


def _table(spark, rows):
    database = C.open_database(spark)
    return C.copy_in(spark, database, "accounts", spark.createDataFrame(rows, ACCOUNTS))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_change_log_matches_one_by_one_replay(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = _rows(A.run_apply_account_changes(spark, data_dir))
    expected = replay_changes(
        pd.read_parquet(os.path.join(data_dir, "accounts.parquet")),
        pd.read_parquet(os.path.join(data_dir, "account_changes.parquet")),
        ["changed_at", "change_id"],
    )
    assert got == expected


def test_quarantine_lists_each_change_once(spark, odd):
    changes = pd.read_parquet(os.path.join(odd, "account_changes.parquet")).drop_duplicates("change_id")
    expected = {r.change_id: change_reason(r) for _, r in changes.iterrows() if change_reason(r)}
    got = A.run_quarantine_account_changes(spark, odd).collect()
    assert {r.change_id: r.reason for r in got} == expected
    assert len(got) == len(expected)


# Made-up accounts and changes; the passwords are invented test values.
def test_chained_updates_and_late_add(spark):
    accounts = spark.createDataFrame([("u", "p1"), ("u", "p1"), ("v", "p1"), (None, "p1")], ACCOUNTS)
    changes = spark.createDataFrame(
        [
            (1, "2024-01-01 00:00:00", "update", "u", "p1", "p2"),
            (2, "2024-01-02 00:00:00", "add", "u", None, "p2"),
            (3, "2024-01-03 00:00:00", "update", "u", "p2", "p3"),
            (4, "2024-01-04 00:00:00", "update", "u", "p3", "p3"),
            (5, "2024-01-05 00:00:00", "delete", "v", None, None),
            (6, "2024-01-06 00:00:00", "add", "v", None, "q"),
        ],
        "change_id bigint, changed_at string, action string, username string, old_password string, new_password string",
    ).withColumn("changed_at", F.to_timestamp("changed_at"))
    got = _rows(A.apply_changes(spark, accounts, A.valid_changes(changes)))
    assert got == Counter({("u", "p3"): 3, ("v", "q"): 1, (None, "p1"): 1})


def test_update_delete_add(spark):
    table = _table(spark, [("a", "pw"), ("b", "pw"), ("c", "other"), ("d", None)])
    assert _rows(A.update_password(spark, table, "pw", "new")) == Counter(
        {("a", "new"): 1, ("b", "new"): 1, ("c", "other"): 1, ("d", None): 1})
    table = _table(spark, [("a", "x"), ("a", "y"), ("A", "z"), (None, "w")])
    assert _rows(A.delete_account(spark, table, "a")) == Counter({("A", "z"): 1})
    table = _table(spark, [("a", "x")])
    A.add_account(spark, table, "a", "x")
    assert _rows(A.add_account(spark, table, "a", "x")) == Counter({("a", "x"): 3})


def test_login_is_exact(spark):
    accounts = spark.createDataFrame([("admin", "pw"), ("admin", "pw"), ("x", None)], ACCOUNTS)
    assert tuple(A.login_match_count(accounts, "admin", "pw").first()) == (2, True)
    assert tuple(A.login_match_count(accounts, "admin", "a' OR '1'='1").first()) == (0, False)
    assert tuple(A.login_match_count(accounts, "x", None).first()) == (0, False)


def test_failed_rewrite_leaves_table(spark):
    table = _table(spark, [("a", "x"), ("b", "y")])

    def broken(df):
        return df.withColumn("password", F.raise_error(F.lit("made-up failure while staging")))

    with pytest.raises(Exception):
        C.replace_table(spark, table, broken)
    assert _rows(spark.table(table)) == Counter({("a", "x"): 1, ("b", "y"): 1})


def test_next_target_across_partitions(spark):
    import random

    from reviewlake.operators.successor import next_target

    rng = random.Random(5)
    # Made-up events: one hot key with most rows, a few small keys.
    rows = [("hot" if i % 5 else f"k{i % 3}", "p", i, rng.random() < 0.2) for i in range(4000)]
    df = spark.createDataFrame(rows, "u string, pw string, pos bigint, is_target boolean")
    got = {r.pos: r.nxt for r in next_target(
        df, ["u", "pw"], ["pos"], F.col("is_target"), F.col("pos"), "nxt", parts=8).collect()}
    expected = {}
    by_key: dict[str, list] = {}
    for u, _, pos, target in sorted(rows, key=lambda r: r[2]):
        by_key.setdefault(u, []).append((pos, target))
    for seq in by_key.values():
        following = None
        for pos, target in reversed(seq):
            expected[pos] = following
            if target:
                following = pos
    assert got == expected


def test_rows_are_repeated_by_their_count(spark):
    rows = spark.createDataFrame([("a", 3), ("b", 0), ("c", 10), ("d", 4)], "name string, n long")
    found = A.repeated_rows(rows, "n", at_once=4).groupBy("name").count().collect()
    assert sorted(map(tuple, found)) == [("a", 3), ("c", 10), ("d", 4)]


def test_applying_the_same_changes_again_quarantines_nothing_new(spark, odd):
    database = C.open_database(spark)
    table = C.attach(spark, database, "accounts", f"{odd}/accounts.parquet")
    changes, counts = C.read_table(spark, odd, "account_changes"), []
    for _ in range(2):
        A.apply_account_changes(spark, table, changes, f"{database}.bad")
        counts.append(spark.table(f"{database}.bad").count())
    assert counts[0] == counts[1] > 0


# Made-up accounts and changes; the passwords are invented test values.
def test_stream_batches_are_sized_by_their_rows(spark):
    """Few changes take few tasks, and leave few files, however many partitions the state store has."""
    folder, parts = C.new_work_path(spark, "streams"), spark.conf.get("spark.sql.shuffle.partitions")
    initial = spark.range(400).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("username"), F.lit("p").alias("password"))
    rows = [(i, None, "update", f"u{i}", "p", "q") for i in range(100)] + [(3, None, "update", "u3", "p", "q")]
    spark.createDataFrame(rows, AC.CHANGE_SCHEMA).repartition(2).write.parquet(f"{folder}/landing")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        AC.start_account_changes(spark, f"{folder}/landing", folder, initial).awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    found = AC.read_accounts(spark, folder, initial)
    assert _rows(found) == Counter({(f"u{i}", "q" if i < 100 else "p"): 1 for i in range(400)})
    assert len(found.inputFiles()) < 20
