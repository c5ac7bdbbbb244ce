"""Account jobs: log-in check, password change, user removal and addition,
and applying the admin change log in bulk.

Simple changes are table rewrites through
:func:`reviewlake.sources.catalog.replace_table`: the new rows are written to
a fresh version folder and the catalog switches to it only after the write
succeeded, so a failed job leaves the table intact.

Applying the change log
-----------------------
Changes must take effect one at a time, in order, but they only ever touch
rows of their own user, and an account row's fate depends only on the
changes after it appeared:

* it is gone if a ``delete`` of its user comes later;
* otherwise its password follows a *chain* of ``update`` changes: the first
  later update whose old password equals its current one, then the first
  update after that whose old password equals the new one, and so on.

So instead of replaying the log per user (which would put a busy user's
whole history into one task), every row and every update looks up its next
update with the same (user, password) among range partitions
(:mod:`reviewlake.operators.successor`), and the chains are resolved by
pointer doubling: each round joins the update table to itself and halves
the remaining chain lengths, so a chain of length L costs about log2(L)
joins. Account rows are first collapsed to (user, password, count) and
expanded back at the end, so repeats are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import predicates as P
from reviewlake.operators.successor import next_target
from reviewlake.schemas import ACCOUNT_COLUMNS, struct
from reviewlake.sources import catalog as C

ACCOUNTS_SCHEMA = struct(ACCOUNT_COLUMNS)
VALID_ACTIONS = ("update", "delete", "add")
QUARANTINE_SCHEMA = struct(
    [
        ("change_id", "bigint"),
        ("changed_at", "timestamp"),
        ("action", "string"),
        ("username", "string"),
        ("reason", "string"),
    ]
)


def login_match_count(accounts: DataFrame, username: str | None, password: str | None) -> DataFrame:
    """One row: how many accounts match the pair exactly, and whether any do."""
    matches = accounts.where(P.equals_all({"username": username, "password": password})).agg(
        F.count(F.lit(1)).alias("matches")
    )
    return matches.withColumn("allowed", F.col("matches") > 0)


LOGIN_MATCH_COUNT_SQL = """
SELECT COUNT(*) AS matches, COUNT(*) > 0 AS allowed
FROM accounts WHERE username = 'admin' AND password = 'admin'
"""


def with_new_password(accounts: DataFrame, old_password: str | None, new_password: str | None) -> DataFrame:
    """Every row holding ``old_password`` exactly gets ``new_password``."""
    hit = F.coalesce(F.col("password") == F.lit(old_password), F.lit(False))
    return accounts.withColumn(
        "password", F.when(hit, F.lit(new_password).cast("string")).otherwise(F.col("password"))
    )


def without_user(accounts: DataFrame, username: str) -> DataFrame:
    """Rows whose username is known and differs from ``username`` exactly."""
    return accounts.where(F.col("username") != F.lit(username))


def update_password(spark: SparkSession, table: str, old_password: str, new_password: str) -> DataFrame:
    """Give every account holding ``old_password`` the new one; rewrite the table."""
    return C.replace_table(spark, table, lambda t: with_new_password(t, old_password, new_password))


def delete_account(spark: SparkSession, table: str, username: str) -> DataFrame:
    """Remove every row of ``username`` (and rows with no name); rewrite the table."""
    if username is None:
        raise ValueError("a user name is needed: no row is known to differ from NULL")
    return C.replace_table(spark, table, lambda t: without_user(t, username))


def add_account(spark: SparkSession, table: str, username: str, password: str) -> DataFrame:
    """Append one (username, password) row, with no uniqueness check."""
    row = spark.createDataFrame([(username, password)], ACCOUNTS_SCHEMA)
    C.append_rows(spark, table, row)
    return spark.table(table)


# The change log --------------------------------------------------------------


def change_problem() -> Column:
    """The first reason a change cannot be applied, NULL when it can."""
    action = F.col("action")
    update_missing = (action == "update") & (F.col("old_password").isNull() | F.col("new_password").isNull())
    add_missing = (action == "add") & F.col("new_password").isNull()
    return (
        F.when(~F.coalesce(action.isin(*VALID_ACTIONS), F.lit(False)), F.lit("bad_action"))
        .when(F.col("username").isNull(), F.lit("no_username"))
        .when(update_missing | add_missing, F.lit("no_password"))
    )


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id; rows repeating a change_id are replays."""
    return changes.dropDuplicates(["change_id"])


def quarantine_account_changes(changes: DataFrame) -> DataFrame:
    """Changes that cannot be applied, once per change_id, with the reason."""
    return (
        distinct_changes(changes)
        .select("change_id", "changed_at", "action", "username", change_problem().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    return distinct_changes(changes).where(change_problem().isNull())


def apply_changes(
    spark: SparkSession,
    accounts: DataFrame,
    changes: DataFrame,
    order: tuple[str, ...] = ("changed_at", "change_id"),
) -> DataFrame:
    """Accounts after applying valid ``changes`` one by one in ``order``.

    ``changes`` must already be one row per change_id with invalid changes
    removed (see :func:`valid_changes`). The result keeps repeated rows.
    """
    C.ensure_checkpoint_dir(spark)
    seq = F.struct(*[F.col(c) for c in order])
    ch = changes.select(
        "change_id", "action", "username", "old_password", "new_password", seq.alias("seq")
    )
    last_delete = (
        ch.where(F.col("action") == "delete").groupBy("username").agg(F.max("seq").alias("last_delete"))
    )

    def after_last_delete(df: DataFrame) -> DataFrame:
        joined = df.join(last_delete, "username", "left")
        alive = F.col("last_delete").isNull() | (
            F.col("seq").isNotNull() & (F.col("seq") > F.col("last_delete"))
        )
        return joined.where(alive).drop("last_delete")

    initial = accounts.groupBy("username", "password").agg(F.count(F.lit(1)).alias("n")).select(
        "username", "password", F.lit(None).cast(ch.schema["seq"].dataType).alias("seq"), "n"
    )
    added = ch.where(F.col("action") == "add").select(
        "username", F.col("new_password").alias("password"), "seq", F.lit(1).cast("bigint").alias("n")
    )
    tokens = after_last_delete(initial.unionByName(added))
    updates = after_last_delete(ch.where(F.col("action") == "update"))

    # Kinds sort so that at an equal position an update's own start comes
    # before its end, and a start is never its own successor.
    START, TOKEN, END = 0, 1, 2
    events = (
        tokens.select(
            "username", F.col("password").alias("pw"), "seq", F.lit(TOKEN).alias("kind"),
            F.col("n"), F.col("password").alias("token_pw"), F.lit(None).cast("bigint").alias("e"),
        )
        .unionByName(
            updates.select(
                "username", F.col("new_password").alias("pw"), "seq", F.lit(END).alias("kind"),
                F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("string").alias("token_pw"),
                F.col("change_id").alias("e"),
            )
        )
        .unionByName(
            updates.select(
                "username", F.col("old_password").alias("pw"), "seq", F.lit(START).alias("kind"),
                F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("string").alias("token_pw"),
                F.col("change_id").alias("e"),
            )
        )
    )
    # Rows with no user or no password can never be hit by an update.
    keyed = events.where(F.col("username").isNotNull() & F.col("pw").isNotNull())
    unkeyed = events.where(F.col("username").isNull() | F.col("pw").isNull()).withColumn(
        "next_update", F.lit(None).cast("bigint")
    )
    linked = next_target(
        keyed, ["username", "pw"], ["seq", "kind"], F.col("kind") == START, F.col("e"), "next_update"
    )
    linked = linked.unionByName(unkeyed).where(F.col("kind") != START)

    chains = linked.where(F.col("kind") == END).select(
        "e", F.col("next_update").alias("nxt"), F.col("pw").alias("fin")
    )
    chains = _resolve_chains(chains)

    token_rows = linked.where(F.col("kind") == TOKEN).select("username", "token_pw", "n", "next_update")
    resolved = token_rows.join(chains.select("e", "fin"), token_rows.next_update == chains.e, "left").select(
        "username",
        F.when(F.col("next_update").isNull(), F.col("token_pw")).otherwise(F.col("fin")).alias("password"),
        "n",
    )
    return repeated_rows(resolved, "n")


def repeated_rows(rows: DataFrame, count: str, at_once: int = 4096) -> DataFrame:
    """Each row as often as its ``count`` says, without that column; no more than ``at_once`` copies are held together."""
    parts = rows.where(F.col(count) > 0).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(count) - 1) / at_once))))
    left = F.least(F.lit(at_once), F.col(count) - F.col("_part") * at_once).cast("int")
    return parts.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), left))).drop("_copy", "_part", count)


def _resolve_chains(chains: DataFrame) -> DataFrame:
    """Follow each update's chain to its last update by pointer doubling.

    Input rows are (e, nxt, fin): after update ``e`` the password is ``fin``
    and ``nxt`` is the next update that will change it. Each round replaces
    (nxt, fin) by the successor's pair, halving the remaining hops.
    """
    current = chains.checkpoint()
    while not current.where(F.col("nxt").isNotNull()).isEmpty():
        a = current.alias("a")
        b = current.alias("b")
        current = (
            a.join(b, F.col("a.nxt") == F.col("b.e"), "left")
            .select(
                F.col("a.e").alias("e"),
                F.when(F.col("a.nxt").isNull(), F.lit(None)).otherwise(F.col("b.nxt")).alias("nxt"),
                F.when(F.col("a.nxt").isNull(), F.col("a.fin")).otherwise(F.col("b.fin")).alias("fin"),
            )
            .checkpoint()
        )
    return current


def apply_account_changes(
    spark: SparkSession, table: str, changes: DataFrame, quarantine: str
) -> DataFrame:
    """Apply the change log to ``table`` in time order as one batch.

    Invalid changes are written to ``quarantine``; the accounts table is
    replaced only once the new rows are fully written.
    """
    _write_quarantine(spark, quarantine, quarantine_account_changes(changes))
    return C.replace_table(
        spark, table, lambda current: apply_changes(spark, current, valid_changes(changes))
    )


def _write_quarantine(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Add ``rows`` to ``table``; changes it already has are left out, so a rerun adds nothing."""
    if C.table_exists(spark, table):
        C.append_rows(spark, table, rows.join(spark.table(table), "change_id", "left_anti"))
    else:
        C.create_table(spark, table, rows, QUARANTINE_SCHEMA)


UPDATE_PASSWORD_SQL = """
SELECT username, CASE WHEN password = 'carnitas' THEN 'carnitas#2027' ELSE password END AS password
FROM accounts
"""

DELETE_ACCOUNT_SQL = """
SELECT username, password FROM accounts WHERE username <> 'admin'
"""

ADD_ACCOUNT_SQL = """
SELECT username, password FROM accounts UNION ALL SELECT 'admin', 'verde123'
"""

QUARANTINE_ACCOUNT_CHANGES_SQL = """
SELECT change_id, changed_at, action, username,
       CASE WHEN action IS NULL OR action NOT IN ('update', 'delete', 'add') THEN 'bad_action'
            WHEN username IS NULL THEN 'no_username'
            ELSE 'no_password' END AS reason
FROM (SELECT * FROM account_changes QUALIFY ROW_NUMBER() OVER (PARTITION BY change_id) = 1) c
WHERE action IS NULL OR action NOT IN ('update', 'delete', 'add') OR username IS NULL
   OR (action = 'update' AND (old_password IS NULL OR new_password IS NULL))
   OR (action = 'add' AND new_password IS NULL)
"""


# Entry points over a folder of Parquet tables ------------------------------


def _working_accounts(spark: SparkSession, data_dir: str, appends: bool = False) -> str:
    """An accounts table in a new database over the folder's accounts.

    Jobs that replace the table attach the folder's data in place (the new
    version is written to the database's own folder); jobs that append work
    on a copy, so the folder is never written.
    """
    database = C.open_database(spark)
    if appends:
        return C.copy_in(spark, database, "accounts", C.read_table(spark, data_dir, "accounts"))
    return C.attach(spark, database, "accounts", f"{data_dir.rstrip('/')}/accounts.parquet")


def run_login_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return login_match_count(C.read_table(spark, data_dir, "accounts"), "admin", "admin")


def run_update_password(spark: SparkSession, data_dir: str) -> DataFrame:
    return update_password(spark, _working_accounts(spark, data_dir), "carnitas", "carnitas#2027")


def run_delete_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return delete_account(spark, _working_accounts(spark, data_dir), "admin")


def run_add_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_account(spark, _working_accounts(spark, data_dir, appends=True), "admin", "verde123")


def run_quarantine_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    database = C.open_database(spark)
    table = f"{database}.account_change_quarantine"
    _write_quarantine(spark, table, quarantine_account_changes(C.read_table(spark, data_dir, "account_changes")))
    return spark.table(table)


def run_apply_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _working_accounts(spark, data_dir)
    database = table.split(".")[0]
    changes = C.read_table(spark, data_dir, "account_changes")
    return apply_account_changes(spark, table, changes, f"{database}.account_change_quarantine")
