"""Keeping the accounts table current from the admin change log, as a stream.

The change log lands as Parquet files in change_id order and is read with
Structured Streaming's file source. Each micro-batch, in ``foreachBatch``:

1. gets one row per change_id: replays are dropped before the batch by the
   stream's own ``dropDuplicates("change_id")``, whose seen ids live in
   Spark's checkpointed state store, and the rest is stored under the batch id;
2. writes the changes that cannot be applied to the quarantine folder;
3. applies the valid ones, in change_id order, to the accounts state left by
   the previous batch (:func:`reviewlake.plans.accounts.apply_changes`);
4. writes the new state and a finished marker under the batch id, overwriting,
   and points the accounts catalog table at the new state.

Batches run one after another with consecutive ids, so batch ``N`` starts
from the state of batch ``N-1``; a replayed batch recomputes the same state
from the same inputs and overwrites it. Any pattern of restarts therefore
gives the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.plans.accounts import (
    ACCOUNTS_SCHEMA,
    QUARANTINE_SCHEMA,
    apply_changes,
    change_problem,
)
from reviewlake.schemas import ACCOUNT_CHANGE_COLUMNS, struct
from reviewlake.streaming.deliveries import StreamLayout, read_batches_before, run_batch_writer

CHANGE_SCHEMA = struct(ACCOUNT_CHANGE_COLUMNS)
DONE_SCHEMA = struct([("finished", "bigint")])


def read_change_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The change log as a stream, oldest landed file first."""
    return (
        spark.readStream.schema(CHANGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _state_path(layout: StreamLayout, batch_id: int) -> str:
    return layout.batch_path(f"{layout.root}/state", batch_id)


def start_account_changes(
    spark: SparkSession,
    landing: str,
    root: str,
    initial_accounts: DataFrame,
    table: str | None = None,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply logged changes to the accounts as they land.

    ``initial_accounts`` is the state before the first change; ``table``, if
    given, is a catalog table that is pointed at each new state.
    """
    layout = StreamLayout(root)
    quarantine_root = f"{root}/quarantine"
    spark.createDataFrame([], QUARANTINE_SCHEMA).write.mode("ignore").parquet(f"{quarantine_root}/batch=-1")
    spark.createDataFrame([], DONE_SCHEMA).write.mode("ignore").parquet(f"{root}/done/batch=-1")

    def handle(_: SparkSession, batch: DataFrame, batch_id: int) -> None:
        # A stateful stream's own session runs without adaptive execution, so each of the many steps below
        # would take as many tasks as the state store has partitions. The caller's session sizes them by the data.
        stored = layout.batch_path(f"{root}/changes", batch_id)
        batch.write.mode("overwrite").parquet(stored)
        fresh = spark.read.schema(CHANGE_SCHEMA).parquet(stored)
        problems = fresh.select(
            "change_id", "changed_at", "action", "username", change_problem().alias("reason")
        ).where(F.col("reason").isNotNull())
        problems.write.mode("overwrite").parquet(layout.batch_path(quarantine_root, batch_id))
        if batch_id == 0:
            before = initial_accounts
        else:
            before = spark.read.schema(ACCOUNTS_SCHEMA).parquet(_state_path(layout, batch_id - 1))
        after = apply_changes(spark, before, fresh.where(change_problem().isNull()), order=("change_id",))
        after.write.mode("overwrite").parquet(_state_path(layout, batch_id))
        spark.createDataFrame([(batch_id,)], DONE_SCHEMA).write.mode("overwrite").parquet(
            layout.batch_path(f"{root}/done", batch_id)
        )
        if table:
            _point_table(spark, table, _state_path(layout, batch_id))

    stream = read_change_stream(spark, landing, files_per_batch).dropDuplicates(["change_id"])
    return run_batch_writer(spark, stream, layout, handle, available_now)


def _point_table(spark: SparkSession, table: str, location: str) -> None:
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} (username string, password string) USING parquet LOCATION '{location}'")


def latest_batch(spark: SparkSession, root: str) -> int | None:
    """The id of the last batch that finished writing its state, if any."""
    done = read_batches_before(spark, f"{root}/done", DONE_SCHEMA, 2**62)
    return done.agg(F.max("finished")).first()[0]


def read_accounts(spark: SparkSession, root: str, initial_accounts: DataFrame) -> DataFrame:
    """The accounts after the last finished batch (the initial ones before any)."""
    last = latest_batch(spark, root)
    if last is None:
        return initial_accounts
    return spark.read.schema(ACCOUNTS_SCHEMA).parquet(_state_path(StreamLayout(root), last))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_batches_before(spark, f"{root}/quarantine", QUARANTINE_SCHEMA, 2**62)
