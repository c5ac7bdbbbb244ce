"""Streams of delivered files: load each file once, keep running totals.

Delivered lines (``file_name``, ``line_no``, ``line``, ``arrived_at``) land as
Parquet files in a landing folder; a stream reads them in arrival order with
Structured Streaming's file source. Each micro-batch is handled by
``foreachBatch``:

1. Deliveries in the batch are reduced to the earliest ``arrived_at`` per
   file name, and file names loaded by earlier batches are dropped (a join
   against the batch-partitioned register of loaded files).
2. That decision is written to the register, in a folder named after the batch
   id, and read from there, so it is made once.
3. The lines of the surviving first deliveries are parsed, and the batch writes
   its output into a folder named after its id as well, overwriting it.

Spark records a batch as done only after ``foreachBatch`` returns, and a
restarted query replays an unfinished batch with the same id and the same
input. Because every write of batch ``N`` goes to ``.../batch=N`` with
overwrite, a replay rewrites the same rows instead of adding them again, and
register reads only look at batches before ``N``: a restart neither skips
nor repeats a delivery.

A loader can append to a catalog table instead. Its batch folder is then
marked once it is complete, and its files are moved into the table's folder. A
replay of a marked batch only moves the files that are still there, so the
table gains each row once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlake.schemas import LINE_COLUMNS, struct
from reviewlake.sources.catalog import conform, create_if_absent, table_location

LINE_SCHEMA = struct(LINE_COLUMNS)
BATCH = "batch"
#: The files of each batch; ``known`` ones were registered by an earlier batch.
REGISTER_SCHEMA = struct([("file_name", "string"), ("first_arrival", "timestamp"), ("known", "boolean")])


def read_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Delivered lines as a stream, oldest landed file first."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


@dataclass(frozen=True)
class StreamLayout:
    """Where one stream job keeps its output, its register and its progress."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def register(self) -> str:
        return f"{self.root}/loaded_files"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def batch_path(self, base: str, batch_id: int) -> str:
        return f"{base}/{BATCH}={batch_id}"


def read_batches_before(spark: SparkSession, base: str, schema, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id`` (none before the first)."""
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType(), True)])
    try:
        done = spark.read.schema(with_batch).parquet(base)
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)
    return done.where(F.col(BATCH) < batch_id).drop(BATCH)


def first_delivery_lines(spark: SparkSession, batch: DataFrame, layout: StreamLayout, batch_id: int) -> DataFrame:
    """Lines of this batch that belong to a file name's first delivery.

    A file name registered by an earlier batch keeps its registered first
    arrival, so the rest of a first delivery that spans batches still loads
    while any later delivery is ignored. A new file name's first delivery is
    its earliest arrival in this batch. The batch's files are registered here.
    """
    before = read_batches_before(spark, layout.register, REGISTER_SCHEMA, batch_id)
    registered = before.where("known IS NOT TRUE").select("file_name", F.col("first_arrival").alias("registered_arrival"))
    decided = (
        batch.groupBy("file_name")
        .agg(F.min("arrived_at").alias("batch_first"))
        .join(registered, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("registered_arrival", "batch_first").alias("first_arrival"),
            F.col("registered_arrival").isNotNull().alias("known"),
        )
    )
    folder = layout.batch_path(layout.register, batch_id)
    decided.write.mode("overwrite").parquet(folder)
    files = spark.read.schema(REGISTER_SCHEMA).parquet(folder)
    return batch.join(
        files,
        (batch.file_name == files.file_name) & (batch.arrived_at == files.first_arrival),
        "left_semi",
    )


def run_batch_writer(
    spark: SparkSession,
    stream: DataFrame,
    layout: StreamLayout,
    handle: Callable[[SparkSession, DataFrame, int], None],
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handle(spark, batch_df, batch_id)`` per batch."""
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: handle(df.sparkSession, df, batch_id)).option(
        "checkpointLocation", layout.checkpoint
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def seed(spark: SparkSession, base: str, schema) -> None:
    """An empty batch ``-1`` under ``base``, so reads never meet a missing folder."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{base}/{BATCH}=-1")


def append_batch(spark: SparkSession, rows: DataFrame, staged: str, table: str) -> None:
    """Append ``rows`` to ``table`` once, however often the batch is replayed.

    ``table`` is an unpartitioned Parquet table on the same file system as
    ``staged``, the batch's own folder. Its current location is looked up for
    each batch, so the table may be replaced between batches.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    source, target = path(staged), path(table_location(spark, table))
    files = source.getFileSystem(spark._jsc.hadoopConfiguration())
    complete = path(source, "_complete")
    if not files.exists(complete):
        conform(rows, spark.table(table).schema).write.mode("overwrite").parquet(staged)
        files.create(complete).close()
    files.mkdirs(target)
    for file in files.listStatus(source):
        name = file.getPath().getName()
        if name.startswith("part-") and not files.rename(file.getPath(), path(target, name)):
            raise OSError(f"cannot move {file.getPath()} into {target}")
    spark.catalog.refreshTable(table)


def start_file_loader(
    spark: SparkSession,
    landing: str,
    root: str,
    parse: Callable[[DataFrame], DataFrame],
    schema,
    table: str | None = None,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Load each delivered file once, from its first delivery, as it lands.

    ``parse`` turns delivered lines into rows of ``schema``; those rows are
    appended to the catalog ``table``, which is created if missing, or without
    one to the job's output folder.
    """
    layout = StreamLayout(root)
    seed(spark, layout.register, REGISTER_SCHEMA)
    seed(spark, layout.output, schema)
    if table:
        create_if_absent(spark, table, None, schema)

    def handle(session: SparkSession, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lines = first_delivery_lines(session, batch, layout, batch_id)
        rows = parse(lines).select([F.col(f.name).cast(f.dataType) for f in schema])
        staged = layout.batch_path(layout.output, batch_id)
        if table:
            # A batch runs in a session of its own; the caller's must see the new files too.
            append_batch(spark, rows, staged, table)
        else:
            rows.write.mode("overwrite").parquet(staged)
        batch.unpersist()

    return run_batch_writer(spark, read_line_stream(spark, landing, files_per_batch), layout, handle, available_now)


def read_output(spark: SparkSession, root: str, schema) -> DataFrame:
    """Everything a stream job has written so far, without the batch column."""
    layout = StreamLayout(root)
    return read_batches_before(spark, layout.output, schema, 2**62)


def start_running_totals(
    spark: SparkSession,
    landing: str,
    root: str,
    parse: Callable[[DataFrame], DataFrame],
    partial: Callable[[DataFrame], DataFrame],
    partial_schema,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep running totals over first deliveries, one partial per batch.

    ``partial`` turns a batch's parsed rows into mergeable partial totals
    (counts and sums per key); each batch's partials are stored under its
    batch id, so the current totals are the sum over stored batches.
    """
    layout = StreamLayout(root)
    seed(spark, layout.register, REGISTER_SCHEMA)
    seed(spark, layout.output, partial_schema)

    def handle(session: SparkSession, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lines = first_delivery_lines(session, batch, layout, batch_id)
        totals = partial(parse(lines)).select([F.col(f.name).cast(f.dataType) for f in partial_schema])
        totals.write.mode("overwrite").parquet(layout.batch_path(layout.output, batch_id))
        batch.unpersist()

    return run_batch_writer(spark, read_line_stream(spark, landing, files_per_batch), layout, handle, available_now)
