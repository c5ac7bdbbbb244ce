"""Catalog tables: reading a folder of Parquet tables, creating, appending and
replacing catalog tables.

Every table this module creates is a Parquet table whose data sits in a
*version folder*. Replacing a table writes the new rows to a fresh version
folder and then points the catalog at it with one ``ALTER TABLE ... SET
LOCATION``. Readers therefore see the old rows or the new rows, never a mix,
and a job that fails before the switch leaves the table exactly as it was.
Old version folders are left in place, so nothing a reader may still be
scanning is deleted under it. ``purge_versions`` removes them later: only those
that this process wrote and replaced, and never the current one.

Work folders live under the cluster's shared ``spark.checkpoint.dir``. The
setting is read from the session; only a local-mode session that lacks it
gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Names of the version folders written by this process, and when each was replaced.
_written: set[str] = set()
_replaced: dict[str, float] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new private folder, which
    is also registered as its checkpoint folder. On a cluster the setting is
    required, since a machine-local folder would not be seen by executors.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by the whole cluster"
        )
    folder = tempfile.mkdtemp(prefix="reviewlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/reviewlake/checkpoints")


def new_work_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unused path under the shared work folder."""
    return f"{shared_dir(spark)}/reviewlake/{kind}/{uuid.uuid4().hex}"


def open_database(spark: SparkSession, prefix: str = "reviewlake") -> str:
    """Create a new catalog database in its own folder and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = new_work_path(spark, "catalog")
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{location}'")
    return name


def _quote(table: str) -> str:
    return ".".join(f"`{part}`" for part in table.split("."))


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").collect()
    for row in rows:
        if row.col_name == "Location":
            return row.data_type.rstrip("/")
    raise ValueError(f"table {table} has no location")


def _database_location(spark: SparkSession, database: str) -> str:
    rows = spark.sql(f"DESCRIBE DATABASE EXTENDED `{database}`").collect()
    for row in rows:
        key = row[0]
        if key == "Location":
            return row[1].rstrip("/")
    raise ValueError(f"database {database} has no location")


def _next_version(spark: SparkSession, table: str) -> str:
    """A new version folder for ``table``, inside its database's folder.

    Versions never go next to the current data, which may be a read-only
    source the table was attached to.
    """
    database, name = table.split(".", 1) if "." in table else (spark.catalog.currentDatabase(), table)
    version = f"{name}.v{uuid.uuid4().hex[:12]}"
    _written.add(version)
    return f"{_database_location(spark, database)}/{version}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema``, by name, in its order and types."""
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_table(
    spark: SparkSession, table: str, rows: DataFrame | None, schema: T.StructType
) -> None:
    """Create ``table`` holding ``rows`` (or no rows) in a new version folder."""
    location = _next_version(spark, table)
    if rows is not None:
        conform(rows, schema).write.mode("errorifexists").parquet(location)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(
        f"CREATE TABLE {_quote(table)} ({columns}) USING parquet LOCATION '{location}'"
    )


def create_if_absent(
    spark: SparkSession, table: str, rows: Callable[[], DataFrame] | None, schema: T.StructType
) -> bool:
    """Create and fill ``table`` only when it is missing; True when created."""
    if table_exists(spark, table):
        return False
    create_table(spark, table, rows() if rows is not None else None, schema)
    return True


def append_rows(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append rows to a table by column name, with no uniqueness check; a missing table is created."""
    if not table_exists(spark, table):
        create_table(spark, table, rows, rows.schema)
        return
    schema = spark.table(table).schema
    conform(rows, schema).write.insertInto(table)


def stage_version(spark: SparkSession, table: str, rows: DataFrame) -> str:
    """Write ``rows`` as a new version of ``table`` and return its folder; readers do not see it yet."""
    location = _next_version(spark, table)
    conform(rows, spark.table(table).schema).write.mode("errorifexists").parquet(location)
    return location


def switch_version(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Let ``table`` read a staged version from now on, and return it."""
    before = _version_name(table_location(spark, table))
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    if before in _written:
        _replaced[before] = time.time()
    return spark.table(table)


def replace_table(
    spark: SparkSession, table: str, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace ``table`` with ``compute(table)`` and return the new table.

    The result is written to a new version folder first; only a complete
    write switches the catalog to it. A failure in ``compute`` or in the
    write leaves the table untouched.
    """
    return switch_version(spark, table, stage_version(spark, table, compute(spark.table(table))))


def _version_name(location: str) -> str:
    return location.rstrip("/").rpartition("/")[2]


def purge_versions(spark: SparkSession, table: str, min_age_seconds: float = 0) -> int:
    """Remove versions of ``table`` that were replaced at least so long ago; returns how many are left in storage.

    Only versions that this process wrote and replaced are removed. The current
    one is never among them, and is counted.
    """
    current = table_location(spark, table)
    path = spark._jvm.org.apache.hadoop.fs.Path
    database, name = table.split(".", 1) if "." in table else (spark.catalog.currentDatabase(), table)
    folder = path(_database_location(spark, database))
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    left = {_version_name(current)}
    for found in files.globStatus(path(folder, f"{name}.v*")) or []:
        version = found.getPath().getName()
        replaced = _replaced.get(version)
        if replaced is not None and version != _version_name(current) and replaced <= time.time() - min_age_seconds:
            files.delete(found.getPath(), True)
            del _replaced[version]
            _written.discard(version)
        else:
            left.add(version)
    return len(left)


def attach(spark: SparkSession, database: str, name: str, path: str) -> str:
    """A table ``database.name`` reading the Parquet data at ``path`` in place.

    Safe for jobs that only read it or replace it (a replacement is written
    to a new folder of the database); appends would write into ``path``.
    """
    table = f"{database}.{name}"
    spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{path}'")
    return table


def copy_in(spark: SparkSession, database: str, name: str, rows: DataFrame) -> str:
    """Create ``database.name`` holding ``rows``; returns the qualified name."""
    table = f"{database}.{name}"
    create_table(spark, table, rows, rows.schema)
    return table


__all__ = [
    "append_rows",
    "attach",
    "conform",
    "copy_in",
    "create_if_absent",
    "create_table",
    "ensure_checkpoint_dir",
    "new_work_path",
    "open_database",
    "purge_versions",
    "read_table",
    "replace_table",
    "shared_dir",
    "stage_version",
    "switch_version",
    "table_exists",
    "table_location",
]
