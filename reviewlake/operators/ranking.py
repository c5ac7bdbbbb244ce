"""Ranking within groups without putting a whole group into one task.

``rank() OVER (PARTITION BY g ORDER BY v DESC)`` sends every row of a group
to one task. Here the rows are range-partitioned on (g, v descending)
instead, so a large group spreads over many consecutive partitions:

* within each partition, the local rank counts the larger values there;
* a small table of per-(group, partition) row counts gives, by a running
  sum, how many rows of the group sit in earlier partitions, all of which
  hold strictly larger values (equal keys never straddle a partition
  boundary under range partitioning).

rank = local rank + rows of the group in earlier partitions, which is the
usual SQL ``rank``: 1 plus the number of rows with a strictly larger value.
Range bounds come from sampling, so the partitioned rows are checkpointed
once (to the shared checkpoint folder) and both branches read the same
partitions; this makes the call run one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.sources.catalog import ensure_checkpoint_dir


def rank_descending(df: DataFrame, group: str, value: str, parts: int | None = None, name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1 + rows of the same group with a larger ``value``."""
    parts = parts or df.sparkSession.sparkContext.defaultParallelism
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(parts, F.col(group), F.desc(value))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    local = Window.partitionBy(group, "_part").orderBy(F.desc(value))
    ranked = ranged.withColumn("_local", F.rank().over(local))
    counts = ranged.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return (
        ranked.join(offsets, [group, "_part"])
        .withColumn(name, (F.col("_local") + F.col("_before")).cast("int"))
        .drop("_part", "_local", "_before")
    )
