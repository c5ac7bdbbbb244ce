"""For each row, the first later "target" row with the same key.

``first(target) OVER (PARTITION BY key ORDER BY pos ROWS 1 FOLLOWING ...)``
puts every row of a key into one task. Here rows are range-partitioned on
(key, position) instead, so a busy key spreads over consecutive partitions:

* within a partition, a window over (key, partition) finds the next target
  there;
* rows with none take the first target of the key in a later partition,
  from a table with one row per (key, partition), whose window per key is
  only as long as the number of partitions the key spans.

The partitioned rows are checkpointed once so both steps see the same
partitions (range bounds come from sampling).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.sources.catalog import ensure_checkpoint_dir


def next_target(
    df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    is_target: Column,
    target_value: Column,
    name: str,
    parts: int | None = None,
) -> DataFrame:
    """``df`` plus ``name``: ``target_value`` of the first later target row.

    Rows are ordered within a key by ``order_columns`` ascending, NULLs
    first, which must order them totally; a row is never its own successor.
    Key columns must not be NULL.
    """
    order = [F.asc_nulls_first(c) for c in order_columns]
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    marked = df.withColumn("_target", is_target).withColumn("_value", target_value)
    ranged = (
        marked.repartitionByRange(*([parts] if parts else []), *[F.col(k) for k in keys], *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    # Backwards, what follows a row has been passed before it, so each row adds one step.
    backwards = [F.desc_nulls_last(c) for c in order_columns]
    following = Window.partitionBy(*keys, "_part").orderBy(*backwards).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn(
        "_local", F.last(F.when(F.col("_target"), F.col("_value")), ignorenulls=True).over(following)
    )
    heads = ranged.groupBy(*keys, "_part").agg(
        F.min_by(F.col("_value"), F.when(F.col("_target"), F.struct(*order_columns))).alias(
            "_head"
        )
    )
    later = Window.partitionBy(*keys).orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    carried = heads.withColumn("_later", F.last("_head", ignorenulls=True).over(later)).drop("_head")
    return (
        local.join(carried, [*keys, "_part"])
        .withColumn(name, F.coalesce(F.col("_local"), F.col("_later")))
        .drop("_target", "_value", "_part", "_local", "_later")
    )
