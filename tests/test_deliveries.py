"""Which lines of a batch belong to the first delivery of their file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from reviewlake.sources.catalog import new_work_path
from reviewlake.streaming import deliveries as D
from test_plans import plan


def test_a_batch_decides_once_which_deliveries_are_first(spark):
    layout = D.StreamLayout(new_work_path(spark, "streams"))
    day = lambda n: datetime(2024, 1, n)
    D.seed(spark, layout.register, D.REGISTER_SCHEMA)
    # Registers written before files were marked as known lack that column.
    spark.createDataFrame([("old", day(1))], "file_name string, first_arrival timestamp").write.parquet(layout.batch_path(layout.register, 0))
    batches = [
        [("old", 2, "rest", day(1)), ("old", 1, "again", day(2)), ("new", 1, "late", day(4)), ("new", 1, "first", day(3)), ("new", 1, "first", day(3))],
        [("new", 2, "rest", day(3)), ("new", 1, "again", day(5)), ("old", 1, "again", day(5))],
        [],
    ]
    for batch_id, (rows, expected) in enumerate(zip(batches, [["first", "first", "rest"], ["rest"], []]), 1):
        for _ in range(2):  # a replayed batch decides the same
            lines = D.first_delivery_lines(spark, spark.createDataFrame(rows, D.LINE_SCHEMA), layout, batch_id)
            assert sorted(row.line for row in lines.collect()) == expected
        assert "Aggregate" not in plan(lines)
    register = D.read_batches_before(spark, layout.register, D.REGISTER_SCHEMA, 4).where(~F.coalesce("known", F.lit(False)))
    assert sorted(map(tuple, register.drop("known").collect())) == [("new", day(3)), ("old", day(1))]
