"""Reviews matched with their web ratings as files of either kind land.

Both landing folders are read by one stream. Each batch stores the reviews and
ratings it brings, by the rules of :mod:`reviewlake.streaming.deliveries`, and
joins what is new on either side with everything on the other. A review or
rating without a partner thus waits in the store, however long, and every pair
is written by the batch that brings its later half. A replayed batch writes the
same folders again, so a restart neither loses nor repeats a pair.

Only stored files whose ids overlap the batch's are read: new files mostly hold
recent ids, and Parquet keeps each row group's smallest and largest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.schemas import struct
from reviewlake.sources import lines as L
from reviewlake.streaming import deliveries as D

REVIEW_SCHEMA = struct([("id", "bigint"), ("location", "string"), ("neighborhood", "string"), ("overall", "float")])
RATING_SCHEMA = struct([("id", "bigint"), ("yelp", "float"), ("google", "float"), ("average", "float")])
RATED_SCHEMA = struct(
    [("id", "bigint"), ("location", "string"), ("neighborhood", "string"), ("overall", "float"), ("yelp", "float"), ("google", "float"), ("average", "float")]
)


def _reviews(lines: DataFrame) -> DataFrame:
    return L.reviews_from_csv(lines).select(*REVIEW_SCHEMA.names).where("id IS NOT NULL")


def _ratings(lines: DataFrame) -> DataFrame:
    return L.ratings_from_csv(lines).withColumnRenamed("id_number", "id").select(*RATING_SCHEMA.names).where("id IS NOT NULL")


SIDES = {"reviews": (_reviews, REVIEW_SCHEMA), "ratings": (_ratings, RATING_SCHEMA)}


def _matching(new: DataFrame, stored: DataFrame) -> DataFrame:
    """``stored`` rows whose id can be among those of ``new``."""
    first, last = new.agg(F.min("id"), F.max("id")).first()
    return stored.where(F.lit(False)) if first is None else stored.where(F.col("id").between(first, last))


def start_rated_reviews(
    spark: SparkSession, review_landing: str, rating_landing: str, root: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Match reviews and ratings with equal ids as their files land; progress and results stay under ``root``."""
    layout = D.StreamLayout(root)
    stores = {side: D.StreamLayout(f"{root}/{side}") for side in SIDES}
    D.seed(spark, layout.output, RATED_SCHEMA)
    for side, (_, schema) in SIDES.items():
        D.seed(spark, stores[side].register, D.REGISTER_SCHEMA)
        D.seed(spark, stores[side].output, schema)

    def handle(session: SparkSession, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = {}
        for side, (parse, schema) in SIDES.items():
            store = stores[side]
            lines = D.first_delivery_lines(session, batch.where(F.col("side") == side).drop("side"), store, batch_id)
            folder = store.batch_path(store.output, batch_id)
            parse(lines).write.mode("overwrite").parquet(folder)
            new[side] = session.read.schema(schema).parquet(folder)
        # New reviews meet this batch's ratings too, so new ratings need only the reviews from before.
        ratings = D.read_batches_before(session, stores["ratings"].output, RATING_SCHEMA, batch_id + 1)
        reviews = D.read_batches_before(session, stores["reviews"].output, REVIEW_SCHEMA, batch_id)
        pairs = new["reviews"].join(_matching(new["reviews"], ratings), "id")
        pairs = pairs.unionByName(_matching(new["ratings"], reviews).join(new["ratings"], "id"))
        pairs.select(*RATED_SCHEMA.names).write.mode("overwrite").parquet(layout.batch_path(layout.output, batch_id))
        batch.unpersist()

    landed = {"reviews": review_landing, "ratings": rating_landing}
    reviews, ratings = [D.read_line_stream(spark, folder, files_per_batch).withColumn("side", F.lit(side)) for side, folder in landed.items()]
    return D.run_batch_writer(spark, reviews.unionByName(ratings), layout, handle, available_now)


def read_rated_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a review and a rating matched so far."""
    return D.read_output(spark, root, RATED_SCHEMA)
