"""Groups of nearly equal vectors, found by sorting them along random projections.

In each pass every vector gets a key of concatenated random hashes: a random
rotation, then the axis the vector lies nearest to, several times over. Vectors
are sorted by label and key, and windows of neighbours are compared by cosine.
Passes are independent, so what one puts far apart another brings together;
the links of all passes together make the groups.

All links of a vector lie within its group, so they are counted there exactly,
for groups of any size. The mean of a group serves as pivot: members within half
the allowed angle of it are linked to each other for certain and need only be
counted. The others are compared with the whole group, block by block.

Only vectors with equal labels and lengths are compared. A vector that is null,
zero, or holds a null or a number that is not finite links with nothing, as
does one without a label. Equal rows are linked like any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.components import connected_components
from reviewlake.llm.texts import identified
from reviewlake.sources.catalog import ensure_checkpoint_dir, read_table

#: Angles this close to the limit are settled by the cosine itself.
SLACK = 1e-9


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` numbers as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sort_keys(vector: Column, passes: int, hashes: int = 4) -> Column:
    """One key for each pass; null for vectors that link with nothing."""

    def rotations(size: int) -> np.ndarray:
        return np.linalg.qr(np.random.default_rng(size).standard_normal((passes, hashes, size, size)))[0]

    def keys(rows: np.ndarray, turns: np.ndarray) -> np.ndarray:
        key, size = np.zeros(len(rows), "i8"), rows.shape[1]
        for turn in turns:
            turned = rows @ turn
            axis = np.abs(turned).argmax(axis=1)
            key = key * (2 * size) + 2 * axis + (turned[np.arange(len(rows)), axis] > 0)
        return key

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.array([len(v) if v.is_valid else 0 for v in batch])
            found = np.zeros((len(batch), passes), "i8")
            usable = np.zeros(len(batch), bool)
            for size in set(sizes.tolist()) - {0}:
                at = np.flatnonzero(sizes == size)
                raw = batch.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(-1, size)
                at = at[np.isfinite(raw).all(axis=1) & raw.any(axis=1)]
                if len(at):
                    rows = unit_rows(batch.take(pa.array(at)), size)
                    if size not in turns:
                        turns[size] = rotations(size)
                    found[at], usable[at] = np.stack([keys(rows, own) for own in turns[size]], axis=1), True
            offsets = pa.array(np.arange(len(batch) + 1) * passes, pa.int32(), mask=np.append(~usable, False))
            yield pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))

    return F.arrow_udf(of_batches, "array<bigint>")(vector)


def in_windows(keys: DataFrame, order: list[str], window: int) -> DataFrame:
    """``keys`` (pass, ...) with the ``window`` each row falls in, ``window`` rows of a pass at a time in ``order``.

    Ranges of the order are numbered on their own and shifted by the rows before them.
    """
    ensure_checkpoint_dir(keys.sparkSession)
    ranged = keys.repartitionByRange("pass", *order).sortWithinPartitions("pass", *order)
    numbered = ranged.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", 33).alias("part")
    sizes = numbered.groupBy(part).agg(F.count(F.lit(1)).alias("n"))  # as many rows as there are ranges
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = F.broadcast(sizes.select("part", before.alias("before")))
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)
    return numbered.withColumn("part", part).join(shifts, "part").withColumn("window", F.floor(rank / window)).drop("part", "at", "before")


def stars(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that can be reached from it."""
    roots = np.arange(len(near))
    left = near.any(axis=1)
    while left.any():
        root = int(left.argmax())
        reached, fresh = np.zeros(len(near), bool), np.zeros(len(near), bool)
        fresh[root] = True
        while fresh.any():
            reached |= fresh
            fresh = near[fresh].any(axis=0) & ~reached
        roots[reached] = root
        left &= ~reached
    return roots


def window_links(rows: DataFrame, min_cosine: float, passes: int, window: int) -> DataFrame:
    """Links (a, b) between ``row`` values that connect all neighbours in any pass whose cosine is at least ``min_cosine``."""
    kind = rows.schema["row"].dataType

    def linked(table: pa.Table) -> pa.Table:
        own, sizes = table.column("row").combine_chunks(), table.column("size").to_numpy()
        labels = table.column("label").to_pandas().factorize()[0]
        a, b = [], []
        for group in set(zip(labels.tolist(), sizes.tolist())):
            at = np.flatnonzero((labels == group[0]) & (sizes == group[1]))
            vectors = unit_rows(table.column("vector").take(pa.array(at)).combine_chunks(), group[1])
            near = vectors @ vectors.T >= min_cosine
            np.fill_diagonal(near, False)
            roots = stars(near)
            found = np.flatnonzero(roots != np.arange(len(at)))
            a.append(at[found])
            b.append(at[roots[found]])
        return pa.table([own.take(pa.array(np.concatenate(x))) for x in (a, b)], names=["a", "b"])

    places = rows.select("row", "label", "size", F.posexplode("keys").alias("pass", "key"))
    # Equal keys are shuffled anew in each pass.
    places = in_windows(places.withColumn("tie", F.xxhash64("row", "pass")), ["label", "size", "key", "tie"], window)
    near = places.select("row", "pass", "window").join(rows.select("row", "label", "size", "vector"), "row")
    ends = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    return near.groupBy("pass", "window").applyInArrow(linked, ends).distinct()


def count_links(members: DataFrame, min_cosine: float, block: int) -> DataFrame:
    """(row, n_links) for ``members`` (row, root, size, vector): the others of the same ``root`` with that cosine."""
    ensure_checkpoint_dir(members.sparkSession)
    numbers = members.select("root", F.posexplode("vector").alias("axis", "value"))
    means = numbers.groupBy("root", "axis").agg(F.avg("value").alias("value"))
    pivots = means.groupBy("root").agg(F.transform(F.array_sort(F.collect_list(F.struct("axis", "value"))), lambda x: x["value"]).alias("pivot"))

    def angles(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for vectors, pivots in batches:
            found = np.zeros(len(vectors))
            sizes = np.array([len(v) for v in vectors])
            for size in set(sizes.tolist()):
                at = pa.array(np.flatnonzero(sizes == size))
                pivot = pivots.take(at).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                cosines = (unit_rows(vectors.take(at), size) * pivot).sum(axis=1) / np.maximum(np.linalg.norm(pivot, axis=1), 1e-300)
                found[at.to_numpy()] = np.arccos(np.clip(cosines, -1, 1))
            yield pa.array(found)

    sure = F.arrow_udf(angles, "double")("vector", "pivot") <= float(np.arccos(min_cosine)) / 2 - SLACK
    placed = members.join(pivots, "root").select("row", "root", "size", "vector", sure.alias("sure")).checkpoint()
    sizes = placed.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("sure")).alias("n_loose"))
    sure_links = placed.where("sure").select("row", "root").join(sizes, "root").select("row", (F.col("n") - F.col("n_loose") - 1).alias("n_links"))

    loose = placed.join(sizes.where("n_loose > 0"), "root")
    blocks = lambda n: F.ceil(F.col(n) / block).cast("int")
    dealt = lambda n, salt: F.pmod(F.xxhash64("row", F.lit(salt)), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    left = loose.where("not sure").select("root", dealt("n_loose", 1).alias("i"), every("n").alias("j"), F.lit(True).alias("asks"), "row", "sure", "size", "vector")
    right = loose.select("root", every("n_loose").alias("i"), dealt("n", 2).alias("j"), F.lit(False).alias("asks"), "row", "sure", "size", "vector")

    def compared(table: pa.Table) -> pa.Table:
        asks, sure = table.column("asks").to_numpy(), table.column("sure").to_numpy()
        vectors = unit_rows(table.column("vector").combine_chunks(), table.column("size")[0].as_py())
        near = vectors[asks] @ vectors[~asks].T >= min_cosine
        rows = table.column("row").combine_chunks()
        # A loose vector counts all it is linked to; the others count only loose ones here.
        at = np.concatenate([np.flatnonzero(asks), np.flatnonzero(~asks & sure)])
        counts = np.concatenate([near.sum(axis=1), near[:, sure[~asks]].sum(axis=0)])
        return pa.table([rows.take(pa.array(at)), pa.array(counts, pa.int64())], names=["row", "n_links"])

    counted = T.StructType([members.schema["row"], T.StructField("n_links", T.LongType())])
    loose_links = left.unionAll(right).groupBy("root", "i", "j").applyInArrow(compared, counted)
    itself = placed.where("not sure").select("row", F.lit(-1).cast("long").alias("n_links"))
    return sure_links.unionAll(loose_links).unionAll(itself).groupBy("row").agg(F.sum("n_links").alias("n_links"))


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = 0.93,
    passes: int = 8,
    window: int = 2048,
) -> DataFrame:
    """(id, n_links, group) of every row of ``vectors``.

    ``n_links`` counts the other rows of the group with a cosine of
    ``min_cosine`` or more. ``group`` is the smallest id that can be reached
    over links, the row's own included. With the default passes and windows,
    98% of pairs at a cosine of 0.93 are found among half a million vectors of
    one label, and all but a few in a thousand of those at 0.96 or above.
    """
    named = identified(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label")), "row")
    rows = named.withColumn("keys", sort_keys(F.col("vector"), passes)).where("keys is not null and label is not null").withColumn("size", F.size("vector"))
    roots = connected_components(window_links(rows, min_cosine, passes, window))
    # A root is no node of its own.
    places = roots.select("node", "root").unionAll(roots.select(F.col("root").alias("node"), "root").distinct()).withColumnRenamed("node", "row")
    members = named.select("row", "vector", F.size("vector").alias("size")).join(places, "row")
    counts = count_links(members, min_cosine, window)
    ids = places.join(named.select("row", "id"), "row")
    groups = ids.join(ids.groupBy("root").agg(F.min("id").alias("group")), "root").select("row", "group")
    found = groups.join(counts, "row")
    return named.select("row", "id").join(found, "row", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("group", "id").alias("group"))


def run_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    found = near_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("group").alias("component_id"), F.col("id").eqNullSafe(F.col("group")).alias("kept"))
