"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Two documents are linked when their fingerprints differ in at most a few bits.
Fingerprints are cut into one segment more than that, so that among two linked
ones some pair of segments differs in one bit at most. For each pair and each
of its bits, the index holds the pair with that bit deleted; two fingerprints
that differ in at most one bit there share such a variant. Equal variants bring
candidates together, and every candidate is verified against the whole
fingerprint.

For 4 bits a variant has some 25 bits. Unrelated fingerprints share one by
chance: about as many pairs as there are fingerprints at 250,000 of them, and a
hundred for each at 25 million. Beyond that, ``near_links`` needs longer keys.

Copies share a fingerprint and are indexed once. The candidates of a variant
are not written out as pairs: each bucket yields only as many links as connect
it. A bucket with very many fingerprints is dealt into blocks, and each two
blocks are compared in a task of their own.

A text without words, or null, has fingerprint zero and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.components import connected_components
from reviewlake.llm.texts import byte_texts, fresh_name, identified
from reviewlake.sources.catalog import ensure_checkpoint_dir, read_table

BITS = 64


def simhash(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """Fingerprint of a text; a bit is set if it is in more than half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    shingles = [joined]
    if len(words) > shingle_words:
        ends = np.cumsum(np.fromiter(map(len, words), "int64", len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        last = shingle_words - 1
        shingles = [joined[a:b] for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(shingle, seed) for shingle in shingles], "<u8")
    ones = np.zeros(BITS, "int64")
    for at in range(0, len(hashes), 65_536):  # bounded memory for very long texts
        ones += np.unpackbits(hashes[at : at + 65_536].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of ``text`` as a long; its 64 bits are the fingerprint's."""

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.array([simhash(text, shingle_words) for text in byte_texts(batch)], "u8")
            yield pa.array(found.view("i8"))

    return F.arrow_udf(of_batches, "long")(text)


def variant_masks(max_bits: int) -> list[int]:
    """For every pair of segments and each of its bits, the pair's other bits, as signed 64-bit numbers."""
    segments = np.array_split(np.arange(BITS), max(max_bits, 1) + 1)
    pairs = [np.concatenate(pair) for pair in combinations(segments, 2)]
    masks = [sum(1 << int(other) for other in pair if other != bit) for pair in pairs for bit in pair]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def connecting_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links of at most ``max_bits`` between ``prints`` that connect all that any such links connect."""
    links, rest = [], prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            own = reached.pop()
            near = np.bitwise_count(rest ^ own) <= max_bits
            links += [(own, other) for other in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def near_links(prints: DataFrame, max_bits: int = 4, block_prints: int = 4096) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``print`` values within ``max_bits`` of each other."""
    masks = F.array(*[F.lit(mask).cast("long") for mask in variant_masks(max_bits)])
    variants = prints.select("print", F.posexplode(masks).alias("bit", "mask")).select(
        "print", F.xxhash64("bit", F.col("print").bitwiseAND(F.col("mask"))).alias("variant")
    )
    shared = variants.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("variant"))).where("n > 1")
    blocks = F.ceil(F.col("n") / block_prints)
    dealt = shared.withColumn("own", F.pmod(F.xxhash64("print"), blocks)).select(
        "print", "variant", "own", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")
    )
    cell = ["variant", "low", "high"]
    cells = dealt.select("variant", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((4, 0), "i8")  # the last cell may go on in the next batch
        for batch in batches:
            rows = np.concatenate([kept, np.stack([batch.column(i).to_numpy() for i in range(4)])], axis=1)
            starts = np.concatenate([[0], np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(axis=0)) + 1]) if rows.size else np.zeros(1, int)
            kept = rows[:, starts[-1] :]
            yield links_of(rows[3, : starts[-1]], starts)
        yield links_of(kept[3], np.array([0, kept.shape[1]]))

    def links_of(found: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        found, sizes = found.view("u8"), np.diff(starts)
        pairs = starts[:-1][sizes == 2]
        close = pairs[np.bitwise_count(found[pairs] ^ found[pairs + 1]) <= max_bits]
        more = [link for at, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2]) for link in connecting_links(found[at : at + size], max_bits)]
        links = np.concatenate([np.stack([found[close], found[close + 1]], axis=1), np.array(more, "u8").reshape(-1, 2)])
        return pa.record_batch([pa.array(np.ascontiguousarray(links[:, i]).view("i8")) for i in (0, 1)], names=["a", "b"])

    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(linked, "a long, b long").distinct()


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(id, print, group) of every row of ``docs``.

    ``group`` is the smallest id that can be reached over links, the row's own
    included; an id may be of any type that has an order. Rows with a null id
    belong to groups but never name one, unless the whole group has none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(prints.select("print"), max_bits))
    placed = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = placed.groupBy("root").agg(F.min("first").alias("group"))
    return rows.join(placed.join(groups, "root").select("print", "group"), "print").select("id", "print", "group")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of every group, that with the smallest id, and all columns.

    Rows that share an id, or have none, are told apart by their place.
    """
    row, text = fresh_name(docs, "row"), F.col(text_col).alias("text")
    numbered = identified(docs, row)
    order = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    groups = near_groups(numbered.select(order.alias("id"), text), "id", "text", shingle_words, max_bits)
    first = groups.where(F.col("id")["row"] == F.col("group")["row"]).select(F.col("id")["row"].alias(row))
    return numbered.join(first, row, "left_semi").drop(row)


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("group").alias("component_id"),
    )
