"""Removal of runs of lines that occurred before, in the same or another document.

Winnowing on line hashes finds the repeats. A *unit* is the shortest run of
lines, from some line on, that has at least ``min_words`` words. Of all units
inside every stretch of ``sure_words`` words the one with the smallest hash is
taken as a fingerprint. Two texts that share a stretch of that length share
its fingerprint, wherever the stretch stands, so every repeat of at least
``sure_words`` words is found, and nothing shorter than ``min_words`` words is.

A fingerprint carries the hashes of the lines around it, as far as the next
fingerprint can be. Each occurrence is joined with the first one, both are
followed line by line in either direction for as long as they agree, and the
later run is deleted. First means the smallest document id, then the earliest
line. Where an occurrence goes on differently from the first one, each further
line is deleted too if an earlier occurrence goes on the same way up to there.
What is kept of a group of copies is thus its first document.

Lines are compared without white space at their ends; lines without words are
passed over. A null text stays null, and a text all of whose lines are repeats
becomes empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.texts import byte_texts, fresh_name, identified
from reviewlake.sources.catalog import ensure_checkpoint_dir, read_table


def winnowed(hashes: list[int], words: list[int], min_words: int, sure_words: int) -> list[tuple[int, int, bytes]]:
    """(first line, line after the last, hash) of the fingerprints of a text's lines."""
    units: list[tuple[bytes, int, int]] = []
    end, total = 0, 0
    for start, own in enumerate(words):
        while end < len(words) and total < min_words:
            total += words[end]
            end += 1
        if total < min_words:
            break
        units.append((xxhash.xxh3_128_digest(np.array(hashes[start:end], "u8").tobytes()), start, end))
        total -= own
    chosen, end, total = {}, 0, 0
    for start, own in enumerate(words):
        while end < len(words) and total < sure_words:
            total += words[end]
            end += 1
        if total < sure_words:
            break
        inside = [unit for unit in units[start:end] if unit[2] <= end]
        smallest = min(inside)
        chosen[smallest[1]] = smallest
        total -= own
    return [(start, end, digest) for digest, start, end in chosen.values()]


def _around(hashes: list[int], words: list[int], at: int, step: int, sure_words: int) -> list[int]:
    """Hashes of the lines from ``at`` on, up or down, until they have ``sure_words`` words."""
    found, total = [], 0
    while 0 <= at < len(words) and total < sure_words:
        found.append(hashes[at])
        total += words[at]
        at += step
    return found


def line_fingerprints(docs: DataFrame, min_words: int = 40, sure_words: int = 50) -> DataFrame:
    """(id, start, stop, digest, before, after) for the fingerprints of ``docs`` (id, text).

    Line numbers count lines with words only.
    """
    lines = T.ArrayType(T.LongType(), False)
    kinds = {"start": T.LongType(), "stop": T.LongType(), "digest": T.BinaryType(), "before": lines, "after": lines}
    schema = T.StructType([T.StructField("id", docs.schema["id"].dataType), *[T.StructField(k, t) for k, t in kinds.items()]])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text in enumerate(byte_texts(batch.column("text"))):
                own = [line.strip() for line in text.split(b"\n")]
                own = [line for line in own if line]
                words = [len(line.split()) for line in own]
                if sum(words) < sure_words:
                    continue
                hashes = [xxhash.xxh3_64_intdigest(line) >> 1 for line in own]
                for start, stop, digest in winnowed(hashes, words, min_words, sure_words):
                    before = _around(hashes, words, start - 1, -1, sure_words)
                    rows.append((i, start, stop, digest, before, _around(hashes, words, stop, 1, sure_words)))
            columns = list(zip(*rows)) if rows else [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            ids = batch.column("id").take(pa.array(columns[0], pa.int64()))
            yield pa.record_batch([ids, *map(pa.array, columns[1:], kinds)], names=schema.names)

    return docs.select("id", "text").mapInArrow(found, schema)


def _agreeing(a: Column, b: Column) -> Column:
    """How many entries two arrays share from their beginning."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1)


def _further_lines(around: Column, agreed: Column, line: Callable[[Column], Column], side: str) -> Column:
    """(line, context) of the lines ``around`` a fingerprint after the first ``agreed``; equal contexts mean equal lines up to there."""
    counts = F.slice(F.sequence(F.lit(0), F.size(around)), agreed + 2, F.size(around))
    return F.transform(counts, lambda n: F.struct(line(n).alias("line"), F.xxhash64(F.lit(side), n, F.slice(around, 1, n)).alias("context")))


def repeated_runs(docs: DataFrame, min_words: int = 40, sure_words: int = 50) -> DataFrame:
    """(id, runs) for those of ``docs`` (id, text) with repeats: the first line and the line after the last of each."""
    # Dealt once for the aggregate and the join below, which both need all its columns, so that texts are fingerprinted once.
    prints = line_fingerprints(docs, min_words, sure_words).repartition("digest")
    place = F.struct("id", "start")
    firsts = (
        prints.groupBy("digest")
        .agg(F.min(F.struct(place.alias("place"), "stop", "before", "after")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    later = prints.join(firsts, "digest").where(place != F.col("first")["place"])
    agreed = later.withColumns({f"{side}_agreed": _agreeing(F.col(side), F.col("first")[side]) for side in ("before", "after")})
    above = _further_lines(F.col("before"), F.col("before_agreed"), lambda n: F.col("start") - n, "before")
    below = _further_lines(F.col("after"), F.col("after_agreed"), lambda n: F.col("stop") + n - 1, "after")
    run = F.struct((F.col("start") - F.col("before_agreed")).alias("start"), (F.col("stop") + F.col("after_agreed")).alias("stop"))
    ensure_checkpoint_dir(docs.sparkSession)
    # Read three times below, and much smaller than the fingerprints.
    compared = agreed.select("id", "digest", run.alias("run"), F.concat(above, below).alias("further")).checkpoint()
    lines = compared.select("id", "digest", F.inline("further"))
    line_place, context = F.struct("id", "line"), ["digest", "context"]
    earliest = lines.groupBy(*context).agg(F.min(line_place).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    repeated = lines.join(earliest, context).where(line_place != F.col("earliest"))
    runs = compared.select("id", "run").unionAll(repeated.select("id", F.struct(F.col("line").alias("start"), (F.col("line") + 1).alias("stop"))))
    return runs.groupBy("id").agg(F.collect_set("run").alias("runs"))


def without_runs(text: Column, runs: Column) -> Column:
    """``text`` without the lines in ``runs``; lines without words stay, unless nothing else does."""

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in batches:
            yield pa.array([text if own is None or text is None else shortened(text, own) for text, own in zip(texts.to_pylist(), runs.to_pylist())], pa.string())

    def shortened(text: str, runs: list[dict]) -> str:
        gone = {line for run in runs for line in range(run["start"], run["stop"])}
        kept, at = [], 0
        for line in text.split("\n"):
            if line.encode().strip():
                if at not in gone:
                    kept.append(line)
                at += 1
            else:
                kept.append(line)
        return "" if len(gone) == at else "\n".join(kept)

    return F.arrow_udf(cut, "string").asNondeterministic()(text, runs)  # so that a later filter does not run it twice


def remove_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 40, sure_words: int = 50) -> DataFrame:
    """``docs`` with repeated runs taken out of ``text_col``, and all rows and columns kept.

    Rows that share an id, or have none, are told apart by their place. Rows
    without an id count as the last.
    """
    row, runs = fresh_name(docs, "row"), fresh_name(docs, "runs")
    numbered = identified(docs, row)
    order = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    found = repeated_runs(numbered.select(order.alias("id"), F.col(text_col).alias("text")), min_words, sure_words)
    found = found.select(F.col("id")["row"].alias(row), F.col("runs").alias(runs))
    edited = numbered.join(found, row, "left").withColumn(text_col, without_runs(F.col(text_col), F.col(runs)))
    return edited.select(*docs.columns)


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without runs of lines that occurred before."""
    return remove_repeated_runs(read_table(spark, data_dir, "documents").select("doc_id", "text"))
