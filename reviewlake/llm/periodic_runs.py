"""Runs of words that repeat with a period, found by seeds on diagonals.

A *run* is a stretch of words that equals itself shifted by its period, at
least twice as long as the period, and that no neighbouring word extends. On
the diagonal of its lag, a run of lag ``q`` matches over at least ``q`` words.
So lags are taken in classes from ``m`` to ``2 m``, and every run of a class
has a pair of equal ``m``-grams that far apart: its seed.

Equal grams closer together than half their length lie in one run of a small
period and form a *chain*. Pairs inside a chain lead to no other run, and of
two chains only pairs with the first gram of either are needed, since any other
pair lies on the same diagonals. That keeps the seeds in proportion to the text
even where one word repeats all through it. Each seed is extended both ways,
unless the furthest place covered on its lag already lies behind it.

Grams are compared by their ranks among all grams of the text, not by hashes,
so the result is exact. A null text, or one without words, has no runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.texts import byte_texts, fresh_name

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each pair (first[i], second[i]), equal for equal pairs only."""
    return np.unique(first * (int(second.max()) + 1) + second, return_inverse=True)[1]


def _seeds(grams: np.ndarray, size: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """(lag, place) of pairs of equal ``grams`` of ``size`` words with lags from ``shortest`` to below 2 ``size``."""
    places = np.argsort(grams, kind="stable")
    ranked = grams[places]
    same = np.concatenate([[False], ranked[1:] == ranked[:-1]])
    repeated = same | np.concatenate([same[1:], [False]])
    places, ranked, same = places[repeated], ranked[repeated], same[repeated]
    if not len(places):
        return places, places
    gap = np.diff(places, prepend=0)
    begins = ~same | (gap > size // 2)
    chain, firsts = np.cumsum(begins) - 1, np.flatnonzero(begins)
    near = same & (gap < 2 * size) & (gap >= shortest)
    lags, starts = [gap[near]], [places[near] - gap[near]]
    for step in (1, -1):
        rest, other = np.arange(len(places)), chain + step
        while len(rest):
            inside = (other >= 0) & (other < len(firsts))
            rest, other = rest[inside], other[inside]
            lag = step * (places[firsts[other]] - places[rest])
            near = (ranked[firsts[other]] == ranked[rest]) & (lag < 2 * size)
            rest, other, lag = rest[near], other[near], lag[near]
            found = lag >= shortest
            lags.append(lag[found])
            starts.append((places[rest] if step > 0 else places[firsts[other]])[found])
            other = other + step
    return np.concatenate(lags), np.concatenate(starts)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two arrays share from their beginning."""
    most, done, width = min(len(a), len(b)), 0, 32
    while done < most:
        differs = a[done : min(done + width, most)] != b[done : min(done + width, most)]
        at = int(differs.argmax())
        if differs[at]:
            return done + at
        done, width = done + len(differs), 4 * width
    return most


def find_runs(words: np.ndarray, min_words: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``min_words`` of ``words``, by start, then period.

    Words are given as numbers below their count; ``min_words`` is even.
    """
    size, runs = min_words // 2, {}
    if len(words) < min_words:
        return []
    grams = words
    for length in range(1, size):
        grams = _ranks(grams[: len(words) - length], words[length:])
    shortest = 1
    while True:
        lags, starts = _seeds(grams, size, shortest)
        order = np.lexsort((starts, lags))
        lags, starts = lags[order], starts[order]
        # The next place on the same diagonal is covered by the match before it.
        new = np.ones(len(lags), bool)
        new[1:] = (lags[1:] != lags[:-1]) | (starts[1:] > starts[:-1] + 1)
        covered: dict[int, int] = {}
        for lag, start in zip(lags[new].tolist(), starts[new].tolist()):
            before = covered.get(lag, 0)
            if start < before:
                continue
            stop = start + size + _agreeing(words[start + size :], words[start + size + lag :])
            begin = start - _agreeing(words[before:start][::-1], words[before + lag : start + lag][::-1])
            covered[lag] = stop
            length = stop - begin + lag
            if length >= max(min_words, 2 * lag):
                runs.setdefault((begin, length), lag)  # a multiple of the period comes later
        if not len(lags) and len(np.unique(grams)) == len(grams) or 4 * size > len(words):
            break
        grams = _ranks(grams[: len(grams) - size], grams[size:])
        size, shortest = 2 * size, 2 * size
    return sorted((start, length, period) for (start, length), period in runs.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` joined by spaces; of each run only the first period stays."""
    edges = np.zeros(len(words) + 1, "int64")
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join(word for word, within in zip(words, np.cumsum(edges).tolist()) if not within)


def mark_runs(docs: DataFrame, text_col: str = "text", min_words: int = 12) -> DataFrame:
    """``docs`` with the ``runs`` of its texts and their ``collapsed`` texts instead of the texts.

    Words are what white space (space and \\t to \\r) separates, numbered from 0.
    Equal rows are marked each. Columns named ``runs`` or ``collapsed`` stay,
    and the new ones get an underscore.
    """
    place = docs.columns.index(text_col)
    others = docs.drop(text_col)
    added = fresh_name(others, "runs"), fresh_name(others, "collapsed")

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            found, collapsed = [], []
            for text in byte_texts(batch.column(place)):
                words = text.split()
                numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
                runs = find_runs(np.fromiter(map(numbers.__getitem__, words), "int64", len(words)), min_words)
                found.append([{"start": start, "length": length, "period": period} for start, length, period in runs])
                collapsed.append(without_repeats(words, runs) if runs else b" ".join(words))
            kept = [column for i, column in enumerate(batch.columns) if i != place]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, kind), pa.array(collapsed, pa.binary()).cast(pa.string())], names=names)

    names = [*others.columns, *added]
    schema = T.StructType([*others.schema.fields, T.StructField(added[0], T.DataType.fromDDL(RUNS)), T.StructField(added[1], T.StringType())])
    return docs.mapInArrow(marked, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): how many runs it has, its longest one, and digests of all runs and of what is left.

    The longest run is the first of those with the greatest length; a text
    without runs has null there.
    """
    runs, number = F.col("runs"), lambda run, field: run[field].cast("string")
    line = lambda run: F.concat_ws(",", *[number(run, field) for field in ("start", "length", "period")])
    listed = F.array_join(F.transform(runs, lambda run: F.concat(line(run), F.lit("\n"))), "")
    ranked = F.transform(runs, lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period")))
    best = F.array_max(ranked)
    return mark_runs(docs.select("doc_id", "text")).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        (-best["start"]).alias("start"),
        best["length"].alias("length"),
        (-best["period"]).alias("period"),
        F.floor(1000 * best["length"] / -best["period"]).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
