"""Runs of repeated words against a search of every lag."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from reviewlake.llm import periodic_runs


def runs_by_lag(words: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - lag:
            end = at
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            if end - at + lag >= max(min_words, 2 * lag):
                found.setdefault((at, end - at + lag), lag)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(seed: int) -> list[int]:
    chosen, words = random.Random(seed), []
    while len(words) < chosen.randint(0, 150):
        root = [chosen.randrange(chosen.choice([1, 2, 3, 30])) for _ in range(chosen.randint(1, 25))]
        root = root if chosen.random() < 0.6 else (root[:3] * 20)[: chosen.randint(5, 30)]
        words += (root * 6)[: chosen.randint(1, 5 * len(root))]
    return words


def test_runs_equal_a_search_of_every_lag():
    for seed in range(3000):
        words = repetitive(seed)
        assert periodic_runs.find_runs(np.array(words, "i8")) == runs_by_lag(words)


def test_long_repetitive_texts_stay_cheap():
    size = 300_000
    assert periodic_runs.find_runs(np.zeros(size, "i8")) == [(0, size, 1)]
    assert periodic_runs.find_runs(np.arange(size) % 4999) == [(0, size, 4999)]


def test_texts_are_marked_and_collapsed(spark):
    line = "one two three four "
    texts = ["a b " + line * 4 + "end", None, "", " \t\n", "x " * 11, "x " * 12, "x " * 12]
    docs = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    marked = {row["doc_id"]: row for row in periodic_runs.mark_runs(docs).collect()}
    found = {i: [tuple(run) for run in row["runs_"]] for i, row in marked.items()}
    assert found == {0: [(2, 16, 4)], 1: [], 2: [], 3: [], 4: [], 5: [(0, 12, 1)], 6: [(0, 12, 1)]}
    assert marked[0]["collapsed"] == "a b one two three four end" and marked[1]["collapsed"] == "" and marked[5]["collapsed"] == "x"
    assert {row["runs"] for row in marked.values()} == {"kept"}
    assert periodic_runs.mark_runs(docs.limit(0)).count() == 0


def test_digests_name_the_longest_run(spark):
    text = "a b " * 8 + "- " + "c d e f " * 4 + "-- " + "g " * 16
    row = periodic_runs.run_digests(spark.createDataFrame([(1, text), (None, None)], "doc_id long, text string")).orderBy(F.desc("doc_id")).collect()
    assert tuple(row[0])[:6] == (1, 3, 0, 16, 2, 8000)
    assert tuple(row[1])[:6] == (None, 0, None, None, None, None)
