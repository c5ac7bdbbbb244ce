"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reviewlake.llm import phrases

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def by_counting(rows: list[tuple], min_count: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    totals: Counter = Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                own.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        covered: Counter = Counter()
        for phrase, a in frequent.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    covered[phrase[i : i + size]] = max(covered[phrase[i : i + size]], a)
        kept = []
        for phrase, a in frequent.items():
            if 100 * covered[phrase] < 80 * a:
                score, _, left, right = min((2000000 * a // (own[phrase[:k]] + own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
                kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    chosen = random.Random(4)
    words = ["The", "old", "river", "über", "日本", "a", "b", "c", "x1", "New", "York", "\x00odd", "'s"]
    text = lambda: "".join(chosen.choice(words) + chosen.choice([" "] * 8 + ["  ", "\t", ", ", ".", "\r\n", " . "]) for _ in range(chosen.randint(0, 60)))
    made = [(text(), chosen.choice(["en", "en", "en", "de", None, "und"])) for _ in range(500)]
    return [*made, (None, "en"), ("", "de"), (" .,", None), ("new york " * 400, "en"), ("rare words", "la")]


def test_collocations_equal_a_plain_count(spark, rows):
    table = spark.createDataFrame(rows, "text string, lang string").repartition(7)
    for shards, chunk_bytes in ((5, 16_000_000), (3, 500)):
        counts = phrases.count_phrases(table, 30, shards, filter_bits=1 << 12, chunk_bytes=chunk_bytes).cache()
        best = phrases.best_phrases(phrases.score_phrases(counts), most=40, parts=3)
        found = best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
        assert sorted(map(tuple, found)) == by_counting(rows, 30, 40)


def test_phrases_that_cannot_be_frequent_in_all_are_not_counted(spark):
    # One partition is one of five shards: six times there and at most five in each other is 26, ten times may be 30.
    table = spark.createDataFrame([("few times. " * 6 + "many times. " * 10, "en")], "text string, lang string").coalesce(1)
    found = phrases.mine_shards(table, [2], {}, shards=5, min_count=30, filter_bits=1 << 12, chunk_bytes=500)
    many = phrases.Words([b"many times"], "en").phrase_hashes(2)
    assert np.unpackbits(found[2].view("u1")).sum() == 1 and phrases.passes(found[2], many).all()


def test_scores_of_large_counts_are_exact(spark):
    size = 10**16 + 1
    counts = [("en", 1, "a", 3 * size), ("en", 1, "b", size), ("en", 2, "a b", size), ("en", 0, "", 5 * size)]
    row = phrases.score_phrases(spark.createDataFrame(counts, "lang string, words int, phrase string, n long")).first()
    assert row["score"] == 2_000_000 * size // (4 * size)


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.count_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_numbered_phrases_leave_a_task_in_one_row_a_range():
    chosen = np.random.default_rng(3)
    counts = Counter((int(first), int(last)) for first, last in chosen.integers(1, 400, (60_000, 2)) << 32)
    sent = phrases.by_ranges(phrases.add_up(np.array([[*key, n] for key, n in counts.items() for _ in range(2)], "i8").T))
    assert len(sent) == len(set(sent.column("range").to_pylist())) <= phrases.PHRASE_RANGES < len(counts)
    assert {(first, last): n for first, last, n in phrases.from_ranges(pa.Table.from_batches([sent])).T.tolist()} == {key: 2 * n for key, n in counts.items()}


def test_packed_counts_come_back():
    keys = np.array([0, 5, (1 << phrases.RANGE_BITS) - 1, 1 << phrases.RANGE_BITS, 7 << 40, (7 << 40) + 70_000], "i8")
    counts = np.array([1, 2**40, 3, 1, 1, 9], "i8")
    rows = phrases.packed(*phrases.added([keys[::-1], keys[:2]], [counts[::-1], counts[:2]]))
    assert len(rows) == 3
    for own, expected in zip(phrases.unpacked(rows), (keys, counts + np.append(counts[:2], [0] * 4))):
        assert own.tolist() == expected.tolist()
    assert len(phrases.packed(*phrases.added([keys[:0]], [counts[:0]]))) == 0
