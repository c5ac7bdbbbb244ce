"""Best offers, misspelled shops and completed web scores, against SQL and plain Python."""

from __future__ import annotations

import os

import pytest

from datadirs import data_root
from oracle import assert_same
from reviewlake.plans import offers, spellings, summaries, web_scores
from reviewlake.schemas import RATING_COLUMNS, REVIEW_COLUMNS, struct
from reviewlake.sources import catalog as C

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
def test_best_offers_equal_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(offers.run_best_value_offers(spark, data_dir), data_dir, offers.BEST_VALUE_OFFERS_SQL)


def test_unbeaten_offers_with_ties(spark):
    values = [(y, o, c) for y in (1.0, 2.0, 3.0) for o in (1.0, 2.0, 3.0) for c in (5.0, 6.0, 7.0) if c >= y + o + 1 or (y, o) == (2.0, 2.0)]
    rows = [(f"s{i % 4}", None if i % 3 else "beef", area, *v) for i, v in enumerate(values * 2) for area in ("", "A")]
    table = spark.createDataFrame([*rows, ("s", "b", "A", 5.0, 5.0, 0.0), ("s", "b", "A", 5.0, None, 1.0)], "location string, btype string, neighborhood string, yelp float, overall float, cost float")
    beats = lambda a, b: a != b and a[0] >= b[0] and a[1] >= b[1] and a[2] <= b[2]
    expected = {row for row in rows if not any(beats(v, row[3:]) for v in values)}
    for parts in (1, 3):
        found = list(map(tuple, offers.best_value_offers(table, parts).collect()))
        assert len(found) == len(expected) and set(found) == expected
    assert offers.best_value_offers(table.limit(0)).count() == 0


def by_comparing(counts: dict[str, int]) -> set[tuple]:
    """Every pair of names compared, by what is left without their common beginning and end."""
    found, names = set(), sorted(counts)
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            if abs(len(a) - len(b)) < 2:
                same = len(os.path.commonprefix([a, b]))
                end = len(os.path.commonprefix([a[same:][::-1], b[same:][::-1]]))
                rest = a[same : len(a) - end], b[same : len(b) - end]
                if max(map(len, rest)) == 1 and not any(c in "0123456789" for c in "".join(rest)):
                    found.add((a, b, counts[a], counts[b]))
    return found


@FOLDERS
def test_misspelled_shops_equal_all_pairs(spark, folder):
    counts: dict[str, int] = {}
    for row in summaries.run_normalize_restaurant_names(spark, os.path.join(data_root(), folder)).collect():
        if row.name_key:
            counts[row.name_key] = counts.get(row.name_key, 0) + row.review_rows + row.rating_rows
    found = list(map(tuple, spellings.run_find_misspelled_shops(spark, os.path.join(data_root(), folder)).collect()))
    assert len(found) == len(set(found)) and set(found) == by_comparing(counts)


def test_names_one_character_apart(spark):
    names = ["Mario's Grill", " marios grill", "MARIOS GRILL", "marios grilll", "marios gril", "taco 1", "taco 2", "taco ", "taco", "tacö", "a", "b", "", " ", None, "日本", "日木", "😀x", "x", "aab", "ab", "abb"]
    table = spark.createDataFrame([(name,) for name in names], "location string")
    counts: dict[str, int] = {}
    for name in filter(None, ((name or "").strip().lower() for name in names)):
        counts[name] = counts.get(name, 0) + 2
    found = list(map(tuple, spellings.find_misspelled_shops(table, table).collect()))
    assert len(found) == len(set(found)) and set(found) == by_comparing(counts) and ("mario's grill", "marios grill", 2, 4) in found


@FOLDERS
def test_completed_scores_equal_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    columns = ["id", "location", "yelp", "yelp_from", "google", "google_from"]
    assert_same(web_scores.run_complete_web_scores(spark, data_dir).select(columns), data_dir, web_scores.COMPLETE_WEB_SCORES_SQL)


def test_scores_come_from_ratings_then_the_shop(spark):
    names = [name for name, _ in REVIEW_COLUMNS]
    row = lambda **values: tuple(values.get(name) for name in names)
    rows = [row(id=1, location="Grill", yelp=4.0), row(id=2, location=" GRILL"), row(id=2, location=" GRILL"), row(id=3, location="grill", yelp=2.0), row(id=None, location=None), row(id=4, location=" ", google=1.0), row(id=5, location=" ")]
    rows += [row(location="GRILL"), row(location="GRILL"), row(id=2, location=None, google=2.0), row(id=2, location=None)]
    ratings = spark.createDataFrame([(2, "Grill", None, 3.0, 0.0), (2, "Grill", None, 4.0, 0.0), (None, "x", 5.0, 5.0, 5.0)], struct(RATING_COLUMNS))
    table = C.copy_in(spark, C.open_database(spark), "reviews", spark.createDataFrame(rows, struct(REVIEW_COLUMNS)))
    found = sorted(map(tuple, web_scores.complete_web_scores(spark, table, ratings).collect()), key=str)
    twice = (2, " GRILL", 3.0, "shop", 3.5, "rating")
    without_id = [(None, "GRILL", 3.0, "shop", None, None)] * 2
    without_name = [(2, None, None, None, 2.0, "review"), (2, None, None, None, 3.5, "rating")]
    assert found == sorted([(1, "Grill", 4.0, "review", None, None), twice, twice, (3, "grill", 2.0, "review", None, None), (None,) * 6, (4, " ", None, None, 1.0, "review"), (5, " ", None, None, None, None), *without_id, *without_name], key=str)
    after = spark.table(table)
    assert after.columns == names and sorted(map(str, after.select("id", "yelp", "google").collect())) == sorted(f"Row(id={r[0]}, yelp={r[2]}, google={r[4]})" for r in found)
