"""Groups and links of near vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlake.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_all_pairs(rows: list[tuple], min_cosine: float) -> dict[int, tuple[int, int]]:
    """(number of links, smallest id of the group) by id."""
    sound = lambda v: v is not None and None not in v and np.isfinite(v).all() and any(v)
    units = [np.array(v) / np.linalg.norm(v) if label is not None and sound(v) else None for _, v, label in rows]
    groups, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(units):
        for j, b in enumerate(units[:i]):
            if a is not None and b is not None and rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b >= min_cosine:
                links[i], links[j] = links[i] + 1, links[j] + 1
                groups = [groups[j] if g == groups[i] else g for g in groups]
    first = {g: min(rows[k][0] for k in range(len(rows)) if groups[k] == g) for g in set(groups)}
    return {row[0]: (links[k], first[groups[k]]) for k, row in enumerate(rows)}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Tight and loose groups, lone vectors, and odd ones."""
    random = np.random.default_rng(3)
    centres, found = random.standard_normal((6, 16)), []
    for i in range(600):
        noise = random.standard_normal(16) * (0.02, 0.2, 0.35)[i % 3]
        vector = centres[i % 12] + noise if i % 12 < 6 else random.standard_normal(16)
        found.append((i, [float(x) for x in vector.astype("f4")], i % 2))
    first = found[0][1]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None], [], [float("inf")] + [0.0] * 15]
    return [*found, *[(700 + i, v, 0) for i, v in enumerate(odd)], (800, first, None), (801, first, 0), (802, first, 0), (803, first[:8], 0), (804, first[:8], 0)]


def test_groups_and_links_equal_all_pairs(spark, rows):
    found = near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), window=128)
    assert {row["id"]: (row["n_links"], row["group"]) for row in found.collect()} == by_all_pairs(rows, 0.93)


def test_most_pairs_at_the_limit_are_found(spark):
    random = np.random.default_rng(5)
    one = random.standard_normal((400, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other = random.standard_normal((400, 64))
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other = 0.94 * one + np.sqrt(1 - 0.94**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    vectors = np.concatenate([one, other, random.standard_normal((6000, 64))])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], SCHEMA)
    assert near_vectors.near_vectors(table, window=256).where("n_links > 0").count() >= 0.9 * 800


def test_an_empty_table_gives_no_rows(spark, rows):
    assert near_vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_vectors.near_vectors(spark.createDataFrame(rows[-11:-5], SCHEMA)).where("n_links = 0 and group = id").count() == 6
