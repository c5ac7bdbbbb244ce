"""Model queries: exact ridge solution and held-out quality."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from reviewlake.operators.ridge import fit_two_way_ridge


def _exact_ridge(rv: pd.DataFrame, reviewers: bool = False) -> pd.Series:
    r = rv[rv.location.notna() & rv.reviewer.notna() & rv.overall.notna()]
    shops = r.location.astype("category")
    people = r.reviewer.astype("category")
    s_ix, p_ix = shops.cat.codes.values, people.cat.codes.values
    y = r.overall.astype(float).values
    ns, npp = len(shops.cat.categories), len(people.cat.categories)
    size = 1 + ns + npp
    mat = np.zeros((size, size))
    rows = np.column_stack([np.zeros_like(s_ix), 1 + s_ix, 1 + ns + p_ix])
    for a in range(3):
        for b in range(3):
            np.add.at(mat, (rows[:, a], rows[:, b]), 1.0)
    mat[np.arange(1, size), np.arange(1, size)] += 1.0
    rhs = np.zeros(size)
    for a in range(3):
        np.add.at(rhs, rows[:, a], y)
    x = np.linalg.solve(mat, rhs)
    if reviewers:
        return pd.Series(x[1 + ns:], index=people.cat.categories)
    return pd.Series(x[0] + x[1:1 + ns], index=shops.cat.categories)


def test_an_unsolvable_fit_fails(spark):
    cells = spark.createDataFrame([("a", "b", 1.0, 2.0), ("a", "c", 1.0, 5.0)], "row_key string, col_key string, n double, sy double")
    with pytest.raises(RuntimeError):
        fit_two_way_ridge(cells, penalty=-3.0)


def _auc(labels, scores):
    ranks = pd.Series(scores).rank().values
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
