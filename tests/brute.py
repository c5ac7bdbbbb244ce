"""Plain-Python versions of jobs whose meaning is a sequential procedure.

They read whole tables into memory and are only for checking small test
data against the distributed jobs.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd

ACTIONS = {"update", "delete", "add"}


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def change_reason(row) -> str | None:
    action, user = _none(row["action"]), _none(row["username"])
    old, new = _none(row["old_password"]), _none(row["new_password"])
    if action not in ACTIONS:
        return "bad_action"
    if user is None:
        return "no_username"
    if action == "update" and (old is None or new is None):
        return "no_password"
    if action == "add" and new is None:
        return "no_password"
    return None


def replay_changes(accounts: pd.DataFrame, changes: pd.DataFrame, order: list[str]) -> Counter:
    """Apply changes one at a time; returns the multiset of (username, password)."""
    rows = [(_none(u), _none(p)) for u, p in zip(accounts["username"], accounts["password"])]
    first = changes.drop_duplicates("change_id")
    first = first[[change_reason(r) is None for _, r in first.iterrows()]]
    for _, c in first.sort_values(order).iterrows():
        user = c["username"]
        if c["action"] == "update":
            rows = [
                (u, c["new_password"]) if (u == user and p is not None and p == c["old_password"]) else (u, p)
                for u, p in rows
            ]
        elif c["action"] == "delete":
            rows = [(u, p) for u, p in rows if u != user]
        else:
            rows.append((user, c["new_password"]))
    return Counter(rows)
