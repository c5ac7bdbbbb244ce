"""Row predicates with the exact NULL and text semantics the review app uses.

Flags are text: only ``'x'`` means present and only ``''`` means absent, so
``'X'``, ``' '`` and NULL are neither. Text comparisons are case-sensitive and
untrimmed. Every predicate is a plain Column expression, so it stays inside
whole-stage code generation and equality tests reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

PRESENT = "x"
ABSENT = ""


def _all(preds: Iterable[Column]) -> Column:
    preds = list(preds)
    if not preds:
        return F.lit(True)
    return reduce(lambda a, b: a & b, preds)


def above(column: str, threshold: float, df_type: str = "float") -> Column:
    """Strictly greater than ``threshold``; NULL and equal values fail.

    The threshold is cast to the column's type, so a FLOAT 4.3 does not pass a
    threshold of 4.3 written as a double.
    """
    return F.col(column) > F.lit(threshold).cast(df_type)


def all_present(flags: Iterable[str]) -> Column:
    """Every listed flag is exactly ``'x'``."""
    return _all(F.col(f) == F.lit(PRESENT) for f in flags)


def all_absent(flags: Iterable[str]) -> Column:
    """Every listed flag is exactly ``''``; NULL does not count as absent."""
    return _all(F.col(f) == F.lit(ABSENT) for f in flags)


def lacks_phrase(column: str, phrase: str) -> Column:
    """The upper-cased text does not contain the upper-cased phrase; NULL fails.

    The phrase is literal text (no wildcards), so ``%`` or ``_`` in it match
    themselves.
    """
    return ~F.contains(F.upper(F.col(column)), F.upper(F.lit(phrase)))


def not_in(column: str, values: Iterable[str]) -> Column:
    """Known and none of the values, compared exactly; NULL fails."""
    values = list(values)
    if not values:
        return F.col(column).isNotNull()
    return F.col(column).isNotNull() & ~F.col(column).isin(values)


def equals_all(pairs: Mapping[str, object]) -> Column:
    """Every named column equals its value exactly; as a filter, NULL never matches.

    Values travel as literals, never as SQL text, so a value such as
    ``a' OR '1'='1`` only matches a row holding that very text.
    """
    return _all(F.col(c) == F.lit(v) for c, v in pairs.items())


def rec_answer(column: str = "rec") -> Column:
    """'yes' / 'no' / NULL from a free-text recommendation field.

    The text is trimmed of spaces and lower-cased; 'yes' or 'y' is yes and
    'no' or 'n' is no, anything else (including '' and NULL) is neither.
    """
    v = F.lower(F.trim(F.col(column)))
    return (
        F.when(v.isin("yes", "y"), F.lit("yes"))
        .when(v.isin("no", "n"), F.lit("no"))
    )
