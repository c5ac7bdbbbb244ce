"""Scalar column expressions shared by reports and loaders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlake.schemas import FLAG_COLUMNS, FLOAT_COLUMNS, TEXT_COLUMNS


def combined_rating(yelp: str = "yelp", google: str = "google") -> Column:
    """Mean of the Yelp and Google scores as FLOAT, 0 when either is missing."""
    both = F.col(yelp).isNotNull() & F.col(google).isNotNull()
    mean = (F.col(yelp).cast("double") + F.col(google).cast("double")) / 2
    return F.when(both, mean).otherwise(F.lit(0.0)).cast("float")


def expected_average(yelp: str = "yelp", google: str = "google") -> Column:
    """The combined rating a ratings row should store, as DOUBLE."""
    both = F.col(yelp).isNotNull() & F.col(google).isNotNull()
    mean = (F.col(yelp).cast("double") + F.col(google).cast("double")) / 2
    return F.when(both, mean).otherwise(F.lit(0.0))


def name_key(column: str) -> Column:
    """Canonical shop-name key: trimmed, inner white space collapsed, lower case.

    White space is any Unicode space character; letters fold by Unicode rules
    (Spark's ``lower``), while accents and punctuation stay as they are.
    """
    collapsed = F.regexp_replace(F.col(column), r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def packed_review_columns() -> list[Column]:
    """Select list that packs a 67-column review row into seven columns."""
    return [
        F.col("id").cast("bigint").alias("id"),
        F.col("date"),
        F.col("mass"),
        F.col("density"),
        F.array(*[F.col(c) for c in TEXT_COLUMNS]).alias("strings"),
        F.array(*[F.col(c) for c in FLOAT_COLUMNS]).alias("floats"),
        F.array(*[F.col(c) for c in FLAG_COLUMNS]).alias("flags"),
    ]


def unpacked_review_columns() -> list[Column]:
    """Select list that turns the packed form back into the 67 columns."""
    from reviewlake.schemas import REVIEW_NAMES

    out = {
        "id": F.col("id"),
        "date": F.col("date"),
        "mass": F.col("mass"),
        "density": F.col("density"),
    }
    for i, c in enumerate(TEXT_COLUMNS):
        out[c] = F.col("strings")[i]
    for i, c in enumerate(FLOAT_COLUMNS):
        out[c] = F.col("floats")[i]
    for i, c in enumerate(FLAG_COLUMNS):
        out[c] = F.col("flags")[i]
    return [out[c].alias(c) for c in REVIEW_NAMES]
