"""Table schemas and the column groups that the jobs refer to by name.

The review table is read from comma-delimited files by position, so the
order of ``REVIEW_COLUMNS`` is part of the file format, not a style choice.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 67 review columns in file order, with their Spark SQL types.
REVIEW_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("location", "string"),
    ("btype", "string"),
    ("date", "date"),
    ("neighborhood", "string"),
    ("address", "string"),
    ("url", "string"),
    ("yelp", "float"),
    ("google", "float"),
    ("chips", "string"),
    ("cost", "float"),
    ("hunger", "float"),
    ("mass", "int"),
    ("density", "double"),
    ("length", "float"),
    ("circum", "float"),
    ("volume", "float"),
    ("tortilla", "float"),
    ("temp", "float"),
    ("meat", "float"),
    ("fillings", "float"),
    ("meat_filling", "float"),
    ("uniformity", "float"),
    ("salsa_quality", "float"),
    ("synergy", "float"),
    ("wrap", "float"),
    ("overall", "float"),
    ("rec", "string"),
    ("reviewer", "string"),
    ("notes", "string"),
    ("unreliable", "string"),
    ("nonsd", "string"),
    ("beef", "string"),
    ("pico", "string"),
    ("guac", "string"),
    ("cheese", "string"),
    ("fries", "string"),
    ("sourc", "string"),
    ("pork", "string"),
    ("chicken", "string"),
    ("shrimp", "string"),
    ("fish", "string"),
    ("rice", "string"),
    ("beans", "string"),
    ("lettuce", "string"),
    ("tomato", "string"),
    ("bpepper", "string"),
    ("carrots", "string"),
    ("cabbage", "string"),
    ("sauce", "string"),
    ("salsa", "string"),
    ("cilantro", "string"),
    ("onion", "string"),
    ("taquito", "string"),
    ("pineapple", "string"),
    ("ham", "string"),
    ("chile", "string"),
    ("nopales", "string"),
    ("lobster", "string"),
    ("queso", "string"),
    ("egg", "string"),
    ("mushroom", "string"),
    ("bacon", "string"),
    ("sushi", "string"),
    ("avocado", "string"),
    ("corn", "string"),
    ("zucchini", "string"),
]

REVIEW_NAMES: list[str] = [name for name, _ in REVIEW_COLUMNS]
REVIEW_TYPES: dict[str, str] = dict(REVIEW_COLUMNS)

# Columns 33-67: the 35 ingredient flags, 'x' present and '' absent.
FLAG_COLUMNS: list[str] = REVIEW_NAMES[32:]

# The ten rating dimensions, each scored 0-5.
DIMENSION_COLUMNS: list[str] = [
    "volume", "tortilla", "temp", "meat", "fillings",
    "meat_filling", "uniformity", "salsa_quality", "synergy", "wrap",
]

# Non-flag text columns, FLOAT columns, in file order.
TEXT_COLUMNS: list[str] = [
    n for n, t in REVIEW_COLUMNS if t == "string" and n not in FLAG_COLUMNS
]
FLOAT_COLUMNS: list[str] = [n for n, t in REVIEW_COLUMNS if t == "float"]

MEAT_FLAGS: list[str] = ["beef", "pork", "chicken", "shrimp", "fish"]

RATING_COLUMNS: list[tuple[str, str]] = [
    ("id_number", "bigint"),
    ("location", "string"),
    ("yelp", "float"),
    ("google", "float"),
    ("average", "float"),
]
RATING_NAMES: list[str] = [name for name, _ in RATING_COLUMNS]

ACCOUNT_COLUMNS: list[tuple[str, str]] = [("username", "string"), ("password", "string")]
ACCOUNT_NAMES: list[str] = [name for name, _ in ACCOUNT_COLUMNS]

QUERY_HISTORY_COLUMNS: list[tuple[str, str]] = [("query", "string")]

LINE_COLUMNS: list[tuple[str, str]] = [
    ("file_name", "string"),
    ("line_no", "bigint"),
    ("line", "string"),
    ("arrived_at", "timestamp"),
]

ACCOUNT_CHANGE_COLUMNS: list[tuple[str, str]] = [
    ("change_id", "bigint"),
    ("changed_at", "timestamp"),
    ("action", "string"),
    ("username", "string"),
    ("old_password", "string"),
    ("new_password", "string"),
]


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    """A StructType with every field nullable, from (name, SQL type) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


def ddl(columns: list[tuple[str, str]]) -> str:
    """The same columns as a DDL string, usable in ``spark.read.schema``."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)


REVIEWS_DDL = ddl(REVIEW_COLUMNS)
RATINGS_DDL = ddl(RATING_COLUMNS)
ACCOUNTS_DDL = ddl(ACCOUNT_COLUMNS)
QUERY_HISTORY_DDL = ddl(QUERY_HISTORY_COLUMNS)
LINES_DDL = ddl(LINE_COLUMNS)
ACCOUNT_CHANGES_DDL = ddl(ACCOUNT_CHANGE_COLUMNS)

# The packed form of a review row: four typed columns plus three arrays that
# hold the text, FLOAT and flag columns in file order.
PACKED_REVIEW_DDL = (
    "id bigint, date date, mass int, density double, "
    "strings array<string>, floats array<float>, flags array<string>"
)
