"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.sources.catalog import ensure_checkpoint_dir

#: Characters that separate words: space and \t \n \v \f \r. ``bytes.split()``
#: and ``bytes.lower()`` follow the same ASCII-only rules on UTF-8 text.
WORD_BREAKS = " \t\n\x0b\x0c\r"


def byte_texts(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def remainder_is(doc_id: Column, parts: int, remainder: int) -> Column:
    """Whether crc32 of the id's text leaves ``remainder``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == remainder, F.lit(False))


def identified(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a column ``name`` that tells its rows apart, equal rows included.

    Rows of a file are named by the file and their place in it, however Spark
    splits the files and whenever it reads them again; ``df`` may select, filter
    and add columns, but not repeat rows. Other rows are numbered and stored once.
    """
    try:
        file = df.metadataColumn("_metadata")
        return df.select("*", F.struct(F.xxhash64(file["file_path"]).alias("file"), file["row_index"].alias("at")).alias(name))
    except AnalysisException:
        ensure_checkpoint_dir(df.sparkSession)
        place = F.struct(F.lit(0).cast("long").alias("file"), F.monotonically_increasing_id().alias("at"))
        return df.withColumn(name, place).checkpoint()
