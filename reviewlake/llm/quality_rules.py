"""Rule-based text quality: a threshold table compiled into one projection.

``measures`` turns a text into counts with built-in functions only, and
``judged`` compares ratios of those counts with the rows of a threshold table.
Everything is one narrow projection over the scan: no shuffle, no Python on
the executors, and each text is split into words once.

A null or empty text has no words, so it fails the base checks. Repeated rows
are judged alike, and the input's own columns are never touched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.texts import WORD_BREAKS, fresh_name, let
from reviewlake.sources.catalog import read_table

SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are as with be at by this have from or had not but "
    "der die das und in den von zu mit sich auf für ist im dem nicht ein eine "
    "le la les de des et en un une du que est pour qui dans au avec sur "
    "el los las y a se del por con para su al lo como"
).split()
#: Also as written at the start of a sentence.
STOP_WORD_FORMS = STOP_WORDS + [word.capitalize() for word in STOP_WORDS]


@dataclass(frozen=True)
class Threshold:
    """Keep a text only if ``ratio`` lies between ``low`` and ``high``, both included."""

    ratio: str
    low: float = float("-inf")
    high: float = float("inf")


#: Ratios a text must meet; see ``_ratios`` for what each one is.
THRESHOLDS = (
    Threshold("mean_word_length", 2.5, 12.0),
    Threshold("symbols_per_word", high=0.1),
    Threshold("stop_word_share", low=0.02),
    Threshold("duplicate_line_share", high=0.5),
)


def _repeated_words(words: Column, n: Column) -> Column:
    """Words covered by three-word windows that occur at least twice.

    Each window becomes one number, its hash with the lowest bits replaced by
    its position, so one sort of numbers brings equal windows together.
    """
    zero, three = F.lit(0).cast("long"), F.lit(3).cast("long")
    shift = lambda name, value, bits: F.call_function(name, value, bits)

    def covered(bits: Column) -> Column:
        window = lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])
        keys = F.transform(
            F.sequence(F.lit(0), n - 3),
            lambda i: shift("shiftleft", shift("shiftright", window(i), bits), bits).bitwiseOR(i),
        )
        # Keys of equal windows differ in the position bits alone.
        repeated = lambda ordered: F.filter(
            ordered,
            lambda key, i: (shift("shiftright", key.bitwiseXOR(F.get(ordered, i + 1)), bits) == 0)
            | (shift("shiftright", key.bitwiseXOR(F.get(ordered, i - 1)), bits) == 0),
        )
        position = lambda key: key.bitwiseAND(shift("shiftleft", F.lit(1).cast("long"), bits) - 1)
        at = F.sort_array(F.transform(let(F.sort_array(keys), repeated), position))
        # Windows overlap, so each adds three words or as many as up to the next one.
        added = lambda at: F.transform(at, lambda p, i: F.least(three, F.coalesce(F.get(at, i + 1) - p, three)))
        return F.aggregate(let(at, added), zero, lambda total, x: total + x)

    return F.when(n < 3, zero).otherwise(let(F.length(F.bin(n)), covered))


def measures(text: Column) -> Column:
    """Counts of one text, as a struct of longs.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_lines``, lines with a word; ``n_dup_lines``, those equal to an earlier
    line; ``n_repeat_words``; ``n_stop_words``.
    """

    def counted(text: Column) -> Column:
        bare = F.btrim(text, F.lit(WORD_BREAKS))
        words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+"))
        lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WORD_BREAKS)) != "")
        return let(
            words,
            lambda words: let(
                lines,
                lambda lines: F.struct(
                    F.size(words).cast("long").alias("n_words"),
                    F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
                    F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                    F.size(lines).cast("long").alias("n_lines"),
                    (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                    let(F.size(words), lambda n: _repeated_words(words, n)).alias("n_repeat_words"),
                    F.size(F.filter(words, lambda w: w.isin(STOP_WORD_FORMS))).cast("long").alias("n_stop_words"),
                ),
            ),
        )

    return let(F.coalesce(text, F.lit("")), counted)


def _ratios(m: Column) -> dict[str, Column]:
    """Ratios by the name that a threshold gives; 0 for a text without words."""
    share = lambda a, b: F.coalesce(F.try_divide(m[a], m[b]), F.lit(0.0))
    return {
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
    }


def judged(text: Column, thresholds: Sequence[Threshold] = THRESHOLDS, min_words: int = 50, max_repeated_pct: int = 50) -> Column:
    """The ``measures`` of a text with ``base_failed``, ``failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated_pct`` percent of them in repeated three-word windows.
    ``failed``: names of the thresholds that the text misses. ``kept``: neither.
    """

    def verdict(m: Column) -> Column:
        base = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeated_pct * m["n_words"])
        ratios = _ratios(m)
        missed = F.array_compact(
            F.array(*[F.when(~ratios[t.ratio].between(t.low, t.high), F.lit(t.ratio)) for t in thresholds])
        )
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(
            *[m[n].alias(n) for n in names],
            base.alias("base_failed"),
            (~base & (F.size(missed) == 0)).alias("kept"),
            missed.alias("failed"),
        )

    return let(measures(text), verdict)


def keep_good(docs: DataFrame, text_col: str = "text", thresholds: Sequence[Threshold] = THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""
    return docs.where(judged(docs[text_col], thresholds)["kept"])


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, data_dir, "documents")
    found = fresh_name(docs, "found")
    return docs.select("doc_id", judged(docs["text"]).alias(found)).select("doc_id", f"{found}.*")
