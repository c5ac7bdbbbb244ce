"""Language identification by compression.

Each language has a zstandard dictionary of raw text. A text is compressed
once with every dictionary, and the language whose dictionary gives the
smallest result wins: shared words and letter sequences are what shortens it.
Long texts are compressed in blocks, so that every part of the text is judged
by the dictionary and not by what came before it in the text.

A null text, or one without a letter, is ``und``. When two languages compress
a text nearly equally well, the margin is narrow and the text is rejected.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.texts import byte_texts, fresh_name, remainder_is
from reviewlake.sources.catalog import read_table

UNDETERMINED = "und"
RESULT = "struct<lang_pred: string, score: double, margin: double, accepted: boolean>"


def learn_dictionaries(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    dictionary_bytes: int = 16_384,
    excerpts: int = 128,
) -> dict[str, bytes]:
    """A raw-content dictionary for every language in ``docs``.

    Each holds up to ``dictionary_bytes`` of lower-cased text, taken in equal
    excerpts from about ``excerpts`` random documents of the language; that
    bounds what the driver receives. Rows without text or language are left
    out; a table without any gives no dictionaries.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL AND text != ''")
    counts = {r["lang"]: r["n"] for r in docs.where(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).alias("lang")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return {}
    # Twice the wanted number is drawn, so that short or empty texts leave enough.
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(min(1.0, 2 * excerpts / n))) for lang, n in counts.items()])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003 < share
    each = max(64, dictionary_bytes // excerpts)
    # The excerpt is from the middle of the text; the order is by hash, not by place in the table.
    excerpt = F.expr(f"substring(text, greatest(1, int((char_length(text) - {each}) / 2)), {each})")
    rows = known.where(drawn).select("lang", F.lower(excerpt).alias("text"), F.xxhash64("text").alias("at")).distinct().collect()
    found: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: r["at"]):
        found.setdefault(row["lang"], []).append(row["text"].encode())
    # A text shorter than an excerpt leaves room for more texts. What comes last is nearest for the compressor.
    # Languages with more documents come first and win ties.
    return {lang: b"\n".join(found[lang])[:dictionary_bytes] for lang in sorted(found, key=lambda lang: (-counts[lang], lang))}


def _parameters() -> zstandard.ZstdCompressionParameters:
    """Matches of four bytes count, since short letter sequences tell languages apart."""
    return zstandard.ZstdCompressionParameters(
        window_log=15, hash_log=14, chain_log=14, search_log=4, min_match=4, strategy=zstandard.STRATEGY_LAZY2, write_content_size=0
    )


def _has_letter(text: bytes) -> bool:
    if any(65 <= c <= 90 or 97 <= c <= 122 for c in text[:64]):
        return True
    return any(unicodedata.category(c)[0] == "L" for c in text.decode("utf-8", "replace"))


def predict_language(
    text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.005, block_bytes: int = 512
) -> Column:
    """Struct of the predicted language, a score, the margin and whether it is wide enough.

    ``margin``: how much longer the second-best result is, as a share of the
    best one. ``accepted``: the margin is at least ``min_margin``. ``score``:
    the best language's share when every byte saved doubles the odds. Of equal
    sizes the language that comes first wins, and the text is rejected. With one
    dictionary only, that language always wins with margin 1; with none, every
    text is undetermined.
    """
    names = list(dictionaries)

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coders = []
        for name in names:
            data = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=_parameters())
            coders.append(zstandard.ZstdCompressor(dict_data=data, compression_params=_parameters()).compress)
        for batch in batches:
            yield pa.array(
                [verdict(text, coders) for text in byte_texts(pc.utf8_lower(batch))],
                pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("margin", pa.float64()), ("accepted", pa.bool_())]),
            )

    def verdict(text: bytes, coders: list) -> dict:
        if not coders or not _has_letter(text):
            return {"lang_pred": UNDETERMINED, "score": 0.0, "margin": 0.0, "accepted": False}
        blocks = [text[i : i + block_bytes] for i in range(0, len(text), block_bytes)]
        sizes = [sum(len(compress(block)) for block in blocks) for compress in coders]
        best = min(sizes)
        others = sizes.copy()
        others.remove(best)
        margin = (min(others) - best) / best if others else 1.0
        score = 1 / sum(math.pow(2.0, max(-1000, best - size)) for size in sizes)
        return {"lang_pred": names[sizes.index(best)], "score": score, "margin": margin, "accepted": margin >= min_margin}

    return F.arrow_udf(judge, RESULT)(text)


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is told with a wide enough margin, with all their columns."""
    return docs.where(predict_language(docs[text_col], dictionaries)["accepted"])


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = remainder_is(F.col("doc_id"), 4, 2)
    dictionaries = learn_dictionaries(docs.where(~held_out))
    found = fresh_name(docs, "found")
    return docs.select("doc_id", held_out.alias("held_out"), predict_language(docs["text"], dictionaries).alias(found)).select(
        "doc_id", "held_out", f"{found}.*"
    )
