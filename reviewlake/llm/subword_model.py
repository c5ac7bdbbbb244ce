"""Likelihood of texts under a subword model that sums over all segmentations.

The pieces are those of an existing vocabulary. Its ranks give them first
log-probabilities, which are then learned from the corpus. A word of the corpus
is also a piece of its own, weighed by its count less a discount; the discounts
go to the ways to spell a word from the vocabulary, known or not. A text's
probability is the sum over all its segmentations, found by a forward recursion
in log space. Pieces never reach over the start of a word, so that sum is a
product over words, and each distinct word of the corpus is worked out once.

A plain word model with add-half smoothing serves as comparison. Word counts
grow with the corpus: scores of up to ``head_words`` frequent words are sent to
all tasks and the others are joined.

Texts are compared with A-Z in lower case. A text's tokens are its words and
one end; a null text has the end alone. Repeated rows are scored each.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from math import exp, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reviewlake.llm.texts import byte_texts, remainder_is
from reviewlake.sources.catalog import ensure_checkpoint_dir, read_table

VOCABULARY = "piece_bpe_32k.model"
#: A text's end, as a word and as a piece; no word has a line break.
END = b"\n"
#: What a known word's count gives up for spelling words from pieces.
DISCOUNT = 0.65


def ranked_pieces(path: str) -> dict[bytes, float]:
    """Pieces of a SentencePiece model as bytes, with log-probabilities that fall with their rank.

    A word's first piece begins with a space. Every single byte is a piece, so
    each text has a segmentation.
    """
    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    usable = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) and model.get_score(i) > -1e8]
    names = [model.id_to_piece(i).replace("▁", " ").encode() for i in sorted(usable, key=model.get_score, reverse=True)]
    ranked = dict.fromkeys([END, *(name for name in names if b" " not in name[1:]), *(bytes([b]) for b in range(256))])
    total = sum(1 / (rank + 2) for rank in range(len(ranked)))
    return {name: -math.log((rank + 2) * total) for rank, name in enumerate(ranked)}


class SubwordModel:
    """Log-probabilities of pieces, and of words as sums over all their segmentations."""

    def __init__(self, pieces: dict[bytes, float]):
        self.pieces = pieces
        self.begun = {name[:end] for name in pieces for end in range(1, len(name))}

    def log_probability(self, word: bytes) -> float:
        """Of a word, or of ``END``: the forward recursion's value at the word's last place."""
        spelled = word if word == END else b" " + word
        get, begun, size = self.pieces.get, self.begun, len(spelled)
        # The log of the summed probability of all ways to reach each place.
        reach: list[float | None] = [0.0] + [None] * size
        for start in range(size):
            here = reach[start]
            for end in range(start + 1, size + 1):
                part = spelled[start:end]
                score = get(part)
                if score is not None:
                    way, others = here + score, reach[end]
                    if others is None:
                        reach[end] = way
                    elif way > others:
                        reach[end] = way + log1p(exp(others - way))
                    else:
                        reach[end] = others + log1p(exp(way - others))
                if part not in begun:
                    break
        return reach[-1]

    def add_uses(self, word: bytes, uses: dict[bytes, float]) -> None:
        """Add to ``uses`` how often each piece is expected in ``word``, over all its segmentations."""
        spelled = word if word == END else b" " + word
        get, begun, size = self.pieces.get, self.begun, len(spelled)
        reach: list[float | None] = [0.0] + [None] * size
        ways: list[list[tuple[int, bytes, float]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            here = reach[start]
            for end in range(start + 1, size + 1):
                part = spelled[start:end]
                score = get(part)
                if score is not None:
                    way, others = here + score, reach[end]
                    ways[end].append((start, part, way))
                    if others is None:
                        reach[end] = way
                    elif way > others:
                        reach[end] = way + log1p(exp(others - way))
                    else:
                        reach[end] = others + log1p(exp(way - others))
                if part not in begun:
                    break
        # From the end back, each place hands its share on to the ways that lead there.
        shares = [0.0] * size + [1.0]
        for end in range(size, 0, -1):
            share, total = shares[end], reach[end]
            for start, part, way in ways[end]:
                used = share * exp(way - total)
                shares[start] += used
                uses[part] = uses.get(part, 0.0) + used


def word_counts(docs: DataFrame, flush_words: int = 400_000) -> DataFrame:
    """(word, n) for every word of ``docs`` (text, learn), ends included.

    ``n`` counts only rows where ``learn`` is true; words of the others alone
    have 0. Words are counted in the scan's tasks first.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter({END: 0})
        for batch in batches:
            for text, learn in zip(byte_texts(batch.column("text")), batch.column("learn").to_pylist()):
                words = text.lower().split()
                if learn:
                    counts.update(words)
                    counts[END] += 1
                else:
                    counts.update(dict.fromkeys(words, 0))
                if len(counts) > flush_words:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    def table(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return docs.select("text", "learn").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learned_pieces(counts: DataFrame, pieces: dict[bytes, float]) -> dict[bytes, float]:
    """``pieces`` with log-probabilities learned from the words of ``counts`` (word, n) whose ``n`` is not 0.

    One step of expectation maximization. Each distinct word counts once, since
    pieces have to spell rare and unknown words. The given probabilities count
    as half a use for each piece on average.
    """
    shared = counts.sparkSession.sparkContext.broadcast(pieces)

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, uses = SubwordModel(shared.value), {}
        for batch in batches:
            for word in batch.column("word").to_pylist():
                model.add_uses(word, uses)
        yield pa.record_batch([pa.array(uses.keys(), pa.binary()), pa.array(uses.values(), pa.float64())], names=["piece", "uses"])

    found = counts.where("n > 0").select("word").mapInArrow(used, "piece binary, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
    uses = {bytes(row["piece"]): row["uses"] for row in found.collect()}  # no more than there are pieces
    given = len(pieces) / 2
    total = sum(uses.values()) + given
    return {piece: math.log((uses.get(piece, 0.0) + given * exp(score)) / total) for piece, score in pieces.items()}


def scored_words(counts: DataFrame, pieces: dict[bytes, float]) -> DataFrame:
    """``counts`` (word, n) with ``base`` and ``score``, each word's log10 probability under both models."""
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    tokens, distinct = size["tokens"], size["distinct"]
    shared = counts.sparkSession.sparkContext.broadcast(pieces)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SubwordModel(shared.value)
        for batch in batches:
            words, n = batch.column("word"), batch.column("n").to_numpy()
            found = np.array([model.log_probability(word) for word in words.to_pylist()], "f8")
            if tokens:
                whole = np.log(np.maximum(n - DISCOUNT, 0) / tokens, where=n > 0, out=np.full(len(n), -np.inf))
                found = np.logaddexp(whole, found + math.log(DISCOUNT * distinct / tokens))
            yield pa.record_batch([words, batch.column("n"), pa.array(found)], names=["word", "n", "cut"])

    return counts.mapInArrow(cut, "word binary, n long, cut double").select(
        "word",
        "n",
        F.log10((F.col("n") + 0.5) / (tokens + 0.5 * (distinct + 1))).alias("base"),
        (F.col("cut") / math.log(10)).alias("score"),
    )


def frequent_words(words: DataFrame, most: int) -> DataFrame:
    """The most frequent of ``words``: all above some count, and no more than ``most``."""
    step = F.floor(8 * F.log2("n"))  # counts in steps of a ninth, a few hundred in all
    sizes = words.where("n > 0").groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("step")).collect()
    total, lowest = 0, math.inf
    for row in sizes:
        total += row["n"]
        if total > most:
            break
        lowest = row["step"]
    return words.where((F.col("n") > 0) & (step >= F.lit(float(lowest))))


def score_texts(docs: DataFrame, vocabulary: str, head_words: int = 200_000) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``learn``, which tells whether the
    models learn from the row; scores are log10 probabilities.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    counts = word_counts(docs).checkpoint()
    words = scored_words(counts, learned_pieces(counts, ranked_pieces(vocabulary))).checkpoint()
    tokens = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    head = {bytes(row["word"]): (row["base"], row["score"]) for row in frequent_words(words, head_words).collect()}
    shared = spark.sparkContext.broadcast(head)

    schema = "row long, word binary, times long, doc_id long, n_tokens long, head_known long, head_base double, head_score double"
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [pa.int64(), pa.binary(), *[pa.int64()] * 4, pa.float64(), pa.float64()]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value.get
        for batch in batches:
            totals, rare, times, sizes = [], [], [], []
            ids = batch.column("row").to_pylist()
            for row, text in zip(ids, byte_texts(batch.column("text"))):
                tokens = text.lower().split()
                tokens.append(END)
                known, base_score, score, before = 0, 0.0, 0.0, len(rare)
                for word, n in Counter(tokens).items():
                    if found := frequent(word):
                        known += n
                        base_score += n * found[0]
                        score += n * found[1]
                    else:
                        rare.append(word)
                        times.append(n)
                sizes.append(len(rare) - before)
                # No word has a space, so the key of a document's own row meets none in the join below.
                totals.append((row, b" %d" % row, None, None, len(tokens), known, base_score, score))
            columns = [pa.array(c, t) for c, t in zip(zip(*totals), kinds)] if totals else [pa.array([], t) for t in kinds]
            columns[3] = batch.column("doc_id").cast(pa.int64())
            yield pa.record_batch(columns, names=names)
            own = pa.array(np.repeat(np.array(ids, "i8"), sizes))
            yield pa.record_batch([own, pa.array(rare, pa.binary()), pa.array(times, pa.int64()), *[pa.nulls(len(rare), t) for t in kinds[3:]]], names=names)

    parts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(summed, schema)
    added = lambda head, value: F.max(head) + F.coalesce(F.sum(value), F.lit(0))
    return parts.join(words, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_tokens").alias("n_tokens"),
        added("head_known", F.when(F.col("n") > 0, F.col("times"))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        added("head_base", F.col("times") * F.col("base")).alias("base_score"),
        added("head_score", F.col("times") * F.col("score")).alias("score"),
    ).drop("row")


def run_subword_likelihood(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The likelihood of every document, learned from those not held out.

    Vocabularies lie in ``tokenizer_dir``, or else in $TOKENIZER_DIR.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = remainder_is(F.col("doc_id"), 5, 1)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    scored = score_texts(docs.withColumn("learn", ~held_out), path)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
