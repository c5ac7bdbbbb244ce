"""Packing documents into token sequences of a fixed length.

Documents are tokenized in the scan's tasks and cut into pieces of at most one
sequence. Only a small row for each piece moves on: the pieces are dealt into
random groups of bounded size, and every group is packed on its own by first
fit decreasing. A tournament tree over the bins holds the largest room below
each node, so the first bin with enough room is found in logarithmic time.

A null text is empty and packs as its end token alone. Repeated rows are
packed once for each row.
"""

from __future__ import annotations

import math
import os
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlake.llm.texts import byte_texts
from reviewlake.sources.catalog import ensure_checkpoint_dir, read_table

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
VOCABULARY = "word_bpe_49k.json"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordEncoder:
    """Token ids of texts, with each distinct word tokenized once.

    For vocabularies whose tokens never span white space: the ids of a text are
    those of its words, one after the other. ``words`` keeps at most
    ``max_words`` and then begins anew.
    """

    def __init__(self, path: str, max_words: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[bytes, bytes] = {}
        self.max_words = max_words

    def _add(self, word: bytes) -> None:
        head, last = word[:-1], word[-1:]
        if last in b".," and head.isalpha():  # punctuation after a letter is a token of its own
            for part in (head, last):
                if part not in self.words:
                    self._add(part)
            self.words[word] = self.words[head] + self.words[last]
            return
        if word.isalpha() and word.islower():  # plain letters need no splitting
            ids = [token.id for token in self.tokenizer.model.tokenize(word.decode())]
        else:
            ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        self.words[word] = np.array(ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if b"<|" not in text:  # names of special tokens count as written; all else is lower-cased anyway
            text = text.lower()
        words = text.split()
        if len(self.words) > self.max_words:
            self.words.clear()
        for word in set(words).difference(self.words):
            self._add(word)
        return b"".join(map(self.words.__getitem__, words))


def _encoder(path: str) -> WordEncoder:
    """One encoder for each vocabulary and Python worker, kept from task to task."""
    kept = vars(sys).setdefault("_word_encoders", {})
    if path not in kept:
        kept[path] = WordEncoder(path)
    return kept[path]


def token_pieces(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """``PIECES`` rows: every document's ids and its end token, cut at multiples of ``sequence_tokens``.

    ``docs`` has ``doc_id`` and ``text``; ``vocabulary`` is a tokenizer file
    that every executor can read.
    """
    end = np.array([end_token], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), byte_texts(batch.column("text"))):
                ids = encoder.encode(text) + end
                n = len(ids) // 4
                for start in range(0, n, sequence_tokens):
                    piece = ids[4 * start : 4 * (start + sequence_tokens)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), n))
            columns = list(zip(*rows)) if rows else [()] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.mapInArrow(cut, PIECES)


class RoomTree:
    """A tournament tree over bins: each node holds the most room of the bins below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin with room; the bin and the room it had."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        had, found = room[node], node - self.leaves
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found, had


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; the longest are placed first, ties in the order given."""
    bins, offsets = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    tree = RoomTree(len(lengths), capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        bins[i], had = tree.place(int(lengths[i]))
        offsets[i] = capacity - had
    return bins, offsets


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = 20_000, seed: int = 7) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in that sequence.

    Pieces are dealt at random into as many groups as keep about
    ``group_pieces`` in each, whatever document or source they come from.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()  # tokenized once; the random groups below need rows in a fixed order
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    dealt = pieces.withColumn("sequence_id", F.floor(F.rand(seed) * groups))

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), sequence_tokens)
        first = table["sequence_id"].to_numpy() << 32
        return table.drop_columns(["sequence_id"]).append_column("sequence_id", pa.array(first + bins)).append_column("offset", pa.array(offsets))

    return dealt.groupBy("sequence_id").applyInArrow(packed, PIECES + ", sequence_id long, offset long")


def run_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences; vocabularies lie in ``tokenizer_dir``, or else in $TOKENIZER_DIR."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack(token_pieces(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)))
