"""N-best segmentation of text into the pieces of an existing SentencePiece vocabulary.

The lattice of a text has an edge for every vocabulary piece at every place. A
forward Viterbi pass gives the best score up to each place; walking back from
the end, that score is exactly what the rest of a path can still reach, so an
A-star search returns the segmentations in order of score and expands nothing
it need not.

No piece reaches over the start of a word (``▁`` only begins a piece), so the
lattice falls apart into one small lattice for each word. The forward pass also
tells how much a word's second-best way loses. The few words of a text that
lose least are searched, and its best segmentations combined from theirs. Words
are numbered when they are first met and take the forward pass together, a place
at a time; from then on texts are arrays of numbers.

Pieces are scored by log-probabilities that fall with their rank in the
vocabulary, as in natural text. As in the library's own encoding, a text begins
with a space of its own.

Decoding joins the pieces again. Characters that no piece covers are written
as UTF-8 byte pieces, and so are white space other than single spaces and a
literal ``▁``, which makes the round trip exact for every text.
"""

from __future__ import annotations

import math
import os
import re
import sys
from bisect import insort
from collections import Counter
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import chain, islice
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from reviewlake.llm.texts import fresh_name
from reviewlake.sources.catalog import read_table

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
#: Words of fewer characters take the forward pass together.
LONG = 64
RESULT = "array<struct<score: double, ids: array<int>>>"


class CommonPieces:
    """Forward Viterbi pass over many words at once, for words of the vocabulary's most common characters.

    The pieces' beginnings are the states of a table that has a row for each
    state and a column for each character; state 0 goes nowhere.
    """

    def __init__(self, pieces: dict[str, tuple[tuple[int, ...], float]], characters: int = 127):
        counts = Counter(chain.from_iterable(pieces))
        common = [char for char, _ in counts.most_common() if char in pieces and ord(char) < 1 << 16][:characters]
        self.column = np.zeros(1 << 16, "u1")
        self.column[[ord(char) for char in common]] = np.arange(1, len(common) + 1)
        self.spells = re.compile(f" ?[{re.escape(''.join(common))}]{{1,{LONG - 1}}}").fullmatch
        states = {"": 1}
        for piece in pieces:
            if set(piece) <= set(common):
                for end in range(1, len(piece) + 1):
                    states.setdefault(piece[:end], len(states) + 1)
        self.next = np.zeros((len(states) + 1, len(common) + 1), "i4")
        self.id, self.score = np.full(len(states) + 1, -1, "i4"), np.full(len(states) + 1, -inf)
        for name, state in states.items():
            if name:
                self.next[states[name[:-1]], self.column[ord(name[-1])]] = state
            if name in pieces:
                (self.id[state],), self.score[state] = pieces[name]

    def forward(self, words: list[str]) -> list[tuple[float, tuple[int, ...], float]]:
        """Best score and ids of every word, and the loss of its second-best segmentation."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), "i8", len(words))
        rows, longest = np.arange(len(words)), int(lengths.max())
        columns = np.zeros((len(words), longest + 1), "u1")
        columns[np.arange(longest + 1) < lengths[:, None]] = self.column[np.frombuffer("".join(words).encode("utf-16-le"), "<u2")]
        reach, second = np.full((2, longest + 1, len(words)), -inf)
        begin, piece = np.zeros((2, longest + 1, len(words)), "i4")
        reach[0] = 0
        for start in range(longest):
            own, end = rows[lengths > start], start
            state = self.next[1, columns[own, end]]
            while state.any():
                own, state, end = own[state > 0], state[state > 0], end + 1
                whole = self.id[state] >= 0
                at, ids, score = own[whole], self.id[state[whole]], self.score[state[whole]]
                way, other, best = reach[start, at] + score, second[start, at] + score, reach[end, at]
                better = way > best
                second[end, at] = np.where(better, np.maximum(best, other), np.maximum(second[end, at], way))
                at = at[better]
                reach[end, at], begin[end, at], piece[end, at] = way[better], start, ids[better]
                state = self.next[state, columns[own, end]]
        steps, at = [], lengths
        while at.any():
            steps.append(np.where(at > 0, piece[at, rows], -1))
            at = begin[at, rows]
        ids = np.stack(steps[::-1], axis=1)
        spare = (ids < 0).sum(axis=1).tolist()
        score = reach[lengths, rows]
        return [(s, tuple(own[n:]), loss) for s, own, n, loss in zip(score.tolist(), ids.tolist(), spare, (score - second[lengths, rows]).tolist())]


class Numbers(dict):
    """Numbers its keys from 0 in the order they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class PieceVocabulary:
    """Pieces, ids and scores of a SentencePiece model file with byte pieces.

    Words that were met stay known until there are ``max_words``, or until
    their best segmentations have 8 times as many ids; then all are forgotten.
    """

    def __init__(self, path: str, n: int = 4, max_words: int = 500_000):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.n, self.max_words = n, max_words
        self.names = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError(f"{path} has no piece for every byte")
        whole = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        # Pieces of several spaces are left out: runs of spaces are written as bytes.
        # Their scores, like those of other pieces that are never used, are far below all others.
        usable = [i for i in whole if SPACE not in self.names[i][1:] and model.get_score(i) > -1e8]
        total = sum(1 / (rank + 2) for rank in range(len(usable)))
        ranked = enumerate(sorted(usable, key=model.get_score, reverse=True))
        self.pieces = {self.names[i]: ((i,), -math.log((rank + 2) * total)) for rank, i in ranked}
        self.unknown = min(score for _, score in self.pieces.values()) - 10.0
        # Beginnings of pieces map to () unless they are pieces themselves.
        self.begun = dict.fromkeys((name[:end] for name in self.pieces for end in range(1, len(name))), ()) | self.pieces
        self.common = CommonPieces({SPACE: self.alone(SPACE)} | self.pieces)
        self.forget()

    def forget(self) -> None:
        """Start without any known words."""
        self.numbers = Numbers()
        # By number: best score, the loss of the second-best segmentation, and where the best one's ids begin in ``ids`` and how many they are.
        self.scores, self.losses = np.zeros((2, 0))
        self.begins, self.sizes = np.zeros((2, 0), "i8")
        self.ids = np.zeros(0, "i4")
        self.searched: dict[int, list[tuple[float, np.ndarray]]] = {}

    def lattice(self, word: str) -> tuple[list[float], list[list[tuple[float, int, tuple[int, ...]]]]]:
        """Forward Viterbi pass over ``word``.

        For every place, the best score up to it, and the edges that end there
        as (best score through the edge, start, ids). A character without a
        piece of its own becomes its UTF-8 bytes.
        """
        get, size = self.begun.get, len(word)
        reach, ending = [0.0] + [-inf] * size, [[] for _ in range(size + 1)]
        for start, char in enumerate(word):
            here, end = reach[start], start + 1
            piece = get(char) or self.alone(char)
            while piece is not None:
                if piece:
                    ids, score = piece
                    score += here
                    if score > reach[end]:
                        reach[end] = score
                    ending[end].append((score, start, ids))
                if end == size:
                    break
                end += 1
                piece = get(word[start:end])
        return reach, ending

    def search(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of ``word``, best first.

        Every open entry stands for paths that no other entry has, and its loss
        is exactly that of its best path. So no more entries need to stay open
        than segmentations are still wanted, and an entry is followed along the
        best edges to the word's start at once, as nothing could overtake it.
        """
        reach, ending = self.lattice(word)
        # Entries: loss against the best path, order of arrival, place, ids from there to the end as (ids, later).
        queue, found, arrived = [(0.0, 0, len(word), None)], [], 0
        for room in range(self.n - 1, -1, -1):
            if not queue:
                break
            loss, _, at, path = queue.pop(0)
            bound = queue[room - 1][0] if 0 < room <= len(queue) else inf if room else -inf
            while at:
                least, follow = loss + reach[at], None
                for score, start, own in ending[at]:
                    worse = least - score
                    if follow is None and score == reach[at]:
                        follow = start, own
                    elif worse < bound:
                        arrived += 1
                        insort(queue, (worse, arrived, start, (own, path)))
                        if len(queue) >= room:
                            del queue[room:]
                            bound = queue[-1][0]
                at, path = follow[0], (follow[1], path)
            ids = []
            while path:
                own, path = path
                ids += own
            found.append((reach[-1] - loss, tuple(ids)))
        return found

    def numbered(self, parts: list[str]) -> np.ndarray:
        """The numbers of ``parts``, matches of ``WORD``; new ones become known."""
        if len(self.numbers) >= self.max_words or len(self.ids) >= 8 * self.max_words:
            self.forget()
        codes = np.fromiter(map(self.numbers.__getitem__, parts), "i8", len(parts))
        new = list(islice(self.numbers, len(self.scores), None))
        if new:
            together = list(filter(self.common.spells, new))
            found = dict(zip(together, self.common.forward([part.replace(" ", SPACE) for part in together])))
            scores, ids, losses = zip(*[found.get(part) or self.first(part) for part in new])
            sizes = np.fromiter(map(len, ids), "i8", len(ids))
            self.begins = np.append(self.begins, len(self.ids) + sizes.cumsum() - sizes)
            self.sizes = np.append(self.sizes, sizes)
            self.scores, self.losses = np.append(self.scores, scores), np.append(self.losses, losses)
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), "i4", sizes.sum()))
        return codes

    def first(self, part: str) -> tuple[float, tuple[int, ...], float]:
        """Best score and ids of a match of ``WORD``, and the loss of its second-best segmentation.

        White space has one segmentation, its bytes.
        """
        return self.forward(part.replace(" ", SPACE)) if part.strip(PLAIN) else (0.0, self.spelled(part), inf)

    def forward(self, word: str) -> tuple[float, tuple[int, ...], float]:
        """As ``first`` for a word, by a forward Viterbi pass that keeps the two best scores up to every place."""
        get, size = self.begun.get, len(word)
        reach, second, back = [0.0] + [-inf] * size, [-inf] * (size + 1), [None] * (size + 1)
        for start, char in enumerate(word):
            here, other, end = reach[start], second[start], start + 1
            piece = get(char) or self.alone(char)
            while piece is not None:
                if piece:
                    ids, score = piece
                    way, best = here + score, reach[end]
                    if way > best:
                        score += other
                        second[end] = best if best > score else score
                        reach[end], back[end] = way, (start, ids)
                    elif way > second[end]:
                        second[end] = way
                if end == size:
                    break
                end += 1
                piece = get(word[start:end])
        parts, at = [], size
        while at:
            at, ids = back[at]
            parts.append(ids)
        return reach[size], tuple(chain.from_iterable(reversed(parts))), reach[size] - second[size]

    def alone(self, char: str) -> tuple[tuple[int, ...], float]:
        """The edge of a character without a piece of its own, kept for the next time."""
        self.begun[char] = self.spelled(char.replace(SPACE, " ")), self.unknown
        return self.begun[char]

    def spelled(self, text: str) -> tuple[int, ...]:
        return tuple(self.bytes[b] for b in text.encode("utf-8"))

    def encode(self, texts: list[str | None]) -> list[list[tuple[float, np.ndarray]] | None]:
        """The ``n`` best segmentations of each whole text as (score, ids), best first; None for None."""
        split = [WORD.findall(" " + text) if text else [] for text in texts]
        parts = list(chain.from_iterable(split))
        codes = self.numbered(parts)
        sizes = self.sizes[codes]
        starts = np.append(0, sizes.cumsum())
        ids = self.ids[np.repeat(self.begins[codes] - starts[:-1], sizes) + np.arange(starts[-1])]
        scores, losses = self.scores[codes], self.losses[codes]

        def options(word: int) -> list[tuple[float, np.ndarray]]:
            code = int(codes[word])
            if code not in self.searched:
                self.searched[code] = [(score, np.array(own, "i4")) for score, own in self.search(parts[word].replace(" ", SPACE))]
            return self.searched[code]

        found, begin = [], 0
        for text, own in zip(texts, split):
            end, ways = begin + len(own), []
            for score, departures in combined(scores[begin:end], losses[begin:end], self.n, lambda i: options(begin + i)):
                pieces, at = [], starts[begin]
                for i, rank in sorted(departures):
                    pieces += ids[at : starts[begin + i]], options(begin + i)[rank][1]
                    at = starts[begin + i + 1]
                ways.append((score, np.concatenate([*pieces, ids[at : starts[end]]])))
            found.append(None if text is None else ways)
            begin = end
        return found

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode`` was given."""
        spelled = {i: bytes([b]) for b, i in self.bytes.items()}
        return b"".join(spelled.get(i) or self.names[i].replace(SPACE, " ").encode() for i in ids).decode("utf-8", "surrogatepass")[1:]


#: A word with the one space before it, or white space and ``▁`` to be written as bytes.
PLAIN = " \t\n\x0b\x0c\r▁"
WORD = re.compile(r" ?[^ \t\n\x0b\x0c\r▁]+|[ \t\n\x0b\x0c\r▁]+?(?= ?[^ \t\n\x0b\x0c\r▁]|$)", re.S)


def combined(scores: np.ndarray, losses: np.ndarray, n: int, search: Callable[[int], list[tuple]]) -> list[tuple[float, tuple[tuple[int, int], ...]]]:
    """The ``n`` best ways to take one segmentation of every word, as (score, departures).

    Each word has its best score and the loss of its second-best segmentation;
    ``search(i)`` lists the best ones of word ``i``. A way takes the best one of
    every word but for its departures, pairs of a word and the place of its
    segmentation in that list. At most ``n`` - 1 words can depart from their
    best, and only those that lose least by it, so only these are searched;
    their choices are taken in order of loss.
    """
    base = float(scores.sum())
    nearest = np.argpartition(losses, n - 2)[: n - 1] if len(losses) >= n > 1 else np.arange(len(losses) if n > 1 else 0)
    departing = [i for i in nearest[np.argsort(losses[nearest])].tolist() if losses[i] < inf]
    choices = [[score for score, _ in search(i)] for i in departing]
    # A state takes option ``rank`` of word ``departing[at]``; words after it keep their best. ``taken`` holds the earlier departures.
    results, queue = [(base, ())], []
    cost = lambda at, rank: choices[at][0] - choices[at][rank]
    if departing:
        queue.append((cost(0, 1), 0, 1, ()))
    while queue and len(results) < n:
        loss, at, rank, taken = heappop(queue)
        results.append((base - loss, (*taken, (departing[at], rank))))
        if rank + 1 < len(choices[at]):
            heappush(queue, (loss - cost(at, rank) + cost(at, rank + 1), at, rank + 1, taken))
        if at + 1 < len(departing):
            heappush(queue, (loss + cost(at + 1, 1), at + 1, 1, (*taken, (departing[at], rank))))
            if rank == 1:
                heappush(queue, (loss - cost(at, 1) + cost(at + 1, 1), at + 1, 1, taken))
    return results


def _vocabulary(path: str, n: int) -> PieceVocabulary:
    """One vocabulary for each file, ``n`` and Python worker, kept from task to task."""
    kept = vars(sys).setdefault("_piece_vocabularies", {})
    if (path, n) not in kept:
        kept[path, n] = PieceVocabulary(path, n)
    return kept[path, n]


def encode(docs: DataFrame, vocabulary: str, n: int = 4, flush_bytes: int = 2_000_000) -> DataFrame:
    """``docs`` with ``segmentations`` of its ``text``: up to ``n``, best first, as structs of score and ids.

    A null text gives null, an empty one a single segmentation without ids.
    A column of that name stays, and the new one gets an underscore.
    ``vocabulary`` is a model file that every executor can read. Rows are
    encoded and leave the task about ``flush_bytes`` of text at a time. Equal
    rows are encoded each; segmentations with equal scores come in any order.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _vocabulary(vocabulary, n)
        for batch in batches:
            texts = batch.column(place)
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().cumsum()
            begin = 0
            while begin < len(texts):
                # About as many rows at a time as have so many bytes, and at least one.
                end = max(int(np.searchsorted(sizes, flush_bytes + (sizes[begin - 1] if begin else 0), "right")), begin + 1)
                yield joined(batch.slice(begin, end - begin), own.encode(texts[begin:end].to_pylist()))
                begin = end

    def joined(rows: pa.RecordBatch, found: list) -> pa.RecordBatch:
        ways = [way for text in found for way in text or ()]
        ids = pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum([len(ids) for _, ids in ways])]).astype("int32"),
            np.concatenate([np.zeros(0, "int32"), *[ids for _, ids in ways]]),
        )
        offsets = pa.array(np.cumsum([0, *[len(text or ()) for text in found]]), pa.int32(), mask=np.array([*[text is None for text in found], False]))
        segmentations = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array([s for s, _ in ways], pa.float64()), ids], ["score", "ids"]))
        return pa.RecordBatch.from_arrays([*rows.columns, segmentations], names=names)

    names = [*docs.columns, fresh_name(docs, "segmentations")]
    place = docs.columns.index("text")
    return docs.mapInArrow(encoded, T.StructType([*docs.schema.fields, T.StructField(names[-1], T.DataType.fromDDL(RESULT))]))


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of one segmentation's ids; null for null."""

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = _vocabulary(vocabulary, 4)
        for batch in batches:
            yield pa.array([None if x is None else own.decode(x) for x in batch.to_pylist()], pa.string())

    return F.arrow_udf(decoded, "string")(ids)


def run_nbest_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The four best segmentations of every document; vocabularies lie in ``tokenizer_dir``, or else in $TOKENIZER_DIR."""
    docs = read_table(spark, data_dir, "documents")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode(docs.select("doc_id", "text"), path).drop("text")
