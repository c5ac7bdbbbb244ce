"""Collocations: phrases whose words belong together, mined from a whole corpus.

Words are counted first, and the frequent ones numbered. Longer phrases are
mined by the partition scheme of Savasere, Omiecinski and Navathe. A phrase that
occurs ``min_count`` times over ``shards`` shards occurs at least
``min_count / shards`` times in one of them. So each shard is mined at that
lower support, and one more pass counts the candidates exactly. Candidates are
the phrases frequent in any shard, less those that cannot reach ``min_count``
even if every other shard has them just below its support. Shorter phrases are
mined first: a phrase can be frequent only if the phrases within it are.

The last pass counts a phrase of two words or more as the numbers of its words. Every task adds up
the phrases of a stretch of text and sends them packed, by ranges of their
hashes; another task adds up a range. So the rows sent grow with the text,
however many more phrases become frequent in a larger corpus.

Candidates are kept as bits of a filter of fixed size, which all tasks get. A
false hit in it costs some counting and changes nothing: shards count hashes,
but the last pass counts the phrases themselves.

A language is a corpus of its own; null counts as ``und``. A null text is
empty, and equal rows count each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.texts import byte_texts
from reviewlake.sources.catalog import ensure_checkpoint_dir, read_table

#: A-Z to lower case, tab to space, and every character that ends a piece of text to a line break.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
LONGEST = 4
#: Bits of a phrase's hash that shards count by; the phrase's length comes above them.
HASH_BITS = 36
#: Keys that differ in these lowest bits alone leave a task in one row; at most 24, three bytes.
RANGE_BITS = 22
#: Ranges of hashes by which numbered phrases are added up; a task holds one range at a time.
PHRASE_RANGES = 1 << 13


class Words:
    """The words of some texts of one language, in order.

    ``codes`` numbers each word, ``spelled`` lists the words by number, and
    ``room`` tells how many words are left in the piece of text, from each on.
    """

    def __init__(self, texts: list[bytes], lang: str):
        data = b"\n".join(texts).translate(PLAIN).replace(b"\n", b" \n ")
        found = pc.split_pattern(pa.array([data], pa.large_binary()), b" ").flatten().dictionary_encode()
        codes, self.spelled = found.indices.to_numpy().astype("i8"), found.dictionary
        spelled = self.spelled.to_pylist()
        codes = codes[codes != (spelled.index(b"") if b"" in spelled else -1)]
        breaks = codes == (spelled.index(b"\n") if b"\n" in spelled else -1)
        ends = np.append(np.flatnonzero(breaks), len(codes))
        room = np.repeat(ends, np.diff(ends, prepend=-1))[: len(codes)] - np.arange(len(codes))
        self.codes, self.room, self.lang = codes[~breaks], room[~breaks], lang

    @cached_property
    def hashes(self) -> np.ndarray:
        seed = xxhash.xxh32_intdigest(self.lang)
        return np.array([xxhash.xxh3_64_intdigest(word, seed) for word in self.spelled.to_pylist()], "u8")[self.codes]

    def phrase_hashes(self, length: int) -> np.ndarray:
        """A hash of the ``length`` words from each word on, where there are as many."""
        size = max(len(self.codes) - length + 1, 0)
        found = self.hashes[:size]
        for i in range(1, length):
            found = (found ^ (found >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + self.hashes[i : size + i]
        return found

    def frequent(self, length: int, filters: dict[int, np.ndarray]) -> np.ndarray:
        """Where a phrase of ``length`` words begins whose parts all pass the ``filters``, which may lack the greatest lengths."""
        size = max(len(self.codes) - length + 1, 0)
        passed = self.room[:size] >= length
        part = min(length, max(filters, default=0))
        if part:
            hit = passes(filters[part], self.phrase_hashes(part))
            for i in range(length - part + 1):
                passed &= hit[i : size + i]
        return np.flatnonzero(passed)

    def numbers(self, known: pa.Array) -> np.ndarray:
        """The place of each word in ``known``, from 1 on; 0 if it is not there."""
        return pc.fill_null(pc.index_in(self.spelled, known), -1).to_numpy()[self.codes] + 1


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit set in ``bitmap``, an array of 64-bit words whose number is a power of 2."""
    places = hashes >> np.uint64(64 - (64 * len(bitmap)).bit_length() + 1)
    return (bitmap[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) == 1


def by_language(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[tuple[str, Words]]:
    """The words of about ``chunk_bytes`` of text of a language at a time."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for text, lang in zip(byte_texts(batch.column("text")), batch.column("lang").to_pylist()):
            waiting.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text) + 1
            if sum(sizes.values()) >= chunk_bytes:
                largest = max(sizes, key=sizes.get)
                del sizes[largest]
                yield largest, Words(waiting.pop(largest), largest)
    for lang, texts in waiting.items():
        yield lang, Words(texts, lang)


def added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` in order, with the sum of the ``counts`` of each."""
    every, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every, n = every[order], n[order]
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1])[: len(every)])
    return every[first], np.add.reduceat(n, first) if len(n) else n


def packed(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Ordered ``keys`` and their ``counts``, a row for each range of keys: three bytes a key and eight a count, mostly zeros."""
    ranges = keys >> RANGE_BITS
    first = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1])[: len(keys)])
    ends = np.append(first, len(keys))
    lowest = (keys & ((1 << RANGE_BITS) - 1)).astype("<i8").view("u1").reshape(-1, 8)[:, :3]
    column = lambda data, size: pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((ends * size).astype("i4")), pa.py_buffer(data.tobytes())])
    return pa.record_batch([pa.array(ranges[first]), column(lowest, 3), column(counts.astype("<i8"), 8)], names=["range", "keys", "counts"])


def unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of rows that ``packed`` made."""
    ranges, keys, counts = batch.columns
    lowest = np.frombuffer(b"".join(keys.to_pylist()), "u1").reshape(-1, 3).astype("i8")
    upper = np.repeat(ranges.to_numpy() << RANGE_BITS, pc.binary_length(keys).to_numpy() // 3)
    return upper + lowest[:, 0] + (lowest[:, 1] << 8) + (lowest[:, 2] << 16), np.frombuffer(b"".join(counts.to_pylist()), "<i8")


def mine_shards(
    docs: DataFrame, lengths: Sequence[int], filters: dict[int, np.ndarray], shards: int, min_count: int, filter_bits: int, chunk_bytes: int, flush_rows: int = 3_000_000
) -> dict[int, np.ndarray]:
    """``filters`` and those of the phrases of ``lengths`` words that are frequent in some shard.

    A shard is what every ``shards``-th task reads, so each task counts for one.
    Most phrases occur once in a task, so their hashes travel packed, and a task
    adds up one range of them after the other, for each shard. Phrases that then
    cannot have ``min_count`` in all are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        keys, counts = [], []
        for _, words in by_language(batches, chunk_bytes):
            for length in lengths:
                hashes = words.phrase_hashes(length)[words.frequent(length, shared.value)] >> np.uint64(64 - HASH_BITS)
                found, n = np.unique(hashes, return_counts=True)
                keys.append(found.view("i8") + (length << HASH_BITS))
                counts.append(n)
            if sum(map(len, keys)) >= flush_rows:
                yield of_shard(packed(*added(keys, counts)), shard)
                keys, counts = [], []
        if keys:
            yield of_shard(packed(*added(keys, counts)), shard)

    def of_shard(rows: pa.RecordBatch, shard: int) -> pa.RecordBatch:
        return rows.append_column("shard", pa.array(np.full(len(rows), shard)))

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros((2, 0), "i8")
        for batch in batches:
            more, n = unpacked(batch.select(["range", "keys", "counts"]))
            shard = np.repeat(batch.column("shard").to_numpy(), pc.binary_length(batch.column("keys")).to_numpy() // 3)
            keys, counts = added([keys, more * shards + shard], [counts, n])
            # The next batch may go on with the last range.
            done = np.searchsorted(keys, (batch.column("range")[-1].as_py() << RANGE_BITS) * shards) if len(batch) else 0
            yield filter_words(candidates(keys[:done], counts[:done]))
            keys, counts = keys[done:], counts[done:]
        yield filter_words(candidates(keys, counts))

    def candidates(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The phrases frequent in some shard that can reach ``min_count`` if each other shard has ``least - 1``."""
        frequent = counts >= least
        phrases, above = added([keys[frequent] // shards], [counts[frequent] - (least - 1)])
        return phrases[above + shards * (least - 1) >= min_count]

    def filter_words(keys: np.ndarray) -> pa.RecordBatch:
        """The bits of ``keys``, put together by their 64-bit words."""
        place = (keys & ((1 << HASH_BITS) - 1)) >> (HASH_BITS - filter_bits.bit_length() + 1)
        length, word, bits = keys >> HASH_BITS, place >> 6, np.uint64(1) << (place & 63).astype("u8")
        first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (length[1:] != length[:-1]))[: len(keys)])
        bits = np.bitwise_or.reduceat(bits, first) if len(bits) else bits
        return pa.record_batch([pa.array(length[first]), pa.array(word[first]), pa.array(bits.view("i8"))], names=["length", "word", "bits"])

    least = -(-min_count // shards)
    found = docs.mapInArrow(counted, "range long, keys binary, counts binary, shard long").repartition("range").sortWithinPartitions("range")
    # At most one row for each 64 bits of the filter, whatever the corpus.
    words = found.mapInArrow(frequent, "length long, word long, bits long").groupBy("length", "word").agg(F.bit_or("bits").alias("bits")).toArrow()
    found_lengths = words.column("length").to_numpy()
    new = {length: np.zeros(filter_bits // 64, "u8") for length in lengths}
    for length in lengths:
        own = words.filter(pa.array(found_lengths == length))
        new[length][own.column("word").to_numpy()] = own.column("bits").to_numpy().view("u8")
    return filters | new


def frequent_words(docs: DataFrame, min_count: int, chunk_bytes: int, flush_rows: int = 500_000) -> DataFrame:
    """(lang, word, n) for the words that ``docs`` have ``min_count`` times or more; an empty word counts all of its language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for lang, words in by_language(batches, chunk_bytes):
            n = np.bincount(words.codes, minlength=len(words.spelled))
            there = np.flatnonzero(n)
            spelled = pa.concat_arrays([words.spelled.take(pa.array(there)), pa.array([b""], pa.large_binary())])
            same = pa.array([lang] * len(spelled), pa.string())
            waiting.append(pa.table([same, spelled.cast(pa.binary()).cast(pa.string()), pa.array(np.append(n[there], len(words.codes)))], names=["lang", "word", "n"]))
            rows += len(spelled)
            if rows >= flush_rows:
                yield from summed(waiting)
                waiting, rows = [], 0
        if waiting:
            yield from summed(waiting)

    def summed(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        """Counts of several chunks put together before they leave the task."""
        every = pa.concat_tables(tables).group_by(["lang", "word"], use_threads=False).aggregate([("n", "sum")])
        return every.select(["lang", "word", "n_sum"]).rename_columns(["lang", "word", "n"]).to_batches()

    counts = docs.mapInArrow(counted, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= min_count) | (F.col("word") == ""))


def word_filter(vocabulary: pa.Table, filter_bits: int) -> np.ndarray:
    """The filter of the words of ``vocabulary``, as ``passes`` reads it."""
    seeds = {lang: xxhash.xxh32_intdigest(lang) for lang in vocabulary.column("lang").unique().to_pylist()}
    pairs = zip(vocabulary.column("word").to_pylist(), vocabulary.column("lang").to_pylist())
    places = np.array([xxhash.xxh3_64_intdigest(word, seeds[lang]) for word, lang in pairs], "u8") >> np.uint64(64 - filter_bits.bit_length() + 1)
    bitmap = np.zeros(filter_bits // 64, "u8")
    np.bitwise_or.at(bitmap, places >> np.uint64(6), np.uint64(1) << (places & np.uint64(63)))
    return bitmap


def add_up(phrases: np.ndarray) -> np.ndarray:
    """The distinct phrases among the columns of ``phrases``: two rows with the numbers of up to four words, and one with counts, which are added up."""
    table = pa.table(list(phrases), names=["first", "last", "n"]).group_by(["first", "last"], use_threads=False).aggregate([("n", "sum")])
    return np.stack([table.column(name).to_numpy() for name in ("first", "last", "n_sum")])


def by_ranges(phrases: np.ndarray) -> pa.RecordBatch:
    """The columns of ``phrases`` compressed, a row for each range of their hashes."""
    first, last = phrases[:2].view("u8")
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) ^ (last + (first >> np.uint64(29)))) * np.uint64(0xBF58476D1CE4E5B9)
    ranges = (mixed >> np.uint64(40)).astype("i4") % PHRASE_RANGES
    order = np.argsort(ranges.astype("u2"), kind="stable")
    found, starts = np.unique(ranges[order], return_index=True)
    # Bytes of the same place stand together, since most are zeros.
    data = np.ascontiguousarray(phrases.T[order]).view("u1")
    rows = [pa.compress(data[i:j].T.tobytes(), "zstd", asbytes=True) for i, j in zip(starts, np.append(starts[1:], len(order)))]
    return pa.record_batch([pa.array(found), pa.array(np.diff(starts, append=len(order))), pa.array(rows, pa.binary())], names=["range", "size", "phrases"])


def from_ranges(rows: pa.Table) -> np.ndarray:
    """The phrases of rows that ``by_ranges`` made."""
    pairs = zip(rows.column("phrases").to_pylist(), rows.column("size").to_pylist())
    data = [np.frombuffer(pa.decompress(row, 24 * size, "zstd", asbytes=True), "u1").reshape(24, size) for row, size in pairs]
    return np.ascontiguousarray(np.concatenate(data, axis=1).T).view("i8").T


def count_phrases(
    docs: DataFrame, min_count: int = 30, shards: int = 5, filter_bits: int = 1 << 26, chunk_bytes: int = 4_000_000, flush_rows: int = 1_500_000
) -> DataFrame:
    """(lang, words, phrase, n): exact counts of the phrases of up to four words that ``docs`` (text, lang) have ``min_count`` times or more.

    The row with 0 words counts all words of its language, however few.
    """
    docs = docs.select(F.col("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    ensure_checkpoint_dir(docs.sparkSession)
    single = frequent_words(docs, min_count, chunk_bytes).checkpoint()
    vocabulary = single.select("lang", "word").toArrow().combine_chunks()
    filters = {1: word_filter(vocabulary, filter_bits)}
    for lengths in ([2], [3, 4]):
        filters = mine_shards(docs, lengths, filters, shards, min_count, filter_bits, chunk_bytes)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, filters))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, filters = shared.value
        known: dict[str, tuple[np.ndarray, pa.Array]] = {}
        waiting, rows = [], 0
        for lang, words in by_language(batches, chunk_bytes):
            if lang not in known:
                own = np.flatnonzero(pc.equal(vocabulary.column("lang"), lang).to_numpy())
                spelled = vocabulary.column("word").take(pa.array(own)).combine_chunks()
                known[lang] = np.append(0, own + 1), spelled.cast(pa.binary()).cast(pa.large_binary())
            own, spelled = known[lang]
            numbers = own[words.numbers(spelled)]
            for length in range(2, LONGEST + 1):
                places = words.frequent(length, filters)
                for i in range(length):
                    places = places[numbers[places + i] > 0]
                four = [numbers[places + i] if i < length else 0 for i in range(LONGEST)]
                waiting.append(np.stack(np.broadcast_arrays(four[0] << 32 | four[1], four[2] << 32 | four[3], 1)))
                rows += len(places)
            if rows >= flush_rows:
                yield by_ranges(add_up(np.concatenate(waiting, axis=1)))
                waiting, rows = [], 0
        if rows:
            yield by_ranges(add_up(np.concatenate(waiting, axis=1)))

    def spelled(rows: pa.Table) -> pa.Table:
        """The frequent phrases of a range."""
        vocabulary, _ = shared.value
        first, last, n = add_up(from_ranges(rows))
        numbers = np.stack([first >> 32, first & 0xFFFFFFFF, last >> 32, last & 0xFFFFFFFF])
        numbers, n = numbers[:, n >= min_count], n[n >= min_count]
        words = [vocabulary.column("word").take(pa.array(own - 1, mask=own == 0)) for own in numbers]
        phrase = pc.binary_join_element_wise(*words, " ", null_handling="skip")
        length = (numbers > 0).sum(axis=0).astype("i4")
        return pa.table([vocabulary.column("lang").take(pa.array(numbers[0] - 1)), pa.array(length), phrase, pa.array(n)], names=["lang", "words", "phrase", "n"])

    found = docs.mapInArrow(counted, "range int, size long, phrases binary")
    longer = found.groupBy("range").applyInArrow(spelled, "lang string, words int, phrase string, n long")
    return single.select("lang", F.when(F.col("word") == "", 0).otherwise(1).alias("words"), F.col("word").alias("phrase"), "n").unionAll(longer)


def part(phrase: Column, first: Column, words: Column) -> Column:
    """``words`` words of ``phrase``, from number ``first`` on, which counts from 0."""
    return F.array_join(F.slice(F.split(phrase, " "), first + 1, words), " ")


def score_phrases(counts: DataFrame, covered_percent: int = 80) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) for the phrases of two words or more of ``counts``, as ``count_phrases`` returns them.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut where they
    hold together least, the first such cut in case of a tie. The score is two
    million times ``a / (l + r)``, rounded down. Phrases are left out if some
    longer one that contains them has ``covered_percent`` of their count.
    """
    phrases = counts.where("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"))
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = phrases.select("*", cut).withColumns(
        {"left": part(F.col("phrase"), F.lit(0), F.col("cut")), "right": part(F.col("phrase"), F.col("cut"), F.col("words") - F.col("cut"))}
    )
    known = counts.where("words >= 1")
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("(2000000BD * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")  # more than 64 bits on the way
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")

    spans = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(0, words - m), i -> struct(i as first, m as size))))")
    inner = phrases.where("words > 2").select("lang", "phrase", "a", F.explode(spans).alias("span"))
    longer = inner.select("lang", part(F.col("phrase"), F.col("span")["first"], F.col("span")["size"]).alias("phrase"), F.col("a").alias("longer"))
    covered = scored.join(longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left")
    ratio = lambda name, factor: F.col(name).cast("decimal(20,0)") * factor
    kept = covered.where(F.col("longer").isNull() | (ratio("longer", 100) < ratio("a", covered_percent)))
    totals = counts.where("words = 0").select("lang", F.col("n"))
    return kept.join(totals, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def best_phrases(scored: DataFrame, most: int = 2000, parts: int = 64) -> DataFrame:
    """The first ``most`` phrases of each language, with their ``rank``: by score, then count, then spelling.

    Each language is ranked in ``parts`` parts first, so that no task sorts all of it.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    first = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order))
    leading = scored.withColumn("rank", first).where(F.col("rank") <= most)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return leading.withColumn("rank", rank).where(F.col("rank") <= most)


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of every language of the documents."""
    ensure_checkpoint_dir(spark)
    counts = count_phrases(read_table(spark, data_dir, "documents")).checkpoint()
    return best_phrases(score_phrases(counts)).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
