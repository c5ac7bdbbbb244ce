"""The text operators against brute-force versions, on small tables with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlake.llm import components, language_id, line_crf, line_dedup, merkle, nbest_pieces, packing, quality_rules, simhash, subword_model, url_filter

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, row string, found string, runs string"
WORDS = "the old river and a small house of stone by light that was near this tree with green leaves on it".split()


def prose(seed: int, words: int, line: int = 12) -> str:
    chosen = random.Random(seed).choices(WORDS, k=words)
    numbered = [f"{word}{seed % 97}x{i}" if i % 3 == 0 else word for i, word in enumerate(chosen)]
    return "\n".join(" ".join(numbered[i : i + line]) + "." for i in range(0, words, line))


TEXTS = [prose(1, 90), prose(2, 120), prose(2, 120), None, "", " \n\t ", "x", "Wort für Wort, 日本", prose(3, 6000), "a b c a b c a b c", "\u00a0 # $ | <\x0b> a\r\nb"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "r", None, "z") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, prose(1, 90), None, None, None), rows[1]], SCHEMA).coalesce(2)


def test_quality_measures(docs):
    for row in docs.select("text", quality_rules.judged(F.col("text")).alias("m")).collect():
        words = (row["text"] or "").encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else set()
        lines = [line for line in (row["text"] or "").split("\n") if line.encode().split()]
        expected = (len(words), sum(len(w.decode()) for w in words), sum((row["text"] or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row["m"])[:5] == expected


def test_language_is_told_and_odd_texts_are_undetermined(spark):
    german = "der hund und die katze gehen nicht durch den wald und sehen einen baum"
    english = "the dog and the cat do not walk through the wood and they see a tree"
    rows = [(i, (german if i % 2 else english) + f" {i}", "de" if i % 2 else "en") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language_id.learn_dictionaries(table)
    odd = spark.createDataFrame([("die katze und der hund sehen den wald", "de"), ("the cat and the dog see the wood", "en"), (None, "und"), ("12 !", "und"), ("", "und")], "text string, want string")
    for row in odd.select("want", language_id.predict_language(odd["text"], learned).alias("p")).collect():
        assert row["p"]["lang_pred"] == row["want"] and 0 <= row["p"]["score"] <= 1
    assert language_id.learn_dictionaries(table.limit(0)) == {}


def test_best_segmentations_and_round_trip(docs):
    path = os.path.join(TOKENIZERS, nbest_pieces.VOCABULARY)
    own = nbest_pieces.PieceVocabulary(path, 4)
    alone = lambda part: own.unknown if len(part) == 1 else None
    for word in ("▁river", "▁greenleaves", "x", "▁日本é"):
        edge = lambda part: own.pieces[part][1] if part in own.pieces else alone(part)
        ways = lambda rest: [0.0] if not rest else [edge(rest[:i]) + later for i in range(1, len(rest) + 1) if edge(rest[:i]) is not None for later in ways(rest[i:])]
        assert [score for score, _ in own.search(word)] == pytest.approx(sorted(ways(word), reverse=True)[:4])
        best, ids, loss = own.forward(word)
        assert (best, ids) == own.search(word)[0] and best - loss == (own.search(word) + [(-np.inf,)])[1][0]
    lists = [[(-float(loss), (i,)) for loss in sorted(losses)] for i, losses in enumerate([[0, 1, 5], [0, 1], [2], [0, 3]])]
    firsts = np.array([options[0][0] for options in lists])
    losses = np.array([options[0][0] - options[1][0] if options[1:] else np.inf for options in lists])
    sums = sorted((sum(score for score, _ in choice) for choice in product(*lists)), reverse=True)
    ways = nbest_pieces.combined(firsts, losses, 4, lists.__getitem__)
    assert [score for score, _ in ways] == sums[:4]
    assert [sum(options[dict(departures).get(i, 0)][0] for i, options in enumerate(lists)) for _, departures in ways] == sums[:4]
    texts = ["the old river", None, "", "the river the river", "日本 é"]
    assert own.encode(texts)[1] is None and [len(ids) for _, ids in own.encode(texts)[2]] == [0]
    few = nbest_pieces.PieceVocabulary(path, 4, max_words=1)
    for text, found in zip(texts, own.encode(texts)):
        again = few.encode([text])[0]
        assert text is None or [(score, ids.tolist()) for score, ids in again] == [(score, ids.tolist()) for score, ids in found]
    coded = nbest_pieces.encode(docs.withColumn("Segmentations", F.lit("own")), path, flush_bytes=500).withColumnRenamed("segmentations_", "ways")
    back = coded.select("text", nbest_pieces.decode(F.col("ways")[0]["ids"], path).alias("first"), nbest_pieces.decode(F.element_at("ways", -1)["ids"], path).alias("last"))
    assert all(row["text"] == row["first"] == row["last"] for row in back.collect())


def test_packing_holds_every_id_once(docs):
    path = os.path.join(TOKENIZERS, packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack(packing.token_pieces(docs.select("doc_id", "text"), path)).toPandas()
    for doc_id, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = packed[packed.doc_id == doc_id].drop_duplicates("start").sort_values("start")
        assert pieces.ids_crc32.tolist() == [zlib.crc32(ids[i : i + 2048].tobytes()) for i in range(0, len(ids), 2048)]
    ordered = packed.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 2048


def test_simhash_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40, "u8")
    prints = np.unique(np.concatenate([base, *[base ^ (np.uint64(1) << rng.integers(0, 64, 40, "u8")) ^ (np.uint64(1) << rng.integers(0, 64, 40, "u8")) for _ in range(8)]]))
    links = simhash.near_links(spark.createDataFrame([(int(p),) for p in prints.view("i8")], "print long"), 4, block_prints=3)
    parent = {int(p): int(p) for p in prints}

    def root(parent, x):
        while parent[x] != x:
            x = parent[x]
        return x

    found = dict(parent)
    for a, b in np.array(links.collect(), "i8").reshape(-1, 2).view("u8").tolist():
        assert (a ^ b).bit_count() <= 4
        found[root(found, a)] = root(found, b)
    for i, a in enumerate(parent):
        for b in list(parent)[i + 1 :]:
            if (a ^ b).bit_count() <= 4:
                parent[root(parent, a)] = root(parent, b)
    partition = lambda p: {frozenset(x for x in p if root(p, x) == r) for r in {root(p, x) for x in p}}
    assert partition(parent) == partition(found)


@pytest.mark.parametrize("edges", [[(1, 4), (4, 3), (3, 5), (5, 2)], [(i * 37 % 101, (i + 1) * 37 % 101) for i in range(100)]])
def test_chains_are_one_component(spark, edges):
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(map(tuple, found)) == [(node, min(nodes)) for node in sorted(nodes - {min(nodes)})]


def test_one_of_each_group_stays(docs):
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 1, 3, 6, 7, 8, 9, 10]


def test_repeated_runs_go_and_first_ones_stay(spark, docs):
    passage = prose(9, 60)
    rows = [(1, "own start\n" + passage + "\nown end"), (2, "other start\n" + passage), (3, passage), (4, None), (5, "own start"), (None, "last\n" + passage)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {row["doc_id"]: row["text"] for row in line_dedup.remove_repeated_runs(table).collect()}
    assert found == {1: rows[0][1], 2: "other start", 3: "", 4: None, 5: "own start", None: "last"}
    assert line_dedup.remove_repeated_runs(docs).count() == docs.count()


def test_repeats_are_found_in_one_reading_of_the_texts(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(text: str) -> str:
        read.add(1)
        return text

    lines = "\n".join(f"line {i} " + "word " * 12 for i in range(8))
    table = spark.createDataFrame([(i, lines) for i in range(20)], "id long, text string")
    found = line_dedup.repeated_runs(table.select("id", F.udf(counted, "string")("text").alias("text"))).collect()
    assert {row["id"] for row in found} == set(range(1, 20))
    assert read.value == 20


def test_copies_of_edited_copies_go_whole(spark):
    rows, kept = [], {}
    for i in range(0, 60, 3):
        start, end = prose(i, 60, 60), prose(i + 1, 60, 60)
        edited = f"{start}\nnew words in line {i}\n{end}"
        rows += [(i, f"{start}\nold words in line {i}\n{end}"), (i + 1, edited), (i + 2, edited)]
        kept |= {i: rows[-3][1], i + 1: f"new words in line {i}", i + 2: ""}
    found = line_dedup.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {row["doc_id"]: row["text"] for row in found} == kept


def test_every_line_of_a_long_repeat_goes(spark):
    chosen = random.Random(5)
    pool = [prose(i, chosen.choice([3, 9, 14, 30, 45]), 99) for i in range(12)]
    texts = [[chosen.choice(pool)] for _ in range(60)]
    for text in texts:
        while len(text) < 12:
            source = chosen.choice(texts)
            at = chosen.randrange(len(source))
            text += source[at : at + 5] if chosen.random() < 0.7 else [chosen.choice(pool)]
    words = lambda lines: sum(len(line.split()) for line in lines)

    def repeated(least: int) -> list[set[int]]:
        """Lines of each text in a run of at least so many words that begins earlier too."""
        gone = [set() for _ in texts]
        for i, text in enumerate(texts):
            for j, other in enumerate(texts[: i + 1]):
                for a, b in product(range(len(text)), range(len(other))):
                    n = 0
                    while (j, b) < (i, a) and a + n < len(text) and b + n < len(other) and text[a + n] == other[b + n]:
                        n += 1
                    if n and words(text[a : a + n]) >= least:
                        gone[i] |= set(range(a, a + n))
        return gone

    table = spark.createDataFrame([(i, "\n".join(text)) for i, text in enumerate(texts)], "id long, text string").coalesce(1)
    found = {row["id"]: {line for run in row["runs"] for line in range(run["start"], run["stop"])} for row in line_dedup.repeated_runs(table).collect()}
    for i, (sure, possible) in enumerate(zip(repeated(50), repeated(40))):
        assert sure <= found.get(i, set()) <= possible


def test_fingerprints_tell_equal_and_alike_texts(spark):
    text, edited, other = prose(1, 400), prose(1, 400).replace("1x9 ", "1x9 and more "), prose(2, 400)
    rows = [(text, text, other), (text, edited, text), (None, "", None), ("", " ", "x"), ("a b c", "a b c d", "z")]
    table = spark.createDataFrame(rows, "text string, edited string, other string")
    found = [row["f"] for row in table.select(merkle.compare(F.col("text"), F.col("edited"), merkle.leaf_sample(F.coalesce("other", F.lit("")))).alias("f")).collect()]
    leaves = lambda code: {code[i : i + 8] for i in range(64, len(code), 8)}
    for (text, edited, _), row in zip(rows, found):
        a, b = leaves(row["fingerprint"]), leaves(row["edited_fingerprint"])
        both = set(sorted(a | b)[:64])
        assert (row["fingerprint"] == row["edited_fingerprint"]) == ((text or "") == edited)
        assert row["near_edited"] == len(both & a & b) / len(both)
    assert found[0]["near_edited"] == 1 and found[0]["near_other"] < 0.2
    assert found[1]["near_edited"] > 0.7 and found[1]["near_other"] == 1 and found[1]["n_changed_paragraphs"] == 1


def test_rows_keep_their_identity_when_files_are_split_anew(spark, tmp_path):
    texts = [prose(i % 700, 60) for i in range(1500)]
    path = str(tmp_path / "docs")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.option("parquet.block.size", 20_000).parquet(path)
    found, setting = [], "spark.sql.files.minPartitionNum"
    for before, after in ((1, 1), (2, 16)):
        spark.conf.set(setting, before)
        results = [operator(spark.read.parquet(path)) for operator in (simhash.keep_one_of_each, line_dedup.remove_repeated_runs)]
        spark.conf.set(setting, after)
        found.append([sorted(map(tuple, result.collect())) for result in results])
    spark.conf.unset(setting)
    assert found[0] == found[1] and len(found[0][0]) <= 700 and len(found[0][1]) == 1500


def test_url_rules(spark):
    urls = {"https://A.Example.com/en/1": "example.com/en/", "http://www.example.com/en/x?q": "www.example.com/en/", "x://b.net/es/": "net/es/", "x://b.com": None, "b.com/": None, None: None, "": None, "http://c.com/?a": "com/"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {row["page_id"]: row for row in url_filter.filter_urls(pages).collect()}
    assert [found[i]["rule"] for i in range(len(urls))] == list(urls.values())
    assert (found[0]["host"], found[0]["path"], found[0]["verdict"]) == ("a.example.com", "/en/1", "block")
    assert {row["verdict"] for row in found.values()} <= {"allow", "block"} and found[5]["host"] == ""


def test_url_scores_are_mean_ratios_of_letter_groups(spark):
    pages = spark.createDataFrame([(i, f"http://{'good' if i % 2 else 'bad'}{i}.{'com' if i % 2 else 'net/es'}/") for i in range(40)] + [(99, "http://x.org/Ab?1" + "y" * 100_000)], "page_id long, url string")
    decided = pages.where("page_id < 40").selectExpr("url", "if(page_id % 2 = 1, 'allow', 'block') AS verdict")
    ratios = dict(map(tuple, url_filter.learn_model(decided).collect()))
    found = {row["page_id"]: row for row in url_filter.filter_urls(pages).collect()}

    def score(url):
        bare = re.sub("[0-9]", "0", url.split("://", 1)[1].lower())
        marked = "^^" + "".join(c if c in url_filter.ALPHABET[1:] else "*" for c in bare)
        return sum(ratios[marked[i : i + 3]] for i in range(len(bare))) / len(bare)

    for row in pages.collect():
        assert found[row["page_id"]]["score"] == pytest.approx(score(row["url"]))
    assert len(ratios) == len(url_filter.ALPHABET) ** 3


def test_line_field_tells_good_from_bad(spark):
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).replace(" ", "*** ")) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.selectExpr("doc_id", "cast(doc_id % 2 AS int) AS quality")
    model = line_crf.learn_quality(table, labels.where("doc_id < 30"))
    scores = model.quality([text.encode() for _, text in rows[30:]] + [b""])
    assert [score >= 0.5 for score in scores[:-1]] == [bool(i % 2) for i in range(30, 60)] and 0 <= scores[-1] <= 1


def pieces_after_one_step(pieces, words):
    """Log-probabilities of pieces from their expected uses in ``words``, by forward and backward sums."""
    chance, uses, longest = {piece: np.exp(score) for piece, score in pieces.items()}, Counter(), max(map(len, pieces))
    for word in words:
        text = word if word == subword_model.END else b" " + word
        spans = [(i, k) for i in range(len(text)) for k in range(i + 1, min(len(text), i + longest) + 1) if text[i:k] in chance]
        before, after = [1.0] + [0.0] * len(text), [0.0] * len(text) + [1.0]
        for i, k in spans:
            before[k] += before[i] * chance[text[i:k]]
        for i, k in reversed(spans):
            after[i] += after[k] * chance[text[i:k]]
        for i, k in spans:
            uses[text[i:k]] += before[i] * chance[text[i:k]] * after[k] / after[0]
    half = len(pieces) / 2
    return {piece: np.log((uses[piece] + half * chance[piece]) / (uses.total() + half)) for piece in pieces}


def test_unseen_texts_score_close_to_the_word_model(spark):
    rows = [(i, prose(i % 37, 200) + f" unseen{i}", i % 5 != 1) for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, None, False), (201, "x" * 5000 + " 日本", False)], "doc_id long, text string, learn boolean")
    found = subword_model.score_texts(docs, os.path.join(TOKENIZERS, subword_model.VOCABULARY)).toPandas().set_index("doc_id")
    assert len(found) == 202 and np.isfinite(found["score"]).all()
    unseen = found.loc[[i for i, _, learn in rows if not learn]]
    assert unseen["score"].sum() > 1.2 * unseen["base_score"].sum()
    nothing = subword_model.score_texts(docs.where("not learn"), os.path.join(TOKENIZERS, subword_model.VOCABULARY)).toPandas()
    assert len(nothing) == 42 and np.isfinite(nothing["score"]).all()


def test_subword_lattice_sums_all_segmentations(docs):
    pieces = {piece: -1.0 - i / 7 for i, piece in enumerate([b" ", b"a", b"b", b" a", b"ab", b"ba", b" ab"])}
    ways = lambda text: 1.0 if not text else sum(np.exp(pieces[text[:i]]) * ways(text[i:]) for i in range(1, len(text) + 1) if text[:i] in pieces)
    assert subword_model.SubwordModel(pieces).log_probability(b"abba") == pytest.approx(np.log(ways(b" abba")))
    path = os.path.join(TOKENIZERS, subword_model.VOCABULARY)
    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id") % 3 != 1, F.lit(True)).alias("learn"))
    found = subword_model.score_texts(rows, path, head_words=5).toPandas()
    words = lambda text: [*(text or "").encode().lower().split(), subword_model.END]
    counts = Counter(word for row in rows.collect() if row["learn"] for word in words(row["text"]))
    total, known = counts.total(), len(counts)
    model = subword_model.SubwordModel(pieces_after_one_step(subword_model.ranked_pieces(path), counts))

    def log10_probability(word):
        spelled = np.log(0.65 * known / total) + model.log_probability(word)
        return (np.logaddexp(np.log((counts[word] - 0.65) / total), spelled) if counts[word] else spelled) / np.log(10)

    expected = []
    for row in rows.collect():
        own = words(row["text"])
        base = sum(np.log10((counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1))) for word in own)
        score = sum(log10_probability(word) for word in own)
        expected.append((-1 if row["doc_id"] is None else row["doc_id"], len(own), sum(counts[word] > 0 for word in own), total, base, score))
    found = sorted(found.fillna({"doc_id": -1}).itertuples(index=False, name=None))
    assert len(found) == len(expected)
    for row, other in zip(found, sorted(expected)):
        assert row == pytest.approx(other)
