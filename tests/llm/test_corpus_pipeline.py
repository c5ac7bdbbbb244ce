"""The corpus pipeline from documents to packed sequences. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

ENGLISH = "the old river and a small house of stone by light that was near this tree with green leaves on it".split()
GERMAN = "der alte fluss und ein kleines haus aus stein bei licht das war nahe dem baum mit den blättern an ihm".split()


def prose(seed: int, words: list[str], size: int = 120) -> str:
    chosen = random.Random(seed)
    made = [chosen.choice(words) if i % 3 else "".join(chosen.choices("abdeghilmnorstu", k=6)) for i in range(size)]
    return "\n".join(" ".join(made[i : i + 12]).capitalize() + "." for i in range(0, size, 12))


def test_clean_documents_come_through_once(spark, tmp_path):
    rows = [(i, prose(i, GERMAN if i % 2 else ENGLISH), "de" if i % 2 else "en") for i in range(60)]
    copy, null, junk, short = (100, rows[4][1], "en"), (101, None, None), (102, "# | " * 200, "en"), (103, "the end", "en")
    table = spark.createDataFrame([*rows, copy, null, junk, short], "doc_id long, text string, lang string")
    table.selectExpr("doc_id", "text", "lang", "'made up' AS source", "cast(length(text) AS long) AS n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = set(packed.doc_id)
    assert kept <= set(range(60)) and len(kept) >= 54 and 4 in kept
    assert packed.groupby("doc_id").length.sum().equals(packed.groupby("doc_id").doc_tokens.first().rename("length"))
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
