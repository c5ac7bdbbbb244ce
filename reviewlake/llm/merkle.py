"""Document fingerprints: Merkle trees over the paragraphs and sections of a text.

Paragraphs are lines and sections end at blank lines. A section's digest is
made from those of its paragraphs and the root from those of the sections, so
equal roots mean equal texts, and below differing roots only the branches that
differ lead to what was edited.

The tree's leaves are runs of a few words. The words themselves decide where a
run ends, so that an edit changes only the runs around it, however long the
sentence. A fingerprint is the root followed by a sample of the leaves, those
with the smallest hashes, so that two fingerprints also tell how alike their
texts are.

All of it is built-in functions in one projection. A null text is empty, and
equal rows have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlake.llm.texts import let

#: Leaves in a fingerprint, and hex digits of a root and of a leaf.
LEAVES, ROOT_DIGITS, LEAF_DIGITS = 64, 64, 8

#: Spaces, and each character of a script that is written without them. The range, tested first, is faster than the scripts.
WORD_ENDS = r" |(?<=[\x{0E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]])"


def merkle_tree(text: Column) -> Column:
    """Struct of ``root``, ``sections`` (digest and paragraph digests) and ``leaves``, the smallest hashes of runs of words."""
    digest = lambda value: F.sha2(value, 256)
    section = lambda text: let(
        F.transform(F.split(text, "\n"), digest),
        lambda paragraphs: F.struct(digest(F.array_join(paragraphs, "")).alias("digest"), paragraphs.alias("paragraphs")),
    )
    return let(
        F.coalesce(text, F.lit("")),
        lambda text: let(
            F.transform(F.split(text, "\n\n"), section),
            lambda sections: F.struct(
                digest(F.array_join(sections["digest"], "")).alias("root"), sections.alias("sections"), leaf_sample(text).alias("leaves")
            ),
        ),
    )


def leaf_sample(text: Column) -> Column:
    """The smallest hashes of the distinct runs of words of ``text``, in hex and in order.

    A run ends with its sentence or table cell, and after each word whose hash
    is no larger than the next word's: after two words on average, and at least
    once in each round of words that repeat. Hashes have 32 bits, as leaves are
    only compared between two texts.
    """
    ends_run = lambda hashes, i: hashes[i] <= F.get(hashes, i + 1)
    cut = lambda words, hashes: F.transform(words, lambda word, i: F.when(ends_run(hashes, i), F.concat(word, F.lit("\n"))).otherwise(word))
    runs = let(F.split(text, WORD_ENDS), lambda words: let(F.transform(words, lambda word: F.hash(word)), lambda hashes: F.array_join(cut(words, hashes), " ")))
    hashes = F.transform(F.split(runs, r"[.!?|\n]+ *"), lambda run: F.hash(run).cast("long").bitwiseAND(0xFFFFFFFF))
    smallest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, LEAVES)
    return F.transform(smallest, lambda leaf: F.lower(F.lpad(F.hex(leaf), LEAF_DIGITS, "0")))


def fingerprint(tree: Column) -> Column:
    """The root's hex digits, then those of the sampled leaves."""
    return F.concat(tree["root"], F.array_join(tree["leaves"], ""))


def likeness(leaves: Column, others: Column) -> Column:
    """Share of runs of words that two texts have in common, from their sampled leaves: 0 for none, 1 for all.

    The smallest leaves of both samples together are a fair sample of both texts.
    """
    both = F.slice(F.array_sort(F.array_union(leaves, others)), 1, LEAVES)
    return let(both, lambda both: F.size(F.array_intersect(F.array_intersect(both, leaves), others)) / F.size(both))


def changed_paragraphs(tree: Column, edited: Column) -> Column:
    """Digests of the paragraphs of ``edited`` that ``tree`` lacks, looked for only in sections that it lacks."""
    sections = F.array_except(edited["sections"], tree["sections"])
    found = F.array_except(F.flatten(sections["paragraphs"]), F.flatten(tree["sections"]["paragraphs"]))
    return F.when(tree["root"] == edited["root"], F.array().cast("array<string>")).otherwise(found)


def compare(text: Column, edited: Column, other_leaves: Column) -> Column:
    """Fingerprints of ``text`` and ``edited``, how alike they are, and how alike ``text`` is to a third text's leaves."""
    return let(
        F.struct(merkle_tree(text).alias("own"), merkle_tree(edited).alias("edited")),
        lambda trees: F.struct(
            fingerprint(trees["own"]).alias("fingerprint"),
            fingerprint(trees["edited"]).alias("edited_fingerprint"),
            likeness(trees["own"]["leaves"], trees["edited"]["leaves"]).alias("near_edited"),
            likeness(trees["own"]["leaves"], other_leaves).alias("near_other"),
            F.size(changed_paragraphs(trees["own"], trees["edited"])).alias("n_changed_paragraphs"),
        ),
    )
