"""Document fingerprints as Merkle trees, computed by Spark's own functions.

A text is cut into sections (at blank lines), paragraphs (at line breaks) and sentences. A paragraph's digest is that
of its text, a section's that of its paragraphs' digests, and the root's that of the sections'. Equal roots mean equal
texts; where roots differ, the digests below tell which sections and paragraphs do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs up to the end of a sentence or line, cut after 200 characters; together they hold every character once.
SENTENCE = r"[^.!?\n]{1,200}+[.!?\n]*+|[.!?\n]++"


def sections(text: Column) -> Column:
    """The sections of a text, each with its ``digest`` and those of its ``paragraphs``; a null text is an empty one."""

    def section(part: Column) -> Column:
        paragraphs = F.transform(F.split(part, "\n", -1), lambda p: F.sha2(p, 256))
        return F.struct(F.sha2(F.array_join(paragraphs, ""), 256).alias("digest"), paragraphs.alias("paragraphs"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), section)


def root(tree: Column) -> Column:
    """The fingerprint of the whole text from its :func:`sections`."""
    return F.sha2(F.array_join(F.transform(tree, lambda s: s["digest"]), ""), 256)


def changed_sections(tree: Column, other: Column) -> Column:
    """Numbers (from 0) of the sections of ``tree`` whose digest ``other`` lacks: the branches that hold the edits."""
    known = F.transform(other, lambda s: s["digest"])
    marked = F.transform(tree, lambda s, i: F.when(~F.array_contains(known, s["digest"]), i))
    return F.filter(marked, lambda i: i.isNotNull())


def leaves(text: Column) -> Column:
    """The distinct digests of a text's sentences."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SENTENCE), F.lit(0))
    return F.array_distinct(F.transform(found, lambda s: F.xxhash64(s)))


def likeness(mine: Column, other: Column) -> Column:
    """Share of the leaves that two texts have in common, from 0 to 1; two empty texts are alike."""
    both = F.size(mine) + F.size(other)
    return F.when(both == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(mine, other)) / both)
