"""Text expressions: trimming, case folding, wildcard tests and trigram similarity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def trim_all(c: Column | str) -> Column:
    """Strip leading and trailing white space of any kind (Spark's trim strips only ' ')."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def norm_term(c: Column | str) -> Column:
    """Trimmed, lower-cased form of a search term (Unicode, so Cyrillic folds too)."""
    return F.lower(trim_all(c))


def like_pattern(term: Column | str) -> Column:
    """A LIKE pattern that treats % and _ in the term as wildcards and a backslash literally."""
    return F.regexp_replace(_col(term), r"\\", r"\\\\")


def ilike_contains(text: Column | str, term: Column | str) -> Column:
    """Case-insensitive 'text contains term', % and _ in the term acting as wildcards."""
    return F.like(F.lower(_col(text)),
                  F.concat(F.lit("%"), like_pattern(F.lower(_col(term))), F.lit("%")))


def trigrams(c: Column | str) -> Column:
    """Set of trigrams of a text, as an array of distinct 3-character strings.

    The text is lower-cased and split into runs of letters and digits; each run
    is padded with two spaces before and one after, and every 3-character
    substring of the padded run is a trigram.
    """
    words = F.regexp_extract_all(F.lower(_col(c)), F.lit(r"[\p{L}\p{N}]+"), 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(padded, lambda p: F.transform(
        F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)))
    return F.array_distinct(F.flatten(grams))


def shared_count(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b))


def union_count(a: Column, b: Column) -> Column:
    return F.size(F.array_union(a, b))


def similarity(a: Column, b: Column) -> Column:
    """Shared trigrams over the union of both sets; 0 when either set is empty."""
    u = union_count(a, b)
    return (F.when((F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0))
            .otherwise(shared_count(a, b).cast("double") / u))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
