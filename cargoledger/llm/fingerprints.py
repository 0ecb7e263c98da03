"""Fingerprints of texts whose size follows the text's, so that very unequal ones can be compared.

A text's runs of five words are hashed, and every hash below a fixed share of all values is kept.  Which
hashes stay doesn't depend on the rest of the text: the fingerprint of two texts together is made of theirs, and
the part of a short text's hashes that a long one holds too estimates how much of the one is in the other.

These are column expressions of built-in functions, so they run inside any query, without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.sources.tables import read_table

WORDS = 5
SHARE = 1 / 8


def bound(values: Column, build) -> Column:
    """``build`` of an array that is worked out once, however often ``build`` uses it."""
    return F.transform(F.array(values), build)[0]


def below_share(hashes: Column, share: float) -> Column:
    """The hashes below ``share`` of all values, sorted and each once; the least one if there is none."""
    least = -(2**63) + int(share * 2**64)
    if least >= 2**63:
        return F.array_sort(F.array_distinct(hashes))

    def kept(x: Column) -> Column:
        low = F.filter(x, lambda y: y < least)
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).when(F.size(x) > 0, F.array(F.array_min(x))).otherwise(low)

    return bound(hashes, kept)


def fingerprint(text: Column, words: int = WORDS, share: float = SHARE) -> Column:
    """The fingerprint as a sorted array of longs.

    Words end at white space and are compared in lower case.  A text with fewer than ``words`` words is one run,
    one without words (or null) has an empty fingerprint, and every other text has at least one hash.
    """
    split = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")

    def runs(x: Column) -> Column:
        return F.when(F.size(x) >= words, F.transform(F.sequence(F.lit(0), F.size(x) - words), lambda i: F.xxhash64(*(x[i + k] for k in range(words))))
                      ).when(F.size(x) > 0, F.array(F.xxhash64(x))).otherwise(F.array().cast("array<bigint>"))

    return below_share(bound(F.transform(split, lambda x: F.xxhash64(x)), runs), share)


def merged(one: Column, other: Column, share: float = SHARE) -> Column:
    """The fingerprint that all runs of both texts have together, from their fingerprints."""
    return below_share(F.concat(one, other), share)


def contained(part: Column, whole: Column) -> Column:
    """About how much of ``part``'s text is in ``whole``'s, from 0 to 1.  An empty text is all in an empty one only."""
    return F.when(F.size(part) == 0, (F.size(whole) == 0).cast("double")).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def likeness(one: Column, other: Column) -> Column:
    """How much of the text with the smaller fingerprint is in the other, from 0 to 1."""
    return F.greatest(contained(one, other), contained(other, one))


def as_text(found: Column) -> Column:
    """The fingerprint as 16 hexadecimal digits for each hash, in order."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, fingerprint) of every document."""
    return read_table(spark, data_dir, "documents").select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))
