"""Document fingerprints that grow with the text.

A fingerprint keeps every shingle hash below a fixed share of all hashes. Since
the threshold is the same for all texts, the fingerprint of a whole holds those
of its parts, fingerprints merge by union, and the share of one found in
another estimates containment however unequal the texts are. All of it is Spark
SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One hash in 2 ** SHARE_BITS is kept, in KEPT_BITS bits.
SHARE_BITS = 3
KEPT_BITS = 40
SHINGLE_WORDS = 5


def fingerprint(text: Column) -> Column:
    """Sorted hashes of a text's five-word shingles that lie below the threshold.

    A text with shingles but none below it keeps its smallest hash, so that only
    null, empty and blank texts have an empty fingerprint. Fewer words make one
    shingle. Case and the kind of white space don't count.
    """
    plain = F.trim(F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\x0c\r", "     "))

    def hashes(words: Column) -> Column:
        run = lambda word, place: F.xxhash64(word, *[F.get(words, place + ahead) for ahead in range(1, SHINGLE_WORDS)])
        return F.slice(F.transform(words, run), F.lit(1), F.greatest(F.lit(1), F.size(words) - (SHINGLE_WORDS - 1)))

    def keep(found: Column) -> Column:
        low = F.filter(found, lambda value: F.shiftrightunsigned(value, 64 - SHARE_BITS) == 0)
        # Without one below the threshold: the smallest by unsigned order.
        least = F.array(F.array_min(F.transform(found, lambda value: F.shiftrightunsigned(value, 64 - KEPT_BITS - SHARE_BITS))))
        kept = F.transform(low, lambda value: F.shiftrightunsigned(value, 64 - KEPT_BITS - SHARE_BITS))
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(kept))).otherwise(least)

    # A lambda's variable is computed once, a column used twice may be computed twice.
    once = lambda value, then: F.transform(F.array(value), then)[0]
    return once(plain, lambda line: F.when(line == "", F.array().cast("array<bigint>")).otherwise(once(F.split(line, " +"), lambda words: once(hashes(words), keep))))


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints' texts; 1 if both are empty."""
    either = F.size(F.array_union(left, right))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / either)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the part's shingles that the whole has; 1 for an empty part."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def spelled(prints: Column) -> Column:
    return F.array_join(F.transform(prints, F.hex), " ")
