"""Column expressions over the words of a text, evaluated inside the JVM.

Words are maximal runs of characters other than the six ASCII white-space
characters.  A word array is turned into an array of 64-bit hashes once, and
later steps (shingles, repeated windows, minimal k-mers) work on longs.

To find equal hashes together with their places, hash and place are packed
into one long: the low bits hold the place, the rest the high bits of the
hash.  Sorting an array of longs then brings equal hashes together, in text
order, at the speed of a primitive sort.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_hashes(tokens: Column) -> Column:
    return F.transform(tokens, lambda w: F.xxhash64(w))


def joined_hashes(hashes: Column, step: int) -> Column:
    """Combine each hash with the one ``step`` places later (absent: alone)."""
    later = F.slice(hashes, F.lit(step + 1), F.size(hashes))
    return F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b))


def place_mask(places: Column) -> Column:
    """A mask for the low bits that hold places 0 to ``places``: 2^b - 1."""
    bits = F.length(F.conv(places.cast("string"), 10, 2))
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1


def pack(hashes: Column, mask: Column) -> Column:
    """Sorted longs: the 0-based place in the bits of ``mask``, the hash in the others.

    ``mask`` should be a stored column or a literal, as it is used per element.
    """
    return F.sort_array(F.transform(
        hashes, lambda h, i: h.bitwiseOR(mask).bitwiseXOR(mask).bitwiseOR(i.cast("bigint"))))


def same_hash(a: Column, b: Column, mask: Column) -> Column:
    """Whether two packed longs hold the same hash; NULL if either is NULL."""
    return a.bitwiseOR(mask) == b.bitwiseOR(mask)
