"""Scalar expressions shared by the jobs.

All helpers are NULL-safe and never raise under ANSI mode: casts use
``try_cast`` and array access uses ``get`` (NULL past the end).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters outside 7-bit ASCII; deleting them is how titles and words get
# an ASCII-only form (no transliteration, so 'Café' becomes 'Caf').
NON_ASCII = r"[^\x00-\x7F]"
# U+FFFD, the mark a lossy decoder leaves for an undecodable byte.
REPLACEMENT_CHAR = "�"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_field(c, sep: str, i: int) -> Column:
    """Field ``i`` (zero-based) of ``c`` split on the regex ``sep``; NULL if absent."""
    return F.get(F.split(_col(c), sep), i)


def token_count(c, sep: str = " ") -> Column:
    """Number of tokens after the first one once ``c`` is trimmed and split."""
    return F.size(F.split(F.trim(_col(c)), sep)) - 1


def strip_non_ascii(c) -> Column:
    """Delete every character above U+007F."""
    return F.regexp_replace(_col(c), NON_ASCII, "")


def strip_replacement_char(c) -> Column:
    """Delete every U+FFFD left by lossy decoding."""
    return F.regexp_replace(_col(c), REPLACEMENT_CHAR, "")


def tenths_c_to_f(c, scale: int = 2) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, rounded half up.

    The exact value ``v * 0.18 + 32`` of an integer ``v`` has at most two
    decimals, so rounding the double result to two places recovers it.
    """
    return F.round(_col(c) * 0.1 * 1.8 + 32.0, scale)


def ceil_div(total, count) -> Column:
    """Ceiling of ``total / count`` for integer columns (count > 0).

    The quotient of two integers below 2**53 is never rounded across an
    integer boundary in double arithmetic, so the result is exact there.
    """
    return F.ceil(_col(total) / _col(count)).cast("bigint")


def round_mean_half_up(total, count, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` decimals.

    Works on the integers ``total`` and ``count`` so that ties stay exact
    (a mean of 1.125 gives 1.13), which rounding the double mean cannot
    promise.  Exact while ``|total| * 2 * 10**scale`` stays below 2**53.
    """
    t, n = _col(total).cast("bigint"), _col(count).cast("bigint")
    factor = 10 ** scale
    magnitude = F.floor((F.abs(t) * (2 * factor) + n) / (n * 2))
    return F.signum(t) * magnitude / factor


def guarded_cosine(xy, xx, yy) -> Column:
    """``xy / (sqrt(xx) * sqrt(yy))``, or 0 when the divisor is 0."""
    denom = F.sqrt(_col(xx)) * F.sqrt(_col(yy))
    return F.when(denom != 0, _col(xy) / denom).otherwise(F.lit(0.0))


def other_member(a, b, item) -> Column:
    """The member of the pair ``(a, b)`` that is not ``item``."""
    return F.when(_col(a) == item, _col(b)).otherwise(_col(a))
