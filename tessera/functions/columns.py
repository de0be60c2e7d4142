"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space of any kind (spaces, tabs, new lines).
_EDGE_SPACE = r"^\s+|\s+$"
# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A plain integer: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove white space at both ends of a string."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def parse_decimal(c: str | Column, precision: int = 3, scale: int = 1) -> Column:
    """Text to ``decimal(precision, scale)``, rounding half up.

    Only a plain decimal number converts; anything else (``'n/a'``, ``'7,5'``,
    ``'1e1'``, ``''``) and values out of range become NULL instead of failing
    the job.
    """
    s = strip_space(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(f"decimal({precision},{scale})"))


def parse_int(c: str | Column) -> Column:
    """Text to a 32-bit int; non-integers and overflow become NULL."""
    s = strip_space(c)
    return F.when(s.rlike(PLAIN_INTEGER), s.try_cast("int"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """True division as double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def weighted_mean(value: str | Column, weight: str | Column) -> Column:
    """Aggregate ``sum(value * weight) / sum(weight)`` as double.

    The numerator skips rows where either side is NULL, the denominator only
    rows with a NULL weight, and the result is NULL when the weight sum is 0
    or NULL. Sums run in exact decimal arithmetic when the inputs are
    decimals, so the result does not depend on partitioning.
    """
    v, w = _col(value), _col(weight)
    return F.try_divide(F.sum(v * w), F.sum(w)).cast("double")


def weighted_mean_of_sums(weighted_sum: str | Column, weight_sum: str | Column) -> Column:
    """Weighted mean from per-group partial sums of ``value * weight`` and ``weight``."""
    return F.try_divide(F.sum(_col(weighted_sum)), F.sum(_col(weight_sum))).cast("double")


def has_link(text: str | Column) -> Column:
    """1 when the text contains lower-case ``http`` anywhere, else 0 (also NULL)."""
    return F.coalesce(_col(text).contains("http"), F.lit(False)).cast("int")


def text_length(text: str | Column) -> Column:
    """Length in Unicode code points; 0 for NULL."""
    return F.coalesce(F.length(_col(text)), F.lit(0)).cast("int")


def log_target(views: str | Column, offset: int = 100) -> Column:
    """``ln(views + offset + 1)``; NULL when undefined (view count too small)."""
    shifted = _col(views).cast("double") + F.lit(float(offset))
    return F.when(shifted + 1.0 > 0.0, F.log1p(shifted))


def l2_distance(a: str | Column, b: str | Column) -> Column:
    """Euclidean distance of two float arrays, summed in double precision.

    Squared differences are summed directly (no Gram identity), so identical
    vectors are exactly 0 and the result is never NaN for finite input.
    """
    def squared_gap(x: Column, y: Column) -> Column:
        gap = x.cast("double") - y.cast("double")
        return gap * gap

    diffs = F.zip_with(_col(a), _col(b), squared_gap)
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x))


def triplet_loss(d_pos: str | Column, d_neg: str | Column, margin: float = 1.0) -> Column:
    """Triplet margin loss ``max(d_pos - d_neg + margin, 0)``."""
    return F.greatest(_col(d_pos) - _col(d_neg) + F.lit(float(margin)), F.lit(0.0))


def md5_uniform_int(*parts: str | Column) -> Column:
    """A reproducible 60-bit non-negative integer derived from the parts.

    The first 15 hex digits of ``md5`` of the parts joined by ``:``; any SQL
    engine with ``md5`` recomputes the same value, and it depends on nothing
    but the inputs, so it is stable under any partitioning or retry.
    """
    key = F.concat_ws(":", *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")
