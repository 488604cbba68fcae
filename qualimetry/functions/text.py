"""Text rules of the ERP data, as built-in Column expressions.

The source database compares text ignoring case and trailing spaces, and
reads numbers out of free text. These helpers reproduce those rules with
JVM-side expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string patterns of readable numbers (after trimming).
SIGNED_INT = r"^[+-]?[0-9]+$"
MINUS_INT = r"^-?[0-9]+$"
DECIMAL_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: Column | str) -> Column:
    """Comparison form of a code or name: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(_c(c)))


def not_excluded_segment(c: Column | str, excluded: str) -> Column:
    """True when the segment is set and is not the excluded one (NULL is false)."""
    return norm_key(c) != F.lit(excluded.upper().rstrip(" "))


def is_structural(work_order_no: Column | str, prefix: str) -> Column:
    """True when a work-order number starts with the structural prefix, in either case."""
    return F.lower(F.substring(_c(work_order_no), 1, len(prefix))) == F.lit(prefix.lower())


def is_production_order(work_order_no: Column | str, prefix: str) -> Column:
    """Non-structural work orders: number set and not starting with the prefix."""
    x = _c(work_order_no)
    return x.isNotNull() & ~is_structural(x, prefix)


def parse_int_text(c: Column | str, empty_as_zero: bool = True) -> Column:
    """Integer read from text: trimmed, optional sign and digits.

    Empty text gives 0 (or NULL when ``empty_as_zero`` is false); text that is
    not a number, or does not fit an int, gives NULL.
    """
    t = F.trim(_c(c))
    empty = F.lit(0) if empty_as_zero else F.lit(None).cast("int")
    return (
        F.when(t == F.lit(""), empty)
        .when(t.rlike(SIGNED_INT), t.try_cast("int"))
    )


def cost_text_normalised(c: Column | str) -> Column:
    """Brazilian money text in machine form: every '.' removed, ',' made '.', trimmed."""
    return F.trim(F.translate(_c(c), ",.", "."))


def parse_cost(c: Column | str, scale: int = 4) -> Column:
    """Money text as decimal(18, scale): empty is 0, malformed or NULL is NULL."""
    t = cost_text_normalised(c)
    return (
        F.when(t == F.lit(""), F.lit(0).cast(f"decimal(18,{scale})"))
        .when(t.rlike(DECIMAL_NUMBER), t.try_cast(f"decimal(18,{scale})"))
    )


def is_bad_score_text(c: Column | str) -> Column:
    """Score text that is set but neither empty nor an optional minus and digits."""
    t = F.trim(_c(c))
    return _c(c).isNotNull() & (t != F.lit("")) & ~t.rlike(MINUS_INT)


def is_bad_cost_text(c: Column | str) -> Column:
    """Cost text that is set but, normalised, neither empty nor a decimal number."""
    t = cost_text_normalised(c)
    return _c(c).isNotNull() & (t != F.lit("")) & ~t.rlike(DECIMAL_NUMBER)


def folded_name(c: Column | str) -> Column:
    """Lower case, trimmed, runs of white space collapsed to one space."""
    return F.lower(F.trim(F.regexp_replace(_c(c), r"\s+", " ")))
