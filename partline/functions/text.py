"""Text cleaning ``Column`` builders.  All run JVM-side inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex flag that makes \s match every Unicode white-space character,
# including non-breaking spaces.
_UNICODE_SPACE = r"(?U)\s"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squash_text(c) -> Column:
    """Remove all white space, also inside the value."""
    return F.regexp_replace(col_of(c), _UNICODE_SPACE + "+", "")


# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_SPACES = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680"
                  + "".join(chr(cp) for cp in range(0x2000, 0x200B))
                  + "\u2028\u2029\u202f\u205f\u3000")


def trim_unicode(c) -> Column:
    """Trim leading and trailing Unicode white space."""
    return F.btrim(col_of(c), F.lit(UNICODE_SPACES))


def exact_key(c) -> Column:
    """Lower-case hex MD5 of the value with surrounding spaces removed.

    Taken from the original-case value; NULL stays NULL.
    """
    return F.md5(F.trim(col_of(c)))


def _leading_number(c) -> Column:
    """Digits and dots of the text, cut to its leading ``digits[.digits]``."""
    kept = F.regexp_replace(col_of(c), r"[^0-9.]", "")
    return F.regexp_extract(kept, r"^([0-9]+(\.[0-9]+)?)", 1)


def lenient_integer(c) -> Column:
    """Integer part of the lenient number of a text; 0 when there is none.

    ``"1,200 pcs"`` gives 1200, ``"call"`` and NULL give 0.
    """
    digits = F.regexp_extract(_leading_number(c), r"^([0-9]+)", 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def lenient_decimal(c, scale: int = 6) -> Column:
    """Lenient number rounded half-up to ``scale`` places as decimal(15, scale)."""
    num = _leading_number(c).try_cast("decimal(38,12)")
    rounded = F.round(num, scale).try_cast(f"decimal(15,{scale})")
    return F.coalesce(rounded, F.lit(0).cast(f"decimal(15,{scale})"))


def tier_lower_bound(c) -> Column:
    """Lower bound of a quantity step: ``10~99``, ``10-99`` and ``10+`` give 10."""
    head = F.regexp_extract(col_of(c), r"^([^~\-]*)", 1)
    return lenient_integer(head)


def strip_label(c) -> Column:
    """Text after the first full-width colon, or the whole value."""
    col = col_of(c)
    pos = F.instr(col, "：")
    return F.when(pos > 0, F.substr(col, pos + 1)).otherwise(col)


def blank_to_empty(c) -> Column:
    return F.coalesce(col_of(c), F.lit(""))
