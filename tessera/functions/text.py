"""Column expressions on text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, newlines and non-breaking
# spaces included; Spark's trim() keeps those.
_EDGE_WS = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space of every kind."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def composed(c) -> Column:
    """Text with each letter and its accents as one character where there is
    one (Unicode form NFC), so that equally looking texts are equal."""
    text = _col(c)
    return F.when(text.isNotNull(), F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)))


def folded(c) -> Column:
    """Text for comparisons that ignore case, Unicode form and spacing: composed,
    lower-cased, without outer white space and with single spaces inside."""
    return F.regexp_replace(strip_ws(F.lower(composed(c))), r"(?U)\s+", " ")


def clean_text(c, missing: str = "N/A") -> Column:
    """Trimmed text, or ``missing`` when absent."""
    return F.coalesce(strip_ws(c), F.lit(missing))


def strip_parens(c) -> Column:
    """Drop every leading ``(`` and trailing ``)``: ``(I) (2019)`` becomes
    ``I) (2019``."""
    return F.regexp_replace(_col(c), r"^\(+|\)+$", "")
