"""Column expressions that read numbers typed into forms.

Form values are text. A *number text* is, after trimming white space,
empty (value 0) or a decimal or exponent number with an optional sign,
written with ASCII digits. Anything else (``abc``, ``NaN``, ``0x10``,
``12d``, full-width digits) is bad. Everything here is a native Spark
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import strip_ws

# Decimal or exponent notation with an optional sign, ASCII digits only.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_value(text) -> Column:
    """The double value of a non-empty number text, else null."""
    t = strip_ws(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def number_value(text) -> Column:
    """Value of a number text: empty is 0, bad or null is null."""
    t = strip_ws(_col(text))
    value = t.try_cast("double")
    finite = F.abs(value) < F.lit(float("inf"))
    return F.when(t == "", F.lit(0.0)).when(t.rlike(DECIMAL_PATTERN) & finite, value)


def _exact_value(text) -> Column:
    """A number text as a decimal, which holds every bigint exactly; null when
    it is bad, empty or too large."""
    t = strip_ws(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,18)"))


def number_or(text, default: float = 0.0) -> Column:
    """The number a text holds, or ``default`` when it is bad or absent."""
    return F.coalesce(number_value(text), F.lit(float(default)))


def integer_value(text) -> Column:
    """Value of an integer number text (a number text whose value is whole),
    as bigint; null when the text is bad, fractional or out of range."""
    t = strip_ws(_col(text))
    whole = _exact_value(t).try_cast("bigint")
    exact = F.when(t == "", F.lit(0).cast("bigint")).when(_exact_value(t) == whole, whole)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint")).otherwise(exact)


def truncated_or(text, default: int = 0) -> Column:
    """A number text truncated toward zero as bigint, or ``default``."""
    empty = F.when(strip_ws(_col(text)) == "", F.lit(0).cast("bigint"))
    return F.coalesce(empty, _exact_value(text).try_cast("bigint"), F.lit(default).cast("bigint"))


def id_list(text) -> Column:
    """Comma-separated integer number texts as array<bigint>.

    Empty pieces count as 0. One bad piece makes the whole list ``[0]``,
    the id of no genre. Null text gives null.
    """
    pieces = F.split(_col(text), ",", -1)
    values = F.transform(pieces, integer_value)
    return F.when(_col(text).isNull(), F.lit(None).cast("array<bigint>")).when(
        F.forall(values, lambda v: v.isNotNull()), values
    ).otherwise(F.array(F.lit(0).cast("bigint")))


def id_list_is_valid(text) -> Column:
    """True when every comma piece of the text is an integer number text."""
    values = F.transform(F.split(_col(text), ",", -1), integer_value)
    return _col(text).isNotNull() & F.forall(values, lambda v: v.isNotNull())


def truthy(text) -> Column:
    """True exactly for a non-empty string, as form posts coerce flags."""
    return F.coalesce(_col(text) != F.lit(""), F.lit(False))


def int_text(text) -> Column:
    """A trimmed optional sign and ASCII digits within the 32-bit range, as
    int; anything else is null."""
    t = strip_ws(_col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def hours_value(text) -> Column:
    """Hours typed on a form: a finite decimal or exponent number that fits
    decimal(5,2) after rounding half up to two places, else null."""
    t = strip_ws(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(5,2)"))
