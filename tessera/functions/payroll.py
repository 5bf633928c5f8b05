"""Pay of one attendance record, in exact decimals."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PAY_TYPE = "decimal(38,4)"


@dataclass(frozen=True)
class PayRules:
    """Hourly rate, the hours paid at the plain rate in one record, and the
    multiplier for the hours beyond them."""

    hourly_rate: Decimal = Decimal("25000")
    threshold_hours: Decimal = Decimal("8")
    overtime_multiplier: Decimal = Decimal("1.5")


def _dec(value: Decimal) -> Column:
    text = format(value, "f")
    digits = len(text.replace("-", "").replace(".", ""))
    scale = len(text.split(".")[1]) if "." in text else 0
    return F.lit(text).cast(f"decimal({max(digits, scale + 1)},{scale})")


def paid_hours(hours, rules: PayRules = PayRules()) -> Column:
    """Hours of one record with overtime weighted; null stays null.

    Written with ``when`` rather than ``least``, which would skip a null.
    """
    h = F.col(hours) if isinstance(hours, str) else hours
    limit = _dec(rules.threshold_hours)
    return F.when(h <= limit, h).when(
        h > limit, limit + (h - limit) * _dec(rules.overtime_multiplier)
    )


def pay(hours, day_factor, position_factor, rules: PayRules = PayRules()) -> Column:
    """Rate times paid hours times both factors, as decimal(38,4)."""
    d = F.col(day_factor) if isinstance(day_factor, str) else day_factor
    p = F.col(position_factor) if isinstance(position_factor, str) else position_factor
    return (_dec(rules.hourly_rate) * paid_hours(hours, rules) * d * p).cast(PAY_TYPE)


def overtime_hours(hours, rules: PayRules = PayRules()) -> Column:
    """Hours of one record beyond the threshold (0 when within it); null
    stays null."""
    h = F.col(hours) if isinstance(hours, str) else hours
    limit = _dec(rules.threshold_hours)
    return F.when(h > limit, h - limit).when(h <= limit, F.lit(0).cast("decimal(5,2)"))


def overtime_pay(hours, day_factor, position_factor, rules: PayRules = PayRules()) -> Column:
    """The part of a record's pay earned beyond the threshold, premium
    included, as decimal(38,4)."""
    d = F.col(day_factor) if isinstance(day_factor, str) else day_factor
    p = F.col(position_factor) if isinstance(position_factor, str) else position_factor
    extra = overtime_hours(hours, rules) * _dec(rules.overtime_multiplier)
    return (_dec(rules.hourly_rate) * extra * d * p).cast(PAY_TYPE)
