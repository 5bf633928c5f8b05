"""Scalar Column expressions shared by the operators."""
from tessera.functions.numbers import (
    decimal_value,
    hours_value,
    id_list,
    id_list_is_valid,
    int_text,
    integer_value,
    number_or,
    number_value,
    truncated_or,
    truthy,
)
from tessera.functions.payroll import PayRules, overtime_hours, overtime_pay, paid_hours, pay
from tessera.functions.text import clean_text, composed, folded, strip_parens, strip_ws

__all__ = [
    "PayRules", "clean_text", "composed", "decimal_value",
    "folded", "hours_value", "id_list", "id_list_is_valid", "int_text", "integer_value",
    "number_or", "number_value", "overtime_hours", "overtime_pay", "paid_hours",
    "pay", "strip_parens", "strip_ws", "truncated_or", "truthy",
]
