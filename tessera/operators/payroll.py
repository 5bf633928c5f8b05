"""Attendance listing and payroll.

Attendance is the fact table; employees, day types and positions are
dimensions. Day types and positions are fixed code lists of a few rows and
are broadcast. Employees grow with the business, so their join is left to
adaptive execution, which broadcasts them when the measured size allows
and otherwise shuffles both sides on ``employee_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.payroll import PAY_TYPE, PayRules, overtime_hours, overtime_pay, pay

HOURS_TOTAL_TYPE = "decimal(25,2)"


def attendance_listing(attendance: DataFrame, employees: DataFrame, day_types: DataFrame) -> DataFrame:
    """Each record with the employee's name and the day's name and factor.

    Records whose employee or day type is unknown (or null) drop out.
    """
    return (
        attendance.join(employees.select("employee_id", "full_name"), "employee_id")
        .join(day_types, "day_type_id")
        .select("attendance_id", "full_name", "work_date", "hours", "day_name", "day_factor")
    )


def daily_payroll(
    attendance: DataFrame,
    employees: DataFrame,
    day_types: DataFrame,
    positions: DataFrame,
    rules: PayRules = PayRules(),
    keep_employee_id: bool = False,
    extra_keys: list[str] | None = None,
) -> DataFrame:
    """Pay per attendance record.

    Overtime is judged per record, so two 5-hour records on one day earn
    none. Null hours give null pay. Records with a missing employee, day
    type or position drop out of the inner joins. ``extra_keys`` joins
    attendance to employees on more columns (a salt, see
    :mod:`tessera.operators.joins`).
    """
    joined = (
        attendance.join(employees, ["employee_id"] + list(extra_keys or []))
        .join(day_types, "day_type_id")
        .join(positions, "position_id")
    )
    cols = [
        "attendance_id", "full_name", "birth_date", "work_date", "hours",
        "day_name", "day_factor", "position_name", "position_factor",
    ]
    if keep_employee_id:
        cols = ["employee_id"] + cols
    return joined.select(
        *cols, pay("hours", "day_factor", "position_factor", rules).alias("pay")
    )


def unpaid_attendance(
    attendance: DataFrame, employees: DataFrame, day_types: DataFrame, positions: DataFrame
) -> DataFrame:
    """The records that :func:`daily_payroll` leaves out or gives no pay, each with
    the first reason: unknown_employee, unknown_position, unknown_day_type or
    missing_hours. Both together are all records."""
    known = lambda codes, key: F.broadcast(codes.select(key, F.lit(True).alias(f"known_{key}")))
    people = employees.select("employee_id", "full_name", "position_id", F.lit(True).alias("known_employee"))
    joined = (
        attendance.join(people, "employee_id", "left")
        .join(known(positions, "position_id"), "position_id", "left")
        .join(known(day_types, "day_type_id"), "day_type_id", "left")
    )
    reason = (
        F.when(F.col("known_employee").isNull(), "unknown_employee")
        .when(F.col("known_position_id").isNull(), "unknown_position")
        .when(F.col("known_day_type_id").isNull(), "unknown_day_type")
        .when(F.col("hours").isNull(), "missing_hours")
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "attendance_id", "employee_id", "full_name", "work_date", "day_type_id", "hours", "reason"
    )


def sunday_pay_errors(
    attendance: DataFrame,
    employees: DataFrame,
    day_types: DataFrame,
    positions: DataFrame,
    ordinary: str = "N0",
    sunday: str = "N1",
) -> DataFrame:
    """Records of a Sunday marked as an ordinary day, or the other way round, with
    their pay, what the right day type would pay and the difference.

    Only records that get a row of :func:`daily_payroll` are judged. Null hours give
    null pay. Holidays may fall on any day.
    """
    on_sunday = F.dayofweek("work_date") == 1
    right = F.when((F.col("day_type_id") == ordinary) & on_sunday, sunday).when(
        (F.col("day_type_id") == sunday) & ~on_sunday, ordinary
    )
    wrong = attendance.withColumn("correct_day_type_id", right).where(F.col("correct_day_type_id").isNotNull())
    factors = day_types.select(F.col("day_type_id").alias("correct_day_type_id"), F.col("day_factor").alias("correct_factor"))
    joined = (
        wrong.join(employees.select("employee_id", "full_name", "position_id"), "employee_id")
        .join(F.broadcast(day_types.select("day_type_id", "day_factor")), "day_type_id")
        .join(F.broadcast(factors), "correct_day_type_id", "left")
        .join(F.broadcast(positions), "position_id")
        .withColumn("pay", pay("hours", "day_factor", "position_factor"))
        .withColumn("correct_pay", pay("hours", "correct_factor", "position_factor"))
    )
    return joined.select(
        "attendance_id", "employee_id", "full_name", "work_date", "day_type_id", "correct_day_type_id", "pay",
        "correct_pay", (F.col("correct_pay") - F.col("pay")).cast(PAY_TYPE).alias("difference"),
    )


def _totals() -> list:
    return [
        F.sum("hours").cast(HOURS_TOTAL_TYPE).alias("total_hours"),
        F.sum("pay").cast(PAY_TYPE).alias("pay"),
    ]


def monthly_payroll(daily: DataFrame) -> DataFrame:
    """Hours and pay by name, birth date, month number, day factor and
    position, as the payroll report groups them.

    The key has neither year nor employee id, so the same month of
    different years merges, and so do namesakes with equal birth date and
    position.
    """
    return daily.groupBy(
        "full_name", "birth_date", F.month("work_date").alias("month"),
        "day_factor", "position_name", "position_factor",
    ).agg(*_totals())


def monthly_payroll_per_employee(daily: DataFrame) -> DataFrame:
    """Hours and pay per employee, year, month and day factor.

    ``daily`` must carry ``employee_id``. The descriptive columns depend on
    the employee alone, so grouping by them adds no groups.
    """
    return daily.groupBy(
        "employee_id", F.year("work_date").alias("year"), F.month("work_date").alias("month"),
        "day_factor", "full_name", "birth_date", "position_name", "position_factor",
    ).agg(*_totals()).select(
        "employee_id", "year", "month", "day_factor", "full_name", "birth_date",
        "position_name", "position_factor", "total_hours", "pay",
    )


def hours_anomalies(attendance: DataFrame, max_hours: float = 24.0) -> DataFrame:
    """Records whose hours cannot fit in one day (negative or above
    ``max_hours``), with the value a tenfold typing slip would give when
    that one fits; payroll pays hours as given, so these need review."""
    h = F.col("hours")
    bad = (h < 0) | (h > max_hours)
    tenth = (h / 10).cast("decimal(5,2)")
    return attendance.where(bad).select(
        "attendance_id", "employee_id", "work_date", "hours",
        F.when((tenth >= 0) & (tenth <= max_hours), tenth).alias("hours_if_tenfold"),
    )


def repeated_attendance_days(attendance: DataFrame) -> DataFrame:
    """Employee-days with more than one record: how many, their total
    hours and the smallest record id. Overtime is judged per record, so a
    split day pays less than one record would, and a repeated entry pays
    twice.

    Counts and totals are numeric hash aggregates over every record; the
    smallest id (a text minimum, which Spark aggregates by sorting) is taken
    only over the rows of repeated days, found by a semi join.
    """
    keys = ["employee_id", "work_date"]
    repeated = (
        attendance.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("records"), F.sum("hours").cast(HOURS_TOTAL_TYPE).alias("total_hours"))
        .where(F.col("records") >= 2)
    )
    firsts = (
        attendance.select(*keys, "attendance_id")
        .join(repeated.select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.min("attendance_id").alias("first_attendance_id"))
    )
    return repeated.join(firsts, keys)


def monthly_overtime(daily: DataFrame, rules: PayRules = PayRules()) -> DataFrame:
    """Overtime per employee, year and month: records with overtime, hours
    beyond the threshold, and the pay earned beyond it (premium included).

    ``daily`` is the output of :func:`daily_payroll` with ``employee_id``.
    """
    over = overtime_hours("hours", rules)
    return daily.groupBy(
        "employee_id", F.year("work_date").alias("year"), F.month("work_date").alias("month")
    ).agg(
        F.count(F.when(over > 0, 1)).alias("overtime_records"),
        F.sum(over).cast(HOURS_TOTAL_TYPE).alias("overtime_hours"),
        F.sum(overtime_pay("hours", "day_factor", "position_factor", rules)).cast(PAY_TYPE).alias("overtime_pay"),
    )
