"""Payroll jobs over a folder of tables: attendance screen, daily and
monthly pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import payroll as ops
from tessera.sources.tables import Tables

# Reference SQL (DuckDB) for each report, over views named as the tables.
DAILY_PAY_SQL = """
SELECT a.attendance_id, e.full_name, e.birth_date, a.work_date, a.hours,
       d.day_name, d.day_factor, p.position_name, p.position_factor,
       CAST(25000 * (CASE WHEN a.hours <= 8 THEN a.hours
                          WHEN a.hours > 8 THEN 8 + (a.hours - 8) * 1.5 END)
            * d.day_factor * p.position_factor AS DECIMAL(38,4)) AS pay
FROM attendance a
JOIN employees e ON a.employee_id = e.employee_id
JOIN day_types d ON a.day_type_id = d.day_type_id
JOIN positions p ON e.position_id = p.position_id
"""

MONTHLY_PAY_SQL = f"""
SELECT full_name, birth_date, CAST(month(work_date) AS INTEGER) AS month,
       day_factor, position_name, position_factor,
       CAST(sum(hours) AS DECIMAL(25,2)) AS total_hours,
       CAST(sum(pay) AS DECIMAL(38,4)) AS pay
FROM ({DAILY_PAY_SQL}) daily
GROUP BY full_name, birth_date, month(work_date), day_factor, position_name, position_factor
"""

MONTHLY_PAY_PER_EMPLOYEE_SQL = """
SELECT a.employee_id, CAST(year(a.work_date) AS INTEGER) AS year,
       CAST(month(a.work_date) AS INTEGER) AS month, d.day_factor,
       e.full_name, e.birth_date, p.position_name, p.position_factor,
       CAST(sum(a.hours) AS DECIMAL(25,2)) AS total_hours,
       CAST(sum(CAST(25000 * (CASE WHEN a.hours <= 8 THEN a.hours
                                   WHEN a.hours > 8 THEN 8 + (a.hours - 8) * 1.5 END)
                     * d.day_factor * p.position_factor AS DECIMAL(38,4))) AS DECIMAL(38,4)) AS pay
FROM attendance a
JOIN employees e ON a.employee_id = e.employee_id
JOIN day_types d ON a.day_type_id = d.day_type_id
JOIN positions p ON e.position_id = p.position_id
GROUP BY a.employee_id, year(a.work_date), month(a.work_date), d.day_factor,
         e.full_name, e.birth_date, p.position_name, p.position_factor
"""

ATTENDANCE_LISTING_SQL = """
SELECT a.attendance_id, e.full_name, a.work_date, a.hours, d.day_name, d.day_factor
FROM attendance a
JOIN employees e ON a.employee_id = e.employee_id
JOIN day_types d ON a.day_type_id = d.day_type_id
"""

UNPAID_ATTENDANCE_SQL = """
SELECT a.attendance_id, a.employee_id, e.full_name, a.work_date, a.day_type_id, a.hours,
       CASE WHEN e.employee_id IS NULL THEN 'unknown_employee'
            WHEN e.position_id IS NULL OR e.position_id NOT IN (SELECT position_id FROM positions) THEN 'unknown_position'
            WHEN a.day_type_id IS NULL OR a.day_type_id NOT IN (SELECT day_type_id FROM day_types) THEN 'unknown_day_type'
            WHEN a.hours IS NULL THEN 'missing_hours' END AS reason
FROM attendance a LEFT JOIN employees e ON a.employee_id = e.employee_id
WHERE reason IS NOT NULL
"""

SUNDAY_PAY_ERRORS_SQL = """
WITH w AS (
  SELECT *, CASE WHEN day_type_id = 'N0' AND dayofweek(work_date) = 0 THEN 'N1'
                 WHEN day_type_id = 'N1' AND dayofweek(work_date) <> 0 THEN 'N0' END AS correct_day_type_id,
    25000 * (CASE WHEN hours <= 8 THEN hours WHEN hours > 8 THEN 8 + (hours - 8) * 1.5 END) AS ordinary_pay
  FROM attendance)
SELECT w.attendance_id, w.employee_id, e.full_name, w.work_date, w.day_type_id, w.correct_day_type_id,
       CAST(ordinary_pay * d.day_factor * p.position_factor AS DECIMAL(38,4)) AS pay,
       CAST(ordinary_pay * c.day_factor * p.position_factor AS DECIMAL(38,4)) AS correct_pay,
       CAST(ordinary_pay * (c.day_factor - d.day_factor) * p.position_factor AS DECIMAL(38,4)) AS difference
FROM w JOIN employees e ON e.employee_id = w.employee_id JOIN positions p ON p.position_id = e.position_id
JOIN day_types d ON d.day_type_id = w.day_type_id LEFT JOIN day_types c ON c.day_type_id = w.correct_day_type_id
WHERE w.correct_day_type_id IS NOT NULL
"""

HOURS_ANOMALIES_SQL = """
SELECT attendance_id, employee_id, work_date, hours,
       CASE WHEN CAST(hours / 10 AS DECIMAL(5,2)) BETWEEN 0 AND 24
            THEN CAST(hours / 10 AS DECIMAL(5,2)) END AS hours_if_tenfold
FROM attendance WHERE hours < 0 OR hours > 24
"""

REPEATED_ATTENDANCE_DAYS_SQL = """
SELECT employee_id, work_date, count(*) AS records,
       CAST(sum(hours) AS DECIMAL(25,2)) AS total_hours, min(attendance_id) AS first_attendance_id
FROM attendance GROUP BY employee_id, work_date HAVING count(*) >= 2
"""


MONTHLY_OVERTIME_SQL = """
SELECT a.employee_id, CAST(year(a.work_date) AS INTEGER) AS year, CAST(month(a.work_date) AS INTEGER) AS month,
       count(*) FILTER (WHERE a.hours > 8) AS overtime_records,
       CAST(sum(CASE WHEN a.hours > 8 THEN a.hours - 8 WHEN a.hours <= 8 THEN 0 END) AS DECIMAL(25,2)) AS overtime_hours,
       CAST(sum(CAST(25000 * (CASE WHEN a.hours > 8 THEN a.hours - 8 WHEN a.hours <= 8 THEN 0 END) * 1.5
                     * d.day_factor * p.position_factor AS DECIMAL(38,4))) AS DECIMAL(38,4)) AS overtime_pay
FROM attendance a
JOIN employees e ON a.employee_id = e.employee_id
JOIN day_types d ON a.day_type_id = d.day_type_id
JOIN positions p ON e.position_id = p.position_id
GROUP BY a.employee_id, year(a.work_date), month(a.work_date)
"""


def _daily(t: Tables, keep_employee_id: bool = False) -> DataFrame:
    return ops.daily_payroll(
        t.attendance, t.employees, t.day_types, t.positions, keep_employee_id=keep_employee_id
    )


def attendance_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance records as the attendance screen lists them."""
    t = Tables(spark, data_dir)
    return ops.attendance_listing(t.attendance, t.employees, t.day_types)


def daily_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay of every attendance record."""
    return _daily(Tables(spark, data_dir))


def monthly_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly payroll report with its original grouping."""
    return ops.monthly_payroll(_daily(Tables(spark, data_dir)))


def monthly_payroll_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payroll keeping employees and years apart."""
    return ops.monthly_payroll_per_employee(_daily(Tables(spark, data_dir), keep_employee_id=True))


def unpaid_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance records that get no pay, each with the reason."""
    t = Tables(spark, data_dir)
    return ops.unpaid_attendance(t.attendance, t.employees, t.day_types, t.positions)


def sunday_pay_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance records whose day type contradicts the calendar."""
    t = Tables(spark, data_dir)
    return ops.sunday_pay_errors(t.attendance, t.employees, t.day_types, t.positions)


def attendance_hours_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance records with hours that cannot fit in a day."""
    return ops.hours_anomalies(Tables(spark, data_dir).attendance)


def repeated_attendance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-days recorded more than once."""
    return ops.repeated_attendance_days(Tables(spark, data_dir).attendance)


def monthly_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overtime hours and premium pay per employee and month."""
    return ops.monthly_overtime(_daily(Tables(spark, data_dir), keep_employee_id=True))
