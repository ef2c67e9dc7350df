"""Statements, audits and defaults, by hand-worked cases."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerline.operators.changes import add_column
from ledgerline.plans.audits import LIMITS, limit_violations, over_limit, staff_violations
from ledgerline.plans.statements import monthly_statements, rate_audit
from ledgerline.plans.table_defaults import (
    department_pay_floor, open_first_accounts, project_created_date, with_created_date,
)
from ledgerline.sources.tables import SCHEMA_DDL, schema

DAY = dt.datetime(2025, 3, 10)


def _hours(n):
    return DAY + dt.timedelta(hours=n)


def test_rate_in_force_when_the_row_was_created(spark):
    fx = spark.createDataFrame([
        (1, "USD", "KZT", D(500), _hours(0), None), (2, "USD", "KZT", D(510), _hours(9), None),
        (3, "USD", "KZT", D(400), _hours(9), None), (4, "USD", "KZT", None, _hours(10), None),
        (5, "EUR", "KZT", D(600), _hours(-240), _hours(-200)), (6, "KZT", "USD", D(1), _hours(0), None),
        (7, "RUB", "KZT", D(0), _hours(0), None)], SCHEMA_DDL["fx_rates"])
    rows = [(1, "USD", _hours(-1), 500), (2, "USD", _hours(0), 505), (3, "USD", _hours(8), None), (4, "USD", _hours(9), 400),
            (5, "USD", _hours(11), 399), (6, "USD", _hours(5000), 401), (7, "EUR", _hours(-100), 600), (8, "usd", _hours(5), 1),
            (9, "KZT", _hours(5), None), (10, None, _hours(5), None), (11, "RUB", _hours(30), 5), (12, "EUR", _hours(9999), 600)]
    tx = spark.createDataFrame([(i, 1, 2, D("1.01"), c, None if r is None else D(r), D(9), "payment", "completed", at, at, None)
                                for i, c, at, r in rows], SCHEMA_DDL["bank_transactions"])
    got = {r.transaction_id: (r.due_rate, r.deviation_percent, r.due_kzt) for r in rate_audit(tx, fx).collect()}
    assert got == {1: (None, None, None), 2: (500, 1, 505), 3: (500, None, 505), 4: (400, 0, 404),
                   5: (400, D("-0.25"), 404), 6: (400, D("0.25"), 404), 7: (600, 0, 606), 8: (None, None, None),
                   11: (0, None, 0), 12: (600, 0, 606)}


def test_statements_lead_to_the_stored_balance(spark):
    accounts = spark.createDataFrame([(1, 1, "A1", "KZT", D(100), True, DAY, None), (2, 2, "A2", "KZT", None, True, DAY, None),
                                      (3, 3, "A3", "KZT", D(5), True, DAY, None)], SCHEMA_DDL["bank_accounts"])
    march, may = dt.datetime(2025, 3, 31, 23, 59), dt.datetime(2025, 5, 1)
    rows = [(1, 1, 2, 30, "completed", march), (2, None, 1, 50, "completed", march), (3, 1, 1, 7, "completed", may),
            (4, 2, 1, 20, "completed", may), (5, 1, 2, 99, "failed", may), (6, 1, 2, 99, "completed", None),
            (7, 1, 2, None, "completed", may), (8, 1, 77, 10, "completed", may)]
    tx = spark.createDataFrame([(i, a, b, None if n is None else D(n), "USD", None, None, "x", s, DAY, at, None)
                                for i, a, b, n, s, at in rows], SCHEMA_DDL["bank_transactions"])
    got = {(r.account_id, r.month.month): tuple(r)[2:] for r in monthly_statements(accounts, tx).collect()}
    assert got == {(1, 3): (70, 50, 30, 90, 2), (1, 5): (90, 27, 17, 100, 3),
                   (2, 3): (None, 30, 0, None, 1), (2, 5): (None, 0, 20, None, 1)}


def test_keys_and_references_of_the_staff_schema(spark):
    staff = spark.createDataFrame([
        (1, "A", "A", "a@x", None, 1, None, D(0), None, None), (2, "B", "B", "a@x", "5", 9, None, D(1), None, None),
        (3, "C", "C", "A@x", "5", None, None, None, None, None)], SCHEMA_DDL["staff"])
    departments = spark.createDataFrame([(1, "D", None, None)], SCHEMA_DDL["departments"])
    projects = spark.createDataFrame([(1, "P", 9, None, None, None, None), (2, "Q", 1, None, None, None, None)],
                                     SCHEMA_DDL["projects"])
    day = DAY.date()
    lines = spark.createDataFrame([(1, 1, D(2), day), (1, 1, D(2), day), (1, 1, D(3), day), (1, 2, D(2), day), (8, 7, D(2), day)],
                                  SCHEMA_DDL["assignments"])
    got = {tuple(r) for r in staff_violations(staff, departments, projects, lines).collect()}
    assert got == {
        ("staff", "salary_check", "1", 1), ("staff", "email_unique", "1", 1), ("staff", "email_unique", "2", 1),
        ("staff", "phone_unique", "2", 1), ("staff", "phone_unique", "3", 1), ("staff", "dept_fk", "2", 1),
        ("projects", "dept_fk", "1", 1), ("assignments", "line_unique", "1/1/2025-03-10", 3),
        ("assignments", "employee_fk", "8/7/2025-03-10", 1), ("assignments", "project_fk", "8/7/2025-03-10", 1)}


def test_limits(spark):
    texts = ["9999999999999999.99", "9999999999999999.994999", "9999999999999999.995", "-1e30", "12", "1e400", "many", "NaN",
             "Infinity", "", None, "9" * 60]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert {r.i for r in rows.where(over_limit(F.col("t"), "9999999999999999.99")).collect()} == {2, 3, 5, 11}
    budgets = spark.createDataFrame([(1, "x" * 50 + "  ", None, D("2147483647.49")), (2, "é" * 51, "y" * 51, D("-2147483647.50"))],
                                    SCHEMA_DDL["departments"])
    assert {(r.rule, r.row_key, r.violations) for r in limit_violations(budgets, "departments").collect()} == {
        ("dept_name", 2, 1), ("location", 2, 1), ("budget", 2, 1)}
    assert all(set(limits) <= set(schema(name).names) for name, (_, limits) in LIMITS.items() if name != "salary_batches")


def test_first_accounts_are_opened_once(spark):
    customers = spark.createDataFrame([(i, s) for i, s in enumerate(["active", "active", None, "Active", "blocked", "active"], 1)],
                                      "customer_id bigint, status string")
    accounts = spark.createDataFrame([(40, 1, "FIRST-41", "USD", D(1), False, DAY, DAY), (7, None, "A", "KZT", None, True, DAY, None)],
                                     SCHEMA_DDL["bank_accounts"])
    enlarged = open_first_accounts(customers, accounts, DAY)
    new = sorted(tuple(r) for r in enlarged.where("account_id > 40").collect())
    assert new == [(42, 2, "FIRST-42", "KZT", D(0), True, DAY, None), (43, 3, "FIRST-43", "KZT", D(0), None, DAY, None),
                   (44, 6, "FIRST-44", "KZT", D(0), True, DAY, None)]
    assert open_first_accounts(customers, enlarged, DAY).count() == enlarged.count() == 5


def test_new_column_reads_its_default_in_old_files(spark, tmp_path):
    rows = [(1, "old", 1, D(1), dt.date(2024, 12, 31), None, None), (2, "new", 1, D(1), dt.date(2025, 1, 1), None, None),
            (3, "unknown", 1, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA_DDL["projects"]).write.parquet(f"{tmp_path}/projects.parquet")
    got = {r.project_id: r.created_date for r in project_created_date(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert got == {1: dt.datetime(2025, 1, 1), 2: dt.datetime(2025, 1, 1), 3: None}
    assert "created_date" not in spark.read.parquet(f"{tmp_path}/out/projects/before").columns
    once = with_created_date(schema("projects"), DAY)
    assert add_column(once, "created_date", "INT", "5") == once


def test_changes_through_a_view_reach_the_table(spark, tmp_path):
    rows = [(1, "A", "A", "a@x", "1", 1, 5, D(10), DAY.date(), "Inactive"), (2, "B", "B", None, None, 2, None, D(10), None, None),
            (3, "C", "C", None, None, 1, None, None, None, None), (8, "D", "D", None, None, None, None, D(1), None, None)]
    spark.createDataFrame(rows, SCHEMA_DDL["staff"]).write.parquet(f"{tmp_path}/staff.parquet")
    assert department_pay_floor(spark, str(tmp_path), f"{tmp_path}/out").count() == 5
    got = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/staff").collect()}
    assert got == {(*rows[0][:7], D(52000), *rows[0][8:]), *rows[1:],
                   (9, "New", "Hire", None, None, 1, None, D(58000), None, "Active")}
