"""Hand-worked results on small seeds; names and identifiers are invented."""

import datetime as dt
from decimal import Decimal

from ledgerline.plans.bank import balance_summary
from ledgerline.plans.staff import dashboard
from ledgerline.sources.tables import SCHEMA_DDL

D = Decimal
T0 = dt.datetime(2025, 1, 1)


def test_balance_summary_ranks_account_rows(spark):
    limits = [900000, 450000, 700000, 300000, 250000, 150000, 800000, 500000, 600000, 1000000]
    customers = spark.createDataFrame(
        [(i, f"{i:012d}", f"Client {i}", None, None, "active", T0, D(lim)) for i, lim in enumerate(limits, 1)],
        SCHEMA_DDL["bank_customers"])
    seed = [(1, "KZT", "180000"), (1, "USD", "750"), (2, "KZT", "220000"), (2, "EUR", "340"),
            (3, "KZT", "95000"), (4, "RUB", "42000"), (5, "KZT", "28000"), (6, "USD", "120"),
            (7, "EUR", "460"), (8, "KZT", "670000")]
    accounts = spark.createDataFrame(
        [(i, c, f"N{i:02d}", ccy, D(b), True, T0, None) for i, (c, ccy, b) in enumerate(seed, 1)],
        SCHEMA_DDL["bank_accounts"])
    fx = spark.createDataFrame([(1, "USD", "KZT", D("493"), T0, None), (2, "EUR", "KZT", D("525"), T0, None),
                                (3, "RUB", "KZT", D("5.2"), T0, None), (4, "KZT", "USD", D("0.0021"), T0, None)],
                               SCHEMA_DDL["fx_rates"])
    got = {}
    for r in balance_summary(customers, accounts, fx).collect():
        got.setdefault(r.customer_id, set()).add((r.total_balance_kzt, r.daily_limit_percent, r.rank))
    want = {8: ("670000", "134.00", 1), 1: ("549750", "61.08", 2), 2: ("398500", "88.56", 4),
            7: ("241500", "30.19", 6), 4: ("218400", "72.80", 7), 3: ("95000", "13.57", 8),
            6: ("59160", "39.44", 9), 5: ("28000", "11.20", 10)}
    assert got == {c: {(D(t), D(p), r)} for c, (t, p, r) in want.items()}


def test_department_dashboard(spark):
    departments = spark.createDataFrame([(101, "Dept A", "Block 1", None), (102, "Dept B", "Block 2", None),
                                         (103, "Dept C", "Block 3", None)], SCHEMA_DDL["departments"])
    staff = spark.createDataFrame(
        [(i, f"F{i}", f"L{i}", None, None, d, None, D(s), None, "Active")
         for i, (d, s) in enumerate([(101, 50000), (101, 55000), (102, 48000), (102, 52000), (103, 60000)], 1)],
        SCHEMA_DDL["staff"])
    projects = spark.createDataFrame([(201, "P1", 101, D(75000), None, None, "Active"),
                                      (202, "P2", 101, D(120000), None, None, "Active"),
                                      (203, "P3", 102, D(50000), None, None, "Active")], SCHEMA_DDL["projects"])
    got = {r.dept_id: (r.employee_count, r.avg_salary, r.active_projects, r.total_project_budget,
                       r.budget_per_employee) for r in dashboard(departments, staff, projects).collect()}
    assert got == {101: (2, D("52500.00"), 2, D("195000.00"), D("97500.00")),
                   102: (2, D("50000.00"), 1, D("50000.00"), D("25000.00")),
                   103: (1, D("60000.00"), 0, D("0.00"), D("0.00"))}
