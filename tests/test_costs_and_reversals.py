"""Reversal chains, labour cost and revaluation, by hand-worked cases."""

import datetime as dt
from decimal import Decimal as D

from ledgerline.plans.costs import labour_shares, project_labour_cost, revaluation
from ledgerline.plans.ledger import dormant_accounts
from ledgerline.plans.reversals import chains
from ledgerline.sources.tables import SCHEMA_DDL

DAY = dt.datetime(2025, 3, 10)


def _at(seconds):
    return DAY + dt.timedelta(seconds=seconds)


def _ledger(spark, rows):
    """Rows of ``(id, from, to, amount, type, status, completed_at)``."""
    return spark.createDataFrame([(i, a, b, None if n is None else D(n), "USD", None, None, kind, status, DAY, at, None)
                                  for i, a, b, n, kind, status, at in rows], SCHEMA_DDL["bank_transactions"])


def test_reversals_lead_back_to_a_completed_transfer(spark):
    tx = _ledger(spark, [(1, 1, 2, 5, " Transfer ", "reversed", _at(0)), (2, 1, 2, 5, "transfer", "pending", None),
                         (3, 1, 2, 5, "payment", "completed", _at(0)), (4, 1, 2, 5, "transfer", None, _at(100))])
    entries = [(10, 1, None, 60), (11, None, 10, 61), (12, None, 11, 61), (13, None, 10, 3600), (14, None, 10, 59),
               (15, None, 14, 9999), (16, 2, None, 60), (17, 3, None, 60), (18, None, 17, 70), (19, 4, None, 99),
               (20, None, 21, 50), (21, None, 20, 50), (22, None, 21, 51), (23, 99, None, 5), (24, None, 98, 5),
               (25, None, 25, 5), (26, 1, None, None), (27, 4, None, 100)]
    long = [(100, 1, None, 1000), *((101 + i, None, 100 + i, 1001 + i) for i in range(40))]
    rows = spark.createDataFrame([(i, t, r, None if s is None else _at(s), "x") for i, t, r, s in [*entries, *long]],
                                 SCHEMA_DDL["ledger_reversals"])
    got = {r.reversal_id: (r.transaction_id, r.step, r.seconds_between) for r in chains(tx, rows).collect()}
    assert got == {10: (1, 1, 60), 11: (1, 2, 1), 12: (1, 3, 0), 13: (1, 2, 3540), 27: (4, 1, 0), 100: (1, 1, 1000),
                   **{101 + i: (1, 2 + i, 1) for i in range(40)}}


def test_labour_shares_add_up_to_the_pay(spark):
    people = spark.createDataFrame([(i, "A", "B", None, None, 1, None, s, DAY.date(), "Active") for i, s in
                                    [(1, D(1200)), (2, D("0.36")), (3, D(0)), (4, None), (5, D("100.06"))]], SCHEMA_DDL["staff"])
    march, april = DAY.date(), dt.date(2025, 4, 30)
    lines = spark.createDataFrame([(e, p, None if h is None else D(h), d) for e, p, h, d in [
        (1, 7, 1, march), (1, 8, 1, march), (1, 9, 1, march), (1, 9, None, march), (1, 7, 5, april), (1, 8, -5, april),
        (2, 8, 2, march), (2, 7, 2, march), (3, 7, 9, march), (4, 7, 9, march), (6, 7, 9, march), (1, None, 9, march),
        (5, 7, "0.5", march), (5, 7, "0.5", march), (5, 8, 2, march)]], SCHEMA_DDL["assignments"])
    got = {(r.employee_id, r.project_id, r.month.month): (r.hours, r.cost) for r in labour_shares(people, lines).collect()}
    assert got == {(1, 7, 3): (1, D("33.34")), (1, 8, 3): (1, D("33.33")), (1, 9, 3): (1, D("33.33")), (1, 7, 4): (5, 100),
                   (2, 7, 3): (2, D("0.02")), (2, 8, 3): (2, D("0.01")), (5, 7, 3): (1, D("2.78")), (5, 8, 3): (2, D("5.56"))}


def test_labour_cost_leaves_no_pay_out(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        got = project_labour_cost(spark, folder).toPandas()
        assert len(got) and not got.duplicated(["project_id", "month"]).any()
        last = got.sort_values("month").groupby("project_id").agg({"cost": "sum", "cost_to_date": "last"})
        assert (last.cost == last.cost_to_date).all()


def test_revaluation_splits_off_the_rate(spark):
    accounts = spark.createDataFrame([(i, i, f"A{i}", c, None if b is None else D(b), True, DAY, None) for i, c, b in [
        (1, "USD", 100), (2, "USD", 50), (3, "EUR", 10), (4, "usd", 9), (5, "EUR", None), (6, "KZT", 9), (7, "RUB", "0.07")]], SCHEMA_DDL["bank_accounts"])
    days = [DAY + dt.timedelta(days=i) for i in range(5)]
    tx = _ledger(spark, [(1, None, 1, 5, "x", "completed", days[0]), (2, 1, 2, 30, "x", "completed", days[2]),
                         (3, 1, 3, 7, "x", "completed", days[2]), (4, 1, 3, 99, "x", "failed", days[2]),
                         (5, 8, 9, 1, "x", "completed", days[3]), (6, 1, 3, 7, "x", "completed", None)])
    fx = spark.createDataFrame([(i, c, "KZT", None if r is None else D(r), at, None) for i, c, r, at in [
        (1, "USD", 500, days[0] - dt.timedelta(days=9)), (2, "USD", 510, days[1]), (3, "USD", "510.5", days[1]),
        (4, "USD", None, days[2]), (5, "USD", 400, days[4]), (6, "EUR", 600, days[2]),
        (7, "RUB", "0.071428", days[0])]], SCHEMA_DDL["fx_rates"])
    got = {(r.currency, r.date.day - DAY.day): tuple(r)[2:] for r in revaluation(accounts, tx, fx).collect()}
    assert got == {
        ("USD", 0): (157, 500, 78500, None), ("USD", 1): (157, D("510.5"), D("80148.5"), D("1648.5")),
        ("USD", 2): (150, D("510.5"), 76575, 0), ("USD", 3): (150, D("510.5"), 76575, 0),
        ("EUR", 0): (3, None, None, None), ("EUR", 1): (3, None, None, None), ("EUR", 2): (10, 600, 6000, None),
        ("EUR", 3): (10, 600, 6000, 0),
        **{("RUB", i): (D("0.07"), D("0.071428"), 0, 0 if i else None) for i in range(4)}}


def test_accounts_opened_lately_are_not_dormant(spark, tmp_path):
    old, new = DAY - dt.timedelta(days=400), DAY - dt.timedelta(days=1)
    spark.createDataFrame([(i, i, f"A{i}", "KZT", D(1), True, at, None) for i, at in [(1, new), (2, old), (3, None), (4, old)]],
                          SCHEMA_DDL["bank_accounts"]).write.parquet(f"{tmp_path}/bank_accounts.parquet")
    _ledger(spark, [(1, 4, None, 5, "x", "completed", DAY)]).write.parquet(f"{tmp_path}/bank_transactions.parquet")
    assert {r.account_id for r in dormant_accounts(spark, str(tmp_path)).collect()} == {2, 3}
