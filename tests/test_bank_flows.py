"""Transfers, payroll, journal replay and privileges on hand-worked cases.

Every customer, account, iin and role below is made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerline.plans.graphs import privileges_held
from ledgerline.plans.payroll import batch_results, explode_items, parse_uploads, pay_items
from ledgerline.plans.transfers import POSTING_COLUMNS, post, prepare_requests, settle, validate
from ledgerline.sources.tables import SCHEMA_DDL

T0 = dt.datetime(2025, 4, 1, 9, 0)
D = Decimal


def _tables(spark, requests, accounts, customers, ledger=()):
    fx = spark.createDataFrame([
        (1, "USD", "KZT", D("480"), dt.datetime(2024, 12, 1), None),
        (2, "USD", "KZT", D("493"), dt.datetime(2025, 1, 1), None),
        (3, "EUR", "KZT", D("525"), dt.datetime(2025, 1, 1), None),
    ], SCHEMA_DDL["fx_rates"])
    return (spark.createDataFrame(requests, SCHEMA_DDL["transfer_requests"]),
            spark.createDataFrame(accounts, SCHEMA_DDL["bank_accounts"]),
            spark.createDataFrame(customers, SCHEMA_DDL["bank_customers"]), fx,
            spark.createDataFrame(list(ledger), SCHEMA_DDL["bank_transactions"]))


def _customer(cid, status="active", limit="500000"):
    return (cid, f"{cid:012d}", f"Person {cid}", None, None, status, T0, None if limit is None else D(limit))


def _account(aid, cid, ccy="KZT", balance="1000", active=True):
    return (aid, cid, f"ACC{aid:03d}", ccy, None if balance is None else D(balance), active, T0, None)


def _request(rid, src, dst, amount, ccy="KZT", minutes=0):
    return (rid, src, dst, None if amount is None else D(amount), ccy, "made-up", T0 + dt.timedelta(minutes=minutes))


def test_settlement_takes_requests_in_order(spark):
    tables = _tables(spark,
                     [_request(1, "ACC001", "ACC002", "80"), _request(2, "ACC001", "ACC002", "50", minutes=1),
                      _request(3, "ACC001", "ACC002", "20", minutes=2)],
                     [_account(1, 1, balance="100"), _account(2, 2)], [_customer(1), _customer(2)])
    prepared = prepare_requests(*tables)
    got = {r.request_id: (r.status, r.balance_after) for r in settle(prepared).collect()}
    assert got == {1: ("OK", D("20.00")), 2: ("Insufficient balance", D("20.00")), 3: ("OK", D("0.00"))}
    alone = {r.request_id: r.status for r in validate(prepared).collect()}
    assert alone == {1: "OK", 2: "OK", 3: "OK"}


def test_validation_statuses(spark):
    accounts = [_account(2, 1, "USD", "750"), _account(3, 2, "KZT", "500"), _account(6, 4, "KZT", "90000"),
                _account(10, 10, "KZT", "900000"), _account(11, 11, "KZT", "10", active=False)]
    customers = [_customer(1), _customer(2), _customer(4, status="blocked"), _customer(10), _customer(11)]
    requests = [_request(1, "ACC002", "ACC003", "100", "USD"), _request(2, "ACC006", "ACC003", "5"),
                _request(3, "ACC002", "ACC003", "751", "USD"), _request(4, "ACC010", "ACC003", "600000"),
                _request(5, "ACC002", "ACC003", None), _request(6, "ACC002", "ACC003", "1", "GBP"),
                _request(7, "ACC011", "ACC003", "1"), _request(8, "ACC002", "ACC011", "1", "USD"),
                _request(9, "acc002", "ACC003", "1", "USD")]
    got = {r.request_id: (r.status, r.amount_kzt) for r in validate(prepare_requests(
        *_tables(spark, requests, accounts, customers))).collect()}
    assert got == {1: ("OK", D("49300.00")), 2: ("Customer is not active", D("5.00")),
                   3: ("Insufficient balance", D("370243.00")), 4: ("Daily limit exceeded", D("600000.00")),
                   5: ("Invalid amount", None), 6: ("Rate not found", None),
                   7: ("Account not found", D("1.00")), 8: ("Destination account not found", D("493.00")),
                   9: ("Account not found", D("493.00"))}


def test_daily_limit_counts_ledger_and_accepted_requests(spark):
    ledger = [(1, 1, 2, D("300000"), "KZT", None, D("300000"), "transfer", "completed", T0, T0, None)]
    requests = [_request(1, "ACC001", "ACC002", "150000", minutes=5), _request(2, "ACC001", "ACC002", "50000", minutes=6),
                _request(3, "ACC001", "ACC002", "10", minutes=7)]
    tables = _tables(spark, requests, [_account(1, 1, balance="10000000"), _account(2, 2)],
                     [_customer(1, limit="500000"), _customer(2)], ledger)
    got = {r.request_id: r.status for r in settle(prepare_requests(*tables)).collect()}
    assert got == {1: "OK", 2: "OK", 3: "Daily limit exceeded"}


def test_postings_balance_and_number_above_ledger(spark):
    ledger = [(41, 1, 2, D("1"), "KZT", None, D("1"), "transfer", "completed", T0, T0, None)]
    requests = [_request(1, "ACC001", "ACC002", "100"), _request(2, "ACC002", "ACC003", "30", minutes=1),
                _request(3, "ACC001", "ACC003", "5000", minutes=2)]
    tables = _tables(spark, requests, [_account(1, 1), _account(2, 2, balance="500"), _account(3, 3, balance="750")],
                     [_customer(1), _customer(2), _customer(3)], ledger)
    prepared = prepare_requests(*tables)
    balances, rows = post(settle(prepared, keep=POSTING_COLUMNS), tables[1], 41, dt.datetime(2025, 4, 2))
    got = {r.account_id: (r.old_balance, r.new_balance) for r in balances.collect()}
    assert got == {1: (D("1000.00"), D("900.00")), 2: (D("500.00"), D("570.00")), 3: (D("750.00"), D("780.00"))}
    assert sum(n - o for o, n in got.values()) == 0
    assert sorted(r.transaction_id for r in rows.collect()) == [42, 43]


def test_privileges_follow_roles_and_revokes(spark):
    rows = []

    def ev(action, grantee, privilege=None, obj=None, member_of=None):
        rows.append((len(rows) + 1, T0 + dt.timedelta(minutes=len(rows)), action, grantee, privilege, obj, member_of))
    ev("GRANT", "Reader", "SELECT", "Employees")
    ev("GRANT", "writer", "insert", "employees")
    ev("GRANT", "writer", "UPDATE", "employees")
    ev("GRANT", "writer", member_of="reader")
    ev("GRANT", "admin", "DELETE", "employees")
    ev("GRANT", "admin", member_of="writer")
    ev("GRANT", "user1", member_of="reader")
    ev("GRANT", "user2", member_of="WRITER ")
    ev("GRANT", "user3", member_of="admin")
    ev("revoke", "user3", "SELECT", "accounts")                       # never granted: no effect
    ev("GRANT", "user4", "ALL", "accounts")
    ev("REVOKE", "user4", "DELETE", "accounts")
    ev("GRANT", "loop_a", member_of="loop_b")
    ev("GRANT", "loop_b", member_of="loop_a")
    ev("GRANT", "loop_b", "SELECT", "ledger")
    ev("GRANT", "user5", member_of="reader")
    ev("REVOKE", "user5", member_of="reader")
    events = spark.createDataFrame(rows, SCHEMA_DDL["access_events"])
    held = {}
    for r in privileges_held(events).collect():
        held.setdefault(r.grantee, set()).add((r.object_name, r.privilege))
    def emp(*p):
        return {("employees", x) for x in p}
    assert held["user1"] == emp("SELECT")
    assert held["user2"] == emp("SELECT", "INSERT", "UPDATE")
    assert held["user3"] == emp("SELECT", "INSERT", "UPDATE", "DELETE")
    assert held["user4"] == {("accounts", p) for p in ("SELECT", "INSERT", "UPDATE")}
    assert held["loop_a"] == held["loop_b"] == {("ledger", "SELECT")}
    assert "user5" not in held


def test_payroll_outcomes(spark):
    batches = spark.createDataFrame([
        (1, "ACC001", T0, '[{"iin":"000000000002","amount":"100.005","description":"pay"},{"iin":"999","amount":5}]'),
        (2, "ACC001", T0, '[{"iin":"000000000002","amount":"abc"}]'),
        (3, "NOPE", T0, '[{"iin":"000000000002","amount":1}]'),
        (4, "ACC001", T0, '[{"iin":"000000000002","amount":5000}]'),
        (5, "ACC001", T0, '[]'),
        (6, "ACC001", T0, '[{"iin":"000000000002","amount":1'),
    ], SCHEMA_DDL["salary_batches"])
    accounts = spark.createDataFrame([_account(1, 1, balance="1000"), _account(7, 2, active=False),
                                      _account(8, 2), _account(9, 2)], SCHEMA_DDL["bank_accounts"])
    customers = spark.createDataFrame([_customer(1), _customer(2)], SCHEMA_DDL["bank_customers"])
    parsed = parse_uploads(batches)
    paid = pay_items(explode_items(parsed), accounts, customers)
    items = {(r.batch_id, r.position): (r.status, r.amount, r.to_account_id) for r in paid.collect()}
    assert items[(1, 1)] == ("OK", D("100.01"), 8)
    assert items[(1, 2)] == ("Account not found", D("5.00"), None)
    assert items[(2, 1)][0] == "Invalid amount"
    assert items[(3, 1)][0] == "Company account not found"
    assert items[(4, 1)][0] == "Insufficient company balance for batch"
    res = {r.batch_id: (r.batch_error, r.successful, r.failed,
                        None if r.failed_details is None else [tuple(d) for d in r.failed_details])
           for r in batch_results(parsed, paid).collect()}
    assert res == {1: (None, 1, 1, [("999", "Account not found")]), 2: ("Invalid amount", None, None, None),
                   3: ("Company account not found", None, None, None),
                   4: ("Insufficient company balance for batch", None, None, None),
                   5: (None, 0, 0, []), 6: ("Invalid payload", None, None, None)}


def test_posting_twice_posts_nothing_new(spark, odd_dir):
    import tempfile
    from ledgerline.plans.transfers import transfer_posting
    out = tempfile.mkdtemp(prefix="posting-")
    first = transfer_posting(spark, odd_dir, out, as_of=dt.datetime(2026, 1, 1))
    moved = {r.account_id: r for r in first.collect()}
    legs = {}
    for p in spark.read.parquet(f"{out}/postings").collect():
        legs[p.from_account_id] = legs.get(p.from_account_id, 0) - p.amount
        legs[p.to_account_id] = legs.get(p.to_account_id, 0) + p.amount
    assert moved and set(moved) == set(legs) and sum(legs.values()) == 0
    for account, delta in legs.items():
        row = moved[account]
        assert row.new_balance is None if row.old_balance is None else row.new_balance - row.old_balance == delta
    second = transfer_posting(spark, odd_dir, out, as_of=dt.datetime(2026, 1, 2))
    assert {r.account_id: r for r in second.collect()} == moved
    postings = spark.read.parquet(f"{out}/postings")
    assert postings.select("request_id").distinct().count() == postings.count()
    top = spark.read.parquet(f"{odd_dir}/bank_transactions.parquet").agg(F.max("transaction_id")).first()[0]
    assert postings.agg(F.min("transaction_id")).first()[0] == top + 1


def _store(tables, folder):
    """Write the tables of ``_tables`` as an extract."""
    names = ["transfer_requests", "bank_accounts", "bank_customers", "fx_rates", "bank_transactions"]
    for name, table in zip(names, tables):
        table.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_late_request_cannot_spend_posted_money(spark, tmp_path):
    from ledgerline.plans.transfers import transfer_posting
    accounts, customers = [_account(1, 1, balance="100"), _account(2, 2, balance="7")], [_customer(1), _customer(2)]
    first, late = _request(1, "ACC001", "ACC002", "80", minutes=5), _request(2, "ACC001", "ACC002", "50")
    _store(_tables(spark, [first], accounts, customers), f"{tmp_path}/before")
    _store(_tables(spark, [late, first], accounts, customers), f"{tmp_path}/after")
    want = {(1, D("100.00"), D("20.00")), (2, D("7.00"), D("87.00"))}
    assert set(map(tuple, transfer_posting(spark, f"{tmp_path}/before", f"{tmp_path}/out").collect())) == want
    assert set(map(tuple, transfer_posting(spark, f"{tmp_path}/after", f"{tmp_path}/out").collect())) == want
    decisions = spark.read.parquet(f"{tmp_path}/out/decisions").collect()
    assert {(r.request_id, r.status) for r in decisions} == {(1, "OK"), (2, "Insufficient balance")}
    written = spark.read.parquet(f"{tmp_path}/out/accounts").where("account_id = 1").collect()
    assert [r.balance for r in written] == [D("20.00")] * 2


def test_reruns_do_not_duplicate(spark, small_dir):
    import tempfile
    from ledgerline.plans.maintenance import project_archive, validated_daily_load
    out = tempfile.mkdtemp(prefix="rerun-")
    first = project_archive(spark, small_dir, out).count()
    project_archive(spark, small_dir, out)
    assert spark.read.parquet(f"{out}/projects_archive").count() == first
    validated_daily_load(spark, small_dir, out)
    loaded = spark.read.parquet(f"{out}/loaded").count()
    validated_daily_load(spark, small_dir, out)
    assert spark.read.parquet(f"{out}/loaded").count() == loaded
