"""Closing the day: requests and payroll on one balance, by hand-worked cases."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from ledgerline.operators.runs import CommittedRuns
from ledgerline.plans.day_close import bank_day_close
from ledgerline.sources.tables import SCHEMA_DDL

T0 = dt.datetime(2025, 4, 1, 9, 0)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


@pytest.fixture
def extract(spark, tmp_path):
    """Made-up accounts: 1 is a company with 1000 and a daily limit of 600, 2 and 3 receive, 4 has no known balance."""
    def write(requests, uploads, name="in"):
        folder = f"{tmp_path}/{name}"
        tables = {
            "bank_customers": [(i, f"{i:012d}", f"Person {i}", None, None, "active", T0, D(600) if i == 1 else None)
                               for i in range(1, 5)],
            "bank_accounts": [(i, i, f"ACC{i}", "KZT", balance, True, T0, None)
                              for i, balance in enumerate([D(1000), D(5), D(0), None], 1)],
            "fx_rates": [(1, "USD", "KZT", D(500), dt.datetime(2025, 1, 1), None)],
            "bank_transactions": [(70, 2, 3, D(1), "KZT", None, D(1), "transfer", "completed", T0, T0, None)],
            "transfer_requests": [(i, f"ACC{a}", f"ACC{b}", D(amount), "KZT", "made up", _at(m)) for i, a, b, amount, m in requests],
            "salary_batches": [(i, f"ACC{a}", _at(m), p if isinstance(p, str) else json.dumps(
                [{"iin": f"{who:012d}", "amount": amount} for who, amount in p])) for i, a, m, p in uploads],
        }
        for table, rows in tables.items():
            spark.createDataFrame(rows, SCHEMA_DDL[table]).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
        return folder
    return write


REQUESTS = [(1, 1, 2, 300, 0), (2, 1, 2, 200, 20), (3, 1, 3, 100, 30), (4, 4, 2, 50, 5)]
UPLOADS = [(1, 1, 10, [(2, 150), (9, 400), (3, 50)]), (2, 1, 40, [(2, 401)]), (3, 1, 50, "no list"), (4, 1, 0, [(3, 20)])]


def _statuses(spark, out, table, *keys):
    return {tuple(r[k] for k in keys): r.status for r in spark.read.parquet(f"{out}/{table}").collect()}


def test_one_balance_and_one_limit(spark, extract, tmp_path):
    out = f"{tmp_path}/out"
    got = {r[0]: tuple(r)[1:] for r in bank_day_close(spark, extract(REQUESTS, UPLOADS), out, as_of=T0).collect()}
    # 1000: request 300, upload 20 (same time, after the request), upload 200 of 600 paid, then 480 are left.
    # 520 KZT are sent by then: 200 more would pass the limit of 600, and so would 100.
    assert _statuses(spark, out, "requests", "request_id") == {
        (1,): "OK", (2,): "Daily limit exceeded", (3,): "Daily limit exceeded", (4,): "OK"}
    assert _statuses(spark, out, "uploads", "batch_id") == {(1,): "OK", (2,): "OK", (3,): "Invalid payload", (4,): "OK"}
    assert _statuses(spark, out, "items", "batch_id", "position") == {
        (1, 1): "OK", (1, 2): "Account not found", (1, 3): "OK", (2, 1): "OK", (4, 1): "OK"}
    assert got == {1: (D(1000), D(300), D(621), D(0), D(79)), 2: (D(5), D(0), D(0), D(901), D(906)),
                   3: (D(0), D(0), D(0), D(70), D(70)), 4: (None, D(50), D(0), D(0), None)}
    postings = spark.read.parquet(f"{out}/postings").orderBy("transaction_id").collect()
    assert [(r.transaction_id, r.request_id, r.batch_id, r.position) for r in postings] == [
        (71, 1, None, None), (72, None, 4, 1), (73, 4, None, None), (74, None, 1, 1), (75, None, 1, 3), (76, None, 2, 1)]
    audit = {r.record_id: (r.old_values.balance, r.new_values.balance) for r in spark.read.parquet(f"{out}/audit_log").collect()}
    assert audit == {i: (row[0], row[4]) for i, row in got.items()}
    summary = spark.read.parquet(f"{out}/salary_summary").collect()
    assert [(r.salary_count, r.total_salary_kzt) for r in summary] == [(4, D(621))]


def test_upload_without_money_is_refused_whole(spark, extract, tmp_path):
    out = f"{tmp_path}/out"
    # 900 are gone when the upload asks for 101, of which only 1 could be paid.
    got = bank_day_close(spark, extract([], [(1, 1, 0, [(2, 900)]), (2, 1, 1, [(2, 1), (9, 100)]), (3, 1, 2, [(3, 100)])]), out)
    assert {r.account_id: r.new_balance for r in got.collect()} == {1: D(0), 2: D(905), 3: D(100)}
    assert _statuses(spark, out, "items", "batch_id", "position") == {
        (1, 1): "OK", (2, 1): "Insufficient company balance for batch", (2, 2): "Insufficient company balance for batch",
        (3, 1): "OK"}


def test_stopped_and_repeated_runs(spark, extract, tmp_path, monkeypatch):
    data = extract(REQUESTS, UPLOADS)
    want = bank_day_close(spark, data, f"{tmp_path}/whole", as_of=T0).collect()
    write = CommittedRuns.write
    for stop_at in ("postings", "salary_summary"):
        def stopping(self, table, rows):
            if table == stop_at:
                raise OSError("stopped")
            return write(self, table, rows)
        monkeypatch.setattr(CommittedRuns, "write", stopping)
        with pytest.raises(OSError):
            bank_day_close(spark, data, f"{tmp_path}/out", as_of=T0)
    monkeypatch.setattr(CommittedRuns, "write", write)
    for _ in range(2):
        assert set(bank_day_close(spark, data, f"{tmp_path}/out", as_of=T0).collect()) == set(want)
    runs = CommittedRuns(spark, f"{tmp_path}/out")
    assert len(runs.finished) == 2
    ledger = runs.read("postings", "transaction_id BIGINT, request_id BIGINT").collect()
    assert sorted(r.transaction_id for r in ledger) == [71, 72, 73, 74, 75, 76]
    # A late request finds the money spent.
    late = extract([*REQUESTS, (9, 1, 2, 80, -5)], UPLOADS, "late")
    assert set(bank_day_close(spark, late, f"{tmp_path}/out", as_of=T0).collect()) == set(want)


def test_inputs_are_read_once_for_all_tables(spark, extract, tmp_path, monkeypatch):
    again, write, kept = {}, CommittedRuns.write, spark.sparkContext._jsc.getPersistentRDDs().size()

    def noting(self, table, rows):
        again[table] = {name for name in ("bank_transactions", "bank_accounts", "transfer_requests")
                        if any(f"/{name}.parquet" in file for file in rows.inputFiles())}
        return write(self, table, rows)
    monkeypatch.setattr(CommittedRuns, "write", noting)
    bank_day_close(spark, extract(REQUESTS, UPLOADS), f"{tmp_path}/out")
    assert {"requests", "items", "postings", "accounts", "daily_report", "salary_summary"} < set(again)
    assert not any(again.values())
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_repeated_and_empty_ledger_rows(spark, extract, tmp_path):
    data, out = extract([(1, 1, 2, 300, 0)], []), f"{tmp_path}/out"
    # Made-up rows: 200 sent earlier that day stand there twice and count once; the last row has no values but its time.
    sent = (80, 1, 3, D(200), "KZT", None, D(200), "transfer", "completed", T0, T0, None)
    empty = (81, *[None] * 8, T0, None, None)
    spark.createDataFrame([sent, sent, empty], SCHEMA_DDL["bank_transactions"]).write.mode("overwrite").parquet(
        f"{data}/bank_transactions.parquet")
    assert {r.account_id: r.new_balance for r in bank_day_close(spark, data, out, as_of=T0).collect()} == {1: D(700), 2: D(305)}
    report = spark.read.parquet(f"{out}/daily_report").collect()
    assert {(r.type, r.tx_count, r.total_volume) for r in report} == {("transfer", 2, D(500)), (None, 1, None)}
    summary = spark.read.parquet(f"{out}/salary_summary").collect()
    assert {(r.day, r.salary_count, r.total_salary_kzt) for r in summary} == {
        (T0.replace(hour=0), 0, None), (None, 0, None)}
