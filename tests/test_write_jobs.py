"""Invariants of the jobs that write tables, on the odd extract."""

import tempfile

from pyspark.sql import functions as F

from ledgerline.plans import maintenance
from ledgerline.sources.tables import load


def _ids(df, col):
    return {r[0] for r in df.select(col).collect()}


def test_ingest_splits_every_id_once(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    clean = _ids(maintenance.ledger_ingest(spark, odd_dir, out), "transaction_id")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    bad = _ids(quarantine, "transaction_id")
    assert clean.isdisjoint(bad)
    assert clean | bad == _ids(load(spark, odd_dir, "bank_transactions"), "transaction_id")
    assert quarantine.count() == len(bad)
    assert _ids(quarantine, "reason") <= {"amount_null", "currency_check", "type_check", "no_account"}
    out = tempfile.mkdtemp(prefix="ingest-")
    good = _ids(maintenance.customer_ingest(spark, odd_dir, out), "customer_id")
    held = _ids(spark.read.parquet(f"{out}/quarantine"), "customer_id")
    assert good.isdisjoint(held) and good | held == _ids(load(spark, odd_dir, "bank_customers"), "customer_id")


def test_cascade_leaves_no_orphans(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="cascade-")
    cascaded = maintenance.project_delete_cascade(spark, odd_dir, out)
    kept_projects = spark.read.parquet(f"{out}/projects")
    kept_lines = spark.read.parquet(f"{out}/assignments")
    gone = load(spark, odd_dir, "projects").join(kept_projects.select("project_id"), "project_id", "left_anti")
    assert kept_lines.join(gone, "project_id", "left_semi").count() == 0
    assert kept_lines.count() + cascaded.count() == load(spark, odd_dir, "assignments").count()
    never = load(spark, odd_dir, "assignments").join(load(spark, odd_dir, "projects"), "project_id", "left_anti")
    assert never.exceptAll(kept_lines).count() == 0


def test_set_null_clears_every_reference(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="setnull-")
    changed = maintenance.department_delete_set_null(spark, odd_dir, out)
    deleted = load(spark, odd_dir, "departments").where(F.col("location").isNull()).select("dept_id")
    for table in ("staff", "projects"):
        assert spark.read.parquet(f"{out}/{table}").join(deleted, "dept_id", "left_semi").count() == 0
    assert spark.read.parquet(f"{out}/departments").join(deleted, "dept_id", "left_semi").count() == 0
    assert changed.where(F.col("old_dept_id").isNull()).count() == 0


def test_archive_keeps_every_row_once(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="archive-")
    moved = maintenance.project_archive(spark, odd_dir, out)
    kept = spark.read.parquet(f"{out}/projects")
    source = load(spark, odd_dir, "projects")
    assert kept.count() + moved.count() == source.count()
    assert _ids(kept, "project_id").isdisjoint(_ids(moved, "project_id"))


def test_stored_summary_keeps_its_name(spark, odd_dir, small_dir):
    out = tempfile.mkdtemp(prefix="summary-")
    for data in (odd_dir, small_dir):
        rows = maintenance.department_summary_refresh(spark, data, out, table="summary_test").collect()
        assert sorted(spark.table("summary_test").collect()) == sorted(rows)
        assert len(rows) == load(spark, data, "departments").count()
        days = maintenance.salary_batch_summary(spark, data, out, table="salaries_test").count()
        assert spark.table("salaries_test").count() == days
    assert [t.name for t in spark.catalog.listTables() if t.name.endswith("_test")] == ["salaries_test", "summary_test"]


def test_day_that_turns_bad_is_no_longer_read(spark, odd_dir, tmp_path):
    accounts, ledger = load(spark, odd_dir, "bank_accounts"), load(spark, odd_dir, "bank_transactions")
    good = maintenance.validated_daily_load(spark, odd_dir, f"{tmp_path}/out").where("accepted").orderBy("date").first().date
    before = maintenance.loaded_ledger(spark, f"{tmp_path}/out")
    assert before.where(F.to_date("created_at") == good).count() > 0
    bad_row = ledger.where(F.to_date("created_at") == good).limit(1).withColumn("transaction_id", F.lit(-1).cast("long"))
    ledger.unionByName(bad_row.withColumn("amount", F.lit(None).cast("decimal(18,2)"))).write.parquet(f"{tmp_path}/bank_transactions.parquet")
    accounts.write.parquet(f"{tmp_path}/bank_accounts.parquet")
    n = before.count()
    gone = before.where(F.to_date("created_at") == good).count()
    maintenance.validated_daily_load(spark, str(tmp_path), f"{tmp_path}/out")
    after = maintenance.loaded_ledger(spark, f"{tmp_path}/out")
    assert after.where(F.to_date("created_at") == good).count() == 0 and after.count() == n - gone


def test_only_the_replaced_month_is_written_again(spark, small_dir, tmp_path):
    def files():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "assignments").rglob("part-*.parquet")}
    first = maintenance.timesheet_month_replace(spark, small_dir, str(tmp_path))
    rows, before = first.count(), files()
    assert maintenance.timesheet_month_replace(spark, small_dir, str(tmp_path)).count() == rows
    same = {p for p, t in files().items() if before.get(p) == t}
    assert {p.parent.name for p in before if p not in same} == {"month=2025-06"}
