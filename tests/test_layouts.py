"""Written layouts keep the rows and let lookups skip data."""

import contextlib
import glob
import io
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerline.plans import maintenance
from ledgerline.sources.tables import load


def _plan(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_clustered_ledger_lets_lookups_skip_files(spark, small_dir):
    out = tempfile.mkdtemp(prefix="layout-")
    back = maintenance.ledger_clustered_layout(spark, small_dir, out)
    raw = load(spark, small_dir, "bank_transactions")
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    files = glob.glob(os.path.join(out, "ledger", "*.parquet"))
    assert len(files) > 2

    def overlaps(path, account):
        meta = pq.ParquetFile(path).metadata
        col = meta.schema.to_arrow_schema().get_field_index("from_account_id")
        for g in range(meta.num_row_groups):
            st = meta.row_group(g).column(col).statistics
            if st is None or not st.has_min_max or st.min <= account <= st.max:
                return True
        return False
    account = 1
    touched = sum(overlaps(f, account) for f in files)
    assert touched <= 2, f"{touched} of {len(files)} files may hold account {account}"
    plan = _plan(spark.read.parquet(os.path.join(out, "ledger")).where(F.col("from_account_id") == account))
    assert "PushedFilters: [IsNotNull(from_account_id), EqualTo(from_account_id,1)]" in plan


def test_bucketed_customers_read_one_bucket(spark, small_dir):
    out = tempfile.mkdtemp(prefix="layout-")
    back = maintenance.customer_bucketed_layout(spark, small_dir, out, buckets=8)
    raw = load(spark, small_dir, "bank_customers")
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    table = [t.name for t in spark.catalog.listTables() if t.name.startswith("customers_by_iin_")][-1]
    lookup = spark.table(table).where(F.col("iin") == "000000000001")
    lookup.collect()
    assert "SelectedBucketsCount: 1 out of 8" in _plan(lookup)


def test_partitioned_layouts_prune(spark, small_dir):
    out = tempfile.mkdtemp(prefix="layout-")
    maintenance.staff_derived_key_layout(spark, small_dir, out)
    by_year = spark.read.parquet(os.path.join(out, "staff")).where(F.col("hire_year") == 2020)
    assert "PartitionFilters: [isnotnull(hire_year" in _plan(by_year)
    maintenance.active_account_subset(spark, small_dir, out)
    active = spark.read.parquet(os.path.join(out, "accounts")).where(F.col("subset") == "active")
    assert "PartitionFilters: [isnotnull(subset" in _plan(active)
    assert {d for d in os.listdir(os.path.join(out, "accounts")) if d.startswith("subset=")} == {
        "subset=active", "subset=other"}
