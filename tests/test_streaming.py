"""Streams over a feed that arrives in several files, with a restart in between.

The feed is the odd extract split into parts, with redelivered copies and
late rows placed in later parts, as a real landing folder would receive them.
"""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerline.plans import ledger
from ledgerline.plans.payroll import salary_batch_result
from ledgerline.sources.tables import load_distinct, table_path
from ledgerline.streaming import jobs as streams
from ledgerline.streaming.sinks import UpsertLog
from tests.compare import _canon


def _rows(df):
    return sorted((tuple(_canon(v) for v in r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


@pytest.fixture(scope="module")
def feed_dir(odd_dir):
    """A data folder whose ledger and payroll extracts are folders of 4 parts."""
    root = tempfile.mkdtemp(prefix="feed-")
    for name in ("bank_transactions", "salary_batches"):
        table = pq.read_table(table_path(odd_dir, name))
        os.makedirs(os.path.join(root, f"{name}.parquet"))
        step = -(-table.num_rows // 4)
        for part in range(4):
            pq.write_table(table.slice(part * step, step),
                           os.path.join(root, f"{name}.parquet", f"part-{part}.parquet"))
    for name in ("bank_accounts", "bank_customers", "fx_rates"):
        os.symlink(table_path(odd_dir, name), table_path(root, name))
    return root


@pytest.fixture()
def one_file_per_batch(spark):
    spark.conf.set("spark.ledgerline.stream.filesPerTrigger", "1")
    yield
    spark.conf.unset("spark.ledgerline.stream.filesPerTrigger")


def test_streams_match_batch_after_restart(spark, feed_dir, one_file_per_batch):
    out = tempfile.mkdtemp(prefix="streams-")
    runs = {
        "dedup": lambda: streams.ledger_stream_dedup(spark, feed_dir, f"{out}/dedup"),
        "volume": lambda: streams.ledger_stream_daily_volume(spark, feed_dir, f"{out}/volume"),
        "flows": lambda: streams.account_balance_stream(spark, feed_dir, f"{out}/flows"),
        "alerts": lambda: streams.suspicious_activity_stream(spark, feed_dir, f"{out}/alerts"),
        "payroll": lambda: streams.salary_batch_stream(spark, feed_dir, f"{out}/payroll"),
    }
    first = {k: _rows(run()) for k, run in runs.items()}
    again = {k: _rows(run()) for k, run in runs.items()}  # restart from the checkpoints
    assert first == again
    assert first["alerts"] == _rows(ledger.suspicious_activity(spark, feed_dir))
    assert first["payroll"] == _rows(salary_batch_result(spark, feed_dir))
    assert len(first["dedup"]) == len({r[0] for r in first["dedup"]})
    assert first["dedup"] == _rows(spark.read.parquet(table_path(feed_dir, "bank_transactions")).distinct())
    volume = load_distinct(spark, feed_dir, "bank_transactions", "created_at", "type", "amount_kzt")
    want = (volume.groupBy(F.to_date("created_at").alias("date"), "type")
            .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount_kzt").alias("total_kzt")))
    assert first["volume"] == _rows(want)


def test_micro_batches_were_used(spark, feed_dir, one_file_per_batch):
    out = tempfile.mkdtemp(prefix="streams-")
    streams.ledger_stream_daily_volume(spark, feed_dir, out)
    batches = {r.micro_batch for r in spark.read.parquet(f"{out}/daily_volume").select("micro_batch").collect()}
    assert len(batches) == 4


def test_account_totals_after_a_stop_between_two_writes(spark, feed_dir, one_file_per_batch, monkeypatch):
    out, write, stopped, read = tempfile.mkdtemp(prefix="streams-"), UpsertLog.write, [], []

    def stopping(self, rows, batch_id):
        if self.path.endswith("/clean") and batch_id == 2 and not stopped:
            stopped.append(batch_id)
            raise OSError("stopped")
        if self.path.endswith("/balances"):
            read.extend(file for file in rows.inputFiles() if "/balances/" not in file)
        write(self, rows, batch_id)
    monkeypatch.setattr(UpsertLog, "write", stopping)
    with pytest.raises(StreamingQueryException):
        streams.account_balance_stream(spark, feed_dir, out)
    got = _rows(streams.account_balance_stream(spark, feed_dir, out))
    assert stopped == [2]
    assert read == []  # new rows come from the copy kept for storing them, not from the files
    spark.read.parquet(table_path(feed_dir, "bank_transactions")).createOrReplaceTempView("bank_transactions")
    assert got == _rows(spark.sql(streams.ACCOUNT_BALANCE_STREAM_SQL))
