"""Approximate jobs stay within their error bounds against exact brute force."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.plans import ledger
from ledgerline.sources.tables import table_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _ledger(data_dir):
    return pd.read_parquet(table_path(data_dir, "bank_transactions")).drop_duplicates("transaction_id")


def test_quantiles_rank_error(spark, data_dir):
    got = ledger.approx_amount_quantiles(spark, data_dir).toPandas()
    tx = _ledger(data_dir)
    tx = tx[tx.amount_kzt.notna()]
    assert len(got) == tx.type.nunique(dropna=False)
    for row in got.itertuples():
        values = tx[tx.type == row.type].amount_kzt if row.type is not None else tx[tx.type.isna()].amount_kzt
        values = values.astype(float)
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below = (values < float(v)).sum()
            at_or_below = (values <= float(v)).sum()
            assert below <= q * n + 0.01 * n
            assert at_or_below >= q * n - 0.01 * n


def test_distinct_counterparties_bound(spark, data_dir):
    got = ledger.approx_distinct_counterparties(spark, data_dir).toPandas().set_index("from_account_id")
    tx = _ledger(data_dir)
    tx = tx[tx.from_account_id.notna()]
    exact = tx.groupby("from_account_id").agg(n=("transaction_id", "size"), r=("to_account_id", "nunique"))
    assert set(got.index) == set(exact.index.astype("int64"))
    joined = got.join(exact)
    assert (joined.tx_count == joined.n).all()
    assert ((joined.est_recipients >= 0) & (joined.est_recipients <= joined.tx_count)).all()
    within = (joined.est_recipients - joined.r).abs() <= 0.10 * joined.r
    assert within.mean() >= 0.95


def test_daily_active_bound(spark, data_dir):
    got = ledger.approx_daily_active_accounts(spark, data_dir).toPandas()
    tx = pd.read_parquet(table_path(data_dir, "bank_transactions"))
    tx = tx[tx.from_account_id.notna()]
    exact = tx.groupby(tx.created_at.dt.date).from_account_id.nunique()
    got = got.set_index("date").est_active
    assert set(got.index) == set(exact.index)
    err = (got - exact.reindex(got.index)).abs() / exact.reindex(got.index)
    assert (err <= 0.15).all() and (err <= 0.05).mean() >= 0.95


def _exchanged_bytes(node):
    own, below = node.metrics().get("dataSize"), node.children()
    return (own.get().value() if own.isDefined() else 0) + sum(_exchanged_bytes(below.apply(i)) for i in range(below.size()))


def test_accounts_with_few_recipients_have_small_sketches(spark, tmp_path):
    accounts = 20_000
    spark.range(3 * accounts).select(
        F.col("id").alias("transaction_id"), (F.col("id") % accounts).alias("from_account_id"),
        F.when(F.col("id") % accounts != 7, F.col("id") % 40_000).alias("to_account_id"),
    ).write.parquet(f"{tmp_path}/bank_transactions.parquet")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan keeps all its steps and their metrics
    try:
        got = ledger.approx_distinct_counterparties(spark, str(tmp_path))
        rows = got.collect()
        moved = _exchanged_bytes(got._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert 0 < moved < 1000 * accounts
    assert {(r.tx_count, r.est_recipients) for r in rows if r.from_account_id != 7} == {(3, 2)}
    assert [r.est_recipients for r in rows if r.from_account_id == 7] == [0]
