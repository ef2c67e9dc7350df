"""Results do not depend on the session time zone (timestamps carry no zone)."""

import pytest

from ledgerline.jobs import JOBS, REFERENCE_SQL
from tests.compare import assert_same_rows

ZONE_SENSITIVE = ["ledger_compound_filter", "account_history_lookup", "suspicious_activity",
                  "daily_transaction_report", "salary_batch_summary", "dormant_accounts"]


@pytest.fixture()
def almaty(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Almaty")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_rows_in_another_zone(spark, odd_dir, almaty, name):
    assert_same_rows(JOBS[name](spark, odd_dir), REFERENCE_SQL[name], odd_dir)
