"""Sequential settlement of what draws on an account: transfer requests and payroll uploads.

Whether a request passes depends on which earlier requests of the same
account passed (each accepted one uses up balance and that day's limit), so
the decision is an ordered fold and has no associative form.  Everything
that does not depend on that state is computed by Spark first; only the fold
runs in Python.  Rows are hash-partitioned by source account and sorted by
(account, time, kind, id) within each partition, and ``mapInPandas``
streams through the sorted partition batch by batch, carrying the running
state across batch boundaries, so no account's requests are ever held in
memory at once (``applyInPandas`` would materialise each whole group).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship the fold with the task itself, so executors need not have this package
# installed: the module's functions are pickled by value, not by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: ``needed`` must be available, ``spent`` is taken from it; they differ where part of an upload fails.
EVENT_COLUMNS = ["source_id", "at", "kind", "event_id", "static_status", "needed", "spent", "spent_kzt", "rate_found",
                 "balance", "daily_limit_kzt", "day", "ledger_sent_kzt"]
REQUEST, UPLOAD = 0, 1
TOO_LITTLE = {REQUEST: "Insufficient balance", UPLOAD: "Insufficient company balance for batch"}
SETTLED_EVENTS = "kind INT, event_id BIGINT, status STRING, balance_after DECIMAL(18,2)"


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current = None          # source account being folded
    available = None        # its available balance (None when unknown)
    spent_today: dict = {}  # accepted KZT by day for the current account
    for batch in batches:
        statuses, after = [], []
        for row in batch.itertuples(index=False):
            if row.source_id != current:
                current = row.source_id
                available = None if pd.isna(row.balance) else Decimal(row.balance)
                spent_today = {}
            status = row.static_status
            if status is None:
                if available is not None and available < Decimal(row.needed):
                    status = TOO_LITTLE[row.kind]
                elif not row.rate_found:
                    status = "Rate not found"
                else:
                    kzt = Decimal(row.spent_kzt)
                    used = Decimal(row.ledger_sent_kzt) + spent_today.get(row.day, Decimal(0))
                    if row.daily_limit_kzt is not None and not pd.isna(row.daily_limit_kzt) \
                            and used + kzt > Decimal(row.daily_limit_kzt):
                        status = "Daily limit exceeded"
                    else:
                        status = "OK"
                        if available is not None:
                            available -= Decimal(row.spent)
                        spent_today[row.day] = spent_today.get(row.day, Decimal(0)) + kzt
            statuses.append(status)
            after.append(available)
        yield pd.DataFrame({"kind": batch["kind"], "event_id": batch["event_id"], "status": statuses,
                            "balance_after": after})


def settle_events(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fold the events of each ``source_id`` in (at, kind, event_id) order.

    ``events`` carries ``EVENT_COLUMNS``: ``static_status`` is the first failing
    check that needs no running state (or null), ``spent_kzt`` what an accepted
    event adds to the day's KZT, unrounded, and ``ledger_sent_kzt`` the KZT
    already sent by the account on ``day`` according to the ledger.  All events
    of an account share one available balance.
    """
    n = partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = (events.select(*EVENT_COLUMNS)
               .repartition(n, "source_id")
               .sortWithinPartitions("source_id", "at", "kind", "event_id"))
    return ordered.mapInPandas(_fold, SETTLED_EVENTS)


def request_events(requests: DataFrame) -> DataFrame:
    """Transfer requests as events; ``amount_kzt_exact`` is the unrounded amount x rate."""
    return requests.select(
        "source_id", F.col("created_at").alias("at"), F.lit(REQUEST).alias("kind"), F.col("request_id").alias("event_id"),
        "static_status", F.col("amount").alias("needed"), F.col("amount").alias("spent"),
        F.col("amount_kzt_exact").alias("spent_kzt"), "rate_found", "balance", "daily_limit_kzt", "day", "ledger_sent_kzt")


def settle_in_order(requests: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fold transfer requests per ``source_id`` in (created_at, request_id) order."""
    return (settle_events(request_events(requests), partitions)
            .select(F.col("event_id").alias("request_id"), "status", "balance_after"))
