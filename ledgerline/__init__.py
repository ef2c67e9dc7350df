"""ledgerline: Spark jobs for a multi-currency retail bank and its staff records.

The package is organised as

- ``sources``   declared table schemas, readers and table writers;
- ``functions`` column expressions (rounding, names, dates, JSON);
- ``operators`` reusable DataFrame operators (rates, ordering, windows,
  changes, integrity rules, layouts, graphs, journals, settlement);
- ``plans``     the named jobs, each ``(spark, data_dir) -> DataFrame``;
- ``streaming`` Structured Streaming versions of the ledger jobs.
"""

__version__ = "0.1.0"
