"""Declared schemas, readers and writers for the bank and staff tables."""

from ledgerline.sources.tables import (
    SCHEMA_DDL,
    TABLES,
    distinct_copies,
    load,
    load_distinct,
    schema,
)
