"""Readers for the raw inputs, each with a declared schema (no inference pass)."""

from ledgerfleet.sources.schemas import (
    LEDGER_SCHEMA,
    LEDGER_FIELDS,
    LEDGER_NUMERIC_FIELDS,
    LEDGER_TEXT_FIELDS,
    TRIP_RECORD_SCHEMA,
    TRIP_FIELDS,
    TRIP_JSON_SCHEMA,
    VENDOR_REGISTRY_SCHEMA,
    PAYMENT_CODES_SCHEMA,
    FEED_SCHEMA,
)
from ledgerfleet.sources.loans import read_ledger_table, read_ledger_csv, typed_loans
from ledgerfleet.sources.trips import (
    read_trip_records,
    read_trip_json,
    with_trip_calendar,
    read_trip_files,
)
from ledgerfleet.sources.lookups import (
    read_vendor_table,
    read_vendor_csv,
    vendor_registry,
    read_payment_table,
    read_payment_csv,
    payment_methods,
)

__all__ = [
    "LEDGER_SCHEMA",
    "LEDGER_FIELDS",
    "LEDGER_NUMERIC_FIELDS",
    "LEDGER_TEXT_FIELDS",
    "TRIP_RECORD_SCHEMA",
    "TRIP_FIELDS",
    "TRIP_JSON_SCHEMA",
    "VENDOR_REGISTRY_SCHEMA",
    "PAYMENT_CODES_SCHEMA",
    "FEED_SCHEMA",
    "read_ledger_table",
    "read_ledger_csv",
    "typed_loans",
    "read_trip_records",
    "read_trip_json",
    "with_trip_calendar",
    "read_trip_files",
    "read_vendor_table",
    "read_vendor_csv",
    "vendor_registry",
    "read_payment_table",
    "read_payment_csv",
    "payment_methods",
]
