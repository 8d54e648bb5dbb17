"""Readers and writers: declared-schema table reads, the saved copy, CSV and JDBC."""

from estateflow.sources.tables import (
    LOOKUPS,
    PARCEL_SCHEMA,
    RECORD_SCHEMA,
    read_lookup,
    read_parcels,
    read_records,
    read_table,
)

__all__ = [
    "LOOKUPS",
    "PARCEL_SCHEMA",
    "RECORD_SCHEMA",
    "read_lookup",
    "read_parcels",
    "read_records",
    "read_table",
]
