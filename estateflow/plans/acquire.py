"""Acquire: build the wide valuation-error table once and serve it from the saved copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estateflow.operators.relational import unmatched_records, wide_table
from estateflow.session import job_dir
from estateflow.sources.database import read_database_tables
from estateflow.sources.saved_copy import materialise
from estateflow.sources.tables import LOOKUPS, PARCELS, RECORDS, read_lookups, read_parcels, read_records


def build_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lazy plan: located parcels x records, decoded by the seven lookups."""
    return wide_table(read_parcels(spark, tables_dir), read_records(spark, tables_dir), read_lookups(spark, tables_dir))


def acquire_wide_table(spark: SparkSession, tables_dir: str, refresh: bool = False, root: str | None = None) -> DataFrame:
    """The wide table, read back from its newest complete saved copy.

    With ``refresh`` (or when no complete copy exists) the table is rebuilt from the
    nine source tables and saved as a new version first.
    """
    root = root or job_dir(spark, "wide_table", tables_dir)
    return materialise(spark, root, lambda: build_wide_table(spark, tables_dir), refresh=refresh)


def acquire_wide_table_from_database(
    spark: SparkSession,
    url: str,
    properties: dict,
    slices: int = 64,
    refresh: bool = False,
    root: str | None = None,
) -> DataFrame:
    """The wide table built from the nine tables held in a relational database.

    The parcel and record tables are read in ``slices`` parallel, non-overlapping id
    ranges and the lookups whole; the join, decoding, saved copy and refresh rules are
    those of :func:`acquire_wide_table`. The saved copy is keyed by the connection URL.
    """
    root = root or job_dir(spark, "wide_table_from_database", url)

    def build() -> DataFrame:
        t = read_database_tables(spark, url, properties, slices)
        return wide_table(t[PARCELS], t[RECORDS], {name: t[name] for name in LOOKUPS})

    return materialise(spark, root, build, refresh=refresh)


def quarantine_unmatched(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Records that the wide table loses, with the reason, found anew and saved on every run."""
    root = root or job_dir(spark, "wide_table_quarantine", tables_dir)
    return materialise(
        spark, root, lambda: unmatched_records(read_parcels(spark, tables_dir), read_records(spark, tables_dir)), refresh=True
    )
