"""Joins of parcels, valuation-error records and code lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow.session import checked_broadcast, checked_broadcasts
from estateflow.sources.tables import LOOKUPS

RECORD_KEY = "prediction_id"
RECORD_COLUMNS = ["logerror", "transactiondate", "loaded_at"]


def located(parcels: DataFrame) -> DataFrame:
    """Parcels with both coordinates; the filter reaches the parquet scan."""
    return parcels.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def join_records(parcels: DataFrame, records: DataFrame) -> DataFrame:
    """Inner match of parcels and their records on parcelid.

    The record id becomes ``prediction_id`` so the result has one ``id`` (the parcel's).
    Parcels with no record drop out and parcels with several repeat; nothing is
    deduplicated. This is the one large join: both sides shuffle on parcelid, and
    adaptive execution splits a hot parcel's partition. The narrow records are hashed, so
    the wide parcels are neither sorted nor spilled.
    """
    recs = records.select(
        F.col("parcelid").alias("__pid"),
        F.col("id").alias(RECORD_KEY),
        *RECORD_COLUMNS,
    ).hint("shuffle_hash")
    joined = parcels.join(recs, parcels["parcelid"] == recs["__pid"], "inner")
    return joined.select(*[parcels[c] for c in parcels.columns], RECORD_KEY, *RECORD_COLUMNS)


def decode_codes(df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Left-join each lookup on its code column and append its description.

    Lookups are dimension tables that do not grow; each is broadcast after its row count
    is checked, so the fact side is never shuffled for decoding. A null code or one
    absent from the lookup gives a null description.
    """
    used = {
        table: (key, lookups[table].select(F.col(key).alias("__k"), F.col(desc)))
        for table, (key, desc) in LOOKUPS.items()
        if table in lookups and key in df.columns
    }
    sized = checked_broadcasts({table: dim for table, (_key, dim) in used.items()})
    out = df
    for table, (key, _dim) in used.items():
        dim, _n = sized[table]
        out = out.join(dim, out[key] == dim["__k"], "left").drop("__k")
    return out


def wide_table(parcels: DataFrame, records: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Located parcels matched to their records and decoded by every lookup (70 columns)."""
    return decode_codes(join_records(located(parcels), records), lookups)


def code_coverage_gaps(parcels: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Per coded column, each non-null code that its lookup cannot decode, with parcel counts.

    The seven code columns are stacked as (column, code) rows from one scan and counted
    first (partially map-side, so a hot code costs one row per task); only the counted
    codes meet the lookups, unioned and broadcast after their size is checked.
    """
    stacked = parcels.select(
        F.inline(
            F.array(*[F.struct(F.lit(key).alias("code_column"), F.col(key).cast("int").alias("code")) for key, _ in LOOKUPS.values()])
        )
    ).where(F.col("code").isNotNull())
    counted = stacked.groupBy("code_column", "code").agg(F.count(F.lit(1)).alias("parcels"))
    known = None
    for table, (key, _) in LOOKUPS.items():
        part = lookups[table].select(F.lit(key).alias("__col"), F.col(key).cast("int").alias("__k"))
        known = part if known is None else known.unionByName(part)
    known, _n = checked_broadcast(known)
    missing = counted.join(
        known, (counted["code_column"] == known["__col"]) & (counted["code"] == known["__k"]), "left_anti"
    )
    return missing.select("code_column", "code", "parcels")


def unmatched_records(parcels: DataFrame, records: DataFrame) -> DataFrame:
    """Records that give no wide-table row, with the reason: no parcel or no location."""
    p = parcels.select(
        F.col("parcelid").alias("__pid"),
        (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("__located"),
    )
    j = records.join(p, records["parcelid"] == p["__pid"], "left")
    return j.where(F.col("__pid").isNull() | ~F.col("__located")).select(
        *[records[c] for c in records.columns],
        F.when(F.col("__pid").isNull(), F.lit("no_parcel")).otherwise(F.lit("no_location")).alias("reason"),
    )
