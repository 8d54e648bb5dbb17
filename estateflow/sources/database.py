"""Reading source tables from a relational database over JDBC.

Large tables are read in parallel, non-overlapping slices of a numeric key. Spark's
partitioned JDBC read gives the first slice every key below the first boundary (and the
null keys) and the last slice every key from the last boundary up, so rows at either end
of the range, or outside the bounds taken earlier, are still read exactly once. Small
lookup tables are read whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estateflow.sources.tables import LOOKUPS, PARCEL_SCHEMA, PARCELS, RECORD_SCHEMA, RECORDS, lookup_schema


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple[int, int] | None:
    """Minimum and maximum of ``key``, computed by the database."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_sliced(
    spark: SparkSession, url: str, table: str, key: str, slices: int, properties: dict, fetch_size: int = 10_000
) -> DataFrame:
    """A table read in ``slices`` parallel range slices of ``key``."""
    props = {**properties, "fetchsize": str(fetch_size)}
    bounds = key_bounds(spark, url, table, key, props)
    if bounds is None or slices <= 1 or bounds[0] == bounds[1]:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(
        url, table, column=key, lowerBound=lo, upperBound=hi + 1, numPartitions=slices, properties=props
    )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast a database table's columns to the declared schema, in declared order.

    Database drivers map column types their own way (decimals for amounts, wider integers
    for codes); casting by name gives the same types the file readers declare. Raises
    ValueError if the table lacks a declared column.
    """
    present = {c.lower(): c for c in df.columns}
    absent = [f.name for f in schema.fields if f.name.lower() not in present]
    if absent:
        raise ValueError(f"the table lacks the columns {', '.join(absent)}")
    return df.select(*[F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_database_tables(spark: SparkSession, url: str, properties: dict, slices: int = 64) -> dict[str, DataFrame]:
    """The parcel and record tables in slices of their ids, and the seven lookups whole,
    each conformed to its declared schema."""
    out = {
        PARCELS: conform(read_sliced(spark, url, PARCELS, "id", slices, properties), PARCEL_SCHEMA),
        RECORDS: conform(read_sliced(spark, url, RECORDS, "id", slices, properties), RECORD_SCHEMA),
    }
    for table in LOOKUPS:
        out[table] = conform(spark.read.jdbc(url, table, properties=properties), lookup_schema(table))
    return out
