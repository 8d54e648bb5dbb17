import datetime
import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T
from estateflow.session import cut_lineage
from estateflow.sources.saved_copy import complete_versions, materialise
from estateflow.sources.tables import RECORD_SCHEMA


def test_saved_copy_serves_only_complete_writes(spark):
    root = tempfile.mkdtemp(prefix="copy-") + "/t"
    os.makedirs(root + "/v-000000000000000-partial")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(len(calls),)], "x int")

    assert materialise(spark, root, build).first()["x"] == 1
    assert materialise(spark, root, build).first()["x"] == 1
    assert materialise(spark, root, build, refresh=True).first()["x"] == 2
    assert len(complete_versions(spark, root)) == 2


def test_conform_casts_driver_types_to_declared_schema(spark):
    from estateflow.sources.database import conform

    declared = T.StructType([
        T.StructField("parcelid", T.LongType()), T.StructField("taxamount", T.DoubleType()),
        T.StructField("fips", T.IntegerType()),
    ])
    got = spark.createDataFrame(
        [("11", "1234.50", 6037), (None, None, None)], "PARCELID string, TaxAmount string, fips long"
    )
    got = got.withColumn("TaxAmount", got["TaxAmount"].cast("decimal(12,2)"))
    out = conform(got, declared)
    assert out.schema == T.StructType([T.StructField(f.name, f.dataType, True) for f in declared.fields])
    assert [tuple(r) for r in out.collect()] == [(11, 1234.5, 6037), (None, None, None)]
    with pytest.raises(ValueError, match="absent"):
        conform(got, T.StructType([*declared.fields, T.StructField("absent", T.StringType())]))


def test_wide_table_from_conformed_tables_equals_file_wide_table(spark, data_root):
    from pyspark.sql import functions as F

    from estateflow.operators.relational import wide_table
    from estateflow.plans.acquire import build_wide_table
    from estateflow.sources.database import conform
    from estateflow.sources.tables import LOOKUPS, PARCEL_SCHEMA, PARCELS, RECORDS, RECORD_SCHEMA, lookup_schema

    tables = f"{data_root}/odd"

    def as_driver_would(name, schema):
        # Mimic a database driver: wider integers and upper-case names (doubles stay
        # doubles, so NaN survives as it would in a database that stores it).
        df = spark.read.parquet(f"{tables}/{name}.parquet")
        cols = []
        for f in df.schema.fields:
            c = F.col(f.name)
            if isinstance(f.dataType, T.IntegerType):
                c = c.cast("long")
            cols.append(c.alias(f.name.upper()))
        return conform(df.select(*cols), schema)

    lookups = {t: as_driver_would(t, lookup_schema(t)) for t in LOOKUPS}
    got = wide_table(as_driver_would(PARCELS, PARCEL_SCHEMA), as_driver_would(RECORDS, RECORD_SCHEMA), lookups)
    want = build_wide_table(spark, tables)
    assert got.schema == want.schema
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stored_tables_are_compressed_well(spark):
    for path in cut_lineage(spark.range(10)).inputFiles():
        assert pq.ParquetFile(path.removeprefix("file://")).metadata.row_group(0).column(0).compression == "ZSTD"
