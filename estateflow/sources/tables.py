"""Declared schemas and readers for the parcel, record and lookup tables.

Tables are read with explicit schemas rather than inferred ones, so a wrong or drifted
file fails at read time and every later plan is typed before any data is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 59 columns of the assessor parcel extract, in file order.
PARCEL_SCHEMA = T.StructType(
    [
        T.StructField(name, dtype, nullable=True)
        for name, dtype in [
            ("parcelid", T.LongType()),
            ("id", T.LongType()),
            ("airconditioningtypeid", T.IntegerType()),
            ("architecturalstyletypeid", T.IntegerType()),
            ("basementsqft", T.DoubleType()),
            ("bathroomcnt", T.DoubleType()),
            ("bedroomcnt", T.DoubleType()),
            ("buildingclasstypeid", T.IntegerType()),
            ("buildingqualitytypeid", T.IntegerType()),
            ("calculatedbathnbr", T.DoubleType()),
            ("decktypeid", T.IntegerType()),
            ("finishedfloor1squarefeet", T.DoubleType()),
            ("calculatedfinishedsquarefeet", T.DoubleType()),
            ("finishedsquarefeet12", T.DoubleType()),
            ("finishedsquarefeet13", T.DoubleType()),
            ("finishedsquarefeet15", T.DoubleType()),
            ("finishedsquarefeet50", T.DoubleType()),
            ("finishedsquarefeet6", T.DoubleType()),
            ("fips", T.IntegerType()),
            ("fireplacecnt", T.DoubleType()),
            ("fullbathcnt", T.DoubleType()),
            ("garagecarcnt", T.DoubleType()),
            ("garagetotalsqft", T.DoubleType()),
            ("hashottuborspa", T.StringType()),
            ("heatingorsystemtypeid", T.IntegerType()),
            ("latitude", T.DoubleType()),
            ("longitude", T.DoubleType()),
            ("lotsizesquarefeet", T.DoubleType()),
            ("poolcnt", T.DoubleType()),
            ("poolsizesum", T.DoubleType()),
            ("pooltypeid10", T.DoubleType()),
            ("pooltypeid2", T.DoubleType()),
            ("pooltypeid7", T.DoubleType()),
            ("propertycountylandusecode", T.StringType()),
            ("propertylandusetypeid", T.IntegerType()),
            ("propertyzoningdesc", T.StringType()),
            ("rawcensustractandblock", T.DoubleType()),
            ("regionidcity", T.LongType()),
            ("regionidcounty", T.LongType()),
            ("regionidneighborhood", T.LongType()),
            ("regionidzip", T.LongType()),
            ("roomcnt", T.DoubleType()),
            ("storytypeid", T.IntegerType()),
            ("threequarterbathnbr", T.DoubleType()),
            ("typeconstructiontypeid", T.IntegerType()),
            ("unitcnt", T.DoubleType()),
            ("yardbuildingsqft17", T.DoubleType()),
            ("yardbuildingsqft26", T.DoubleType()),
            ("yearbuilt", T.DoubleType()),
            ("numberofstories", T.DoubleType()),
            ("fireplaceflag", T.StringType()),
            ("structuretaxvaluedollarcnt", T.DoubleType()),
            ("taxvaluedollarcnt", T.DoubleType()),
            ("assessmentyear", T.IntegerType()),
            ("landtaxvaluedollarcnt", T.DoubleType()),
            ("taxamount", T.DoubleType()),
            ("taxdelinquencyflag", T.StringType()),
            ("taxdelinquencyyear", T.DoubleType()),
            ("censustractandblock", T.LongType()),
        ]
    ]
)

# The valuation-error feed: one row per record delivery.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("parcelid", T.LongType()),
        T.StructField("logerror", T.DoubleType()),
        T.StructField("transactiondate", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Code lookups: table name -> (code column, description column). Each decodes the
# parcel column of the same name.
LOOKUPS = {
    "airconditioningtype": ("airconditioningtypeid", "airconditioningdesc"),
    "architecturalstyletype": ("architecturalstyletypeid", "architecturalstyledesc"),
    "buildingclasstype": ("buildingclasstypeid", "buildingclassdesc"),
    "heatingorsystemtype": ("heatingorsystemtypeid", "heatingorsystemdesc"),
    "propertylandusetype": ("propertylandusetypeid", "propertylandusedesc"),
    "storytype": ("storytypeid", "storydesc"),
    "typeconstructiontype": ("typeconstructiontypeid", "typeconstructiondesc"),
}

PARCELS = "properties_2017"
RECORDS = "predictions_2017"


def lookup_schema(table: str) -> T.StructType:
    key, desc = LOOKUPS[table]
    return T.StructType([T.StructField(key, T.IntegerType()), T.StructField(desc, T.StringType())])


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with a declared schema."""
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PARCELS, PARCEL_SCHEMA)


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RECORDS, RECORD_SCHEMA)


def read_lookup(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return read_table(spark, tables_dir, table, lookup_schema(table))


def read_lookups(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_lookup(spark, tables_dir, t) for t in LOOKUPS}
