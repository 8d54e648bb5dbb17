"""Data-quality jobs on the source and wide tables: profiles of missing values, code
coverage, record multiplicity, duplicates, quarantines, stage audits and the CSV export.

Each function takes the session and the folder holding the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estateflow.functions.columns import county_from_fips
from estateflow.operators.features import derived_features, fit_year_bins
from estateflow.operators.missing import column_null_profile, fill_defaults, fit_sparsity_pruner, row_null_histogram
from estateflow.operators.outliers import fit_sequential_fences
from estateflow.operators.relational import code_coverage_gaps, decode_codes
from estateflow.plans.acquire import acquire_wide_table, quarantine_unmatched
from estateflow.plans.clean import (
    COLUMN_SHARE,
    DEFAULT_FILLS,
    OUTLIER_COLUMNS,
    OUTLIER_K,
    ROW_SHARE,
    cleaned_table,
    cleaning_run_state,
)
from estateflow.session import new_run_dir
from estateflow.sources.csv_io import read_csv_table, write_csv_table
from estateflow.sources.tables import LOOKUPS, PARCEL_SCHEMA, RECORD_SCHEMA, read_lookups, read_parcels, read_records

WIDE_PREVIEW = [
    "parcelid", "id", "prediction_id", "logerror", "transactiondate", "loaded_at", "latitude", "longitude",
    "airconditioningtypeid", "architecturalstyletypeid", "buildingclasstypeid", "heatingorsystemtypeid",
    "propertylandusetypeid", "storytypeid", "typeconstructiontypeid", "airconditioningdesc",
    "architecturalstyledesc", "buildingclassdesc", "heatingorsystemdesc", "propertylandusedesc", "storydesc",
    "typeconstructiondesc",
]
APPROX_DISTINCT_COLUMNS = [
    "airconditioningtypeid", "heatingorsystemtypeid", "propertylandusetypeid", "buildingqualitytypeid", "fips",
    "regionidcity", "regionidcounty", "regionidneighborhood", "regionidzip", "censustractandblock",
    "propertycountylandusecode", "propertyzoningdesc",
]
CSV_PREVIEW = [
    "parcelid", "id", "fips", "hashottuborspa", "latitude", "propertycountylandusecode", "propertyzoningdesc",
    "fireplaceflag", "assessmentyear", "taxamount", "taxdelinquencyflag", "taxdelinquencyyear",
    "censustractandblock", "prediction_id", "logerror", "transactiondate", "loaded_at", "heatingorsystemdesc",
    "propertylandusedesc", "typeconstructiondesc",
]


def acquire_wide_table_query(spark: SparkSession, tables_dir: str, refresh: bool = False) -> DataFrame:
    """The wide table served from its saved copy (built on first use or refresh)."""
    return acquire_wide_table(spark, tables_dir, refresh).select(*WIDE_PREVIEW)


def clean_wide_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned study table, rebuilt from the raw tables and written as the new saved
    copy that the analyses read."""
    return cleaned_table(spark, tables_dir, refresh=True)


def column_null_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing counts and fractions per column of the wide table."""
    return column_null_profile(acquire_wide_table(spark, tables_dir))


def row_null_histogram_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the wide table counted by how many fields they lack."""
    return row_null_histogram(acquire_wide_table(spark, tables_dir))


def parcel_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing counts and fractions per column over every parcel."""
    return column_null_profile(read_parcels(spark, tables_dir))


def null_profile_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing fractions per county and column of the wide table."""
    wide = acquire_wide_table(spark, tables_dir)
    return column_null_profile(wide, group_col=county_from_fips("fips"), group_name="county")


def prune_sparse_columns_and_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parcel table without mostly-empty columns, then without mostly-empty rows."""
    parcels = read_parcels(spark, tables_dir)
    return fit_sparsity_pruner(parcels, COLUMN_SHARE, ROW_SHARE, always_keep=("parcelid",)).transform(parcels)


def fill_defaults_before_pruning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit count and heating description given their default fills on the wide table."""
    wide = acquire_wide_table(spark, tables_dir)
    return fill_defaults(wide, DEFAULT_FILLS).select("prediction_id", "parcelid", "unitcnt", "heatingorsystemdesc")


def derived_property_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County, age, tax rate, value per square foot and absolute error on every wide row."""
    wide = acquire_wide_table(spark, tables_dir)
    return derived_features(wide).select(
        "prediction_id", "parcelid", "county", "age", "taxrate", "dollars_per_sqft", "abs_logerror"
    )


def _sequential_fences(spark: SparkSession, tables_dir: str, approximate: bool):
    wide = acquire_wide_table(spark, tables_dir)
    return wide, fit_sequential_fences(wide, list(OUTLIER_COLUMNS), OUTLIER_K, approximate=approximate)


def iqr_outlier_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rows that survive the sequential interquartile fences."""
    wide, fences = _sequential_fences(spark, tables_dir, False)
    return fences.transform(wide).select("prediction_id", "parcelid", *OUTLIER_COLUMNS)


def sequential_outlier_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, fences and surviving counts of each step of the outlier removal."""
    _, fences = _sequential_fences(spark, tables_dir, False)
    return fences.report(spark)


def approx_outlier_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same steps with sketch quartiles, for inputs too large for exact ones."""
    _, fences = _sequential_fences(spark, tables_dir, True)
    return fences.report(spark)


def year_built_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-built band per cleaned row, with the outer edges taken from the data."""
    df = cleaned_table(spark, tables_dir)
    bins = fit_year_bins(df)
    return bins.transform(df).select("prediction_id", "yearbuilt", "age_bin")


def parcel_code_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parcel with the descriptions of its seven codes."""
    parcels = read_parcels(spark, tables_dir)
    decoded = decode_codes(parcels, read_lookups(spark, tables_dir))
    return decoded.select(
        "parcelid", "airconditioningdesc", "architecturalstyledesc", "buildingclassdesc", "heatingorsystemdesc",
        "propertylandusedesc", "storydesc", "typeconstructiondesc",
    )


def lookup_code_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes used by parcels that their lookup cannot decode, with parcel counts."""
    return code_coverage_gaps(read_parcels(spark, tables_dir), read_lookups(spark, tables_dir))


def unmatched_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the wide table loses, with the reason, saved next to the wide table."""
    return quarantine_unmatched(spark, tables_dir)


def remove_duplicate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once collapsed to one row (all columns compared)."""
    return read_records(spark, tables_dir).dropDuplicates()


def parcel_record_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many parcels have 0, 1, 2, ... distinct error records."""
    parcels = read_parcels(spark, tables_dir).select("parcelid")
    records = read_records(spark, tables_dir).select("parcelid", "id").dropDuplicates(["id", "parcelid"])
    per_parcel = records.groupBy("parcelid").agg(F.count(F.lit(1)).alias("records"))
    counted = parcels.join(per_parcel, "parcelid", "left").select(F.coalesce("records", F.lit(0)).cast("int").alias("records"))
    return counted.groupBy("records").agg(F.count(F.lit(1)).alias("parcels"))


def approx_distinct_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based count of distinct values per code and region column (HyperLogLog++).

    The columns are stacked as (column, value) rows, values in their text form (which
    keeps integer codes distinct), and sketched per column: each group then carries one
    sketch, merged partially map-side, instead of one very wide row holding all twelve.
    """
    parcels = read_parcels(spark, tables_dir)
    stacked = parcels.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in APPROX_DISTINCT_COLUMNS]
            )
        )
    )
    sketched = stacked.groupBy("column_name").agg(F.approx_count_distinct("v", 0.01).alias("n"))
    names = spark.createDataFrame([(c,) for c in APPROX_DISTINCT_COLUMNS], "column_name string")
    return names.join(sketched, "column_name", "left").select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("distinct_values")
    )


def cleaning_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns after each stage of the acquire and clean jobs."""
    parcels, records = read_parcels(spark, tables_dir), read_records(spark, tables_dir)
    wide = acquire_wide_table(spark, tables_dir)
    state = cleaning_run_state(spark, tables_dir)
    stage_rows, stage_columns = state["stage_rows"], state["stage_columns"]
    rows = [
        (1, "parcels", parcels.count(), len(PARCEL_SCHEMA.fields)),
        (2, "records", records.count(), len(RECORD_SCHEMA.fields)),
        (3, "joined", wide.count(), len(wide.columns)),
        (4, "land_use", stage_rows["land_use"], stage_columns["land_use"]),
        (5, "ranges", stage_rows["ranges"], stage_columns["ranges"]),
        (6, "sparse", stage_rows["sparse"], stage_columns["sparse"]),
        (7, "outliers", stage_rows["outliers"], stage_columns["outliers"]),
    ]
    return spark.createDataFrame(rows, "stage_order int, stage string, rows bigint, columns int")


def csv_cache_round_trip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The wide table exported as one headed CSV folder and read back with its schema."""
    wide = acquire_wide_table(spark, tables_dir)
    folder = folder or new_run_dir(spark, "wide_table_csv")
    write_csv_table(wide, folder)
    return read_csv_table(spark, folder, wide.schema).select(*CSV_PREVIEW)



# Reference SQL over the source tables (``cleaned_table.sql`` defines ``wide`` and ``cleaned``).
ACQUIRE_WIDE_TABLE_SQL = "SELECT " + ", ".join(WIDE_PREVIEW) + " FROM wide"

CLEAN_WIDE_TABLE_SQL = "SELECT * FROM cleaned"

YEAR_BUILT_BINS_SQL = "SELECT prediction_id, yearbuilt, age_bin FROM cleaned"

FILL_DEFAULTS_BEFORE_PRUNING_SQL = """
SELECT prediction_id, parcelid,
       CASE WHEN unitcnt IS NULL OR isnan(unitcnt) THEN 1.0 ELSE unitcnt END AS unitcnt,
       coalesce(heatingorsystemdesc, 'None') AS heatingorsystemdesc
FROM wide
"""

DERIVED_PROPERTY_FEATURES_SQL = """
SELECT prediction_id, parcelid,
       CASE WHEN fips = 6037 THEN 'Los_Angeles' WHEN fips = 6059 THEN 'Orange' ELSE 'Ventura' END AS county,
       CASE WHEN NOT isnan(yearbuilt) THEN 2017 - yearbuilt END AS age,
       CASE WHEN taxvaluedollarcnt <> 0 AND NOT isnan(taxvaluedollarcnt) AND NOT isnan(taxamount)
            THEN taxamount / taxvaluedollarcnt END AS taxrate,
       CASE WHEN calculatedfinishedsquarefeet <> 0 AND NOT isnan(calculatedfinishedsquarefeet) AND NOT isnan(taxvaluedollarcnt)
            THEN taxvaluedollarcnt / calculatedfinishedsquarefeet END AS dollars_per_sqft,
       CASE WHEN NOT isnan(logerror) THEN abs(logerror) END AS abs_logerror
FROM wide
"""

PARCEL_CODE_DECODE_SQL = """
SELECT p.parcelid, a.airconditioningdesc, s.architecturalstyledesc, b.buildingclassdesc, h.heatingorsystemdesc,
       l.propertylandusedesc, t.storydesc, c.typeconstructiondesc
FROM properties_2017 p
LEFT JOIN airconditioningtype a ON p.airconditioningtypeid = a.airconditioningtypeid
LEFT JOIN architecturalstyletype s ON p.architecturalstyletypeid = s.architecturalstyletypeid
LEFT JOIN buildingclasstype b ON p.buildingclasstypeid = b.buildingclasstypeid
LEFT JOIN heatingorsystemtype h ON p.heatingorsystemtypeid = h.heatingorsystemtypeid
LEFT JOIN propertylandusetype l ON p.propertylandusetypeid = l.propertylandusetypeid
LEFT JOIN storytype t ON p.storytypeid = t.storytypeid
LEFT JOIN typeconstructiontype c ON p.typeconstructiontypeid = c.typeconstructiontypeid
"""

LOOKUP_CODE_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{key}' AS code_column, CAST(p.{key} AS INTEGER) AS code, count(*) AS parcels "
    f"FROM properties_2017 p LEFT JOIN {table} d ON p.{key} = d.{key} "
    f"WHERE p.{key} IS NOT NULL AND d.{key} IS NULL GROUP BY p.{key}"
    for table, key in [
        ("airconditioningtype", "airconditioningtypeid"),
        ("architecturalstyletype", "architecturalstyletypeid"),
        ("buildingclasstype", "buildingclasstypeid"),
        ("heatingorsystemtype", "heatingorsystemtypeid"),
        ("propertylandusetype", "propertylandusetypeid"),
        ("storytype", "storytypeid"),
        ("typeconstructiontype", "typeconstructiontypeid"),
    ]
)

UNMATCHED_PREDICTIONS_SQL = """
SELECT r.*, CASE WHEN p.parcelid IS NULL THEN 'no_parcel' ELSE 'no_location' END AS reason
FROM predictions_2017 r LEFT JOIN properties_2017 p ON r.parcelid = p.parcelid
WHERE p.parcelid IS NULL OR p.latitude IS NULL OR p.longitude IS NULL
"""

REMOVE_DUPLICATE_PREDICTIONS_SQL = "SELECT DISTINCT * FROM predictions_2017"

PARCEL_RECORD_MULTIPLICITY_SQL = """
SELECT CAST(coalesce(n, 0) AS INTEGER) AS records, count(*) AS parcels
FROM properties_2017 p
LEFT JOIN (SELECT parcelid, count(DISTINCT id) AS n FROM predictions_2017 GROUP BY parcelid) r ON p.parcelid = r.parcelid
GROUP BY 1
"""

_WIDE_TYPES = (
    [(f.name, f.dataType.simpleString()) for f in PARCEL_SCHEMA.fields]
    + [("prediction_id", "bigint"), ("logerror", "double"), ("transactiondate", "date"), ("loaded_at", "timestamp")]
    + [(desc, "string") for _, desc in LOOKUPS.values()]
)
_PARCEL_TYPES = [(f.name, f.dataType.simpleString()) for f in PARCEL_SCHEMA.fields]


def _missing_sql(name: str, dtype: str) -> str:
    return f"({name} IS NULL OR isnan({name}))" if dtype == "double" else f"({name} IS NULL)"


def _null_profile_sql(table: str, columns: list[tuple[str, str]], by_county: bool = False) -> str:
    county = "CASE WHEN fips = 6037 THEN 'Los_Angeles' WHEN fips = 6059 THEN 'Orange' ELSE 'Ventura' END"
    parts = []
    for name, dtype in columns:
        if by_county:
            parts.append(
                f"SELECT {county} AS county, '{name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {_missing_sql(name, dtype)}) AS number_missing_rows, "
                f"count(*) FILTER (WHERE {_missing_sql(name, dtype)}) / count(*) AS percent_rows_missing FROM {table} GROUP BY 1"
            )
        else:
            parts.append(
                f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {_missing_sql(name, dtype)}) AS number_missing_rows, "
                f"count(*) FILTER (WHERE {_missing_sql(name, dtype)}) / count(*) AS percent_rows_missing FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = _null_profile_sql("wide", _WIDE_TYPES)
PARCEL_NULL_PROFILE_SQL = _null_profile_sql("properties_2017", _PARCEL_TYPES)
NULL_PROFILE_BY_COUNTY_SQL = _null_profile_sql("wide", _WIDE_TYPES, by_county=True)

ROW_NULL_HISTOGRAM_SQL = (
    "SELECT CAST(m AS INTEGER) AS num_cols_missing, m / 70 * 100 AS pct_cols_missing, count(*) AS num_rows FROM (SELECT "
    + " + ".join(f"CAST({_missing_sql(n, t)} AS INTEGER)" for n, t in _WIDE_TYPES)
    + " AS m FROM wide) GROUP BY m"
)

# Parcel columns that keep at least 55% of values on these tables, in table order.
PRUNED_PARCEL_COLUMNS = [
    "parcelid", "id", "bathroomcnt", "bedroomcnt", "buildingqualitytypeid", "calculatedbathnbr",
    "calculatedfinishedsquarefeet", "finishedsquarefeet12", "fips", "fullbathcnt", "heatingorsystemtypeid",
    "latitude", "longitude", "lotsizesquarefeet", "propertycountylandusecode", "propertylandusetypeid",
    "propertyzoningdesc", "rawcensustractandblock", "regionidcity", "regionidcounty", "regionidzip", "roomcnt",
    "unitcnt", "yearbuilt", "structuretaxvaluedollarcnt", "taxvaluedollarcnt", "assessmentyear",
    "landtaxvaluedollarcnt", "taxamount", "censustractandblock",
]
_PT = dict(_PARCEL_TYPES)
PRUNE_SPARSE_COLUMNS_AND_ROWS_SQL = (
    "SELECT " + ", ".join(PRUNED_PARCEL_COLUMNS) + " FROM properties_2017 WHERE "
    + f"{len(PRUNED_PARCEL_COLUMNS)} - ("
    + " + ".join(f"CAST({_missing_sql(c, _PT[c])} AS INTEGER)" for c in PRUNED_PARCEL_COLUMNS)
    + f") >= {round(0.7 * len(PRUNED_PARCEL_COLUMNS))}"
)


def _fences_sql(k: float = OUTLIER_K) -> tuple[str, str]:
    """Sequential fences over ``wide``: (CTE text, per-step report select)."""
    ctes, prev = [], "wide"
    for i, c in enumerate(OUTLIER_COLUMNS, start=1):
        ctes.append(
            f"fq{i} AS (SELECT (SELECT count(*) FROM {prev}) AS rows_in, "
            f"quantile_cont({c}, 0.25) FILTER (WHERE NOT isnan({c})) AS q1, "
            f"quantile_cont({c}, 0.75) FILTER (WHERE NOT isnan({c})) AS q3 FROM {prev})"
        )
        ctes.append(
            f"fs{i} AS (SELECT {prev}.* FROM {prev}, fq{i} WHERE NOT isnan({c}) "
            f"AND {c} > q1 - {k} * (q3 - q1) AND {c} < q3 + {k} * (q3 - q1))"
        )
        prev = f"fs{i}"
    report = "\nUNION ALL\n".join(
        f"SELECT {i} AS step, '{c}' AS column_name, rows_in, q1, q3, q1 - {k} * (q3 - q1) AS lower, "
        f"q3 + {k} * (q3 - q1) AS upper, (SELECT count(*) FROM fs{i}) AS rows_kept FROM fq{i}"
        for i, c in enumerate(OUTLIER_COLUMNS, start=1)
    )
    return ",\n" + ",\n".join(ctes) + "\n", report


_FENCE_CTES, _FENCE_REPORT = _fences_sql()
SEQUENTIAL_OUTLIER_FENCES_SQL = _FENCE_CTES + _FENCE_REPORT
IQR_OUTLIER_FILTER_SQL = _FENCE_CTES + "SELECT prediction_id, parcelid, " + ", ".join(OUTLIER_COLUMNS) + " FROM fs7"

CSV_CACHE_ROUND_TRIP_SQL = "SELECT " + ", ".join(CSV_PREVIEW) + " FROM wide"

CLEANING_STAGE_COUNTS_SQL = """
SELECT 1 AS stage_order, 'parcels' AS stage, (SELECT count(*) FROM properties_2017) AS rows, 59 AS columns
UNION ALL SELECT 2, 'records', (SELECT count(*) FROM predictions_2017), 5
UNION ALL SELECT 3, 'joined', (SELECT count(*) FROM wide), 70
UNION ALL SELECT 4, 'land_use', (SELECT count(*) FROM wide WHERE propertylandusetypeid IN (260, 261, 262, 263, 264, 265, 266, 268, 273, 275, 276, 279)), 70
UNION ALL SELECT 5, 'ranges', (SELECT count(*) FROM filtered), 70
UNION ALL SELECT 6, 'sparse', (SELECT count(*) FROM pruned), 36
UNION ALL SELECT 7, 'outliers', (SELECT count(*) FROM cleaned), 23
"""
