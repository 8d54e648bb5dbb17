"""Exploration of the cleaned study table: where valuation error differs, what drives
assessed value, and the small tables behind the study's charts.

Every function takes the session and the folder holding the source tables and returns a
DataFrame. SQL constants beside each function state the same result over the cleaned
table (``cleaned_table.sql`` defines ``cleaned``) and serve as a reference in tests.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estateflow.functions.columns import county_from_fips, nan_to_null
from estateflow.operators.quantiles import approx_quantiles, grouped_quantiles, join_null_safe
from estateflow.operators.stats import (
    correlation_tests,
    error_summary,
    least_squares_trends,
    pairwise_histograms,
    welch_t_test,
)
from estateflow.plans.clean import cleaned_table
from estateflow.session import checked_broadcast
from estateflow.sources.tables import read_lookup, read_parcels

CLEANED_SQL = (Path(__file__).with_name("cleaned_table.sql")).read_text()

# Variables whose least-squares trend against the error is reported.
TREND_VARIABLES = [
    "bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "taxvaluedollarcnt",
    "dollars_per_sqft", "taxrate", "age", "latitude", "longitude",
]
# The twelve numeric columns of the pairwise profile, in pair order.
PAIRWISE_COLUMNS = [
    "bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "dollars_per_sqft", "latitude",
    "longitude", "taxvaluedollarcnt", "taxamount", "age", "taxrate", "abs_logerror", "logerror",
]
# The five columns profiled per county.
COUNTY_PAIRWISE_COLUMNS = ["age", "latitude", "longitude", "dollars_per_sqft", "calculatedfinishedsquarefeet"]
# Candidate drivers of assessed value.
VALUE_DRIVERS = ["latitude", "longitude", "calculatedfinishedsquarefeet", "lotsizesquarefeet", "bedroomcnt", "bathroomcnt"]
# Amount columns imputed by median.
AMOUNT_COLUMNS = [
    "taxamount", "taxvaluedollarcnt", "landtaxvaluedollarcnt", "structuretaxvaluedollarcnt",
    "calculatedfinishedsquarefeet", "lotsizesquarefeet",
]
HISTOGRAM_BINS = 20


def county_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After outlier removal, rows and mean (absolute) error per county."""
    return error_summary(cleaned_table(spark, tables_dir), F.col("county"), "county")


COUNTY_ERROR_SUMMARY_SQL = """
SELECT county, count(*) AS rows, avg(logerror) AS mean_logerror, avg(abs_logerror) AS mean_abs_logerror
FROM cleaned GROUP BY county
"""


def error_by_age_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valuation error per year-built band; rows without a band form their own group."""
    return error_summary(cleaned_table(spark, tables_dir), F.col("age_bin"), "age_bin")


ERROR_BY_AGE_BIN_SQL = """
SELECT age_bin, count(*) AS rows, avg(logerror) AS mean_logerror, avg(abs_logerror) AS mean_abs_logerror
FROM cleaned GROUP BY age_bin
"""


def error_by_land_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valuation error per decoded land-use description (exact text; null is a group)."""
    return error_summary(cleaned_table(spark, tables_dir), F.col("propertylandusedesc"), "propertylandusedesc")


ERROR_BY_LAND_USE_SQL = """
SELECT propertylandusedesc, count(*) AS rows, avg(logerror) AS mean_logerror, avg(abs_logerror) AS mean_abs_logerror
FROM cleaned GROUP BY propertylandusedesc
"""


def error_by_sale_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valuation error per calendar month of sale."""
    return error_summary(cleaned_table(spark, tables_dir), F.month("transactiondate"), "sale_month")


ERROR_BY_SALE_MONTH_SQL = """
SELECT CAST(month(transactiondate) AS INTEGER) AS sale_month, count(*) AS rows,
       avg(logerror) AS mean_logerror, avg(abs_logerror) AS mean_abs_logerror
FROM cleaned GROUP BY 1
"""


def error_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valuation error per zip area, with its exact median.

    One zip holds a large share of the rows; the median comes from the skew-safe
    order-statistic passes, so that zip is never gathered into one task.
    """
    df = cleaned_table(spark, tables_dir)
    summary = error_summary(df, F.col("regionidzip"), "regionidzip")
    medians = grouped_quantiles(df, "logerror", ["regionidzip"], [0.5], ["median_logerror"]).drop("n")
    return join_null_safe(summary, medians, ["regionidzip"], "left")


ERROR_BY_ZIP_SQL = """
SELECT regionidzip, count(*) AS rows, avg(logerror) AS mean_logerror, avg(abs_logerror) AS mean_abs_logerror,
       median(logerror) AS median_logerror
FROM cleaned GROUP BY regionidzip
"""


def _quartiles_by_county(df: DataFrame, value: str) -> DataFrame:
    q = grouped_quantiles(df, value, ["county"], [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    groups = df.groupBy("county").agg(F.count(F.lit(1)).alias("rows"))
    out = join_null_safe(groups, q, ["county"], "left")
    return out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))


def tax_rate_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of the effective tax rate per county."""
    out = _quartiles_by_county(cleaned_table(spark, tables_dir), "taxrate")
    return out.select("county", "rows", "n", "q1", "median", "q3")


TAX_RATE_BY_COUNTY_SQL = """
SELECT county, count(*) AS rows, count(taxrate) AS n,
       quantile_cont(taxrate, 0.25) AS q1, quantile_cont(taxrate, 0.5) AS median, quantile_cont(taxrate, 0.75) AS q3
FROM cleaned GROUP BY county
"""


def logerror_quantiles_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of valuation error per county."""
    out = _quartiles_by_county(cleaned_table(spark, tables_dir), "logerror")
    return out.select("county", "n", "q1", "median", "q3")


LOGERROR_QUANTILES_BY_COUNTY_SQL = """
SELECT county, count(logerror) AS n,
       quantile_cont(logerror, 0.25) AS q1, quantile_cont(logerror, 0.5) AS median, quantile_cont(logerror, 0.75) AS q3
FROM cleaned GROUP BY county
"""


def approx_logerror_quantiles_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles of valuation error per county (values occur in the data)."""
    df = cleaned_table(spark, tables_dir)
    q = approx_quantiles(df, "logerror", [0.25, 0.5, 0.75], ["county"])
    return q.select("county", F.col("n").cast("long"), F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))


def _value_per_sqft(parcels: DataFrame):
    tv, sq = nan_to_null("taxvaluedollarcnt"), nan_to_null("calculatedfinishedsquarefeet")
    return F.when((tv > 0) & (sq > 0), tv / sq)


def value_per_sqft_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median assessed value per square foot per zip area, over every parcel."""
    parcels = read_parcels(spark, tables_dir)
    v = parcels.select("regionidzip", _value_per_sqft(parcels).alias("v"))
    counts = v.groupBy("regionidzip").agg(F.count(F.lit(1)).alias("parcels"), F.count("v").alias("n"))
    med = grouped_quantiles(v, "v", ["regionidzip"], [0.5], ["median_value_per_sqft"]).drop("n")
    return join_null_safe(counts, med, ["regionidzip"], "left").select(
        "regionidzip", F.col("parcels").cast("long"), F.col("n").cast("long"), "median_value_per_sqft"
    )


VALUE_PER_SQFT_BY_ZIP_SQL = """
SELECT regionidzip, count(*) AS parcels, count(v) AS n, median(v) AS median_value_per_sqft
FROM (SELECT regionidzip,
             CASE WHEN taxvaluedollarcnt > 0 AND NOT isnan(taxvaluedollarcnt)
                   AND calculatedfinishedsquarefeet > 0 AND NOT isnan(calculatedfinishedsquarefeet)
                  THEN taxvaluedollarcnt / calculatedfinishedsquarefeet END AS v
      FROM properties_2017)
GROUP BY regionidzip
"""


def approx_value_per_sqft_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median value per square foot per zip area; counts stay exact."""
    parcels = read_parcels(spark, tables_dir)
    v = parcels.select("regionidzip", _value_per_sqft(parcels).alias("v"))
    agg = v.groupBy("regionidzip").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.count("v").alias("n"),
        F.percentile_approx("v", 0.5, 10000).alias("median_value_per_sqft"),
    )
    return agg.select("regionidzip", F.col("parcels").cast("long"), F.col("n").cast("long"), "median_value_per_sqft")


def approx_column_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based medians of the six amount columns, with exact non-null counts."""
    df = cleaned_table(spark, tables_dir)
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), nan_to_null(c).cast("double").alias("v")) for c in AMOUNT_COLUMNS]))
    )
    return stacked.groupBy("column_name").agg(
        F.count("v").alias("non_null"), F.percentile_approx("v", 0.5, 10000).alias("median")
    )


def target_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of valuation error on each study variable."""
    return least_squares_trends(cleaned_table(spark, tables_dir), "logerror", TREND_VARIABLES)


TARGET_TRENDS_SQL = """
SELECT variable, count(*) AS n,
       CASE WHEN count(*) >= 3 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 3 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 3 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) * regr_sxy(y, x) / (regr_sxx(y, x) * regr_syy(y, x)) END AS r2,
       CASE WHEN count(*) >= 3 AND regr_sxx(y, x) > 0
            THEN sqrt(greatest(regr_syy(y, x) - regr_sxy(y, x) * regr_sxy(y, x) / regr_sxx(y, x), 0) / (count(*) - 2) / regr_sxx(y, x)) END AS slope_se
FROM (SELECT unnest(['bathroomcnt', 'bedroomcnt', 'calculatedfinishedsquarefeet', 'taxvaluedollarcnt',
                     'dollars_per_sqft', 'taxrate', 'age', 'latitude', 'longitude']) AS variable,
             unnest([bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, taxvaluedollarcnt,
                     dollars_per_sqft, taxrate, age, latitude, longitude]) AS x,
             logerror AS y
      FROM cleaned)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY variable
"""


def pairwise_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-dimensional histograms of all pairs of twelve numeric columns (20 bins each)."""
    return pairwise_histograms(cleaned_table(spark, tables_dir), PAIRWISE_COLUMNS, HISTOGRAM_BINS)


def county_pairwise_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise histograms of five columns per county, on edges shared by all counties."""
    return pairwise_histograms(
        cleaned_table(spark, tables_dir), COUNTY_PAIRWISE_COLUMNS, HISTOGRAM_BINS, group=F.col("county")
    ).select("county", "x_column", "y_column", "x_bin", "y_bin", "rows")


def _pairwise_sql(columns: list[str], group: str | None) -> str:
    sel = ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN mx{i} = mn{i} THEN 0 "
        f"ELSE least(CAST(floor(({c} - mn{i}) / (mx{i} - mn{i}) * 20) AS INTEGER), 19) END AS b{i}"
        for i, c in enumerate(columns)
    )
    mm = ", ".join(f"min({c}) AS mn{i}, max({c}) AS mx{i}" for i, c in enumerate(columns))
    pairs = [(i, i) for i in range(len(columns))] + [
        (i, j) for i in range(len(columns)) for j in range(i + 1, len(columns))
    ]
    g = f"{group}, " if group else ""
    parts = [
        f"SELECT {g}'{columns[i]}' AS x_column, '{columns[j]}' AS y_column, b{i} AS x_bin, b{j} AS y_bin, count(*) AS rows "
        f"FROM binned WHERE b{i} IS NOT NULL AND b{j} IS NOT NULL GROUP BY ALL"
        for i, j in pairs
    ]
    return (
        f", hist_edges AS (SELECT {mm} FROM cleaned), binned AS (SELECT {g}{sel} FROM cleaned, hist_edges)\n"
        + "\nUNION ALL\n".join(parts)
    )


PAIRWISE_PROFILE_SQL = _pairwise_sql(PAIRWISE_COLUMNS, None)
COUNTY_PAIRWISE_PROFILE_SQL = _pairwise_sql(COUNTY_PAIRWISE_COLUMNS, "county")


def tax_value_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of assessed value with location, area, lot size, bedrooms and bathrooms,
    with t statistics and two-sided p-values."""
    return correlation_tests(spark, cleaned_table(spark, tables_dir), "taxvaluedollarcnt", VALUE_DRIVERS)


def logerror_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every numeric cleaned column with the error and its absolute value."""
    df = cleaned_table(spark, tables_dir)
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint")
    cols = [c for c, t in df.dtypes if t in numeric and c not in ("prediction_id", "logerror", "abs_logerror")]
    y, ya = nan_to_null("logerror"), nan_to_null("abs_logerror")
    # A missing x or y leaves its row out of every statistic, but the column keeps its group.
    x = {c: F.when(y.isNotNull(), nan_to_null(c).cast("double")) for c in cols}
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), x[c].alias("x"), y.alias("y"), ya.alias("ya")) for c in cols])))
    agg = long.groupBy("column_name").agg(
        F.count("x").alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_syy("ya", "x").alias("syya"),
        F.regr_sxy("ya", "x").alias("sxya"),
    )
    ok = F.col("sxx") > 0
    return agg.select(
        "column_name",
        F.col("n").cast("long"),
        F.when(ok & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("r_logerror"),
        F.when(ok & (F.col("syya") > 0), F.col("sxya") / F.sqrt(F.col("sxx") * F.col("syya"))).alias("r_abs_logerror"),
    )


def los_angeles_error_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch's t-test of valuation error: the largest county against the other two."""
    df = cleaned_table(spark, tables_dir)
    return welch_t_test(spark, df, F.col("county") == "Los_Angeles", "logerror")


LOS_ANGELES_ERROR_TTEST_SQL = """
SELECT count(*) FILTER (WHERE county = 'Los_Angeles') AS n_a, count(*) FILTER (WHERE county <> 'Los_Angeles') AS n_b,
       avg(logerror) FILTER (WHERE county = 'Los_Angeles') AS mean_a, avg(logerror) FILTER (WHERE county <> 'Los_Angeles') AS mean_b
FROM cleaned WHERE logerror IS NOT NULL
"""


def land_use_mix_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel counts by county and land-use code over the whole parcel table, decoded."""
    parcels = read_parcels(spark, tables_dir)
    counts = parcels.groupBy(county_from_fips("fips").alias("county"), "propertylandusetypeid").agg(
        F.count(F.lit(1)).alias("parcels")
    )
    dim, _ = checked_broadcast(read_lookup(spark, tables_dir, "propertylandusetype"))
    return counts.join(dim, "propertylandusetypeid", "left").select(
        "county", "propertylandusetypeid", "propertylandusedesc", F.col("parcels").cast("long")
    )


LAND_USE_MIX_BY_COUNTY_SQL = """
SELECT CASE WHEN p.fips = 6037 THEN 'Los_Angeles' WHEN p.fips = 6059 THEN 'Orange' ELSE 'Ventura' END AS county,
       p.propertylandusetypeid, l.propertylandusedesc, count(*) AS parcels
FROM properties_2017 p LEFT JOIN propertylandusetype l ON p.propertylandusetypeid = l.propertylandusetypeid
GROUP BY ALL
"""

