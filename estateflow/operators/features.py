"""Derived columns: county, age, ratios, absolute error and year-built bands."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow.functions.columns import county_from_fips, nan_to_null, safe_divide

# The year the study's values were assessed; age is measured from it.
AS_OF_YEAR = 2017
# Inner edges of the year-built bands: up to 1970, 1970 to 2000, after 2000.
YEAR_EDGES = (1970, 2000)


def add_county(df: DataFrame, fips: str = "fips", out: str = "county") -> DataFrame:
    return df.withColumn(out, county_from_fips(fips))


def add_age(df: DataFrame, year: str = "yearbuilt", as_of: int = AS_OF_YEAR) -> DataFrame:
    return df.withColumn("age", F.lit(float(as_of)) - nan_to_null(year))


def add_ratios(df: DataFrame) -> DataFrame:
    """taxrate = tax billed / assessed value; dollars_per_sqft = value / living area."""
    return df.withColumns(
        {
            "taxrate": safe_divide("taxamount", "taxvaluedollarcnt"),
            "dollars_per_sqft": safe_divide("taxvaluedollarcnt", "calculatedfinishedsquarefeet"),
        }
    )


def add_abs_error(df: DataFrame, col: str = "logerror", out: str = "abs_logerror") -> DataFrame:
    return df.withColumn(out, F.abs(nan_to_null(col)))


def derived_features(df: DataFrame) -> DataFrame:
    """County, age, tax rate, value per square foot and absolute error, all null-safe."""
    return add_abs_error(add_ratios(add_age(add_county(df))))


@dataclass
class YearBins:
    """Bands (lo, e1], (e1, e2], (e2, hi] with outer edges fitted from the data.

    A year equal to lo falls in no band, like the fitted lower edge of a left-open bin.
    """

    lo: float
    hi: float
    edges: tuple[int, ...] = YEAR_EDGES

    def expr(self, year: str = "yearbuilt"):
        y = nan_to_null(year)
        bounds = [self.lo, *self.edges, self.hi]
        e = None
        for i in range(len(bounds) - 1):
            cond = (y > F.lit(float(bounds[i]))) & (y <= F.lit(float(bounds[i + 1])))
            e = F.when(cond, F.lit(i)) if e is None else e.when(cond, F.lit(i))
        return e.cast("int")

    def transform(self, df: DataFrame, year: str = "yearbuilt", out: str = "age_bin") -> DataFrame:
        return df.withColumn(out, self.expr(year))


def fit_year_bins(df: DataFrame, year: str = "yearbuilt", edges: tuple[int, ...] = YEAR_EDGES) -> YearBins:
    row = df.agg(F.min(nan_to_null(year)).alias("lo"), F.max(nan_to_null(year)).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None or not (lo < edges[0] and hi > edges[-1]):
        raise ValueError(f"year range [{lo}, {hi}] does not straddle the band edges {edges}")
    return YearBins(float(lo), float(hi), edges)
