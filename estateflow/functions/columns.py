"""Column-level expressions.

All helpers return ``pyspark.sql.Column`` objects built from built-in functions, so
they run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# County names by FIPS code; any other code, null included, is the third county.
COUNTY_BY_FIPS = {6037: "Los_Angeles", 6059: "Orange"}
DEFAULT_COUNTY = "Ventura"

FLOAT_TYPES = (T.DoubleType, T.FloatType)
NUMERIC_TYPES = (
    T.DoubleType,
    T.FloatType,
    T.IntegerType,
    T.LongType,
    T.ShortType,
    T.ByteType,
    T.DecimalType,
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Treat NaN as missing: NaN becomes null, other values pass through."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """True when the value is null, or NaN for a floating-point column."""
    c = col_of(c)
    if dtype is not None and not isinstance(dtype, FLOAT_TYPES):
        return c.isNull()
    return c.isNull() | F.isnan(c)


def missing_flags(df: DataFrame, columns: list[str] | None = None) -> dict[str, Column]:
    """Per column, an expression that is true when that column is missing."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    columns = columns if columns is not None else list(fields)
    return {c: is_missing(F.col(f"`{c}`"), fields[c]) for c in columns}


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """num / den, null when either side is null or NaN or the divisor is zero."""
    n = nan_to_null(num)
    d = nan_to_null(den)
    return F.when(d != 0, n / d)


def county_from_fips(fips: str | Column = "fips") -> Column:
    """Map a FIPS county code to the county name used throughout the study."""
    fips = col_of(fips)
    expr = None
    for code, name in COUNTY_BY_FIPS.items():
        expr = F.when(fips == code, F.lit(name)) if expr is None else expr.when(fips == code, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_COUNTY))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude
    ]
