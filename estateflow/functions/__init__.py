"""Column expressions and small scalar helpers shared by the operators."""

from estateflow.functions.columns import (
    county_from_fips,
    is_missing,
    nan_to_null,
    safe_divide,
)

__all__ = ["county_from_fips", "is_missing", "nan_to_null", "safe_divide"]
