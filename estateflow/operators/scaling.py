"""Column scaling fitted on training rows and applied, unchanged, to every split.

``fit`` runs one aggregation for all columns and keeps the statistics; ``transform`` and
``inverse`` are plain column arithmetic, so they stay lazy and inside code generation.
A zero range (or zero deviation) scales by 1, so constant columns are only shifted.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estateflow.functions.columns import nan_to_null


@dataclass
class AffineScaler:
    """x -> (x - offset) / scale per column, with the fitted offset and scale kept.

    A min-max scaler also keeps each column's largest value: the offset is the smallest, but
    the scale of a constant column is not their difference.
    """

    kind: str
    offset: dict[str, float | None]
    scale: dict[str, float]
    largest: dict[str, float | None] = field(default_factory=dict)

    def _fwd(self, c: str) -> Column:
        o, s = self.offset[c], self.scale[c]
        if o is None:
            return F.lit(None).cast("double")
        return (nan_to_null(c) - F.lit(o)) / F.lit(s)

    def _inv(self, c: str) -> Column:
        o, s = self.offset[c], self.scale[c]
        if o is None:
            return F.lit(None).cast("double")
        return nan_to_null(c) * F.lit(s) + F.lit(o)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self._fwd(c) for c in self.offset})

    def inverse(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self._inv(c) for c in self.offset})

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> AffineScaler:
        return cls(**json.loads(text))


def fit_minmax(train: DataFrame, columns: list[str]) -> AffineScaler:
    """lo and hi of each column's non-null training values; scale = hi - lo (1 if zero)."""
    row = train.agg(
        *[F.min(nan_to_null(c)).alias(f"lo{i}") for i, c in enumerate(columns)],
        *[F.max(nan_to_null(c)).alias(f"hi{i}") for i, c in enumerate(columns)],
    ).first()
    offset, scale, largest = {}, {}, {}
    for i, c in enumerate(columns):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        largest[c] = None if hi is None else float(hi)
        offset[c] = None if lo is None else float(lo)
        scale[c] = 1.0 if lo is None or hi == lo else float(hi) - float(lo)
    return AffineScaler("minmax", offset, scale, largest)


def fit_standard(df: DataFrame, columns: list[str]) -> AffineScaler:
    """Mean and population standard deviation of each column's non-null values."""
    row = df.agg(
        *[F.avg(nan_to_null(c)).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(nan_to_null(c)).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    offset, scale = {}, {}
    for i, c in enumerate(columns):
        m, s = row[f"m{i}"], row[f"s{i}"]
        offset[c] = None if m is None else float(m)
        scale[c] = 1.0 if not s else float(s)
    return AffineScaler("standard", offset, scale)
