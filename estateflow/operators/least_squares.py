"""Least squares from the moments of a table.

Two aggregations give the means and the products of the centred columns. Everything else,
such as the fit on any subset of the columns, follows from that small matrix.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estateflow.functions.columns import nan_to_null

# Directions with less than this share of the largest variance are taken as dependent.
TOLERANCE = 1e-10


@dataclass
class Moments:
    """Row count, means, deviations and correlations of columns; a constant column correlates with none."""

    names: list[str]
    rows: int
    mean: np.ndarray
    deviation: np.ndarray
    correlation: np.ndarray

    def pick(self, names: list[str]) -> list[int]:
        return [self.names.index(n) for n in names]


def moments(df: DataFrame, columns: dict[str, Column]) -> Moments:
    """Moments over the rows where every column has a value, repeated rows counting each time."""
    names = list(columns)
    rows = df.select(*[nan_to_null(c.cast("double")).alias(f"x{i}") for i, c in enumerate(columns.values())]).dropna()
    first = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(f"x{i}").alias(f"m{i}") for i in range(len(names))]).first()
    mean = np.array([first[f"m{i}"] or 0.0 for i in range(len(names))])
    centred = [F.col(f"x{i}") - F.lit(float(m)) for i, m in enumerate(mean)]
    pairs = list(itertools.combinations_with_replacement(range(len(names)), 2))
    sums = rows.agg(*[F.sum(centred[i] * centred[j]).alias(f"s{i}_{j}") for i, j in pairs]).first()
    products = np.zeros((len(names), len(names)))
    for i, j in pairs:
        products[i, j] = products[j, i] = sums[f"s{i}_{j}"] or 0.0
    norm = np.sqrt(np.diag(products))
    # A column that only varies by rounding is constant.
    norm[norm <= 1e-12 * np.abs(mean) * math.sqrt(max(first["n"], 1))] = 0.0
    scale = np.where(norm > 0, norm, np.inf)
    return Moments(names, first["n"], mean, norm / math.sqrt(max(first["n"], 1)), products / scale[:, None] / scale)


@dataclass
class LinearFit:
    """A fitted line; ``unique`` is false if other coefficients fit the rows as well."""

    target_mean: float
    means: dict[str, float]
    slopes: dict[str, float]
    unique: bool

    def predict(self, columns: dict[str, Column]) -> Column:
        out = F.lit(self.target_mean)
        for name, slope in self.slopes.items():
            out = out + (columns[name].cast("double") - F.lit(self.means[name])) * F.lit(slope)
        return out


def fit_line(m: Moments, features: list[str], target: str) -> LinearFit | None:
    """Least squares with an intercept; None without rows."""
    if not m.rows:
        return None
    x, y = m.pick(features), m.names.index(target)
    inverse = np.linalg.pinv(m.correlation[np.ix_(x, x)], rcond=TOLERANCE, hermitian=True)
    slope = inverse @ m.correlation[x, y] * m.deviation[y]
    slope = np.divide(slope, m.deviation[x], out=np.zeros(len(x)), where=m.deviation[x] > 0)
    rank = np.linalg.matrix_rank(m.correlation[np.ix_(x, x)], tol=TOLERANCE, hermitian=True)
    return LinearFit(float(m.mean[y]), {f: float(m.mean[i]) for f, i in zip(features, x)}, {f: float(b) for f, b in zip(features, slope)}, rank == len(x))


def explained(m: Moments, features: list[str], target: str) -> float:
    """Share of the target's variance that least squares on ``features`` explains."""
    x, y = m.pick(features), m.names.index(target)
    if not x:
        return 0.0
    r = m.correlation[x, y]
    return float(np.clip(r @ np.linalg.pinv(m.correlation[np.ix_(x, x)], rcond=TOLERANCE, hermitian=True) @ r, 0, 1))


def fair_shares(m: Moments, features: dict[str, list[str]], target: str) -> dict[str, float | None]:
    """How much of the target's variance each feature explains, averaged over all orders of joining.

    A feature may stand for several columns. The shares are null for a constant target or
    without rows; otherwise they add up to what all features explain together. The work
    doubles with every feature, whatever the number of rows.
    """
    names = list(features)
    if not m.rows or not m.deviation[m.names.index(target)]:
        return dict.fromkeys(names)
    by_set = [explained(m, [c for i, f in enumerate(names) if s >> i & 1 for c in features[f]], target) for s in range(1 << len(names))]
    share = dict.fromkeys(names, 0.0)
    for i, f in enumerate(names):
        for s in range(1 << len(names)):
            if not s >> i & 1:
                orders = 1 / (len(names) * math.comb(len(names) - 1, s.bit_count()))
                share[f] += orders * max(by_set[s | 1 << i] - by_set[s], 0.0)
    return share
