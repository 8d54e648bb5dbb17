"""k-means clustering with reproducible, ordered cluster numbers.

MLlib's ``KMeans`` (k-means|| initialisation, seeded) gives the first centres, which
several fits then move together on a grid of summed-up rows. They are polished with exact
Lloyd rounds over all rows until assignments no longer change, so the result is a true fixed
point under exact Euclidean distance. Clusters are numbered by their centres in sorted order and
ties go to the lower number; assignment is a column expression over literal centres.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estateflow.session import cut_lineage

MAX_ITER = 300
# Rows near a border that a fit may fetch, and how finely their closeness to it is told apart.
BORDER_ROWS = 200_000
LEVELS = 48
# Steps per feature of the grid that sums up the rows for the first rounds.
GRID = 48


@dataclass
class Centres:
    """Cluster centres in feature order; cluster i is ``centres[i]``."""

    features: list[str]
    centres: list[tuple[float, ...]]

    def sq_distance(self, i: int) -> Column:
        d = None
        for f, c in zip(self.features, self.centres[i]):
            term = (F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c)))
            d = term if d is None else d + term
        return d

    def assign(self) -> Column:
        """Nearest centre by squared Euclidean distance, ties to the lower number."""
        k = len(self.centres)
        ds = [self.sq_distance(i) for i in range(k)]
        expr = None
        for i in range(k - 1):
            cond = None
            for j in range(i + 1, k):
                c = ds[i] <= ds[j]
                cond = c if cond is None else cond & c
            expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
        out = F.lit(k - 1) if expr is None else expr.otherwise(F.lit(k - 1))
        return out.cast("int")

    def min_sq_distance(self) -> Column:
        return F.least(*[self.sq_distance(i) for i in range(len(self.centres))]) if len(self.centres) > 1 else self.sq_distance(0)

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "centres": self.centres})

    @classmethod
    def from_json(cls, text: str) -> Centres:
        d = json.loads(text)
        return cls(d["features"], [tuple(c) for c in d["centres"]])


def _ordered(features: list[str], centres) -> Centres:
    return Centres(features, sorted(tuple(float(x) for x in c) for c in centres))


def lloyd_polish(points: DataFrame, centres: Centres, max_iter: int = MAX_ITER) -> Centres:
    """:func:`polish_together` for one fit."""
    return polish_together(points, [centres], max_iter)[0]


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """From each row of ``x`` to each centre, added up in feature order as in :meth:`Centres.sq_distance`."""
    return sum((x[:, f, None] - centres[None, :, f]) ** 2 for f in range(x.shape[1]))


def _levels(d: np.ndarray) -> np.ndarray:
    """How close each row is to changing its centre: at level v, the second nearest centre is
    at least 2 ** -(v + 1) farther away than the nearest, except at the last level."""
    others = d.copy()
    others[np.arange(len(d)), d.argmin(1)] = np.inf
    with np.errstate(divide="ignore", invalid="ignore"):
        level = np.floor(-np.log2(np.sqrt(others.min(1)) - np.sqrt(d.min(1))))
    return np.nan_to_num(level, nan=LEVELS - 1).clip(0, LEVELS - 1).astype(np.int64)


def _features(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1)


def _tally(points: DataFrame, fits: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Per fit, an array by centre and level of the row count and the sum of each feature."""
    width = len(points.columns)

    def add_up(batches):
        sums = {i: np.zeros((width + 1, len(c) * LEVELS)) for i, c in fits.items()}
        for batch in batches:
            x = _features(batch)
            for i, centres in fits.items():
                d = _squared_distances(x, centres)
                cell = d.argmin(1) * LEVELS + _levels(d)
                sums[i] += [np.bincount(cell, w, len(centres) * LEVELS) for w in (None, *x.T)]
        for i, s in sums.items():
            cells = np.flatnonzero(s[0])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), i)), pa.array(cells), *[pa.array(v) for v in s[:, cells]]], names=names)

    values = [f"s{j}" for j in range(width + 1)]
    names = ["fit", "cell", *values]
    parts = points.mapInArrow(add_up, "fit long, cell long, " + ", ".join(f"{v} double" for v in values))
    out = {i: np.zeros((len(c) * LEVELS, width + 1)) for i, c in fits.items()}
    for r in parts.groupBy("fit", "cell").agg(*[F.sum(v).alias(v) for v in values]).collect():
        out[r["fit"]][r["cell"]] = [r[v] for v in values]
    return {i: t.reshape(len(fits[i]), LEVELS, width + 1) for i, t in out.items()}


def _rows_from_level(points: DataFrame, fits: dict[int, tuple[np.ndarray, int]]) -> dict[int, np.ndarray]:
    """Per fit, the rows at its given level or a later one."""
    columns = points.columns

    def pick(batches):
        for batch in batches:
            x = _features(batch)
            for i, (centres, level) in fits.items():
                rows = x[_levels(_squared_distances(x, centres)) >= level]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), i)), *[pa.array(v) for v in rows.T]], names=["fit", *columns])

    found = points.mapInArrow(pick, "fit long, " + ", ".join(f"`{c}` double" for c in columns)).toArrow()
    fit, x = found.column(0).to_numpy(), np.stack([c.to_numpy() for c in found.columns[1:]], 1)
    return {i: x[fit == i] for i in fits}


def polish_together(points: DataFrame, fits: list[Centres], max_iter: int = MAX_ITER) -> list[Centres]:
    """Exact Lloyd rounds until no row changes its centre, for several fits in the same passes.

    Then each centre is the mean of the rows nearest to it. A row can only change its centre
    once the centres have moved by half of what the second nearest is farther away. So when
    they move little, the few rows near a border, at most ``BORDER_ROWS`` a fit, are fetched,
    and rounds go on with these and the sums of all others, until the centres have moved too
    far for that. A centre left without rows moves to the row farthest from its nearest centre
    (a distributed top-n over at most k rows), which lowers the inertia, so the result has no
    empty cluster when there are at least k distinct rows.
    """
    fits = list(fits)
    if not fits:
        return fits
    points = points.select(*[F.col(f).cast("double").alias(f) for f in fits[0].features])
    open_ = {i: np.array(f.centres) for i, f in enumerate(fits) if len(f.centres) > 1}
    for _ in range(max_iter):
        if not open_:
            break
        near = {}
        tallies = _tally(points, open_)
        for i, t in tallies.items():
            sums = t.sum(1)
            if not sums[:, 0].all():
                moved = _fill_empty(points, Centres(fits[i].features, open_[i].tolist()), sums)
                if moved is None:
                    fits[i] = _ordered(fits[i].features, _means(sums, open_[i]))
                    del open_[i]
                else:
                    open_[i] = moved
                continue
            rows_from = t[:, ::-1, 0].sum(0).cumsum()[::-1]
            level = int(np.argmax(np.append(rows_from, 0) <= BORDER_ROWS))
            means = _means(sums, open_[i])
            if _farthest_move(means, open_[i]) <= 2.0 ** -(level + 1):
                near[i] = (open_[i], level)
            else:
                open_[i] = _sorted(means)
        for i, x in (_rows_from_level(points, near) if near else {}).items():
            centres, level = near[i]
            open_[i], settled = _rounds(x, np.ones(len(x)), centres, tallies[i][:, :level].sum(1), 2.0 ** -(level + 1), max_iter)
            if settled:
                fits[i] = _ordered(fits[i].features, open_.pop(i))
    for i, centres in open_.items():
        fits[i] = _ordered(fits[i].features, centres)
    return fits


def _means(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Mean of each centre's rows; a centre without rows, or off its mean only by rounding, stays."""
    means = np.where(sums[:, :1] > 0, sums[:, 1:] / np.maximum(sums[:, :1], 1), centres)
    return np.where(np.isclose(means, centres, rtol=1e-12, atol=0), centres, means)


def _sorted(centres: np.ndarray) -> np.ndarray:
    return np.array(sorted(centres.tolist()))


def _farthest_move(new: np.ndarray, old: np.ndarray) -> float:
    return float(np.sqrt(((new - old) ** 2).sum(1)).max())


def _rounds(x: np.ndarray, weight: np.ndarray, start: np.ndarray, others: np.ndarray, reach: float, max_iter: int) -> tuple[np.ndarray, bool]:
    """Lloyd rounds in which only the rows ``x`` may change their centre, and if they came to an end.

    ``others`` has the count and sums of all other rows by centre, which holds while no
    centre is farther than ``reach`` from its ``start``.
    """
    centres, own = start, _squared_distances(x, start).argmin(1)
    for _ in range(max_iter):
        sums = others + np.stack([np.bincount(own, weight * w, len(start)) for w in (1.0, *x.T)], 1)
        centres = _means(sums, centres)
        if not sums[:, 0].all() or _farthest_move(centres, start) > reach:
            break
        before, own = own, _squared_distances(x, centres).argmin(1)
        if (own == before).all():
            # Ties go to the lower number, so centres in another order are judged once more.
            return _sorted(centres), centres.tolist() == _sorted(centres).tolist()
    return _sorted(centres), False


def _near_their_places(points: DataFrame, fits: list[Centres], max_iter: int) -> list[Centres]:
    """The centres after Lloyd rounds over the mean rows of at most ``GRID`` cells per feature."""
    features = fits[0].features
    ends = points.agg(*[f(c).alias(f"{f.__name__}{i}") for i, c in enumerate(features) for f in (F.min, F.max)]).first()
    cells = [F.floor(F.try_divide(F.col(c) - ends[f"min{i}"], F.lit(ends[f"max{i}"] - ends[f"min{i}"])) * (GRID - 1)) for i, c in enumerate(features)]
    rows = points.groupBy(*cells).agg(F.count(F.lit(1)).cast("double").alias("n"), *[F.avg(c).alias(f"mean{i}") for i, c in enumerate(features)])
    rows = rows.select("n", *[f"mean{i}" for i in range(len(features))]).toArrow()
    weight, x = rows.column(0).to_numpy(), np.stack([c.to_numpy() for c in rows.columns[1:]], 1)
    starts = [np.array(f.centres) for f in fits]
    return [_ordered(features, _rounds(x, weight, c, np.zeros((len(c), len(features) + 1)), np.inf, max_iter)[0]) for c in starts]


def _fill_empty(points: DataFrame, centres: Centres, sums: np.ndarray) -> np.ndarray | None:
    """The next centres, those without rows moved to the farthest rows; None if every row is on a centre."""
    empty = np.flatnonzero(sums[:, 0] == 0)
    far = (
        points.select(centres.min_sq_distance().alias("__d"), *centres.features)
        .where(F.col("__d") > 0)
        .orderBy(F.desc("__d"))
        .limit(len(empty))
        .collect()
    )
    new = _means(sums, np.array(centres.centres))
    for i, r in zip(empty, far):
        new[i] = [r[f] for f in centres.features]
    return _sorted(new) if far else None


def fit_kmeans(df: DataFrame, features: list[str], k: int, seed: int = 123, max_iter: int = MAX_ITER) -> Centres:
    """Fit k centres on rows with every feature present."""
    return fit_points(kmeans_points(df, features), features, k, seed, max_iter)


def kmeans_points(df: DataFrame, features: list[str]) -> DataFrame:
    """The features alone of rows that have them all, written once for the many passes of a fit."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(f)
    return cut_lineage(df.select(*[F.col(f).cast("double").alias(f) for f in features]).where(cond))


def fit_points(points: DataFrame, features: list[str], k: int, seed: int = 123, max_iter: int = MAX_ITER) -> Centres:
    """Fit k centres on the result of :func:`kmeans_points`."""
    return fit_each(points, features, [k], seed, max_iter)[0]


def fit_each(points: DataFrame, features: list[str], ks: list[int], seed: int = 123, max_iter: int = MAX_ITER) -> list[Centres]:
    """Fit centres for each number of clusters; every polishing pass serves all of them.

    MLlib's own rounds serve one fit at a time, so only a single fit uses them; several
    begin with rounds over a grid.
    """
    several = [i for i, k in enumerate(ks) if k > 1]
    rounds = max_iter if len(several) == 1 else 1
    vec = VectorAssembler(inputCols=features, outputCol="__features").transform(points)
    fits = []
    for k in ks:
        if k == 1:
            r = points.agg(*[F.avg(f).alias(f) for f in features]).first()
            fits.append(Centres(features, [tuple(float(r[f]) for f in features)]))
            continue
        model = KMeans(k=k, seed=seed, maxIter=rounds, tol=1e-9, featuresCol="__features", initMode="k-means||").fit(vec)
        fits.append(_ordered(features, [tuple(c) for c in model.clusterCenters()]))
    first = [fits[i] for i in several]
    if len(several) > 1:
        first = _near_their_places(points, first, max_iter)
    for i, polished in zip(several, polish_together(points, first, max_iter)):
        fits[i] = polished
    return fits


def inertias(df: DataFrame, fits: list[Centres]) -> list[float]:
    """For each fit, the sum of squared distances from each row to its nearest centre."""
    return [float(x or 0.0) for x in df.agg(*[F.sum(f.min_sq_distance()) for f in fits]).first()]


def inertia(df: DataFrame, centres: Centres) -> float:
    """:func:`inertias` of one fit."""
    return inertias(df, [centres])[0]
