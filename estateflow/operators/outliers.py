"""Sequential interquartile-range outlier removal.

Columns are judged in order, each on the rows the earlier columns kept, so each step
needs the quartiles of the current rows before the next filter can be written. The
input is materialised once and every step adds one literal range predicate; quartiles
come from the exact, skew-safe order-statistic passes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow.functions.columns import nan_to_null
from estateflow.operators.quantiles import approx_quantiles, exact_quantiles
from estateflow.session import cut_lineage


@dataclass
class FenceStep:
    step: int
    column_name: str
    rows_in: int
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None
    rows_kept: int


@dataclass
class SequentialFences:
    """Fitted fences, applied as one conjunction of strict range predicates."""

    k: float
    steps: list[FenceStep] = field(default_factory=list)

    def predicate(self):
        cond = F.lit(True)
        for s in self.steps:
            x = nan_to_null(s.column_name)
            if s.lower is None:
                cond = cond & F.lit(False)
            else:
                cond = cond & (x > F.lit(s.lower)) & (x < F.lit(s.upper))
        return cond

    def transform(self, df: DataFrame) -> DataFrame:
        return df.where(self.predicate())

    def report(self, spark) -> DataFrame:
        rows = [
            (s.step, s.column_name, s.rows_in, s.q1, s.q3, s.lower, s.upper, s.rows_kept) for s in self.steps
        ]
        return spark.createDataFrame(
            rows,
            "step int, column_name string, rows_in bigint, q1 double, q3 double, lower double, upper double, rows_kept bigint",
        )


def fit_sequential_fences(df: DataFrame, columns: list[str], k: float = 3.0, approximate: bool = False, accuracy: int = 10000) -> SequentialFences:
    """Fit fences q1 - k*IQR < x < q3 + k*IQR column by column on the surviving rows."""
    base = cut_lineage(df.select(*[nan_to_null(c).alias(c) for c in columns]))
    fences = SequentialFences(k)
    current = base
    rows_in = None
    for i, c in enumerate(columns, start=1):
        if approximate:
            r = approx_quantiles(current, c, [0.25, 0.75], accuracy=accuracy).first()
            q1, q3 = r["q0"], r["q1"]
            rows_in = current.count() if rows_in is None else rows_in
        else:
            got = exact_quantiles(current, c, [0.25, 0.75])
            q1, q3 = got["q"]
            rows_in = got["rows"]
        if q1 is None:
            lower = upper = None
        else:
            iqr = q3 - q1
            lower, upper = q1 - k * iqr, q3 + k * iqr
        step = FenceStep(i, c, rows_in, q1, q3, lower, upper, 0)
        fences.steps.append(step)
        current = base.where(fences.predicate())
        if i > 1:
            fences.steps[-2].rows_kept = rows_in
        rows_in = None
    fences.steps[-1].rows_kept = current.count()
    return fences
