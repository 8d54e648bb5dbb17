"""p-values of Student's t and Fisher's F statistics.

Spark computes a statistic from the data; these helpers look up its tail probability once
per result, in the ``commons-math3`` library that ships with Spark.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


def t_two_sided_p(spark: SparkSession, t: float | None, df: float | None) -> float | None:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or not df > 0 or math.isnan(t):
        return None
    known = spark.sparkContext._jvm.org.apache.commons.math3.distribution
    return 2 * known.TDistribution(float(df)).cumulativeProbability(-abs(float(t)))


def f_upper_p(spark: SparkSession, f: float | None, d1: float | None, d2: float | None) -> float | None:
    """P(F >= f) for Fisher's F with (d1, d2) degrees of freedom."""
    if f is None or d1 is None or d2 is None or not (d1 > 0 and d2 > 0) or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    known = spark.sparkContext._jvm.org.apache.commons.math3.distribution
    # 1 / F has the F distribution with swapped degrees of freedom, whose lower tail keeps
    # the digits of very small probabilities.
    return known.FDistribution(float(d2), float(d1)).cumulativeProbability(1 / float(f))
