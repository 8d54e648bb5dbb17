"""Statistical summaries: error by group, least-squares trends, correlations, tests and
two-dimensional histograms. Each is one or two aggregation passes; only the final,
small result meets the driver, where p-values are computed from the statistics."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estateflow.functions.columns import nan_to_null
from estateflow.functions.distributions import f_upper_p, t_two_sided_p


def error_summary(df: DataFrame, key: Column, name: str, target: str = "logerror", abs_target: str = "abs_logerror") -> DataFrame:
    """Rows, mean error and mean absolute error per value of ``key`` (null is a group)."""
    return df.groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(nan_to_null(target)).alias(f"mean_{target}"),
        F.avg(nan_to_null(abs_target)).alias(f"mean_{abs_target}"),
    )


def stack_pairs(df: DataFrame, variables: list[str], target: str, name: str = "variable") -> DataFrame:
    """Long form (variable, x, y) for per-variable bivariate aggregates.

    Both values are null where either is missing (NaN included), so a variable without any
    complete pair still has its rows.
    """
    y = nan_to_null(target).cast("double")
    x = {v: nan_to_null(v).cast("double") for v in variables}
    return df.select(
        F.inline(F.array(*[F.struct(F.lit(v).alias(name), F.when(y.isNotNull(), x[v]).alias("x"), F.when(x[v].isNotNull(), y).alias("y")) for v in variables]))
    )


def least_squares_trends(df: DataFrame, target: str, variables: list[str]) -> DataFrame:
    """Per variable, the ordinary least-squares line of ``target`` on it.

    n, slope, intercept, r2 (squared correlation) and the slope's standard error
    sqrt(RSS / (n - 2) / Sxx); null where undefined (n < 3 or a constant variable).
    """
    pairs = stack_pairs(df, variables, target)
    agg = pairs.groupBy("variable").agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    slope = F.col("sxy") / F.col("sxx")
    rss = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    return agg.select(
        "variable",
        F.col("n").cast("long"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"),
        F.when(ok, F.sqrt(rss / (F.col("n") - 2) / F.col("sxx"))).alias("slope_se"),
    )


def pearson(df: DataFrame, target: str, variables: list[str]) -> list[dict]:
    """n and Pearson r of ``target`` with each variable, over pairwise non-null rows."""
    pairs = stack_pairs(df, variables, target)
    rows = pairs.groupBy("variable").agg(
        F.count("x").alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    ).collect()
    out = {}
    for r in rows:
        ok = r["sxx"] and r["syy"] and r["sxx"] > 0 and r["syy"] > 0
        out[r["variable"]] = {"n": r["n"], "r": (r["sxy"] / math.sqrt(r["sxx"] * r["syy"])) if ok else None}
    return [{"variable": v, **out.get(v, {"n": 0, "r": None})} for v in variables]


def correlation_tests(spark: SparkSession, df: DataFrame, target: str, variables: list[str]) -> DataFrame:
    """Pearson r per variable with t = r sqrt((n - 2) / (1 - r^2)) and its two-sided p-value."""
    out = []
    for row in pearson(df, target, variables):
        n, r = row["n"], row["r"]
        t = p = None
        if r is not None and n > 2:
            t = math.copysign(math.inf, r) if abs(r) >= 1 else r * math.sqrt((n - 2) / (1 - r * r))
            p = t_two_sided_p(spark, t, n - 2)
        out.append((row["variable"], int(n), r, t, p))
    return spark.createDataFrame(out, "variable string, n bigint, r double, t_stat double, p_value double")


def welch_t_test(spark: SparkSession, df: DataFrame, group_a: Column, value: str) -> DataFrame:
    """Welch's two-sample t-test of ``value`` between rows where ``group_a`` holds and the rest."""
    x = nan_to_null(value)
    r = df.where(x.isNotNull()).agg(
        F.count_if(group_a).alias("n_a"),
        F.count_if(~group_a).alias("n_b"),
        F.avg(F.when(group_a, x)).alias("mean_a"),
        F.avg(F.when(~group_a, x)).alias("mean_b"),
        F.var_samp(F.when(group_a, x)).alias("var_a"),
        F.var_samp(F.when(~group_a, x)).alias("var_b"),
    ).first()
    t = dof = p = None
    if r["n_a"] > 1 and r["n_b"] > 1:
        sa, sb = r["var_a"] / r["n_a"], r["var_b"] / r["n_b"]
        if sa + sb > 0:
            t = (r["mean_a"] - r["mean_b"]) / math.sqrt(sa + sb)
            dof = (sa + sb) ** 2 / (sa**2 / (r["n_a"] - 1) + sb**2 / (r["n_b"] - 1))
            p = t_two_sided_p(spark, t, dof)
    return spark.createDataFrame(
        [(int(r["n_a"]), int(r["n_b"]), r["mean_a"], r["mean_b"], t, dof, p)],
        "n_a bigint, n_b bigint, mean_a double, mean_b double, t_stat double, df double, p_value double",
    )


def one_way_anova(spark: SparkSession, df: DataFrame, group: str, value: str) -> DataFrame:
    """One-way analysis of variance of ``value`` across ``group`` values.

    Per-group count, sum and sum of squares come from one aggregation; the between- and
    within-group sums of squares follow from them.
    """
    x = nan_to_null(value)
    per = df.where(x.isNotNull() & F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("var")
    ).collect()
    k = len(per)
    n = sum(r["n"] for r in per)
    f = p = None
    if k > 1 and n > k:
        grand = sum(r["n"] * r["mean"] for r in per) / n
        ssb = sum(r["n"] * (r["mean"] - grand) ** 2 for r in per)
        ssw = sum(r["n"] * r["var"] for r in per)
        if ssw > 0:
            f = (ssb / (k - 1)) / (ssw / (n - k))
            p = f_upper_p(spark, f, k - 1, n - k)
    return spark.createDataFrame(
        [(k, int(n), f, p)], "clusters_present int, rows bigint, f_stat double, p_value double"
    )


def equal_width_bin(x: Column, lo: float | None, hi: float | None, bins: int) -> Column:
    """Bin index floor((x - lo) / (hi - lo) * bins), capped at bins - 1; 0 when hi = lo."""
    if lo is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0))
    b = F.floor((x - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)).cast("int")
    return F.when(x.isNotNull(), F.least(b, F.lit(bins - 1)))


def pairwise_histograms(df: DataFrame, columns: list[str], bins: int = 20, group: Column | None = None, group_name: str = "county") -> DataFrame:
    """Counts per cell of every column pair (x before y) and of each column with itself.

    Edges come from one min/max pass over all rows. Each row then emits one cell per
    pair with both values present; cells are counted with map-side partial aggregation,
    so the shuffle carries at most one row per cell per task.
    """
    xs = {c: nan_to_null(c).cast("double") for c in columns}
    mm = df.agg(*[F.min(xs[c]).alias(f"lo_{i}") for i, c in enumerate(columns)],
                *[F.max(xs[c]).alias(f"hi_{i}") for i, c in enumerate(columns)]).first()
    binned = df.select(
        *([group.alias(group_name)] if group is not None else []),
        *[equal_width_bin(xs[c], mm[f"lo_{i}"], mm[f"hi_{i}"], bins).alias(f"b{i}") for i, c in enumerate(columns)],
    )
    # A cell is one small integer while rows are counted; its names are added to the counts.
    pairs = [*((i, i) for i in range(len(columns))), *itertools.combinations(range(len(columns)), 2)]
    cells = F.array(*[F.col(f"b{i}") * bins + F.col(f"b{j}") + n * bins * bins for n, (i, j) in enumerate(pairs)])
    keys = [group_name] if group is not None else []
    counted = binned.select(*keys, F.explode(cells).alias("cell")).where("cell is not null").groupBy(*keys, "cell").agg(F.count(F.lit(1)).alias("rows"))

    def column_of(side: int) -> Column:
        return F.array(*[F.lit(columns[pair[side]]) for pair in pairs])[F.floor(F.col("cell") / (bins * bins)).cast("int")]

    return counted.select(
        *keys,
        column_of(0).alias("x_column"),
        column_of(1).alias("y_column"),
        (F.floor(F.col("cell") / bins) % bins).cast("int").alias("x_bin"),
        (F.col("cell") % bins).cast("int").alias("y_bin"),
        "rows",
    )
