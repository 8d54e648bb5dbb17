"""Exact order statistics and percentiles that stay distributed under skew.

``percentile``/``median`` aggregates keep every distinct value of a group in one buffer,
so a group holding a third of a 100 TB table would not fit one task. Here a rank is
found by narrowing a value bracket instead:

1. per group and target rank, start from the bracket [min, max];
2. one pass counts the bracket's rows into equal-width buckets (partially aggregated
   map-side, so a hot group costs no more than any other) and keeps the bucket that
   holds the rank, with its exact minimum, maximum and the count below it;
3. once a bracket holds few distinct values (or one), the rank is resolved exactly from
   ``(value, count)`` pairs with a running sum over that small bracket.

Every pass is a Spark aggregation; only the per-target bracket state (one row per group
and rank) moves between passes, and it is joined back with a size-checked broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estateflow.functions.columns import nan_to_null
from estateflow.session import BROADCAST_ROW_LIMIT, checked_broadcast, cut_lineage

BUCKETS = 4096
RESOLVE_LIMIT = 200_000
MAX_ROUNDS = 40

_STATE = ["t", "k", "lo", "hi", "below", "m"]


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def _in_bracket(v, lo, hi):
    return (v >= lo) & (v <= hi)


def _attach(values: DataFrame, state: DataFrame | list[dict], group_cols: list[str], rows: int | None = None) -> DataFrame:
    """Pair each value row with the bracket state of every target of its group.

    Without groups, targets in one bracket share the state of the first; :func:`_each_rank`
    parts them again. ``rows`` is the state's row count when the caller has already counted it.
    """
    if group_cols:
        if rows is None:
            small, _ = checked_broadcast(state)
        else:
            small = F.broadcast(state) if rows <= BROADCAST_ROW_LIMIT else state
        return join_null_safe(values, small, group_cols)
    structs = [
        F.struct(*[F.lit(row[c]).alias(c) for c in _STATE]) for row in _first_of_brackets(state).values()
    ]
    return values.select("*", F.inline(F.array(*structs)))


def _first_of_brackets(state: list[dict]) -> dict[tuple, dict]:
    first: dict[tuple, dict] = {}
    for row in state:
        first.setdefault((row["lo"], row["hi"]), row)
    return first


def _each_rank(counted: DataFrame, state: DataFrame | list[dict], g: list[str]) -> DataFrame:
    """A bracket's counts for each of its targets, with their own ``t`` and ``k``."""
    if g:
        return counted
    first = _first_of_brackets(state)
    ranks = [(first[row["lo"], row["hi"]]["t"], row["t"], row["k"]) for row in state]
    ranks = [F.struct(F.lit(b).alias("__b"), F.lit(t).alias("t"), F.lit(k).cast("long").alias("k")) for b, t, k in ranks]
    return counted.withColumnRenamed("t", "__t").drop("k").select("*", F.inline(F.array(*ranks))).where("__t = __b")


def _collect_state(state: DataFrame) -> list[dict]:
    return [r.asDict() for r in state.collect()]


def order_statistics(
    values: DataFrame,
    value_col: str,
    targets,
    group_cols: list[str] | tuple[str, ...] = (),
    buckets: int = BUCKETS,
    resolve_limit: int | None = None,
    bounds: dict | None = None,
):
    """Exact k-th smallest values (0-based) of ``value_col`` per group.

    ``values`` holds the group columns and a non-null, non-NaN value column. ``targets``
    gives the ranks: a DataFrame of (group columns, t, k) when grouped, or a list of
    (t, k) pairs when ``group_cols`` is empty. Every rank must be below its group's
    count. Returns rows (group columns, t, k, value, n_less, n_equal), where n_less and
    n_equal count the values below and equal to the answer: a DataFrame when grouped,
    a list of dicts otherwise. ``bounds`` may pass the already known minimum, maximum and
    count to save a pass: a dict {"lo", "hi", "m"} for an ungrouped column, or a
    DataFrame of (group columns, lo, hi, m) when grouped.
    """
    resolve_limit = RESOLVE_LIMIT if resolve_limit is None else resolve_limit
    g = list(group_cols)
    v = F.col(value_col)
    vtype = values.schema[value_col].dataType
    vals = values.select(*g, v.alias("__v"))
    if g:
        if bounds is None:
            bounds = vals.groupBy(*g).agg(F.min("__v").alias("lo"), F.max("__v").alias("hi"), F.count("__v").alias("m"))
        state = (
            join_null_safe(targets, bounds, g)
            .select(*g, F.col("t").cast("int"), F.col("k").cast("long"), "lo", "hi",
                    F.lit(0).cast("long").alias("below"), "m")
        )
        state = cut_lineage(state)
    else:
        b = bounds or vals.agg(F.min("__v").alias("lo"), F.max("__v").alias("hi"), F.count("__v").alias("m")).first()
        state = [
            {"t": int(t), "k": int(k), "lo": b["lo"], "hi": b["hi"], "below": 0, "m": int(b["m"])}
            for t, k in targets
        ]

    done: list = []
    for _ in range(MAX_ROUNDS):
        if g:
            finished = state.where(F.col("lo") == F.col("hi"))
            open_ = state.where(F.col("lo") != F.col("hi"))
            done.append(finished.select(*g, "t", "k", F.col("lo").alias("value"),
                                        F.col("below").alias("n_less"), F.col("m").alias("n_equal")))
            small_enough = open_.where(F.col("m") <= resolve_limit)
            wide = open_.where(F.col("m") > resolve_limit)
            sizes = open_.agg(
                F.count_if(F.col("m") <= resolve_limit).alias("small"), F.count_if(F.col("m") > resolve_limit).alias("wide")
            ).first()
            n_small, n_wide = sizes["small"], sizes["wide"]
        else:
            for s in state:
                if s["lo"] == s["hi"]:
                    done.append({"t": s["t"], "k": s["k"], "value": s["lo"], "n_less": s["below"], "n_equal": s["m"]})
            open_list = [s for s in state if s["lo"] != s["hi"]]
            small_enough = [s for s in open_list if s["m"] <= resolve_limit]
            wide = [s for s in open_list if s["m"] > resolve_limit]
            n_small, n_wide = len(small_enough), len(wide)

        if n_small:
            done.append(_resolve(vals, small_enough, g, n_small))
        if not n_wide:
            break
        state = _narrow(vals, wide, g, buckets, n_wide)
    else:
        raise RuntimeError("order statistics did not converge")

    if g:
        out = done[0]
        for d in done[1:]:
            out = out.unionByName(d)
        return out.withColumn("value", F.col("value").cast(vtype))
    rows = []
    for d in done:
        rows.extend(d if isinstance(d, list) else [d])
    return sorted(rows, key=lambda r: r["t"])


# Largest finite double; infinite bracket ends are clamped to it.
_MAX_DOUBLE = 1.7976931348623157e308


def _bucket(v, lo, hi, buckets: int):
    """Equal-width bucket (0 to buckets - 1) of ``v`` in the bracket [lo, hi].

    Non-decreasing in ``v``, with lo always in the first bucket and hi in the last, so each
    round separates the bracket's ends. A finite range uses (v - lo) / (hi - lo); a range
    that is infinite, or overflows, is measured on halved bounds clamped to finite values.
    """
    vd, lod, hid = v.cast("double"), lo.cast("double"), hi.cast("double")
    width = hid - lod
    finite = ~F.isnan(width) & (width < F.lit(float("inf")))
    lo_c = F.greatest(F.least(lod, F.lit(_MAX_DOUBLE)), F.lit(-_MAX_DOUBLE))
    hi_c = F.greatest(F.least(hid, F.lit(_MAX_DOUBLE)), F.lit(-_MAX_DOUBLE))
    # A zero width (distinct longs equal as doubles, or both ends clamped alike) gives null,
    # which lands inside values in the first bucket; the ends keep their own buckets.
    ratio = F.when(finite, F.try_divide(vd - lod, width)).otherwise(
        F.try_divide(vd / 2 - lo_c / 2, hi_c / 2 - lo_c / 2)
    )
    ratio = F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0))
    inner = F.least(F.floor(ratio * buckets).cast("long"), F.lit(buckets - 1).cast("long"))
    return (
        F.when(v == lo, F.lit(0).cast("long"))
        .when(v == hi, F.lit(buckets - 1).cast("long"))
        .otherwise(inner)
    )


def _narrow(vals: DataFrame, state, g: list[str], buckets: int, n_state: int):
    """One pass: keep, per target, the equal-width bucket of its bracket holding the rank."""
    rows = _attach(vals, state, g, n_state)
    v = F.col("__v")
    bucket = _bucket(v, F.col("lo"), F.col("hi"), buckets)
    hist = (
        rows.where(_in_bracket(v, F.col("lo"), F.col("hi")))
        .select(*g, "t", "k", "below", bucket.alias("b"), v)
        .groupBy(*g, "t", "k", "below", "b")
        .agg(F.count(F.lit(1)).alias("cnt"), F.min("__v").alias("blo"), F.max("__v").alias("bhi"))
    )
    w = Window.partitionBy(*g, "t").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    hist = _each_rank(hist.withColumn("cum", F.sum("cnt").over(w)), state, g)
    picked = hist.where(
        (F.col("below") + F.col("cum") - F.col("cnt") <= F.col("k")) & (F.col("k") < F.col("below") + F.col("cum"))
    ).select(
        *g,
        "t",
        "k",
        F.col("blo").alias("lo"),
        F.col("bhi").alias("hi"),
        (F.col("below") + F.col("cum") - F.col("cnt")).alias("below"),
        F.col("cnt").alias("m"),
    )
    if g:
        return cut_lineage(picked)
    return _collect_state(picked)


def _resolve(vals: DataFrame, state, g: list[str], n_state: int):
    """Exact answer inside small brackets from (value, count) pairs and a running sum."""
    rows = _attach(vals, state, g, n_state)
    v = F.col("__v")
    # A resolved bracket holds at most ``resolve_limit`` rows per target, so its rows are
    # shuffled once by target; the count per value and the running sum then need no
    # further exchange.
    pairs = (
        rows.where(_in_bracket(v, F.col("lo"), F.col("hi")))
        .select(*g, "t", "k", "below", "__v")
        .repartition(*g, "t")
        .groupBy(*g, "t", "k", "below", "__v")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    w = Window.partitionBy(*g, "t").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    pairs = _each_rank(pairs.withColumn("cum", F.sum("cnt").over(w)), state, g)
    picked = pairs.where(
        (F.col("below") + F.col("cum") - F.col("cnt") <= F.col("k")) & (F.col("k") < F.col("below") + F.col("cum"))
    ).select(
        *g,
        "t",
        "k",
        F.col("__v").alias("value"),
        (F.col("below") + F.col("cum") - F.col("cnt")).alias("n_less"),
        F.col("cnt").alias("n_equal"),
    )
    if g:
        return picked
    return [r.asDict() for r in picked.collect()]


def _rank_pair(p: float, n: int) -> tuple[int, int, float]:
    pos = p * (n - 1)
    lo = math.floor(pos)
    return lo, min(math.ceil(pos), n - 1), pos - lo


def _interpolate(a, b, frac):
    """a + (b - a) x frac for a <= b; equal ends or a zero fraction give a, and an infinite
    end gives its limit (NaN only between -inf and +inf)."""
    if a is None or b is None:
        return None
    a, b = float(a), float(b)
    if a == b or frac == 0:
        return a
    if math.isinf(a) or math.isinf(b):
        return a if not math.isinf(b) else (b if not math.isinf(a) else math.nan)
    return a + (b - a) * frac


def _interpolate_column(a, b, frac):
    """Column form of :func:`_interpolate`."""
    inf = F.lit(float("inf"))
    a_inf, b_inf = (a == inf) | (a == -inf), (b == inf) | (b == -inf)
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when((a == b) | (frac == 0), a)
        .when(a_inf & b_inf, F.lit(float("nan")))
        .when(a_inf, a)
        .when(b_inf, b)
        .otherwise(a + (b - a) * frac)
    )


def exact_quantiles(df: DataFrame, value_col: str, probs: list[float]) -> dict:
    """Linearly interpolated percentiles (position p x (n - 1), from 0) of one column.

    Null and NaN values are ignored. Returns {"n": non-null count, "rows": row count,
    "q": [one value per prob]}; the values are None when the column has no value.
    """
    x = nan_to_null(F.col(value_col)).cast("double")
    b = df.agg(F.count(F.lit(1)).alias("rows"), F.count(x).alias("m"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n = int(b["m"])
    if n == 0:
        return {"n": 0, "rows": int(b["rows"]), "q": [None] * len(probs)}
    vals = df.select(x.alias("__x")).where(F.col("__x").isNotNull())
    pairs = [_rank_pair(p, n) for p in probs]
    ranks = sorted({k for lo, hi, _ in pairs for k in (lo, hi)})
    stats = order_statistics(
        vals, "__x", [(i, k) for i, k in enumerate(ranks)], bounds={"lo": b["lo"], "hi": b["hi"], "m": n}
    )
    by_k = {r["k"]: r["value"] for r in stats}
    return {"n": n, "rows": int(b["rows"]), "q": [_interpolate(by_k[lo], by_k[hi], f) for lo, hi, f in pairs]}


def grouped_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: list[str],
    probs: list[float],
    names: list[str] | None = None,
) -> DataFrame:
    """Per group: n (non-null values) and one interpolated percentile column per prob.

    Groups whose values are all null are not returned; callers left-join the result to
    their group list when such groups must show nulls.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    vals = df.select(*group_cols, nan_to_null(F.col(value_col)).cast("double").alias("__x")).where(
        F.col("__x").isNotNull()
    )
    counts = vals.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.min("__x").alias("lo"), F.max("__x").alias("hi")
    )
    counts = cut_lineage(counts)
    target_structs = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("n") - 1)
        target_structs.append(F.struct(F.lit(2 * i).alias("t"), F.floor(pos).cast("long").alias("k")))
        target_structs.append(F.struct(F.lit(2 * i + 1).alias("t"), F.ceil(pos).cast("long").alias("k")))
    targets = counts.select(*group_cols, F.inline(F.array(*target_structs)))
    bounds = counts.select(*group_cols, "lo", "hi", F.col("n").alias("m"))
    stats = order_statistics(vals, "__x", targets, group_cols, bounds=bounds)
    wide = stats.groupBy(*group_cols).pivot("t", list(range(2 * len(probs)))).agg(F.first("value"))
    out = join_null_safe(counts.select(*group_cols, "n"), wide, group_cols, "left")
    cols = [*group_cols, "n"]
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = F.lit(p) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        a, b = F.col(str(2 * i)), F.col(str(2 * i + 1))
        cols.append(_interpolate_column(a, b, frac).cast(T.DoubleType()).alias(name))
    return out.select(*cols)


def approx_quantiles(df: DataFrame, value_col: str, probs: list[float], group_cols: list[str] = (), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles from Spark's mergeable quantile sketch.

    Each returned value occurs in the column, and its rank is within ``n / accuracy`` of
    the exact rank. Memory per group is bounded by the sketch, not the group size.
    """
    x = nan_to_null(F.col(value_col)).cast("double")
    agg = df.groupBy(*group_cols).agg(
        F.count(x).alias("n"), F.percentile_approx(x, list(probs), accuracy).alias("__q")
    )
    return agg.select(*group_cols, "n", *[F.col("__q")[i].alias(f"q{i}") for i in range(len(probs))])
