import numpy as np
import pytest

from estateflow.operators import quantiles as Q


def _rows(seed=7, n=3000):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 else ("a" if i % 2 else "b")
        x = float(rng.standard_cauchy()) if i % 5 else float(rng.integers(0, 4))
        rows.append((g, x))
    rows += [("hot", None), ("a", float("nan")), ("empty", None)]
    return rows


def test_global_quantiles_match_numpy(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, x double")
    xs = np.array([x for _, x in rows if x is not None and not np.isnan(x)])
    got = Q.exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.75, 1.0])
    assert got["n"] == len(xs)
    np.testing.assert_allclose(got["q"], np.quantile(xs, [0, 0.25, 0.5, 0.75, 1.0]), rtol=1e-12)


def test_multi_round_narrowing_is_exact(spark, monkeypatch):
    monkeypatch.setattr(Q, "RESOLVE_LIMIT", 5)
    monkeypatch.setattr(Q, "BUCKETS", 4)
    rows = _rows(seed=3, n=800)
    df = spark.createDataFrame(rows, "g string, x double")
    vals = df.where("x is not null and not isnan(x)").selectExpr("x as v")
    xs = np.sort(np.array([x for _, x in rows if x is not None and not np.isnan(x)]))
    ks = [0, 17, 399, len(xs) - 1]
    got = Q.order_statistics(vals, "v", list(enumerate(ks)), buckets=4, resolve_limit=5)
    for r in got:
        assert r["value"] == xs[r["k"]]
        assert r["n_less"] == int(np.sum(xs < r["value"]))
        assert r["n_equal"] == int(np.sum(xs == r["value"]))


def test_grouped_quantiles_match_numpy(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in Q.grouped_quantiles(df, "x", ["g"], [0.25, 0.5, 0.75], ["q1", "med", "q3"]).collect()}
    assert "empty" not in got
    for g in ["a", "b", "hot"]:
        xs = np.array([x for gg, x in rows if gg == g and x is not None and not np.isnan(x)])
        assert got[g]["n"] == len(xs)
        np.testing.assert_allclose(
            [got[g]["q1"], got[g]["med"], got[g]["q3"]], np.quantile(xs, [0.25, 0.5, 0.75]), rtol=1e-12
        )


def test_long_values_keep_full_precision(spark):
    big = [(9_000_000_000_000_000_000 - i * 3,) for i in range(50)] + [(-9_000_000_000_000_000_000,)]
    df = spark.createDataFrame(big, "v long")
    got = Q.order_statistics(df, "v", [(0, 0), (1, 25), (2, 50)])
    srt = sorted(x for (x,) in big)
    assert [r["value"] for r in got] == [srt[0], srt[25], srt[50]]


def _extreme_values(seed=5):
    rng = np.random.default_rng(seed)
    tiny = 5e-324
    xs = [float(v) for v in rng.normal(size=200)]
    xs += [float("inf")] * 4 + [float("-inf")] * 3 + [1.7976931348623157e308, -1.7976931348623157e308]
    xs += [0.0, -0.0, tiny, 2 * tiny, -tiny] * 3
    return xs


def test_narrowing_converges_with_infinite_and_extreme_values(spark, monkeypatch):
    xs = _extreme_values()
    df = spark.createDataFrame([(v,) for v in xs], "v double")
    srt = np.sort(np.array(xs))
    ks = list(range(0, len(xs), 7)) + [len(xs) - 1]
    got = Q.order_statistics(df, "v", list(enumerate(ks)), buckets=4, resolve_limit=3)
    for r in got:
        assert r["value"] == srt[r["k"]]
        assert r["n_less"] == int(np.sum(srt < r["value"]))
        assert r["n_equal"] == int(np.sum(srt == r["value"]))


def test_grouped_narrowing_converges_with_infinite_values(spark, monkeypatch):
    monkeypatch.setattr(Q, "RESOLVE_LIMIT", 3)
    xs = _extreme_values(seed=9)
    rows = [("a" if i % 3 else "b", v) for i, v in enumerate(xs)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in Q.grouped_quantiles(df, "x", ["g"], [0.0, 0.1, 0.5, 0.9, 1.0]).collect()}
    for g in ["a", "b"]:
        arr = np.sort(np.array([v for gg, v in rows if gg == g]))
        n = len(arr)
        for i, p in enumerate([0.0, 0.1, 0.5, 0.9, 1.0]):
            pos = p * (n - 1)
            lo, hi = arr[int(np.floor(pos))], arr[int(np.ceil(pos))]
            want = Q._interpolate(lo, hi, pos - np.floor(pos))
            assert got[g][f"q{i}"] == pytest.approx(want, nan_ok=True)
        assert got[g]["q0"] == arr[0] and got[g]["q4"] == arr[-1]


def test_narrowing_separates_longs_that_are_equal_as_doubles(spark):
    base = 2**62
    vals = [base + i for i in range(40)] + [base + i for i in range(0, 40, 3)] + [-(2**63), 2**63 - 1]
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    srt = sorted(vals)
    ks = list(range(0, len(vals), 5)) + [len(vals) - 1]
    got = Q.order_statistics(df, "v", list(enumerate(ks)), buckets=4, resolve_limit=2)
    assert [r["value"] for r in got] == [srt[k] for k in ks]


def test_ranks_in_one_bracket_are_counted_together(spark):
    values = spark.range(1000).selectExpr("CAST(id * 7 % 1000 AS DOUBLE) AS __v")
    state = [{"t": t, "k": k, "lo": 0.0, "hi": 999.0, "below": 0, "m": 1000} for t, k in ((0, 250), (1, 251), (2, 900))]
    assert Q._attach(values, state, []).count() == 1000
    for limit in (10, 5000):
        got = Q.order_statistics(values, "__v", [(0, 250), (1, 251), (2, 900)], buckets=16, resolve_limit=limit)
        assert [(r["t"], r["k"], r["value"], r["n_less"], r["n_equal"]) for r in got] == [(0, 250, 250.0, 250, 1), (1, 251, 251.0, 251, 1), (2, 900, 900.0, 900, 1)]
