"""Least squares from moments against numpy, and the jobs built on it."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from estateflow.operators.least_squares import explained, fair_shares, fit_line, moments


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(2)
    df = pd.DataFrame({"a": rng.normal(3e7, 5, 400), "b": rng.normal(0, 0.5, 400), "c": rng.integers(0, 3, 400).astype(float), "same": 0.1})
    df = (df * 8).round() / 8  # so that the sum is exact
    df["sum"] = df.a + df.b
    return df.assign(y=df.a * 2 - df.b * 7 + df.c + rng.normal(0, 1, 400))


def squares(df, features, y="y"):
    x = np.column_stack([np.ones(len(df)), *[df[f] - df[f].mean() for f in features]])
    fit = x @ np.linalg.lstsq(x, df[y], rcond=None)[0]
    return fit, 1 - ((df[y] - fit) ** 2).sum() / ((df[y] - df[y].mean()) ** 2).sum()


def test_fit_matches_numpy(spark, table):
    df = spark.createDataFrame(table)
    m = moments(df, {c: F.col(c) for c in table})
    for features in (["a"], ["a", "b", "c"], ["a", "b", "c", "same"], ["a", "c", "b", "sum"]):
        line = fit_line(m, features, "y")
        predicted = df.select(line.predict({f: F.col(f) for f in features}).alias("p")).toPandas().p
        np.testing.assert_allclose(predicted, squares(table, features)[0], rtol=1e-7)
        assert line.unique == (len(features) < 4) and explained(m, features, "y") == pytest.approx(squares(table, features)[1])
    assert fit_line(moments(df.limit(0), {c: F.col(c) for c in table}), ["a"], "y") is None


def test_shares_average_the_gains_of_all_orders(spark, table):
    m = moments(spark.createDataFrame(table), {c: F.col(c) for c in table})
    features = {"a": ["a"], "b and c": ["b", "c"], "sum": ["sum"]}
    gains = dict.fromkeys(features, 0.0)
    for order in itertools.permutations(features):
        for i, f in enumerate(order):
            with_, without = (squares(table, [c for g in order[:n] for c in features[g]])[1] for n in (i + 1, i))
            gains[f] += (with_ - without) / 6
    found = fair_shares(m, features, "y")
    assert found == pytest.approx(gains, abs=1e-7)
    assert fair_shares(m, features, "same") == dict.fromkeys(features)
