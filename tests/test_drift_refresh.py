"""Drift of distributions, refreshed study tables and the fitted preparation."""

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from estateflow import session
from estateflow.operators.drift import distribution_distances
from estateflow.operators.relational import wide_table
from estateflow.plans.clean import OUTLIER_COLUMNS, clean
from estateflow.plans.drift import distinct_records
from estateflow.sources.tables import read_lookups, read_parcels, read_records


def plain_distance(a, b):
    a, b = ([x for x in v if x is not None and not math.isnan(x)] for v in (a, b))
    if not a or not b:
        return None
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in a + b)


def test_distances_match_a_plain_comparison(spark):
    rng = random.Random(9)
    odd = [None, math.nan, math.inf, -math.inf, -0.0, 0.0]
    rows = [(g, rng.choice([*odd, 1.0, 1.0, 1.0, rng.random() * 3]), None if g == 2 else 5.0, None) for g in [None] * 300 + [1] * 200 + [2] * 90 + [3]]
    df = spark.createDataFrame(rows, "g int, x double, y double, z double")
    found = {(r.group, r.column_name): r for r in distribution_distances(df, ["x", "y", "z"], F.col("g")).collect()}
    assert set(found) == {(g, c) for g in (1, 2, 3) for c in "xyz"}
    for (g, c), r in found.items():
        old, new = ([row["gxyz".index(c)] for row in rows if row[0] == of] for of in (None, g))
        assert r.distance == pytest.approx(plain_distance(old, new)) if plain_distance(old, new) is not None else r.distance is None
        for share, values in ((r.reference_missing, old), (r.missing, new)):
            assert share == pytest.approx(sum(v is None or math.isnan(v) for v in values) / len(values))


def test_distances_without_a_reference_or_rows(spark):
    df = spark.createDataFrame([(1, 2.0)], "g int, x double")
    assert [tuple(r) for r in distribution_distances(df, ["x"], F.col("g")).collect()] == [(1, "x", None, 0.0, None)]
    assert distribution_distances(df.limit(0), ["x"], F.col("g")).collect() == []


def test_larger_tables_make_more_tasks_of_distinct_records(spark):
    df = spark.range(6000).selectExpr("id % 3000 AS prediction_id", "id % 3000 / 2 AS x")
    found = distinct_records(df, task_records=500)
    parts = found.groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 12 and max(r["count"] for r in parts) < 500
    assert sorted(map(tuple, found.collect())) == [(i, i / 2) for i in range(3000)]


def test_cleaning_stores_only_the_judged_columns(spark, data_root, monkeypatch):
    tables = f"{data_root}/sf0.001"
    stored = []
    monkeypatch.setattr(session, "_stages", lambda: stored)
    clean(wide_table(read_parcels(spark, tables), read_records(spark, tables), read_lookups(spark, tables)))
    assert [set(spark.read.parquet(path).columns) for path in stored] == [set(OUTLIER_COLUMNS)]
