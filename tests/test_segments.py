"""Segments with the largest error against a plain search through all combinations."""

from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from estateflow.plans.clean import cleaned_table
from estateflow.plans.segments import TRAITS, common_cells, segment_traits, standout_segments, worst_valued_segments


def plain(rows, traits):
    """Traits used with their values, to rows, mean and Welch's t."""
    x = rows["abs_logerror"]
    groups = {frozenset(): x}
    for k in (1, 2, 3):
        for chosen in combinations(traits, k):
            for values, part in rows.dropna(subset=list(chosen)).groupby(list(chosen)):
                if len(part) >= 0.01 * len(rows):
                    groups[frozenset(zip(chosen, values))] = part["abs_logerror"]
    size = {g: (len(v), v.mean()) for g, v in groups.items()}
    found = {}
    for g, v in groups.items():
        broader = [size[frozenset(b)] for k in range(len(g)) for b in combinations(g, k)]
        if g and all(len(v) < n and v.mean() > m for n, m in broader):
            rest = x.drop(v.index)
            found[g] = len(v), v.mean(), (v.mean() - rest.mean()) / (v.var() / len(v) + rest.var() / len(rest)) ** 0.5
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_match_a_plain_search(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = plain(segment_traits(cleaned_table(spark, tables)).toPandas(), list(TRAITS))
    got = {frozenset((t, r[t]) for t in TRAITS if r[t] is not None): r for r in worst_valued_segments(spark, tables).collect()}
    assert got.keys() == want.keys() and got
    for g, (n, mean, t) in want.items():
        r = got[g]
        assert r["rows"] == n and r["mean_abs_logerror"] == pytest.approx(mean)
        assert r["t_stat"] == (None if pd.isna(t) else pytest.approx(t, rel=1e-6))


def test_no_rows_give_no_segments(spark):
    rows = spark.createDataFrame([], "a string, b int, value double")
    assert standout_segments(rows, ["a", "b"], "value").count() == 0


def test_rare_values_are_added_up_before_traits_are_combined(spark):
    cells = spark.range(100).select((F.col("id") % 2).alias("a"), F.col("id").alias("b"), F.lit(1).alias("rows"), F.lit(1).alias("n"), F.lit(1.0).alias("s"), F.lit(2.0).alias("q"))
    found = common_cells(cells, ["a", "b"], 5).orderBy("a").collect()
    assert [tuple(r) for r in found] == [(0, None, 50, 50, 50.0, 100.0), (1, None, 50, 50, 50.0, 100.0)]
