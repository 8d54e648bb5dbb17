import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from estateflow.functions.columns import county_from_fips, safe_divide
from estateflow.functions.distributions import f_upper_p, t_two_sided_p
from estateflow.operators import splits
from estateflow.operators.clustering import Centres, fit_kmeans, inertia, kmeans_points, polish_together
from estateflow.operators.features import fit_year_bins
from estateflow.operators.missing import (
    column_modes,
    column_null_profile,
    fill_defaults,
    fit_sparsity_pruner,
    fit_train_imputer,
    row_null_histogram,
)
from estateflow.operators.outliers import fit_sequential_fences
from estateflow.operators.relational import join_records
from estateflow.operators.scaling import fit_minmax, fit_standard
from estateflow.operators.splits import largest_remainder, split_sizes, stratified_three_way_split, three_way_split
from estateflow.plans.clean import filter_ranges


def test_range_filter_drops_nulls_and_nan(spark):
    rows = [(7.0, 6.5, 1920.0, 801.0), (0.0, 0.0, 2000.0, 900.0), (8.0, 2.0, 1990.0, 900.0),
            (3.0, 2.0, 1990.0, 800.0), (3.0, 2.0, None, 900.0), (3.0, 2.0, float("nan"), 900.0)]
    df = spark.createDataFrame(rows, "bedroomcnt double, bathroomcnt double, yearbuilt double, calculatedfinishedsquarefeet double")
    assert filter_ranges(df).count() == 2


def test_county_and_safe_ratio(spark):
    df = spark.createDataFrame([(6037, 5.0, 2.0), (6059, 5.0, 0.0), (6111, None, 2.0), (None, float("nan"), 1.0)],
                               "fips int, a double, b double")
    got = df.select(county_from_fips("fips").alias("c"), safe_divide("a", "b").alias("r")).collect()
    assert [r["c"] for r in got] == ["Los_Angeles", "Orange", "Ventura", "Ventura"]
    assert [r["r"] for r in got] == [2.5, None, None, None]


def test_year_bins_leave_the_lowest_year_unbinned(spark):
    df = spark.createDataFrame([(y,) for y in [1920.0, 1921.0, 1970.0, 1971.0, 2000.0, 2001.0, 2016.0, None]], "yearbuilt double")
    bins = fit_year_bins(df)
    got = [r[0] for r in bins.transform(df).select("age_bin").collect()]
    assert got == [None, 0, 0, 1, 1, 2, 2, None]
    with pytest.raises(ValueError):
        fit_year_bins(spark.createDataFrame([(1980.0,), (1990.0,)], "yearbuilt double"))


def test_null_profiles_count_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), None), (3.0, 4.0), (5.0, 6.0)], "a double, b double")
    prof = {r["column_name"]: (r["number_missing_rows"], r["percent_rows_missing"]) for r in column_null_profile(df).collect()}
    assert prof == {"a": (1, 0.25), "b": (2, 0.5)}
    hist = [tuple(r) for r in row_null_histogram(df).collect()]
    assert hist == [(0, 0.0, 2), (1, 50.0, 1), (2, 100.0, 1)]


def test_sparsity_threshold_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (3.0, 2.0), (4.0, None), (5.0, None)], "a double, b double")
    pruner = fit_sparsity_pruner(df, 0.5, 0.5)
    assert pruner.column_threshold == 2
    assert pruner.kept_columns == ["a", "b"]
    assert pruner.row_threshold == 1


def test_fill_defaults_only_touch_missing(spark):
    df = spark.createDataFrame([(None, None), (float("nan"), "Gas"), (2.0, None)], "unitcnt double, heatingorsystemdesc string")
    got = [tuple(r) for r in fill_defaults(df, {"unitcnt": 1.0, "heatingorsystemdesc": "None"}).collect()]
    assert got == [(1.0, "None"), (1.0, "Gas"), (2.0, "None")]


def test_mode_ties_go_to_lowest_and_median_is_exact(spark):
    train = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 3.0), (2, 10.0), (None, None)], "z bigint, amt double")
    assert column_modes(train, ["z"]) == {"z": 1}
    imp = fit_train_imputer(train, ["z"], ["amt"])
    assert imp.fills == {"z": 1, "amt": 2.5}
    test = spark.createDataFrame([(None, None), (5, 100.0)], "z bigint, amt double")
    assert [tuple(r) for r in imp.transform(test).collect()] == [(1, 2.5), (5, 100.0)]


def test_sequential_fences(spark):
    df = spark.createDataFrame([(x,) for x in [1.0, 2.0, 3.0, 4.0, 7.0, None]], "x double")
    f = fit_sequential_fences(df, ["x"], 1.5)
    s = f.steps[0]
    assert (s.q1, s.q3, s.lower, s.upper) == (2.0, 4.0, -1.0, 7.0)
    assert (s.rows_in, s.rows_kept) == (6, 4)
    flat = spark.createDataFrame([(x,) for x in [5.0, 5.0, 5.0, 5.0, 9.0]], "x double")
    assert fit_sequential_fences(flat, ["x"], 3.0).transform(flat).count() == 0


def test_split_sizes_and_stability(spark):
    assert split_sizes(100) == (56, 24, 20)
    assert split_sizes(11) == (5, 3, 3)
    rows = [(i % 37, float(i % 5), "x" if i % 3 else None) for i in range(500)] + [(1, 1.0, "x")] * 40
    df = spark.createDataFrame(rows, "k int, v double, s string")
    a = three_way_split(df, 123)
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts == dict(zip(("train", "validate", "test"), split_sizes(len(rows))))
    b = three_way_split(df.repartition(7).orderBy(F.rand(5)), 123)
    key = ["k", "v", "s", "split"]
    ga = sorted(map(tuple, a.groupBy(*key).count().collect()), key=str)
    gb = sorted(map(tuple, b.groupBy(*key).count().collect()), key=str)
    assert ga == gb


def test_split_stores_only_hashes_of_distinct_rows(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(splits, "cut_lineage", lambda df, store=splits.cut_lineage: stored.append(df.columns) or store(df))
    got = three_way_split(spark.range(1000).selectExpr("id", "id % 7 AS v"), 123)
    assert stored == [["__h"]]
    counts = {r["split"]: r["count"] for r in got.groupBy("split").count().collect()}
    assert counts == dict(zip(("train", "validate", "test"), split_sizes(1000)))


def test_stratified_split_keeps_shares(spark):
    rows = [("a", i) for i in range(700)] + [("b", i) for i in range(250)] + [("c", i) for i in range(49)] + [(None, 1)]
    df = spark.createDataFrame(rows, "g string, i int")
    got = stratified_three_way_split(df, "g", 123)
    _, n_val, n_test = split_sizes(len(rows))
    c = {(r["g"], r["split"]): r["count"] for r in got.groupBy("g", "split").count().collect()}
    assert sum(v for (g, s), v in c.items() if s == "test") == n_test
    assert sum(v for (g, s), v in c.items() if s == "validate") == n_val
    assert abs(c[("a", "test")] - 0.2 * 700 * n_test / (0.2 * len(rows))) <= 1
    assert largest_remainder(3, {"x": 1, "y": 1, "z": 1}, ["x", "y", "z"]) == {"x": 1, "y": 1, "z": 1}


def test_minmax_and_standard_scaling_round_trip(spark):
    train = spark.createDataFrame([(10.0, 4.0), (20.0, 4.0)], "a double, b double")
    test = spark.createDataFrame([(5.0, 4.0), (30.0, None)], "a double, b double")
    mm = fit_minmax(train, ["a", "b"])
    assert [tuple(r) for r in mm.transform(test).collect()] == [(-0.5, 0.0), (2.0, None)]
    back = mm.inverse(mm.transform(test)).collect()
    assert [tuple(r) for r in back] == [(5.0, 4.0), (30.0, None)]
    st = fit_standard(spark.createDataFrame([(1.0,), (3.0,)], "a double"), ["a"])
    assert [r[0] for r in st.transform(spark.createDataFrame([(1.0,), (3.0,)], "a double")).collect()] == [-1.0, 1.0]


def test_kmeans_on_separated_points(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (10.0, 0.0), (10.0, 2.0)], "x double, y double")
    c = fit_kmeans(df, ["x", "y"], 2, 123)
    assert c.centres == [(0.0, 1.0), (10.0, 1.0)]
    assert inertia(df, c) == pytest.approx(4.0)
    assert inertia(df, fit_kmeans(df, ["x", "y"], 1)) == pytest.approx(104.0)
    tie = Centres(["x", "y"], [(0.0, 0.0), (2.0, 0.0)])
    assert spark.createDataFrame([(1.0, 0.0)], "x double, y double").select(tie.assign()).first()[0] == 0


def test_lloyd_polish_moves_an_empty_centre_to_the_farthest_row(spark):
    from estateflow.operators.clustering import lloyd_polish

    pts = spark.createDataFrame(
        [(0.0, 0.0), (0.0, 1.0), (10.0, 0.0), (10.0, 1.0), (20.0, 0.0), (20.0, 1.0)], "x double, y double"
    )
    start = Centres(["x", "y"], [(0.0, 0.5), (10.0, 0.5), (100.0, 100.0)])
    got = lloyd_polish(pts, start)
    assert got.centres == [(0.0, 0.5), (10.0, 0.5), (20.0, 0.5)]
    sizes = {r["c"]: r["n"] for r in pts.groupBy(got.assign().alias("c")).count().withColumnRenamed("count", "n").collect()}
    assert sizes == {0: 2, 1: 2, 2: 2}


def test_p_values_match_known_values(spark):
    assert t_two_sided_p(spark, 2.228138851986, 10) == pytest.approx(0.05, abs=1e-9)
    assert f_upper_p(spark, 4.964602743730, 1, 10) == pytest.approx(0.05, abs=1e-9)
    assert t_two_sided_p(spark, 0.0, 5) == pytest.approx(1.0)
    assert math.isclose(t_two_sided_p(spark, 1.959963984540, 1e7), 0.05, abs_tol=1e-6)
    assert np.isfinite(f_upper_p(spark, 0.5, 3, 40))


def test_split_sizes_hold_when_copies_are_a_third_of_rows(spark):
    # Made-up rows: one record repeated so its copies are a third of the table.
    rows = [(i, float(i % 7)) for i in range(400)] + [(-1, 0.5)] * 200
    df = spark.createDataFrame(rows, "k int, v double")
    got = {r["split"]: r["count"] for r in three_way_split(df, 123).groupBy("split").count().collect()}
    assert got == dict(zip(("train", "validate", "test"), split_sizes(len(rows))))
    strat = stratified_three_way_split(df.withColumn("g", F.when(F.col("k") < 0, "hot").otherwise("rest")), "g", 123)
    totals = {r["split"]: r["count"] for r in strat.groupBy("split").count().collect()}
    assert totals == got


def test_grouped_quantiles_with_a_hot_group_of_ties(spark):
    from estateflow.operators.quantiles import grouped_quantiles

    rows = [("hot", 1.0)] * 300 + [("hot", float(i)) for i in range(300)] + [("cold", float(i)) for i in range(7)] + [(None, 3.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in grouped_quantiles(df, "x", ["g"], [0.25, 0.5, 0.75], ["a", "b", "c"]).collect()}
    for g in ["hot", "cold", None]:
        xs = np.array([x for gg, x in rows if gg == g])
        np.testing.assert_allclose([got[g]["a"], got[g]["b"], got[g]["c"]], np.quantile(xs, [0.25, 0.5, 0.75]))


def test_trends_keep_variables_without_complete_pairs(spark):
    from estateflow.operators.stats import least_squares_trends, pearson

    rows = [(1.0, None, 2.0), (2.0, None, 4.0), (3.0, math.nan, 6.0), (None, 5.0, 1.0), (9.0, None, None)]
    df = spark.createDataFrame(rows, "x double, empty double, y double")
    found = {r.variable: r for r in least_squares_trends(df.where("x is not null"), "y", ["x", "empty"]).collect()}
    assert found["x"].n == 3 and found["x"].slope == pytest.approx(2.0) and found["x"].intercept == pytest.approx(0.0)
    assert tuple(found["empty"]) == ("empty", 0, None, None, None, None)
    assert [(p["variable"], p["n"]) for p in pearson(df, "y", ["x", "empty"])] == [("x", 3), ("empty", 1)]


def test_null_profile_of_an_empty_table(spark):
    from estateflow.operators.missing import column_null_profile

    found = column_null_profile(spark.createDataFrame([], "a int, b double")).collect()
    assert [tuple(r) for r in found] == [("a", 0, None), ("b", 0, None)]


def test_kmeans_rounds_near_the_borders_share_passes(spark):
    """Centres settle as means of their nearest rows without a pass over the table for every round."""
    points = kmeans_points(spark.range(0, 4000, 1, 4).select(F.rand(1).alias("x"), (F.rand(2) * F.rand(3)).alias("y")), ["x", "y"])
    starts = [Centres(["x", "y"], [(0.01 * i, 0.0) for i in range(k)]) for k in (3, 6)]
    spark.sparkContext.setJobGroup("polish", "polish")
    fits = polish_together(points, starts)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("polish")) < 20
    for start, fit in zip(starts, fits):
        means = points.groupBy(fit.assign().alias("c")).agg(F.avg("x"), F.avg("y")).orderBy("c").collect()
        assert len(means) == len(start.centres)
        for r, centre in zip(means, fit.centres):
            assert tuple(r)[1:] == pytest.approx(centre, abs=1e-12)


def test_wide_parcels_are_not_sorted_to_join_records(spark):
    parcels = spark.createDataFrame([(1, 10, 5.0), (2, 20, None)], "parcelid long, id long, latitude double")
    records = spark.sql("SELECT CAST(id AS LONG) id, 1L parcelid, 0.5D logerror, DATE'2017-01-01' transactiondate, TIMESTAMP'2017-01-02' loaded_at FROM range(3)")
    joined = join_records(parcels, records)
    assert sorted(r["prediction_id"] for r in joined.collect()) == [0, 1, 2]
    assert "SortMergeJoin" not in joined._jdf.queryExecution().toString()
