"""Laws that results without a fixed output must keep, checked on the sf0.01 tables."""

import numpy as np
import pytest

from estateflow.plans import clusters as C
from estateflow.plans import exploration as X
from estateflow.plans.clean import cleaned_table


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_sketch_quartiles_are_within_rank_bound(spark, tables):
    got = {r["county"]: r for r in X.approx_logerror_quantiles_by_county(spark, tables).collect()}
    pdf = cleaned_table(spark, tables).select("county", "logerror").toPandas()
    for county, g in pdf.groupby("county"):
        xs = np.sort(g["logerror"].dropna().to_numpy())
        n = len(xs)
        assert got[county]["n"] == n
        for col, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            v = got[county][col]
            ranks = np.nonzero(xs == v)[0]
            assert len(ranks) > 0
            target = p * (n - 1)
            assert min(abs(ranks - target)) <= 0.01 * n + 1
        assert got[county]["q1"] <= got[county]["median"] <= got[county]["q3"]


def test_kmeans_centres_are_a_sorted_lloyd_fixed_point(spark, tables):
    cents = C.kmeans_centroids(spark, tables).orderBy("cluster").toPandas()
    scaled, _ = C.scaled_features(spark, tables)
    pts = scaled.select("latitude", "longitude", "age").toPandas().to_numpy()
    centres = cents[["latitude", "longitude", "age"]].to_numpy()
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assign = d.argmin(axis=1)
    assert int(cents["rows"].sum()) == len(pts)
    for i in range(len(centres)):
        assert (assign == i).sum() == cents["rows"][i] > 0
        np.testing.assert_allclose(pts[assign == i].mean(axis=0), centres[i], rtol=1e-9, atol=1e-12)
    assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)


def test_elbow_k1_is_total_sum_of_squares(spark, tables):
    elbow = {r["k"]: r["inertia"] for r in C.kmeans_elbow(spark, tables).collect()}
    scaled, _ = C.scaled_features(spark, tables)
    pts = scaled.select("latitude", "longitude", "age").toPandas().to_numpy()
    assert sorted(elbow) == list(range(1, 10))
    assert elbow[1] == pytest.approx(((pts - pts.mean(axis=0)) ** 2).sum(), rel=1e-9)
    assert all(elbow[k] <= elbow[1] + 1e-9 for k in elbow)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_codes_within_five_percent(spark, data_root, folder):
    from pyspark.sql import functions as F

    from estateflow.plans.quality import APPROX_DISTINCT_COLUMNS, approx_distinct_codes

    tables = f"{data_root}/{folder}"
    got = {r["column_name"]: r["distinct_values"] for r in approx_distinct_codes(spark, tables).collect()}
    assert set(got) == set(APPROX_DISTINCT_COLUMNS)
    parcels = spark.read.parquet(f"{tables}/properties_2017.parquet")
    exact = parcels.agg(*[F.count_distinct(c).alias(c) for c in APPROX_DISTINCT_COLUMNS]).first()
    for c in APPROX_DISTINCT_COLUMNS:
        assert abs(got[c] - exact[c]) <= 0.05 * exact[c], c


def test_saved_cleaning_state_describes_the_saved_copy(spark, tables):
    from pyspark.sql import functions as F

    from estateflow.plans.clean import cleaned_table, cleaning_run_state

    table = cleaned_table(spark, tables)
    state = cleaning_run_state(spark, tables)
    assert state["stage_rows"]["outliers"] == table.count()
    added_later = {"age", "taxrate", "dollars_per_sqft", "age_bin", "abs_logerror"}
    assert state["stage_columns"]["outliers"] == len(set(table.columns) - added_later)
    steps = state["fences"]
    assert [s["step"] for s in steps] == list(range(1, len(steps) + 1))
    for before, after in zip(steps, steps[1:]):
        assert after["rows_in"] == before["rows_kept"]
    for s in steps:
        x = F.col(s["column_name"])
        assert table.where(~((x > s["lower"]) & (x < s["upper"]))).count() == 0
    years = table.agg(F.min("yearbuilt"), F.max("yearbuilt")).first()
    assert state["year_bins"]["lo"] == years[0] and state["year_bins"]["hi"] == years[1]
