"""Model preparation, clusters and scoring against pandas, on the sf0.01 tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from estateflow.operators import clustering, missing
from estateflow.plans import clusters as C
from estateflow.plans import exploration as X
from estateflow.plans.clean import cleaned_table


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def ordered(df):
    return df.toPandas().sort_values("prediction_id").reset_index(drop=True)


def test_all_cluster_queries_share_one_fit(spark, tables):
    labels = C.kmeans_cluster_labels(spark, tables).toPandas().drop_duplicates()  # records may be repeated
    rows = cleaned_table(spark, tables).toPandas().merge(labels, on="prediction_id")
    groups = rows.groupby("clusters")
    centres = C.kmeans_centroids(spark, tables).toPandas().set_index("cluster").sort_index()
    profile = C.cluster_profile(spark, tables).toPandas().set_index("clusters").sort_index()
    for c in ("latitude", "longitude", "age"):
        np.testing.assert_allclose(centres[f"{c}_orig"], groups[c].mean(), rtol=1e-9)
        np.testing.assert_allclose(profile[f"mean_{c}"], groups[c].mean(), rtol=1e-9)
    for c in ("logerror", "abs_logerror"):
        np.testing.assert_allclose(profile[f"mean_{c}"], groups[c].mean(), rtol=1e-9)
    cells = C.cluster_map(spark, tables).toPandas()
    assert list(cells.groupby("cluster")["rows"].sum()) == list(groups.size()) == list(centres["rows"]) == list(profile["rows"])
    assert set(zip(cells["cluster"], cells["centre_x"], cells["centre_y"])) == set(zip(centres.index, centres["longitude"], centres["latitude"]))
    anova = C.cluster_error_anova(spark, tables).first()
    between = (groups.size() * (groups["logerror"].mean() - rows["logerror"].mean()) ** 2).sum() / 3
    within = ((rows["logerror"] - groups["logerror"].transform("mean")) ** 2).sum() / (len(rows) - 4)
    assert anova["f_stat"] == pytest.approx(between / within) and anova["rows"] == len(rows)


def test_correlations_and_sketches(spark, tables):
    pdf = cleaned_table(spark, tables).toPandas()
    for r in X.logerror_correlations(spark, tables).collect():
        for target in ("logerror", "abs_logerror"):
            assert r[f"r_{target}"] == pytest.approx(pdf[r["column_name"]].astype(float).corr(pdf[target]), rel=1e-6, abs=1e-9)
    for r in X.tax_value_drivers(spark, tables).collect():
        pair = pdf[[r["variable"], "taxvaluedollarcnt"]].astype(float).dropna()
        assert r["n"] == len(pair) and r["r"] == pytest.approx(pair.corr().iloc[0, 1], rel=1e-6)
    for r in X.approx_column_medians(spark, tables).collect():
        values = pdf[r["column_name"]].dropna()
        assert r["non_null"] == len(values)
        assert abs((values < r["median"]).mean() - 0.5) < 0.01 or (values == r["median"]).mean() > 0.01


def test_mode_of_text_takes_the_first_value_on_a_tie(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,)], "x string")
    assert missing.column_modes(df, ["x"]) == {"x": "a"}


def test_centres_do_not_depend_on_partitions_at_a_fixed_point(spark):
    points = spark.range(400).select((F.col("id") % 20 / 20).alias("x"), (F.floor(F.col("id") / 20) / 20).alias("y"))
    centres = clustering.fit_kmeans(points, ["x", "y"], 4)
    again = clustering.lloyd_polish(points.repartition(7), centres)
    np.testing.assert_allclose(again.centres, centres.centres, rtol=1e-12)
