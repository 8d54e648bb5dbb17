"""Location-and-age clusters of the cleaned rows: labels, centres, elbow, maps and tests."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estateflow.operators.clustering import Centres, fit_each, fit_points, inertias, kmeans_points
from estateflow.operators.scaling import AffineScaler, fit_minmax
from estateflow.operators.stats import one_way_anova
from estateflow.plans.clean import cleaned_table, cleaned_version
from estateflow.plans.model_prep import (
    CLUSTER_FEATURES,
    CLUSTER_K,
    SEED,
    model_ready_splits,
    saved_preparation,
    scaled_splits,
)
from estateflow.session import cut_lineage, job_dir
from estateflow.sources.saved_copy import fitted_copy

# Default fixed centres on scaled (latitude, longitude, age), cluster 0 to 3.
FIXED_CENTRES = [(0.25, 0.25, 0.25), (0.25, 0.75, 0.75), (0.75, 0.25, 0.75), (0.75, 0.75, 0.25)]
ELBOW_RANGE = range(1, 10)
MAP_BINS = 20


def scaled_features(spark: SparkSession, tables_dir: str):
    """Cleaned rows with latitude, longitude and age present, each min-max scaled over them."""
    df = cleaned_table(spark, tables_dir)
    cond = F.lit(True)
    for f in CLUSTER_FEATURES:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(f)
    rows = df.where(cond)
    scaler = fit_minmax(rows, CLUSTER_FEATURES)
    return scaler.transform(rows), scaler


def clustered_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, AffineScaler, Centres]:
    """Cleaned rows with their cluster, the scaler and the centres, all of one saved fit.

    Holds the scaled features, the same in original units (``_orig``), the errors and
    ``clusters``. Every query about the clusters reads it, so they always agree.
    """
    root = f"{job_dir(spark, 'clustered_rows', tables_dir)}/{cleaned_version(spark, tables_dir)}"

    def build() -> tuple[DataFrame, str]:
        scaled, scaler = scaled_features(spark, tables_dir)
        points = cut_lineage(scaled.select("prediction_id", *CLUSTER_FEATURES, "logerror", "abs_logerror"))
        centres = fit_points(points, CLUSTER_FEATURES, CLUSTER_K, SEED)
        original = {f"{f}_orig": F.col(f) * scaler.scale[f] + scaler.offset[f] for f in CLUSTER_FEATURES}
        state = {"scaler": scaler.to_json(), "centres": centres.to_json()}
        return points.withColumns(original).withColumn("clusters", centres.assign()), json.dumps(state)

    rows, state = fitted_copy(spark, root, build)
    state = json.loads(state)
    return rows, AffineScaler.from_json(state["scaler"]), Centres.from_json(state["centres"])


def kmeans_cluster_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clustered row's k-means cluster (0 to 3, numbered by sorted centre)."""
    return clustered_rows(spark, tables_dir)[0].select("prediction_id", "clusters")


def kmeans_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k-means centres in scaled and original units, with their row counts."""
    rows, scaler, centres = clustered_rows(spark, tables_dir)
    sizes = {r["clusters"]: r["count"] for r in rows.groupBy("clusters").count().collect()}
    table = []
    for i, c in enumerate(centres.centres):
        orig = [x * scaler.scale[f] + scaler.offset[f] for x, f in zip(c, CLUSTER_FEATURES)]
        table.append((i, *c, *orig, sizes.get(i, 0)))
    return spark.createDataFrame(
        table,
        "cluster int, latitude double, longitude double, age double, "
        "latitude_orig double, longitude_orig double, age_orig double, rows bigint",
    )


def kmeans_assign_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every split's rows labelled by the centres that the model-ready table was made with,
    fitted on the train split's scaled features."""
    scaled, _ = scaled_splits(spark, tables_dir)
    centres = saved_preparation(spark, tables_dir).centres
    return scaled.select("prediction_id", "split", centres.assign().alias("lat_long_age_cluster"))


def kmeans_elbow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1 to 9."""
    scaled, _ = scaled_features(spark, tables_dir)
    points = kmeans_points(scaled, CLUSTER_FEATURES)
    fits = fit_each(points, CLUSTER_FEATURES, list(ELBOW_RANGE), SEED)
    return spark.createDataFrame(list(zip(ELBOW_RANGE, inertias(points, fits))), "k int, inertia double")


def fixed_centroid_assignment(spark: SparkSession, tables_dir: str, centres=None) -> DataFrame:
    """Nearest of four given centres (scaled units) and its squared distance, per row."""
    scaled, _ = scaled_features(spark, tables_dir)
    c = Centres(CLUSTER_FEATURES, [tuple(x) for x in (centres or FIXED_CENTRES)])
    return scaled.select("prediction_id", c.assign().alias("cluster"), c.min_sq_distance().alias("distance"))


def cluster_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid counts of scaled longitude (x) and latitude (y) per cluster, with the centre."""
    rows, _, centres = clustered_rows(spark, tables_dir)

    def cell(c: str):
        return F.least(F.floor(F.col(c) * MAP_BINS), F.lit(MAP_BINS - 1)).cast("int")

    grid = rows.groupBy(
        F.col("clusters").alias("cluster"), cell("longitude").alias("x_bin"), cell("latitude").alias("y_bin")
    ).agg(F.count(F.lit(1)).alias("rows"))
    lat_i, lon_i = CLUSTER_FEATURES.index("latitude"), CLUSTER_FEATURES.index("longitude")
    cx = F.element_at(F.array(*[F.lit(c[lon_i]) for c in centres.centres]), F.col("cluster") + 1)
    cy = F.element_at(F.array(*[F.lit(c[lat_i]) for c in centres.centres]), F.col("cluster") + 1)
    return grid.select("cluster", "x_bin", "y_bin", "rows", cx.alias("centre_x"), cy.alias("centre_y"))


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: size, mean location and age in original units, and its error."""
    rows, _, _ = clustered_rows(spark, tables_dir)
    return rows.groupBy("clusters").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(f"{f}_orig").alias(f"mean_{f}") for f in CLUSTER_FEATURES],
        F.avg("logerror").alias("mean_logerror"),
        F.avg("abs_logerror").alias("mean_abs_logerror"),
    )


def cluster_error_anova(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way analysis of variance of valuation error across the clusters."""
    return one_way_anova(spark, clustered_rows(spark, tables_dir)[0], "clusters", "logerror")


def _labels_from_indicators(df: DataFrame) -> DataFrame:
    """Recover the cluster number and county from the model-ready table's indicators.

    Cluster 0 and Ventura are the left-out baselines, so a row with no indicator set
    belongs to them.
    """
    cluster = F.lit(0)
    for i in range(CLUSTER_K - 1, 0, -1):
        cluster = F.when(F.col(f"lat_long_age_cluster_{i}") == 1, F.lit(i)).otherwise(cluster)
    county = (
        F.when(F.col("county_Los_Angeles") == 1, F.lit("Los_Angeles"))
        .when(F.col("county_Orange") == 1, F.lit("Orange"))
        .otherwise(F.lit("Ventura"))
    )
    return df.select("*", cluster.cast("int").alias("cluster"), county.alias("county"))


def cluster_size_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per cluster in each split of the model-ready table, with the cluster's share
    of its split.

    The centres are fitted on the training rows only; similar shares in validate and
    test show that they describe the held-out rows as well. The counts aggregate
    partially map-side; only the small (split, cluster) result is windowed.
    """
    df = _labels_from_indicators(model_ready_splits(spark, tables_dir))
    counts = df.groupBy("split", "cluster").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("split"))
    return counts.select("split", "cluster", "rows", (F.col("rows") / total).alias("share_of_split"))


def error_by_cluster_and_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valuation error per cluster within each county of the model-ready table.

    Besides the cluster's mean and mean absolute error, each row carries its county's
    mean error and the difference, which separates the location-and-age effect from the
    county effect.
    """
    df = _labels_from_indicators(model_ready_splits(spark, tables_dir)).where(F.col("logerror").isNotNull())
    cells = df.groupBy("county", "cluster").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("logerror").alias("__sum"),
        F.avg("logerror").alias("mean_logerror"),
        F.avg("abs_logerror").alias("mean_abs_logerror"),
    )
    w = Window.partitionBy("county")
    county_mean = F.sum("__sum").over(w) / F.sum("rows").over(w)
    return cells.select(
        "county",
        "cluster",
        "rows",
        "mean_logerror",
        "mean_abs_logerror",
        county_mean.alias("county_mean_logerror"),
        (F.col("mean_logerror") - county_mean).alias("difference_from_county"),
    )


def _fixed_centroid_sql() -> str:
    f = CLUSTER_FEATURES
    scaled = ", ".join(
        f"CASE WHEN hi_{c} = lo_{c} THEN {c} - lo_{c} ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}" for c in f
    )
    rng = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in f)
    d = [
        " + ".join(f"({c} - {float(x)!r}) * ({c} - {float(x)!r})" for c, x in zip(f, centre))
        for centre in FIXED_CENTRES
    ]
    pick = "CASE " + " ".join(
        f"WHEN {' AND '.join(f'd{i} <= d{j}' for j in range(i + 1, len(d)))} THEN {i}" for i in range(len(d) - 1)
    ) + f" ELSE {len(d) - 1} END"
    return (
        f", fixed_scaled AS (SELECT prediction_id, {scaled} FROM cleaned, (SELECT {rng} FROM cleaned) "
        f"WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND age IS NOT NULL),\n"
        f"fixed_dist AS (SELECT prediction_id, {', '.join(f'{e} AS d{i}' for i, e in enumerate(d))} FROM fixed_scaled)\n"
        f"SELECT prediction_id, CAST({pick} AS INTEGER) AS cluster, least({', '.join(f'd{i}' for i in range(len(d)))}) AS distance "
        f"FROM fixed_dist"
    )


FIXED_CENTROID_ASSIGNMENT_SQL = _fixed_centroid_sql()
