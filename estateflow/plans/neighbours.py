"""What earlier sales around a home tell about its valuation error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estateflow.functions.columns import nan_to_null
from estateflow.operators.nearest import nearest_earlier
from estateflow.operators.relational import located
from estateflow.sources.tables import read_parcels, read_records

NEIGHBOURS = 5


def distinct_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error records without repeat deliveries."""
    return read_records(spark, tables_dir).dropDuplicates(["id"])


def nearest_earlier_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest sales of other homes on earlier days, for every sale of a located parcel.

    Shows whether the error of neighbouring homes foretells a home's own. Only sales with a
    ``logerror`` are neighbours; the sale itself may lack one. A sale with fewer than five
    has a row for each.
    """
    places = located(read_parcels(spark, tables_dir)).select("parcelid", "latitude", "longitude")
    places = places.where(~F.isnan("latitude") & ~F.isnan("longitude"))
    sales = distinct_sales(spark, tables_dir).join(places, "parcelid")
    sales = sales.select(
        "id", F.col("parcelid").alias("owner"), F.unix_date("transactiondate").alias("day"), "latitude", "longitude", nan_to_null("logerror").alias("value")
    )
    return nearest_earlier(sales, NEIGHBOURS).select(
        F.col("id").alias("prediction_id"), "place", "neighbour_id", "distance_m", F.col("value").alias("logerror"), F.col("neighbour_value").alias("neighbour_logerror")
    )


NEAREST_EARLIER_SALES_SQL = """
WITH sales AS (
    SELECT DISTINCT r.id, r.parcelid, r.transactiondate AS sold, p.latitude, p.longitude,
           CASE WHEN NOT isnan(r.logerror) THEN r.logerror END AS logerror
    FROM predictions_2017 r JOIN properties_2017 p USING (parcelid)
    WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
),
pairs AS (
    SELECT s.id, s.logerror, n.id AS neighbour_id, n.logerror AS neighbour_logerror,
           pow(sin(radians((s.latitude - n.latitude) / 1e6) / 2), 2)
           + cos(radians(s.latitude / 1e6)) * cos(radians(n.latitude / 1e6))
             * pow(sin(radians((s.longitude - n.longitude) / 1e6) / 2), 2) AS a
    FROM sales s JOIN sales n ON n.sold < s.sold AND n.parcelid <> s.parcelid
    WHERE n.logerror IS NOT NULL
),
nearest AS (
    SELECT id, any_value(logerror) AS logerror,
           min({'a': a, 'id': neighbour_id, 'logerror': neighbour_logerror}, 5) AS found
    FROM pairs GROUP BY id
)
SELECT id AS prediction_id, CAST(i AS INTEGER) AS place, found[i].id AS neighbour_id,
       2 * 6371000 * asin(sqrt(found[i].a)) AS distance_m, logerror, found[i].logerror AS neighbour_logerror
FROM (SELECT *, unnest(range(1, len(found) + 1)) AS i FROM nearest)
"""
