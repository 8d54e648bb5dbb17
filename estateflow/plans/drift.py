"""When to refit: how far newly arrived records differ from those a preparation was fitted on."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estateflow.operators.drift import distribution_distances
from estateflow.operators.features import add_age, add_ratios
from estateflow.plans.acquire import acquire_wide_table
from estateflow.plans.model_prep import SCALED_COLUMNS

# Records that arrived before this day, 00:00 UTC, are the reference.
FITTED_UNTIL = datetime.date(2017, 7, 1)
DAY = 24 * 60 * 60 * 1_000_000
# Records that one task counts the values of; it keeps every distinct value of every column.
TASK_RECORDS = 100_000


def arrival_day(column: str = "loaded_at") -> Column:
    """UTC day of a timestamp, in any session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / DAY).cast("int"))


def distinct_records(wide: DataFrame, task_records: int = TASK_RECORDS) -> DataFrame:
    """One row per record, in as many parts as there are ``task_records`` in the table, so
    that a larger table makes more tasks and not larger ones."""
    parts = max(1, math.ceil(wide.count() / task_records))
    return wide.repartition(parts, "prediction_id").dropDuplicates(["prediction_id"])


def arrival_drift(spark: SparkSession, tables_dir: str, until: datetime.date = FITTED_UNTIL) -> DataFrame:
    """Per month of arrival since ``until`` and column, how far the new records' values differ.

    Covers the scaled model features in their own units and ``logerror``. A record counts
    once, however often it was delivered.
    """
    rows = add_ratios(add_age(distinct_records(acquire_wide_table(spark, tables_dir))))
    month = F.when(arrival_day() >= F.lit(until), F.trunc(arrival_day(), "month"))
    return distribution_distances(rows, [*SCALED_COLUMNS, "logerror"], month).withColumnRenamed("group", "arrival_month")


ARRIVAL_DRIFT_SQL = """
, arrivals AS (
    SELECT DISTINCT ON (prediction_id) *, 2017 - yearbuilt AS age,
           CASE WHEN taxvaluedollarcnt <> 0 AND NOT isnan(taxvaluedollarcnt) AND NOT isnan(taxamount)
                THEN taxamount / taxvaluedollarcnt END AS taxrate,
           CASE WHEN calculatedfinishedsquarefeet <> 0 AND NOT isnan(calculatedfinishedsquarefeet) AND NOT isnan(taxvaluedollarcnt)
                THEN taxvaluedollarcnt / calculatedfinishedsquarefeet END AS dollars_per_sqft,
           CASE WHEN loaded_at >= TIMESTAMPTZ '2017-07-01 00:00:00+00'
                THEN CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) END AS arrival_month
    FROM wide
),
stacked AS (
    UNPIVOT (SELECT arrival_month, COLUMNS([""" + ", ".join(f"'{c}'" for c in [*SCALED_COLUMNS, "logerror"]) + """]) FROM arrivals)
    ON COLUMNS(* EXCLUDE arrival_month) INTO NAME column_name VALUE x
),
present AS (SELECT arrival_month, column_name, CAST(x AS DOUBLE) AS x FROM stacked WHERE NOT isnan(x)),
months AS (SELECT arrival_month, count(*) AS n FROM arrivals GROUP BY ALL),
sizes AS (SELECT arrival_month, column_name, count(*) AS n FROM present GROUP BY ALL),
steps AS (
    SELECT m.arrival_month, p.column_name, p.x,
           count(*) FILTER (WHERE p.arrival_month IS NULL) AS old, count(*) FILTER (WHERE p.arrival_month IS NOT NULL) AS new
    FROM months m JOIN present p ON p.arrival_month IS NULL OR p.arrival_month = m.arrival_month
    WHERE m.arrival_month IS NOT NULL GROUP BY ALL
),
running AS (
    SELECT arrival_month, column_name, sum(old) OVER w AS old, sum(new) OVER w AS new
    FROM steps WINDOW w AS (PARTITION BY arrival_month, column_name ORDER BY x)
),
farthest AS (
    SELECT r.arrival_month, r.column_name, max(abs(r.old / o.n - r.new / n.n)) AS distance
    FROM running r JOIN sizes o ON o.arrival_month IS NULL AND o.column_name = r.column_name
    JOIN sizes n ON n.arrival_month = r.arrival_month AND n.column_name = r.column_name
    GROUP BY ALL
)
SELECT m.arrival_month, c.column_name, 1 - coalesce(o.n, 0) / all_old.n AS reference_missing,
       1 - coalesce(s.n, 0) / m.n AS missing, f.distance
FROM months m CROSS JOIN (SELECT unnest([""" + ", ".join(f"'{c}'" for c in [*SCALED_COLUMNS, "logerror"]) + """]) AS column_name) c
LEFT JOIN months all_old ON all_old.arrival_month IS NULL
LEFT JOIN sizes o ON o.arrival_month IS NULL AND o.column_name = c.column_name
LEFT JOIN sizes s ON s.arrival_month = m.arrival_month AND s.column_name = c.column_name
LEFT JOIN farthest f ON f.arrival_month = m.arrival_month AND f.column_name = c.column_name
WHERE m.arrival_month IS NOT NULL
"""
