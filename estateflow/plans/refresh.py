"""The saved study tables, rebuilt together from one state of the source tables.

A refresh writes all tables to a new folder and then its summary. Readers take the newest
folder with a summary, so they never see tables of different states side by side, and a
refresh that was stopped changes nothing for them.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from estateflow.operators.relational import unmatched_records, wide_table
from estateflow.operators.splits import three_way_split
from estateflow.plans.clean import clean
from estateflow.plans.model_prep import SEED, Preparation, fit_scaled, prepare
from estateflow.session import release_stages, stage_mark, write_table
from estateflow.sources.saved_copy import latest_complete

TABLES = ("wide", "unmatched", "cleaned", "split", "model_ready")


def refresh_tables(spark: SparkSession, parcels: DataFrame, records: DataFrame, lookups: dict[str, DataFrame], root: str) -> dict[str, int]:
    """Build the wide, unmatched, cleaned, split and model-ready tables and publish them under ``root``.

    All limits, fences and fitted values come from these ``records`` alone, so the tables are
    the same as any built afresh from them. Returns the row count of each table.
    """
    name_of_run = f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    version = f"{root}/tables/{name_of_run}"
    mark = stage_mark()

    def save(name: str, table: DataFrame, by: list[str] | None = None) -> DataFrame:
        return write_table(table, f"{version}/{name}", by)

    wide = save("wide", wide_table(parcels, records, lookups))
    save("unmatched", unmatched_records(parcels, records))
    run = clean(wide)
    split = save("split", three_way_split(save("cleaned", run.table), SEED), ["split"])
    ready, prep = prepare(*fit_scaled(split))
    save("model_ready", ready, ["split"])
    release_stages(spark, mark)
    rows = {name: spark.read.parquet(f"{version}/{name}").count() for name in TABLES}
    summary = json.dumps({"version": version, "rows": rows, "cleaning": run.state_json(), "preparation": prep.to_json()})
    spark.createDataFrame([(summary,)], "summary string").coalesce(1).write.json(f"{root}/summaries/{name_of_run}")
    return rows


def _summary(spark: SparkSession, root: str) -> dict:
    newest = latest_complete(spark, f"{root}/summaries")
    if newest is None:
        raise FileNotFoundError(f"no tables have been published under {root}")
    return json.loads(spark.read.json(newest).first()["summary"])


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the newest complete refresh."""
    version = _summary(spark, root)["version"]
    return {name: spark.read.parquet(f"{version}/{name}") for name in TABLES}


def published_preparation(spark: SparkSession, root: str) -> Preparation:
    """The fills, scaler and centres fitted by the newest complete refresh."""
    return Preparation.from_json(_summary(spark, root)["preparation"])
