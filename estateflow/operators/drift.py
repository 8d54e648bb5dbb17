"""How far groups of rows have moved away from a reference, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estateflow.functions.columns import nan_to_null
from estateflow.session import cut_lineage


def distribution_distances(rows: DataFrame, columns: list[str], group: Column) -> DataFrame:
    """Distance of every group's distribution from the reference's, for each column.

    ``group`` names the group of a row, null for reference rows; there should be few groups.
    Returns ``group``, ``column_name``, ``reference_missing`` and ``missing`` (shares of rows
    without a value, NaN included) and ``distance``: the largest difference, over all values
    x, between the shares of the values that are <= x, which is null if a side has none.

    Equal values are counted first, so a value that very many rows share costs no more than
    another. The counts are then sorted in ranges; a range adds up its own rows and starts
    from the sum of all ranges below, so no task sees a whole column.
    """
    stacked = rows.select(
        group.alias("group"), F.inline(F.array(*[F.struct(F.lit(i).alias("c"), nan_to_null(F.col(c).cast("double")).alias("x")) for i, c in enumerate(columns)]))
    )
    counted = cut_lineage(stacked.groupBy("group", "c", "x").agg(F.count(F.lit(1)).alias("n")))
    sizes = counted.groupBy("group", "c").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("x").isNotNull(), F.col("n")).otherwise(0)).alias("present"))
    size = {(r["group"], r["c"]): (r["rows"], r["present"]) for r in sizes.collect()}
    groups = sorted({g for g, _ in size if g is not None})
    sides = [None, *groups]
    kind = stacked.schema["group"].dataType.simpleString()
    schema = f"`group` {kind}, column_name string, reference_missing double, missing double, distance double"
    if not groups:
        return rows.sparkSession.createDataFrame([], schema)

    per_value = counted.where("x is not null").groupBy("c", "x").agg(
        *[F.sum(F.when(F.col("group").eqNullSafe(F.lit(g)), F.col("n")).otherwise(0)).alias(f"n{i}") for i, g in enumerate(sides)]
    )
    ranges = cut_lineage(per_value.repartitionByRange("c", "x").withColumn("part", F.spark_partition_id()))
    counts = [f"n{i}" for i in range(len(sides))]
    below = Window.partitionBy("c").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("c", "part").agg(*[F.sum(n).alias(n) for n in counts])
    starts = starts.select("c", "part", *[F.coalesce(F.sum(n).over(below), F.lit(0)).alias(f"start_{n}") for n in counts])
    so_far = Window.partitionBy("c", "part").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    running = ranges.join(F.broadcast(starts), ["c", "part"]).select("c", *[(F.sum(n).over(so_far) + F.col(f"start_{n}")).alias(n) for n in counts])

    def share(i: int) -> Column:
        totals = F.array(*[F.lit(size.get((sides[i], c), (0, 0))[1]) for c in range(len(columns))])
        return F.try_divide(f"n{i}", F.element_at(totals, F.col("c") + 1))

    farthest = running.groupBy("c").agg(*[F.max(F.abs(share(i) - share(0))).alias(f"d{i}") for i in range(1, len(sides))]).collect()
    distance = {(sides[i], r["c"]): r[f"d{i}"] for r in farthest for i in range(1, len(sides))}

    def missing(g, c):
        total, present = size.get((g, c), (0, 0))
        return None if not total else 1 - present / total if present != total else 0.0

    table = [(g, name, missing(None, c), missing(g, c), distance.get((g, c))) for g in groups for c, name in enumerate(columns)]
    return rows.sparkSession.createDataFrame(table, schema)
