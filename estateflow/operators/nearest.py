"""Nearest earlier events on the map, exactly and for tables of any size.

How far a search must reach depends on how many events came before, so events are searched
in periods: within one, at least a quarter of the events to search came before every event
that asks. The events of a period are cut along a space-filling curve into regions of equal
count. Every event first asks one region, which gives the distance that its neighbours can't
exceed, and then only the regions with a part that near. A task holds one region at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estateflow.session import cut_lineage

EARTH_RADIUS = 6_371_000.0
# Radians in a millionth of a degree.
UNIT = math.pi / 180e6
REGION_ROWS = 25_000
# Rows that are compared at once, and leaves of that size opened in one step.
LEAF = 32
STEP = 4

ASKING = "id long, owner long, day int, latitude double, longitude double, code long, value double, region long, far double, last long"
FOUND = "array<struct<a: double, id: long, value: double>>"


def _spread(x: Column) -> Column:
    """The lower 31 bits of ``x`` with a zero bit between each two."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask))
    return x


def curve_code(latitude: Column, longitude: Column) -> Column:
    """Place on a curve that keeps near points together; coordinates in millionths of a degree."""
    row = ((latitude + 90e6) * (2**31 / 180e6 * 0.999)).cast("long").bitwiseAND(F.lit(2**31 - 1))
    column = ((longitude + 180e6) * (2**31 / 360e6 * 0.999)).cast("long").bitwiseAND(F.lit(2**31 - 1))
    return F.shiftleft(_spread(row), 1).bitwiseOR(_spread(column))


def haversine(lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray) -> np.ndarray:
    """Haversine of the angle between points, which grows with their distance on the sphere."""
    lon = np.sin((lon_a - lon_b) * (UNIT / 2)) ** 2
    return np.sin((lat_a - lat_b) * (UNIT / 2)) ** 2 + np.cos(lat_a * UNIT) * np.cos(lat_b * UNIT) * lon


def least_haversine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """No point of box ``a[i]`` is nearer than this to one of ``b[j]``; a box is south, north, west, east."""
    a, b = a[:, None, :], b[None, :, :]
    lat = np.maximum(np.maximum(b[..., 0] - a[..., 1], a[..., 0] - b[..., 1]), 0)
    near = np.maximum(np.maximum(b[..., 2] - a[..., 3], a[..., 2] - b[..., 3]), 0)
    far = np.maximum(b[..., 3] - a[..., 2], a[..., 3] - b[..., 2])
    lon = np.sin(near * (UNIT / 2)) ** 2
    lon = np.where(far > 180e6, np.minimum(lon, np.sin(np.minimum(far, 360e6) * (UNIT / 2)) ** 2), lon)
    narrow = [np.cos(np.abs(x[..., :2]).max(-1) * UNIT).clip(0) for x in (a, b)]
    return (np.sin(lat * (UNIT / 2)) ** 2 + narrow[0] * narrow[1] * lon) * (1 - 1e-9)


def _boxes(lat: np.ndarray, lon: np.ndarray, starts: np.ndarray) -> np.ndarray:
    parts = [f.reduceat(x, starts) for x in (lat, lon) for f in (np.minimum, np.maximum)]
    return np.stack(parts, 1)


def search_region(points: dict[str, np.ndarray], asking: dict[str, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest earlier points of other owners for each asking row, no farther than its ``far``.

    Both sides are sorted along the curve, points of one place by id. Returns the asking row,
    the point's row and the haversine of their distance, nearest first, ties by the point's id.
    """
    n = len(points["id"])
    starts = np.arange(0, n, LEAF)
    boxes = _boxes(points["latitude"], points["longitude"], starts)
    first_day, first_id = (np.minimum.reduceat(points[c], starts) for c in ("day", "id"))
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for begin in range(0, len(asking["id"]), LEAF):
        own = {c: v[begin : begin + LEAF] for c, v in asking.items()}
        low = least_haversine(_boxes(own["latitude"], own["longitude"], np.zeros(1, np.int64)), boxes)[0]
        order = np.lexsort((first_id, low))
        order = order[first_day[order] < own["day"].max()]
        far, last = own["far"].copy(), own["last"].copy()
        row, point, a = results[0]
        for at in range(0, len(order), STEP):
            leaf = order[at]
            if not ((low[leaf] < far) | ((low[leaf] == far) & (first_id[leaf] < last))).any():
                break
            rows = (starts[order[at : at + STEP], None] + np.arange(LEAF)).reshape(-1)
            rows = rows[rows < n]
            d = haversine(own["latitude"][:, None], own["longitude"][:, None], points["latitude"][rows], points["longitude"][rows])
            d[(points["day"][rows] >= own["day"][:, None]) | (points["owner"][rows] == own["owner"][:, None])] = np.inf
            limit = np.minimum(far, np.partition(d, k - 1, axis=1)[:, k - 1]) if len(rows) >= k else far
            i, j = np.nonzero((d <= limit[:, None]) & (d < np.inf))
            row, point, a = np.concatenate([row, i]), np.concatenate([point, rows[j]]), np.concatenate([a, d[i, j]])
            best = np.lexsort((points["id"][point], a, row))
            row, point, a = row[best], point[best], a[best]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            full = place == k - 1
            far[row[full]], last[row[full]] = a[full], points["id"][point[full]]
            row, point, a = row[place < k], point[place < k], a[place < k]
        results.append((row + begin, point, a))
    return tuple(np.concatenate([r[i] for r in results]) for i in range(3))


def _periods(events: DataFrame) -> list[tuple[int, int, int]]:
    """First day, last day and number of earlier events of each period.

    Days before which nothing happened belong to none.
    """
    days = events.groupBy("day").agg(F.count("value").alias("n")).where("day is not null").orderBy("day").collect()
    found: list[tuple[int, int, int]] = []
    before = at_start = 0
    for r in days:
        if before and found and before <= 4 * at_start:
            found[-1] = (found[-1][0], r["day"], before)
        elif before:
            found.append((r["day"], r["day"], before))
            at_start = before
        before += r["n"]
    return found


def _ask(points: DataFrame, asking: DataFrame, k: int, region_rows: int) -> DataFrame:
    """The asking rows with what they ``found`` in their ``region``; both tables are read twice."""
    # A region that very many rows ask is copied to several tasks.
    counts = asking.groupBy("region").count().select("region", F.ceil(F.col("count") / (4 * region_rows)).cast("int").alias("copies"))
    counts = F.broadcast(cut_lineage(counts))
    asking = asking.join(counts, "region").withColumn("copy", F.pmod(F.xxhash64("id"), "copies").cast("int")).drop("copies")
    points = points.join(counts, "region").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")

    def run(region: pa.Table, asking: pa.Table) -> pa.Table:
        region = region.combine_chunks().sort_by([("code", "ascending"), ("id", "ascending")])
        asking = asking.combine_chunks().sort_by("code").drop_columns(["copy"])
        columns = ("id", "owner", "day", "latitude", "longitude")
        values = region.column("value")
        row, point, a = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if len(region) and len(asking):
            row, point, a = search_region(
                {c: region.column(c).to_numpy() for c in columns}, {c: asking.column(c).to_numpy() for c in (*columns, "far", "last")}, k
            )
        at = np.searchsorted(row, np.arange(len(asking) + 1)).astype(np.int32)
        found = [pa.array(a), region.column("id").combine_chunks().take(pa.array(point)), values.combine_chunks().take(pa.array(point))]
        return asking.append_column("found", pa.ListArray.from_arrays(pa.array(at), pa.StructArray.from_arrays(found, ["a", "id", "value"])))

    return points.groupBy("region", "copy").cogroup(asking.groupBy("region", "copy")).applyInArrow(run, f"{ASKING}, found {FOUND}")


def nearest_earlier(events: DataFrame, k: int = 5, region_rows: int = REGION_ROWS) -> DataFrame:
    """The ``k`` nearest events of earlier days and other owners, for every event.

    ``events`` has a distinct ``id``, ``owner``, ``day`` (int), ``latitude`` and ``longitude`` in
    millionths of a degree, and ``value``; only events with a value are neighbours. Rows without
    an id, owner, day or place are left out. Returns ``id``, ``place`` from 1, ``neighbour_id``,
    ``distance_m`` on the sphere, ``value`` and ``neighbour_value``; equal distances go by the
    lower id, and events with fewer than ``k`` neighbours have fewer rows. One row per region
    goes to the driver and to every task.
    """
    types = {"id": "long", "owner": "long", "day": "int", "latitude": "double", "longitude": "double", "value": "double"}
    events = events.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()]).dropna(subset=[c for c in types if c != "value"])
    events = cut_lineage(events.withColumn("value", F.nanvl("value", F.lit(None))).withColumn("code", curve_code(F.col("latitude"), F.col("longitude"))))
    periods = _periods(events)
    number = F.lit(None).cast("int")
    for i, (first, last, _) in enumerate(periods):
        number = F.when(F.col("day").between(first, last), i).otherwise(number)
    asking = events.withColumn("period", number).where("period is not null")
    if not periods:
        return asking.select("id", F.lit(1).alias("place"), F.col("id").alias("neighbour_id"), F.col("latitude").alias("distance_m"), "value", F.col("value").alias("neighbour_value"))

    # An event is searched in its own and all later periods, unless it happened on the last day.
    ends = F.array(*[F.struct(F.lit(i).alias("period"), F.lit(last).alias("last")) for i, (_, last, _) in enumerate(periods)])
    searched = events.where("value is not null").select("*", F.explode(F.filter(ends, lambda p: p["last"] > F.col("day"))).alias("p"))
    parts = math.ceil(sum(n for _, _, n in periods) / region_rows)
    points = searched.select(*events.columns, "p.period").repartitionByRange(parts, "period", "code", "id")
    points = cut_lineage(points.withColumn("region", F.col("period").cast("long") * parts + F.spark_partition_id()))
    starts = F.element_at(F.array(*[F.lit(first) for first, _, _ in periods]), F.col("period") + 1)
    bounds = {"code": F.min("code"), "first_id": F.min("id"), "first_day": F.min("day"), "early": F.count_if(F.col("day") < starts)}
    sides = {"south": F.min("latitude"), "north": F.max("latitude"), "west": F.min("longitude"), "east": F.max("longitude")}
    rows = points.groupBy("period", "region").agg(*[c.alias(name) for name, c in (bounds | sides).items()]).orderBy("period", "code", "first_id").collect()
    regions = {c: np.array([r[c] for r in rows]) for c in ("period", "region", *bounds)}
    boxes = np.array([[r[c] for c in sides] for r in rows], np.float64)

    def near(batch: pa.RecordBatch, rows: np.ndarray):
        """Some of the batch's rows, a few at a time, with the regions of their period and the least distances."""
        period = batch.column("period").to_numpy()
        for p in np.unique(period[rows]):
            own = np.flatnonzero(regions["period"] == p)
            some = rows[period[rows] == p]
            for part in np.array_split(some, len(some) * len(own) // 2_000_000 + 1):
                lat, lon = (batch.column(c).to_numpy()[part] for c in ("latitude", "longitude"))
                yield part, own, least_haversine(np.stack([lat, lat, lon, lon], 1), boxes[own])

    def first_region(batches):
        for batch in batches:
            period, code = batch.column("period").to_numpy(), batch.column("code").to_numpy()
            home = np.zeros(len(code), np.int64)
            for p in np.unique(period):
                own, asks = np.flatnonzero(regions["period"] == p), period == p
                starts = regions["code"][own]
                at = np.searchsorted(starts, code[asks])
                at -= starts[np.minimum(at, len(own) - 1)] != code[asks]
                home[asks] = own[np.clip(at, 0, len(own) - 1)]
            # Where too few events are early for all, the search would be long; the nearest region with enough comes first.
            for part, own, low in near(batch, np.flatnonzero(regions["early"][home] < LEAF)):
                low[:, regions["early"][own] < min(LEAF, regions["early"][own].max())] = np.inf
                home[part] = own[low.argmin(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(regions["region"][home])], names=[*batch.schema.names, "region"])

    def other_regions(batches):
        """Add the regions that may hold nearer points than those found."""
        for batch in batches:
            rows, region = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            home, far, last, day = (batch.column(c).to_numpy()[:, None] for c in ("region", "far", "last", "day"))
            for part, own, low in near(batch, np.arange(batch.num_rows)):
                reached = (low < far[part]) | ((low == far[part]) & (regions["first_id"][own] < last[part]))
                i, j = np.nonzero(reached & (regions["first_day"][own] < day[part]) & (regions["region"][own] != home[part]))
                rows.append(part[i])
                region.append(regions["region"][own[j]])
            row, region = np.concatenate(rows), np.concatenate(region)
            order = np.argsort(row, kind="stable")
            at = np.searchsorted(row[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(at), pa.array(region[order]))
            yield pa.RecordBatch.from_arrays([*batch.columns, others], names=[*batch.schema.names, "others"])

    fields = "id long, owner long, day int, latitude double, longitude double, value double, code long, period int, region long"
    columns = [f.split()[0] for f in ASKING.split(", ")]
    nowhere = {"far": F.lit(math.inf), "last": F.lit(2**63 - 1)}
    asked = cut_lineage(asking.mapInArrow(first_region, fields).withColumns(nowhere).select(columns))
    answered = _ask(points.drop("period"), asked, k, region_rows)
    kth = F.get("found", F.lit(k - 1))
    answered = answered.withColumns({"far": F.coalesce(kth["a"], F.lit(math.inf)), "last": F.coalesce(kth["id"], F.lit(2**63 - 1)), "period": number})
    answered = answered.mapInArrow(other_regions, f"{ASKING}, found {FOUND}, period int, others array<long>")
    # Only events that may have nearer ones in other regions are stored with what they ask next, and merged.
    onward = F.when(F.size("others") > 0, F.struct("owner", "day", "latitude", "longitude", "code", "far", "last", "others"))
    first = cut_lineage(answered.select("id", "value", "found", onward.alias("onward")))
    unfinished = first.where("onward is not null")
    second = _ask(points.drop("period"), unfinished.select("id", "value", "onward.*", F.explode("onward.others").alias("region")).select(columns), k, region_rows)
    merged = unfinished.select("id", "value", "found").unionByName(second.select("id", "value", "found"))
    merged = merged.groupBy("id").agg(F.first("value").alias("value"), F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    merged = merged.unionByName(first.where("onward is null").select("id", "value", "found"))
    rows = merged.select("id", "value", F.posexplode("found").alias("place", "near"))
    distance = F.asin(F.sqrt(F.least("near.a", F.lit(1.0)))) * (2 * EARTH_RADIUS)
    return rows.select(
        "id", (F.col("place") + 1).alias("place"), F.col("near.id").alias("neighbour_id"), distance.alias("distance_m"), "value", F.col("near.value").alias("neighbour_value")
    )
