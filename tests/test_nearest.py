"""Nearest earlier events against a comparison of all pairs."""

import math
import random

import numpy as np
import pytest

from estateflow.operators import nearest
from estateflow.operators.nearest import EARTH_RADIUS, haversine, least_haversine, nearest_earlier

SCHEMA = "id long, owner long, day int, latitude double, longitude double, value double"


def plain(rows, k):
    found = []
    for i, owner, day, lat, lon, value in rows:
        if None in (i, owner, day, lat, lon):
            continue
        near = []
        for j, other, earlier, y, x, v in rows:
            if None not in (j, other, earlier, y, x, v) and not math.isnan(v) and earlier < day and other != owner:
                near.append((float(haversine(lat, lon, y, x)), j, v))
        for place, (a, j, v) in enumerate(sorted(near)[:k], 1):
            found.append((i, place, j, 2 * EARTH_RADIUS * math.asin(math.sqrt(a)), None if value is None or math.isnan(value) else value, v))
    return sorted(found)


def events(seed, count, spots):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        lat, lon = rng.choice(spots) if rng.random() < 0.5 else (rng.uniform(33e6, 35e6), rng.uniform(-119e6, -117e6))
        value = rng.choice([None, math.nan, 0.5, 0.1, 0.2, 0.3])
        rows.append((i, rng.randrange(count // 2), int(rng.triangular(1, 60, 50)), float(int(lat)), float(int(lon)), value))
    rows += [(None, 1, 9, 34e6, -118e6, 1.0), (count, 1, None, 34e6, -118e6, 1.0), (count + 1, 1, 9, None, -118e6, 1.0)]
    return rows


@pytest.mark.parametrize("region_rows", [60, 100_000])
def test_neighbours_match_all_pairs(spark, region_rows):
    # One place with a third of all events, and two places at equal distances from a third.
    rows = events(3, 900, [(34e6, -118e6)] * 4 + [(34e6 + 500, -118e6), (34e6 - 500, -118e6), (-89e6, 179.9e6), (-89e6, -179.9e6)])
    found = nearest_earlier(spark.createDataFrame(rows, SCHEMA), 5, region_rows).collect()
    expected = plain(rows, 5)
    assert len(found) == len(expected)
    for r, e in zip(sorted(map(tuple, found), key=lambda r: r[:2]), expected):
        assert r[:3] == e[:3] and r[4:] == e[4:] and math.isclose(r[3], e[3], rel_tol=1e-9, abs_tol=1e-9)


def test_few_or_no_events(spark):
    rows = [(1, 1, 5, 0.0, 0.0, 0.1), (2, 2, 5, 0.0, 0.0, 0.1), (3, 1, 6, 0.0, 0.0, None), (4, 3, 6, 0.0, 1.0, 0.2)]
    for some in ([], rows[:2], rows):
        found = nearest_earlier(spark.createDataFrame(some, SCHEMA)).collect()
        assert [(r.id, r.place, r.neighbour_id) for r in sorted(found)] == [e[:3] for e in plain(some, 5)]


def test_only_unfinished_searches_are_stored_to_go_on(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(nearest, "cut_lineage", lambda df, real=nearest.cut_lineage: stored.append(real(df)) or stored[-1])
    # Made-up sales in two distant towns, which need not search each other.
    rows = [(i, i, i // 20, 34e6 + i % 2 * 9e6 + i * 7 % 100, -118e6 + i * 13 % 100, 0.1) for i in range(800)]
    found = nearest_earlier(spark.createDataFrame(rows, SCHEMA), 5, 200)
    assert [r[:3] for r in sorted(map(tuple, found.collect()))] == [e[:3] for e in plain(rows, 5)]
    assert sum("far" in t.columns for t in stored) == 1
    first = next(t for t in stored if "found" in t.columns)
    assert 0 < first.where("onward is null").count() < first.count()


def test_boxes_are_never_nearer_than_their_bound():
    rng = np.random.default_rng(5)
    for _ in range(300):
        south, west = rng.uniform(-90e6, 60e6, 2), rng.uniform(-180e6, 100e6, 2)
        box = np.stack([south, south + rng.uniform(0, 30e6, 2), west, west + rng.uniform(0, 80e6, 2)], 1)
        lat, lon = (rng.uniform(box[:, i], box[:, i + 1], (50, 2)) for i in (0, 2))
        assert (haversine(lat[:, 0], lon[:, 0], lat[:, 1], lon[:, 1]) >= least_haversine(box[:1], box[1:])[0, 0]).all()
