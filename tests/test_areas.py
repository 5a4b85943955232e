"""Find areas compared with a search of all pairs of places."""

import math
import random

import pytest

from tallyspark.plans import areas


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def slow_areas(rows):
    places = sorted({r[:2] for r in rows})
    root = {p: p for p in places}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(places):
        for b in places[:i]:
            if abs(a[0] - b[0]) < 0.3 and distance(a, b) <= 25:
                one, two = sorted((find(a), find(b)))
                root[two] = one
    out = {}
    for lat, lon, mass in rows:
        n, total = out.get(find((lat, lon)), (0, None))
        out[find((lat, lon))] = (n + 1, total if mass is None else (total or 0) + mass)
    return sorted((*p, n, None if m is None else round(m, 6)) for p, (n, m) in out.items())


@pytest.mark.parametrize("spread", [3, areas.SPREAD])
def test_areas_match_a_full_search(spark, monkeypatch, spread):
    monkeypatch.setattr(areas, "SPREAD", spread)
    # Made-up places around the poles, the date line and two crowded spots, some of them repeated.
    rng = random.Random(4)
    rows = []
    for lat, lon, wide, n in [(89.9, 0, 180, 60), (-89.8, 0, 180, 60), (10, 180, 0.8, 200), (50, 7, 1.5, 400), (-75, 160, 0.4, 200), (0, 0, 0.5, 60), (30, 20, 8, 60)]:
        for _ in range(n):
            x = lon + rng.uniform(-wide, wide)
            at = (round(max(-90, min(90, lat + rng.uniform(-0.6, 0.6))), 4), round(x - 360 if x > 180 else x, 4))
            rows += [(*at, rng.choice([None, 1.5, 20.0]))] * rng.choice([1, 1, 3])
    text = [tuple(None if v is None else f" {v}" for v in r) for r in rows]
    odd = [("0", "0.0", "1"), (None, "1", "1"), ("91", "1", "1"), ("1", "-180.5", "1"), ("NaN", "1", "1"), ("", "", "1"), ("reclat", "reclong", "mass")]
    df = spark.createDataFrame(text + odd, "reclat string, reclong string, mass_g string")
    got = sorted((r.latitude, r.longitude, r.landings, None if r.total_mass_g is None else round(r.total_mass_g, 6))
                 for r in areas.areas(areas.landing_places(df)).collect())
    assert got == slow_areas(rows) and len(got) > 20
    assert areas.areas(areas.landing_places(df.limit(0))).count() == 0


def test_steps_to_empty_cubes_are_not_held_in_memory(spark):
    # Made-up cubes in a row, every third one empty.
    cubes = spark.createDataFrame([(((x + 50) * 100 + 50) * 100 + 50, (x, 0, 0)) for x in range(9) if x % 3], "cube long, at struct<x:long,y:long,z:long>")
    met = areas.neighbours(cubes, 100)
    number = {((x + 50) * 100 + 50) * 100 + 50: x for x in range(9)}
    assert sorted((number[r.a], number[r.b]) for r in met.collect()) == [(1, 2), (2, 4), (4, 5), (5, 7), (7, 8)]
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
