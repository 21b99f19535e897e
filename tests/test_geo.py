"""The grid nearest-neighbour search equals a brute-force comparison of all pairs."""

import numpy as np

from stratus.operators.geo import nearest_other


def _brute(points):
    lat = np.radians(np.array([p[1] for p in points]))
    lon = np.radians(np.array([p[2] for p in points]))
    keys = [p[0] for p in points]
    out = {}
    for i, (k, la, lo) in enumerate(points):
        a = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat[i]) * np.cos(lat) * np.sin((lon - lon[i]) / 2) ** 2
        d = 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(1.0, a)))
        cands = sorted((d[j], keys[j], points[j][1], points[j][2]) for j in range(len(points)) if keys[j] != k)
        if cands:
            out[(k, la, lo)] = cands[0]
    return out


def test_grid_search_equals_all_pairs(spark):
    rng = np.random.default_rng(11)
    # made-up station locations: a dense cluster, polar and date-line points, isolated ones
    pts = [(f"c{i}", float(rng.uniform(-90, 90)), float(rng.uniform(-180, 180))) for i in range(120)]
    pts += [(f"k{i}", float(48 + rng.normal(0, 0.05)), float(2 + rng.normal(0, 0.05))) for i in range(40)]
    pts += [("pole", 89.99, 10.0), ("pole2", 89.98, -170.0), ("south", -89.9, 0.0)]
    pts += [("east", 10.0, 179.95), ("west", 10.0, -179.95), ("lonely", -60.0, -120.0)]
    pts += [("twin", 30.0, 30.0), ("twin", 30.0, 30.001), ("other", 30.0, 30.5)]
    pts = list(dict.fromkeys(pts))
    df = spark.createDataFrame(pts, "city string, latitude double, longitude double")
    got = {(r.city, r.latitude, r.longitude): (r.distance_km, r.neighbor, r.neighbor_latitude, r.neighbor_longitude)
           for r in nearest_other(df).collect()}
    want = _brute(pts)
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[1:] == w[1:], (k, g, w)
        assert abs(g[0] - w[0]) < 1e-6


def test_nearest_across_the_date_line(spark):
    # made-up stations on the equator, the nearest one beyond the date line
    df = spark.createDataFrame([("p", 0.0, 179.0), ("a", 0.0, 149.0), ("b", 0.0, -155.0)], "city string, latitude double, longitude double")
    assert {r.city: r.neighbor for r in nearest_other(df).collect()} == {"p": "b", "a": "p", "b": "p"}
